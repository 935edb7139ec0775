"""Base selections of orders, lines and invoices shared across plans."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillbook.functions.codes import (
    ColumnResolver,
    exact,
    is_reportable,
    is_return,
    is_sale,
)
from tillbook.operators.joins import skew_join
from tillbook.sources.tables import Sources

PO_LINE_KEY = ["po_id", "po_ven_part_id"]


def reportable_orders(sources: Sources, resolver: ColumnResolver = exact) -> DataFrame:
    """Select orders with a reportable status, adding ``order_status_code``."""
    statuses = sources.codes("order_status").filter(is_reportable(resolver))
    return sources["customer_order"].join(statuses, "order_status_id")


def returns_with_parent(sources: Sources) -> DataFrame:
    """Select returns whose parent order exists, with its ID as ``parent_order_id``."""
    orders = sources["customer_order"]
    order_ids = orders.select(col("customer_order_id").alias("parent_order_id"))
    return (
        orders.filter(is_return())
        .withColumnRenamed("parent_customer_order_id", "parent_order_id")
        .join(order_ids, "parent_order_id", "semi")
    )


def catalogued_stock(sources: Sources) -> DataFrame:
    """Select stock records whose part is still in the catalogue, with the part ID and number."""
    return (
        sources["part_stock"]
        .filter(col("part_id").isNotNull())
        .select("location_part_stock_id", "part_id", "part_no")
    )


def sold_lines(sources: Sources) -> DataFrame:
    """Select sale lines in any status, joined to their order and catalogued part."""
    return (
        sources["order_detail"]
        .join(sources["customer_order"].filter(is_sale()), "customer_order_id")
        .transform(skew_join, catalogued_stock(sources), "location_part_stock_id")
    )


def shipments(invoice_lines: DataFrame) -> DataFrame:
    """Select vendor invoice lines with a positive shipped quantity and a non-null PO line key."""
    return invoice_lines.filter(col("shipped_qty") > 0).dropna(subset=PO_LINE_KEY)


def priced_shipments(invoice_lines: DataFrame) -> DataFrame:
    """Select ``shipments`` usable for costing: those with a posted date and a positive price."""
    return shipments(invoice_lines).filter(
        (col("part_price") > 0) & col("posted_date").isNotNull()
    )


def vendors(sources: Sources) -> DataFrame:
    """Return the vendor lookup table as ``vendor_id`` and ``vendor_name``."""
    return sources.codes("vendor").withColumnRenamed("vendor_code", "vendor_name")
