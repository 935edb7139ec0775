"""Trace special orders to their purchases or transfers, and returns to their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.codes import ColumnResolver, exact, is_received
from tillbook.operators.joins import skew_join, union_by_name, skew_safe_anti_join
from tillbook.plans.selections import (
    PO_LINE_KEY,
    returns_with_parent,
    shipments,
    vendors,
)
from tillbook.sources.tables import Sources

_REQUEST_COLUMNS = (
    "so_special_order_id",
    "customer_order_id",
    "customer_order_detail_id",
)
_SHIPMENT_COLUMNS = (
    "po_invoice_id",
    "invoice_number",
    "posted_date",
    "shipped_qty",
    "part_price",
)
_PURCHASE_COLUMNS = ("po_no", "vendor_id", "vendor_name")

# Report placeholder for a transfer that has no received, numbered transfer order.
NO_TRANSFER_ORDER = "-"


def purchase_trace(sources: Sources) -> DataFrame:
    """Return one row per special order and shipment invoiced on its purchase-order line.

    The purchase order and vendor are joined through the shipment, so a special order with no
    shipments appears once, with nulls for both.
    """
    po_lines = (
        sources["po_line"]
        .withColumnRenamed("vendor_id", "named_vendor_id")
        .join(vendors(sources), col("named_vendor_id") == col("vendor_id"), "left")
    )
    requests = sources["special_order"]
    shipped = shipments(sources["po_invoice_detail"])
    invoiced = skew_join(requests, shipped, PO_LINE_KEY).join(
        po_lines, PO_LINE_KEY, "left"
    )
    return union_by_name(
        [invoiced, skew_safe_anti_join(requests, shipped, PO_LINE_KEY)]
    ).select(*_REQUEST_COLUMNS, *_SHIPMENT_COLUMNS, *_PURCHASE_COLUMNS)


def transfer_trace(sources: Sources, resolver: ColumnResolver = exact) -> DataFrame:
    """Join special orders to their transfers from known stock and any transfer order lines.

    ``unit_cost`` is the transfer price, whether or not received, falling back to the sending
    store's cost. ``priced`` is true when the transfer price is used. ``po_no`` is the transfer
    order number once received.
    """
    sending_stock = sources["part_stock"].select(
        col("location_part_stock_id").alias("from_location_part_stock_id"),
        col("location_id").alias("from_location_id"),
        "buy_price",
    )
    order_number = when(is_received(resolver), col("ipo_number"))
    transfers = sources["store_transfer"]
    ipo_lines = sources["ipo_line"]
    join_key = ["part_interstore_transfer_id"]
    return (
        union_by_name(
            [
                skew_join(transfers, ipo_lines, join_key),
                skew_safe_anti_join(transfers, ipo_lines, join_key),
            ]
        )
        .join(sources["special_order"], "so_special_order_id")
        .join(sending_stock, "from_location_part_stock_id")
        .select(
            *_REQUEST_COLUMNS,
            "part_interstore_transfer_id",
            "from_location_id",
            "ipo_id",
            is_received(resolver).alias("received"),
            coalesce(order_number, lit(NO_TRANSFER_ORDER)).alias("po_no"),
            coalesce("part_price", "buy_price").alias("unit_cost"),
            col("part_price").isNotNull().alias("priced"),
        )
    )


def return_line_match(sources: Sources) -> DataFrame:
    """Match each returned line to every parent order line with the same stock record."""
    lines = sources["order_detail"]
    parent_lines = lines.select(
        col("customer_order_detail_id").alias("parent_detail_id"),
        col("customer_order_id").alias("parent_order_id"),
        "location_part_stock_id",
        col("quantity").alias("sold_quantity"),
        "base_sale_price_of_part",
    )
    return (
        lines.drop("base_sale_price_of_part")
        .join(returns_with_parent(sources), "customer_order_id")
        .join(parent_lines, ["parent_order_id", "location_part_stock_id"])
        .select(
            col("customer_order_detail_id").alias("return_detail_id"),
            "parent_detail_id",
            col("customer_order_id").alias("return_order_id"),
            "parent_order_id",
            "location_part_stock_id",
            col("quantity").alias("returned_quantity"),
            "sold_quantity",
            "base_sale_price_of_part",
        )
    )
