"""Analytics for vendor purchases and inter-store transfers."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tillbook.functions.codes import (
    PURCHASE,
    STOCK,
    TRANSFER,
    null_as_false,
    is_received,
    is_sale,
    is_sourced_by,
    sourcing,
)
from tillbook.functions.dates import days_between, month_start
from tillbook.functions.money import to_money, money_sum, null_as_zero, safe_divide
from tillbook.functions.pricing import is_quoted
from tillbook.operators.joins import (
    any_of,
    flag_matches,
    skew_join,
    union_by_name,
    union_with_label,
    skew_safe_anti_join,
)
from tillbook.operators.running import running_max, with_running_aggregates
from tillbook.plans.selections import (
    PO_LINE_KEY,
    catalogued_stock,
    priced_shipments,
    reportable_orders,
    shipments,
    sold_lines,
    vendors,
)
from tillbook.plans.traces import purchase_trace, transfer_trace
from tillbook.sources.tables import Sources


def build_vendor_scorecard(sources: Sources) -> DataFrame:
    """Aggregate purchase order counts, shipped rate, split shipments and spend per vendor."""
    shipment_totals = (
        shipments(sources["po_invoice_detail"])
        .groupBy(*PO_LINE_KEY)
        .agg(
            count("*").alias("shipments"),
            count_if(col("part_price").isNull()).alias("unpriced"),
            money_sum(col("part_price") * col("shipped_qty")).alias("spend"),
        )
    )
    metrics = {
        "purchase_orders": count_distinct("po_id"),
        "po_lines": count("*"),
        "shipped_rate": safe_divide(count("shipments"), count("*")),
        "split_lines": count_if(col("shipments") > 1),
        "unpriced_shipments": null_as_zero(F.sum("unpriced")),
        "spend": money_sum("spend"),
    }
    return (
        sources["po_line"]
        .join(shipment_totals, PO_LINE_KEY, "left")
        .groupBy("vendor_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(vendors(sources), "vendor_id", "left")
        .select("vendor_id", "vendor_name", *metrics)
    )


def compute_price_variance(sources: Sources) -> DataFrame:
    """Compare invoiced shipment prices with quoted prices per vendor and month."""
    quotes = sources["order_detail"].filter(is_quoted())
    quoted_price = col("lpo_price")
    billed_price = col("part_price")
    units = col("shipped_qty")
    variance = col("invoiced_amount") - col("quoted_amount")
    return (
        purchase_trace(sources)
        .filter(billed_price.isNotNull())
        .join(
            quotes.select("customer_order_detail_id", quoted_price),
            "customer_order_detail_id",
        )
        .withColumns(
            {"lpo_price": to_money(quoted_price), "part_price": to_money(billed_price)}
        )
        .groupBy("vendor_id", month_start("posted_date").alias("posted_month"))
        .agg(
            count("*").alias("compared_rows"),
            count_if(billed_price > quoted_price).alias("dearer_rows"),
            money_sum(quoted_price * units).alias("quoted_amount"),
            money_sum(billed_price * units).alias("invoiced_amount"),
        )
        .withColumn("variance_rate", safe_divide(variance, "quoted_amount"))
    )


def find_open_special_orders(sources: Sources, as_of_date: date) -> DataFrame:
    """Return unfulfilled special orders on invoiced sales, with their ``stage`` and age."""
    special_orders = sources["special_order"]
    pending_by_sourcing = {
        PURCHASE: _filter_awaiting_shipment(special_orders, sources),
        TRANSFER: _filter_awaiting_transfer(special_orders, sources),
    }
    special_sales = (
        reportable_orders(sources)
        .filter(is_sale() & any_of(map(is_sourced_by, pending_by_sourcing)))
        .withColumn("sourcing", sourcing())
    )
    return (
        union_with_label("sourcing", pending_by_sourcing)
        .join(special_sales, ["customer_order_id", "sourcing"])
        .select(
            "so_special_order_id",
            "customer_order_id",
            "location_id",
            "stage",
            days_between("invoice_date", lit(as_of_date)).alias("age_days"),
        )
    )


def _filter_awaiting_shipment(special_orders: DataFrame, sources: Sources) -> DataFrame:
    not_ordered = col("po_id").isNull() | col("po_ven_part_id").isNull()
    return skew_safe_anti_join(
        special_orders, shipments(sources["po_invoice_detail"]), PO_LINE_KEY
    ).withColumn("stage", when(not_ordered, "not_ordered").otherwise("not_shipped"))


def _filter_awaiting_transfer(special_orders: DataFrame, sources: Sources) -> DataFrame:
    transfer_id = "part_interstore_transfer_id"
    received = col("received")
    received_transfers = (
        sources["ipo_line"].filter(is_received()).select(transfer_id).distinct()
    )
    transfer_status = (
        flag_matches(
            sources["store_transfer"], received_transfers, [transfer_id], "received"
        )
        .groupBy("so_special_order_id")
        .agg(bool_or(received).alias("received"))
    )
    return (
        special_orders.join(transfer_status, "so_special_order_id", "left")
        .filter(~null_as_false(received))
        .withColumn(
            "stage", when(received.isNull(), "no_transfer").otherwise("not_received")
        )
    )


def compute_interstore_settlement(sources: Sources) -> DataFrame:
    """Compute the net amount owed between each pair of stores for received transfers.

    Transfers are deduplicated per order line, keeping the lowest transfer id at its highest cost.
    """
    line_key = ["customer_order_id", "customer_order_detail_id"]
    receivers = sources["customer_order"].select(
        "customer_order_id", col("location_id").alias("receiver")
    )
    sender = col("sender")
    receiver = col("receiver")
    dedup_order = struct("part_interstore_transfer_id", -col("unit_cost"), sender)
    deduplicated_transfers = (
        transfer_trace(sources)
        .filter(col("received") & col("unit_cost").isNotNull())
        .withColumnRenamed("from_location_id", "sender")
        .join(sources["order_detail"].filter(col("quantity") > 0), line_key)
        .join(receivers, "customer_order_id")
        .filter(sender != receiver)
        .withColumn("value", col("unit_cost") * col("quantity"))
        .groupBy("customer_order_detail_id")
        .agg(min_by(struct(sender, receiver, "value"), dedup_order).alias("transfer"))
        .select("transfer.*")
    )
    return (
        deduplicated_transfers.groupBy(
            least(sender, receiver).alias("location_a"),
            greatest(sender, receiver).alias("location_b"),
        )
        .agg(
            count("*").alias("line_count"),
            money_sum(when(sender < receiver, col("value"))).alias("a_to_b"),
            money_sum(when(sender > receiver, col("value"))).alias("b_to_a"),
        )
        .withColumn("owed_to_a", to_money(col("a_to_b") - col("b_to_a")))
    )


def get_last_purchase_price(sources: Sources) -> DataFrame:
    """Return, for each stock sale line, the latest price any vendor had billed for its part.

    This is an as-of join: prices and sales are unioned and the latest price is forward-filled per
    part. Prices sort before sales with the same timestamp, and undated sales sort first.
    """
    parts_ordered = (
        sources["special_order"]
        .join(
            sources["order_detail"].drop("customer_order_id"),
            "customer_order_detail_id",
        )
        .join(catalogued_stock(sources), "location_part_stock_id")
        .select(*PO_LINE_KEY, "part_id")
        .distinct()
    )
    billed_prices = (
        priced_shipments(sources["po_invoice_detail"])
        .groupBy(*PO_LINE_KEY, col("posted_date").alias("at"))
        .agg(F.max("part_price").alias("price"))
    )
    prices = skew_join(parts_ordered, billed_prices, PO_LINE_KEY).select(
        "part_id", "at", "price"
    )
    sales = (
        sold_lines(sources)
        .filter(is_sourced_by(STOCK))
        .select("part_id", col("invoice_date").alias("at"), "customer_order_detail_id")
    )
    is_price_event = col("price").isNotNull()
    timeline = with_running_aggregates(
        union_by_name([prices, sales]),
        by=["part_id"],
        order=[asc_nulls_first("at"), asc_nulls_first("customer_order_detail_id")],
        last=running_max(when(is_price_event, struct("at", "price"))),
    )
    return timeline.filter(~is_price_event).select(
        "customer_order_detail_id",
        "part_id",
        col("last.price").alias("last_price"),
        col("last.at").alias("last_posted"),
    )
