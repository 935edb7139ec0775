"""Reconciliation and outlier checks for order totals, prices and billed quantities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, when

from tillbook.functions.money import to_money, to_money_or_zero, money_sum
from tillbook.functions.pricing import charged_price, sale_amount
from tillbook.operators.running import group_sum, running_sum, with_running_aggregates
from tillbook.plans.selections import PO_LINE_KEY, shipments, sold_lines
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources


def find_total_mismatches(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Find orders whose total is null or differs from the sum of their lines less all discounts."""
    line_totals = lines.groupBy("customer_order_id").agg(
        count("*").alias("line_count"),
        (money_sum(sale_amount()) - money_sum("discount")).alias("net_amount"),
    )
    header_total = to_money("total_price")
    expected_total = to_money(
        to_money_or_zero("net_amount") - to_money_or_zero("discount_amount")
    )
    return (
        orders.join(line_totals, "customer_order_id", "left")
        .fillna(0, "line_count")
        .select(
            "customer_order_id",
            "line_count",
            header_total.alias("header_total"),
            expected_total.alias("expected_total"),
            to_money(header_total - expected_total).alias("difference"),
        )
        .filter(~col("difference").eqNullSafe(0))
    )


def find_price_outliers(
    sources: Sources, factor: int = 3, min_lines: int = 5
) -> DataFrame:
    """Find sold lines priced more than ``factor`` times above or below their part's lower median.

    Parts with fewer than ``min_lines`` priced lines have no reliable median and are skipped. The
    median is exact, computed from the cumulative line count over each part's distinct prices.
    """
    price = col("unit_price")
    median = col("median_price")
    priced_lines = materialise(
        sold_lines(sources)
        .select(
            "customer_order_detail_id",
            "part_id",
            to_money(charged_price()).alias("unit_price"),
        )
        .filter(price > 0),
        "prices",
    )
    cumulative_counts = with_running_aggregates(
        priced_lines.groupBy("part_id", "unit_price").count(),
        by=["part_id"],
        order=["unit_price"],
        reached=running_sum("count"),
        part_lines=group_sum("count"),
    )
    median_rank = ceil(col("part_lines") / 2)
    medians = cumulative_counts.filter(
        (col("part_lines") >= min_lines)
        & median_rank.between(col("reached") - col("count") + 1, col("reached"))
    ).select("part_id", price.alias("median_price"), "part_lines")
    return (
        priced_lines.join(medians, "part_id")
        .filter((price > median * factor) | (price * factor < median))
        .select("customer_order_detail_id", "part_id", price, median, "part_lines")
    )


def reconcile_invoices(sources: Sources) -> DataFrame:
    """Compare units ordered by customers with units billed for each purchase order line.

    ``repeated_rows`` counts duplicate invoice rows, which usually indicate double billing.
    """
    special_order_lines = sources["special_order"].select(
        *PO_LINE_KEY, "customer_order_detail_id"
    )
    ordered_totals = (
        special_order_lines.distinct()
        .join(
            sources["order_detail"].filter(col("quantity") > 0),
            "customer_order_detail_id",
        )
        .groupBy(*PO_LINE_KEY)
        .agg(F.sum("quantity").alias("ordered_units"))
    )
    invoices = shipments(sources["po_invoice_detail"])
    billed_totals = (
        invoices.groupBy(*invoices.columns)
        .count()
        .groupBy(*PO_LINE_KEY)
        .agg(
            F.sum(col("count") * col("shipped_qty")).alias("billed_units"),
            F.sum(col("count") - 1).alias("repeated_rows"),
        )
    )
    count_columns = ["ordered_units", "billed_units", "repeated_rows"]
    state = (
        when(col("billed_units") == 0, "unbilled")
        .when(col("billed_units") < col("ordered_units"), "short")
        .when(col("billed_units") == col("ordered_units"), "matched")
        .otherwise("over")
    )
    return (
        sources["po_line"]
        .join(ordered_totals, PO_LINE_KEY, "left")
        .join(billed_totals, PO_LINE_KEY, "left")
        .fillna(0, count_columns)
        .select("po_ven_part_id", *count_columns, state.alias("state"))
    )
