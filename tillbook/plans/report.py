"""The end-of-day order report and its aggregation to one row per order line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillbook.functions.money import to_money
from tillbook.functions.pricing import negate_if, sale_amount
from tillbook.operators.joins import union_by_name
from tillbook.plans.costing import costed_lines, without_po_details
from tillbook.plans.lines import FULL_SCOPE, Scope, known_deliveries
from tillbook.sources.schemas import REPORT_COLUMNS
from tillbook.sources.tables import Sources


def report_rows(sources: Sources, scope: Scope = FULL_SCOPE) -> DataFrame:
    """Build the 25-column report.

    Each line of a reportable order produces one row per delivery, per supply and, for returns, per
    matching parent order line. The report has no primary key, and duplicate rows are expected.
    Amounts are line totals; only ``discount`` is negated for returns.
    """
    return report_rows_with_cost_basis(sources, scope).drop("cost_basis")


def report_rows_with_cost_basis(
    sources: Sources, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Build ``report_rows`` with a ``cost_basis`` column giving the source of ``buy_price``."""
    lines = costed_lines(sources, known_deliveries(sources), scope)
    return lines.withColumns(
        {
            "discount": negate_if(col("is_return"), col("discount")),
            "buy_price": col("unit_cost") * col("quantity"),
            "sale_price": sale_amount(),
        }
    ).select(*REPORT_COLUMNS, "cost_basis")


def line_facts(sources: Sources) -> DataFrame:
    """Build one row per reported order line, negating returns so that amounts are additive.

    ``copies`` is the number of report rows for the line, and ``cost`` is their maximum cost.
    ``origin_order_id`` is the order itself or, for a return, its parent. Deliveries only duplicate
    rows, so they are pre-aggregated to a count per order. Stock sales, which make up most lines,
    then need no deduplication.
    """
    delivery_counts = known_deliveries(sources).groupBy("origin_order_id").count()
    lines = costed_lines(without_po_details(sources), delivery_counts)
    dimensions = (
        "customer_order_detail_id",
        "customer_order_id",
        "customer_id",
        "part_id",
        "location_code",
        "invoice_date",
        "is_return",
        "sourcing",
        "origin_order_id",
    )
    is_return = col("is_return")
    cost = col("unit_cost") * col("quantity")
    line_cols = [*dimensions, "quantity", sale_amount().alias("revenue")]
    unique_lines = lines.filter(~col("may_repeat")).select(
        *line_cols, cost.alias("cost"), "count"
    )
    deduplicated_lines = (
        lines.filter("may_repeat")
        .groupBy(*line_cols)
        .agg(F.max(cost).alias("cost"), F.sum("count").alias("count"))
    )
    return union_by_name([unique_lines, deduplicated_lines]).select(
        *dimensions,
        negate_if(is_return, col("quantity").cast("bigint")).alias("units"),
        to_money(negate_if(is_return, col("revenue"))).alias("revenue"),
        to_money(negate_if(is_return, col("cost"))).alias("cost"),
        col("count").alias("copies"),
    )
