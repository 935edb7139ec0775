"""Margin analytics, all derived from ``line_facts``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping_id,
    percentile_approx,
    row_number,
    when,
)

from tillbook.functions.dates import month_start
from tillbook.functions.money import money_sum, safe_divide

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _filter_fully_priced(facts: DataFrame) -> DataFrame:
    return facts.dropna(subset=["revenue", "cost"])


def _revenue_and_cost_sums() -> list[Column]:
    return [money_sum("revenue").alias("revenue"), money_sum("cost").alias("cost")]


def rollup(facts: DataFrame) -> DataFrame:
    """Aggregate net revenue, cost and margin rate by month, store and sourcing, with subtotals.

    ``depth`` is the number of grouping columns, which distinguishes subtotals from null keys.
    Each order belongs to one group, so subtotals can be summed from the finest-grained groups.
    """
    group_cols = ("invoice_month", "location_code", "sourcing")
    base_totals = (
        _filter_fully_priced(facts)
        .withColumn("invoice_month", month_start("invoice_date"))
        .groupBy(*group_cols)
        .agg(
            count_distinct("customer_order_id").alias("orders"),
            *_revenue_and_cost_sums(),
        )
    )
    depth = len(group_cols) - bit_count(grouping_id())
    margin_rate = safe_divide(col("revenue") - col("cost"), "revenue")
    return (
        base_totals.rollup(*group_cols)
        .agg(
            depth.alias("depth"),
            F.sum("orders").alias("orders"),
            *_revenue_and_cost_sums(),
        )
        .select(
            "depth",
            *group_cols,
            "orders",
            "revenue",
            "cost",
            margin_rate.alias("margin_rate"),
        )
    )


def compute_order_margins(facts: DataFrame) -> DataFrame:
    """Compute each reported sale's margin net of returns and count its lines sold below cost."""
    is_sale = ~col("is_return")
    revenue = col("revenue")
    cost = col("cost")
    is_below_cost = is_sale & (col("units") > 0) & (revenue < cost)
    return (
        facts.groupBy("origin_order_id", "customer_order_id", "is_return")
        .agg(
            *_revenue_and_cost_sums(), count_if(is_below_cost).alias("below_cost_lines")
        )
        .groupBy(col("origin_order_id").alias("customer_order_id"))
        .agg(
            bool_or(is_sale).alias("is_reported_sale"),
            money_sum(when(is_sale, revenue)).alias("revenue"),
            money_sum(when(is_sale, cost)).alias("cost"),
            F.sum("below_cost_lines").alias("below_cost_lines"),
            count_if(~is_sale).alias("return_orders"),
            money_sum(when(~is_sale, revenue)).alias("return_revenue"),
            money_sum(when(~is_sale, cost)).alias("return_cost"),
            money_sum(revenue - cost).alias("margin"),
        )
        .filter("is_reported_sale")
        .drop("is_reported_sale")
    )


def rank_top_parts(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's ``top_n`` parts by margin net of returns, breaking ties by lowest id.

    Spark applies the limit on ``place`` within each partition before shuffling by store.
    """
    margin_window = Window.partitionBy("location_code").orderBy(
        desc("margin"), "part_id"
    )
    return (
        _filter_fully_priced(facts)
        .groupBy("location_code", "part_id")
        .agg(
            F.sum("units").alias("units"),
            money_sum("revenue").alias("revenue"),
            money_sum(col("revenue") - col("cost")).alias("margin"),
        )
        .withColumn("place", row_number().over(margin_window))
        .filter(col("place") <= top_n)
        .select("location_code", "place", "part_id", "units", "revenue", "margin")
    )


def estimate_rate_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of the margin rate on sold lines."""
    probabilities = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    margin_rate = safe_divide(col("revenue") - col("cost"), "revenue")
    quantiles = percentile_approx(
        margin_rate, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        _filter_fully_priced(facts)
        .filter(~col("is_return") & (col("revenue") > 0))
        .groupBy("location_code", "sourcing")
        .agg(
            count("*").alias("line_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(probabilities)),
        )
    )
