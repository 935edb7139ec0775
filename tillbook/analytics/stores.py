"""Store-level sales, delivery and customer metrics."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    to_date,
    unix_date,
    when,
)

from tillbook.functions.codes import DELIVERED_STATUSES, PARTLY_DELIVERED, is_sale
from tillbook.functions.dates import explode_date_range, month_start, week_start
from tillbook.functions.money import to_money, to_money_or_zero, money_sum
from tillbook.plans.selections import reportable_orders
from tillbook.sources.tables import Sources

_UNTRACKED, _WAITING, _PARTIAL, _DELIVERED = range(4)

# 2^14 registers give distinct counts with a standard error below 1%.
_SKETCH_PRECISION_BITS = 14


def compute_daily_close(facts: DataFrame) -> DataFrame:
    """Aggregate ``line_facts`` into daily totals per store.

    As in the report, a return is attributed to the original sale date and the store accepting it.
    """
    is_return = col("is_return")
    order_totals = facts.groupBy(
        "location_code",
        to_date("invoice_date").alias("invoice_day"),
        "customer_order_id",
        "is_return",
    ).agg(
        money_sum("revenue").alias("revenue"),
        money_sum("cost").alias("cost"),
        count_if(col("cost").isNull()).alias("uncosted_lines"),
    )
    return order_totals.groupBy("location_code", "invoice_day").agg(
        count_if(~is_return).alias("sale_orders"),
        count_if(is_return).alias("return_orders"),
        money_sum(when(~is_return, col("revenue"))).alias("sale_revenue"),
        money_sum(when(is_return, col("revenue"))).alias("return_revenue"),
        money_sum("cost").alias("net_cost"),
        money_sum(col("revenue") - col("cost")).alias("margin"),
        F.sum("uncosted_lines").alias("uncosted_lines"),
    )


def compute_sales_trend(
    sources: Sources, start_date: date, end_date: date
) -> DataFrame:
    """Compute invoiced sales and rolling totals for every listed store and date in the range.

    The windows run over pre-aggregated data with one row per store and day.
    """
    invoice_day = to_date("invoice_date")
    daily_sales = (
        reportable_orders(sources)
        .filter(is_sale() & invoice_day.between(start_date, end_date))
        .groupBy("location_id", invoice_day.alias("invoice_day"))
        .agg(money_sum("total_price").alias("day_total"))
    )
    date_spine = (
        sources["code_lookup"]
        .filter(col("kind") == "location")
        .select(
            col("code_id").alias("location_id"),
            explode_date_range(start_date, end_date).alias("invoice_day"),
        )
    )
    store_window = Window.partitionBy("location_id").orderBy("invoice_day")
    month_window = Window.partitionBy(
        "location_id", month_start("invoice_day")
    ).orderBy("invoice_day")
    return (
        date_spine.join(daily_sales, ["location_id", "invoice_day"], "left")
        .withColumn("day_total", to_money_or_zero("day_total"))
        .select(
            "*",
            to_money(F.sum("day_total").over(store_window.rowsBetween(-6, 0))).alias(
                "trailing_week"
            ),
            to_money(F.sum("day_total").over(month_window)).alias("month_to_date"),
            lag("day_total", 7).over(store_window).alias("week_before"),
        )
    )


def compute_delivery_backlog(sources: Sources) -> DataFrame:
    """Count invoiced sales by highest delivery stage and sum open amounts per store and week."""
    status = col("delivery_status_code")
    stage = (
        when(status.isin(*DELIVERED_STATUSES), _DELIVERED)
        .when(status == PARTLY_DELIVERED, _PARTIAL)
        .otherwise(_WAITING)
    )
    order_stages = (
        sources["order_delivery"]
        .join(sources.codes("delivery_status"), "delivery_status_id", "left")
        .groupBy("customer_order_id")
        .agg(F.max(stage).alias("reached"))
    )
    max_stage = coalesce("reached", lit(_UNTRACKED))
    return (
        reportable_orders(sources)
        .filter(is_sale())
        .join(order_stages, "customer_order_id", "left")
        .groupBy("location_id", week_start("invoice_date").alias("week_start"))
        .agg(
            count_if(max_stage == _DELIVERED).alias("delivered_orders"),
            count_if(max_stage == _PARTIAL).alias("partial_orders"),
            count_if(max_stage == _WAITING).alias("waiting_orders"),
            count_if(max_stage == _UNTRACKED).alias("untracked_orders"),
            money_sum(when(max_stage != _DELIVERED, col("total_price"))).alias(
                "open_amount"
            ),
        )
    )


def active_customers(orders: DataFrame, window_days: int = 28) -> DataFrame:
    """Estimate distinct customers over the trailing ``window_days`` per store and day with sales.

    Each day's customers go into one HyperLogLog sketch, so only sketches are shuffled and merged.
    """
    trailing_window = (
        Window.partitionBy("location_id")
        .orderBy(unix_date("invoice_day"))
        .rangeBetween(1 - window_days, Window.currentRow)
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers").over(trailing_window))
    return (
        orders.filter(is_sale())
        .dropna(subset=["location_id", "customer_id", "invoice_date"])
        .groupBy("location_id", to_date("invoice_date").alias("invoice_day"))
        .agg(
            count("*").alias("day_orders"),
            hll_sketch_agg("customer_id", _SKETCH_PRECISION_BITS).alias("customers"),
        )
        .select(
            "location_id",
            "invoice_day",
            "day_orders",
            estimate.alias("active_customers"),
        )
    )
