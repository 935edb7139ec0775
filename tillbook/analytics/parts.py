"""Part analytics: ABC classification, return rates, stocking candidates and fast movers."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    median,
    when,
)

from tillbook.functions.codes import YES, is_return, is_yes_or_no
from tillbook.functions.dates import days_between
from tillbook.functions.money import money_sum, null_as_zero, safe_divide
from tillbook.operators.joins import union_by_name
from tillbook.operators.running import (
    group_sum,
    position,
    running_sum,
    with_running_aggregates,
)
from tillbook.plans.selections import sold_lines
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources


def assign_abc_classes(
    facts: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank parts with positive net revenue and classify them by cumulative revenue share.

    A part is in class A if higher-ranked parts account for less than ``a_percent`` of total
    revenue, in class B if they account for less than ``b_percent``, and in class C otherwise.
    """
    ranked = with_running_aggregates(
        facts.groupBy("part_id")
        .agg(money_sum("revenue").alias("revenue"))
        .filter("revenue > 0"),
        by=[],
        order=[desc("revenue"), "part_id"],
        place=position(),
        reached=running_sum("revenue"),
        total=group_sum("revenue"),
    )
    prior_sum_x100 = (col("reached") - col("revenue")) * 100
    total = col("total")
    abc_class = when(prior_sum_x100 < total * a_percent, "A").when(
        prior_sum_x100 < total * b_percent, "B"
    )
    return ranked.select(
        "part_id",
        "revenue",
        "place",
        safe_divide("reached", "total").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def compute_return_rates(sources: Sources) -> DataFrame:
    """Compute each part's unit return rate and median days from sale to return.

    The median is exact. Spark keeps one counter per distinct number of days, not one per line.
    """
    join_key = ["parent_customer_order_id", "location_part_stock_id"]
    has_units = col("quantity") > 0
    sales = materialise(
        sold_lines(sources)
        .filter(has_units)
        .groupBy(
            "customer_order_id", "location_part_stock_id", "part_id", "invoice_date"
        )
        .agg(F.sum("quantity"))
        .toDF(*join_key, "part_id", "sold_at", "sold_units"),
        "sold",
    )
    returns = (
        sources["order_detail"]
        .filter(has_units)
        .join(sources["customer_order"].filter(is_return()), "customer_order_id")
        .join(sales, join_key)
        .select(
            "part_id", "quantity", days_between("sold_at", "invoice_date").alias("days")
        )
    )
    sold_units = F.sum("sold_units")
    returned_units = null_as_zero(F.sum("quantity"))
    return (
        union_by_name([sales.select("part_id", "sold_units"), returns])
        .groupBy("part_id")
        .agg(
            sold_units.alias("sold_units"),
            returned_units.alias("returned_units"),
            safe_divide(returned_units, sold_units).alias("return_rate"),
            median("days").alias("median_days"),
        )
    )


def find_stocking_candidates(
    sources: Sources, min_orders: int = 3, min_customers: int = 2
) -> DataFrame:
    """Find parts that a store has repeatedly special-ordered for different customers."""
    is_special = col("is_special_order") == YES
    per_customer = (
        sold_lines(sources)
        .filter((col("quantity") > 0) & is_yes_or_no("is_special_order"))
        .filter(col("location_id").isNotNull())
        .groupBy("location_id", "part_id", "customer_id")
        .agg(
            count_distinct(when(is_special, col("customer_order_id"))).alias("orders"),
            F.sum(when(is_special, col("quantity"))).alias("units"),
            F.sum("quantity").alias("all_units"),
        )
    )
    return (
        per_customer.groupBy("location_id", "part_id")
        .agg(
            F.sum("orders").alias("special_orders"),
            count(when(col("orders") > 0, col("customer_id"))).alias(
                "special_customers"
            ),
            F.sum("units").alias("special_units"),
            safe_divide(F.sum("units"), F.sum("all_units")).alias("special_share"),
        )
        .filter(col("special_orders") >= min_orders)
        .filter(col("special_customers") >= min_customers)
    )


def estimate_fast_movers(
    orders: DataFrame, lines: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Estimate which stock records appear on at least ``min_share`` of a store's order lines.

    The result includes every such record and none below half that share. Lines are counted in a
    frequent-items sketch per store, with an error of at most 3.5 * line count / counter count.
    That is less than a quarter of the threshold, so filtering at 75% of ``min_share`` is safe.
    """
    num_counters = math.ceil(20 / min_share)
    top_k = math.ceil(2 / min_share)
    stock_id = col("location_part_stock_id")
    frequent_items = call_function(
        "approx_top_k", stock_id, lit(top_k), lit(num_counters)
    )
    return (
        lines.filter(stock_id.isNotNull())
        .join(orders.filter(col("location_id").isNotNull()), "customer_order_id")
        .groupBy("location_id")
        .agg(count("*").alias("location_lines"), frequent_items.alias("frequent"))
        .select("location_id", "location_lines", inline("frequent"))
        .filter(col("count") >= 0.75 * min_share * col("location_lines"))
        .select(
            "location_id",
            col("item").alias("location_part_stock_id"),
            "location_lines",
            col("count").alias("estimated_lines"),
        )
    )
