"""Detect customers and stores with anomalous returns and price concessions, for loss prevention."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    greatest,
    lit,
    log,
    struct,
    when,
)

from tillbook.functions.codes import null_as_false, is_return, is_sale, is_yes_or_no
from tillbook.functions.money import safe_divide
from tillbook.functions.pricing import charged_price
from tillbook.operators.joins import flag_matches, skew_join
from tillbook.operators.running import position, with_running_aggregates
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources

SIGNALS = {
    "returns": "orders",
    "unbacked_returns": "returns",
    "price_cuts": "sales",
    "sales_below_cost": "sales",
    "discounts": "sales",
}
"""Maps the numerator column of each signal's rate to its denominator column."""


def abuse_scores(sources: Sources) -> DataFrame:
    """Rank customers and stores separately by the anomaly score of their orders.

    Each of ``SIGNALS`` is a rate. A return is unbacked if it references no order from the same
    customer. A rate above the baseline for all customers or stores is scored by its binomial
    log-likelihood ratio, which accounts for both effect size and sample size: one return in one
    order scores low, forty in a hundred scores high. ``score`` is the sum over all signals and
    ``main_signal`` is the strongest. A high score warrants a review but is not proof of abuse.
    """
    counts = materialise(_count_signals(_flag_orders(sources)), "signals")
    baseline_rates = counts.groupBy("subject").agg(
        *(
            safe_divide(F.sum(name), F.sum(denom)).alias(f"usual_{name}")
            for name, denom in SIGNALS.items()
        )
    )
    signal_scores = [
        struct(
            _anomaly_score(col(name), col(denom), col(f"usual_{name}")).alias("score"),
            lit(name).alias("signal"),
        )
        for name, denom in SIGNALS.items()
    ]
    score = aggregate("surprises.score", lit(0.0), lambda acc, x: acc + x)
    scored = (
        # Safe to broadcast: the baselines are one row for customers and one for stores.
        counts.join(broadcast(baseline_rates), "subject")
        .withColumn("surprises", array(*signal_scores))
        .select(
            *counts.columns,
            score.alias("score"),
            when(score > 0, array_max("surprises")["signal"]).alias("main_signal"),
        )
    )
    return with_running_aggregates(
        scored, ["subject"], [desc("score"), "subject_id"], place=position()
    )


def _anomaly_score(events: Column, trials: Column, baseline_rate: Column) -> Column:
    def llr_term(observed: Column, expected: Column) -> Column:
        return when(
            observed > 0, observed * log(safe_divide(observed, expected))
        ).otherwise(0.0)

    expected = trials * baseline_rate
    log_likelihood_ratio = llr_term(events, expected) + llr_term(
        trials - events, trials - expected
    )
    return greatest(when(events > expected, log_likelihood_ratio), lit(0.0))


def _flag_orders(sources: Sources) -> DataFrame:
    """Return one row per sale or return, with a flag for each signal."""
    orders = sources["customer_order"]
    costs = sources["part_stock"].select(
        "location_part_stock_id", col("buy_price").alias("cost")
    )
    concessions = (
        skew_join(sources["order_detail"], costs, "location_part_stock_id", "left")
        .groupBy("customer_order_id")
        .agg(
            bool_or(charged_price() < col("sale_price")).alias("cut"),
            bool_or(charged_price() < col("cost")).alias("below_cost"),
            bool_or(col("discount") > 0).alias("discounted"),
        )
    )
    join_keys = ["parent_customer_order_id", "customer_id"]
    parent_orders = orders.select("customer_order_id", "customer_id").toDF(*join_keys)
    unmatched_returns = orders.filter(is_return()).join(
        parent_orders, join_keys, "anti"
    )
    is_discounted = col("discounted") | (col("discount_amount") > 0)
    return (
        orders.filter(is_yes_or_no("return_order_ind"))
        .join(concessions, "customer_order_id", "left")
        .transform(
            flag_matches, unmatched_returns, ["customer_order_id"], "unbacked_returns"
        )
        .select(
            "customer_id",
            "location_id",
            is_sale().alias("sales"),
            is_return().alias("returns"),
            "unbacked_returns",
            (is_sale() & null_as_false(col("cut"))).alias("price_cuts"),
            (is_sale() & null_as_false(col("below_cost"))).alias("sales_below_cost"),
            (is_sale() & null_as_false(is_discounted)).alias("discounts"),
        )
    )


def _count_signals(orders: DataFrame) -> DataFrame:
    """Count orders and signals per customer and per store."""
    subjects = create_map(lit("customer"), "customer_id", lit("store"), "location_id")
    return (
        orders.select("*", explode(subjects).alias("subject", "subject_id"))
        .filter(col("subject_id").isNotNull())
        .groupBy("subject", "subject_id")
        .agg(
            count("*").alias("orders"),
            *(count_if(name).alias(name) for name in ("sales", *SIGNALS)),
        )
    )
