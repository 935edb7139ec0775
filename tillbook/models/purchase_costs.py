"""Estimate purchase costs for special orders that vendors haven't invoiced yet."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, log, percentile_approx, to_date, when

from tillbook.functions.codes import null_as_false
from tillbook.functions.money import safe_divide
from tillbook.functions.pricing import expected_purchase_price, is_quoted
from tillbook.operators.joins import broadcast_if_small, skew_join
from tillbook.plans.selections import PO_LINE_KEY, priced_shipments
from tillbook.sources.scratch import materialise, without_leftovers
from tillbook.sources.tables import Sources

# Prior strength: at this many purchases, a vendor's history and the baseline have equal weight.
_PRIOR_PURCHASES = 1


@without_leftovers
def cost_estimates(sources: Sources, cutoff: date) -> DataFrame:
    """Estimate the unit price of special orders not invoiced before ``cutoff``.

    Vendors invoice at a stable multiple of the report's ``fallback_price``. The model is the
    median log markup, computed separately for quoted and unquoted lines, plus each vendor's median
    deviation from it, shrunk towards zero for vendors with few purchases. Medians make it robust to
    occasional data entry errors. ``actual_price`` is the final invoiced price, if any.
    """
    purchases = materialise(_purchases(sources, cutoff), "purchases")
    markup = log(col("known_price") / col("fallback_price"))
    invoiced = purchases.filter(col("known_price").isNotNull())
    baseline = _materialise_markups(
        invoiced.groupBy("quoted").agg(percentile_approx(markup, 0.5).alias("usual"))
    )
    shrinkage_factor = count("*") / (count("*") + _PRIOR_PURCHASES)
    deviation = shrinkage_factor * percentile_approx(markup - col("usual"), 0.5)
    vendor_deviations = _materialise_markups(
        invoiced.join(baseline, "quoted")
        .groupBy("vendor_id")
        .agg(deviation.alias("deviation"))
    )
    estimate = col("fallback_price") * exp(col("usual") + col("deviation"))
    return (
        purchases.filter(col("known_price").isNull())
        .join(baseline, "quoted", "left")
        .join(vendor_deviations, "vendor_id", "left")
        .fillna(0.0, ["usual", "deviation"])
        .select(
            "so_special_order_id",
            "fallback_price",
            "actual_price",
            estimate.alias("estimated_price"),
        )
    )


def _materialise_markups(markups: DataFrame) -> DataFrame:
    return broadcast_if_small(materialise(markups, "markups"))


def _purchases(sources: Sources, cutoff: date) -> DataFrame:
    """Return placed special orders with their vendor and fallback, pre-cutoff and final prices."""

    def weighted_avg_price(units: Column) -> Column:
        return safe_divide(F.sum(col("part_price") * units), F.sum(units))

    shipped = col("shipped_qty")
    invoice_prices = (
        priced_shipments(sources["po_invoice_detail"])
        .groupBy(*PO_LINE_KEY)
        .agg(
            weighted_avg_price(when(to_date("posted_date") < cutoff, shipped)).alias(
                "known_price"
            ),
            weighted_avg_price(shipped).alias("actual_price"),
        )
    )
    expected_prices = sources["order_detail"].select(
        "customer_order_detail_id",
        expected_purchase_price().alias("fallback_price"),
        null_as_false(is_quoted()).alias("quoted"),
    )
    return (
        sources["special_order"]
        .dropna(subset=PO_LINE_KEY)
        .join(
            expected_prices.filter(col("fallback_price") > 0),
            "customer_order_detail_id",
        )
        .join(sources["po_line"], PO_LINE_KEY, "left")
        .transform(skew_join, invoice_prices, PO_LINE_KEY, "left")
        .select(
            "so_special_order_id",
            "vendor_id",
            "quoted",
            "fallback_price",
            "known_price",
            "actual_price",
        )
    )
