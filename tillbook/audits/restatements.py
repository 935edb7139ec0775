"""Detect restatements that a refresh makes to closed accounting days."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, to_date, when

from tillbook.functions.codes import is_return
from tillbook.functions.money import money_sum
from tillbook.functions.pricing import negate_if
from tillbook.operators.joins import any_of, union_with_label

_AMOUNT_COLUMNS = {"revenue": "sale_price", "cost": "buy_price"}
_GROUP_KEY = ("location_code", "invoice_day")


def find_restated_days(
    before: DataFrame, after: DataFrame, first_open_day: date
) -> DataFrame:
    """Find store-days before ``first_open_day`` where an order's amounts differ between reports.

    Late updates and returns are attributed to the original invoice date. Each row has the
    ``restated_orders`` count and the day's total revenue and cost in both reports, with returns
    negated. Rows with a null order id are included in the totals but never count as restated.
    """
    snapshots = {"before": before, "after": after}
    signed_amounts = {
        f"{metric}_{side}": when(
            col("side") == side, negate_if(is_return(), col(column))
        )
        for metric, column in _AMOUNT_COLUMNS.items()
        for side in snapshots
    }
    is_restated = any_of(
        col(f"{name}_before") != col(f"{name}_after") for name in _AMOUNT_COLUMNS
    )
    return (
        union_with_label("side", snapshots)
        .withColumn("invoice_day", to_date("invoice_date"))
        .filter(col("invoice_day") < first_open_day)
        .groupBy(*_GROUP_KEY, "customer_order_id")
        .agg(
            *(money_sum(amount).alias(name) for name, amount in signed_amounts.items())
        )
        .groupBy(*_GROUP_KEY)
        .agg(
            count(when(is_restated, col("customer_order_id"))).alias("restated_orders"),
            *(money_sum(name).alias(name) for name in signed_amounts),
        )
        .filter(col("restated_orders") > 0)
    )
