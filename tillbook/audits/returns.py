"""Audit returns against their original sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, least

from tillbook.operators.joins import skew_join
from tillbook.operators.running import running_sum, with_running_aggregates
from tillbook.plans.selections import returns_with_parent
from tillbook.sources.tables import Sources

_STOCK_ID_COLUMN = "location_part_stock_id"


def find_over_returned_lines(sources: Sources) -> DataFrame:
    """Find return lines where the cumulative quantity returned exceeds the quantity sold.

    Quantities accumulate per parent order and stock record, ordered by invoice date, nulls last.
    """
    lines = sources["order_detail"].filter(
        (col("quantity") > 0) & col(_STOCK_ID_COLUMN).isNotNull()
    )
    join_keys = ["parent_order_id", _STOCK_ID_COLUMN]
    return_lines = with_running_aggregates(
        lines.join(returns_with_parent(sources), "customer_order_id").select(
            "customer_order_detail_id", *join_keys, "invoice_date", "quantity"
        ),
        by=join_keys,
        order=[asc_nulls_last("invoice_date"), "customer_order_detail_id"],
        returned_so_far=running_sum("quantity"),
    )
    sold_totals = lines.groupBy(
        col("customer_order_id").alias("parent_order_id"), _STOCK_ID_COLUMN
    ).agg(F.sum("quantity").alias("sold_units"))
    excess = col("returned_so_far") - col("sold_units")
    return (
        skew_join(return_lines, sold_totals, join_keys, "left")
        .fillna(0, "sold_units")
        .filter(excess > 0)
        .select(
            "customer_order_detail_id",
            *join_keys,
            "sold_units",
            "returned_so_far",
            least(excess, "quantity").alias("excess_units"),
        )
    )
