"""Propose parent sales for orphan returns while avoiding join explosion on skewed keys.

The walk-in account buys and returns the same few items at high volume. Such a (customer, stock id)
pair is a *hot key*, flagged by the ``busy`` column, and an order's hot stock ids form its *basket*.
Sales that share a hot key with a return are counted with running aggregates; only the remaining
*cold keys* are joined pairwise.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_size,
    arrays_overlap,
    col,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    make_dt_interval,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from tillbook.functions.codes import is_return, is_sale
from tillbook.functions.money import null_as_zero
from tillbook.operators.joins import skew_join, union_by_name, union_with_label
from tillbook.operators.running import running_max, running_sum, with_running_aggregates
from tillbook.sources.scratch import materialise, without_leftovers
from tillbook.sources.tables import Sources

_STOCK_ID_COLUMN = "location_part_stock_id"
_CUSTOMER_STOCK_KEY = ["customer_id", _STOCK_ID_COLUMN]

# A candidate pool groups a customer's sales that contain the single id in ``stock`` or, when
# ``whole_basket`` is true, whose basket equals ``stock``.
_POOL_KEY = ["customer_id", "whole_basket", "stock"]

# Sort order for events with equal timestamps, which makes both ends of a search period inclusive.
_PERIOD_OPENS, _SALE, _PERIOD_CLOSES = range(3)


@without_leftovers
def proposed_parents(
    sources: Sources, search_days: int = 90, busy_from: int = 64
) -> DataFrame:
    """Find the most likely parent sale for each orphan return.

    Candidates are the customer's sales in the preceding ``search_days`` that share a stock id with
    the return. They are ranked by most shared stock ids, then latest date, then highest order id.

    A key is hot if it appears on at least ``busy_from`` sales and at least ``busy_from`` orphan
    returns. The threshold bounds the join fan-out per line and does not affect the result.
    """
    orders = sources["customer_order"]
    parent_key = "parent_customer_order_id"
    orphans = orders.filter(is_return()).join(
        orders.select(col("customer_order_id").alias(parent_key)), parent_key, "anti"
    )
    sales_and_orphans = union_with_label(
        "sold", {True: orders.filter(is_sale()), False: orphans}
    )
    lines = materialise(
        _get_shared_stock_lines(sales_and_orphans, sources["order_detail"], busy_from),
        "lines",
    )
    lines = lines.withColumn("opens", col("at") - make_dt_interval(lit(search_days)))
    baskets = materialise(_build_hot_key_baskets(lines), "baskets")
    best_match = F.max(struct("shared", "at", "sale_id"))
    proposals = (
        union_by_name(
            [
                _match_hot_keys(baskets),
                _match_cold_keys(lines.filter(~col("busy")), baskets),
            ]
        )
        .groupBy(col("return_id").alias("customer_order_id"))
        .agg(best_match.alias("best"), F.sum("candidates").alias("candidates"))
    )
    return orphans.join(proposals, "customer_order_id", "left").select(
        "customer_order_id",
        col("best.sale_id").alias("proposed_parent_id"),
        null_as_zero("best.shared").alias("shared_stock"),
        null_as_zero("candidates").alias("candidates"),
    )


def _get_shared_stock_lines(
    orders: DataFrame, details: DataFrame, busy_from: int
) -> DataFrame:
    """Return each dated order's distinct stock ids that its customer both bought and returned."""
    lines = (
        skew_join(details, orders, "customer_order_id")
        .select("customer_order_id", "invoice_date", "sold", *_CUSTOMER_STOCK_KEY)
        .toDF("id", "at", "sold", *_CUSTOMER_STOCK_KEY)
        .dropna()
    )
    returned_keys = lines.filter(~col("sold")).select(*_CUSTOMER_STOCK_KEY).distinct()
    lines = skew_join(lines, returned_keys, _CUSTOMER_STOCK_KEY, "semi").distinct()
    sale_count = count_if("sold")
    return_count = count_if(~col("sold"))
    key_counts = lines.groupBy(*_CUSTOMER_STOCK_KEY).agg(
        sale_count.alias("sales"),
        (least(sale_count, return_count) >= busy_from).alias("busy"),
    )
    return skew_join(lines, key_counts.filter(col("sales") > 0), _CUSTOMER_STOCK_KEY)


def _build_hot_key_baskets(lines: DataFrame) -> DataFrame:
    """Collect each order's hot stock ids into ``basket``, sorted by descending sale count."""
    basket = sort_array(collect_list(struct("sales", _STOCK_ID_COLUMN)), asc=False)[
        _STOCK_ID_COLUMN
    ]
    lines_by_order = lines.filter("busy").groupBy(
        "id", "customer_id", "sold", "opens", "at"
    )
    return lines_by_order.agg(basket.alias("basket"))


def _match_hot_keys(baskets: DataFrame) -> DataFrame:
    """Find the latest sale in the search period and count new candidates, per return and pool.

    One pool holds all sales of the return's most frequently sold stock id. Each distinct sale
    basket containing any of the return's other stock ids forms an additional pool.
    """
    sales = baskets.filter("sold")
    returns = baskets.filter(~col("sold"))
    sales_by_basket = sales.withColumnRenamed("basket", "stock")
    sales_by_stock = sales.withColumn(
        "stock", explode(transform("basket", lambda x: array(x)))
    )
    distinct_baskets = (
        sales_by_basket.groupBy("customer_id", "stock")
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
        .withColumn(_STOCK_ID_COLUMN, explode("stock"))
    )
    top_stock = F.slice("basket", 1, 1)
    other_stock = F.slice("basket", 2, size("basket"))
    overlapping_baskets = (
        returns.withColumn(_STOCK_ID_COLUMN, explode(other_stock))
        .join(distinct_baskets, _CUSTOMER_STOCK_KEY)
        .filter((col("first") <= col("at")) & (col("last") >= col("opens")))
        .filter(col(_STOCK_ID_COLUMN) == get(array_intersect(other_stock, "stock"), 0))
    )
    lookups_by_type = {
        False: returns.withColumn("stock", top_stock),
        True: overlapping_baskets,
    }
    shared_stock = array_intersect("basket", "stock")
    lookups = union_with_label("whole_basket", lookups_by_type).select(
        *_POOL_KEY,
        "id",
        "opens",
        "at",
        size(shared_stock).cast("bigint").alias("shared"),
        (col("whole_basket") & arrays_overlap(top_stock, "stock")).alias("counted"),
    )
    pools = union_with_label(
        "whole_basket", {False: sales_by_stock, True: sales_by_basket}
    )
    return _count_sales_in_period(lookups, pools.select(*_POOL_KEY, "id", "at")).select(
        col("id").alias("return_id"),
        "shared",
        "latest.*",
        when(col("counted"), 0).otherwise(col("sales")).alias("candidates"),
    )


def _count_sales_in_period(lookups: DataFrame, pools: DataFrame) -> DataFrame:
    """Count pool ``sales`` from ``opens`` to ``at`` and find the ``latest`` for each lookup.

    Lookups with no sales in the period are dropped.
    """
    events = {
        _PERIOD_OPENS: lookups.withColumn("at", col("opens")),
        _SALE: pools,
        _PERIOD_CLOSES: lookups,
    }
    is_sale_event = col("event") == _SALE
    timeline = with_running_aggregates(
        union_with_label("event", events).drop("opens"),
        by=_POOL_KEY,
        order=["at", "event", "id"],
        sales=running_sum(is_sale_event.cast("int")),
        latest=running_max(
            when(is_sale_event, struct("at", col("id").alias("sale_id")))
        ),
    )
    return (
        timeline.filter(~is_sale_event)
        .groupBy("id", *_POOL_KEY, "shared", "counted")
        .agg(
            (F.max("sales") - F.min("sales")).alias("sales"),
            F.max("latest").alias("latest"),
        )
        .filter(col("sales") > 0)
    )


def _match_cold_keys(cold_lines: DataFrame, baskets: DataFrame) -> DataFrame:
    """Join returns to sales on cold keys, without recounting pairs that also share a hot key."""
    sale_lines = cold_lines.filter("sold").select(
        *_CUSTOMER_STOCK_KEY, col("id").alias("sale_id"), "at"
    )
    return_lines = cold_lines.filter(~col("sold")).select(
        *_CUSTOMER_STOCK_KEY,
        col("id").alias("return_id"),
        "opens",
        col("at").alias("closes"),
    )
    order_baskets = baskets.select("id", "basket")
    shared_hot_count = null_as_zero(array_size(array_intersect("brought", "taken")))
    return (
        return_lines.join(sale_lines, _CUSTOMER_STOCK_KEY)
        .filter(col("at").between(col("opens"), col("closes")))
        .groupBy("return_id", "sale_id", "at")
        .count()
        .join(order_baskets.toDF("return_id", "brought"), "return_id", "left")
        .join(order_baskets.toDF("sale_id", "taken"), "sale_id", "left")
        .select(
            "return_id",
            (col("count") + shared_hot_count).alias("shared"),
            "at",
            "sale_id",
            (shared_hot_count == 0).cast("bigint").alias("candidates"),
        )
    )
