"""Frequent itemset mining with exact support counts.

Itemsets grow one item at a time, and only from itemsets already known to be frequent (Apriori).
Baskets stay in long format and are never collected into arrays.

Large baskets are not expanded into all their combinations. If an item's support in large baskets
is below the minimum, every frequent itemset containing it must occur in some small basket. Such
items are therefore deferred in large baskets: they generate no candidates there and are only
looked up to count candidates found elsewhere.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillbook.operators.joins import skew_join, union_by_name
from tillbook.sources.scratch import materialise

MAX_SMALL_BASKET_SIZE = 32


def frequent_itemsets(
    basket_items: DataFrame,
    min_support: int,
    max_size: int,
    block_size: int = MAX_SMALL_BASKET_SIZE,
) -> dict[int, DataFrame]:
    """Find itemsets of up to ``max_size`` items in at least ``min_support`` baskets, keyed by size.

    ``basket_items`` must have distinct, non-null rows of ``basket`` and ``item``. Itemsets of size
    n have the columns ``item_1`` to ``item_n``, not sorted by value, and the count ``baskets``.
    The empty itemset, of size 0, counts all baskets. Baskets with more than ``block_size`` items
    are treated as large; this affects only performance.
    """
    sizes = basket_items.groupBy("basket").agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    basket_items = materialise(skew_join(basket_items, sizes, "basket"), "baskets")
    is_large = col("blocks") > 1
    items = materialise(
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"), count_if(is_large).alias("large_baskets"))
        .filter(col("baskets") >= min_support),
        "items",
    )
    frequent = {
        0: basket_items.agg(count_distinct("basket").alias("baskets")),
        1: items.select(col("item").alias("item_1"), "baskets"),
    }
    singletons = basket_items.join(items, "item").withColumnRenamed("item", "item_1")
    is_deferred = is_large & (col("large_baskets") < min_support)
    deferred = singletons.filter(is_deferred)
    occurrences = singletons.filter(~is_deferred)
    large_baskets = basket_items.filter(is_large)
    for size in range(2, max_size + 1):
        candidates = _extend_itemsets(occurrences, size)
        frequent[size] = _count_frequent_candidates(
            candidates, size, deferred, large_baskets, min_support
        )
        if size < max_size:
            frequent_candidates = skew_join(
                candidates, frequent[size], _item_columns(size), "semi"
            )
            occurrences = materialise(frequent_candidates, "occurrences")
    return frequent


def _item_columns(size: int) -> list[str]:
    return [f"item_{i}" for i in range(1, size + 1)]


def _extend_itemsets(occurrences: DataFrame, size: int) -> DataFrame:
    """Generate candidates by self-joining a basket's itemsets that differ only in their last item.

    Items are ordered by ascending frequency, so that a common item is never the shared prefix of
    many itemsets. The sort columns ``large_baskets`` and ``baskets`` describe the last item.
    """
    *prefix_cols, last_col, new_col = _item_columns(size)
    join_keys = ["basket", *prefix_cols]
    sort_key = struct("large_baskets", "baskets", col(last_col).alias("item"))
    itemsets = occurrences.withColumn("rarity", sort_key)
    extensions = occurrences.select(*join_keys, "blocks", sort_key.alias("tip"))
    if size == 2:
        # Salt the join key so that the shuffle spreads a large basket's remaining items over tasks.
        join_keys.append("block")
        itemsets = itemsets.withColumns(
            {
                "block": pmod(xxhash64(last_col), "blocks"),
                "first_in_large": col("large_baskets"),
            }
        )
        all_blocks = explode(sequence(lit(0), col("blocks") - 1))
        extensions = extensions.withColumn("block", all_blocks).hint("merge")
    return (
        itemsets.join(extensions.drop("blocks"), join_keys)
        .filter(col("rarity") < col("tip"))
        .select(
            "basket",
            "blocks",
            "first_in_large",
            *prefix_cols,
            last_col,
            col("tip.item").alias(new_col),
            "tip.large_baskets",
            "tip.baskets",
        )
    )


def _count_frequent_candidates(
    candidates: DataFrame,
    size: int,
    deferred: DataFrame,
    large_baskets: DataFrame,
    min_support: int,
) -> DataFrame:
    """Return candidates that meet ``min_support``, including deferred large-basket occurrences.

    If any item of an itemset was deferred then so was its first, the rarest in large baskets.
    """
    item_cols = _item_columns(size)
    large_support = col("first_in_large")
    max_uncounted = when(large_support < min_support, large_support).otherwise(0)
    viable_candidates = materialise(
        candidates.groupBy(*item_cols, "first_in_large")
        .count()
        .filter(col("count") + max_uncounted >= min_support)
        .select(*item_cols, "count"),
        "hopeful",
    )
    uncounted = viable_candidates.join(deferred.select("item_1", "basket"), "item_1")
    for item_col in item_cols[1:]:
        basket_items = large_baskets.select("basket", col("item").alias(item_col))
        uncounted = uncounted.join(basket_items, ["basket", item_col], "semi")
    return (
        union_by_name(
            [viable_candidates, uncounted.select(*item_cols, lit(1).alias("count"))]
        )
        .groupBy(*item_cols)
        .agg(F.sum("count").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
