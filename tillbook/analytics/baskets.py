"""Market basket analysis. A basket is the set of distinct parts on a sale's lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_sort, col, greatest, least

from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import union_by_name
from tillbook.plans.selections import sold_lines
from tillbook.sources.tables import Sources


def _get_basket_items(sources: Sources) -> DataFrame:
    order_parts = sold_lines(sources).select("customer_order_id", "part_id")
    return order_parts.toDF("basket", "item").distinct()


def find_frequent_pairs(sources: Sources, min_baskets: int = 5) -> DataFrame:
    """Find pairs of parts that appear together in at least ``min_baskets`` baskets.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    itemsets = frequent_itemsets(_get_basket_items(sources), min_baskets, max_size=2)
    item_cols = ("item_1", "item_2")
    support_product = col("orders_a").cast("double") * col("orders_b")
    lift = col("together").cast("double") * itemsets[0].scalar() / support_product
    return (
        itemsets[2]
        .select(least(*item_cols), greatest(*item_cols), "baskets")
        .toDF("part_a", "part_b", "together")
        .join(itemsets[1].toDF("part_a", "orders_a"), "part_a")
        .join(itemsets[1].toDF("part_b", "orders_b"), "part_b")
        .select(
            "part_a", "part_b", "together", "orders_a", "orders_b", lift.alias("lift")
        )
    )


def find_frequent_kits(sources: Sources, min_baskets: int = 5) -> DataFrame:
    """Find sets of three or four parts in at least ``min_baskets`` baskets, with ids ascending."""
    itemsets = frequent_itemsets(_get_basket_items(sources), min_baskets, max_size=4)
    sorted_parts = array_sort(array("item_1", "item_2", "item_3", "item_4"))
    return (
        union_by_name([itemsets[3], itemsets[4]])
        .select(sorted_parts.alias("parts"), "baskets")
        .select(*(col("parts")[i].alias(f"part_{i + 1}") for i in range(4)), "baskets")
    )
