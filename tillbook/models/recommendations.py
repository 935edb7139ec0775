"""Part recommendations based on families (clusters) of parts bought by the same customers.

Families are found by label propagation on the bipartite customer-part graph. Each iteration does
constant work per purchase and never generates purchase pairs, so a customer who has bought most
of the catalogue costs no more to process than many small customers.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    max_by,
    row_number,
    sequence,
    struct,
    to_date,
    xxhash64,
)

from tillbook.operators.joins import skew_join, union_by_name
from tillbook.operators.running import group_sum, position, with_running_aggregates
from tillbook.plans.selections import sold_lines
from tillbook.sources.scratch import materialise, without_leftovers
from tillbook.sources.tables import Sources

# Votes are divided by family size to this power, so labels don't collapse into the largest family.
_SIZE_DAMPING_FACTOR = 0.25

# Prior strength: global popularity has the same weight as this many of a customer's purchases.
_PRIOR_PURCHASES = 10


@without_leftovers
def recommend_parts(
    sources: Sources, cutoff: date, places: int = 10, passes: int = 4
) -> DataFrame:
    """Recommend the top unpurchased parts for each customer with a purchase before ``cutoff``.

    A part's score is its share of its family's buyers times the customer's purchase count in that
    family, plus a small global popularity term. The top-k result is exact: if a customer has bought
    n parts of a ranked list, their best unpurchased parts are among its first n + ``places``.
    """
    purchases = materialise(_purchases(sources, cutoff), "purchases")
    families = _assign_families(purchases, passes)
    parts = materialise(_rank_parts(purchases, families), "parts")
    labelled_purchases = skew_join(purchases, families, "part_id")
    popularity = _PRIOR_PURCHASES * col("buyers") / col("all_buyers")
    affinity = col("times") * col("buyers") / col("family_buyers")

    def generate_candidates(keys: list[str], rank_col: str, score: Column) -> DataFrame:
        counts = labelled_purchases.groupBy("customer_id", *keys).agg(
            count("*").alias("owned"), F.sum("times").alias("times")
        )
        ranks = counts.withColumn(
            rank_col, explode(sequence(lit(1), col("owned") + places))
        )
        return ranks.join(parts, [*keys, rank_col]).select(
            "customer_id", "part_id", score.alias("score")
        )

    candidates = [
        generate_candidates(["family"], "family_rank", affinity + popularity),
        generate_candidates([], "rank", popularity),
        purchases.select("customer_id", "part_id", lit(True).alias("bought")),
    ]
    rank_window = Window.partitionBy("customer_id").orderBy(desc("score"), "part_id")
    return (
        union_by_name(candidates)
        .groupBy("customer_id", "part_id")
        .agg(F.max("score").alias("score"), count("bought").alias("bought"))
        .filter(col("bought") == 0)
        .select("customer_id", row_number().over(rank_window).alias("place"), "part_id")
        .filter(col("place") <= places)
    )


def _purchases(sources: Sources, cutoff: date) -> DataFrame:
    """Return one row per customer and part, with the purchase count in ``times``."""
    return (
        sold_lines(sources)
        .filter(col("customer_id").isNotNull() & (to_date("invoice_date") < cutoff))
        .groupBy("customer_id", "part_id")
        .agg(count("*").alias("times"))
    )


def _assign_families(purchases: DataFrame, passes: int) -> DataFrame:
    """Assign each part a ``family`` by label propagation, starting from one family per part."""
    labels = purchases.select("part_id", col("part_id").alias("family")).distinct()
    for _ in range(passes):
        labels = _majority_family(
            skew_join(purchases, labels, "part_id"), "customer_id"
        )
        labels = _majority_family(
            skew_join(purchases, labels, "customer_id"), "part_id"
        )
    return labels


def _majority_family(labelled_purchases: DataFrame, key_col: str) -> DataFrame:
    """Select the family with the most purchases for each key, after damping by family size."""
    votes = labelled_purchases.groupBy(key_col, "family").agg(
        F.sum("times").alias("votes")
    )
    sizes = votes.groupBy("family").agg(F.sum("votes").alias("size"))
    sort_key = struct(
        col("votes") / F.pow("size", _SIZE_DAMPING_FACTOR), xxhash64("family")
    )
    grouped = skew_join(votes, sizes, "family").groupBy(key_col)
    return materialise(
        grouped.agg(max_by("family", sort_key).alias("family")), "families"
    )


def _rank_parts(purchases: DataFrame, families: DataFrame) -> DataFrame:
    parts = (
        purchases.groupBy("part_id")
        .agg(count("*").alias("buyers"))
        .join(families, "part_id")
    )
    order_by = [desc("buyers"), "part_id"]
    total = group_sum("buyers")
    parts = with_running_aggregates(
        parts, [], order_by, rank=position(), all_buyers=total
    )
    return with_running_aggregates(
        parts, ["family"], order_by, family_rank=position(), family_buyers=total
    )
