"""Root lookup and connected components in a logarithmic number of iterations.

Each iteration is checkpointed to the shared folder, which truncates lineage and means that
losing an executor reruns only its active tasks.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from tillbook.operators.joins import skew_join, union_by_name
from tillbook.sources.scratch import materialise, create_scratch_folder

_EDGE_COLUMNS = ("node", "neighbour")


def roots(edges: DataFrame) -> DataFrame:
    """Find each node's root by following ``node`` to ``parent`` edges, at most one per node.

    Returns ``node``, ``root`` and ``depth`` for every node that has a parent. Root and depth are
    null for nodes that are on a cycle or lead into one.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered. If any unresolved nodes lead to a root, the nearest resolves in
    the next iteration. Once an iteration resolves no nodes, only cycles remain.
    """
    initial = edges.select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        lit(False).alias("arrived"),
    )
    with create_scratch_folder(edges.sparkSession, "passes") as scratch:
        unresolved, resolved = scratch.store(initial, "start"), []
        for iteration in count():
            updated = scratch.store(
                _jump_pointers(unresolved, resolved), f"jump-{iteration}"
            )
            unresolved = updated.filter(~col("arrived"))
            resolved.append(updated.filter("arrived"))
            if resolved[-1].isEmpty() or unresolved.isEmpty():
                break
        rooted = union_by_name(resolved).select(
            "node", col("ancestor").alias("root"), "depth"
        )
        return materialise(union_by_name([rooted, unresolved.select("node")]), "roots")


def _jump_pointers(unresolved: DataFrame, resolved: list[DataFrame]) -> DataFrame:
    """Point each unresolved node to its ancestor's ancestor. A parentless ancestor is a root."""
    pointers = union_by_name([unresolved, *resolved]).toDF(
        "ancestor", "next", "further", "ends"
    )
    return unresolved.join(pointers, "ancestor", "left").select(
        "node",
        coalesce("next", "ancestor").alias("ancestor"),
        (col("depth") + coalesce("further", lit(0))).alias("depth"),
        coalesce("ends", lit(True)).alias("arrived"),
    )


def components(edges: DataFrame) -> DataFrame:
    """Find the connected components of undirected edges between ``node`` and ``neighbour``.

    Returns ``node`` and ``component``, which is an arbitrary representative node. Nodes whose only
    edge is a self-loop are excluded.

    Each iteration merges nodes with nearby ones chosen by a reseeded hash and keeps the edges
    between merged nodes. The graph shrinks by a constant factor regardless of topology (randomised
    contraction: Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    with create_scratch_folder(edges.sparkSession, "passes") as scratch:
        mappings = []
        for iteration in count():
            edges = scratch.store(_simplify_edges(edges), f"edges-{iteration}")
            if edges.isEmpty():
                break
            mappings.append(
                scratch.store(
                    _find_contraction_targets(edges, seed=iteration),
                    f"merges-{iteration}",
                )
            )
            edges = _contract_edges(edges, mappings[-1])
        labels = (mappings.pop() if mappings else edges).toDF("node", "component")
        for mapping in reversed(mappings):
            labels = mapping.join(
                labels.toDF("target", "component"), "target", "left"
            ).select("node", coalesce("component", "target").alias("component"))
        return materialise(labels, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edge direction and deduplicate."""
    return (
        edges.filter(col("node") != col("neighbour"))
        .select(
            least(*_EDGE_COLUMNS).alias("node"),
            greatest(*_EDGE_COLUMNS).alias("neighbour"),
        )
        .distinct()
    )


def _find_contraction_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's target in two hops, each to the lowest hash in the closed neighbourhood."""
    node_is_lower = xxhash64("node", lit(seed)) < xxhash64("neighbour", lit(seed))
    min_hash_node = when(node_is_lower, col("node")).otherwise(col("neighbour"))
    hops = (
        edges.select(
            explode(array(*_EDGE_COLUMNS)).alias("start"), min_hash_node.alias("via")
        )
        .groupBy(col("start").alias("node"))
        .agg(min_by("via", xxhash64("via", lit(seed))).alias("via"))
    )
    return skew_join(hops, hops.toDF("via", "target"), "via").select("node", "target")


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("node", "one_end"), "node")
        .join(mapping.toDF("neighbour", "other_end"), "neighbour")
        .select(col("one_end").alias("node"), col("other_end").alias("neighbour"))
    )
