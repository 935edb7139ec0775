"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate documents with identical shingle sets into a single node.
2. Prefix filter: prune nodes that share too little of their extended prefix to have a match.
3. Sort the remaining nodes' shingles by document frequency and index each node's prefix in that
   order: rare shingles individually, frequent ones in combinations.
4. Verify candidate pairs (nodes that share a signature) against their full sets.

Shingles are compared by 64-bit hashes and sets by 128-bit hashes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from tillbook.llm.arrays import to_list_array, flatten_lists
from tillbook.llm.frames import (
    Workspace,
    broadcast_if_small,
    with_computed_columns,
    workspace,
)
from tillbook.llm.shingles import SimilarityConfig, shingle_sets, compute_signatures
from tillbook.operators.graphs import components
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import materialise

_FINGERPRINT_COLUMNS = ("high", "low")
_POSTING_COLUMNS = ("signature", "node", "size", "reach", "component")
_TEXT_CHUNK_BYTES = 2**21
_PROBE_GROWTH = 64
_CELL_SIDE = 512


def find_near_duplicate_groups(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id`` for each row of ``docs``.

    The component ID is the smallest key in the connected component. Pairs already known to be
    connected are skipped, so the cost of a large near-duplicate group is roughly linear in its size.

    Text that is null or has no words has no shingles and matches nothing. Repeated rows are treated
    as ordinary duplicates. Rows with a null key are matched but never supply the component ID.
    Other columns are ignored, and empty input returns an empty result.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch:
        index = _build_index(docs.select(key, text).toDF("id", "text"), rule, scratch)
        labelled_nodes = index.nodes.join(
            _find_components(index, rule, scratch), "node"
        )
        component_ids = labelled_nodes.groupBy("component").agg(
            F.min("first_id").alias("name")
        )
        node_components = skew_join(labelled_nodes, component_ids, "component").select(
            "node", "name"
        )
        groups = index.nodes.join(node_components, "node", "left").select(
            *_FINGERPRINT_COLUMNS, coalesce("name", "first_id").alias("name")
        )
        result = skew_join(
            index.documents, groups, _FINGERPRINT_COLUMNS, "left"
        ).select(
            col("id").alias(key),
            col("size").alias("n_shingles"),
            coalesce("name", "id").alias("component_id"),
        )
        return materialise(result, "groups")


def find_similar_pairs(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and a document-to-set mapping.

    A set is identified by its smallest key. Pairs have ``left`` < ``right``, ``intersection`` and
    ``union``; the mapping has ``key`` and ``set_id``, which is null for documents without words.
    The pair count can be quadratic in group size, so prefer ``find_near_duplicate_groups`` when
    only the groups are needed.
    """
    with workspace(docs.sparkSession, "jaccard") as scratch:
        index = _build_index(docs.select(key, text).toDF("id", "text"), rule, scratch)
        postings = scratch.store(_filter_active_postings(index.postings), "postings")
        similar_pairs = (
            _verified(
                _generate_candidate_pairs(postings, probes=col("members")),
                index.shared,
                rule,
            )
            .join(index.nodes.select("node", "first_id"), "node")
            .join(
                index.nodes.select("node", "first_id").toDF("other", "other_id"),
                "other",
            )
            .select(
                least("first_id", "other_id").alias("left"),
                greatest("first_id", "other_id").alias("right"),
                "intersection",
                "union",
            )
        )
        set_ids = index.nodes.select(
            *_FINGERPRINT_COLUMNS, col("first_id").alias("set_id")
        )
        members = skew_join(index.documents, set_ids, _FINGERPRINT_COLUMNS, "left")
        members = members.select(col("id").alias(key), "set_id")
        return materialise(similar_pairs, "links"), materialise(members, "members")


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityConfig = SimilarityConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Deduplicate each near-duplicate group to a single row with the smallest integer ``key``.

    Documents without words belong to no group and are kept, as are rows with a null key.
    """
    groups = find_near_duplicate_groups(docs, rule, key=key, text=text).toDF(
        "id", "size", "component"
    )
    duplicate_components = (
        groups.groupBy("component").count().filter("count > 1").select("component")
    )
    duplicates = (
        skew_join(groups, duplicate_components, "component")
        .select("id", "component")
        .distinct()
    )
    duplicates = materialise(duplicates, "duplicates")
    duplicate_ids = broadcast_if_small(duplicates.select(col("id").alias(key)))
    canonical_ids = broadcast_if_small(
        duplicates.filter("id = component").select(col("id").alias(key))
    )
    unique_docs = docs.join(duplicate_ids, docs[key] == duplicate_ids[key], "anti")
    return unique_docs.union(
        docs.join(
            canonical_ids, docs[key] == canonical_ids[key], "semi"
        ).dropDuplicates([key])
    )


@dataclass(frozen=True)
class _ShingleIndex:
    """Document fingerprints, distinct sets, and the shared shingles and postings of candidates."""

    documents: DataFrame
    nodes: DataFrame
    shared: DataFrame
    postings: DataFrame


def _build_index(
    texts: DataFrame, rule: SimilarityConfig, scratch: Workspace
) -> _ShingleIndex:
    texts = texts.withColumn("text_hash", xxhash64("text"))
    documents = scratch.store(_summarise_documents(texts, rule), "documents")
    nodes = scratch.store(_prefix_filter_nodes(documents), "nodes")
    documents = scratch.store(
        documents.select("id", *_FINGERPRINT_COLUMNS, "size"), "documents"
    )
    candidates = nodes.filter("suspect").select("node", "row_id", "text_hash")
    candidates = broadcast_if_small(candidates.toDF("node", "row_id", "row_hash"))
    join_condition = col("id").eqNullSafe(col("row_id")) & (
        col("text_hash") == col("row_hash")
    )
    candidate_sets = with_computed_columns(
        texts.join(candidates, join_condition),
        "text",
        "shingles array<long>",
        lambda chunk: [shingle_sets(chunk, rule.words)],
        _TEXT_CHUNK_BYTES,
    )
    candidate_sets = scratch.store(candidate_sets.select("node", "shingles"), "sets")
    shared = scratch.store(_find_shared_shingles(candidate_sets, nodes, rule), "sets")
    return _ShingleIndex(documents, nodes, shared, _build_postings(shared, rule))


def _summarise_documents(texts: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Compute each document's fingerprint, shingle count and extended prefix in hash order."""

    def summarise_chunk(chunk: pa.Array) -> tuple:
        sets = shingle_sets(chunk, rule.words)
        digests = np.frombuffer(b"".join(map(xxh3_128_digest, sets)), "<i8")
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths, min_overlaps = rule.screening(sizes)
        prefixes = [shingles[:length] for shingles, length in zip(sets, prefix_lengths)]
        return (
            digests[0::2],
            digests[1::2],
            sizes,
            prefix_lengths - min_overlaps,
            prefixes,
        )

    schema = "high long, low long, size long, most_own long, prefix array<long>"
    summaries = with_computed_columns(
        texts, "text", schema, summarise_chunk, _TEXT_CHUNK_BYTES
    )
    return summaries.drop("text").withColumn("row", monotonically_increasing_id())


def _prefix_filter_nodes(documents: DataFrame) -> DataFrame:
    """Return the distinct sets, flagging those with enough shared prefix shingles as ``suspect``."""
    unique_shingle_counts = (
        documents.select("high", explode("prefix").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("high").alias("high"), F.max("high").alias("last"))
        .filter("high = last")
        .groupBy("high")
        .agg(F.count("*").alias("own"))
    )
    nodes = (
        documents.filter("size > 0")
        .groupBy(*_FINGERPRINT_COLUMNS, "size", "most_own")
        .agg(
            F.min("row").alias("node"),
            F.min("id").alias("first_id"),
            min_by("id", "row").alias("row_id"),
            min_by("text_hash", "row").alias("text_hash"),
        )
    )
    is_candidate = coalesce("own", lit(0)) <= col("most_own")
    return (
        nodes.join(unique_shingle_counts, "high", "left")
        .withColumn("suspect", is_candidate)
        .drop("own", "most_own")
    )


def _find_shared_shingles(
    candidate_sets: DataFrame, nodes: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return each node's shared shingles, rarest first, dropping nodes with too few to match."""
    node_shingles = candidate_sets.select("node", explode("shingles").alias("shingle"))
    shingle_counts = (
        node_shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    return (
        skew_join(node_shingles, shingle_counts, "shingle")
        .groupBy("node")
        .agg(sort_array(collect_set(struct("holders", "shingle"))).alias("ordered"))
        .join(nodes.filter("suspect").select("node", "size"), "node")
        .filter(size("ordered") * lit(100).cast("long") >= col("size") * rule.percent)
        .select(
            "node",
            "size",
            col("ordered.shingle").alias("shingles"),
            size(F.filter("ordered.holders", lambda n: n <= rule.rare_limit)).alias(
                "rare"
            ),
        )
    )


def _build_postings(shared: DataFrame, rule: SimilarityConfig) -> DataFrame:
    def build_entries(sets: pa.StructArray) -> list[pa.Array]:
        offsets, shingles = flatten_lists(sets.field("shingles"))
        sizes = sets.field("size").to_numpy()
        rare_counts = sets.field("rare").to_numpy()
        set_indices, *fields = compute_signatures(
            sizes, offsets, shingles.to_numpy(), rare_counts, rule
        )
        entries = pa.StructArray.from_arrays(fields, ["signature", "reach"])
        return [
            to_list_array(
                np.searchsorted(set_indices, np.arange(len(sets) + 1)), entries
            )
        ]

    schema = "entries array<struct<signature: long, reach: long>>"
    signatures = with_computed_columns(
        shared, struct("size", "shingles", "rare"), schema, build_entries, 2**20
    )
    return signatures.select(
        "node", "size", col("node").alias("component"), inline("entries")
    )


def _find_components(
    index: _ShingleIndex, rule: SimilarityConfig, scratch: Workspace
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has shared shingles.

    In each signature bucket, members outside the largest component are compared with a few probe
    nodes, and matching components are merged. This resolves most buckets. For the rest, the probe
    count grows exponentially with each iteration until every member is a probe.
    """
    labels = index.shared.select("node", col("node").alias("component"))
    postings = scratch.store(index.postings, "postings")
    for iteration in count():
        postings = scratch.store(_filter_active_postings(postings), "postings")
        if postings.isEmpty():
            return labels
        probes = lit(_PROBE_GROWTH**iteration - 1)
        edges = _verified(
            _generate_candidate_pairs(postings, probes), index.shared, rule
        )
        component_map = components(
            edges.select("component", "other_component").toDF("node", "neighbour")
        )
        labels = scratch.store(_relabel_components(labels, component_map), "labels")
        postings = _relabel_components(
            postings.filter(~_is_bucket_exhausted(probes)).select(*_POSTING_COLUMNS),
            component_map,
        )


def _relabel_components(df: DataFrame, component_map: DataFrame) -> DataFrame:
    component_map = broadcast_if_small(component_map.toDF("component", "merged"))
    joined = skew_join(df, component_map, "component", "left")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _filter_active_postings(postings: DataFrame) -> DataFrame:
    """Return the postings that could still connect two components, with their bucket statistics.

    A bucket's ``pivot`` is the member of its largest (``main``) component with the highest
    ``reach``-to-``size`` ratio, i.e. the least unique content.
    """
    centrality = struct((col("reach") / col("size")).alias("slack"), "node")
    component_stats = postings.groupBy("signature", "component").agg(
        F.count("*").alias("members"),
        F.min("size").alias("smallest"),
        F.max("reach").alias("furthest"),
        F.max(centrality).alias("centre"),
    )
    largest_component = F.max(struct("members", "centre", "component"))
    bucket_stats = component_stats.groupBy("signature").agg(
        F.sum("members").alias("members"),
        (F.sum("members") - largest_component["members"]).alias("outsiders"),
        F.min("smallest").alias("smallest"),
        F.max("furthest").alias("furthest"),
        largest_component["component"].alias("main"),
        largest_component["centre"]["node"].alias("pivot"),
    )
    return (
        skew_join(postings, bucket_stats.filter("outsiders > 0"), "signature")
        .filter("reach >= smallest AND size <= furthest")
        .drop("smallest", "furthest")
    )


def _is_bucket_exhausted(probes: Column) -> Column:
    """Return whether an iteration with this many probes covers all of a bucket's candidate pairs."""
    return (col("members") <= probes) | (col("members") == 2)


def _generate_candidate_pairs(postings: DataFrame, probes: Column) -> DataFrame:
    """Return the distinct candidate pairs from all signature buckets.

    Each node outside a bucket's main component is paired with the pivot and about ``probes``
    sampled members. Both sides of the join are salted into a grid, which spreads large buckets
    across many tasks.
    """
    sample_value = pmod(xxhash64("node"), lit(2**52)) / 2**52
    grid_rows = ceil(col("outsiders") / _CELL_SIDE)
    grid_cols = floor(least("members", probes) / _CELL_SIDE) + 1

    def salt_postings(
        condition: Column,
        alias: str,
        hashed_axis: tuple[str, Column],
        replicated_axis: tuple[str, Column],
    ):
        return postings.filter(condition).select(
            "signature",
            struct("node", "component", "size", "reach").alias(alias),
            pmod(F.hash("node"), hashed_axis[1]).alias(hashed_axis[0]),
            explode(sequence(lit(0), replicated_axis[1] - 1)).alias(replicated_axis[0]),
        )

    is_probe = (col("node") == col("pivot")) | (sample_value * col("members") < probes)
    non_main_postings = salt_postings(
        col("component") != col("main"), "a", ("row", grid_rows), ("column", grid_cols)
    )
    probe_postings = salt_postings(
        is_probe, "b", ("column", grid_cols), ("row", grid_rows)
    )
    left = least("a", "b")
    right = greatest("a", "b")
    return (
        non_main_postings.join(probe_postings, ["signature", "row", "column"])
        .filter(
            "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        )
        .select(left["node"], left["component"], right["node"], right["component"])
        .toDF("node", "component", "other", "other_component")
        .distinct()
    )


def _verified(pairs: DataFrame, shared: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Return the pairs that meet the Jaccard similarity threshold.

    Only shared shingles are compared, as a shingle unique to one node can't be in an intersection.
    """
    sets = shared.select("node", "size", "shingles")
    return (
        pairs.join(sets, "node")
        .join(sets.toDF("other", "other_size", "other_shingles"), "other")
        .select(
            "*", explode(array(size(array_intersect("shingles", "other_shingles"))))
        )
        .withColumn("intersection", col("col").cast("long"))
        .withColumn("union", col("size") + col("other_size") - col("intersection"))
        .filter(100 * col("intersection") >= rule.percent * col("union"))
    )
