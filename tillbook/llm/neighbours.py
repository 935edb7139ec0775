"""Approximate nearest neighbours by inner product, using NN-descent and greedy graph search.

NN-descent (Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction for generic
similarity measures", 2011) refines a k-NN graph by comparing each node's neighbours pairwise and
keeping closer matches. Beam search then expands a query's best nodes until the beam converges.

Both iterate the same join: nodes or queries are partitioned into blocks, and each block receives
one copy of every vector it requests. Each task holds at most one block's data, and every
iteration is materialised to the shared folder.

Recall at a fixed beam width drops as the graph grows. ``find_neighbours`` therefore measures
recall, widens the beam as needed, and falls back to exact search when that is cheaper.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_repeat,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    desc,
    exists,
    explode,
    forall,
    get,
    inline,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillbook.llm.arrays import (
    to_list_array,
    flatten_lists,
    parent_indices,
    positions_in_runs,
    run_start_mask,
)
from tillbook.llm.frames import workspace
from tillbook.llm.routing import (
    block_column,
    compute_block_ids,
    route_nodes,
    pack_messages,
    message_schema,
    unpack_messages,
)
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import materialise

_CANDIDATES_SCHEMA = message_schema(
    "struct<node: long, found: array<long>, scores: array<double>>"
)
_INIT_ROUNDS = 3
_ENTRY_NODES = 8
_STANDARD_ERRORS = 3
_SCORES_PER_BATCH = 2**21


@dataclass(frozen=True)
class NNDescentConfig:
    """Configuration for NN-descent graph construction.

    Each node keeps ``degree`` neighbours, initialised from a few random groups of about
    ``first_group`` nodes. Iteration stops when the fraction of new edges drops to ``settled``, or
    after ``max_passes``. Each block receives at most about ``block_bytes`` of vectors.
    """

    degree: int = 40
    first_group: int = 256
    settled: float = 0.1
    max_passes: int = 20
    block_bytes: int = 96 * 2**20


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialised ``nodes`` (node, vector), ``members`` (node, id) and ``edges`` (node, adjacent).

    Each node is a distinct vector, identified by its smallest member id.
    """

    nodes: DataFrame
    members: DataFrame
    edges: DataFrame
    width: int
    settings: NNDescentConfig


def build_graph(
    df: DataFrame,
    config: NNDescentConfig = NNDescentConfig(),
    *,
    key: str = "vec_id",
    vector: str = "embedding",
) -> NeighbourGraph:
    """Build a k-NN graph over all valid vectors, identified by the integer ``key`` column.

    Rows are dropped if the key is null, or if the vector is null, empty, all zeros or contains
    null or non-finite values. Rows are deduplicated by key, keeping the smallest vector. Shorter
    vectors are treated as zero-padded.
    """
    with workspace(df.sparkSession, "descent") as scratch:
        valid_df = scratch.store(_filter_valid_vectors(df, key, vector), "usable")
        nodes = valid_df.groupBy("hash", "vector").agg(F.min("id").alias("node"))
        nodes = materialise(nodes, "nodes")
        members = skew_join(valid_df, nodes, ["hash", "vector"]).select("node", "id")
        max_width = coalesce(F.max(size("vector")), lit(1))
        num_nodes, width = nodes.agg(count("*"), max_width).first()
        num_blocks = _block_count(num_nodes * 2 * config.degree, width, config)

        candidates = _initial_candidates(nodes, num_nodes, num_blocks, width, config)
        graph = _merge_candidates(
            _init_neighbour_lists(nodes), candidates, num_blocks, config
        )
        graph = scratch.store(graph, "graph")
        for iteration in range(config.max_passes):
            if _count_new_entries(graph) <= config.settled * config.degree * num_nodes:
                break
            candidates = _generate_candidates(
                graph, num_blocks, width, config, seed=iteration
            )
            graph = scratch.store(
                _merge_candidates(graph, candidates, num_blocks, config), "graph"
            )

        edges = _add_reverse_edges(graph, [desc("scores"), col("node")], config.degree)
        edges = edges.groupBy("owner").agg(collect_set("node")).toDF("node", "adjacent")
        materialised = materialise(members, "members"), materialise(edges, "edges")
        return NeighbourGraph(nodes, *materialised, width, config)


def find_neighbours(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 128,
    skip_own_id: bool = True,
    min_recall: float = 0.9,
    sample: int = 256,
    exact_from: float = 0.01,
) -> DataFrame:
    """Run ``search_graph`` with the beam tuned to reach ``min_recall`` at any graph size.

    The beam width is doubled until recall on a hash-based ``sample`` of the queries exceeds
    ``min_recall`` by three standard errors. Shuffling vectors to a beam costs far more than
    scoring them, so this falls back to ``search_exact`` once a wider beam would visit at least
    the fraction ``exact_from`` of all vectors.
    """
    options = {"key": key, "vector": vector, "skip_own_id": skip_own_id}
    max_beam = exact_from * graph.nodes.count() / (2 * graph.settings.degree)
    with workspace(queries.sparkSession, "trial") as scratch:
        sample_df = (
            _filter_valid_vectors(queries, key, vector)
            .orderBy(xxhash64("id"))
            .limit(sample)
        )
        sample_df = scratch.store(
            sample_df.select("id", "vector").toDF(key, vector), "queries"
        )
        sampled_all = sample_df.count() < sample
        while True:
            results = search_graph(graph, sample_df, k, beam=beam, **options)
            recall = measure_recall(
                graph, sample_df, results, k, sample=sample, **options
            )
            if recall is not None:
                # Per-query recall lies in [0, 1], so the Bernoulli variance is an upper bound.
                std_error = (
                    0 if sampled_all else np.sqrt(recall * (1 - recall) / sample)
                )
                if recall - _STANDARD_ERRORS * std_error >= min_recall:
                    break
            beam = 2 * max(beam, k + 1)
            if beam >= max_beam:
                return search_exact(graph, queries, k, **options)
    return (
        results
        if sampled_all
        else search_graph(graph, queries, k, beam=beam, **options)
    )


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    beam: int = 128,
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query using beam search.

    The output columns are ``query_id``, ``rank`` (1-based), ``key`` and ``score``. Each query keeps
    its top ``beam`` nodes until all have been expanded; a wider beam improves recall. The score is
    the double-precision inner product, with ties broken by the smaller key. Invalid queries (see
    ``build_graph``) produce no rows, and an empty graph produces an empty result.
    """
    beam = max(beam, k + 1)
    with workspace(queries.sparkSession, "search") as scratch:
        state = scratch.store(
            _init_beams(graph, _filter_valid_vectors(queries, key, vector)), "beams"
        )
        num_vectors = state.count() * beam * 2 * graph.settings.degree
        num_blocks = _block_count(num_vectors, graph.width, graph.settings)
        while _count_new_entries(state):
            state = scratch.store(
                _expand_beams(state, graph, num_blocks, beam), "beams"
            )
        return materialise(
            _rerank_results(state, graph, k, key, skip_own_id), "neighbours"
        )


def search_exact(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
) -> DataFrame:
    """Return the exact ``k`` nearest neighbours, with the same schema as ``search_graph``.

    Every query block is scored against every node block. Total work is O(queries * nodes), while
    memory per task is independent of both.
    """
    # Each task holds two blocks in double precision, plus the query block's neighbour lists.
    config = replace(
        graph.settings, degree=k + 1, block_bytes=graph.settings.block_bytes // 8
    )
    width = graph.width
    with workspace(queries.sparkSession, "exact") as scratch:
        valid_queries = _filter_valid_vectors(queries, key, vector).withColumnRenamed(
            "id", "node"
        )
        valid_queries = scratch.store(valid_queries, "queries")
        num_query_blocks = _block_count(
            valid_queries.count(), width + 4 * config.degree, config
        )
        num_node_blocks = _block_count(graph.nodes.count(), width, config)

        def search_block_pair(query_block: pa.Table, node_block: pa.Table) -> pa.Table:
            return _pack_candidates(
                *_find_nearest(query_block, node_block, width, k + 1), num_query_blocks
            )

        query_groups = _replicate_nodes(
            valid_queries, num_query_blocks, num_node_blocks
        ).groupBy("block", "copy")
        node_groups = _replicate_nodes(
            graph.nodes, num_node_blocks, num_query_blocks
        ).groupBy("copy", "block")
        candidates = query_groups.cogroup(node_groups).applyInArrow(
            search_block_pair, _CANDIDATES_SCHEMA
        )
        state = _merge_candidates(
            _init_neighbour_lists(valid_queries), candidates, num_query_blocks, config
        )
        state = scratch.store(state, "nearest")
        return materialise(
            _rerank_results(state, graph, k, key, skip_own_id), "neighbours"
        )


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    found: DataFrame,
    k: int = 20,
    *,
    key: str = "vec_id",
    vector: str = "embedding",
    skip_own_id: bool = True,
    sample: int = 256,
) -> float | None:
    """Return recall@k for the results in ``found``, or None if there are no true neighbours.

    Ground truth comes from scoring a hash-based sample of at most ``sample`` queries against every
    vector. Recall drops as the graph grows, so use this to tune ``beam``.
    """
    query_sample = (
        _filter_valid_vectors(queries, key, vector)
        .orderBy(xxhash64("id"))
        .limit(sample)
        .toArrow()
    )
    query_ids = query_sample["id"].to_numpy()
    width = graph.width
    query_vectors = _to_matrix(query_sample["vector"], width).astype(float)

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("node")
            scores = query_vectors @ _to_matrix(batch["vector"], width).T
            top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
            nodes = batch["node"].take(top_idx.ravel())
            scores = np.take_along_axis(scores, top_idx, 1)
            columns = [query_ids.repeat(top_idx.shape[1]), nodes, scores.ravel()]
            yield pa.record_batch(columns, ["query_id", "node", "score"])

    scored_df = graph.nodes.mapInArrow(
        search_batches, "query_id long, node long, score double"
    )
    ground_truth = _select_top_k(
        scored_df.join(_smallest_member_ids(graph, k), "node"), k, key, skip_own_id
    )
    hits = found.select("query_id", key, lit(1).alias("hit"))
    return (
        ground_truth.join(hits, ["query_id", key], "left")
        .agg(avg(zeroifnull("hit")))
        .first()[0]
    )


def _filter_valid_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return (
        df.filter(col(key).isNotNull() & is_finite & exists(vector, lambda x: x != 0))
        .select(col(key).cast("long").alias("id"), col(vector).alias("vector"))
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
        .withColumn("hash", xxhash64("vector"))
    )


def _block_count(num_vectors: int, width: int, config: NNDescentConfig) -> int:
    return num_vectors * (4 * width + 32) // config.block_bytes + 1


def _init_neighbour_lists(nodes: DataFrame) -> DataFrame:
    """Add empty neighbour lists: ``found`` is ordered best first, ``fresh`` flags new entries."""
    element_types = {"found": "long", "scores": "double", "fresh": "boolean"}
    empty_arrays = [
        array().cast(f"array<{dtype}>").alias(name)
        for name, dtype in element_types.items()
    ]
    return nodes.select("node", "vector", *empty_arrays)


def _count_new_entries(neighbour_lists: DataFrame) -> int:
    return (
        neighbour_lists.select(explode("fresh").alias("fresh")).filter("fresh").count()
    )


def _explode_neighbours(neighbour_lists: DataFrame) -> DataFrame:
    """Explode neighbour lists into one row per edge from ``owner`` to ``node``."""
    entries = inline(arrays_zip("found", "scores", "fresh"))
    return neighbour_lists.select("node", entries).toDF(
        "owner", "node", "scores", "fresh"
    )


def _add_reverse_edges(
    graph: DataFrame, order_by: list[Column], degree: int
) -> DataFrame:
    """Return each node's outgoing edges plus up to ``degree`` reversed incoming edges."""
    forward_edges = _explode_neighbours(graph)
    rank = row_number().over(Window.partitionBy("owner").orderBy(*order_by))
    reverse_edges = forward_edges.toDF("node", "owner", "scores", "fresh").withColumn(
        "place", rank
    )
    return forward_edges.unionByName(
        reverse_edges.filter(col("place") <= degree).drop("place")
    )


def _initial_candidates(
    nodes: DataFrame,
    num_nodes: int,
    num_blocks: int,
    width: int,
    config: NNDescentConfig,
) -> DataFrame:
    num_groups = max(num_nodes // config.first_group, 1)
    group_ids = [
        pmod(xxhash64("node", lit(round_idx)), lit(num_groups)) + round_idx * num_groups
        for round_idx in range(_INIT_ROUNDS)
    ]

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("node")
        ids = group["node"].to_numpy()
        vectors = _to_matrix(group["vector"], width).astype(float)
        scores = vectors @ vectors.T
        np.fill_diagonal(scores, -np.inf)
        top_idx = np.argsort(-scores, axis=1)[:, : min(config.degree, len(ids) - 1)]
        src = np.arange(len(ids)).repeat(top_idx.shape[1])
        dst = top_idx.ravel()
        return _pack_candidates(ids[src], ids[dst], scores[src, dst], num_blocks)

    grouped_df = nodes.select(
        "node", "vector", explode(array(*group_ids)).alias("group")
    )
    return grouped_df.groupBy("group").applyInArrow(search_group, _CANDIDATES_SCHEMA)


def _generate_candidates(
    graph: DataFrame, num_blocks: int, width: int, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Find each node's two-hop neighbours that score higher than its worst current neighbour."""
    sampling_order = [desc("fresh"), xxhash64("node", "owner", lit(seed))]
    threshold = coalesce(get("scores", config.degree - 1), lit(-np.inf)).alias("floor")
    messages = route_nodes(
        _add_reverse_edges(graph, sampling_order, config.degree),
        graph.select("node", "vector", threshold),
        num_blocks,
        new_to=when(col("fresh"), col("owner")),
        known_to=when(~col("fresh"), col("owner")),
    )

    def run_local_joins(block_messages: pa.Table) -> pa.Table:
        return _pack_candidates(
            *_local_joins(unpack_messages(block_messages), width, config.degree),
            num_blocks,
        )

    return messages.groupBy("block").applyInArrow(run_local_joins, _CANDIDATES_SCHEMA)


def _local_joins(block: pa.Table, width: int, degree: int) -> tuple[np.ndarray, ...]:
    """Score the new neighbours of each source node in a block against all its other neighbours."""
    ids = block["node"].to_numpy()
    thresholds = block["floor"].to_numpy()
    vectors = _to_matrix(block["vector"], width)
    old_rows_by_src = _rows_by_owner(block["known_to"])
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    num_buffered = 0
    buffer_limit = 2**20
    for src_id, new_rows in _rows_by_owner(block["new_to"]).items():
        all_rows = np.append(new_rows, old_rows_by_src.get(src_id, new_rows[:0]))
        neighbour_vectors = vectors[all_rows].astype(float)
        scores = neighbour_vectors[: len(new_rows)] @ neighbour_vectors.T
        row, column = np.nonzero(scores > thresholds[new_rows, None])
        candidates.append((new_rows[row], all_rows[column], scores[row, column]))
        row, column = np.nonzero(
            scores[:, len(new_rows) :] > thresholds[all_rows[len(new_rows) :]]
        )
        candidates.append(
            (
                all_rows[len(new_rows) + column],
                new_rows[row],
                scores[row, len(new_rows) + column],
            )
        )
        num_buffered += len(candidates[-1][0]) + len(candidates[-2][0])
        if num_buffered > buffer_limit:
            candidates = [_top_neighbours(candidates, degree)]
            num_buffered = len(candidates[0][0])
            buffer_limit = max(buffer_limit, 2 * num_buffered)
    src, dst, scores = _top_neighbours(candidates, degree)
    return ids[src], ids[dst], scores


def _pack_candidates(
    nodes: np.ndarray, found: np.ndarray, scores: np.ndarray, num_blocks: int
) -> pa.Table:
    """Pack candidates into messages for each node's block. The input must be grouped by node."""
    order = np.argsort(compute_block_ids(nodes, num_blocks), kind="stable")
    run_starts = np.flatnonzero(run_start_mask(nodes[order]))
    nodes = nodes[order[run_starts]]
    offsets = np.append(run_starts, len(order))
    columns = {
        "found": to_list_array(offsets, found[order]),
        "scores": to_list_array(offsets, scores[order]),
    }
    return pa.table(
        pack_messages(compute_block_ids(nodes, num_blocks), {"node": nodes, **columns})
    )


def _top_neighbours(
    found: list[tuple[np.ndarray, ...]], degree: int
) -> tuple[np.ndarray, ...]:
    src, dst, scores = map(np.concatenate, zip(*found))
    non_self_idx = np.flatnonzero(src != dst)
    top_idx = non_self_idx[
        _best(src[non_self_idx], dst[non_self_idx], scores[non_self_idx], degree)
    ]
    return src[top_idx], dst[top_idx], scores[top_idx]


def _merge_candidates(
    graph: DataFrame, candidates: DataFrame, num_blocks: int, config: NNDescentConfig
) -> DataFrame:
    def merge_block(neighbour_lists: pa.Table, block_candidates: pa.Table) -> pa.Table:
        offsets, dst = flatten_lists(block_candidates["found"])
        src = block_candidates["node"].to_numpy().repeat(np.diff(offsets))
        scores = flatten_lists(block_candidates["scores"])[1].to_numpy()
        return _update_neighbour_lists(
            neighbour_lists, src, dst.to_numpy(), scores, config.degree
        )

    return _update_by_block(graph, candidates, num_blocks, merge_block)


def _update_by_block(
    neighbour_lists: DataFrame,
    messages: DataFrame,
    num_blocks: int,
    update_fn: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Cogroup neighbour lists and messages by block and apply ``update_fn`` to each block."""
    grouped_lists = neighbour_lists.withColumn(
        "block", block_column("node", num_blocks)
    ).groupBy("block")
    return grouped_lists.cogroup(messages.groupBy("block")).applyInArrow(
        lambda block, incoming: update_fn(block, unpack_messages(incoming)),
        neighbour_lists.schema.simpleString(),
    )


def _update_neighbour_lists(
    neighbour_lists: pa.Table,
    src: np.ndarray,
    found: np.ndarray,
    scores: np.ndarray,
    limit: int,
) -> pa.Table:
    """Merge candidates with scored entries, keep the top ``limit`` and flag additions ``fresh``."""
    neighbour_lists = neighbour_lists.sort_by("node")
    offsets, existing_ids = flatten_lists(neighbour_lists["found"])
    existing_scores = flatten_lists(neighbour_lists["scores"])[1].to_numpy(
        zero_copy_only=False
    )
    is_scored = ~np.isnan(existing_scores)
    rows = np.append(
        parent_indices(offsets)[is_scored],
        np.searchsorted(neighbour_lists["node"].to_numpy(), src),
    )
    found = np.append(existing_ids.to_numpy()[is_scored], found)
    scores = np.append(existing_scores[is_scored], scores)
    top_idx = _best(rows, found, scores, limit)
    offsets = np.searchsorted(rows[top_idx], np.arange(len(neighbour_lists) + 1))
    entries = {
        "found": found[top_idx],
        "scores": scores[top_idx],
        "fresh": top_idx >= is_scored.sum(),
    }
    columns = {name: to_list_array(offsets, values) for name, values in entries.items()}
    return pa.table(
        {
            "node": neighbour_lists["node"],
            "vector": neighbour_lists["vector"],
            **columns,
        }
    )


def _best(
    src: np.ndarray, found: np.ndarray, scores: np.ndarray, limit: int
) -> np.ndarray:
    """Return the indices of each source node's top ``limit`` entries, by descending score.

    Entries are deduplicated, keeping the first occurrence.
    """
    unique_ids, codes = np.unique(found, return_inverse=True)
    first_idx = np.unique(src * len(unique_ids) + codes, return_index=True)[1]
    unique_scores, ranks = np.unique(-scores[first_idx], return_inverse=True)
    order = first_idx[
        np.argsort(src[first_idx] * len(unique_scores) + ranks, kind="stable")
    ]
    return order[positions_in_runs(src[order]) < limit]


def _init_beams(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Seed each beam with unscored nodes: fixed entry nodes and any exact match for the query."""
    entry_nodes = (
        graph.nodes.select("node")
        .orderBy(xxhash64("node"))
        .limit(_ENTRY_NODES)
        .collect()
    )
    start_nodes = array_compact(array("node", *(lit(row.node) for row in entry_nodes)))
    return skew_join(queries, graph.nodes, ["hash", "vector"], "left").select(
        col("id").alias("node"),
        "vector",
        start_nodes.alias("found"),
        array_repeat(lit(np.nan), size(start_nodes)).alias("scores"),
        array_repeat(lit(True), size(start_nodes)).alias("fresh"),
    )


def _expand_beams(
    state: DataFrame, graph: NeighbourGraph, num_blocks: int, beam: int
) -> DataFrame:
    """Run one beam search step, expanding every node flagged ``fresh``."""
    unscored = when(isnan("scores"), array("node")).otherwise(array())
    requests = (
        _explode_neighbours(state)
        .filter("fresh")
        .join(graph.edges, "node", "left")
        .select("owner", explode(concat(unscored, coalesce("adjacent", array()))))
        .toDF("owner", "node")
    )
    messages = route_nodes(
        requests, graph.nodes.drop("hash"), num_blocks, wanted_by=col("owner")
    )
    return _update_by_block(
        state,
        messages,
        num_blocks,
        partial(_expand_block_beams, width=graph.width, beam=beam),
    )


def _expand_block_beams(
    beams: pa.Table, block: pa.Table, width: int, beam: int
) -> pa.Table:
    ids = block["node"].to_numpy()
    vectors = _to_matrix(block["vector"], width)
    query_vectors = dict(
        zip(beams["node"].to_pylist(), _to_matrix(beams["vector"], width).astype(float))
    )
    candidates = [(ids[:0], ids[:0], np.empty(0))]
    for query_id, rows in _rows_by_owner(block["wanted_by"]).items():
        scores = np.nan_to_num(
            vectors[rows].astype(float) @ query_vectors[query_id], nan=-np.inf
        )
        top_idx = np.argsort(-scores, kind="stable")[:beam]
        candidates.append(
            (np.full(len(top_idx), query_id), ids[rows[top_idx]], scores[top_idx])
        )
    return _update_neighbour_lists(beams, *map(np.concatenate, zip(*candidates)), beam)


def _replicate_nodes(nodes: DataFrame, num_blocks: int, num_copies: int) -> DataFrame:
    """Assign each node a ``block`` and replicate it ``num_copies`` times, indexed by ``copy``."""
    copy_idx = explode(sequence(lit(0).cast("long"), lit(num_copies - 1))).alias("copy")
    return nodes.select("node", "vector", block_column("node", num_blocks), copy_idx)


def _find_nearest(
    queries: pa.Table, nodes: pa.Table, width: int, limit: int
) -> tuple[np.ndarray, ...]:
    """Return each query's top ``limit`` nodes as arrays of query ids, node ids and scores."""
    query_ids = queries["node"].to_numpy()
    node_ids = nodes["node"].to_numpy()
    query_vectors, node_vectors = (
        _to_matrix(table["vector"], width).astype(float) for table in (queries, nodes)
    )
    candidates = [(query_ids[:0], node_ids[:0], np.empty(0))]
    if not len(node_ids):
        return candidates[0]
    batch_size = _SCORES_PER_BATCH // len(node_ids) + 1
    kth = max(len(node_ids) - limit, 0)
    for start in range(0, len(query_ids), batch_size):
        scores = query_vectors[start : start + batch_size] @ node_vectors.T
        scores[np.isnan(scores)] = -np.inf
        thresholds = np.partition(scores, kth, axis=1)[:, kth, None]
        row, column = np.divmod(np.flatnonzero(scores >= thresholds), len(node_ids))
        top_idx = _best(row, node_ids[column], scores[row, column], limit)
        row, column = row[top_idx], column[top_idx]
        candidates.append(
            (query_ids[start + row], node_ids[column], scores[row, column])
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def _rerank_results(
    state: DataFrame, graph: NeighbourGraph, k: int, key: str, skip_own_id: bool
) -> DataFrame:
    """Compute exact scores for each beam's best nodes and return their top ``k`` members."""
    products = zip_with(
        "query", "vector", lambda a, b: a.cast("double") * b.cast("double")
    )
    score = aggregate(array_compact(products), lit(0.0), lambda acc, x: acc + x)
    candidates = state.select("node", "vector", explode(F.slice("found", 1, k + 1)))
    nodes = _smallest_member_ids(graph, k).join(graph.nodes, "node")
    joined_df = skew_join(candidates.toDF("query_id", "query", "node"), nodes, "node")
    return _select_top_k(joined_df.withColumn("score", score), k, key, skip_own_id)


def _smallest_member_ids(graph: NeighbourGraph, k: int) -> DataFrame:
    """Collect each node's k + 1 smallest ``ids``. These win ties, so no others reach the top k."""
    rank = row_number().over(Window.partitionBy("node").orderBy("id"))
    members = graph.members.withColumn("place", rank).filter(col("place") <= k + 1)
    return members.groupBy("node").agg(collect_list("id").alias("ids"))


def _select_top_k(
    scored_df: DataFrame, k: int, key: str, skip_own_id: bool
) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    return (
        scored_df.select("query_id", "score", explode("ids").alias("id"))
        .filter((col("id") != col("query_id")) | lit(not skip_own_id))
        .select("query_id", rank.alias("rank"), col("id").alias(key), "score")
        .filter(col("rank") <= k)
    )


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with ``width`` columns, truncating or zero-padding each row."""
    offsets, values = flatten_lists(vectors)
    if np.all(np.diff(offsets) == width):
        return values.to_numpy().reshape(-1, width)
    rows = parent_indices(offsets)
    columns = positions_in_runs(rows)
    matrix = np.zeros((len(vectors), width))
    in_bounds = columns < width
    matrix[rows[in_bounds], columns[in_bounds]] = values.to_numpy()[in_bounds]
    return matrix


def _rows_by_owner(owner_lists: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Build an inverted index from each owner id to the distinct rows that contain it."""
    offsets, owners = flatten_lists(owner_lists)
    owner_ids, codes = np.unique(owners.to_numpy(), return_inverse=True)
    pair_keys = np.sort(codes * len(offsets) + parent_indices(offsets))
    codes, rows = np.divmod(pair_keys[run_start_mask(pair_keys)], len(offsets))
    group_offsets = np.searchsorted(codes, np.arange(len(owner_ids) + 1))
    return {
        owner_id: rows[start:end]
        for owner_id, (start, end) in zip(owner_ids.tolist(), pairwise(group_offsets))
    }
