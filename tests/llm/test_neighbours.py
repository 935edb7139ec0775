from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import with_conflicting_columns
from tests.support import make_df, values
from tillbook.llm.neighbours import (
    NNDescentConfig,
    build_graph,
    find_neighbours,
    measure_recall,
    search_exact,
    search_graph,
)
from tillbook.llm.queries import nearest_neighbours, read_table

VECTORS_SCHEMA = "vec_id long, embedding array<double>"
# Degree, group size and block size are small enough that good recall requires NN-Descent passes.
SPARSE_GRAPH_CONFIG = NNDescentConfig(degree=12, first_group=16, block_bytes=2**20)


def collect_neighbours(result_df):
    neighbours = defaultdict(list)
    for query_id, rank, neighbour_id, score in sorted(values(result_df)):
        neighbours[query_id].append((neighbour_id, score))
        assert rank == len(neighbours[query_id])
    return neighbours


def compute_recall(result_df, vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    neighbours = collect_neighbours(result_df)
    hits = 0
    assert neighbours.keys() == set(query_ids)
    for query_id in query_ids:
        ranked = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(1)))]
        assert len(neighbours[query_id]) == k
        assert neighbours[query_id] == sorted(
            neighbours[query_id], key=lambda pair: (-pair[1], pair[0])
        )
        for neighbour_id, score in neighbours[query_id]:
            assert neighbour_id != query_id
            assert (
                score
                == np.cumsum(np.multiply(vectors[query_id], vectors[neighbour_id]))[-1]
            )
        hits += len(
            {neighbour_id for neighbour_id, _ in neighbours[query_id]}
            & {*ranked[ranked != query_id][:k]}
        )
    return hits / (k * len(query_ids))


def test_real_embeddings_meet_recall_target(spark, data_dir):
    sf_dir = str(data_dir / "sf0.1")
    vectors = dict(
        values(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    )
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert (
        compute_recall(nearest_neighbours(spark, sf_dir), vectors, query_ids, 20) >= 0.9
    )


def test_nn_descent_finds_edges_missed_by_random_initialisation(spark):
    matrix = np.random.default_rng(0).normal(size=(1500, 8))
    matrix /= np.linalg.norm(matrix, axis=1)[:, None]
    true_neighbours = np.argsort(-matrix @ matrix.T)[:, 1:6]
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))

    def compute_edge_recall(config):
        edges = values(build_graph(vectors_df, config).edges)
        return np.mean(
            [np.isin(true_neighbours[node], adjacent) for node, adjacent in edges]
        )

    assert (
        compute_edge_recall(NNDescentConfig(degree=12, first_group=16, max_passes=0))
        < 0.1
    )
    assert compute_edge_recall(SPARSE_GRAPH_CONFIG) > 0.95


@pytest.mark.parametrize("jitter", [0, 1e-6])
def test_recall_with_varying_norms_and_one_third_duplicates(spark, jitter):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 8)) * rng.uniform(0.5, 2, (1500, 1))
    matrix[::3] = 1.5 + jitter * matrix[::3]
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    result_df = search_graph(
        build_graph(vectors_df), vectors_df.filter("vec_id % 20 = 0")
    )
    assert (
        compute_recall(result_df, dict(enumerate(matrix)), range(0, 1500, 20), 20)
        >= 0.9
    )


def test_measured_recall_matches_brute_force_for_low_recall_search(spark):
    matrix = np.random.default_rng(2).normal(size=(1000, 16))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    graph = build_graph(
        vectors_df, NNDescentConfig(degree=3, first_group=8, max_passes=1)
    )
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    result_df = search_graph(graph, queries_df, 5, beam=6)
    expected = compute_recall(result_df, dict(enumerate(matrix)), range(0, 1000, 20), 5)
    assert measure_recall(graph, queries_df, result_df, 5) == pytest.approx(expected)
    assert 0 < expected < 0.9


def test_query_maintains_recall_when_graph_is_too_sparse_for_table(
    spark, tmp_path, monkeypatch
):
    matrix = np.random.default_rng(3).normal(size=(3000, 32))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    # Use two edges per node to simulate a table far too large for a test.
    sparse_graph = build_graph(vectors_df, NNDescentConfig(degree=2, max_passes=0))
    monkeypatch.setattr("tillbook.llm.queries.build_graph", lambda _: sparse_graph)
    result_df = nearest_neighbours(spark, str(tmp_path))
    assert (
        compute_recall(result_df, dict(enumerate(matrix)), range(0, 3000, 20), 20)
        >= 0.9
    )


def test_widens_beam_for_all_queries_when_recall_is_low(spark, monkeypatch):
    matrix = np.random.default_rng(4).normal(size=(600, 32))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    graph = build_graph(
        vectors_df, NNDescentConfig(degree=12, first_group=32, max_passes=0)
    )
    beam_widths = []

    def search_graph_spy(*args, beam, **kwargs):
        beam_widths.append(beam)
        return search_graph(*args, beam=beam, **kwargs)

    monkeypatch.setattr("tillbook.llm.neighbours.search_graph", search_graph_spy)
    queries_df = vectors_df.filter("vec_id % 5 = 0")
    result_df = find_neighbours(graph, queries_df, 5, beam=32, sample=64, exact_from=20)
    assert (
        compute_recall(result_df, dict(enumerate(matrix)), range(0, 600, 5), 5) >= 0.9
    )
    assert beam_widths[0] < beam_widths[-2] == beam_widths[-1]


def test_exact_search_matches_brute_force_across_blocks_ties_and_duplicates(spark):
    matrix = np.random.default_rng(5).choice([-2.0, -1.0, 1.0, 2.0], (600, 5))
    vectors_df = make_df(spark, VECTORS_SCHEMA, list(enumerate(matrix.tolist())))
    graph = build_graph(
        vectors_df, NNDescentConfig(degree=2, max_passes=0, block_bytes=2**15)
    )
    result_df = search_exact(graph, vectors_df.filter("vec_id % 5 = 0"), 7)
    assert compute_recall(result_df, dict(enumerate(matrix)), range(0, 600, 5), 7) == 1
    assert search_exact(graph, vectors_df.limit(0)).isEmpty()


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [
        (0, [1, 0]),
        (5, [2, 1]),
        (3, [2, 1]),
        (3, [2, 1]),
        (4, [2]),
        (-6, [-1, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1, None],
        [1, float("nan")],
        [float("-inf"), 1],
    ]
    vectors_df = make_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9, 9])],
    )
    graph = build_graph(
        with_conflicting_columns(vectors_df, "node", "vector", "id", "hash", "score")
    )
    neighbours = collect_neighbours(search_graph(graph, vectors_df))
    assert neighbours.keys() == {0, 3, 4, 5, -6}
    assert neighbours[0] == [(3, 2), (4, 2), (5, 2), (-6, -1)]
    assert neighbours[3] == [(5, 5), (4, 4), (0, 2), (-6, -2)]

    external_query_df = make_df(spark, VECTORS_SCHEMA, [(-6, [-3, 0, 7])])
    assert collect_neighbours(
        search_graph(graph, external_query_df, 2, skip_own_id=False)
    ) == {-6: [(-6, 3), (0, -3)]}


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_query_without_candidates_returns_no_rows(spark, rows):
    graph = build_graph(make_df(spark, VECTORS_SCHEMA, rows))
    assert search_graph(graph, make_df(spark, VECTORS_SCHEMA, [(0, [1.0])])).isEmpty()
    assert find_neighbours(
        graph, make_df(spark, VECTORS_SCHEMA, [(0, [1.0])])
    ).isEmpty()
