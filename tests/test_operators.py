"""Test the operators against brute-force reference implementations in plain Python."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col, desc, floor, lit

from tests.support import row_multiset, make_df, values
from tillbook.operators import graphs, joins, lookup, running
from tillbook.operators.itemsets import frequent_itemsets
from tillbook.operators.joins import flag_matches, null_safe_join, skew_join
from tillbook.session import changed_settings
from tillbook.sources.folders import OwnFolder

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def written(monkeypatch):
    """Capture the scratch tables written by the operators, in write order."""
    tables, original_store = [], OwnFolder.store

    def store_spy(folder, rows, name):
        tables.append(original_store(folder, rows, name))
        return tables[-1]

    monkeypatch.setattr(OwnFolder, "store", store_spy)
    return tables


@pytest.mark.parametrize(
    "by, falling", [(["key"], False), (["key"], True), ([], False)]
)
def test_running_aggregates_span_partitions(spark, written, by, falling):
    rng = Random(2)
    rows = [
        (
            rng.choice([1, 1, 1, None, None, rng.randrange(40)]),
            index,
            rng.randint(-50, 50),
        )
        for index in range(500)
    ]
    rows = [
        (key, index, None if index % 250 < 150 else value) for key, index, value in rows
    ]
    with changed_settings(spark, NO_COALESCE_CONF):
        actual = row_multiset(
            running.with_running_aggregates(
                make_df(spark, "key bigint, at bigint, value bigint", rows),
                by,
                [desc("at") if falling else "at"],
                position=running.position(),
                size=running.group_size(),
                so_far=running.running_sum("value"),
                total=running.group_sum("value"),
                highest=running.running_max("value"),
                highest_before=running.preceding_max("value"),
                lowest_before=running.preceding_min("value"),
            )
        )

    def aggregate(agg_func, window_rows):
        non_null_values = [value for _, _, value in window_rows if value is not None]
        return agg_func(non_null_values) if non_null_values else None

    groups = defaultdict(list)
    for row in reversed(rows) if falling else rows:
        groups[row[0] if by else None].append(row)
    assert actual == Counter(
        (
            *row,
            n,
            len(group),
            aggregate(sum, group[:n]),
            aggregate(sum, group),
            aggregate(max, group[:n]),
        )
        + (aggregate(max, group[: n - 1]), aggregate(min, group[: n - 1]))
        for group in groups.values()
        for n, row in enumerate(group, 1)
    )
    assert max(row_multiset(written[0], "_slice").values()) < len(rows) / 5


def test_roots_of_deep_chains_stars_and_cycles(spark, written):
    parents = {node: node - 1 for node in range(1, 200)}
    parents |= {node: 1000 for node in range(1001, 1050)}
    parents |= {2000: 2000, 2001: 2000, 3000: 3001, 3001: 3002, 3002: 3000, 3003: 3002}

    def find_root(node):
        for depth in range(len(parents) + 1):
            if node not in parents:
                return node, depth
            node = parents[node]
        return None, None

    roots_df = graphs.roots(
        make_df(spark, "node bigint, parent bigint", list(parents.items()))
    )
    assert row_multiset(roots_df) == Counter(
        (node, *find_root(node)) for node in parents
    )
    *iterations, _result = written
    assert len(iterations) <= 10


def test_connected_components_of_long_path_star_and_random_edges(spark, written):
    rng = Random(3)
    edges = [(node, node + 1) for node in range(400)]
    edges += [(1000, node) for node in range(1000, 1100)] * 2
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(200)
    ]
    edges += [(5000, 5000), (5001, None)]
    component_by_node = {}
    for src, dst in edges:
        if dst not in (src, None):
            merged = component_by_node.get(
                src, frozenset([src])
            ) | component_by_node.get(dst, {dst})
            component_by_node |= dict.fromkeys(merged, merged)

    labels = values(
        graphs.components(make_df(spark, "node bigint, neighbour bigint", edges))
    )
    actual = defaultdict(set)
    for node, component in labels:
        actual[component].add(node)
    assert len(labels) == len(component_by_node)
    assert set(map(frozenset, actual.values())) == set(component_by_node.values())
    assert len(written) <= 19


@pytest.mark.parametrize("small_basket", [2, 6])
def test_itemsets_are_exact_regardless_of_basket_size_threshold(spark, small_basket):
    rng = Random(4)
    baskets = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(40)]
    baskets += [rng.sample(range(20), 11) for _ in range(5)]
    baskets += [basket[:size] for basket in baskets[-3:] for size in (4, 5, 8)]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_by_size = frequent_itemsets(
        make_df(spark, "basket bigint, item bigint", rows), 4, 4, small_basket
    )

    for size, itemsets_df in itemsets_by_size.items():
        counts = Counter(
            items for basket in baskets for items in combinations(sorted(basket), size)
        )
        expected = sorted(
            (items, count) for items, count in counts.items() if count >= 4
        )
        assert expected
        assert (
            sorted((tuple(sorted(row[:-1])), row[-1]) for row in values(itemsets_df))
            == expected
        )


def test_large_basket_is_counted_without_enumerating_combinations(spark):
    items_df = spark.range(100_000).toDF("item")
    pair_baskets_df = items_df.withColumn("basket", floor(col("item") / 2))
    baskets_df = pair_baskets_df.unionByName(items_df.withColumn("basket", lit(-1)))
    assert row_multiset(frequent_itemsets(baskets_df, 2, 2)[2], "baskets") == {
        2: 50_000
    }


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_matches_standard_join(spark, how):
    left = make_df(
        spark, "key bigint, a int", [(1, 1), (1, 1), (2, 2), (None, 3), (2**63 - 1, 4)]
    )
    right = make_df(
        spark, "key bigint, b int", [(1, 5), (1, 6), (None, 7), (2**63 - 1, 8)]
    )
    assert row_multiset(skew_join(left, right, "key", how)) == row_multiset(
        left.join(right, "key", how)
    )


def test_union_of_inner_and_anti_joins_equals_left_join(spark):
    left = make_df(
        spark, "a bigint, b bigint", [(1, 1), (1, 2), (1, 2), (1, None), (None, None)]
    )
    right = make_df(
        spark, "a bigint, b bigint, c int", [(1, 1, 5), (1, 1, 5), (1, None, 6)]
    )
    union_df = joins.union_by_name(
        [
            left.join(right, ["a", "b"]),
            joins.skew_safe_anti_join(left, right, ["a", "b"]),
        ]
    )
    assert row_multiset(union_df) == row_multiset(left.join(right, ["a", "b"], "left"))


def test_null_keys_match_only_in_null_safe_join(spark):
    left = make_df(spark, "key bigint", [(1,), (2,), (None,)])
    right = make_df(spark, "key bigint", [(1,), (None,)])
    assert row_multiset(null_safe_join(left, right, ["key"]), "key") == {1: 1, None: 1}
    match_flags = dict(values(flag_matches(left, right, ["key"], "found")))
    assert match_flags == {1: True, 2: False, None: False}


@pytest.mark.parametrize(
    "limit", [None, "MAX_BROADCAST_IDS", "_MAX_BLOCKS", "_MAX_RANGES"]
)
def test_lookup_matches_semi_join_regardless_of_exceeded_limit(
    spark, monkeypatch, limit
):
    if limit:
        monkeypatch.setattr(lookup, limit, 1)
    rng = Random(0)
    sparse_ids = [None, -(2**63), 2**63 - 1, *(n**4 for n in range(60))]
    rows = [(rng.choice([None, 1, 2]), rng.choice(sparse_ids)) for _ in range(500)]
    df, ids_df = (
        make_df(spark, "b bigint, a bigint", data) for data in (rows, rows[:90])
    )
    matched_df = lookup.IdLookup(ids_df.select("a", "b")).rows_of(df)
    assert row_multiset(matched_df) == Counter(
        row for row in rows if row in rows[:90] and None not in row
    )
    assert lookup.IdLookup(ids_df.limit(0)).rows_of(df).isEmpty()


@pytest.mark.parametrize("bits", [None, 7])
def test_bitmap_splits_table_without_false_negatives(spark, monkeypatch, bits):
    if bits:
        monkeypatch.setattr(lookup, "_BITMAP_BITS", bits)
    target_ids = [None, -(2**63), 2**63 - 1, *range(-1500, 1500, 21)]
    all_ids = Counter([*target_ids, *range(-1500, 1500)])
    ids_df, df = (
        make_df(spark, "id bigint", zip(ids))
        for ids in (target_ids, all_ids.elements())
    )
    bitmap = lookup.IdBitmap(ids_df)
    candidates = row_multiset(bitmap.candidates(df, col("id")), "id")
    non_candidates = row_multiset(bitmap.others(df, col("id")), "id")
    assert candidates + non_candidates == all_ids
    assert not non_candidates.keys() & set(target_ids)
    assert bits or candidates.keys() == {0, *target_ids}
