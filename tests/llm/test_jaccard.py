import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import row_multiset, values
from tillbook.llm import jaccard
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.jaccard import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_similar_pairs,
)
from tillbook.llm.queries import near_duplicates
from tillbook.llm.shingles import SimilarityConfig, compute_signatures
from tillbook.sql_twins import build_reference_sql


def shingles(text, length):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - length + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + length]) for start in starts)


def links(sets, threshold_percent):
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and 100 * len(set_a & set_b) >= threshold_percent * len(set_a | set_b)
    ]


def groups(texts, config):
    sets = [shingles(text, config.words) for text in texts]
    labels = list(range(len(sets)))
    for a, b in links(sets, config.percent):
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return {
        doc_id: (len(shingle_set), label)
        for doc_id, (shingle_set, label) in enumerate(zip(sets, labels))
    }


def families(seed):
    """Generate texts by repeatedly copying and editing, many close to the similarity threshold."""
    rng = random.Random(seed)
    texts = [
        generate_text(n, size).split()
        for n, size in enumerate([1, 3, 6, 9, 14, 30, 70, 130, 270])
    ]
    for _ in range(500):
        words = list(rng.choice(texts))
        pos = rng.choice([0, len(words), rng.randint(0, len(words))])
        words[pos : pos + rng.randrange(3)] = generate_text(
            rng.randrange(9), rng.randrange(4)
        ).split()
        texts.append(words)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize("percent", [35, 80, 100])
@pytest.mark.parametrize("combined", [2, 3])
def test_similar_sets_share_a_signature_within_both_size_bounds(percent, combined):
    rng = random.Random(percent)
    config = SimilarityConfig(percent=percent, combined=combined)
    sets = [
        {n * 7919 for n in range(size) if n == 0 or rng.random() < keep_prob}
        for size in (1, 5, 9, 17, 35, 66, 140)
        for keep_prob in (0.6, 0.85, 0.9, 0.95, 1)
        for _ in range(6)
    ]
    sizes = np.array([len(members) for members in sets])
    flattened = np.array([member for members in sets for member in sorted(members)])
    rare_counts = np.array(
        [sum(member < 2 * 7919 for member in members) for members in sets]
    )
    max_sizes = defaultdict(dict)
    for set_id, signature, max_size in zip(
        *compute_signatures(
            sizes, lengths_to_offsets(sizes), flattened, rare_counts, config
        )
    ):
        max_sizes[set_id][signature] = max_size
    for a, b in links(sets, percent):
        shared_signatures = (key for key in max_sizes[a] if key in max_sizes[b])
        assert any(
            max_sizes[a][key] >= sizes[b] and max_sizes[b][key] >= sizes[a]
            for key in shared_signatures
        )


@pytest.mark.parametrize(
    "rule",
    [
        SimilarityConfig(),
        SimilarityConfig(words=2, percent=90, rare_limit=2, combined=3),
    ],
    ids=str,
)
def test_groups_match_brute_force(spark, monkeypatch, rule):
    monkeypatch.setattr(jaccard, "_CELL_SIDE", 8)
    monkeypatch.setattr(jaccard, "_PROBE_GROWTH", 8)
    texts = families(rule.words)
    groups_df = find_near_duplicate_groups(documents(spark, texts).repartition(5), rule)
    assert collect_by_doc_id(groups_df, "n_shingles", "component_id") == groups(
        texts, rule
    )


def test_pairs_of_distinct_sets_match_brute_force(spark):
    texts = families(0)
    sets = [shingles(text, 5) for text in texts]
    set_ids = [sets.index(shingle_set) if shingle_set else None for shingle_set in sets]
    pairs_df, members_df = find_similar_pairs(documents(spark, texts))
    assert collect_by_doc_id(members_df, "set_id") == dict(enumerate(set_ids))
    assert sorted(values(pairs_df)) == [
        (a, b, len(sets[a] & sets[b]), len(sets[a] | sets[b]))
        for a, b in links(sets, 80)
        if (set_ids[a], set_ids[b]) == (a, b)
    ]


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    long_text = generate_text(1, 100_000)
    texts = [
        None,
        "",
        " \n",
        "A\tb\x0b\x0cc",
        " a B c ",
        "a b",
        "É",
        "é",
        "a b",
        "a\x1cb",
    ]
    texts += [" ".join("stuvwxyz12"[:size]) for size in (7, 8, 9)] + [
        long_text,
        long_text + " more",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "id", "size", "node", "component_id"
    )
    actual = collect_by_doc_id(
        find_near_duplicate_groups(docs), "n_shingles", "component_id"
    )
    assert actual == groups(texts, SimilarityConfig())
    assert [actual[doc_id][1] for doc_id in (1, 4, 7, 10, 11, 12, 14)] == [
        1,
        3,
        7,
        10,
        11,
        11,
        13,
    ]
    assert find_near_duplicate_groups(docs.limit(0)).isEmpty()


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(0, 50)
    rows = [
        (5, text),
        (3, text + " x"),
        (3, text + " x"),
        (None, text),
        (7, "a"),
        (8, ""),
        (9, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows), "component", "count")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert row_multiset(deduplicated_df, "doc_id") == Counter([3, None, 7, 8, 9])


def test_avoids_all_pairs_comparison_for_near_duplicates_and_shared_passages(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = jaccard._verified
    monkeypatch.setattr(
        jaccard,
        "_verified",
        lambda *args: candidate_counts.append(args[0].count())
        or original_verify(*args),
    )
    duplicate_texts = [f"{generate_text(0, 100)} number{n}" for n in range(3000)]
    overlapping_texts = [
        generate_text(1, 100) + "".join(f" w{n}x{m}" for m in range(20))
        for n in range(3000)
    ]
    group_sizes = row_multiset(
        find_near_duplicate_groups(
            documents(spark, duplicate_texts + overlapping_texts)
        ),
        "component_id",
    )
    assert Counter(group_sizes.values()) == {3000: 1, 1: 3000}
    assert sum(candidate_counts) < 6000


def test_real_corpus_groups_match_reference_sql(spark, extract):
    connection = duckdb.connect()
    connection.sql(f"CREATE VIEW documents AS FROM '{extract}/documents.parquet'")
    expected = connection.sql(build_reference_sql("near_duplicates")).fetchall()
    assert row_multiset(near_duplicates(spark, extract)) == Counter(expected)
