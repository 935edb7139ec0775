import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import make_df, values
from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.block_max import BlockMaxIndex
from tillbook.llm.queries import read_table, toxicity_scores
from tillbook.llm.toxicity import fit_toxicity, score_toxicity
from tillbook.llm.words import Words

LABELS_SCHEMA = "doc_id long, toxic int"
# Placeholder insults, too short to be stemmed.
INSULTS = ["oaf", "git", "twit"]
TEXTS = [
    generate_text(n, 10 + n)
    + "".join(f" {word}" * (1 + n % 2) for word in INSULTS[n % 3 :] if n % 4 == 0)
    for n in range(160)
]


def make_labels(spark, texts):
    return make_df(
        spark, LABELS_SCHEMA, [(n, int(n % 4 == 0)) for n in range(len(texts))]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_toxicity(
        documents(spark, TEXTS + ["oaf"] * 40), make_labels(spark, TEXTS)
    )


def build_block_max_index(matrix, block_size):
    rows, terms = np.nonzero(matrix)
    offsets = lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    return BlockMaxIndex(
        offsets, terms, matrix[rows, terms], matrix.shape[1], block_size
    )


@pytest.mark.parametrize("block_size", [1, 7, 64])
def test_index_matches_brute_force_search_including_ties(block_size):
    rng = np.random.default_rng(block_size)
    matrix = rng.integers(1, 4, (600, 30)) * (rng.random((600, 30)) < 0.1) / 4
    index = build_block_max_index(matrix[:500], block_size)
    for query in matrix[500:]:
        dot_products = matrix[:500] @ query
        expected = [
            n
            for n in np.argsort(-dot_products, kind="stable")[:9]
            if dot_products[n] > 0
        ]
        actual, scores = index.search(np.flatnonzero(query), query[query > 0], 9)
        assert actual.tolist() == expected
        assert scores.tolist() == dot_products[expected].tolist()


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_block_max_index(np.arange(1.0, 6401)[:, None], 64)
    scanned_blocks = []
    original = index._products
    monkeypatch.setattr(
        index,
        "_products",
        lambda *args: scanned_blocks.extend(args[2]) or original(*args),
    )
    assert index.search(np.array([0]), np.array([1.0]), 2)[0].tolist() == [6399, 6398]
    assert len(scanned_blocks) <= 4


def test_evidence_has_highest_cosine_similarity_using_corpus_wide_idf(spark, model):
    assert set(model.vocabulary) == set(Words(pa.array(INSULTS)).hashes())
    corpus = [text.split() for text in TEXTS + ["oaf"] * 40]

    def vectorize(text):
        counts = Counter(text.split())
        idf = {
            w: 1 + math.log(201 / (1 + sum(w in words for words in corpus)))
            for w in INSULTS
        }
        weights = [
            (1 + math.log(counts[w])) * idf[w] if counts[w] else 0 for w in INSULTS
        ]
        weights.append(1 + math.log(counts.total()))
        return np.array(weights) / math.hypot(*weights)

    queries = ["twit ka lo", "git oaf oaf " + generate_text(1, 300)]
    scored_df = score_toxicity(documents(spark, queries), model)
    for doc_id, evidence in collect_by_doc_id(scored_df, "evidence").items():
        cosines = [
            round(vectorize(queries[doc_id]) @ vectorize(text), 12) for text in TEXTS
        ]
        assert [hit.cosine for hit in evidence] == pytest.approx(
            sorted({*cosines})[:-6:-1]
        )
        assert all(cosines[hit.doc_id] == pytest.approx(hit.cosine) for hit in evidence)


def test_edge_case_scores_depend_only_on_full_text(spark, model):
    long_text = generate_text(0, 200_000)
    texts = [
        None,
        "",
        "?!",
        long_text,
        long_text + " oaf git twit" * 40,
        "You TWIT!",
        "You TWIT!",
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, texts), "score", "evidence"), model
    )
    scores = collect_by_doc_id(scored_df, "score")
    assert 0 <= scores[0] == scores[1] == scores[2] <= scores[3] < 0.1
    assert 0.9 < scores[4] <= 1 and 0.9 < scores[5] == scores[6]
    assert collect_by_doc_id(scored_df, "evidence")[0] == []


def test_model_learns_from_small_training_set(spark):
    docs = documents(spark, TEXTS[:16])
    scores = collect_by_doc_id(
        score_toxicity(docs, fit_toxicity(docs, make_labels(spark, TEXTS))), "score"
    )
    assert sorted(doc_id for doc_id, score in scores.items() if score >= 0.3) == [
        0,
        4,
        8,
        12,
    ]


def test_training_sample_is_deduplicated_and_capped(spark):
    texts = ["the same"] * 100 + TEXTS
    assert (
        fit_toxicity(documents(spark, texts), make_labels(spark, texts)).examples.sum()
        == 161
    )
    capped_model = fit_toxicity(
        documents(spark, texts), make_labels(spark, texts), max_examples=30
    )
    assert capped_model.examples.sum() == 30


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 0),
        ([(0, None), (None, 1), (1, 7)], 0),
        ([(0, 0), (0, 0), (2, 0)], 0.25),
        ([(1, 1)], 2 / 3),
    ],
)
def test_scores_fall_back_to_smoothed_base_rate_without_both_classes(
    spark, labels, expected
):
    docs = documents(spark, [(0, "a b"), (0, "a b"), (1, "c"), (2, None), (None, "d")])
    fitted_model = fit_toxicity(
        with_conflicting_columns(docs, "id", "hash", "label"),
        make_df(spark, LABELS_SCHEMA, labels),
    )
    assert values(score_toxicity(docs, fitted_model), "score") == pytest.approx(
        [expected] * 5
    )


def test_empty_input_returns_no_scores(spark):
    docs = documents(spark, [])
    assert score_toxicity(docs, fit_toxicity(docs, make_labels(spark, []))).isEmpty()


def test_held_out_scores_are_accurate_and_calibrated(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    scored_df = toxicity_scores(spark, folder).join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    held_out = values(scored_df.filter("held_out"), "toxic", "predicted", "score")
    toxic, predicted, score = np.array(held_out).T
    assert 2 * (toxic * predicted).sum() / (toxic + predicted).sum() > 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02


def test_held_out_labels_do_not_leak_into_training(spark, extract, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, extract, "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{extract}/documents.parquet")
    scores = [
        collect_by_doc_id(toxicity_scores(spark, folder), "score")
        for folder in (extract, str(tmp_path))
    ]
    assert scores[0] == scores[1]
