"""The documents, personal data and benchmark item in this module are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.corpus import collect_by_doc_id, with_conflicting_columns, generate_text
from tests.support import row_multiset, make_df
from tillbook.llm.pieces import decode_pieces

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
TEXTS = {
    0: generate_text(0, 80),
    1: generate_text(0, 80) + " nu",
    2: generate_text(2, 30) + " " + generate_text(50, 20),
    3: generate_text(3, 30) + " kalo@example.com",
    4: "12 345 !!!",
    5: None,
    6: "",
    7: "ένα δύο τρία",
    8: generate_text(8, 50_000),
}


@pytest.fixture
def folder(spark, tmp_path):
    benchmark_df = make_df(
        spark, "item_id long, text string", [(0, generate_text(50, 20))]
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


@pytest.fixture
def docs(spark):
    rows = [(doc_id, text, "aa", None, None) for doc_id, text in TEXTS.items()]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*rows, rows[3], (None, generate_text(9, 20), None, None, None)],
    )


def test_each_stage_retains_expected_documents_and_preserves_columns(
    spark, folder, docs
):
    docs = with_conflicting_columns(
        docs, "score", "spans", "lang_pred", "component_id", "contaminated"
    )
    columns, doc_ids_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        doc_ids_by_stage.append(
            sorted(row_multiset(docs.fillna(-1), "doc_id").elements())
        )
    assert doc_ids_by_stage == [
        [-1, 0, 1, 2, 3, 3, 8],
        [-1, 0, 2, 3, 8],
        [-1, 0, 3, 8],
        [-1, 0, 3, 8],
    ]


def test_token_ids_decode_to_masked_text(spark, folder, docs):
    docs.write.parquet(f"{folder}/documents.parquet")
    actual = collect_by_doc_id(
        decode_pieces(corpus_pipeline.run(spark, folder)), "decoded", "n_chars"
    )
    expected_texts = {
        0: TEXTS[0],
        3: generate_text(3, 30) + " [EMAIL]",
        8: TEXTS[8],
        None: generate_text(9, 20),
    }
    assert actual == {
        doc_id: (text, len(text)) for doc_id, text in expected_texts.items()
    }


def test_empty_input_returns_no_rows(spark, folder, docs):
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
