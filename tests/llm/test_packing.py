from collections import defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import array_max, avg
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import InjectedFailure, inject_failure_at_call, values
from tillbook.llm.packing import (
    NULL_DOC_ID,
    best_fit_decreasing,
    position_ids,
    read_packed,
    write_packed,
)
from tillbook.llm.queries import packed_sequences, read_table
from tillbook.llm.vocabularies import PIECE_MODEL, read_vocabulary
from tillbook.sources.folders import OwnFolder


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_proto=read_vocabulary(None, PIECE_MODEL), add_eos=True
    )


def unpack_documents(packed_df, row_length):
    """Reassemble each document's token ids from its packed segments."""
    segments = defaultdict(list)
    positions = position_ids("position_resets", "cumulative_lengths")
    for row in packed_df.withColumn("positions", positions).toArrow().to_pylist():
        ids, starts, ends = (
            row["token_ids"],
            row["position_resets"],
            row["cumulative_lengths"],
        )
        assert len(ids) == row_length and starts == [0, *ends[:-1]]
        assert row["positions"] == [
            n for size in np.subtract(ends, starts) for n in range(size)
        ]
        for doc_id, offset, start, end in zip(
            row["doc_ids"], row["doc_offsets"], starts, ends
        ):
            assert offset % row_length == 0
            segments[doc_id].append((offset, ids[start:end]))
    return {
        doc_id: [n for _, ids in sorted(parts) for n in ids]
        for doc_id, parts in segments.items()
    }


@pytest.mark.parametrize("row_length", [1, 7, 16, 100])
def test_best_fit_assigns_each_segment_to_fullest_row_with_capacity(row_length):
    lengths = np.random.default_rng(row_length).integers(1, row_length + 1, 500)
    rows, columns = best_fit_decreasing(lengths, row_length)
    row_fill = defaultdict(int)
    for segment in np.argsort(-lengths, kind="stable"):
        best_fill = max(
            (n for n in row_fill.values() if n + lengths[segment] <= row_length),
            default=0,
        )
        assert columns[segment] == row_fill[rows[segment]] == best_fill
        row_fill[rows[segment]] += lengths[segment]


def test_edge_case_and_oversized_documents_round_trip(spark, tmp_path, library):
    rows = [
        (0, None),
        (1, ""),
        (None, "no id"),
        (2, generate_text(0, 50_000)),
        (3, "a " * 62 + "a"),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (4, "twice"), (4, "twice")]), "shard", "ids", "id"
    )
    manifest = write_packed(docs, str(tmp_path / "with space"), row_length=64)
    expected = {doc_id: library.encode(text or "") for doc_id, text in rows}
    expected[NULL_DOC_ID] = expected.pop(None)
    assert unpack_documents(read_packed(manifest), 64) == expected | {
        4: library.encode("twice") * 2
    }
    assert read_packed(write_packed(docs.limit(0), str(tmp_path))).isEmpty()


def test_shards_are_numpy_arrays_independent_of_partitioning(spark, tmp_path):
    docs = documents(spark, [generate_text(n, n) for n in range(200)])

    def write_and_load_shards(df):
        manifest = write_packed(
            df, str(tmp_path), row_length=128, shard_text_bytes=30_000
        )
        paths = values(manifest.orderBy("shard"), "path")
        return [
            np.load(f"{path.removeprefix('file:')}.ids.npy", mmap_mode="r")
            for path in paths
        ]

    first = write_and_load_shards(docs.coalesce(1))
    second = write_and_load_shards(docs.repartition(7))
    assert len(first) > 2 and not list(tmp_path.rglob("*.draft"))
    for first_shard, second_shard in zip(first, second, strict=True):
        assert first_shard.dtype == np.uint16 and np.array_equal(
            first_shard, second_shard
        )


def test_failed_run_cleans_up_only_its_own_directory(spark, tmp_path, monkeypatch):
    (tmp_path / "earlier").write_text("stays")
    inject_failure_at_call(monkeypatch, OwnFolder, "store")
    with pytest.raises(InjectedFailure):
        write_packed(documents(spark, ["a"]), str(tmp_path))
    assert [path.name for path in Path(tmp_path).iterdir()] == ["earlier"]


def test_real_corpus_packs_losslessly_with_minimal_padding(spark, extract, library):
    packed_df = packed_sequences(spark, extract)
    texts = collect_by_doc_id(read_table(spark, extract, "documents"), "text")
    assert unpack_documents(packed_df, 2048) == dict(
        zip(texts, library.encode(list(texts.values())))
    )
    assert packed_df.agg(avg(array_max("cumulative_lengths"))).first()[0] > 0.99 * 2048
