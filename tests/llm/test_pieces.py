"""Tests for encoding, decoding and token counting against the ``sentencepiece`` library."""

import math
import random
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tests.llm.corpus import (
    collect_by_doc_id,
    with_conflicting_columns,
    documents,
    generate_text,
)
from tests.support import make_df, values
from tillbook.llm import viterbi
from tillbook.llm.lattice import NO_PIECE, AhoCorasickAutomaton, lattice_of
from tillbook.llm.pieces import codec_of, decode_pieces, encode_pieces
from tillbook.llm.queries import piece_encodings, read_table, token_counts
from tillbook.llm.token_counts import count_tokens, piece_counts
from tillbook.llm.vocabularies import PIECE_MODEL, read_vocabulary

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  a   b" + " " * 41,
    "\n\t\0",
    "<s> <0x41>",
    "日本語🙂𝔘",
    "a" * 999,
    "x",
    "x",
]


@pytest.fixture(scope="module")
def model_file():
    return read_vocabulary(None, PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_proto=model_file)


def build_tiny_model(model_type, byte_fallback, seed):
    """Build a serialised synthetic model with few distinct scores, so ties are frequent."""
    rng, model = random.Random(seed), ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    model.normalizer_spec.remove_extra_whitespaces = seed % 2 == 0
    model.pieces.add(piece="<unk>", type="UNKNOWN")
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type="BYTE")
    for length in range(1, 5):
        for chars in product("abé▁", repeat=length):
            if length == 1 or rng.random() < 0.4:
                model.pieces.add(
                    piece="".join(chars), score=-rng.randint(length, length + 1)
                )
    return model.SerializeToString()


def assert_matches_sentencepiece(model_file, processor, texts):
    expected = processor.encode(texts)
    codec = codec_of(model_file)
    column = pa.array(texts, pa.string())
    assert codec.encode(column).to_pylist() == expected
    assert piece_counts(lattice_of(model_file), column).tolist() == list(
        map(len, expected)
    )
    assert codec.decode(codec.encode(column)).to_pylist() == list(
        map(processor.decode, expected)
    )


def test_output_links_list_all_patterns_ending_at_each_position():
    patterns = dict(enumerate([b"he", b"she", b"his", b"hers", b"e", b"ushe!"]))
    automaton = AhoCorasickAutomaton(patterns, len(patterns))
    state = 0
    text = b"ushers his ushe!"
    for end, byte in enumerate(text, 1):
        state = automaton.moves[state, byte]
        matches, pattern_id = [], automaton.longest[state]
        while pattern_id != NO_PIECE:
            matches.append(patterns[pattern_id])
            pattern_id = automaton.shorter[pattern_id]
        assert (
            matches
            == sorted(filter(text[:end].endswith, patterns.values()), key=len)[::-1]
        )


@pytest.mark.parametrize("kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE])
@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("side_by_side_from", [1, 32, 10**6])
def test_ties_and_unknown_characters_match_sentencepiece(
    monkeypatch, kind, byte_fallback, seed, side_by_side_from
):
    monkeypatch.setattr(viterbi, "_SIDE_BY_SIDE_FROM", side_by_side_from)
    model_file = build_tiny_model(kind, byte_fallback, seed)
    rng = random.Random(seed)
    texts = [
        "".join(rng.choices("aaabbbé  z🙂", k=rng.randrange(30))) for _ in range(500)
    ]
    assert_matches_sentencepiece(
        model_file, SentencePieceProcessor(model_proto=model_file), texts
    )


@settings(max_examples=150, deadline=None, database=None)
@given(st.lists(st.text() | st.text(" thein▁.\n"), min_size=1))
def test_arbitrary_text_matches_sentencepiece_with_public_model(
    model_file, library, texts
):
    assert_matches_sentencepiece(model_file, library, texts)


def test_edge_case_rows_round_trip(spark, library):
    texts = [*EDGE_CASE_TEXTS, None, generate_text(0, 200_000), "ab" * 150_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "token_ids", "decoded", "n_tokens"
    )
    result_df = count_tokens(decode_pieces(encode_pieces(docs)))
    assert collect_by_doc_id(
        result_df, "token_ids", "n_tokens", "decoded", "round_trips"
    ) == {
        doc_id: (ids := library.encode(text or ""), len(ids), text or "", True)
        for doc_id, text in enumerate(texts)
    }
    assert count_tokens(decode_pieces(encode_pieces(docs.limit(0)))).isEmpty()


def test_flags_text_that_does_not_round_trip(spark):
    assert values(encode_pieces(documents(spark, ["a▁b"])), "round_trips") == [False]


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    word_ids = library.encode("word")
    byte_id = library.piece_to_id("<0xFF>")
    id_lists = [None, [], [1, *word_ids, 2], [byte_id], [None], [-5], [10**6]]
    decoded_df = decode_pieces(
        make_df(spark, "token_ids array<int>", [(ids,) for ids in id_lists])
    )
    assert values(decoded_df, "decoded") == [
        "",
        "",
        "word",
        "�",
        *[library.decode([0])] * 3,
    ]


def test_rejects_model_with_user_defined_pieces(spark, tmp_path):
    model = ModelProto.FromString(build_tiny_model(TrainerSpec.UNIGRAM, False, 0))
    model.pieces.add(piece="<mask>", type="USER_DEFINED")
    (tmp_path / "model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        encode_pieces(documents(spark, ["a"]), str(tmp_path / "model"))


def test_real_corpus_ids_and_counts_match_sentencepiece(spark, extract, library):
    texts = collect_by_doc_id(read_table(spark, extract, "documents"), "text")
    expected = dict(zip(texts, library.encode(list(texts.values()))))
    assert collect_by_doc_id(piece_encodings(spark, extract), "token_ids") == expected
    counts = collect_by_doc_id(token_counts(spark, extract), "n_tokens")
    assert counts == {doc_id: len(ids) for doc_id, ids in expected.items()}


def test_real_corpus_counts_match_sentencepiece_with_large_unigram_model(
    spark, extract, model_file, tmp_path
):
    model = ModelProto.FromString(model_file)
    model.trainer_spec.model_type = TrainerSpec.UNIGRAM
    # Assign synthetic log probabilities that decrease with rank.
    for rank, piece in enumerate(model.pieces, 1):
        piece.score = -2 - round(8 * math.log(rank)) / 8
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    processor = SentencePieceProcessor(model_file=str(path))
    counts_df = count_tokens(read_table(spark, extract, "documents"), str(path))
    assert all(
        len(processor.encode(text)) == n
        for text, n in values(counts_df, "text", "n_tokens")
    )
