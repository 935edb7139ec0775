"""SentencePiece encoding and decoding, with token ids that match the reference tokenizer."""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_lists,
    flatten_bytes,
    concat_ranges,
)
from tillbook.llm.frames import with_computed_columns
from tillbook.llm.lattice import NO_PIECE, SegmentedTexts, lattice_of, parse_model
from tillbook.llm.viterbi import Viterbi
from tillbook.llm.vocabularies import PIECE_MODEL, read_vocabulary

# An encode/decode round trip uses about 30 bytes of memory per byte of text.
_ROUND_TRIP_BYTES = 640 * 2**10


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add ``token_ids`` for each full text and a ``round_trips`` flag for lossless decoding.

    ``model_path`` points to a unigram or BPE model. No BOS or EOS ids are added. Null text is
    treated as empty and produces no tokens. A text doesn't round-trip if the model normalises it,
    or if it contains an out-of-vocabulary character or U+2581, which SentencePiece treats as a
    space. Existing columns with the same names are overwritten. Rows are encoded independently, so
    duplicates get identical results and empty input produces empty output.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model_path)

    def encode_batch(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        codec = codec_of(model_broadcast.value)
        ids = codec.encode(texts)
        return ids, pc.equal(codec.decode(ids), texts.fill_null(""))

    output_schema = "token_ids array<int>, round_trips boolean"
    return with_computed_columns(
        docs, text, output_schema, encode_batch, _ROUND_TRIP_BYTES
    )


def decode_pieces(
    df: DataFrame, model_path: str | None = None, *, ids: str = "token_ids"
) -> DataFrame:
    """Decode token ids into a ``decoded`` text column, overwriting it if it exists.

    A null list decodes to an empty string. Control ids are skipped, null and out-of-vocabulary ids
    map to the unknown piece, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    model_broadcast = broadcast_model(df.sparkSession, model_path)
    return with_computed_columns(
        df,
        ids,
        "decoded string",
        lambda id_lists: [codec_of(model_broadcast.value).decode(id_lists)],
    )


def broadcast_model(spark: SparkSession, path: str | None) -> Broadcast:
    """Validate a model file and broadcast its contents to the executors."""
    model_file = read_vocabulary(path, PIECE_MODEL)
    parse_model(model_file)
    return spark.sparkContext.broadcast(model_file)


class Codec:
    """Encodes and decodes batches of texts."""

    def __init__(self, model_file: bytes):
        self._lattice = lattice = lattice_of(model_file)
        self._byte_ids = np.zeros(256, np.int32)
        surfaces = [
            lattice.texts.get(piece_id, "").encode() for piece_id in range(lattice.size)
        ]
        self._opens_word = np.array([surface.startswith(b" ") for surface in surfaces])
        self._opens_word &= lattice.model.normalizer_spec.add_dummy_prefix
        for piece_id, piece in enumerate(lattice.model.pieces):
            if piece.type == piece.BYTE:
                surfaces[piece_id] = bytes.fromhex(piece.piece[3:5])
                self._byte_ids[surfaces[piece_id][0]] = piece_id
            elif piece.type == piece.UNKNOWN:
                surfaces[piece_id] = lattice.model.trainer_spec.unk_surface.encode()
                self._unknown_id = piece_id
        self._surfaces = pa.array(surfaces, pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        segments = self._lattice.cut(texts)
        positions, ids = self._ids_by_cell(segments, *self._best_paths(segments))
        ids_by_segment = to_list_array(
            np.append(np.searchsorted(positions, segments.starts), len(ids)), ids
        )
        offsets, ids = flatten_lists(ids_by_segment.take(segments.order))
        return to_list_array(offsets[segments.text_bounds], ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        offsets, ids = flatten_lists(id_lists)
        ids = ids.fill_null(NO_PIECE).to_numpy()
        ids = np.where((ids >= 0) & (ids < self._lattice.size), ids, self._unknown_id)
        byte_offsets, data = flatten_bytes(self._surfaces.take(ids))
        first_nonempty_idx = (
            np.searchsorted(byte_offsets, byte_offsets[offsets[:-1]], side="right") - 1
        )
        texts = [
            text[1:] if text and self._opens_word[ids[idx]] else text
            for text, idx in zip(
                to_binary_array(byte_offsets[offsets], data).to_pylist(),
                first_nonempty_idx,
            )
        ]
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _best_paths(self, segments: SegmentedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Backtrack the Viterbi paths and return the sorted end positions and their piece ids."""
        last_piece = Viterbi(self._lattice, segments).last
        on_path = np.zeros(len(last_piece), bool)
        positions = segments.ends
        while len(positions := positions[last_piece[positions] != NO_PIECE]):
            on_path[positions] = True
            positions = positions - self._lattice.lengths[last_piece[positions]]
        positions = np.flatnonzero(on_path)
        return positions, last_piece[positions]

    def _ids_by_cell(
        self, segments: SegmentedTexts, positions: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Use byte fallback for unknown characters if supported, else one unknown id per run."""
        is_unknown = pieces >= self._lattice.size
        if not self._lattice.spells_bytes:
            start_positions = positions - self._lattice.lengths[pieces]
            keep_mask = ~(is_unknown & np.isin(start_positions, positions[is_unknown]))
            return (
                positions[keep_mask],
                np.where(is_unknown, self._unknown_id, pieces)[keep_mask],
            )
        token_counts = np.where(is_unknown, self._lattice.lengths[pieces], 1)
        positions = concat_ranges(positions - token_counts + 1, token_counts)
        ids = np.repeat(pieces, token_counts)
        return positions, np.where(
            ids < self._lattice.size, ids, self._byte_ids[segments.data[positions]]
        )


@lru_cache(maxsize=2)
def codec_of(model_file: bytes) -> Codec:
    """Return the codec for a model, cached per worker."""
    return Codec(model_file)
