"""Token counting in the Viterbi forward pass, without backtracking or materialising tokens."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillbook.llm.arrays import lengths_to_offsets
from tillbook.llm.frames import with_computed_columns
from tillbook.llm.lattice import BATCH_BYTES, Lattice, lattice_of
from tillbook.llm.pieces import broadcast_model
from tillbook.llm.viterbi import Viterbi


def count_tokens(
    docs: DataFrame, model: str | None = None, *, text: str = "text"
) -> DataFrame:
    """Add or replace an ``n_tokens`` column with the SentencePiece token count of each full text.

    As in the tokenizer, score ties are broken in favour of the path with the longer last piece.
    Null and empty texts have 0 tokens. Rows are processed independently with no shuffle, so
    duplicates get the same count. Empty input returns no rows.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [piece_counts(lattice_of(model_broadcast.value), texts)]

    return with_computed_columns(docs, text, "n_tokens long", count_batch, BATCH_BYTES)


def piece_counts(lattice: Lattice, texts: pa.Array) -> np.ndarray:
    """Return the number of tokens on each text's Viterbi path."""
    segments = lattice.cut(texts)
    counts = Viterbi(lattice, segments, counting=True).counts
    prefix_sums = lengths_to_offsets(counts[segments.ends].take(segments.order))
    return np.diff(prefix_sums[segments.text_bounds])
