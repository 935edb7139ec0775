"""Compile a SentencePiece vocabulary into an Aho-Corasick automaton and preprocess text for it.

Texts are split at boundaries that no piece can span. The segments are deduplicated within each
batch, and the distinct ones are processed together.
"""

from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from tillbook.llm.arrays import to_binary_array, flatten_bytes

BATCH_BYTES = 5 * 2**19
NO_PIECE = -1

_Piece = ModelProto.SentencePiece
_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CONTINUATION_BYTES = slice(0x80, 0xC0)


class AhoCorasickAutomaton:
    """Byte-level Aho-Corasick automaton with failure links compiled into the transition table.

    ``longest[state]`` is the longest pattern that ends in a state, and ``shorter[pattern]``, its
    output link, is the next longest.
    """

    def __init__(self, patterns: dict[int, bytes], pattern_count: int):
        children: list[dict[int, int]] = [{}]
        pattern_by_state = {}
        for pattern_id, pattern in patterns.items():
            state = 0
            for byte in pattern:
                if byte not in children[state]:
                    children[state][byte] = len(children)
                    children.append({})
                state = children[state][byte]
            pattern_by_state[state] = pattern_id
        self.moves = np.zeros((len(children), 256), np.min_scalar_type(len(children)))
        self.longest = np.full(len(children), NO_PIECE)
        self.shorter = np.full(pattern_count, NO_PIECE)
        queue = deque([(0, 0)])
        while queue:
            state, failure_state = queue.popleft()
            self.moves[state] = self.moves[failure_state]
            if state in pattern_by_state:
                self.shorter[pattern_by_state[state]] = self.longest[failure_state]
            self.longest[state] = pattern_by_state.get(
                state, self.longest[failure_state]
            )
            for byte, child in children[state].items():
                queue.append((child, int(self.moves[state, byte])))
                self.moves[state, byte] = child


class MergeRule:
    """Check whether two BPE pieces can be adjacent, caching results in a fixed-size hash table."""

    _SLOT_BITS = 21

    def __init__(self, piece_texts: dict[int, str], scores: np.ndarray):
        self._texts = piece_texts
        self._ranks = {
            text: -float(scores[piece_id]) for piece_id, text in piece_texts.items()
        }
        self._answers = np.zeros(2**self._SLOT_BITS, np.int64)
        self.allows_one = lru_cache(maxsize=2**15)(self._survive)

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each right piece can follow its left piece (``NO_PIECE`` at the start)."""
        pair_keys = (left + 2 << 31) + right
        entries = self._answers.take(self._slots(pair_keys))
        cache_misses = np.flatnonzero(entries >> 1 != pair_keys)
        if len(cache_misses):
            new_keys, inverse_indices = np.unique(
                pair_keys[cache_misses], return_inverse=True
            )
            piece_pairs = zip(
                ((new_keys >> 31) - 2).tolist(), (new_keys & 2**31 - 1).tolist()
            )
            new_entries = 2 * new_keys + [
                self.allows_one(*pair) for pair in piece_pairs
            ]
            self._answers[self._slots(new_keys)] = new_entries
            entries[cache_misses] = new_entries[inverse_indices]
        return (entries & 1).astype(bool)

    def _slots(self, pair_keys: np.ndarray) -> np.ndarray:
        hashes = pair_keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(64 - self._SLOT_BITS)).view(np.int64)

    def _survive(self, left: int, right: int) -> bool:
        if right not in self._texts:
            return True
        expected = [
            self._texts[piece_id]
            for piece_id in (left, right)
            if piece_id in self._texts
        ]
        symbols = list("".join(expected))
        get_rank = self._ranks.get
        no_merge_rank = float("inf")
        ranks = [get_rank(a + b, no_merge_rank) for a, b in pairwise(symbols)]
        while ranks and (best_rank := min(ranks)) < no_merge_rank:
            pos = ranks.index(best_rank)
            symbols[pos] += symbols.pop(pos + 1)
            del ranks[pos]
            if pos > 0:
                ranks[pos - 1] = get_rank(
                    symbols[pos - 1] + symbols[pos], no_merge_rank
                )
            if pos < len(ranks):
                ranks[pos] = get_rank(symbols[pos] + symbols[pos + 1], no_merge_rank)
        return symbols == expected


@dataclass(frozen=True)
class SegmentedTexts:
    """Texts stored as dictionary-encoded sequences of byte segments.

    Text ``t`` consists of the segments ``order[text_bounds[t]:text_bounds[t + 1]]``. Segment ``s``
    occupies ``starts[s]`` to ``ends[s]`` (inclusive) in ``data``: one padding slot, then its bytes.
    """

    text_bounds: np.ndarray
    order: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


class Lattice:
    """A SentencePiece model compiled for Viterbi decoding.

    Piece IDs match the model's. Four extra IDs, starting at ``size``, represent unknown characters
    of one to four bytes.
    """

    def __init__(self, model_file: bytes):
        self.model = parse_model(model_file)
        pieces = self.model.pieces
        trainer_spec = self.model.trainer_spec
        self.size = len(pieces)
        self.spells_bytes = trainer_spec.byte_fallback
        self.texts = {
            piece_id: piece.piece.replace(_SPACE_MARK, " ")
            for piece_id, piece in enumerate(pieces)
            if piece.type == _Piece.NORMAL
        }
        patterns = {piece_id: text.encode() for piece_id, text in self.texts.items()}
        unknown_score = (
            min(pieces[piece_id].score for piece_id in patterns) - _UNKNOWN_PENALTY
        )
        self.lengths = np.array(
            [*(len(patterns.get(n, "")) for n in range(self.size)), 1, 2, 3, 4]
        )
        self.scores = np.array([piece.score for piece in pieces] + [unknown_score] * 4)
        self.id_counts = np.ones_like(self.lengths)
        if self.spells_bytes:
            self.id_counts[self.size :] = self.lengths[self.size :]
        self.automaton = AhoCorasickAutomaton(patterns, len(self.lengths))
        self.rule = None
        if trainer_spec.model_type == TrainerSpec.BPE:
            self.rule = MergeRule(self.texts, self.scores)

        # Whether each piece's last character is itself a piece. The extra entry is for NO_PIECE.
        known_chars = {text for text in self.texts.values() if len(text) == 1}
        self.ends_known = np.zeros(self.size + 1, bool)
        for piece_id, text in self.texts.items():
            self.ends_known[piece_id] = text[-1] in known_chars

        self._cuts = _find_safe_boundaries(
            patterns.values(), known_chars, self.spells_bytes
        )
        self._normaliser = None
        normalizer_spec = self.model.normalizer_spec
        if (
            normalizer_spec.precompiled_charsmap
            or normalizer_spec.remove_extra_whitespaces
        ):
            self._normaliser = SentencePieceProcessor(model_proto=model_file)

    def cut(self, texts: pa.Array) -> SegmentedTexts:
        """Apply the model's normalisation and split texts into segments, treating nulls as empty."""
        text_offsets, data = flatten_bytes(self._normalised(texts.fill_null("")))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts.reshape(-1)[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(boundaries, data).dictionary_encode()
        segment_offsets, segment_bytes = flatten_bytes(encoded.dictionary)
        starts = segment_offsets[:-1] + np.arange(len(segment_offsets) - 1)
        return SegmentedTexts(
            text_bounds=np.searchsorted(boundaries, text_offsets),
            order=encoded.indices.to_numpy(),
            data=np.insert(segment_bytes, segment_offsets[:-1], 0),
            starts=starts,
            ends=starts + np.diff(segment_offsets),
        )

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._normaliser is not None:
            texts = pa.array(
                map(self._normaliser.normalize, texts.to_pylist()), pa.string()
            )
        elif self.model.normalizer_spec.add_dummy_prefix:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        if _SPACE_MARK.encode() in flatten_bytes(texts)[1].tobytes():
            return pc.replace_substring(texts, _SPACE_MARK, " ")
        return texts


def _find_safe_boundaries(
    patterns: Iterable[bytes], known_chars: set[str], byte_fallback: bool
) -> np.ndarray:
    """Return a mask of the byte pairs that the best path is guaranteed to split between."""
    is_boundary = np.ones((256, 256), bool)
    is_boundary[:, _CONTINUATION_BYTES] = False
    if not byte_fallback:
        # A run of unknown characters becomes one piece, so it must stay in one segment.
        is_boundary[
            :, [byte >= 0x80 or chr(byte) not in known_chars for byte in range(256)]
        ] = False
    for first, second in {pair for pattern in patterns for pair in pairwise(pattern)}:
        is_boundary[first, second] = False
    return is_boundary


def parse_model(model_file: bytes) -> ModelProto:
    """Parse a SentencePiece model, raising ``ValueError`` if it uses unsupported features."""
    model = ModelProto.FromString(model_file)
    trainer_spec = model.trainer_spec
    if trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
        raise ValueError("only unigram and BPE models are supported")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "only models that mark white space at the start of pieces are supported"
        )
    if any(
        piece.type in (_Piece.USER_DEFINED, _Piece.UNUSED) for piece in model.pieces
    ):
        raise ValueError("user-defined and unused pieces are not supported")
    vocab = {piece.piece for piece in model.pieces if piece.type == _Piece.NORMAL}
    if trainer_spec.model_type == TrainerSpec.BPE and not set("".join(vocab)) <= vocab:
        raise ValueError(
            "every character of a BPE model's pieces must be a piece itself"
        )
    return model


@lru_cache(maxsize=2)
def lattice_of(model_file: bytes) -> Lattice:
    """Return the lattice for a model, cached per worker."""
    return Lattice(model_file)
