"""Viterbi forward pass shared by encoding and token counting.

The automaton scans each segment once. At each position its output links list the pieces that end
there, longest first, and each one relaxes the best score of that position. A later piece must
score strictly higher, which matches SentencePiece's tie-breaking rule.

A unigram model selects the highest-scoring path. BPE scores are merge ranks, so for BPE a piece
may follow another only if encoding their concatenated text yields the same two pieces. This
constraint leaves exactly one path, which is the BPE encoding.
"""

import numpy as np

from tillbook.llm.lattice import NO_PIECE, Lattice, SegmentedTexts

# Below this many active segments, vectorised operations are slower than a scalar loop.
_SIDE_BY_SIDE_FROM = 32
_LONGEST_CHARACTER = 4


class Viterbi:
    """Best path to each position, stored as its ``last`` piece and optional token ``counts``.

    Unknown characters count once per byte, or once per run if the model has no byte fallback.
    """

    def __init__(
        self, lattice: Lattice, segments: SegmentedTexts, counting: bool = False
    ):
        self._lattice, self._data = lattice, segments.data
        self._widths = _character_widths(segments.data)
        self._best = np.full(len(segments.data), -np.inf)
        self._best[segments.starts] = 0
        self.last = np.full(len(segments.data), NO_PIECE)
        self.counts = np.zeros(len(segments.data), np.int64) if counting else None

        lengths = segments.ends - segments.starts
        longest_first = np.argsort(-lengths, kind="stable")
        positions = segments.starts[longest_first]
        states = np.zeros(len(lengths), int)
        for num_active in len(lengths) - np.cumsum(np.bincount(lengths)):
            positions = positions[:num_active]
            states = states[:num_active]
            if num_active < _SIDE_BY_SIDE_FROM:
                break
            positions = positions + 1
            states = self._step(positions, states)
        for pos, state, end in zip(
            positions.tolist(), states.tolist(), segments.ends[longest_first]
        ):
            self._finish(range(pos + 1, end + 1), state)

    def _step(self, positions: np.ndarray, states: np.ndarray) -> np.ndarray:
        """Advance every active segment by one byte and return the new automaton states."""
        lattice = self._lattice
        automaton = self._lattice.automaton
        states = (
            automaton.moves.reshape(-1)
            .take(states * 256 + self._data.take(positions))
            .astype(int)
        )
        pieces = automaton.longest.take(states)
        self._relax(positions, pieces)
        unknown = positions[
            ~lattice.ends_known.take(pieces) & (self._widths.take(positions) > 0)
        ]
        self._relax(unknown, self._widths[unknown].astype(int) + lattice.size - 1)
        return states

    def _relax(self, positions: np.ndarray, pieces: np.ndarray) -> None:
        """Relax each position with its piece, then with the pieces along its output links."""
        lattice = self._lattice
        while len(matched := np.flatnonzero(pieces != NO_PIECE)):
            positions, pieces = positions.take(matched), pieces.take(matched)
            origins = positions - lattice.lengths.take(pieces)
            scores = self._best.take(origins) + lattice.scores.take(pieces)
            is_better = scores > self._best.take(positions)
            if lattice.rule:
                is_better &= lattice.rule.allows(self.last.take(origins), pieces)
            improved = np.flatnonzero(is_better)
            self._keep(
                *(
                    values.take(improved)
                    for values in (positions, pieces, origins, scores)
                )
            )
            pieces = lattice.automaton.shorter.take(pieces)
            if lattice.rule:
                pieces[improved] = NO_PIECE

    def _finish(self, positions: range, state: int) -> None:
        """Process the rest of one long segment with the scalar equivalent of ``_step``."""
        lattice = self._lattice
        automaton = self._lattice.automaton
        rule = self._lattice.rule
        for pos in positions:
            state = automaton.moves.item(state, self._data.item(pos))
            pieces = [longest := automaton.longest.item(state)]
            while pieces[-1] != NO_PIECE:
                pieces.append(automaton.shorter.item(pieces[-1]))
            pieces.pop()
            if self._widths[pos] and not lattice.ends_known[longest]:
                pieces.append(self._widths.item(pos) + lattice.size - 1)
            for piece in pieces:
                origin = pos - lattice.lengths.item(piece)
                score = self._best.item(origin) + lattice.scores.item(piece)
                allowed = not rule or rule.allows_one(self.last.item(origin), piece)
                if allowed and score > self._best.item(pos):
                    self._keep(pos, piece, origin, score)

    def _keep(self, positions, pieces, origins, scores) -> None:
        """Record improved paths. The arguments must be all arrays or all scalars."""
        self._best[positions], self.last[positions] = scores, pieces
        if self.counts is not None:
            lattice = self._lattice
            self.counts[positions] = self.counts[origins] + lattice.id_counts[pieces]
            if not lattice.spells_bytes:
                self.counts[positions] -= (
                    np.minimum(pieces, self.last[origins]) >= lattice.size
                )


def _character_widths(data: np.ndarray) -> np.ndarray:
    """Return each UTF-8 character's byte length at its last byte, and 0 elsewhere."""
    is_continuation = data & 0xC0 == 0x80
    widths = np.ones(len(data), np.uint8)
    for _ in range(_LONGEST_CHARACTER - 1):
        widths[1:] = widths[:-1] * is_continuation[1:] + 1
    widths[:-1] *= ~is_continuation[1:]
    return widths
