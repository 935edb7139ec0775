"""Shingle sets and prefix-filter signatures. Similar sets are guaranteed to share a signature.

The signatures follow Wang et al., "Local similarity search for unstructured text", 2016.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillbook.llm.arrays import (
    lengths_to_offsets,
    extend_hashes,
    flatten_lists,
    parent_indices,
    positions_in_runs,
    concat_ranges,
    run_start_mask,
    mix64,
)

# Extend the filter prefix by one shingle per this many shingles of required overlap.
_SHARED_PER_EXTENSION = 12
# Partition frequent shingles into one more group per this many shingles of required overlap.
_SHARED_PER_GROUP = 6


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose shingle Jaccard similarity is at least ``percent``.

    A shingle is ``words`` consecutive words. The other two settings only affect performance:
    shingles in at most ``rare_limit`` sets are indexed individually, and the rest in combinations
    of size ``combined``.
    """

    words: int = 5
    percent: int = 80
    rare_limit: int = 16
    combined: int = 2

    def __post_init__(self) -> None:
        if not (self.words >= 1 and 0 < self.percent <= 100 and self.combined >= 2):
            raise ValueError(f"impossible settings: {self}")

    def least_overlap(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for a match, also the minimum size of a matching set."""
        return -(-size * self.percent // 100)

    def screening(self, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the extended prefix length and the minimum prefix overlap for a match."""

        def get_extension(set_size: np.ndarray) -> np.ndarray:
            return 1 + (self.least_overlap(set_size) - 1) // _SHARED_PER_EXTENSION

        min_overlap = self.least_overlap(size)
        return size - min_overlap + get_extension(size), get_extension(min_overlap)


def shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A non-blank text with fewer than
    ``length`` words produces a single shingle.
    """
    offsets, words = flatten_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    encoded = words.dictionary_encode()
    non_empty = pc.binary_length(words).to_numpy() > 0
    vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary))
    offsets = lengths_to_offsets(non_empty)[offsets]
    padded = np.insert(
        hashes[encoded.indices.to_numpy()[non_empty]], offsets[1:].repeat(length), 0
    )
    windows = padded
    for shift in range(1, length):
        windows = extend_hashes(windows[:-1], padded[shift:])
    windows = mix64(windows).view(np.int64)
    sets = []
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + text_idx * length
        count = max(end - start - length + 1, end > start)
        sorted_hashes = np.sort(windows[padded_start : padded_start + count])
        sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return sets


def compute_signatures(
    sizes: np.ndarray,
    offsets: np.ndarray,
    shingles: np.ndarray,
    num_rare: np.ndarray,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each signature's set index, hash and reach (maximum match size), sorted by set.

    Set ``s`` has ``sizes[s]`` shingles. Those shared with other sets are stored between its
    offsets, rarest first, and the first ``num_rare[s]`` of them are rare. Any two matching sets
    share a signature whose reach in each set is at least the size of the other.

    The prefix scan counts misses: the shingles another set must lack if it shares none of the
    signatures so far. The prefix ends once the misses exceed what the threshold allows.
    """
    set_ids = parent_indices(offsets)
    shingles = shingles.view(np.uint64)
    positions = np.arange(len(shingles)) - offsets[set_ids]
    num_unshared = sizes - np.diff(offsets)
    max_misses = sizes - config.least_overlap(sizes)
    is_rare = positions < num_rare[set_ids]
    misses = num_unshared[set_ids] + positions
    in_rare_prefix = is_rare & (misses <= max_misses[set_ids])
    signatures = [
        (set_ids[in_rare_prefix], shingles[in_rare_prefix], misses[in_rare_prefix])
    ]

    # A pair is matched at the smaller set's size level, where both sets use the same grouping.
    for level in range(int(sizes.max(initial=0)).bit_length()):
        in_level = (sizes >= 2**level) & (
            config.least_overlap(sizes) < 2 ** (level + 1)
        )
        frequent = ~is_rare & in_level[set_ids]
        signatures.append(
            _group_combinations(
                set_ids[frequent],
                shingles[frequent],
                num_unshared + num_rare,
                max_misses,
                level,
                config,
            )
        )
    set_ids, hashes, misses = map(np.concatenate, zip(*signatures))
    max_match_sizes = (sizes[set_ids] - misses) * (
        100 + config.percent
    ) // config.percent - sizes[set_ids]
    order = np.argsort(set_ids, kind="stable")
    return set_ids[order], hashes[order].view(np.int64), max_match_sizes[order]


def _group_combinations(
    set_ids: np.ndarray,
    shingles: np.ndarray,
    initial_misses: np.ndarray,
    max_misses: np.ndarray,
    level: int,
    config: SimilarityConfig,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Generate signatures from combinations within each group of a prefix's frequent shingles.

    Another set can contain ``combined - 1`` shingles of a group without sharing a combination, so
    the prefix is extended to compensate. Sets too small for that are indexed by single shingles.
    """
    num_groups = config.least_overlap(2**level) // (
        _SHARED_PER_GROUP * (config.combined - 1)
    )
    combination_size = config.combined if num_groups else 1
    group_ids = set_ids * max(num_groups, 1) + (
        shingles % np.uint64(max(num_groups, 1))
    ).view(np.int64)
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = positions_in_runs(group_ids[order])
    inverse_order = np.argsort(order)
    candidates = np.flatnonzero(rank_in_group[inverse_order] >= combination_size - 1)
    misses = initial_misses[set_ids[candidates]] + positions_in_runs(
        set_ids[candidates]
    )
    selected = np.flatnonzero(misses <= max_misses[set_ids[candidates]])
    positions = inverse_order[candidates[selected]]
    hashes = shingles[order[positions]] + np.uint64(level + 1)
    for _ in range(combination_size - 1):
        fanout = rank_in_group[positions]
        selected = selected.repeat(fanout)
        positions = concat_ranges(positions - fanout, fanout)
        hashes = extend_hashes(hashes.repeat(fanout), shingles[order[positions]])
    return set_ids[candidates[selected]], hashes, misses[selected]
