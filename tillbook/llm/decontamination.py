"""Detect benchmark contamination in a corpus, including items with altered numbers, names or units.

Items and documents are split into n-gram windows, both as literal text and as templates with typed
placeholders. A size-capped Bloom filter prunes windows during the corpus scan, and the remaining
candidates are joined to the item windows by hash. A run of matching template windows counts as a
leak if the document fills the slots consistently, mapping its values one-to-one to the item's.
"""

from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrays_zip,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    inline,
    least,
    min_by,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tillbook.llm.arrays import to_list_array, concat_ranges
from tillbook.llm.frames import (
    broadcast_if_small,
    unique_column_name,
    with_computed_columns,
    workspace,
)
from tillbook.llm.templates import Tokens, canonical_forms
from tillbook.operators.joins import skew_join
from tillbook.sources.scratch import materialise

_WINDOW_FIELDS = "hash: long, position: long, slots: array<long>"
_FILTER_BITS_PER_WINDOW = 128
_MOST_FILTER_BITS = 2**28
_PROBE_SHIFTS = (0, 18, 36)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching documents against benchmark items.

    ``window`` is the n-gram size in tokens. A shorter item is matched in full if it has at least
    ``shortest`` tokens; below that, matches are indistinguishable from chance. A template window
    needs at least as many words as slots. An item with no such window is matched on its full
    template, regardless of length, if that has at least ``fewest_words`` words; with fewer, it
    would match any list of numbers or names. Slots are consistent if values map one-to-one,
    allowing a mismatch ratio of up to ``1 - min_consistency``.
    """

    window: int = 13
    shortest: int = 6
    min_consistency: float = 0.8
    fewest_words: int = 3

    def __post_init__(self) -> None:
        if not 2 <= self.shortest <= self.window:
            raise ValueError(f"impossible settings: {self}")


def flag_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and the matching items, replacing columns of the same names.

    ``copied_items`` share a literal window with any part of the text, ignoring case and
    punctuation. ``reparameterised_items`` match only by template. Both are arrays of integer keys.
    Items are evaluated independently, so a window shared by several items counts for all of them.

    Null and empty texts are never flagged, and an empty benchmark flags nothing. Duplicate rows on
    either side do not affect matching. An item with a null key sets the flag but is not listed. An
    empty corpus produces empty output.
    """
    items_df = benchmark_df.select(col(item_key).cast("long"), item_text).toDF(
        "item", "text"
    )
    leaks_df = _find_leaks(docs_df.select(col(text).alias("text")), items_df, config)
    leak_col = unique_column_name()
    empty_array = array().cast("array<long>")
    leaks_df = broadcast_if_small(
        leaks_df, 1 + size("copied") + size("reparameterised")
    )
    leaks_df = leaks_df.select(struct("*").alias(leak_col))
    leak = col(leak_col)
    return (
        docs_df.join(leaks_df, xxhash64(text) == leak["text_hash"], "left")
        .withColumn("contaminated", leak.isNotNull())
        .withColumn("copied_items", coalesce(leak["copied"], empty_array))
        .withColumn(
            "reparameterised_items", coalesce(leak["reparameterised"], empty_array)
        )
        .drop(leak_col)
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    text: str = "text",
    item_text: str = "text",
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, leaving the columns unchanged."""
    items_df = benchmark_df.select(xxhash64(item_text), item_text).toDF("item", "text")
    leaks_df = _find_leaks(docs_df.select(col(text).alias("text")), items_df, config)
    hash_col = unique_column_name()
    hashes_df = broadcast_if_small(leaks_df.select(col("text_hash").alias(hash_col)))
    return docs_df.join(hashes_df, xxhash64(text) == col(hash_col), "anti")


def _find_leaks(
    texts_df: DataFrame, items_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the ``copied`` and ``reparameterised`` items for each contaminated ``text_hash``."""
    with workspace(texts_df.sparkSession, "decontamination") as scratch:
        windows_df = scratch.store(_build_item_windows(items_df, config), "windows")
        windows_df = scratch.store(_with_groups(windows_df), "windows")
        lookup_df = scratch.store(_get_representative_windows(windows_df), "wanted")
        lengths = {
            row.length for row in lookup_df.select("length").distinct().collect()
        }
        candidates_df = _find_candidate_windows(
            texts_df, lengths, _build_bloom_filter(lookup_df), config
        )
        passages_df = (
            skew_join(candidates_df, lookup_df, "hash")
            .groupBy(
                "text_hash",
                "group",
                (size("slots") == 0).alias("literal"),
                (col("position") - col("item_position")).alias("shift"),
            )
            .agg(
                flatten(collect_set(arrays_zip("item_slots", "slots"))).alias(
                    "fillings"
                )
            )
            .filter(
                col("literal")
                | (_slot_consistency(col("fillings")) >= config.min_consistency)
            )
        )
        matches_df = passages_df.select("text_hash", "group", "literal").distinct()
        item_matches_df = skew_join(
            matches_df, windows_df.select("group", "item").distinct(), "group"
        )
        copied = sort_array(collect_set(when(col("literal"), col("item"))))
        leaks_df = item_matches_df.groupBy("text_hash").agg(
            copied.alias("copied"),
            array_except(sort_array(collect_set("item")), copied).alias(
                "reparameterised"
            ),
        )
        return materialise(leaks_df, "leaks")


def _slot_consistency(slot_pairs: Column) -> Column:
    """Score the mapping of item to text slot values: 1 if one-to-one, lower with more conflicts."""
    pair_count, item_value_count, text_value_count = (
        size(array_distinct(values))
        for values in (slot_pairs, slot_pairs["item_slots"], slot_pairs["slots"])
    )
    return try_divide(least(item_value_count, text_value_count), pair_count)


def _build_item_windows(items_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the windows to match for each item, with the ``shape`` of their canonical form."""

    def extract_windows(texts: pa.Array) -> list[pa.Array]:
        batches = []
        lengths = range(config.shortest, config.window + 1)
        for tokens in canonical_forms(texts):
            item_starts = tokens.bounds[:-1]
            sizes = np.diff(tokens.bounds)
            shapes = tokens.shapes()
            match_full = sizes >= config.shortest
            match_full &= tokens.word_counts(item_starts, sizes) >= config.fewest_words
            for length, hashes in tokens.windows(lengths):
                eligible = np.minimum(sizes, config.window) == length
                starts = concat_ranges(
                    item_starts[eligible], sizes[eligible] - length + 1
                )
                starts = starts[_has_enough_words(tokens, starts, length)]
                item_idx = tokens.owners(starts)
                match_full[item_idx] = False
                extra_fields = {
                    "shape": shapes[item_idx],
                    "length": np.full(len(starts), length),
                }
                batches.append(
                    _build_window_structs(
                        tokens, starts, length, hashes[starts], **extra_fields
                    )
                )
            for length, starts, hashes in tokens.windows_at(
                item_starts[match_full], set(sizes[match_full])
            ):
                item_idx = tokens.owners(starts)
                is_full = sizes[item_idx] == length
                extra_fields = {
                    "shape": shapes[item_idx[is_full]],
                    "length": sizes[item_idx[is_full]],
                }
                batches.append(
                    _build_window_structs(
                        tokens, starts[is_full], length, hashes[is_full], **extra_fields
                    )
                )
        return [_group_windows_by_text(batches, len(texts))]

    schema_ddl = f"windows array<struct<{_WINDOW_FIELDS}, shape: long, length: long>>"
    hashed_df = items_df.withColumn("item_hash", xxhash64("text"))
    windows_df = with_computed_columns(hashed_df, "text", schema_ddl, extract_windows)
    return windows_df.select("item", "item_hash", inline("windows"))


def _with_groups(windows_df: DataFrame) -> DataFrame:
    """Add a ``group`` key identifying the items that a match on the window applies to.

    For a literal window, the group is every item that contains it. For a template window, it is
    the items with the same shape, because slot consistency is evaluated over whole passages.
    """
    literal_df = windows_df.filter(size("slots") == 0)
    window_items_df = literal_df.select("hash", "item_hash").distinct()
    groups_df = window_items_df.groupBy("hash").agg(bit_xor("item_hash").alias("group"))
    template_df = windows_df.filter(size("slots") > 0).withColumn("group", col("shape"))
    return skew_join(literal_df, groups_df, "hash").unionByName(template_df)


def _get_representative_windows(windows_df: DataFrame) -> DataFrame:
    """Deduplicate each group's windows, taking all slot values from one representative item."""
    position = when(size("slots") > 0, col("position")).alias("item_position")
    slots = min_by("slots", "item_hash").alias("item_slots")
    return windows_df.groupBy("hash", "length", "group", position).agg(slots)


def _has_enough_words(tokens: Tokens, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the windows that have at least as many words as slots."""
    return 2 * tokens.word_counts(starts, length) >= length


def _build_bloom_filter(windows_df: DataFrame) -> np.ndarray:
    """Build a Bloom filter of the window hashes as a byte array of at most 32 MiB.

    Saturation does not affect results; it only sends more false positives to the join.
    """
    target_bits = _FILTER_BITS_PER_WINDOW * (windows_df.count() + 1)
    num_bits = min(2 ** target_bits.bit_length(), _MOST_FILTER_BITS)
    probes = [
        shiftrightunsigned("hash", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    ]
    nonzero_words = (
        windows_df.select(explode(array(*probes)).alias("bit"))
        .groupBy(shiftright("bit", 6).alias("word"))
        .agg(bit_or(expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that the Bloom filter might contain."""
    indices = np.arange(len(hashes))
    for shift in _PROBE_SHIFTS:
        bit_idx = (hashes >> np.uint64(shift)).view(np.int64) & 8 * len(bloom) - 1
        hits = np.flatnonzero(bloom.take(bit_idx >> 3) >> (bit_idx & 7) & 1 == 1)
        indices, hashes = indices[hits], hashes[hits]
    return indices


def _find_candidate_windows(
    texts_df: DataFrame,
    lengths: Collection[int],
    bloom: np.ndarray,
    config: MatchConfig,
) -> DataFrame:
    bloom_bc = texts_df.sparkSession.sparkContext.broadcast(bloom)
    long_lengths = {length for length in lengths if length > config.window}
    standard_lengths = set(lengths) - long_lengths

    def extract_candidates(chunk: pa.Array) -> list[pa.Array]:
        batches, (literal, template) = [], canonical_forms(chunk)
        for tokens in (literal, template):
            for length, hashes in tokens.windows(standard_lengths):
                starts = _probe_bloom_filter(bloom_bc.value, hashes)
                starts = starts[
                    starts + length <= tokens.bounds[tokens.owners(starts) + 1]
                ]
                batches.append(
                    _build_window_structs(tokens, starts, length, hashes[starts])
                )
        if long_lengths:
            # Only full templates exceed the window size, and they start with more slots than words.
            candidate_starts = np.arange(len(template.values) - config.window)
            candidate_starts = candidate_starts[
                ~_has_enough_words(template, candidate_starts, config.window)
            ]
            for length, starts, hashes in template.windows_at(
                candidate_starts, long_lengths
            ):
                hits = _probe_bloom_filter(bloom_bc.value, hashes)
                batches.append(
                    _build_window_structs(template, starts[hits], length, hashes[hits])
                )
        return [
            (
                _group_windows_by_text(batches, len(chunk))
                if batches
                else [[]] * len(chunk)
            )
        ]

    schema_ddl = f"windows array<struct<{_WINDOW_FIELDS}>>"
    hashed_df = texts_df.withColumn("text_hash", xxhash64("text"))
    return with_computed_columns(
        hashed_df, "text", schema_ddl, extract_candidates
    ).select("text_hash", inline("windows"))


def _build_window_structs(
    tokens: Tokens,
    starts: np.ndarray,
    length: int,
    hashes: np.ndarray,
    /,
    **extra_fields: np.ndarray,
) -> tuple[np.ndarray, pa.StructArray]:
    """Return the text indices and Arrow structs of the windows at the given token offsets."""
    text_idx = tokens.owners(starts)
    fields = {
        "hash": hashes.view(np.int64),
        "position": starts - tokens.bounds[text_idx],
        "slots": tokens.slots(starts, length),
        **extra_fields,
    }
    return text_idx, pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _group_windows_by_text(
    found: list[tuple[np.ndarray, pa.StructArray]], text_count: int
) -> pa.ListArray:
    text_idx = np.concatenate([indices for indices, _ in found])
    order = np.argsort(text_idx, kind="stable")
    windows = pa.concat_arrays([structs for _, structs in found]).take(order)
    return to_list_array(
        np.searchsorted(text_idx[order], np.arange(text_count + 1)), windows
    )
