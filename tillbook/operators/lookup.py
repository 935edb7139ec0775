"""ID lookups whose cost scales with the number of IDs rather than the table size."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    get,
    lit,
    pmod,
    shiftright,
    when,
)

from tillbook.operators.joins import any_of, skew_join

MAX_BROADCAST_IDS = 1_000_000

_BLOCK_BITS = 14
_MAX_BLOCKS = 20_000
_MAX_RANGES = 24
_MIN_GAP_FRACTION = 1 / 32
_BULK_ID_THRESHOLD = 100_000
_BULK_FRACTION = 0.25

# Use a prime modulus to avoid collisions between evenly spaced IDs.
_BITMAP_BITS = 2**27 - 39
_ROW_BITS, _WORD_BITS = 10, 6
_WORDS_PER_ROW = 2 ** (_ROW_BITS - _WORD_BITS)


class IdBitmap:
    """Bitmap filter that splits a table into candidate matches and non-matches without a shuffle.

    Each ID in a single-column DataFrame sets one bit, with null treated as 0. The broadcast bitmap
    is at most 16 MiB regardless of the ID count. Collisions can cause false positives, so
    candidates need an exact check.
    """

    def __init__(self, ids: DataFrame):
        row, word, mask = _locate_bit(col(ids.columns[0]))
        positions = ids.select(
            row.alias("_bitmap_row"), word.alias("word"), mask.alias("bit")
        )
        masks = (when(col("word") == i, col("bit")) for i in range(_WORDS_PER_ROW))
        words = array(*(bit_or(mask.otherwise(0)) for mask in masks)).alias(
            "_bitmap_words"
        )
        self._bitmap = broadcast(positions.groupBy("_bitmap_row").agg(words))

    def candidates(self, df: DataFrame, key: Column) -> DataFrame:
        """Return all rows whose ``key`` matches the bitmap, including false positives."""
        return self._join(df, key, "semi")

    def others(self, df: DataFrame, key: Column) -> DataFrame:
        """Return the rows excluded by ``candidates``."""
        return self._join(df, key, "anti")

    def _join(self, df: DataFrame, key: Column, how: str) -> DataFrame:
        row, word, mask = _locate_bit(key)
        is_set = get("_bitmap_words", word).bitwiseAND(mask) != 0
        return df.join(self._bitmap, (row == col("_bitmap_row")) & is_set, how)


def bit_index(key: Column) -> Column:
    """Return the bit index of an ID in an ``IdBitmap``."""
    return pmod(coalesce(key.cast("bigint"), lit(0)), lit(_BITMAP_BITS))


def _locate_bit(key: Column) -> tuple[Column, Column, Column]:
    """Return an ID's bitmap row, word index within that row, and bit mask."""
    index = bit_index(key).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), index % 2**_WORD_BITS)
    return (
        shiftright(index, _ROW_BITS),
        shiftright(index, _WORD_BITS) % _WORDS_PER_ROW,
        mask,
    )


class IdLookup:
    """Filters large tables by a materialised set of single-column or composite IDs.

    A few range predicates covering the first column are pushed down to each scan, so Parquet can
    skip row groups and pages when the table is roughly sorted by that column. IDs too scattered
    for range pruning are only joined. The IDs are counted before deciding to broadcast them.
    """

    def __init__(self, ids: DataFrame):
        ids, id_col = ids.dropna(), ids.columns[0]
        blocks = (
            ids.groupBy(shiftright(id_col, _BLOCK_BITS).alias("block"))
            .agg(
                F.min(id_col).alias("low"),
                F.max(id_col).alias("high"),
                count("*").alias("ids"),
            )
            .orderBy("block")
            .take(_MAX_BLOCKS + 1)
        )
        has_all_blocks = len(blocks) <= _MAX_BLOCKS
        self._count = sum(block.ids for block in blocks)
        can_broadcast = has_all_blocks and self._count <= MAX_BROADCAST_IDS
        self._ids = broadcast(ids) if can_broadcast else ids.distinct()
        self._last_column = ids.select(ids.columns[-1])
        ranges = [(block.low, block.high) for block in blocks]
        self._ranges = _merge_ranges(ranges) if has_all_blocks else None

    @property
    def is_bulk(self) -> bool:
        """Whether the ID set is large and dense enough to match much of the scanned data."""
        if self._ranges is None or self._count < _BULK_ID_THRESHOLD:
            return False
        return self._count >= _BULK_FRACTION * sum(
            high - low + 1 for low, high in self._ranges
        )

    def rows_of(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match the IDs, joining on the ID column names."""
        matched = skew_join(
            self._within_ranges(df), self._ids, self._ids.columns, "semi"
        )
        return matched.select(*df.columns)

    def candidates_in(self, df: DataFrame) -> DataFrame:
        """Return ``rows_of(df)`` plus possible false positives, without shuffling ``df``."""
        return self._bitmap.candidates(
            self._within_ranges(df), col(self._ids.columns[-1])
        )

    @cached_property
    def _bitmap(self) -> IdBitmap:
        return IdBitmap(self._last_column)

    def _within_ranges(self, df: DataFrame) -> DataFrame:
        if self._ranges is None:
            return df
        predicates = [
            col(self._ids.columns[0]).between(low, high) for low, high in self._ranges
        ]
        return df.filter(any_of([lit(False), *predicates]))


def cluster_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys`` so the written data suits lookups on the first key."""
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def _merge_ranges(ranges: Sequence[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge ascending ranges, preserving only the widest gaps.

    Each range adds a per-row predicate, so a gap is preserved only if it skips enough IDs.
    """
    if not ranges:
        return []
    gaps = sorted((ranges[i][0] - ranges[i - 1][1], i) for i in range(1, len(ranges)))
    covered, splits = ranges[-1][1] - ranges[0][0], []
    while (
        gaps
        and len(splits) < _MAX_RANGES - 1
        and gaps[-1][0] >= _MIN_GAP_FRACTION * covered
    ):
        width, i = gaps.pop()
        covered -= width
        splits.append(i)
    splits.sort()
    return [
        (ranges[a][0], ranges[b - 1][1])
        for a, b in zip([0, *splits], [*splits, len(ranges)])
    ]
