"""Skew-tolerant joins and size-checked broadcasts."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes, which is based on the source file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast limit.

    A DataFrame of unknown size, such as a database table, is not considered small.
    """
    return estimate_size_bytes(rows) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to a stored table if it is small; otherwise joins shuffle it as usual.

    The table must have a unique key. Duplicate rows compress so well that file size is misleading.
    """
    return broadcast(rows) if is_small(rows) else rows


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on id columns so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come directly from a shuffle and nothing
    downstream reuses the join's partitioning. Next to an aggregate or another join on the same
    key it eliminates that shuffle instead, and a hot key ends up in one task. Recomputing the first
    join key before and after the join isolates it in its own stage. A plain ``join`` is enough
    when the adjacent operations use different keys.
    """
    keys = [on] if isinstance(on, str) else list(on)

    def invalidate_partitioning(rows: DataFrame) -> DataFrame:
        # Use a bitwise OR as the no-op, because the optimiser would simplify "+ 0" away.
        return rows.withColumn(keys[0], col(keys[0]).bitwiseOR(0))

    return invalidate_partitioning(
        invalidate_partitioning(left).join(invalidate_partitioning(right), keys, how)
    )


def skew_safe_anti_join(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left`` with no match in ``right``, tolerating skewed or null keys.

    Spark can split a hot key only on the left side of a left join. If the right side may be
    skewed, union this result with an inner join instead.
    """
    return skew_join(left, right.select(*on).distinct(), on, "anti")


def flag_matches(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], flag: str
) -> DataFrame:
    """Add a boolean column marking rows with a match in ``keys``, which must be unique by ``on``."""
    joined = skew_join(rows, keys.select(*on, lit(True).alias(flag)), on, "left")
    return joined.fillna(False, flag)


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join using null-safe equality. The key columns are taken from ``left``."""
    aliases = {key: f"_right_{key}" for key in on}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label_col: str, dfs: Mapping[Any, DataFrame]) -> DataFrame:
    """Like ``union_by_name``, with each DataFrame's key in a leading column named ``label_col``."""
    return union_by_name(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(operator.or_, conditions)
