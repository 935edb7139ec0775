"""Loading and schema validation for the order database's tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import cache, cached_property, lru_cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillbook.operators.joins import broadcast_if_small, is_small
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import SCHEMAS, validate_columns


def file_name(table: str) -> str:
    """Return the file name of a table's Parquet extract."""
    return f"{table}.parquet"


class Sources:
    """A set of source tables, accessed as ``sources["order_detail"]``.

    Tables are loaded lazily. A missing or mistyped column raises ``SchemaError`` on first access,
    before any processing starts. Undeclared columns are dropped.
    """

    def __init__(self, spark: SparkSession, load_table: Callable[[str], DataFrame]):
        self.spark = spark
        self._open_checked = cache(
            lambda name: _select_declared_columns(name, load_table(name))
        )

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read tables from ``<folder>/<table>.parquet``, each a single file or a folder of files."""
        return cls(spark, partial(_read_parquet, Folder(spark, folder)))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Sources:
        """Read tables by name from a database in the session's catalog."""
        return cls(spark, lambda name: spark.table(f"{database}.{name}"))

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_checked(name)

    def check(self, names: Iterable[str]) -> None:
        """Validate these tables eagerly, so that a job fails fast on a schema mismatch."""
        for name in names:
            self._open_checked(name)

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy of these sources with the named tables overridden."""
        return Sources(
            self.spark,
            lambda name: overrides[name] if name in overrides else self[name],
        )

    def shuffled_if_large(self) -> Sources:
        """Return sources with sort-merge hints that prevent oversized broadcasts in multi-join plans.

        Spark estimates a scan's size from its columns' share of the compressed files. Millions of IDs
        can look small that way, and the plan would hold all such tables in memory at once. So, except
        for ``code_lookup``, the hint is omitted only if the full table and ``order_detail`` are small.
        """

        def load_table(name: str) -> DataFrame:
            df = self[name]
            can_broadcast = name == "code_lookup" or (
                is_small(df) and is_small(self["order_detail"])
            )
            return df if can_broadcast else df.hint("merge")

        return Sources(self.spark, load_table)

    def codes(self, kind: str) -> DataFrame:
        """Return the ``code_lookup`` rows of one kind as ``<kind>_id`` and ``<kind>_code``, for joins."""
        return self._code_lookup.filter(col("kind") == kind).select(
            col("code_id").alias(f"{kind}_id"), col("code").alias(f"{kind}_code")
        )

    @cached_property
    def _code_lookup(self) -> DataFrame:
        return broadcast_if_small(self["code_lookup"])


def _read_parquet(folder: Folder, table: str) -> DataFrame:
    spark = folder.spark
    path = f"{folder.path}/{file_name(table)}"
    fingerprint = folder.file_stamp(file_name(table))
    return (
        spark.read.parquet(path)
        if fingerprint is None
        else _read_file_cached(spark, path, fingerprint)
    )


@lru_cache(maxsize=64)
def _read_file_cached(
    spark: SparkSession, path: str, _stamp: tuple[int, int]
) -> DataFrame:
    """Read a Parquet file, memoised until it changes because schema inference runs a Spark job."""
    return spark.read.parquet(path)


def _select_declared_columns(name: str, df: DataFrame) -> DataFrame:
    expected_schema = SCHEMAS[name]
    validate_columns(name, df.schema, expected_schema)
    # Column count and order are the only way to tell whether a stored report has been migrated.
    if name == "stored_report" or df.columns == expected_schema.names:
        return df
    return df.select(*expected_schema.names)
