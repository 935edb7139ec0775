"""A versioned, merge-on-read Parquet table that supports upserts and deletes by key.

Nightly updates are spread across all of the report's files, so copy-on-write
would rewrite the whole report. Instead, each change stores only its deleted keys and inserted
rows, and readers apply the changes with a single anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence, xxhash64
from pyspark.sql.types import IntegralType, StructType

from tillbook.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    all_of,
    estimate_size_bytes,
    union_by_name,
)
from tillbook.operators.lookup import IdBitmap, bit_index
from tillbook.sources.publication import Draft, Publication, Version
from tillbook.sources.schemas import SchemaError, empty_dataframe, schemas_match

MAX_CHANGES = 12
"""Number of changes a table can accumulate before the most recent ones are compacted."""

MAX_BROADCAST_KEY_BYTES = 1024 * 1024
"""Deleted keys above this on-disk size are shuffled, as they are many times larger in memory."""

_INSERTED = "inserted"
_DELETED = "deleted"


class PublishedTable(Publication):
    """A table that allows duplicate rows and publishes a version per overwrite, append or upsert.

    ``key`` specifies the columns, or named expressions, used to match rows for deletion. Keys
    need not be unique, and matching is null-safe.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] | Mapping[str, Column] = (),
    ):
        super().__init__(spark, path)
        self.key = (
            dict(key) if isinstance(key, Mapping) else {name: col(name) for name in key}
        )

    def create(self, schema: StructType) -> None:
        """Publish an empty table if the table doesn't exist."""
        if not self.exists():
            self.replace(empty_dataframe(self.spark, schema))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read a version (the current one by default) as a snapshot unaffected by later changes."""
        version = version or self.current()
        return self._rows(version.folders, _schema(version))

    def read_before(self, version: Version) -> DataFrame:
        """Read the snapshot preceding ``version``, which is empty for the first version."""
        if version.number == 1:
            return empty_dataframe(self.spark, _schema(version))
        return self.read(self.version(version.number - 1))

    def inserted_by(self, version: Version) -> DataFrame:
        """Return the rows inserted by the change that published ``version``."""
        return self._inserted(version.folders[-1], _schema(version))

    def deleted_by(self, version: Version) -> DataFrame:
        """Return the rows deleted by the change that published ``version``."""
        previous_df = self.read_before(version)
        if len(version.folders) == 1:
            return previous_df
        keys_df = self._deleted(version.folders[-1], _schema(version))
        if keys_df is None:
            return previous_df.limit(0)
        if estimate_size_bytes(keys_df) > MAX_BROADCAST_KEY_BYTES:
            key_id, row_id = self._ids(keys_df)
            previous_df = IdBitmap(keys_df.select(key_id)).candidates(
                previous_df, row_id
            )
            keys_df = keys_df.hint("merge")
        return self._join_keys(previous_df, keys_df, "semi")

    def change(self, label: str = "change") -> TableChange:
        """Start a transaction of deletes and inserts. ``label`` is included in its folder name."""
        folders = self.latest().folders
        if len(folders) > MAX_CHANGES:
            self._fold(self._first_worth_folding(folders))
        return TableChange(self, label)

    def replace(self, df: DataFrame, **notes: Any) -> Version:
        """Overwrite the table with ``df``. The schema may change."""
        with TableChange(self) as change:
            change.delete_all()
            change.insert(df)
            return change.publish(**notes)

    def append(self, df: DataFrame, **notes: Any) -> Version:
        """Append ``df`` to the table."""
        with self.change() as change:
            change.insert(df)
            return change.publish(**notes)

    def upsert(self, df: DataFrame, **notes: Any) -> Version:
        """Upsert ``df``, replacing all existing rows with matching keys."""
        with self.change() as change:
            change.delete(self.keys_of(change.insert(df)))
            return change.publish(**notes)

    def compact(self) -> Version:
        """Rewrite the table as plain Parquet files, so that reads need no join."""
        return self._fold(0)

    def compact_if_costly(self) -> None:
        """Compact if the deleted keys exceed the broadcast limit, to avoid a shuffle on every read."""
        delete_folders = (
            self.data / f"{folder}/{_DELETED}" for folder in self.current().folders[1:]
        )
        if (
            sum(folder.size() for folder in delete_folders if folder.exists())
            > BROADCAST_LIMIT_BYTES
        ):
            self.compact()

    def keys_of(self, df: DataFrame) -> DataFrame:
        """Select the key columns for each row of ``df``."""
        return df.select(*(expr.alias(name) for name, expr in self.key.items()))

    def _inserted(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data.path}/{folder}/{_INSERTED}"
        )

    def _deleted(self, folder: str, schema: StructType) -> DataFrame | None:
        delete_folder = self.data / f"{folder}/{_DELETED}"
        if not delete_folder.exists():
            return None
        key_schema = self.keys_of(self._inserted(folder, schema)).schema
        return self.spark.read.schema(key_schema).parquet(delete_folder.path)

    def _rows(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        """Merge the given changes, applying each one's deletes to the rows inserted before it."""
        inserts = [
            self._inserted(folder, schema).withColumn("_inserted_at", lit(index))
            for index, folder in enumerate(folders)
        ]
        deletes = {
            index: keys_df.withColumn("_deleted_at", lit(index))
            for index, folder in enumerate(folders)
            if index > 0 and (keys_df := self._deleted(folder, schema)) is not None
        }
        if deletes:
            last = max(deletes)
            live_df = self._surviving(
                union_by_name(inserts[:last]), union_by_name(deletes.values()), last
            )
            inserts = [live_df, *inserts[last:]]
        return union_by_name(inserts).drop("_inserted_at")

    def _surviving(
        self, df: DataFrame, keys_df: DataFrame, num_changes: int
    ) -> DataFrame:
        """Drop rows whose key was deleted by a later change. ``df`` spans ``num_changes`` changes.

        If the keys are too large to broadcast, a bitmap prefilter limits the shuffle to candidate rows.
        """
        deleted_later = col("_deleted_at") > col("_inserted_at")
        if estimate_size_bytes(keys_df) <= MAX_BROADCAST_KEY_BYTES:
            return self._join_keys(df, keys_df, "anti", deleted_later)
        key_id, row_id = (
            bit_index(id_col) * num_changes + col("_inserted_at")
            for id_col in self._ids(keys_df)
        )
        earlier_index = explode(sequence(lit(0), col("_deleted_at") - 1))
        bitmap = IdBitmap(
            keys_df.withColumn("_inserted_at", earlier_index).select(key_id)
        )
        unmatched_df = self._join_keys(
            bitmap.candidates(df, row_id), keys_df.hint("merge"), "anti", deleted_later
        )
        return union_by_name([bitmap.others(df, row_id), unmatched_df])

    def _ids(self, keys_df: DataFrame) -> list[Column]:
        """Return the first key column for deleted keys and for table rows, hashed if not integral."""
        name, expr = next(iter(self.key.items()))
        is_integral = isinstance(keys_df.schema[name].dataType, IntegralType)
        return [
            column if is_integral else xxhash64(column) for column in (col(name), expr)
        ]

    def _join_keys(
        self, df: DataFrame, keys_df: DataFrame, how: str, *extra_conditions: Column
    ) -> DataFrame:
        key_conditions = (
            expr.eqNullSafe(col(f"_key_{name}")) for name, expr in self.key.items()
        )
        renamed_keys_df = keys_df.withColumnsRenamed(
            {name: f"_key_{name}" for name in self.key}
        )
        return df.join(
            renamed_keys_df, all_of([*key_conditions, *extra_conditions]), how
        )

    def _first_worth_folding(self, folders: Sequence[str]) -> int:
        """Find the oldest change no larger than all later ones combined, to keep large rewrites rare."""
        sizes = [(self.data / folder).size() for folder in folders]
        max_start = len(sizes) - 2
        return next(
            (
                index
                for index in range(max_start)
                if sizes[index] <= sum(sizes[index + 1 :])
            ),
            max_start,
        )

    def _fold(self, first: int) -> Version:
        """Compact the changes from index ``first`` onward into one, leaving the rows unchanged."""
        with TableChange(self, keep=first) as change:
            folders = change.base.folders[first:]
            schema = _schema(self.current())
            deletes = [self._deleted(folder, schema) for folder in folders]
            deletes = [keys_df for keys_df in deletes if keys_df is not None]
            if first > 0 and deletes:
                change.delete(union_by_name(deletes).distinct())
            change.insert(self._rows(folders, schema))
            return change.publish(content_id=content_id(change.base))


class TableChange(Draft):
    """Deletes and inserts that are committed atomically. Deletes apply only to pre-existing rows."""

    def __init__(
        self, table: PublishedTable, label: str = "change", keep: int | None = None
    ):
        super().__init__(table, label)
        self._table = table
        self._kept = self.base.folders[:keep]
        self._schema: StructType | None = None

    def delete_all(self) -> None:
        """Delete all existing rows."""
        self._kept = ()

    def delete(self, keys_df: DataFrame) -> DataFrame:
        """Delete existing rows with these keys and return the staged keys."""
        return self.write(keys_df.select(*self._table.key), _DELETED)

    def insert(self, df: DataFrame) -> DataFrame:
        """Insert ``df`` and return the staged rows."""
        if self._kept and not schemas_match(df.schema, _schema(self.base)):
            raise SchemaError(
                f"{self._table.root.path} can't take {df.schema.simpleString()}"
            )
        staged_df = self.write(df, _INSERTED)
        self._schema = staged_df.schema
        return staged_df

    def publish(self, **notes: Any) -> Version:
        """Commit the change as the table's current version."""
        if self._schema is None:
            self.insert(empty_dataframe(self._table.spark, _schema(self.base)))
        metadata = {"content_id": self.folder.name, "schema": self._schema.jsonValue()}
        return self._publish(self._kept, {**metadata, **notes})


def content_id(version: Version) -> str:
    """Return a unique ID for a version's contents that is stable across compactions."""
    return version.notes["content_id"]


def _schema(version: Version) -> StructType:
    return StructType.fromJson(version.notes["schema"])
