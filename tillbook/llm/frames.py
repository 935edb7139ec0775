"""Shared Spark helpers for Arrow UDFs, intermediate tables and broadcast joins."""

import ctypes
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from threading import Lock
from uuid import uuid4
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillbook.session import changed_settings
from tillbook.sources.folders import OwnFolder
from tillbook.sources.scratch import create_scratch_folder

BROADCAST_LIMIT_VALUES = 2_000_000
CHUNK_BYTES = 2**18

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
_ship_library_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the executors' Python workers once, and limit the Arrow batch size.

    A batch size already configured on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    archive = Path(SparkFiles.getRootDirectory(), "library", "tillbook-workers.zip")
    with _ship_library_lock:
        if archive.exists():
            return
        package_dir = Path(__file__).parents[1]
        archive.parent.mkdir(exist_ok=True)
        with ZipFile(archive, "w", strict_timestamps=False) as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.write(module, module.relative_to(package_dir.parent))
        spark.sparkContext.addPyFile(str(archive))


def iter_chunks(values: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of at most ``chunk_bytes``. A value over the limit gets its own slice."""
    if len(values) > 1 and values.nbytes > chunk_bytes:
        yield from iter_chunks(values[: len(values) // 2], chunk_bytes)
        yield from iter_chunks(values[len(values) // 2 :], chunk_bytes)
    elif len(values):
        yield values


def with_computed_columns(
    df: DataFrame,
    source: Column | str,
    schema_ddl: str,
    compute: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema_ddl`` using an Arrow UDF, without a shuffle.

    ``compute`` takes a chunk of the source column and returns the values of each output column.
    """
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    @arrow_udf(schema)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                results = zip(compute(chunk), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()
        _trim_heap()

    # Mark the UDF nondeterministic so the optimiser doesn't rerun it for each filter on its output.
    return with_struct_fields(
        df, compute_udf.asNondeterministic()(source), schema.names
    )


def _trim_heap() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and glibc would retain it."""
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing any of the same names."""
    temp_col = unique_column_name()
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def unique_column_name() -> str:
    """Generate a random column name that won't collide with existing columns."""
    return f"_{uuid4().hex}"


def broadcast_if_small(
    df: DataFrame, values_per_row: Column | None = None
) -> DataFrame:
    """Count the values in a materialised numeric DataFrame and add a broadcast hint if small."""
    row_size = lit(len(df.columns)) if values_per_row is None else values_per_row
    total_values = df.agg(F.sum(row_size)).first()[0] or 0
    return broadcast(df) if total_values <= BROADCAST_LIMIT_VALUES else df


class Workspace:
    """Intermediate tables kept on the cluster's shared storage so they survive executor loss."""

    def __init__(self, folder: OwnFolder):
        self._folder = folder
        self._tables: dict[str, OwnFolder] = {}

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write a DataFrame and read it back, deleting any previous table with the same name."""
        folder = self._folder.make_child(name)
        stored_df = folder.store(df, "rows")
        if name in self._tables:
            self._tables[name].remove()
        self._tables[name] = folder
        return stored_df


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Workspace]:
    """Yield a workspace that is deleted on exit. Jobs run inside clean up shuffle files eagerly."""
    prepare_workers(spark)
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    with create_scratch_folder(spark, purpose) as folder, changed_settings(
        spark, cleanup_conf
    ):
        yield Workspace(folder)
