"""Working space in the cluster's shared folder, for results that must outlive an executor."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, SparkSession

from tillbook.sources.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Arguments = ParamSpec("Arguments")

_scoped_tables: ContextVar[list[OwnFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the session names for checkpoints.

    Only a session on a single machine may go without one; it is given a temporary folder.
    """
    context = spark.sparkContext
    named = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if named:
        return named
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tillbook-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """A new, empty folder in the shared folder, which lasts as long as the application."""
    folder = Folder(spark, get_shared_folder(spark)).make_child(f"tillbook-{purpose}")
    folder.remove_at_exit()
    return folder


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once, into a scratch table, and return them as read from there.

    This cuts the lineage as a checkpoint does. In addition later readers can prune columns,
    and the planner knows the true size when it chooses how to join.
    """
    folder = create_scratch_folder(rows.sparkSession, purpose)
    if (short_lived := _scoped_tables.get()) is not None:
        short_lived.append(folder)
    return folder.store(rows, "rows")


def without_leftovers(
    build: Callable[Arguments, DataFrame],
) -> Callable[Arguments, DataFrame]:
    """Make a function store its result and free all that it had to ``materialise`` on the way."""

    @wraps(build)
    def stored(*args: Arguments.args, **kwargs: Arguments.kwargs) -> DataFrame:
        with _scratch_table_scope() as tables:
            result = materialise(build(*args, **kwargs), build.__name__)
            kept = tables.pop()
        if (outer := _scoped_tables.get()) is not None:
            outer.append(kept)
        return result

    return stored


@contextmanager
def _scratch_table_scope() -> Iterator[list[OwnFolder]]:
    token = _scoped_tables.set(tables := [])
    try:
        yield tables
    finally:
        _scoped_tables.reset(token)
        for table in tables:
            table.remove()
