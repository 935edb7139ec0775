r"""Lossless CSV reading and writing.

The files follow RFC 4180: a header, commas, and doubled quotes within quoted fields. Null is
written as ``\N`` to distinguish it from an empty string. Strings that start with a backslash (and
could be mistaken for a marker) or contain a NUL character (which CSV parsers drop) are
written as ``\x`` followed by their hex-encoded UTF-8 bytes.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, unhex, when
from pyspark.sql.types import StructType

from tillbook.session import changed_settings
from tillbook.sources.schemas import TEXT

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": r"\N",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
_HEX_MARKER = r"\x"

# Multiline CSV files aren't splittable across tasks, so cap their size.
MAX_ROWS_PER_FILE = 1_000_000

# CSV writers use little memory. A task sorts by partition columns only above this many open files.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "256"}


def write_delimited(
    df: DataFrame, path: str, partition_cols: Sequence[str] = ()
) -> None:
    """Write a DataFrame as CSV to a new ``path``, partitioned by ``partition_cols``."""
    escaped_df = _map_string_columns(df, _escape_text)
    writer = escaped_df.write.partitionBy(*partition_cols).option(
        "maxRecordsPerFile", MAX_ROWS_PER_FILE
    )
    with changed_settings(df.sparkSession, _CONCURRENT_WRITER_CONF):
        writer.options(**_CSV_OPTIONS, quoteAll=True).csv(path)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files under ``path`` recursively, failing on a header mismatch or malformed value."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS,
        multiLine=True,
        recursiveFileLookup=True,
        enforceSchema=False,
        mode="FAILFAST",
    )
    return _map_string_columns(reader.csv(path), _unescape_text)


def _escape_text(text: Column) -> Column:
    needs_escaping = text.startswith("\\") | text.contains("\0")
    return when(needs_escaping, concat(lit(_HEX_MARKER), F.hex(text))).otherwise(text)


def _unescape_text(text: Column) -> Column:
    hex_digits = text.substr(lit(len(_HEX_MARKER) + 1), length(text))
    return when(text.startswith(_HEX_MARKER), unhex(hex_digits).cast(TEXT)).otherwise(
        text
    )


def _map_string_columns(
    df: DataFrame, transform: Callable[[Column], Column]
) -> DataFrame:
    string_cols = [field.name for field in df.schema if field.dataType == TEXT]
    return df.withColumns({name: transform(col(name)) for name in string_cols})
