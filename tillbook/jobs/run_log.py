"""The append-only log in which every refresh records its progress."""

from collections.abc import Iterable
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    col,
    date_sub,
    explode,
    lit,
    lower,
    rtrim,
    to_date,
)

from tillbook.functions.dates import explode_date_range
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import ID, RUN_LOG_SCHEMA, empty_dataframe

# Nightly run monitoring expects these exact values in the progress rows.
EVENT_CODE = "EOD Event"
STEP_NAMES = (*(f"Step {number}" for number in range(1, 13)), "Step end")
END_STEP = len(STEP_NAMES)
DEFAULT_ID = 0

# Catch-up runs use a separate code so they aren't mistaken for the nightly run.
CATCH_UP_CODE = "EOD Catch-up"


def get_utc_now() -> datetime:
    """Return the current time in the log's format: naive UTC, truncated to seconds."""
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


class RunLog:
    """An append-only log stored as a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)

    def create(self) -> None:
        """Create an empty log if none exists."""
        if not self._folder.exists():
            self.append(empty_dataframe(self._spark, RUN_LOG_SCHEMA))

    def read(self) -> DataFrame:
        """Read all rows logged so far."""
        return self._spark.read.schema(RUN_LOG_SCHEMA).parquet(self._folder.path)

    def later_than_now(self) -> Column:
        """Return a predicate that filters a later ``read`` to the rows logged after this call."""
        return ~col("_metadata.file_name").isin(self._folder.names())

    def append(self, df: DataFrame) -> None:
        """Append rows in the log schema, e.g. from an older log. Null ids become ``DEFAULT_ID``."""
        df = df.select(*RUN_LOG_SCHEMA.names).fillna(DEFAULT_ID, "id")
        df.write.mode("append").parquet(self._folder.path)

    def record(self, steps: Iterable[int], code: str = EVENT_CODE) -> None:
        """Log the given step numbers (1 to ``END_STEP``) with the current timestamp."""
        self.append(self._step_rows(steps, code))

    def _step_rows(self, steps: Iterable[int], code: str) -> DataFrame:
        return self._spark.range(1, numPartitions=1).select(
            lit(DEFAULT_ID).cast(ID).alias("id"),
            lit(get_utc_now().isoformat()).cast("timestamp_ntz").alias("modified_date"),
            lit(code).alias("code"),
            explode(lit([STEP_NAMES[step - 1] for step in steps])).alias("description"),
        )


def parse_logged_steps(log: DataFrame) -> DataFrame:
    """Parse timestamped progress rows into distinct ``logged_at`` and ``step`` number pairs.

    Text matching ignores case and trailing spaces.
    """
    step_names = lit([name.lower() for name in STEP_NAMES])
    step = array_position(step_names, lower(rtrim("description"))).cast("int")
    return (
        log.filter(lower(rtrim("code")) == EVENT_CODE.lower())
        .select(col("modified_date").alias("logged_at"), step.alias("step"))
        .filter(col("logged_at").isNotNull() & (col("step") > 0))
        .distinct()
    )


def get_daily_refresh_status(log: DataFrame, first: date, last: date) -> DataFrame:
    """Return each ``business_date`` in the range and whether a run finished the following day."""
    processed_days = (
        parse_logged_steps(log)
        .filter(col("step") == END_STEP)
        .select(date_sub(to_date("logged_at"), 1).alias("served_date"))
        .distinct()
    )
    date_spine = log.sparkSession.range(1, numPartitions=1).select(
        explode_date_range(first, last).alias("business_date")
    )
    return date_spine.join(
        processed_days, col("business_date") == col("served_date"), "left"
    ).select("business_date", col("served_date").isNotNull().alias("refreshed"))
