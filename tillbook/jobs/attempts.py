"""Trace the progress of a refresh attempt from the resulting warehouse state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillbook.functions.money import null_as_zero
from tillbook.jobs.refresh import KINDS_OF_ROW, RefreshRun, rows_per_kind
from tillbook.jobs.run_log import END_STEP, parse_logged_steps
from tillbook.jobs.warehouse import Warehouse
from tillbook.sources.schemas import REPORT_SCHEMA, SchemaError, empty_dataframe
from tillbook.sources.scratch import materialise


def run_traced_attempt(
    run: RefreshRun, warehouse: Warehouse, publish: bool = True
) -> DataFrame:
    """Stage a refresh, publish it if ``publish`` is true, and return the steps it logged.

    ``step_rows`` is the row count for the step's row kind; it is null for the end step and when a
    source schema error aborted the attempt. ``report_rows`` and ``staging_left`` describe the
    warehouse afterwards. The result is materialised because the next attempt clears the staging
    data it is computed from.
    """
    is_new_entry = warehouse.run_log.later_than_now()
    is_staged = True
    try:
        new_rows = run.stage()
    except SchemaError:
        new_rows, is_staged = (
            empty_dataframe(warehouse.report.spark, REPORT_SCHEMA),
            False,
        )
    if is_staged and publish:
        run.publish()
    steps = parse_logged_steps(warehouse.run_log.read().filter(is_new_entry))
    has_row_count = lit(is_staged) & (col("step") < END_STEP)
    trace = (
        steps.withColumn("kind", (col("step") - 1) % len(KINDS_OF_ROW))
        .join(rows_per_kind(new_rows), "kind", "left")
        .select(
            "step",
            "logged_at",
            when(has_row_count, null_as_zero("rows")).alias("step_rows"),
            lit(warehouse.report.read().count()).cast("bigint").alias("report_rows"),
            lit(run.has_staging()).alias("staging_left"),
        )
    )
    return materialise(trace, "attempt")
