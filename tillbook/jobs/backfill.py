"""Catch-up and backfill jobs for missed nightly refreshes."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.functions.dates import date_range
from tillbook.jobs.refresh import INCREMENTAL, RefreshRun
from tillbook.jobs.run_log import CATCH_UP_CODE, get_daily_refresh_status
from tillbook.jobs.served_days import ServedDays
from tillbook.jobs.warehouse import Warehouse
from tillbook.plans.changes import affected_orders, filter_modified_on
from tillbook.plans.narrowing import prune_sources
from tillbook.sources.publication import Version
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources


def find_missed_days(
    log: DataFrame, first: date, last: date, processed_days: ServedDays = ServedDays()
) -> list[date]:
    """Return the business days in the date range whose nightly run was skipped or never finished.

    The run log is used only for the time before ``processed_days`` tracking began.
    """
    predates_tracking = col("modified_date") < lit(
        processed_days.since.isoformat()
    ).cast("timestamp_ntz")
    missed_days = get_daily_refresh_status(
        log.filter(predates_tracking), first, last
    ).filter(~col("refreshed"))
    return sorted(
        row.business_date
        for row in missed_days.collect()
        if row.business_date not in processed_days
    )


def get_pending_days(warehouse: Warehouse, first: date, last: date) -> list[date]:
    """Return the days in the date range for which the report still needs a refresh."""
    processed_days = ServedDays.noted_in(warehouse.report.latest())
    return find_missed_days(warehouse.run_log.read(), first, last, processed_days)


def catch_up(
    sources: Sources, warehouse: Warehouse, first: date, last: date
) -> Version:
    """Refresh any days returned by ``get_pending_days`` in a single merge.

    Equivalent to refreshing them sequentially, but needs only one pass over the sources.
    """
    pending_days = get_pending_days(warehouse, first, last)
    if not pending_days:
        return warehouse.report.current()
    return RefreshRun(
        sources, warehouse, INCREMENTAL, pending_days, CATCH_UP_CODE
    ).complete()


def backfill(
    sources: Sources, warehouse: Warehouse, first: date, last: date
) -> dict[date, Version]:
    """Run and publish the nightly refresh for each day in the range. Return the versions by day.

    Progress is committed together with the report, so an interrupted backfill of the same range
    resumes at its first unfinished day; a completed one reruns from the start. The sources are
    pruned to the affected orders once to avoid a full scan per day.
    """
    report = warehouse.report
    days = date_range(first, last)
    period = [first.isoformat(), last.isoformat()]
    progress = report.latest().notes.get("backfill", {})
    version_numbers = progress["versions"] if progress.get("period") == period else []
    if len(version_numbers) == len(days):
        version_numbers = []
    remaining_days = days[len(version_numbers) :]
    with create_scratch_folder(sources.spark, "backfill") as scratch:
        if len(remaining_days) > 1:
            orders = sources["customer_order"]
            affected = affected_orders(
                orders, filter_modified_on(orders, remaining_days)
            )
            sources = prune_sources(
                sources, scratch.store(affected, "affected"), scratch
            )
        for day in remaining_days:
            with RefreshRun(sources, warehouse, INCREMENTAL, [day]) as run:
                run.stage()
                version_numbers = [*version_numbers, report.latest().number + 1]
                run.publish(backfill={"period": period, "versions": version_numbers})
    return {
        day: report.version(number)
        for day, number in zip(days, version_numbers, strict=True)
    }
