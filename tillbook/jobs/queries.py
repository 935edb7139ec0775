"""Queries that run the jobs end to end on a folder of source tables.

Each uses its own scratch warehouse and returns the data it published there. To maintain a
persistent warehouse, call the jobs directly or use the CLI.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.audits.restatements import find_restated_days
from tillbook.functions.codes import is_return
from tillbook.functions.money import money_sum, null_as_zero
from tillbook.jobs.archive import archive_purged, read_archive
from tillbook.jobs.backfill import backfill, catch_up
from tillbook.jobs.migration import fill_added_columns, migrate
from tillbook.jobs.repair import recost_late_invoices, repair_drift
from tillbook.jobs.warehouse import Warehouse
from tillbook.operators.joins import union_with_label
from tillbook.operators.parallel import run_in_parallel
from tillbook.period import BUSINESS_DATE, FIRST_DAY
from tillbook.plans.changes import filter_modified_on, orders_due_per_day
from tillbook.plans.report import report_rows
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources


def _migrated_warehouse(sources: Sources) -> Warehouse:
    warehouse = Warehouse(
        sources.spark, create_scratch_folder(sources.spark, "warehouse").path
    )
    migrate(warehouse, sources["stored_report"])
    return warehouse


def report_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored report migrated to the current schema."""
    return _migrated_warehouse(Sources.from_folder(spark, folder)).report.read()


def report_fill_new_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the migrated report with its two new columns backfilled from the sources."""
    sources = Sources.from_folder(spark, folder)
    warehouse = _migrated_warehouse(sources)
    fill_added_columns(sources, warehouse)
    return warehouse.report.read()


def refresh_catch_up(
    spark: SparkSession,
    folder: str,
    first: date = FIRST_DAY,
    last: date = BUSINESS_DATE,
) -> DataFrame:
    """Return the report after a single merge of all days that the run log shows as missed."""
    sources = Sources.from_folder(spark, folder)
    warehouse = _migrated_warehouse(sources)
    warehouse.run_log.append(sources["run_log"])
    return warehouse.report.read(catch_up(sources, warehouse, first, last))


def report_compaction(
    spark: SparkSession,
    folder: str,
    first: date = BUSINESS_DATE - timedelta(days=4),
    last: date = BUSINESS_DATE,
) -> DataFrame:
    """Return the report after backfilling a date range and compacting the nightly merges."""
    sources = Sources.from_folder(spark, folder)
    warehouse = _migrated_warehouse(sources)
    backfill(sources, warehouse, first, last)
    return warehouse.report.read(warehouse.report.compact())


def refresh_late_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report after recosting orders with late-arriving invoices."""
    sources = Sources.from_folder(spark, folder)
    report = _migrated_warehouse(sources).report
    return report.read(recost_late_invoices(sources, report))


def refresh_drifted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the report after rebuilding only the missing, extra or stale orders."""
    sources = Sources.from_folder(spark, folder)
    report = _migrated_warehouse(sources).report
    return report.read(repair_drift(sources, report))


def report_archive_purged(spark: SparkSession, folder: str) -> DataFrame:
    """Archive purged orders and return all rows, with ``kept_in`` naming each row's table."""
    sources = Sources.from_folder(spark, folder)
    warehouse = _migrated_warehouse(sources)
    archive_purged(sources["customer_order"], warehouse)
    tables = {"archive": read_archive(warehouse), "report": warehouse.report.read()}
    return union_with_label("kept_in", tables)
