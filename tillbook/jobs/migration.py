"""One-off migration of the report to the current schema."""

from pyspark.sql import DataFrame

from tillbook.jobs.warehouse import Warehouse
from tillbook.plans.layout import migrate_to_current_schema, backfill_added_columns
from tillbook.sources.schemas import REPORT_SCHEMA, schemas_match
from tillbook.sources.tables import Sources


def migrate(warehouse: Warehouse, stored_report: DataFrame) -> None:
    """Migrate the report to the current schema and create the run log if it is missing.

    ``stored_report`` is imported only if the warehouse has no report. An already migrated report
    is left unchanged, so the job is idempotent.
    """
    report = warehouse.report
    if not report.exists():
        report.replace(migrate_to_current_schema(stored_report))
    elif not schemas_match(report.read().schema, REPORT_SCHEMA):
        report.replace(migrate_to_current_schema(report.read()))
    warehouse.run_log.create()


def fill_added_columns(sources: Sources, warehouse: Warehouse) -> None:
    """Backfill the two columns added by the migration, without rebuilding any rows."""
    warehouse.report.replace(backfill_added_columns(warehouse.report.read(), sources))
