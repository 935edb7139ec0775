"""Archive the report rows of orders that were purged from the order database.

A nightly refresh never updates these rows, and a full refresh would drop them.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillbook.jobs.warehouse import Warehouse
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.schemas import REPORT_COLUMNS

_MOVE_ID_KEY = "archive_move"


def archive_purged(orders: DataFrame, warehouse: Warehouse) -> None:
    """Move the report rows whose order id isn't in ``orders`` to the archive.

    Rows are appended to the archive before being deleted from the report. Both tables record
    their last move id in their version metadata, so an interrupted move is detected and completed
    before the next begins. Rows with a null order id stay in the report.
    """
    _finish_pending_move(warehouse)
    move_id = _get_last_move_id(warehouse.archive) + 1
    purged_rows = (
        warehouse.report.read()
        .dropna(subset="customer_order_id")
        .join(orders, "customer_order_id", "anti")
        .select(*REPORT_COLUMNS, lit(move_id).alias(_MOVE_ID_KEY))
    )
    warehouse.archive.append(purged_rows, **{_MOVE_ID_KEY: move_id})
    _finish_pending_move(warehouse)


def read_archive(warehouse: Warehouse) -> DataFrame:
    """Read the archived rows in the report schema."""
    return warehouse.archive.read().drop(_MOVE_ID_KEY)


def _get_last_move_id(table: PublishedTable) -> int:
    return table.latest().notes.get(_MOVE_ID_KEY, 0)


def _finish_pending_move(warehouse: Warehouse) -> None:
    report = warehouse.report
    move_id = _get_last_move_id(warehouse.archive)
    if move_id > _get_last_move_id(report):
        archived_rows = warehouse.archive.read().filter(col(_MOVE_ID_KEY) == move_id)
        with report.change() as change:
            change.delete(report.keys_of(archived_rows).distinct())
            change.publish(**{_MOVE_ID_KEY: move_id})
