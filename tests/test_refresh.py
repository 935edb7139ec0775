from datetime import date, datetime, timedelta

import pytest

from tests.shop import BUSINESS_DAY_NOON, UNKNOWN
from tests.support import row_multiset, make_df, values
from tillbook.jobs.backfill import backfill, catch_up, find_missed_days
from tillbook.jobs.migration import migrate
from tillbook.sources.schemas import RUN_LOG_SCHEMA

DAY = BUSINESS_DAY_NOON.date()


def setup_migrated_warehouse(shop, warehouse):
    sources = shop.sources()
    migrate(warehouse, sources["stored_report"])
    return sources


def add_stale_sale(shop, **columns):
    order = shop.sale(**columns)
    shop.line(order)
    shop.stored_row(order)
    return order


def collect_report_rows(warehouse):
    return row_multiset(warehouse.report.read(), "customer_order_id", "part_no")


def collect_log_descriptions(warehouse):
    return row_multiset(warehouse.run_log.read(), "description")


def test_day_is_missed_unless_run_completed_next_day(spark):
    rows = [
        (0, datetime(2025, 1, 2, 2), "eod event ", "STEP END  "),
        (0, datetime(2025, 1, 3, 2), "EOD Event", "Step 12"),
        (0, datetime(2025, 1, 4, 2), "Manual note", "Step end"),
        (0, None, "EOD Event", "Step end"),
    ]
    days = find_missed_days(
        make_df(spark, RUN_LOG_SCHEMA, rows), date(2025, 1, 1), date(2025, 1, 3)
    )
    assert days == [date(2025, 1, 2), date(2025, 1, 3)]


def test_backfill_rejects_end_date_before_start_date(shop, warehouse):
    with pytest.raises(ValueError, match="before it starts"):
        backfill(shop.sources(), warehouse, DAY, DAY - timedelta(days=1))
