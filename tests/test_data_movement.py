"""Jobs must not shuffle or copy rows unnecessarily."""

import json
from collections import Counter
from contextlib import contextmanager
from datetime import date
from itertools import count

import pytest
from pyspark.sql.functions import col, expr, lit, nullif, when

from tests.support import row_multiset, make_df
from tests.test_batch_cost import generate_special_orders, event_log
from tillbook.jobs.backfill import backfill
from tillbook.jobs.repair import repair_drift
from tillbook.operators import lookup
from tillbook.plans.narrowing import ALWAYS_NARROW_SETTING, prune_sources
from tillbook.plans.report import report_rows
from tillbook.session import changed_settings
from tillbook.sources import published_table
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.scratch import materialise, create_scratch_folder
from tillbook.streaming.feed import Feed
from tillbook.streaming.queries import stream_report_upsert
from tillbook.streaming.report import correct_costs

LARGE_TABLE_CONF = {
    ALWAYS_NARROW_SETTING: "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def counting(spark, tmp_path):
    """Return a context manager that counts rows ``read``, ``shuffled`` and ``written``."""
    log_ids = count()

    @contextmanager
    def capture_row_counts():
        folder = tmp_path / f"events{next(log_ids)}"
        row_counts = Counter()
        with changed_settings(spark, LARGE_TABLE_CONF), event_log(spark, folder):
            yield row_counts
        lines = [
            line
            for log in folder.rglob("events_*")
            for line in log.read_text().splitlines()
        ]
        for metrics in filter(
            None, (json.loads(line).get("Task Metrics") for line in lines)
        ):
            row_counts["read"] += metrics["Input Metrics"]["Records Read"]
            row_counts["shuffled"] += metrics["Shuffle Write Metrics"][
                "Shuffle Records Written"
            ]
            row_counts["written"] += metrics["Output Metrics"]["Records Written"]

    return capture_row_counts


def test_pruning_sources_to_a_third_avoids_shuffling_or_copying_them(
    spark, shop, counting
):
    sources = generate_special_orders(spark, shop, 300_000)
    selected_orders_df = sources["customer_order"].filter("customer_order_id % 3 = 0")
    with create_scratch_folder(
        spark, "test"
    ) as scratch_folder, counting() as row_counts:
        pruned_sources = prune_sources(sources, selected_orders_df, scratch_folder)
        for name in ("order_detail", "po_invoice_detail", "part_stock"):
            assert pruned_sources[name].count() == 100_000
    assert row_counts["shuffled"] < 10_000
    assert row_counts["written"] < 300_000


@pytest.fixture(params=["bigint", "string"])
def twice_changed(spark, tmp_path, monkeypatch, request):
    """Return a table with keys null and 1 to 9,999, after two upserts to keys null, 1 and 2."""
    monkeypatch.setattr(published_table, "MAX_BROADCAST_KEY_BYTES", 0)
    table = PublishedTable(spark, str(tmp_path / "table"), ["key"])
    key = nullif("id", lit(0)).cast(request.param).alias("key")
    table.replace(spark.range(10_000).select(key, lit(0).alias("value")))
    for value in (1, 2):
        ids_df = make_df(spark, "id bigint", [(0,), (value,)])
        table.upsert(ids_df.select(key, lit(value).alias("value")))
    return table


def test_table_read_shuffles_only_changed_rows(twice_changed, counting):
    with counting() as row_counts:
        assert row_multiset(twice_changed.read(), "value") == {0: 9_997, 1: 1, 2: 2}
    assert row_counts["shuffled"] < 100


def test_repair_shuffle_volume_is_close_to_one_rebuild(
    spark, shop, warehouse, counting
):
    sources = generate_special_orders(spark, shop, 5_000)
    with counting() as rebuild_counts:
        rebuilt_df = materialise(report_rows(sources), "test")
    stale_part_no = when(col("customer_order_id") < 50, "stale")
    warehouse.report.replace(
        rebuilt_df.filter("customer_order_id < 500").withColumn(
            "part_no", stale_part_no
        )
    )
    with counting() as repair_counts:
        repair_drift(sources, warehouse.report)
    assert row_multiset(warehouse.report.read()) == row_multiset(rebuilt_df)
    assert repair_counts["shuffled"] < 1.2 * rebuild_counts["shuffled"]


def test_cost_corrections_start_without_shuffling_stock_sales(
    spark, shop, warehouse, tmp_path, counting
):
    sources = generate_special_orders(spark, shop, 20_000)
    special_order_flag = expr("if(customer_order_id % 200 = 0, 'Y', 'N')")
    orders_df = sources["customer_order"].withColumn(
        "is_special_order", special_order_flag
    )
    sources = sources.replacing(customer_order=orders_df)
    feed = Feed(spark, f"{tmp_path}/feed")
    with counting() as row_counts:
        correct_costs(
            sources, feed, warehouse.report, f"{tmp_path}/state"
        ).awaitTermination()
    assert row_multiset(warehouse.report.read(), "customer_order_id") == Counter(
        range(0, 20_000, 200)
    )
    assert row_counts["shuffled"] < sources["po_invoice_detail"].count() + 5_000


def test_multi_day_backfill_scans_sources_once(spark, shop, warehouse, counting):
    sources = generate_special_orders(spark, shop, 20_000)
    modified_date = expr(
        "timestamp_ntz'2025-01-01' + make_dt_interval(int(customer_order_id % 500))"
    )
    orders_df = materialise(
        sources["customer_order"].withColumn("modified_date", modified_date), "test"
    )
    sources = sources.replacing(customer_order=orders_df)
    with counting() as one_day_counts:
        backfill(sources, warehouse, date(2025, 1, 1), date(2025, 1, 1))
    with counting() as two_day_counts:
        backfill(sources, warehouse, date(2025, 1, 2), date(2025, 1, 3))
    expected = Counter(order for order in range(20_000) if order % 500 < 3)
    assert row_multiset(warehouse.report.read(), "customer_order_id") == expected
    assert two_day_counts["read"] < 1.3 * one_day_counts["read"]


def test_scan_filter_ranges_split_only_at_large_id_gaps():
    id_ranges = [(start, start + 900) for start in range(0, 100_000, 1_000)]
    assert lookup._merge_ranges([*id_ranges, (10**9, 10**9)]) == [
        (0, 99_900),
        (10**9, 10**9),
    ]


def test_deleted_rows_are_found_without_shuffling_the_table(twice_changed, counting):
    with counting() as row_counts:
        assert row_multiset(
            twice_changed.deleted_by(twice_changed.current()), "value"
        ) == {0: 1, 1: 1}
    assert row_counts["shuffled"] < 100
