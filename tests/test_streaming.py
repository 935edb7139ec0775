"""Streaming tests for out-of-order arrival and restarts, which full-table replays don't cover."""

from collections import Counter
from datetime import datetime
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.shop import EARLIER, BUSINESS_DAY_NOON
from tests.support import make_arrow_table, row_multiset, inject_failure_at_call, values
from tillbook.plans.selections import PO_LINE_KEY
from tillbook.sources.published_table import PublishedTable, TableChange
from tillbook.sources.schemas import SCHEMAS
from tillbook.streaming.batches import keep_totals
from tillbook.streaming.feed import Feed
from tillbook.streaming.priced_lines import price_lines
from tillbook.streaming.report import correct_costs, upsert_orders
from tillbook.streaming.totals import TAKINGS_KEY, hourly_takings, po_fulfilment


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(spark, str(tmp_path / "feed"))


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def land(tmp_path):
    file_numbers = count()

    def write_file(table, *rows):
        table_dir = tmp_path / "feed" / table
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(make_arrow_table(SCHEMAS[table], rows), tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(table_dir / f"{next(file_numbers)}.parquet")

    return write_file


@pytest.fixture
def forget_last_commit(tmp_path):
    """Return a function that simulates a crash between writing and committing the last batch."""

    def delete_last_commit():
        commits_dir = tmp_path / "state" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    return delete_last_commit


def test_upsert_handles_out_of_order_and_duplicate_rows(
    shop, warehouse, feed, state, land, monkeypatch
):
    sale_id = shop.sale(modified_date=BUSINESS_DAY_NOON, customer_lvl="FLEET")
    return_id = shop.return_of(sale_id)
    shop.line(sale_id)
    shop.line(return_id)
    sale_row, return_row = shop.tables.pop("customer_order")
    stale_sale_row = sale_row | {"modified_date": EARLIER, "customer_lvl": "TRADE"}

    def run_and_collect():
        upsert_orders(shop.sources(), feed, warehouse.report, state).awaitTermination()
        return row_multiset(
            warehouse.report.read(), "customer_order_id", "customer_lvl"
        )

    land("customer_order", return_row)
    assert run_and_collect() == {}

    land("customer_order", stale_sale_row, sale_row)
    inject_failure_at_call(monkeypatch, warehouse.report, "change")
    with pytest.raises(StreamingQueryException):
        run_and_collect()
    expected = Counter([(sale_id, "FLEET"), (return_id, "FLEET")])
    assert run_and_collect() == expected

    land("customer_order", stale_sale_row)
    assert run_and_collect() == expected


def test_invoices_replace_fallback_costs(
    shop, warehouse, feed, state, land, forget_last_commit
):
    sale_id = shop.special_sale("P")
    shop.purchase(sale_id, shop.line(sale_id), (2, 7.0))
    shop.line(shop.return_of(sale_id, is_special_order="Y"), quantity=1)
    (invoice_row,) = shop.tables.pop("po_invoice_detail")

    def run_and_collect():
        correct_costs(shop.sources(), feed, warehouse.report, state).awaitTermination()
        return row_multiset(warehouse.report.read(), "buy_price", "po_no")

    assert run_and_collect() == {(12.0, None): 1, (6.0, None): 1}
    for copies in (1, 2):
        land("po_invoice_detail", invoice_row)
        assert run_and_collect() == {(14.0, "PO-1"): copies, (7.0, "PO-1"): copies}
    forget_last_commit()
    assert run_and_collect() == {(14.0, "PO-1"): 2, (7.0, "PO-1"): 2}


def test_lines_are_priced_exactly_once_regardless_of_arrival_order(
    spark, shop, tmp_path, feed, state, land, monkeypatch, forget_last_commit
):
    first_line = shop.line(shop.sale())
    second_line = shop.line(shop.sale())
    early_header, late_header = shop.tables["customer_order"]
    priced_table = PublishedTable(spark, str(tmp_path / "priced"))

    def run_and_collect():
        price_lines(feed, priced_table, state).awaitTermination()
        return row_multiset(priced_table.read(), "customer_order_detail_id")

    land("customer_order", early_header, early_header)
    land("order_detail", *shop.tables["order_detail"])
    assert run_and_collect() == {first_line: 1}

    land("customer_order", late_header, early_header)
    inject_failure_at_call(monkeypatch, TableChange, "publish")
    with pytest.raises(StreamingQueryException):
        run_and_collect()
    assert run_and_collect() == {first_line: 1, second_line: 1}

    forget_last_commit()
    third_line = shop.line(late_header["customer_order_id"])
    land("order_detail", shop.tables["order_detail"][-1])
    assert run_and_collect() == {first_line: 1, second_line: 1, third_line: 1}


@pytest.mark.parametrize("failing_publish", [2, 3])
def test_pricing_buffers_only_lines_that_arrive_before_their_header(
    spark, shop, tmp_path, feed, state, land, monkeypatch, failing_publish
):
    on_time_line = shop.line(shop.sale())
    early_line = shop.line(shop.sale())
    shop.line(None)
    header, late_header = shop.tables["customer_order"]
    priced_table = PublishedTable(spark, str(tmp_path / "priced"))
    land("customer_order", header)
    land("order_detail", *shop.tables["order_detail"])
    query = price_lines(feed, priced_table, state)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators

    late_line = shop.line(header["customer_order_id"])
    land("customer_order", late_header, header | {"return_order_ind": "Y"})
    land("order_detail", shop.tables["order_detail"][-1])
    inject_failure_at_call(monkeypatch, TableChange, "publish", failing_publish)
    with pytest.raises(StreamingQueryException):
        price_lines(feed, priced_table, state).awaitTermination()
    price_lines(feed, priced_table, state).awaitTermination()

    line_id_col = "customer_order_detail_id"
    flags = row_multiset(priced_table.read(), line_id_col, "return_order_ind")
    assert flags == {(on_time_line, "N"): 1, (early_line, "N"): 1, (late_line, "N"): 1}
    assert values(
        PublishedTable(spark, f"{state}/early_lines").read(), line_id_col
    ) == [early_line]


def test_hourly_takings_include_late_arriving_orders(
    spark, shop, tmp_path, feed, state, land
):
    for invoice_date in (EARLIER, BUSINESS_DAY_NOON, EARLIER.replace(minute=59)):
        shop.sale(invoice_date=invoice_date, location_id=None)
    table = PublishedTable(spark, str(tmp_path / "takings"), TAKINGS_KEY)
    totals = hourly_takings(
        shop.sources().replacing(customer_order=feed.stream("customer_order"))
    )
    query = keep_totals(totals, table, state, every="100 milliseconds")
    try:
        for order in shop.tables["customer_order"]:
            land("customer_order", order)
            query.processAllAvailable()
    finally:
        query.stop()
    takings = sorted(values(table.read(), "hour_start", "sale_orders"))
    assert takings == [(EARLIER, 2), (BUSINESS_DAY_NOON, 1)]


def test_fulfilment_ignores_duplicate_rows_and_replayed_batches(
    spark, tmp_path, feed, state, land, forget_last_commit
):
    table = PublishedTable(spark, str(tmp_path / "fulfilment"), PO_LINE_KEY)
    totals = po_fulfilment(feed.stream("po_invoice_detail"))
    newer_invoice = (None, "IN-2", BUSINESS_DAY_NOON, 1, 1, 3, 8.0)
    older_invoice = (None, "IN-1", datetime(2020, 1, 1), 1, 1, 2, 9.0)
    for rows in ([newer_invoice], [older_invoice, newer_invoice]):
        land("po_invoice_detail", *rows)
        keep_totals(totals, table, state).awaitTermination()
    forget_last_commit()
    keep_totals(totals, table, state).awaitTermination()
    assert values(table.read()) == [(1, 1, 2, 5, 8.0, BUSINESS_DAY_NOON)]
