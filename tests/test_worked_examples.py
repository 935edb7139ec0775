"""Tests for audits and analytics on synthetic data with hand-calculated expected results."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.shop import EARLIER, LOCATION_IDS, BUSINESS_DAY_NOON, STATUS_IDS, UNKNOWN
from tests.support import assert_matches_reference_sql, row_multiset, make_df, values
from tillbook.analytics import customers, prices, purchasing
from tillbook.audits import report, runs
from tillbook.audits.lost_parents import proposed_parents
from tillbook.audits.restatements import find_restated_days
from tillbook.functions.dates import hour_start, week_start
from tillbook.functions.money import to_money
from tillbook.jobs.migration import migrate
from tillbook.jobs.repair import recost_late_invoices, repair_drift
from tillbook.plans.report import report_rows
from tillbook.sources.schemas import REPORT_SCHEMA, RUN_LOG_SCHEMA, SCHEMAS


def test_to_money_rounds_half_away_from_zero(spark):
    amounts = make_df(
        spark, "amount double", [(0.125,), (-0.125,), (1.005,), (0.004,), (None,)]
    )
    expected = [Decimal("0.13"), Decimal("-0.13"), Decimal("1.01"), 0, None]
    assert values(amounts, to_money("amount")) == expected


def test_timestamp_truncation_is_unaffected_by_dst_gap(spark):
    df = make_df(spark, "at timestamp_ntz", [(datetime(2025, 3, 9, 2, 30),)])
    actual = values(df, hour_start("at"), week_start("at"))
    assert actual == [(datetime(2025, 3, 9, 2), date(2025, 3, 3))]


def test_leftover_cents_are_allocated_by_largest_remainder_then_line_id(shop):
    cases = {
        (1.0, (5, 5, 5)): ["0.34", "0.33", "0.33"],
        (0.1, (1, 2, 4)): ["0.01", "0.03", "0.06"],
        (9e9, (1e10, 2e10)): ["3000000000", "6000000000"],
    }
    expected = {}
    for (discount, amounts), shares in cases.items():
        order_id = shop.sale(discount_amount=discount)
        shop.line(order_id, quantity=-1)
        for amount, share in zip(amounts, shares, strict=True):
            expected[shop.line(order_id, quantity=1, sale_price=amount)] = Decimal(
                share
            )
    sources = shop.sources()
    allocated = prices.allocate_discounts(
        sources["customer_order"], sources["order_detail"]
    )
    assert (
        dict(values(allocated, "customer_order_detail_id", "allocated_discount"))
        == expected
    )


def test_reverting_to_previous_price_level_starts_new_period(shop):
    days = [EARLIER + timedelta(days=offset) for offset in range(5)]
    for day, level in zip(
        days, ["trade", "TRADE ", None, "FLEET", "TRADE"], strict=True
    ):
        shop.sale(invoice_date=day, customer_lvl=level)
    assert sorted(
        values(customers.build_level_history(shop.sources()["customer_order"]))
    ) == [
        (7, 1, "TRADE", days[0], days[3], 2),
        (7, 2, "FLEET", days[3], days[4], 1),
        (7, 3, "TRADE", days[4], None, 1),
    ]


def test_run_history_starts_new_run_at_each_first_step(spark):
    steps = [
        (-9, "7"),
        (0, "1"),
        (5, "2"),
        (10, "3"),
        (10, "3"),
        (12.9, "end"),
        (60, "1"),
    ]
    rows = [
        (0, EARLIER + timedelta(seconds=secs), "EOD Event", f"Step {step}")
        for secs, step in steps
    ]
    business_date = date(2025, 3, 2)
    assert sorted(
        values(runs.build_run_history(make_df(spark, RUN_LOG_SCHEMA, rows)))
    ) == [
        (EARLIER, business_date, 13, True, 12, 1),
        (EARLIER + timedelta(minutes=1), business_date, 1, False, 0, None),
    ]


def test_proposes_sale_with_most_shared_stock_in_lookback_window(shop):
    def add_sale(age, *stock_ids):
        order_id = shop.sale(invoice_date=BUSINESS_DAY_NOON - age)
        for stock_id in stock_ids:
            shop.line(order_id, stock_id)
        return order_id

    lookback = timedelta(days=90)
    epsilon = timedelta(microseconds=1)
    add_sale(lookback + epsilon, 1, 2, 3)
    best_match = add_sale(lookback, 1, 2)
    add_sale(timedelta(days=1), 1, 1)
    add_sale(timedelta(0), 3)
    add_sale(-epsilon, 1, 2, 3)
    orphan_return = shop.return_of(UNKNOWN, invoice_date=BUSINESS_DAY_NOON)
    for stock_id in (1, 2, 3):
        shop.line(orphan_return, stock_id)
    return_without_lines = shop.return_of(None)
    proposed = sorted(values(proposed_parents(shop.sources())))
    assert proposed == [
        (orphan_return, best_match, 2, 3),
        (return_without_lines, None, 0, 0),
    ]


@pytest.mark.parametrize("staples", [1, 2, 3, 8])
def test_parent_proposals_avoid_join_explosion_on_hot_keys(spark, shop, staples):
    # A naive join of 50,000 sales to 50,000 returns would produce 2.5 billion pairs.
    ids = spark.range(100_000)
    orders = ids.selectExpr(
        "id AS customer_order_id",
        "1L AS customer_id",
        "if(id < 50000, 'N', 'Y') AS return_order_ind",
        "TIMESTAMP_NTZ '2025-03-01' + make_dt_interval(0, 0, int(id)) AS invoice_date",
    )
    # Each even-numbered sale also has its own stock record, shared with exactly one return.
    stock_expr = f"explode(array_append(sequence(-1L, -{staples}), if(id % 2 = 0, id % 50000, null)))"
    lines = ids.selectExpr(
        "id AS customer_order_id", f"{stock_expr} AS location_part_stock_id"
    )
    sources = shop.sources().replacing(
        customer_order=orders.to(SCHEMAS["customer_order"]),
        order_detail=lines.to(SCHEMAS["order_detail"]),
    )
    actual = row_multiset(
        proposed_parents(sources), "proposed_parent_id", "shared_stock", "candidates"
    )
    unique_matches = {
        (sale_id, staples + 1, 50_000): 1 for sale_id in range(0, 50_000, 2)
    }
    assert actual == unique_matches | {(49_999, staples, 50_000): 25_000}


@pytest.mark.parametrize("busy_from", [1, 12, 1000])
def test_parent_proposals_are_independent_of_hot_key_threshold(
    shop, tmp_path, busy_from
):
    rng = Random(0)
    for i in range(300):
        invoice_date = EARLIER + timedelta(days=rng.randrange(0, 200, 10))
        flag = "NY"[i % 2]
        order_id = shop.sale(
            customer_id=i % 3, invoice_date=invoice_date, return_order_ind=flag
        )
        for _ in range(rng.randrange(6)):
            shop.line(order_id, int(rng.expovariate(0.25)))
    proposed = proposed_parents(shop.sources(), busy_from=busy_from)
    assert (
        assert_matches_reference_sql(
            proposed, "orphan_return_parents", shop.write(tmp_path)
        )
        == 150
    )


def test_only_sales_billed_after_their_last_edit_are_recosted(shop, warehouse):
    billed_late = shop.special_sale("P", modified_date=EARLIER - timedelta(days=5))
    billed_on_time = shop.special_sale("P", modified_date=EARLIER + timedelta(days=5))
    for order_id in (billed_late, billed_on_time):
        shop.purchase(order_id, shop.line(order_id), (2, 7.0))
        shop.stored_row(order_id, buy_price=12.0)
    return_id = shop.return_of(billed_late, is_special_order="Y")
    shop.line(return_id, quantity=1)
    sources = shop.sources()
    migrate(warehouse, sources["stored_report"])
    recost_late_invoices(sources, warehouse.report)
    costs = sorted(values(warehouse.report.read(), "customer_order_id", "buy_price"))
    assert costs == [(billed_late, 14.0), (billed_on_time, 12.0), (return_id, 7.0)]


def test_received_transfers_are_netted_once_per_line(shop):
    north = LOCATION_IDS["NORTH"]
    south = LOCATION_IDS["SOUTH"]
    shop.tables["part_stock"] = [(1, 10, "P-1", north, 3.0), (2, 10, "P-1", south, 4.0)]

    def add_transfer(to_location, from_stock, *order_lines, quantity=2):
        order_id = shop.special_sale("I", location_id=to_location)
        line_id = shop.line(order_id, quantity=quantity)
        shop.transfer(order_id, line_id, *order_lines, from_stock=from_stock)

    add_transfer(south, 1, ("T-1", "Y", 5.0), ("T-2", "Y", 5.5))
    add_transfer(south, 1, ("T-3", "Y", None), quantity=1)
    add_transfer(north, 2, ("T-4", "Y", 2.0))
    add_transfer(north, 2, ("on its way", "N", 99.0))
    add_transfer(north, 1, ("within one store", "Y", 99.0))
    add_transfer(north, 2, ("nothing wanted", "Y", 99.0), quantity=0)
    settlement = purchasing.compute_interstore_settlement(shop.sources())
    assert values(settlement) == [(north, south, 3, 14, 4, 10)]


def test_last_purchase_price_is_as_of_sale_date_with_highest_price_breaking_ties(shop):
    special_order_id = shop.special_sale("P")
    shop.purchase(
        special_order_id,
        shop.line(special_order_id),
        (1, 7.0),
        (1, 8.0),
        (0, 99.0),
        (1, 5.0),
    )
    shop.tables["po_invoice_detail"][-1]["posted_date"] = BUSINESS_DAY_NOON
    epsilon = timedelta(microseconds=1)
    no_price = (None, None)
    cases = {
        EARLIER - epsilon: no_price,
        EARLIER: (8.0, EARLIER),
        BUSINESS_DAY_NOON - epsilon: (8.0, EARLIER),
        BUSINESS_DAY_NOON: (5.0, BUSINESS_DAY_NOON),
        None: no_price,
    }
    expected = [
        (shop.line(shop.sale(invoice_date=ts)), 10, *price)
        for ts, price in cases.items()
    ]
    expected.append((shop.line(shop.sale(), stock=2), 20, *no_price))
    assert (
        sorted(values(purchasing.get_last_purchase_price(shop.sources()))) == expected
    )


def test_excluded_line_gets_first_matching_reason(shop):
    reported_sale = shop.sale()
    shop.line(reported_sale)
    lines = {
        "order": shop.line(UNKNOWN, stock=UNKNOWN),
        "status": shop.line(
            shop.sale(order_status_id=STATUS_IDS["OP"], return_order_ind=None)
        ),
        "flags": shop.line(shop.sale(is_special_order="n", deliveries=())),
        "parent": shop.line(shop.return_of(UNKNOWN)),
        "parent_flag": shop.line(shop.return_of(reported_sale, is_special_order="Y")),
        "action_type": shop.line(shop.special_sale("S")),
        "parent_line": shop.line(shop.return_of(reported_sale), stock=2),
        "delivery": shop.line(shop.sale(deliveries=("unlisted",)), stock=UNKNOWN),
        "part": shop.line(shop.sale(location_id=UNKNOWN), stock=UNKNOWN),
        "location": shop.line(shop.sale(location_id=UNKNOWN)),
        "sourcing": shop.line(shop.special_sale("P")),
    }
    excluded = report.excluded_lines(shop.sources())
    assert row_multiset(excluded, "reason", "customer_order_detail_id") == Counter(
        lines.items()
    )


def test_day_is_restated_even_if_order_changes_net_to_zero(spark):
    def make_report_df(*rows):
        columns = (
            "location_code",
            "customer_order_id",
            "sale_price",
            "return_order_ind",
        )
        records = [
            dict(zip(columns, row), invoice_date=EARLIER, buy_price=1.0) for row in rows
        ]
        return make_df(spark, REPORT_SCHEMA, records)

    before = make_report_df(
        ("A", 1, 10), ("A", 2, 4, "Y"), ("A", 3, 5), ("B", 4, 1), ("B", None, 1)
    )
    after = make_report_df(
        ("A", 1, 12), ("A", 2, 6, "Y"), ("A", 3, 5.004), ("B", 4, 1), (None, 5, None)
    )
    assert row_multiset(
        find_restated_days(before, after, BUSINESS_DAY_NOON.date())
    ) == Counter(
        [("A", EARLIER.date(), 2, 11, 11, 1, 1), (None, EARLIER.date(), 1, 0, 0, 0, 1)]
    )
    assert find_restated_days(before, after, EARLIER.date()).isEmpty()


def test_repair_fixes_all_drift_except_purged_orders(shop, warehouse):
    stale_order = shop.sale()
    missing_order = shop.sale()
    for order_id in (stale_order, missing_order):
        shop.line(order_id)
    for order_id in (stale_order, shop.sale(), UNKNOWN):
        shop.stored_row(order_id)
    sources = shop.sources()
    migrate(warehouse, sources["stored_report"])
    repair_drift(sources, warehouse.report)
    drift = report.detect_drift(warehouse.report.read(), report_rows(sources))
    states = dict(values(drift, "customer_order_id", "state"))
    assert states == {stale_order: "same", missing_order: "same", UNKNOWN: "surplus"}
