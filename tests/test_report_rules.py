"""Test each report business rule with one synthetic order and hand-written expected rows."""

from collections import Counter
from datetime import datetime

import pytest

from tests.shop import EARLIER, LOCATION_IDS, STATUS_IDS, UNKNOWN, ShopBuilder
from tests.support import row_multiset, values
from tillbook.functions.codes import loose
from tillbook.plans.lines import Scope
from tillbook.plans.report import line_facts, report_rows
from tillbook.sources.schemas import REPORT_SCHEMA

PURCHASE_COLUMNS = ("buy_price", "po_no", "invoice_number", "vendor_name", "vendor_id")
PURCHASE_DETAILS = ("PO-1", "IN-1", "Axle & Co", 1)
NULL_PURCHASE_DETAILS = (None, None, None, None)


def make_stock_sale_case(line_columns=None, **order_columns):
    def add_order(shop):
        order = shop.sale(**order_columns)
        shop.line(order, **(line_columns or {}))
        return order

    return add_order


def bought_in(*invoices, lpo_price=None, **purchase_kwargs):
    def add_order(shop):
        order = shop.special_sale("P")
        shop.purchase(
            order, shop.line(order, lpo_price=lpo_price), *invoices, **purchase_kwargs
        )
        return order

    return add_order


def make_transfer_case(*order_lines, **transfer_kwargs):
    def add_order(shop):
        order = shop.special_sale("I")
        shop.transfer(order, shop.line(order), *order_lines, **transfer_kwargs)
        return order

    return add_order


def returned(add_parent, line_columns=None, **order_columns):
    def add_order(shop):
        order = shop.return_of(add_parent(shop), **order_columns)
        shop.line(order, **{"quantity": 1, **(line_columns or {})})
        return order

    return add_order


def sale_with_a_part_twice(shop):
    order = shop.sale()
    for list_price in (11.0, 12.0):
        shop.line(order, base_sale_price_of_part=list_price)
    return order


# Each case is (order builder, columns to compare, expected rows).
INCLUDED_CASES = {
    "stock sale": (
        make_stock_sale_case(),
        ("buy_price", "sale_price", "po_no"),
        [(12.0, 20.0, None)],
    ),
    "override": (
        make_stock_sale_case({"updated_sale_price": 9.0}),
        ("sale_price",),
        [(18.0,)],
    ),
    "zero override": (
        make_stock_sale_case({"updated_sale_price": 0.0}),
        ("sale_price",),
        [(20.0,)],
    ),
    "negative override": (
        make_stock_sale_case({"updated_sale_price": -9.0}),
        ("sale_price",),
        [(20.0,)],
    ),
    "no quantity": (
        make_stock_sale_case({"quantity": None}),
        ("buy_price", "sale_price"),
        [(None, None)],
    ),
    "stock sale ignores the action": (
        make_stock_sale_case(action_type="P"),
        ("buy_price",),
        [(12.0,)],
    ),
    "row per delivery": (
        make_stock_sale_case(deliveries=("PD", "PD", None, "unlisted")),
        ("delivery_status_code",),
        [("PD",), ("PD",), (None,)],
    ),
    "billed price": (
        bought_in((1, 7.0), lpo_price=5.0),
        PURCHASE_COLUMNS,
        [(14.0, *PURCHASE_DETAILS)],
    ),
    "billed at zero": (
        bought_in((1, 0.0), lpo_price=5.0),
        PURCHASE_COLUMNS,
        [(0.0, *PURCHASE_DETAILS)],
    ),
    "bill without price": (
        bought_in((1, None), lpo_price=5.0),
        PURCHASE_COLUMNS,
        [(10.0, *PURCHASE_DETAILS)],
    ),
    "no quote": (
        bought_in(lpo_price=0.0),
        PURCHASE_COLUMNS,
        [(12.0, *NULL_PURCHASE_DETAILS)],
    ),
    "nothing shipped": (
        bought_in((0, 7.0), (None, 7.0)),
        PURCHASE_COLUMNS,
        [(12.0, *NULL_PURCHASE_DETAILS)],
    ),
    "full quantity per shipment": (
        bought_in((1, 7.0), (1, 8.0)),
        ("buy_price",),
        [(14,), (16,)],
    ),
    "purchase order lost": (
        bought_in((1, 7.0), on_file=False),
        PURCHASE_COLUMNS,
        [(14.0, None, "IN-1", None, None)],
    ),
    "vendor unlisted": (
        bought_in((1, 7.0), vendor_id=UNKNOWN),
        PURCHASE_COLUMNS,
        [(14.0, "PO-1", "IN-1", None, None)],
    ),
    "transfer received": (
        make_transfer_case(("TR-1", "Y", 3.0)),
        ("buy_price", "po_no", "part_id"),
        [(6.0, "TR-1", 10)],
    ),
    "transfer on its way": (
        make_transfer_case(("TR-1", "N", 3.0)),
        PURCHASE_COLUMNS[:2],
        [(6.0, "-")],
    ),
    "transfer without number or price": (
        make_transfer_case((None, "Y", None)),
        PURCHASE_COLUMNS[:2],
        [(8, "-")],
    ),
    "transfer without order": (
        make_transfer_case(),
        PURCHASE_COLUMNS[:2],
        [(8.0, "-")],
    ),
    "return negates only the discount": (
        returned(make_stock_sale_case(), {"discount": 0.5}, discount_amount=1.0),
        ("discount", "discount_amount", "quantity", "buy_price", "sale_price"),
        [(-0.5, 1.0, 1, 6.0, 10.0)],
    ),
    "return shows its parent's terms": (
        returned(
            make_stock_sale_case(order_status_id=STATUS_IDS["OP"], deliveries=("ND",)),
            invoice_date=datetime(2025, 4, 4),
            customer_lvl="FLEET",
            deliveries=("FD", "FD"),
        ),
        ("invoice_date", "customer_lvl", "order_status_code", "delivery_status_code"),
        [(EARLIER, "TRADE", "OP", "ND")],
    ),
    "return keeps its own store, customer and status": (
        returned(
            make_stock_sale_case(location_id=UNKNOWN),
            location_id=LOCATION_IDS["SOUTH"],
            customer_id=8,
        ),
        ("location_code", "customer_id", "return_order_status"),
        [("SOUTH", 8, "RR")],
    ),
    "row per matching parent line": (
        returned(sale_with_a_part_twice, {"base_sale_price_of_part": 99.0}),
        ("base_sale_price_of_part",),
        [(11.0,), (12.0,)],
    ),
    "parent's action decides": (
        returned(bought_in((2, 7.0)), is_special_order="Y", action_type="I"),
        ("action_type", *PURCHASE_COLUMNS),
        [("P", 7.0, *PURCHASE_DETAILS)],
    ),
    "return falls back on its own quote": (
        returned(bought_in(lpo_price=5.0), {"lpo_price": 4.5}, is_special_order="Y"),
        ("buy_price",),
        [(4.5,)],
    ),
    "return of a transfer": (
        returned(make_transfer_case(("TR-1", "Y", 3.0)), is_special_order="Y"),
        PURCHASE_COLUMNS[:2],
        [(3.0, "TR-1")],
    ),
}

EXCLUDED_CASES = {
    "open order": make_stock_sale_case(order_status_id=STATUS_IDS["OP"]),
    "no delivery": make_stock_sale_case(deliveries=()),
    "unknown store": make_stock_sale_case(location_id=UNKNOWN),
    "unknown stock record": make_stock_sale_case({"stock": UNKNOWN}),
    "flag in lower case": make_stock_sale_case(return_order_ind="n"),
    "special order never requested": make_stock_sale_case(
        is_special_order="Y", action_type="P"
    ),
    "special order of another action": make_stock_sale_case(
        is_special_order="Y", action_type="D"
    ),
    "transfer from unknown stock": make_transfer_case(from_stock=UNKNOWN),
    "open return": returned(make_stock_sale_case(), order_status_id=STATUS_IDS["OP"]),
    "return without parent": returned(lambda shop: None),
    "return of a lost parent": returned(lambda shop: UNKNOWN),
    "return of another part": returned(make_stock_sale_case(), {"stock": 2}),
    "return flagged unlike its parent": returned(bought_in()),
}


@pytest.fixture(scope="module")
def rows_of(spark):
    shop = ShopBuilder(spark)
    builders = {name: case[0] for name, case in INCLUDED_CASES.items()} | EXCLUDED_CASES
    order_ids = {name: add_order(shop) for name, add_order in builders.items()}
    report = report_rows(shop.sources()).collect()
    return lambda name: [
        row for row in report if row.customer_order_id == order_ids[name]
    ]


@pytest.mark.parametrize("name", INCLUDED_CASES)
def test_order_is_included(rows_of, name):
    _, columns, expected = INCLUDED_CASES[name]
    actual = [tuple(row[column] for column in columns) for row in rows_of(name)]
    assert Counter(actual) == Counter(expected)


@pytest.mark.parametrize("name", EXCLUDED_CASES)
def test_order_is_excluded(rows_of, name):
    assert rows_of(name) == []


@pytest.mark.parametrize("way", ["stock", "purchase", "transfer"])
def test_report_matches_schema_for_each_sourcing_type(shop, way):
    report_df = report_rows(shop.sources(), Scope(returns=False, sourcings=(way,)))
    assert report_df.schema.simpleString() == REPORT_SCHEMA.simpleString()


@pytest.mark.parametrize(
    "fault", [{"sales": False, "returns": False}, {"sourcings": ("gift",)}]
)
def test_scope_rejects_empty_selection_or_unknown_sourcing(fault):
    with pytest.raises(ValueError):
        Scope(**fault)


def test_loose_code_matching_ignores_only_ascii_case_and_trailing_spaces(shop):
    make_stock_sale_case(return_order_ind="n  ", order_status_id=STATUS_IDS["pr "])(
        shop
    )
    make_stock_sale_case(return_order_ind=" N")(shop)
    make_stock_sale_case(return_order_ind="N\t")(shop)
    dotless_i_order = shop.special_sale("ı")
    shop.transfer(dotless_i_order, shop.line(dotless_i_order))
    report_df = report_rows(shop.sources(), Scope(spelling=loose))
    assert values(report_df, "return_order_ind", "order_status_code") == [
        ("n  ", "pr ")
    ]


def test_line_facts_deduplicate_lines_keeping_highest_cost(shop):
    sale = shop.special_sale("P", deliveries=("PD", "FD"))
    shop.purchase(sale, shop.line(sale), (1, 7.0), (1, 8.0), (1, None))
    shop.line(shop.return_of(sale, is_special_order="Y"), quantity=1)
    facts = row_multiset(
        line_facts(shop.sources()), "is_return", "units", "revenue", "cost", "copies"
    )
    assert facts == Counter([(False, 2, 20, 16, 6), (True, -1, -10, -8, 6)])
