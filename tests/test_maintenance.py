"""Tests for migration, archiving, exports, lookups and order validation."""

import csv
from collections import Counter

import pytest

from tests.shop import UNKNOWN
from tests.support import InjectedFailure, row_multiset, inject_failure_at_call, values
from tillbook.audits.validation import ValidatedOrderTables
from tillbook.jobs.archive import archive_purged, read_archive
from tillbook.jobs.migration import fill_added_columns, migrate
from tillbook.plans.layout import migrate_to_current_schema
from tillbook.sources.schemas import REPORT_COLUMNS, RUN_LOG_SCHEMA, SchemaError


def test_migration_swaps_id_columns_once_and_creates_run_log(shop, warehouse):
    shop.stored_row(UNKNOWN, customer_order_id=7)
    stored_df = shop.sources()["stored_report"]
    migrate(warehouse, stored_df)
    migrate(warehouse, warehouse.report.read())
    report_df = warehouse.report.read()
    assert tuple(report_df.columns) == REPORT_COLUMNS
    assert values(report_df, "customer_order_id", "customer_id") == [(UNKNOWN, 7)]
    assert warehouse.report.current().number == 1
    assert warehouse.run_log.read().columns == RUN_LOG_SCHEMA.names
    assert warehouse.run_log.read().isEmpty()


def test_migration_imports_already_migrated_report_unchanged(shop, warehouse):
    shop.stored_row(1, customer_order_id=7)
    migrated_df = migrate_to_current_schema(shop.sources()["stored_report"]).fillna(
        "FLEET", "customer_lvl"
    )
    migrate(
        warehouse, shop.sources().replacing(stored_report=migrated_df)["stored_report"]
    )
    assert values(warehouse.report.read()) == values(migrated_df)


def test_migration_converts_report_published_with_legacy_schema(shop, warehouse):
    shop.stored_row(1, customer_order_id=7)
    stored_df = shop.sources()["stored_report"]
    warehouse.report.replace(stored_df)
    migrate(warehouse, stored_df.limit(0))
    assert values(warehouse.report.read(), "customer_order_id", "customer_lvl") == [
        (1, None)
    ]


def test_migration_rejects_reordered_columns(shop, warehouse):
    stored_df = shop.sources()["stored_report"]
    with pytest.raises(SchemaError):
        migrate(warehouse, stored_df.select(*sorted(stored_df.columns)))
    assert not warehouse.report.exists()


def test_backfilling_added_columns_is_idempotent(shop, warehouse):
    sale = shop.sale(customer_lvl="FLEET")
    shop.line(sale, base_sale_price_of_part=11.0)
    shop.line(sale, base_sale_price_of_part=12.0)
    shop.stored_row(shop.return_of(sale), "Y", part_id=10)
    sources = shop.sources()
    migrate(warehouse, sources["stored_report"])
    for _ in range(2):
        fill_added_columns(sources, warehouse)
        assert values(warehouse.report.read(), *REPORT_COLUMNS[-2:]) == [
            ("FLEET", 11.0)
        ]


@pytest.mark.parametrize("table_that_fails", ["archive", "report"])
def test_archiving_recovers_from_write_failure(
    shop, warehouse, monkeypatch, table_that_fails
):
    existing_order = shop.sale()
    for order in (existing_order, None, UNKNOWN, UNKNOWN):
        shop.stored_row(order)
    sources = shop.sources()
    migrate(warehouse, sources["stored_report"])
    inject_failure_at_call(monkeypatch, getattr(warehouse, table_that_fails), "change")
    with pytest.raises(InjectedFailure):
        archive_purged(sources["customer_order"], warehouse)

    for _ in range(2):
        archive_purged(sources["customer_order"], warehouse)
        assert row_multiset(read_archive(warehouse), "customer_order_id") == {
            UNKNOWN: 2
        }
        assert row_multiset(warehouse.report.read(), "customer_order_id") == {
            existing_order: 1,
            None: 1,
        }


def test_validation_routes_each_order_to_exactly_one_table_unchanged(
    spark, shop, tmp_path
):
    valid_order = shop.sale()
    invalid_order = shop.return_of(UNKNOWN, modified_date=None)
    shop.line(valid_order)
    sources = shop.sources()
    tables = ValidatedOrderTables(spark, str(tmp_path))
    tables.screen(sources)

    violations = values(tables.quarantined(), "customer_order_id", "broken_rules")
    assert violations == [
        (invalid_order, ["modified_date", "parent", "lines", "delivery"])
    ]
    all_rows = values(tables.valid()) + values(
        tables.quarantined().drop("broken_rules")
    )
    assert Counter(all_rows) == row_multiset(sources["customer_order"])
