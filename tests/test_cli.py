from pathlib import Path

import pytest

from tests.shop import BUSINESS_DAY_NOON, UNKNOWN
from tests.support import values
from tillbook.cli import main, discover_queries
from tillbook.sources.published_table import PublishedTable


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_writes_its_result(spark, shop, tmp_path):
    order = shop.sale(modified_date=BUSINESS_DAY_NOON)
    source = shop.write(tmp_path / "source")
    output = str(tmp_path / "result")
    main(["query", "--name", "affected_orders", "--source", source, "--output", output])
    assert values(spark.read.parquet(output)) == [(order, True, False)]


def test_nightly_workflow_runs_from_migration_to_export(
    shop, warehouse, tmp_path, capsys
):
    order = shop.sale(modified_date=BUSINESS_DAY_NOON)
    shop.line(order)
    shop.stored_row(UNKNOWN)
    source_args = ["--source", shop.write(tmp_path / "source")]
    warehouse_args = ["--warehouse", str(tmp_path / "warehouse")]

    main(["migrate", *source_args, *warehouse_args])
    main(["refresh", *source_args, *warehouse_args, "--day", "2025-06-30"])
    main(["archive", *source_args, *warehouse_args])
    main(["compact", *warehouse_args])
    assert values(warehouse.report.read(), "customer_order_id") == [order]

    capsys.readouterr()
    main(["export", *warehouse_args, "--target", str(tmp_path / "export")])
    assert len(list(Path(capsys.readouterr().out.strip()).rglob("*.csv"))) == 1
    main(["unused", *warehouse_args, "--keep", "1"])
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_unused_lists_superseded_versions_recursively(spark, tmp_path, capsys):
    superseded_paths = []
    for name in ("archive", "order_stream/orders"):
        table = PublishedTable(spark, str(tmp_path / name))
        table.replace(spark.range(1))
        superseded_paths.append(table.current_folder().path)
        table.replace(spark.range(2))
    main(["unused", "--warehouse", str(tmp_path), "--keep", "1"])
    assert capsys.readouterr().out.splitlines() == superseded_paths


def test_invalid_mode_is_rejected_before_it_can_truncate_report():
    with pytest.raises(SystemExit):
        main(["refresh", "--source", "a", "--warehouse", "b", "--mode", "y"])
