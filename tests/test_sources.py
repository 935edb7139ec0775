from collections import Counter
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from tests.support import row_multiset, make_df, values
from tillbook.sources.delimited import read_delimited, write_delimited
from tillbook.sources.folders import Folder
from tillbook.sources.schemas import SCHEMAS, SchemaError
from tillbook.sources.scratch import materialise, get_shared_folder, without_leftovers
from tillbook.sources.tables import Sources


def test_schema_validation_reports_all_errors(spark, shop, tmp_path):
    stock_df = shop.sources()["part_stock"]
    invalid_df = stock_df.drop("part_no").withColumn(
        "buy_price", col("buy_price").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "part_stock.parquet"))
    with pytest.raises(
        SchemaError, match="part_no .* missing; buy_price should be double but is"
    ):
        Sources.from_folder(spark, str(tmp_path))["part_stock"]


def test_schema_is_revalidated_after_file_changes(spark, shop, tmp_path):
    folder = shop.write(tmp_path)
    assert Sources.from_folder(spark, folder)["part_stock"].count() == 5
    (tmp_path / "part_stock.parquet").write_bytes(
        (tmp_path / "po_line.parquet").read_bytes()
    )
    with pytest.raises(SchemaError):
        Sources.from_folder(spark, folder)["part_stock"]


def test_catalog_tables_are_projected_to_declared_columns(spark, shop):
    stock_df = shop.sources()["part_stock"]
    stock_df.select(
        lit(1).alias("extra"), *reversed(stock_df.columns)
    ).write.saveAsTable("part_stock")
    actual_df = Sources.from_catalog(spark, "default")["part_stock"]
    assert actual_df.columns == SCHEMAS["part_stock"].names
    assert row_multiset(actual_df) == row_multiset(stock_df)


def test_delimited_round_trip_preserves_all_values(spark, tmp_path):
    # Generate all short combinations of characters with special meaning in CSV files.
    special_chars = [
        "",
        " ",
        ",",
        '"',
        "\\",
        "N",
        "x",
        "\n",
        "\r",
        "\t",
        "#",
        "\0",
        "\ufeff",
        "𠮷",
    ]
    texts = [None, "x" * 100_000, *map("".join, product(special_chars, repeat=3))]
    amounts = [None, 0.1 + 0.2, -1e-300, 1.7e308]
    timestamps = [None, datetime(2025, 3, 9, 2, 30, 0, 1), datetime(1, 1, 1)]
    rows = [
        (text, amounts[i % 4], timestamps[i % 3], texts[-i])
        for i, text in enumerate(texts)
    ]
    input_df = make_df(
        spark, "first string, amount double, at timestamp_ntz, last string", rows
    )
    write_delimited(input_df, str(tmp_path / "text"))
    assert row_multiset(
        read_delimited(spark, str(tmp_path / "text"), input_df.schema)
    ) == Counter(rows)


def test_scratch_tables_are_written_to_configured_folder(spark):
    materialised_df = materialise(spark.range(3), "test")
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialised_df.inputFiles()
    )
    assert materialised_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_cleanup_retains_only_final_result(spark):
    @without_leftovers
    def double_ids(times):
        df = (
            double_ids(times - 1) if times > 1 else materialise(spark.range(3), "start")
        )
        return materialise(df.selectExpr(f"2 * id / {times} * {times} AS id"), "step")

    shared_folder = Folder(spark, get_shared_folder(spark))
    initial_names = set(shared_folder.names())
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        double_ids(0)
    assert sorted(values(double_ids(2), "id")) == [0, 4, 8]
    assert len(set(shared_folder.names()) - initial_names) == 1
