"""Test physical plan properties that can't be verified from results on small datasets."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit, sequence

from tests.support import get_final_plan
from tillbook.analytics.margins import rank_top_parts
from tillbook.audits.report import excluded_lines
from tillbook.operators import joins, lookup
from tillbook.plans.changes import filter_modified_on
from tillbook.plans.lines import Scope
from tillbook.plans.narrowing import ALWAYS_NARROW_SETTING
from tillbook.plans.report import line_facts, report_rows
from tillbook.session import changed_settings
from tillbook.sources.tables import Sources

PREFILTERING_QUERIES = (
    "refresh_catch_up",
    "refresh_late_costs",
    "refresh_drifted_orders",
    "stream_report_upsert",
    "stream_cost_corrections",
)
SMALL_TABLE_THRESHOLD = 20_000
FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "1000"}
NO_AUTO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# Scale thresholds down to the test data so that Spark plans as it would for large tables.
CLUSTER_CONF = NO_AUTO_BROADCAST_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}


@pytest.fixture
def sources(spark, extract):
    return Sources.from_folder(spark, extract)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_skew_join_splits_hot_key_with_aggregations_on_join_key(spark):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )

    def get_join_plan(join_func):
        joined_df = join_func(df, df.groupBy("key").count(), "key")
        return get_final_plan(
            joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
        )

    with changed_settings(spark, CLUSTER_CONF):
        assert "skew=true" in get_join_plan(joins.skew_join)
        assert "skew=true" not in get_join_plan(
            lambda left, right, key: left.join(right, key)
        )


@pytest.mark.parametrize("hot_id", ["customer_order_id", "location_part_stock_id"])
def test_report_uses_skew_join_for_hot_key_in_order_lines(spark, sources, hot_id):
    skewed_key = expr(f"if(customer_order_detail_id % 3 = 0, 1, {hot_id})")
    lines_df = sources["order_detail"].repartition(8).withColumn(hot_id, skewed_key)
    scope = Scope(returns=False, sourcings=("stock",))
    with changed_settings(spark, CLUSTER_CONF):
        plan = get_final_plan(
            report_rows(sources.replacing(order_detail=lines_df), scope)
        )
    assert re.search(rf"Join\(skew=true\) \[{hot_id}#", plan)


def test_report_uses_skew_join_for_purchase_with_many_invoices(spark, sources):
    invoices_df = sources["po_invoice_detail"]
    template_df = (
        invoices_df.filter("shipped_qty > 0").orderBy(desc("part_price")).limit(1)
    )
    copies_df = template_df.withColumn(
        "part_price", explode(sequence(lit(1), lit(40_000)))
    )
    skewed_sources = sources.replacing(
        po_invoice_detail=invoices_df.unionByName(copies_df).repartition(8)
    )
    with changed_settings(spark, CLUSTER_CONF):
        plan = get_final_plan(report_rows(skewed_sources, Scope(returns=False)))
    skew_join_keys = set(re.findall(r"Join\(skew=true\) \[(\w+)#", plan))
    assert skew_join_keys >= {"po_id", "sourcing"}


def test_table_is_broadcast_only_below_size_limit(spark, extract, monkeypatch):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", SMALL_TABLE_THRESHOLD)
        plan = get_physical_plan(report_rows(Sources.from_folder(spark, extract)))
        broadcast_keys = set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)#", plan))
        assert broadcast_keys == {
            "order_status_id",
            "delivery_status_id",
            "location_id",
            "vendor_id",
        }
        assert not re.search("NestedLoop|Cartesian", plan)

        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
        assert "Broadcast" not in get_physical_plan(
            report_rows(Sources.from_folder(spark, extract))
        )


@pytest.mark.parametrize("build", [excluded_lines, line_facts, report_rows])
def test_large_sources_are_not_broadcast_after_column_pruning(
    spark, extract, monkeypatch, build
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", SMALL_TABLE_THRESHOLD)
    threshold_conf = {
        "spark.sql.autoBroadcastJoinThreshold": str(SMALL_TABLE_THRESHOLD)
    }
    with changed_settings(spark, threshold_conf):
        plan = get_physical_plan(build(Sources.from_folder(spark, extract)))
    broadcast_keys = set(re.findall(r"BroadcastHashJoin \[.*?\], \[(\w+)#", plan))
    assert broadcast_keys - {"vendor_id"} == {
        "order_status_id",
        "delivery_status_id",
        "location_id",
    }


@pytest.fixture
def narrowing(spark):
    with changed_settings(spark, {ALWAYS_NARROW_SETTING: "true"}):
        yield


def test_small_file_with_millions_of_duplicates_is_not_broadcast(spark, tmp_path):
    spark.range(5_000_000).selectExpr("id % 3 AS key").write.parquet(
        str(tmp_path / "repeats")
    )
    duplicates_df = spark.read.parquet(str(tmp_path / "repeats"))
    assert joins.is_small(duplicates_df)
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF):
        keys_df = spark.range(5).toDF("key")
        assert "Broadcast" not in get_final_plan(
            joins.skew_safe_anti_join(keys_df, duplicates_df, ["key"])
        )
        assert "Broadcast" not in get_final_plan(
            lookup.IdLookup(duplicates_df).rows_of(keys_df)
        )


def test_stock_rows_skip_the_supply_join(spark, sources):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF | FULL_SCAN_METADATA_CONF):
        stock_plan, supply_plan = re.split(
            r"SortMergeJoin \[sourcing#", get_physical_plan(report_rows(sources))
        )
    stock_filter = ", EqualTo(is_special_order,N)"
    non_stock_filter = ", Not(EqualTo(is_special_order,N))"
    assert (
        stock_plan.count(stock_filter) == stock_plan.count("customer_order.parquet") > 0
    )
    assert (
        supply_plan.count(non_stock_filter)
        == supply_plan.count("customer_order.parquet")
        > 0
    )


def test_business_day_filter_is_pushed_down_as_range(spark, sources):
    days = [date(2025, 6, 28), date(2025, 6, 30)]
    with changed_settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_physical_plan(filter_modified_on(sources["customer_order"], days))
    pushed_filters = plan.partition("PushedFilters")[2]
    assert "GreaterThanOrEqual(modified_date" in pushed_filters
    assert "LessThan(modified_date" in pushed_filters


def test_sales_and_returns_reuse_line_and_delivery_shuffles(spark, sources):
    with changed_settings(spark, NO_AUTO_BROADCAST_CONF | FULL_SCAN_METADATA_CONF):
        scanned_tables = re.findall(
            r"FileScan .*/(\w+)\.parquet", get_final_plan(report_rows(sources))
        )
    assert scanned_tables.count("order_delivery") == 1
    # The second scan reads four columns for the parent order lines.
    assert scanned_tables.count("order_detail") == 2
    assert scanned_tables.count("special_order") == 3


def test_stock_sales_read_only_required_tables(sources):
    files = report_rows(
        sources, Scope(returns=False, sourcings=("stock",))
    ).inputFiles()
    scanned_tables = {re.search(r"(\w+)\.parquet", path).group(1) for path in files}
    assert scanned_tables == {
        "customer_order",
        "order_detail",
        "order_delivery",
        "part_stock",
        "code_lookup",
    }


def test_line_facts_do_not_read_purchase_orders(sources):
    assert not any(
        "/po_line.parquet" in path for path in line_facts(sources).inputFiles()
    )


def test_top_parts_apply_window_group_limit_before_shuffle(sources):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(rank_top_parts(line_facts(sources))),
    )
