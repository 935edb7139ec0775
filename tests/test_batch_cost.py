"""The number of records a micro-batch reads must stay roughly constant as history grows."""

import json
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, lit

from tillbook.jobs.warehouse import open_report_table
from tillbook.plans.narrowing import ALWAYS_NARROW_SETTING
from tillbook.session import changed_settings
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.schemas import REPORT_SCHEMA, SCHEMAS
from tillbook.sources.scratch import materialise
from tillbook.streaming.feed import Feed
from tillbook.streaming.priced_lines import price_lines
from tillbook.streaming.report import correct_costs, upsert_orders

BATCH_SIZE = 100
# Scale Parquet row groups down to match the size of the test data.
LARGE_TABLE_CONF = {
    ALWAYS_NARROW_SETTING: "true",
    "parquet.block.row.count.limit": "10000",
}


def generate_special_orders(spark, shop, num_orders):
    """Generate sources with synthetic special orders, each with one line and one invoice."""
    constants = {
        "order_status_id": 1,
        "location_id": 1,
        "delivery_status_id": 1,
        "shipped_qty": 1,
    }
    constants |= {"return_order_ind": "N", "is_special_order": "Y", "action_type": "P"}
    constants["parent_customer_order_id"] = None

    def build_table(name):
        def build_column(column):
            is_sequential_id = column.endswith("_id") and column not in constants
            return col("id") if is_sequential_id else lit(constants.get(column))

        columns = [
            build_column(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[name]
        ]
        return materialise(
            spark.range(num_orders, numPartitions=1).select(columns), name
        )

    names = (
        "customer_order order_detail order_delivery part_stock special_order po_line"
    )
    return shop.sources().replacing(
        **{n: build_table(n) for n in [*names.split(), "po_invoice_detail"]}
    )


@contextmanager
def event_log(spark, folder):
    """Write the Spark event log to ``folder`` while the context is active."""
    folder.mkdir()
    jvm, sc = spark._jvm, spark._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "batch", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()


def count_records_read(folder):
    lines = [
        line
        for log in folder.rglob("events_*")
        for line in log.read_text().splitlines()
    ]
    task_metrics = [json.loads(line).get("Task Metrics") for line in lines]
    return sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics if metrics
    )


def pricing(sources, feed, table, state, every):
    return price_lines(feed, table, state, every)


@pytest.mark.parametrize(
    ("start", "tables"),
    [
        (upsert_orders, ["customer_order"]),
        (correct_costs, ["po_invoice_detail"]),
        (pricing, ["customer_order", "order_detail"]),
    ],
)
def test_records_read_per_batch_do_not_grow_with_history(
    spark, shop, tmp_path, start, tables
):
    def measure_batch_reads(history_size):
        path = tmp_path / str(history_size)
        sources = generate_special_orders(spark, shop, history_size + BATCH_SIZE)
        feed = Feed(spark, f"{path}/feed")
        output = PublishedTable(spark, f"{path}/output")
        if start is not pricing:
            output = open_report_table(spark, f"{path}/output")
            output.create(REPORT_SCHEMA)

        def append_to_feed(condition):
            for name in tables:
                df = sources[name].filter(f"{SCHEMAS[name].names[0]} {condition}")
                df.write.mode("append").parquet(f"{path}/feed/{name}")

        append_to_feed(f"< {history_size}")
        static_sources = sources.replacing(
            **{name: sources[name].limit(0) for name in tables}
        )
        query = start(static_sources, feed, output, f"{path}/state", "1 second")
        try:
            query.processAllAvailable()
            with event_log(spark, path / "events"):
                append_to_feed(f">= {history_size}")
                query.processAllAvailable()
        finally:
            query.stop()
        assert output.read().count() == history_size + BATCH_SIZE
        return count_records_read(path / "events")

    with changed_settings(spark, LARGE_TABLE_CONF):
        short_history_reads = measure_batch_reads(15_000)
        long_history_reads = measure_batch_reads(155_000)
    assert BATCH_SIZE <= long_history_reads <= 1.1 * short_history_reads
