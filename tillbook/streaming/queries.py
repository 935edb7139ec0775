"""Streaming queries driven by replaying a folder of source tables.

Each query is stopped and restarted between input batches, runs in a scratch folder, and returns
its final published table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillbook.jobs.migration import migrate
from tillbook.jobs.warehouse import Warehouse, open_report_table
from tillbook.plans.selections import PO_LINE_KEY
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources
from tillbook.streaming.batches import keep_totals
from tillbook.streaming.feed import Feed, replay
from tillbook.streaming.priced_lines import price_lines
from tillbook.streaming.report import correct_costs, upsert_orders
from tillbook.streaming.totals import TAKINGS_KEY, hourly_takings, po_fulfilment


def _create_scratch_stream(spark: SparkSession) -> tuple[Feed, str, str]:
    """Return an empty feed and scratch paths for a stream's state and output."""
    path = create_scratch_folder(spark, "stream").path
    return Feed(spark, f"{path}/feed"), f"{path}/state", f"{path}/output"


def _with_empty_table(sources: Sources, table_name: str) -> Sources:
    """Return the sources with the given table replaced by an empty one with the same schema."""
    return sources.replacing(**{table_name: sources[table_name].limit(0)})


def _core_count(spark: SparkSession) -> int:
    """Return the default parallelism.

    A replay's state is temporary, so it needs no more partitions than can run concurrently.
    """
    return spark.sparkContext.defaultParallelism


def stream_report_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders, upsert their rows into the stored report, and return the report."""
    sources = Sources.from_folder(spark, source_dir)
    feed, state_path, output_path = _create_scratch_stream(spark)
    warehouse = Warehouse(spark, output_path)
    migrate(warehouse, sources["stored_report"])
    report = warehouse.report
    static_sources = _with_empty_table(sources, "customer_order")
    replay(
        sources,
        ["customer_order"],
        feed,
        partial(upsert_orders, static_sources, feed, report, state_path),
    )
    return report.read()


def stream_cost_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all vendor invoices and return the report's purchase rows with corrected costs."""
    sources = Sources.from_folder(spark, source_dir)
    feed, state_path, output_path = _create_scratch_stream(spark)
    table = open_report_table(spark, output_path)
    start_query = partial(
        correct_costs,
        _with_empty_table(sources, "po_invoice_detail"),
        feed,
        table,
        state_path,
    )
    replay(sources, ["po_invoice_detail"], feed, start_query)
    return table.read()


def stream_hourly_takings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all orders and compute the sale and return totals per store and hour."""
    sources = Sources.from_folder(spark, source_dir)
    feed, state_path, output_path = _create_scratch_stream(spark)
    table = PublishedTable(spark, output_path, TAKINGS_KEY)
    totals = hourly_takings(
        sources.replacing(customer_order=feed.stream("customer_order"))
    )
    start_query = partial(
        keep_totals, totals, table, state_path, partitions=_core_count(spark)
    )
    replay(sources, ["customer_order"], feed, start_query)
    return table.read()


def stream_po_fulfilment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all vendor invoices and return the shipment totals per purchase-order line."""
    sources = Sources.from_folder(spark, source_dir)
    feed, state_path, output_path = _create_scratch_stream(spark)
    table = PublishedTable(spark, output_path, PO_LINE_KEY)
    totals = po_fulfilment(feed.stream("po_invoice_detail"))
    start_query = partial(
        keep_totals, totals, table, state_path, partitions=_core_count(spark)
    )
    replay(sources, ["po_invoice_detail"], feed, start_query)
    return table.read()


def stream_priced_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay all order headers and lines, and return the priced lines."""
    sources = Sources.from_folder(spark, source_dir)
    feed, state_path, output_path = _create_scratch_stream(spark)
    table = PublishedTable(spark, output_path)
    start_query = partial(price_lines, feed, table, state_path)
    replay(sources, ["customer_order", "order_detail"], feed, start_query)
    return table.read()
