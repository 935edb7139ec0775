"""Predefined report queries that run against a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.codes import PURCHASE, STOCK, TRANSFER, loose
from tillbook.period import BUSINESS_DATE
from tillbook.plans import changes, traces
from tillbook.plans.layout import migrate_to_current_schema
from tillbook.plans.lines import Scope
from tillbook.plans.report import line_facts, report_rows
from tillbook.sources.tables import Sources


def _sale_rows(spark: SparkSession, folder: str, sourcing: str) -> DataFrame:
    return report_rows(
        Sources.from_folder(spark, folder), Scope(returns=False, sourcings=(sourcing,))
    )


def _return_rows(spark: SparkSession, folder: str, sourcing: str) -> DataFrame:
    return report_rows(
        Sources.from_folder(spark, folder), Scope(sales=False, sourcings=(sourcing,))
    )


def sale_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for sales from the store's own stock, at the line's own cost."""
    return _sale_rows(spark, folder, STOCK)


def sale_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for vendor-sourced sales, at the invoiced, quoted or line cost."""
    return _sale_rows(spark, folder, PURCHASE)


def sale_transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for transfer-sourced sales, at the transfer or sending store's cost."""
    return _sale_rows(spark, folder, TRANSFER)


def return_stock_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for returns of stock sales."""
    return _return_rows(spark, folder, STOCK)


def return_purchase_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for returns of vendor-sourced sales, at the original purchase cost."""
    return _return_rows(spark, folder, PURCHASE)


def return_transfer_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Build report rows for returns of transfer-sourced sales, at the original transfer cost."""
    return _return_rows(spark, folder, TRANSFER)


def report_loose_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full report, ignoring case and padding when matching flags and statuses."""
    return report_rows(Sources.from_folder(spark, folder), Scope(spelling=loose))


def report_line_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute units, revenue and cost, one row per reported line, with returns negated."""
    return line_facts(Sources.from_folder(spark, folder)).drop("origin_order_id")


def purchase_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each special order to its shipments, purchase order and vendor."""
    return traces.purchase_trace(Sources.from_folder(spark, folder))


def transfer_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Trace special orders to their transfers, sending store, transfer order and unit cost."""
    return traces.transfer_trace(Sources.from_folder(spark, folder)).drop("priced")


def return_line_match(spark: SparkSession, folder: str) -> DataFrame:
    """Match returned lines to parent order lines with the same stock record."""
    return traces.return_line_match(Sources.from_folder(spark, folder))


def affected_orders(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Find the orders rebuilt by the nightly refresh for ``business_date``, with reason flags."""
    orders = Sources.from_folder(spark, folder)["customer_order"]
    return changes.affected_orders(
        orders, changes.filter_modified_on(orders, [business_date])
    )


def report_daily_changes(
    spark: SparkSession, folder: str, business_date: date = BUSINESS_DATE
) -> DataFrame:
    """Return the deletes and inserts that one nightly refresh applies to the stored report."""
    sources = Sources.from_folder(spark, folder)
    affected = affected_orders(spark, folder, business_date)
    return changes.change_feed(
        sources, migrate_to_current_schema(sources["stored_report"]), affected
    )
