"""Entry points that run the audits on a folder of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode

from tillbook.audits import amounts, links, report, returns, runs
from tillbook.audits.lost_parents import proposed_parents
from tillbook.audits.sample import draw_stratified_sample
from tillbook.audits.validation import ValidatedOrderTables
from tillbook.period import BUSINESS_DATE, FIRST_DAY
from tillbook.plans.layout import migrate_to_current_schema
from tillbook.plans.report import line_facts, report_rows
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    """List the logged refresh runs with their duration, last step and slowest step."""
    return runs.build_run_history(Sources.from_folder(spark, folder)["run_log"])


def refresh_coverage(
    spark: SparkSession,
    folder: str,
    start_date: date = FIRST_DAY,
    end_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Report the orders due for refresh on each business day and whether a run finished."""
    sources = Sources.from_folder(spark, folder)
    return runs.compute_refresh_coverage(
        sources["customer_order"], sources["run_log"], start_date, end_date
    )


def late_cost_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find vendor-sourced sales whose actual cost arrived after their last update."""
    return runs.find_late_cost_orders(Sources.from_folder(spark, folder))


def order_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine malformed orders and list the validation rules that each one violates."""
    order_tables = ValidatedOrderTables(
        spark, create_scratch_folder(spark, "screened").path
    )
    order_tables.screen(Sources.from_folder(spark, folder))
    rule = explode("broken_rules").alias("rule_name")
    return order_tables.quarantined().select("customer_order_id", rule)


def source_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count null and dangling references for each foreign key that the report joins on."""
    return links.audit_foreign_keys(Sources.from_folder(spark, folder))


def report_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the stored report with a full rebuild for each order."""
    sources = Sources.from_folder(spark, folder)
    return report.detect_drift(
        migrate_to_current_schema(sources["stored_report"]), report_rows(sources)
    )


def excluded_line_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exclusion reason for each order line omitted from the report."""
    return report.excluded_lines(Sources.from_folder(spark, folder))


def report_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the revenue overstated by join fan-out, per store and row type."""
    return report.measure_fanout(line_facts(Sources.from_folder(spark, folder)))


def cost_basis_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down reported cost by month and cost basis."""
    return report.compute_cost_basis_mix(Sources.from_folder(spark, folder))


def report_audit_sample(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible 1% sample of reported lines, stratified by store and row type."""
    return draw_stratified_sample(
        line_facts(Sources.from_folder(spark, folder)), seed=seed
    )


def order_total_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose header total does not match their lines."""
    sources = Sources.from_folder(spark, folder)
    return amounts.find_total_mismatches(
        sources["customer_order"], sources["order_detail"]
    )


def price_outlier_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Find sold lines priced far enough from their part's median to suggest a data entry error."""
    return amounts.find_price_outliers(Sources.from_folder(spark, folder))


def supplier_invoice_match(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile ordered and billed units for each purchase order line."""
    return amounts.reconcile_invoices(Sources.from_folder(spark, folder))


def over_returned_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Find return lines where the quantity returned exceeds the quantity sold."""
    return returns.find_over_returned_lines(Sources.from_folder(spark, folder))


def orphan_return_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most likely parent sale for each orphan return."""
    return proposed_parents(Sources.from_folder(spark, folder))
