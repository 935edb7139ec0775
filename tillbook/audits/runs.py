"""Audits of the nightly refresh: run history, coverage and late-arriving costs."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, max_by, struct, to_date, when

from tillbook.functions.codes import PURCHASE, is_sale, is_sourced_by
from tillbook.functions.dates import days_between
from tillbook.jobs.run_log import END_STEP, parse_logged_steps, get_daily_refresh_status
from tillbook.operators.joins import skew_join
from tillbook.operators.running import (
    preceding_max,
    running_max,
    with_running_aggregates,
)
from tillbook.plans.changes import orders_due_per_day
from tillbook.plans.selections import PO_LINE_KEY, shipments
from tillbook.sources.tables import Sources


def build_run_history(log: DataFrame) -> DataFrame:
    """Return one row per logged run with its duration, last step and slowest step.

    The log has no run id, so each step 1 entry starts a new run. The slowest step is the one with
    the longest gap before the next entry; ties go to the lowest step number.
    """
    is_run_start = col("step") == 1
    steps = with_running_aggregates(
        parse_logged_steps(log),
        by=[],
        order=["logged_at", "step"],
        started_at=running_max(when(is_run_start, col("logged_at"))),
        previous=preceding_max(struct("logged_at", "step")),
    )
    gap_sort_key = struct(
        col("logged_at") - col("previous.logged_at"), -col("previous.step")
    )
    duration = F.max("logged_at") - col("started_at")
    return (
        steps.dropna(subset="started_at")
        .groupBy("started_at")
        .agg(
            date_sub(to_date("started_at"), 1).alias("business_date"),
            F.max("step").alias("last_step"),
            (F.max("step") == END_STEP).alias("completed"),
            duration.cast("bigint").alias("seconds"),
            max_by("previous.step", when(~is_run_start, gap_sort_key)).alias(
                "slowest_step"
            ),
        )
    )


def compute_refresh_coverage(
    orders: DataFrame, log: DataFrame, first: date, last: date
) -> DataFrame:
    """Return the refresh status and number of orders due for each day in the date range."""
    return (
        get_daily_refresh_status(log, first, last)
        .join(orders_due_per_day(orders, first, last), "business_date", "left")
        .fillna(0, ["modified_orders", "dependent_returns"])
    )


def find_late_cost_orders(sources: Sources) -> DataFrame:
    """Find vendor-sourced sales with shipments invoiced after the day the order was last modified.

    Posting an invoice doesn't update the order, so no nightly refresh will pick up these costs.
    """
    orders = sources["customer_order"].filter(is_sale() & is_sourced_by(PURCHASE))
    order_po_lines = (
        skew_join(sources["special_order"], orders, "customer_order_id")
        .select(
            "customer_order_id",
            to_date("modified_date").alias("edited_on"),
            *PO_LINE_KEY
        )
        .distinct()
    )
    daily_invoices = (
        shipments(sources["po_invoice_detail"])
        .groupBy(*PO_LINE_KEY, to_date("posted_date").alias("posted_on"))
        .agg(
            count("*").alias("invoice_rows"), F.max("posted_date").alias("posted_date")
        )
    )
    return (
        skew_join(order_po_lines, daily_invoices, PO_LINE_KEY)
        .filter(col("posted_on") > col("edited_on"))
        .groupBy("customer_order_id")
        .agg(
            F.sum("invoice_rows").alias("late_rows"),
            F.max("posted_date").alias("last_posted"),
            F.max(days_between("edited_on", "posted_on")).alias("days_late"),
        )
    )
