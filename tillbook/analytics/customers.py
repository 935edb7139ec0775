"""Customer history analytics. Includes the walk-in account, whose order volume skews the data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, months_between, struct

from tillbook.functions.codes import customer_level, is_return, is_sale, is_yes_or_no
from tillbook.functions.dates import month_start
from tillbook.functions.money import to_money, to_money_or_zero, money_sum, safe_divide
from tillbook.functions.pricing import negate_if
from tillbook.operators import running
from tillbook.plans.selections import reportable_orders
from tillbook.sources.tables import Sources

_CHRONOLOGICAL_ORDER = ("invoice_date", "customer_order_id")


def _filter_dated_customer_orders(orders: DataFrame) -> DataFrame:
    return orders.filter(
        col("customer_id").isNotNull() & col("invoice_date").isNotNull()
    )


def build_statements(sources: Sources) -> DataFrame:
    """List each customer's invoiced sales and returns chronologically, with a running balance."""
    signed_amount = to_money_or_zero(negate_if(is_return(), col("total_price")))
    entries = (
        _filter_dated_customer_orders(reportable_orders(sources))
        .filter(is_yes_or_no("return_order_ind"))
        .select("customer_id", *_CHRONOLOGICAL_ORDER, signed_amount.alias("amount"))
    )
    return running.with_running_aggregates(
        entries,
        by=["customer_id"],
        order=_CHRONOLOGICAL_ORDER,
        entry_no=running.position(),
        balance=running.running_sum("amount"),
    ).select(
        "customer_order_id",
        "customer_id",
        "entry_no",
        "invoice_date",
        "amount",
        to_money("balance").alias("balance"),
    )


def build_level_history(orders: DataFrame) -> DataFrame:
    """Build each customer's price level history (SCD Type 2) from their sales.

    An ascending pass finds the sales where the level changes. A descending pass over only those
    rows sets ``valid_to`` to the start of the next period.
    """
    sales = (
        _filter_dated_customer_orders(orders)
        .filter(is_sale() & col("customer_lvl").isNotNull())
        .select(
            "customer_id",
            *_CHRONOLOGICAL_ORDER,
            customer_level().alias("customer_level")
        )
    )
    level_changes = running.with_running_aggregates(
        sales,
        by=["customer_id"],
        order=_CHRONOLOGICAL_ORDER,
        sale_no=running.position(),
        sales=running.group_size(),
        previous=running.preceding_max(struct(*_CHRONOLOGICAL_ORDER, "customer_level")),
    ).filter(~col("previous.customer_level").eqNullSafe(col("customer_level")))
    periods = running.with_running_aggregates(
        level_changes.drop("previous"),
        by=["customer_id"],
        order=[desc("sale_no")],
        from_last=running.position(),
        periods=running.group_size(),
        next=running.preceding_min(struct("sale_no", "invoice_date")),
    )
    return periods.select(
        "customer_id",
        (col("periods") - col("from_last") + 1).alias("period_no"),
        "customer_level",
        col("invoice_date").alias("valid_from"),
        col("next.invoice_date").alias("valid_to"),
        (coalesce("next.sale_no", col("sales") + 1) - col("sale_no")).alias("orders"),
    )


def compute_cohort_retention(sources: Sources) -> DataFrame:
    """Compute monthly retention and spend per cohort (month of a customer's first invoiced sale).

    Orders are aggregated first, so both windows have only one row per month in each partition.
    """
    monthly_spend = (
        _filter_dated_customer_orders(reportable_orders(sources))
        .filter(is_sale())
        .groupBy("customer_id", month_start("invoice_date").alias("month"))
        .agg(money_sum("total_price").alias("spend"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_spend.groupBy("cohort_month", months_since)
        .agg(count("*").alias("customers"), money_sum("spend").alias("spend"))
        .withColumn("retention", safe_divide("customers", cohort_size))
        .select("cohort_month", "months_since", "customers", "retention", "spend")
    )
