"""Change detection and change feed generation for incremental report refreshes."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, explode, lit, to_date, when

from tillbook.functions.codes import SOURCINGS, is_return
from tillbook.operators.joins import union_by_name, union_with_label
from tillbook.plans.lines import Scope
from tillbook.plans.narrowing import prune_sources
from tillbook.plans.report import report_rows
from tillbook.sources.folders import OwnFolder
from tillbook.sources.schemas import REPORT_COLUMNS
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources


def filter_modified_on(orders: DataFrame, dates: Collection[date]) -> DataFrame:
    """Return the orders last modified on any of the given dates."""
    modified_on = to_date("modified_date")
    if dates:
        # Unlike the IN list, a date range is pushed down to the scan as a timestamp filter.
        orders = orders.filter(modified_on.between(min(dates), max(dates)))
    return orders.filter(modified_on.isin(list(dates)))


def affected_orders(orders: DataFrame, changed: DataFrame) -> DataFrame:
    """Find the ``changed`` orders (``own_change``) and their direct returns (``parent_change``).

    Returns are affected because their report rows include values from the parent order.
    """
    changed = changed.select("customer_order_id")
    parent_key = "parent_customer_order_id"
    returns = orders.filter(is_return()).join(
        changed.toDF(parent_key), parent_key, "semi"
    )
    reasons = union_with_label(
        "own", {True: changed, False: returns.select("customer_order_id")}
    )
    return reasons.groupBy("customer_order_id").agg(
        bool_or("own").alias("own_change"), bool_or(~col("own")).alias("parent_change")
    )


def orders_due_per_day(
    orders: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count the orders each daily refresh in the date range must rebuild, omitting empty days.

    ``dependent_returns`` counts returns of the ``modified_orders`` that weren't themselves
    modified that day.
    """
    modified_on = to_date("modified_date")
    modified = orders.filter(modified_on.between(start_date, end_date)).select(
        col("customer_order_id").alias("parent_customer_order_id"),
        modified_on.alias("business_date"),
    )
    dependent = (
        orders.filter(is_return())
        .join(modified, "parent_customer_order_id")
        .filter(~modified_on.eqNullSafe(col("business_date")))
    )
    to_rebuild = {
        True: modified.select("business_date"),
        False: dependent.select("business_date"),
    }
    return (
        union_with_label("own", to_rebuild)
        .groupBy("business_date")
        .agg(
            count_if("own").alias("modified_orders"),
            count_if(~col("own")).alias("dependent_returns"),
        )
    )


def stale_report_keys(affected: DataFrame) -> DataFrame:
    """Return the (order ID, ``marked_return``) report keys invalidated by ``affected_orders``.

    A change to an order invalidates all of its rows. A change to its parent invalidates only the
    rows that the report marks as returns.
    """
    return_flags = when(col("own_change"), lit([True, False])).otherwise(lit([True]))
    return affected.select(
        "customer_order_id", explode(return_flags).alias("marked_return")
    )


def rebuild_report_rows(
    sources: Sources,
    orders: DataFrame,
    scratch: OwnFolder,
    sourcings: tuple[str, ...] = SOURCINGS,
) -> DataFrame:
    """Rebuild report rows for the ``customer_order_id`` values in the materialised ``orders``.

    The result is readable only while the ``scratch`` folder exists.
    """
    scope = Scope(orders=orders.select("customer_order_id"), sourcings=sourcings)
    return report_rows(prune_sources(sources, orders, scratch), scope)


def change_feed(sources: Sources, report: DataFrame, affected: DataFrame) -> DataFrame:
    """Return the deletes and inserts that refresh the ``affected`` orders in ``report``.

    ``change_type`` is ``delete_own``, ``delete_parent`` or ``insert``. Applying the feed to a copy
    of the report reproduces the refreshed report.
    """
    scratch = create_scratch_folder(sources.spark, "changes")
    affected = scratch.store(affected, "affected")
    delete_type = when(col("own_change"), "delete_own").when(
        is_return(), "delete_parent"
    )
    deletes = (
        report.join(affected, "customer_order_id")
        .withColumn("change_type", delete_type)
        .dropna(subset="change_type")
    )
    inserts = rebuild_report_rows(sources, affected, scratch).withColumn(
        "change_type", lit("insert")
    )
    return union_by_name([deletes, inserts]).select("change_type", *REPORT_COLUMNS)
