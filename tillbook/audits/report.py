"""Report quality audits: drift, excluded lines, join fan-out and fallback costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    struct,
    when,
)

from tillbook.functions import codes
from tillbook.functions.dates import month_start
from tillbook.functions.money import to_money, money_sum
from tillbook.operators.joins import flag_matches, union_with_label
from tillbook.plans.costing import costed_lines, without_po_details
from tillbook.plans.lines import known_deliveries
from tillbook.plans.report import report_rows_with_cost_basis
from tillbook.plans.selections import catalogued_stock
from tillbook.sources.schemas import AMOUNT, OLD_REPORT_SCHEMA
from tillbook.sources.tables import Sources


def detect_drift(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Compare a stored report with a freshly built one for each order.

    Rows are compared as multisets on the 23 columns that every stored row has, with amounts
    rounded to the cent. Each order is labelled ``missing`` (only in the fresh report), ``surplus``
    (only in the stored report), ``same`` or ``stale``.
    """
    comparison_columns = [
        (
            to_money(field.name).alias(field.name)
            if field.dataType == AMOUNT
            else field.name
        )
        for field in OLD_REPORT_SCHEMA
    ]
    stored_rows, fresh_rows, equal_rows = map(
        col, ("stored_rows", "fresh_rows", "equal_rows")
    )
    state = (
        when(stored_rows == 0, "missing")
        .when(fresh_rows == 0, "surplus")
        .when(greatest(stored_rows, fresh_rows) == equal_rows, "same")
        .otherwise("stale")
    )
    return (
        union_with_label("is_stored", {True: stored, False: fresh})
        .groupBy(*comparison_columns)
        .agg(
            count_if("is_stored").alias("old"), count_if(~col("is_stored")).alias("new")
        )
        .groupBy("customer_order_id")
        .agg(
            F.sum("old").alias("stored_rows"),
            F.sum("new").alias("fresh_rows"),
            F.sum(least("old", "new")).alias("equal_rows"),
        )
        .select(
            "customer_order_id",
            state.alias("state"),
            stored_rows,
            fresh_rows,
            equal_rows,
        )
    )


def excluded_lines(sources: Sources) -> DataFrame:
    """Return the order lines excluded from the report, each with the first applicable ``reason``.

    Exclusions are derived from the report's own query plan, so the two stay consistent.
    """
    delivered_orders = known_deliveries(sources).select("origin_order_id").distinct()
    reported_lines = costed_lines(without_po_details(sources), delivered_orders)
    sources = sources.shuffled_if_large()
    lines = sources["order_detail"]
    line_id = "customer_order_detail_id"
    stock_id = "location_part_stock_id"
    sold_stock = lines.select(
        col("customer_order_id").alias("origin_order_id"), stock_id
    ).distinct()
    reason = coalesce(
        when(col("is_return").isNull(), "order"),
        "order_fault",
        when(col("is_return") & ~col("sold"), "parent_line")
        .when(~col("delivered"), "delivery")
        .when(~col("catalogued"), "part")
        .when(~col("location_known"), "location")
        .otherwise("sourcing"),
    )
    return (
        lines.join(reported_lines.select(line_id).distinct(), line_id, "anti")
        .transform(flag_matches, catalogued_stock(sources), [stock_id], "catalogued")
        .join(_diagnose_orders(sources, delivered_orders), "customer_order_id", "left")
        .transform(flag_matches, sold_stock, ["origin_order_id", stock_id], "sold")
        .select("customer_order_detail_id", "customer_order_id", reason.alias("reason"))
    )


def _diagnose_orders(sources: Sources, delivered_orders: DataFrame) -> DataFrame:
    """Evaluate exclusion checks for each order and its origin (the parent order, for a return)."""
    orders = sources["customer_order"]
    statuses = sources.codes("order_status")
    origins = orders.join(statuses, "order_status_id", "semi").select(
        col("customer_order_id").alias("origin_order_id"),
        struct("is_special_order", codes.sourcing().alias("sourcing")).alias("origin"),
    )
    origin_id = when(codes.is_return(), col("parent_customer_order_id")).otherwise(
        col("customer_order_id")
    )
    return (
        orders.join(statuses, "order_status_id", "left")
        .transform(
            flag_matches, sources.codes("location"), ["location_id"], "location_known"
        )
        .withColumn("origin_order_id", origin_id)
        .join(origins, "origin_order_id", "left")
        .transform(flag_matches, delivered_orders, ["origin_order_id"], "delivered")
        .select(
            "customer_order_id",
            "origin_order_id",
            "location_known",
            "delivered",
            codes.null_as_false(codes.is_return()).alias("is_return"),
            _order_exclusion_reason().alias("order_fault"),
        )
    )


def _order_exclusion_reason() -> Column:
    flags_valid = codes.is_yes_or_no("return_order_ind") & codes.is_yes_or_no(
        "is_special_order"
    )
    flags_match = col("origin.is_special_order").eqNullSafe(col("is_special_order"))
    return (
        when(~codes.null_as_false(codes.is_reportable()), "status")
        .when(~flags_valid, "flags")
        .when(col("origin").isNull(), "parent")
        .when(~flags_match, "parent_flag")
        .when(col("origin.sourcing").isNull(), "action_type")
    )


def measure_fanout(facts: DataFrame) -> DataFrame:
    """Measure the revenue overcounted due to join fan-out when report rows are summed."""
    duplicate_count = col("copies") - 1
    return facts.groupBy("location_code", "sourcing", "is_return").agg(
        count("*").alias("line_count"),
        count_if(duplicate_count > 0).alias("repeated_lines"),
        F.sum("copies").alias("report_rows"),
        F.max("copies").alias("max_copies"),
        money_sum("revenue").alias("revenue"),
        money_sum(col("revenue") * duplicate_count).alias("excess_revenue"),
    )


def compute_cost_basis_mix(sources: Sources) -> DataFrame:
    """Break down monthly reported cost by cost basis: billed prices and each fallback."""
    return (
        report_rows_with_cost_basis(without_po_details(sources))
        .groupBy(
            month_start("invoice_date").alias("invoice_month"),
            "return_order_ind",
            "cost_basis",
        )
        .agg(
            count("*").alias("report_rows"),
            count_if(col("buy_price").isNull()).alias("uncosted_rows"),
            money_sum("buy_price").alias("buy_amount"),
        )
    )
