"""Migrate report rows from the legacy 23-column schema to the current schema."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, min_by, when

from tillbook.functions.codes import is_return
from tillbook.operators.joins import skew_join
from tillbook.plans.selections import catalogued_stock
from tillbook.sources.schemas import (
    ADDED_COLUMNS,
    SWAPPED_COLUMN_NAMES,
    OLD_REPORT_SCHEMA,
    REPORT_COLUMNS,
    REPORT_SCHEMA,
    SchemaError,
    schemas_match,
)
from tillbook.sources.tables import Sources


def migrate_to_current_schema(report: DataFrame) -> DataFrame:
    """Swap the names of the two misnamed ID columns and append the new columns as nulls.

    This is idempotent: a report already in the current schema is returned unchanged, so the names
    are never swapped back. An unrecognised schema raises ``SchemaError``.
    """
    if schemas_match(report.schema, REPORT_SCHEMA):
        return report
    if not schemas_match(report.schema, OLD_REPORT_SCHEMA):
        raise SchemaError(
            f"not a known layout of the report: {report.schema.simpleString()}"
        )
    return report.select(
        *(
            col(name).alias(SWAPPED_COLUMN_NAMES.get(name, name))
            for name in report.columns
        ),
        *(
            lit(None).cast(REPORT_SCHEMA[name].dataType).alias(name)
            for name in ADDED_COLUMNS
        ),
    )


def backfill_added_columns(report: DataFrame, sources: Sources) -> DataFrame:
    """Backfill the price level and list price of existing rows, leaving other columns unchanged.

    Both come from the row's order or, if the row is marked as a return, from that order's parent.
    Legacy rows have no line ID, so the list price comes from the first line with the same part.
    """
    orders = sources["customer_order"]
    order_parents = orders.select(
        "customer_order_id",
        col("customer_order_id").alias("known_order_id"),
        "parent_customer_order_id",
    )
    price_levels = orders.select(
        col("customer_order_id").alias("origin_order_id"),
        "customer_lvl",
        lit(True).alias("origin_known"),
    )
    list_prices = (
        sources["order_detail"]
        .join(catalogued_stock(sources), "location_part_stock_id")
        .groupBy(col("customer_order_id").alias("origin_order_id"), "part_id")
        .agg(
            min_by("base_sale_price_of_part", "customer_order_detail_id").alias(
                "list_price"
            )
        )
    )
    origin_order_id = when(is_return(), col("parent_customer_order_id")).otherwise(
        col("known_order_id")
    )
    with_price_levels = (
        report.drop(*ADDED_COLUMNS)
        .join(order_parents, "customer_order_id", "left")
        .withColumn("origin_order_id", origin_order_id)
        .join(price_levels, "origin_order_id", "left")
    )
    return (
        skew_join(
            with_price_levels, list_prices, ["origin_order_id", "part_id"], "left"
        )
        .withColumn(
            "base_sale_price_of_part", when(col("origin_known"), col("list_price"))
        )
        .select(*REPORT_COLUMNS)
    )
