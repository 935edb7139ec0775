"""Referential integrity checks for null and dangling foreign keys in the source tables."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from tillbook.functions.money import null_as_zero
from tillbook.operators.joins import union_by_name, union_with_label
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import Sources


class ForeignKey(NamedTuple):
    """A column that references ``target``, either a source table or a ``code_lookup`` kind."""

    table: str
    column: str
    target: str


FOREIGN_KEYS = (
    ForeignKey("customer_order", "parent_customer_order_id", "customer_order"),
    ForeignKey("customer_order", "order_status_id", "order_status"),
    ForeignKey("customer_order", "location_id", "location"),
    ForeignKey("order_detail", "customer_order_id", "customer_order"),
    ForeignKey("order_detail", "location_part_stock_id", "part_stock"),
    ForeignKey("order_delivery", "customer_order_id", "customer_order"),
    ForeignKey("order_delivery", "delivery_status_id", "delivery_status"),
    ForeignKey("special_order", "customer_order_id", "customer_order"),
    ForeignKey("special_order", "customer_order_detail_id", "order_detail"),
    ForeignKey("special_order", "po_ven_part_id", "po_line"),
    ForeignKey("po_line", "vendor_id", "vendor"),
    ForeignKey("po_invoice_detail", "po_ven_part_id", "po_line"),
    ForeignKey("store_transfer", "so_special_order_id", "special_order"),
    ForeignKey("store_transfer", "from_location_part_stock_id", "part_stock"),
    ForeignKey("ipo_line", "part_interstore_transfer_id", "store_transfer"),
)


def audit_foreign_keys(sources: Sources) -> DataFrame:
    """Count null and dangling references for each of ``FOREIGN_KEYS``.

    The values of all foreign keys are pre-aggregated and then validated in a single join.
    """
    targets = list(dict.fromkeys(fk.target for fk in FOREIGN_KEYS))
    target_ids = union_with_label(
        "target",
        {
            index: _get_target_ids(sources, target)
            for index, target in enumerate(targets)
        },
    ).withColumn("known", lit(True))
    reference_counts = (
        _get_foreign_key_values(sources)
        .groupBy("link", "id")
        .agg(F.sum("rows").alias("rows"))
        .withColumn(
            "target",
            _lookup_by_foreign_key([targets.index(fk.target) for fk in FOREIGN_KEYS]),
        )
        .join(target_ids, ["target", "id"], "left")
    )
    is_null = col("id").isNull()
    is_dangling = ~is_null & col("known").isNull()
    return (
        reference_counts.groupBy("link")
        .agg(
            _lookup_by_foreign_key([fk.table for fk in FOREIGN_KEYS]).alias(
                "table_name"
            ),
            _lookup_by_foreign_key([fk.column for fk in FOREIGN_KEYS]).alias(
                "column_name"
            ),
            F.sum("rows").alias("row_count"),
            F.sum(when(is_null, col("rows"))).alias("null_rows"),
            null_as_zero(F.sum(when(is_dangling, col("rows")))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
        )
        .drop("link")
    )


def _lookup_by_foreign_key(values: list[int] | list[str]) -> Column:
    return lit(values)[col("link")]


def _get_foreign_key_values(sources: Sources) -> DataFrame:
    """Union all foreign key values by key index, plus zero-count nulls so empty tables appear."""
    references = [
        sources[fk.table].select(lit(index), fk.column, lit(1))
        for index, fk in enumerate(FOREIGN_KEYS)
    ]
    placeholders = sources.spark.range(len(FOREIGN_KEYS), numPartitions=1).select(
        col("id").cast("int"), lit(None), lit(0)
    )
    return union_by_name(
        df.toDF("link", "id", "rows") for df in [*references, placeholders]
    )


def _get_target_ids(sources: Sources, target: str) -> DataFrame:
    if target not in SOURCE_SCHEMAS:
        codes = sources["code_lookup"].filter(col("kind") == target)
        return codes.select(col("code_id").alias("id"))
    ids = sources[target].select(col(SOURCE_SCHEMAS[target].names[0]).alias("id"))
    # Deduplicate transfers, which have one row per special order; other tables have unique ids.
    return ids.distinct() if target == "store_transfer" else ids
