"""Streaming aggregations over orders and vendor invoices.

Both functions also work on batch DataFrames.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from tillbook.functions.codes import is_return, is_sale, is_yes_or_no
from tillbook.functions.dates import hour_start
from tillbook.functions.money import money_sum
from tillbook.plans.selections import PO_LINE_KEY, reportable_orders, shipments
from tillbook.sources.tables import Sources

TAKINGS_KEY = ["location_id", "hour_start"]


def hourly_takings(sources: Sources) -> DataFrame:
    """Aggregate invoiced sales and returns by store and hour, with one state row per group."""
    total_price = col("total_price")
    return (
        reportable_orders(sources)
        .filter(col("invoice_date").isNotNull() & is_yes_or_no("return_order_ind"))
        .withColumn("hour_start", hour_start("invoice_date"))
        .groupBy(*TAKINGS_KEY)
        .agg(
            count_if(is_sale()).alias("sale_orders"),
            count_if(is_return()).alias("return_orders"),
            money_sum(when(is_sale(), total_price)).alias("sale_total"),
            money_sum(when(is_return(), total_price)).alias("return_total"),
        )
    )


def po_fulfilment(invoice_lines: DataFrame) -> DataFrame:
    """Compute the shipment count, shipped units and latest price per purchase-order line.

    Ties on ``posted_date`` resolve to the higher price. Duplicate rows are dropped no matter how
    late they arrive, so the state store holds every distinct shipment, partitioned by all columns.
    """
    is_priced = col("posted_date").isNotNull() & col("part_price").isNotNull()
    latest_price = F.max(when(is_priced, struct("posted_date", "part_price")))
    return (
        shipments(invoice_lines)
        .dropDuplicates()
        .groupBy(*PO_LINE_KEY)
        .agg(
            count("*").alias("shipments"),
            F.sum("shipped_qty").alias("shipped_units"),
            latest_price["part_price"].alias("last_price"),
            latest_price["posted_date"].alias("last_posted"),
        )
    )
