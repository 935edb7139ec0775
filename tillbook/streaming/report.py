"""Incrementally update report rows between nightly refreshes.

Both streams append incoming records to their own history table and rebuild the affected orders
with the nightly merge plan. History files are sorted by ID and only read through lookups, so each
micro-batch scans only the parts of the history and source tables that contain its IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.codes import PURCHASE, is_return, is_sale, is_sourced_by
from tillbook.jobs.refresh import replace_orders
from tillbook.operators.joins import union_by_name, union_with_label
from tillbook.operators.lookup import IdBitmap, IdLookup, cluster_by_keys
from tillbook.plans.changes import affected_orders, rebuild_report_rows
from tillbook.plans.selections import PO_LINE_KEY, shipments
from tillbook.sources.folders import OwnFolder
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources
from tillbook.streaming.batches import MicroBatch, for_each_batch
from tillbook.streaming.feed import Feed

_ORDER_ID = "customer_order_id"
_PARENT_ID = "parent_customer_order_id"


def upsert_orders(
    sources: Sources,
    feed: Feed,
    report: PublishedTable,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the report rows for each incoming order and its returns.

    Parent orders and returns can come from ``sources`` or from the stream, in any order. When an
    order has multiple versions, the one with the latest ``modified_date`` is used, and streamed
    versions take precedence on ties.
    """
    order_history = PublishedTable(sources.spark, f"{state}/orders", [_ORDER_ID])

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(order_history):
            order_history.append(
                batch.rows.sortWithinPartitions(_ORDER_ID), **batch.mark
            )
        if not batch.is_new_to(report):
            return
        batch_order_ids = order_history.inserted_by(order_history.current()).select(
            _ORDER_ID
        )
        versions_by_source = {
            False: sources["customer_order"],
            True: order_history.read(),
        }
        with create_scratch_folder(
            sources.spark, "orders"
        ) as scratch, report.change() as change:
            orders = _find_related_orders(
                batch_order_ids,
                union_with_label("streamed", versions_by_source),
                scratch,
            )
            current_sources = sources.replacing(customer_order=orders)
            replace_orders(
                change, current_sources, affected_orders(orders, batch_order_ids)
            )
            change.publish(**batch.mark)

    return for_each_batch(feed.stream("customer_order"), process_batch, state, every)


def _find_related_orders(
    order_ids: DataFrame, versions: DataFrame, scratch: OwnFolder
) -> DataFrame:
    """Return the current versions of the given orders, their returns, and the parents of both.

    The result may also include other orders.
    """
    lookup = IdLookup(order_ids)
    returns_by_parent = (
        versions.filter(is_return())
        .select(_ORDER_ID, _PARENT_ID)
        .toDF("child", _ORDER_ID)
    )
    return_ids = lookup.candidates_in(returns_by_parent).select("child")
    parent_ids = lookup.candidates_in(versions).select(_PARENT_ID)
    related_lookup = IdLookup(
        scratch.store(order_ids.union(return_ids).union(parent_ids), "family")
    )
    return scratch.store(
        _get_current_versions(related_lookup.candidates_in(versions)), "orders"
    )


def _get_current_versions(versions: DataFrame) -> DataFrame:
    """Return each order's latest version. For single-version orders, only the ID is shuffled."""
    key = col(_ORDER_ID)
    precedence_columns = ["modified_date", "streamed"]
    other_columns = [
        name for name in versions.columns if name not in precedence_columns
    ]
    latest_version = F.max(struct(*precedence_columns, *other_columns)).alias("version")
    duplicate_ids = IdBitmap(
        versions.groupBy(key).count().filter(col("count") > 1).select(key)
    )
    deduplicated = (
        duplicate_ids.candidates(versions, key)
        .groupBy(key)
        .agg(latest_version)
        .select("version.*")
    )
    return union_by_name([duplicate_ids.others(versions, key), deduplicated])


def _find_returns(parent_orders: DataFrame, orders: DataFrame) -> DataFrame:
    return IdLookup(parent_orders.select(_ORDER_ID).toDF(_PARENT_ID)).rows_of(
        orders.filter(is_return())
    )


def correct_costs(
    sources: Sources,
    feed: Feed,
    report: PublishedTable,
    state: str,
    every: str | None = None,
) -> StreamingQuery:
    """Update the costs of a report's purchase rows as vendor invoices arrive.

    On the first run, the shipment history is seeded from the invoices in ``sources``. If the report
    does not exist, it is initialized with purchase rows built from those invoices. Each shipment
    rebuilds the orders that requested its purchase-order line, and their returns. Non-purchase rows
    are left unchanged.
    """
    shipment_history = PublishedTable(sources.spark, f"{state}/shipments")
    if not shipment_history.exists():
        shipment_history.replace(
            cluster_by_keys(shipments(sources["po_invoice_detail"]), PO_LINE_KEY[0])
        )
    if not report.exists():
        with create_scratch_folder(sources.spark, "orders") as scratch:
            orders = sources["customer_order"]
            initial_orders = scratch.store(
                _orders_with_purchase_rows(orders, orders, scratch), "bought_in"
            )
            report.replace(
                rebuild_report_rows(sources, initial_orders, scratch, (PURCHASE,))
            )

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(shipment_history):
            shipment_history.append(
                cluster_by_keys(batch.rows, PO_LINE_KEY[0]), **batch.mark
            )
        if not batch.is_new_to(report):
            return
        new_shipments = shipment_history.inserted_by(shipment_history.current())
        current_sources = sources.replacing(po_invoice_detail=shipment_history.read())
        with create_scratch_folder(
            sources.spark, "orders"
        ) as scratch, report.change() as change:
            replace_orders(
                change,
                current_sources,
                _orders_affected_by_shipments(new_shipments, sources, scratch),
                (PURCHASE,),
            )
            change.publish(**batch.mark)

    return for_each_batch(
        shipments(feed.stream("po_invoice_detail")), process_batch, state, every
    )


def _orders_affected_by_shipments(
    new_shipments: DataFrame, sources: Sources, scratch: OwnFolder
) -> DataFrame:
    """Find orders whose costs may depend on these shipments and that have only purchase rows."""
    orders = sources["customer_order"]
    special_orders = IdLookup(new_shipments.select(*PO_LINE_KEY)).rows_of(
        sources["special_order"]
    )
    order_lookup = IdLookup(scratch.store(special_orders.select(_ORDER_ID), "asking"))
    return _orders_with_purchase_rows(order_lookup.rows_of(orders), orders, scratch)


def _orders_with_purchase_rows(
    candidates: DataFrame, orders: DataFrame, scratch: OwnFolder
) -> DataFrame:
    """Find the sales among the purchase-sourced ``candidates``, plus returns of any such order."""
    purchase_sourced = candidates.filter(is_sourced_by(PURCHASE))
    purchase_sourced = scratch.store(
        purchase_sourced.select(_ORDER_ID, "return_order_ind"), "supplied"
    )
    sales_and_returns = union_by_name(
        [purchase_sourced.filter(is_sale()), _find_returns(purchase_sourced, orders)]
    )
    return sales_and_returns.select(_ORDER_ID, is_sale().alias("own_change"))
