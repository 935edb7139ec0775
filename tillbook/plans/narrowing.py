"""Prune the source tables to the rows needed for a given set of orders.

The report plan scans the large tables several times and shuffles them on several keys. For a
nightly refresh, it is much cheaper to look up the few relevant rows in each table and run the
plan on that subset.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from tillbook.operators.joins import is_small
from tillbook.operators.lookup import IdLookup
from tillbook.operators.parallel import run_in_parallel
from tillbook.plans.selections import PO_LINE_KEY
from tillbook.sources.folders import OwnFolder
from tillbook.sources.schemas import SOURCE_SCHEMAS
from tillbook.sources.tables import Sources

ALWAYS_NARROW_SETTING = "spark.tillbook.alwaysNarrow"
"""Set to ``true`` to force pruning even for small tables. Does not affect the results."""

_TABLES_BY_ORDER = ("customer_order", "order_detail", "order_delivery", "special_order")


def prune_sources(sources: Sources, orders: DataFrame, scratch: OwnFolder) -> Sources:
    """Prune the sources to a superset of the rows the report needs for the IDs in ``orders``.

    Tables are filtered during the scan, without a shuffle. The results are materialised in
    ``scratch`` unless that would copy a large share of the scanned data. Pruning is skipped if all
    tables are small.
    """
    if not any(_is_large(sources[name]) for name in SOURCE_SCHEMAS):
        return sources
    order_lookup = IdLookup(orders.select("customer_order_id"))
    own_or_parent_id = explode(array("customer_order_id", "parent_customer_order_id"))
    headers = order_lookup.candidates_in(sources["customer_order"])
    order_ids = scratch.store(
        headers.select(own_or_parent_id.alias("customer_order_id")), "family"
    )
    staging = None if order_lookup.is_bulk else scratch
    sources = _filter_and_store_tables(sources, {_TABLES_BY_ORDER: order_ids}, staging)

    requests = sources["special_order"]
    request_keys = {
        ("po_line", "po_invoice_detail"): requests.select(*PO_LINE_KEY),
        ("store_transfer",): requests.select("so_special_order_id"),
    }
    sources = _filter_and_store_tables(sources, request_keys, staging)

    transfers = sources["store_transfer"]
    sold_stock_ids = sources["order_detail"].select("location_part_stock_id")
    transfer_keys = {
        ("ipo_line",): transfers.select("part_interstore_transfer_id"),
        ("part_stock",): sold_stock_ids.union(
            transfers.select("from_location_part_stock_id")
        ),
    }
    return _filter_and_store_tables(sources, transfer_keys, staging)


def _is_large(df: DataFrame) -> bool:
    force_pruning = df.sparkSession.conf.get(ALWAYS_NARROW_SETTING, "false") == "true"
    return force_pruning or not is_small(df)


def _filter_and_store_tables(
    sources: Sources,
    ids: Mapping[tuple[str, ...], DataFrame],
    staging: OwnFolder | None,
) -> Sources:
    lookups = run_in_parallel(sources.spark, lambda names: IdLookup(ids[names]), ids)
    pruned = {
        name: lookups[names].candidates_in(sources[name])
        for names in ids
        for name in names
    }
    if staging is None:
        return sources.replacing(**pruned)
    stored = run_in_parallel(
        sources.spark, lambda name: staging.store(pruned[name], name), pruned
    )
    return sources.replacing(**stored)
