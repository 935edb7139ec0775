"""Cost calculation for reported lines by sourcing type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tillbook.functions.codes import PURCHASE, STOCK, TRANSFER, is_sourced_by
from tillbook.functions.pricing import expected_purchase_price, is_quoted
from tillbook.operators.joins import union_by_name, union_with_label
from tillbook.plans.lines import FULL_SCOPE, Scope, reported_lines
from tillbook.plans.traces import purchase_trace, transfer_trace
from tillbook.sources.tables import Sources

_ORIGIN_KEY_MAPPING = {
    "origin_order_id": "customer_order_id",
    "origin_line_id": "customer_order_detail_id",
}
_SUPPLY_TYPES = {
    "supply_price": "double",
    "priced": "boolean",
    "po_no": "string",
    "invoice_number": "string",
    "vendor_name": "string",
    "vendor_id": "bigint",
}


def costed_lines(
    sources: Sources, deliveries: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Enrich ``reported_lines`` with ``unit_cost``, ``cost_basis`` and purchasing details.

    A special-order line appears once per shipment or transfer that supplied its origin, and is
    dropped if it has no request. A stock line appears once and bypasses the supply join because
    it needs no supply. ``may_repeat`` is false when only deliveries can duplicate a line.
    """
    sources = sources.shuffled_if_large()
    lines, branches = reported_lines(sources, deliveries, scope), []
    is_stock = is_sourced_by(STOCK, scope.spelling)
    if STOCK in scope.sourcings:
        branches.append(
            lines.filter(is_stock).withColumn("may_repeat", col("is_return"))
        )
    if scope.sourcings != (STOCK,):
        supplied = lines.filter(~is_stock).join(
            _union_supplies(sources, scope), ["sourcing", *_ORIGIN_KEY_MAPPING]
        )
        branches.append(supplied.withColumn("may_repeat", lit(True)))
    lines = union_by_name(branches)
    missing_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in _SUPPLY_TYPES.items()
        if name not in lines.columns
    }
    cost_columns = {"unit_cost": _unit_cost(), "cost_basis": _cost_basis()}
    return lines.withColumns(missing_columns).withColumns(cost_columns)


def without_po_details(sources: Sources) -> Sources:
    """Return sources with an empty ``po_line``, for plans that don't need ``po_no`` or the vendor.

    Joining purchase-order lines only adds descriptive columns and never changes the row count.
    Spark can't infer that, but it does eliminate a join to an empty table.
    """
    return sources.replacing(po_line=sources["po_line"].limit(0))


def _union_supplies(sources: Sources, scope: Scope) -> DataFrame:
    """Union the supply types in scope so that the lines need only one join."""
    supplies = {}
    if PURCHASE in scope.sourcings:
        supplies[PURCHASE] = _purchase_supplies(sources)
    if TRANSFER in scope.sourcings:
        supplies[TRANSFER] = _transfer_supplies(sources, scope)
    return union_with_label("sourcing", supplies)


def _origin_key_columns() -> list[Column]:
    return [col(column).alias(name) for name, column in _ORIGIN_KEY_MAPPING.items()]


def _purchase_supplies(sources: Sources) -> DataFrame:
    return purchase_trace(sources).select(
        *_origin_key_columns(),
        col("part_price").alias("supply_price"),
        col("part_price").isNotNull().alias("priced"),
        "po_no",
        "invoice_number",
        "vendor_name",
        "vendor_id",
    )


def _transfer_supplies(sources: Sources, scope: Scope) -> DataFrame:
    return transfer_trace(sources, scope.spelling).select(
        *_origin_key_columns(),
        col("unit_cost").alias("supply_price"),
        "priced",
        "po_no",
    )


def _unit_cost() -> Column:
    sourcing = col("sourcing")
    return (
        when(sourcing == STOCK, col("buy_price"))
        .when(sourcing == PURCHASE, coalesce("supply_price", expected_purchase_price()))
        .otherwise(col("supply_price"))
    )


def _cost_basis() -> Column:
    sourcing = col("sourcing")
    is_priced = col("priced")
    return (
        when(sourcing == STOCK, "stock")
        .when(
            sourcing == TRANSFER, when(is_priced, "transfer").otherwise("sending_stock")
        )
        .when(is_priced, "invoice")
        .when(is_quoted(), "quote")
        .otherwise("line")
    )
