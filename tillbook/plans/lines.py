"""Reportable order lines, with sales and returns in a common schema.

A return is reported with the date, flags, price level, deliveries and supply of the original
sale. Every line therefore has an *origin*: the line itself for a sale, or the matching line of
the parent order for a return. Downstream steps join on the origin and don't need to distinguish
sales from returns.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillbook.functions import codes
from tillbook.operators.joins import (
    all_of,
    any_of,
    estimate_size_bytes,
    skew_join,
    union_by_name,
)
from tillbook.operators.lookup import IdBitmap
from tillbook.plans.selections import catalogued_stock, reportable_orders
from tillbook.sources.tables import Sources

MAX_UNFILTERED_BYTES = 16 * 1024 * 1024
"""Size of ``order_detail`` above which dropping orders without returns pre-shuffle is worthwhile."""

_OWN_COLUMNS = (
    "customer_order_id",
    "customer_id",
    "order_number",
    "total_price",
    "discount_amount",
    "location_code",
    "return_order_ind",
)
_ORIGIN_COLUMNS = (
    "invoice_date",
    "action_type",
    "is_special_order",
    "customer_lvl",
    "order_status_code",
)
_BRANCH_SPECIFIC_COLUMNS = (
    "customer_order_detail_id",
    "location_part_stock_id",
    "lpo_price",
    "base_sale_price_of_part",
)


@dataclass(frozen=True)
class Scope:
    """The subset of the report to build and how to compare flags. Defaults to the full report.

    ``orders``, if given, holds the ``customer_order_id`` values to build rows for.
    """

    sales: bool = True
    returns: bool = True
    sourcings: tuple[str, ...] = codes.SOURCINGS
    orders: DataFrame | None = None
    spelling: codes.ColumnResolver = codes.exact

    def __post_init__(self) -> None:
        if not (self.sales or self.returns):
            raise ValueError("a scope needs sales, returns or both")
        if not self.sourcings or not set(self.sourcings) <= set(codes.SOURCINGS):
            raise ValueError(
                f"sourcings must be some of {codes.SOURCINGS}, not {self.sourcings}"
            )

    def covers_sourcing(self) -> Column:
        """Return a predicate matching the sourcing types in scope; supports Parquet pushdown."""
        return any_of(
            codes.is_sourced_by(sourcing, self.spelling) for sourcing in self.sourcings
        )


FULL_SCOPE = Scope()


def known_deliveries(sources: Sources) -> DataFrame:
    """One row per delivery with a listed status, as ``origin_order_id`` and the status code."""
    return (
        sources["order_delivery"]
        .join(sources.codes("delivery_status"), "delivery_status_id")
        .select(
            col("customer_order_id").alias("origin_order_id"), "delivery_status_code"
        )
    )


def reported_lines(
    sources: Sources, deliveries: DataFrame, scope: Scope = FULL_SCOPE
) -> DataFrame:
    """Return lines of reportable orders, once per origin line and matching ``deliveries`` row.

    The result has the line, order and part columns, plus ``is_return``, ``sourcing``,
    ``origin_order_id`` and ``origin_line_id``.
    """
    orders = reportable_orders(sources, scope.spelling)
    orders = orders.join(sources.codes("location"), "location_id")
    if scope.orders is not None:
        orders = orders.join(scope.orders, "customer_order_id", "semi")
    branches = []
    if scope.sales:
        branches.append(_sale_lines(sources, orders, deliveries, scope))
    if scope.returns:
        branches.append(_return_lines(sources, orders, deliveries, scope))
    return union_by_name(branches)


def _order_lines(sources: Sources) -> DataFrame:
    """Drop lines with null keys. Spark would infer these filters, but differently per branch."""
    keys = ("customer_order_detail_id", "customer_order_id", "location_part_stock_id")
    return sources["order_detail"].filter(
        all_of(col(name).isNotNull() for name in keys)
    )


def _join_order_lines(orders: DataFrame, sources: Sources) -> DataFrame:
    """Join orders to their lines, looking up the part first while the rows are still narrow."""
    lines = _order_lines(sources).join(
        catalogued_stock(sources), "location_part_stock_id"
    )
    return _prevent_column_pruning(
        lines.join(orders, "customer_order_id"),
        "origin_order_id",
        *_BRANCH_SPECIFIC_COLUMNS,
    )


def _prevent_column_pruning(
    joined: DataFrame, non_null_column: str, *columns: str
) -> DataFrame:
    """Add a no-op filter that stops Spark from pruning one side's ``columns`` below the join.

    Spark reuses the order-line shuffle only if every branch needs the same columns. With
    ``non_null_column`` from the other side, the predicate is always true but can't be pushed down.
    """
    return joined.filter(coalesce(non_null_column, *columns).isNotNull())


def _origin_columns(scope: Scope) -> list[Column | str]:
    return [
        col("customer_order_id").alias("origin_order_id"),
        codes.sourcing(scope.spelling).alias("sourcing"),
        *_ORIGIN_COLUMNS,
    ]


def _sale_lines(
    sources: Sources, orders: DataFrame, deliveries: DataFrame, scope: Scope
) -> DataFrame:
    sales = orders.filter(
        codes.is_sale(scope.spelling) & scope.covers_sourcing()
    ).select(*_OWN_COLUMNS, *_origin_columns(scope))
    with_deliveries = skew_join(sales, deliveries, "origin_order_id")
    return _join_order_lines(with_deliveries, sources).withColumns(
        {
            "origin_line_id": col("customer_order_detail_id"),
            "return_order_status": lit(None).cast("string"),
            "is_return": lit(False),
        }
    )


def _return_lines(
    sources: Sources, orders: DataFrame, deliveries: DataFrame, scope: Scope
) -> DataFrame:
    special_flag = scope.spelling("is_special_order").alias("special_flag")
    returns = orders.filter(codes.is_return(scope.spelling)).select(
        *_OWN_COLUMNS,
        col("parent_customer_order_id").alias("origin_order_id"),
        col("order_status_code").alias("return_order_status"),
        lit(True).alias("is_return"),
        special_flag,
    )
    headers, lines = _candidate_parents(sources, returns.select("origin_order_id"))
    parents = (
        headers.filter(scope.covers_sourcing())
        .join(sources.codes("order_status"), "order_status_id")
        .select(*_origin_columns(scope), special_flag)
    )
    matched = returns.join(parents, ["origin_order_id", "special_flag"]).drop(
        "special_flag"
    )
    parent_lines = lines.select(
        col("customer_order_id").alias("origin_order_id"),
        col("customer_order_detail_id").alias("origin_line_id"),
        "location_part_stock_id",
        "base_sale_price_of_part",
    )
    return_lines = _join_order_lines(
        skew_join(matched, deliveries, "origin_order_id"), sources
    )
    matched_lines = return_lines.drop("base_sale_price_of_part").join(
        parent_lines, ["origin_order_id", "location_part_stock_id"]
    )
    return _prevent_column_pruning(matched_lines, "customer_order_id", "origin_line_id")


def _candidate_parents(
    sources: Sources, parent_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return supersets of the order headers and lines for ``parent_ids``."""
    headers = sources["customer_order"]
    lines = _order_lines(sources)
    if estimate_size_bytes(sources["order_detail"]) <= MAX_UNFILTERED_BYTES:
        return headers, lines
    bitmap = IdBitmap(parent_ids)
    key = col("customer_order_id")
    return bitmap.candidates(headers, key), bitmap.candidates(lines, key).hint("merge")
