"""Price order lines as soon as both the line and its order header have arrived.

Either side can arrive first with unbounded delay, so a watermark cannot evict state. A
stream-stream join would write every header and line to the state store, row by row. Instead, this
stream maintains two tables sorted by order ID: the headers, and only the lines that arrived before
their header. Each micro-batch prunes both tables by its order IDs before joining.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillbook.functions.codes import is_return
from tillbook.functions.pricing import negate_if, sale_amount
from tillbook.operators.joins import skew_join, union_by_name, union_with_label
from tillbook.operators.lookup import IdLookup, cluster_by_keys
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.scratch import create_scratch_folder
from tillbook.streaming.batches import MicroBatch, for_each_batch
from tillbook.streaming.feed import Feed

_ORDER_ID = "customer_order_id"
_LINE_ID = "customer_order_detail_id"
_HEADER_COLUMNS = ("invoice_date", "return_order_ind")


def line_amounts(lines: DataFrame) -> DataFrame:
    """Compute the line amounts that do not depend on the order header."""
    return lines.select(
        _ORDER_ID,
        _LINE_ID,
        sale_amount().alias("sale_amount"),
        (col("buy_price") * col("quantity")).alias("stock_cost"),
        "discount",
    )


def priced_lines(headers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Inner join ``line_amounts`` to their order headers and negate the discount for returns."""
    return skew_join(amounts, headers.hint("merge"), _ORDER_ID).select(
        _LINE_ID,
        _ORDER_ID,
        *_HEADER_COLUMNS,
        "sale_amount",
        "stock_cost",
        negate_if(is_return(), col("discount")).alias("discount"),
    )


def price_lines(
    feed: Feed, priced: PublishedTable, state: str, every: str | None = None
) -> StreamingQuery:
    """Append each incoming line to ``priced`` exactly once, using its order's first header."""
    orders = feed.stream("customer_order").select(_ORDER_ID, *_HEADER_COLUMNS)
    amounts = line_amounts(feed.stream("order_detail"))
    headers = PublishedTable(feed.spark, f"{state}/headers")
    early_lines = PublishedTable(feed.spark, f"{state}/early_lines")
    headers.create(orders.schema)
    early_lines.create(amounts.schema)
    priced.create(priced_lines(orders, amounts).schema)

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(priced):
            return
        with create_scratch_folder(feed.spark, "pricing") as scratch:
            batch_df = scratch.store(batch.rows, "arrived")
            lookup = IdLookup(batch_df.select(_ORDER_ID))
            if batch.is_new_to(headers):
                batch_headers = (
                    batch_df.filter("is_header")
                    .select(orders.columns)
                    .dropDuplicates([_ORDER_ID])
                )
                unseen_headers = _find_orphan_lines(
                    batch_headers, lookup.candidates_in(headers.read())
                )
                headers.append(cluster_by_keys(unseen_headers, _ORDER_ID), **batch.mark)
            lines = batch_df.filter(~col("is_header")).select(amounts.columns)
            known_headers = lookup.candidates_in(headers.read())
            if batch.is_new_to(early_lines):
                orphan_lines = _find_orphan_lines(lines, known_headers)
                early_lines.append(
                    cluster_by_keys(orphan_lines, _ORDER_ID, _LINE_ID), **batch.mark
                )
            # Each header is inserted by only one batch, so a buffered line is emitted only once.
            new_headers = headers.inserted_by(headers.current())
            buffered_lines = IdLookup(new_headers.select(_ORDER_ID)).candidates_in(
                early_lines.read()
            )
            output_df = union_by_name(
                [
                    priced_lines(known_headers, lines),
                    priced_lines(new_headers, buffered_lines),
                ]
            )
            priced.append(output_df, **batch.mark)

    combined_stream = union_with_label("is_header", {True: orders, False: amounts})
    return for_each_batch(
        combined_stream.dropna(subset=_ORDER_ID), process_batch, state, every
    )


def _find_orphan_lines(df: DataFrame, headers: DataFrame) -> DataFrame:
    return df.join(headers.hint("merge"), _ORDER_ID, "anti")
