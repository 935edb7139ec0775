"""Graph analysis of orders linked by returns, replacements or shared purchase/transfer orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tillbook.operators.graphs import components, roots
from tillbook.operators.joins import skew_join, union_by_name, union_with_label
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources


def _get_parent_edges(orders: DataFrame) -> DataFrame:
    """Return a (``node``, ``parent``) edge for each order whose parent exists."""
    order_ids = orders.select(col("customer_order_id").alias("parent"))
    edges = orders.select("customer_order_id", "parent_customer_order_id").toDF(
        "node", "parent"
    )
    return edges.join(order_ids, "parent", "semi").select("node", "parent")


def find_root_orders(orders: DataFrame) -> DataFrame:
    """Trace each order to its original sale through any number of returns and replacements.

    An order whose parent chain contains a cycle is flagged as ``looping`` and has a null root,
    depth and family size.
    """
    node_roots = roots(_get_parent_edges(orders))
    descendant_counts = node_roots.groupBy(col("root").alias("root_order_id")).count()
    is_root = col("node").isNull()
    with_root = orders.join(
        node_roots, col("customer_order_id") == col("node"), "left"
    ).select(
        "customer_order_id",
        when(is_root, col("customer_order_id"))
        .otherwise(col("root"))
        .alias("root_order_id"),
        when(is_root, 0).otherwise(col("depth")).cast("int").alias("depth"),
    )
    has_cycle = col("root_order_id").isNull()
    return skew_join(with_root, descendant_counts, "root_order_id", "left").select(
        "customer_order_id",
        "root_order_id",
        "depth",
        when(~has_cycle, coalesce("count", lit(0)) + 1).alias("family_orders"),
        has_cycle.alias("looping"),
    )


def find_linked_groups(sources: Sources) -> DataFrame:
    """Find connected components of orders linked by parents, purchase orders or transfer orders.

    ``group_id`` is the minimum order id in the component. Orders that share a document are each
    linked to its minimum order id, so connecting them takes only one edge per order.
    """
    orders = sources["customer_order"]
    document_orders = materialise(_get_orders_by_document(sources), "documents")
    document_key = ["document_id", "is_transfer"]
    min_order_ids = document_orders.groupBy(*document_key).agg(
        F.min("node").alias("neighbour")
    )
    edges = [
        _get_parent_edges(orders).toDF("node", "neighbour"),
        skew_join(document_orders, min_order_ids, document_key).select(
            "node", "neighbour"
        ),
    ]
    members = components(union_by_name(edges))
    groups = members.groupBy("component").agg(
        F.min("node").alias("lowest"), count("*").alias("size")
    )
    grouped = skew_join(members, groups, "component").withColumnRenamed(
        "node", "customer_order_id"
    )
    return orders.join(grouped, "customer_order_id", "left").select(
        "customer_order_id",
        coalesce("lowest", "customer_order_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_orders"),
    )


def _get_orders_by_document(sources: Sources) -> DataFrame:
    """Return the existing customer orders, as ``node``, on each purchase or transfer order."""
    special_orders = sources["special_order"]
    transfers = special_orders.join(sources["store_transfer"], "so_special_order_id")
    transfer_key = "part_interstore_transfer_id"
    transfer_orders = skew_join(
        transfers.select(transfer_key, "customer_order_id").distinct(),
        sources["ipo_line"].select(transfer_key, "ipo_id").distinct(),
        transfer_key,
    )
    documents = {
        False: special_orders.select(
            col("po_id").alias("document_id"), "customer_order_id"
        ),
        True: transfer_orders.select(
            col("ipo_id").alias("document_id"), "customer_order_id"
        ),
    }
    return (
        union_with_label("is_transfer", documents)
        .filter(col("document_id").isNotNull())
        .distinct()
        .join(sources["customer_order"], "customer_order_id")
        .select("document_id", "is_transfer", col("customer_order_id").alias("node"))
    )
