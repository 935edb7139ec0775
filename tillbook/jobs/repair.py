"""Repair orders with changes that the nightly merge can't detect.

The merge relies on an order's ``modified_date``, which vendor invoices, transfers and part renames
don't update. These jobs find the affected orders and run the same merge for them. Unlike a full
refresh, this rewrites no other rows and preserves those of purged orders. The jobs aren't tied to
a business day, so they don't write to the run log.
"""

from pyspark.sql.functions import col, lit

from tillbook.audits.report import detect_drift
from tillbook.audits.runs import find_late_cost_orders
from tillbook.jobs.refresh import replace_orders
from tillbook.operators.joins import union_by_name
from tillbook.operators.lookup import IdBitmap, IdLookup
from tillbook.plans.changes import affected_orders, stale_report_keys
from tillbook.plans.report import report_rows
from tillbook.sources.publication import Version
from tillbook.sources.published_table import PublishedTable
from tillbook.sources.scratch import create_scratch_folder
from tillbook.sources.tables import Sources


def recost_late_invoices(sources: Sources, report: PublishedTable) -> Version:
    """Rebuild sales invoiced after they were last modified, along with their returns."""
    affected = affected_orders(
        sources["customer_order"], find_late_cost_orders(sources)
    )
    with report.change() as change:
        replace_orders(change, sources, affected)
        return change.publish()


def repair_drift(sources: Sources, report: PublishedTable) -> Version:
    """Rebuild existing orders whose stored rows differ from a recomputed report.

    The report is recomputed once and used for both the comparison and the inserts. Orders that are
    definitely absent from the stored report need no comparison or delete, so they are inserted
    without a shuffle.
    """
    id_column = "customer_order_id"
    stored_report = report.read()
    orders = sources.shuffled_if_large()["customer_order"]
    with create_scratch_folder(
        sources.spark, "repair"
    ) as scratch, report.change() as change:
        recomputed_report = scratch.store(report_rows(sources), "fresh")
        stored_id_bitmap = IdBitmap(stored_report.select(id_column))
        candidate_rows = stored_id_bitmap.candidates(recomputed_report, col(id_column))
        mismatched_ids = (
            detect_drift(stored_report, candidate_rows)
            .filter(col("state") != "same")
            .select(id_column)
        )
        drifted_ids = scratch.store(
            mismatched_ids.join(orders, id_column, "semi"), "drifted"
        )
        change.delete(
            stale_report_keys(drifted_ids.withColumn("own_change", lit(True)))
        )
        missing_rows = stored_id_bitmap.others(recomputed_report, col(id_column))
        change.insert(
            union_by_name([missing_rows, IdLookup(drifted_ids).rows_of(candidate_rows)])
        )
        return change.publish()
