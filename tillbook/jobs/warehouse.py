"""The warehouse folder that stores the report and its supporting tables."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from tillbook.functions.codes import null_as_false, is_return
from tillbook.jobs.run_log import RunLog
from tillbook.sources.published_table import PublishedTable


def open_report_table(spark: SparkSession, path: str) -> PublishedTable:
    """Open a report table whose deletes are keyed by order id and return flag."""
    delete_key = {
        "customer_order_id": col("customer_order_id"),
        "marked_return": null_as_false(is_return()),
    }
    return PublishedTable(spark, path, delete_key)


class Warehouse:
    """The published report, its archive of purged orders and its run log."""

    def __init__(self, spark: SparkSession, path: str):
        self.report = open_report_table(spark, f"{path}/report")
        self.archive = PublishedTable(spark, f"{path}/archive")
        self.run_log = RunLog(spark, f"{path}/run_log")
