"""Predict a sale's return probability by logistic regression on its order header and size."""

from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    datediff,
    exists,
    floor,
    greatest,
    lit,
    log1p,
    to_date,
)

from tillbook.functions.codes import (
    customer_level,
    null_as_false,
    is_return,
    is_sale,
    sourcing,
)
from tillbook.functions.money import null_as_zero
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources

_FEATURES = ["sourcing", "customer_level", "value_band", "size_band"]


def return_risk(
    sources: Sources, start_date: date, end_date: date, window_days: int = 30
) -> DataFrame:
    """Score sales invoiced from ``start_date`` through ``end_date``, with their actual outcomes.

    The model trains on sales whose return window closed before ``start_date``. Later sales would
    either leak returns from the scoring period or be labelled as not returned while still open.
    """
    sales = _sales_with_outcome(sources, window_days)
    day = col("invoice_day")
    training_sales = sales.filter(day < start_date - timedelta(days=window_days))
    scored = _fit_and_score_risk(
        sales.filter(day.between(start_date, end_date)), learned_from=training_sales
    )
    return scored.select("customer_order_id", "returned", "risk")


def _log_bucket(amount: Column) -> Column:
    """Bucket an amount on a log scale in steps of 0.5, so that similar sales can be grouped."""
    return floor(2 * log1p(greatest(amount, lit(0)))) / 2


def _sales_with_outcome(sources: Sources, window_days: int) -> DataFrame:
    orders = sources["customer_order"]
    invoice_day = to_date("invoice_date")
    # The set is bounded by the number of distinct dates, however many returns reference a sale.
    return_days = (
        orders.filter(is_return())
        .groupBy(col("parent_customer_order_id").alias("customer_order_id"))
        .agg(collect_set(invoice_day).alias("return_days"))
    )
    line_counts = sources["order_detail"].groupBy("customer_order_id").count()
    returned_in_window = exists(
        "return_days", lambda day: datediff(day, invoice_day).between(0, window_days)
    )
    return (
        orders.filter(is_sale())
        .join(line_counts, "customer_order_id", "left")
        .join(return_days, "customer_order_id", "left")
        .select(
            "customer_order_id",
            invoice_day.alias("invoice_day"),
            null_as_false(returned_in_window).alias("returned"),
            sourcing().alias("sourcing"),
            customer_level().alias("customer_level"),
            _log_bucket(col("total_price")).alias("value_band"),
            _log_bucket(null_as_zero("count")).alias("size_band"),
        )
    )


def _fit_and_score_risk(sales: DataFrame, learned_from: DataFrame) -> DataFrame:
    """Fit on grouped counts, so solver cost doesn't grow with the data, then score ``sales``."""
    label = col("returned").cast("double").alias("label")
    training_counts = materialise(
        learned_from.groupBy(*_FEATURES, label).count(), "training"
    )
    classes = [
        row.label for row in training_counts.select("label").distinct().collect()
    ]
    if len(classes) < 2:
        return sales.withColumn("risk", lit(max(classes, default=0.0)))
    pipeline = Pipeline(
        stages=[
            FeatureHasher(inputCols=_FEATURES, outputCol="features", numFeatures=4096),
            LogisticRegression(weightCol="count", regParam=0.01, maxIter=30, tol=1e-4),
        ]
    )
    scored = pipeline.fit(training_counts).transform(sales)
    return scored.withColumn("risk", vector_to_array("probability")[1])
