"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, greatest, lit, log1p, to_date

from tillbook.functions.codes import is_sale
from tillbook.functions.dates import days_between
from tillbook.functions.money import money_sum
from tillbook.operators.joins import any_of
from tillbook.sources.scratch import materialise

_RFM_FEATURES = ("recency_days", "orders", "spend")


def segment_customers(
    orders: DataFrame, cutoff: date, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with k-means on their sales before ``cutoff``.

    The RFM features are log-transformed and standardised, so that no single feature or outlier
    account dominates the distances.
    """
    customers = materialise(
        orders.filter(is_sale() & F.col("customer_id").isNotNull())
        .filter(to_date("invoice_date") < cutoff)
        .groupBy("customer_id")
        .agg(
            days_between(F.max("invoice_date"), lit(cutoff)).alias("recency_days"),
            count("*").alias("orders"),
            money_sum("total_price").alias("spend"),
        ),
        "customers",
    )
    log_cols = [
        log1p(greatest(F.col(name).cast("double"), lit(0.0))) for name in _RFM_FEATURES
    ]
    has_variance = customers.agg(
        any_of(F.min(col) < F.max(col) for col in log_cols)
    ).first()[0]
    if not has_variance:
        return customers.withColumn("segment", lit(0))
    features = customers.withColumn("point", array_to_vector(array(*log_cols)))
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    features = scaler.fit(features).transform(features)
    model = KMeans(
        k=num_segments, seed=0, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features)
    return model.transform(features).select(*customers.columns, "segment")
