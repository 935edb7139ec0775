"""Entry points for running the models on a folder of source tables.

The default cutoffs fall before the end of the trading period, so that predictions can be
backtested against actual outcomes.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillbook.models.abuse import abuse_scores
from tillbook.models.demand import demand_forecast
from tillbook.models.purchase_costs import cost_estimates
from tillbook.models.recommendations import recommend_parts
from tillbook.models.return_risk import return_risk
from tillbook.models.segments import segment_customers
from tillbook.period import BUSINESS_DATE
from tillbook.sources.tables import Sources

_DAY = timedelta(days=1)
_LAST_MONTH = BUSINESS_DATE.replace(day=1)
_MONTH_BEFORE = (_LAST_MONTH - _DAY).replace(day=1)
_LAST_FOUR_WEEKS = BUSINESS_DATE - timedelta(weeks=4, days=BUSINESS_DATE.weekday())


def return_risk_scores(
    spark: SparkSession,
    folder: str,
    start_date: date = _MONTH_BEFORE,
    end_date: date = _LAST_MONTH - _DAY,
) -> DataFrame:
    """Predict the 30-day return probability of each sale in a period, with its actual outcome."""
    return return_risk(Sources.from_folder(spark, folder), start_date, end_date)


def part_demand_forecast(
    spark: SparkSession, folder: str, start_date: date = _LAST_FOUR_WEEKS
) -> DataFrame:
    """Return each part's forecast and actual units for the four weeks from ``start_date``."""
    return demand_forecast(Sources.from_folder(spark, folder), start_date)


def purchase_cost_estimates(
    spark: SparkSession, folder: str, cutoff: date = _LAST_MONTH
) -> DataFrame:
    """Return estimated and actual unit prices of special orders not invoiced before ``cutoff``."""
    return cost_estimates(Sources.from_folder(spark, folder), cutoff)


def customer_segments(
    spark: SparkSession, folder: str, cutoff: date = BUSINESS_DATE + _DAY
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        Sources.from_folder(spark, folder)["customer_order"], cutoff
    )


def part_recommendations(
    spark: SparkSession, folder: str, cutoff: date = _LAST_MONTH
) -> DataFrame:
    """Recommend ten parts per customer, excluding those they bought before ``cutoff``."""
    return recommend_parts(Sources.from_folder(spark, folder), cutoff)


def return_abuse_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers and stores by unusually high rates of returns, price cuts and discounts."""
    return abuse_scores(Sources.from_folder(spark, folder))
