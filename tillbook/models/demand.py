"""Forecast weekly demand per part with exponential smoothing."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, floor, lit, posexplode, when

from tillbook.functions.dates import days_between
from tillbook.functions.money import null_as_zero
from tillbook.plans.selections import sold_lines
from tillbook.sources.scratch import materialise
from tillbook.sources.tables import Sources


def demand_forecast(
    sources: Sources,
    start_date: date,
    horizon_weeks: int = 4,
    half_life_weeks: float = 12,
) -> DataFrame:
    """Return weekly forecast and actual units from ``start_date`` for each previously sold part.

    Most parts sell a few units a week, so a single week is mostly noise. The forecast is the mean
    of all earlier weeks, including those without sales, with weights that halve every
    ``half_life_weeks``. This takes one weighted sum per part and avoids a sort.
    """
    decay = 0.5 ** (1 / half_life_weeks)
    week = floor(days_between(lit(start_date), "invoice_date") / 7)
    units = col("quantity")
    actuals = [
        null_as_zero(F.sum(when(week == step, units))) for step in range(horizon_weeks)
    ]
    part_demand = materialise(
        sold_lines(sources)
        .filter(units > 0)
        .groupBy("part_id")
        .agg(
            F.max(-week).alias("weeks_sold"),
            F.sum(when(week < 0, units * F.pow(lit(decay), -week - 1))).alias(
                "weighted"
            ),
            array(*actuals).alias("actuals"),
        )
        .filter(col("weeks_sold") > 0),
        "demand",
    )
    history_weeks = part_demand.agg(F.max("weeks_sold")).scalar()
    total_weight = (1 - F.pow(lit(decay), history_weeks)) / (1 - decay)
    return part_demand.select(
        "*", posexplode("actuals").alias("ahead", "actual_units")
    ).select(
        "part_id",
        date_add(lit(start_date), 7 * col("ahead")).alias("week_start"),
        "actual_units",
        (col("weighted") / total_weight).alias("forecast_units"),
    )
