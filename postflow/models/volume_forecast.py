"""Daily pin volume forecasts per category.

The model multiplies three components: the category's recent *level*, a *weekday* factor shared by
all categories, and a *seasonal* factor measuring how the category deviated from its level last year.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.utc import DAY, utc_midnight
from postflow.operators.popularity import category_popularity
from postflow.plans.categories import read_categorised_pins
from postflow.workspace import staged

WEEK_DAYS = 7
YEAR_DAYS = 52 * WEEK_DAYS
LEVEL_HALF_LIFE_DAYS = 14

# Pseudo-counts for additive smoothing, which shrinks both factors towards 1.
WEEKDAY_PRIOR_PINS = 100
SEASON_PRIOR_PINS = 200


def _weekday_factors(history: DataFrame) -> list[float]:
    """Return seven weekday factors with a mean of 1, starting on the first forecast day."""
    totals = dict(
        history.groupBy(F.pmod("offset", F.lit(WEEK_DAYS))).sum("n_pins").collect()
    )
    smoothed = [
        totals.get(weekday, 0) + WEEKDAY_PRIOR_PINS for weekday in range(WEEK_DAYS)
    ]
    return [WEEK_DAYS * n_pins / sum(smoothed) for n_pins in smoothed]


def _estimate_level(end: int, start: int, weekday_factors: list[float]) -> Column:
    """Estimate the weekday-adjusted, exponentially weighted mean over offsets ``[start, end)``."""
    decay = 0.5 ** (1 / LEVEL_HALF_LIFE_DAYS)
    exposure = sum(
        decay ** (end - offset) * weekday_factors[offset % WEEK_DAYS]
        for offset in range(start, end)
    )
    weighted = F.when(
        F.col("offset") < end, F.col("n_pins") * F.pow(decay, end - F.col("offset"))
    )
    return F.sum(weighted.otherwise(0)) / exposure


def _seasonal_factor(
    min_offset: int, days: int, weekday_factors: list[float]
) -> Column:
    """Return the smoothed ratio of observed to expected pins for the same period last year.

    Defaults to 1 if there is not enough history.
    """
    if min_offset > -YEAR_DAYS - LEVEL_HALF_LIFE_DAYS:
        return F.lit(1.0)
    same_period_last_year = F.col("offset").between(-YEAR_DAYS, days - 1 - YEAR_DAYS)
    observed = F.sum(F.when(same_period_last_year, F.col("n_pins")).otherwise(0))
    expected = _estimate_level(-YEAR_DAYS, min_offset, weekday_factors) * sum(
        weekday_factors[i % WEEK_DAYS] for i in range(days)
    )
    return (observed + SEASON_PRIOR_PINS) / (expected + SEASON_PRIOR_PINS)


def forecast_daily_pins(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    """Return ``category, day, forecast`` from ``start``, given earlier ``category, day, n_pins``."""
    history = daily_counts.filter(F.col("day") < start).withColumn(
        "offset", F.datediff("day", F.lit(start))
    )
    min_offset = history.agg(F.min("offset")).first()[0] or -1
    weekday_factors = _weekday_factors(history)
    baseline = _estimate_level(0, min_offset, weekday_factors) * _seasonal_factor(
        min_offset, days, weekday_factors
    )
    horizon_factors = F.lit(
        [weekday_factors[offset % WEEK_DAYS] for offset in range(days)]
    )
    return (
        history.groupBy("category")
        .agg(baseline.alias("outlook"))
        .select("*", F.posexplode(horizon_factors).alias("offset", "weekday"))
        .select(
            "category",
            F.date_add(F.lit(start), F.col("offset")).alias("day"),
            (F.col("outlook") * F.col("weekday")).alias("forecast"),
        )
    )


def forecast_category_volume(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1), days: int = 14
) -> DataFrame:
    """Return forecast and actual pin counts per category for ``days`` days from ``start``."""
    pins = read_categorised_pins(spark, data_dir).filter(
        F.col("timestamp") < utc_midnight(start + days * DAY)
    )
    daily_counts = staged(
        category_popularity(pins, "day").withColumnRenamed("period_start", "day")
    )
    return (
        forecast_daily_pins(daily_counts, start, days)
        .join(daily_counts, ["category", "day"], "left")
        .select(
            "category",
            "day",
            F.coalesce("n_pins", F.lit(0)).alias("actual"),
            "forecast",
        )
    )
