"""Historical category metrics. Names are matched exactly, and pins are not deduplicated."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import pin_id
from postflow.functions.utc import utc_day
from postflow.operators import popularity
from postflow.sources.dataset import read_table
from postflow.workspace import staged

REPORTED_PERIODS = ("year", "month", "day")

# Grouping columns for each aggregation level of the category and media report.
TOTAL_LEVELS = {
    "both": ("category", "is_image_or_video"),
    "category": ("category",),
    "media": ("is_image_or_video",),
    "all": (),
}


def read_categorised_pins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived pins with a non-null timestamp and category."""
    events = read_table(spark, data_dir, "pin_events")
    return events.filter(F.isnotnull("timestamp") & F.isnotnull("category"))


def category_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pins per category by year, month and day, rolling up from the daily counts."""
    daily_counts = popularity.category_popularity(
        read_table(spark, data_dir, "pin_events"), "day"
    )
    periods = [
        F.struct(
            F.lit(period).alias("period"),
            popularity.period_start(F.col("period_start"), period).alias(
                "period_start"
            ),
        )
        for period in REPORTED_PERIODS
    ]
    return (
        daily_counts.select(F.inline(F.array(*periods)), "category", "n_pins")
        .groupBy("period", "period_start", "category")
        .agg(F.sum("n_pins").alias("n_pins"))
    )


def top_category_per_year(
    spark: SparkSession, data_dir: str, k: int = 1, year: int | None = None
) -> DataFrame:
    """Return the ``k`` most popular categories per year."""
    return popularity.top_categories(read_table(spark, data_dir, "pin_events"), k, year)


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's zero-filled monthly pin count, share, change and year-to-date sum."""
    counts = staged(
        popularity.category_popularity(
            read_categorised_pins(spark, data_dir), "month"
        ).toDF("month", "category", "n_pins")
    )
    all_months = counts.agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))
    )
    zero_counts = (
        counts.select("category")
        .distinct()
        .withColumn("months", all_months.scalar())
        .select(
            F.explode("months").alias("month"), "category", F.lit(0).alias("n_pins")
        )
    )
    filled = (
        counts.unionByName(zero_counts)
        .groupBy("category", "month")
        .agg(F.sum("n_pins").alias("n_pins"))
    )
    totals = counts.groupBy("month").agg(F.sum("n_pins").alias("month_total"))

    category_window = Window.partitionBy("category").orderBy("month")
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")
    return filled.join(totals, "month", "left").select(
        "category",
        "month",
        "n_pins",
        (F.col("n_pins") / F.col("month_total")).alias("share"),
        (F.col("n_pins") - F.lag("n_pins").over(category_window)).alias("change"),
        F.sum("n_pins").over(ytd_window).alias("year_to_date"),
    )


def category_rolling_reach(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Count pins and exact distinct posters per category over the trailing ``days`` days.

    Each poster's daily activity is added to the running totals once and subtracted once, instead of
    being replicated into every window that contains it. A poster who posts again before expiry is
    subtracted on that day to avoid double counting.
    """
    daily_posts = (
        read_categorised_pins(spark, data_dir)
        .groupBy("category", "profile_id", utc_day("timestamp").alias("day"))
        .count()
    )
    next_post = F.lead("day").over(
        Window.partitionBy("category", "profile_id").orderBy("day")
    )
    expiry = F.date_add("day", days)
    n_pins = F.col("count")
    n_posters = F.isnotnull("profile_id").cast("bigint")
    zero = F.lit(0)

    def build_delta(
        day: Column, new_pins: Column, pin_delta: Column, poster_delta: Column
    ) -> Column:
        return F.struct(
            day.alias("day"),
            new_pins.alias("n_pins"),
            pin_delta.alias("pins_change"),
            poster_delta.alias("posters_change"),
        )

    deltas = F.array(
        build_delta(F.col("day"), n_pins, n_pins, n_posters),
        build_delta(expiry, zero, -n_pins, zero),
        build_delta(F.least(expiry, F.col("next_post")), zero, zero, -n_posters),
    )
    daily_deltas = (
        daily_posts.withColumn("next_post", next_post)
        .select("category", F.inline(deltas))
        .groupBy("category", "day")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_pins", "pins_change", "posters_change")
            )
        )
    )
    running_window = Window.partitionBy("category").orderBy("day")
    return daily_deltas.select(
        "category",
        "day",
        "n_pins",
        F.sum("pins_change").over(running_window).alias(f"n_pins_{days}d"),
        F.sum("posters_change").over(running_window).alias(f"n_profiles_{days}d"),
    ).filter(F.col("n_pins") > 0)


def category_media_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, distinct pins and posters by category and media type, with subtotals and a total.

    A cube with two distinct counts would shuffle every row twelve times. Instead, rows are
    pre-aggregated per pin and per poster within each category and media type, then repartitioned by
    id so that one task computes all four levels for a given pin or poster.
    """
    dimensions = TOTAL_LEVELS["both"]
    events = read_table(spark, data_dir, "pin_events").select(
        *dimensions, pin_id().alias("pin"), "profile_id"
    )
    is_pin_row = F.grouping("pin") == 0
    preaggregated = (
        events.groupingSets(
            [[*dimensions, "pin"], [*dimensions, "profile_id"]],
            *dimensions,
            "pin",
            "profile_id",
        )
        .agg(F.when(is_pin_row, F.count("*")).otherwise(0).alias("n_rows"))
        .repartition("pin", "profile_id")
    )
    levels = [
        F.struct(
            F.lit(level).alias("level"),
            *(
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in dimensions
            ),
        )
        for level, group_cols in TOTAL_LEVELS.items()
    ]
    ids_by_level = (
        preaggregated.select("pin", "profile_id", "n_rows", F.inline(F.array(*levels)))
        .groupBy("level", *dimensions, "pin", "profile_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )
    default_total = spark.range(1).select(
        F.lit("all").alias("level"), F.lit(0).alias("n_rows")
    )
    return (
        ids_by_level.unionByName(default_total, allowMissingColumns=True)
        .groupBy("level", *dimensions)
        .agg(
            F.sum("n_rows").alias("n_pins"),
            F.count("pin").alias("n_distinct_pins"),
            F.count("profile_id").alias("n_profiles"),
        )
    )
