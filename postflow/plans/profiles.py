"""Historical metrics for profiles that post pins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.counts import parse_follower_count
from postflow.functions.utc import utc_month, utc_year
from postflow.operators.matching import left_join_stored
from postflow.operators.popularity import popularity_measures, recommend_profiles
from postflow.operators.quantiles import exact_percentiles
from postflow.operators.ranking import latest_events, top_k
from postflow.sources.dataset import read_table
from postflow.workspace import staged


def _read_posts(
    spark: SparkSession, data_dir: str, *required_columns: str
) -> DataFrame:
    """Read pins with parsed ``followers`` and non-null ``profile_id`` and ``required_columns``."""
    posts = read_table(spark, data_dir, "pin_events").select(
        "event_id",
        "timestamp",
        "profile_id",
        "category",
        parse_follower_count().alias("followers"),
    )
    for column in ("profile_id", *required_columns):
        posts = posts.filter(F.isnotnull(column))
    return posts


def follower_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the profiles' latest follower counts in each category."""
    posts = _read_posts(spark, data_dir, "category", "followers")
    latest_counts = staged(
        latest_events(posts, "category", "profile_id").select("category", "followers")
    )
    category_stats = latest_counts.groupBy("category").agg(
        F.count("*").alias("n_profiles"),
        F.max("followers").alias("max_followers"),
        F.avg("followers").alias("mean_followers"),
    )
    percentiles = exact_percentiles(
        latest_counts, "category", "followers", {"p50": 50, "p90": 90, "p99": 99}
    )
    return category_stats.join(percentiles, "category").select(
        "category", "n_profiles", "p50", "p90", "p99", "max_followers", "mean_followers"
    )


def top_profiles_per_category(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Return the top ``k`` recommended profiles per year and category, with their handles."""
    popularity = (
        _read_posts(spark, data_dir, "timestamp", "category")
        .groupBy(utc_year("timestamp").alias("year"), "category", "profile_id")
        .agg(*popularity_measures("followers"))
    )
    top_profiles = staged(
        recommend_profiles(popularity, k, within=("year", "category"))
    )
    return left_join_stored(
        top_profiles, read_table(spark, data_dir, "user_profiles"), "profile_id"
    ).select(
        "year", "category", "rank", "profile_id", "handle", "n_pins", "max_followers"
    )


def rising_profiles(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return each month's top ``k`` profiles by month-over-month follower gain."""
    posts = _read_posts(spark, data_dir, "timestamp", "followers").drop("category")
    monthly_snapshots = latest_events(
        posts.withColumn("month", utc_month("timestamp")), "profile_id", "month"
    )
    profile_window = Window.partitionBy("profile_id").orderBy("month")
    is_consecutive = F.lag("month").over(profile_window) == F.add_months("month", -1)
    follower_gains = (
        monthly_snapshots.withColumn(
            "previous_followers",
            F.when(is_consecutive, F.lag("followers").over(profile_window)),
        )
        .withColumn("gain", F.col("followers") - F.col("previous_followers"))
        .filter(F.col("gain") > 0)
    )
    return top_k(follower_gains, ["month"], [F.desc("gain"), "profile_id"], k).select(
        "month",
        "rank",
        "profile_id",
        "followers",
        "previous_followers",
        "gain",
        F.try_divide("gain", "previous_followers").alias("growth"),
    )


def profile_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly posting retention, with cohorts defined by the month of the first post."""
    active_months = (
        _read_posts(spark, data_dir, "timestamp")
        .select("profile_id", utc_month("timestamp").alias("month"))
        .distinct()
        .withColumn("cohort", F.min("month").over(Window.partitionBy("profile_id")))
    )
    months_since = F.months_between("month", "cohort").cast("int").alias("months_since")
    return (
        active_months.groupBy("cohort", months_since)
        .agg(F.count("*").alias("n_active"))
        .withColumn("cohort_size", F.max("n_active").over(Window.partitionBy("cohort")))
        .withColumn("retention", F.col("n_active") / F.col("cohort_size"))
    )
