"""Approximate aggregations using fixed-size sketches, where exact results need a full shuffle."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import parse_follower_count
from postflow.functions.text import pin_id
from postflow.functions.utc import utc_month, utc_year
from postflow.operators.decoding import with_pushdown_barrier
from postflow.operators.popularity import period_start
from postflow.plans.categories import read_categorised_pins
from postflow.plans.tags import explode_distinct_tags
from postflow.sources.batch_tables import AppendTable
from postflow.sources.dataset import read_table
from postflow.workspace import new_folder

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
HLL_PRECISION = 14

# A KLL sketch of this size has a rank error below 0.1% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4000

# A frequent-items sketch's count error is below this factor * total count / items tracked.
FREQUENT_ITEMS_ERROR = 3.5


class ReachSketches:
    """Stored HyperLogLog sketches of distinct pins and profiles per month and category."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = AppendTable(
            spark,
            path,
            "month date, category string, n_rows bigint, pins binary, profiles binary",
        )

    def add(self, pins: DataFrame, load_id: int) -> None:
        """Append sketches for a batch of pins. Batches may share months, since sketches merge."""
        sketches = pins.groupBy(utc_month("timestamp").alias("month"), "category").agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(pin_id(), HLL_PRECISION).alias("pins"),
            F.hll_sketch_agg("profile_id", HLL_PRECISION).alias("profiles"),
        )
        self.table.append(sketches, load_id)

    def reach(self, period: str) -> DataFrame:
        """Estimate distinct pins and profiles per month, quarter or year from stored sketches."""
        if period not in ("month", "quarter", "year"):
            raise ValueError(f"Monthly summaries cannot answer for a {period!r}.")
        return (
            self.table.read()
            .groupBy(
                F.lit(period).alias("period"),
                period_start(F.col("month"), period).alias("period_start"),
                "category",
            )
            .agg(
                F.sum("n_rows").alias("n_rows"),
                F.hll_sketch_estimate(F.hll_union_agg("pins")).alias("approx_pins"),
                F.hll_sketch_estimate(F.hll_union_agg("profiles")).alias(
                    "approx_profiles"
                ),
            )
        )


def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sketches from the archive once, and estimate monthly and yearly reach per category."""
    sketches = ReachSketches(spark, new_folder(spark, "reach"))
    sketches.add(read_categorised_pins(spark, data_dir), load_id=0)
    return sketches.reach("month").unionByName(sketches.reach("year"))


def approx_follower_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate follower count percentiles per month and media type."""
    quantiles = (
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100)).alias(
            f"p{percent}"
        )
        for percent in (50, 90, 99)
    )
    pins = read_table(spark, data_dir, "pin_events").filter(F.isnotnull("timestamp"))
    return (
        with_pushdown_barrier(pins, "followers", parse_follower_count())
        .filter(F.isnotnull("followers"))
        .groupBy(utc_month("timestamp").alias("month"), "is_image_or_video")
        .agg(
            F.count("*").alias("n_rows"),
            F.kll_sketch_agg_bigint("followers", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .select("month", "is_image_or_video", "n_rows", *quantiles)
    )


def approx_frequent_tags(
    spark: SparkSession, data_dir: str, share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find tags with at least ``share`` of a year's tag occurrences, using one sketch per year.

    Counts are accurate to within ``error`` times the year's total. There are no false negatives,
    and no tag with a frequency below ``share - 2 * error`` is reported.
    """
    min_reported_share = share - error
    n_reported = math.ceil(1 / (min_reported_share - error))
    n_tracked = max(n_reported, math.ceil(FREQUENT_ITEMS_ERROR / error))
    yearly_top_tags = (
        read_table(spark, data_dir, "pin_events")
        .filter(F.isnotnull("timestamp"))
        .select(utc_year("timestamp").alias("year"), explode_distinct_tags())
        .groupBy("year")
        .agg(
            F.expr(f"approx_top_k(tag, {n_reported}, {n_tracked})").alias("leaders"),
            F.count("*").alias("n_total"),
        )
    )
    return yearly_top_tags.select(
        "year", F.inline("leaders").alias("tag", "approx_count"), "n_total"
    ).filter(F.col("approx_count") >= min_reported_share * F.col("n_total"))
