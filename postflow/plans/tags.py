"""Tag reports. Tags are trimmed, lowercased and deduplicated within each row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import distinct_tags
from postflow.functions.utc import utc_week
from postflow.operators.cooccurrence import SHARED_WEIGHT, Baskets, top_k_similar_items
from postflow.operators.ranking import top_k
from postflow.sources.dataset import read_table


def explode_distinct_tags() -> Column:
    """Explode a raw pin's ``tag_list`` into one row per distinct ``tag``."""
    return F.explode(distinct_tags(F.col("tag_list"))).alias("tag")


def top_tags_per_category(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each category's ``k`` most used tags, and the share of its pins with each tag."""
    pins = read_table(spark, data_dir, "pin_events").filter(F.isnotnull("category"))
    tag_counts = (
        pins.select("category", explode_distinct_tags())
        .groupBy("category", "tag")
        .agg(F.count("*").alias("n_pins"))
    )
    top_tags = top_k(tag_counts, ["category"], [F.desc("n_pins"), "tag"], k)
    return top_tags.join(pins.groupBy("category").count(), "category").select(
        "category",
        "rank",
        "tag",
        "n_pins",
        (F.col("n_pins") / F.col("count")).alias("share"),
    )


def trending_tags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return each week's top ``k`` tags by week-over-week gain in pin count."""
    weekly_counts = (
        read_table(spark, data_dir, "pin_events")
        .filter(F.isnotnull("timestamp"))
        .select(utc_week("timestamp").alias("week_start"), explode_distinct_tags())
        .groupBy("week_start", "tag")
        .agg(F.count("*").alias("n_pins"))
    )
    previous_week = (
        Window.partitionBy("tag")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    weekly_gains = (
        weekly_counts.withColumn(
            "n_previous", F.coalesce(F.sum("n_pins").over(previous_week), F.lit(0))
        )
        .withColumn("gain", F.col("n_pins") - F.col("n_previous"))
        .filter(F.col("gain") > 0)
    )
    return top_k(weekly_gains, ["week_start"], [F.desc("gain"), "tag"], k).select(
        "week_start", "rank", "tag", "n_pins", "n_previous", "gain"
    )


def related_tags(
    spark: SparkSession, data_dir: str, k: int = 5, min_pins: int = 3
) -> DataFrame:
    """Return each tag's top ``k`` co-occurring tags, with at least ``min_pins`` pins in common.

    ``confidence`` is the share of the tag's pins that also have the related tag. ``lift`` is
    ``confidence`` divided by the related tag's share of all tagged pins.
    """
    pins = read_table(spark, data_dir, "pin_events")
    tag_sets = Baskets.of_arrays(pins, distinct_tags(F.col("tag_list")))
    confidence = F.col("shared") / F.col("size")
    return top_k_similar_items(tag_sets, SHARED_WEIGHT, k, min_pins).select(
        F.col("item").alias("tag"),
        "rank",
        F.col("partner").alias("related_tag"),
        F.col("shared").alias("n_both"),
        confidence.alias("confidence"),
        (confidence / (F.col("partner_size") / tag_sets.total_weight())).alias("lift"),
    )
