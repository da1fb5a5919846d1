"""Repins: distinct pins that share the same image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import has_image_url, has_pin_id, pin_id
from postflow.operators.graphs import connected_components
from postflow.operators.ranking import preview
from postflow.operators.skew import HotKeys
from postflow.sources.dataset import read_table
from postflow.workspace import staged


def most_repinned_images(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top ``k`` repinned images by distinct profile count, with their first poster."""
    posts = read_table(spark, data_dir, "pin_events").filter(has_image_url())
    sort_key = F.struct(
        F.isnull("timestamp").alias("undated"), "timestamp", "event_id", "profile_id"
    )
    first_posts = (
        posts.select(
            "image_src", "profile_id", pin_id().alias("pin"), sort_key.alias("post")
        )
        .groupingSets(
            [["image_src", "profile_id"], ["image_src", "pin"]],
            "image_src",
            "profile_id",
            "pin",
        )
        .agg(F.min("post").alias("post"))
    )
    image_stats = first_posts.groupBy("image_src").agg(
        F.count("profile_id").alias("n_profiles"),
        F.count("pin").alias("n_pins"),
        F.min("post")["timestamp"].alias("first_posted_at"),
        F.min("post")["profile_id"].alias("first_profile_id"),
    )
    order = [F.desc("n_profiles"), F.desc("n_pins"), "image_src"]
    repinned = image_stats.filter(F.col("n_profiles") > 1)
    return preview(repinned, k, order).withColumnRenamed("position", "rank")


def repin_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pin to a family: a connected component of pins linked by shared images.

    ``family_id`` is the family's lowest ``event_id``. Most pins have one image and inherit its
    component, so the graph only needs images as nodes, with edges from the few multi-image pins.
    """
    pin_images = staged(
        read_table(spark, data_dir, "pin_events")
        .filter(has_pin_id())
        .groupBy(
            "unique_id", F.when(has_image_url(), F.col("image_src")).alias("image_src")
        )
        .agg(F.min("event_id").alias("event_id"))
    )
    images = pin_images.groupBy("image_src").agg(F.min("event_id").alias("first_use"))
    # An image's node id is its lowest event_id. A row without an image gets its own node.
    pin_nodes = staged(
        HotKeys.find(pin_images, "image_src")
        .join(pin_images, images, "left")
        .select("unique_id", F.coalesce("first_use", "event_id").alias("shown"))
    )
    pins = staged(
        pin_nodes.groupBy("unique_id").agg(
            F.min("shown").alias("node"), F.count("*").alias("n_shown")
        )
    )
    edges = HotKeys.from_counts(pins, "unique_id", "n_shown").join(
        pin_nodes, pins.filter("n_shown > 1")
    )
    components = connected_components(edges.select("node", "shown"))

    family_id = F.coalesce("component", "node").alias("family_id")
    families = staged(
        pins.groupBy("node")
        .count()
        .join(components, "node", "left")
        .select("node", "count", family_id)
    )
    family_sizes = families.groupBy("family_id").agg(
        F.sum("count").alias("family_size")
    )
    families_with_size = HotKeys.find(families, "family_id").join(
        families, family_sizes
    )
    members = HotKeys.find(pins, "node").join(pins, families_with_size)
    return members.select("unique_id", "family_id", "family_size")
