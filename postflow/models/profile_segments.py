"""Cluster profiles by the category distribution of their pins, using MLlib's k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postflow.operators.ranking import with_position
from postflow.operators.skew import HotKeys
from postflow.sources.dataset import read_table
from postflow.workspace import staged

# MLlib broadcasts its centroids, each taking 8 bytes per category. Above this limit the job fails
# rather than merging categories to fit.
MAX_CATEGORIES = 2_000_000

MAX_ITERATIONS = 50


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector via a JSON round trip, since MLlib has no column expression for it."""
    fields = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(fields.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def category_distributions(pins: DataFrame) -> DataFrame:
    """Return ``profile_id, n_pins, top_category, mix``; ``mix`` is a vector of category shares."""
    counts = staged(
        pins.groupBy("profile_id", "category").agg(F.count("*").alias("n_pins"))
    )
    categories = staged(
        with_position(counts.groupBy("category").count(), [], ["category"])
    )
    if (n_categories := categories.count()) > MAX_CATEGORIES:
        raise ValueError(
            f"Centres over {n_categories} categories would be too large to broadcast."
        )

    category_indices = categories.selectExpr(
        "category", "int(position - 1) AS dimension"
    )
    profiles = (
        HotKeys.from_counts(categories, "category", "count")
        .join(counts, category_indices)
        .groupBy("profile_id")
        .agg(
            F.sum("n_pins").alias("n_pins"),
            F.min(F.struct(-F.col("n_pins"), "category"))["category"].alias(
                "top_category"
            ),
            F.sort_array(F.collect_list(F.struct("dimension", "n_pins"))).alias(
                "cells"
            ),
        )
    )
    shares = F.transform("cells", lambda cell: cell["n_pins"] / F.col("n_pins"))
    distribution = _sparse_vector(n_categories, F.col("cells.dimension"), shares)
    return profiles.withColumn("mix", distribution).drop("cells")


def segment_profiles(
    spark: SparkSession, data_dir: str, segments: int = 8
) -> DataFrame:
    """Return each profile's pin count, top category and zero-based interest segment."""
    pins = read_table(spark, data_dir, "pin_events").filter(
        F.isnotnull("profile_id") & F.isnotnull("category")
    )
    profiles = staged(category_distributions(pins))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0)).drop("mix")
    k_means = KMeans(
        k=segments,
        seed=0,
        maxIter=MAX_ITERATIONS,
        featuresCol="mix",
        predictionCol="segment",
    )
    return k_means.fit(profiles).transform(profiles).drop("mix")
