"""Predict a pin's category from its words and tags.

The model is a sparse variant of naive Bayes: each term is assigned to the category where it most
exceeds its expected count, weighted by the log of the observed-to-expected ratio. Training is an
aggregation and prediction is a join, so neither the vocabulary nor the categories have to fit on
one machine.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postflow.functions.text import distinct_tags, distinct_words
from postflow.functions.utc import utc_midnight
from postflow.operators.ranking import last_per_key
from postflow.operators.skew import HotKeys
from postflow.sources.dataset import read_table
from postflow.workspace import staged

# A term is kept only if it exceeds its expected count by this many standard deviations.
SIGNIFICANCE = 3

# Store weights as fixed-point integers (millionths) so that sums are independent of addition order
# and identical pins always get the same prediction.
_WEIGHT_SCALE = 1_000_000


def _extract_terms() -> Column:
    words = distinct_words(F.concat_ws(" ", "title", "description"))
    tags = distinct_tags(F.coalesce("tag_list", F.lit("")))
    return F.concat(words, F.transform(tags, lambda tag: F.concat(F.lit("#"), tag)))


@dataclass(frozen=True)
class CategoryModel:
    """A ``label`` and ``weight`` per ``term``, plus a ``fallback`` for pins with no known terms."""

    weights: DataFrame
    fallback: str | None

    @classmethod
    def train(cls, pins: DataFrame) -> CategoryModel:
        """Train the model on raw pins that have a category."""
        counts = staged(
            pins.select(
                F.col("category").alias("label"),
                F.explode(_extract_terms()).alias("term"),
            )
            .groupBy("term", "label")
            .count()
        )
        label_totals = staged(
            counts.groupBy("label").agg(F.sum("count").alias("label_total"))
        )
        label_share = (
            F.col("label_total") / label_totals.agg(F.sum("label_total")).scalar()
        )
        observed = F.col("count")
        expected = F.col("expected")
        term_stats = (
            HotKeys.find(counts, "label")
            .join(counts, label_totals)
            .withColumn("term_total", F.sum("count").over(Window.partitionBy("term")))
            .withColumn("expected", F.col("term_total") * label_share)
            .withColumn("excess", observed - expected)
        )
        weight = F.ceil(F.log((observed + 1) / (expected + 1)) * _WEIGHT_SCALE)
        weights = staged(
            last_per_key(term_stats, ["term"], ["excess", "label"])
            .filter(F.col("excess") > SIGNIFICANCE * F.sqrt(expected))
            .select("term", "label", weight.alias("weight"), "term_total")
        )
        majority_class = (
            pins.groupBy("category")
            .count()
            .orderBy(F.desc("count"), "category")
            .first()
        )
        return cls(weights, majority_class["category"] if majority_class else None)

    def predict(self, pins: DataFrame, *key_cols: str) -> DataFrame:
        """Return each pin's ``predicted_category`` with the ``key_cols`` that identify the pin."""
        terms = pins.select(
            *key_cols, F.posexplode_outer(_extract_terms()).alias("place", "term")
        )
        hot_terms = HotKeys.find(pins, "term", value=F.explode_outer(_extract_terms()))
        # Keep each pin's first term even if it has no weight, so that every pin gets a prediction.
        is_first_term = F.coalesce("place", F.lit(0)) == 0
        scores = (
            hot_terms.join(terms, self.weights, "left")
            .filter(F.isnotnull("label") | is_first_term)
            .repartition(*key_cols)
            .groupBy(*key_cols, "label")
            .agg(F.sum("weight").alias("score"))
        )
        best_label = F.coalesce(
            F.max(F.struct("score", "label"))["label"], F.lit(self.fallback)
        )
        return scores.groupBy(*key_cols).agg(best_label.alias("predicted_category"))


def predict_pin_category(
    spark: SparkSession, data_dir: str, train_before: date = date(2024, 10, 1)
) -> DataFrame:
    """Train on labelled pins before ``train_before`` and predict the category of all other pins."""
    pins = read_table(spark, data_dir, "pin_events")
    is_training = (F.col("timestamp") < utc_midnight(train_before)) & (
        F.col("category") != ""
    )
    model = CategoryModel.train(pins.filter(is_training))
    return model.predict(
        pins.filter(~is_training.eqNullSafe(True)), "event_id", "category"
    )
