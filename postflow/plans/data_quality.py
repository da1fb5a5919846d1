"""Data quality audits: schema drift, missing values, malformed counts and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import (
    expand_count_suffix,
    parse_follower_count,
    lenient_int,
    parse_textual_count,
)
from postflow.functions.payloads import payload_entries
from postflow.functions.text import (
    fingerprint,
    has_pin_id,
    split_tags,
    strip_location_label,
)
from postflow.functions.utc import utc_month
from postflow.operators.cleaning import null_sentinels
from postflow.operators.decoding import decode_messages
from postflow.schema import (
    INTEGER_FIELDS,
    MESSAGE_ENVELOPE_COLUMNS,
    PIN_FIELDS,
    PLACEHOLDERS,
)
from postflow.sources.dataset import read_table

# Fields used to detect content changes between versions of a pin.
CONTENT_FIELDS = ("category", "title", "description", "tag_list", "image_src")


def decode_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every topic message into its envelope and raw pin fields, without cleaning."""
    messages = read_table(spark, data_dir, "pin_messages")
    return decode_messages(messages).select(*MESSAGE_ENVELOPE_COLUMNS, *PIN_FIELDS)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each payload key and JSON type, when it was seen and whether it matches the schema."""
    messages = read_table(spark, data_dir, "pin_messages")
    observed_fields = (
        messages.select("timestamp", F.inline(payload_entries(F.col("value"))))
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("n_messages"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    field = F.col("field")
    declared_type = F.when(field.isin(*INTEGER_FIELDS), "integer").otherwise("string")
    return observed_fields.withColumn(
        "expected", field.isin(*PIN_FIELDS) & (F.col("json_type") == declared_type)
    )


def _missing_counts(field: str) -> Column:
    value, always_false = F.col(field), F.lit(False)
    is_empty = always_false if field in INTEGER_FIELDS else value == ""
    is_placeholder = (
        value == PLACEHOLDERS[field] if field in PLACEHOLDERS else always_false
    )
    return F.struct(
        F.lit(field).alias("field"),
        F.count("*").alias("n_rows"),
        F.count_if(value.isNull()).alias("n_null"),
        F.count_if(is_empty).alias("n_empty"),
        F.count_if(is_placeholder).alias("n_placeholder"),
    )


def missing_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, empty and placeholder values per month and pin field."""
    monthly_counts = (
        read_table(spark, data_dir, "pin_events")
        .groupBy(utc_month("timestamp").alias("month"))
        .agg(F.array(*map(_missing_counts, PIN_FIELDS)).alias("fields"))
    )
    return monthly_counts.select("month", F.inline("fields")).withColumn(
        "missing_share", F.expr("(n_null + n_empty + n_placeholder) / n_rows")
    )


def cleaning_rule_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that each batch cleaning rule processes, modifies and sets to null.

    A rule that suddenly modifies nothing, or nulls far more values, indicates a producer change.
    """
    count, tags, location = map(F.col, ("follower_count", "tag_list", "save_location"))
    expanded = expand_count_suffix(count)
    rules = [
        *(
            ("null_sentinels", name, F.col(f"raw.{name}"), F.col(name))
            for name in PLACEHOLDERS
        ),
        ("expand_count_suffix", "follower_count", count, expanded),
        (
            "lenient_int",
            "follower_count",
            expanded,
            lenient_int(expanded).cast("string"),
        ),
        (
            "split_tags",
            "tag_list",
            F.when(tags.isNotNull(), F.array(tags)),
            split_tags(tags),
        ),
        (
            "strip_location_label",
            "save_location",
            location,
            strip_location_label(location),
        ),
    ]
    rule_stats = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.lit(field).alias("field"),
            F.count(before).alias("n_values"),
            F.count_if(before != after).alias("n_altered"),
            (F.count(before) - F.count(after)).alias("n_nulled"),
        )
        for rule, field, before, after in rules
    ]
    events = read_table(spark, data_dir, "pin_events").withColumn(
        "raw", F.struct(*PLACEHOLDERS)
    )
    return (
        null_sentinels(events)
        .agg(F.array(*rule_stats).alias("rules"))
        .select(F.inline("rules"))
    )


def scale_follower_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each archived follower count with its parsed numeric value."""
    events = read_table(spark, data_dir, "pin_events")
    return events.select(
        "event_id", "follower_count", parse_follower_count().alias("followers")
    )


def follower_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each follower count's textual parse (``shipped_value``) with its correct value."""
    parsed_counts = (
        read_table(spark, data_dir, "pin_events")
        .filter(F.isnotnull("follower_count"))
        .groupBy("follower_count")
        .agg(F.count("*").alias("n_rows"))
        .withColumns(
            {
                "shipped_value": parse_textual_count(F.col("follower_count")),
                "followers": parse_follower_count(),
            }
        )
    )
    textual = F.col("shipped_value")
    expected = F.col("followers")
    verdict = (
        F.when(textual == expected, "same")
        .when(textual != expected, "wrong")
        .when(expected.isNotNull(), "lost")
        .when(textual.isNotNull(), "spurious")
        .otherwise("unreadable")
    )
    return parsed_counts.select(
        "follower_count", textual, expected, verdict.alias("verdict"), "n_rows"
    )


def repeated_pin_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate pin ids in the archive and classify each as an edit, a repost or a retry."""
    pin_versions = (
        read_table(spark, data_dir, "pin_events")
        .filter(has_pin_id())
        .select("unique_id", "timestamp", fingerprint(*CONTENT_FIELDS).alias("version"))
    )
    grouped_counts = pin_versions.groupingSets(
        [["unique_id", "timestamp"], ["unique_id", "version"]],
        "unique_id",
        "timestamp",
        "version",
    ).count()
    pin_stats = grouped_counts.groupBy("unique_id").agg(
        F.sum(F.when(F.isnotnull("version"), F.col("count"))).alias("n_rows"),
        F.count("timestamp").alias("n_times"),
        F.count("version").alias("n_versions"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    duplicate_kind = (
        F.when(F.col("n_versions") > 1, "edit")
        .when(F.col("n_times") > 1, "repost")
        .otherwise("retry")
    )
    return pin_stats.filter(F.col("n_rows") > 1).withColumn("kind", duplicate_kind)


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the download flag against the presence of an image URL, per save folder."""
    source = F.col("image_src")
    flag = F.col("downloaded")
    has_source = source.isNotNull() & ~source.isin("", PLACEHOLDERS["image_src"])
    return (
        read_table(spark, data_dir, "pin_events")
        .groupBy(strip_location_label(F.col("save_location")).alias("folder"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if((flag == 1) & has_source).alias("n_saved"),
            F.count_if((flag == 0) & has_source).alias("n_failed"),
            F.count_if((flag == 0) & ~has_source).alias("n_no_source"),
            F.count_if((flag == 1) & ~has_source).alias("n_contradictory"),
            F.count_if(flag.isNull() | ~flag.isin(0, 1)).alias("n_bad_flag"),
        )
    )
