"""Jobs for the legacy archive, which stores one message per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions import payloads
from postflow.functions.utc import utc_day
from postflow.operators.cleaning import clean_batch
from postflow.sources import archive
from postflow.sources.dataset import read_table, stream_table
from postflow.sources.sinks import await_all
from postflow.workspace import new_folder, generate_unique_name

FILE_ENVELOPE = ("file_name", "uploaded_at")


def clean_json_files(
    spark: SparkSession, pattern: str, count_mode: str = "textual", lines: bool = False
) -> DataFrame:
    """Read the JSON files matching a path pattern and return the nine cleaned columns.

    By default each file is one pin, regardless of formatting. Set ``lines`` for JSON Lines input.
    """
    cleaned = clean_batch(archive.scan_json(spark, pattern, lines=lines), count_mode)
    return cleaned.select(*sorted(cleaned.columns))


def infer_schema(spark: SparkSession, pattern: str, lines: bool = False) -> DataFrame:
    """Return the inferred type and non-null count of each top-level key in the matching files.

    This takes one pass, whereas Spark's schema inference followed by a count would take two. Keys
    are case-sensitive.
    """
    documents = archive.scan_documents(spark, pattern, lines)
    entries = documents.select(F.inline(payloads.payload_entries(F.col("value"))))
    json_type = F.nullif(F.col("json_type"), F.lit("null"))
    overflows = F.isnotnull("digits") & F.col("digits").try_cast("bigint").isNull()
    field_stats = entries.groupBy("field").agg(
        F.array_join(F.sort_array(F.collect_set(json_type)), " ").alias("kinds"),
        F.bool_or(overflows).alias("overflows"),
        F.count(json_type).alias("n_values"),
    )
    json_types = F.col("kinds")
    data_type = (
        F.when(
            json_types == "integer",
            F.when(F.col("overflows"), "decimal").otherwise("bigint"),
        )
        .when(json_types.isin("number", "integer number"), "double")
        .when(json_types.isin("boolean", "array"), json_types)
        .when(json_types == "object", "struct")
        .otherwise("string")
    )
    return field_stats.select("field", data_type.alias("data_type"), "n_values")


def compact_files(small_files: DataFrame, path: str, checkpoint: str) -> None:
    """Compact a stream of single-message files into JSON Lines, partitioned by upload date.

    Malformed files are quarantined and blank files are recorded, both with their file names.
    Rebalancing writes one file for a small partition and splits a large one. Reruns skip files
    already recorded in the checkpoint.
    """
    text = payloads.strip_bom(F.col("content"))
    status = (
        F.when(payloads.is_blank(text), archive.BLANK)
        .when(payloads.is_json_object(text), archive.STORED)
        .otherwise(archive.QUARANTINED)
    )
    lines = archive.archive_lines(
        small_files,
        FILE_ENVELOPE,
        status,
        text,
        F.col("content"),
        utc_day("uploaded_at"),
    )
    await_all(archive.write_lines(lines.hint("rebalance", "dt"), path, checkpoint))


def write_manifest(
    small_files: DataFrame, path: str, manifest_folder: str
) -> DataFrame:
    """Write and return daily counts reconciling the source files with the archive at ``path``.

    Raises ``RuntimeError`` if the archive does not account for every file.
    """
    spark = small_files.sparkSession
    status = F.col("status")
    pin_id = F.nullif(payloads.json_string(F.col("payload.unique_id")), F.lit(""))
    archive_counts = (
        archive.read_lines(spark.read, path, "payload struct<unique_id: variant>")
        .groupBy("dt")
        .agg(
            F.count_if(status == archive.BLANK).alias("n_blank"),
            F.count_if(status == archive.QUARANTINED).alias("n_broken"),
            F.count_if(status == archive.STORED).alias("n_stored"),
            F.count_distinct(pin_id).alias("n_distinct_pins"),
        )
    )
    source_counts = small_files.groupBy(utc_day("uploaded_at").alias("dt")).agg(
        F.count("*").alias("n_files")
    )
    reconciliation = source_counts.join(archive_counts, "dt", "full").fillna(0)
    target = f"{manifest_folder}/{generate_unique_name('manifest')}"
    reconciliation.write.parquet(target)
    manifest = spark.read.schema(reconciliation.schema).parquet(target)
    if not manifest.filter("n_files != n_stored + n_blank + n_broken").isEmpty():
        raise RuntimeError(
            f"The archive at {path} does not account for all files; see {target}."
        )
    return manifest


def _unpack_files(spark: SparkSession, data_dir: str) -> str:
    folder = new_folder(spark, "files")
    archive.unpack_files(read_table(spark, data_dir, "pin_files"), folder)
    return folder


def scan_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pin fields from the legacy archive files, without cleaning."""
    return archive.scan_json(spark, _unpack_files(spark, data_dir), lines=True)


def batch_clean_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the legacy archive files. Blank files are skipped; malformed ones yield null rows."""
    return clean_json_files(spark, _unpack_files(spark, data_dir), lines=True)


def infer_archive_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the schema across all legacy archive files."""
    return infer_schema(spark, _unpack_files(spark, data_dir), lines=True)


def archive_compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the legacy archive files into a new archive and return the validated manifest."""
    folder = new_folder(spark, "compaction")
    path = f"{folder}/archive"
    compact_files(
        stream_table(spark, data_dir, "pin_files"), path, f"{folder}/checkpoint"
    )
    return write_manifest(
        read_table(spark, data_dir, "pin_files"), path, f"{folder}/manifests"
    )
