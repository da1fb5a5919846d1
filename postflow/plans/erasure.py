"""Erasure of closed accounts from catalog tables partitioned by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.utc import utc_month
from postflow.operators.skew import HotKeys
from postflow.plans.serving_loads import serving_rows
from postflow.sources import files
from postflow.sources.dataset import read_table
from postflow.sources.serving import (
    MONTH,
    replace_months,
    superseded_folders,
    write_serving_table,
)
from postflow.workspace import (
    new_folder,
    staged,
    temporary_tables,
    generate_unique_name,
)


def _explode_account_ids(rows: DataFrame) -> DataFrame:
    """Explode each row into its poster ``id`` (``place`` 0) and, if present, its viewer ``id``."""
    ids = F.array(
        *(name for name in ("profile_id", "viewer_id") if name in rows.columns)
    )
    return rows.select(MONTH, F.posexplode(ids).alias("place", "id"))


def _count_closed_account_refs(rows: DataFrame, open_accounts: DataFrame) -> DataFrame:
    """Count references to closed accounts per ``id`` and per month (rows with a null ``id``)."""
    ref_counts = (
        _explode_account_ids(rows).filter("id IS NOT NULL").groupBy("id", MONTH).count()
    )
    return (
        ref_counts.join(open_accounts.selectExpr("profile_id AS id"), "id", "anti")
        .groupingSets([["id"], [MONTH]], "id", MONTH)
        .agg(F.sum("count").alias("count"))
    )


def erase_accounts(table: str, open_accounts: DataFrame) -> DataFrame:
    """Delete rows posted by accounts not in ``open_accounts`` and null out their viewer ids.

    Returns ``month, n_deleted, n_anonymised`` for the affected months. Only those partitions are
    rewritten, and each is swapped atomically, so an interrupted run is safe to retry. Erased data
    remains in storage until the owner removes the table's ``superseded_folders``.
    """
    spark = open_accounts.sparkSession
    rows = spark.table(table)
    with temporary_tables(spark) as stage:
        ref_counts = stage(_count_closed_account_refs(rows, open_accounts))
        closed_ids = ref_counts.filter("id IS NOT NULL")
        monthly_counts = ref_counts.filter("id IS NULL")
        months = [row[MONTH] for row in monthly_counts.collect()]
        hot_keys = HotKeys.from_counts(closed_ids, "id", "count")

        def flag_closed_accounts(
            df: DataFrame, id_col: str, flag_col: str
        ) -> DataFrame:
            flags = closed_ids.selectExpr(f"id AS {id_col}", f"true AS {flag_col}")
            return hot_keys.on(id_col).join(df, flags, "left").fillna(False, flag_col)

        is_affected = F.col(MONTH).isin(months) | (
            F.isnull(MONTH) & F.lit(None in months)
        )
        flagged = flag_closed_accounts(
            rows.filter(is_affected), "profile_id", "deleted"
        )
        if "viewer_id" in rows.columns:
            flagged = flag_closed_accounts(
                flagged, "viewer_id", "anonymised"
            ).withColumn("viewer_id", F.expr("if(anonymised, NULL, viewer_id)"))
            # Reference counts do not show whether a closed viewer's row is also deleted.
            counts = (
                flagged.filter("deleted OR anonymised")
                .groupBy(MONTH)
                .agg(F.count_if("deleted"), F.count_if(~F.col("deleted")))
            )
        else:
            counts = monthly_counts.select(MONTH, "count", F.lit(0).cast("long"))

        changes = staged(counts.toDF(MONTH, "n_deleted", "n_anonymised"))
        if months:
            replace_months(
                flagged.filter("NOT deleted").select(rows.columns),
                table,
                emptied=months,
            )
    return changes


def build_erasure_audit(remaining: DataFrame, changes: DataFrame) -> DataFrame:
    """Report monthly erasure counts alongside the number of remaining rows and accounts."""
    remaining_counts = (
        _explode_account_ids(remaining)
        .groupBy(MONTH)
        .agg(
            F.count_if(F.col("place") == 0).alias("n_left"),
            F.count_distinct("id").alias("n_ids_left"),
        )
    )
    combined = changes.unionByName(remaining_counts, allowMissingColumns=True).fillna(0)
    return combined.groupBy(MONTH).agg(
        *(F.sum(name).alias(name) for name in combined.columns[1:])
    )


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load three new tables, erase closed accounts from each and return the combined audit."""
    events = read_table(spark, data_dir, "pin_events")
    interactions = read_table(spark, data_dir, "pin_interactions")
    rows_by_store = {
        "archive": events,
        "serving": serving_rows(events),
        "interactions": interactions.withColumn(MONTH, utc_month("occurred_at")),
    }
    audits = []
    for store, rows in rows_by_store.items():
        table = generate_unique_name(store)
        table_path = new_folder(spark, store)
        write_serving_table(rows, table, path=table_path)
        changes = erase_accounts(table, read_table(spark, data_dir, "user_profiles"))
        for name in superseded_folders(spark, table):
            files.remove(spark, f"{table_path}/{name}")
        audit = build_erasure_audit(spark.table(table), changes)
        audits.append(audit.select(F.lit(store).alias("store"), "*"))
    return reduce(DataFrame.union, audits)
