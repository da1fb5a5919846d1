"""Replay stored messages through a streaming job in their original delivery order.

The files of a topic dump may hold rows in any order, but jobs with a watermark or per-partition
state require ordered input.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.functions.utc import to_microseconds
from postflow.operators.running import with_preceding_messages
from postflow.session import setting
from postflow.sources import files
from postflow.sources.sinks import await_all
from postflow.streaming.job import StreamJob

BATCH_MESSAGES_PER_CORE = 1_000_000

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def with_batch_numbers(
    messages: DataFrame, period: timedelta, delay: timedelta
) -> DataFrame:
    """Add a ``batch`` column that is non-decreasing in offset order within each partition.

    A partition's watermark is its maximum event time so far, minus ``delay``. A batch ends with the
    message that advances it into the next ``period``, so a job with that delay and window length
    closes each window at the same point as a live consumer. If the busiest period is too large for
    one batch, all periods are split into shorter steps.
    """
    period_us = to_microseconds(period)

    def build_watermark_sql(time_expr: str) -> str:
        return f"(unix_micros({time_expr}) - {to_microseconds(delay)})"

    period_counts = messages.groupBy(
        F.expr(f"{build_watermark_sql('timestamp')} div {period_us}")
    ).count()
    target_batch_size = (
        messages.sparkSession.sparkContext.defaultParallelism * BATCH_MESSAGES_PER_CORE
    )
    n_steps = math.ceil(
        (period_counts.agg(F.max("count")).first()[0] or 1) / target_batch_size
    )

    watermark = build_watermark_sql("greatest(timestamp, newest)")
    prev_watermark = build_watermark_sql("newest")
    step = f"{watermark} % {period_us} div {math.ceil(period_us / n_steps)}"
    same_period = f"{watermark} div {period_us} = {prev_watermark} div {period_us}"
    batch_sql = (
        f"{watermark} div {period_us} * {n_steps} + if({same_period}, {step}, -1)"
    )
    with_running_max = with_preceding_messages(
        messages, newest=(F.max, F.col("timestamp"))
    )
    return with_running_max.withColumn("batch", F.expr(batch_sql)).drop("newest")


def replay_in_order(
    job: StreamJob,
    messages: DataFrame,
    period: timedelta,
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Run a job on the batches from :func:`with_batch_numbers` in order and return its result.

    Pending batches are staged in the job's folder, so an interrupted replay can resume.
    """
    spark = job.spark
    pending_dir = f"{job.folder}/waiting"
    input_dir = f"{job.folder}/arrived"
    batches_dir = files.write_once(
        spark,
        pending_dir,
        lambda: with_batch_numbers(messages, period, delay).write.partitionBy("batch"),
    )
    stream = spark.readStream.schema(messages.schema).parquet(f"{input_dir}/*")
    # Batches are sized by core count, so extra state partitions would only add commit overhead.
    n_partitions = min(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)),
        spark.sparkContext.defaultParallelism,
    )

    def process_available_batches() -> None:
        with setting(spark, _SHUFFLE_PARTITIONS_SETTING, str(n_partitions)):
            query = job.start(stream)
        await_all(query)

    if files.list_child_names(spark, input_dir):
        process_available_batches()
    files.make_folder(spark, input_dir)
    partition_values = (
        name.partition("batch=")[2]
        for name in files.list_child_names(spark, batches_dir)
    )
    for batch_number in sorted(map(int, filter(None, partition_values))):
        files.move(
            spark, f"{batches_dir}/batch={batch_number}", f"{input_dir}/{batch_number}"
        )
        process_available_batches()
    return job.read()
