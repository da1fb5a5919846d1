"""First-hour engagement metrics for new pins, computed from the post and interaction streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.text import has_pin_id, is_engagement
from postflow.functions.utc import DAY, HOUR, MINUTE, to_microseconds, utc_day
from postflow.operators.decoding import decode_messages
from postflow.operators.running import with_preceding
from postflow.operators.skew import HotKeys
from postflow.schema import MESSAGE_POSITION_COLUMNS
from postflow.sources.batch_tables import collect_distinct_days
from postflow.sources.dataset import stream_table
from postflow.streaming.job import StreamJob, stream_all_messages
from postflow.workspace import cached


def union_posts_and_interactions(
    messages_df: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Union both streams with an ``is_post`` flag so they share a single checkpoint."""
    posts_df = decode_messages(
        messages_df, ["unique_id"], keep=[*MESSAGE_POSITION_COLUMNS, "timestamp"]
    )
    interaction_events_df = interactions_df.filter(F.isnotnull("occurred_at")).select(
        "unique_id",
        "interaction_id",
        F.col("occurred_at").alias("timestamp"),
        is_engagement().alias("engaged"),
        F.lit(False).alias("is_post"),
    )
    return posts_df.withColumn("is_post", F.lit(True)).unionByName(
        interaction_events_df, allowMissingColumns=True
    )


def count_first_hour_interactions(
    posts_df: DataFrame, interactions_df: DataFrame
) -> DataFrame:
    """Count interactions in the hour after each distinct ``unique_id, timestamp`` in ``posts_df``.

    A range join would pair every repost of a viral pin with every interaction. Instead, compute a
    reverse cumulative sum per pin and subtract its value at the window end from that at the start.
    """
    posted_at = F.unix_micros("timestamp")
    boundary_signs = F.create_map(
        posted_at, F.lit(1), posted_at + to_microseconds(HOUR), F.lit(-1)
    )
    distinct_posts_df = posts_df.select("unique_id", "timestamp").distinct()
    boundaries_df = distinct_posts_df.select(
        "*", F.explode(boundary_signs).alias("at", "sign")
    )
    interaction_counts_df = interactions_df.groupBy(
        "unique_id", F.unix_micros("timestamp").alias("at")
    ).agg(F.count("*").alias("n_all"), F.count_if("engaged").alias("n_engaged"))
    cumulative_df = with_preceding(
        boundaries_df.unionByName(interaction_counts_df, allowMissingColumns=True),
        ["unique_id"],
        -F.expr(f"at div {to_microseconds(MINUTE)}"),
        [F.desc("at"), F.asc_nulls_first("sign")],
        later=(F.sum, F.col("n_all")),
        later_engaged=(F.sum, F.col("n_engaged")),
        next_at=(F.min, F.when(F.isnull("sign"), F.col("at"))),
    )
    sign = F.col("sign")
    first_hour_df = (
        cumulative_df.filter(sign.isNotNull())
        .fillna(0, ["later", "later_engaged"])
        .groupBy("unique_id", "timestamp")
        .agg(
            F.sum(sign * F.col("later")).alias("n_interactions"),
            F.sum(sign * F.col("later_engaged")).alias("n_engagements"),
            F.timestamp_micros(F.min("next_at")).alias("next_at"),
        )
    )
    first_interaction_at = F.when(F.col("n_interactions") > 0, F.col("next_at"))
    return first_hour_df.withColumn("first_interaction_at", first_interaction_at).drop(
        "next_at"
    )


class FirstHourEngagement(StreamJob):
    """Maintains first-hour metrics per post. Consumes :func:`union_posts_and_interactions`.

    Posts and interactions may arrive in any order and arbitrarily late. Each batch computes metrics
    for its new posts and recomputes them for stored posts that its new interactions could affect.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.arrivals = self._append_table(
            "arrivals",
            """is_post boolean, partition_id bigint, msg_offset bigint, interaction_id bigint,
            unique_id string, timestamp timestamp, engaged boolean, day date""",
        )
        self.posts = self._keyed_table(
            "posts",
            """partition_id bigint, msg_offset bigint, unique_id string, timestamp timestamp,
            n_interactions bigint, n_engagements bigint, first_interaction_at timestamp,
            day date""",
            *MESSAGE_POSITION_COLUMNS,
            "unique_id",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(has_pin_id()).withColumn("day", utc_day("timestamp"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.arrivals.append_unseen(
            batch_df, batch_id, key=[*MESSAGE_POSITION_COLUMNS, "interaction_id"]
        )
        new_events_df = self.arrivals.read_batch(batch_id)
        affected_posts_df = new_events_df.filter("is_post").select(
            *self.posts.key, "timestamp"
        )
        if self.posts.has_batches(before=batch_id):
            new_interactions_df = new_events_df.filter(~F.col("is_post"))
            days = collect_distinct_days(new_interactions_df)
            days |= {day - DAY for day in days}
            existing_posts_df = self.posts.read(
                days,
                before=batch_id,
                columns=["timestamp"],
                choose_keys=lambda posts_df: self._of_pins(
                    posts_df, new_interactions_df
                ),
            )
            affected_posts_df = affected_posts_df.unionByName(existing_posts_df)
        with cached(affected_posts_df):
            self.posts.upsert(self._counted(affected_posts_df), batch_id)

    def read(self) -> DataFrame:
        return self.posts.read().drop("day")

    def _counted(self, posts_df: DataFrame) -> DataFrame:
        days = collect_distinct_days(posts_df)
        interactions_df = self.arrivals.read(days | {day + DAY for day in days}).filter(
            ~F.col("is_post")
        )
        counts_df = count_first_hour_interactions(
            posts_df, self._of_pins(interactions_df, posts_df)
        )
        return HotKeys.find(posts_df, "unique_id").join(
            posts_df, counts_df, also_on=["timestamp"]
        )

    @staticmethod
    def _of_pins(df: DataFrame, pins_df: DataFrame) -> DataFrame:
        pin_ids_df = pins_df.select("unique_id").distinct()
        return HotKeys.find(df, "unique_id").join(df, pin_ids_df, "left_semi")


def stream_first_hour_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both streams and return first-hour engagement for every post in the topic."""
    messages_df = stream_all_messages(spark, data_dir)
    interactions_df = stream_table(spark, data_dir, "pin_interactions")
    return FirstHourEngagement(spark).run(
        union_posts_and_interactions(messages_df, interactions_df)
    )
