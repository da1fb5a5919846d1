"""Real-time profile popularity based on posts. Undecodable messages also count as posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postflow.functions.counts import parse_follower_count
from postflow.functions.utc import DAY, HOUR, time_bucket_start, utc_day
from postflow.operators.decoding import decode_messages
from postflow.operators.matching import left_join_stored
from postflow.operators.popularity import (
    popularity_measures,
    profile_popularity,
    recommend_profiles,
)
from postflow.operators.ranking import last_per_key
from postflow.schema import MESSAGE_ENVELOPE_COLUMNS, MESSAGE_POSITION_COLUMNS
from postflow.sources.batch_tables import collect_distinct_days
from postflow.sources.dataset import read_table
from postflow.streaming.job import AggregatingJob, StreamJob, stream_all_messages
from postflow.streaming.replay import replay_in_order

POPULARITY_SCHEMA = (
    "window_start timestamp, profile_id bigint, n_pins bigint, max_followers bigint"
)


def extract_posts_with_followers(messages: DataFrame) -> DataFrame:
    """Return the envelope columns and parsed ``followers`` of messages with a ``profile_id``."""
    posts = decode_messages(
        messages.filter(F.isnotnull("profile_id")), ["follower_count"]
    )
    return posts.select(
        *MESSAGE_ENVELOPE_COLUMNS, parse_follower_count().alias("followers")
    )


class DailyPopularity(StreamJob):
    """Tracks post count and maximum followers per profile and UTC day, including all late data."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.popularity = self._keyed_table(
            "popularity", f"{POPULARITY_SCHEMA}, day date", "window_start", "profile_id"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_posts_with_followers(stream).select(
            time_bucket_start("timestamp", DAY).alias("window_start"),
            utc_day("timestamp").alias("day"),
            "profile_id",
            "followers",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        totals = batch.groupBy(*self.popularity.key).agg(
            *popularity_measures("followers")
        )
        self.popularity.accumulate(totals, batch_id, n_pins=F.sum, max_followers=F.max)

    def read(self) -> DataFrame:
        return self.popularity.read().drop("day")


class DailyRecommendations(DailyPopularity):
    """Maintains the top ``k`` profiles by popularity for each day.

    Popularity never decreases within a day, so only the previous top ``k`` and the profiles
    updated by the batch need to be re-ranked.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, k: int = 10):
        super().__init__(spark, folder)
        self.k = k
        self.leaders = self._keyed_table(
            "leaders",
            f"{POPULARITY_SCHEMA}, day date, rank int",
            "window_start",
            "rank",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, batch_id)
        candidates = self.popularity.read_batch(batch_id)
        if self.leaders.has_batches(before=batch_id):
            previous_top_k = self.leaders.read(
                collect_distinct_days(candidates), before=batch_id
            )
            combined = recommend_profiles(candidates, self.k).unionByName(
                previous_top_k
            )
            candidates = last_per_key(combined, self.popularity.key, ["n_pins"])
        self.leaders.upsert(recommend_profiles(candidates, self.k), batch_id)

    def read(self) -> DataFrame:
        return self.leaders.read().select(
            "window_start", "rank", "profile_id", "n_pins", "max_followers"
        )


class ClosedPopularityWindows(AggregatingJob):
    """Emits each window's popularity once, when the watermark passes the end of the window.

    Later messages are dropped and the window's state is evicted, so emitted rows are final.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        window: str = "1 day",
        watermark: str = "1 hour",
    ):
        super().__init__(spark, folder)
        self.window = window
        self.watermark = watermark
        self.closed = self._append_table("closed", POPULARITY_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        posts = extract_posts_with_followers(stream)
        return profile_popularity(
            posts, window=self.window, watermark=self.watermark, followers="followers"
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.closed.append(batch, batch_id)

    def read(self) -> DataFrame:
        return self.closed.read()


class ProfileStates(AggregatingJob):
    """Maintains one row per profile with its post count, latest follower count and account details.

    State grows with the number of profiles rather than over time, so it uses Spark's state store.
    """

    output_mode = "update"

    def __init__(self, accounts: DataFrame, folder: str | None = None):
        super().__init__(accounts.sparkSession, folder)
        self.accounts = accounts
        self.states = self._keyed_table(
            "states",
            """profile_id bigint, handle string, country string, n_pins bigint,
            first_seen timestamp, last_seen timestamp, followers bigint""",
            "profile_id",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        follower_snapshot = F.when(
            F.isnotnull("followers"),
            F.struct("timestamp", *MESSAGE_POSITION_COLUMNS, "followers"),
        )
        return (
            extract_posts_with_followers(stream)
            .groupBy("profile_id")
            .agg(
                F.count("*").alias("n_pins"),
                F.min("timestamp").alias("first_seen"),
                F.max("timestamp").alias("last_seen"),
                F.max(follower_snapshot)["followers"].alias("followers"),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.states.upsert(
            left_join_stored(batch, self.accounts, "profile_id"), batch_id
        )

    def read(self) -> DataFrame:
        return self.states.read()


def stream_profile_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return each profile's daily popularity."""
    return DailyPopularity(spark).run(stream_all_messages(spark, data_dir))


def stream_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return the top ten recommended profiles per day."""
    return DailyRecommendations(spark).run(stream_all_messages(spark, data_dir))


def stream_closed_popularity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily popularity for days that ended at least an hour before the topic's latest post.

    A post is dropped if its partition has already delivered one timestamped at least an hour after
    the end of the post's day.
    """
    posts = read_table(spark, data_dir, "pin_messages").filter(
        F.isnotnull("profile_id")
    )
    return replay_in_order(
        ClosedPopularityWindows(spark), posts, period=DAY, delay=HOUR
    )


def stream_profile_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the whole topic and return each profile's latest state for the recommender."""
    accounts = read_table(spark, data_dir, "user_profiles")
    return ProfileStates(accounts).run(stream_all_messages(spark, data_dir))
