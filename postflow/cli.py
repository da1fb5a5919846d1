"""Run the pin feed's jobs and queries from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from postflow.plans.adhoc import serving_views
from postflow.plans.archive_files import clean_json_files
from postflow.plans.erasure import erase_accounts
from postflow.plans.ingest import republish_repaired
from postflow.queries import QUERIES
from postflow.session import build_session
from postflow.sources import serving
from postflow.sources.dataset import read_table, stream_table
from postflow.sources.realtime_table import DatabaseTable, read_realtime_table
from postflow.sources.sinks import await_all
from postflow.sources.topic import (
    FolderTopic,
    KafkaTopic,
    StartingPosition,
    Topic,
    read_topic,
)
from postflow.streaming import (
    consumers,
    live_categories,
    live_profiles,
    paths,
    routing,
    sessions,
)

LIVE_JOBS = {
    "popularity": live_profiles.DailyPopularity,
    "recommendations": live_profiles.DailyRecommendations,
    "closed-popularity": live_profiles.ClosedPopularityWindows,
    "category-ranking": live_categories.YearlyCategoryRanking,
    "category-spikes": live_categories.CategorySpikes,
    "sessions": sessions.PostingSessions,
    "dead-letters": routing.DeadLetterCleaner,
    "drop-retries": routing.RetryDeduplicator,
    "late-messages": routing.LateMessageRouter,
}

_KAFKA_SCHEME = "kafka://"


def _parse_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = _parse_setting(text)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _parse_starting_position(text: str) -> StartingPosition:
    if text in ("earliest", "latest"):
        return text
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def resolve_topic(args: argparse.Namespace) -> Topic:
    """Resolve ``--topic`` to a Kafka topic (``kafka://<servers>/<name>``) or a folder topic."""
    options = dict(args.topic_option)
    if not args.topic.startswith(_KAFKA_SCHEME):
        return FolderTopic(args.topic, options=options)
    servers, _, name = args.topic.removeprefix(_KAFKA_SCHEME).partition("/")
    return KafkaTopic(servers, name, options)


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.printSchema()
        df.show(args.rows)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate posted pins, publish the valid ones and quarantine the rest."""
    requests = stream_table(spark, args.data, "pin_requests")
    await_all(
        *paths.start_ingest(requests, resolve_topic(args), args.folder, args.every)
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish quarantined requests that can be repaired automatically."""
    republish_repaired(spark, args.quarantine, resolve_topic(args))


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the topic into the JSON archive."""
    topic = resolve_topic(args)
    await_all(
        consumers.start_archiver(
            spark, topic, args.archive, args.folder, args.starting, args.every
        )
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean new archive files and load them into the serving table."""
    await_all(
        consumers.start_loader(
            spark, args.archive, args.table, args.folder, args.path, args.every
        )
    )


def _clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean JSON files of raw pin payloads, and show the result or append it to a table."""
    cleaned = clean_json_files(spark, args.pattern, args.counts, args.lines)
    if args.table:
        serving.write_serving_table(
            cleaned, args.table, args.format, **dict(args.option)
        )
    else:
        _write_or_show(cleaned, args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact monthly partitions of the serving table into a few evenly sized files."""
    serving.compact_months(
        spark, args.table, [day.replace(day=1) for day in args.month]
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase accounts from a table if they are missing from the dataset's user profiles."""
    _write_or_show(
        erase_accounts(args.table, read_table(spark, args.data, "user_profiles")), args
    )
    for folder in serving.superseded_folders(spark, args.table):
        print(f"Remove from the table's location: {folder}")


def _realtime(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean the topic's messages and write them to a relational database table."""
    schema = consumers.realtime_schema(spark, args.counts)
    table = DatabaseTable(spark, args.url, args.table, schema, **dict(args.option))
    topic = resolve_topic(args)
    await_all(
        consumers.start_cleaner(
            topic, table, args.folder, args.starting, args.every, args.counts
        )
    )


def _run_live_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its output tables from the topic."""
    job = LIVE_JOBS[args.job](spark, args.folder)
    messages = read_topic(spark, resolve_topic(args), args.starting, job.checkpoint)
    await_all(job.start(messages, args.every))
    _write_or_show(job.read(), args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL against catalog tables, the real-time table and a connector-backed table."""
    views = serving_views(spark, args.data) if args.data else {}
    if args.realtime:
        name, url = args.realtime
        views[name] = read_realtime_table(
            spark, url, name, **dict(args.realtime_option)
        )
    if args.serving:
        serving.attach_serving_table(spark, *args.serving, **dict(args.serving_option))
    _write_or_show(
        serving.adhoc_sql(spark, args.statement, dict(args.parameter), views), args
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query on a dataset."""
    _write_or_show(QUERIES[args.name](spark, args.data), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and its subcommands."""
    key_value_kwargs = {"action": "append", "default": [], "metavar": "NAME=VALUE"}
    output_args, stream_args, topic_args, start_args, clean_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    output_args.add_argument(
        "--output", help="write the whole result to this new Parquet folder instead"
    )
    stream_args.add_argument(
        "--folder", required=True, help="where the job keeps its progress"
    )
    stream_args.add_argument(
        "--every", help='keep running, with a batch every "10 seconds", say'
    )
    topic_args.add_argument(
        "--topic", required=True, help="kafka://<servers>/<name>, or a folder"
    )
    topic_args.add_argument(
        "--topic-option",
        type=_parse_setting,
        help="for the topic's source",
        **key_value_kwargs,
    )
    start_args.add_argument(
        "--starting",
        type=_parse_starting_position,
        default="latest",
        help="earliest, latest or an ISO time",
    )
    clean_args.add_argument(
        "--counts", choices=["textual", "scaled"], default="textual"
    )
    clean_args.add_argument(
        "--option",
        type=_parse_setting,
        help="for the table's connector",
        **key_value_kwargs,
    )

    parser = argparse.ArgumentParser(prog="postflow", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the ready-made queries.")

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    add_command("ingest", _ingest, topic_args, stream_args).add_argument(
        "--data", required=True
    )
    add_command("repair", _repair, topic_args).add_argument(
        "--quarantine", required=True
    )
    add_command("archive", _archive, topic_args, start_args, stream_args).add_argument(
        "--archive", required=True
    )
    add_command(
        "live", _run_live_job, topic_args, start_args, stream_args, output_args
    ).add_argument("job", choices=LIVE_JOBS)

    load = add_command("load", _load, stream_args)
    load.add_argument("--archive", required=True)
    load.add_argument("--table", required=True)
    load.add_argument("--path", help="where a new table keeps its files")

    clean = add_command("clean-files", _clean_files, clean_args, output_args)
    clean.add_argument("pattern", help="such as s3a://bucket/data/*.json")
    clean.add_argument(
        "--lines", action="store_true", help="each line is a pin, not each file"
    )
    clean.add_argument("--table")
    clean.add_argument(
        "--format", default="parquet", help="a file format or a connector"
    )

    compact = add_command("compact", _compact)
    compact.add_argument("--table", required=True)
    compact.add_argument(
        "month", nargs="+", type=date.fromisoformat, help="a date in the month"
    )

    erase = add_command("erase", _erase, output_args)
    erase.add_argument("--table", required=True)
    erase.add_argument(
        "--data", required=True, help="the dataset with the open accounts"
    )

    realtime = add_command(
        "realtime", _realtime, topic_args, start_args, stream_args, clean_args
    )
    realtime.add_argument(
        "--url", required=True, help="such as jdbc:postgresql://host/database"
    )
    realtime.add_argument("--table", required=True)

    sql = add_command("sql", _run_sql, output_args)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameter",
        type=_parse_parameter,
        help="the value of a :NAME marker",
        **key_value_kwargs,
    )
    sql.add_argument(
        "--data", help="a dataset to offer as serving_pins and serving_profiles"
    )
    sql.add_argument(
        "--realtime", type=_parse_setting, metavar="TABLE=URL", help="a real-time table"
    )
    sql.add_argument(
        "--realtime-option",
        type=_parse_setting,
        help="for its database",
        **key_value_kwargs,
    )
    sql.add_argument(
        "--serving",
        type=_parse_setting,
        metavar="TABLE=CONNECTOR",
        help="a serving table",
    )
    sql.add_argument(
        "--serving-option",
        type=_parse_setting,
        help="for its connector",
        **key_value_kwargs,
    )

    query = add_command("query", _run_query, output_args)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("--data", required=True, help="the folder of the dataset")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
