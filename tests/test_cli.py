"""Tests for the command-line interface."""

from pathlib import Path

from postflow.cli import build_parser, main, resolve_topic
from postflow.queries import QUERIES
from postflow.sources.topic import KafkaTopic
from postflow.workspace import generate_unique_name
from tests.building import parse_utc, make_payload, write_dataset
from tests.comparing import assert_matches_sql_definition, rows


def run(command, *args, **options):
    main([command, *args, *(f"--{name}={value}" for name, value in options.items())])


def test_list_command_prints_every_query(capsys):
    run("list")
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)


def test_every_query_is_documented():
    documentation = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        "utf-8"
    )
    for name, query in QUERIES.items():
        assert f"**`{name}`** in `{query.__module__}`" in documentation


def test_query_command_writes_parquet_output(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "result")
    run("query", "top_category_per_year", data=awkward_dir, output=output_dir)
    assert_matches_sql_definition(
        spark.read.parquet(output_dir), "top_category_per_year", awkward_dir
    )


def test_batch_and_streaming_pipelines_end_to_end(spark, tmp_path, capsys):
    requests = [
        (1, parse_utc("2025-01-01"), 42, make_payload().decode()),
        (2, parse_utc("2025-01-01"), 43, "{"),
    ]
    data_dir = write_dataset(tmp_path / "data", pin_requests=requests)
    topic = tmp_path / "topic"
    archive = tmp_path / "archive"
    table = generate_unique_name("serving")
    url = f"jdbc:derby:{tmp_path / 'database'};create=true"
    consumer_options = {"topic": topic, "starting": "2025-01-01T00:00"}

    run("ingest", data=data_dir, topic=topic, folder=tmp_path / "ingest")
    run("archive", archive=archive, folder=tmp_path / "archiver", **consumer_options)
    run("load", archive=archive, table=table, folder=tmp_path / "loader")
    run(
        "sql",
        f"SELECT title FROM {table} WHERE follower_count > :least",
        parameter="least=9999",
    )
    assert "Rye bread" in capsys.readouterr().out

    run(
        "realtime",
        url=url,
        table="pins",
        folder=tmp_path / "cleaner",
        **consumer_options,
    )
    assert rows(spark.read.jdbc(url, "pins").select("profile_id")) == [(42,)]
    run("sql", "SELECT tag_list[1] FROM pins", realtime=f"pins={url}")
    assert " rye|" in capsys.readouterr().out
    run("live", "recommendations", folder=tmp_path / "live", **consumer_options)
    assert " 42|" in capsys.readouterr().out


def test_clean_files_command_writes_table(spark, tmp_path):
    (tmp_path / "data_1.json").write_bytes(make_payload(follower_count="1.5k"))
    table = generate_unique_name("serving")
    run("clean-files", str(tmp_path / "*.json"), table=table, counts="scaled")
    assert rows(spark.table(table).select("follower_count", "tag_list")) == [
        (1500, ["bread", "rye"])
    ]


def test_kafka_url_resolves_to_kafka_topic():
    # The broker addresses are placeholders.
    arguments = (
        "live sessions --folder f --topic kafka://a:1,b:2/pins --topic-option x=y=z"
    )
    topic = resolve_topic(build_parser().parse_args(arguments.split()))
    assert topic == KafkaTopic("a:1,b:2", "pins", {"x": "y=z"})
