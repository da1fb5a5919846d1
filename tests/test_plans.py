"""Test the physical plan properties that the jobs rely on to scale."""

import re

import pytest

from postflow.operators.cleaning import clean_batch, clean_stream
from postflow.queries import QUERIES
from postflow.sources.dataset import read_table


def get_formatted_plan(df) -> str:
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize(
    ("step", "table"),
    [(clean_batch, "pin_events"), (clean_stream, "pin_messages")],
)
def test_row_level_steps_avoid_shuffles_and_python_udfs(
    spark, awkward_dir, step, table
):
    assert not re.search(
        "Exchange|Python",
        get_formatted_plan(step(read_table(spark, awkward_dir, table))),
    )


@pytest.mark.parametrize(
    "name",
    [
        "top_category_per_year",
        "top_tags_per_category",
        "trending_tags",
        "rising_profiles",
    ],
)
def test_top_k_queries_apply_partial_limit_before_shuffle(spark, awkward_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_formatted_plan(QUERIES[name](spark, awkward_dir)),
    )


@pytest.mark.parametrize(
    "name", ["category_monthly_trend", "engagement_by_follower_band", "related_tags"]
)
def test_queries_avoid_cartesian_and_nested_loop_joins(spark, awkward_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop", get_formatted_plan(QUERIES[name](spark, awkward_dir))
    )
