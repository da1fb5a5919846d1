"""Test the generic operators against brute-force results, using low thresholds to cover all paths."""

import functools
import itertools
import math
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from postflow.operators import cooccurrence
from postflow.operators.cooccurrence import (
    JACCARD,
    SHARED_WEIGHT,
    Baskets,
    top_k_similar_items,
)
from postflow.operators.graphs import connected_components, page_rank
from postflow.operators.periods import build_validity_periods
from postflow.operators.quantiles import exact_percentiles
from postflow.operators.ranking import preview, rank_categories, with_position
from postflow.operators.running import with_preceding
from postflow.operators.shortlists import top_k_unseen_profiles
from postflow.operators.skew import MIN_SALTS, SALT, HotKeys, join_on_compound_key
from postflow.plans.tags import related_tags
from postflow.session import task_per_file
from postflow.workspace import staged
from tests.building import parse_utc, make_event, make_df, write_dataset
from tests.comparing import assert_results_equal, rows


@pytest.fixture
def rng():
    return random.Random(3)


def test_chunked_running_aggregates_match_window_functions(spark, rng):
    data = [
        (rng.choice([1, 1, 2, None]), i, rng.choice([None, *range(9)]))
        for i in range(200)
    ]
    df = make_df(spark, data, "key bigint, place bigint, value bigint")
    agg_funcs = {"total": F.sum, "least": F.min, "most": F.max}
    window = (
        Window.partitionBy("key")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_df = with_preceding(
        df,
        ["key"],
        F.floor(F.col("place") / 7),
        ["place"],
        **{name: (agg_func, F.col("value")) for name, agg_func in agg_funcs.items()},
    )
    assert_results_equal(
        result_df,
        df.withColumns({n: f("value").over(window) for n, f in agg_funcs.items()}),
    )


def test_with_position_matches_row_number_across_partitions(spark, rng):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    data = [(rng.choice("aab"), rng.randint(0, 3), i) for i in range(300)]
    df = make_df(session, data, "key string, score bigint, id bigint")
    order_by = [F.desc("score"), "id"]
    position = (
        F.row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint")
    )
    assert_results_equal(
        with_position(df, ["key"], order_by), df.withColumn("position", position)
    )


def test_rank_categories_balances_partitions_for_skewed_year(spark):
    def stage_and_record_sizes(partitioned_df):
        staged_df = staged(partitioned_df)
        partition_sizes.extend(
            row["count"] for row in staged_df.groupBy("_slice").count().collect()
        )
        return staged_df

    session, partition_sizes = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_rows = [(2024, f"c{i}", i % 5) for i in range(4000)]
    other_rows = [(2025, "b", 2), (2025, "", 2), (2025, "z", 3), (None, "a", 1)]
    totals_df = make_df(
        session, skewed_rows + other_rows, "year bigint, category string, n_pins bigint"
    )
    ranks = {
        row[:2]: row.rank
        for row in rank_categories(totals_df, stage_and_record_sizes).collect()
    }
    sorted_rows = sorted(skewed_rows, key=lambda row: (-row[2], row[1]))
    assert [ranks[row[:2]] for row in sorted_rows] == list(range(1, 4001))
    assert [ranks[row[:2]] for row in other_rows] == [3, 2, 1, 1]
    assert max(partition_sizes) < 1000


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, rng, small_keys_are_hot, how):
    fact_rows = [(rng.choice([0, None, rng.randint(1, 99)]), i) for i in range(300)]
    fact_df = make_df(spark, fact_rows, "key bigint, id bigint")
    lookup_df = make_df(
        spark,
        [(key, i) for key in [None, *range(50)] for i in (1, 2)],
        "key bigint, n bigint",
    )
    hot_keys = HotKeys.find(fact_df, "key")
    assert set(hot_keys.values) >= {0, None}
    assert_results_equal(
        hot_keys.join(fact_df, lookup_df, how), fact_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_compound_key_join_matches_regular_join(spark, rng, small_keys_are_hot, how):
    fact_rows = [
        (rng.choice("ab"), rng.choice([0, None, rng.randint(1, 99)]), i)
        for i in range(300)
    ]
    fact_df = make_df(spark, fact_rows, "list string, place bigint, id bigint")
    fact_df = fact_df.withColumn("place", F.col("place").cast("int"))
    lookup_rows = [
        (name, position, 1) for name in ("a", None) for position in [None, *range(50)]
    ]
    lookup_df = make_df(spark, lookup_rows, "list string, place bigint, n bigint")
    join_keys = ["list", "place"]
    assert_results_equal(
        join_on_compound_key(fact_df, lookup_df, join_keys, how),
        fact_df.join(lookup_df, join_keys, how),
    )


def test_hot_key_is_detected_and_salted_evenly(spark):
    skewed_df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    hot_keys = HotKeys.find(skewed_df, "key")
    max_group_size = (
        hot_keys.spread(skewed_df)
        .groupBy("key", SALT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert hot_keys.values == (-1,)
    assert max_group_size < 2 * 30_000 / hot_keys.salts


def test_percentiles_are_exact(spark, rng):
    groups = {
        "one": [5],
        "ties": [rng.choice([0, 1, 1000]) for _ in range(101)],
        "narrow": [10**12 + rng.randint(0, 500) for _ in range(200)],
        "wide": [
            -(2**63),
            2**63 - 1,
            *(rng.randint(-(10**i), 10**i) for i in range(19)),
        ],
    }
    df = make_df(
        spark,
        [(k, v) for k, values in groups.items() for v in values],
        "k string, v bigint",
    )
    percentiles = {"a": 1, "b": 50, "c": 99, "d": 100}
    assert rows(exact_percentiles(df, "k", "v", percentiles)) == [
        (
            key,
            *(
                sorted(values)[math.ceil(len(values) * p / 100) - 1]
                for p in percentiles.values()
            ),
        )
        for key, values in sorted(groups.items())
    ]


def test_validity_periods_merge_across_chunks_and_split_on_value_change(spark, rng):
    values = [
        value
        for _ in range(40)
        for value in [rng.randint(1, 2)] * rng.choice([1, 1, 2, 15])
    ]
    readings = [
        (1, parse_utc("2024-01-01") + timedelta(minutes=10 * i), v)
        for i, v in enumerate(values)
    ]
    runs = [
        list(run)
        for _, run in itertools.groupby(readings, key=lambda reading: reading[2])
    ]
    end_times = [run[0][1] for run in runs[1:]] + [None]
    periods_df = build_validity_periods(
        make_df(spark, readings, "k bigint, t timestamp, v bigint"), "k", "t", "v"
    )
    assert Counter(rows(periods_df)) == Counter(
        (1, run[0][1], end_time, run[0][2], len(run))
        for run, end_time in zip(runs, end_times)
    )


def brute_force_partners(baskets, score_func, k, min_shared):
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.permutations(basket, 2)
    )
    top_partners = Counter()
    for item in item_counts:
        partners = [
            other for other in item_counts if pair_counts[item, other] >= min_shared
        ]
        partners.sort(
            key=lambda p: (
                -score_func(pair_counts[item, p], item_counts[item], item_counts[p]),
                p,
            )
        )
        top_partners.update(
            (item, rank, p, pair_counts[item, p])
            for rank, p in enumerate(partners[:k], 1)
        )
    return top_partners


@pytest.mark.parametrize("n_large", [1, 4, 9])
@pytest.mark.parametrize("source", ["arrays", "rows"])
def test_similar_items_match_brute_force_for_mixed_basket_sizes(
    spark, rng, small_keys_are_hot, source, n_large
):
    large_baskets = [rng.sample(range(60), rng.randint(6, 50)) for _ in range(n_large)]
    raw_baskets = [
        rng.sample(range(30), rng.randint(0, 4)) for _ in range(80)
    ] + large_baskets
    if source == "arrays":
        raw_baskets = [
            list(map(str, basket)) for basket in raw_baskets + large_baskets[:1]
        ]
        df = make_df(spark, [(basket,) for basket in raw_baskets], "tags array<string>")
        baskets = Baskets.of_arrays(df, F.col("tags"), 4)
        similarity = SHARED_WEIGHT
        expected = brute_force_partners(raw_baskets, lambda shared, a, b: shared, 3, 2)
    else:
        view_rows = [
            (i, item) for i, basket in enumerate(raw_baskets) for item in basket * 2
        ]
        df = make_df(spark, view_rows, "viewer bigint, profile bigint")
        baskets = Baskets.of_rows(df, "viewer", "profile", 4)
        similarity = JACCARD
        expected = brute_force_partners(
            raw_baskets, lambda shared, a, b: shared / (a + b - shared), 3, 2
        )
    result_df = top_k_similar_items(baskets, similarity, k=3, min_shared=2)
    assert (
        Counter(rows(result_df.select("item", "rank", "partner", "shared"))) == expected
    )


@pytest.mark.parametrize(("n_viewers", "n_profiles"), [(3, 50_000), (50, 10_000)])
def test_crawlers_viewing_all_profiles_do_not_cause_pair_explosion(
    spark, n_viewers, n_profiles
):
    views_df = spark.range(n_viewers * n_profiles).selectExpr(
        f"id % {n_viewers} AS viewer", f"id div {n_viewers} AS profile"
    )
    result_df = top_k_similar_items(
        Baskets.of_rows(views_df, "viewer", "profile"), JACCARD, 2, 2
    )
    assert dict(rows(result_df.groupBy("partner").count())) == {
        0: n_profiles - 1,
        1: n_profiles - 1,
        2: 2,
    }


def test_crawler_overlapping_active_viewers_does_not_cause_pair_explosion(
    spark, rng, monkeypatch
):
    staged_row_counts = []

    def stage_and_count(df):
        staged_df = staged(df)
        staged_row_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(cooccurrence, "staged", stage_and_count)
    raw_baskets = [range(400), *(rng.sample(range(400), 8) for _ in range(100))]
    view_rows = [
        (viewer, profile)
        for viewer, basket in enumerate(raw_baskets)
        for profile in basket
    ]
    views_df = make_df(spark, view_rows, "viewer bigint, profile bigint")
    result_df = top_k_similar_items(
        Baskets.of_rows(views_df, "viewer", "profile", 4), JACCARD, 3, 2
    )
    expected = brute_force_partners(
        raw_baskets, lambda shared, a, b: shared / (a + b - shared), 3, 2
    )
    assert (
        Counter(rows(result_df.select("item", "rank", "partner", "shared"))) == expected
    )
    assert max(staged_row_counts) < 100 * 8**2


def test_task_count_scales_with_pair_count(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 1000)
    original_conf = spark.conf.getAll
    # Each group of ten profiles is seen by two viewers, giving 20,000 ordered pairs in total.
    views_df = spark.range(2000).selectExpr(
        "id div 10 AS viewer", "id % 1000 AS profile"
    )
    result_df = top_k_similar_items(
        Baskets.of_rows(views_df, "viewer", "profile"), JACCARD, 9, 2
    )
    assert rows(result_df.groupBy("shared", "score").count()) == [(2, 1.0, 9000)]
    assert len(result_df.inputFiles()) >= 20
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("n_large", [1, 3])
def test_few_large_baskets_add_no_basket_or_pair_shuffle(
    spark, rng, monkeypatch, n_large
):
    plans, staged_dfs = [], []

    def stage_and_record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    monkeypatch.setattr(cooccurrence, "staged", stage_and_record_plan)
    tags = [str(i) for i in range(40)]
    raw_baskets = [rng.sample(tags, 3) for _ in range(30)]
    raw_baskets += [rng.sample(tags, 10) for _ in range(n_large)] * 2
    tags_df = make_df(
        spark, [(basket,) for basket in raw_baskets], "tags array<string>"
    )
    result_df = top_k_similar_items(
        Baskets.of_arrays(tags_df, F.col("tags"), 4), SHARED_WEIGHT, 3, 2
    )
    expected = brute_force_partners(raw_baskets, lambda shared, a, b: shared, 3, 2)
    assert (
        Counter(rows(result_df.select("item", "rank", "partner", "shared"))) == expected
    )
    assert not any("REPARTITION" in plan for plan in plans)
    incomplete_pair_dfs = [
        df.filter("kind != ''") for df in staged_dfs if "partner_kind" in df.columns
    ]
    assert incomplete_pair_dfs and all(df.isEmpty() for df in incomplete_pair_dfs)


def test_small_basket_partitions_are_balanced_by_pair_count(spark, monkeypatch):
    monkeypatch.setattr(cooccurrence, "PAIRS_PER_TASK", 5000)
    # Skew the input by putting all the longer arrays first.
    tags_df = spark.range(4000).selectExpr(
        "sequence(id, id + if(id < 1000, 9, 1)) AS tags"
    )
    small_baskets_df = Baskets.of_arrays(tags_df, F.col("tags")).small
    with task_per_file(spark):
        pair_counts = rows(
            small_baskets_df.groupBy(F.spark_partition_id()).agg(
                F.sum(F.size("items") ** 2)
            )
        )
    assert (
        len(pair_counts) >= 23 and max(n_pairs for _, n_pairs in pair_counts) < 2 * 5000
    )


@pytest.mark.parametrize(
    ("tag_lists", "expected"),
    [
        ([], []),
        ([None, "", " , ,"], []),
        (
            [None, "", "a,b", "a,b", " B,a,A,", "a", "c"],
            [("a", 1, "b", 3, 0.75, 1.25), ("b", 1, "a", 3, 1.0, 1.25)],
        ),
    ],
)
def test_related_tags_skips_empty_lists_and_counts_duplicate_lists(
    spark, tmp_path, tag_lists, expected
):
    data_dir = write_dataset(
        tmp_path, pin_events=[make_event(1, tag_list=tags) for tags in tag_lists]
    )
    assert sorted(rows(related_tags(spark, data_dir))) == expected


def test_top_k_unseen_profiles_excludes_any_number_of_seen_profiles(
    spark, small_keys_are_hot
):
    candidates_df = spark.range(5000).selectExpr("'long' AS list", "id AS profile_id")
    candidates_df = candidates_df.union(
        make_df(spark, [("short", 1), ("short", 7)], "list string, profile_id bigint")
    )
    viewer_lists = [(1, "long"), (1, "short"), (-1, "long"), (2, "none")]
    seen_rows = [(-1, profile) for profile in range(5000) if profile not in (17, 4500)]
    result_df = top_k_unseen_profiles(
        candidates_df,
        "list",
        ["profile_id"],
        make_df(spark, viewer_lists, "viewer_id bigint, list string"),
        make_df(
            spark,
            [*seen_rows, (1, 2), (1, 2), (1, None), (None, 0)],
            "viewer_id bigint, profile_id bigint",
        ),
        k=3,
    )
    assert rows(result_df.select("viewer_id", "list", "rank", "profile_id")) == [
        (-1, "long", 1, 17),
        (-1, "long", 2, 4500),
        (1, "long", 1, 0),
        (1, "long", 2, 3),
        (1, "long", 3, 4),
        (1, "short", 1, 7),
    ]


def test_top_k_unseen_profiles_replicates_only_hot_entries(
    spark, small_keys_are_hot, monkeypatch
):
    original_replicate = HotKeys.replicate
    added_row_counts = []

    def replicate_and_count(hot_keys, lookup_df):
        replicated_df = original_replicate(hot_keys, lookup_df)
        added_row_counts.append(replicated_df.count() - lookup_df.count())
        return replicated_df

    monkeypatch.setattr(HotKeys, "replicate", replicate_and_count)
    # Ten viewers share the long list (list 0). Profile 0 is on every list and seen by every viewer.
    candidates = [(0, profile) for profile in range(500)] + [
        (n, 0) for n in range(1, 101)
    ]
    viewer_lists = [(-viewer, max(viewer - 10, 0)) for viewer in range(1, 111)]
    result_df = top_k_unseen_profiles(
        make_df(spark, candidates, "list bigint, profile_id bigint"),
        "list",
        ["profile_id"],
        make_df(spark, viewer_lists, "viewer_id bigint, list bigint"),
        make_df(
            spark,
            [(viewer, 0) for viewer, _ in viewer_lists],
            "viewer_id bigint, profile_id bigint",
        ),
        k=2,
    )
    assert Counter(
        rows(result_df.select("viewer_id", "rank", "profile_id"))
    ) == Counter((-viewer, rank, rank) for viewer in range(1, 11) for rank in (1, 2))
    # Only three entries in the long list are hot: the seen profile and the two recommended ones.
    assert sum(added_row_counts) == 3 * (MIN_SALTS - 1)


def test_connected_components_handles_long_chain_star_and_self_loop(
    spark, rng, small_keys_are_hot
):
    chain = rng.sample(range(1500), 1500)
    star = [(5000, leaf) for leaf in range(2000, 2100)]
    edges_df = make_df(
        spark,
        [*itertools.pairwise(chain), *star, *star, (9999, 9999)],
        "x bigint, y bigint",
    )
    expected = dict.fromkeys(chain, 0) | dict.fromkeys([5000, *range(2000, 2100)], 2000)
    assert sorted(rows(connected_components(edges_df))) == sorted(expected.items())


def test_page_rank_matches_reference_power_iteration(spark, rng, small_keys_are_hot):
    edges = {
        (rng.choice([0, rng.randint(0, 9)]), rng.randint(1, 15)): i + 1
        for i in range(50)
    }
    nodes = set(itertools.chain(*edges))
    out_weights = {
        node: sum(w for (source, _), w in edges.items() if source == node)
        for node in nodes
    }

    def update_scores(scores, _):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in edges.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        return next_scores

    expected = functools.reduce(
        update_scores, range(4), dict.fromkeys(nodes, 1 / len(nodes))
    )
    edges_df = make_df(
        spark,
        [(*edge, w) for edge, w in edges.items()],
        "source bigint, target bigint, weight bigint",
    )
    assert dict(rows(page_rank(edges_df, 4).select("node", "score"))) == pytest.approx(
        expected
    )


def test_preview_without_ordering_applies_limit(spark):
    assert preview(spark.range(100)).count() == 20
