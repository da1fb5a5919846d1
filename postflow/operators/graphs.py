"""Iterative graph algorithms using joins and aggregations. Each iteration is staged to a table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.operators.skew import HotKeys
from postflow.workspace import cached, staged, temporary_tables

EDGES_PER_TASK = 50_000


def _teleport_terms(remaining_mass: list[float]) -> list[float]:
    """Return the initial score and each iteration's per-node teleport term, so scores sum to 1.

    ``remaining_mass[k]`` is the total mass left after propagating one unit per node for ``k`` steps.
    """
    terms = []
    for _ in remaining_mass:
        propagated_mass = sum(
            term * mass for term, mass in zip(reversed(terms), remaining_mass[1:])
        )
        terms.append((1 - propagated_mass) / remaining_mass[0])
    return terms


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, hot_keys: HotKeys, damping: float
) -> DataFrame:
    """Compute each edge's damped transition probability as ``share``.

    The result is pre-partitioned by join key, with hot source keys salted, so that each iteration
    shuffles only the rank mass.
    """
    transitions = hot_keys.join(
        edges, nodes.selectExpr("node AS source", "sent")
    ).select("source", "target", (damping * F.expr("weight / sent")).alias("share"))
    max_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = min(max_partitions, 1 + edges.count() // EDGES_PER_TASK)
    join_keys = hot_keys.join_columns
    return (
        hot_keys.spread(transitions)
        .repartition(n_partitions, *join_keys)
        .sortWithinPartitions(*join_keys)
    )


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Run PageRank on distinct ``source, target, weight`` edges; return ``node, score, in_degree``.

    Mass lost to damping and dangling nodes is redistributed uniformly, so a score is a sum of
    teleport terms, each propagated for the remaining iterations. This propagates one unit of mass
    per node and weights the steps at the end. The result equals standard power iteration, but each
    step needs only one join and one aggregation, with no global sum.
    """
    with temporary_tables(edges.sparkSession) as stage:
        edges = stage(edges)
        endpoints = edges.selectExpr(
            "stack(2, source, weight, 0, target, 0L, 1) AS (node, sent, got)"
        )
        nodes = stage(
            endpoints.groupBy("node").agg(
                F.sum("sent").alias("sent"), F.sum("got").alias("in_degree")
            )
        )
        if nodes.isEmpty():
            return staged(nodes.selectExpr("node", "0D AS score", "in_degree"))

        hot_keys = HotKeys.find(edges, "source")
        steps = [nodes.selectExpr("node", "1D AS amount")]
        with cached(_build_transitions(edges, nodes, hot_keys, damping)) as transitions:
            for _ in range(iterations):
                source_mass = hot_keys.replicate(
                    steps[-1].withColumnRenamed("node", "source")
                )
                contributions = transitions.join(
                    source_mass, hot_keys.join_columns
                ).groupBy(F.expr("target AS node"))
                steps.append(
                    stage(contributions.agg(F.expr("sum(amount * share) AS amount")))
                )

        indexed_steps = (
            df.withColumn("step", F.lit(step)) for step, df in enumerate(steps)
        )
        node_mass = reduce(DataFrame.union, indexed_steps)
        totals = dict(node_mass.groupBy("step").sum("amount").collect())
        teleport_terms = _teleport_terms(
            [totals.get(step, 0.0) for step in range(iterations + 1)]
        )
        score = F.sum(
            F.lit(teleport_terms[::-1])[F.col("step")] * F.col("amount")
        ).alias("score")
        scores = node_mass.groupBy("node").agg(score).join(nodes, "node")
        return staged(scores.select("node", "score", "in_degree"))


def _canonicalize_edges(pairs: DataFrame) -> DataFrame:
    """Return distinct undirected edges as ``a, b``, excluding self-loops."""
    src_col, dst_col = pairs.columns
    edges = pairs.select(
        F.least(src_col, dst_col).alias("a"), F.greatest(src_col, dst_col).alias("b")
    )
    return edges.filter("a != b").distinct()


def _choose_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, root, degree``, where the root is the node or neighbour with the lowest hash."""
    hash_exprs = (
        f"struct(xxhash64({seed}, {endpoint}) AS draw, {endpoint} AS id)"
        for endpoint in ("node", "neighbour")
    )
    return (
        edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
        .groupBy("node")
        .agg(
            F.min(F.least(*map(F.expr, hash_exprs)))["id"].alias("root"),
            F.count("*").alias("degree"),
        )
    )


def _relabel(df: DataFrame, hot_keys: HotKeys, roots: DataFrame) -> DataFrame:
    """Replace each node in ``hot_keys.column`` with its root, if it has one."""
    labels = roots.selectExpr(f"node AS {hot_keys.column}", "root AS _label")
    relabelled = hot_keys.join(df, labels, "left").withColumn(
        hot_keys.column, F.coalesce("_label", hot_keys.column)
    )
    return relabelled.select(*df.columns)


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, omitting nodes with only self-loops.

    The component ID is its smallest node. Uses randomised contraction (Bögeholz, Brand and Todor,
    2020), which merges each node into a random root from its neighbourhood. Each iteration shrinks
    any graph, including long chains, by a constant factor, so the iteration count is logarithmic.
    """
    with temporary_tables(pairs.sparkSession) as stage:
        edges, steps = stage(_canonicalize_edges(pairs)), []
        while not (steps and edges.isEmpty()):
            step_roots = stage(_choose_roots(edges, seed=len(steps)))
            hot_keys = HotKeys.from_counts(step_roots, "node", "degree")
            steps.append((step_roots, hot_keys))
            edges = stage(
                _canonicalize_edges(
                    _relabel(
                        _relabel(edges, hot_keys.on("a"), step_roots),
                        hot_keys.on("b"),
                        step_roots,
                    )
                )
            )

        roots, _ = steps.pop()
        for step_roots, hot_keys in reversed(steps):
            roots = _relabel(step_roots, hot_keys.on("root"), roots)
        roots = stage(roots)
        component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
        return staged(
            HotKeys.find(roots, "root")
            .join(roots, component_ids)
            .select("node", "component")
        )
