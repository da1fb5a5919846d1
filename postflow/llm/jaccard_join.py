"""Exact n-gram Jaccard similarity self-join using count-vector R-trees.

1. Represent each document as a point: its shingle counts per hash bucket. Identical shingle sets
   are linked immediately and deduplicated to a single point.
2. A corpus-wide tree would not fit on one machine, so assign the points to cells (blocks) by their
   rarest shingles. Any pair that meets the threshold shares a cell.
3. Index the cells in R-trees and keep the pairs whose overlap bound reaches the threshold.
   Large cells are split into tiles.
4. Verify the candidate pairs against their texts.

A near-duplicate cluster has quadratically many links, but only a few are needed to determine the
connected components. To find them, the first sweep probes the trees with only one pivot per cell.
Later sweeps skip pairs that are already connected, and the last checks all remaining pairs from
different components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.columns import index_range
from postflow.llm.components import link_components
from postflow.llm.rtree import BoundingBoxes, RTree
from postflow.llm.shingles import N_GROUPS, compute_set_signatures, thresholded_jaccard
from postflow.operators import skew
from postflow.operators.skew import HotKeys, broadcast_if_small
from postflow.session import setting
from postflow.workspace import staged, temporary_tables

SHINGLE_WORDS = 5
THRESHOLD = 0.8

TILE_POINTS = 2048
POINTS_PER_TREE = 20_000

# The join holds several broadcasts in memory at once, so each is limited to a few megabytes.
MAX_BROADCAST_ROWS = 100_000

# Each sweep fully resolves the cells with at most this many points outside their largest component.
_SWEEP_BUDGETS = (1, 64, math.inf)

# Every step stages its output, after which its shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _find_unresolved_cells(points: DataFrame, allowance: float) -> DataFrame:
    """Find the cells that contain multiple components and choose their probes for this sweep.

    If the sweep ``finishes`` a cell, every point outside its ``largest`` component is a probe.
    Otherwise the only probe is its ``pivot``: the point with the highest ``reach / size`` ratio.
    """
    pivot_priority = F.struct(F.col("reach") / F.col("size"), "doc_id")
    component_stats = points.groupBy("cell", "component").agg(
        F.count("*").alias("n"), F.max(pivot_priority).alias("best")
    )
    cells = component_stats.groupBy("cell").agg(
        F.sum("n").alias("n"),
        (F.sum("n") - F.max("n")).alias("n_outside"),
        F.max(F.struct("n", "component"))["component"].alias("largest"),
        F.max("best")["doc_id"].alias("pivot"),
    )
    within_budget = F.col("n_outside") <= allowance
    return cells.filter("n_outside > 0").withColumns(
        {
            "finishes": within_budget,
            "n_rows": F.ceil(F.col("n") / TILE_POINTS),
            "n_columns": F.when(
                within_budget, F.ceil(F.col("n_outside") / TILE_POINTS)
            ).otherwise(1),
        }
    )


def _tile_assignments() -> Column:
    """Assign each point to a row of tiles for indexing and, if it is a probe, to a column of tiles."""
    row, column = (
        F.pmod(F.xxhash64("doc_id"), n).cast("int") for n in ("n_rows", "n_columns")
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        tile = F.xxhash64("cell", row, column)
        return F.struct(tile.alias("tile"), F.lit(is_probe).alias("probes"))

    n_probed_tiles = F.expr(
        "if(if(finishes, component != largest, doc_id = pivot), n_rows, 0)"
    )
    return F.concat(
        F.transform(
            index_range(F.col("n_columns").cast("int")),
            lambda i: assign_tile(row, i, False),
        ),
        F.transform(
            index_range(n_probed_tiles.cast("int")),
            lambda i: assign_tile(i, column, True),
        ),
    )


@dataclass(frozen=True)
class _StagedTable:
    """A staged table with its row count and the sum (``total``) and maximum (``most``) of ``n``."""

    rows: DataFrame
    n_rows: int
    total: int
    most: int

    def hot_keys(self, column: str) -> HotKeys:
        """Return the values of ``column`` whose count ``n`` is high enough to need a salted join."""
        if self.most < skew.HOT_KEY_ROWS:
            return HotKeys(column, values=(), salts=1)
        return HotKeys.from_counts(self.rows, column, "n")

    def broadcast_if_small(self) -> DataFrame:
        return (
            F.broadcast(self.rows) if self.n_rows <= MAX_BROADCAST_ROWS else self.rows
        )

    def joined_to(self, df: DataFrame, key: str) -> DataFrame:
        """Inner join with ``df``, salting hot keys. ``n`` must hold its row count per join key."""
        return self.hot_keys(key).join(df, self.broadcast_if_small().drop("n"))


@dataclass(frozen=True)
class _JaccardJoin:
    """The steps of a single Jaccard self-join. ``stage`` materializes intermediate tables."""

    texts: DataFrame
    n: int
    threshold: Fraction
    stage: Callable[[DataFrame], DataFrame]

    def write(self, rows: DataFrame) -> _StagedTable:
        """Stage a table and compute its statistics. Without an ``n`` column, each row counts as 1."""
        staged_df = self.stage(rows)
        n = F.col("n") if "n" in rows.columns else F.lit(1)
        stats = staged_df.agg(F.count("*"), F.sum(n), F.max(n)).first()
        return _StagedTable(staged_df, *(stat or 0 for stat in stats))

    def copies_and_sets(self, signatures: DataFrame) -> tuple[_StagedTable, DataFrame]:
        """Return ``doc_id, digest, original`` for sets that duplicate a lower id's, and all sets.

        Both outputs are deduplicated, since identical rows would otherwise all land in one task.
        """
        shingle_sets = signatures.filter("size > 0 AND doc_id IS NOT NULL")
        groups = shingle_sets.groupBy("digest").agg(
            F.min("doc_id").alias("original"), F.count("*").alias("n")
        )
        duplicate_groups = self.write(groups.filter("n > 1"))
        members = duplicate_groups.joined_to(
            shingle_sets.select("doc_id", "digest"), "digest"
        )
        duplicates = self.write(members.filter("doc_id != original").distinct())
        # Only deduplicate the wide signature rows if the counts show that there are duplicate rows.
        if duplicate_groups.total > duplicate_groups.n_rows + duplicates.n_rows:
            shingle_sets = self.stage(shingle_sets.dropDuplicates(["doc_id", "digest"]))
        return duplicates, shingle_sets

    def cell_members(
        self, shingle_sets: DataFrame, duplicates: _StagedTable
    ) -> DataFrame:
        """Return ``cell, doc_id, size, reach, component`` for distinct sets sharing a prefix shingle.

        The overlap of two sets is bounded by the shingles remaining in either one from their first
        common shingle onward. This positional filter caps the size of a matching set at ``reach``.
        The smaller set of a pair must have ``reach >= size``. Near-duplicates share many shingles,
        so cells with the same minimum and maximum ``doc_id`` are merged, which can only add
        candidates. Each set starts in its own component.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        shingle_sets = shingle_sets.join(
            duplicates.broadcast_if_small(), ["doc_id", "digest"], "anti"
        )
        postings = shingle_sets.select(
            "doc_id", "size", F.posexplode("prefix").alias("rank", "shingle")
        )
        max_match_size = F.expr(
            f"(size - rank) * {numerator + denominator} div {numerator} - size"
        )
        shared_shingles = self.write(
            postings.groupBy("shingle")
            .agg(
                F.count("*").alias("n"),
                F.xxhash64(F.min("doc_id"), F.max("doc_id")).alias("cell"),
                F.bool_or(max_match_size >= F.col("size")).alias("has_lesser_set"),
            )
            .filter("n > 1 AND has_lesser_set")
        )
        # Even a small corpus has too many shared shingles to be worth broadcasting.
        joined = shared_shingles.hot_keys("shingle").join(
            postings, shared_shingles.rows.select("shingle", "cell")
        )
        members = joined.groupBy("cell", "doc_id", "size").agg(
            F.max(max_match_size).alias("reach")
        )
        return self.stage(members).withColumn("component", F.col("doc_id"))

    def candidates(
        self, points: DataFrame, shingle_sets: DataFrame, n_points: int
    ) -> _StagedTable:
        """Return the distinct candidate pairs ``a < b`` found by searching the R-trees."""
        threshold = self.threshold

        def search_tree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            doc_ids = table["doc_id"].to_numpy()
            is_probe = table["probes"].to_numpy()
            boxes = BoundingBoxes.of_points(
                np.frombuffer(b"".join(table["counts"].to_pylist()), "u1").reshape(
                    -1, N_GROUPS
                ),
                *(
                    table[name].to_numpy()
                    for name in ("size", "reach", "tile", "component")
                ),
            )
            probe_ids = doc_ids[is_probe]
            point_ids = doc_ids[~is_probe]
            for probe, point in RTree(boxes.take(~is_probe)).search(
                boxes.take(is_probe), threshold
            ):
                endpoints = probe_ids[probe], point_ids[point]
                yield pa.record_batch(
                    {"a": np.minimum(*endpoints), "b": np.maximum(*endpoints)}
                )

        parallelism = points.sparkSession.sparkContext.defaultParallelism
        n_trees = max(parallelism, n_points // POINTS_PER_TREE)
        points_with_counts = points.join(
            shingle_sets.select("doc_id", "size", "counts"), ["doc_id", "size"]
        )
        # Small cells share trees, while each tile of a large cell gets its own.
        tree_id = F.expr(f"if(n_rows > 1, tile, pmod(tile, {n_trees})) AS tree")
        tiled_points = points_with_counts.select(
            "*", F.inline(_tile_assignments())
        ).select(
            tree_id, "tile", "probes", "doc_id", "size", "reach", "component", "counts"
        )
        return self.write(
            tiled_points.groupBy("tree")
            .applyInArrow(search_tree, "a long, b long")
            .distinct()
        )

    def verified(self, candidates: _StagedTable) -> _StagedTable:
        """Return pairs meeting the threshold, with ``similarity``. Shuffles only candidate texts."""
        if not candidates.n_rows:
            return replace(
                candidates, rows=candidates.rows.withColumn("similarity", F.lit(0.0))
            )
        pairs = candidates.rows
        doc_ids = pairs.selectExpr("stack(2, a, b) AS doc_id")
        id_counts = self.write(doc_ids.groupBy("doc_id").agg(F.count("*").alias("n")))
        texts = self.stage(
            self.texts.join(id_counts.broadcast_if_small(), "doc_id", "semi").distinct()
        )
        hot_keys = id_counts.hot_keys("doc_id")
        for side in ("a", "b"):
            pairs = hot_keys.on(side).join(pairs, texts.toDF(side, f"text_{side}"))
        similarity = thresholded_jaccard(
            self.threshold, F.col("text_a"), F.col("text_b"), self.n
        )
        return self.write(
            pairs.select("a", "b", similarity.alias("similarity")).dropna()
        )

    def components(self, signatures: DataFrame) -> DataFrame:
        """Return ``doc_id, component`` for documents with at least one link."""
        duplicates, shingle_sets = self.copies_and_sets(signatures)
        points = self.cell_members(shingle_sets, duplicates)
        components = replace(
            duplicates, rows=duplicates.rows.select("doc_id", "original")
        )

        for sweep, allowance in enumerate(_SWEEP_BUDGETS):
            cells = self.write(_find_unresolved_cells(points, allowance))
            cell_points = cells.joined_to(points, "cell")
            links = self.verified(
                self.candidates(cell_points, shingle_sets, cells.total)
            )
            if links.n_rows or sweep == 0:
                all_links = links.rows.select("a", "b").union(components.rows)
                components = self.write(
                    link_components(all_links, links.n_rows + components.n_rows)
                )
            if cells.rows.filter("NOT finishes").isEmpty():
                break
            remaining_points = cell_points.filter(
                "NOT finishes AND doc_id != pivot"
            ).drop("component")
            points = self.stage(
                _with_component(remaining_points, components.rows).select(
                    points.columns
                )
            )
        return components.rows


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components, "doc_id", "left")
    return joined.withColumn("component", F.coalesce("component", "doc_id"))


@contextmanager
def _open_join(
    docs: DataFrame, n: int, threshold: float
) -> Iterator[tuple[_JaccardJoin, DataFrame]]:
    """Yield a join and its document signatures, removing its temporary tables on exit."""
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    if n < 1 or not 0 < exact_threshold <= 1:
        raise ValueError("n must be positive, and the threshold above 0 and at most 1.")
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    with temporary_tables(spark) as stage, setting(
        spark, _SHUFFLE_CLEANUP_SETTING, "true"
    ):
        yield _JaccardJoin(texts, n, exact_threshold, stage), stage(
            compute_set_signatures(texts, n, exact_threshold)
        )


def similar_pairs(
    docs: DataFrame, n: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Return all links between distinct shingle sets as ``a, b, similarity``, and exact duplicates.

    Documents with identical sets are represented by their minimum id, and the second table lists
    the rest as ``doc_id, original``. See :func:`similarity_components` for link criteria and edge
    cases. Prefer it for deduplication, since a near-duplicate cluster has quadratically many links.
    """
    with _open_join(docs, n, threshold) as (join, signatures):
        duplicates, shingle_sets = join.copies_and_sets(signatures)
        points = join.cell_members(shingle_sets, duplicates)
        cells = join.write(_find_unresolved_cells(points, allowance=math.inf))
        candidates = join.candidates(
            cells.joined_to(points, "cell"), shingle_sets, cells.total
        )
        links = join.verified(candidates)
        return staged(links.rows), staged(duplicates.rows.select("doc_id", "original"))


def similarity_components(
    docs: DataFrame, n: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each ``doc_id, text`` row.

    Two documents are linked if the Jaccard similarity of their ``n``-word shingle sets is at least
    ``threshold``, in exact arithmetic. Each component is identified by its minimum ``doc_id``.

    Text that is null or has no words matches nothing. A row with a null id has no links and a null
    component. Rows that share an id are treated as one document with the links of all their texts.
    Other columns are ignored; empty input yields no rows.
    """
    with _open_join(docs, n, threshold) as (join, signatures):
        components = join.components(signatures)
        return staged(
            _with_component(signatures, components).selectExpr(
                "doc_id", "size AS n_shingles", "component AS component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame, n: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the document with the minimum id in each component, and drop duplicate rows."""
    components = (
        similarity_components(docs, n, threshold)
        .groupBy("doc_id", "component_id")
        .count()
    )
    duplicate_ids = staged(components.filter("doc_id != component_id OR count > 1"))

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs["doc_id"] == ids["doc_id"], how)

    # Only shuffle texts for deduplication when a retained id appears in multiple rows.
    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.filter("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )
