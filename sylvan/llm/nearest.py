"""Find nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; Spark then assigns every vector to its
leaf.  A query walks the tree best bin first: a priority queue holds the open
nodes by the inner product with their centres, and leaves are visited in the
order in which they come out.  How many to visit is calibrated: for a sample
of queries, the true neighbours are found by comparing with all vectors, and
the visits are widened until the wanted share of them is reached.  Queries for
which these leaves hold too few near vectors are compared with all leaves.

Vectors and queries meet leaf by leaf, in blocks of bounded size on either
side, so neither a crowded leaf nor a popular one grows a task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sylvan.session import cut_lineage

FIT_SAMPLE = 20_000
CALIBRATION_QUERIES = 200
BRANCHES = 8
LEAF_ROWS = 500
BLOCK_ROWS = 4096
# Two sums of the same products may differ by this much in their last digits.
ROUNDING = 1e-9


@dataclass
class Tree:
    """``centres[node]`` and ``children[node]``; ``leaf_of[node]`` counts leaves."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf_of: list[int] = field(default_factory=list)
    leaves: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, leaves: int) -> Tree:
        tree, random = cls(), np.random.default_rng(5)

        def grow(rows: np.ndarray, centre: np.ndarray, share: float) -> int:
            node = len(tree.centres)
            tree.centres.append(centre)
            tree.children.append([])
            tree.leaf_of.append(-1)
            groups = _k_means(rows, min(BRANCHES, round(share)), random) if share >= 1.5 and len(rows) > 1 else []
            if len(groups) > 1:
                tree.children[node] = [grow(g, c, share * len(g) / len(rows)) for g, c in groups]
            else:
                tree.leaf_of[node] = tree.leaves
                tree.leaves += 1
            return node

        grow(sample, sample.mean(axis=0), leaves)
        return tree

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: the nearest centre at every level."""
        found, waiting = np.zeros(len(vectors), np.int64), [(0, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if self.leaf_of[node] >= 0:
                found[rows] = self.leaf_of[node]
            elif len(rows):
                nearest = _nearest(vectors[rows], np.array([self.centres[c] for c in self.children[node]]))
                waiting += [(c, rows[nearest == k]) for k, c in enumerate(self.children[node])]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """Leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf_of[node] >= 0:
                yield self.leaf_of[node]
            for child in self.children[node]:
                heapq.heappush(queue, (-float(self.centres[child] @ query), child))


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator) -> list[tuple[np.ndarray, np.ndarray]]:
    centres = rows[random.choice(len(rows), min(k, len(rows)), replace=False)]
    for _ in range(8):
        nearest = _nearest(rows, centres)
        centres = np.array([rows[nearest == j].mean(axis=0) for j in np.unique(nearest)])
    nearest = _nearest(rows, centres)
    return [(rows[nearest == j], centres[j]) for j in np.unique(nearest)]


def search(vectors: DataFrame, is_query, k: int = 20, recall: float = 0.95) -> DataFrame:
    """The ``k`` nearest of all ``vectors`` (``vec_id`` long, ``embedding``) for
    each row where the column ``is_query`` is true, itself excepted.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner
    product in double precision; ties go to the smaller ``vec_id``.  About
    ``recall`` of the true neighbours are found.  With ``k`` other vectors or
    fewer, all are returned.

    Vectors that are null or zero, that hold null or non-finite components, or
    whose length is not the commonest one take no part, and neither do rows
    without ``vec_id``.  Repeated rows of one ``vec_id`` count once.  Other
    columns are ignored.
    """
    spark = vectors.sparkSession
    rows = _valid(vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False))))
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(FIT_SAMPLE).toArrow()
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    n = rows.count()
    sampled = _matrix(sample["embedding"].combine_chunks())
    tree = Tree.fit(sampled, max(1, min(n // LEAF_ROWS, len(sampled) // 10)))
    shared = spark.sparkContext.broadcast(tree)
    placed = cut_lineage(rows.mapInArrow(_assign(shared), "vec_id long, embedding array<double>, is_query boolean, leaf int"))
    sizes = dict(placed.groupBy("leaf").count().collect())
    width = calibrated_visits(placed, tree, sizes, k, recall)
    queries = placed.where("is_query").select("vec_id", "embedding")

    def nearest(queries: DataFrame, width: int) -> DataFrame:
        # A query's k-th best in the sample bounds what can be among its k nearest.
        probe = _probes(spark.sparkContext.broadcast((tree, sizes, width, sampled[:BLOCK_ROWS])), k)
        probes = cut_lineage(queries.mapInArrow(probe, "vec_id long, embedding array<double>, least double, leaf int"))
        asked = dict(probes.groupBy("leaf").count().collect())
        blocks = {leaf: (-(-sizes.get(leaf, 0) // BLOCK_ROWS), -(-asked[leaf] // BLOCK_ROWS)) for leaf in asked}
        left, right = (_in_blocks(x, blocks, side) for side, x in enumerate((placed.drop("is_query"), probes)))
        found = (left.groupBy("leaf", "row_block", "query_block").cogroup(right.groupBy("leaf", "row_block", "query_block"))
                 .applyInArrow(_compare(k), "query_id long, vec_id long, score double"))
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                .select("query_id", "rank", "vec_id", "score"))

    found = cut_lineage(nearest(queries, width))
    # The leaves visited may hold too few rows above the bound; all leaves never do.
    full = found.where(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("vec_id"))
    short = cut_lineage(queries.join(full, "vec_id", "left_anti"))
    if n == 1 or short.isEmpty():
        return found
    return found.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi").select(found.columns).union(
        nearest(short, tree.leaves))


def _valid(vectors: DataFrame) -> DataFrame:
    """One row per ``vec_id`` with a vector that can be compared."""
    real = (F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
            & F.exists("embedding", lambda x: x != 0))
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                          "is_query").where(F.col("vec_id").isNotNull() & real)
    common = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return (rows.where(F.size("embedding") == (common.size if common else 0))
            .groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("is_query").alias("is_query")))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _assign(shared) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = shared.value.assign(_matrix(batch.column("embedding"))).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    return assign


def _top(queries: np.ndarray, query_ids: np.ndarray, least: np.ndarray, rows: np.ndarray, ids: np.ndarray,
         k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query number, positions and scores of each query's ``k`` best rows.

    A matrix product finds the candidates; their scores are then summed in one
    fixed order, so that equal vectors tie exactly.
    """
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ rows.T
        for q, row in enumerate(scores, start=at):
            row[ids == query_ids[q]] = -np.inf
            bound = max(np.partition(row, -k)[-k] if len(row) > k else -np.inf, least[q])
            near = np.flatnonzero((row >= bound - ROUNDING) & (row > -np.inf))
            exact = (rows[near] * queries[q]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:k]
            yield q, near[order], exact[order]


def calibrated_visits(placed: DataFrame, tree: Tree, sizes: dict[int, int], k: int, recall: float) -> int:
    """The fewest leaves that hold ``recall`` of the true neighbours of a sample
    of the queries."""
    chosen = (placed.where("is_query").select("vec_id", "embedding")
              .orderBy(F.xxhash64("vec_id", F.lit(1))).limit(CALIBRATION_QUERIES).toArrow())
    if not chosen.num_rows or tree.leaves == 1:
        return tree.leaves
    queries, ids = _matrix(chosen["embedding"].combine_chunks()), chosen["vec_id"].to_numpy()
    shared = placed.sparkSession.sparkContext.broadcast((queries, ids))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, query_ids = shared.value
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            for q, near, scores in _top(queries, query_ids, np.full(len(queries), -np.inf), _matrix(batch.column("embedding")),
                                        batch.column("vec_id").to_numpy(), k) if batch.num_rows else ():
                yield pa.RecordBatch.from_pydict({"query": np.full(len(near), q), "leaf": leaf[near],
                                                  "vec_id": batch.column("vec_id").to_numpy()[near], "score": scores})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (placed.mapInArrow(compare, "query long, leaf int, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query", "leaf").toArrow())
    order = np.array([np.argsort(list(tree.visits(q))) for q in queries])
    needed = np.sort(order[true["query"].to_numpy(), true["leaf"].to_numpy()])
    return int(needed[int(np.ceil(recall * len(needed))) - 1]) + 1 if len(needed) else tree.leaves


def _probes(shared, k: int) -> Callable:
    """A row for each query and leaf to visit."""
    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, sizes, width, sampled = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            queries = _matrix(batch.column("embedding"))
            row, leaves = [], []
            for q, query in enumerate(queries):
                seen = 0
                for number, leaf in enumerate(tree.visits(query)):
                    # Beyond the calibrated width only while too few rows are seen.
                    if number >= width and seen > k:
                        break
                    seen += sizes.get(leaf, 0)
                    if sizes.get(leaf, 0):
                        row.append(q)
                        leaves.append(leaf)
            # The sample may hold the query itself, hence one more.  Long vectors
            # have larger rounding errors.
            slack = ROUNDING * np.maximum(1, np.linalg.norm(queries, axis=1) * np.linalg.norm(sampled, axis=1).max())
            least = (np.partition(queries @ sampled.T, -k - 1)[:, -k - 1] - slack if len(sampled) > k
                     else np.full(len(queries), -np.inf))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id").take(pa.array(row)), "embedding": batch.column("embedding").take(pa.array(row)),
                "least": least[row], "leaf": pa.array(leaves, pa.int32())})

    return probes


def _in_blocks(rows: DataFrame, blocks: dict[int, tuple[int, int]], side: int) -> DataFrame:
    """Deal the rows of each leaf to blocks, once for each block of the other side."""
    table = rows.sparkSession.createDataFrame(
        [(leaf, *counts) for leaf, counts in blocks.items()], "leaf int, row_blocks int, query_blocks int")
    own, other = ("row_block", "query_block")[::1 - 2 * side]
    return (rows.join(F.broadcast(table), "leaf")
            .withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own + "s")).cast("int"))
            .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other + "s") - 1)))
            .drop("row_blocks", "query_blocks"))


def _compare(k: int) -> Callable:
    def compare(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and queries.num_rows:
            ids, query_ids = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            found = [(np.full(len(near), query_ids[q]), ids[near], scores) for q, near, scores in _top(
                _matrix(queries["embedding"].combine_chunks()), query_ids, queries["least"].to_numpy(),
                _matrix(rows["embedding"].combine_chunks()), ids, k)]
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return compare
