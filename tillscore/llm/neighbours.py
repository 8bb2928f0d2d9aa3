"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree halves the space again and again at the median of a random projection.  A query
walks all trees through one priority queue, nearest boundaries first, and the vectors of
the leaves it visits are ranked by their exact inner product.  How many leaves that takes
depends on the table's size and on how its vectors lie, so it is set for each table: some
queries are compared with all vectors, and the visits must reach most of their neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscore.llm.storage import stored
from tillscore.sources.tables import read_table

TREES = 6
LEAF = 500  # vectors in a leaf, about
VISITS = 150  # leaves a query looks at, over all trees, at least
RECALL = 0.95  # share of the probes' true neighbours that the visited leaves must hold
PROBES = 100  # queries that are compared with all vectors
SAMPLE = 50_000  # vectors that the trees' boundaries are taken from, at most
BLOCK = 4_000  # vectors of one leaf that are ranked at once
ASKED = 500  # queries that are handled at once


@dataclass
class Forest:
    """normals[tree, level] and thresholds[tree][node]; node i has children 2i + 1 and 2i + 2."""

    normals: np.ndarray
    thresholds: np.ndarray
    depth: int

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        found = np.zeros((len(vectors), TREES), np.int64)
        for tree in range(TREES):
            for level in range(self.depth):
                node = found[:, tree]
                found[:, tree] = 2 * node + 1 + (vectors @ self.normals[tree, level] > self.thresholds[tree][node])
        return found

    def visits(self, vector: np.ndarray, most: int) -> list[tuple[int, int]]:
        """The first (tree, leaf) pairs in the order of the shared queue."""
        sides = self.normals @ vector
        queue = [(0.0, tree, 0, 0) for tree in range(TREES)]
        found = []
        while queue and len(found) < most:
            missed, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = sides[tree, level] - self.thresholds[tree][node]
                near, far = (2, 1) if margin > 0 else (1, 2)
                heapq.heappush(queue, (missed + margin * margin, tree, level + 1, 2 * node + far))
                level, node = level + 1, 2 * node + near
            found.append((tree, node))
        return found


def plant(sample: np.ndarray, total: int) -> Forest:
    depth = max(0, int(np.ceil(np.log2(max(total, 1) / LEAF))))
    depth = min(depth, int(np.log2(max(len(sample), 1))))
    rng = np.random.default_rng(11)
    normals = rng.standard_normal((TREES, depth, sample.shape[1])) / np.sqrt(sample.shape[1])
    thresholds = np.zeros((TREES, (1 << depth) + 1))
    for tree in range(TREES):
        node = np.zeros(len(sample), np.int64)
        for level in range(depth):
            side = sample @ normals[tree, level]
            order = np.lexsort((side, node))
            nodes, first, count = np.unique(node[order], return_index=True, return_counts=True)
            thresholds[tree][nodes] = side[order][first + (count - 1) // 2]
            node = 2 * node + 1 + (side > thresholds[tree][node])
    return Forest(normals, thresholds, depth)


def visits_needed(forest: Forest, probes: np.ndarray, leaves: list[np.ndarray]) -> int:
    """How many leaves to visit so that RECALL of the probes' neighbours are met.

    leaves[i] has a row for each true neighbour of probe i: its leaf in every tree.
    """
    most, total = VISITS, sum(map(len, leaves))
    while total:
        turns = []
        for vector, own in zip(probes, leaves):
            turn = {leaf: i for i, leaf in enumerate(forest.visits(vector, most), 1)}
            turns += [min(turn.get(leaf, most + 1) for leaf in enumerate(row)) for row in own.tolist()]
        needed = sorted(turns)[int(np.ceil(RECALL * total)) - 1]
        if needed <= most:
            return max(needed, VISITS)
        most *= 2
    return most


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def true_neighbours(placed: DataFrame, ids: np.ndarray, probes: np.ndarray, k: int) -> list[np.ndarray]:
    """The leaves of each probe's k nearest other vectors, found by comparing it with all of them."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = None
        for batch in batches:
            if batch.num_rows:
                there = batch.column("vec_id").to_numpy()
                scores = probes @ matrix(batch.column("embedding")).T
                scores[ids[:, None] == there[None, :]] = -np.inf
                top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                part = pa.table({"probe": np.repeat(np.arange(len(ids)), top.shape[1]), "vec_id": there[top.ravel()],
                                 "score": np.take_along_axis(scores, top, axis=1).ravel(), "leaves": batch.column("leaves").take(pa.array(top.ravel()))})
                best = part if best is None else pa.concat_tables([best, part]).combine_chunks()
                best = best.take(pa.array(np.lexsort((best.column("vec_id"), -best.column("score").to_numpy(), best.column("probe")))))
                probe = best.column("probe").to_numpy()
                best = best.filter(pa.array(np.arange(len(probe)) - np.searchsorted(probe, probe) < k))
        if best is not None:
            yield from best.combine_chunks().to_batches()

    order = Window.partitionBy("probe").orderBy(F.desc("score"), "vec_id")
    found = (placed.mapInArrow(compare, "probe long, vec_id long, score double, leaves array<long>").where("score > double('-inf')")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("probe", "leaves").toArrow())
    probe, leaves = found.column("probe").to_numpy(), matrix(found.column("leaves")).astype(np.int64) // TREES if found.num_rows else np.zeros((0, TREES), np.int64)
    return [leaves[probe == i] for i in range(len(ids))]


def nearest(vectors: DataFrame, every: int, k: int = 20) -> DataFrame:
    """The k nearest other vectors of each vector whose vec_id is divisible by `every`.

    Takes vec_id and embedding; other columns are ignored.  Nearness is the largest inner
    product; ties go to the smaller vec_id.  At least nine in ten of the true neighbours are
    found, whatever the table's size; the work for a query grows with it.  Vectors that are null, zero, hold null or
    non-finite components, or differ in size from most, take no part.  Returns query_id,
    rank, vec_id and score; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    sound = "embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('inf')) and exists(embedding, x -> x != 0)"
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(sound).where("vec_id is not null")
    sizes = vectors.groupBy(F.size("embedding").alias("size")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], schema)
    vectors = vectors.where(F.size("embedding") == sizes["size"])
    forest = plant(matrix(vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("embedding").toArrow().column(0)), sizes["n"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaves = forest.leaves(matrix(batch.column("embedding")))
                yield pa.record_batch({"vec_id": batch.column("vec_id"), "embedding": batch.column("embedding"),
                                       "leaves": pa.array((leaves * TREES + np.arange(TREES)).tolist(), pa.list_(pa.int64()))})

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, ASKED) for i in range(0, batch.num_rows, ASKED)):
                leaves = [[leaf * TREES + tree for tree, leaf in forest.visits(v, visits)] for v in matrix(part.column("embedding"))]
                yield pa.record_batch({"vec_id": part.column("vec_id"), "embedding": part.column("embedding"), "leaves": pa.array(leaves, pa.list_(pa.int64()))})

    kind = "vec_id long, embedding array<double>, leaves array<long>"
    placed = stored(vectors.mapInArrow(place, kind))
    asking = placed.where(F.col("vec_id") % every == 0).select("vec_id", "embedding")
    probes = asking.orderBy(F.xxhash64("vec_id")).limit(PROBES).toArrow()
    if not probes.num_rows:
        return spark.createDataFrame([], schema)
    known = matrix(probes.column("embedding"))
    visits = visits_needed(forest, known, true_neighbours(placed, probes.column("vec_id").to_numpy(), known, k))
    members = placed.select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    # A leaf with very many vectors, such as copies of one, is ranked in blocks.
    blocks = members.groupBy("leaf").agg(F.ceil(F.count("*") / BLOCK).cast("long").alias("blocks"))
    members = members.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks")).drop("blocks")
    queries = asking.mapInArrow(ask, kind).select("vec_id", "embedding", F.explode("leaves").alias("leaf"))
    queries = queries.join(blocks.toDF("leaf", "parts"), "leaf").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).drop("parts")

    def rank(asked: pa.Table, there: pa.Table) -> pa.Table:
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})]
        if asked.num_rows and there.num_rows:
            there = there.sort_by("vec_id")
            ids, near = there.column("vec_id").to_numpy(), matrix(there.column("embedding"))
            for part in (asked.slice(i, ASKED) for i in range(0, asked.num_rows, ASKED)):
                own = part.column("vec_id").to_numpy()
                scores = np.einsum("qd,vd->qv", matrix(part.column("embedding")), near)
                scores[own[:, None] == ids[None, :]] = -np.inf
                best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                found = np.take_along_axis(scores, best, axis=1)
                keep = found > -np.inf
                parts.append(pa.table({"query_id": np.repeat(own, best.shape[1])[keep.ravel()], "vec_id": ids[best][keep], "score": found[keep]}))
        return pa.concat_tables(parts)

    found = queries.groupBy("leaf", "block").cogroup(members.groupBy("leaf", "block")).applyInArrow(rank, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(read_table(spark, data_dir, "embeddings"), 20)
