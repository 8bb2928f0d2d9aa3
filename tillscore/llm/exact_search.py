"""Exact nearest vectors through a vector-approximation file.

The file keeps for every vector a short code of each component: the cell that the
component falls into.  A search first scans only the codes, which bound every inner
product from above, and then reads the exact vectors in the order of these bounds, until
the kth result found beats every bound that is left.

Cells are exact near zero and grow in proportion to the component, so they need no fitting,
and one extreme vector loosens nobody's bounds but its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscore.llm.storage import stored
from tillscore.llm.vectors import common_size, lists_of, rows_of, whole_vectors
from tillscore.sources.tables import read_table

STEPS = 8  # cells between a power of two and the next
SLICE = 8192  # vectors that one task scans at once, about
ASKED = 4096  # queries that one task answers, about
CHUNK = 256  # queries whose bounds are held at once
FIRST = 64  # exact vectors a query reads before it checks whether the result is certain


def cells(whole: np.ndarray) -> np.ndarray:
    """The signed cell number of each component."""
    size = np.abs(whole)
    power = np.frexp(size.astype(np.float64))[1].astype(np.int64) - 1
    power -= np.left_shift(1, np.clip(power, 0, 62)) > size  # rounded up to the next power
    shift = np.clip(power - 3, 0, None)
    number = np.where(size < 2 * STEPS, size, STEPS * shift + (size >> shift))
    return (np.sign(whole) * number).astype(np.int16)


def cell_ends(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The middle of each cell and its distance to the cell's ends."""
    number = np.abs(codes.astype(np.int64))
    shift = np.clip(number // STEPS - 1, 0, None)
    low = np.ldexp((number - STEPS * shift).astype(np.float64), shift)
    half = (np.ldexp(1.0, shift) - 1) / 2
    return np.sign(codes) * (low + half), half


def best_in_slice(asked: np.ndarray, codes: np.ndarray, whole: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each asked vector the rows of its k best vectors and their inner products, best first.

    Equal products keep the order of the rows.
    """
    middle, half = cell_ends(codes)
    queries = asked.astype(np.float64)
    bounds = queries @ middle.T + np.abs(queries) @ half.T
    # More than what floating-point sums can lose.
    longest = np.sqrt(((np.abs(middle) + half) ** 2).sum(1).max())
    bounds += 1e-12 * np.sqrt((queries ** 2).sum(1, keepdims=True)) * longest
    k = min(k, len(whole))
    rows, scores = np.zeros((len(asked), k), np.int64), np.zeros((len(asked), k), np.int64)
    open_, read = np.arange(len(asked)), FIRST
    while len(open_):
        read = min(max(read, k), len(whole))
        if read < len(whole):
            order = np.argpartition(-bounds[open_], read, axis=1)
            near, rest = np.sort(order[:, :read], axis=1), order[:, read]
            left = np.take_along_axis(bounds[open_], rest[:, None], axis=1)[:, 0]
            exact = np.einsum("qd,qrd->qr", asked[open_], whole[near])
        else:
            near = np.broadcast_to(np.arange(len(whole)), (len(open_), len(whole)))
            left = np.full(len(open_), -np.inf)
            exact = np.stack([whole @ query for query in asked[open_]])
        top = np.argsort(-exact, axis=1, kind="stable")[:, :k]
        rows[open_] = np.take_along_axis(near, top, axis=1)
        scores[open_] = np.take_along_axis(exact, top, axis=1)
        open_ = open_[left >= scores[open_, -1]]
        read *= 4
    return rows, scores


def approximation_file(vectors: DataFrame, size: int, k: int) -> DataFrame:
    """Store each different vector once: its exact form, its cells, and its k + 1 smallest ids.

    Of equal vectors, only those with the smallest ids can be among a query's k best.
    """
    order = Window.partitionBy("whole").orderBy("vec_id")
    groups = (vectors.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1)
              .groupBy("whole").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")))

    def coded(batches):
        for batch in batches:
            yield pa.record_batch({"ids": batch.column("ids"), "whole": batch.column("whole"),
                                   "codes": lists_of(cells(rows_of(batch.column("whole"), size)))})

    return stored(groups.select("ids", "whole").mapInArrow(coded, "ids array<long>, whole array<long>, codes array<short>"))


def exact_nearest(vectors: DataFrame, every: int, k: int = 20, scale: int = 64) -> DataFrame:
    """The k best other vectors of each vector whose vec_id is divisible by `every`, by inner product.

    Takes vec_id and embedding; other columns are ignored.  Each component x counts as
    floor(scale * x); products must fit into 64 bits.  Ties go to the smaller vec_id, and a
    query with fewer than k other vectors gets them all.  Vectors that are null, hold null or
    non-finite components, or differ in size from most, take no part.  Returns query_id, rank,
    vec_id and score; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors, scale)
    size = common_size(vectors)
    if not size:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors = vectors.where(F.size("whole") == size)
    file = approximation_file(vectors, size, k)
    queries = vectors.where(F.col("vec_id") % every == 0)
    slices, blocks = -(-file.count() // SLICE), max(1, -(-queries.count() // ASKED))

    def spread(key: str, parts: int):
        return F.pmod(F.xxhash64(key), F.lit(parts))

    def every_part(parts: int):
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))

    # Each block of queries meets each slice of the file in a task of its own.
    asked = queries.withColumn("block", spread("vec_id", blocks)).withColumn("slice", every_part(slices))
    there = file.withColumn("slice", spread("ids", slices)).withColumn("block", every_part(blocks))

    def search(asked: pa.Table, there: pa.Table) -> pa.Table:
        parts = [pa.table({"query_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64()),
                           "ids": pa.array([], pa.list_(pa.int64()))})]
        if asked.num_rows and there.num_rows:
            ids = there.column("ids").combine_chunks()
            order = np.argsort(ids.flatten().to_numpy()[ids.offsets.to_numpy()[:-1] - ids.offsets[0].as_py()])
            ids = ids.take(pa.array(order))
            codes, whole = (rows_of(there.column(c), size)[order] for c in ("codes", "whole"))
            for part in (asked.slice(i, CHUNK) for i in range(0, asked.num_rows, CHUNK)):
                # One more than k, since the query itself may be among them.
                rows, scores = best_in_slice(rows_of(part.column("whole"), size), codes, whole, k + 1)
                own = np.repeat(part.column("vec_id").to_numpy(), rows.shape[1])
                parts.append(pa.table({"query_id": own, "score": scores.ravel(), "ids": ids.take(pa.array(rows.ravel()))}))
        return pa.concat_tables(parts)

    found = (asked.groupBy("block", "slice").cogroup(there.groupBy("block", "slice"))
             .applyInArrow(search, "query_id long, score long, ids array<long>"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding."""
    return exact_nearest(read_table(spark, data_dir, "embeddings"), 20)
