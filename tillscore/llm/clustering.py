"""Clusters around moving centroids, with distances computed only where they can matter.

Each vector carries an upper bound of the distance to its own centroid and a lower bound of
the distance to every other.  While the first is smaller, the vector stays and nothing is
computed.  When centroids move, the bounds must be loosened.  Seen from half-way along
a centroid's move, the vectors of a cluster lie in a sphere, and only the part of the
move that points towards this sphere can bring that centroid nearer: the lower bound gives
way by drift times the cosine of the smallest angle, often far less than the whole drift.
Vectors whose bounds then overlap are compared with all centroids in whole numbers.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.storage import discard, stored
from tillscore.llm.vectors import rows_of, whole_vectors
from tillscore.sources.tables import read_table

SLACK = 1e-9  # relative error that bounds in floating point are granted
CHUNK = 4096  # vectors whose distances to all centroids are held at once


def approach(old: np.ndarray, new: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """[i, j]: how much nearer centroid j can have come to any vector of cluster i, at most.

    The vectors of cluster i lie within radius[i] of its old centroid.
    """
    move = (new - old).astype(np.float64)
    drift = np.sqrt((move ** 2).sum(1))
    view = old[:, None, :] - (old + new)[None, :, :] / 2  # from half-way of move j to centroid i
    away = np.sqrt((view ** 2).sum(2))
    with np.errstate(divide="ignore", invalid="ignore"):
        angle = np.arccos(np.clip((view * move).sum(2) / (away * drift), -1, 1))
        width = np.where(radius[:, None] < away, np.arcsin(np.clip(radius[:, None] / away, 0, 1)), np.pi)
    nearest = np.clip(np.nan_to_num(angle) - width, 0, np.pi / 2)
    return drift * np.minimum(np.cos(nearest) + SLACK, 1)


def distances(whole: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances of vectors (rows) to centroids (columns)."""
    return np.stack([((whole - centroid) ** 2).sum(1) for centroid in centroids], axis=1)


def assign(whole: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (the first of equals), its distance and that of the next one."""
    parts = []
    for i in range(0, len(whole), CHUNK):
        squared = distances(whole[i:i + CHUNK], centroids)
        cluster = squared.argmin(1)
        near = np.sqrt(np.take_along_axis(squared, cluster[:, None], axis=1)[:, 0])
        np.put_along_axis(squared, cluster[:, None], np.iinfo(np.int64).max, axis=1)
        parts.append((cluster, near, np.sqrt(squared.min(1))))
    return tuple(np.concatenate(column) for column in zip(*parts))


def tighten(whole, cluster, upper, lower, centroids: np.ndarray, drift: np.ndarray, nearer: np.ndarray):
    """New cluster, upper and lower bound of each vector after the centroids moved."""
    upper, lower = upper + drift[cluster], lower - nearer[cluster]
    open_ = np.flatnonzero(upper * (1 + SLACK) >= lower * (1 - SLACK))
    upper[open_] = np.sqrt(((whole[open_] - centroids[cluster[open_]]) ** 2).sum(1))
    open_ = open_[upper[open_] * (1 + SLACK) >= lower[open_] * (1 - SLACK)]
    if len(open_):
        cluster[open_], upper[open_], lower[open_] = assign(whole[open_], centroids)
    return cluster, upper, lower


STATE = "vec_id long, whole array<long>, cluster int, upper double, lower double"


def moved(state: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each cluster, rounded down, and how far its vectors are from the centroid, at most.

    Spark adds up the vectors; one row for each cluster comes back.
    """
    size = centroids.shape[1]
    sums = [F.sum(F.get("whole", F.lit(i))).alias(f"s{i}") for i in range(size)]
    new, radius = centroids.copy(), np.zeros(len(centroids))
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), F.max("upper").alias("radius"), *sums).collect():
        new[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(size)]
        radius[row["cluster"]] = row["radius"] * (1 + SLACK)
    return new, radius


def cluster_vectors(vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, size: int = 64,
                    seed: int = 3) -> DataFrame:
    """Group vectors around k centroids, which move `rounds` times to the mean of their vectors.

    Takes vec_id and embedding; other columns are ignored.  Each component x counts as
    floor(scale * x), and all distances and means (rounded down) are exact; squared distances
    must fit into 64 bits.  The first centroids are the vectors whose sha256 of `seed:vec_id`
    comes first (all vectors, if there are fewer than k).  Ties go to the centroid with the
    smaller number; one without vectors stays where it is.  Vectors that are null, don't have
    `size` components, or hold null or non-finite ones are left out; an empty table gives no rows.
    Returns vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.
    """
    spark = vectors.sparkSession
    vectors = whole_vectors(vectors, scale).where(F.size("whole") == size)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(draw, "vec_id").limit(k).select("whole").collect()
    if not start:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    centroids = np.array([row["whole"] for row in start], np.int64)

    def first(batches):
        for batch in batches:
            if batch.num_rows:
                cluster, upper, lower = assign(rows_of(batch.column("whole"), size), centroids)
                yield pa.record_batch([batch.column("vec_id"), batch.column("whole"), pa.array(cluster, pa.int32()),
                                       pa.array(upper), pa.array(lower)], ["vec_id", "whole", "cluster", "upper", "lower"])

    def follow(new: np.ndarray, drift: np.ndarray, nearer: np.ndarray):
        def step(batches):
            for batch in batches:
                if batch.num_rows:
                    bounds = (batch.column(c).to_numpy().copy() for c in ("cluster", "upper", "lower"))
                    cluster, upper, lower = tighten(rows_of(batch.column("whole"), size), *bounds, new, drift, nearer)
                    yield pa.record_batch([batch.column("vec_id"), batch.column("whole"), pa.array(cluster),
                                           pa.array(upper), pa.array(lower)], ["vec_id", "whole", "cluster", "upper", "lower"])
        return step

    state = stored(vectors.mapInArrow(first, STATE))
    for _ in range(rounds):
        new, radius = moved(state, centroids)
        nearer = approach(centroids, new, radius)
        np.fill_diagonal(nearer, 0)
        drift = np.sqrt(((new - centroids) ** 2).sum(1))
        before, centroids = state, new
        state = stored(before.mapInArrow(follow(new, drift, nearer.max(1)), STATE))
        discard(before)

    def measure(batches):
        for batch in batches:
            own = centroids[batch.column("cluster").to_numpy()]
            squared = ((rows_of(batch.column("whole"), size) - own) ** 2).sum(1)
            yield pa.record_batch([batch.column("vec_id"), batch.column("cluster"), pa.array(squared)],
                                  ["vec_id", "cluster", "distance"])

    placed = state.mapInArrow(measure, "vec_id long, cluster int, distance long")
    inertia = {row["cluster"]: row["d"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    totals = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
              for i, centroid in enumerate(centroids.tolist())]
    totals = spark.createDataFrame(totals, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia",
                                                              "inertia", "centroid_sha256")  # totals: k rows


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings in 8 clusters."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
