"""Group documents whose sets of five-word shingles overlap by three quarters or more.

Each set has a SetSketch: registers that hold the set's smallest hashes on an exponential
scale.  Bands of registers bring similar sets together, a likelihood estimate over all
registers drops most chance meetings, and the full sets decide the rest.  A band's members
are compared with one of them first, its hub, so a large group of copies costs one comparison
a copy.  Two members still in different groups after that can only be similar if they share
something that their hub lacks, or if one is small enough to fit in what the other shares
with the hub; only those pairs are compared (see `signs`).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillscore.llm.components import connected_components
from tillscore.llm.storage import stored
from tillscore.llm.symbols import LOWER, Words, flat, mix, powers, shingles, slices
from tillscore.sources.tables import read_table

SHINGLE = 5
SHARE = 75  # percent of the union that two sets must have in common
BANDS, ROWS = 32, 4  # sets at 75 % miss each other once in 190,000 pairs
REGISTERS = BANDS * ROWS
SCALE = 1.001  # ratio of neighbouring register values
LEAST_ESTIMATE = 0.5  # more than five standard errors below the limit
FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
SEEDS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)).astype(np.uint32)


def sets_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flat(texts)
    return shingles(Words(LOWER[data], offsets), SHINGLE)


def sketch(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """REGISTERS values for each set that has elements."""
    short, starts = values.astype(np.uint32), offsets[:-1][np.diff(offsets) > 0]
    lowest = np.stack([np.minimum.reduceat((short ^ seed) * factor, starts) for seed, factor in zip(SEEDS, FACTORS)], axis=1)
    exponential = -np.log1p(-(lowest + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(SCALE)) + 8000, 0, 65535).astype(np.uint16)


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity, given which registers are higher, lower or equal."""
    higher, lower = (a > b).sum(axis=1), (a < b).sum(axis=1)
    u = (size_a / (size_a + size_b))[:, None]
    most = np.minimum(u / (1 - u), (1 - u) / u)
    j = np.linspace(0, 1, 65)[None, :-1] * most
    p = lambda x: np.clip(-np.log1p(-x * (SCALE - 1) / SCALE) / np.log(SCALE), 1e-12, 1)
    up, down = p(u - (1 - u) * j), p((1 - u) - u * j)
    equal = np.clip(1 - up - down, 1e-12, 1)
    n = a.shape[1]
    likelihood = higher[:, None] * np.log(up) + lower[:, None] * np.log(down) + (n - higher - lower)[:, None] * np.log(equal)
    return np.take_along_axis(j, likelihood.argmax(axis=1)[:, None], axis=1)[:, 0]


def sketches(docs: DataFrame) -> DataFrame:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                values, offsets = sets_of(part.column("text"))
                sizes = np.diff(offsets)
                some = sizes > 0
                registers = sketch(values, offsets) if some.any() else np.zeros((0, REGISTERS), np.uint16)
                power = powers(ROWS + 1)[0][1:]
                keys = mix((registers.reshape(-1, BANDS, ROWS) * power).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values))])[offsets]
                digest = mix(np.diff(sums) + sizes.astype(np.uint64))
                bounds = pa.array(np.concatenate([[0], np.cumsum(some)]) * BANDS, pa.int32())
                raw = [registers[i].tobytes() if ok else b"" for i, ok in zip((np.cumsum(some) - 1).tolist(), some.tolist())]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "n_shingles": pa.array(sizes), "digest": pa.array(digest.view(np.int64)),
                                       "registers": pa.array(raw, pa.binary()), "bands": pa.ListArray.from_arrays(bounds, pa.array(keys.ravel().view(np.int64)))})

    return docs.mapInArrow(make, "doc_id long, n_shingles long, digest long, registers binary, bands array<long>")


def likely(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs (a, b) whose sketches suggest enough similarity."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                sure = estimate(x, y, batch.column("na").to_numpy(), batch.column("nb").to_numpy()) >= LEAST_ESTIMATE
                yield batch.select(["a", "b"]).filter(pa.array(sure))

    a, b = (known.select(F.col("doc_id").alias(x), F.col("registers").alias("r" + x), F.col("n_shingles").alias("n" + x)) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select("a", "b", "ra", "rb", "na", "nb").mapInArrow(keep, "a long, b long")


def inside(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Which values of one sorted set are in another."""
    return q[np.minimum(np.searchsorted(q, p), len(q) - 1)] == p


def with_texts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    a, b = (docs.select(F.col("doc_id").alias(x), F.col("text").alias("t" + x)) for x in "ab")
    return pairs.join(a, "a").join(b, "b").select(*pairs.columns, "ta", "tb")


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs whose full sets overlap enough."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ta"):
                (x, at), (y, to) = sets_of(part.column("ta")), sets_of(part.column("tb"))
                keep = []
                for i in range(part.num_rows):
                    p, q = x[at[i] : at[i + 1]], y[to[i] : to[i + 1]]
                    common = int(inside(p, q).sum())
                    keep.append(100 * common >= SHARE * (len(p) + len(q) - common))
                yield part.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return with_texts(pairs, docs).mapInArrow(compare, "a long, b long")


def signs(near: DataFrame, docs: DataFrame) -> DataFrame:
    """What each document (a) has that its hub (b) lacks, and which sizes of other sets matter.

    Similar sets share one of their first elements in any common order, within a quarter of
    their sizes (`room`).  With the elements that the hub lacks put first, either such an element
    is shared, or all that is shared lies in the hub.  Then the smaller overlap with the hub
    bounds the common part, and so the size of the other set, below the hub's own size.
    Elements are signs from zero up, sizes are signs below zero.
    """
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "ta"):
                (x, at), (y, to) = sets_of(part.column("ta")), sets_of(part.column("tb"))
                own, room, size, sizes = [], [], [], []
                for i, home in enumerate(part.column("home").to_pylist()):
                    p, q = x[at[i] : at[i + 1]], y[to[i] : to[i + 1]]
                    n, known = len(p), inside(p, q)
                    least = -(-SHARE * n // 100)
                    most = min(int(known.sum()) * (100 + SHARE) // SHARE - n, 100 * n // SHARE, len(q) - 1)
                    own.append((p[~known] >> np.uint64(1)).astype(np.int64))
                    room.append(n - least + 1)
                    size.append(-n if n < len(q) else None)
                    sizes.append(-np.arange(least, least if home else most + 1))
                lists = pa.list_(pa.int64())
                yield pa.record_batch({c: part.column(c) for c in ("a", "b", "part", "home")} | {
                    "own": pa.array(own, lists), "room": pa.array(room, pa.int64()), "size": pa.array(size, pa.int64()), "sizes": pa.array(sizes, lists)})

    return with_texts(near, docs).mapInArrow(
        make, "a long, b long, part long, home boolean, own array<long>, room long, size long, sizes array<long>")


def apart(met: DataFrame, groups: DataFrame, docs: DataFrame) -> DataFrame:
    """Pairs (a, b) around one hub that are in different groups and may still be similar."""
    parts = groups.withColumnRenamed("component", "part")
    near = (met.select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct()
            .join(parts.withColumnRenamed("id", "a"), "a", "left")
            .join(parts.select(F.col("id").alias("b"), F.col("part").alias("main")), "b", "left")
            .select("a", "b", F.coalesce("part", "a").alias("part"), (F.coalesce("part", "a") == F.coalesce("main", "b")).alias("home")))
    split = near.groupBy("b").agg(F.count("*").alias("n"), F.every("home").alias("whole")).where("n > 2 and not whole")
    near = stored(signs(near.join(split, "b", "left_semi"), docs))
    # Rare elements come first in the common order; those of one document alone only take up room.
    own = near.select("a", "b", "part", "home", "room", F.size("own").alias("lacking"), F.explode("own").alias("sign"))
    shared = own.groupBy("b", "sign").agg(F.count("*").alias("n")).where("n > 1")
    each = Window.partitionBy("a", "b")
    place = F.col("lacking") - F.count("*").over(each) + F.row_number().over(each.orderBy("n", "sign"))
    first = stored(own.join(shared, ["b", "sign"]).withColumn("place", place).where("place <= room").select("a", "b", "part", "home", "sign"))
    shown = first.drop("home").unionByName(near.where("size is not null").select("a", "b", "part", F.col("size").alias("sign")))
    asked = (first.where("not home").drop("home").unionByName(near.select("a", "b", "part", F.explode("sizes").alias("sign")))
             .withColumnsRenamed({"a": "x", "part": "asking"}))
    # Groups meet before their members do, so members of one group never meet each other.
    meeting = asked.join(shown.select("b", "sign", "part").distinct(), ["b", "sign"]).where("asking != part")
    return meeting.join(shown, ["b", "sign", "part"]).select(F.greatest("a", "x").alias("a"), F.least("a", "x").alias("b")).distinct()


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group: the smallest doc_id reachable over links of similar sets.

    Takes doc_id (unique) and text; other columns are ignored.  Returns doc_id, n_shingles,
    component_id and kept (whether the document stands for its group).  Texts without words
    have an empty set and are linked with nothing; rows without doc_id stay alone, with a
    null component, and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    every = stored(sketches(docs))
    some = every.where("n_shingles > 0 and doc_id is not null")
    # Equal sets are one class; only its first document is compared with others.
    classes = stored(some.groupBy("n_shingles", "digest").agg(F.min("doc_id").alias("first")))
    known = stored(some.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi"))
    members = known.select("doc_id", F.explode("bands").alias("band"))
    sizes = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    met = stored(members.join(sizes, "band"))
    # A group's original shares more bands with its copies than they do with each other, so
    # the member with the most company is the one to compare the others with.
    company = met.groupBy("doc_id").agg(F.sum("n").alias("company"))
    hubs = met.join(company, "doc_id").groupBy("band").agg(F.max(F.struct("company", -F.col("doc_id"))).alias("hub"))
    met = stored(met.join(hubs.select("band", (-F.col("hub.col2")).alias("hub")), "band").select("band", "doc_id", "hub"))
    pairs = met.where("doc_id != hub").select(F.greatest("doc_id", "hub").alias("a"), F.least("doc_id", "hub").alias("b")).distinct()
    tried = stored(likely(pairs, known))
    links = stored(confirmed(tried, docs))
    groups = connected_components(links)
    cross = apart(met, groups, docs).join(tried, ["a", "b"], "left_anti")
    more = stored(likely(cross, known))
    if not more.isEmpty():
        found = stored(confirmed(more, docs))
        if not found.isEmpty():
            groups = connected_components(links.unionByName(found))
    classes = classes.join(groups.withColumnRenamed("id", "first"), "first", "left").select(
        "n_shingles", "digest", F.coalesce("component", "first").alias("component_id"))
    return (every.drop("registers", "bands").join(classes, ["n_shingles", "digest"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNull(), None).otherwise(F.coalesce("component_id", "doc_id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def grouped_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
