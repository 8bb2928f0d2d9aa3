"""Pack documents into token sequences of a fixed size, planned on a histogram of lengths.

Best fit runs over counts, not documents: sequences with the same free space are one
group, so a step places many pieces at once and the plan stays a few thousand rows however
many documents there are.  Each piece then takes the slot planned for its rank within its
length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscore.llm.storage import stored
from tillscore.llm.symbols import slices
from tillscore.llm.tokens import default_tokenizer, encoder
from tillscore.sources.tables import read_table

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PIECES_PER_SHARE = 500_000


def plan_best_fit(counts: dict[int, int], room: int) -> list[tuple[int, int, int, int, int]]:
    """Place counts[length] pieces of each length, longest first, where they fit most tightly.

    Returns rows (length, first rank, rank after the last, first sequence, offset): within
    a row, consecutive ranks go to consecutive sequences at the same offset.
    """
    free: dict[int, list[tuple[int, int]]] = {}  # free space: runs of sequences (first, count)
    spaces: list[int] = []
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = free[space].pop()
                taken = min(count, left)
                if taken < count:
                    free[space].append((first + taken, count - taken))
                if not free[space]:
                    del free[space], spaces[at]
            else:  # open as many sequences as the rest of this length fills
                space, first = room, sequences
                taken = -(-left // (room // length))
                sequences += taken
            plan.append((length, rank, rank + taken, first, room - space))
            rest = space - length
            if rest:
                if rest not in free:
                    free[rest] = []
                    insort(spaces, rest)
                free[rest].append((first, taken))
            rank, left = rank + taken, left - taken
    return plan


def cut_pieces(docs: DataFrame, room: int, tokenizer: str, end: int) -> DataFrame:
    """Tokenize each document and cut it into pieces of at most `room` ids, a short one first."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, offsets = encode(part.column("text"), end)
                sizes = np.diff(offsets)
                pieces = -(-sizes // room)
                owner = np.repeat(np.arange(len(sizes)), pieces)
                number = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                short = (sizes - 1) % room + 1
                start = np.where(number > 0, short[owner] + (number - 1) * room, 0)
                length = np.where(number > 0, room, short[owner])
                raw, begin = memoryview(ids.astype("<u4").tobytes()), offsets[:-1][owner] + start
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(begin.tolist(), (begin + length).tolist())]
                yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(owner)), "piece": pa.array(number, pa.int32()),
                                       "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crc, pa.int64())})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str, room: int = 2048, end: int = 0) -> DataFrame:
    """Give every document's ids a place in sequences of at most `room` ids.

    Takes doc_id and text; other columns are ignored.  Every document ends with the id
    `end`; a null or empty text is that id alone.  Only documents longer than `room` are
    cut.  Repeated rows are packed like any others.  Returns a row per piece: doc_id,
    piece, start (in its document), length, ids_crc32, sequence_id and offset.
    """
    pieces = stored(cut_pieces(docs, room, tokenizer, end))
    shares = pieces.count() // PIECES_PER_SHARE + 64
    # Ranks within a length come from shares of it, so a very common length is no one task's work.
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    sizes = pieces.groupBy("length", "share").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most `room` rows
    plan = docs.sparkSession.createDataFrame(plan_best_fit(counts, room), "length long, first long, after long, sequence long, offset long")
    within = Window.partitionBy("length", "share").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("place", F.row_number().over(within) - 1).join(sizes.drop("n"), ["length", "share"])
              .withColumn("rank", F.col("before") + F.col("place")))
    slot = (ranked.length == plan.length) & (ranked["rank"] >= plan["first"]) & (ranked["rank"] < plan.after)
    return ranked.join(F.broadcast(plan), slot).select(
        "doc_id", "piece", "start", ranked.length, "ids_crc32",
        (plan.sequence + ranked["rank"] - plan["first"]).alias("sequence_id"), "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), default_tokenizer())
