"""Store documents as Huffman-coded token ids, and read them back.

A folder holds two Parquet tables.  `codebook` has each id's code length; lengths are at
most 16 bits and the codes are canonical, so they follow from the lengths.  `segments` has
a row per run of documents in doc_id order: their ids and token counts, the coded bits, and
the bit offset of every BLOCK-th token.  Blocks can be decoded independently, which the
reader uses to decode all blocks of a segment side by side through one table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillscore.llm.storage import shared_folder, stored
from tillscore.llm.symbols import slices
from tillscore.llm.tokens import default_tokenizer, encoder
from tillscore.sources.tables import read_table

BLOCK = 1024
LONGEST = 16
SEGMENTS = "part int, number int, n_tokens long, doc_ids binary, sizes binary, checkpoints binary, bits binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Optimal code lengths of at most `longest` bits, by package-merge; 0 for unused symbols."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    leaves = used[np.argsort(counts[used], kind="stable")]
    weights = counts[leaves].astype(np.int64)
    rows, level = [], weights
    is_leaf = np.ones(len(level), bool)
    for _ in range(longest):
        rows.append(is_leaf)
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([weights, pairs])
        order = np.argsort(merged, kind="stable")
        level, is_leaf = merged[order], order < len(weights)
    take = 2 * len(leaves) - 2
    for is_leaf in reversed(rows):
        own = int(is_leaf[:take].sum())
        lengths[leaves[:own]] += 1
        take = 2 * (take - own)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of (length, id), each the previous one plus 1, shifted to its length."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    steps = np.uint64(1) << (np.uint64(LONGEST) - lengths[order].astype(np.uint64))
    codes = np.zeros(len(lengths), np.uint64)
    codes[order] = (np.cumsum(steps) - steps) // steps
    return codes


def encode_bits(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    sizes = lengths[ids].astype(np.int64)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    total = int(ends[-1]) if len(ends) else 0
    value = codes[ids] << (64 - (starts & 31) - sizes).astype(np.uint64)
    word, n = starts >> 5, (total >> 5) + 2
    high = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n)
    high[1:] += np.bincount(word, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)[:-1]
    return high.astype(np.uint64).astype(">u4").tobytes(), starts[::BLOCK]


def decode_table(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id and the code length for every value that the next LONGEST bits can have."""
    used = np.flatnonzero(lengths)
    order = used[np.argsort(lengths[used], kind="stable")]
    span = 1 << (LONGEST - lengths[order].astype(np.int64))
    ids = np.zeros(1 << LONGEST, np.uint32)
    ids[: span.sum()] = np.repeat(order, span)
    return ids, lengths[ids].astype(np.int64)


def decode_bits(bits: bytes, checkpoints: np.ndarray, n: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    data = np.frombuffer(bits + b"\0\0\0\0", np.uint8).astype(np.uint32)
    ahead = data[:-3] << 16 | data[1:-2] << 8 | data[2:-1]
    last = len(ahead) - 1
    out = np.zeros((BLOCK, len(checkpoints)), np.uint32)
    at = checkpoints.astype(np.int64)
    for step in range(min(BLOCK, n)):
        peek = ahead[np.minimum(at >> 3, last)] >> (8 - (at & 7)).astype(np.uint32) & 0xFFFF
        out[step] = table[0][peek]
        at += table[1][peek]
    return out.T.ravel()[:n]


def write_ids(docs: DataFrame, folder: str, tokenizer: str, end: int = 0) -> None:
    """Tokenize every document, append `end`, and write all ids in ascending doc_id order.

    Takes doc_id and text; other columns are ignored.  Null and empty texts are the end id
    alone.  Rows without doc_id come first, and rows sharing a doc_id stay side by side.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part_number, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, offsets = encoder(tokenizer).encode(part.column("text"), end)
                counts = np.bincount(ids, minlength=1 << 16)
                lengths = code_lengths(counts)
                bits, checkpoints = encode_bits(ids, lengths, canonical_codes(lengths))
                doc_ids = part.column("doc_id")
                known = np.packbits(doc_ids.is_valid().to_numpy(zero_copy_only=False)).tobytes()
                row = (part_number, number, len(ids), doc_ids.fill_null(0).to_numpy().astype("<i8").tobytes() + known,
                       np.diff(offsets).astype("<i8").tobytes(), checkpoints.astype("<i8").tobytes(), bits,
                       counts.astype("<u4").tobytes(), lengths.tobytes())
                yield pa.RecordBatch.from_pylist([dict(zip(draft_schema.names, row))], schema=draft_schema)
                number += 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), "<u4")
        used = np.flatnonzero(total)
        yield pa.record_batch({"id": pa.array(used, pa.int32()), "n": pa.array(total[used])})

    # Tokenizing is the costly step, so it runs once: drafts hold each segment under a code of its own.
    draft_schema = pa.schema([("part", pa.int32()), ("number", pa.int32()), ("n_tokens", pa.int64()),
                              *((c, pa.binary()) for c in ("doc_ids", "sizes", "checkpoints", "bits", "counts", "lengths"))])
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    drafts = stored(docs.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
                    .mapInArrow(pack, SEGMENTS + ", counts binary, lengths binary"))
    counts = np.zeros(1 << 16, np.int64)
    rows = drafts.select("counts").mapInArrow(count, "id int, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()  # one row per known id
    counts[rows.column("id").to_numpy()] = rows.column("n").to_numpy()
    lengths = code_lengths(counts)
    codes = canonical_codes(lengths)
    used = np.flatnonzero(lengths)
    spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int").coalesce(1).write.parquet(f"{folder}/codebook")

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = decode_table(np.frombuffer(row.pop("lengths"), np.uint8))
                ids = decode_bits(row["bits"], np.frombuffer(row["checkpoints"], "<i8"), row["n_tokens"], own)
                row["bits"], checkpoints = encode_bits(ids, lengths, codes)
                row["checkpoints"] = checkpoints.astype("<i8").tobytes()
                yield pa.RecordBatch.from_pylist([row], schema=pa.schema(list(draft_schema)[:7]))

    drafts.drop("counts").mapInArrow(recode, SEGMENTS).write.parquet(f"{folder}/segments")


def read_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored document: doc_id, start (ids of all documents before it), n_tokens, ids (32-bit little-endian)."""
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.parquet(f"{folder}/codebook").collect():  # one row per known id
        lengths[row.id] = row.bits
    segments = spark.read.schema(SEGMENTS).parquet(f"{folder}/segments")
    sizes = segments.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    earlier = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("part", earlier(Window.orderBy("part")).alias("base"))  # one row per file
    starts = (sizes.withColumn("before", earlier(Window.partitionBy("part").orderBy("number"))).join(parts, "part")
              .select("part", "number", (F.col("base") + F.col("before")).alias("start")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decode_table(lengths)
        for batch in batches:
            for row in range(batch.num_rows):
                n, doc_ids, sizes, checkpoints, bits, start = (batch.column(c)[row].as_py() for c in ("n_tokens", "doc_ids", "sizes", "checkpoints", "bits", "start"))
                sizes = np.frombuffer(sizes, "<i8")
                ids = decode_bits(bits, np.frombuffer(checkpoints, "<i8"), n, table)
                ends = np.cumsum(sizes)
                known = np.unpackbits(np.frombuffer(doc_ids, np.uint8, offset=8 * len(sizes)), count=len(sizes)).astype(bool)
                offsets = np.concatenate([[0], 4 * ends]).astype(np.int32)
                yield pa.record_batch({
                    "doc_id": pa.array(np.frombuffer(doc_ids, "<i8", len(sizes)), pa.int64(), mask=~known),
                    "start": pa.array(start + ends - sizes), "n_tokens": pa.array(sizes),
                    "ids": pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])})

    return segments.join(starts, ["part", "number"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place and checksum."""
    folder = shared_folder(spark)
    write_ids(read_table(spark, data_dir, "documents"), folder, default_tokenizer())
    return read_ids(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
