"""Remove byte strings that already stand in an earlier document.

Candidate passages come from `repeats`.  Within a group, equal strings are found on the
Burrows-Wheeler transform of its passages: breadth-first backward extension derives the
common prefixes of neighbouring suffixes by increasing value and stops at the minimum
length, so the intervals that are left hold exactly the suffixes that agree that far.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.repeats import Chunk, Windows, repeated_windows
from tillscore.llm.symbols import BYTE_CODES, flat
from tillscore.sources.tables import read_table


def in_order(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Places sorted by two numbers of `bits` bits, then by place; and which differ from the one before."""
    if 3 * bits <= 64:  # both numbers and the place fit one: sorting that is much faster than sorting places
        shift = np.uint64(bits)
        key = np.sort((high << shift | low) << shift | np.arange(len(high), dtype=np.uint64))
        order, key = (key & np.uint64((1 << bits) - 1)).astype(np.int64), key >> shift
    else:
        key = high << np.uint64(32) | low
        order = np.argsort(key, kind="stable")
        key = key[order]
    new = np.ones(len(key), bool)
    new[1:] = key[1:] != key[:-1]
    return order, new


def suffix_order(text: np.ndarray, ends: np.ndarray, longest: int) -> np.ndarray:
    """Suffixes in order, by prefix doubling; 0 ends a passage, and ties keep text order.

    `ends` holds, for each position, where its passage's end mark stands.
    """
    n = len(text)
    left = ends - np.arange(n)

    def ahead(values: np.ndarray, k: int) -> np.ndarray:
        """The value k places on, or 0 past the passage's end."""
        shifted = np.zeros(n, np.uint64)
        if k < n:
            shifted[: n - k] = np.where(left[: n - k] >= k, values[k:], 0)
        return shifted

    rank = text.astype(np.uint64) << np.uint64(9) | ahead(text, 1)
    width = 2
    while True:
        order, new = in_order(rank, ahead(rank, width), max(18, n.bit_length()))
        width *= 2
        if width > longest or new.all():
            return order
        rank[order] = np.cumsum(new)


def equal_prefix_groups(values: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each window of `length` bytes inside a passage, a number shared by equal windows."""
    sizes = np.diff(offsets)
    passages = len(sizes)
    text = np.zeros(len(values) + passages, np.uint16)
    place = np.arange(len(values)) + np.repeat(np.arange(passages), sizes)
    text[place] = values.astype(np.uint16) + 1
    marks = offsets[1:] + np.arange(passages)
    ends = np.repeat(marks, sizes + 1)
    order = suffix_order(text, ends, int(sizes.max()))
    n = len(text)
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    # A suffix extended backwards by one byte lands at rank[position - 1]; seen from there,
    # `source` is where the extended suffix came from.
    source = rank[np.minimum(order + 1, n - 1)]
    first = text[order]
    boundary = np.ones(n, bool)
    boundary[1:] = (first[1:] != first[:-1]) | (first[1:] == 0)
    open_ = np.flatnonzero(~boundary)
    low, high, gone = source[open_ - 1], source[open_], 0
    for _ in range(length - 1):
        if not len(open_):
            break
        seen = np.cumsum(boundary, dtype=np.int32)
        split = seen.take(high) != seen.take(low)
        boundary[open_[split]] = True
        gone += np.count_nonzero(split)
        if gone > len(open_) / 8:  # those split before stay split, so they need not be dropped each time
            together = np.flatnonzero(~split)
            open_, low, high, gone = open_.take(together), low.take(together), high.take(together), 0
    group = np.cumsum(boundary)
    windows = sizes - length + 1
    start = np.arange(windows.sum()) + np.repeat(offsets[:-1] + np.arange(passages) - (np.cumsum(windows) - windows), windows)
    return group[rank[start]]


def byte_chunk(table: pa.Table) -> Chunk:
    data, offsets = flat(table.column("text"))
    return Chunk(BYTE_CODES[data], data, offsets)


KEPT = "doc_id long, n_bytes long, kept binary, spans array<struct<start: int, stop: int>>"


def report_kept(table: pa.Table, chunk: Chunk, covered) -> pa.Table:
    gone = covered(lambda earliest, own: earliest < own)
    before = np.concatenate([[0], np.cumsum(~gone)])[chunk.offsets]
    edge = np.zeros(len(gone) + 1, bool)
    edge[:-1] = gone
    inner = np.zeros(len(gone) + 1, bool)
    inner[1:] = gone
    cut = chunk.offsets[chunk.offsets < len(gone)]
    begins = edge & ~inner
    begins[cut] = edge[cut]
    finishes = inner & ~edge
    cut = chunk.offsets[chunk.offsets > 0]
    finishes[cut] = inner[cut]
    start, stop = np.flatnonzero(begins), np.flatnonzero(finishes)
    at = np.searchsorted(start, chunk.offsets)
    base = np.repeat(chunk.offsets[:-1], np.diff(at))
    spans = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (start - base, stop - base)], ["start", "stop"])
    kept = pa.Array.from_buffers(pa.binary(), table.num_rows, [None, pa.py_buffer(before.astype(np.int32)), pa.py_buffer(chunk.values[~gone])])
    return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pa.array(np.diff(chunk.offsets)), "kept": kept,
                     "spans": pa.ListArray.from_arrays(pa.array(at, pa.int32()), spans)})


def remove_earlier_text(docs: DataFrame, length: int = 50, gram: int = 20) -> DataFrame:
    """Cut every byte covered by a `length`-byte string that also starts in an earlier document.

    Takes doc_id and text; other columns are ignored.  Returns doc_id, n_bytes, kept (the
    remaining bytes) and spans (the removed stretches).  Null texts are empty and come back
    empty.  Rows without doc_id count as last.  Rows that share a doc_id do not remove
    text from each other.  An empty table gives an empty result.
    """
    windows = Windows(length, gram, byte_chunk, lambda ids: ids, np.minimum, equal_prefix_groups)
    return repeated_windows(docs, windows, np.dtype(np.uint8), report_kept, KEPT)


def earlier_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and stretches removed from each document, with a digest of what is left."""
    out = remove_earlier_text(read_table(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                      F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
