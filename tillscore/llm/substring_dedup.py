"""Remove passages of many words that stand more than once in a corpus.

Candidate passages come from `repeats`.  Each group's suffixes are split by prefixes of
varying length into parts of bounded size; each part's suffix tree is grown from the root
by one word at a time, and its internal nodes at the minimum depth are the repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillscore.llm.repeats import Chunk, Windows, repeated_windows
from tillscore.llm.symbols import Words, flat
from tillscore.sources.tables import read_table

PART = 1 << 18  # suffixes whose tree is grown at once


def prefix_parts(words: np.ndarray, suffixes: np.ndarray, length: int, depth: int = 0) -> Iterator[tuple[np.ndarray, int]]:
    """Split suffixes into parts of at most PART, cut only between different prefixes.

    Yields each part with the number of first words that all of it shares.  A prefix with
    more suffixes is split by its next word; suffixes equal over `length` words stay together.
    """
    if len(suffixes) <= PART or depth == length:
        yield suffixes, depth
        return
    suffixes = suffixes[np.argsort(words[suffixes + depth], kind="stable")]
    next_word = words[suffixes + depth]
    edges = np.concatenate([[0], np.flatnonzero(next_word[1:] != next_word[:-1]) + 1, [len(suffixes)]])
    begin = 0
    while begin < len(suffixes):
        end = edges[np.searchsorted(edges, begin + PART, side="right") - 1]
        if end > begin:
            yield suffixes[begin:end], depth
        else:
            end = edges[np.searchsorted(edges, begin, side="right")]
            yield from prefix_parts(words, suffixes[begin:end], length, depth + 1)
        begin = end


def deep_nodes(words: np.ndarray, offsets: np.ndarray, length: int) -> np.ndarray:
    """For each window of `length` words inside a passage, its node in the suffix trees.

    Equal windows share a node; a window like no other has one of its own.
    """
    words = np.unique(words, return_inverse=True)[1]  # small numbers for 64-bit codes
    windows = np.diff(offsets) - length + 1
    start = np.arange(windows.sum()) + np.repeat(offsets[:-1] - (np.cumsum(windows) - windows), windows)
    node_of = np.arange(len(words), dtype=np.int64)
    for suffixes, depth in prefix_parts(words, start, length):
        node = np.zeros(len(suffixes), np.int64)
        for level in range(depth, length):
            key = node << 32 | words[suffixes + level]
            order = np.argsort(key, kind="stable")
            new = np.ones(len(order) + 1, bool)
            new[1:-1] = key[order][1:] != key[order][:-1]
            inner = ~(new[:-1] & new[1:])  # a child with one suffix is a leaf
            suffixes, node = suffixes[order[inner]], np.cumsum(new[:-1])[inner]
            if not len(suffixes):
                break
        if len(suffixes):
            first = np.ones(len(suffixes), bool)
            first[1:] = node[1:] != node[:-1]
            node_of[suffixes] = suffixes[first][np.cumsum(first) - 1]
    return node_of[start]


def word_chunk(table: pa.Table) -> Chunk:
    words = Words(*flat(table.column("text")))
    return Chunk(words.codes, words.codes, words.offsets)


KEPT = "doc_id long, n_words long, n_removed long, kept string"


def report_kept(table: pa.Table, chunk: Chunk, covered) -> pa.Table:
    gone = covered(lambda places, own: places > 1)
    data, offsets = flat(table.column("text"))
    words = Words(data, offsets)
    count = np.diff(words.offsets)
    removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.offsets])
    # A kept word takes the white space behind it along, except a document's last one.
    owner = np.repeat(np.arange(len(count)), count)[~gone]
    start, stop = words.starts[~gone], words.ends[~gone]
    last = np.ones(len(owner), bool)
    last[:-1] = owner[1:] != owner[:-1]
    until = np.append(words.starts, len(data))[np.flatnonzero(~gone) + 1]
    until = np.where(last, stop, np.minimum(until, offsets[1:][owner]))
    marks = np.bincount(start, minlength=len(data) + 1) - np.bincount(until, minlength=len(data) + 1)
    keep = np.cumsum(marks)[: len(data)] > 0
    untouched = np.repeat(removed == 0, np.diff(offsets))
    keep |= untouched
    size = np.concatenate([[0], np.cumsum(keep)])[offsets]
    kept = pa.Array.from_buffers(pa.string(), table.num_rows, [None, pa.py_buffer(size.astype(np.int32)), pa.py_buffer(data[keep])])
    return pa.table({"doc_id": table.column("doc_id"), "n_words": pa.array(count), "n_removed": pa.array(removed), "kept": kept})


def remove_repeats(docs: DataFrame, length: int = 35, gram: int = 8) -> DataFrame:
    """Cut every word covered by `length` consecutive words that also start anywhere else.

    Takes doc_id and text; other columns are ignored.  Words are what white space
    separates.  All places of a repeat lose it, within one document too.  Returns doc_id,
    n_words, n_removed and kept (the text without the removed words; unchanged where
    nothing repeats).  Null texts are empty.  Repeated rows are copies like any others.
    """
    windows = Windows(length, gram, word_chunk, np.ones_like, np.add, deep_nodes)
    return repeated_windows(docs, windows, np.dtype(np.uint64), report_kept, KEPT)


def cut_repeats(docs: DataFrame, length: int = 35, gram: int = 8) -> DataFrame:
    """The same rows and columns, with repeated passages cut from text and n_chars kept true."""
    def report(table: pa.Table, chunk: Chunk, covered) -> pa.Table:
        return pa.table({"row": table.column("row"), "kept": report_kept(table, chunk, covered).column("kept")})

    windows = Windows(length, gram, word_chunk, np.ones_like, np.add, deep_nodes)
    rows = docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))
    schema = StructType([rows.schema["row"], StructField("kept", StringType())])
    out = repeated_windows(rows, windows, np.dtype(np.uint64), report, schema)
    values = {"text": F.col("kept"), "n_chars": F.length("kept").cast(docs.schema["n_chars"].dataType) if "n_chars" in docs.columns else None}
    return out.select(*((values[c] if c in values else F.col("row")[c]).alias(c) for c in docs.columns))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from each document, with a digest of the kept words joined by one space."""
    out = remove_repeats(read_table(spark, data_dir, "documents"))
    words = F.trim(F.regexp_replace("kept", r"[ \t-\r]+", " "))
    return out.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
