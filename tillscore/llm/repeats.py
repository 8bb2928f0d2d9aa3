"""Find every window of a fixed length that stands in more than one place of a corpus.

The search runs in three passes over documents dealt into chunks of a few MB:

1. Every window has an anchor, the lowest-hashing gram inside it, so equal windows have
   equal anchors.  Chunks send their distinct anchors and learn which of them occur again.
2. For anchors that recur, chunks send the text around them once per distinct wording,
   grouped by anchor.  A group therefore holds all windows that could be equal to each
   other, and a solver (Burrows-Wheeler intervals or suffix trees) finds the equal ones.
3. Chunks get the findings for each wording they sent and apply them to every document.

A passage shared by a third of all documents is sent once per chunk, not once per
document, and no task ever holds more than a chunk or a group.  The chunks' exchange is
the same in all passes, so Spark writes it once and reuses it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillscore.llm.symbols import Rolling, flat, mix, within

CHUNK_BYTES = 2 << 20
RUN = 64  # windows in one wording at most, so that periodic text stays in small pieces
NO_ID = np.iinfo(np.int64).max


@dataclass
class Chunk:
    """One chunk's symbols: codes for hashing, values to compare, and document offsets."""

    codes: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Windows:
    """What to look for.

    `length` symbols make a window and `gram` symbols an anchor.  `weigh` gives each
    document's weight from (ids); `combine` merges the weights of equal windows.  `solve`
    takes (values, offsets of the wordings among them, length) and returns a group number
    for each window, equal for equal windows.
    """

    length: int
    gram: int
    split: Callable[[pa.Table], Chunk]
    weigh: Callable[[np.ndarray], np.ndarray]
    combine: np.ufunc
    solve: Callable[[np.ndarray, np.ndarray, int], np.ndarray]


@dataclass
class Runs:
    """Stretches of windows that share an anchor: first window, window count, anchor, document."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    owner: np.ndarray


def runs(chunk: Chunk, length: int, gram: int) -> Runs:
    grams, span = Rolling(chunk.codes).grams(gram), length - gram + 1
    n = len(chunk.codes) - length + 1
    if n <= 0:
        return Runs(*(np.zeros(0, np.int64) for _ in range(2)), np.zeros(0, np.uint64), np.zeros(0, np.int64))
    low = np.uint64((1 << 24) - 1)
    best = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    width = 1
    while width < span:  # the minimum of `span` neighbours by doubling
        step = min(width, span - width)
        best = np.minimum(best[:-step], best[step:])
        width += step
    best = best[:n]
    valid = within(chunk.offsets, length, n)
    owner = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(chunk.offsets))[:n]
    new = np.ones(n, bool)
    new[1:] = (best[1:] != best[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new & valid)
    edge = np.flatnonzero(new | ~valid)
    after = np.append(edge, n)[np.searchsorted(edge, first, side="right")]
    count = after - first
    if len(count) and count.max() > RUN:
        pieces = -(-count // RUN)
        part = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        first, whole, best_at = np.repeat(first, pieces) + part * RUN, np.repeat(count, pieces), np.repeat(best[first], pieces)
        count = np.minimum(whole - part * RUN, RUN)
    else:
        best_at = best[first]
    place = first + ((best_at & low).astype(np.int64) - first) % (1 << 24)
    return Runs(first, count, grams[place], owner[first])


def ids_of(table: pa.Table) -> np.ndarray:
    return table.column("doc_id").fill_null(NO_ID).to_numpy().astype(np.int64)


def ordered(table: pa.Table) -> pa.Table:
    """The same order on every read; rows equal in both columns are interchangeable."""
    ids = ids_of(table)
    if len(np.unique(ids)) == len(ids):
        return table.take(np.argsort(ids, kind="stable"))
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


@dataclass
class Wordings:
    """Distinct wordings around recurring anchors, and which run has which of them."""

    start: np.ndarray
    count: np.ndarray
    anchor: np.ndarray
    weight: np.ndarray
    runs: Runs
    of_run: np.ndarray


def wordings(chunk: Chunk, ids: np.ndarray, w: Windows, again: np.ndarray, groups: int) -> Wordings:
    found = runs(chunk, w.length, w.gram)
    keep = np.isin(short_key(found.anchor, groups), again)
    found = Runs(*(x[keep] for x in (found.start, found.count, found.anchor, found.owner)))
    digest = Rolling(chunk.codes).spans(found.start, found.start + found.count + w.length - 1)
    digest = mix(digest ^ found.anchor + found.count.astype(np.uint64))
    order = np.argsort(digest, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = digest[order][1:] != digest[order][:-1]
    number = np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    first = order[new]
    weight = w.combine.reduceat(w.weigh(ids)[found.owner][order], np.flatnonzero(new)) if len(order) else np.zeros(0, np.int64)
    return Wordings(found.start[first], found.count[first], found.anchor[first], weight, found, number)


def group_of(anchor: np.ndarray, groups: int) -> np.ndarray:
    return (anchor >> np.uint64(32)).astype(np.int64) % groups


def short_key(anchor: np.ndarray, groups: int) -> np.ndarray:
    """Group number and 32 bits of the anchor: a rare clash only lets a unique anchor through."""
    return group_of(anchor, groups) << 32 | (anchor & np.uint64(0xFFFFFFFF)).astype(np.int64)


def stretches(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places start, start + 1, ... of each stretch, one stretch after the other."""
    end = np.cumsum(size)
    return np.repeat(start - (end - size), size) + np.arange(end[-1] if len(end) else 0)


def cells(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Consecutive pieces of an array as binary cells, without a step in Python for each."""
    edges = np.ascontiguousarray(edges, np.int64) * values.itemsize
    return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def opened(column: pa.ChunkedArray, kind: type | np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The array that `cells` cut up, and its edges; null cells are empty."""
    data, offsets = flat(column)
    return data.view(kind), offsets // np.dtype(kind).itemsize


def filled(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which pieces hold anything, and the edges of these."""
    some = np.flatnonzero(np.diff(edges))
    return some, np.append(edges[some], edges[-1])


ANCHORS = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("keys", pa.binary())])
AGAIN = pa.schema([("chunk", pa.int64()), ("keys", pa.binary())])
SENT = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), *((x, pa.binary()) for x in ("count", "anchor", "weight", "values"))])
FOUND = pa.schema([("chunk", pa.int64()), ("bucket", pa.int64()), ("at", pa.binary()), ("weight", pa.binary())])
KIND = {"int64": "long", "binary": "binary"}


def ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {KIND[str(f.type)]}" for f in schema)


def solve_group(table: pa.Table, w: Windows, kind: np.dtype) -> pa.Table:
    """Weights of all windows of one group, for each chunk that sent some of them."""
    count, edges = opened(table.column("count"), np.uint8)
    anchor, weight, values = (opened(table.column(n), t)[0] for n, t in (("anchor", np.uint32), ("weight", np.int64), ("values", kind)))
    size = count.astype(np.int64) + w.length - 1
    begin = np.cumsum(size) - size
    digest = Rolling(values.astype(np.uint64) + np.uint64(1)).spans(begin, begin + size)
    order = np.lexsort((digest, anchor))
    new = np.ones(len(order), bool)
    new[1:] = digest[order][1:] != digest[order][:-1]
    first, number = order[new], np.empty(len(order), np.int64)
    number[order] = np.cumsum(new) - 1
    total = w.combine.reduceat(weight[order], np.flatnonzero(new))
    # A wording that is its anchor's only one has no window in common with another.
    alone = np.ones(len(first), bool)
    same = anchor[first][1:] == anchor[first][:-1]
    alone[1:] &= ~same
    alone[:-1] &= ~same
    windows = count[first].astype(np.int64)
    at = np.cumsum(windows) - windows
    result = np.repeat(total, windows)
    rest = np.flatnonzero(~alone)
    if len(rest):
        lengths = size[first[rest]]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        group = w.solve(values[stretches(begin[first[rest]], lengths)], offsets, w.length)
        place = stretches(at[rest], windows[rest])
        order = np.argsort(group, kind="stable")
        edge = np.ones(len(order), bool)
        edge[1:] = group[order][1:] != group[order][:-1]
        merged = w.combine.reduceat(result[place][order], np.flatnonzero(edge))
        result[place[order]] = merged[np.cumsum(edge) - 1]
    # What every wording sent gets back, as weights and the windows from which they hold.
    weights = result[stretches(at[number], windows[number])]
    rows = np.concatenate([[0], np.cumsum(windows[number])])[edges]
    change = np.ones(len(weights), bool)
    change[1:] = weights[1:] != weights[:-1]
    change[rows[:-1]] = True
    since = np.flatnonzero(change)
    edges = np.searchsorted(since, rows)
    own = (since - np.repeat(rows[:-1], np.diff(edges))).astype(np.int32)
    return pa.table([table.column("chunk"), table.column("bucket"), cells(own, edges), cells(weights[since], edges)], schema=FOUND)


def repeated_windows(docs: DataFrame, w: Windows, kind: np.dtype, report: Callable, schema: str | StructType,
                     chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Run `report` on every chunk with the weight of each document's windows.

    `docs` has doc_id and text, and may have a struct column `row` that `report` passes on.  `report` takes (table, chunk, covered), where
    `covered(test)` marks the symbols inside windows for which `test(weight, id)` holds,
    and returns a table of `schema`.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(c for c in docs.columns if c == "row"))
    size = docs.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    chunks = max(1, -(-size // chunk_bytes))
    groups = max(1, -(-size // (3 * chunk_bytes)))
    docs = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))), F.lit(chunks)))

    def anchors(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = runs(w.split(ordered(table)), w.length, w.gram)
        keys, times = np.unique(short_key(found.anchor, groups), return_counts=True)
        keys = np.repeat(keys, np.minimum(times, 2))  # twice, if the chunk alone has it again
        some, edges = filled(np.searchsorted(keys, np.arange(groups + 1) << 32))
        return pa.table([np.full(len(some), key[0].as_py()), some, cells(keys.astype(np.uint32), edges)], schema=ANCHORS)

    def again(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        every, edges = opened(table.column("keys"), np.uint32)
        order = np.sort(every.astype(np.uint64) << np.uint64(32) | np.arange(len(every), dtype=np.uint64))
        same = order[1:] >> np.uint64(32) == order[:-1] >> np.uint64(32)
        place = (order & np.uint64(0xFFFFFFFF)).astype(np.int64)
        hit = np.zeros(len(every), bool)
        hit[place[1:][same]] = hit[place[:-1][same]] = True
        some, edges = filled(np.concatenate([[0], np.cumsum(hit)])[edges])
        return pa.table([table.column("chunk").take(pa.array(some)), cells(key[0].as_py() << 32 | every[hit].astype(np.int64), edges)], schema=AGAIN)

    def look_up(table: pa.Table, replies: pa.Table) -> tuple[pa.Table, Chunk, np.ndarray, Wordings]:
        table = ordered(table)
        chunk, ids = w.split(table), ids_of(table)
        keys, _ = opened(replies.column("keys"), np.int64)
        return table, chunk, ids, wordings(chunk, ids, w, keys, groups)

    def by_group(found: Wordings) -> tuple[np.ndarray, np.ndarray]:
        """The wordings in the order of their groups, and where each group begins."""
        group = group_of(found.anchor, groups)
        order = np.argsort(group, kind="stable")
        return order, np.searchsorted(group[order], np.arange(groups + 1))

    def send(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        if not table.num_rows:
            return SENT.empty_table()
        _, chunk, _, found = look_up(table, replies)
        order, edges = by_group(found)
        some, edges = filled(edges)
        size = found.count[order] + w.length - 1
        values = chunk.values[stretches(found.start[order], size)].astype(kind)
        return pa.table([np.full(len(some), key[0].as_py()), some, cells(found.count[order].astype(np.uint8), edges),
                         cells(found.anchor[order].astype(np.uint32), edges), cells(found.weight[order], edges),
                         cells(values, np.concatenate([[0], np.cumsum(size)])[edges])], schema=SENT)

    def finish(key: tuple[pa.Scalar, ...], table: pa.Table, replies: pa.Table) -> pa.Table:
        table, chunk, ids, found = look_up(table, replies)
        at = np.cumsum(found.count) - found.count
        order, edges = by_group(found)
        # Answers come for each group that was sent something, about its windows in the order sent.
        answers = replies.filter(replies.column("bucket").is_valid()).sort_by("bucket")
        since, cut = opened(answers.column("at"), np.int32)
        value, _ = opened(answers.column("weight"), np.int64)
        begin = np.concatenate([[0], np.cumsum(found.count[order])])
        since = since + np.repeat(begin[edges[answers.column("bucket").to_numpy()]], np.diff(cut))
        weights = np.zeros(begin[-1], np.int64)
        weights[stretches(at[order], found.count[order])] = np.repeat(value, np.diff(np.append(since, begin[-1])))

        def covered(test: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
            runs_, size = found.runs, found.runs.count
            window = stretches(runs_.start, size)
            weight = weights[stretches(at[found.of_run], size)]
            hit = window[test(weight, np.repeat(ids[runs_.owner], size))]
            marks = np.bincount(hit, minlength=len(chunk.codes) + 1) - np.bincount(hit + w.length, minlength=len(chunk.codes) + 1)
            return np.cumsum(marks)[: len(chunk.codes)] > 0

        return report(table, chunk, covered)

    first = docs.groupBy("chunk").applyInArrow(anchors, ddl(ANCHORS))
    recurring = first.groupBy("bucket").applyInArrow(again, ddl(AGAIN))
    sent = docs.groupBy("chunk").cogroup(recurring.groupBy("chunk")).applyInArrow(send, ddl(SENT))
    solved = sent.groupBy("bucket").applyInArrow(lambda table: solve_group(table, w, kind), ddl(FOUND))
    replies = (recurring.withColumns({"bucket": F.lit(None).cast("long"), "at": F.lit(None).cast("binary"), "weight": F.lit(None).cast("binary")})
               .unionByName(solved.withColumn("keys", F.lit(None).cast("binary"))))
    return docs.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(finish, schema)
