"""Find benchmark items that stand in documents, word for word or slightly edited.

Edit distance is hard to index, so item-sized windows are embedded by random walks (CGK):
few edits in a text become few differing places in its embedding.  Keys of a few sampled
places, repeated over several walks and samples, bring windows and items together; an exact
alignment of words decides.  Windows are only embedded near stretches that share enough word
pairs with items of that length, which no item within the allowed distance can lack.

Items of a few words are searched as they stand, without edits.  Scripts written without
spaces have no words to go by, so there such an item may begin and end at any character.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.storage import discard, stored
from tillscore.llm.symbols import BYTE_CODES, LOWER, SPACES, Rolling, Words, flat, mix, slices
from tillscore.sources.tables import read_table

LEAST_WORDS = 5  # shorter items must stand in a text without edits
EDITS = 4  # an item of n words may differ in n // EDITS of them
WALKS, SAMPLES, PLACES = 4, 12, 3
BLOCK_BYTES = 8 << 20  # item text that a task searches for at once
FILTER_BITS = 22
HEAD = 8  # units by which a short item is looked up
# First two UTF-8 bytes of Thai and Lao, Burmese, Khmer, Chinese and Japanese, and full-width characters.
UNSPACED = [(0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFA4, 0xEFAB), (0xEFBC, 0xEFBE), (0xF0A0, 0xF0B3)]


def words_of(texts: pa.Array) -> Words:
    data, offsets = flat(texts)
    return Words(LOWER[data], offsets)


class Units:
    """Words, cut further into single characters where a script is written without spaces."""

    def __init__(self, texts: pa.Array, words: Words):
        data = LOWER[flat(texts)[0]]
        two = data[:-1].astype(np.int64) << 8 | data[1:]
        alone = np.flatnonzero(np.logical_or.reduce([(two >= low) & (two <= high) for low, high in UNSPACED]))
        after = alone + np.where(data[alone] >= 0xF0, 4, 3)
        after = after[after < len(data)]
        starts = np.unique(np.concatenate([words.starts, alone, after[~SPACES[data[after]]]]))
        self.word = np.searchsorted(words.starts, starts, side="right") - 1
        ends = np.minimum(np.append(starts[1:], len(data))[: len(starts)], words.ends[self.word])
        self.offsets = np.searchsorted(self.word, words.offsets)
        self.rolling = Rolling(Rolling(BYTE_CODES[data]).spans(starts, ends))


def walk_keys(codes: np.ndarray, starts: np.ndarray, n: int) -> np.ndarray:
    """WALKS x SAMPLES keys for each window of n words, from its random-walk embeddings."""
    rng = np.random.Generator(np.random.PCG64(n))
    keys = np.zeros((len(starts), WALKS * SAMPLES), np.uint64)
    for walk in range(WALKS):
        places = rng.integers(0, 2 * n, (SAMPLES, PLACES))
        seeds = rng.integers(0, 1 << 63, 2 * n, dtype=np.uint64)
        at = np.zeros(len(starts), np.int64)
        for j in range(2 * n):
            here = np.where(at < n, codes[np.minimum(starts + at, len(codes) - 1)], np.uint64(0))
            for sample in np.flatnonzero((places == j).any(axis=1)):
                column = walk * SAMPLES + sample
                keys[:, column] = mix(keys[:, column] * np.uint64(31) + here + np.uint64(column))
            at += (mix(here ^ seeds[j]) & np.uint64(1)).astype(np.int64)
    return keys


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest word edits between the item and any stretch of the text: (edits, start, stop)."""
    row, origin = np.zeros(len(text) + 1, np.int64), np.arange(len(text) + 1)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item):
        change = row[:-1] + (text != word)
        drop = row[1:] + 1
        new, source = np.empty_like(row), np.empty_like(origin)
        new[0], source[0] = i + 1, 0
        new[1:], source[1:] = np.where(change <= drop, change, drop), np.where(change <= drop, origin[:-1], origin[1:])
        # Words of the text that the item lacks cost one each from the best place before them.
        low = np.minimum.accumulate(new - steps)
        best = np.maximum.accumulate(np.where(new - steps == low, steps, 0))
        row, origin = low + steps, source[best]
    stop = int(row.argmin())
    return int(row[stop]), int(origin[stop]), stop


class Items:
    """Benchmark items with their word pairs and embedding keys, by length in words."""

    def __init__(self, texts: pa.Array):
        words = words_of(texts)
        self.codes, self.offsets = words.codes, words.offsets
        sizes = np.diff(words.offsets)
        self.lengths = np.unique(sizes[sizes >= LEAST_WORDS])
        self.sizes, self.heads = sizes, {}
        short = np.flatnonzero((sizes > 0) & (sizes < LEAST_WORDS))
        if len(short):
            units = Units(texts, words)
            first, self.units = units.offsets[:-1], np.diff(units.offsets)
            self.whole = units.rolling.spans(first, units.offsets[1:])
            for head in np.unique(np.minimum(self.units[short], HEAD)).tolist():
                own = short[np.minimum(self.units[short], HEAD) == head]
                keys = units.rolling.spans(first[own], first[own] + head)
                order = np.argsort(keys)
                self.heads[head] = keys[order], own[order]
        pairs = Rolling(words.codes).grams(2)
        pair, length, self.keys = [], [], {}
        for n in self.lengths.tolist():
            own = np.flatnonzero(sizes == n)
            inside = np.unique(pairs[(words.offsets[own][:, None] + np.arange(n - 1)).ravel()])
            pair.append(inside)
            length.append(np.full(len(inside), n))
            keys = walk_keys(self.codes, words.offsets[own], n)
            order = np.argsort(keys.ravel())
            self.keys[n] = keys.ravel()[order], np.repeat(own, keys.shape[1])[order]
        self.pairs = np.concatenate([np.zeros(0, np.uint64), *pair])
        self.pair_length = np.concatenate([np.zeros(0, np.int64), *length])
        order = np.argsort(self.pairs, kind="stable")
        self.pairs, self.pair_length = self.pairs[order], self.pair_length[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.pairs >> np.uint64(64 - FILTER_BITS)] = True

    def exact(self, texts: pa.Array, words: Words) -> Iterator[tuple[int, int, int, int, int]]:
        """What search() yields, for the short items."""
        units = Units(texts, words)
        for head, (known, item) in self.heads.items():
            keys = units.rolling.grams(head)
            left, right = np.searchsorted(known, keys), np.searchsorted(known, keys, side="right")
            count = right - left
            hit = item[np.arange(count.sum()) + np.repeat(left - (np.cumsum(count) - count), count)]
            start = np.repeat(np.arange(len(keys)), count)
            doc = np.searchsorted(units.offsets, start, side="right") - 1
            inside = start + self.units[hit] <= units.offsets[doc + 1]
            hit, start, doc = hit[inside], start[inside], doc[inside]
            stop = start + self.units[hit]
            n = units.word[stop - 1] - units.word[start] + 1
            same = (units.rolling.spans(start, stop) == self.whole[hit]) & (n == self.sizes[hit])
            first = units.word[start] - words.offsets[doc]
            yield from zip(*(x[same].tolist() for x in (doc, hit, first, n, np.zeros_like(n))))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield (document, item, first word, words, edits) for every stretch that holds an item."""
        words = words_of(texts)
        if self.heads:
            yield from self.exact(texts, words)
        pairs = Rolling(words.codes).grams(2)
        at = np.flatnonzero(self.seen[pairs >> np.uint64(64 - FILTER_BITS)])
        first, last = np.searchsorted(self.pairs, pairs[at]), np.searchsorted(self.pairs, pairs[at], side="right")
        times = last - first
        place = np.repeat(at, times)
        length = self.pair_length[np.arange(times.sum()) + np.repeat(first - (np.cumsum(times) - times), times)]
        owner = np.searchsorted(words.offsets, place, side="right") - 1
        for n in np.unique(length).tolist():
            edits = n // EDITS
            need, reach = max(n - 1 - 2 * edits, 1), n + edits
            mine = length == n
            spots, docs = place[mine], owner[mine]
            if len(spots) < need:
                continue
            close = np.flatnonzero((spots[need - 1 :] - spots[: len(spots) - need + 1] < reach) & (docs[need - 1 :] == docs[: len(spots) - need + 1]))
            if not len(close):
                continue
            # Windows may start up to `reach` words before the first shared pair.
            low = np.maximum(spots[close + need - 1] - reach, words.offsets[docs[close]])
            high = np.minimum(spots[close], words.offsets[docs[close] + 1] - 1) + 1
            marks = np.bincount(low, minlength=len(words) + 1) - np.bincount(high, minlength=len(words) + 1)
            starts = np.flatnonzero(np.cumsum(marks) > 0)
            keys = walk_keys(words.codes, starts, n)
            known, item = self.keys[n]
            left, right = np.searchsorted(known, keys.ravel()), np.searchsorted(known, keys.ravel(), side="right")
            count = right - left
            hit = item[np.arange(count.sum()) + np.repeat(left - (np.cumsum(count) - count), count)]
            window = np.repeat(np.repeat(starts, keys.shape[1]), count)
            met, times = np.unique(hit * len(words) + window, return_counts=True)
            met = met[np.argsort(-times, kind="stable")]  # the likeliest windows settle those beside them
            yield from self.verify(words, n, np.stack([met // len(words), met % len(words)], axis=1))

    def verify(self, words: Words, n: int, met: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        edits, done = n // EDITS, defaultdict(list)
        for item, window in met.tolist():
            doc = int(np.searchsorted(words.offsets, window, side="right")) - 1
            if any(start - n + edits < window < stop for start, stop in done[item, doc]):
                continue
            low, high = max(window - edits, int(words.offsets[doc])), min(window + n + 2 * edits, int(words.offsets[doc + 1]))
            own, near = self.codes[self.offsets[item] : self.offsets[item + 1]], words.codes[low:high]
            if len(own) - sum(map(set(near.tolist()).__contains__, own.tolist())) > edits:
                continue  # each edit accounts for one missing word at most
            distance, start, stop = align(own, near)
            if distance <= edits:
                done[item, doc].append((low + start, low + stop))
                yield doc, item, low + start - int(words.offsets[doc]), stop - start, distance


FOUND = "doc_id long, item_id long, first_word long, n_words long, edits long"


def blocks_of(benchmark: DataFrame) -> Iterator[pa.Table]:
    """The items in tables of bounded size, one at a time."""
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    for block in range(blocks):
        yield benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()


def find_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every place where a benchmark item stands in a document with at most a quarter of its words edited.

    Takes doc_id and text, and item_id and text; other columns are ignored.  Words are
    compared without regard to the case of A-Z.  Returns doc_id, item_id, first_word,
    n_words and edits.  Null and empty texts hold nothing, items of fewer than five words
    are found without edits only, and repeated documents or items are each reported.  Items are searched in
    blocks of bounded size, so a large benchmark takes more passes, not more memory.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def searched(items: pa.Table) -> DataFrame:
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(items.column("text"))
            for batch in batches:
                for part in slices(batch, "text"):
                    rows = np.array(list(known.search(part.column("text"))), np.int64).reshape(-1, 5)
                    ids = items.column("item_id").to_numpy(zero_copy_only=False)
                    yield pa.record_batch({"doc_id": part.column("doc_id").take(pa.array(rows[:, 0])), "item_id": pa.array(ids[rows[:, 1]], pa.int64(), from_pandas=True),
                                           **{c: pa.array(rows[:, i]) for i, c in enumerate(("first_word", "n_words", "edits"), 2)}})

        return docs.mapInArrow(search, FOUND)

    found: list[DataFrame] = []
    for items in blocks_of(benchmark):
        if found:
            found[-1] = stored(found[-1])  # its items are no longer held
        found.append(searched(items))
    return reduce(DataFrame.unionByName, found)


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of docs whose text holds no benchmark item, with all their columns.

    Each block of a large benchmark is searched in what the blocks before it left.
    """
    def dropped(docs: DataFrame, items: pa.Table) -> DataFrame:
        def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known = Items(items.column("text"))
            for batch in batches:
                for part in slices(batch, "text"):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row[0] for row in known.search(part.column("text"))]] = False
                    yield part.filter(pa.array(clean))

        return docs.mapInArrow(keep, docs.schema)

    kept, last = docs, None
    for number, items in enumerate(blocks_of(benchmark)):
        if number:
            kept = stored(kept)  # the items of the block before are no longer held
            if last is not None:
                discard(last)
            last = kept
        kept = dropped(kept, items)
    return kept


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where benchmark items stand in the documents."""
    return find_items(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
