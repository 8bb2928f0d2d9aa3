"""Find toxic passages by maximum-scoring segments, and score documents by their best one.

Each word has the log-odds of standing in a toxic rather than a clean document.  A word's
counts are smoothed towards those of its beginning (a Dirichlet prior), so that inflected
forms that were never seen still count.  A linear scan finds every stretch of words whose
sum of log-odds is maximal.  How high the best stretch of a clean document gets by chance
follows an extreme-value distribution, which turns a passage's sum into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillscore.llm.storage import stored
from tillscore.llm.symbols import BASE, BYTE_CODES, LOWER, Rolling, Words, flat, mix, slices
from tillscore.sources.tables import read_table

TRAINING_ROWS = 20_000  # labelled documents that the word weights are learned from, at most
BEGINNINGS = (4, 6)  # bytes
COST = 1.0  # taken off each word's log-odds, so that chance sums stay low
PRIOR = 1.0
NOT_LETTERS = np.array([not (chr(b).isalpha() or b > 127) for b in range(256)])


@dataclass
class Model:
    codes: np.ndarray
    weights: np.ndarray
    rate: float = 1.0  # of the extreme-value distribution
    factor: float = 1.0
    base: float = 0.0  # of the logistic curve from surprise to score
    slope: float = 1.0

    def weigh(self, codes: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        if not len(self.codes):
            return otherwise
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return np.where(self.codes[at] == codes, self.weights[at], otherwise)

    def surprise(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Minus the log of how many passages this high a clean text of this length has by chance."""
        return self.rate * best - np.log(self.factor * np.maximum(words, 1))

    def score(self, best: np.ndarray, words: np.ndarray) -> np.ndarray:
        odds = np.clip(self.base + self.slope * self.surprise(best, words), -50, 50)
        return np.where(best > 0, 1 / (1 + np.exp(-odds)), 0.0)


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Base and slope of a logistic curve, by Newton steps with a slight pull to zero."""
    rows, w = np.stack([np.ones_like(x), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(w @ rows, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p) + 1e-9)) @ rows.T + np.eye(2) * 1e-2, rows @ (y - p) - 1e-2 * w)
        w = w + np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def features(texts: pa.Array) -> tuple[Words, list[np.ndarray]]:
    """The words of some texts, and codes of their beginnings and of the whole words."""
    data, offsets = flat(texts)
    data = LOWER[data]
    words, rolling = Words(data, offsets, NOT_LETTERS), Rolling(BYTE_CODES[data])
    levels = [mix(rolling.spans(words.starts, np.minimum(words.starts + n, words.ends)) + np.uint64(n)) for n in BEGINNINGS]
    return words, [*levels, words.codes]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, stop, sum), in one pass with a stack of candidates."""
    at = np.flatnonzero(scores > 0)
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int, float, float]] = []  # start, stop, sum before, sum at the end
    for i in at.tolist():
        start, low, high = i, sums[i], sums[i + 1]
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j -= 1
            if j < 0 or found[j][3] >= high:
                break
            start, low = found[j][0], found[j][2]
            del found[j:]
        found.append((start, i + 1, low, high))
    return [(a, b, high - low) for a, b, low, high in found]


def word_scores(model: Model, levels: list[np.ndarray]) -> np.ndarray:
    weights = np.zeros(len(levels[0]))
    for codes in levels:
        weights = model.weigh(codes, weights)
    return weights - COST


PASSAGES = "passages array<struct<first_word: int, n_words: int, score: double>>"


def score_texts(docs: DataFrame, model: Model, columns: str) -> DataFrame:
    """Add n_words, best (highest passage sum), score and the significant passages to each row."""
    names = [c for c in docs.columns if c != "text"]
    kind = pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32()), ("score", pa.float64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, levels = features(part.column("text"))
                scores = word_scores(model, levels)
                positive = np.concatenate([[0], np.cumsum(scores > 0)])[words.offsets]
                sizes = np.diff(words.offsets)
                best, passages = np.zeros(len(sizes)), [[] for _ in sizes]
                for i in np.flatnonzero(np.diff(positive)).tolist():
                    found = segments(scores[words.offsets[i] : words.offsets[i + 1]])
                    best[i] = max(s for _, _, s in found)
                    sure = model.score(np.array([s for _, _, s in found]), sizes[i])
                    passages[i] = [{"first_word": a, "n_words": b - a, "score": p} for (a, b, _), p in zip(found, sure.tolist()) if p >= 0.3]
                yield pa.record_batch({**{c: part.column(c) for c in names}, "n_words": pa.array(sizes), "best": pa.array(best),
                                       "score": pa.array(model.score(best, sizes)), "passages": pa.array(passages, kind)})

    return docs.mapInArrow(scan, f"{columns}, n_words long, best double, score double, {PASSAGES}")


def drop_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.3) -> DataFrame:
    """The rows of docs whose text scores below the limit, with all their columns."""
    model = train_on(docs, labels)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, levels = features(part.column("text"))
                scores, sizes = word_scores(model, levels), np.diff(words.offsets)
                best = np.zeros(len(sizes))
                for i in np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(scores > 0)])[words.offsets])).tolist():
                    best[i] = max(s for _, _, s in segments(scores[words.offsets[i] : words.offsets[i + 1]]))
                yield part.filter(pa.array(model.score(best, sizes) < limit))

    return docs.mapInArrow(keep, docs.schema)


def train(labelled: DataFrame) -> Model:
    """Learn from rows of text and toxic (0 or 1), TRAINING_ROWS of them at most."""
    sample = stored(labelled.where("toxic in (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), "text").distinct()
                    .orderBy(F.xxhash64("text")).limit(TRAINING_ROWS).repartition(32))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words, levels = features(part.column("text"))
                # Documents are counted, not places, as one text may repeat a harmless word often.
                owner = np.repeat(np.arange(part.num_rows, dtype=np.uint64), np.diff(words.offsets))
                once = np.unique(mix(words.codes + owner * BASE), return_index=True)[1]
                toxic, levels = part.column("toxic").to_numpy()[owner[once].astype(np.int64)], [codes[once] for codes in levels]
                above = np.zeros(len(once), np.uint64)
                for level, codes in enumerate(levels):
                    distinct, first, number = np.unique(codes, return_index=True, return_inverse=True)
                    bad = np.bincount(number, toxic, len(distinct)).astype(np.int64)
                    yield pa.record_batch({"level": pa.array(np.full(len(distinct), level, np.int32)), "code": pa.array(distinct.view(np.int64)),
                                           "above": pa.array(above[first].view(np.int64)), "bad": pa.array(bad),
                                           "good": pa.array(np.bincount(number, minlength=len(distinct)) - bad)})
                    above = codes

    counts = (sample.mapInArrow(count, "level int, code long, above long, bad long, good long").groupBy("level", "code", "above")
              .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")))
    # Rare clean words weigh nothing, so the table is bounded by the training rows' frequent or toxic words.
    totals = counts.where("level = 0").agg(F.sum("bad"), F.sum("good")).first()
    share = (totals[0] or 0) / max(totals[1] or 0, 1)
    table = counts.where("bad > 1 or good > 20").toArrow()
    level, code, above, bad, good = (table.column(c).to_numpy() for c in table.column_names)
    code, above = code.view(np.uint64), above.view(np.uint64)
    model = Model(np.zeros(0, np.uint64), np.zeros(0))
    for n in range(len(BEGINNINGS) + 1):
        own = level == n
        prior = model.weigh(above[own], np.zeros(own.sum()))
        weights = np.log(bad[own] + PRIOR * np.exp(prior)) - np.log(good[own] * share + PRIOR)
        codes, weights = np.concatenate([model.codes, code[own]]), np.concatenate([model.weights, weights])
        order = np.argsort(codes)
        model = Model(codes[order], weights[order])
    seen = score_texts(sample, model, "toxic int").where("n_words > 0").select("toxic", "best", "n_words").toArrow()  # TRAINING_ROWS at most
    toxic, best, words = (seen.column(c).to_numpy() for c in seen.column_names)
    if (toxic == 0).any() and (toxic == 1).any():
        # A Gumbel distribution through the quartiles of the clean documents; its mode grows
        # with the log of the length.
        low, middle, high = np.quantile(best[toxic == 0], [0.25, 0.5, 0.75])
        model.rate = 1 / max((high - low) / 1.5725, 0.5)
        model.factor = float(np.exp(model.rate * middle + np.log(np.log(2)) - np.log(words[toxic == 0]).mean()))
        model.base, model.slope = fit_logistic(model.surprise(best, words), toxic)
    return model


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of documents that is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the labelled documents that are not held out."""
    known = labels.where(~held_out()).where("toxic in (0, 1)").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS)
    return train(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id"))  # TRAINING_ROWS at most


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each document's text from 0 to 1 and list its toxic passages.

    Takes doc_id and text, and labels with doc_id and toxic; other columns are ignored.
    Labels of held-out documents are not used.  Null and empty texts score 0.  Without any
    usable label, everything scores 0.  Repeated rows are scored alike.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return score_texts(docs, train_on(docs, labels), "doc_id long")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it counts as toxic."""
    out = score_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return out.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "passages")
