"""Turn a table of documents into packed training sequences.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept.
Null and empty texts pass every filter and end up as a sequence piece of one end mark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscore.llm.decontamination import drop_leaks
from tillscore.llm.near_duplicates import near_duplicates
from tillscore.llm.packing import pack_documents
from tillscore.llm.storage import stored
from tillscore.llm.substring_dedup import cut_repeats
from tillscore.llm.tokens import default_tokenizer
from tillscore.llm.toxicity import drop_toxic
from tillscore.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with toxic passages."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies; rows sharing a doc_id share their fate."""
    copies = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def substring_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that stand in more than one place; the documents stay."""
    return cut_repeats(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its place in training sequences."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", toxicity),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder, each one stored before the next."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
