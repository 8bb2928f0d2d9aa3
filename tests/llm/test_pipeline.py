"""The corpus pipeline, stage by stage and whole; all texts are made up for the tests."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tillscore.llm import tokens

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def corpus():
    """Clean documents 0 to 299 and 900 on, toxic ones from 300, and what each stage should find."""
    rng = random.Random(7)
    text = lambda n=60: " ".join(f"word{rng.randrange(3000)}" for _ in range(n))
    docs = {i: text() for i in range(300)}
    docs |= {i: f"{text(20)} vilename vileword {text(20)}" for i in range(300, 420)}
    passage, item = text(50), text(20)
    docs |= {900: docs[0], 901: docs[1] + " more", 902: f"{text(80)} {passage}", 903: f"{passage} {text(80)}",
             904: f"{text(30)} {item} {text(30)}", 905: f"{text(30)} {item.replace(' ', ' x ', 1)} {text(30)}", 906: None, 907: "", 908: text(3000)}
    return docs, passage, item


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    docs, _, item = corpus
    path = str(tmp_path_factory.mktemp("corpus"))
    table = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    table([(i, t, None, "s", len(t or "")) for i, t in docs.items()], DOCUMENTS, "documents")
    table([(i, 1, int(i >= 300)) for i in range(420)], "doc_id long, quality long, toxic long", "labels")
    table([(1, item), (2, None)], "item_id long, text string", "benchmark")
    return path


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_every_stage_takes_effect(spark, folder, corpus):
    texts, passage, _ = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert ids(STAGES["toxicity"](spark, docs, folder)) == set(texts) - set(range(300, 420))
    assert ids(STAGES["near_dedup"](spark, docs, folder)) == set(texts) - {900, 901}
    assert ids(STAGES["decontamination"](spark, docs, folder)) == set(texts) - {904, 905}
    few = docs.where("doc_id in (2, 902, 903, 906, 907)")
    cut = {r.doc_id: r.text for r in STAGES["substring_dedup"](spark, few, folder).collect()}
    assert set(cut) == {2, 902, 903, 906, 907} and cut[2] == texts[2]
    assert [cut[i].split() for i in (902, 903)] == [texts[902].split()[:80], texts[903].split()[50:]]


def test_the_whole_pipeline_packs_what_is_left(spark, folder, corpus):
    texts, _, _ = corpus
    pieces = corpus_pipeline.run(spark, folder).collect()
    left = set(texts) - set(range(300, 420)) - {900, 901, 904, 905}
    assert {p.doc_id for p in pieces} == left
    encode = tokens.encoder(tokens.default_tokenizer()).tokenizer.encode
    sizes = {i: sum(p.length for p in pieces if p.doc_id == i) for i in (5, 906, 907, 908)}
    assert sizes == {i: len(encode(texts[i] or "", add_special_tokens=False).ids) + 1 for i in sizes}
    used = np.zeros(max(p.sequence_id for p in pieces) + 1, int)
    for p in pieces:
        used[p.sequence_id] += p.length
    assert used.max() <= 2048


@pytest.mark.parametrize("name", STAGES)
def test_stages_take_empty_tables(spark, folder, name):
    docs = spark.createDataFrame([], f"{DOCUMENTS}, score string, kept string, component_id string")  # names that the operators use too
    out = STAGES[name](spark, docs, folder)
    assert out.collect() == [] and (name == "packing" or out.columns == docs.columns)
