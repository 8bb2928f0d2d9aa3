"""Corpus operators against brute force and exact round trips; all texts are made up for the tests."""

import collections
import random

import numpy as np
import pyarrow as pa
import pytest

from tillscore.llm import (components, decontamination, licenses, main_text, near_duplicates, neighbours, packing,
                           substring_dedup, suffix_array_dedup, token_files, tokens, toxicity)
from tillscore.llm.storage import shared_folder

SCHEMA = "doc_id long, text string, score string"  # score: an extra column whose name clashes


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    words = [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared, base = text(60), text(120)
    out = [text(rng.randrange(200)) + " " + shared + "\n" + text(30) for _ in range(12)]
    out += [base, base, base.replace("w1 ", "x ", 1), base.upper(), "ab " * 400, "é" * 90, "é" * 90, "one two", "one two", "", None, "  \n ", text(4000)]
    return list(enumerate(out))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA)


def covered(size, hits, length):
    gone = [False] * size
    for j in hits:
        gone[j : j + length] = [True] * length
    return gone


def test_earlier_text_matches_brute_force(docs, rows):
    first = {}
    for i, t in rows:
        b = (t or "").encode()
        for j in range(len(b) - 49):
            first.setdefault(b[j : j + 50], i)
    got = {r.doc_id: r for r in suffix_array_dedup.remove_earlier_text(docs).collect()}
    for i, t in rows:
        b = (t or "").encode()
        gone = covered(len(b), [j for j in range(len(b) - 49) if first[b[j : j + 50]] < i], 50)
        assert bytes(got[i].kept) == bytes(c for c, g in zip(b, gone) if not g)
        assert sum(s.stop - s.start for s in got[i].spans) == sum(gone)


def test_repeated_passages_match_brute_force(docs, rows):
    split = {i: (t or "").split() for i, t in rows}
    places = collections.Counter(tuple(w[j : j + 35]) for w in split.values() for j in range(len(w) - 34))
    got = {r.doc_id: r for r in substring_dedup.remove_repeats(docs).collect()}
    for i, w in split.items():
        gone = covered(len(w), [j for j in range(len(w) - 34) if places[tuple(w[j : j + 35])] > 1], 35)
        assert got[i].kept.split() == [x for x, g in zip(w, gone) if not g]
    assert substring_dedup.cut_repeats(docs).columns == docs.columns


def test_suffix_trees_split_by_prefix(monkeypatch):
    monkeypatch.setattr(substring_dedup, "PART", 3)
    words = np.array([1, 1, 1, 1, 2, 1, 1, 1, 2, 2], np.uint32)
    nodes = substring_dedup.deep_nodes(words, np.array([0, 5, 10]), 3)
    windows = [tuple(words[i : i + 3]) for i in (0, 1, 2, 5, 6, 7)]
    assert [[a == b for b in nodes] for a in nodes] == [[a == b for b in windows] for a in windows]


def test_groups_match_brute_force(docs, rows):
    sets = {}
    for i, t in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(len(w) - 4, 1))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 60)], "a long, b long")
    got = {r.id: r.component for r in components.connected_components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, 50: 50, 60: 50}


def test_tokens_equal_the_library():
    rng = random.Random(2)
    parts = [" ", "  ", "\n", "\r\n", "\t", "a", "The", "é", "'s", ",", ".", "12", " ", "　", " ", "<|endoftext|>", "日本", "×"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    encoder = tokens.Encoder(tokens.default_tokenizer())
    ids, offsets = encoder.encode(pa.array([*texts, None]), 0)
    want = [e.ids + [0] for e in encoder.tokenizer.encode_batch([*texts, ""], add_special_tokens=False)]
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == want


def test_token_files_round_trip(spark, docs, rows):
    folder = shared_folder(spark)
    token_files.write_ids(docs, folder, tokens.default_tokenizer())
    tokenizer, start = tokens.encoder(tokens.default_tokenizer()).tokenizer, 0
    got = {r.doc_id: r for r in token_files.read_ids(spark, folder).collect()}
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [0]
        assert (got[i].start, np.frombuffer(got[i].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_code_lengths_are_complete_and_limited():
    lengths = token_files.code_lengths(np.array([2**i for i in range(40)] + [0]))
    assert lengths.max() == 16 and lengths[-1] == 0 and sum(0.5 ** lengths[:-1].astype(float)) == 1


def test_packing_is_gapless_and_tight(docs):
    pieces = packing.pack_documents(docs, tokens.default_tokenizer(), room=512).collect()
    sequences = collections.defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.1 * sum(p.length for p in pieces) / 512 + 1


def test_toxic_passages(spark, docs):
    rng = random.Random(3)
    text = lambda *bad: " ".join(rng.sample([*(f"word{rng.randrange(200)}" for _ in range(40)), *bad], 40 + len(bad)))
    made = [(i, text("vilename", "vileword") if i % 4 == 0 else text(), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.score_documents(table, table).collect()}
    assert np.mean([(got[i] >= 0.3) == bool(bad) for i, _, bad in made]) > 0.97
    assert {r.score for r in toxicity.score_documents(docs, table.where("false")).collect()} == {0.0}


def test_benchmark_items_are_found_when_edited(spark):
    item = " ".join(f"q{i}" for i in range(24))
    edited = item.replace("q5 ", "").replace("q11", "zz")
    table = spark.createDataFrame([(1, f"a b {item} c"), (2, f"x {edited.upper()}"), (3, "a b c"), (4, None), (5, "")], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "a b")], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.edits) for r in decontamination.find_items(table, items).collect()}
    assert got == {(1, 7, 0), (2, 7, 2), (1, 9, 0), (3, 9, 0)}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {4, 5}


def test_short_benchmark_items_are_found_as_they_stand(spark):
    texts = ["x Red  fox y", "red foxes", "infrared fox", "red", "fox", "今日は東京の天気を見た。", "東 京の天気", "see 東京の天気", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "red fox"), (2, "東京の天気"), (3, " ")], "item_id long, text string")
    got = {tuple(r) for r in decontamination.find_items(table, items).collect()}
    assert got == {(0, 1, 1, 2, 0), (5, 2, 0, 1, 0), (7, 2, 1, 1, 0)}
    assert {r.doc_id for r in decontamination.drop_leaks(table, items).collect()} == {1, 2, 3, 4, 6, 8, 9}


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((300, 8))
    vectors[10:40] = vectors[10]
    odd = [(900, None), (901, []), (902, [0.0] * 8), (903, [float("nan")] * 8), (904, [None] * 8)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in neighbours.nearest(table, 20).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    for q in range(0, 300, 20):
        scores = np.einsum("d,vd->v", vectors[q], vectors)
        assert got[q] == [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != q][:20]


def test_neighbours_are_found_among_many_leaves(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAF", 10)  # 3,072 leaves
    vectors = np.random.default_rng(5).standard_normal((4000, 32))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = {(r.query_id, r.vec_id) for r in neighbours.nearest(table, 50).collect()}
    scores = vectors[::50] @ vectors.T
    scores[np.arange(80), np.arange(0, 4000, 50)] = -np.inf
    want = {(50 * q, i) for q, best in enumerate(np.argsort(-scores, axis=1)[:, :20].tolist()) for i in best}
    assert len(got) == len(want) and len(got & want) >= 0.9 * len(want)


def test_license_phrases(spark):
    texts = [(1, "CC-BY, all rights reserved. cc by"), (2, "Released under the MIT License."), (3, None), (4, "")]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (7, 3, 0, 5, "cc-by,reserved")
    assert (got[2].labels, got[2].n_base, got[3].n_words, got[4].first_word) == ("mit", 0, 0, None)


def test_license_notices_need_their_words_in_order(spark):
    texts = ["under the sea under the sun under the moon", "Released under the very same MIT license", "released under the the mit license",
             "mit license the mit under the released under", "under the sea " * 3000 + "released under the mit license"]
    got = {r.doc_id: (r.labels, r.score) for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == {0: ("", 0.0), 1: ("mit", 0.75), 2: ("mit", 1.0), 3: ("", 0.0), 4: ("mit", 1.0)}


def test_licence_terms_tell_variants_apart(spark):
    cc = "It is licensed under the Creative Commons Attribution"
    texts = {f"{cc} 4.0 licence": "cc-by", f"{cc}-NonCommercial 4.0 licence": "cc-by-nc", f"{cc}-ShareAlike": "cc-by-sa", cc: "cc-by",
             f"{cc}-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd", f"{cc} 4.0. {cc}-ShareAlike 4.0.": "cc-by,cc-by-sa",
             "MPL 2.0": "mpl", "under the GNU Lesser General Public License": "gpl,lgpl", "GNU General Public License": "gpl",
             "noncommercial sharealike": ""}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in licenses.find_licenses(docs).collect()} == dict(enumerate(texts.values()))


def test_base_phrases_match_brute_force(spark):
    rng = random.Random(3)
    words = ["CC", "by", "general", "public", "License", "all", "rights", "reserved", "x"]
    texts = ["-".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)] + ["cc by " * 500]
    got = {r.doc_id: r for r in licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        found = text.lower().replace("-", " ").split()
        hits = [(j, label) for phrase, label in licenses.PHRASES.items() for j in range(len(found))
                if found[j : j + len(phrase.split())] == phrase.split()]
        r, at = got[i], [j for j, _ in hits] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(found), len(hits), at[0] if at == [None] else min(at), at[0] if at == [None] else max(at), ",".join(sorted({x for _, x in hits})))


def test_main_text(spark):
    page = '<nav><a href="/">Home</a></nav><article><h1>A &amp; B</h1><p>Some\n text<p>More</article><div class="comments"><p>Nice</p></div><footer>2024</footer>'
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(table).collect()} == {1: ("A & B\nSome text\nMore", 20), 2: ("", 0), 3: ("", 0)}


@pytest.mark.parametrize("job", [suffix_array_dedup.remove_earlier_text, substring_dedup.remove_repeats, near_duplicates.near_duplicates,
                                 licenses.find_licenses, lambda d: packing.pack_documents(d, tokens.default_tokenizer())])
def test_empty_tables(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).collect() == []


def test_words_that_share_half_a_hash_stay_different(spark):
    # The last words' 64-bit codes agree in their lower half.
    shared = " ".join(f"w{i}" for i in range(34))
    texts = [f"{shared} id125356", f"{shared} id157942", f"{shared} other", f"{shared} other"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["n_removed"] for r in substring_dedup.remove_repeats(docs).collect()}
    assert got == {0: 0, 1: 0, 2: 35, 3: 35}


@pytest.mark.parametrize("odd", ["<svg-icon name='a'></svg-icon>", "<svg/>", "<svg width=\"1\" a='>'/>", "<svg><path d='x'/></svg>",
                                 "<b class=\"a\"\">", "<i title=it's>", "<script src=a></script>", "<!-- <p> -->"])
def test_odd_markup_neither_stays_nor_takes_text_along(odd):
    page = f"<html><body><p>First {odd} part.</p><p>Second \"part\" > end.</p></body></html>"
    assert [text for text, _ in main_text.blocks(page)] == ["First part.", 'Second "part" > end.']
