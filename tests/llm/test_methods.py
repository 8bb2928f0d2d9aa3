"""The parts of the corpus operators that decide, against brute force; all inputs are made up for the tests."""

import itertools
import math
import random
import zlib

import numpy as np
import pyarrow as pa

from tillscore.llm import decontamination, main_text, packing, repeats, suffix_array_dedup, tokens, toxicity


def field_and_page(rng, n):
    field = main_text.Field()
    field.weights = {f"f{i}": rng.gauss(0, 1) for i in range(6)}
    field.steps = [[rng.gauss(0, 1) for _ in (0, 1)] for _ in (0, 1)]
    return field, [rng.choices(list(field.weights), k=rng.randrange(4)) for _ in range(n)]


def path_score(field, page, labels):
    return (sum(field.lean(f) for f, label in zip(page, labels) if label)
            + sum(field.steps[a][b] for a, b in zip(labels, labels[1:])))


def test_decoded_labels_are_the_best_of_all():
    rng = random.Random(1)
    for n in (1, 2, 3, 6, 8) * 20:
        field, page = field_and_page(rng, n)
        best = max(itertools.product((0, 1), repeat=n), key=lambda labels: path_score(field, page, labels))
        assert field.decode(page) == list(best)


def test_learning_follows_the_slope_of_the_likelihood():
    rng = random.Random(2)
    for _ in range(20):
        field, page = field_and_page(rng, 5)
        labels = [rng.randrange(2) for _ in page]
        every = list(itertools.product((0, 1), repeat=5))
        weight = [math.exp(path_score(field, page, path)) for path in every]
        expected = [[sum(w * sum(step == (a, b) for step in zip(path, path[1:])) for path, w in zip(every, weight)) / sum(weight)
                     for b in (0, 1)] for a in (0, 1)]
        before = [row[:] for row in field.steps]
        field.learn(page, labels, 0.01)
        for a, b in itertools.product((0, 1), repeat=2):
            seen = sum(step == (a, b) for step in zip(labels, labels[1:]))
            assert math.isclose(field.steps[a][b] - before[a][b], 0.01 * (seen - expected[a][b]), abs_tol=1e-9)


def test_page_text_of_pages_never_learned_from():
    pages = list(main_text.labelled_pages(500))[400:500]  # learning uses the first 400
    right = total = 0
    for page, main in pages:
        found = main_text.blocks(page)
        labels = main_text.trained_field().decode([f for _, f in found])
        right += sum((text in main) == bool(label) for (text, _), label in zip(found, labels))
        total += len(found)
    assert right >= 0.97 * total


def all_segments(scores, start=0):
    """The segment with the largest sum, then the same left and right of it."""
    sums = {(a, b): sum(scores[a:b]) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)}
    if not sums or max(sums.values()) <= 0:
        return []
    a, b = max(sums, key=sums.get)
    return all_segments(scores[:a], start) + [(start + a, start + b)] + all_segments(scores[b:], start + b)


def test_toxic_segments_match_brute_force():
    rng = np.random.default_rng(3)
    for n in list(range(15)) * 10:
        scores = rng.normal(-0.3, 1, n)
        found = toxicity.segments(scores)
        assert [(a, b) for a, b, _ in found] == all_segments(scores.tolist())
        assert np.allclose([s for _, _, s in found], [scores[a:b].sum() for a, b, _ in found])


def word_edits(item, text):
    """Fewest edits between the item and any stretch of the text."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item):
        new = [i + 1]
        for j, other in enumerate(text):
            new.append(min(row[j] + (word != other), row[j + 1] + 1, new[j] + 1))
        row = new
    return min(row)


def test_edited_benchmark_items_are_found():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(5000)}"
    items = [[word() for _ in range(rng.randrange(8, 60))] for _ in range(300)]
    texts = []
    for item in items:
        edited = item[:]
        for _ in range(rng.randrange(len(item) // 4 + 1)):
            at = rng.randrange(len(edited))
            edited[at : at + 1] = rng.choice([[], [word()], [edited[at], word()]])
        texts.append([word() for _ in range(30)] + edited + [word() for _ in range(30)])
    known = decontamination.Items(pa.array([" ".join(item) for item in items]))
    found = {(doc, item): edits for doc, item, _, _, edits in known.search(pa.array([" ".join(t) for t in texts]))}
    want = {(i, i): word_edits(items[i], texts[i]) for i in range(len(items))}
    assert len(found.keys() & want.keys()) >= 0.97 * len(want)
    assert all(edits >= want[pair] and edits <= len(items[pair[1]]) // 4 for pair, edits in found.items() if pair in want)
    assert found.keys() <= want.keys()


def test_packed_pieces_hold_the_ids_of_their_documents(spark):
    texts = ["one two three " * 300, "", None, "a b", "a b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack_documents(docs, tokens.default_tokenizer(), room=128).orderBy("doc_id", "piece").collect()
    encode = tokens.encoder(tokens.default_tokenizer()).tokenizer.encode
    for i, text in enumerate(texts):
        ids, at = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4"), 0
        for number, p in enumerate(p for p in pieces if p.doc_id == i):
            assert (p.piece, p.start, p.ids_crc32) == (number, at, zlib.crc32(ids[at : at + p.length].tobytes()))
            assert p.length == 128 or number == 0
            at += p.length
        assert at == len(ids)


def test_a_benchmark_of_many_blocks_is_searched_whole(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 300)
    items = [" ".join(f"i{n}x{k}" for k in range(12)) for n in range(12)]
    docs = spark.createDataFrame([(n, f"a b {item} c" if n % 2 else "a b c", "x") for n, item in enumerate(items)], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert len(list(decontamination.blocks_of(benchmark))) > 2
    assert sorted((r.doc_id, r.item_id) for r in decontamination.find_items(docs, benchmark).collect()) == [(n, n) for n in range(1, 12, 2)]
    left = decontamination.drop_leaks(docs, benchmark)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == list(range(0, 12, 2))


def test_suffixes_in_order_with_short_and_long_numbers():
    rng = np.random.default_rng(3)
    passages = [bytes(rng.integers(97, 99, n).astype(np.uint8)) for n in (1, 5, 40, 40, 60)] * 2
    text = np.frombuffer(b"\0".join(passages) + b"\0", np.uint8).astype(np.uint16)
    ends = np.repeat(np.flatnonzero(text == 0), [len(p) + 1 for p in passages])
    expected = sorted(range(len(text)), key=lambda i: (text[i : ends[i]].tolist(), i))
    assert suffix_array_dedup.suffix_order(text, ends, 60).tolist() == expected
    high, low = rng.integers(0, 9, (2, 500)).astype(np.uint64)
    for a, b in zip(suffix_array_dedup.in_order(high, low, 18), suffix_array_dedup.in_order(high, low, 32)):
        assert a.tolist() == b.tolist()


def test_cells_hold_pieces_of_an_array():
    values, edges = np.arange(7, dtype=np.int32), np.array([0, 3, 3, 7])
    column = pa.chunked_array([repeats.cells(values, edges), pa.nulls(1, pa.binary())])
    assert [len(x) if x is not None else None for x in column.to_pylist()] == [12, 0, 16, None]
    got, cut = repeats.opened(column, np.int32)
    assert got.tolist() == values.tolist() and cut.tolist() == [0, 3, 3, 7, 7]
    assert [x.tolist() for x in repeats.filled(edges)] == [[0, 2], [0, 3, 7]]
