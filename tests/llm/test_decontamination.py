import random
import re

import numpy as np
import pytest

from syncsmith.llm import decontamination
from syncsmith.llm.decontamination import find_passages, remove_passages
from syncsmith.llm.phrase_index import PhraseIndex, suffix_order


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, window=10):
    out = []
    for i, text in docs:
        w, hit, found = words(text), set(), set()
        for item, item_text in items:
            v = words(item_text)
            for p in [v[k : k + window] for k in range(max(1, len(v) - window + 1))] if v else []:
                for k in range(len(w) - len(p) + 1):
                    if w[k : k + len(p)] == p:
                        hit.update(range(k, k + len(p)))
                        found.add(item)
        out.append((i, len(w), len(hit), sorted(str(f) for f in found if f is not None)))
    return sorted(out, key=str)


def sample():
    """Made-up items and texts of few different words, so that many windows nearly match."""
    rng = random.Random(2)
    draw = lambda n: " ".join(rng.choice(["An", "on", "ße", "the", "7", "it"]) for _ in range(n))
    items = [(1, draw(30)), (2, draw(14)), (10, draw(10)), (3, draw(4)), (4, ""), (5, None), (None, draw(12)), (2, draw(11))]
    docs = [(0, None), (1, ""), (2, "?!"), (3, items[0][1]), (4, items[3][1].upper()), (4, items[3][1])]
    docs += [(4, "four words of others"), (None, items[3][1]), (None, "four words of others")]
    for i in range(5, 40):
        cut = rng.randint(0, 15)
        part = " ".join(rng.choice([t for _, t in items if t]).split()[cut : cut + rng.randint(3, 14)])
        docs.append((i, f"{draw(rng.randint(0, 60))}, {part}.\n{part} {draw(5)}"))
    return docs, items


@pytest.mark.parametrize("block", [16 << 20, 20])
def test_matches_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    docs, items = sample()
    df = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' as items").repartition(3)
    got = find_passages(df, spark.createDataFrame(items, "item_id long, text string")).collect()
    got = sorted(((r.doc_id, r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) for r in got), key=str)
    assert got == brute_force(docs, items)


def test_removal_leaves_no_window_and_clean_texts_alone(spark):
    rest = "some other words that stay here"
    item = "one two three four five six seven eight nine ten eleven"
    docs = [(1, f"{rest}. {item.upper()}! Ende ü {rest}"), (2, rest), (3, item), (4, None), (5, item[:40])]
    df = spark.createDataFrame([(i, t, 5) for i, t in docs], "doc_id long, text string, n_words int")
    got = remove_passages(df, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == df.columns
    assert {r.doc_id: r.text for r in got.collect()} == {1: f"{rest}. ! Ende ü {rest}", 2: rest, 4: None, 5: item[:40]}


@pytest.mark.parametrize("block", [16 << 20, 20])
def test_removal_does_not_depend_on_block_size(spark, monkeypatch, block):
    """Passages of several items may overlap, and clean words that a cut brings together are no passage."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    w = [f"w{k}" for k in range(40)]
    items = [(1, " ".join(w[1:16])), (2, " ".join(w[8:25])), (3, " ".join(w[26:31] + w[35:40]))]
    overlap, joined = " ".join(w[:26]), " ".join(w[26:31] + w[1:16] + w[35:40])
    docs = [(1, overlap, 7), (1, joined, 8), (None, "clean", 9), (None, None, 9), (2, items[1][1], 9)]
    df = spark.createDataFrame(docs, "doc_id long, text string, spans int")
    got = remove_passages(df, spark.createDataFrame(items, "item_id long, text string").coalesce(1))
    assert got.columns == df.columns
    left = [(1, "w0  w25", 7), (1, " ".join(w[26:31]) + "  " + " ".join(w[35:40]), 8), (None, "clean", 9), (None, None, 9)]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(left, key=str)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([], f"{c} long, text string") for c in ("doc_id", "item_id"))
    one = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert find_passages(docs, items).collect() == [] and remove_passages(docs, items).collect() == []
    assert [tuple(r) for r in find_passages(one, items).collect()] == [(1, 2, [], [])]


def test_index_finds_all_occurrences():
    rng = np.random.default_rng(1)
    text = rng.integers(0, 5, 3000)
    text[[0, -1]] = 0
    text[500:900] = text[1500:1900]
    index = PhraseIndex(text)
    order = suffix_order(text)
    for phrase in [[1], [1, 2], [4, 4, 3], [2, 3, 1, 1, 4, 2]]:
        start, end = index.search(np.array([phrase]))
        got = sorted(index.locate(np.arange(start[0], end[0])))
        assert got == [k for k in range(len(text)) if list(text[k : k + len(phrase)]) == phrase]
    assert sorted(order) == list(range(3000))
