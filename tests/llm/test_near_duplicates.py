import random
import re

import numpy as np

from syncsmith.llm import near_duplicates
from syncsmith.llm.components import connected_components
from syncsmith.llm.near_duplicates import needed_matches, similar_documents

SCHEMA = "doc_id long, text string, class_id string"


def shingles(text, width=5):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def brute_force(rows, threshold=0.8):
    """Classes and numbers of links by comparing every pair of rows."""
    sets = [(i, shingles(t)) for i, t in rows]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def find(i):
        return i if root[i] == i else find(root[i])

    for x, (i, a) in enumerate(sets):
        for j, b in sets[x + 1 :]:
            if a and b and len(a & b) / len(a | b) >= threshold:
                links[i] += 1
                links[j] += 1
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: (find(i), links[i]) for i in links}


def varied_texts():
    """Made-up texts: unrelated ones, exact copies, near copies with a few words changed, odd ones."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(2, 7)))
    rows, texts = [], []
    for _ in range(25):
        texts.append([word() for _ in range(rng.choice([3, 5, 40, 200]))])
    for base in texts[:12]:
        for _ in range(6):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    rows = [(i * 3, ", ".join(t)) for i, t in enumerate(texts)]
    return rows + [(1, ""), (2, None), (4, "... !"), (5, "Ab"), (7, "aB."), (8, "word " * 30_000), (10, "word " * 9)]


def test_matches_brute_force(spark):
    rows = varied_texts()
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], SCHEMA).repartition(3)
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(df).collect()}
    assert got == brute_force(rows)
    assert sum(n for _, n in got.values()) > 50


def test_large_group_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    rng = random.Random(5)
    base = [f"w{k}" for k in range(300)]
    rows = []
    for i in range(60):
        copy = list(base)
        for _ in range(rng.randint(0, 9)):
            copy[rng.randrange(300)] = f"x{rng.random()}"
        rows.append((i, " ".join(copy)))
    got = {r.doc_id: (r.class_id, r.n_links) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == brute_force(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a b c d e f", None), (1, "a b c d e f", None), (None, "a b c d e f", None), (3, "a b c d e g h", None)]
    got = sorted(map(tuple, similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == [(1, 1, 1), (1, 1, 1), (3, 3, 0), (None, None, 0)]
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(200)] + [(1000, 1001), (1001, 1002), (5, 5)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len(got) == 204 and len({r.root for r in got}) == 2


def test_tolerance_keeps_pairs_at_the_threshold():
    needed = needed_matches(0.8, 1e-6, 160)
    draws = np.random.default_rng(0).random((20_000, 160)) < 0.8
    for k, least in enumerate(needed):
        assert (draws[:, : (k + 1) * 16].sum(1) >= least).mean() > 0.9999
    assert needed == sorted(needed) and needed[-1] > 80
