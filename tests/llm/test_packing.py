import os
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from syncsmith.llm import packing
from syncsmith.llm.packing import Capacity, best_fit, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def one_by_one(lengths, capacity):
    """Best fit in its plainest form: every piece looks at every bin."""
    limits, bins, chosen = capacity.limits().tolist(), [], {}
    for k in sorted(range(len(lengths)), key=lambda k: -lengths[k]):
        need = (lengths[k], 1, lengths[k] ** 2)
        fits = [b for b, free in enumerate(bins) if all(f >= n for f, n in zip(free, need))]
        norm = lambda b: sum(w * ((f - n) / c) ** 2 for w, f, n, c in zip(capacity.weights, bins[b], need, limits))
        if not fits:
            bins.append(limits)
        b = min(fits, key=lambda b: (round(norm(b), 12), b)) if fits else len(bins) - 1
        bins[b] = [f - n for f, n in zip(bins[b], need)]
        chosen[k] = b
    return chosen, bins


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 20), max_size=40), st.sampled_from([Capacity(20), Capacity(20, 3), Capacity(20, 4, 400), Capacity(20, None, 400, (0.1, 0.1, 1.0))]))
def test_best_fit_keeps_every_capacity(lengths, capacity):
    bins, places = best_fit(np.array(lengths, np.int64), capacity)
    held = defaultdict(list)
    for length, b, place in zip(lengths, bins, places):
        held[b].append((place, length))
    for own in held.values():
        own.sort()
        assert [p for p, _ in own] == [sum(n for _, n in own[:k]) for k in range(len(own))]
        assert all(u <= c for u, c in zip((sum(n for _, n in own), len(own), sum(n * n for _, n in own)), capacity.limits()))
    chosen, expected = one_by_one(lengths, capacity)
    assert len(held) == len(expected)
    assert sorted(sorted(n for _, n in own) for own in held.values()) == sorted(sorted(lengths[k] for k in chosen if chosen[k] == b) for b in range(len(expected)))


@pytest.mark.parametrize("run_tokens", [50, 10_000])
def test_sequences_hold_every_token_once(spark, monkeypatch, run_tokens):
    """Odd rows: no text, no id, repeated ids, a text of many sequences, clashing columns. The texts are made up."""
    monkeypatch.setattr(packing, "RUN_TOKENS", run_tokens)
    texts = [None, "", "one two", "word " * 300, "a\n\n b  c", "ünï " * 7, *(f"text number {k} " * (k % 9) for k in range(60))]
    rows = [(k, t, -1, "x") for k, t in enumerate(texts)] + [(2, "one two", -1, "x"), (None, "no id", -1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int, sequence_id string").repartition(3)
    whole = Tokenizer.from_file(PATH)
    with open(PATH, encoding="utf-8") as file:
        definition = file.read()
    got = pack_documents(docs, definition, 0, Capacity(32, 5)).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for r in got:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
    for own in sequences.values():
        own.sort()
        assert len(own) <= 5 and sum(n for _, n in own) <= 32 and all(a + n == b for (a, n), (b, _) in zip(own, own[1:])) and own[0][0] == 0
    assert sum(map(len, documents[2])) == 2 * 3 and documents.pop(2)[0][2] == whole.encode("one two").ids + [0]
    assert set(documents) == {r[0] for r in rows} - {2}
    for key, own in documents.items():
        own.sort()
        ids = [i for *_, part in own for i in part]
        assert ids == whole.encode(next(t for k, t, *_ in rows if k == key) or "", add_special_tokens=False).ids + [0]
        assert [s for _, s, _ in own] == [sum(len(p) for *_, p in own[:k]) for k in range(len(own))]
        assert [p for p, *_ in own] == list(range(len(own))) and all(len(p) == 32 for *_, p in own[1:])
    assert pack_documents(docs.limit(0), definition, 0).collect() == []
