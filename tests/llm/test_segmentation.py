import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from syncsmith.llm.piece_lattice import BYTE_WEIGHT, SPACE, vocabulary
from syncsmith.llm.segmentation import decode, encode_samples, sample_encodings

TEXTS = ["the thing", "", None, " ", "a  b\n\nc ", f"odd {SPACE} \U0010ffff\x00​", "Straße ñandú 漢字 😀", "x" * 3000, "word " * 3000]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def all_cuts(word, pieces):
    """Every way to cut a word into pieces, with its share, by plain recursion."""
    ids = dict(zip((pieces.spellings[i].as_py().decode() for i in pieces.ids.tolist()), zip(pieces.ids.tolist(), pieces.weights)))
    out = {}

    def cut(rest, path, weight):
        if not rest:
            out[tuple(path)] = np.exp(weight)
        for n in range(1, len(rest) + 1):
            if rest[:n] in ids or n == 1:
                i, w = ids.get(rest[:n], (int(pieces.byte_ids[ord(rest[0])]), BYTE_WEIGHT))
                cut(rest[n:], [*path, i], weight + w)

    cut(word, [], 0.0)
    total = sum(out.values())
    return {k: v / total for k, v in out.items()}


def test_round_trip_and_distinct(spark, model):
    rows = [(k, t, 9) for k, t in enumerate(TEXTS)] + [(0, TEXTS[0], 9)]
    df = spark.createDataFrame(rows, "doc_id long, text string, rank int")
    encoded = encode_samples(df, model, samples=3).cache()
    for r in decode(encoded, model).collect():
        assert r.text == (TEXTS[r.doc_id] or "")
    by = Counter((r.doc_id, tuple(r.ids)) for r in encoded.collect())
    assert all(n == (2 if doc == 0 else 1) for (doc, _), n in by.items())
    assert sum(1 for doc, _ in by if doc == 0) == 3 and sum(1 for doc, _ in by if doc == 1) == 1
    assert encode_samples(df.limit(0), model).collect() == []


def test_sample_follows_the_distribution(model):
    """First draws are as frequent as the cuts are likely; second draws follow sampling without replacement."""
    shares = all_cuts(" thin", vocabulary(model))
    n = 4000
    found = sample_encodings(pa.array(["thin"] * n), np.arange(n), 2, model)
    first = Counter(tuple(f[0][0]) for f in found)
    second = Counter(tuple(f[1][0]) for f in found)
    for cut, share in shares.items():
        assert abs(first[cut] / n - share) < 0.03
        later = sum(p * share / (1 - p) for other, p in shares.items() if other != cut)
        assert abs(second[cut] / n - later) < 0.03
    for ids, log_prob, _ in found[0]:
        assert np.isclose(np.exp(log_prob), shares[tuple(ids)])


def test_inclusion_scores_are_unbiased(model):
    """Weights 1/inclusion estimate the number of all cuts."""
    cuts = len(all_cuts(" the", vocabulary(model)))
    found = sample_encodings(pa.array(["the"] * 3000), np.arange(3000), cuts - 2, model)
    weighted = [sum(np.exp(p - q) for _, p, q in f) for f in found]
    assert abs(np.mean(weighted) - 1) < 0.05


@pytest.mark.parametrize("text", ["a", " ", "   ", "a  b", "    a b", "a   \n  b ", "  \n"])
def test_takes_all_encodings_when_there_are_few(model, text):
    shares = all_cuts(" " + text, vocabulary(model))
    found = sample_encodings(pa.array([text]), np.array([1]), len(shares) + 5, model)[0]
    assert {tuple(ids) for ids, *_ in found} == set(shares) and len(found) == len(shares)
    assert tuple(SentencePieceProcessor(model_proto=model).encode(text)) in shares
    assert all(np.isclose(np.exp(log_prob), shares[tuple(ids)]) for ids, log_prob, _ in found)
