import random

import numpy as np
import pyarrow as pa

from syncsmith.llm.quality import encode_passages, fit_quality, score_quality, train

ODD = [None, "", "?!", "word " * 50_000, "\n\n", "ü" * 10_000]


def made_up(n, seed):
    """Good texts are plain words; bad ones have a part with symbols after each word."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(rng.randint(20, 400))]
        bad = i % 4 == 0
        if bad:
            words[-len(words) // 2 :] = [w + "$$$" for w in words[-len(words) // 2 :]]
        rows.append((i, " ".join(words), int(not bad)))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = made_up(400, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    labels = [(i, y) for i, _, y in rows] + [(None, 1), (5, None), (1, 1), (10_000, 0)]
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    new = made_up(200, 2) + [(1000 + k, t, None) for k, t in enumerate(ODD)]
    got = score_quality(spark.createDataFrame(new, "doc_id long, text string, score int"), model).collect()
    assert len(got) == len(new) and all(0 <= r.score <= 1 for r in got)
    truth = {i: y for i, _, y in new}
    assert np.mean([(r.score >= 0.5) == truth[r.doc_id] for r in got if truth[r.doc_id] is not None]) > 0.97


def test_without_labels_every_score_is_a_half(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    model = fit_quality(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.score for r in score_quality(docs, model).collect()] == [0.5]
    assert score_quality(docs.limit(0), model).collect() == []


def test_gradient_matches_differences():
    x, first = encode_passages(pa.array(["a b c " * 100, "x!", "Q W E " * 40]))
    model = train(x, first, np.array([1, 0, 1]), width=3, steps=1)
    model.weights = {k: v.astype(float) for k, v in model.weights.items()}
    x, y = ((x - model.mean) / model.scale).astype(float), np.array([1.0, 0.0, 1.0])

    def loss():
        p = model.forward(x, first)["score"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, slope in model.gradient(x, first, y, 0.0).items():
        flat = model.weights[name].reshape(-1)
        for k in range(0, flat.size, max(1, flat.size // 5)):
            flat[k] += 1e-5
            up = loss()
            flat[k] -= 2e-5
            assert abs((up - loss()) / 2e-5 - slope.reshape(-1)[k]) < 1e-5
            flat[k] += 1e-5
