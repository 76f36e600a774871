"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label. Every passage of the whole text is
encoded; gated attention, learned from the document labels alone, weighs the passages; the weighted
representation gives the document's score. Language, source and id are never inputs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.llm.words import shards, split_words, utf8

PASSAGE = 64  # words
TRAINING_DOCUMENTS = 4096  # at most so many labelled documents are used to fit
FEATURES = 133


def encode_passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the first passage of each text; every text has at least one.

    Shares of each ASCII byte and of other bytes, of words that repeat the word before and that are
    new in the passage, and the numbers of words and bytes.
    """
    data, offsets = utf8(column)
    words = split_words(column)
    n = np.diff(words.offsets)
    count = np.maximum(1, -(-n // PASSAGE))
    first = np.concatenate([[0], np.cumsum(count)])
    passage = np.repeat(first[:-1], n) + (np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], n)) // PASSAGE
    cut = np.repeat(offsets[:-1], count)
    inner = np.flatnonzero(np.diff(passage, prepend=-1))
    inner = inner[~np.isin(passage[inner], first[:-1])]
    cut[passage[inner]] = words.starts[inner]
    size = np.diff(np.append(cut, len(data)))
    cells = np.repeat(np.arange(len(cut)), size) * 129 + np.minimum(data, 128)
    out = np.zeros((len(cut), FEATURES), np.float32)
    out[:, :129] = np.bincount(cells, minlength=len(cut) * 129).reshape(-1, 129) / np.maximum(size, 1)[:, None]
    per = np.bincount(passage, minlength=len(cut))
    again = (words.hashes[1:] == words.hashes[:-1]) & (passage[1:] == passage[:-1])
    new = np.unique(words.hashes ^ (passage.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)[1]
    out[:, 129] = np.bincount(passage[1:][again], minlength=len(cut)) / np.maximum(per, 1)
    out[:, 130] = np.bincount(passage[new], minlength=len(cut)) / np.maximum(per, 1)
    out[:, 131], out[:, 132] = np.log1p(per), np.log1p(size)
    return out, first


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Encoder, gated attention and output weights, with the scaling of the features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        hidden = np.tanh(x @ w["encode"] + w["encode_bias"])
        tanh, gate = np.tanh(hidden @ w["tanh"]), _sigmoid(hidden @ w["gate"])
        logit = (tanh * gate) @ w["attend"]
        bag = np.repeat(np.arange(len(first) - 1), np.diff(first))
        weight = np.exp(logit - np.maximum.reduceat(logit, first[:-1])[bag])
        weight /= np.add.reduceat(weight, first[:-1])[bag]
        pooled = np.add.reduceat(weight[:, None] * hidden, first[:-1])
        score = _sigmoid(pooled @ w["out"] + w["out_bias"][0])
        return {"hidden": hidden, "tanh": tanh, "gate": gate, "weight": weight, "bag": bag, "pooled": pooled, "score": score}

    def score(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self.forward((features - self.mean) / self.scale, first)["score"]

    def gradient(self, x: np.ndarray, first: np.ndarray, y: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        """Gradient of the mean log loss with respect to all weights."""
        w, f = self.weights, self.forward(x, first)
        error = (f["score"] - y) / len(y)
        to_pooled = error[:, None] * w["out"]
        share = (to_pooled[f["bag"]] * f["hidden"]).sum(1)
        mean_share = np.add.reduceat(f["weight"] * share, first[:-1])
        to_logit = f["weight"] * (share - mean_share[f["bag"]])
        to_gated = to_logit[:, None] * w["attend"]
        to_tanh = to_gated * f["gate"] * (1 - f["tanh"] ** 2)
        to_gate = to_gated * f["tanh"] * f["gate"] * (1 - f["gate"])
        to_hidden = f["weight"][:, None] * to_pooled[f["bag"]] + to_tanh @ w["tanh"].T + to_gate @ w["gate"].T
        to_input = to_hidden * (1 - f["hidden"] ** 2)
        out = {
            "encode": x.T @ to_input, "encode_bias": to_input.sum(0), "tanh": f["hidden"].T @ to_tanh,
            "gate": f["hidden"].T @ to_gate, "attend": (f["tanh"] * f["gate"]).T @ to_logit,
            "out": f["pooled"].T @ error, "out_bias": np.array([error.sum()]),
        }
        return {k: v + (0 if k.endswith("bias") else decay) * w[k] for k, v in out.items()}


def train(features: np.ndarray, first: np.ndarray, labels: np.ndarray, width: int = 24, steps: int = 250, decay: float = 1e-4) -> AttentionModel:
    """Fit all weights together with Adam on the whole sample."""
    rng = np.random.default_rng(7)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    weights = {
        "encode": draw(features.shape[1], width), "encode_bias": np.zeros(width, np.float32), "tanh": draw(width, width),
        "gate": draw(width, width), "attend": draw(width), "out": draw(width), "out_bias": np.zeros(1, np.float32),
    }
    model = AttentionModel(features.mean(0), features.std(0) + np.float32(1e-3), weights)
    x, y = (features - model.mean) / model.scale, labels.astype(np.float32)
    slope, spread = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for t in range(1, steps + 1):
        for k, g in model.gradient(x, first, y, decay).items():
            slope[k] += 0.1 * (g - slope[k])
            spread[k] += 0.001 * (g * g - spread[k])
            rate = 0.01 * min(1, 2 * (1 - t / (steps + 1)))
            weights[k] -= (rate * (slope[k] / (1 - 0.9**t)) / (np.sqrt(spread[k] / (1 - 0.999**t)) + 1e-8)).astype(np.float32)
    return model


def fit_quality(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    label_column: str = "quality", limit: int = TRAINING_DOCUMENTS,
) -> AttentionModel:
    """Learn from labelled documents (label 0 or 1): from all, or from ``limit`` of them chosen by hash.

    Rows without id or label are left out; where an id has several labels, the lowest counts. Without
    any labelled document every score is 0.5.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("y")).dropna().groupBy("id").agg(F.min("y").alias("y"))
    chosen = known.orderBy(F.xxhash64("id"), "id").limit(limit)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            x, first = encode_passages(batch.column("text"))
            bags = pa.array([x[a:b].tobytes() for a, b in zip(first, first[1:])], pa.binary())
            yield pa.record_batch({"id": batch.column("id"), "y": batch.column("y"), "bag": bags})

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.join(F.broadcast(chosen), "id").select("id", "text", "y").mapInArrow(encode, f"id {kind}, y int, bag binary").toArrow()
    rows = rows.take(pc.sort_indices(rows, [("id", "ascending"), ("bag", "ascending")]))
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("bag").to_pylist()]
    if not bags:
        model = train(np.zeros((1, FEATURES), np.float32), np.arange(2), np.zeros(1), steps=0)
        model.weights["out"][:] = 0
        return model
    return train(np.concatenate(bags), np.cumsum([0, *map(len, bags)]), rows.column("y").to_numpy())


def score_quality(docs: DataFrame, model: AttentionModel, text_column: str = "text", score_column: str = "score") -> DataFrame:
    """``docs`` with the probability of label 1 in ``score_column``, which replaces a column of that name.

    The whole text counts. NULL and empty texts are one empty passage and get a score, too.
    """
    docs = docs.drop(score_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema, T.StructField(score_column, T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, text_column):
            scores = shared.value.score(*encode_passages(batch.column(text_column)))
            yield batch.append_column(score_column, pa.array(scores.astype(float)))

    return docs.mapInArrow(run, schema)
