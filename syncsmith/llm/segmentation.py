"""Distinct random SentencePiece encodings of whole texts, and decoding.

A text's encodings form a lattice. Every encoding has a perturbed score, its log-probability plus
Gumbel noise, and the best k are a sample without replacement. They are found best first: the best
score below a partly encoded text is known without expanding it, so the search goes from the whole
lattice straight to the best encoding and keeps, for each step, the best score of all that it left aside.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.piece_lattice import SPACE, Lattice, chain, fraction, lattice, marked_words, uniform, vocabulary
from syncsmith.llm.words import shards

SHARD = 1 << 20  # bytes of text encoded at once
NEGLIGIBLE = 60.0  # steps behind which less than exp(-60) of all encodings lie are not noted


def _below(limit: np.ndarray, mass: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Gumbel noise around log-mass ``mass``, given that it is at most ``limit``."""
    return -np.logaddexp(-limit, np.log(-np.log(draw)) - mass)


@dataclass
class _Path:
    """One encoding, and the best scores left aside at its steps from ``start`` on."""

    edges: np.ndarray
    ids: np.ndarray
    log_prob: float
    start: int
    aside: np.ndarray
    excluded: dict[int, list[int]]

    def best(self) -> tuple[float, int]:
        at = int(self.aside.argmax())
        return float(self.aside[at]), self.start + at


@dataclass
class _Search:
    """Best-first search over one text's encodings.

    ``value`` is the best score not taken yet. It lies at step ``at`` of path ``source``, behind another edge than
    those in ``excluded``.
    """

    states: np.ndarray
    seed: np.uint64
    value: float
    source: int = 0
    at: int = 0
    excluded: list[int] = field(default_factory=list)
    paths: list[_Path] = field(default_factory=list)

    def choose(self) -> None:
        (self.value, self.at), self.source = max((path.best(), k) for k, path in enumerate(self.paths))
        path = self.paths[self.source]
        self.excluded = [*path.excluded.get(self.at, []), int(path.edges[self.at])]

    def turn(self, shared: Lattice, draw: float) -> tuple[np.ndarray, np.ndarray, int]:
        """Leave the path by another edge: the edges so far, the states to go on from, and the word they begin in."""
        path = self.paths[self.source]
        path.aside[self.at - path.start] = -np.inf
        state = shared.state[self.excluded[-1]]
        choices = [e for e in range(shared.edges[state], shared.edges[state + 1]) if e not in self.excluded]
        upto = np.cumsum(np.exp(shared.log_share[choices], dtype=float))
        edge = choices[min(int(np.searchsorted(upto, draw * upto[-1])), len(choices) - 1)]
        before = path.edges[: self.at]
        after = shared.next[before]
        word = int(np.count_nonzero(shared.edges[after] == shared.edges[after + 1]))
        return np.append(before, edge), np.concatenate([shared.next[edge : edge + 1], self.states[word + 1 :]]), word


def _note(shared: Lattice, searches: list[_Search], edges: np.ndarray, cuts: np.ndarray, turn: int) -> None:
    """Take each text's newest encoding, and draw the best score left aside at each step from its branch on."""
    begin, end = cuts[:-1], cuts[1:]
    share = shared.log_share[edges].astype(float)
    log_prob, total = np.add.reduceat(share, begin), np.cumsum(share)
    offset = total[begin] - share[begin]
    first = begin + np.array([s.at for s in searches])
    size = np.maximum(np.minimum(np.searchsorted(-total, NEGLIGIBLE - offset), end) - first, 1)
    head = np.cumsum(size) - size
    text, step = np.repeat(np.arange(len(searches)), size), np.arange(size.sum()) + np.repeat(first - head, size)
    state = shared.state[edges[step]]
    choices, rest = shared.edges[state + 1] - shared.edges[state], -np.expm1(share[step])
    choices[head] -= [len(s.excluded) for s in searches]
    rest[head] -= [np.exp(shared.log_share[s.excluded]).sum() if s.excluded else 0.0 for s in searches]
    left = np.flatnonzero((choices > 1) & (rest > 1e-12))
    text, step, aside = text[left], step[left], np.full(len(step), -np.inf)
    seed, value = np.array([s.seed for s in searches], np.uint64), np.array([s.value for s in searches])
    mass = total[step] - share[step] - offset[text] + np.log(rest[left])
    aside[left] = _below(value[text], mass, uniform(seed[text], np.uint64(turn + 1), step - begin[text]))
    ids, id_cuts = shared.ids(edges, cuts)
    for k, search in enumerate(searches):
        own, known = slice(head[k], head[k] + size[k]), {search.at: search.excluded}
        search.paths.append(_Path(edges[begin[k] : end[k]], ids[id_cuts[k] : id_cuts[k + 1]], float(log_prob[k]), search.at, aside[own], known))
        search.choose()


def sample_encodings(texts: pa.Array, seeds: np.ndarray, samples: int, model: bytes) -> list[list[tuple]]:
    """For each text up to ``samples`` tuples (ids, log-probability, log inclusion probability)."""
    shared = lattice(model)
    words, word_cuts = marked_words(texts)
    numbers = shared.number(words.dictionary.to_pylist())
    states = shared.first[numbers[words.indices.to_numpy()]]
    seeds = seeds.astype(np.uint64)
    best = -np.log(-np.log(uniform(seeds, np.uint64(0))))
    searches = [_Search(states[a:b], *scored) for a, b, *scored in zip(word_cuts, word_cuts[1:], seeds, best.tolist())]
    live = [s for s in searches if len(s.states)]
    pending = [(np.zeros(0, np.int64), s.states, 0) for s in live]
    for turn in range(samples):
        if not live:
            break
        size, seed = np.array([len(states) for _, states, _ in pending]), np.array([s.seed for s in live], np.uint64)
        index = np.arange(size.sum()) + np.repeat([word for *_, word in pending] - np.cumsum(size) + size, size)
        keys = chain(np.repeat(chain(np.uint64(0), seed, np.uint64(turn + 1)), size), index)
        edges, count = shared.walk(np.concatenate([states for _, states, _ in pending]), keys)
        cuts = np.append([0], np.cumsum(count))[np.append([0], np.cumsum(size))]
        if turn:
            edges = np.concatenate([part for (head, *_), a, b in zip(pending, cuts, cuts[1:]) for part in (head, edges[a:b])])
            cuts = cuts + np.cumsum([0, *(len(head) for head, *_ in pending)])
        _note(shared, live, edges, cuts, turn)
        if turn + 1 < samples:
            live = [s for s in live if s.value > -np.inf]
            draws = uniform(np.array([s.seed for s in live], np.uint64), np.uint64(turn + 2), np.uint64(1 << 50))
            pending = [s.turn(shared, draw) for s, draw in zip(live, draws.tolist())]
    return [[(p.ids, p.log_prob, _inclusion(p.log_prob - s.value)) for p in s.paths] or [(np.zeros(0, np.int32), 0.0, 0.0)] for s in searches]


def _inclusion(rate: float) -> float:
    """Log-probability of a score above the sample's threshold, the best score not taken."""
    return math.log(-math.expm1(-math.exp(min(rate, 50.0)))) if rate > -30 else rate


def _spell(ids: pa.ListArray, model: bytes) -> pa.Array:
    """The text of each list of piece ids."""
    pieces = vocabulary(model).spellings
    spelled = pieces.take(ids.values)
    if spelled.null_count > ids.values.null_count:
        raise ValueError("ids of control pieces stand for no text")
    texts = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, spelled, mask=ids.is_null()), b"")
    return pc.utf8_slice_codeunits(texts.cast(pa.string()), 1)


def encode_samples(
    docs: DataFrame, model: bytes, samples: int = 2, id_column: str = "doc_id", text_column: str = "text", decoded_column: str | None = None
) -> DataFrame:
    """Up to ``samples`` distinct encodings of every whole text, drawn without replacement.

    Returns (id, rank, ids, log_prob, log_inclusion), rank from 1 in the order of the perturbed scores.
    ``log_inclusion`` is the logarithm of the probability of being in the sample, given its threshold, for
    weighting. Draws depend on the id alone, so a repeated row gets the same ones. A text with
    fewer encodings gets them all; NULL and empty texts have one, without pieces. ``model`` is the
    content of a SentencePiece model file. ``decoded_column`` adds the text that each encoding spells.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"), F.xxhash64(id_column).alias("seed"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text", SHARD):
            found = sample_encodings(batch.column("text"), batch.column("seed").to_numpy().view(np.uint64), samples, shared.value)
            flat = [(k, rank, *one) for k, several in enumerate(found) for rank, one in enumerate(several, 1)]
            row, rank, ids, log_prob, inclusion = zip(*flat)
            offsets = np.cumsum([0, *map(len, ids)])
            pieces = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(ids).astype(np.int32)))
            out = {
                "id": batch.column("id").take(pa.array(row)), "rank": pa.array(rank, pa.int32()), "ids": pieces,
                "log_prob": pa.array(log_prob, pa.float64()), "log_inclusion": pa.array(inclusion, pa.float64()),
            }
            yield pa.record_batch(out | ({"decoded": _spell(pieces, shared.value)} if decoded_column else {}))

    kind = texts.schema["id"].dataType.simpleString()
    added = ", decoded string" if decoded_column else ""
    out = texts.mapInArrow(run, f"id {kind}, rank int, ids array<int>, log_prob double, log_inclusion double{added}")
    return out.withColumnsRenamed({"id": id_column} | ({"decoded": decoded_column} if decoded_column else {}))


def decode(encoded: DataFrame, model: bytes, ids_column: str = "ids", text_column: str = "text") -> DataFrame:
    """Replace ``ids_column`` by the text that its pieces spell, in ``text_column``; NULL stays NULL."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in encoded.columns if c not in (ids_column, text_column)]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.select(*kept).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.select(kept).append_column(text_column, _spell(batch.column(ids_column), shared.value))

    return encoded.select(*kept, ids_column).mapInArrow(run, f"{kinds}, `{text_column}` string" if kinds else f"`{text_column}` string")
