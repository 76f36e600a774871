"""Packs the tokens of documents into as few training sequences as it can.

A sequence is a bin with three capacities: its tokens, the number of documents in it, and the cost of attention
within them, the sum of their squared lengths. Pieces are placed longest first. Each goes to the sequence that has
room for it in every respect and is left with the smallest weighted norm of its free shares.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.storage import materialize
from syncsmith.llm.token_encoder import encoder, gather
from syncsmith.llm.words import shards

RUN_TOKENS = 4_000_000  # packed at once, in memory
REPACKED = 4  # sequences of each run, those with most room, whose pieces are packed once more with those of other runs


@dataclass(frozen=True)
class Capacity:
    """What a sequence holds at most. Without the last two, only its tokens count.

    ``weights`` says how much the free share of each of the three matters when a sequence is chosen.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def longest(self) -> int:
        """The longest piece that an empty sequence takes."""
        return min(self.tokens, isqrt(self.attention or self.tokens**2))

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], np.int64)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece, from 0, and its place there. Every piece must fit an empty bin.

    Pieces of one length are placed together: the best bin for one stays the best for the next while it has room.
    """
    limits, scale = capacity.limits(), np.sqrt(capacity.weights)[:, None]
    order = np.argsort(-lengths, kind="stable")
    kinds, counts = np.unique(-lengths[order], return_counts=True)
    free, used = np.zeros((3, 1024), np.int64), 0
    bins, places, done = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0

    def place(which: np.ndarray, times: np.ndarray, need: np.ndarray) -> None:
        nonlocal done
        own = order[done : done + times.sum()]
        turn = gather(np.zeros(len(times), np.int64), times)
        bins[own] = np.repeat(which, times)
        places[own] = np.repeat(capacity.tokens - free[0, which], times) + turn * need[0]
        free[:, which] -= need[:, None] * times
        done += len(own)

    for length, count in zip(-kinds, counts):
        need = np.array([length, 1, length * length], np.int64)
        while count:
            open_ = np.flatnonzero((free[:, :used] >= need[:, None]).all(0))
            if not len(open_):
                break
            rest = (free[:, open_] - need[:, None]) / limits[:, None] * scale
            best = open_[[int(np.einsum("ij,ij->j", rest, rest).argmin())]]
            times = min(count, int((free[:, best[0]] // need).min()))
            place(best, np.array([times]), need)
            count -= times
        if count:
            each = int((limits // need).min())
            new = -(-count // each)
            if used + new > free.shape[1]:
                free = np.concatenate([free, np.zeros((3, used + new), np.int64)], axis=1)
            which = np.arange(used, used + new)
            free[:, which] = limits[:, None]
            used += new
            place(which, np.append(np.full(new - 1, each), count - each * (new - 1)), need)
    return bins, places


PIECES = "id long, piece int, start long, length long, ids binary, sequence_id long, offset long"


def _cut(batch: pa.RecordBatch, definition: str, end_id: int, longest: int) -> pa.RecordBatch:
    """The pieces of each text with their ids. All but the first have ``longest`` tokens."""
    ids, cuts = encoder(definition).encode(batch.column("text"))
    ids, size = np.insert(ids, cuts[1:], end_id).astype("<u4"), np.diff(cuts) + 1
    count = -(-size // longest)
    document = np.repeat(np.arange(len(size)), count)
    piece = gather(np.zeros(len(size), np.int64), count)
    first = (size - (count - 1) * longest)[document]
    start = np.where(piece > 0, first + (piece - 1) * longest, 0)
    length = np.where(piece > 0, longest, first)
    edges = np.append([0], np.cumsum(length, dtype=np.int64)) * 4
    held = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
    columns = [batch.column("id").take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), held]
    return pa.record_batch(columns, names=["id", "piece", "start", "length", "ids"])


def _pack(parts: list[pa.RecordBatch], capacity: Capacity, first: int, repacked: int) -> Iterator[pa.RecordBatch]:
    """Pack the pieces of a run; those of the ``repacked`` emptiest sequences stay without a sequence."""
    pieces = pa.Table.from_batches(parts).combine_chunks()
    length = pieces["length"].to_numpy()
    bins, places = best_fit(length, capacity)
    filled = np.bincount(bins, length)
    open_ = np.isin(bins, np.argsort(filled, kind="stable")[:repacked])
    order = np.lexsort((places, bins))
    packed = pieces.append_column("sequence_id", pa.array(bins + first, mask=open_)).append_column("offset", pa.array(places, mask=open_))
    for start in range(0, len(order), 4096):
        part = packed.take(pa.array(order[start : start + 4096]))
        yield from part.set_column(4, "ids", part["ids"].cast(pa.binary())).combine_chunks().to_batches()


def _packer(capacity: Capacity, cut: Callable[[pa.RecordBatch], pa.RecordBatch] | None, repacked: int, first: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tokens, number = [], 0, first + (TaskContext.get().partitionId() << 36)
        for batch in map(cut, shards(batches, "text")) if cut else batches:
            held.append(batch)
            tokens += pc.sum(batch.column("length")).as_py() or 0
            if tokens >= RUN_TOKENS:
                yield from _pack(held, capacity, number, repacked)
                held, tokens, number = [], 0, number + tokens
        if held:
            yield from _pack(held, capacity, number, repacked)

    return run


def pack_documents(
    docs: DataFrame, definition: str, end_id: int, capacity: Capacity = Capacity(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Token sequences for training that together hold every whole text once.

    Returns one row per piece: (id, piece, start, length, ids, sequence_id, offset). ``ids`` are little-endian unsigned
    32-bit integers and end with ``end_id`` in a document's last piece; NULL and empty texts have that one only.
    ``start`` is the number of the document's tokens before the piece, ``offset`` its place in the sequence. Only
    documents longer than a sequence are cut; their first piece may be shorter than a whole one.

    Each task packs what it reads, in runs of ``RUN_TOKENS``, so no text moves between machines; only the emptiest few
    sequences of each run are taken apart and packed again. Rows with equal or missing ids are separate documents.
    ``definition`` is the content of a tokenizers file.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    longest = capacity.longest()
    cut = lambda batch: _cut(batch, shared.value, end_id, longest)
    packed = materialize(texts.mapInArrow(_packer(capacity, cut, REPACKED, 0), PIECES), "packed")
    rest = packed.where("sequence_id is null")
    tasks = 1 + (rest.agg(F.sum("length")).first()[0] or 0) // RUN_TOKENS
    again = rest.drop("sequence_id", "offset").repartition(tasks).mapInArrow(_packer(capacity, None, 0, 1 << 62), PIECES)
    return packed.where("sequence_id is not null").unionByName(materialize(again, "packed-again")).withColumnRenamed("id", id_column)
