"""Find and remove passages of benchmark items in training texts.

An item's windows are all runs of ten consecutive words, or all its words if it has fewer. Texts are
taken in shards of a few megabytes. For each shard an FM-index is built and searched for all windows
at once; the occurrences are merged into spans of words. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from syncsmith.llm.phrase_index import PhraseIndex
from syncsmith.llm.storage import materialize
from syncsmith.llm.words import Words, shards, split_words, utf8

WINDOW = 10
BLOCK_BYTES = 2 << 20  # of benchmark text that is broadcast at once


class Phrases:
    """The distinct windows of some items, as rows of word numbers, and the items of each."""

    def __init__(self, items: pa.Table, window: int):
        words = split_words(items.column("text").combine_chunks())
        self.vocabulary, symbol = np.unique(words.hashes, return_inverse=True)
        rows, owner = [], []
        for k, (a, b) in enumerate(zip(words.offsets, words.offsets[1:])):
            run = symbol[a:b] + 1
            if 0 < len(run) < window:
                rows.append(np.pad(run, (window - len(run), 0))[None])
            elif len(run):
                rows.append(np.lib.stride_tricks.sliding_window_view(run, window))
            owner.append(np.full(len(rows[-1]) if len(run) else 0, k))
        every = np.concatenate(rows) if rows else np.zeros((0, window), np.int64)
        self.rows, place = np.unique(every, axis=0, return_inverse=True)
        self.lengths = (self.rows > 0).sum(1)
        place = place.ravel()
        order = np.argsort(place, kind="stable")
        self.items = np.concatenate(owner)[order] if owner else np.zeros(0, np.int64)
        self.first = np.searchsorted(place[order], np.arange(len(self.rows) + 1))
        self.ids = items.column("item").to_pylist()


def occurrences(words: Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """All places where a window occurs: (first word, window), through an index of the shard.

    Only runs of known words that are long enough for the shortest window go into the index; no
    window can occur elsewhere.
    """
    if not len(phrases.rows) or not len(words.hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    symbol = np.searchsorted(phrases.vocabulary, words.hashes)
    symbol[symbol == len(phrases.vocabulary)] = 0
    known = phrases.vocabulary[symbol] == words.hashes
    edge = np.append([True], known[1:] != known[:-1])
    edge[words.offsets[:-1][words.offsets[:-1] < len(known)]] = True
    starts = np.flatnonzero(edge)
    lengths = np.diff(np.append(starts, len(known)))
    keep = known[starts] & (lengths >= phrases.lengths.min())
    starts, lengths = starts[keep], lengths[keep]
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.cumsum(lengths + 1)  # a separator follows each run
    sequence, origin = np.zeros(ends[-1] + 1, np.int64), np.zeros(ends[-1] + 1, np.int64)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = np.repeat(ends - lengths, lengths) + within
    origin[place] = np.repeat(starts, lengths) + within
    sequence[place] = symbol[origin[place]] + 1
    index = PhraseIndex(sequence)
    start, end = index.search(phrases.rows)
    count = end - start
    rows = np.arange(count.sum()) + np.repeat(start - (np.cumsum(count) - count), count)
    return origin[index.locate(rows)], np.repeat(np.arange(len(count)), count)


def _covered(words: Words, first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which words lie inside any of the given runs."""
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + lengths, -1)
    return np.cumsum(change)[:-1] > 0


def _finder(phrases: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Phrases = phrases.value
        for batch in shards(batches, "text"):
            words = split_words(batch.column("text"))
            first, window = occurrences(words, known)
            hit = _covered(words, first, known.lengths[window])
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit.astype(np.int8), [0]])))
            text_of = lambda word: np.searchsorted(words.offsets, word, side="right") - 1
            spans: list[list] = [[] for _ in range(len(batch))]
            for a, b in edges.reshape(-1, 2):
                for k in range(text_of(a), text_of(b - 1) + 1):  # spans of neighbouring texts may touch
                    low, high = max(a, words.offsets[k]), min(b, words.offsets[k + 1])
                    if low < high:
                        spans[k].append({"start": int(low - words.offsets[k]), "end": int(high - words.offsets[k])})
            items: list[set] = [set() for _ in range(len(batch))]
            for k, w in np.unique(np.stack([text_of(first), window], 1), axis=0) if len(first) else ():
                items[k].update(known.ids[i] for i in known.items[known.first[w] : known.first[w + 1]])
            yield pa.record_batch(
                {
                    "id": batch.column("id"),
                    "n_words": pa.array(np.diff(words.offsets)),
                    "spans": pa.array(spans, SPANS),
                    "items": pa.array([sorted(i for i in found if i is not None) for found in items], pa.list_(pa.string())),
                }
            )

    return run


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def _blocks(benchmark: DataFrame, item_column: str, text_column: str, window: int) -> Iterator[Broadcast]:
    """The benchmark's windows in blocks of bounded size, read one partition at a time."""
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(text_column).cast("string").alias("text"))
    context, held, size = benchmark.sparkSession.sparkContext, [], 0
    for row in items.toLocalIterator():
        held.append(row)
        size += len(row.text or "")
        if size >= BLOCK_BYTES:
            yield context.broadcast(Phrases(_table(held), window))
            held, size = [], 0
    yield context.broadcast(Phrases(_table(held), window))


def _table(rows: list) -> pa.Table:
    return pa.table({"item": pa.array([r.item for r in rows], pa.string()), "text": pa.array([r.text for r in rows], pa.string())})


def find_passages(
    docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
) -> DataFrame:
    """Per row of ``docs``: (id, n_words, spans, items).

    ``spans`` are the runs of words [start, end) that lie inside occurrences of benchmark windows,
    merged; ``items`` the distinct item ids, as strings in order, of which a window occurs. NULL and
    empty texts and items have no words; items without id mark words but are not listed. A benchmark
    beyond ``BLOCK_BYTES`` is searched block by block, and the findings are merged per row.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    one, blocks = _whole(_blocks(benchmark, item_column, item_text_column, window))
    if one:
        return _found(texts, one).withColumnRenamed("id", id_column)
    row = F.struct(F.monotonically_increasing_id().alias("row"), "id")  # ids may be repeated or missing
    found = _search(materialize(texts.select(row.alias("id"), "text"), "numbered"), blocks)
    return found.select(F.col("id.id").alias(id_column), "n_words", "spans", "items")


def _whole(blocks: Iterator[Broadcast]) -> tuple[Broadcast | None, Iterator[Broadcast]]:
    """The only block, if there is just one, and all blocks."""
    first, second = next(blocks), next(blocks, None)
    return (first, iter([first])) if second is None else (None, chain([first, second], blocks))


def _found(texts: DataFrame, block: Broadcast) -> DataFrame:
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(_finder(block), f"id {kind}, n_words long, spans array<struct<start: long, end: long>>, items array<string>")


def _search(texts: DataFrame, blocks: Iterator[Broadcast]) -> DataFrame:
    """Findings of all blocks in ``texts`` (id, text), merged per id; ids must differ.

    One block is searched at a time and then forgotten, so memory does not grow with the benchmark.
    """
    parts = []
    for block in blocks:
        parts.append(materialize(_found(texts, block), "passages"))
        block.destroy()
    found = reduce(DataFrame.unionByName, parts).groupBy("id", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items")
    )
    return found.withColumn("spans", F.expr(MERGE_SPANS))


MERGE_SPANS = """
aggregate(array_sort(spans), cast(array() as array<struct<start: bigint, end: bigint>>), (merged, s) ->
  if(size(merged) > 0 and element_at(merged, -1).end >= s.start,
     concat(slice(merged, 1, size(merged) - 1),
            array(named_struct('start', element_at(merged, -1).start, 'end', greatest(element_at(merged, -1).end, s.end)))),
     concat(merged, array(s))))
"""


def _cut(batch: pa.RecordBatch, text: str, words: Words, hit: np.ndarray) -> pa.RecordBatch:
    """The batch without the words that are hit, and without rows of which no word is left."""
    column = batch.column(text)
    data, offsets = utf8(column)
    texts, keep = column.to_pylist(), np.ones(len(batch), bool)
    hits = np.append([0], np.cumsum(hit))[words.offsets]
    for k in np.flatnonzero(np.diff(hits)):
        a, b = words.offsets[k : k + 2]
        change = np.diff(np.concatenate([[0], hit[a:b].astype(np.int8), [0]]))
        starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
        cuts = [offsets[k], *(x for s, e in zip(starts, ends) for x in (words.starts[a + s], words.ends[a + e - 1])), offsets[k + 1]]
        texts[k] = "".join(bytes(data[x:y]).decode() for x, y in zip(cuts[::2], cuts[1::2]))
        keep[k] = not hit[a:b].all()
    place = batch.schema.get_field_index(text)
    return batch.set_column(place, batch.schema.field(place), pa.array(texts, column.type)).filter(pa.array(keep))


def _remover(phrases: Broadcast, text: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: Phrases = phrases.value
        for batch in shards(batches, text):
            words = split_words(batch.column(text))
            first, window = occurrences(words, known)
            yield _cut(batch, text, words, _covered(words, first, known.lengths[window]))

    return run


def _span_remover(text: str, spans: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts out the words [start, end) that column ``spans`` lists, and drops that column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, text):
            words, found = split_words(batch.column(text)), batch.column(spans)
            row, span = pc.list_parent_indices(found).to_numpy(), pc.list_flatten(found)
            start, end = (pc.struct_field(span, k).to_numpy(zero_copy_only=False).astype(np.int64) for k in (0, 1))
            yield _cut(batch.drop_columns([spans]), text, words, _covered(words, words.offsets[row] + start, end - start))

    return run


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
) -> DataFrame:
    """``docs`` with all occurrences of benchmark windows cut out of the text, in the same columns.

    Texts without an occurrence stay as they are. Rows of which no word is left are dropped. A large
    benchmark is searched block by block, each in the whole texts, which are then cut once.
    """
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in docs.schema])
    one, blocks = _whole(_blocks(benchmark, item_column, item_text_column, window))
    if one:
        return docs.mapInArrow(_remover(one, text_column), schema)
    row, spans = (_unused(name, docs) for name in ("row", "spans"))
    rows = materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")  # stored, so that numbers stay
    found = _search(rows.select(F.col(row).alias("id"), F.col(text_column).alias("text")), blocks)
    found = found.where(F.size("spans") > 0).select(F.col("id").alias(row), F.col("spans").alias(spans))
    marked = rows.join(found, row, "left").select(*(rows[f"`{c}`"] for c in docs.columns), spans)
    return marked.mapInArrow(_span_remover(text_column, spans), schema)


def _unused(name: str, df: DataFrame) -> str:
    """``name``, with as many underscores in front as it takes to differ from all columns."""
    while name.lower() in (c.lower() for c in df.columns):
        name = f"_{name}"
    return name
