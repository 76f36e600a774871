"""Search for many fixed strings in many texts without comparing each with each."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECE = 8  # bytes; a piece fits one number
BATCH_BYTES = 4 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def landmarks(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers that stand for pieces of the texts, and the text of each.

    Any ``length`` bytes in a row have one: the smallest hash of a piece within them. So two texts that share so many
    bytes share a number, though most pieces have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    size = min(PIECE, length)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    offsets, count = offsets - offsets[0], len(data) - length + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pieces = np.zeros(len(data) - size + 1, np.uint64)
    for k in range(size):
        pieces |= data[k : k + len(pieces)] << np.uint64(8 * k)
    pieces = _mix(pieces)
    smallest = pieces[:count]
    for k in range(1, length - size + 1):
        smallest = np.minimum(smallest, pieces[k : k + count])
    text = np.searchsorted(offsets, np.arange(count), "right") - 1
    kept = np.arange(count) + length <= offsets[text + 1]
    kept[1:] &= (smallest[1:] != smallest[:-1]) | (text[1:] != text[:-1]) | ~kept[:-1]
    return smallest[kept].view(np.int64), text[kept]


def with_landmarks(rows: DataFrame, text: str, length: int) -> DataFrame:
    """Every row once per landmark of its text, without the text."""
    others = [c for c in rows.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * BATCH_BYTES // max(1, batch.column(text).nbytes))
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                numbers, owner = landmarks(part.column(text), length)
                yield part.select(others).take(pa.array(owner)).append_column("landmark", pa.array(numbers))

    kinds = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in others)
    return rows.mapInArrow(run, f"{kinds}, landmark long")


def find_strings(texts: DataFrame, strings: DataFrame, key: str = "id") -> DataFrame:
    """(key, string) of every text that holds a string literally, anywhere in it and in any number.

    ``texts`` has (key, text), ``strings`` (string); NULL and empty ones are never found. Texts with a NULL or repeated
    key give one row per key and string. Candidates share a landmark; only these are compared as a whole.
    """
    wanted = strings.where("string <> ''").select("string").distinct()
    shortest = wanted.agg(F.min(F.octet_length("string"))).first()[0]
    if shortest is None:
        return texts.select(key, F.lit("").alias("string")).limit(0)
    sought = wanted.select(F.col("string").alias("text"), "string")
    marked = with_landmarks(sought, "text", shortest).groupBy("string").agg(F.min("landmark").alias("landmark"))
    places = with_landmarks(texts.select(key, "text"), "text", shortest)
    candidates = places.join(marked, "landmark").select(key, "string").distinct()
    same = texts[key].eqNullSafe(candidates[key])
    found = texts.join(candidates, same).where(F.contains(texts["text"], candidates["string"]))
    return found.select(texts[key], "string").distinct()
