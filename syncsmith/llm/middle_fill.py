"""Documents rearranged so that a model learns to fill in their middle, and the way back.

A document is cut into prefix, middle and suffix. A marked document holds all three, each behind its sentinel, with
the middle last. It is made in one buffer: the sentinels are put in where the cuts are, and neighbouring parts
change places by three reversals. The same rotations the other way restore the text exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.words import shards, utf8

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    buffer[start:end] = buffer[start:end][::-1]


def rotate(buffer: bytearray, start: int, middle: int, end: int) -> None:
    """Exchange the neighbouring parts ``start:middle`` and ``middle:end``."""
    _reverse(buffer, start, middle)
    _reverse(buffer, middle, end)
    _reverse(buffer, start, end)


def mark(text: bytes, first: int, second: int, form: str) -> bytearray:
    """The marked document of a text that is cut before bytes ``first`` and ``second``."""
    buffer = bytearray(text)
    buffer[second:second], buffer[first:first], buffer[0:0] = SUFFIX, MIDDLE, PREFIX
    middle, suffix = first + len(PREFIX), second + len(PREFIX + MIDDLE)
    rotate(buffer, middle if form == PREFIX_FIRST else 0, suffix, len(buffer))
    return buffer


def unmark(document: bytes, form: str) -> bytearray:
    """The text of a marked document; it holds each sentinel once."""
    buffer = bytearray(document)
    prefix, suffix, middle = (buffer.index(s) for s in (PREFIX, SUFFIX, MIDDLE))
    if form == PREFIX_FIRST:
        rotate(buffer, suffix, middle, len(buffer))
        middle, suffix = suffix, suffix + len(buffer) - middle
    else:
        rotate(buffer, 0, prefix, len(buffer))
        middle, suffix = middle - prefix, len(buffer) - prefix
    for start, sentinel in ((suffix, SUFFIX), (middle, MIDDLE), (0, PREFIX)):
        del buffer[start : start + len(sentinel)]
    return buffer


def _units(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes and offsets of all texts, the first byte of each run of ASCII letters or other character, and which bytes
    begin a character."""
    data, offsets = utf8(column)
    letter = ((data | 32) >= ord("a")) & ((data | 32) <= ord("z"))
    character = (data & 0xC0) != 0x80
    begins = character.copy()
    begins[1:] &= ~(letter[1:] & letter[:-1])
    inner = offsets[offsets < len(data)]
    begins[inner] = True
    return data, offsets, np.flatnonzero(begins), character


def _mark_all(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets, starts, character = _units(batch.column("text"))
    unit = np.searchsorted(starts, offsets)
    n, starts = np.diff(unit), np.append(starts, len(data))
    draws = np.sort(np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("draw1", "draw2")]), axis=0)
    # Behind a text's last unit comes the next text's first, which begins where this text ends.
    first, second = (starts[unit[:-1] + d] for d in draws)
    before = np.append([0], np.cumsum(character))
    document, form, held = [], batch.column("form").to_pylist(), data.tobytes()
    plain = np.array([f == PLAIN for f in form], bool)
    for k, (start, end) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        text = held[start:end]
        document.append(text if plain[k] else bytes(mark(text, int(first[k]) - start, int(second[k]) - start, form[k])))
    return pa.record_batch({
        "n_units": pa.array(n), "prefix_chars": pa.array(before[first] - before[offsets[:-1]], mask=plain),
        "middle_chars": pa.array(before[second] - before[first], mask=plain), "document": pa.array(document, pa.binary()).cast(pa.string()),
    })


def _unmark_all(batch: pa.RecordBatch) -> pa.RecordBatch:
    forms, documents = batch.column("form").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()
    texts = [d if d is None or f == PLAIN else bytes(unmark(d, f)) for f, d in zip(forms, documents)]
    return pa.record_batch({"restored": pa.array(texts, pa.binary()).cast(pa.string())})


def _with(rows: DataFrame, inputs: dict[str, Column], change: Callable[[pa.RecordBatch], pa.RecordBatch], added: str) -> DataFrame:
    """``rows`` with the columns that ``change`` gives from ``inputs``, which replace columns of the same name."""
    new = [c.split()[0] for c in added.split(", ")]
    kept = [c for c in rows.columns if c.lower() not in new]
    carried = rows.select(F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"), *(c.alias(n) for n, c in inputs.items()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            out = change(batch)
            yield pa.record_batch([batch.column("row"), *out.columns], names=["row", *out.schema.names])

    out = carried.mapInArrow(run, f"row {carried.schema['row'].dataType.simpleString()}, {added}")
    return out.select(*(F.col(f"row.`{c}`") for c in kept), *new)


def mark_middle(
    docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Rearrange every whole text for fill-in-the-middle training, at cuts drawn from ``seed`` and the row's id.

    A text has ``n_units`` units: runs of ASCII letters, and single other characters. Cuts lie between units, at its
    ends or on each other. Adds ``n_units``, ``form``, ``prefix_chars``, ``middle_chars`` (characters; NULL if plain)
    and ``document``. Texts that are empty, NULL or hold a sentinel stay plain, as do ``plain_percent`` of the rest;
    of the others, ``suffix_first_percent`` begin with the suffix. Rows with the same id get the same draws, as
    do all rows without id. Columns of these names are replaced.
    """
    text, digest = F.coalesce(F.col(text_column).cast("string"), F.lit("")), F.sha2(F.concat_ws(":", F.lit(str(seed)), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    marked = F.lit(False)
    for sentinel in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(sentinel.decode()))
    form = F.when((text == "") | marked | (draw[2] % 100 >= 100 - plain_percent), PLAIN).when(draw[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
    rows = docs.withColumn("form", form.otherwise(PREFIX_FIRST))
    inputs = {"text": text, "form": F.col("form"), "draw1": draw[0], "draw2": draw[1]}
    return _with(rows, inputs, _mark_all, "n_units long, prefix_chars long, middle_chars long, document string")


def restore_text(marked: DataFrame, document_column: str = "document", form_column: str = "form") -> DataFrame:
    """Add ``restored``, the text of each marked document; NULL stays NULL."""
    return _with(marked, {"text": F.col(document_column), "form": F.col(form_column)}, _unmark_all, "restored string")
