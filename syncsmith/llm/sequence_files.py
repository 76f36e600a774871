"""Token sequences in files of length-delimited binary records, with an index for reads in any order.

A file ``part-N`` holds records one after another, each being

    length of the data   8 bytes, unsigned, little-endian
    checksum of these 8  4 bytes
    data                 row id (8 bytes, signed), bytes per token (1 byte), token ids
    checksum of the data 4 bytes

A checksum is a CRC-32 that is rotated and shifted by a constant, so that data which itself contains
checksums stays safe. The file ``part-N.index`` has the position of every record and the file's length,
8 bytes each. Files are in the order of the ids, and so are the records in a file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.storage import materialize, open_folder
from syncsmith.llm.token_encoder import encoder
from syncsmith.llm.words import shards

NO_ID = -(1 << 63)
MASK_DELTA = 0xA282EAD8
MANIFEST = "shard int, path string, records long, tokens long"


def checksum(data: bytes) -> bytes:
    crc = zlib.crc32(data)
    return ((((crc >> 15) | (crc << 17)) + MASK_DELTA) & 0xFFFFFFFF).to_bytes(4, "little")


def frame(data: bytes) -> bytes:
    length = len(data).to_bytes(8, "little")
    return b"".join((length, checksum(length), data, checksum(data)))


def read_frame(file: BinaryIO) -> bytes | None:
    """The next record's data, None at the end; raises ValueError where the file is damaged."""
    head = file.read(12)
    if not head:
        return None
    if len(head) < 12 or checksum(head[:8]) != head[8:]:
        raise ValueError("a record's length is damaged")
    size = int.from_bytes(head[:8], "little")
    body = file.read(size + 4)
    if len(body) < size + 4 or checksum(body[:size]) != body[size:]:
        raise ValueError("a record's data is damaged")
    return body[:size]


def unpack(data: bytes) -> tuple[int | None, np.ndarray]:
    row = int.from_bytes(data[:8], "little", signed=True)
    return None if row == NO_ID else row, np.frombuffer(data, f"<u{data[8]}", offset=9)


class SequenceFile:
    """Records of one file by number, through its index."""

    def __init__(self, uri: str):
        system, path = open_folder(uri)
        self.file = system.open_input_file(path)
        with system.open_input_stream(f"{path}.index") as index:
            self.positions = np.frombuffer(index.read(), "<u8")

    def __len__(self) -> int:
        return len(self.positions) - 1

    def __getitem__(self, number: int) -> tuple[int | None, np.ndarray]:
        self.file.seek(int(self.positions[number]))
        return unpack(read_frame(self.file))


def _writer(definition, folder: str, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard = encoder(definition.value), TaskContext.get().partitionId()
        system, root = open_folder(folder)
        system.create_dir(root, recursive=True)
        name = f"part-{shard:05d}-{uuid.uuid4().hex}"  # an attempt that is repeated writes another file
        width, end, positions, tokens, at = encode.kind.itemsize, np.array([end_id], encode.kind).tobytes(), [], 0, 0
        with system.open_output_stream(f"{root}/{name}") as out:
            for batch in shards(batches, "text"):
                ids, cuts = encode.encode(batch.column("text"))
                held = memoryview(ids.tobytes())
                for row, first, last in zip(batch.column("id").to_pylist(), cuts * width, cuts[1:] * width):
                    head = (NO_ID if row is None else row).to_bytes(8, "little", signed=True) + bytes([width])
                    positions.append(at)
                    at += out.write(frame(b"".join((head, held[first:last], end))))
                tokens += len(ids) + len(batch)
        with system.open_output_stream(f"{root}/{name}.index") as out:
            out.write(np.array([*positions, at], "<u8").tobytes())
        yield pa.record_batch({"shard": pa.array([shard], pa.int32()), "path": [f"{folder}/{name}"], "records": [len(positions)], "tokens": [tokens]})

    return run


def write_sequences(
    docs: DataFrame, definition: str, folder: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every whole text, add ``end_id`` and write the sequences to ``folder`` in ascending id order.

    Returns the list of files (shard, path, records, tokens), which alone says what belongs to the result:
    a repeated task leaves files that it does not name. NULL and empty texts have the end id only. Rows
    without id come first; rows with the same id follow each other by text. ``definition`` is the content
    of a tokenizers file whose tokenizer drops white space; ``folder`` a URI that all executors reach.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = texts.repartitionByRange(F.col("id").asc_nulls_first()).sortWithinPartitions(F.col("id").asc_nulls_first(), "text")
    return materialize(ordered.mapInArrow(_writer(shared, folder, end_id), MANIFEST), "sequence-files")


def read_sequences(files: DataFrame) -> DataFrame:
    """Read the files that ``write_sequences`` lists: (id, shard, record, start, ids).

    ``start`` is the number of tokens in all records before this one, ``ids`` little-endian unsigned 32-bit
    integers. One file is read as a stream, record by record, and every checksum is verified.
    """
    listed = files.orderBy("shard").collect()  # one short row per file
    starts = np.cumsum([0, *(f.tokens for f in listed)])
    rows = [(f.shard, f.path, int(s)) for f, s in zip(listed, starts)]
    session = files.sparkSession
    named = session.createDataFrame(rows, "shard int, path string, start long").repartition(max(1, len(rows)), "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_folder(file["path"])
            with system.open_input_stream(path, buffer_size=1 << 20) as stream:
                held, size, record, start = [], 0, 0, file["start"]
                while (data := read_frame(stream)) is not None:
                    row, ids = unpack(data)
                    held.append((row, file["shard"], record, start, ids.astype("<u4").tobytes()))
                    record, start, size = record + 1, start + len(ids), size + len(data)
                    if size > 1 << 22:
                        yield _records(held)
                        held, size = [], 0
                if held:
                    yield _records(held)

    return named.mapInArrow(run, "id long, shard int, record long, start long, ids binary")


def _records(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"id": pa.int64(), "shard": pa.int32(), "record": pa.int64(), "start": pa.int64(), "ids": pa.binary()}
    return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))
