"""Token counts of the documents in flat token files that have no index.

A file is nothing but token ids in a row; an end-of-document id closes each document. Files are cut into
blocks, each searched on its own for that id. A prefix scan over one short row per block then
gives what a block cannot know: how many documents ended before it, and where the last one did.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from syncsmith.llm.storage import materialize, open_folder

BLOCK_BYTES = 8 << 20


def _blocks(files: DataFrame, token_bytes: int, block_bytes: int) -> DataFrame:
    """One row per block: (path, block, first token, number of tokens)."""

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch.column("path").to_pylist()
            found = [system.get_file_info(path).size for system, path in map(open_folder, paths)]
            yield pa.record_batch({"path": pa.array(paths, pa.string()), "tokens": pa.array([s // token_bytes for s in found], pa.int64())})

    size = max(1, block_bytes // token_bytes)
    sized = files.select("path").distinct().mapInArrow(sizes, "path string, tokens long").where("tokens > 0")
    blocks = sized.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.expr(f"(tokens - 1) div {size}"))).alias("block"))
    first = F.col("block") * size
    return blocks.select("path", "block", first.alias("first"), F.least(F.lit(size), F.col("tokens") - first).alias("n"))


def count_tokens(files: DataFrame, end_id: int, token_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Documents of the flat files named in the column ``path``: (path, document, start, n_tokens, closed).

    ``document`` counts from 0 in each file, ``start`` is its first token's place and ``n_tokens`` leaves out
    the end id. Two end ids in a row enclose an empty document. Tokens after the last end id are a
    document that is not ``closed``. Tokens are little-endian unsigned integers of ``token_bytes`` bytes; an
    empty file has no documents and a repeated path counts once.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (row for batch in batches for row in batch.to_pylist()):
            system, path = open_folder(block["path"])
            with system.open_input_file(path) as file:
                data = file.read_at(block["n"] * token_bytes, block["first"] * token_bytes)
            ends = np.flatnonzero(np.frombuffer(data, f"<u{token_bytes}") == end_id) + block["first"]
            yield pa.record_batch({"path": [block["path"]], "block": [block["block"]], "ends": pa.array([ends], pa.list_(pa.int64())), "until": [block["first"] + block["n"]]})

    blocks = _blocks(files, token_bytes, block_bytes)
    found = materialize(blocks.repartition("path", "block").mapInArrow(scan, "path string, block long, ends array<long>, until long"), "separators")
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("path").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    carried = found.select("path", "block", "until", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last")).select(
        "path",
        "block",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"),
        F.coalesce(F.max("last").over(before) + 1, F.lit(0)).alias("open_from"),
        F.count("*").over(after).alias("blocks_left"),
    )
    stitched = found.join(carried, ["path", "block"])
    starts = F.concat(F.array("open_from"), F.transform("ends", lambda end: end + 1))
    ends = F.when(F.col("blocks_left") == 0, F.concat("ends", F.array("until"))).otherwise(F.col("ends"))
    pairs = F.arrays_zip(F.slice(starts, F.lit(1), F.size(ends)).alias("start"), ends.alias("end"))
    documents = stitched.select("path", "earlier", F.size("ends").alias("closed_ones"), F.posexplode(pairs).alias("k", "d"))
    return documents.select(
        "path", (F.col("earlier") + F.col("k")).alias("document"), "d.start", (F.col("d.end") - F.col("d.start")).alias("n_tokens"),
        (F.col("k") < F.col("closed_ones")).alias("closed"),
    ).where("closed or n_tokens > 0")
