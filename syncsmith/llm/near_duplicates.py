"""Similarity join of texts by the Jaccard coefficient of their word n-grams.

Candidates come from banded MinHash values. A pair's MinHash values are compared a few at a time and
the pair is dropped as soon as the posterior probability that it reaches the threshold falls below a
tolerance; what is left is verified exactly on the sets of n-grams.

Copies of one text are joined once, through a representative. Groups of many similar texts are
compared in blocks of bounded size, and a block returns one row per text, not per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncsmith.llm.components import connected_components
from syncsmith.llm.storage import materialize
from syncsmith.llm.words import Words, mix, shards, split_words

BANDS, ROWS = 32, 5  # two texts of similarity 0.8 miss all bands with probability 3e-6
STEP = 16  # MinHash values compared at a time
TOLERANCE = 1e-6
BLOCK = 256  # texts of one side of a block


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and the first one of each text.

    A text with fewer words, but not none, has one run of all its words.
    """
    n = np.diff(words.offsets)
    count = np.where(n > 0, np.maximum(n - width + 1, 1), 0)
    offsets = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(offsets[-1]) + np.repeat(words.offsets[:-1] - offsets[:-1], count)
    end = np.repeat(words.offsets[1:], count)
    out = np.zeros(offsets[-1], np.uint64)
    padded = np.append(words.hashes, np.zeros(width, np.uint64))
    for k in range(width):
        out = out * np.uint64(0x9E3779B97F4A7C15) + np.where(first + k < end, padded[first + k], 0).astype(np.uint64)
    return mix(out), offsets


def minhash(hashes: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """MinHash values (texts x size, 32 bits each); every text must have at least one hash."""
    rng = np.random.default_rng(1)
    masks, factors = rng.integers(0, 1 << 32, (2, size), np.uint32)
    values = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(offsets) - 1, size), np.uint32)
    for k in range(size):
        out[:, k] = np.minimum.reduceat((values ^ masks[k]) * (factors[k] | np.uint32(1)), offsets[:-1])
    return out


def needed_matches(threshold: float, tolerance: float, size: int) -> list[int]:
    """Fewest equal values after each step that keep a pair, from a uniform prior on its similarity.

    After m matches among n values the posterior probability of a similarity of at least t equals
    the probability of at most m successes in n + 1 trials of probability t.
    """
    out = []
    for n in range(STEP, size + 1, STEP):
        total, m = 0.0, -1
        while total < tolerance:
            m += 1
            total += comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def likely_pairs(signatures: np.ndarray, left: np.ndarray, right: np.ndarray, needed: list[int]):
    """The pairs that are still likely to reach the threshold after all their values are compared."""
    matches = np.zeros(len(left), np.int64)
    for k, least in enumerate(needed):
        part = signatures[:, k * STEP : (k + 1) * STEP]
        matches += (part[left] == part[right]).sum(1)
        keep = matches >= least
        left, right, matches = left[keep], right[keep], matches[keep]
    return left, right


def _pairs(keys: np.ndarray, part: np.ndarray, within: np.ndarray):
    """All pairs of rows with equal keys (rows are sorted by key): of one part, or of its two parts."""
    edges = np.flatnonzero(np.diff(keys)) + 1
    end = np.repeat(np.append(edges, len(keys)), np.diff(np.concatenate([[0], edges, [len(keys)]])))
    count = end - np.arange(len(keys)) - 1
    left = np.repeat(np.arange(len(keys)), count)
    right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(count) - count, count)
    keep = within[left] | (part[left] != part[right])
    return left[keep], right[keep]


def _stars(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n rows, the first row that the given pairs connect it with."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup batches sorted by ``block`` so that no block is cut in two."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        last = rest["block"].to_numpy() == rest["block"].iloc[-1] if len(rest) else np.zeros(0, bool)
        if not last.all():
            yield rest[~last].reset_index(drop=True)
            rest = rest[last]
    if rest is not None and len(rest):
        yield rest.reset_index(drop=True)


def _in_blocks(members: DataFrame, group: str, content: DataFrame | None = None) -> DataFrame:
    """Deal the members (node, ...) of each group of two or more into pairs of parts.

    Adds ``block`` (one id per pair of parts), ``part`` and ``within`` (both parts are the same).
    ``content`` has more columns per node, which only members of such groups get. Rows arrive sorted by block. A block has about two times BLOCK members, whatever the group's size.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("_n")).where("_n > 1")
    parts = F.ceil(F.col("_n") / BLOCK)
    shared = members.join(sizes, group)
    dealt = (
        (shared.join(content, "node") if content else shared)
        .withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), (parts - 1).cast("int"))))
    )
    i, j = F.least("part", "_other"), F.greatest("part", "_other")
    return (
        dealt.withColumn("block", F.xxhash64(group, i, j)).withColumn("within", F.col("part") == F.col("_other"))
        .drop(group, "_n", "_other").repartition("block").sortWithinPartitions("block")
    )


def _signatures(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per text with words: two hashes of its word sequence, band keys, and 16 bits of each MinHash value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            hashes, offsets = shingle_hashes(split_words(batch.column("text")), width)
            full = np.flatnonzero(np.diff(offsets))
            if not len(full):
                continue
            starts = offsets[full]
            place = (np.arange(len(hashes)) - np.repeat(starts, np.diff(offsets)[full])).astype(np.uint64)
            copy = [np.add.reduceat(mix(hashes + mix(place + np.uint64(salt))), starts).view(np.int64) for salt in (1 << 40, 1 << 41)]
            values = minhash(hashes, np.append(starts, len(hashes)), BANDS * ROWS)
            bands = np.zeros((len(full), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands + np.arange(BANDS, dtype=np.uint64) + values[:, k::ROWS][:, :BANDS])
            yield pa.record_batch(
                {
                    "id": batch.column("id").take(pa.array(full)),
                    "copy_a": pa.array(copy[0]),
                    "copy_b": pa.array(copy[1]),
                    "bands": pa.FixedSizeListArray.from_arrays(pa.array(bands.view(np.int64).ravel()), BANDS).cast(pa.list_(pa.int64())),
                    "minhash": pa.array([row.tobytes() for row in values.astype(np.uint16)], pa.binary()),
                }
            )

    return run


def _candidates(needed: list[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per block of texts that share a band: edges that connect the likely pairs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            values = np.frombuffer(b"".join(rows["minhash"]), np.uint16).reshape(len(rows), -1)
            pairs = _pairs(rows["block"].to_numpy(), rows["part"].to_numpy(), rows["within"].to_numpy())
            root = _stars(len(rows), *likely_pairs(values, *pairs, needed))
            node = rows["node"].to_numpy()
            yield pd.DataFrame({"a": node, "b": node[root]})[root != np.arange(len(root))]

    return run


def _shingle_sets(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in shards(batches, "text"):
            hashes, offsets = shingle_hashes(split_words(batch.column("text")), width)
            sets = [np.unique(hashes[a:b]).tobytes() for a, b in zip(offsets, offsets[1:])]
            yield batch.drop_columns(["text"]).append_column("shingles", pa.array(sets, pa.binary()))

    return run


def shared_counts(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of all intersections of the sets, as products of 0/1 matrices over slices of their values."""
    sizes = [len(s) for s in sets]
    values, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row, often = np.repeat(np.arange(len(sets)), sizes), times[column] > 1
    place = np.cumsum(times > 1) - 1
    row, column = row[often], place[column[often]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, columns):
        a, b = np.searchsorted(column, [start, start + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[row[a:b], column[a:b] - start] = 1
        out += held @ held.T
    return out


def _verified(threshold: float, needed: list[int]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Per text and block: the number of documents linked with it, and one edge to its group."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in _whole_groups(batches):
            for _, rows in frame.groupby("block", sort=False):
                part, node, copies = (rows[c].to_numpy() for c in ("part", "node", "copies"))
                values = np.frombuffer(b"".join(rows["minhash"]), np.uint16).reshape(len(rows), -1)
                left, right = likely_pairs(values, *_pairs(np.zeros(len(rows)), part, rows["within"].to_numpy()), needed)
                if not len(left):
                    continue
                used, place = np.unique(np.concatenate([left, right]), return_inverse=True)
                sets = [np.frombuffer(s, np.uint64) for s in rows["shingles"].iloc[used]]
                size, (i, j) = np.array([len(s) for s in sets]), np.split(place, 2)
                shared = shared_counts(sets)[i, j]
                linked = (shared >= threshold * (size[i] + size[j] - shared) - 1e-6) & (node[left] != node[right])
                left, right = left[linked], right[linked]
                links = np.bincount(left, copies[right], len(rows)) + np.bincount(right, copies[left], len(rows))
                out = pd.DataFrame({"a": node, "b": node[_stars(len(rows), left, right)], "links": links.astype("int64")})
                yield out[links > 0]

    return run


def similar_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Join documents whose sets of ``width``-word runs have a Jaccard coefficient of ``threshold`` or more.

    Returns (id, class_id, n_links) for every row: the smallest id among the documents connected by
    links, and the number of other documents linked with this one directly, copies included.

    A text of fewer words than ``width`` is one run; texts without words, NULL texts and rows
    without id have no links and are a class of their own. Repeated rows count as copies. Where an id has
    several texts, one of them stands for it in links to others. Other columns are not read.
    """
    needed = needed_matches(threshold, TOLERANCE, BANDS * ROWS)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = materialize(
        docs.where("id is not null").mapInArrow(
            _signatures(width), "id long, copy_a long, copy_b long, bands array<long>, minhash binary"
        ),
        "signatures",
    )
    copy = ["copy_a", "copy_b"]
    groups = signed.groupBy(*copy).agg(F.min("id").alias("node"), F.count("*").alias("copies"))
    groups = materialize(groups, "copies")
    first = groups.toDF("_a", "_b", "id", "copies")
    texts = signed.join(first, "id").where("copy_a = _a and copy_b = _b").dropDuplicates(["id"])
    texts = materialize(texts.select(F.col("id").alias("node"), "copies", "bands", "minhash"), "texts")
    banded = texts.select("node", F.explode("bands").alias("band"))
    edges = _in_blocks(banded, "band", texts.select("node", "minhash")).select("block", "part", "within", "node", "minhash")
    candidates = connected_components(edges.mapInPandas(_candidates(needed), "a long, b long"))

    members = candidates.join(texts.select("node", "copies", "minhash"), "node")
    sets = members.join(docs.withColumnRenamed("id", "node"), "node").dropDuplicates(["node"])
    sets = sets.mapInArrow(_shingle_sets(width), "node long, root long, copies long, minhash binary, shingles binary")
    links = materialize(
        _in_blocks(sets, "root").select("block", "part", "within", "node", "copies", "minhash", "shingles")
        .mapInPandas(_verified(threshold, needed), "a long, b long, links long"),
        "links",
    )
    classes = connected_components(links)
    names = classes.groupBy("root").agg(F.min("node").alias("class_id"))
    classes = classes.join(names, "root").select("node", "class_id")
    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    described = groups.join(classes, "node", "left").join(counts, "node", "left").select(
        *copy,
        F.coalesce("class_id", "node").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    found = signed.select("id", *copy).join(described, copy).select("id", "class_id", "n_links")
    return _with_unlinked(docs, found, id_column)


def _with_unlinked(docs: DataFrame, found: DataFrame, id_column: str) -> DataFrame:
    """Add the rows that have no words or no id."""
    empty: Column = F.col("id").isNull() | ~F.coalesce("text", F.lit("")).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]")
    rest = docs.where(empty).select("id", F.col("id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(rest).withColumnRenamed("id", id_column)
