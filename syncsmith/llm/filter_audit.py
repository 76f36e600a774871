"""What each filter of a chain removes, in every order in which the filters can be applied.

A document fails some of the filters, and so survives some of their subsets. With five filters there are 32 subsets:
a document's survival is one 32-bit word, with a bit per subset. Counting each bit over all documents answers every
question about orders, since what is left after some filters does not depend on their order. Bits are counted many
words at a time by adders that work on whole words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
ALL = (1 << SUBSETS) - 1
WORD = r"[ \t-\r]+"


def spared_by(filter_number: int) -> int:
    """The word of a document that fails this filter only: the bits of all subsets without it."""
    return sum(1 << s for s in range(SUBSETS) if not s >> filter_number & 1)


def count_bits(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Three words of one weight become their sum, of the same weight, and their carries, of twice that weight, until
    at most two words of each weight are left.
    """
    total, weight = np.zeros(SUBSETS, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third : 2 * third], words[2 * third : 3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third :]])
        total += weight * (words[:, None] >> np.arange(SUBSETS, dtype=np.uint32) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], weight * 2
    return total


def failures(text: Column, words: Column) -> dict[str, Column]:
    """The filters that look at a text alone; neither the text nor its list of words may be NULL.

    A: under 50 words. B: under 65 % of the words distinct. C: over 5 % of the characters in A-Z. D: a sign of
    markup or code.
    """
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50, "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * 65,
        "C": capitals * 100 > F.length(text) * 5, "D": text.rlike("[#$%&*|]"),
    }


def survival_words(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, good, toxic, word) of every document.

    ``part`` is its source, empty if NULL; a NULL text counts as empty. Filter E removes a text that a row with a
    smaller ``doc_id`` has too; rows without id are neither removed by it nor make it remove others. A
    document is good or toxic if any of its labels says so.
    """

    def survives(failed: Column, name: str) -> Column:
        return F.when(failed, F.lit(spared_by(FILTERS.index(name)))).otherwise(F.lit(ALL))

    part, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("source", "text"))
    texts = docs.select("doc_id", part, text)
    split = texts.withColumn("words", F.array_remove(F.split("text", WORD), ""))
    word = reduce(Column.bitwiseAND, (survives(failed, name) for name, failed in failures(F.col("text"), F.col("words")).items()))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    rows = split.select("doc_id", F.col("source").alias("part"), digest, word.alias("word"))
    first = texts.select("doc_id", digest).groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    says = lambda c: F.coalesce(F.max(F.col(c) == 1), F.lit(False))
    marks = labels.groupBy("doc_id").agg(says("quality").alias("good"), says("toxic").alias("toxic"))
    # With the id in the join's key, a text with many copies is spread like any other.
    known = rows.join(marks, "doc_id", "left").join(first, ["doc_id", "digest"], "left")
    repeated = survives(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), "E")
    return known.select("part", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")), F.col("word").bitwiseAND(repeated).alias("word"))


def count_survivors(words: DataFrame) -> DataFrame:
    """(part, good, toxic, subset, survivors): how many documents survive each subset of the filters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.Table.from_batches([batch.select(["part", "good", "toxic"])])
            groups = keys.append_column("row", pa.array(np.arange(len(batch)))).group_by(["part", "good", "toxic"]).aggregate([("row", "list")])
            own = batch.column("word").to_numpy().astype(np.uint32)
            counts = [count_bits(own[rows]) for rows in groups["row_list"].to_numpy()]
            several = groups.select(["part", "good", "toxic"]).append_column("survivors", pa.array(counts, pa.list_(pa.int64())))
            yield from several.combine_chunks().to_batches()

    partial = words.mapInArrow(run, "part string, good boolean, toxic boolean, survivors array<long>")
    each = partial.select("part", "good", "toxic", F.posexplode("survivors").alias("subset", "n"))
    return each.groupBy("part", "good", "toxic", "subset").agg(F.sum("n").alias("survivors"))


def _orders() -> list[tuple[str, int, int, int, int]]:
    """(order, step, its filter's number, subset before, subset after) of all orders."""
    out = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, number in enumerate(order, 1):
            out.append(("".join(FILTERS[f] for f in order), step, number, before, before | 1 << number))
            before |= 1 << number
    return out


def _times_before(number: int) -> list[int]:
    """For each subset the number of orders in which this filter meets just what it left, less those in which it made it."""
    weights, others = [0] * SUBSETS, [f for f in range(len(FILTERS)) if f != number]
    for size in range(len(FILTERS)):
        for earlier in combinations(others, size):
            subset, times = sum(1 << f for f in earlier), factorial(size) * factorial(len(others) - size)
            weights[subset] += times
            weights[subset | 1 << number] -= times
    return weights


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For every part, order of the filters and step, what that step's filter removes and what others had removed.

    Returns (part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley); see
    ``survival_words`` for parts and filters. ``redundant`` documents fail the filter too but were removed before,
    ``unique_fails`` fail no other. ``shapley`` is what the filter removes in all orders together.
    """
    per_part = count_survivors(survival_words(docs, labels)).groupBy("part", "subset").agg(
        F.sum("survivors").alias("n"), F.sum(F.when(F.col("good"), F.col("survivors")).otherwise(0)).alias("good"),
        F.sum(F.when(F.col("toxic"), F.col("survivors")).otherwise(0)).alias("toxic"),
    )
    listed = per_part.groupBy("part").agg(F.array_sort(F.collect_list(F.struct("subset", "n", "good", "toxic"))).alias("s"))
    total = lambda weights: F.aggregate(F.zip_with("s.n", F.lit(weights), lambda n, w: n * w), F.lit(0).cast("long"), lambda a, x: a + x)
    orders = dict(zip(("filter_order", "step", "number", "before", "after"), map(list, zip(*_orders()))))
    steps = listed.select(
        "part", "s", F.array(*(total(_times_before(f)) for f in range(len(FILTERS)))).alias("shapley"),
        F.explode(F.sequence(F.lit(0), F.lit(len(orders["step"]) - 1))).alias("at"),
    ).select("part", "s", "shapley", *(F.lit(values)[F.col("at")].alias(name) for name, values in orders.items()))
    left = lambda subset, kind="n": F.col("s")[subset][kind]
    own, every = F.col("after") - F.col("before"), F.lit(SUBSETS - 1)
    removed = left(F.col("before")) - left(F.col("after"))
    return steps.select(
        "part", "filter_order", "step", left(F.col("after")).alias("kept"), removed.alias("removed"),
        (left(F.lit(0)) - left(own) - removed).alias("redundant"), (left(every - own) - left(every)).alias("unique_fails"),
        *((left(F.col("before"), kind) - left(F.col("after"), kind)).alias(f"{kind}_lost") for kind in ("good", "toxic")),
        F.col("shapley")[F.col("number")].alias("shapley"),
    )
