"""Order-independent document fingerprints that can be updated piece by piece.

A document is the multiset of its pieces: paragraphs, and in a paragraph the sentences. Each piece is hashed to a wide
vector and a document's fingerprint is the sum of its pieces' vectors, lane by lane modulo a power
of two. So equal texts have equal fingerprints, the order of pieces does not matter, and a piece can be
added or removed without the rest of the text.

A piece adds single bits of its hash to the lanes. Two documents that differ in any piece agree in all lanes
with probability 2^-64 at most, and their sums are the more alike, the more pieces they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANE = (1 << 32) - 1  # a sum is kept modulo 2^32
BOTH = 1 << 32 | 1  # the lowest bits of the two lanes in a long
SHIFTS, HASHES = 32, 1
RANGES = 4  # per shuffle partition, for neighbours


def pieces(text: Column) -> Column:
    """The sentences of all paragraphs, trimmed, without empty ones; NULL has none."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s*\n\s*|(?<=[.!?;:|])\s+")
    return F.filter(F.transform(parts, lambda p: F.trim(p)), lambda p: p != "")


def vector_of(piece: Column) -> list[Column]:
    """Sums over a group of pieces: 32 values of two lanes each, then the number of pieces; NULL is no piece."""
    bits = [
        F.shiftrightunsigned(F.xxhash64(piece, F.lit(k)), s).bitwiseAND(F.lit(BOTH))
        for k in range(HASHES) for s in range(SHIFTS)
    ]
    return [F.coalesce(F.sum(F.when(piece.isNotNull(), b)), F.lit(0)) for b in bits] + [F.count(piece)]


def fingerprint(rows: DataFrame, keys: list[str], text_column: str) -> DataFrame:
    """One row per distinct ``keys`` with the fingerprint of all its texts together as ``vector`` array<long>."""
    found = rows.select(*keys, F.explode_outer(pieces(F.col(text_column))).alias("_piece"))
    return _summed(found, keys)


def _summed(found: DataFrame, keys: list[str]) -> DataFrame:
    lanes = vector_of(F.col("_piece"))
    sums = found.groupBy(*keys).agg(*(lane.alias(f"_{k}") for k, lane in enumerate(lanes)))
    return sums.select(*keys, F.array(*(F.col(f"_{k}") for k in range(len(lanes)))).alias("vector"))


def add(a: Column, b: Column) -> Column:
    """Fingerprint of the pieces of two documents together."""
    return _by_lane(a, b, lambda x, y: x + y)


def remove(a: Column, b: Column) -> Column:
    """Fingerprint of a document without the pieces of b."""
    return _by_lane(a, b, lambda x, y: x - y)


def _by_lane(a: Column, b: Column, combine) -> Column:
    low = lambda x, y: combine(x.bitwiseAND(F.lit(LANE)), y.bitwiseAND(F.lit(LANE))).bitwiseAND(F.lit(LANE))
    high = lambda x, y: F.shiftleft(combine(F.shiftrightunsigned(x, 32), F.shiftrightunsigned(y, 32)), 32)
    return F.zip_with(a, b, lambda x, y: high(x, y).bitwiseOR(low(x, y)))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common pieces of two fingerprints, from 0 to 1.

    Each lane holds about half the number of pieces; what it has above or below that is unrelated in documents
    without common pieces, so the cosine of these differences estimates that of the two multisets. Equal fingerprints
    give exactly 1; a document without pieces gives 1 with another such and 0 with any other.
    """

    def centred(v: Column) -> Column:
        lanes = F.transform(F.slice(v, 1, HASHES * SHIFTS), lambda x: F.array(x.bitwiseAND(F.lit(LANE)), F.shiftrightunsigned(x, 32)))
        return F.transform(F.flatten(lanes), lambda x: 2.0 * x - F.element_at(v, -1))

    pairs = F.zip_with(centred(a), centred(b), lambda x, y: F.struct((x * y).alias("xy"), (x * x).alias("xx"), (y * y).alias("yy")))
    zero = F.struct(*(F.lit(0.0).alias(k) for k in ("xy", "xx", "yy")))
    sums = lambda so_far, p: F.struct(*((so_far[k] + p[k]).alias(k) for k in ("xy", "xx", "yy")))
    cosine = F.aggregate(pairs, zero, sums, lambda s: F.coalesce(F.try_divide(s.xy, F.sqrt(s.xx * s.yy)), F.lit(0.0)))
    return F.when(a == b, 1.0).otherwise(F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0)))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal text of fixed length."""
    return F.concat_ws("", F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")))


def in_ranges(rows: DataFrame, key: str) -> DataFrame:
    """Deal ``rows`` into ranges of ``key`` of about equal size, so that each row meets its next lower neighbour.

    Adds ``_range``, ``_key`` and ``_guest``. The highest row of a range is also sent to the range above it, as a
    guest that follows the lowest; that of the highest range to the lowest one. So nothing is sorted in one task. NULL
    is lower than all keys.
    """
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    count = RANGES * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [k / count for k in range(1, count)]
    bounds = sorted(set(rows.select(F.percentile_approx(order, shares, 100 * count)).first()[0] or []))
    place = F.size(F.filter(F.array(*(F.lit(b).cast("long") for b in bounds)), lambda b: b < order)) if bounds else F.lit(0)
    tops = rows.select(place.alias("place"), order.alias("key")).groupBy("place").agg(F.max("key").alias("key")).orderBy("place").collect()
    above = {low.key: high.place for low, high in zip(tops, [*tops[1:], *tops[:1]])}  # one row per range
    guest = F.create_map(*(F.lit(x) for pair in above.items() for x in pair)) if above else F.create_map().cast("map<bigint,int>")
    places = F.array(F.struct(place.alias("range"), F.lit(False).alias("guest")), F.struct(F.try_element_at(guest, order).alias("range"), F.lit(True).alias("guest")))
    dealt = rows.select("*", order.alias("_key"), F.explode(F.filter(places, lambda p: p["range"].isNotNull())).alias("_place"))
    return dealt.select("*", F.col("_place.range").alias("_range"), F.col("_place.guest").alias("_guest")).drop("_place")


def edited_neighbours(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprints of every whole text and of an edited one, to see how well they tell edits from other texts.

    The edit replaces the last third of a text by the beginning of the next document's (by descending id; the
    first follows the last). Returns (id, n_chars, edited_sha256, vector, edited_vector, near_edited,
    near_next). NULL counts as empty. Rows with the same id follow each other by text.
    """
    own = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    order = Window.partitionBy("_range").orderBy("_guest", F.col("_key").desc(), "text")
    rows = in_ranges(own, "id").select("*", F.row_number().over(order).alias("_row"), F.lead("text").over(order).alias("next"))
    third = "cast(floor(length(text) / 3) as int)"
    edited = F.expr(f"if(_guest, null, concat(left(text, length(text) - {third}), left(next, {third})))")
    rows = rows.withColumn("edited", edited)
    keys = ["_range", "_row", "_guest", "id", "n_chars", "edited_sha256"]  # all in the range's task already
    tagged = lambda column, mark: F.transform(pieces(F.col(column)), lambda p: F.struct(F.lit(mark).alias("edit"), p.alias("piece")))
    found = rows.select(
        "_range", "_row", "_guest", "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.concat(tagged("text", False), tagged("edited", True)).alias("_all"),
    )
    found = found.select(*keys, F.explode_outer("_all").alias("_p"))  # after this, a row has no text any more
    vectors = _summed(found.select(*keys, F.col("_p.edit").alias("edit"), F.col("_p.piece").alias("_piece")), [*keys, "edit"])
    none = F.array_repeat(F.lit(0).cast("long"), HASHES * SHIFTS + 1)
    pick = lambda test: F.coalesce(F.max(F.when(test, F.col("vector"))), none)
    both = vectors.groupBy(*keys).agg(pick(~F.col("edit")).alias("vector"), pick(F.col("edit")).alias("edited_vector"))
    both = both.withColumn("next_vector", F.lead("vector").over(Window.partitionBy("_range").orderBy("_row"))).where("not _guest")
    return both.select(
        F.col("id").alias(id_column), "n_chars", "edited_sha256", "vector", "edited_vector",
        likeness(F.col("vector"), F.col("edited_vector")).alias("near_edited"),
        likeness(F.col("vector"), F.col("next_vector")).alias("near_next"),
    )
