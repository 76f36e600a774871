from collections import Counter
from datetime import datetime
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from syncsmith.llm.fingerprints import add, as_text, edited_neighbours, fingerprint, likeness, pieces, remove
from syncsmith.llm.revisits import canonical_url, resolve_revisits
from syncsmith.llm.shard_table import fill_table, place_on_shards


def test_fingerprint_is_a_sum_over_pieces(spark):
    texts = ["One here. Two there.\nThree\n\n Four! One here.", "One here. Four! Three\nTwo there. One here.", "Three\nTwo there.", "One here.\nFour! One here.", " ", None]
    df = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, text string")
    got = [r.vector for r in fingerprint(df, ["k"], "text").orderBy("k").collect()]
    assert got[0] == got[1] != got[2] and got[4] == got[5]
    row = spark.createDataFrame([got], ", ".join(f"v{k} array<long>" for k in range(6)))
    v = [F.col(f"v{k}") for k in range(6)]
    row = row.select(
        (add(v[2], v[3]) == v[0]).alias("sum"), (remove(v[0], v[2]) == v[3]).alias("rest"), F.length(as_text(v[0])).alias("n"),
        likeness(v[0], v[0]).alias("own"), likeness(v[0], v[2]).alias("part"), likeness(v[4], v[5]).alias("empty"), likeness(v[0], v[4]).alias("none"),
    ).first()
    assert row["sum"] and row.rest and row.n % 16 == 0 and row.own == row.empty == 1.0 and row.none == 0.0 and row.part > 0.3
    assert [r.p for r in df.select("k", pieces(F.col("text")).alias("p")).orderBy("k").collect()][0] == ["One here.", "Two there.", "Three", "Four!", "One here."]


def test_edited_neighbours_match_brute_force(spark):
    texts = ["".join(f"Sentence {k} of {i}ü. " for k in range(n)) for i, n in enumerate([30, 3, 0, 45, 20, 1, 60, 25, 33, 12])]
    rows = [(i * 7 - 20, t or None, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)]
    got = {r.doc_id: r for r in edited_neighbours(spark.createDataFrame(rows, "doc_id long, text string, vector int").repartition(3)).collect()}
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0)))
    assert len(got) == len(rows)
    for (i, text, _), (_, other, _) in zip(order, [*order[1:], order[0]]):
        text, other = text or "", other or ""
        k = len(text) // 3
        edited = text[: len(text) - k] + other[:k]
        assert got[i].edited_sha256 == sha256(edited.encode()).hexdigest() and got[i].n_chars == len(text)
        if len(text) > 400 and len(other) > 200:
            assert got[i].near_edited > 0.45 > 0.35 > got[i].near_next
    assert edited_neighbours(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_shards_are_even_and_stable(spark):
    names = [f"shard-{k}" for k in range(12)]
    table, fewer = fill_table(names, 4099), fill_table(names[:-1], 4099)
    assert max(Counter(table).values()) - min(Counter(table).values()) <= 1
    moved = sum(a != b for a, b in zip(table, fewer) if a != 11)
    assert moved < 0.1 * 4099
    rows = spark.range(5000).withColumn("shard", F.lit("old")).unionByName(spark.createDataFrame([(None, "x"), (None, "y")], "id long, shard string"))
    placed = place_on_shards(rows, names, key="id").collect()
    assert len(placed) == 5002 and set(r.shard for r in placed) == set(names)
    assert len({r.shard for r in placed if r.id is None}) == 1
    assert max(Counter(r.shard for r in placed).values()) < 1.3 * 5000 / 12
    with pytest.raises(ValueError, match="distinct"):
        fill_table(["a", "a"])


def test_revisits(spark):
    """Made-up captures of a few pages."""
    t = lambda minute: datetime(2026, 1, 1, 0, minute)
    rows = [
        (1, "http://A.example:80/x?b=2&a=1#top", t(1), 200, {"ETag": '"one"', "Content-Length": "3", "Server": "s"}, "one"),
        (2, "http://a.example/x?a=1&b=2&utm_source=f", t(5), 304, {"etag": 'W/"one"', "Server": "new", "Content-Length": "0"}, None),
        (3, "http://a.example/x?a=1&b=2", t(6), 200, {"ETag": '"two"'}, "two"),
        (4, "http://a.example/x?a=1&b=2", t(6), 304, {"ETag": '"one"'}, None),
        (5, "http://a.example/x?a=1&b=2", t(7), 304, {"ETag": '"one"'}, None),
        (6, "http://a.example/x?a=1&b=2", t(0), 304, None, None),
        (7, "http://a.example/x?a=1&b=2", t(9), 304, {}, None),
        (8, "https://b.example", t(1), 200, {"Last-Modified": "Mon"}, "b"),
        (9, "https://b.example/", t(2), 304, {"ETag": '"z"', "Last-Modified": "Mon"}, None),
        (10, None, t(2), 304, {}, None), (11, "https://b.example/", None, 304, {}, None), (5, "http://a.example/x?a=1&b=2", t(7), 304, {"ETag": '"one"'}, None),
    ]
    df = spark.createDataFrame(rows, "capture_id long, url string, fetched_at timestamp, status int, headers map<string,string>, payload string")
    got = resolve_revisits(df.withColumn("source_id", F.lit("x"))).collect()
    assert sorted((r.capture_id, r.outcome, r.source_id, r.payload) for r in got) == [
        (2, "resolved", 1, "one"), (4, "resolved", 1, "one"), (5, "changed", None, None), (5, "changed", None, None), (6, "missing", None, None),
        (7, "unverified", None, None), (9, "resolved", 8, "b"), (10, "missing", None, None), (11, "missing", None, None),
    ]
    assert next(r.headers for r in got if r.capture_id == 2) == {"etag": 'W/"one"', "server": "new", "content-length": "3"}
    assert resolve_revisits(df.limit(0)).collect() == []


def test_revisits_match_a_plain_search(spark):
    """Every revisit of a busy page finds what a search over all earlier captures finds."""
    rows = spark.range(3000).selectExpr(
        "id as capture_id", "if(id % 3 = 0, 'http://hot.example/', concat('http://p.example/', id % 40)) as url",
        "timestamp_seconds(pmod(xxhash64(id), 900)) as fetched_at", "if(pmod(xxhash64(id, 1), 4) = 0, 200, 304) as status",
        "map('etag', 'e') as headers", "string(id) as payload",
    )
    every = rows.collect()
    full = [(r.url, r.fetched_at, r.capture_id) for r in every if r.status == 200]
    for r in resolve_revisits(rows).collect():
        best = max(((at, i) for url, at, i in full if url == r.url and at < r.fetched_at), default=(None, None))
        assert r.source_id == best[1] and r.payload == (None if best[1] is None else str(best[1]))


def test_canonical_urls_of_odd_text(spark):
    urls = ["not a url", "", None, "HTTP://EX.com:443?utm_a", "ftp://h/p#f"]
    got = spark.createDataFrame([(u,) for u in urls], "u string").select(canonical_url(F.col("u"))).collect()
    assert [r[0] for r in got] == ["not a url", "", None, "http://ex.com/", "ftp://h/p"]
