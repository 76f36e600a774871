"""Edge vectors for the column helpers."""

from pyspark.sql import functions as F

from syncsmith.functions.dates import sanitize_date, watermark_literal
from syncsmith.functions.keys import resolve_keys, split_key_list
from syncsmith.functions.text import decode_utf8, mask_secret, preview, redact, strip_nul, tail_excerpt, truncate_chars


def _col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_placeholder_dates_become_null(spark):
    bad = ["", "  ", "0000-00-00 00:00:00", "1992-00-00", "2023-02-30", "0000-01-01", "abcd-ef-gh"]
    assert _col(spark, bad, sanitize_date) == [None] * len(bad)


def test_other_dates_are_kept_untrimmed(spark):
    keep = [" 2024-02-29 ", "2024-02-29 99:99", "31/02/2023", "2023-2-30", None]
    assert _col(spark, keep, sanitize_date) == keep


def test_decode_replaces_invalid_bytes_like_a_standard_decoder(spark):
    samples = [b"a\xffb", b"ok", b"\xe2\x82", b"x\x00y", b"\xf0\x9f\x98\x80", b"\xed\xa0\x80z", None]
    got = _col(spark, [bytearray(s) if s is not None else None for s in samples], decode_utf8, "binary")
    want = [s.decode("utf-8", errors="replace") if s is not None else None for s in samples]
    assert got == want


def test_truncate_then_strip_nul(spark):
    assert _col(spark, ["a\x00bc"], lambda c: strip_nul(truncate_chars(c, 3))) == ["ab"]


def test_mask_and_preview(spark):
    assert _col(spark, ["", "abcdef", "abcdefg", None], mask_secret) == ["(empty)", "******", "abc...fg", "(empty)"]
    assert _col(spark, ["abcdefghij", None], preview) == ["abcdefgh...", "..."]


def test_redact_in_list_order_skipping_empty(spark):
    df = spark.createDataFrame([("pwd=a.b axb", ["", "a.b"])], "t string, s array<string>")
    assert df.select(redact(F.col("t"), F.col("s"))).first()[0] == "pwd=***REDACTED*** axb"


def test_watermark_literals(spark):
    values = [
        "2025-03-27T14:30:00.123999-06:00", "2025-03-27T14:30:00Z", "2025-03-27", None, " ", " junk ", "2025",
    ]
    assert _col(spark, values, watermark_literal) == [
        "2025-03-27 20:30:00.123", "2025-03-27 14:30:00.000", "2025-03-27 00:00:00.000",
        "1900-01-01 00:00:00", "1900-01-01 00:00:00", "junk", "2025",
    ]


def test_key_lists(spark):
    assert _col(spark, [" a, ,b,", None], split_key_list) == [["a", "b"], []]
    assert resolve_keys(["idAgency", "x"], [" IDAGENCY ", "idagency", "", "nope"]) == ["idAgency"]


def test_tail_excerpt_drops_blank_lines(spark):
    text = "  one\n\n two \n   \nthree\nfour\nfive\n"
    df = spark.createDataFrame([(text,)], "t string")
    n, ex = tail_excerpt(F.col("t"), 4)
    row = df.select(n, ex).first()
    assert row[0] == 5 and row[1] == "two\nthree\nfour\nfive"
