import re
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from syncsmith.llm.middle_fill import mark, mark_middle, restore_text, rotate, unmark


def plainly(key, text):
    """n, form, characters of prefix and middle, and document, by string slices."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest, n = sha256(f"1:{'' if key is None else key}".encode()).hexdigest(), len(units)
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@given(st.binary(), st.integers(0, 50), st.integers(0, 50), st.integers(0, 50))
def test_rotation(data, a, b, c):
    a, b, c = sorted(min(x, len(data)) for x in (a, b, c))
    buffer = bytearray(data)
    rotate(buffer, a, b, c)
    assert buffer == data[:a] + data[b:c] + data[a:b] + data[c:]


@given(st.text("<PSM>é a"), st.integers(0, 20), st.integers(0, 20), st.sampled_from(["psm", "spm"]))
def test_marked_documents_restore(text, a, b, form):
    if not any(s in text for s in ("<P>", "<S>", "<M>")):
        a, b = sorted(len(text[:x].encode()) for x in (a, b))
        assert unmark(bytes(mark(text.encode(), a, b, form)), form) == text.encode()


def test_documents_match_slices(spark):
    """Odd rows: no text, no id, sentinels in the text, repeated rows, long texts, clashing columns. All made up."""
    texts = [None, "", "<P> inside", "a", "é", "<S", "P>", "Word " * 50_000, "naïve 12,5 €\n\tZ<M", *(f"Text {k}: ünï-code; " * (k % 7) for k in range(150))]
    rows = [(k, t, "x", -1) for k, t in enumerate(texts)] + [(8, texts[8], "x", -1), (None, "no id at all", "x", -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, document string, n_units int").repartition(3)
    got = restore_text(mark_middle(docs)).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n_units, r.form, r.prefix_chars, r.middle_chars, r.document) == plainly(r.doc_id, r.text)
        assert r.restored == (r.text or "")
    assert restore_text(mark_middle(docs.limit(0))).collect() == []
