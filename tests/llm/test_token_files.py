import os
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from syncsmith.llm import sequence_files, token_encoder
from syncsmith.llm.separator_scan import count_tokens
from syncsmith.llm.sequence_files import SequenceFile, read_sequences, write_sequences
from syncsmith.llm.token_encoder import TokenEncoder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = ["Two words", "", None, "a\x1cb\x1f c d\x85e　", "ΣΑΣ Σ ́x é I'LL <|endoftext|> ok", "word " * 20_000, "x" * 5000]


@pytest.fixture(scope="module")
def definition():
    with open(PATH, encoding="utf-8") as file:
        return file.read()


WHOLE = Tokenizer.from_file(PATH)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_chunks_encode_as_the_whole_text(name, monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    whole = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        encoder = TokenEncoder(file.read())
    monkeypatch.setattr(token_encoder, "HELD_CHUNKS", 200)

    @settings(max_examples=500, deadline=None)
    @given(st.lists(st.none() | st.text() | st.text("aEßÀÿ'tΣ<|>.!`_-7 \u0301\n\t\u3000\xa0\x1c", max_size=12), max_size=4))
    def check(texts):
        ids, cuts = encoder.encode(pa.array(texts, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(cuts, cuts[1:])] == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]

    check()


def test_written_sequences_read_back(spark, definition, tmp_path):
    rows = [(90 - 10 * k, t, k) for k, t in enumerate(TEXTS)] + [(90, TEXTS[0], 1), (None, "no id", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(4)
    files = write_sequences(docs, definition, f"file://{tmp_path}/out", end_id=2)
    got = read_sequences(files).orderBy("start").collect()
    expected, start = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)), 0
    assert [r.id for r in got] == [r[0] for r in expected]
    for r, (_, text, _) in zip(got, expected):
        ids = WHOLE.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.start == start
        start += len(ids)
    listed = [SequenceFile(f.path) for f in files.orderBy("shard").collect()]
    places = [(f, k) for f in listed for k in range(len(f))]
    random.Random(1).shuffle(places)
    assert sorted((f[k][0] for f, k in places), key=str) == sorted((r[0] for r in rows), key=str)
    assert read_sequences(write_sequences(docs.limit(0), definition, f"file://{tmp_path}/none", 2)).collect() == []


def test_damage_is_noticed(tmp_path):
    whole = sequence_files.frame(b"some data")
    for k in range(len(whole)):
        with open(tmp_path / "f", "wb") as file:
            file.write(whole[:k] + bytes([whole[k] ^ 1]) + whole[k + 1 :])
        with open(tmp_path / "f", "rb") as file, pytest.raises(ValueError, match="damaged"):
            sequence_files.read_frame(file)


@pytest.mark.parametrize("block_bytes", [2, 6, 64, 1 << 20])
def test_counts_do_not_depend_on_blocks(spark, tmp_path, block_bytes):
    """Made-up token files: long documents over many blocks, empty ones, an open end, no tokens at all."""
    files = {"a": [5, 2, 2, 7, 8, 9, 9, 9, 9, 9, 9, 9, 9, 2, 4], "b": [2], "c": [], "d": [1, 3, 2, 6, 2]}
    for name, tokens in files.items():
        np.array(tokens, "<u2").tofile(tmp_path / name)
    listed = spark.createDataFrame([(f"file://{tmp_path}/{n}", 1) for n in [*files, "a"]], "path string, block int")
    got = sorted((r.path[-1], r.document, r.start, r.n_tokens, r.closed) for r in count_tokens(listed, 2, 2, block_bytes).collect())
    assert got == [
        ("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 10, True), ("a", 3, 14, 1, False),
        ("b", 0, 0, 0, True), ("d", 0, 0, 2, True), ("d", 1, 3, 1, True),
    ]
    assert count_tokens(listed.limit(0), 2).collect() == []
