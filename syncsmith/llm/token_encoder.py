"""Token ids of whole texts by a tokenizers file, encoding each distinct piece of text once."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from syncsmith.llm.words import utf8

HELD_CHUNKS = 700_000  # at about 150 bytes each


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Positions of the slices that begin at ``starts``, one slice after another."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class TokenEncoder:
    """Encodes texts with a tokenizer whose split pattern separates words at white space and signs.

    Texts are cut only where such a pattern always cuts: before the last white space of a run, after it unless it is
    a blank (which may belong to the next word), and between an ASCII letter and a sign. The ids of a text are those
    of its chunks in a row, and most chunks are words seen before. Up to ``HELD_CHUNKS`` are kept; then the store
    starts afresh. Added tokens of the tokenizer must not hold white space.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.kind = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        byte = np.arange(256)
        self.blank = (byte == 32) | ((byte >= 9) & (byte <= 13))
        self.letter = np.isin(byte | 32, np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8)) & (byte < 128)
        within = {c for token in self.tokenizer.get_added_tokens_decoder().values() for c in token.content[1:]} | {"'"}
        self.sign = np.array([33 <= b < 127 and not chr(b).isalnum() and chr(b) not in within for b in byte])
        # What surely is no white space: of other characters, those whose first byte no white space has.
        self.solid = ((byte > 32) & (byte < 127)) | ((byte >= 0xC3) & ~np.isin(byte, [0xE1, 0xE2, 0xE3]))
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins in them; NULL and empty texts have none."""
        data, offsets = utf8(texts)
        if not len(data):
            return np.zeros(0, self.kind), np.zeros(len(offsets), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        blank, solid = self.blank[data], self.solid[data]
        cut[1:-2] = blank[1:-1] & solid[2:]
        cut[1:-1] |= blank[:-1] & (data[:-1] != 32) & solid[1:]
        cut[1:-1] |= self.letter[data[:-1]] & self.sign[data[1:]]
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        chunks = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(data)]).dictionary_encode()
        numbers = self._number(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())[chunks.indices.to_numpy()]
        sizes = self.ends[numbers + 1] - self.ends[numbers]
        ends = np.append([0], np.cumsum(sizes))
        return self.ids[gather(self.ends[numbers], sizes)], ends[np.searchsorted(cuts, offsets)]

    def _number(self, chunks: list[bytes]) -> np.ndarray:
        """The numbers under which the chunks' ids are held; new ones are encoded."""
        new = [c for c in chunks if c not in self.numbers]
        if self.numbers and len(self.numbers) + len(new) > HELD_CHUNKS:
            self.clear()
            new = chunks
        found = self.tokenizer.encode_batch_fast([c.decode("utf-8", "replace") for c in new], add_special_tokens=False)
        ids = [e.ids for e in found]
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids], dtype=np.int64))
        self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), self.kind))
        return np.fromiter(map(self.numbers.__getitem__, chunks), np.int64, len(chunks))


@lru_cache(maxsize=1)
def encoder(definition: str) -> TokenEncoder:
    """The encoder that all tasks of a process share."""
    return TokenEncoder(definition)
