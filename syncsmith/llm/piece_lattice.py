"""Lattices of all ways to cut words into the pieces of a SentencePiece vocabulary, for many words at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from syncsmith.llm.words import BASE, mix, powers

SPACE = "▁"  # stands for a blank in pieces
BYTE_WEIGHT = -np.log(32_000)
SLOT_BITS = 22
HELD_EDGES, EDGES_PER_BYTE = 5_000_000, 2  # at about 30 bytes an edge, words included
WORDS_AT_ONCE = 20_000  # bounds the memory that new words need while their pieces are sought


def chain(*keys: np.ndarray) -> np.ndarray:
    """A hash of integers; the hash of some of them can stand for these in front of others."""
    out = np.asarray(keys[0]).astype(np.uint64)
    with np.errstate(over="ignore"):
        for key in keys[1:]:
            out = mix(out + np.asarray(key).astype(np.uint64) + np.uint64(BASE))
    return out


def fraction(hashes: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from hashes."""
    return ((hashes >> np.uint64(11)).astype(float) + 0.5) / (1 << 53)


def uniform(*keys: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) that depend on the given integers alone."""
    return fraction(chain(np.uint64(0), *keys))


def marked_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Words of all texts in a row, and where each text begins in them; NULL and empty texts have none.

    A blank is written as U+2581, and each text begins with one more. A run of blanks and what follows it are one word,
    since pieces may stand for several blanks; a line break is a word. A U+2581 of the text itself becomes a
    surrogate, which no text holds.
    """
    cut = b"\xff"  # no byte of UTF-8
    mark = SPACE.encode()
    data = pc.fill_null(texts.cast(pa.large_binary()), b"")
    for old, new in ((mark, b"\xed\xb0\x80"), (b" ", cut + mark), (b"\n", cut + b"\n" + cut)):
        data = pc.replace_substring(data, old, new)
    first = pc.if_else(pc.greater(pc.binary_length(data), 0), mark, b"").cast(pa.large_binary())
    data = pc.binary_join_element_wise(first, data, pa.scalar(b"", pa.large_binary()))
    for _ in range(2):  # the first turn joins blanks in pairs, the second the pairs
        data = pc.replace_substring(data, mark + cut + mark, mark + mark)
    parts = pc.split_pattern(data, cut)
    there = pc.greater(pc.binary_length(parts.values), 0)
    places = np.append([0], np.cumsum(there.to_numpy(zero_copy_only=False)))
    return parts.values.filter(there).dictionary_encode(), places[parts.offsets.to_numpy()]


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class PieceVocabulary:
    """Pieces with their weights, and the bytes that stand for characters without a piece.

    Merge order ranks the pieces; as with words of a text, a piece's frequency is taken to fall with its
    rank, so the weight is -log(rank + 2). Pieces of blanks alone may have a score far below all others, which only
    means that they are merged last; they rank behind the others. Control pieces and <unk> are left out.
    """

    def __init__(self, model: bytes):
        m = SentencePieceProcessor(model_proto=model)
        special = lambda i: m.is_control(i) or m.is_unknown(i) or m.is_byte(i)
        pieces = [(i, m.id_to_piece(i), min(-m.get_score(i), m.get_piece_size())) for i in range(m.get_piece_size()) if not special(i)]
        self.byte_ids = np.array([m.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        text = {i: p.replace(SPACE, " ").encode() for i, p, _ in pieces} | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.spellings = pa.array([text.get(i) for i in range(max(text) + 1)], pa.binary())
        self.longest = max(len(p) for _, p, _ in pieces)
        hashes = np.array([self.hashes(code_points(p))(np.array([0]), len(p))[0] for _, p, _ in pieces])
        order = np.argsort(hashes)
        self.known, self.ids = hashes[order], np.array([i for i, _, _ in pieces])[order]
        self.weights = -np.log(np.array([r for _, _, r in pieces])[order] + 2)
        slots = (self.known >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        self.slots = np.full(1 << SLOT_BITS, -1, np.int32)
        self.slots[slots] = np.arange(len(slots))
        same, times = np.unique(slots, return_counts=True)
        self.slots[same[times > 1]] = -2  # these few need a search

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of the piece with each hash, or -1."""
        at = self.slots[(hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
        shared = np.flatnonzero(at == -2)
        at[shared] = np.minimum(np.searchsorted(self.known, hashes[shared]), len(self.known) - 1)
        there = np.flatnonzero(at >= 0)
        at[there[self.known[at[there]] != hashes[there]]] = -1
        return at

    @staticmethod
    def hashes(points: np.ndarray):
        """A function of (starts, length) that gives the hashes of those slices."""
        power, inverse = powers(len(points))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mix(points.astype(np.uint64) + np.uint64(1)) * power[: len(points)])])
        return lambda start, length: (total[start + length] - total[start]) * inverse[start]


@lru_cache(maxsize=2)
def vocabulary(model: bytes) -> PieceVocabulary:
    return PieceVocabulary(model)


class Lattice:
    """States are positions in the words, edges are pieces; probabilities follow from the weights.

    Words are added as texts bring them and then serve all later texts. ``first[w]`` is word w's first state.
    State s has the edges ``edges[s]`` to ``edges[s + 1]``, none at a word's end. The probability of an edge is the
    share of the weight of all cuts of the rest of the word that begin with it; ``upto`` adds these up within a state.
    """

    def __init__(self, pieces: PieceVocabulary):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[bytes, int] = {}
        self.first, self.edges = np.zeros(0, np.int32), np.zeros(1, np.int32)
        self.next, self.state, self.tokens = np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.log_share, self.upto = np.zeros(0, np.float32), np.zeros(0, np.float32)
        self.spelled, self.sizes = np.zeros(0, np.int32), np.zeros(0, np.int64)  # bytes of characters without piece

    def number(self, words: list[bytes]) -> np.ndarray:
        """The words' numbers; those that the lattice lacks are added.

        Where they would make it too large, it starts afresh with these words.
        """
        new = [w for w in words if w not in self.numbers]
        if self.numbers and len(self.next) + EDGES_PER_BYTE * sum(map(len, new)) > HELD_EDGES:
            self.clear()
            new = words
        parts, states, edges = [], len(self.edges) - 1, len(self.next)
        for start in range(0, len(new), WORDS_AT_ONCE):
            parts.append(self._expand(new[start : start + WORDS_AT_ONCE], states, edges))
            states, edges = states + len(parts[-1]["edges"]), edges + len(parts[-1]["next"])
        if parts:
            self.edges = self.edges[:-1]
            for name in list(parts[0]):  # one copy of the held arrays for all parts
                setattr(self, name, np.concatenate([getattr(self, name), *(part.pop(name) for part in parts)]))
            self.edges = np.append(self.edges, np.int32(edges))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
        return np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words))

    def _expand(self, spellings: list[bytes], states: int, edges: int) -> dict[str, np.ndarray]:
        """States and edges of new words, to stand behind as many others."""
        words = [w.decode("utf-8", "surrogatepass") for w in spellings]
        pieces, lengths = self.pieces, np.array([len(w) for w in words])
        points = code_points("".join(words))
        ends = np.cumsum(lengths)
        rest = np.repeat(ends, lengths) - np.arange(len(points))
        hashes = pieces.hashes(points)
        state, length, token, weight = [], [], [], []
        covered = np.zeros(len(points), bool)
        start = np.arange(len(points))
        for n in range(1, min(pieces.longest, int(lengths.max())) + 1):
            start = start[rest[start] >= n]
            at = pieces.find(hashes(start, n))
            there = np.flatnonzero(at >= 0)
            found, at = start[there], at[there]
            if n == 1:
                covered[found] = True
            state.append(found), length.append(np.full(len(found), n)), token.append(pieces.ids[at]), weight.append(pieces.weights[at])
        bare = np.flatnonzero(~covered)  # no piece: the character's bytes, marked by a negative number
        characters, which = np.unique(points[bare], return_inverse=True)
        spelled = [pieces.byte_ids[list(_utf8(p))] for p in characters]
        sizes = np.array([len(s) for s in spelled], np.int64)
        state.append(bare), length.append(np.ones(len(bare), int)), token.append(-1 - len(self.sizes) - which), weight.append(sizes[which] * BYTE_WEIGHT)
        self.spelled, self.sizes = np.concatenate([self.spelled, *spelled]).astype(np.int32), np.concatenate([self.sizes, sizes])
        state, length, token, weight = map(np.concatenate, (state, length, token, weight))
        word = np.repeat(np.arange(len(words)), lengths)  # each earlier word has one more state, for its end
        order = np.lexsort((state, rest[state]))
        begin = states + ends - lengths + np.arange(len(words))
        state, length, token, weight, rest = state[order] + word[state[order]], length[order], token[order], weight[order], rest[state[order]]
        return {"first": begin.astype(np.int32)} | self._weigh(state, length, token, weight, rest, len(points) + len(words), states, edges)

    @staticmethod
    def _weigh(state, length, token, weight, rest, states, states_before, edges_before) -> dict[str, np.ndarray]:
        """Edges in the order of their states, with their shares; they come in the order of ``rest``, the way to the word's end."""
        mass = np.zeros(states)
        cuts = np.searchsorted(rest, np.arange(1, int(rest.max(initial=0)) + 2))
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                heads = np.flatnonzero(np.diff(state[a:b], prepend=-1))
                mass[state[a:b][heads]] = np.logaddexp.reduceat(weight[a:b] + mass[state[a:b] + length[a:b]], heads)
        order = np.argsort(state, kind="stable")
        state, length = state[order], length[order]
        log_share = np.minimum(weight[order] + mass[state + length] - mass[state], 0)
        edges = np.searchsorted(state, np.arange(states + 1))
        # Whole numbers add up exactly, so that draws do not depend on the words added before.
        total = np.concatenate([[0], np.cumsum(np.ceil(np.exp(log_share) * (1 << 36)).astype(np.int64))])
        before, after = total[edges[state]], total[edges[state + 1]]
        return {
            "edges": (edges[:-1] + edges_before).astype(np.int32),
            "next": (state + length + states_before).astype(np.int32),
            "state": (state + states_before).astype(np.int32),
            "tokens": token[order].astype(np.int32),
            "log_share": log_share.astype(np.float32),
            "upto": ((total[1:] - before) / (after - before)).astype(np.float32),
        }

    def walk(self, states: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """From each state a random cut of the rest of its word: all edges in order, and their number per state.

        The draws depend on ``keys``, one hash per state.
        """
        count, taken, live = np.zeros(len(states), np.int64), [], np.arange(len(states))
        low = self.edges[states]
        while True:
            open_ = np.flatnonzero(self.edges[states + 1] > low)
            live, keys, edge = live[open_], keys[open_], low[open_]
            if not len(live):
                break
            draw = fraction(chain(keys, np.uint64(len(taken))))
            behind = np.flatnonzero(self.upto[edge] <= draw)
            while len(behind):  # states have few edges, and the last one's sum is 1
                edge[behind] += 1
                behind = behind[self.upto[edge[behind]] <= draw[behind]]
            taken.append((live, edge))
            count[live] += 1
            states = self.next[edge]
            low = self.edges[states]
        out, start = np.empty(count.sum(), np.int64), np.cumsum(count) - count
        for turn, (who, edge) in enumerate(taken):
            out[start[who] + turn] = edge
        return out, count

    def ids(self, edges: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of edges, and where the parts between ``cuts`` begin in them.

        A character without piece gives the ids of its bytes.
        """
        out = self.tokens[edges]
        bare = np.flatnonzero(out < 0)
        if not len(bare):
            return out, cuts
        size = np.ones(len(out), np.int64)
        size[bare] = self.sizes[-1 - out[bare]]
        ends = np.append([0], np.cumsum(size))
        within = np.arange(ends[-1]) - np.repeat(ends[:-1], size)
        out = np.repeat(out, size)
        bare = np.flatnonzero(out < 0)
        out[bare] = self.spelled[(np.cumsum(self.sizes) - self.sizes)[-1 - out[bare]] + within[bare]]
        return out, ends[cuts]


@lru_cache(maxsize=1)
def lattice(model: bytes) -> Lattice:
    """The lattice that all texts of a process share."""
    return Lattice(vocabulary(model))


def _utf8(point: int) -> bytes:
    """The bytes of a character of a marked text, in which U+2581 stands for a blank and a surrogate for U+2581."""
    return {ord(SPACE): " ", 0xDC00: SPACE}.get(int(point), chr(point)).encode("utf-8", "surrogatepass")
