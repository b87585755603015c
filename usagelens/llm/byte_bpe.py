"""Byte-level BPE encoding and decoding of text columns.

A text is first cut by the split pattern; each piece is encoded by itself.  Starting from
single bytes, the neighbouring pair with the lowest rank is merged, the leftmost on ties,
until no pair has a rank.  A segment tree over the byte positions holds each pair's rank, so
the next merge is at its root, and a merge updates three leaves and their paths: the merged
pair, and its live neighbours on both sides.  The cost of a piece of n bytes is
O(n log n), however long it is.

Trees of many pieces are kept side by side in numpy arrays and take their merges together.
"""

from __future__ import annotations

import base64
import re
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Between these places every piece of PATTERN ends before a space, so texts without them can
#: be cut there first: the space belongs to the piece that follows it.
_UNCUT = re.compile(r"\s (?:\s|\Z)")
CACHED = 700_000
_NONE = np.int64(1 << 62)


class PairRanks:
    """The token that two neighbouring tokens merge into, in an open hash table."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                a, b = ranks.get(token[:i]), ranks.get(token[i:])
                if a is not None and b is not None:
                    pairs[a << 32 | b] = rank
        keys, values = np.array([*pairs], np.int64), np.array([*pairs.values()], np.int64)
        self.bits = max(4, (8 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, -1, np.int64)
        slot, self.tries = self._slot(keys), 0
        while len(keys):
            free = np.flatnonzero(self.keys[slot] < 0)
            placed = free[np.unique(slot[free], return_index=True)[1]]
            self.keys[slot[placed]], self.values[slot[placed]] = keys[placed], values[placed]
            rest = np.setdiff1d(np.arange(len(keys)), placed)
            keys, values, slot = keys[rest], values[rest], (slot[rest] + 1) & ((1 << self.bits) - 1)
            self.tries += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or -1."""
        keys = a << 32 | b
        slot = self._slot(keys)
        out = np.where(self.keys[slot] == keys, self.values[slot], -1)
        # only keys that met another one in their slot look further
        open_ = np.flatnonzero((out < 0) & (self.keys[slot] >= 0))
        for step in range(1, self.tries):
            if not len(open_):
                break
            at = (slot[open_] + step) & (len(self.keys) - 1)
            hit = self.keys[at] == keys[open_]
            out[open_[hit]] = self.values[at[hit]]
            open_ = open_[~hit & (self.keys[at] >= 0)]
        return out


class BytePairEncoder:
    """Encoder and decoder for a file of lines ``base64(token) rank``."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines) if token}
        self.pairs = PairRanks(self.ranks)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int64)
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.split = regex.compile(PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # by a word without the space before it

    def merge(self, pieces: list[bytes], width: int) -> list[bytes]:
        """Encode pieces of 2 to ``width`` bytes, ``width`` being a power of two."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        tokens = np.zeros((n, width + 1), np.int64)
        tokens[:, :width][np.arange(width) < size[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        after = np.broadcast_to(np.arange(1, width + 2), (n, width + 1)).copy()
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        rank = self.pairs(tokens[:, :-1].ravel(), tokens[:, 1:].ravel()).reshape(n, width)
        # a leaf holds rank and place together, so the smallest is the leftmost of the lowest rank
        tree = np.full((n, 2 * width), _NONE)
        real = (rank >= 0) & (np.arange(1, width + 1) < size[:, None])
        tree[:, width:] = np.where(real, rank * width + np.arange(width), _NONE)
        level = width
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2
        live = np.ones((n, width + 1), bool)
        live[:, :] = np.arange(width + 1) < size[:, None]
        flat, flat_tokens, flat_after, flat_before, flat_live = tree.ravel(), tokens.ravel(), after.ravel(), before.ravel(), live.ravel()
        rows = np.flatnonzero(tree[:, 1] < _NONE)
        while len(rows):
            root = flat[rows * 2 * width + 1]
            at, own = root % width, rows * (width + 1)
            gone = flat_after[own + at]
            then, prior = flat_after[own + gone], flat_before[own + at]
            flat_tokens[own + at] = root // width
            flat_after[own + at] = then
            flat_live[own + gone] = False
            inner = then < size[rows]
            flat_before[(own + then)[inner]] = at[inner]
            right = self.pairs(flat_tokens[own + at], flat_tokens[own + np.minimum(then, width)])
            left = self.pairs(flat_tokens[own + np.maximum(prior, 0)], flat_tokens[own + at])
            base = rows * 2 * width
            flat[base + width + gone] = _NONE
            flat[base + width + at] = np.where(inner & (right >= 0), right * width + at, _NONE)
            has = prior >= 0
            flat[(base + width + prior)[has]] = np.where(left >= 0, left * width + prior, _NONE)[has]
            base = np.concatenate((base, base, base[has]))
            node = np.concatenate((gone, at, prior[has])) + width
            while node[0] > 1:
                node = node >> 1
                flat[base + node] = np.minimum(flat[base + 2 * node], flat[base + 2 * node + 1])
            rows = rows[flat[rows * 2 * width + 1] < _NONE]
        kept = tokens[live].astype("<u4").tobytes()
        ends = np.cumsum(live.sum(1)).tolist()
        return [kept[4 * a : 4 * b] for a, b in zip([0, *ends], ends)]

    def learn(self, pieces: set[str]) -> None:
        """Add the ids of pieces not met before."""
        if len(self.pieces) > CACHED:
            self.pieces.clear()
        by_width: dict[int, list[str]] = {}
        for piece in pieces.difference(self.pieces):
            raw = piece.encode()
            if (rank := self.ranks.get(raw)) is not None:
                self.pieces[piece] = rank.to_bytes(4, "little")
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, group in by_width.items():
            step = max(1, (1 << 18) // width)
            for i in range(0, len(group), step):
                part = group[i : i + step]
                self.pieces.update(zip(part, self.merge([p.encode() for p in part], width)))

    def whole(self, texts: list[str]) -> list[bytes]:
        cut = [self.split(text) for text in texts]
        self.learn(set().union(*cut))
        return [b"".join(map(self.pieces.__getitem__, pieces)) for pieces in cut]

    def encode(self, texts: list[str]) -> list[bytes]:
        out, start = [], 0
        while start < len(texts):  # a few texts at a time, so that few words are held at once
            stop, held = start, 0
            while stop < len(texts) and held < 1 << 20:
                held += len(texts[stop])
                stop += 1
            words = [[text] if _UNCUT.search(text) else text.split(" ") for text in texts[start:stop]]
            if len(self.spaced) > CACHED:
                self.spaced.clear()
            new = [*set().union(*(w[1:] for w in words)).difference(self.spaced)]
            self.spaced.update(zip(new, self.whole([" " + w for w in new])))
            first = self.whole([w[0] for w in words])
            out += [head + b"".join(map(self.spaced.__getitem__, w[1:])) for head, w in zip(first, words)]
            start = stop
        return out

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def _encoder(path: str) -> BytePairEncoder:
    return BytePairEncoder(path)


def encode(text: Column | str, path: str) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers in a binary.

    ``path`` is a rank file that every machine has.  Null and empty texts have no ids.
    Strings that look like special tokens are ordinary text.
    """

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(_encoder(path).encode([x or "" for x in column.to_pylist()]), pa.binary())

    return run(text)


def decode(ids: Column | str, path: str) -> Column:
    """The bytes that a column of :func:`encode` stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def run(column: pa.Array) -> pa.Array:
        encoder = _encoder(path)
        return pa.array([encoder.decode(x.as_py() or b"") for x in column], pa.binary())

    return run(ids)
