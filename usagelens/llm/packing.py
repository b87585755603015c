"""Pack tokenised documents into as few fixed-size training sequences as possible.

How documents combine depends only on how many there are of each length, and a sequence
holds ``size`` tokens, so the plan is made from a histogram of at most ``size`` numbers:

1. Patterns of two to four longer documents that fill a sequence are enumerated on a coarse
   scale.  Non-negative least squares finds how often to repeat each pattern so that together
   they use up the histogram; the counts are rounded down.
2. What is left, the short documents above all, goes by best fit into the gaps and then into
   new sequences, longest first, all documents of one length at a time.
3. If best fit alone needs fewer sequences than the patterns, its plan is taken.

Spark numbers the documents of each length and joins them with the plan.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.words import slices
from usagelens.session import checkpoint_root

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Steps of the coarse scale; documents under SHORT steps only fill gaps.
STEPS, SHORT, MOST_PARTS = 64, 10, 4

# ---------------------------------------------------------------- tokens

#: The byte-level alphabet: printable bytes stand for themselves, others follow from 256.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: The same for lower-case ASCII words, which Python's own engine splits faster.
_ASCII_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")
#: Latin words in composed form whose lower case has one letter for each letter.
_PLAIN = regex.compile(r"[\x21-\x7E¡-įı-ɏ]+")
CACHED_WORDS, CACHED_PARTS = 500_000, 100_000


class WordTokenizer:
    """Token ids of texts under a tokenizer that treats each white-space-separated word alone.

    Ids are kept as little-endian 32-bit integers for each distinct word, since frequent
    words make up most of a text.  Plain Latin words fall into parts that the tokenizer's model
    takes directly, and whose ids are kept too; any other word goes through the whole tokenizer.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.model = self.whole.model
        self.known: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}

    def part(self, part: str) -> bytes:
        letters = part if part.isascii() else part.encode().decode("latin-1").translate(_ALPHABET)
        ids = self.parts[part] = array("I", [t.id for t in self.model.tokenize(letters)]).tobytes()
        return ids

    def word(self, raw: bytes) -> bytes:
        word = raw.decode()
        if raw.isascii() and word.isprintable():
            found = _ASCII_PIECES.findall(word.lower())
        elif _PLAIN.fullmatch(word) and unicodedata.is_normalized("NFC", word):
            found = _PIECES.findall(word.lower())
        else:
            return array("I", self.whole.encode(word, add_special_tokens=False).ids).tobytes()
        parts = self.parts
        return b"".join([parts.get(part) or self.part(part) for part in found])

    def encode(self, text: bytes) -> bytes:
        words = text.split()
        for cache, most in ((self.known, CACHED_WORDS), (self.parts, CACHED_PARTS)):
            if len(cache) > most:
                cache.clear()
        known = self.known
        for word in set(words).difference(known):
            known[word] = self.word(word)
        return b"".join(map(known.__getitem__, words))


def tokenised_pieces(docs: DataFrame, tokenizer: str, size: int, id_col: str, text_col: str) -> DataFrame:
    """Each document's tokens and end id, cut into pieces of at most ``size`` tokens.

    ``part`` and ``nth`` number the pieces of one length: ``nth`` counts within ``part``.
    """
    end = array("I", [END_ID]).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, part, seen = WordTokenizer(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in slices(batches):
            rows, out = [], []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                ids = tokens.encode(text.as_py() or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    own = ids[at : at + 4 * size]
                    length = len(own) // 4
                    rows.append(i)
                    out.append((piece, at // 4, length, zlib.crc32(own), part, seen[length]))
                    seen[length] += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *columns], ["id", "piece", "start", "length", "ids_crc32", "part", "nth"])

    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(run, f"id {kind}, piece long, start long, length long, ids_crc32 long, part long, nth long")


# ---------------------------------------------------------------- plan


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The non-negative x with the least ``|a x - b|``, by the active-set method."""
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = np.where(active, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        active[best] = True
        while True:
            fit = np.zeros_like(x)
            fit[active] = np.linalg.lstsq(a[:, active], b, rcond=None)[0]
            if fit[active].min(initial=1) > 0:
                break
            down = active & (fit <= 0)
            share = (x[down] / np.maximum(x[down] - fit[down], 1e-300)).min()
            x += share * (fit - x)
            active &= x > 1e-12
            x[~active] = 0
        x = fit
    return x


def patterns(steps: int = STEPS, shortest: int = SHORT, parts: int = MOST_PARTS) -> list[tuple[int, ...]]:
    """All ways, longest part first, to write ``steps`` as a sum of two to ``parts`` parts."""

    def ways(left: int, most: int, n: int) -> Iterator[tuple[int, ...]]:
        if shortest <= left <= most:
            yield (left,)
        if n > 1:
            for part in range(min(most, left - shortest), shortest - 1, -1):
                for rest in ways(left - part, part, n - 1):
                    yield (part, *rest)

    return [way for way in ways(steps, steps - shortest, parts) if len(way) > 1]


def plan(histogram: dict[int, int], size: int = SEQUENCE_TOKENS) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go: ``(length, first, n, each, sequence, offset)``.

    Documents ``first`` to ``first + n - 1`` of that length fill sequences from ``sequence``
    on, ``each`` of them side by side in every sequence from ``offset``.  The fitted patterns
    stand where they save sequences; when many documents are long, best fit alone may need fewer.
    """
    return min((_plan(histogram, size, fitted) for fitted in (True, False)), key=lambda found: found[0])[1]


def _plan(histogram: dict[int, int], size: int, fitted: bool) -> tuple[int, list[tuple[int, int, int, int, int, int]]]:
    """The number of sequences and the places, with or without patterns."""
    left = np.zeros(size + 1, np.int64)
    for length, n in histogram.items():
        left[length] = n
    used, rows, opened = np.zeros(size + 1, np.int64), [], 0
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by free tokens: first sequence, how many

    def place(length: int, each: int, sequence: int, n: int, offset: int) -> None:
        rows.append((length, int(used[length]), n * each, each, sequence, offset))
        used[length] += n * each
        left[length] -= n * each

    step = -(-size // STEPS)
    coarse = -(-np.arange(size + 1) // step)
    ways = patterns() if fitted else []
    want = np.bincount(coarse, left, STEPS + 1)
    fills = np.array([np.bincount(way, minlength=STEPS + 1) for way in ways], float).reshape(len(ways), STEPS + 1).T
    wanted = want * (np.arange(STEPS + 1) >= SHORT) * (np.arange(STEPS + 1) <= STEPS - SHORT)
    repeats = nnls(fills, wanted) if fitted else np.empty(0)
    for way, times in zip(ways, np.floor(repeats + 1e-6).astype(int).tolist()):
        while times:
            lengths = []
            for i, part in enumerate(way):
                # the last part may be as long as the longer ones leave room for
                longest = part * step if i + 1 < len(way) else size - sum(lengths)
                fit = np.arange((part - 1) * step + 1, min(longest, size) + 1)
                free = left[fit] - [lengths.count(x) for x in fit]
                if not (free > 0).any():
                    break
                lengths.append(int(fit[np.flatnonzero(free > 0)[-1]]))
            if len(lengths) < len(way):
                break
            n = min(times, *(int(left[x]) // lengths.count(x) for x in lengths))
            offset = 0
            for x in sorted(set(lengths), reverse=True):
                place(x, lengths.count(x), opened, n, offset)
                offset += x * lengths.count(x)
            gaps[size - offset].append((opened, n))
            opened, times = opened + n, times - n

    for length in range(size, 0, -1):
        free = length
        while left[length]:
            while free <= size and not gaps[free]:
                free += 1
            if free > size:
                fit = size // length
                gaps[size].append((opened, max(1, -(-int(left[length]) // fit))))
                opened += gaps[size][-1][1]
                free = size
            sequence, n = gaps[free].pop()
            each = min(free // length, int(left[length]))
            take = min(n, int(left[length]) // each)
            place(length, each, sequence, take, size - free)
            gaps[free - each * length].append((sequence, take))
            if take < n:
                gaps[free].append((sequence + take, n - take))
            free = length
    return opened, rows


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """A place in a training sequence for every document.

    ``tokenizer`` is the path of a tokenizer file on every machine.  Returns one row for each
    piece: the id, ``piece``, ``start`` (the document's tokens before it), ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or empty text is its end id alone.
    Documents longer than ``size`` are cut; others stay whole.  Repeated rows are packed
    as often as they occur, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    pieces = tokenised_pieces(docs, tokenizer, size, id_col, text_col).checkpoint()
    counts = pieces.groupBy("part", "length").count().checkpoint()
    histogram = {r.length: r["sum(count)"] for r in counts.groupBy("length").sum("count").collect()}  # at most ``size`` rows
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    places = spark.createDataFrame(plan(histogram, size), "length long, first long, n long, each long, sequence long, at long")
    rank = F.col("before") + F.col("nth")
    ranked = pieces.join(before, ["part", "length"]).withColumn("rank", rank)
    # the plan's size depends on ``size`` alone, not on the number of documents
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first AND rank < first + n")
    return placed.select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        F.expr("sequence + (rank - first) div each").alias("sequence_id"),
        F.expr("at + (rank - first) % each * length").alias("offset"),
    )
