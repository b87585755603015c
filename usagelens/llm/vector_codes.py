"""Compress vectors to short codes by product quantisation, in exact integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the nearest entry in
the codebook of its position.  The codebooks are refined over several rounds: every part goes to
its nearest entry, then every entry moves to the mean of its parts.

Equal parts are kept once, with their number, in lexicographic order, so parts that begin alike stand
together as in a trie.  A depth-first traversal carries the distances from a prefix to every entry down
to all parts that share it; at a leaf they are complete, and the nearest entry and the weighted sums
follow.  The tries are made once, on the machines that read the vectors, and only sums for each
entry leave a task.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from usagelens.session import checkpoint_root

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
#: Leaves that a traversal takes in one step.
STEP = 4096
#: Scaled components must be smaller than this, or squared distances may not fit 64 bits.
LARGEST = 1 << 29


def _finite(vector: str) -> F.Column:
    """Whether a vector is not null and all its components are finite."""
    return F.col(vector).isNotNull() & ~F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))


def scaled(vectors: pa.Array, scale: int) -> np.ndarray:
    """The vectors' components times ``scale``, rounded down, one vector to a row."""
    flat = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    if np.abs(flat).max(initial=0) >= LARGEST:
        raise ValueError(f"components of {LARGEST / scale:g} and more have no exact squared distances")
    lengths = pc.list_value_length(vectors).to_numpy(zero_copy_only=False)
    if len(lengths) and lengths.min() != lengths.max():
        raise ValueError("vectors must have the same length")
    return flat.astype(np.int64).reshape(len(vectors), -1)


class Trie:
    """Different parts in lexicographic order, ``n`` times each."""

    def __init__(self, parts: np.ndarray, n: np.ndarray) -> None:
        self.parts, self.n = parts, n

    @classmethod
    def of(cls, parts: np.ndarray) -> tuple[Trie, np.ndarray]:
        """The trie of all rows, and the leaf of each."""
        order = np.lexsort(parts.T[::-1]) if parts.shape[1] else np.arange(len(parts))
        ordered = parts[order]
        new = np.ones(len(parts), bool)
        new[1:] = (ordered[1:] != ordered[:-1]).any(1)
        leaf = np.empty(len(parts), np.int64)
        leaf[order] = np.cumsum(new) - 1
        return cls(ordered[new], np.bincount(leaf)), leaf

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each leaf, the first among equals, and its squared distance."""
        m, depth = self.parts.shape
        codes, distances = np.zeros(m, np.int64), np.zeros(m, np.int64)
        # distances along the path to the leaf before, from the root down
        path = np.zeros((depth + 1, 1, len(book)), np.int64)
        for start in range(0, m, STEP):
            rows = self.parts[start : start + STEP]
            before = self.parts[start - 1 : start - 1 + len(rows)] if start else np.concatenate((rows[:1], rows[:-1]))
            # how many components a leaf shares with the one before it
            shared = (rows == before).cumprod(1).sum(1)
            if not start:
                shared[0] = 0
            above, parent = path[0], np.zeros(len(rows), np.int64)
            for j in range(depth):
                opened = np.flatnonzero(shared <= j)
                below = above[parent[opened]] + (rows[opened, j, None] - book[:, j]) ** 2
                above = np.concatenate((path[j + 1], below))
                parent = np.cumsum(shared <= j)
                path[j + 1] = above[-1:]
            leaves = above[parent]
            codes[start : start + STEP] = leaves.argmin(1)
            distances[start : start + STEP] = leaves.min(1)
        return codes, distances


@dataclass(frozen=True)
class Compressed:
    """``codes`` has the id, ``code`` (entry numbers in part order, two hex digits each), ``error`` (squared
    distance in scaled units) and other columns asked for; ``codebooks`` the entries by position."""

    codes: DataFrame
    codebooks: np.ndarray


def compress(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: tuple[str, ...] = (),
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
) -> Compressed:
    """Learn codebooks on all vectors and encode them.

    The first codebooks are the parts of the vectors with the smallest ids.  Rows whose vector is null or
    holds a null or non-finite component are left out.  All vectors must have one length, a multiple of
    ``parts``, and ``entries`` may be 256 at most.  Distances and means are exact: a tie goes to the lower number, a mean is rounded down,
    and an entry without parts stays.  Fewer vectors than ``entries`` give smaller codebooks, an empty table
    none.  Repeated rows count as often as they occur.
    """
    checkpoint_root(vectors.sparkSession)
    kept = vectors.where(_finite(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"), F.struct(F.lit(0), *carry).alias("more"))
    first = kept.select("id", "vector").orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()
    if not first:
        codes = kept.select(F.col("id").alias(id_col), F.lit("").alias("code"), F.lit(0).cast("long").alias("error"), *[F.col(f"more.{c}") for c in carry])
        return Compressed(codes, np.zeros((parts, 0, 0), np.int64))
    start = scaled(pa.array([r.vector for r in first], pa.list_(pa.float64())), scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components cannot be cut into {parts} equal parts")
    width = start.shape[1] // parts
    books = start.reshape(len(first), parts, width).transpose(1, 0, 2)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = scaled(batch.column("vector"), scale).reshape(-1, parts, width)
            tries = [Trie.of(cut[:, i])[0] for i in range(parts)]
            blobs = ([getattr(t, name).astype("<i4").tobytes() for t in tries] for name in ("parts", "n"))
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *map(pa.array, blobs)], ["part", "parts", "n"])

    def gather(books: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], width + 1), np.int64)
            for row in itertools.chain.from_iterable(batch.to_pylist() for batch in batches):
                found = np.frombuffer(row["parts"], "<i4").astype(np.int64).reshape(-1, width)
                trie = Trie(found, np.frombuffer(row["n"], "<i4").astype(np.int64))
                codes, _ = trie.nearest(books[row["part"]])
                weighted = np.column_stack((trie.parts, np.ones_like(trie.n))) * trie.n[:, None]
                # a batch's sums stay far below 2 ** 53, so they are exact
                sums[row["part"]] += np.stack([np.bincount(codes, w, books.shape[1]) for w in weighted.T], 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(range(sums.size)), pa.array(sums.ravel())], ["place", "total"])

        return run

    tries = kept.select("vector").mapInArrow(grow, "part int, parts binary, n binary").checkpoint()
    for _ in range(rounds):
        totals = tries.mapInArrow(gather(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total"))
        sums = np.zeros(books.size // max(width, 1) * (width + 1), np.int64)
        for row in totals.collect():  # one for each component of each entry
            sums[row.place] = row.total
        sums = sums.reshape(*books.shape[:2], width + 1)
        n = sums[..., -1:]
        books = np.where(n > 0, sums[..., :-1] // np.maximum(n, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = scaled(batch.column("vector"), scale).reshape(-1, parts, width)
            codes, error = np.zeros((len(cut), parts), np.uint8), np.zeros(len(cut), np.int64)
            for i in range(parts):
                trie, leaf = Trie.of(cut[:, i])
                nearest, distance = trie.nearest(books[i])
                codes[:, i] = nearest[leaf]
                error += distance[leaf]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array([c.tobytes().hex() for c in codes]), pa.array(error), batch.column("more")], ["id", "code", "error", "more"])

    schema = T.StructType([kept.schema["id"], T.StructField("code", T.StringType()), T.StructField("error", T.LongType()), kept.schema["more"]])
    codes = kept.mapInArrow(encode, schema).select(F.col("id").alias(id_col), "code", "error", *[F.col(f"more.{c}") for c in carry])
    return Compressed(codes, books)
