"""Near-duplicate texts by SimHash, found with pigeonring filtering.

The 64 bits of a fingerprint are cut into ``2 * max_bits + 1`` segments laid in a ring.  If
two fingerprints differ in at most ``max_bits`` bits, there is a segment from which the
differences, added up over 1, 2, 3 ... consecutive segments, never exceed that many
segments' even share of ``max_bits``.  The first shares round down to zero, so candidates
are looked up by the segments that must be equal; the other shares discard most of them
before the full distance is known.

Only different fingerprints are compared.  Where many fingerprints share a lookup key (large
groups of near copies), comparing them pairwise would be quadratic.  Those are linked
through every bit pattern lying between them instead, which finds exactly the same groups
with rows in proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.graph import connected_components
from usagelens.llm.words import slices
from usagelens.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
#: Keys shared by more fingerprints than this are linked through the patterns between them.
PAIRWISE = 50


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 if it has no words."""
    # bytes.lower() and bytes.split() touch A-Z and ASCII white space only
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (its 64 bits as a long) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            marks = np.array([fingerprint(x.as_py(), shingle) for x in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, fingerprint long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _ring(max_bits: int) -> list[list[int]]:
    """For each start in the ring, the bits of the first 1, 2, 3 ... segments as masks."""
    n = 2 * max_bits + 1
    edges = [round(i * 64 / n) for i in range(n + 1)]
    parts = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    return [[sum(parts[(start + k) % n] for k in range(length)) for length in range(1, n + 1)] for start in range(n)]


def _patterns(radius: int) -> list[int]:
    return [_signed(sum(1 << b for b in bits)) for k in range(radius + 1) for bits in combinations(range(64), k)]


def links(marks: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``a``, ``b`` that connect all fingerprints differing in at most ``max_bits`` bits.

    ``marks`` has each fingerprint once.  Pairs are always within ``max_bits``; in crowded
    places only enough of them are returned to connect the group.
    """
    ring, n = _ring(max_bits), 2 * max_bits + 1
    equal = sum(length * max_bits < n for length in range(1, n + 1))  # segments whose share is below one bit
    starts = F.array(*(F.struct(F.lit(i).alias("start"), F.col("fingerprint").bitwiseAND(F.lit(_signed(chain[equal - 1]))).alias("key")) for i, chain in enumerate(ring)))
    keyed = marks.select("fingerprint", F.explode(starts).alias("at")).select("fingerprint", "at.start", "at.key")
    crowded = keyed.groupBy("start", "key").count().where(F.col("count") > PAIRWISE).select("start", "key", F.lit(True).alias("crowded"))
    keyed = keyed.join(crowded, ["start", "key"], "left").checkpoint()

    few = keyed.where("crowded IS NULL")
    a, b = few.select("start", "key", F.col("fingerprint").alias("a")), few.select("start", "key", F.col("fingerprint").alias("b"))
    apart = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(True)
    for length in range(equal + 1, n + 1):
        chain = F.element_at(F.array(*(F.lit(_signed(c[length - 1])) for c in ring)), F.col("start") + 1)
        within &= F.bit_count(apart.bitwiseAND(chain)) <= length * max_bits // n
    near = a.join(b, ["start", "key"]).where((F.col("a") < F.col("b")) & within).select("a", "b")

    # two fingerprints within max_bits meet at a pattern near both of them
    many = keyed.where("crowded").select("fingerprint").distinct()
    far, close = (max_bits + 1) // 2, max_bits // 2
    meet = many.select("fingerprint", F.explode(F.array(*map(F.lit, _patterns(far)))).alias("flip"))
    meet = meet.select("fingerprint", (F.bit_count("flip") <= close).alias("close"), F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("pattern"))
    hub = F.min(F.when(F.col("close"), F.col("fingerprint"))).over(Window.partitionBy("pattern"))
    return near.union(meet.select(F.col("fingerprint").alias("a"), hub.alias("b")).where("a <> b"))


def near_duplicate_texts(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The group of near copies each text belongs to.

    Returns one row for each input row: the id, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest id reachable through fingerprints that differ in at most
    ``max_bits`` bits.  Texts without words, null ones included, have fingerprint zero and
    are linked like any other.  A group whose ids are all null has a null ``component_id``.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    marks = marked.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    groups = connected_components(links(marks.select("fingerprint"), max_bits))
    grouped = marks.join(groups, marks.fingerprint == groups.node, "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id").checkpoint()
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
