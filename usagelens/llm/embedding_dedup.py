"""Near-duplicate vectors by spherical-cap filters.

A filter is a random direction; a vector passes it if it leans far enough towards it, that is,
lies in the cap around the direction.  Vectors at a small angle pass many filters together.
Directions are structured: each is one codeword for the first half of the dimensions joined
with one for the second half.  A vector's filters are listed from its scores against the
codewords alone, without trying every direction.  Several sets of directions, each for other
halves of the space, keep one unlucky set of codewords from hiding a pair.

Vectors are joined on filters and label, and every pair that meets is verified by its cosine.
The number of filters grows with the table, so buckets keep their size.  Crowded buckets are
split into blocks, and every pair of blocks becomes a group of its own.  A group returns counts
and a spanning forest, never its pairs.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.graph import connected_components
from usagelens.llm.vectors import matrix, usable
from usagelens.session import checkpoint_root

LEAST_COSINE = 0.93
#: Filters that two vectors just similar enough share on average; it makes a miss very rare.
SHARED = 24
BUCKET, BLOCK = 150, 1500
SETS, SEED = 8, 7


class Caps:
    """Random filter directions and the lean from which a vector passes them."""

    def __init__(self, rows: int, dimensions: int, cosine: float = LEAST_COSINE, shared: int = SHARED) -> None:
        normal, grid = NormalDist(), (np.arange(2000) + 0.5) / 2000
        filters, passed = 64.0, float(shared)
        for _ in range(30):
            # of the filters that a vector passes, a similar one passes this part
            part = min(1 - 1e-9, passed / filters)
            lean = normal.inv_cdf(1 - part)
            leans = np.array([normal.inv_cdf(1 - part * g) for g in grid[::20]])
            both = np.mean([1 - normal.cdf((lean - cosine * x) / (1 - cosine**2) ** 0.5) for x in leans])
            passed = shared / both
            filters = max(4 * passed, rows * passed / BUCKET)
        self.words = max(2, int(np.ceil((filters / SETS) ** 0.5)))
        self.lean = normal.inv_cdf(1 - min(0.5, passed / (SETS * self.words**2)))
        rng, half, self.books = np.random.default_rng(SEED), (dimensions + 1) // 2, []
        for _ in range(SETS):
            turn = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0]
            self.books.append([part @ rng.standard_normal((part.shape[1], self.words)) for part in (turn[:, :half], turn[:, half:])])

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ``(row, filter)`` pairs of vectors and the filters they pass, by row."""
        rows, filters = [], []
        for nth, (first, second) in enumerate(self.books):
            a, b = vectors @ first, vectors @ second
            # codewords that no partner can lift over the lean are left out first
            row, word = np.nonzero(a + b.max(1, keepdims=True) >= self.lean)
            which, partner = np.nonzero(a[row, word][:, None] + b[row] >= self.lean)
            rows.append(row[which])
            filters.append((nth * self.words + word[which]) * self.words + partner)
        row, found = np.concatenate(rows), np.concatenate(filters)
        order = np.argsort(row, kind="stable")
        return row[order], found[order]


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each member the smallest member it is connected with."""
    root = np.arange(len(linked))
    while True:
        low = np.minimum(root, np.where(linked, root, len(root)).min(1, initial=len(root)))
        low = low[low]
        if (low == root).all():
            return root
        root = low


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = LEAST_COSINE, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Links and groups of near-equal vectors with the same label.

    Returns one row for each input row: the id, ``n_links`` (other vectors with a cosine of at
    least ``cosine``), ``component_id`` (the smallest id reachable by links, its own included)
    and ``kept`` (whether that is its own id).  Vectors that are null, zero or have null or
    non-finite components, and those without a label, have no links.  Vectors of different
    lengths are never linked.  Repeated rows are vectors like any other.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    rows = rows.withColumn("fit", usable("vector") & F.col("label").isNotNull()).checkpoint()
    usable_rows = rows.where("fit").select("row", "label", "vector", F.size("vector").alias("length"))
    edges = counts = None
    # tables hold vectors of one length; more lengths are separate spaces
    for space in usable_rows.groupBy("length", "label").count().groupBy("length").agg(F.max("count").alias("most")).collect():
        caps = Caps(space.most, space.length, cosine)
        found = _bucket_links(usable_rows.where(F.col("length") == space.length), caps, cosine).checkpoint()
        edges = found if edges is None else edges.union(found)
    if edges is None:
        return rows.select(F.col("id").alias(id_col), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    counts = edges.groupBy("row").agg(F.sum("n").alias("n_links"))
    groups = connected_components(edges.select(F.col("row").alias("a"), F.col("root").alias("b")))
    joined = rows.select("row", "id").join(counts, "row", "left").join(groups.withColumnRenamed("node", "row"), "row", "left")
    joined = joined.select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("component")).checkpoint()
    least = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    return joined.join(least, "component").select(F.col("id").alias(id_col), "n_links", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))


def _bucket_links(rows: DataFrame, caps: Caps, cosine: float) -> DataFrame:
    """For each vector and bucket: ``row``, ``n`` links counted there and ``root``, a vector it is connected with."""
    shared = rows.sparkSession.sparkContext.broadcast(caps)

    def list_filters(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                row, found = shared.value.passed(matrix(part.column("vector")))
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int64)))], [*part.schema.names, "filters"])

    kind = rows.schema["vector"].dataType.simpleString()
    label = rows.schema["label"].dataType.simpleString()
    listed = rows.select("row", "label", "vector").mapInArrow(list_filters, f"row long, label {label}, vector {kind}, filters array<long>").checkpoint()
    met = listed.select("row", "label", F.explode("filters").alias("filter"))
    crowded = met.groupBy("label", "filter").count().where(F.col("count") > BLOCK).select("label", "filter", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    met = listed.select("row", "label", "vector", F.explode("filters").alias("filter")).join(crowded, ["label", "filter"], "left")
    blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("row"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    met = met.select("row", "label", "vector", "filter", block.alias("block"), other.alias("other"))
    met = met.select("row", "label", "vector", "filter", "block", F.least("block", "other").alias("one"), F.greatest("block", "other").alias("two"))

    def verify(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        row, here = group.column("row").to_numpy(), group.column("filter")[0].as_py()
        across = group.column("one")[0].as_py() != group.column("two")[0].as_py()
        unit = matrix(group.column("vector").chunk(0))
        linked = unit @ unit.T >= cosine
        np.fill_diagonal(linked, False)
        if across:  # pairs within a block have a group of their own
            side = group.column("block").to_numpy()
            linked &= side[:, None] != side
        some = np.flatnonzero(linked.any(1))
        row, linked = row[some], linked[np.ix_(some, some)]
        # a pair counts in the first of the buckets it shares
        member, found = shared.value.passed(unit[some])
        early = found < here
        _, column = np.unique(found[early], return_inverse=True)
        shares = np.zeros((len(some), int(column.max(initial=-1)) + 1), np.float32)
        shares[member[early], column] = 1
        n = (linked & (shares @ shares.T == 0)).sum(1)
        return pa.table({"row": row, "n": n.astype(np.int64), "root": row[_forest(linked)]})

    return met.groupBy("label", "filter", "one", "two").applyInArrow(verify, "row long, n long, root long")
