"""Approximate nearest neighbours with learned partitions.

1. On a bounded sample, the graph of nearest neighbours is cut into parts of equal size so that
   neighbours mostly stay together.
2. A small classifier learns which parts a vector's neighbours lie in.
3. It puts every vector of the table into its most probable part, and sends a query to several
   most probable ones, as many as held-out vectors of the sample need to find ``RECALL`` of their
   neighbours.  There the query is compared with every vector.

Parts are compared in blocks, so no task holds a whole part, however large one becomes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagelens.llm.vectors import matrix, usable
from usagelens.session import checkpoint_root

#: Vectors that the partition and the classifier are fitted on, at most.
SAMPLE = 8192
PARTS, NEIGHBOURS, RECALL = 16, 10, 0.93
BLOCK = 8192


def _neighbours(unit: np.ndarray, others: np.ndarray, k: int, skip: bool) -> np.ndarray:
    """Indices of the ``k`` nearest of ``others``; with ``skip`` a vector is not its own neighbour."""
    out = []
    for start in range(0, len(unit), 1024):
        near = unit[start : start + 1024] @ others.T
        if skip:
            near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        out.append(np.argpartition(-near, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(graph: np.ndarray, unit: np.ndarray, parts: int = PARTS, rounds: int = 12) -> np.ndarray:
    """Cut a neighbour graph into parts of equal size with few edges between them.

    Each cut halves a set: it starts from the main direction of its vectors, then vectors move
    to the side of most neighbours, as many from each side, while that removes edges.
    """
    label, n = np.zeros(len(graph), int), len(graph)
    source = np.repeat(np.arange(n), graph.shape[1])
    target = graph.ravel()
    source, target = np.concatenate((source, target)), np.concatenate((target, source))
    width = 1
    while width < parts:
        side = np.zeros(n, int)
        for part in range(width):
            own = np.flatnonzero(label == part)
            if len(own) > 1:
                middle = unit[own] - unit[own].mean(0)
                along = middle @ np.linalg.svd(middle, full_matrices=False)[2][0]
                side[own[np.argsort(along)[len(own) // 2 :]]] = 1
        within = label[source] == label[target]
        a, b = source[within], target[within]
        for _ in range(rounds):
            other = np.bincount(a, side[a] != side[b], n)
            gain = 2 * other - np.bincount(a, minlength=n)  # edges no longer cut if this vector moves
            moved = False
            for part in range(width):
                own = label == part
                left, right = (np.flatnonzero(own & (side == s)) for s in (0, 1))
                left, right = left[np.argsort(-gain[left], kind="stable")], right[np.argsort(-gain[right], kind="stable")]
                m = min(len(left), len(right))
                swap = int((gain[left[:m]] + gain[right[:m]] > 0).sum()) // 2  # half at a time, since moves affect each other
                if swap:
                    side[left[:swap]], side[right[:swap]], moved = 1, 0, True
            if not moved:
                break
        label, width = label * 2 + side, width * 2
    return label


class Router:
    """A network with one hidden layer that gives each part's probability for a vector."""

    def __init__(self, unit: np.ndarray, share: np.ndarray, hidden: int = 128, epochs: int = 30, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shapes = [(unit.shape[1], hidden), (hidden,), (hidden, share.shape[1]), (share.shape[1],)]
        self.layers = [rng.standard_normal(s) * (2 / s[0]) ** 0.5 if len(s) == 2 else np.zeros(s) for s in shapes]
        scale = unit.shape[1] ** 0.5
        self.layers[0] *= scale
        mean, square = [np.zeros(s) for s in shapes], [np.zeros(s) for s in shapes]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(unit))
            for start in range(0, len(order), 256):
                x, want = unit[order[start : start + 256]], share[order[start : start + 256]]
                inner = np.maximum(x @ self.layers[0] + self.layers[1], 0)
                miss = (self._soft(inner) - want) / len(x)
                back = (miss @ self.layers[2].T) * (inner > 0)
                step += 1
                for i, g in enumerate((x.T @ back, back.sum(0), inner.T @ miss, miss.sum(0))):
                    mean[i] += 0.1 * (g - mean[i])
                    square[i] += 0.001 * (g * g - square[i])
                    self.layers[i] -= 0.003 * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-9)

    def _soft(self, inner: np.ndarray) -> np.ndarray:
        out = inner @ self.layers[2] + self.layers[3]
        out = np.exp(out - out.max(1, keepdims=True))
        return out / out.sum(1, keepdims=True)

    def __call__(self, unit: np.ndarray) -> np.ndarray:
        return self._soft(np.maximum(unit @ self.layers[0] + self.layers[1], 0))


def fit(unit: np.ndarray, parts: int = PARTS, recall: float = RECALL) -> tuple[Router | None, int]:
    """A router and how many parts a query needs; a sample too small to cut is one part."""
    if len(unit) < 20 * parts:
        return None, 1
    # the last fifth stands for queries the router has not seen
    known, held = unit[: len(unit) * 4 // 5], unit[len(unit) * 4 // 5 :]
    graph = _neighbours(known, known, NEIGHBOURS, True)
    label = balanced_parts(graph, known, parts)
    share = np.stack([(label[graph] == p).mean(1) for p in range(parts)], 1)
    share = (share + np.eye(parts)[label] / NEIGHBOURS) / (1 + 1 / NEIGHBOURS)
    router = Router(known, share)
    placed = router(known).argmax(1)
    rank = np.argsort(np.argsort(-router(held), axis=1), axis=1)
    needed = np.take_along_axis(rank, placed[_neighbours(held, known, 5, False)], axis=1)
    found = [(needed < p).mean() for p in range(1, parts + 1)]
    return router, 1 + next(p for p, share in enumerate(found) if share >= recall or p == parts - 1)


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors found for each query by cosine.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, its cosine in double
    precision; ties go to the smaller id.  A vector with the query's own id is no candidate.
    Vectors that are null, zero or have null or non-finite components take no part, nor do
    those of another length than most.  Repeated rows are candidates of their own.
    """
    checkpoint_root(vectors.sparkSession)
    spark = vectors.sparkSession

    def good(df: DataFrame) -> DataFrame:
        return df.where(usable(vector_col)).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))

    kind = vectors.schema[id_col].dataType.simpleString()
    result = f"query_id {kind}, rank int, {id_col} {kind}, score double"
    lengths = good(vectors).groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    one_space = F.size("vector") == lengths.n
    # different vectors in the order of their hashes, which is a random one: copies must not stand for many queries
    marked = good(vectors).where(one_space).select(F.xxhash64("vector").alias("mark"), "vector")
    marks = marked.select("mark").distinct().orderBy("mark").limit(SAMPLE)
    sample = marked.join(F.broadcast(marks), "mark").dropDuplicates(["mark"]).orderBy("mark").select("vector").toArrow()
    router, probes = fit(matrix(sample.column("vector").combine_chunks()))
    shared = spark.sparkContext.broadcast(router)
    vector = vectors.schema[vector_col].dataType.simpleString()

    def route(n: int):
        def run(batches):
            for batch in batches:
                if router_ := shared.value:
                    best = np.argsort(-router_(matrix(batch.column("vector"))), axis=1, kind="stable")[:, :n]
                else:
                    best = np.zeros((batch.num_rows, 1), int)
                ends = np.arange(batch.num_rows + 1, dtype=np.int32) * best.shape[1]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(pa.array(ends), pa.array(best.ravel().astype(np.int32)))], ["id", "vector", "parts"])

        return run

    schema = f"id {kind}, vector {vector}, parts array<int>"
    placed = good(vectors).where(one_space).mapInArrow(route(1), schema).select("id", "vector", F.col("parts")[0].alias("part")).checkpoint()
    asked = good(queries).where(one_space).mapInArrow(route(probes), schema).select("id", "vector", F.explode("parts").alias("part")).checkpoint()

    def blocks(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy("part").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))

    # one row for each part
    sizes = F.broadcast(blocks(placed, "there").join(blocks(asked, "here"), "part"))
    own = lambda n: F.pmod(F.xxhash64("id", "vector"), F.col(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    left = asked.join(sizes, "part").select("id", "vector", "part", own("here").alias("a"), each("there").alias("b"))
    right = placed.join(sizes, "part").select("id", "vector", "part", each("here").alias("a"), own("there").alias("b"))

    def compare(ask: pa.Table, have: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if ask.num_rows and have.num_rows:
            ask, have = ask.combine_chunks(), have.combine_chunks()
            q, c = (matrix(t.column("vector").chunk(0)) for t in (ask, have))
            ids = np.array(have.column("id").to_pylist(), object)
            for start in range(0, len(q), 256):
                near = q[start : start + 256] @ c.T
                # more than k, as the query itself may be among them, and all that tie with the last
                floor = np.partition(near, -min(k + 1, len(c)), axis=1)[:, -min(k + 1, len(c))] - 1e-12
                for i, row in enumerate(near):
                    query = ask.column("id")[start + i].as_py()
                    at = np.flatnonzero(row >= floor[i])
                    at = at[ids[at] != query]
                    score = (c[at] * q[start + i]).sum(1)
                    best = sorted(zip((-score).tolist(), ids[at].tolist()), key=lambda x: (x[0], x[1] is None, x[1]))[:k]
                    out["query_id"] += [query] * len(best)
                    out["id"] += [b[1] for b in best]
                    out["score"] += [-b[0] for b in best]
        ids_kind = have.schema.field("id").type
        return pa.table({"query_id": pa.array(out["query_id"], ids_kind), "id": pa.array(out["id"], ids_kind), "score": pa.array(out["score"], pa.float64())})

    found = left.groupBy("part", "a", "b").cogroup(right.groupBy("part", "a", "b")).applyInArrow(compare, f"query_id {kind}, id {kind}, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc_nulls_last("id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
