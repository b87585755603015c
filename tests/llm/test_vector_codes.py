import math
import random

import numpy as np
import pytest

from usagelens.llm.vector_codes import Trie, compress

SCHEMA = "vec_id long, embedding array<float>, label int"


def plain(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks by comparing every part with every entry."""
    kept = sorted((k, [math.floor(x * scale) for x in v]) for k, v, _ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [(k, [v[i * width : (i + 1) * width] for i in range(parts)]) for k, v in kept]
    books = [[v[i] for _, v in cut[:entries]] for i in range(parts)]

    def nearest(i, part):
        return min((sum((a - b) ** 2 for a, b in zip(entry, part)), e) for e, entry in enumerate(books[i]))

    for _ in range(rounds):
        for i in range(parts):
            members = [[] for _ in books[i]]
            for _, v in cut:
                members[nearest(i, v[i])[1]].append(v[i])
            books[i] = [[sum(c) // len(m) for c in zip(*m)] if m else old for m, old in zip(members, books[i])]
    found = [(k, [nearest(i, v[i]) for i in range(parts)]) for k, v in cut]
    return [(k, "".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for k, f in found], books


def test_traversal_finds_the_nearest_entry():
    rng = np.random.default_rng(1)
    parts = rng.integers(-2, 3, (9000, 6))
    trie, leaf = Trie.of(parts)
    assert (trie.parts[leaf] == parts).all() and trie.n.sum() == len(parts) and len(trie.n) == len(np.unique(parts, axis=0)) > 4096
    book = rng.integers(-2, 3, (5, 6))
    codes, distances = trie.nearest(book)
    every = ((trie.parts[:, None] - book) ** 2).sum(2)
    assert (codes == every.argmin(1)).all() and (distances == every.min(1)).all()


@pytest.mark.parametrize("n", [3, 16, 300])
def test_equals_plain_quantisation(spark, n):
    rng = random.Random(n)
    rows = [(i * 37 % 1009, [rng.choice([rng.gauss(0, 0.3), 0.25, -0.25]) for _ in range(8)], i % 3) for i in range(n)]
    rows += [(2000 + i, rows[0][1], None) for i in range(50)]
    rows += [(-5, None, 1), (-4, [0.0] * 7 + [None], 1), (-3, [0.0] * 7 + [float("nan")], 1), (-2, [float("inf")] * 8, 1), (-1, [0.0] * 8, 1)]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    exact = [(r.vec_id, r.embedding, r.label) for r in df.collect()]  # as single precision holds them
    got = compress(df.selectExpr("*", "1 AS code", "2 AS id"), carry=("label",), parts=4, rounds=3)
    want, books = plain(exact, 4, 16, 3, 4096)
    assert sorted((r.vec_id, r.code, r.error) for r in got.codes.collect()) == want
    assert got.codebooks.tolist() == books
    labels = {k: label for k, _, label in rows}
    assert all(r.label == labels[r.vec_id] for r in got.codes.collect())


def test_no_vectors_and_no_exact_distance(spark):
    empty = compress(spark.createDataFrame([(1, None, 2)], SCHEMA), carry=("label",))
    assert empty.codes.collect() == [] and empty.codes.columns == ["vec_id", "code", "error", "label"] and empty.codebooks.size == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame([(1, [1e30] * 8, 2)], SCHEMA))
