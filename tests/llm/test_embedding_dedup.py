import math

import numpy as np

from usagelens.llm import embedding_dedup as dedup


def made_up(seed=0):
    """Made-up vectors: noise, pairs close to the threshold on both sides, and one dense group."""
    rng = np.random.default_rng(seed)
    base = rng.standard_normal((300, 16))
    near = base[:200] + rng.standard_normal((200, 16)) * rng.uniform(0.1, 0.6, (200, 1))
    dense = base[0] + rng.standard_normal((120, 16)) * 0.05
    return np.vstack([base, near, dense, base[:5]]).astype(np.float32)


def by_hand(rows, cosine):
    good = [(i, lab, np.array(v, float)) for i, lab, v in rows if lab is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    links = {i: set() for i, _, _ in rows}
    for i, a, x in good:
        for j, b, y in good:
            if i < j and a == b and x @ y / math.sqrt(x @ x) / math.sqrt(y @ y) >= cosine:
                links[i].add(j), links[j].add(i)
    root = {i: i for i in links}
    while True:
        new = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
        if new == root:
            return {i: (len(links[i]), root[i], root[i] == i) for i in links}
        root = new


def test_same_links_as_brute_force(spark, monkeypatch):
    rows = [(i, i % 2 if i < 500 else 0, v.tolist()) for i, v in enumerate(made_up())]
    rows += [(900, 1, None), (901, 1, [0.0] * 16), (902, 1, [float("nan")] * 16), (903, None, rows[0][2]), (904, 0, [1.0, None] * 8), (905, 0, [float("inf")] * 16), (906, 0, [])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "1 AS row", "2 AS filter").repartition(4)
    want = by_hand(rows, 0.93)
    for block in (dedup.BLOCK, 40):  # the second splits the dense group
        monkeypatch.setattr(dedup, "BLOCK", block)
        got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in dedup.near_duplicate_vectors(df).collect()}
        assert got == want
    assert dedup.near_duplicate_vectors(df.limit(0)).collect() == []


def test_filters_find_vectors_just_similar_enough():
    rng = np.random.default_rng(3)
    for rows in (5_000, 3_000_000):
        caps = dedup.Caps(rows, 64)
        x = rng.standard_normal((2000, 64))
        y = rng.standard_normal((2000, 64))
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        y -= (x * y).sum(1, keepdims=True) * x
        y = 0.93 * x + math.sqrt(1 - 0.93**2) * y / np.linalg.norm(y, axis=1, keepdims=True)
        one, two = ({*zip(*map(np.ndarray.tolist, caps.passed(v)))} for v in (x, y))
        assert len({row for row, _ in one & two}) >= 1990
