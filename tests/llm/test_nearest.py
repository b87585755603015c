import numpy as np

from usagelens.llm import nearest
from usagelens.llm.nearest import balanced_parts, fit, nearest_vectors, _neighbours


def made_up(n, seed=0):
    """Made-up vectors around a few centres, with some repeated."""
    rng = np.random.default_rng(seed)
    x = rng.standard_normal((40, 12))[rng.integers(0, 40, n)] + 0.4 * rng.standard_normal((n, 12))
    x[-20:] = x[:20]
    return x.astype(np.float32)


def by_hand(rows, asked, k=5):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], np.float64)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    out = {}
    for q in asked:
        score = np.round(x @ x[np.flatnonzero(ids == q)[0]], 12)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out[q] = [(int(ids[i]), float(score[i])) for i in order]
    return out


def test_parts_are_equal_and_keep_neighbours_together():
    x = made_up(2000).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = _neighbours(x, x, 10, True)
    label = balanced_parts(graph, x, 8)
    assert np.bincount(label).tolist() == [250] * 8
    assert (label[graph] == label[:, None]).mean() > 0.6
    assert fit(x)[1] < 16


def test_recall_and_order(spark):
    rows = [(i, v.tolist()) for i, v in enumerate(made_up(3000))]
    odd = [(9000, None), (9050, [0.0] * 12), (9100, [float("nan")] * 12), (9150, [1.0]), (9200, [None] * 12)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 AS part", "2 AS id").repartition(4)
    got = {}
    for r in nearest_vectors(df, df.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, round(r.score, 12)))
    want = by_hand(rows, range(0, 3000, 50))
    assert got.keys() == want.keys() and all(len(v) == 5 for v in got.values())
    assert np.mean([len({*got[q]} & {*want[q]}) / 5 for q in want]) >= 0.9


def test_copies_do_not_decide_how_many_parts_are_searched(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(nearest, "fit", lambda unit: seen.append(unit) or fit(unit))
    x = made_up(1000)[:900]
    rows = [(i, v.tolist()) for i, v in enumerate([*x, *[x[0]] * 500])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    assert nearest_vectors(df, df.where("vec_id = 1")).count() == 5
    assert len(seen[0]) == len(np.unique(seen[0], axis=0)) == 900


def test_small_tables(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    got = [tuple(r) for r in nearest_vectors(df, df.where("vec_id = 0")).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 1.0), (0, 2, 3, 1.0), (0, 3, 2, 0.0)]
    assert nearest_vectors(df.limit(0), df).collect() == []
