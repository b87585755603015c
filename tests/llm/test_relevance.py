import math
import random
from collections import Counter

from pyspark.sql import functions as F

from usagelens.llm import relevance as module
from usagelens.llm.relevance import PRIOR, UNSEEN, VOCABULARY, relevance


def by_hand(texts):
    """The same model with plain dictionaries."""
    words = [(t or "").lower().split() for t in texts]
    single = Counter(w for ws in words for w in ws)
    pairs = Counter((a, b) for ws in words for a, b in zip(ws, ws[1:]))
    total = sum(single.values()) + UNSEEN * VOCABULARY

    def loss(text):
        ws, out = text.lower().split(), 0
        for a, b in zip([None, *ws], ws):
            out -= math.log((pairs[a, b] + PRIOR * (single[b] + UNSEEN) / total) / (single[a] + PRIOR))
        return out / len(ws)

    return loss


def test_matches_plain_model_and_separates(spark):
    rng = random.Random(0)
    good = lambda: " ".join(rng.choice(["solid", "Proof", "lemma", "and thus", "we show"]) for _ in range(30))
    bad = lambda: " ".join(rng.choice(["buy", "now", "cheap", "and thus", "click here"]) for _ in range(30))
    rows = [(i, good() if i % 2 else bad()) for i in range(200)] + [(900, None), (901, ""), (902, " \n"), (1, "copy"), (None, "lemma")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS score", "1 AS n_words").repartition(3)
    target = df.where("doc_id % 2 = 1 AND doc_id < 100")
    got = relevance(df, target).collect()
    one, two = by_hand([t for i, t in rows if i and i % 2 and i < 100]), by_hand([t for _, t in rows])
    assert len(got) == len(rows)
    texts = dict(rows[:200])
    for r in got:
        if r.doc_id in range(2, 200):
            assert math.isclose(r.score, one(texts[r.doc_id]) - two(texts[r.doc_id]), abs_tol=1e-4)
            assert (r.score < 0) == (r.doc_id % 2 == 1)
    assert {r.doc_id for r in got if r.score is None} == {900, 901, 902}
    assert all(r.n_words == 0 for r in got if r.score is None)
    assert relevance(df.limit(0), target).collect() == [] and relevance(df, df.limit(0)).count() == len(rows)


def test_every_word_of_a_large_vocabulary_has_its_own_count(spark, monkeypatch):
    """Made-up texts with 400,000 different words, and some that are in every text."""
    rng = random.Random(1)
    rows = [(i, " ".join(f"w{i * 1000 + k} {rng.choice(['the', 'of the', 'and'])}" for k in range(1000))) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    one, two = by_hand([t for i, t in rows if i % 4 == 0]), by_hand([t for _, t in rows])
    for sampled in (1, 1 << 40):  # with common words and pairs, and without
        monkeypatch.setattr(module, "SAMPLED", sampled)
        got = relevance(df, df.where("doc_id % 4 = 0")).collect()
        assert len(got) == len(rows)
        for r in got:
            assert math.isclose(r.target_loss, one(rows[r.doc_id][1]), abs_tol=1e-4)
            assert math.isclose(r.background_loss, two(rows[r.doc_id][1]), abs_tol=1e-4)


def test_marked_texts_are_a_target_like_a_table_of_them(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(40))), [True, False, None][i % 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean").repartition(3)
    marked, apart = (sorted(relevance(df, target).collect()) for target in (F.col("good"), df.where("good")))
    assert len(marked) == len(apart) == len(rows)
    one, two = by_hand([t for _, t, good in rows if good]), by_hand([t for _, t, _ in rows])
    for a, b in zip(marked, apart):
        text = rows[a.doc_id][1]
        assert a.doc_id == b.doc_id and a.n_words == b.n_words == len(text.split())
        if a.n_words:
            assert math.isclose(a.target_loss, one(text), abs_tol=1e-4) and math.isclose(b.target_loss, one(text), abs_tol=1e-4)
            assert math.isclose(a.background_loss, two(text), abs_tol=1e-4) and math.isclose(b.background_loss, two(text), abs_tol=1e-4)
