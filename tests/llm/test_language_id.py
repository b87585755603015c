import random

import numpy as np
import pyarrow as pa
import pytest

from usagelens.llm import language_id as lid

#: Made-up languages: syllables of which some are shared.
SYLLABLES = {"aa": ["ba", "ko", "ri", "tu", "en"], "bb": ["sch", "ung", "en", "ter", "ko"], "cc": ["éa", "ou", "ri", "ñe", "tion"]}


def text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def model():
    rng = random.Random(0)
    pairs = [(text(rng, lang, 150), lang) for lang in SYLLABLES for _ in range(20)]
    return lid.train([p[0] for p in pairs], [p[1] for p in pairs])


def test_forward_backward_matches_one_walk_over_each_text():
    rng = np.random.default_rng(1)
    counts = np.array([0, 1, 63, 64, 65, 300, 0, 5, 1000])
    rows = np.append(0, np.cumsum(counts))
    scores, move = rng.normal(0, 3, (rows[-1], 3)), rng.normal(0, 1, (3, 3))
    got = lid.posteriors(scores, rows, move)
    for lo, hi in zip(rows, rows[1:]):
        e, a = np.exp(scores[lo:hi]), np.exp(move)
        ahead, back = [], []
        for x in e:
            v = x if not ahead else (ahead[-1] @ a) * x
            ahead.append(v / v.sum())
        for x in [None, *e[:0:-1]]:
            v = np.ones(3) if x is None else a @ (x * back[-1])
            back.append(v / v.sum())
        if hi > lo:
            want = np.array(ahead) * np.array(back[::-1])
            assert np.allclose(got[lo:hi], want / want.sum(1, keepdims=True), atol=1e-6)


def test_words_of_code_switched_text(model):
    rng = random.Random(9)
    parts = [(lang, text(rng, lang, 12)) for lang in ("aa", "bb", "aa", "cc", "bb") * 20]
    post, _ = model.words(pa.array([" ".join(p for _, p in parts)]))
    want = np.repeat([model.languages.index(lang) for lang, _ in parts], 12)
    assert (post.argmax(1) == want).mean() > 0.9


def test_texts(spark, model):
    rng = random.Random(4)
    rows = [(i, text(rng, lang, rng.randint(4, 400)), lang) for i, lang in enumerate(list(SYLLABLES) * 30)]
    odd = [(900, None, "aa"), (901, "", None), (902, "123 --", "bb"), (903, "中" * 5, None), (None, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "doc_id long, text string, score string").repartition(3)
    got = {r.doc_id: r for r in lid.text_languages(df, model).collect()}
    assert len(got) == len(rows) + len(odd)
    assert sum(got[i].lang_pred == lang for i, _, lang in rows) >= 0.97 * len(rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    assert got[903].lang_pred in SYLLABLES and all(0 <= r.score <= 1 for r in got.values())


def test_fit_takes_labelled_rows_only(spark):
    rng = random.Random(6)
    rows = [(text(rng, lang, 60), lang) for lang in SYLLABLES for _ in range(30)] * 2 + [("ba ko", None), (None, "aa")]
    df = spark.createDataFrame(rows, "text string, lang string")
    assert len(lid.labelled_sample(df, 8)) <= 8 * 3
    assert lid.fit(df, 16).languages == ["aa", "bb", "cc"]
    assert lid.fit(df.where("lang IS NULL")) is None
    assert lid.text_languages(df.limit(1), None).first().lang_pred == "und"
    assert lid.text_languages(df.limit(0), None).collect() == []
