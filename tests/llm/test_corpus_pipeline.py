import random

import corpus_pipeline


def test_a_text_in_four_known_languages_stays(spark):
    """Made-up languages of three syllables each, and a text with as many words of each."""
    rng = random.Random(2)
    parts = {"aa": ["ba", "ko", "ri"], "bb": ["sch", "ung", "ter"], "cc": ["eux", "oi", "que"], "dd": ["zzy", "wyx", "pfl"]}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 60), lang) for i, lang in enumerate([*parts] * 12)]
    rows += [(100, " ".join(text(lang, 30) for lang in parts), None), (101, "12 --", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect()} == {*range(48), 100}


def test_repeated_rows_and_rows_without_id_pass_all_stages(spark, tmp_path):
    """Made-up documents: one whole row is there three times, and two have no id."""
    rng = random.Random(3)
    text = lambda: " ".join("".join(rng.choices(["ba", "ko", "ri", "tu"], k=4)) for _ in range(80))
    rows = [(i, text(), "xx", "s", 1) for i in range(12)]
    rows += [rows[5], rows[5], (None, text(), "xx", "s", 1), (None, text(), "xx", "s", 1), (None, rows[7][1], "xx", "s", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
    key = lambda row: (row[0] is None, row[0] or 0, row[1])
    assert sorted(((r.doc_id, r.text) for r in docs.collect()), key=key) == sorted((r[:2] for r in rows[:12] + rows[14:16]), key=key)
    packed = [r.doc_id for r in corpus_pipeline.training_sequences(spark, docs, str(tmp_path)).collect()]
    assert {*packed} == {*range(12), None}


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    """Made-up documents: two languages, copies, a shared passage, and texts without words."""
    rng = random.Random(1)
    text = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    parts = {"xx": ["ba", "ko", "ri"], "yy": ["sch", "ung", "ter"]}
    passage = text(parts["xx"], 60)
    rows = [(i, text(parts[lang], 80), lang, "s", 1) for i, lang in enumerate(["xx", "yy"] * 20)]
    rows += [(50, rows[3][1], "yy", "s", 1), (51, None, "xx", "s", 0), (52, "12 --", None, "s", 5), (53, passage, "xx", "s", 1), (54, rows[0][1] + "  " + passage, None, None, None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    left = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        docs = after.checkpoint()
        left.append({r.doc_id: r.text for r in docs.collect()})
    assert left[0].keys() == {*range(40), 50, 53, 54}
    assert left[1].keys() == {*range(40), 53, 54}
    # the first document and the passage also stand in document 54
    assert left[2] == {i: t for i, t, *_ in rows[1:40]}
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == set(range(1, 40))
