import random
import re
from collections import Counter

from usagelens.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(rows, window):
    words = [WORD.findall(text or "") for _, text in rows]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (key, _), w in zip(rows, words):
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((key, " ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone)))
    return Counter(out)


def check(spark, rows, window):
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n", F_lit()).repartition(5)
    got = Counter(map(tuple, remove_repeated_passages(df, window).collect()))
    assert got == by_hand(rows, window)


def F_lit():
    from pyspark.sql import functions as F

    return F.lit("a column the operator does not read")


def made_up(seed):
    """Made-up texts: random words with planted passages, copies, odd spaces and odd rows."""
    rng = random.Random(seed)
    word = lambda: rng.choice("ab") * rng.randint(1, 3) + rng.choice(["", "é", " x", "中"])
    passage = [word() for _ in range(60)]
    rows = []
    for i in range(60):
        text = [word() for _ in range(rng.randint(0, 120))]
        if i % 3 == 0:
            at = rng.randint(0, len(text))
            text[at:at] = passage[rng.randint(0, 20) : rng.randint(30, 60)]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    rows += [(100, None), (101, ""), (102, " \n"), (103, "a " * 500), (104, rows[4][1]), (104, rows[4][1]), (None, rows[3][1]), (105, rows[3][1] + " end")]
    return rows


def test_matches_brute_force(spark):
    for window in (8, 35):
        check(spark, made_up(window), window)


def test_empty_table_and_lone_text(spark):
    check(spark, [], 35)
    check(spark, [(1, "one two three")], 35)
