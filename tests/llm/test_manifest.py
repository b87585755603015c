import hashlib
import random

import pytest

from usagelens.llm import manifest as M

SCHEMA = "doc_id long, lang string, n long, text string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes):
    """The last digest over ``nodes``, and every node's siblings on the way, in plain Python."""
    siblings, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 2, len(nodes))) for i in range(0, len(nodes), 2)]
        for run in runs:
            for i in run:
                for member in members[i]:
                    siblings[member] += [nodes[j] for j in run if j != i]
        members = [sum((members[i] for i in run), []) for run in runs]
        nodes = [sha(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    subroots, within = [], []
    for name in names:
        group = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subroot, siblings = climb([leaf(r) for r in group])
        subroots.append(subroot)
        within.append([(r, s) for r, s in zip(group, siblings)])
    root, above = climb(subroots)
    return sorted(
        (str(r[0]), leaf(r), subroot, root, "".join(own + higher))
        for group, subroot, higher in zip(within, subroots, above) for r, own in group
    )


@pytest.mark.parametrize("levels", [1, 3, 12])
def test_equals_plain_trees(spark, levels):
    rng = random.Random(levels)
    rows = [(i * 7 % 1000 - 20, rng.choice(["en", "en", "de", "ß", "Z", None]), rng.choice([None, 5]), rng.choice(["", "né", None, "x" * 300])) for i in range(70)]
    rows += [(None, "en", 1, "no id"), (2, "", None, None), (9_007_199_254_740_993, "only one", 1, "a"), (3, "en", 1, "b"), (3, "en", 1, "b"), (3, "en", 1, "a")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).selectExpr("*", "1 AS pos", "'x' AS node")
    got = M.manifest(df, ["doc_id", "lang", "n", "text"], levels=levels).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(c for c in r.proof if c not in "LR-")) for r in got) == expected(rows)
    assert all(r.verified for r in got)


def test_finds_what_was_changed(spark):
    df = spark.createDataFrame([(i, "en" if i % 3 else "fr", i, "text") for i in range(40)], SCHEMA)
    claimed = M.row_digest(["doc_id", "lang", M.F.expr("if(doc_id % 5 = 0, n + 1, n)"), "text"])
    got = M.manifest(df, ["doc_id", "lang", "n", "text"], claimed=claimed).collect()
    assert {r.doc_id for r in got if not r.verified} == set(range(0, 40, 5))
    assert all((r.folded_root == r.root) == r.verified and M.fold(r.leaf, r.proof) == r.root for r in got)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    (row,) = M.manifest(one, ["doc_id", "text"]).collect()
    assert row.leaf == row.subroot == row.root == sha("1:1-") and row.proof == "" and row.verified
    assert M.manifest(one.limit(0), ["doc_id", "text"]).collect() == []
