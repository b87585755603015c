import random
import re

import xxhash

from usagelens.llm import simhash


def by_hand(text, k=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i : i + k]) for i in range(len(words) - k + 1)] or [" ".join(words)]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups(items, linked):
    """Smallest id reachable, by comparing all pairs."""
    root = {i: i for i, _ in items}
    changed = True
    while changed:
        changed = False
        for i, x in items:
            for j, y in items:
                if root[j] < root[i] and linked(x, y):
                    root[i], changed = root[j], True
    return root


def test_documents(spark):
    rng = random.Random(5)
    rows = []
    for i in range(0, 90, 3):
        words = [rng.choice("abcdefgh") + str(rng.randint(0, 99)) for _ in range(rng.randint(1, 300))]
        rows += [(i, " ".join(words)), (i + 1, "  ".join([*words, "É"]).upper()), (i + 2, "\n".join(words))]
    rows += [(200, None), (201, ""), (202, "\t"), (203, "one"), (204, "ONE")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS component_id")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_texts(df).collect()}
    marks = [(i, by_hand(t)) for i, t in rows]
    root = groups(marks, lambda x, y: (x ^ y).bit_count() <= 2)
    assert got == {i: (f"{m:016x}", root[i]) for i, m in marks}


def test_links_join_crowded_and_sparse_fingerprints(spark):
    rng = random.Random(3)
    for max_bits in (1, 2, 3):
        marks = {rng.getrandbits(64) for _ in range(40)}
        for center in list(marks)[:4]:  # chains of small steps
            for _ in range(40):
                center ^= sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))
                marks.add(center)
        center = rng.getrandbits(64)
        marks |= {center ^ (1 << rng.randint(0, 20)) ^ (1 << rng.randint(0, 20)) ^ (1 << rng.randint(0, 20)) for _ in range(150)}  # crowded
        signed = [simhash._signed(m) for m in marks]
        found = simhash.connected_components(simhash.links(spark.createDataFrame([(m,) for m in signed], "fingerprint long"), max_bits))
        got = {r.node: r.component for r in found.collect()}
        root = groups([(m, m) for m in signed], lambda x, y: ((x ^ y) & (1 << 64) - 1).bit_count() <= max_bits)
        assert {m: got.get(m, m) for m in signed} == root


def test_empty(spark):
    assert simhash.near_duplicate_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []
