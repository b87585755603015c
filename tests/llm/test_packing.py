import functools
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np

from usagelens.llm.packing import WordTokenizer, nnls, pack_documents, plan

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@functools.cache
def tokenizer():
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(PATH)
    t.encode_special_tokens = True
    return t


def whole(text):
    return tokenizer().encode(text, add_special_tokens=False).ids


def test_words_give_the_tokenizers_ids():
    rng = random.Random(1)
    letters = "abcXYZ019 \t\n'’,.;_-éÉèßİΣσςñ̃é \x1c 中文ａ½²😀<|endoftext|>"
    own = WordTokenizer(PATH)
    for text in ["It's we'LL don't", "<|endoftext|> x", "CAFÉ Ünï ÀÉ, naïve.", *("".join(rng.choices(letters, k=40)) for _ in range(400))]:
        assert np.frombuffer(own.encode(text.encode()), "<u4").tolist() == whole(text), text


def test_nnls_beats_nearby_points():
    rng = np.random.default_rng(0)
    a, b = rng.random((12, 30)), rng.random(12)
    x = nnls(a, b)
    best = np.linalg.norm(a @ x - b)
    assert x.min() >= 0
    for _ in range(300):
        assert np.linalg.norm(a @ np.maximum(0, x + rng.normal(0, 0.01, 30)) - b) >= best - 1e-9


def test_plan_places_everything_once_in_few_sequences():
    rng = np.random.default_rng(0)
    for lengths in (rng.lognormal(6, 1.3, 20_000), rng.integers(1, 4097, 3000), np.ones(9000), np.full(50, 1500), np.array([4096, 1])):
        lengths = np.clip(lengths, 1, 4096).astype(int)
        want, got, spans = Counter(lengths.tolist()), defaultdict(list), defaultdict(list)
        for length, first, n, each, sequence, at in plan(dict(want)):
            for r in range(n):
                got[length].append(first + r)
                spans[sequence + r // each].append((at + r % each * length, length))
        assert {k: sorted(v) for k, v in got.items()} == {k: list(range(n)) for k, n in want.items()}
        for parts in spans.values():
            at = 0
            for start, length in sorted(parts):
                assert start == at
                at += length
            assert at <= 4096
        assert len(spans) <= max(lengths.sum() / 4096 * 1.01 + 1, (lengths > 2048).sum() + 6, len(lengths) / (4096 // lengths.min()) + 1)


def test_documents(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choice(["alpha", "Beta,", "x1", "né"]) for _ in range(rng.randint(0, 90)))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, "word " * 400), (502, "word " * 400)]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS length", "2 AS part").repartition(4)
    got = pack_documents(df, PATH, size=128).collect()
    want = Counter()
    for key, text in rows:
        ids = [*whole(text or ""), 1]
        for piece, at in enumerate(range(0, len(ids), 128)):
            part = ids[at : at + 128]
            want[key, piece, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    spans = defaultdict(list)
    for r in got:
        spans[r.sequence_id].append((r.offset, r.length))
    for parts in spans.values():
        parts.sort()
        assert [p[0] for p in parts] == [sum(q[1] for q in parts[:i]) for i in range(len(parts))] and sum(p[1] for p in parts) <= 128
    assert pack_documents(df.limit(0), PATH).collect() == []
