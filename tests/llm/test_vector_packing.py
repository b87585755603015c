import os
import random
import zlib
from collections import defaultdict

import numpy as np

from usagelens.llm.packing import WordTokenizer
from usagelens.llm.vector_packing import Example, Limits, Packer, pack_examples

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(examples, pieces, limits):
    """Every token lies in one piece, and every sequence keeps its limits and needs no padding.

    ``examples`` has the ids and the prompt's length by key, ``pieces`` rows of key, start, length, loss,
    checksum, sequence and offset.
    """
    spans, sequences = defaultdict(list), defaultdict(list)
    for key, start, length, loss, crc, sequence, offset in pieces:
        ids, prompt = examples[key]
        assert length > 0 and crc == zlib.crc32(ids[4 * start : 4 * (start + length)])
        assert loss == sum(i >= prompt for i in range(start, start + length))
        spans[key].append((start, length))
        sequences[sequence].append((offset, length, loss))
    assert set(spans) == set(examples)
    for key, parts in [*spans.items(), *sequences.items()]:
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at
            at += length
        if key in examples and parts is spans[key]:
            assert at == len(examples[key][0]) // 4
    for parts in sequences.values():
        tokens = sum(p[1] for p in parts)
        assert tokens <= limits.tokens and len(parts) <= limits.segments and sum(p[2] for p in parts) <= limits.loss_tokens
        assert tokens == limits.tokens or tokens & (tokens - 1) == 0
    return sequences


def test_limits_hold_for_any_examples():
    rng = random.Random(4)
    for limits in (Limits(64, 4, 64), Limits(64, 64, 20), Limits(50, 3, 7), Limits(1, 1, 1), Limits(4096, 1, 4096)):
        examples = {}
        for key in range(300):
            n = rng.choice([1, 2, rng.randint(1, 60), rng.randint(1, 300)])
            examples[f"e{key}"] = (np.arange(n, dtype="<u4").tobytes(), rng.randint(0, n - 1))
        packer, pieces, sequence = Packer(limits), [], 0
        for key, (ids, prompt) in examples.items():
            packer.add(Example(key, ids, prompt))
            while packer.tokens > 3000 or (key == "e299" and packer.examples):
                offset = 0
                for example, start, stop in packer.sequence():
                    crc = zlib.crc32(example.ids[4 * start : 4 * stop])
                    pieces.append((example.key, start, stop - start, max(0, stop - max(start, example.prompt)), crc, sequence, offset))
                    offset += stop - start
                sequence += 1
        assert packer.tokens == 0
        check(examples, pieces, limits)


def test_few_examples_are_cut():
    rng = np.random.default_rng(5)
    packer, cut = Packer(Limits(4096, 256, 2048)), 0
    lengths = np.clip(rng.lognormal(5, 1, 900), 2, 4000).astype(int)
    for key, n in enumerate(lengths.tolist()):
        packer.add(Example(key, bytes(4 * n), n // 2))
    while packer.examples:
        cut += sum(start > 0 for _, start, _ in packer.sequence())
    assert cut <= 2 * lengths.sum() / 4096


def test_prompts_and_odd_rows(spark):
    rng = random.Random(2)
    words = ["alpha", "Beta,", "x1", "né"]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(0, 90))), " ".join(rng.choices(words, k=rng.randint(0, 40)))) for i in range(200)]
    rows += [(500, None, None), (501, "", "only a prompt"), (None, "no id", None), (502, "word " * 9000, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, prompt string").selectExpr("*", "1 AS start", "2 AS id").repartition(3)
    limits = Limits(128, 5, 100)
    got = pack_examples(df, PATH, limits, prompt_col="prompt").collect()
    own = WordTokenizer(PATH)
    examples = {}
    for key, text, prompt in rows:
        before = own.encode((prompt or "").encode())
        examples[key] = (before + own.encode((text or "").encode()) + np.array([2], "<u4").tobytes(), len(before) // 4)
    check(examples, [(r.doc_id, r.start, r.length, r.loss_tokens, r.ids_crc32, r.sequence_id, r.offset) for r in got], limits)
    assert all(r.doc_tokens == len(examples[r.doc_id][0]) // 4 for r in got)
    twice = pack_examples(df.union(df), PATH, limits)
    assert twice.selectExpr("sum(length)").first()[0] == 2 * pack_examples(df, PATH, limits).selectExpr("sum(length)").first()[0]
    assert pack_examples(df.limit(0), PATH).collect() == []
