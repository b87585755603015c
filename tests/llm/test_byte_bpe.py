import base64
import os
import random

import numpy as np
import tiktoken

from usagelens.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def library():
    with open(PATH, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def made_up():
    rng = random.Random(0)
    letters = "aaeeiothsrn  ABZ019,.'\n\té中😀 ́"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 300))) for _ in range(300)]
    return [*texts, "", "a" * 3000, "ab" * 5000, " " * 999 + "x", "we'll <|endoftext|> it's", "z", "the the the", "a  b   c \n d\n  e \n", " x", "x ", "a\n ", "a \x1c b"]


def test_same_ids_as_the_library_and_back():
    own, other = byte_bpe.BytePairEncoder(PATH), library()
    texts = made_up()
    for text, ids in zip(texts, own.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == other.encode_ordinary(text), text[:80]
        assert own.decode(ids) == text.encode()


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate(made_up())] + [(900, None), (901, "copy"), (901, "copy")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3).withColumn("ids", byte_bpe.encode("text", PATH)).withColumn("back", byte_bpe.decode("ids", PATH))
    got = df.collect()
    assert len(got) == len(rows) and all(bytes(r.back) == (r.text or "").encode() for r in got)
    assert df.limit(0).collect() == []
