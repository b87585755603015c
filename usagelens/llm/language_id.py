"""Language of every word and text, by a linear-chain conditional random field.

A word's features are its beginning and end (affixes), the byte n-grams inside it and the
word itself (the lexicon); each has a learned weight for each language.  Learned transitions
tell how readily a text switches language, so a word that could belong to several languages
follows its neighbours.  Forward-backward gives each word's probabilities; a text's language
is the one with the largest share of its words.

The model is fitted on a bounded sample of labelled texts: at most ``SAMPLE`` texts for each
language, chosen by a hash of the text.  Training sequences string together stretches of
different texts, which is what code-switched text looks like.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import Rolling, mix, slices

SAMPLE = 128
TABLE_BITS = 16
GRAM, AFFIXES = 3, (1, 2, 3, 4)
UNKNOWN = "und"
BLOCK = 64
SCALED = 8

# letters of ASCII and all bytes of longer characters make up words
_INSIDE = np.zeros(256, bool)
_INSIDE[[*b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(0x80, 0x100)]] = True
_BYTES = Rolling(0x9E3779B97F4A7C15)


class Features:
    """Places in the weight table for the words of a text column."""

    def __init__(self, texts: pa.Array) -> None:
        texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
        rows, n = offsets - offsets[0], len(data)
        inside = np.concatenate(([False], _INSIDE[data], [False]))
        edge = np.zeros(n + 1, bool)
        edge[rows] = True
        start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
        stop = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
        self.rows = np.searchsorted(start, rows)
        size = stop - start
        prefix = _BYTES.prefix(data.astype(np.uint64) + np.uint64(1))

        def slot(hashes: np.ndarray, kind: int) -> np.ndarray:
            return (mix(hashes + np.uint64(kind)) >> np.uint64(64 - TABLE_BITS)).astype(np.int32)

        #: One row of places for each kind of feature that every word has.
        self.fixed = [slot(_BYTES.run(prefix, start, stop), 0)]
        for k in AFFIXES:
            self.fixed.append(slot(_BYTES.run(prefix, start, np.minimum(start + k, stop)), 2 * k))
            self.fixed.append(slot(_BYTES.run(prefix, np.maximum(stop - k, start), stop), 2 * k + 1))
        #: Places of the n-grams, and how many each word has.
        self.gram_counts = np.maximum(size - GRAM + 1, 0)
        at = np.arange(self.gram_counts.sum()) - np.repeat(np.cumsum(self.gram_counts) - self.gram_counts, self.gram_counts)
        at += np.repeat(start, self.gram_counts)
        self.grams = slot(_BYTES.run(prefix, at, at + GRAM), 99)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """The sum of the weights of each word's features, by language."""
        out = np.zeros((len(self.gram_counts), weights.shape[1]), np.float32)
        for places in self.fixed:
            out += weights[places]
        has = self.gram_counts > 0
        if has.any():
            first = (np.cumsum(self.gram_counts) - self.gram_counts)[has]
            out[has] += np.add.reduceat(weights[self.grams], first, axis=0)
        return out


def _walk(x: np.ndarray, live: np.ndarray, opens: np.ndarray, move: np.ndarray, come: np.ndarray, leave: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward and backward weights in blocks ``(block, word, language)``.

    ``live`` marks real words, ``opens`` blocks that begin a text; ``come`` and ``leave`` are
    the weights that reach a block from before and after.
    """
    # only proportions matter, so the weights are scaled now and then to keep clear of underflow
    ahead, back = np.empty_like(x), np.empty_like(x)
    for t in range(x.shape[1]):
        come = (np.where(opens[:, None], come, come @ move) if t == 0 else come @ move) * x[:, t]
        if t % SCALED == 0:
            come /= come.sum(1, keepdims=True)
        ahead[:, t] = come
    for t in range(x.shape[1] - 1, -1, -1):
        back[:, t] = leave
        leave = np.where(live[:, t, None], (x[:, t] * leave) @ move.T, leave)
        if t % SCALED == 0:
            leave /= leave.sum(1, keepdims=True)
    return ahead, back


def posteriors(scores: np.ndarray, rows: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Each word's probability of each language, given its whole text.

    ``rows`` holds the first word of every text and the end.  Texts are cut into blocks that
    are all worked on at once; what passes between the blocks of a text is worked out first,
    so the result is that of one walk over the text.
    """
    n_words, n = scores.shape
    if not n_words:
        return scores.astype(float)
    x = np.exp(scores - scores.max(1, keepdims=True)).astype(float) + 1e-12
    move = np.exp(transitions)
    count = np.diff(rows)
    blocks = -(-count // BLOCK)
    nth = np.arange(blocks.sum()) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = np.repeat(rows[:-1], blocks) + nth * BLOCK
    left = np.repeat(rows[1:], blocks) - start
    at = start[:, None] + np.arange(BLOCK)
    live = np.arange(BLOCK) < left[:, None]
    x = x[np.minimum(at, n_words - 1)]
    opens = nth == 0
    through = np.broadcast_to(np.eye(n), (len(start), n, n)).copy()
    longest = int(blocks.max())
    if longest > 1:
        for t in range(BLOCK):
            moved = (through.reshape(-1, n) @ move).reshape(through.shape)
            if t == 0:
                moved[opens] = through[opens]
            through = np.where(live[:, t, None, None], moved * x[:, t, None, :], through)
            if t % SCALED == 0:
                through /= through.sum((1, 2), keepdims=True)
    come, leave = np.full((len(start), n), 1 / n), np.full((len(start), n), 1 / n)
    first, texts = np.cumsum(blocks) - blocks, np.argsort(-blocks, kind="stable")
    open_texts = np.searchsorted(-blocks[texts], -np.arange(longest), side="left")  # texts with more than k blocks
    for k in range(1, longest):
        b = first[texts[: open_texts[k]]] + k
        step = np.einsum("bi,bij->bj", come[b - 1], through[b - 1])
        come[b] = step / step.sum(1, keepdims=True)
    for k in range(longest - 1, 0, -1):
        b = first[texts[: open_texts[k]]] + k
        step = np.einsum("bij,bj->bi", through[b], leave[b])
        leave[b - 1] = step / step.sum(1, keepdims=True)
    ahead, back = _walk(x, live, opens, move, come, leave)
    both = (ahead * back)[live]
    return both / both.sum(1, keepdims=True)


@dataclass
class Model:
    """Languages, feature weights and the scores of passing from one language to another."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities by word, and where each text's words begin."""
        found = Features(texts)
        return posteriors(found.scores(self.weights), found.rows, self.transitions), found.rows


def train(texts: list[str], labels: list[str], length: int = 48, batch: int = 128, epochs: int = 4, rate: float = 0.3, seed: int = 0) -> Model:
    """Fit the field by stochastic gradient steps on the likelihood of labelled sequences."""
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    n, size = len(languages), 1 << TABLE_BITS
    found = Features(pa.array(texts, pa.string()))
    label = np.repeat([languages.index(x) for x in labels], np.diff(found.rows))
    # stretches of 4 to 24 words, in random order, make up code-switched sequences
    cuts = np.unique(np.concatenate((found.rows, np.cumsum(rng.integers(4, 25, len(label) // 4 + 1)))))
    cuts = cuts[cuts <= len(label)]
    gram_start = np.cumsum(found.gram_counts) - found.gram_counts
    weights, grown = np.zeros((size, n)), np.full((size, n), 1e-6)
    transitions, grown_t = np.zeros((n, n)), np.full((n, n), 1e-6)
    for _ in range(epochs):
        pieces = [np.arange(a, b) for a, b in zip(cuts, cuts[1:])]
        order = np.concatenate([pieces[i] for i in rng.permutation(len(pieces))]) if pieces else np.empty(0, int)
        order = np.resize(order, -(-len(order) // length) * length).reshape(-1, length)
        for start in range(0, len(order), batch):
            words = order[start : start + batch].ravel()
            counts = found.gram_counts[words]
            at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(gram_start[words], counts)
            grams, owner = found.grams[at], np.repeat(np.arange(len(words)), counts)
            scores = sum(weights[f[words]] for f in found.fixed)
            scores = scores + np.stack([np.bincount(owner, weights[grams, k], len(words)) for k in range(n)], 1)
            x = np.exp(scores - scores.max(1, keepdims=True)).reshape(-1, length, n) + 1e-12
            m = len(x)
            move, even, true = np.exp(transitions), np.full((m, n), 1 / n), label[words]
            ahead, back = _walk(x, np.ones((m, length), bool), np.ones(m, bool), move, even, even)
            post = (ahead * back).reshape(-1, n)
            post /= post.sum(1, keepdims=True)
            pair = ahead[:, :-1, :, None] * move * (x * back)[:, 1:, None, :]
            pair /= pair.sum((2, 3), keepdims=True)
            miss = np.eye(n)[true] - post
            seen = true.reshape(-1, length)
            step_t = np.bincount((seen[:, :-1] * n + seen[:, 1:]).ravel(), minlength=n * n).reshape(n, n) - pair.sum((0, 1))
            step = np.stack([sum(np.bincount(f[words], miss[:, k], size) for f in found.fixed) + np.bincount(grams, miss[owner, k], size) for k in range(n)], 1)
            grown += step**2
            grown_t += step_t**2
            weights += rate * step / np.sqrt(grown)
            transitions += rate * step_t / np.sqrt(grown_t)
    return Model(languages, weights.astype(np.float32), transitions)


def labelled_sample(labelled: DataFrame, limit: int = SAMPLE, text_col: str = "text", lang_col: str = "lang") -> list:
    """At most ``limit`` texts of each language, whole, picked by a hash of the text."""
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    marked = known.withColumn("mark", F.xxhash64("text"))
    picks = marked.groupBy("lang", F.pmod("mark", F.lit(limit))).agg(F.min("mark").alias("mark")).select("lang", "mark")
    # at most ``limit`` marks for each language
    return marked.join(F.broadcast(picks), ["lang", "mark"]).dropDuplicates(["lang", "mark"]).select("text", "lang").orderBy("lang", "mark").collect()


def fit(labelled: DataFrame, limit: int = SAMPLE, text_col: str = "text", lang_col: str = "lang") -> Model | None:
    """A model of the languages in ``lang_col``; None if no text has a label."""
    rows = labelled_sample(labelled, limit, text_col, lang_col)
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def text_languages(docs: DataFrame, model: Model | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added, replacing columns of those names.

    ``score`` is the mean probability of the predicted language over the text's words.  A
    null text, one without letters, and any text when there is no model get ``und`` and 0.
    """
    given = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: the weight table has a fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches, text_col):
            texts = batch.column(text_col)
            lang, score = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if model:
                post, rows = model.words(texts)
                total = np.add.reduceat(np.vstack((post, np.zeros((1, post.shape[1])))), rows[:-1], axis=0)
                some = (np.diff(rows) > 0) & pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
                best = total.argmax(1)
                score = np.where(some, np.minimum(total.max(1) / np.maximum(np.diff(rows), 1), 1), 0)
                lang = [model.languages[b] if s else UNKNOWN for b, s in zip(best, some)]
            columns = [batch.column(c) for c in given]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lang, pa.string()), pa.array(score)], [*given, "lang_pred", "score"])

    schema = docs.select(*given).schema
    return docs.select(*given).mapInArrow(run, schema.add("lang_pred", "string").add("score", "double"))
