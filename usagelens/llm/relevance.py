"""How much a text reads like a target collection, by cross-entropy difference.

Two bigram models are counted, one on the target texts and one on the whole corpus, with the
same smoothing, so their losses on a text compare word by word.  A text's score is the mean over
its words of the target model's loss less the background model's: the lower, the more the text is
like the target.

Every word and every pair of neighbouring words has counts of its own, however many there are:

1. The most common words and pairs are picked on a sample, and counted exactly in all texts.
   There are at most ``COMMON`` of them, so their counts go to every task.
2. Slices of texts deal out their other words to buckets, each with the word before it.  All
   occurrences of a word meet in one bucket, where both models' counts are complete; a common
   word's are spread by pair, as its own count is known.  Buckets stay of one size: there are
   more of them for more text.
3. Each bucket returns the losses to the slices, summed by text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.llm.words import Words, mix, slices

#: Words that a language is taken to have, for smoothing only.
VOCABULARY = 1 << 18
#: Weight of the single-word model within the bigram model, as a number of occurrences.
PRIOR = 4.0
#: Occurrences that every word has beforehand, so that no loss is infinite.
UNSEEN = 1e-3

COMMON = 4096
#: One text in so many is looked at to find the common words and pairs.
SAMPLED = 64
BUCKET_WORDS, MIN_BUCKETS = 1 << 21, 64
SLICE_BYTES = 1 << 22
#: What is counted apart: columns that mark a text as one of the target, and as one of the corpus.
MODELS = ("in_target", "in_corpus")
#: The upper bits of a hash tell a word's pairs apart within a bucket.
_PAIR_BITS = np.uint64(40)
_PAIR = np.uint64((1 << 40) - 1)
#: A dealt word: the 40 bits of its pair in two parts, its number in two halves (the upper one is nearly always
#: zero and compresses away), and the 64-bit hashes that numbers from ``COMMON`` on stand for.
_DEALT = {"pairs": np.uint32, "pairs_upper": np.uint8, "lower": np.uint16, "upper": np.uint16, "words": np.uint64}


def _items(texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    """The words, a hash of each with the one before it, and whether it is the first of its text."""
    words = Words(pc.utf8_lower(pc.fill_null(texts, "")))
    opening = np.zeros(len(words.hashes), bool)
    opening[words.rows[:-1][words.counts > 0]] = True
    before = np.where(opening, np.uint64(0), np.roll(words.hashes, 1))
    return words, mix(words.hashes * np.uint64(0x9E3779B97F4A7C15) ^ before), opening


def _flags(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch.column(name).to_numpy(zero_copy_only=False)


def _find(known: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value among sorted ``known`` ones, and whether it is there."""
    if not len(known):
        return np.zeros(len(x), np.int64), np.zeros(len(x), bool)
    at = np.minimum(np.searchsorted(known, x), len(known) - 1)
    return at, known[at] == x


def _distinct(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted different values, and how often each occurs."""
    x = np.sort(x)
    heads = np.flatnonzero(np.concatenate((np.ones(min(len(x), 1), bool), x[1:] != x[:-1])))
    return x[heads], np.diff(np.append(heads, len(x)))


def common_items(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the most common words and pairs of a sample, sorted; any choice gives the same losses."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, pairs, _ = _items(batch.column("text"))
            for is_pair, x in ((False, words.hashes), (True, pairs)):
                items, n = _distinct(x)
                often = n * COMMON >= len(x)
                yield pa.RecordBatch.from_arrays([pa.array(items[often].view(np.int64)), pa.array(np.full(often.sum(), is_pair)), pa.array(n[often])], ["item", "is_pair", "n"])

    sample = texts.select("text").where(F.pmod(F.xxhash64("text"), F.lit(SAMPLED)) == 0)
    top = sample.mapInArrow(count, "item long, is_pair boolean, n long").groupBy("item", "is_pair").agg(F.sum("n").alias("n"))
    rows = top.orderBy(F.desc("n"), "is_pair", "item").limit(COMMON).collect()
    words, pairs = (np.sort(np.array([r.item for r in rows if r.is_pair == kind], np.int64).view(np.uint64)) for kind in (False, True))
    return words, pairs


@dataclass
class Counts:
    """Occurrences of all words together, of the common words and of the common pairs."""

    total: int
    words: np.ndarray
    pairs: np.ndarray

    def losses(self, single: np.ndarray, pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """What a word adds to its text's loss in nats, by itself and to the word after it."""
        share = (single + UNSEEN) / (self.total + UNSEEN * VOCABULARY)
        return -np.log(pair + PRIOR * share), np.log(single + PRIOR)


def count_common(texts: DataFrame, common: tuple[np.ndarray, np.ndarray]) -> list[Counts]:
    """Exact counts over all target texts, and over all texts of the corpus."""
    n_words, n_pairs = map(len, common)
    size = 1 + n_words + n_pairs

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((len(MODELS), size), np.int64)
        for batch in slices(batches):
            words, pairs, _ = _items(batch.column("text"))
            places = [_find(known, x) for known, x in zip(common, (words.hashes, pairs))]
            for total, model in zip(found, MODELS):
                member = np.repeat(_flags(batch, model), words.counts)
                total[0] += member.sum()
                for (at, there), start, n in zip(places, (1, 1 + n_words), (n_words, n_pairs)):
                    total[start : start + n] += np.bincount(at[there & member], minlength=n)
        place = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(found.ravel()[place])], ["place", "n"])

    found = np.zeros(len(MODELS) * size, np.int64)
    for row in texts.drop("id").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).collect():
        found[row.place] = row.n
    return [Counts(int(x[0]), x[1 : 1 + n_words], x[1 + n_words :]) for x in found.reshape(-1, size)]


def _blobs(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The bytes of ``values`` between neighbouring bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _dealt(table: pa.Table) -> np.ndarray:
    """A key for each dealt word with the one before it: the word's number, then the pair's bits.

    Numbers from ``COMMON`` on are made anew, so that a word has the same one in all slices.
    """
    blobs = {name: table.column(name).to_pylist() for name in _DEALT}
    pairs, pairs_upper, lower, upper, words = (np.frombuffer(b"".join(blobs[name]), kind) for name, kind in _DEALT.items())
    number = lower.astype(np.int64) | upper.astype(np.int64) << 16
    before = np.cumsum([0, *(len(x) // 8 for x in blobs["words"])])[:-1]
    rare = number >= COMMON
    rank = np.searchsorted(_distinct(words)[0], words)
    number[rare] = COMMON + rank[(number + np.repeat(before, [len(x) // 4 for x in blobs["pairs"]]))[rare] - COMMON]
    return number.astype(np.uint64) << _PAIR_BITS | pairs_upper.astype(np.uint64) << np.uint64(32) | pairs


def relevance(docs: DataFrame, target: DataFrame | Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text of ``docs`` by its likeness to the target texts.

    ``target`` is a boolean column of ``docs`` that marks them, so that each text is dealt once,
    or a table of texts from elsewhere.

    Returns one row for each input row: the id, ``n_words``, ``target_loss`` and
    ``background_loss`` (mean nats a word) and ``score``, their difference.  Texts without
    words have null losses and a null score.  If there are no target texts, their model knows no word and
    all words cost the same.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    marked = F.coalesce(target, F.lit(False)) if isinstance(target, Column) else F.lit(False)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), marked.alias("in_target"), F.lit(True).alias("in_corpus"))
    common = common_items(texts)
    if isinstance(target, DataFrame):
        texts = texts.union(target.select(F.lit(None).cast(kind), text_col, F.lit(True), F.lit(False)))
    models = count_common(texts, common)
    buckets = max(MIN_BUCKETS, -(-sum(m.total for m in models) // BUCKET_WORDS))
    shared = docs.sparkSession.sparkContext.broadcast((common, models))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common_words, common_pairs), models = shared.value
        for nth, batch in enumerate(slices(batches, limit=SLICE_BYTES)):
            number = TaskContext.get().partitionId() << 32 | nth
            words, pairs, opening = _items(batch.column("text"))
            n, closing = words.counts, np.zeros(len(pairs), bool)
            closing[words.rows[1:][n > 0] - 1] = True
            row = np.repeat(np.arange(len(n)), n)
            word, known = _find(common_words, words.hashes)
            pair, settled = _find(common_pairs, pairs)
            settled = known & (settled | opening)

            # the other words, by bucket; only buckets that get any
            bucket = np.where(known, pairs, words.hashes) % np.uint64(buckets)
            away = np.flatnonzero(~settled)
            away = away[np.argsort(bucket[away], kind="stable")]
            held, sizes = _distinct(bucket[away])
            bounds = np.cumsum([0, *sizes])
            # a first word follows none, which a pair of zero says
            follows = np.where(opening[away], np.uint64(0), pairs[away] >> np.uint64(24) | np.uint64(1))

            # a word's number is its place among the common ones, or after them among the bucket's words here
            rare_words, _ = _distinct(words.hashes[~known])
            home = np.searchsorted(held, rare_words % np.uint64(buckets))
            order = np.argsort(home, kind="stable")
            starts = np.searchsorted(home[order], np.arange(len(held) + 1))
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order)) - starts[home[order]]
            word_number, rare = word[away], ~known[away]
            word_number[rare] = COMMON + place[np.searchsorted(rare_words, words.hashes[away[rare]])]

            # runs of words of one text in one bucket: the text with its marks, and the run's length
            new = np.ones(len(away), bool)
            new[1:] = (np.diff(row[away]) != 0) | (bucket[away][1:] != bucket[away][:-1])
            heads = np.flatnonzero(new)
            stops = np.append(heads[1:], len(away))[: len(heads)]
            text = row[away[heads]]
            marks = closing[away[stops - 1]] + sum(_flags(batch, model)[text] * (2 << i) for i, model in enumerate(MODELS))
            runs = np.stack((text * 8 + marks, stops - heads), 1).astype(np.int32)

            dealt = {
                "pairs": (follows.astype(np.uint32), bounds),
                "pairs_upper": ((follows >> np.uint64(32)).astype(np.uint8), bounds),
                "lower": ((word_number & 0xFFFF).astype(np.uint16), bounds),
                "upper": ((word_number >> 16).astype(np.uint16), bounds),
                "words": (rare_words[order], starts),
                "runs": (runs.view(np.int64).ravel(), np.searchsorted(heads, bounds)),
            }
            nothing = [pa.nulls(len(held), pa.list_(batch.schema.field("id").type)), pa.nulls(len(held), pa.binary())]
            names = ["bucket", "slice", *dealt, "ids", "sums"]
            yield pa.RecordBatch.from_arrays([pa.array(held.astype(np.int64)), pa.array(np.full(len(held), number)), *(_blobs(*x) for x in dealt.values()), *nothing], names)

            here = np.flatnonzero(settled)
            sums = [n.astype(float), _flags(batch, "in_corpus").astype(float)]
            for model in models:
                both = np.zeros(len(here))
                if len(common_pairs):
                    both = np.where(opening[here], 0, model.pairs[pair[here]])
                own, after = model.losses(model.words[word[here]], both) if len(here) else (both, both)
                sums.append(np.bincount(row[here], own + after * ~closing[here], len(n)) + np.log(PRIOR) * (n > 0))
            ids = pa.ListArray.from_arrays(pa.array([0, len(n)], pa.int32()), batch.column("id"))
            none = pa.array([b""], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array([number % buckets]), pa.array([number]), *[none] * len(dealt), ids, pa.array([np.stack(sums).tobytes()])], names)

    def settle(table: pa.Table) -> pa.Table:
        _, models = shared.value
        keys = _dealt(table)
        known, _ = _distinct(keys)
        where = np.searchsorted(known, keys)
        word = (known >> _PAIR_BITS).astype(np.int64)
        is_common = word < COMMON
        new = np.ones(len(known), bool)
        new[1:] = word[1:] != word[:-1]
        heads, group = np.flatnonzero(new), np.cumsum(new) - 1
        runs = np.frombuffer(b"".join(table.column("runs").to_pylist()), np.int32).reshape(-1, 2)
        stops = np.cumsum(runs[:, 1], dtype=np.int64)
        sums = np.empty((len(runs), len(models)), np.float32)
        for i, model in enumerate(models if len(runs) else ()):
            member = np.repeat(runs[:, 0] >> 1 + i & 1 > 0, runs[:, 1])
            count = np.bincount(where[member], minlength=len(known))
            single = np.add.reduceat(count, heads)[group]
            single[is_common] = model.words[word[is_common]]
            own, after = model.losses(single, np.where(known & _PAIR, count, 0))
            total = np.add.reduceat((own + after)[where], stops - runs[:, 1])
            sums[:, i] = total - after[where[stops - 1]] * (runs[:, 0] & 1)
        edges = np.cumsum([0, *(len(x) // 8 for x in table.column("runs").to_pylist())])
        found = _blobs(sums.view(np.int64).ravel(), edges)
        home = pc.is_valid(table.column("ids"))
        return pa.table({"slice": table.column("slice"), "runs": table.column("runs"), "ids": table.column("ids"), "sums": pc.if_else(home, table.column("sums"), found)})

    def total(table: pa.Table) -> pa.Table:
        home = pc.is_valid(table.column("ids"))
        own, others = table.filter(home), table.filter(pc.invert(home))
        ids = own.column("ids").combine_chunks().flatten()
        n, wanted, *losses = np.frombuffer(own.column("sums")[0].as_py(), float).reshape(4, -1)
        text = np.frombuffer(b"".join(others.column("runs").to_pylist()), np.int32).reshape(-1, 2)[:, 0] >> 3
        parts = np.frombuffer(b"".join(others.column("sums").to_pylist()), np.float32).reshape(-1, 2)
        means = [np.where(n > 0, (x + np.bincount(text, parts[:, i], len(n))) / np.maximum(n, 1), np.nan) for i, x in enumerate(losses)]
        columns = [pa.array(x, from_pandas=True) for x in (*means, means[0] - means[1])]
        scored = pa.Table.from_arrays([ids, pa.array(n.astype(np.int64)), *columns], [id_col, "n_words", "target_loss", "background_loss", "score"])
        return scored.filter(pa.array(wanted > 0))

    columns = ", ".join(f"{name} binary" for name in _DEALT)
    dealt = texts.mapInArrow(deal, f"bucket long, slice long, {columns}, runs binary, ids array<{kind}>, sums binary")
    settled = dealt.groupBy("bucket").applyInArrow(settle, f"slice long, runs binary, ids array<{kind}>, sums binary")
    return settled.groupBy("slice").applyInArrow(total, f"`{id_col}` {kind}, n_words long, target_loss double, background_loss double, score double")
