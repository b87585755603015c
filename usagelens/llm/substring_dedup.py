"""Remove passages that repeat anywhere in a corpus.

A window is ``window`` consecutive words of one text.  Every word covered by a window that
also starts elsewhere, in any text, is removed.

1. *Sketch.* Each window is represented by its anchor, the smallest hash among its runs of
   ``ANCHOR_WORDS`` words.  Equal windows have equal anchors at different places, so the
   count of an anchor's places is never below the window's count.  Tasks count anchors in
   the cells of a count-min sketch with two rows; Spark adds the partial sketches up.
2. *Exact pass.* Only windows whose anchor is estimated to occur twice or more are grouped,
   by a 96-bit hash of their words.  Overestimates cost a few extra rows and change nothing.
3. The repeated windows return to their texts and their words are dropped.

The sketch grows with the text up to ``MAX_CELL_BITS``; beyond that it lets more windows
through to the exact pass, and still loses none.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagelens.llm.words import Rolling, Words, mix, slices

WINDOW_WORDS = 35
ANCHOR_WORDS = 12
#: The sketch has two rows of 2**bits cells and is sent to tasks as one bit a cell, so at
#: most 2 x 2**30 bits (256 MB).
MIN_CELL_BITS, MAX_CELL_BITS = 20, 30

_FIRST, _SECOND = Rolling(0xD1342543DE82EF95), Rolling(0xA0761D6478BD642F)


def _slide(values: np.ndarray, length: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each run of ``length`` values, by its start."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        done += step
    return values


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the windows, the anchor of each, and the anchors by place."""
    short = min(ANCHOR_WORDS, window)
    n = len(words.starts)
    if n < window:
        return np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    runs = mix(_FIRST.fixed(_FIRST.prefix(words.hashes), short)) | np.uint64(1)
    span = window - short + 1
    lowest = _slide(runs, span, np.minimum)
    valid = words.left()[: len(lowest)] >= window
    # a run is some window's anchor exactly when the largest anchor of the windows around it is its own
    padded = np.zeros(len(lowest) + 2 * (span - 1), np.uint64)
    padded[span - 1 : span - 1 + len(lowest)] = np.where(valid, lowest, 0)
    places = runs[_slide(padded, span, np.maximum) == runs]
    starts = np.flatnonzero(valid)
    return starts, lowest[starts], places


def _cells(anchors: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The cell of each anchor in both rows of the sketch, numbered through."""
    first = anchors >> np.uint64(64 - bits)
    second = (mix(anchors) >> np.uint64(64 - bits)) + np.uint64(1 << bits)
    return first.astype(np.int64), second.astype(np.int64)


def _repeated_cells(texts: DataFrame, window: int, bits: int) -> np.ndarray:
    """The merged sketch as a bit for each cell: whether it counted two places or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            places = _anchors(Words(batch.column("text")), window)[2]
            cells, n = np.unique(np.concatenate(_cells(places, bits)), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(np.minimum(n, 2).astype(np.int32))], ["cell", "n"])

    merged = texts.select("text").mapInArrow(count, "cell long, n int").groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1")
    # the built-in bitmap functions count positions from 1 and keep 32,768 bits in a row
    position = F.col("cell") + 1
    rows = merged.groupBy(F.bitmap_bucket_number(position).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(position)).alias("bits"))
    bitmap = np.zeros((2 << bits) // 8, np.uint8)
    for row in rows.toLocalIterator():
        at = (row.bucket - 1) * 4096
        bitmap[at : at + 4096] = np.frombuffer(row.bits, np.uint8)
    return bitmap


def _test(bitmap: np.ndarray, cells: np.ndarray) -> np.ndarray:
    return (bitmap[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 > 0


def _ranges(flags: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of flagged neighbouring windows of one row: first item, start, stop."""
    at = np.flatnonzero(flags)
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(starts[at]) != 1) | (np.diff(rows[at]) != 0)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at)) - 1
    return at[first], starts[at[first]], starts[at[last]] + 1 if len(at) else starts[:0]


def repeated_windows(texts: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Starts of the windows that occur more than once, by text: ``key``, ``check`` and ``span``.

    ``texts`` has ``key``, ``check`` and ``text``; a span is ``start * 2**32 + stop``.  A slice of texts settles by itself the
    windows that repeat within it, and passes on one row for each different window, so no
    group has more rows than there are slices, however often a passage occurs.
    """
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(MAX_CELL_BITS, max(MIN_CELL_BITS, int(size // 10).bit_length()))
    spark = texts.sparkSession
    sketch = spark.sparkContext.broadcast(_repeated_cells(texts, window, bits))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = sketch.value
        for batch in slices(batches):
            words = Words(batch.column("text"))
            starts, anchors, _ = _anchors(words, window)
            first, second = _cells(anchors, bits)
            starts = starts[_test(bitmap, first) & _test(bitmap, second)]
            if not len(starts):
                continue
            one = mix(_FIRST.run(_FIRST.prefix(words.hashes), starts, starts + window))
            two = mix(_SECOND.run(_SECOND.prefix(words.hashes), starts, starts + window)) >> np.uint64(32)
            rows = np.searchsorted(words.rows, starts, side="right") - 1
            order = np.lexsort((two, one))
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(one[order]) != 0) | (np.diff(two[order]) != 0)
            heads = np.flatnonzero(new)
            many = np.diff(np.append(heads, len(order))) > 1
            settled = np.zeros(len(order), bool)
            settled[order] = np.repeat(many, np.diff(np.append(heads, len(order))))
            # settled here: whole ranges, under keys of their own; their first copy tells the other slices
            item, start, stop = _ranges(settled, starts, rows)
            told, alone = order[heads[many]], np.flatnonzero(~settled)
            pick = np.concatenate((alone, told, item))
            begin = np.concatenate((starts[alone], starts[told], start)) - words.rows[rows[pick]]
            length = np.concatenate((np.ones(len(alone) + len(told), np.int64), stop - start))
            own = np.concatenate((np.zeros(len(alone) + len(told), np.int64), item + 1))
            n = np.concatenate((np.ones(len(alone), np.int64), np.full(len(told) + len(item), 2)))
            take = pa.array(rows[pick])
            # what neighbouring rows have in common stands together, which halves the shuffled bytes
            columns = [
                pa.array(n.astype(np.int32)),
                batch.column("key").take(take),
                batch.column("check").take(take),
                pa.array(begin << 32 | begin + length),
                pa.array(one[pick].view(np.int64)),
                pa.array((two[pick].view(np.int64) + own).astype(np.int32)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["n", "key", "check", "span", "one", "two"])

    found = texts.select("key", "check", "text").mapInArrow(candidates, "n int, key long, check int, span long, one long, two int")
    total = F.sum("n").over(Window.partitionBy("one", "two"))
    return found.withColumn("total", total).where("total > 1").select("key", "check", "span")


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = (), keep_spaces: bool = False
) -> DataFrame:
    """Every text without its repeated passages.

    Returns one row for each input row: the id, ``text`` (kept words joined by one space),
    ``n_words`` and ``n_removed``, then the columns named in ``carry``.  With ``keep_spaces`` a
    text that loses nothing stays as it is.  Null and empty texts have no words and give an empty
    text.  Texts shorter than a window stay whole.  A repeated row is a copy, so all its
    windows repeat.  Other columns of ``docs`` are not read.
    """
    # rows that share an id and a text share their key, and rightly so: they lose the same words
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"), F.hash(text_col).alias("check"), F.col(text_col).alias("text"), *(F.col(c).alias(f"carried_{c}") for c in carry))
    marks = repeated_windows(texts, window).groupBy("key", "check").agg(F.collect_set("span").alias("marks"))
    joined = texts.join(marks, ["key", "check"], "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = Words(batch.column("text"), hashed=False)
            n, total = words.counts, len(words.starts)
            marks = batch.column("marks")
            change = np.zeros(total + 1, np.int64)
            spans = marks.flatten()
            if len(spans):
                owner = np.repeat(np.arange(len(marks)), marks.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
                base = words.rows[owner]
                span = spans.to_numpy()
                np.add.at(change, base + (span >> 32), 1)
                np.add.at(change, base + (span & 0xFFFFFFFF) + window - 1, -1)
            removed = np.cumsum(change[:-1]) > 0
            gone = np.add.reduceat(np.append(removed, False).astype(np.int64), np.minimum(words.rows[:-1], total)) * (n > 0) if len(n) else n
            data, kept = words.data.tobytes(), []
            for i in range(len(n)):
                lo, hi = words.rows[i], words.rows[i + 1]
                if gone[i] == n[i]:
                    kept.append(b"")
                elif not gone[i] and keep_spaces:
                    kept.append(batch.column("text")[i].as_py().encode())
                elif not gone[i]:
                    kept.append(b" ".join(data[words.starts[lo] : words.stops[hi - 1]].split()))
                else:
                    stay = lo + np.flatnonzero(~removed[lo:hi])
                    new = np.flatnonzero(np.diff(stay) != 1) + 1
                    begin, end = stay[np.append(0, new)], stay[np.append(new - 1, len(stay) - 1)]
                    kept.append(b" ".join(b" ".join(data[a:b].split()) for a, b in zip(words.starts[begin].tolist(), words.stops[end].tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(n.astype(np.int64)), pa.array(gone.astype(np.int64)), *(batch.column(f"carried_{c}") for c in carry)],
                [id_col, "text", "n_words", "n_removed", *carry],
            )

    schema = StructType([docs.schema[id_col]]).add("text", "string").add("n_words", "long").add("n_removed", "long")
    schema = StructType([*schema, *(docs.schema[c] for c in carry)])
    return joined.select("id", "text", "marks", *(f"carried_{c}" for c in carry)).mapInArrow(cut, schema)
