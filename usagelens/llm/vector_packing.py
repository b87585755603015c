"""Pack instruction examples into training sequences under several limits at once.

A sequence holds at most so many tokens, so many segments (pieces of examples) and so many tokens
that bear loss.  Prompts bear none, so examples of one length differ in what they use.  Each task
packs its own examples as they come:

1. A pool of tokenised examples waits.  The next one for a sequence is that whose needs, as shares
   of the limits, have the largest dot product with what the sequence has left, among those that
   fit whole.
2. When none fits, one example is cut to fill the gap.
3. Padded sequences cost as much as full ones, except that a length of a power of two needs no
   padding.  A sequence that another limit or the end of the examples leaves short is cut back to
   such a length, and the rest returns to the pool.

Nothing is shuffled, no two tasks share a sequence, and a task that runs again on the same
examples packs them in the same way.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.llm.packing import WordTokenizer
from usagelens.llm.words import slices

END_ID = 2
#: Examples that wait in a task, and about how many tokens they may hold together.
POOL, POOL_TOKENS = 1024, 1 << 20
ROWS_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096


@dataclass(slots=True)
class Example:
    """What is left of an example: ``ids`` from ``start`` on; those before ``prompt`` bear no loss."""

    key: object
    ids: bytes
    prompt: int
    start: int = 0

    def needs(self, stop: int | None = None) -> tuple[int, int, int]:
        """Tokens, segments and loss-bearing tokens up to ``stop``."""
        stop = len(self.ids) // 4 if stop is None else stop
        return stop - self.start, 1, max(0, stop - max(self.start, self.prompt))


class Packer:
    """The pool of one task; finished sequences come out as lists of ``(example, start, stop)``."""

    def __init__(self, limits: Limits) -> None:
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.int64)
        if (self.limits < 1).any():
            raise ValueError(f"limits must be positive, got {limits}")
        self.shares = 1 / self.limits.astype(float) ** 2
        self.examples: list[Example] = []
        self.needs = np.zeros((3, 2 * POOL))
        self.tokens = 0

    def add(self, example: Example) -> None:
        n = len(self.examples)
        if n == self.needs.shape[1]:
            self.needs = np.concatenate((self.needs, np.zeros_like(self.needs)), 1)
        self.needs[:, n] = example.needs()
        self.tokens += int(self.needs[0, n])
        self.examples.append(example)

    def take(self, at: int) -> Example:
        """Remove an example; the last one takes its place."""
        self.tokens -= int(self.needs[0, at])
        last, taken = self.examples.pop(), None
        if at == len(self.examples):
            return last
        taken, self.examples[at] = self.examples[at], last
        self.needs[:, at] = self.needs[:, len(self.examples)]
        return taken

    def sequence(self) -> list[tuple[Example, int, int]]:
        """Fill one sequence from the pool."""
        free, pieces = self.limits.copy(), []
        while self.examples and free.min() > 0:
            needs = self.needs[:, : len(self.examples)]
            match = (free * self.shares) @ needs
            tokens, segments, loss = needs <= free[:, None]
            whole = match * (tokens & segments & loss)
            best = int(whole.argmax())
            if whole[best] > 0:
                example = self.take(best)
                stop = len(example.ids) // 4
            else:
                example = self.take(int(match.argmax()))
                stop = min(example.start + int(free[0]), max(example.start, example.prompt) + int(free[2]))
                self.add(Example(example.key, example.ids, example.prompt, stop))
            pieces.append((example, example.start, stop))
            free -= example.needs(stop)
        filled = int(self.limits[0] - free[0])
        if free[0]:
            even = 1 << filled.bit_length() - 1
            while filled > even:
                example, start, stop = pieces.pop()
                kept = max(start, stop - (filled - even))
                # the rest of a cut example is in the pool by now: put both parts together again
                rest = next((i for i, e in enumerate(self.examples) if e.ids is example.ids and e.start == stop), None)
                if rest is not None:
                    self.take(rest)
                self.add(Example(example.key, example.ids, example.prompt, kept))
                filled -= stop - kept
                if kept > start:
                    pieces.append((example, start, kept))
        return pieces


def pack_examples(
    examples: DataFrame, tokenizer: str, limits: Limits = Limits(), id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None
) -> DataFrame:
    """Places in training sequences for every token of every example.

    ``tokenizer`` is the path of a tokenizer file on every machine.  An example is the text of
    ``prompt_col``, if given, then that of ``text_col`` and an end id; only the prompt's tokens
    bear no loss.  Returns one row for each piece: the id, ``start`` (the example's tokens before
    it), ``length``, ``loss_tokens``, ``ids_crc32``, ``doc_tokens`` (of the whole example),
    ``sequence_id`` and ``offset``.  A null or empty text is its end id alone, repeated rows are packed as
    often as they occur, and an empty table gives no rows.
    """
    end = array("I", [END_ID]).tobytes()
    kind = examples.schema[id_col].dataType.simpleString()
    names = ["id", "start", "length", "loss_tokens", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokens, packer, sequence = WordTokenizer(tokenizer), Packer(limits), TaskContext.get().partitionId() << 32
        rows: list[tuple] = []
        id_type = None

        def pack(pool: int, pool_tokens: int) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            while len(packer.examples) > pool or packer.tokens > pool_tokens:
                offset = 0
                for example, start, stop in packer.sequence():
                    part = example.ids[4 * start : 4 * stop]
                    loss = max(0, stop - max(start, example.prompt))
                    rows.append((example.key, start, stop - start, loss, zlib.crc32(part), len(example.ids) // 4, sequence, offset))
                    offset += stop - start
                sequence += 1
                if len(rows) >= ROWS_AT_ONCE:
                    yield batch_of()

        def batch_of() -> pa.RecordBatch:
            ids, *numbers = zip(*rows)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type), *(pa.array(c, pa.int64()) for c in numbers)], names)

        for batch in slices(batches):
            id_type = batch.schema.field("id").type
            texts, prompts = (batch.column(c).cast(pa.binary()).to_pylist() for c in ("text", "prompt"))
            for key, text, prompt in zip(batch.column("id").to_pylist(), texts, prompts):
                before = tokens.encode(prompt or b"")
                packer.add(Example(key, before + tokens.encode(text or b"") + end, len(before) // 4))
                yield from pack(POOL, POOL_TOKENS)
        yield from pack(0, 0)
        if rows:
            yield batch_of()

    prompt = F.lit(None).cast("string") if prompt_col is None else F.col(prompt_col)
    texts = examples.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), prompt.alias("prompt"))
    packed = texts.mapInArrow(run, f"id {kind}, " + ", ".join(f"{name} long" for name in names[1:]))
    return packed.withColumnRenamed("id", id_col)
