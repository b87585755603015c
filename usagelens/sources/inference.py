"""Field names and types actually present in raw event files.

Each task reads its event objects once and keeps one summary for each top-level key, whatever the
nesting below it.  The summaries of a key meet in one group, which merges them and names the type,
so neither values nor single fields pass through the driver.

Type rules, per field over its non-null values: all integers -> ``bigint``; all numbers
with at least one fraction or exponent -> ``double``; all booleans -> ``boolean``; all
strings -> ``string``; all arrays -> ``array``; all objects -> ``struct<name:type,...>``
with keys in name order and the same rules inside; anything else, or only nulls ->
``string``.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.sources.landing import event_objects

#: Readers accept objects nested this deep; each level costs a few Python calls.
MOST_NESTED = 1000
_KINDS = {int: "bigint", float: "double", bool: "boolean", str: "string", list: "array", dict: "struct"}


def _add(summary: dict, value: object) -> None:
    """Note a value's kind, and the fields of an object below it."""
    if value is None:
        return
    kind = _KINDS[type(value)]
    fields = summary.setdefault(kind, {})
    if kind == "struct":
        for name, inner in value.items():
            _add(fields.setdefault(name, {}), inner)


def _merge(into: dict, other: dict) -> dict:
    for name, inner in other.items():
        _merge(into.setdefault(name, {}), inner)
    return into


def _type(summary: dict) -> str:
    if set(summary) == {"bigint", "double"}:
        return "double"
    if len(summary) != 1:
        return "string"
    ((kind, fields),) = summary.items()
    return f"struct<{','.join(f'{name}:{_type(fields[name])}' for name in sorted(fields))}>" if kind == "struct" else kind


def infer_event_schema(files: DataFrame) -> DataFrame:
    """One row per top-level key of the event objects: ``field, data_type, objects``."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sys.setrecursionlimit(10 * MOST_NESTED)
        found: dict[str, dict] = {}
        objects: dict[str, int] = {}
        for batch in batches:
            for text in batch.column("content"):
                for name, value in json.loads(text.as_py()).items():
                    _add(found.setdefault(name, {}), value)
                    objects[name] = objects.get(name, 0) + 1
        summaries = pa.array([json.dumps(s) for s in found.values()], pa.string())
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), summaries, pa.array(list(objects.values()), pa.int64())], ["field", "summary", "objects"])

    def finish(parts: pa.Table) -> pa.Table:
        sys.setrecursionlimit(10 * MOST_NESTED)
        merged: dict = {}
        for part in parts.column("summary").to_pylist():
            _merge(merged, json.loads(part))
        return pa.table({"field": [parts.column("field")[0].as_py()], "data_type": [_type(merged)], "objects": [sum(parts.column("objects").to_pylist())]})

    objects = event_objects(files, valid_folders_only=False).select("content")
    parts = objects.mapInArrow(summarise, "field string, summary string, objects long")
    return parts.groupBy("field").applyInArrow(finish, "field string, data_type string, objects long")
