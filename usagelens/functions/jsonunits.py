"""Framing and parsing of minute-file bodies.

A body whose first non-blank character is ``[`` is one JSON array; each object element is
an event, and an array that does not parse yields no event.  Any other non-blank body is
JSON Lines: each non-blank line that parses as a JSON object is an event, other lines are
bad units.  A file is turned into an array of *units* in place, with higher-order
functions, so validation needs no shuffle and ingestion only a narrow ``explode``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from usagelens.config import EVENT_JSON_KEYS

FRAMING_EMPTY = "empty"
FRAMING_ARRAY = "array"
FRAMING_LINES = "lines"

# The parser stops at the end of the first document.  Each text is therefore put in brackets with a
# closing mark after it: only a text that is one whole document leaves exactly the mark behind it.
_MARK = "_end"
_MARKED = f'{{"{_MARK}":"1"}}'

# Every event key is read as text; numbers keep their decimal text and are cast afterwards.
EVENT_SCHEMA = "STRUCT<" + ", ".join(f"`{k}`: STRING" for k in (*EVENT_JSON_KEYS, _MARK)) + ">"

# Strict JSON: neither single quotes around strings nor NaN and infinite numbers.
PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_NON_BLANK = r"\S"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def framing(body) -> Column:
    """'empty', 'array' or 'lines', from the body's first non-blank character."""
    b = _col(body)
    first = F.regexp_extract(b, r"^\s*(\S)", 1)
    return (
        F.when(b.isNull() | ~b.rlike(_NON_BLANK), F.lit(FRAMING_EMPTY))
        .when(first == F.lit("["), F.lit(FRAMING_ARRAY))
        .otherwise(F.lit(FRAMING_LINES))
    )


def _once(value: Column, use) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parse_object(text: Column) -> Column:
    """The event in a text that is one JSON object, else an array that :func:`_is_object` refuses."""
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{_MARKED}]")), f"ARRAY<{EVENT_SCHEMA}>", PARSE_OPTIONS)


def _is_object(parsed: Column) -> Column:
    whole = (F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & (F.get(parsed, F.lit(1)).getField(_MARK) == "1")
    return F.coalesce(whole, F.lit(False))


def _units_of(texts: Column) -> Column:
    """A unit for each text that is not blank, numbered from 1.  Nested steps parse each text only once."""
    numbered = F.transform(texts, lambda text, i: F.struct((i + 1).cast("int").alias("unit_no"), text.alias("content")))
    filled = F.filter(numbered, lambda u: u["content"].rlike(_NON_BLANK))
    parsed = F.transform(filled, lambda u: F.struct(u["unit_no"], u["content"], _parse_object(u["content"]).alias("both")))
    return F.transform(parsed, lambda u: F.struct(u["unit_no"], u["content"], F.get(u["both"], F.lit(0)).alias("parsed"), _is_object(u["both"]).alias("ok")))


def _array_texts(body: Column) -> Column:
    """The elements of a body that is one JSON array, as text; null for strings and for other bodies."""
    whole = F.from_json(F.concat(F.lit("["), body, F.lit(f",[{_MARKED}]]")), "ARRAY<ARRAY<STRING>>", PARSE_OPTIONS)
    elements = F.when((F.size(whole) == 2) & (F.get(F.get(whole, F.lit(1)), F.lit(0)) == _MARKED), F.get(whole, F.lit(0)))
    # a string loses its quotes above and could then pass for an object
    values = F.from_json(body, "ARRAY<VARIANT>", PARSE_OPTIONS)
    return F.transform(elements, lambda e, i: F.when(F.schema_of_variant(F.get(values, i)) != "STRING", e))


def units(body, framing_col, texts: bool = False) -> Column:
    """Array of ``struct<unit_no, content, parsed, ok>`` for one file.

    * lines: one unit per non-blank line, ``unit_no`` its 1-based line number (lines end at
      ``\\n``), ``ok`` when the line is a JSON object.
    * array: one ``ok`` unit per object element (``unit_no`` its 1-based position); an array
      that does not parse gives a single bad unit holding the whole body.
    * empty: no unit.

    ``content`` is always there for bad units, and for array elements only with ``texts``.
    """
    b, fr = _col(body), _col(framing_col)
    line_units = _units_of(F.split(b, "\n", -1))
    broken = F.array(F.struct(F.lit(None).cast("int").alias("unit_no"), b.alias("content"), F.lit(None).cast(EVENT_SCHEMA).alias("parsed"), F.lit(False).alias("ok")))
    one_by_one = F.coalesce(F.filter(_units_of(_array_texts(b)), lambda u: u["ok"]), broken)
    if texts:
        array_units = one_by_one
    else:
        # most arrays hold nothing but objects and parse in one go
        both = F.from_json(F.concat(F.lit("["), b, F.lit(f",[{_MARKED}]]")), f"ARRAY<ARRAY<{EVENT_SCHEMA}>>", PARSE_OPTIONS)
        objects = _once(both, lambda x: F.when((F.size(x) == 2) & (F.get(F.get(x, F.lit(1)), F.lit(0)).getField(_MARK) == "1"), F.get(x, F.lit(0))))
        found = F.transform(objects, lambda e, i: F.struct((i + 1).cast("int").alias("unit_no"), F.lit(None).cast("string").alias("content"), e.alias("parsed"), e.isNotNull().alias("ok")))
        array_units = F.coalesce(F.filter(found, lambda u: u["ok"]), one_by_one)
    empty = F.filter(line_units, lambda u: F.lit(False))
    return F.when(fr == F.lit(FRAMING_LINES), line_units).when(fr == F.lit(FRAMING_ARRAY), array_units).otherwise(empty)


def utc_instant(text) -> Column:
    """ISO-8601 text read as a UTC instant; text without an offset is taken as UTC."""
    t = F.trim(_col(text))
    has_zone = t.rlike(r"([Zz]|:[0-9.]+ ?[+-][0-9]{2}(:?[0-9]{2})?)$")
    has_time = t.rlike(r"[0-9]:[0-9]")
    return F.try_to_timestamp(F.when(has_zone, t).when(has_time, F.concat(t, F.lit("Z"))).otherwise(F.concat(t, F.lit("T00:00:00Z"))))
