"""Plain-Python statements of the minute-file and CSV-line rules, used as brute-force checks.

They read the same Parquet tables with pyarrow and apply the rules row by row with the
standard ``json`` and ``csv`` modules, independently of the Spark expressions.
"""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

import pyarrow.parquet as pq

DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def folder_date(text):
    if text is None or not DAY.match(text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def segments(path):
    parts = path.split("/")
    client = parts[-3] if len(parts) >= 3 else None
    day = parts[-2] if len(parts) >= 2 else None
    return client, day


def framing(body):
    s = body.strip() if body is not None else ""
    if not s:
        return "empty"
    return "array" if s[0] == "[" else "lines"


def units(body):
    """(unit_no, content, parsed object or None) per unit, following the framing rules."""
    fr = framing(body)
    if fr == "empty":
        return []
    if fr == "array":
        try:
            arr = json.loads(body)
        except ValueError:
            return [(None, body, None)]
        if not isinstance(arr, list):
            return [(None, body, None)]
        return [(i + 1, None, o) for i, o in enumerate(arr) if isinstance(o, dict)]
    out = []
    for i, line in enumerate(body.split("\n")):
        if not line.strip():
            continue
        try:
            obj = json.loads(line)
        except ValueError:
            obj = None
        out.append((i + 1, line, obj if isinstance(obj, dict) else None))
    return out


def as_text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return str(v)
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def as_ts(v):
    if not isinstance(v, str):
        return None
    try:
        t = dt.datetime.fromisoformat(v.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def as_long(v):
    if isinstance(v, bool) or v is None:
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"[+-]?[0-9]+", v.strip()):
        return int(v)
    return None


def landing_rows(tables_dir):
    return pq.read_table(f"{tables_dir}/landing_files.parquet").to_pylist()


def ingest(tables_dir):
    out = []
    for f in landing_rows(tables_dir):
        client, day = segments(f["file_path"])
        d = folder_date(day)
        if d is None:
            continue
        for _, _, obj in units(f["body"]):
            if obj is None:
                continue
            out.append(
                (
                    client,
                    d,
                    as_long(obj.get("event_id")),
                    as_text(obj.get("account_id")),
                    as_text(obj.get("user_id")),
                    as_text(obj.get("module")),
                    as_text(obj.get("activity")),
                    as_ts(obj.get("ts")),
                    f["file_path"],
                )
            )
    return out


def validate(tables_dir):
    out = []
    for f in landing_rows(tables_dir):
        client, day = segments(f["file_path"])
        fr = framing(f["body"])
        us = units(f["body"])
        events = sum(1 for u in us if u[2] is not None)
        bad = sum(1 for u in us if u[2] is None)
        if folder_date(day) is None:
            status = "bad_folder"
        elif fr == "empty":
            status = "empty"
        elif events == 0 and bad > 0:
            status = "unparsable"
        elif events > 0 and bad > 0:
            status = "partial"
        else:
            status = "ok"
        out.append((f["file_path"], client, day, fr, status, events, bad))
    return out


def quarantine(tables_dir):
    out = []
    for f in landing_rows(tables_dir):
        _, day = segments(f["file_path"])
        if folder_date(day) is None:
            continue
        fr = framing(f["body"])
        for no, content, obj in units(f["body"]):
            if obj is None:
                reason = "unparsable_array" if fr == "array" else "bad_line"
                out.append((f["file_path"], no, reason, content))
    return out


def field_presence(tables_dir):
    per_day = {}
    for f in landing_rows(tables_dir):
        client, day = segments(f["file_path"])
        d = folder_date(day)
        if d is None:
            continue
        for _, _, obj in units(f["body"]):
            if obj is None:
                continue
            total, keys = per_day.setdefault((client, d), [0, {}])
            per_day[(client, d)][0] = total + 1
            for k in set(obj):
                keys[k] = keys.get(k, 0) + 1
    return [(c, d, k, n, t) for (c, d), (t, ks) in per_day.items() for k, n in ks.items()]


def snapshot_rows(tables_dir):
    lines = pq.read_table(f"{tables_dir}/snapshot_lines.parquet").to_pylist()
    headers = {r["file_path"]: next(csv.reader([r["line"]])) for r in lines if r["line_no"] == 1}
    field = re.compile(r'(?:"(?:[^"]|"")*"|[^,"]*)')
    well = re.compile(rf"^{field.pattern}(?:,{field.pattern})*$")
    cols = ["account_id", "activity", "module", "user_id", "date", "client", "to_date"]
    out = []
    for r in lines:
        if r["line_no"] == 1 or not well.match(r["line"]):
            continue
        raw = next(csv.reader([r["line"]], strict=True)) if r["line"] else [""]
        # csv drops the quoting, so recover empty-unquoted (null) versus "" (empty string)
        tokens = re.findall(r'(?:^|,)("(?:[^"]|"")*"|[^,"]*)', r["line"])
        if len(raw) != len(headers[r["file_path"]]):
            continue
        values = [None if t == "" else v for t, v in zip(tokens, raw)]
        row = dict(zip(headers[r["file_path"]], values))
        out.append(tuple(row.get(c) for c in cols))
    return out
