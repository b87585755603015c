"""Whole jobs on small folder trees and tables made up for the test."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import spark_rows
from usagelens.config import HISTORY_SCHEMA
from usagelens.operators import metrics, quality
from usagelens.plans import jobs
from usagelens.sources.landing import files_of_day, parse_events, read_minute_files

D = dt.date.fromisoformat


def land(root, client, day, name, *users):
    folder = root / client / day
    folder.mkdir(parents=True, exist_ok=True)
    lines = [json.dumps({"event_id": i, "account_id": "a", "user_id": u, "module": "m", "activity": "x"}) for i, u in enumerate(users)]
    (folder / name).write_text("\n".join(lines))


def event(client, day, user, event_id=1, path=None):
    return (client, D(day), event_id, "a", user, "m", "x", None, path or f"r/{client}/{day}/{user}.json")


def users(report, client, days):
    rows = report.where((report.metric == "uniques") & (report.client == client) & (report.window_days == days)).collect()
    return [r.value for r in rows]


def data_files(layout):
    from pathlib import Path

    return {str(p) for p in Path(layout.history, "data").rglob("*.parquet")}


def test_keys_are_not_repeated_for_each_run(spark, monkeypatch):
    monkeypatch.setattr(metrics, "RUNS_AT_ONCE", 2)
    rows = [("2025-12-30", "u1", [0, 1, 2]), ("2026-01-02", "u1", [1, 2]), ("2026-01-02", "u2", [0]), ("2026-01-02", None, [0, 1]), ("2024-01-01", "u3", [0, 1, 2])]
    daily = spark.createDataFrame([("c", D(day), "a", user, "m", "x", runs) for day, user, runs in rows], "client string, event_date date, account_id string, user_id string, module string, activity string, runs array<int>")
    dates = ["2026-01-03", "2026-01-03", "2026-01-02"]
    got = metrics.usage_counts_of_runs(daily, dates, (1, 7))
    for nth, (own, as_of) in enumerate(zip(got, dates, strict=True)):
        want = metrics.usage_report(daily.where(F.array_contains("runs", nth)), as_of, (1, 7))
        assert spark_rows(metrics.counts_by_window(own, (1, 7))) == spark_rows(want)
    shared = set(got[0].inputFiles())
    assert shared == set(got[1].inputFiles()) and not shared & set(got[2].inputFiles())
    assert sum(spark.read.parquet(f).count() for f in shared) == 3 + 3 + 1  # users by module, users and accounts


def test_replayed_reports_equal_fresh_ones(spark):
    rows = [event("c", d, u) for d, u in [("2025-01-01", "u1"), ("2025-12-30", "u1"), ("2026-01-02", "u1"), ("2026-01-02", "u2"), ("2026-01-05", "u3")]]
    events = spark.createDataFrame(rows, HISTORY_SCHEMA)
    dates = [D("2025-12-31"), D("2026-01-03"), D("2026-01-04"), D("2026-01-06"), D("2026-01-03"), D("2027-03-01")]
    got = jobs.replay_run_calendar(spark.createDataFrame([(d,) for d in dates], "as_of date"), events)
    want = [(t, *r) for t in set(dates) for r in metrics.usage_report(events, t).collect()]
    assert sorted(map(repr, (tuple(r) for r in got.collect()))) == sorted(map(repr, want))


def test_many_run_dates_need_no_more_room_than_one(spark):
    events = spark.createDataFrame([event("c", "2026-01-01", "u1"), event("c", "2026-01-01", "u1", 2), event("c", "2026-01-02", "u1")], HISTORY_SCHEMA)
    runs = spark.createDataFrame([(D("2026-01-02") + dt.timedelta(i),) for i in range(40)], "as_of date")
    got = jobs.replay_run_calendar(runs, events, windows=(30,))
    assert spark.read.parquet(*got.inputFiles()).count() == 2
    # the rows for each run date are made after the last shuffle
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString().split("Generate")[0]
    assert got.where("metric = 'uniques'").count() == 31


def test_gaps_and_repeats(spark):
    history = spark.createDataFrame(
        [event("c", "2024-05-01", "u"), event("c", "2025-02-03", "u"), event("c", "2026-01-29", "u"), event("d", "2026-01-31", "u"), event("d", "2026-02-01", "u")],
        HISTORY_SCHEMA,
    )
    landed = spark.createDataFrame([event("c", "2025-02-01", "u"), event("c", "2026-01-30", "u"), event("d", "2026-01-30", "u")], HISTORY_SCHEMA)
    gaps = {tuple(map(str, r)) for r in quality.history_gaps(history, landed, "2026-02-01").collect()}
    assert gaps == {
        ("c", "2025-02-01", "2025-02-02", "2", "1"),
        ("c", "2025-02-04", "2026-01-28", "359", "0"),
        ("c", "2026-01-30", "2026-01-31", "2", "1"),
    }
    twice = [event("c", "2026-01-30", "u")] * 3 + [event("c", "2026-01-30", None, 2, "p"), event("c", "2026-01-30", None, 2, "q")]
    report = quality.duplicate_delivery_report(spark.createDataFrame(twice, HISTORY_SCHEMA)).collect()
    assert [tuple(r)[2:] for r in report] == [(5, 2, 2, 1)]


def test_events_of_one_day(spark):
    body = '{"event_id":1}\nnot json'
    paths = ["r/big co/2026-01-31/1.json", "r/big co/2026-01-30/1.json", "r/Big co/2026-01-31/1.json"]
    files = spark.createDataFrame([(p, body) for p in paths], "file_path string, body string")
    assert [r.file_path for r in parse_events(files_of_day(files, "big co", "2026-01-31")).collect()] == paths[:1]


def test_scheduled_runs_see_what_had_arrived(spark, tmp_path):
    """Run dates go backwards, files arrive late and again, and one run comes before any file."""
    root, layout = tmp_path / "landing", jobs.Layout(str(tmp_path / "out"))
    at = lambda hour: dt.datetime(2026, 2, 3, hour, tzinfo=dt.timezone.utc)
    arrivals = [("2026-01-31", "1.json", 2, ["u1", "u2"]), ("2026-02-01", "1.json", 4, ["u3"]), ("2025-02-02", "1.json", 6, ["u4"])]
    for day, name, hour, names in arrivals:
        land(root, "big co", day, name, *names)
        os.utime(root / "big co" / day / name, (at(hour).timestamp(),) * 2)
    runs = [(9, "2026-02-01", 1), (1, "2026-02-02", 3), (8, "2026-02-01", 3), (2, "2026-02-02", 4), (3, "2026-02-04", 5), (4, "2026-02-01", 7)]
    calendar = spark.createDataFrame([(i, D(day), at(hour)) for i, day, hour in runs], "run_id long, as_of date, requested_at timestamp")
    files = read_minute_files(spark, str(root))
    got = jobs.scheduled_runs(spark, files, calendar, layout, windows=(1, 365)).collect()
    present = {i: parse_events(files.where(files.modified_ts <= at(hour))) for i, _, hour in runs}
    want = [(i, D(day), *r) for i, day, _ in runs for r in metrics.usage_report(present[i], day, (1, 365)).collect()]
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want)) and {r.run_id for r in got} == {1, 2, 3, 4, 8}
    again = jobs.scheduled_runs(spark, files, calendar, layout, windows=(1, 365)).where("run_id = 4").collect()
    assert sorted(map(repr, map(tuple, again))) == sorted(repr(w) for w in want if w[0] == 4)


def test_scheduled_runs_read_each_file_once(spark, tmp_path):
    """Five runs over three files made up for the test; every reading of a body is counted."""
    read = spark.sparkContext.accumulator(0)

    def body(path):
        read.add(1)
        return f'{{"event_id":1,"account_id":"a","user_id":"{path[-6]}","module":"m","activity":"x"}}'

    at = lambda hour: dt.datetime(2026, 2, 1, hour, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame([(f"r/c/2026-01-31/{i}.json", at(i)) for i in (1, 2, 3)], "file_path string, modified_ts timestamp")
    files = files.withColumn("body", F.udf(body).asNondeterministic()("file_path"))
    calendar = spark.createDataFrame([(i, D("2026-02-01"), at(i)) for i in range(5)], "run_id long, as_of date, requested_at timestamp")
    got = jobs.scheduled_runs(spark, files, calendar, jobs.Layout(str(tmp_path)), windows=(1,)).where("metric = 'uniques'").collect()
    assert sorted((r.run_id, r.value) for r in got) == [(1, 1), (2, 2), (3, 3), (4, 3)]
    assert read.value <= 2 * 3  # once to parse it, and at most once to list it


def test_only_groups_with_changed_days_are_compared(spark):
    daily = spark.createDataFrame([event("c", "2026-01-30", u) for u in ("u1", "u2", None)], HISTORY_SCHEMA)
    touched = daily.where("user_id IS NULL")
    got = metrics.usage_reports(daily, [D("2026-01-31")], (1,), touched).collect()
    assert sorted((r.metric, r.user_id, r.value) for r in got) == [("activities", None, 1), ("modules", None, 1), ("uniques", None, 2)]
