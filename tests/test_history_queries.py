"""History queries over the given tables agree with plain-Python statements of what they return."""

import datetime as dt
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests import reference_parsers as ref
from tests.helpers import norm, spark_rows
from usagelens.operators import metrics
from usagelens.operators.sessions import user_sessions
from usagelens.plans import catalog
from usagelens.sources import listing

T, YEAR = dt.date(2026, 2, 1), dt.timedelta(365)


def counted(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def landed(sf0001):
    return ref.ingest(sf0001)


def rolled(tables_dir, landed):
    """Client, day and payload of the rolled CSV history."""
    new = [(r[0], r[1], *r[3:7]) for r in landed if T - YEAR <= r[1] < T]
    replaced = {r[:2] for r in new}
    saved = [(client, ref.folder_date(day), account, user, module, activity) for account, activity, module, user, _, client, day in ref.snapshot_rows(tables_dir)]
    return new + [r for r in saved if r[1] and T - YEAR <= r[1] < T and r[:2] not in replaced]


def test_roll_history(spark, sf0001, landed):
    assert spark_rows(catalog.roll_history(spark, sf0001)) == counted(rolled(sf0001, landed))


def test_warm_start_reports_on_the_rolled_history(spark, sf0001, landed):
    history = spark.createDataFrame(rolled(sf0001, landed), "client string, event_date date, account_id string, user_id string, module string, activity string")
    assert spark_rows(catalog.warm_start_run(spark, sf0001)) == spark_rows(metrics.usage_report(history, T))


def test_scans_and_compaction(spark, sf0001, landed):
    days = [r for r in landed if dt.date(2026, 1, 25) <= r[1] <= dt.date(2026, 1, 31)]
    assert spark_rows(catalog.scan_date_range(spark, sf0001)) == counted(days)
    assert spark_rows(catalog.compact_client_day_files(spark, sf0001)) == counted(landed)


def test_merge_and_reload(spark, sf0001, landed):
    stored = [tuple(r.values()) for r in pq.read_table(f"{sf0001}/click_events.parquet").select(["event_id", "account_id", "user_id", "module", "activity", "event_ts", "file_path"]).to_pylist()]
    stored = [(client, ref.folder_date(day), *r) for r in stored for client, day in [ref.segments(r[-1])]]
    stored = [r for r in stored if r[1]]
    delivered = {r[-1] for r in landed}
    merged = [r for r in stored if r[-1] not in delivered] + landed
    assert spark_rows(catalog.merge_landing_into_history(spark, sf0001)) == counted(r for r in merged if r[1] >= T - YEAR)

    held, filled, in_year = {r[:2] for r in stored}, {r[:2] for r in landed}, lambda r: T - YEAR <= r[1] < T
    found = [(r[0], r[1], "landing", *r[3:7]) for r in landed if in_year(r) and r[:2] not in held]
    for account, activity, module, user, _, client, day in ref.snapshot_rows(sf0001):
        row = (client, ref.folder_date(day))
        if client is not None and row[1] and in_year(row) and row not in held | filled:
            found.append((*row, "snapshot", account, user, module, activity))
    assert spark_rows(catalog.recover_missing_days(spark, sf0001)) == counted(found)
    assert {r[2] for r in found} == {"landing", "snapshot"}

    want, by_day = [], {r[:2] for r in landed}
    for run in pq.read_table(f"{sf0001}/daily_runs.parquet").to_pylist():
        if run["kind"] == "reload":
            named = lambda r: run["reload_from"] <= r[1] <= run["reload_to"] and (run["clients"] is None or r[0] in run["clients"])
            want += [(run["run_id"], *r) for r in landed if named(r)]
            want += [(run["run_id"], *r) for r in stored if named(r) and r[:2] not in by_day]
    assert spark_rows(catalog.reload_client_days(spark, sf0001)) == counted(want)


def test_listing_a_folder_tree(spark, tmp_path):
    for path in ("a+b/2026-01-02/0001-x.json", "a+b/2026-01-02/0002-x.json", "big co/2026-01-03/1%20.json", "café/_tmp/0001.json", "007/2025-02-30/1.json"):
        (tmp_path / "tree" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "tree" / path).write_text("{")
    files = listing.stored_files(spark, f"{tmp_path}/tree")
    assert {r.client for r in listing.list_clients(files).collect()} == {"a+b", "big co"}
    days = listing.list_client_dates(files, first_day="2026-01-01", last_day="2026-01-02").collect()
    assert [tuple(r) for r in days] == [("a+b", dt.date(2026, 1, 2))]
    assert listing.stored_files(spark, f"{tmp_path}/none").count() == 0


def test_sessions_run_over_hours_and_days(spark):
    at = lambda *minutes: [dt.datetime(2026, 1, 1, 23, 0) + dt.timedelta(minutes=m) for m in minutes]
    clicks = [("c", None, "u", i, m, t) for i, (m, t) in enumerate(zip(["a", "b", None, "a", "c"], at(0, 30, 60, 90, 120.5)))]
    clicks += [*clicks[:2], ("c", "x", "u", 9, "a", at(10)[0]), ("c", None, None, 9, "a", at(10)[0]), ("c", None, "u", 9, "a", None)]
    df = spark.createDataFrame(clicks, "client string, account_id string, user_id string, event_id long, module string, event_ts timestamp")
    got = {(r.account_id, r.events, r.modules, (r.session_end - r.session_start).total_seconds() / 60) for r in user_sessions(df).collect()}
    assert got == {(None, 4, 2, 90), (None, 1, 1, 0), ("x", 1, 1, 0)}


def test_sessions_at_slot_edges_shuffle_clicks_once(spark, tmp_path):
    pause, start, rng = dt.timedelta(minutes=30), dt.datetime(2026, 1, 1, 10), random.Random(7)
    clicks = []
    for user in "abcdef":  # made-up clicks around noon and midnight, where sessions are cut at first
        at = start
        while at < start + dt.timedelta(days=2):
            clicks += [("c", None, user, rng.randrange(40), rng.choice(["m", "n", None]), at)] * rng.choice([1, 1, 2])
            at += dt.timedelta(minutes=rng.choice([0, 5, 29, 30, 30, 31, 300] if user > "a" else [10]))
    want = Counter()
    for user in "abcdef":
        session = []
        for click in [c for c in clicks if c[2] == user] + [(None,) * 5 + (dt.datetime.max,)]:
            if session and click[5] - session[-1][5] > pause:
                ids, modules = {c[3] for c in session}, {c[4] for c in session} - {None}
                want[("c", None, user, session[0][5], session[-1][5], len(ids), len(modules))] += 1
                session = []
            session.append(click)
    rng.shuffle(clicks)
    schema = "client string, account_id string, user_id string, event_id long, module string, event_ts timestamp"
    spark.createDataFrame(clicks, schema).write.parquet(f"{tmp_path}/clicks")
    got = user_sessions(spark.read.parquet(f"{tmp_path}/clicks"))
    assert Counter(map(tuple, got.collect())) == want
    assert not [f for f in got.inputFiles() if str(tmp_path) in f]  # later steps read the parts of sessions, not the clicks
