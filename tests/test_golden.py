"""Window edges, nulls, duplicates and client isolation on a small table built here.

The rows are made up for the test.  The run date is 2024-03-01, so 2024-02-29 (a leap
day) is the only day of the 1-day window and 2023-03-02 is the first day of the year.
"""

import datetime as dt
from collections import Counter

import pytest

from usagelens.operators import metrics

T = dt.date(2024, 3, 1)
D = dt.date.fromisoformat

ROWS = [
    ("acme", "2024-03-01", "a1", "u1", "billing", "refund"),
    ("acme", "2024-02-29", "a1", "u1", "billing", "view"),
    ("acme", "2024-02-29", "a1", "u1", "billing", "view"),
    ("acme", "2024-02-29", "a1", "u1", "billing", "export"),
    ("acme", "2024-02-29", "a1", None, "billing", "view"),
    ("acme", "2024-02-28", "a1", "u1", "search", "view"),
    ("acme", "2024-02-28", "a1", "u3", None, None),
    ("acme", "2024-02-27", "a1", "u2", "search", "query"),
    ("acme", "2024-02-26", "a2", "u1", "billing", "view"),
    ("acme", "2023-03-02", "a1", "u4", "admin", "login"),
    ("acme", "2023-03-01", "a1", "u5", "admin", "login"),
    ("globex", "2024-02-29", "a1", "u1", "reports", "view"),
]


@pytest.fixture(scope="module")
def golden(spark):
    schema = "client STRING, event_date DATE, account_id STRING, user_id STRING, module STRING, activity STRING"
    return spark.createDataFrame([(c, D(d), a, u, m, x) for c, d, a, u, m, x in ROWS], schema)


def _by_window(df, value):
    return {tuple(r[:-1]): r[-1] for r in df.select(*df.columns[:-1], value).collect()}


def test_unique_users_default_bounds(golden):
    got = _by_window(metrics.unique_users_per_account(golden, T), "num_users")
    assert got[("acme", 1, "a1")] == 1
    assert got[("acme", 3, "a1")] == 3
    assert got[("acme", 7, "a1")] == 3
    assert got[("acme", 365, "a1")] == 4
    assert ("acme", 3, "a2") not in got
    assert got[("acme", 7, "a2")] == 1
    assert got[("globex", 1, "a1")] == 1


def test_unique_users_strict_bounds(golden):
    got = _by_window(metrics.unique_users_per_account(golden, T, bounds="strict"), "num_users")
    assert not [k for k in got if k[1] == 1]
    assert got[("acme", 3, "a1")] == 2
    assert got[("acme", 7, "a1")] == 3
    assert got[("acme", 365, "a1")] == 3


def test_modules_per_user(golden):
    got = _by_window(metrics.modules_per_user(golden, T), "num_modules")
    assert got[("acme", 1, "a1", "u1")] == 1
    assert got[("acme", 3, "a1", "u1")] == 2
    assert got[("acme", 3, "a1", "u3")] == 0
    assert got[("acme", 1, "a1", None)] == 1
    assert got[("acme", 365, "a1", "u4")] == 1
    assert ("acme", 7, "a1", "u4") not in got


def test_activities_per_user_module(golden):
    got = _by_window(metrics.activities_per_user_module(golden, T), "num_activities")
    assert got[("acme", 1, "a1", "u1", "billing")] == 2
    assert got[("acme", 3, "a1", "u3", None)] == 0
    assert ("acme", 1, "a1", "u1", "search") not in got
    assert got[("globex", 365, "a1", "u1", "reports")] == 1


def test_literal_reports_at_three_days(golden):
    acts = [tuple(r) for r in metrics.activities_literal(golden, T).where("window_days = 3").collect()]
    assert len(acts) == 6
    assert acts.count(("acme", 3, "a1", "u1", "view", 1)) == 2
    assert ("acme", 3, "a1", "u3", None, 0) in acts
    users = [tuple(r) for r in metrics.unique_users_literal(golden, T).where("window_days = 3").collect()]
    assert len(users) == 4
    assert ("acme", 3, "a1", None, 0) in users


def test_counts_never_fall_as_windows_grow(golden):
    report = metrics.usage_report(golden, T).collect()
    by_group = {}
    for r in report:
        by_group.setdefault((r.client, r.metric, r.account_id, r.user_id, r.module), []).append((r.window_days, r.value))
    for series in by_group.values():
        values = [v for _, v in sorted(series)]
        assert values == sorted(values)


def test_duplicates_and_other_clients_change_nothing(golden):
    base = Counter(map(tuple, metrics.usage_report(golden.where("client = 'acme'"), T).collect()))
    doubled = golden.unionByName(golden)
    again = Counter(map(tuple, metrics.usage_report(doubled, T).where("client = 'acme'").collect()))
    assert base == again


def test_approximate_users_within_bound(golden):
    exact = _by_window(metrics.unique_users_per_account(golden, T), "num_users")
    approx = _by_window(metrics.approx_unique_users_per_account(golden, T), "num_users")
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= max(2, 0.05 * v)
