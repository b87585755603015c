"""Exact usage metrics over trailing windows, all windows from one pass.

Distinct counts cannot be added up across days, but every window ends at the run date
``T``.  A value therefore belongs to window ``N`` exactly when its *latest* day before
``T`` does.  Each metric:

1. keeps the events of the longest window (a range on the day column: pruned and pushed
   down);
2. groups by the metric's keys plus the counted value, keeping the latest day.  Spark
   aggregates map-side first, so a very active user or a very large account is reduced
   before anything is shuffled;
3. counts the values of each group once per window, by age, in a single aggregation: no
   row is copied for the windows that hold it.

The counted values of a group are distinct after step 2, so a plain ``count`` gives the
distinct count; nulls are not counted but still make the group exist (count 0).

``usage_report`` counts the activities of each user and module once and saves those counts.
They hold each module's latest day, from which the coarser metrics follow, so the three
metrics share one scan of the events; the roll-ups only shuffle the (much smaller) counts.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagelens.config import (
    DEFAULT_RETENTION_DAYS,
    DEFAULT_WINDOWS,
    METRIC_ACTIVITIES,
    METRIC_MODULES,
    METRIC_UNIQUES,
    REPORT_COLUMNS,
    as_date,
    check_windows,
)
from usagelens.functions.dates import age_in_days, check_bounds, in_trailing_window, windows_containing
from usagelens.session import saved

ACTIVITY_KEYS = ("client", "account_id", "user_id", "module", "activity")
MODULE_KEYS = ("client", "account_id", "user_id", "module")
USER_KEYS = ("client", "account_id", "user_id")

# HyperLogLog sketch size (log2 of buckets) for approximate distinct users: about 0.8%
# relative standard error, so a 5% error bound is six standard errors away.
HLL_LG_CONFIG_K = 14

# Runs whose counts are made together, in columns of their own.  Spark compiles a step as a whole only
# up to 100 columns, and with the standard windows each run takes nine.
RUNS_AT_ONCE = 8


def last_seen(
    events: DataFrame,
    as_of,
    keys=ACTIVITY_KEYS,
    horizon_days: int = max(DEFAULT_WINDOWS),
    bounds: str = "default",
    day_col: str = "event_date",
) -> DataFrame:
    """Latest day, within ``horizon_days`` before the run date, of each key combination."""
    t = as_date(as_of)
    check_bounds(bounds)
    inside = events.where(in_trailing_window(day_col, t, horizon_days, bounds))
    return inside.groupBy(*keys).agg(F.max(day_col).alias("last_day"))


def count_in_windows(
    state: DataFrame,
    group_keys,
    counted: str,
    out_name: str,
    as_of,
    windows=DEFAULT_WINDOWS,
    bounds: str = "default",
    lead_keys=(),
) -> DataFrame:
    """Count ``counted`` per client, window and ``group_keys`` from a last-seen state.

    ``as_of`` is the run date, or a Column when each row carries its own (``lead_keys``
    then names that column so that it stays in the grouping).
    """
    counts = _window_counts(state, group_keys, counted, as_of, windows, bounds, lead_keys)
    return _per_window(counts, group_keys, out_name, windows, bounds, lead_keys)


def _reach(bounds: str) -> int:
    """A window of n days holds ages up to n less this."""
    return 0 if bounds == "default" else 1


def _window_counts(state: DataFrame, group_keys, counted: str, as_of, windows, bounds: str, lead_keys=()) -> DataFrame:
    """One row per group: the age of its latest day, and its count in each window."""
    age = age_in_days("last_day", as_of if isinstance(as_of, Column) else as_date(as_of))
    return state.groupBy(*lead_keys, "client", *group_keys).agg(
        F.min(age).alias("youngest"),
        *[F.count(F.when(age <= n - _reach(bounds), F.col(counted))).alias(f"in_{n}_days") for n in windows],
    )


def _per_window(counts: DataFrame, group_keys, out_name: str, windows, bounds: str, lead_keys=()) -> DataFrame:
    """One row per group and window that holds any of its days."""
    per_window = F.array(*[F.struct(F.lit(n).alias("window_days"), F.col(f"in_{n}_days").alias(out_name)) for n in windows])
    held = F.filter(per_window, lambda w: w["window_days"] - _reach(bounds) >= F.col("youngest"))
    rows = counts.select(*lead_keys, "client", *group_keys, F.inline(held))
    return rows.select(*lead_keys, "client", "window_days", *group_keys, out_name)


def unique_users_per_account(events: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """Distinct users per client and account in each window."""
    ws = check_windows(windows)
    state = last_seen(events, as_of, USER_KEYS, ws[-1], bounds)
    return count_in_windows(state, ["account_id"], "user_id", "num_users", as_of, ws, bounds)


def modules_per_user(events: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """Distinct modules per client, account and user in each window."""
    ws = check_windows(windows)
    state = last_seen(events, as_of, MODULE_KEYS, ws[-1], bounds)
    return count_in_windows(state, ["account_id", "user_id"], "module", "num_modules", as_of, ws, bounds)


def activities_per_user_module(events: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """Distinct activities per client, account, user and module in each window."""
    ws = check_windows(windows)
    state = last_seen(events, as_of, ACTIVITY_KEYS, ws[-1], bounds)
    return count_in_windows(
        state, ["account_id", "user_id", "module"], "activity", "num_activities", as_of, ws, bounds
    )


def _flag(value: Column) -> Column:
    return F.when(value.isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long")


def activities_literal(events: DataFrame, as_of, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Compatibility activity report: strict bounds, one row per activity.

    One row per (client, window, account, user, module, activity) group, without the
    module, so a row repeats when an activity occurs in several modules.  The count is 1,
    or 0 for a null activity.
    """
    ws = check_windows(windows)
    state = last_seen(events, as_of, ACTIVITY_KEYS, ws[-1], "strict")
    tagged = state.withColumn("window_days", F.explode(windows_containing("last_day", as_date(as_of), ws, "strict")))
    return tagged.select(
        "client", "window_days", "account_id", "user_id", "activity", _flag(F.col("activity")).alias("num_activities")
    )


def unique_users_literal(events: DataFrame, as_of, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Compatibility unique-users report: strict bounds, one row per account and user.

    The count is 1, or 0 for a null user.
    """
    ws = check_windows(windows)
    state = last_seen(events, as_of, USER_KEYS, ws[-1], "strict")
    tagged = state.withColumn("window_days", F.explode(windows_containing("last_day", as_date(as_of), ws, "strict")))
    return tagged.select("client", "window_days", "account_id", "user_id", _flag(F.col("user_id")).alias("num_users"))


def last_seen_state(events: DataFrame, as_of, retention_days: int = DEFAULT_RETENTION_DAYS) -> DataFrame:
    """Latest day of each (client, account, user, module, activity) in the retained year."""
    return last_seen(events, as_of, ACTIVITY_KEYS, retention_days, "default")


def by_module(daily: DataFrame) -> DataFrame:
    """Gather the different keys of each day by user and module, for :func:`usage_report`.

    That is the only shuffle which its activity counts then need.  Events themselves are better reduced
    before they are shuffled, since one user can have a large share of them.
    """
    return daily.repartition(*MODULE_KEYS)


def usage_counts(events: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """The figures of :func:`usage_report` with one row for each group, which holds those of all windows.

    The activity and module counts are saved (in the shared checkpoint folder), so that neither a coarser metric
    nor a lost executor has the events scanned again.
    """
    ws = check_windows(windows)
    state = last_seen(events, as_of, ACTIVITY_KEYS, ws[-1], bounds)

    def last_days(counts: DataFrame, keys) -> DataFrame:
        return counts.select(*keys, F.date_sub(F.lit(as_date(as_of)), F.col("youngest")).alias("last_day"))

    modules = saved(_window_counts(state, MODULE_KEYS[1:], "activity", as_of, ws, bounds), "modules")
    users = saved(_window_counts(last_days(modules, MODULE_KEYS), USER_KEYS[1:], "module", as_of, ws, bounds), "users")
    return _all_metrics(modules, users, _window_counts(last_days(users, USER_KEYS), ["account_id"], "user_id", as_of, ws, bounds))


def usage_counts_of_runs(daily: DataFrame, run_dates, windows=DEFAULT_WINDOWS) -> list[DataFrame]:
    """The :func:`usage_counts` of several runs at once, one table for each of ``run_dates``.

    ``daily`` has the different keys of each day, and in ``runs`` the positions in ``run_dates`` of the runs that
    count them.  Up to ``RUNS_AT_ONCE`` runs share one shuffle and one row for each key, which is not repeated for them.
    """
    ws, dates, rows, day = check_windows(windows), [as_date(d) for d in run_dates], by_module(daily), F.col("event_date")
    out = []
    for first in range(0, len(dates), RUNS_AT_ONCE):
        runs = list(enumerate(dates))[first : first + RUNS_AT_ONCE]
        seen = [F.array_contains("runs", nth) & in_trailing_window("event_date", t, ws[-1]) for nth, t in runs]
        state = rows.where(reduce(Column.__or__, seen)).groupBy(*ACTIVITY_KEYS).agg(*[F.max(F.when(s, day)).alias(f"last_{nth}") for s, (nth, _) in zip(seen, runs)])

        def counted(state: DataFrame, keys, value: str) -> DataFrame:
            """One row per group with the counts of each run, and its last day there."""
            figures = []
            for nth, t in runs:
                age = age_in_days(f"last_{nth}", t)
                figures += [F.max(f"last_{nth}").alias(f"last_{nth}"), *[F.count(F.when(age <= n, F.col(value))).alias(f"in_{n}_days_{nth}") for n in ws]]
            return saved(state.groupBy(*keys).agg(*figures), "counts")

        modules = counted(state, MODULE_KEYS, "activity")
        users = counted(modules, USER_KEYS, "module")
        accounts = counted(users, USER_KEYS[:2], "user_id")
        for nth, t in runs:
            own = [age_in_days(f"last_{nth}", t).alias("youngest"), *[F.col(f"in_{n}_days_{nth}").alias(f"in_{n}_days") for n in ws]]
            of_run = lambda counts, keys: counts.where(F.col(f"last_{nth}").isNotNull()).select(*keys, *own)
            out.append(_all_metrics(of_run(modules, MODULE_KEYS), of_run(users, USER_KEYS), of_run(accounts, USER_KEYS[:2])))
    return out


def _all_metrics(modules: DataFrame, users: DataFrame, accounts: DataFrame) -> DataFrame:
    """The counts of all metrics as one table."""
    named = [df.withColumn("metric", F.lit(name)) for df, name in ((modules, METRIC_ACTIVITIES), (users, METRIC_MODULES), (accounts, METRIC_UNIQUES))]
    return reduce(lambda left, right: left.unionByName(right, allowMissingColumns=True), named)


def counts_by_window(counts: DataFrame, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """The rows of :func:`usage_report` from its :func:`usage_counts`, without a shuffle."""
    rows = _per_window(counts, ["metric", "account_id", "user_id", "module"], "value", check_windows(windows), bounds)
    return rows.select(*REPORT_COLUMNS)


def _long_form(acts: DataFrame, mods: DataFrame, uniq: DataFrame, lead=()) -> DataFrame:
    """The three metrics as one table, ``lead`` columns first."""
    null = F.lit(None).cast("string")
    out = (
        acts.select(*lead, "client", "window_days", F.lit(METRIC_ACTIVITIES).alias("metric"), "account_id", "user_id", "module", "value")
        .unionByName(
            mods.select(*lead, "client", "window_days", F.lit(METRIC_MODULES).alias("metric"), "account_id", "user_id", null.alias("module"), "value")
        )
        .unionByName(
            uniq.select(*lead, "client", "window_days", F.lit(METRIC_UNIQUES).alias("metric"), "account_id", null.alias("user_id"), null.alias("module"), "value")
        )
    )
    return out.select(*lead, *REPORT_COLUMNS)


def usage_reports(daily: DataFrame, run_dates, windows=DEFAULT_WINDOWS, touched: DataFrame | None = None) -> DataFrame:
    """The usage reports of many run dates at once, tagged with ``run_date``.

    ``daily`` has the different :data:`ACTIVITY_KEYS` of each ``event_date``; it is read once for each metric.
    A day is the latest one before a run date exactly when that run date comes after it and not
    after the next day of the same key, so each key gives one row per run date.  Those rows are
    many times the events.  They are made where their group is counted, after the only shuffle,
    and are neither moved nor saved.  With ``touched``, only the figures of groups that occur in
    those :data:`ACTIVITY_KEYS` are computed.
    """
    ws, dates = check_windows(windows), sorted(set(run_dates))
    day, spark = F.col("event_date"), daily.sparkSession
    if dates:
        daily = daily.where((day < F.lit(dates[-1])) & (day >= F.lit(dates[0] - dt.timedelta(days=ws[-1]))))
    all_dates = F.array(*[F.lit(d) for d in dates]).cast("array<date>")
    # each row becomes up to one for each run date after the shuffle: as many more tasks keep them small
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) * max(1, len(dates) // 8)

    def counts(group, counted: str) -> DataFrame:
        keys = ["client", *group, counted]
        own = daily
        if touched is not None:
            groups = touched.select("client", *group).distinct()
            own = own.join(groups, reduce(Column.__and__, [own[c].eqNullSafe(groups[c]) for c in groups.columns]), "left_semi")
        own = own.select(*keys, day).repartition(tasks, "client", *group).distinct()
        until = F.least(F.lead(day).over(Window.partitionBy(*keys).orderBy(day)), F.date_add(day, ws[-1]))
        state = own.withColumn("until", until).select(
            F.explode(F.filter(all_dates, lambda t: (t > day) & (t <= F.col("until")))).alias("run_date"), *keys, day.alias("last_day")
        )
        return count_in_windows(state, group, counted, "value", F.col("run_date"), ws, lead_keys=("run_date",))

    metrics = counts(MODULE_KEYS[1:], "activity"), counts(USER_KEYS[1:], "module"), counts(["account_id"], "user_id")
    return _long_form(*metrics, lead=("run_date",))


def usage_report(events: DataFrame, as_of, windows=DEFAULT_WINDOWS, bounds: str = "default") -> DataFrame:
    """All three metrics for every client and window, as one long table.

    ``metric`` is 'activities' (per account, user and module), 'modules' (per account and
    user; module is null) or 'uniques' (per account; user and module are null).
    """
    return counts_by_window(usage_counts(events, as_of, windows, bounds), windows, bounds)


def approx_unique_users_per_account(
    events: DataFrame,
    as_of,
    windows=DEFAULT_WINDOWS,
    bounds: str = "default",
    lg_config_k: int = HLL_LG_CONFIG_K,
) -> DataFrame:
    """Approximate distinct users per client and account in each window.

    Days are put into age bands, each ending at a window's length.  One HyperLogLog sketch
    per client, account and band is built map-side; each window unions its bands' sketches.
    """
    t = as_date(as_of)
    ws = check_windows(windows)
    banded = (
        events.where(in_trailing_window("event_date", t, ws[-1], bounds))
        .groupBy("client", "account_id", F.array_min(windows_containing("event_date", t, ws, bounds)).alias("band"))
        .agg(F.hll_sketch_agg("user_id", lg_config_k).alias("sketch"))
    )
    longer = F.filter(F.array(*[F.lit(n) for n in ws]), lambda n: n >= F.col("band"))
    merged = banded.withColumn("window_days", F.explode(longer)).groupBy("client", "window_days", "account_id").agg(
        F.hll_union_agg("sketch", True).alias("sketch")
    )
    return merged.select(
        "client", "window_days", "account_id", F.hll_sketch_estimate("sketch").cast("long").alias("num_users")
    )


def user_turnover_per_account(events: DataFrame, as_of, windows) -> DataFrame:
    """Users each account kept, gained and lost between two periods of equal length.

    For each window of ``N`` days, the current period is the ``N`` days before the run date and
    the previous one the ``N`` days before those.  Users are first reduced to one row that says
    in which periods they occur, so a large account is small before it is counted.  Accounts
    with only null users get zeros; accounts without rows in both periods get none.
    """
    t = as_date(as_of)
    ws = sorted({int(n) for n in windows})
    age = age_in_days("event_date", t)
    inside = events.where(in_trailing_window("event_date", t, 2 * ws[-1]))
    now = [F.bool_or(age <= n).alias(f"now_{n}") for n in ws]
    before = [F.bool_or((age > n) & (age <= 2 * n)).alias(f"before_{n}") for n in ws]
    users = inside.groupBy(*USER_KEYS).agg(*now, *before)
    known = F.col("user_id").isNotNull()
    measures = []
    for n in ws:
        cur, prev = F.col(f"now_{n}"), F.col(f"before_{n}")
        measures.append(
            F.struct(
                F.lit(n).alias("window_days"),
                F.count_if(known & cur & prev).alias("kept_users"),
                F.count_if(known & cur & ~prev).alias("gained_users"),
                F.count_if(known & ~cur & prev).alias("lost_users"),
                F.bool_or(cur | prev).alias("seen"),
            )
        )
    accounts = users.groupBy("client", "account_id").agg(F.array(*measures).alias("periods"))
    return accounts.select("client", "account_id", F.inline("periods")).where("seen").select(
        "client", "window_days", "account_id", "kept_users", "gained_users", "lost_users"
    )
