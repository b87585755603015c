"""Whole jobs: daily run, cold and warm start, calendar replay and reloads.

Each job is a short sequence of distributed steps whose number does not grow with the
number of clients or windows.  Intermediate tables that later steps read more than once
are saved in the shared checkpoint folder, so a lost executor costs a re-read of
that table and a rerun of the job with the same inputs rewrites the same outputs.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.config import DEFAULT_RETENTION_DAYS, DEFAULT_WINDOWS, HISTORY_COLUMNS, REPORT_COLUMNS, as_date, check_windows
from usagelens.operators import history as hist
from usagelens.operators import metrics
from usagelens.operators.filters import filter_retention
from usagelens.session import checkpoint_root, new_work_dir, path_exists, saved
from usagelens.sinks import history_store, reports
from usagelens.sinks.csv_export import snapshot_layout, write_csv
from usagelens.sinks.layout import balanced_for_write
from usagelens.sources import landing, snapshot

#: Reports of scheduled runs that are computed at the same time.
REPORTS_AT_ONCE = 4


@dataclass(frozen=True)
class Layout:
    """Where a deployment keeps its outputs, all under one root on shared storage."""

    root: str

    @property
    def history(self) -> str:
        return f"{self.root}/history"

    @property
    def snapshot(self) -> str:
        return f"{self.root}/snapshot"

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def report_and_write(spark: SparkSession, events: DataFrame, layout: Layout, as_of, windows) -> DataFrame:
    """Compute the usage report of ``as_of`` once, write it, and return it."""
    return _write_counts(saved(metrics.usage_counts(events, as_of, windows), "report"), layout, as_of, windows)


def _write_counts(counts: DataFrame, layout: Layout, as_of, windows) -> DataFrame:
    """Write the report that has these counts, and return it."""
    report = metrics.counts_by_window(counts, windows)
    # a group's rows for all windows are made after the shuffle
    spread = balanced_for_write(counts, ("metric", "client"), ("account_id", "user_id"))
    reports.write_reports(report, layout.reports, as_of, spread=metrics.counts_by_window(spread, windows))
    return report


def report_saved(spark: SparkSession, layout: Layout, as_of, windows, retention_days: int) -> DataFrame:
    """Report on the saved history, from its daily state; no event is read."""
    daily = history_store.read_daily_state(spark, layout.history, as_of, retention_days)
    return report_and_write(spark, metrics.by_module(daily), layout, as_of, windows)


def ingest(files: DataFrame, quarantine_dir: str) -> DataFrame:
    """Events of the given minute files; what cannot be parsed is saved in ``quarantine_dir``.

    Every body is parsed once: both outputs come from the same saved units.
    """
    units = saved(landing.parsed_units(files), "units")
    landing.bad_units(units).write.mode("overwrite").parquet(quarantine_dir)
    return landing.events_of(units)


def recover_missing_days(
    spark: SparkSession, landed: DataFrame, saved: DataFrame, as_of, layout: Layout, retention_days: int = DEFAULT_RETENTION_DAYS
) -> DataFrame:
    """Add the client-days that the saved history lacks, and return their events with their ``source``.

    Client-days that the history holds are neither read nor written, so a second run finds nothing to add.
    """
    checkpoint_root(spark)
    held = history_store.list_client_days(spark, layout.history)
    found = hist.recover_missing_days(held, landed, saved, as_of, retention_days).checkpoint(eager=True)
    if not found.isEmpty():
        history_store.write_history(found, layout.history, mode="upsert")
    return found


def _ingest_for(files: DataFrame, layout: Layout, as_of) -> DataFrame:
    return ingest(files, f"{layout.quarantine}/run_date={as_date(as_of).isoformat()}")


def merge_into_saved(
    spark: SparkSession, landed: DataFrame, layout: Layout, as_of=None, retention_days: int = DEFAULT_RETENTION_DAYS, stored: DataFrame | None = None
) -> None:
    """Upsert landed events into the saved history by file path, and let days expired by ``as_of`` go.

    Only client-days with landed events are read and written.  Without a saved history, one
    starts from ``stored`` (history rows from elsewhere, if there are any) and the landed events.
    """
    if history_store.history_exists(spark, layout.history):
        touched = landed.select("client", "event_date").distinct()
        current, mode = history_store.read_history(spark, layout.history, client_days=touched), "upsert"
    else:
        current, mode = landed.limit(0) if stored is None else stored, "replace"
    merged = hist.merge_landing_into_history(current, landed, as_of, retention_days)
    history_store.write_history(merged, layout.history, as_of, retention_days, mode=mode)


def daily_run(
    spark: SparkSession,
    landing_files: DataFrame,
    as_of,
    layout: Layout,
    stored: DataFrame | None = None,
    windows=DEFAULT_WINDOWS,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Merge newly landed files into the history, save it, and report.

    1. Parse the landed files with the declared event schema; quarantine bad content.
    2. Upsert them into the saved history (:func:`merge_into_saved`) and drop expired days from it.
    3. Compute the three metrics for every client and window from the saved daily state and write
       them under the run date, replacing any earlier copy.

    A run that was stopped is simply run again: the saved history changes only when its new
    version is complete, and merging the same files twice gives the same history.
    Returns the report.
    """
    checkpoint_root(spark)
    merge_into_saved(spark, _ingest_for(landing_files, layout, as_of), layout, as_of, retention_days, stored)
    return report_saved(spark, layout, as_of, windows, retention_days)


def cold_start_run(
    spark: SparkSession,
    stored_events: DataFrame,
    as_of,
    layout: Layout,
    windows=DEFAULT_WINDOWS,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """First run without saved history: rebuild the year, save it, and report.

    ``stored_events`` are event rows with ``client`` and ``event_date`` (for example from
    :func:`usagelens.sources.events.valid_events`).
    """
    checkpoint_root(spark)
    year = hist.backfill_history(stored_events, as_of, retention_days)
    history_store.write_history(year, layout.history, as_of, retention_days, mode="replace")
    return report_saved(spark, layout, as_of, windows, retention_days)


def warm_start_run(
    spark: SparkSession,
    snapshot_rows: DataFrame,
    landing_files: DataFrame,
    as_of,
    layout: Layout,
    windows=DEFAULT_WINDOWS,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Run from a saved CSV history: roll it forward, save it again, and report.

    ``snapshot_rows`` are the saved CSV's rows (see :mod:`usagelens.sources.snapshot`).  The
    rolled history is checkpointed, saved in the same CSV layout for the next run, and
    reported on.
    """
    checkpoint_root(spark)
    landed = _ingest_for(landing_files, layout, as_of)
    rolled = hist.roll_history(snapshot_rows, landed, as_of, retention_days).checkpoint(eager=True)
    write_csv(snapshot_layout(rolled), layout.snapshot, single_file=False)
    return report_and_write(spark, rolled, layout, as_of, windows)


def read_saved_snapshot(spark: SparkSession, layout: Layout) -> DataFrame:
    """The CSV history saved by :func:`warm_start_run`, for the next run."""
    return snapshot.read_snapshot_csv(spark, layout.snapshot)


def replay_run_calendar(
    runs: DataFrame,
    events: DataFrame,
    windows=DEFAULT_WINDOWS,
) -> DataFrame:
    """Usage reports for every distinct requested run date, tagged with ``run_date``.

    Reruns and reloads of a date add nothing.  Events are first reduced to one row per
    (client, account, user, module, activity) and day, which is saved once for all reports.
    There is at most one distinct run date for each calendar day, so they fit a literal list.
    """
    return metrics.usage_reports(_daily(events), _run_dates(runs), windows)


def _daily(events: DataFrame) -> DataFrame:
    """The different keys of each day, saved."""
    return saved(events.select(*metrics.ACTIVITY_KEYS, "event_date").distinct(), "daily")


def _run_dates(runs: DataFrame) -> list[dt.date]:
    return sorted(r[0] for r in runs.select("as_of").distinct().collect() if r[0] is not None)


def scheduled_runs(spark: SparkSession, files: DataFrame, runs: DataFrame, layout: Layout, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Every requested run over a folder tree that keeps growing, in the order of the requests.

    ``files`` are the tree's files as they are now.  A run takes those present at its ``requested_at`` that no
    earlier one has taken.  They extend the saved history, or start it; then the run reports on its ``as_of``.
    Which files were taken is saved after the history: a run stopped in between takes them again, which
    changes nothing.  No day expires here, since a later run may have an earlier date.

    The files are read and parsed once for all runs.  A saved version of the history never changes, so
    reports are computed while later runs extend it.  Returns all reports with ``run_id`` and ``run_date``;
    a run has no rows as long as there is no history.
    """
    checkpoint_root(spark)
    taken, work = f"{layout.root}/taken", new_work_dir(spark, "scheduled_runs")
    calendar = runs.select("run_id", "as_of", "requested_at").orderBy("requested_at", "run_id").collect()
    schema = f"run_id BIGINT, {reports.REPORT_SCHEMA_WITH_RUN_DATE}"
    if not calendar:
        return spark.createDataFrame([], schema)
    earlier = F.filter(F.array(*[F.lit(run.requested_at) for run in calendar]), lambda at: at < F.col("modified_ts"))
    new = files.withColumn("run", F.size(earlier)).where(F.col("run") < len(calendar))
    if path_exists(spark, taken):
        known = spark.read.schema("file_path STRING, modified_ts TIMESTAMP").parquet(taken)
        new = new.join(known, ["file_path", "modified_ts"], "left_anti")
    units = landing.parsed_units(new, carry=["run"])
    units.hint("rebalance", "run").write.partitionBy("run").parquet(f"{work}/units")
    units = spark.read.schema(units.schema).parquet(f"{work}/units")
    arrived = saved(new.select("file_path", "modified_ts", "run"), "arrived")
    with_files = {row.run for row in arrived.select("run").distinct().collect()}

    def report(run, daily: DataFrame) -> None:
        found = f"{work}/reports/run_id={run.run_id}"
        metrics.usage_report(metrics.by_module(daily), run.as_of, windows).select(F.lit(run.as_of).alias("run_date"), *REPORT_COLUMNS).write.parquet(found)
        reports.write_reports(spark.read.schema(reports.REPORT_SCHEMA_WITH_RUN_DATE).parquet(found), f"{layout.reports}/run_id={run.run_id}", run.as_of)

    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        reported = []
        for nth, run in enumerate(calendar):
            if nth in with_files:
                own = units.where(F.col("run") == nth)
                landing.bad_units(own).write.mode("overwrite").parquet(f"{layout.quarantine}/run_id={run.run_id}")
                merge_into_saved(spark, landing.events_of(own), layout)
                arrived.where(F.col("run") == nth).select("file_path", "modified_ts").write.mode("append").parquet(taken)
            if history_store.history_exists(spark, layout.history):
                reported.append(pool.submit(report, run, history_store.read_daily_state(spark, layout.history)))
        for each in reported:
            each.result()
    if not reported:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{work}/reports").select("run_id", "run_date", *REPORT_COLUMNS)


def restate_past_reports(runs: DataFrame, events: DataFrame, landed: DataFrame, layout: Layout, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Figures of past reports that late or re-delivered files change, for every run date of ``runs``.

    Compares the reports over ``events`` with those over the history that has ``landed`` merged in.
    A figure depends on the events of its own group alone, so only clients with landed files are
    read, and only groups whose days differ between the two are compared.  Each report (run date,
    metric, client and window) with a changed figure is written anew under the layout, and all others
    stay.  Returns ``run_date``, the report's keys, ``published_value`` and ``restated_value``; null
    where that report lacks the key.
    """
    clients = landed.select("client").distinct()
    old = events.join(clients, events["client"].eqNullSafe(clients["client"]), "left_semi").select(*HISTORY_COLUMNS)
    before, after = _daily(old), _daily(hist.merge_landing_into_history(old, landed))
    touched = saved(before.subtract(after).unionByName(after.subtract(before)), "touched")
    dates = _run_dates(runs)
    published, restated = (metrics.usage_reports(daily, dates, windows, touched) for daily in (before, after))
    keys = [c for c in restated.columns if c != "value"]
    both = published.withColumnRenamed("value", "published_value").unionByName(restated.withColumnRenamed("value", "restated_value"), allowMissingColumns=True)
    # grouping treats null keys as equal, and each side has a key once
    values = both.groupBy(*keys).agg(F.max("published_value").alias("published_value"), F.max("restated_value").alias("restated_value"))
    changed = saved(values.where(~F.col("published_value").eqNullSafe(F.col("restated_value"))), "changed")
    reports.rewrite_reports(metrics.usage_reports(after, dates, windows), changed, layout.reports)
    return changed


def reload_job(
    spark: SparkSession,
    runs: DataFrame,
    landed: DataFrame,
    layout: Layout,
    windows=DEFAULT_WINDOWS,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Apply the ``reload`` requests of ``runs`` to the saved history and reissue their reports.

    Requests are handled in the order they were made.  Each replaces the client-days it names
    that have landed events, and leaves the others as saved.  Then the reports of all requests are computed
    together, each over the history as its request left it, since saved versions of the history never change.
    The reports of each run date are rewritten.  Returns those of every request with ``run_id`` and ``run_date``.
    """
    checkpoint_root(spark)
    landed = saved(landed, "landed")
    requested = saved(hist.reload_requests(runs, landed), "requested")
    requests = runs.where("kind = 'reload'").orderBy("requested_at", "run_id").select("run_id", "as_of").collect()
    if not requests:
        return spark.createDataFrame([], f"run_id BIGINT, {reports.REPORT_SCHEMA_WITH_RUN_DATE}")
    lists = []
    for nth, (run_id, as_of) in enumerate(requests):
        pairs = requested.where(F.col("run_id") == run_id).select("client", "event_date")
        # client-days are few beside the events, which stay where they are
        fresh = landed.join(F.broadcast(pairs), ["client", "event_date"], "left_semi")
        history_store.write_history(fresh, layout.history, mode="upsert")
        held = filter_retention(history_store.list_client_days(spark, layout.history), as_of, retention_days)
        lists.append(held.select("*", F.lit(nth).alias("run")))
    daily = history_store.read_daily_states(spark, layout.history, reduce(DataFrame.unionByName, lists))
    counts = metrics.usage_counts_of_runs(daily, [as_of for _, as_of in requests], windows)
    final = {as_of: own for (_, as_of), own in zip(requests, counts)}  # the last request of a date has its final report
    with ThreadPoolExecutor(REPORTS_AT_ONCE) as pool:
        list(pool.map(lambda as_of: _write_counts(final[as_of], layout, as_of, windows), final))
    found = [
        metrics.counts_by_window(own, windows).select(F.lit(run_id).cast("long").alias("run_id"), F.lit(as_of).alias("run_date"), *REPORT_COLUMNS)
        for (run_id, as_of), own in zip(requests, counts)
    ]
    return reduce(DataFrame.unionByName, found)
