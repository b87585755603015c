"""Named queries over a folder of tables.

Every function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one Parquet file
per table (``click_events``, ``landing_files``, ``snapshot_lines``, ``client_zones``,
``daily_runs``), and returns a DataFrame.  Parameters default to the example run date and
the eight standard windows; call the operators directly for others.  Queries that write
put their files in a fresh folder under the session's checkpoint root and return what
they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagelens.config import DEFAULT_AS_OF, DEFAULT_RETENTION_DAYS, DEFAULT_WINDOWS, PAYLOAD_COLUMNS
from usagelens.operators import filters, history, localize, metrics, quality, sessions
from usagelens.plans import jobs
from usagelens.session import new_work_dir
from usagelens.streaming import jobs as stream_jobs
from usagelens.streaming import sources as stream_sources
from usagelens.sinks import compaction, csv_export, history_store, reports
from usagelens.operators import windows as windows_ops
from usagelens.sources import events as ev_src
from usagelens.sources import inference, landing, listing, snapshot
from usagelens.sources.events import valid_events
from usagelens.sources.tables import read_table

AS_OF = DEFAULT_AS_OF


def click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "click_events")


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events of valid day folders with ``client`` and ``event_date`` from the path."""
    return valid_events(click_events(spark, tables_dir))


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


# ---------------------------------------------------------------- metrics


def unique_users_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.unique_users_per_account(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def modules_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.modules_per_user(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def activities_per_user_module(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.activities_per_user_module(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def activities_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.activities_literal(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def unique_users_literal(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.unique_users_literal(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.usage_report(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def last_seen_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.last_seen_state(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)


def approx_unique_users_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.approx_unique_users_per_account(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


def user_turnover_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    # two periods of the longest window would not fit the year of history
    return metrics.user_turnover_per_account(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS[:-1])


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions.user_sessions(events(spark, tables_dir))


# ---------------------------------------------------------------- filters and windows

FIRST_DAY_OF_MONTH_BEFORE = "2026-01-01"


def _unchanged(spark: SparkSession, tables_dir: str, keep) -> DataFrame:
    ce = click_events(spark, tables_dir)
    return keep(valid_events(ce)).select(*ce.columns)


def filter_trailing_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unchanged(spark, tables_dir, lambda ev: filters.filter_trailing_window(ev, AS_OF, 7))


def filter_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unchanged(spark, tables_dir, lambda ev: filters.filter_retention(ev, AS_OF, DEFAULT_RETENTION_DAYS))


def filter_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unchanged(spark, tables_dir, lambda ev: filters.filter_since(ev, FIRST_DAY_OF_MONTH_BEFORE))


def assign_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    tagged = windows_ops.assign_windows(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)
    return tagged.select("event_id", "file_path", "client", "event_date", "window_days", "window_start")


def window_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows_ops.window_coverage(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)


# ---------------------------------------------------------------- path columns


def date_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_src.tag_date_folder(click_events(spark, tables_dir)).select("event_id", "file_path", "date_str")


def client_from_path(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_src.tag_client(click_events(spark, tables_dir)).select("event_id", "file_path", "client")


def parse_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_src.parse_event_date(click_events(spark, tables_dir)).select("event_id", "file_path", "event_date")


def localize_event_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "client_zones")
    out = localize.localize_event_date(events(spark, tables_dir), zones)
    return out.select("event_id", "file_path", "client", "time_zone", "local_date")


def usage_report_local_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    zones = read_table(spark, tables_dir, "client_zones")
    local = localize.events_by_local_day(events(spark, tables_dir), zones)
    return metrics.usage_report(local, AS_OF, DEFAULT_WINDOWS)


# ---------------------------------------------------------------- history


def backfill_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.backfill_history(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)


def landed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.parse_events(landing_files(spark, tables_dir))


def snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot.parse_snapshot_lines(read_table(spark, tables_dir, "snapshot_lines"))


def roll_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.roll_history(snapshot_rows(spark, tables_dir), landed_events(spark, tables_dir), AS_OF)


def merge_landing_into_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = ev_src.as_history(click_events(spark, tables_dir))
    landed = _ingest(spark, landing_files(spark, tables_dir), "merge_landing_into_history")
    return history.merge_landing_into_history(current, landed, AS_OF)


def _reload(spark: SparkSession, tables_dir: str, name: str) -> tuple[DataFrame, jobs.Layout]:
    """Apply all reload requests to a saved copy of the history; returns their reports and where it is."""
    layout = _layout(spark, name)
    history_store.write_history(ev_src.as_history(click_events(spark, tables_dir)), layout.history)
    landed = jobs.ingest(landing_files(spark, tables_dir), layout.quarantine)
    return jobs.reload_job(spark, read_table(spark, tables_dir, "daily_runs"), landed, layout), layout


def reload_client_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events each request finds in its client-days, after reloading them."""
    _, layout = _reload(spark, tables_dir, "reload_client_days")
    requests = history.reload_requests(read_table(spark, tables_dir, "daily_runs"), history_store.list_client_days(spark, layout.history))
    return history.reload_client_days(requests, history_store.read_history(spark, layout.history, client_days=requests))


def reload_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _reload(spark, tables_dir, "reload_reports")[0]


def recover_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events added to a saved copy of the history for client-days that it lacked."""
    layout = _layout(spark, "recover_missing_days")
    history_store.write_history(ev_src.as_history(click_events(spark, tables_dir)), layout.history)
    landed = jobs.ingest(landing_files(spark, tables_dir), layout.quarantine)
    found = jobs.recover_missing_days(spark, landed, snapshot_rows(spark, tables_dir), AS_OF, layout)
    return found.select("client", "event_date", "source", *PAYLOAD_COLUMNS)


# ---------------------------------------------------------------- monitoring


def expired_client_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.expired_client_days(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)


def history_expiry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.history_expiry_plan(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.history_gaps(events(spark, tables_dir), landed_events(spark, tables_dir), AS_OF)


def history_partition_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.history_partition_inventory(events(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_event_report(events(spark, tables_dir))


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(events(spark, tables_dir))


def pending_client_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.pending_client_days(_landing_paths(spark, tables_dir), events(spark, tables_dir), AS_OF)


def _landing_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev_src.valid_events(landing_files(spark, tables_dir).select("file_path"))


# ---------------------------------------------------------------- listings


def list_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.list_clients(click_events(spark, tables_dir), landing_files(spark, tables_dir))


def list_client_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listing.list_client_dates(
        click_events(spark, tables_dir),
        landing_files(spark, tables_dir),
        first_day="2025-12-01",
        last_day="2026-01-31",
    )


# ---------------------------------------------------------------- raw minute files


def _ingest(spark: SparkSession, files: DataFrame, name: str) -> DataFrame:
    """Parse files, saving what cannot be parsed in a fresh folder."""
    return jobs.ingest(files, _layout(spark, name).quarantine)


def ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, landing_files(spark, tables_dir), "ingest_landing_files")


def validate_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.validate(landing_files(spark, tables_dir))


def quarantine_malformed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing.quarantine(landing_files(spark, tables_dir))


def field_presence_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.field_presence_by_day(landing.event_objects(landing_files(spark, tables_dir)))


def infer_event_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inference.infer_event_schema(landing_files(spark, tables_dir))


def scan_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landing.files_of_day(landing_files(spark, tables_dir), "big co", "2026-01-31")
    return _ingest(spark, files, "scan_day")


def scan_date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landing.files_of_date_range(landing_files(spark, tables_dir), "2026-01-25", "2026-01-31")
    return _ingest(spark, files, "scan_date_range")


def scan_snapshot_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_rows(spark, tables_dir)


# ---------------------------------------------------------------- writers and whole jobs


def _layout(spark: SparkSession, name: str) -> jobs.Layout:
    return jobs.Layout(new_work_dir(spark, name))


def write_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'write_csv')}/history.csv"
    year = history.backfill_history(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)
    if not csv_export.write_csv(csv_export.snapshot_layout(year), path, single_file=True):
        return spark.createDataFrame([], snapshot.snapshot_schema())
    return csv_export.read_single_file(spark, path)


def write_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = f"{new_work_dir(spark, 'write_reports')}/reports"
    report = metrics.usage_report(events(spark, tables_dir), AS_OF, DEFAULT_WINDOWS)
    if not reports.write_reports(report, root, AS_OF):
        return spark.createDataFrame([], reports.REPORT_SCHEMA_WITH_RUN_DATE)
    return reports.read_reports(spark, root, AS_OF)


def write_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'write_snapshot')}/history"
    year = history.backfill_history(events(spark, tables_dir), AS_OF, DEFAULT_RETENTION_DAYS)
    history_store.write_history(year, path, AS_OF, DEFAULT_RETENTION_DAYS, mode="replace")
    return history_store.read_history(spark, path)


def compact_client_day_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'compact_client_day_files')}/events"
    compaction.write_compacted(landed_events(spark, tables_dir), path)
    return compaction.read_compacted(spark, path)


def daily_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    current = ev_src.as_history(click_events(spark, tables_dir))
    return jobs.daily_run(spark, landing_files(spark, tables_dir), AS_OF, _layout(spark, "daily_run"), stored=current)


def cold_start_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.cold_start_run(spark, events(spark, tables_dir), AS_OF, _layout(spark, "cold_start_run"))


def warm_start_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return jobs.warm_start_run(
        spark, snapshot_rows(spark, tables_dir), landing_files(spark, tables_dir), AS_OF, _layout(spark, "warm_start_run")
    )


def replay_run_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    runs = read_table(spark, tables_dir, "daily_runs")
    return jobs.replay_run_calendar(runs, events(spark, tables_dir), DEFAULT_WINDOWS)


def restate_past_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    layout = _layout(spark, "restate_past_reports")
    landed = jobs.ingest(landing_files(spark, tables_dir), layout.quarantine)
    current = ev_src.as_history(click_events(spark, tables_dir))
    return jobs.restate_past_reports(read_table(spark, tables_dir, "daily_runs"), current, landed, layout)


# ---------------------------------------------------------------- streaming


def stream_ingest_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_ingest_landing_files")
    files = stream_sources.table_stream(spark, tables_dir, "landing_files")
    stream_jobs.ingest_stream(files, f"{work}/out", f"{work}/checkpoints")
    return stream_jobs.read_ingested(spark, f"{work}/out")


def stream_daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_daily_active_users")
    rows = stream_sources.table_stream(spark, tables_dir, "click_events")
    stream_jobs.active_users_stream(rows, f"{work}/out", f"{work}/checkpoints")
    return stream_jobs.daily_active_users(spark, f"{work}/out")


def stream_usage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    work = new_work_dir(spark, "stream_usage_report")
    current = ev_src.as_history(click_events(spark, tables_dir))
    files = stream_sources.table_stream(spark, tables_dir, "landing_files")
    stream_jobs.usage_report_stream(spark, current, files, AS_OF, f"{work}/out", f"{work}/checkpoints")
    return stream_jobs.read_live_report(spark, f"{work}/out")
