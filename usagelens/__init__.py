"""usagelens: clickstream usage analytics for many clients, on Spark.

Events are JSON documents in minute files stored under
``<root>/<client>/<yyyy-MM-dd>/<file>``.  The library turns them into a
partitioned event history that keeps a rolling year, and reports exact
usage statistics over trailing windows of 1 to 365 days:

* distinct activities per client, account, user and module;
* distinct modules per client, account and user;
* distinct users per client and account.

Sub-packages:

``functions``  column expressions (path parsing, JSON and CSV framing, dates)
``sources``    readers for raw minute files, the event table and CSV snapshots
``operators``  DataFrame -> DataFrame transformations (filters, windows, metrics,
               history maintenance, data-quality reports)
``sinks``      writers for the history, reports and CSV exports
``plans``      whole jobs (daily run, cold and warm start, replay, reload) and the
               catalogue of named queries over a folder of tables
``streaming``  Structured Streaming versions of ingestion and the metrics
"""

from usagelens.config import DEFAULT_AS_OF, DEFAULT_RETENTION_DAYS, DEFAULT_WINDOWS

__all__ = ["DEFAULT_AS_OF", "DEFAULT_RETENTION_DAYS", "DEFAULT_WINDOWS"]
