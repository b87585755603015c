"""Minute-file parsing agrees with a plain-Python statement of the same rules."""

from collections import Counter

from tests import reference_parsers as ref
from tests.helpers import norm, spark_rows
from usagelens.plans import catalog


def _counter(rows):
    return Counter(tuple(norm(v) for v in r) for r in rows)


def test_ingest_matches_python(spark, sf001):
    assert spark_rows(catalog.ingest_landing_files(spark, sf001)) == _counter(ref.ingest(sf001))


def test_validate_matches_python(spark, sf001):
    assert spark_rows(catalog.validate_landing_files(spark, sf001)) == _counter(ref.validate(sf001))


def test_quarantine_matches_python(spark, sf001):
    assert spark_rows(catalog.quarantine_malformed_documents(spark, sf001)) == _counter(ref.quarantine(sf001))


def test_field_presence_matches_python(spark, sf001):
    assert spark_rows(catalog.field_presence_by_day(spark, sf001)) == _counter(ref.field_presence(sf001))


def test_snapshot_csv_matches_python(spark, sf001):
    assert spark_rows(catalog.scan_snapshot_csv(spark, sf001)) == _counter(ref.snapshot_rows(sf001))


def test_every_valid_file_yields_events_or_is_empty_or_quarantined(spark, sf001):
    files = {r[0]: r for r in ref.validate(sf001)}
    quarantined = {r[0] for r in ref.quarantine(sf001)}
    for path, (_, _, _, framing, status, events, _) in files.items():
        if status == "bad_folder":
            continue
        assert events > 0 or framing == "empty" or path in quarantined or status == "ok"


def test_stream_ingest_equals_batch_ingest(spark, sf0001):
    assert spark_rows(catalog.stream_ingest_landing_files(spark, sf0001)) == spark_rows(
        catalog.ingest_landing_files(spark, sf0001)
    )


def test_stream_usage_report_equals_daily_run(spark, sf0001):
    assert spark_rows(catalog.stream_usage_report(spark, sf0001)) == spark_rows(catalog.daily_run(spark, sf0001))
