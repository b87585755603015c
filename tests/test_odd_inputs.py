"""Inputs that are rare in practice and easy to get wrong, with hand-written results."""

import datetime as dt
from usagelens.sources.inference import infer_event_schema
from usagelens.sources.landing import parse_events, quarantine
from usagelens.sources.snapshot import parse_snapshot_lines

PATH = "landing/acme/2026-01-31/"


def files(spark, *bodies):
    return spark.createDataFrame([(f"{PATH}{i}.json", b) for i, b in enumerate(bodies)], "file_path string, body string")


def test_only_whole_json_objects_are_events(spark):
    df = files(
        spark,
        '{"event_id":1} junk\n{"event_id":2}{"event_id":3}\n\t{"event_id":4}\n{"event_id":5},{"event_id":6}\n{"event_id":7}',
        '[{"event_id":10}] junk',
        '[{"event_id":11}, "{\\"event_id\\":12}", 13, {"event_id":14}]',
        '{"event_id":20,"user_id":NaN}\n{"event_id":21}]\n{"event_id":22}],[{"event_id":23}\n[{"event_id":24}]\nnull\n{"user_id":"a"}',
        ' [ {"event_id":30}, null, {"event_id":31} ] ',
        '[{"event_id":40}],[{"event_id":41}]',
        "[]",
    )
    assert sorted(r.event_id or 0 for r in parse_events(df).collect()) == [0, 4, 7, 11, 14, 30, 31]
    bad = [(0, 1), (0, 2), (0, 4), (1, None), (3, 1), (3, 2), (3, 3), (3, 4), (3, 5), (5, None)]
    assert sorted((int(r.file_path[-6]), r.line_no) for r in quarantine(df).collect()) == bad


def test_times_without_zone_or_clock(spark):
    df = files(spark, '{"event_id":1,"ts":"2026-01-31"}\n{"event_id":2,"ts":"2026-01-31T10:00:00"}\n{"event_id":3,"ts":"2026-01-31T10:00:00+02:00"}')
    got = {r.event_id: r.t for r in parse_events(df).selectExpr("event_id", "date_format(event_ts, 'dd HH:mm') AS t").collect()}
    assert got == {1: "31 00:00", 2: "31 10:00", 3: "31 08:00"}


def test_fractions_and_deep_nesting_show_in_the_schema(spark):
    deep = '{"a":' * 40 + "1" + "}" * 40
    df = files(spark, f'{{"whole":1,"part":1.0,"deep":{deep}}}\n{{"whole":2,"part":10}}')
    got = {r.field: r.data_type for r in infer_event_schema(df).collect()}
    assert got == {"whole": "bigint", "part": "double", "deep": "struct<a:" * 40 + "bigint" + ">" * 40}


def test_very_long_csv_fields(spark):
    long = 'x,""' * 50_000
    rows = [("f", 1, "a,b"), ("f", 2, f'"{long}",'), ("f", 3, '"",y'), ("f", 4, '"open,y'), ("f", 5, "one"), ("f", 6, "1,2,3")]
    df = parse_snapshot_lines(spark.createDataFrame(rows, "file_path string, line_no int, line string"), ["a", "b"])
    assert sorted(map(tuple, df.collect())) == [("", "y"), (long.replace('""', '"'), None)]
