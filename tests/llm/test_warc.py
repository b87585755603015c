import gzip
import hashlib
import os

from usagelens.llm.warc import arc_records, convert_arc, read_warc, warc_records


def arc(version, records):
    """An ARC file made up for the test."""
    names = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}[version]
    about = f"{version} 0 tests\n{names}\n".encode()
    more = {1: "", 2: "200 abc - 123 x.arc "}[version]
    first = f"filedesc://x.arc 0.0.0.0 20010203040506 text/plain {more}{len(about)}\n".encode() + about + b"\n"
    return first + b"".join(f"{uri} 1.2.3.4 {date} {mime} {more}{len(body)}\n".encode() + body + b"\n" for uri, date, mime, body in records)


HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
LONG = b"\r\n\r\nWARC/1.1\r\nhttp://x/ 1.1.1.1 20010101000000 text/html 5\n\xff\x00" * 40


def test_archives_survive_conversion(spark, tmp_path):
    os.mkdir(tmp_path / "arc")
    one = arc(1, [("http://a/1", "20010203040506", "text/html; charset=utf-8", HTTP + LONG), ("dns:a", "200102030405", "text/dns", b"a 1.2.3.4"), ("http://a/2", "20010203040507", "text/html", HTTP)])
    two = arc(2, [("http://b/1", "20020203040506", "text/html", HTTP + LONG), ("http://b/2", "20020203040506", "text/html", HTTP + b"small"), ("http://b/3", "20020203040506", "text/html", HTTP + b"small")])
    (tmp_path / "arc" / "1.arc.gz").write_bytes(gzip.compress(one[:300]) + gzip.compress(one[300:]))
    (tmp_path / "arc" / "2.arc").write_bytes(b"no header\n" + two[:-3])
    (tmp_path / "arc" / "3.arc").write_bytes(b"")
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = read_warc(spark, str(tmp_path / "warc")).collect()
    by_uri = {r.fields.get("warc-target-uri"): r for r in rows}
    assert len(rows) == 8 and [r.fields["warc-type"] for r in rows].count("warcinfo") == 2
    kept, again = by_uri["http://b/1"], by_uri["http://a/1"]
    assert bytes(kept.payload) == LONG and kept.fields["warc-date"] == "2002-02-03T04:05:06Z" and bytes(kept.head) == HTTP
    assert again.fields["warc-type"] == "revisit" and bytes(again.payload) == b"" and again.fields["warc-refers-to"] == kept.fields["warc-record-id"]
    assert again.fields["warc-payload-digest"] == kept.fields["warc-payload-digest"] == "sha1:" + hashlib.sha1(LONG).hexdigest()
    assert by_uri["dns:a"].fields["warc-type"] == "resource" and bytes(by_uri["http://a/2"].payload) == b""
    assert by_uri["http://b/2"].fields["warc-type"] == "response"
    assert bytes(by_uri["http://b/3"].payload) == b"sma" and by_uri["http://b/3"].fields["warc-truncated"] == "length"


def test_odd_archives():
    assert [*arc_records(b"")] == [*arc_records(b"\n\njunk")] == [*warc_records(b"")] == [*warc_records(b"WARC/1.0\r\nx")] == []
    record = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n"
    assert [b for _, b in warc_records(gzip.compress(record) + gzip.compress(record))] == [b"ab", b"ab"]
