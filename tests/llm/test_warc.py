"""ARC to WARC over hand-built archives of both versions."""

import base64
import gzip
import hashlib
import io
import time

from adrank.llm.warc import arc_records, convert_arc, read_arc, read_warc, unpacked

HTTP = b"HTTP/1.0 200 OK\r\nContent-Length: %d\r\n\r\n"


def arc_file(version, pages):
    """A made-up archive: url, date and payload of each page."""
    def record(url, date, body, kind="text/html"):
        middle = f"{kind} 200 - - 0 a.arc" if version == 2 and kind == "text/html" else kind
        return f"{url} 1.2.3.4 {date} {middle} {len(body)}\n".encode() + body + b"\n"
    about = f"{version} 0 made-up\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    return record("filedesc://a.arc", "20010101000000", about, "text/plain") + b"".join(
        record(url, date, HTTP % len(payload) + payload) for url, date, payload in pages)


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def test_convert_and_read_back(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    latin = "café \r\n\r\n WARC/1.1".encode("latin-1")  # not valid UTF-8, with separators in it
    (tmp_path / "arc/one.arc").write_bytes(arc_file(1, [("http://a/x y", "20020304050607", latin), ("http://b/", "20020304050608", b"")]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc_file(2, [("http://c/", "20030304050607", latin), ("http://d/", "20030304050600", b"new")])))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert {url: (r.record_type, r.payload_bytes, r.payload_digest) for url, r in rows.items()} == {
        "http://a/x y": ("revisit", len(latin), sha1(latin)), "http://b/": ("response", 0, sha1(b"")),
        "http://c/": ("response", len(latin), sha1(latin)), "http://d/": ("response", 3, sha1(b"new"))}
    assert rows["http://a/x y"].refers_to == rows["http://c/"].record_id
    text = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").glob("part*"))
    assert b"WARC-Date: 2003-03-04T05:06:07Z" in text and latin in text
    assert text.count(latin) == 1


def test_large_minimum_keeps_small_payloads_as_responses(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc_file(1, [("http://a/", "20020304050607", b"x"), ("http://b/", "20020304050608", b"x")]))
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"), min_revisit_bytes=2)
    assert [r.record_type for r in read_warc(spark, str(tmp_path / "warc")).collect()] == ["response"] * 2


def test_version_without_a_description_goes_by_the_fields():
    body = arc_file(2, [("http://a/", "20020304050607", b"x")])
    part = body[body.index(b"http://a/"):]
    assert [r["status"] for r in arc_records(io.BytesIO(part))] == ["200"]


def test_damaged_archives(spark, tmp_path):
    """Made-up damage: noise between records, and an end that is cut off."""
    (tmp_path / "arc").mkdir()
    whole = arc_file(1, [("http://a/", "20020304050607", b"x"), ("http://b/", "20020304050608", b"yy")])
    middle = whole.index(b"http://b/")
    (tmp_path / "arc/noise.arc").write_bytes(whole[:middle] + b"noise\nmore noise here\n" + whole[middle:])
    (tmp_path / "arc/short.arc").write_bytes(whole[:-2])
    (tmp_path / "arc/empty.arc").write_bytes(b"")
    rows = read_arc(spark, str(tmp_path / "arc")).collect()
    assert sorted(r.payload for r in rows if r.error is None) == [b"x", b"x", b"yy"]
    assert sorted(r.error[:7] for r in rows if r.error) == ["cut off", "no head"]
    convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    assert sorted(r.record_type for r in read_warc(spark, str(tmp_path / "warc")).collect()) == ["response", "response", "revisit"]


def test_warc_files_of_other_tools(spark, tmp_path):
    """A made-up file with a member for each record: information, a request, a revisit without sizes, a broken one."""
    def record(kind, block, **fields):
        lines = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]
        return gzip.compress("\r\n".join(["WARC/1.0", *lines, "", ""]).encode() + block + b"\r\n\r\n")
    http = {"Content_Type": "application/http; msgtype=response"}
    (tmp_path / "a.warc.gz").write_bytes(
        record("warcinfo", b"software: x\r\n", Content_Type="application/warc-fields")
        + record("response", HTTP % 1 + b"x", **http) + gzip.compress(b"WARC/1.0\r\nWARC-Type: response\r\n\r\nlost\r\n")
        + record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", **http) + record("revisit", b"", WARC_Payload_Digest="sha1:ABC"))
    rows = read_warc(spark, str(tmp_path)).collect()
    assert [(r.record_type, r.payload_bytes, r.payload_digest) for r in rows if r.error is None] == [
        ("warcinfo", 13, sha1(b"software: x\r\n")), ("response", 1, sha1(b"x")), ("revisit", None, None), ("revisit", None, "ABC")]
    assert sum(r.error is not None for r in rows) == 1


def test_many_members_take_time_in_proportion():
    started = time.monotonic()
    member = gzip.compress(arc_file(1, [("http://a/", "20020304050607", bytes(range(256)) * 8)]))
    assert sum("body" in r for r in arc_records(unpacked(member * 20_000))) == 20_000
    assert time.monotonic() - started < 15
