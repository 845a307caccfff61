"""Archives: an exact round trip, and files that a reader of the format's rules accepts (invented pages)."""

import hashlib
import re

from barforge.llm import warc

PAGES = {
    1: ("http://a.example/1", "<p>" + "a page that comes twice " * 10 + "</p>"),
    2: ("http://a.example/2", "<p>" + "a page that comes twice " * 10 + "</p>"),
    3: (None, "tiny"),
    4: ("http://a.example/4", "tiny"),
    5: ("http://a.example/5", None),
    6: ("http://a.example/ 6\r\nX: y", ""),
    7: ("http://a.example/7", "WARC/1.1\r\nWARC-Type: response\r\n\r\nin a page\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 3),
    8: ("http://a.example/8", "ends with lines\r\n\r\n\r\n"),
    9: ("http://a.example/9", "é" * 5000),
    10: ("http://a.example/10", "é" * 5000),
    11: ("http://a.example/11", "\r\n" * 700),
}


def _pages(spark):
    return spark.createDataFrame([(i, *p, "x") for i, p in PAGES.items()], "page_id long, url string, html string, record string")


def _expected():
    first, found = {}, {}
    for i, (_, page) in PAGES.items():
        data = (page or "").encode()
        original = first.setdefault(data, i) if len(data) >= 100 else i
        kind = ("response", None) if original == i else ("revisit", str(original))
        found[str(i)] = (*kind, len(data), hashlib.sha256(data).hexdigest())
    return found


def test_round_trip_in_small_chunks(spark):
    read = warc.archive_pages(_pages(spark), chunk=64)
    got = [(r["record"], (r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"])) for r in read.collect()]
    assert len(got) == len(PAGES) and dict(got) == _expected()


def test_large_payloads_come_in_bounded_chunks(spark, tmp_path):
    warc.write_archives(_pages(spark), str(tmp_path / "out"), chunk=1000)
    chunks = {}
    for r in warc.read_archives(spark, str(tmp_path / "out")).collect():
        assert len(r["data"]) <= 1000
        chunks.setdefault(r["record"], {})[r["chunk_no"]] = bytes(r["data"])
    whole = {i: b"".join(parts[n] for n in range(1, len(parts) + 1)) for i, parts in chunks.items()}
    assert len(chunks["9"]) == 10 and whole == {str(i): b"" if i in (2, 10) else (p or "").encode() for i, (_, p) in PAGES.items()}


def test_files_follow_the_format(spark, tmp_path):
    """Read front to back by declared lengths only, as other tools do."""
    warc.write_archives(_pages(spark), str(tmp_path / "out"), chunk=500)
    records = []
    for file in (tmp_path / "out").glob("part-*"):
        data, at = file.read_bytes(), 0
        while at < len(data):
            head, _, _ = data[at:].partition(b"\r\n\r\n")
            version, *lines = head.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            assert version == "WARC/1.1" and re.fullmatch(r"<\S+>", fields["WARC-Record-ID"])
            at += len(head) + 4 + int(fields["Content-Length"])
            assert data[at : at + 4] == b"\r\n\r\n"
            at += 4
            records.append(fields["WARC-Type"])
    assert records.count("revisit") == 2 and records.count("response") == len(PAGES) - 2 and "continuation" in records


def test_no_pages(spark):
    assert warc.archive_pages(_pages(spark).limit(0)).count() == 0
