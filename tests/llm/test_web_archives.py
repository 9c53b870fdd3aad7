"""Web archives: exact round trips, copies, and the layout of the normalised files."""

import base64
import gzip
import hashlib
import zlib

from kinora.llm import web_archives as wa

SCHEMA = "page_id long, url string, html string, key int, n string, path string"


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, 1, "n", "p") for i, u, h in rows], SCHEMA).repartition(3)


ROWS = [
    (1, "http://a.example/", "<p>one\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n</p>"),
    (2, "http://a.example/2", "same é"),
    (3, None, "same é"),
    (4, "http://b.example/line\r\nbreak: x", "same é"),
    (5, "http://b.example/", None),
    (6, "http://b.example/", ""),
    (7, "", "long " * 700_000),
    (None, "http://c.example/", "no id"),
]


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip(spark, tmp_path):
    archives = wa.archived(pages(spark, ROWS), str(tmp_path))
    found = {r.page_id: r for r in wa.read_archives(archives).collect()}
    assert len(found) == len(ROWS) == sum(r.n_records for r in archives.collect())
    for page_id, url, html in ROWS:
        row = found[None if page_id is None else str(page_id)]
        assert (row.payload_bytes, row.payload_digest) == (len((html or "").encode()), digest(html))
        whole = {2: "4", 3: "4", 5: "6"}.get(page_id)
        assert (row.record_type, row.refers_to) == (("revisit", whole) if whole else ("response", None))
        assert row.payload == (None if whole else (html or "").encode())
        assert row.url == (url if page_id != 4 else "http://b.example/line%0D%0Abreak:%20x")


def test_every_record_is_a_member_of_its_own(spark, tmp_path):
    archives = wa.archived(pages(spark, ROWS), str(tmp_path))
    for row in archives.collect():
        content = open(row.path, "rb").read()
        end = 0
        for line in open(row.path + wa.SIDECAR):
            offset, length, record_id = line.split(" ", 2)
            assert int(offset) == end
            end += int(length)
            member = zlib.decompressobj(wbits=31)
            text = member.decompress(content[int(offset) :])
            assert member.eof and len(member.unused_data) == len(content) - end
            assert text.startswith(b"WARC/1.1\r\n") and record_id.strip().encode() in text
        assert end == len(content)
    # The archives before were one stream, which no reader can enter in the middle.
    for path in (tmp_path / "whole").iterdir():
        stream = zlib.decompressobj(wbits=31)
        stream.decompress(path.read_bytes())
        assert stream.eof and not stream.unused_data


def test_foreign_archive(tmp_path):
    """A made-up archive with other line breaks, other record types and several members."""
    record = b"WARC/1.0\nWARC-Type: warcinfo\nWARC-Record-ID: <urn:x:1>\nContent-Length: 5\n\nab\ncd\n\n"
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(record * 2) + gzip.compress(record))
    assert wa.normalise(str(tmp_path / "a.warc.gz"), str(tmp_path / "b.warc.gz")) == 3
    lines = (tmp_path / f"b.warc.gz{wa.SIDECAR}").read_text().splitlines()
    content = (tmp_path / "b.warc.gz").read_bytes()
    for offset, length, _ in (line.split(" ", 2) for line in lines):
        member = gzip.decompress(content[int(offset) : int(offset) + int(length)])
        assert member.partition(b"\r\n\r\n")[2].startswith(b"ab\ncd")


def test_small_copies_and_no_pages(spark, tmp_path):
    archives = wa.archived(pages(spark, ROWS), str(tmp_path), least_bytes=1)
    found = wa.read_archives(archives, payloads=False).where("record_type = 'revisit'").collect()
    assert {r.page_id: r.refers_to for r in found} == {"2": "4", "3": "4"}
    assert wa.read_archives(wa.archived(pages(spark, ROWS).where("false"), str(tmp_path))).count() == 0
