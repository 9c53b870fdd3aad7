"""Writes web pages as WARC archives, repairs archives that are one long gzip stream, and reads them back.

A record can be read on its own only if it is a gzip member of its own.  Many
archives are compressed as a whole instead, so reaching one record means
inflating all before it.  The normaliser inflates such a stream once, writes
every record as its own member, and lists where each lies in a sidecar file.
On the way it reduces pages that repeat another's content to revisit records:
only digests are compared between tasks, never the pages themselves.

Tasks write each file under a new name and report it when it is whole; what a
lost task leaves behind is in no report and so is never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm.rows import map_batches, read_table, stored, utf8
from kinora.session import new_run_dir

SIDECAR = ".idx"
#: A task starts a new archive after this many bytes of records.
ARCHIVE_BYTES = 1 << 30
CHUNK = 1 << 20

_PAGE = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_END = b"\r\n\r\n"
#: Line breaks and other control characters would end a header.
_CONTROL = re.compile(r"[\x00-\x20\x7f-\x9f]")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path, and the path there.  A scheme with a single slash means a local path."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers have it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _page_uri(page_id: object) -> str:
    return f"<{_PAGE}{'' if page_id is None else quote(str(page_id))}>"


def _record(page_id: object, url: str | None, payload: bytes, digest: str, date: str) -> bytes:
    """A page's HTTP response as one record."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    headers = [
        ("WARC-Type", "response"),
        ("WARC-Record-ID", _page_uri(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if url is None else _CONTROL.sub(lambda m: quote(m[0]), url)),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", len(http) + len(payload)),
    ]
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers if value is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + http + payload + _RECORD_END


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Writes every page into archives, each compressed as a whole, and reports each record.

    Returns ``(path, number, page_id, payload_bytes, payload_digest)``, numbers
    from 0 in each archive.  A null html is an empty payload.  Computing the
    result again writes the archives again, so store it before use.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = ["path", "number", "page_id", "payload_bytes", "payload_digest"]

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        file, name, packer, n, size = None, "", None, 0, 0

        def finish() -> None:
            file.write(packer.flush())
            file.close()

        for batch in batches:
            reports = []
            for page_id, url, html in zip(batch["page_id"], batch["url"], batch["html"], strict=True):
                if file is None:
                    name, n, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    file = system.open_output_stream(f"{root}/{name}", compression=None)
                    packer = zlib.compressobj(wbits=31)
                payload = html.as_py() or b""
                digest = payload_digest(payload)
                record = _record(page_id.as_py(), url.as_py(), payload, digest, date)
                file.write(packer.compress(record))
                reports.append((f"{folder}/{name}", n, len(payload), digest))
                n, size = n + 1, size + len(record)
                if size >= ARCHIVE_BYTES:
                    finish()
                    file = None
            if reports:
                path, number, length, digest = map(pa.array, zip(*reports, strict=True))
                yield pa.RecordBatch.from_arrays([path, number, batch["page_id"], length, digest], names=names)
        if file is not None:
            finish()

    kind = pages.schema["page_id"].dataType.simpleString()
    rows = pages.select("page_id", "url", utf8("html").alias("html"))
    return map_batches(rows, step, f"path string, number long, page_id {kind}, payload_bytes long, payload_digest string")


def copies(records: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``(path, number, refers_to)``: records that repeat the payload of another, and that one's page.

    Of ``records`` (see :func:`write_archives`) with equal payloads of at least
    ``least_bytes`` bytes, the one with the largest ``page_id`` is no copy.
    """
    payload = ["payload_digest", "payload_bytes"]
    groups = records.where(F.col("payload_bytes") >= least_bytes).groupBy(*payload)
    repeated = groups.agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1 AND refers_to IS NOT NULL")
    others = ~F.col("page_id").eqNullSafe(F.col("refers_to"))
    return records.join(repeated.drop("n"), payload).where(others).select("path", "number", "refers_to")


def _headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """The next header block: its bytes, and its fields by name in lower case.  Empty at the end of the stream."""
    lines = []
    while (line := stream.readline()) and (line.strip() or not lines):
        if line.strip():
            lines.append(line)
    fields = (line.decode(errors="replace").partition(":") for line in lines[1:])
    head = b"".join(line.rstrip(b"\r\n") + b"\r\n" for line in lines)
    return head and head + b"\r\n", {name.strip().lower(): value.strip() for name, _, value in fields}


def _as_revisit(head: bytes, http: bytes, refers_to: object) -> bytes:
    """The headers of a response record, changed to those of a copy whose block is its HTTP headers alone."""
    changed = (b"warc-type:", b"content-length:")
    kept = [line for line in head.split(b"\r\n") if line and not line.lower().startswith(changed)]
    added = f"WARC-Profile: {_REVISIT_PROFILE}\r\nWARC-Refers-To: {_page_uri(refers_to)}\r\nContent-Length: {len(http)}"
    return b"\r\n".join([kept[0], b"WARC-Type: revisit", *kept[1:], added.encode(), b"", b""])


def normalise(archive: str, target: str, revisits: dict[int, object] | None = None) -> int:
    """Rewrites an archive with one gzip member a record, and a sidecar with each one's offset and length.

    The stream is inflated once, piece by piece, so neither archive nor records
    need fit into memory.  ``revisits`` names records, by number, that repeat
    the payload of a page; they keep their headers only.  Returns the number of records.
    """
    (source, path), (system, out) = _open(archive), _open(target)
    n, offset = 0, 0
    with (
        source.open_input_stream(path, compression=None) as raw,
        gzip.GzipFile(fileobj=raw) as stream,
        system.open_output_stream(out, compression=None) as members,
        system.open_output_stream(out + SIDECAR, compression=None) as sidecar,
    ):
        while True:
            head, fields = _headers(stream)
            if not head:
                return n
            packer, left, begin = zlib.compressobj(wbits=31), int(fields["content-length"]), offset
            copy = (revisits or {}).get(n)
            if copy is not None:
                http, _ = _headers(stream)
                left -= len(http)
                head = _as_revisit(head, http, copy) + http
            packed = packer.compress(head)
            while left:
                chunk = stream.read(min(left, CHUNK))
                if not chunk:
                    raise EOFError(f"{archive} ends inside a record")
                left -= len(chunk)
                if copy is None:
                    offset += members.write(packed + packer.compress(chunk))
                    packed = b""
            offset += members.write(packed + packer.compress(_RECORD_END) + packer.flush())
            sidecar.write(f"{begin} {offset - begin} {fields['warc-record-id']}\n".encode())
            n += 1


def normalised_archives(records: DataFrame, revisits: DataFrame, folder: str) -> DataFrame:
    """Normalises the archives that hold ``records``, each in one task, and turns ``revisits`` into such.

    Returns ``(path, n_records)`` of the new archives, to be stored before use.
    """

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for path, numbers, pages in zip(batch["path"], batch["numbers"], batch["pages"], strict=True):
                target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                known = dict(zip(numbers.as_py() or [], pages.as_py() or [], strict=True))
                yield pa.RecordBatch.from_pydict({"path": [target], "n_records": [normalise(path.as_py(), target, known)]})

    # An archive's size bounds its list.
    entries = F.collect_list(F.struct("number", "refers_to"))
    listed = revisits.groupBy("path").agg(entries.alias("entries"))
    archives = records.select("path").distinct().join(listed, "path", "left")
    rows = archives.select("path", F.col("entries.number").alias("numbers"), F.col("entries.refers_to").alias("pages"))
    return map_batches(_spread(stored(rows, "archives")), step, "path string, n_records long")


def _spread(archives: DataFrame) -> DataFrame:
    """Archives dealt to as many tasks as there are archives."""
    return archives.repartition(max(1, archives.count()))


def read_member(member: bytes) -> dict[str, object]:
    """What one record says about its page; ``payload`` is null for a revisit."""
    text = gzip.decompress(member)
    head, _, rest = text.partition(b"\r\n\r\n")
    fields = dict(line.decode(errors="replace").split(": ", 1) for line in head.split(b"\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == "revisit"
    full_length = int(re.search(rb"(?i)^Content-Length: (\d+)", http, re.MULTILINE)[1])

    def page(name: str) -> str | None:
        return unquote(fields.get(name, "").strip("<>").removeprefix(_PAGE)) or None

    return {
        "page_id": page("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "payload_bytes": full_length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": page("WARC-Refers-To"),
        "payload": None if revisit else payload,
    }


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per record of normalised archives, found by their sidecars.

    Columns: ``page_id, url, payload_bytes, payload_digest, record_type,
    refers_to`` and, if asked for, ``payload``.  Ids are text.  Length and
    digest are computed from the payload; a revisit names those of the page it
    refers to.
    """
    kinds = {"page_id": "string", "url": "string", "payload_bytes": "long", "payload_digest": "string"}
    kinds |= {"record_type": "string", "refers_to": "string"} | ({"payload": "binary"} if payloads else {})
    arrow = pa.schema([(c, {"long": pa.int64(), "binary": pa.binary()}.get(k, pa.string())) for c, k in kinds.items()])

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["path"]:
                system, path = _open(archive.as_py())
                with system.open_input_stream(path + SIDECAR, compression=None) as sidecar:
                    places = [line.split(b" ", 2)[:2] for line in sidecar.read().splitlines()]
                rows, size = [], 0
                with system.open_input_file(path) as file:
                    for offset, length in places:
                        file.seek(int(offset))
                        rows.append(read_member(file.read(int(length))))
                        size += rows[-1]["payload_bytes"] if payloads else 100
                        if size >= 16 * CHUNK:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return map_batches(_spread(archives.select("path")), step, ", ".join(f"{c} {k}" for c, k in kinds.items()))


def archived(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Writes ``pages`` as archives below ``folder`` and returns the normalised ones' ``(path, n_records)``.

    Every row gets a record, also one that repeats an id or has a null id, url
    or html; other columns don't matter.  Without rows there is no archive.
    """
    records = stored(write_archives(pages, f"{folder}/whole"), "archive-records")
    return stored(normalised_archives(records, copies(records, least_bytes), f"{folder}/normalised"), "normalised-archives")


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """All pages of the corpus written as archives and read back: type, size and digest of each page's record."""
    pages = read_table(spark, tables, "pages")
    kind = pages.schema["page_id"].dataType
    records = read_archives(archived(pages, new_run_dir(spark, "web-archives")), payloads=False)
    return records.select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(kind).alias("refers_to"),
    )
