"""WARC archives: write pages, normalise whole-file gzip, read records by their offsets.

Crawls often arrive as one gzip stream per file, in which no record can be reached without
inflating all before it. The normaliser inflates such a file once, in small steps, writes every
record again as a gzip member of its own, and puts an index of offsets beside the file.

Archives live in a folder that all executors share, given as a path or a URI that pyarrow can open
(file, hdfs, s3, gs). Each attempt of a task writes files of its own, and only files named in the
result of a finished task count, so a lost executor leaves nothing half-written in use.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunescope.session import cut_lineage

#: Bytes of content after which a task starts the next archive.
ARCHIVE_BYTES = 256 << 20
STEP = 1 << 20
_GZIP = 31  # zlib's window size for a gzip stream
_LEVEL = 1
_PAGE = "<urn:page:{}>"


def _open(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(path)


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """page_id, url, payload, digest and refers_to of every row of ``pages`` (page_id, url, html).
    Of equal payloads of at least ``min_bytes`` bytes, the one with the largest page_id is stored
    and the others refer to it."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    kept = pages.filter(F.length("payload") >= min_bytes).groupBy("digest").agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).filter("n > 1").drop("n")
    refers = F.when(F.col("page_id") < F.col("stored"), F.col("stored"))
    return pages.join(kept, "digest", "left").select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _PAGE.format("" if page_id is None else page_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": None if refers_to is None else _PAGE.format(refers_to),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str, date: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write the rows of ``with_revisits`` to archives in ``folder``, each one gzip stream. Returns
    the archives: path and records."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = _open(folder)
        rows = (tuple(r.values()) for batch in batches for r in batch.to_pylist())
        row = next(rows, None)
        while row is not None:
            name, n, size, packer = f"{uuid.uuid4().hex}.warc.gz", 0, 0, zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
            with files.open_output_stream(f"{where}/{name}", compression=None) as out:
                while row is not None and (not n or size < archive_bytes):
                    record = _record(*row, date)
                    out.write(packer.compress(record))
                    n, size, row = n + 1, size + len(record), next(rows, None)
                out.write(packer.flush())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": pa.array([n], pa.int64())})

    files, where = _open(folder)
    files.create_dir(where, recursive=True)
    return cut_lineage(records.mapInArrow(run, "path string, records long"))


def records_in(stream: BinaryIO) -> Iterator[bytes]:
    """The records of a gzip file, of one member or several, read and inflated once in steps. What
    is held is a record and a step."""
    inflater, text = zlib.decompressobj(_GZIP), bytearray()
    need = None
    while chunk := stream.read(STEP):
        while chunk:
            text += inflater.decompress(chunk, STEP)
            chunk = inflater.unconsumed_tail
            if inflater.eof:
                chunk, inflater = inflater.unused_data, zlib.decompressobj(_GZIP)
            start = 0
            while True:
                if need is None:
                    end = text.find(b"\r\n\r\n", start)
                    if end < 0:
                        break
                    need = end + 8 - start + int(_fields(bytes(text[start:end]))["content-length"])
                if len(text) - start < need:
                    break
                yield bytes(text[start : start + need])
                start, need = start + need, None
            del text[:start]
    if text:
        raise ValueError("the archive ends within a record")


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column path) into ``folder`` with one gzip member a record, and write beside
    each a file ``.idx`` with offset, length and record id on a line. Returns the same index: path,
    offset, length."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, where = _open(folder)
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            source, at = _open(path)
            name, offset, index, ids = f"{uuid.uuid4().hex}.warc.gz", 0, [], []
            with source.open_input_stream(at, compression=None) as stream, files.open_output_stream(f"{where}/{name}", compression=None) as out:
                for record in records_in(stream):
                    packer = zlib.compressobj(_LEVEL, zlib.DEFLATED, _GZIP)
                    member = packer.compress(record) + packer.flush()
                    out.write(member)
                    index.append((offset, len(member)))
                    ids.append(_fields(record[: record.find(b"\r\n\r\n")]).get("warc-record-id", ""))
                    offset += len(member)
            with files.open_output_stream(f"{where}/{name}.idx", compression=None) as out:
                out.write("".join(f"{a}\t{n}\t{i}\n" for (a, n), i in zip(index, ids, strict=True)).encode())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"] * len(index), "offset": pa.array([a for a, _ in index], pa.int64()), "length": pa.array([n for _, n in index], pa.int64())})

    files, where = _open(folder)
    files.create_dir(where, recursive=True)
    return cut_lineage(archives.select("path").mapInArrow(run, "path string, offset long, length long"))


def _page_of(reference: str | None) -> int | None:
    digits = (reference or "")[len("<urn:page:") : -1]
    return int(digits) if digits else None


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that an index (path, offset, length) names, each by its own offset.

    Returns page_id, record_type, url, payload (null for a revisit), payload_bytes, payload_digest
    (SHA-1 in hex) and refers_to. Size and digest are those of the full payload: taken from the
    payload where it is stored, else from the record's head."""

    def row(record: bytes) -> dict:
        head, _, block = record[:-4].partition(b"\r\n\r\n")
        http, _, payload = block.partition(b"\r\n\r\n")
        fields, stored = _fields(head), _fields(head)["warc-type"] != "revisit"
        return {
            "page_id": _page_of(fields["warc-record-id"]),
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "payload": payload if stored else None,
            "payload_bytes": len(payload) if stored else int(_fields(http)["content-length"]),
            "payload_digest": hashlib.sha1(payload).hexdigest() if stored else fields["warc-payload-digest"].removeprefix("sha1:"),
            "refers_to": _page_of(fields.get("warc-refers-to")),
        }

    kinds = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, stream = None, None
        for batch in batches:
            rows, size = [], 0
            for at in batch.to_pylist():
                if at["path"] != path:
                    files, where = _open(path := at["path"])
                    stream = files.open_input_file(where)
                stream.seek(at["offset"])
                rows.append(row(zlib.decompress(stream.read(at["length"]), _GZIP)))
                size += rows[-1]["payload_bytes"]
                if size > 16 * STEP:
                    yield pa.RecordBatch.from_pylist(rows, kinds)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, kinds)

    schema = "page_id long, record_type string, url string, payload binary, payload_bytes long, payload_digest string, refers_to long"
    return index.select("path", "offset", "length").mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, date: str, min_bytes: int = 1000) -> DataFrame:
    """Archive every row of ``pages`` (page_id, url, html; other columns are ignored) under
    ``folder``, normalise the archives, and return their index for ``read_records``.

    A null html is an empty payload. Equal payloads of at least ``min_bytes`` bytes are stored once,
    with the largest page_id; rows that share it all store theirs. A null url is left out, a null
    page_id stays null. An empty table gives no archive and an empty index."""
    archives = write_archives(with_revisits(pages, min_bytes), f"{folder}/delivered", date)
    return normalise_archives(archives, f"{folder}/normalised")
