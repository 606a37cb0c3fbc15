"""Web pages as seekable Zstandard bundles of WARC records.

A bundle is one file: a row of independent Zstandard frames with a few hundred
kilobytes of records each, closed by a seek table, as the seekable format of
Zstandard defines it. Any decompressor reads the whole bundle; a reader that
wants one record uses the index, which maps record ids to a bundle, a frame and
an offset within the frame's contents, and decompresses that frame alone.

Spark's text writer puts the bundles into storage, one row to a file, so they
go wherever Spark can write and a lost executor leaves no half-written archive.
The row separator it appends is the magic number that ends every seek table.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kifu.llm.common import table
from kifu.session import fresh_work_path

#: Payloads from this size on are written once; later copies refer to them.
REVISIT_BYTES = 1000
#: Uncompressed bytes after which a frame, or a bundle, is closed.
FRAME_BYTES, BUNDLE_BYTES = 256 << 10, 64 << 20
#: Magic numbers of the seek table's frame and of its end (little-endian).
TABLE_FRAME, TABLE_END = 0x184D2A5E, 0x8F92EAB1
_END = struct.pack("<I", TABLE_END)
RECORD_DATE = "1970-01-01T00:00:00Z"


def _record(page_id, url: str | None, payload: bytes, digest: str, refers_to) -> bytes:
    """One WARC record; a revisit keeps the HTTP head of its page but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    uri = "".join(c if c.isprintable() and c != " " else "%20" for c in url or "")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {RECORD_DATE}",
        f"WARC-Target-URI: {uri}",
        f"WARC-Payload-Digest: sha1:{digest}",
    ]
    if refers_to is not None:
        head += [
            f"WARC-Refers-To: <urn:page:{refers_to}>",
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        ]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode("utf-8", "replace") + block + b"\r\n\r\n"


def _bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    frames: list[tuple[bytes, int]] = []
    frame: list[bytes] = []
    size = total = 0

    def close_frame() -> None:
        nonlocal size
        if frame:
            frames.append((pack.compress(b"".join(frame)), size))
            frame.clear()
            size = 0

    def bundle() -> pa.RecordBatch:
        nonlocal total
        close_frame()
        entries = b"".join(struct.pack("<II", len(data), raw) for data, raw in frames)
        foot = struct.pack("<II", TABLE_FRAME, len(entries) + 9) + entries + struct.pack("<IB", len(frames), 0)
        made = pa.RecordBatch.from_pydict({"value": pa.array([b"".join(d for d, _ in frames) + foot], pa.binary())})
        frames.clear()
        total = 0
        return made

    for batch in batches:
        columns = [batch.column(n).to_pylist() for n in ("id", "url", "payload", "digest", "refers_to")]
        for row in zip(*columns):
            record = _record(*row)
            frame.append(record)
            size += len(record)
            total += len(record)
            if size >= FRAME_BYTES:
                close_frame()
            if total >= BUNDLE_BYTES:
                yield bundle()
    if frame or frames:
        yield bundle()


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> None:
    """Writes one record per page into bundles under ``folder``, which must not exist yet.

    A null page is written as an empty payload. Of pages with equal payloads of at
    least ``REVISIT_BYTES`` bytes, the one with the largest id holds the payload and
    the others refer to it. Rows that repeat an id keep a record each.
    """
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    holders = (
        rows.where(F.length("payload") >= REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("id").alias("holder"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .select("digest", "holder")
    )
    rows = rows.join(holders, "digest", "left").select(
        "id", "url", "payload", "digest", F.when(F.col("holder") != F.col("id"), F.col("holder")).alias("refers_to")
    )
    bundles = rows.mapInArrow(_bundles, "value binary").select(F.col("value").cast("string"))
    separator = {"encoding": "ISO-8859-1", "lineSep": _END.decode("latin-1"), "maxRecordsPerFile": 1}
    bundles.write.options(**separator).text(folder)


def seek_table(data: bytes) -> list[tuple[int, int]]:
    """(offset, compressed bytes) of each frame, read from the end of a bundle."""
    count, _, end = struct.unpack("<IBI", data[-9:])
    if end != TABLE_END:
        raise ValueError("not a seekable bundle")
    sizes = [s for s, _ in struct.iter_unpack("<II", data[-9 - 8 * count : -9])]
    return [(sum(sizes[:k]), s) for k, s in enumerate(sizes)]


def parse_record(data: bytes, at: int) -> tuple[dict[str, str], bytes, bytes, int]:
    """Headers, HTTP head and payload of the record at an offset, and where the next begins."""
    end = data.index(b"\r\n\r\n", at)
    lines = data[at:end].decode("utf-8").split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines[1:])
    start = end + 4
    stop = start + int(headers["Content-Length"])
    head, _, payload = data[start:stop].partition(b"\r\n\r\n")
    return headers, head, payload, stop + 4


def _frames(path: str, data: bytes) -> Iterator[tuple[int, bytes]]:
    unpack = zstandard.ZstdDecompressor()
    for k, (at, size) in enumerate(seek_table(data)):
        yield k, unpack.decompress(data[at : at + size])


RECORDS = (
    "bundle string, frame int, offset int, record_id string, url string, record_type string, refers_to string, "
    "payload_digest string, payload_bytes long"
)


def read_archives(spark: SparkSession, folder: str, payloads: bool = False) -> DataFrame:
    """The index of all records under ``folder``, with their ``payload`` if asked for.

    ``bundle``, ``frame`` and ``offset`` say where a record begins. Payloads are
    checked against their digests while they are read; a damaged one raises.
    """
    schema = RECORDS + (", payload binary" if payloads else "")
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                for k, frame in _frames(path, data.as_py()):
                    rows, at = [], 0
                    while at < len(frame):
                        start = at
                        headers, head, payload, at = parse_record(frame, at)
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                        if headers["WARC-Type"] == "response" and hashlib.sha1(payload).hexdigest() != digest:
                            raise ValueError(f"damaged payload of {headers['WARC-Record-ID']} in {path}")
                        refers = headers.get("WARC-Refers-To")
                        size = int(head.rpartition(b"Content-Length: ")[2])
                        row = (path, k, start, headers["WARC-Record-ID"], headers["WARC-Target-URI"], headers["WARC-Type"], refers, digest, size)
                        rows.append((*row, payload) if payloads else row)
                    yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*rows)))), schema=arrow)

    arrow = pa.schema(
        [(n, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[part.split()[1]]) for n, part in zip(names, schema.split(", "))]
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(run, schema)


def fetch_records(index: DataFrame) -> DataFrame:
    """(record_id, payload) for rows of the index, decompressing only the frames that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            ids, payloads = [], []
            for data, wanted in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                frames = seek_table(data)
                opened: dict[int, bytes] = {}
                for row in wanted:
                    at, size = frames[row["frame"]]
                    if row["frame"] not in opened:
                        opened = {row["frame"]: unpack.decompress(data[at : at + size])}
                    headers, _, payload, _ = parse_record(opened[row["frame"]], row["offset"])
                    ids.append(headers["WARC-Record-ID"])
                    payloads.append(payload)
            yield pa.RecordBatch.from_pydict({"record_id": pa.array(ids, pa.string()), "payload": pa.array(payloads, pa.binary())})

    wanted = index.groupBy("bundle").agg(F.sort_array(F.collect_list(F.struct("frame", "offset"))).alias("wanted"))
    folders = [r[0] for r in index.select(F.regexp_replace("bundle", "/[^/]*$", "")).distinct().collect()]
    if not folders:
        return index.select("record_id", F.lit(None).cast("binary").alias("payload"))
    files = index.sparkSession.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folders)
    found = files.join(wanted, files.path == wanted.bundle).select("content", "wanted")
    return found.mapInArrow(run, "record_id string, payload binary")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and describes each page's record."""
    folder = fresh_work_path(spark, "llm", "archives")
    write_archives(table(spark, tables_dir, "pages"), folder)

    def page(record: str):
        return F.regexp_extract(record, "<urn:page:(.*)>", 1).cast("long")

    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("refers_to").isNotNull(), page("refers_to")).alias("refers_to"),
    )


#: What :func:`archived_pages` returns, over the view ``pages``.
ARCHIVED_PAGES_SQL = """
WITH p AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
h AS (
  SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
         CASE WHEN strlen(html) >= 1000 THEN max(page_id) OVER (PARTITION BY html) ELSE page_id END AS holder
  FROM p
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN holder = page_id THEN 'response' ELSE 'revisit' END AS record_type,
       CASE WHEN holder <> page_id THEN holder END AS refers_to
FROM h
"""
