"""Web archives: WARC records in Zstandard frames, written and read by Spark tasks.

An archive starts with a skippable frame that holds the compression dictionary,
followed by one frame per record. Spark's text writer publishes the frames, so
archives reach any file system it can write to and failed tasks leave nothing
behind; the line separator it adds after each is itself an empty skippable frame.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dropmart.llm.scratch import hashed_sample, stored

DICTIONARY_MAGIC = b"\x5d\x2a\x4d\x18"
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
EMPTY_FRAME = "P*M\x18\0\0\0\0"
RECORD = (
    "WARC/1.1\r\nWARC-Type: {type}\r\nWARC-Record-ID: <urn:page:{id}>\r\nWARC-Date: 1970-01-01T00:00:00Z\r\n"
    "WARC-Target-URI: {url}\r\nWARC-Payload-Digest: sha1:{digest}\r\n{refers}"
    "Content-Type: application/http; msgtype=response\r\nContent-Length: {length}\r\n\r\n"
)
REVISIT = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\nWARC-Refers-To: <urn:page:{}>\r\n"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload": pa.binary(),
}
RECORD_TYPES = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "payload binary"
)


def train_dictionary(pages: DataFrame, payload: str = "html", rows: int = 500, size: int = 32_768) -> bytes:
    """A compression dictionary from the first 20,000 characters of about ``rows`` pages; empty if these are too few."""
    sample = hashed_sample(pages.select("page_id", payload), rows, "page_id").select(F.substring(payload, 1, 20_000))
    texts = [text.encode() for (text,) in sample.collect() if text]
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b""


def plan_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Pages with ``payload_digest`` and ``refers_to``, the page whose record holds the same payload.

    Of equal payloads of at least ``min_bytes`` bytes, the page with the largest
    id keeps its payload (``refers_to`` is NULL) and the others refer to it. A
    NULL payload is empty. Rows that repeat the kept page's id all keep theirs.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("payload_digest"))
    large = F.octet_length("html") >= min_bytes
    groups = rows.where(large).groupBy("payload_digest").agg(F.max("page_id").alias("_last"), F.count("*").alias("_n"))
    groups = stored(groups.where("_n > 1"), "repeated-payloads")
    joined = rows.join(groups, "payload_digest", "left")
    refers = F.when(large & ~F.col("page_id").eqNullSafe(F.col("_last")), F.col("_last"))
    return joined.select("page_id", "url", "html", "payload_digest", refers.alias("refers_to"))


def _record(page_id, url, html, digest, refers_to) -> bytes:
    payload = html.encode()
    revisit = refers_to is not None
    body = HTTP.format(len(payload)).encode() + (b"" if revisit else payload)
    head = RECORD.format(
        type="revisit" if revisit else "response",
        id="" if page_id is None else page_id,
        url="".join((url or "about:blank").split()),
        digest=digest,
        refers=REVISIT.format(refers_to) if revisit else "",
        length=len(body),
    )
    return head.encode() + body + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, dictionary: bytes = b"") -> None:
    """Write the pages of ``plan_revisits`` as one archive per task under the new folder ``path``."""

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trained = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        writer = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
        lead = [DICTIONARY_MAGIC + struct.pack("<I", len(dictionary)) + dictionary] if dictionary else []
        for batch in batches:
            rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
            held = lead + [writer.compress(_record(*row)) for row in rows]
            yield pa.record_batch({"frame": pa.array(held, pa.binary())})
            lead = []

    columns = ["page_id", "url", "html", "payload_digest", "refers_to"]
    archives = pages.select(*columns).mapInArrow(frames, "frame binary").select(F.col("frame").cast("string"))
    archives.write.option("lineSep", EMPTY_FRAME).option("compression", "none").text(path)


def _frames(archive: bytes) -> Iterator[bytes]:
    """The content of each data frame, with the dictionary of the leading skippable frame."""
    view, at, trained = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at) if at + 8 <= len(view) else (0, 0)
        if magic in SKIPPABLE_MAGICS:
            if at == 0 and archive.startswith(DICTIONARY_MAGIC):
                held = archive[8 : 8 + size]
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.decompress(held)
                trained = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        reader = zstandard.ZstdDecompressor(dict_data=trained).decompressobj()
        parts = []
        while not reader.eof:
            chunk = view[at : at + 16_384]
            if not chunk:
                raise ValueError("archive ends inside a frame")
            parts.append(reader.decompress(chunk))
            at += len(chunk) - len(reader.unused_data)
        yield b"".join(parts)


def _headers(block: bytes, first: bytes) -> dict[str, str]:
    lines = block.split(b"\r\n")
    if not lines[0].startswith(first):
        raise ValueError(f"record starts with {lines[0][:40]!r}")
    pairs = (line.decode().partition(":") for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _page_id(value: str | None) -> int | None:
    digits = (value or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def parse_record(record: bytes) -> tuple:
    """A record's values in the order of ``RECORD_FIELDS``; an invalid header, length or digest raises ValueError."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = _headers(head, b"WARC/1.")
    body, end = rest[:-4], rest[-4:]
    if end != b"\r\n\r\n" or len(body) != int(headers["content-length"]):
        raise ValueError(f"{headers.get('warc-record-id')}: the block's length is not the declared one")
    http, _, payload = body.partition(b"\r\n\r\n")
    length = int(_headers(http, b"HTTP/")["content-length"])
    digest = headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        if len(payload) != length or hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"{headers.get('warc-record-id')}: the payload does not match its length and digest")
    return (
        _page_id(headers["warc-record-id"]), headers.get("warc-target-uri"), length, digest, headers["warc-type"],
        _page_id(headers.get("warc-refers-to")), payload,
    )


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives under ``path``.

    A task holds one archive at a time. ``payloads=False`` leaves the payload
    column NULL after its digest has been checked.
    """

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        values = [[row[i] for row in rows] for i in range(len(RECORD_FIELDS))]
        return pa.record_batch(list(map(pa.array, values, RECORD_FIELDS.values())), names=list(RECORD_FIELDS))

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column("content"):
                rows = []
                for frame in _frames(archive.as_py()):
                    row = parse_record(frame)
                    rows.append(row if payloads else (*row[:-1], None))
                    if len(rows) == 1000:
                        yield batch_of(rows)
                        rows = []
                yield batch_of(rows)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, RECORD_TYPES)
