"""Dictionary-compressed web archives: one Zstandard frame per WARC record.

Each archive begins with a skippable frame that holds a Zstandard dictionary,
built from the first records of that archive; every record after it is a
frame of its own. Spark's text writer writes the files, so any file system
that Spark reaches will do, and failed or repeated tasks leave nothing
behind. What it puts after an archive, in place of a line end, is an empty
skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm.batches import small_batches

DICTIONARY = 0x184D2A5D
#: An empty skippable frame: magic number 0x184D2A50 and size 0, all of it ASCII.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORD_ID = "<urn:page:%s>"
PAGE_COLUMNS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def _one_line(value: str) -> str:
    """``value`` with control characters, blanks and % as percent codes, to fit a header line."""
    return re.sub(r"[\x00-\x20%\x7f]", lambda m: f"%{ord(m[0]):02X}", value)


def _original(value: str) -> str:
    return re.sub(rb"%([0-9A-F]{2})", lambda m: bytes([int(m[1], 16)]), value.encode()).decode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """A WARC record: the whole response, or a revisit that keeps its HTTP head alone."""
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = head if refers_to is not None else head + payload
    fields = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}"]
    if page_id is not None:
        fields.append("WARC-Record-ID: " + RECORD_ID % page_id)
    if url is not None:
        fields.append("WARC-Target-URI: " + _one_line(url))
    if refers_to is not None:
        fields.append("WARC-Refers-To: " + RECORD_ID % refers_to)
        fields.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    fields += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(block)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """A page row from a record. A response's length and digest are taken from its payload itself."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name].rpartition(":")[2][:-1]) if name in fields else None
    revisit = fields["WARC-Type"] == "revisit"
    length = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return {
        "page_id": number("WARC-Record-ID"),
        "url": _original(fields["WARC-Target-URI"]) if "WARC-Target-URI" in fields else None,
        "payload": None if revisit else payload,
        "payload_bytes": length if revisit else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"][5:] if revisit else hashlib.sha1(payload).hexdigest(),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
    }


def build_dictionary(records: list[bytes], size: int = 64 << 10) -> bytes:
    """A trained dictionary; too few or too small records give their own bytes as raw content."""
    try:
        return zstandard.train_dictionary(size, records).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size] or b"WARC/1.1"


def compressed(records: Iterator[bytes], sample_bytes: int = 4 << 20) -> Iterator[bytes]:
    """The frames of one archive: the dictionary built from the first records, then each record."""
    first, size = [], 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= sample_bytes:
            break
    if not first:
        return
    dictionary = build_dictionary([r[: 128 << 10] for r in first])
    yield struct.pack("<II", DICTIONARY, len(dictionary)) + dictionary
    packer = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
    yield from map(packer.compress, first)
    del first
    yield from map(packer.compress, records)


def records_of(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, one at a time."""
    view, at, unpacker = memoryview(archive), 0, None
    while at < len(view):
        magic, size = struct.unpack_from("<II", view, at)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if magic == DICTIONARY:
                data = zstandard.ZstdCompressionDict(bytes(view[at + 8 : at + 8 + size]))
                unpacker = zstandard.ZstdDecompressor(dict_data=data)
            at += 8 + size
            continue
        frame = unpacker.decompressobj()
        parts = []
        while not frame.eof:
            parts.append(frame.decompress(view[at : at + (1 << 16)]))
            at += 1 << 16
        at = min(at, len(view)) - len(frame.unused_data)
        yield b"".join(parts)


def link_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Add ``digest`` (SHA-1 of the html in UTF-8) and ``refers_to`` to ``pages``.

    Among pages of one digest and at least ``min_bytes`` bytes, the largest
    page id holds the payload and the others refer to it.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    hashed = pages.select("page_id", "url", body.alias("payload")).withColumn("digest", F.sha1("payload"))
    large = F.octet_length("payload") >= min_bytes
    shared = hashed.where(large).groupBy(F.col("digest").alias("same")).agg(
        F.max("page_id").alias("holder"), F.count("*").alias("n")
    ).where("n > 1 AND holder IS NOT NULL").drop("n")
    joined = hashed.join(shared, large & (F.col("digest") == F.col("same")), "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")), F.col("holder"))
    return joined.select("page_id", "url", "payload", "digest", refers.alias("refers_to"))


def archives_of(records: Iterator[bytes], archive_bytes: int) -> Iterator[bytes]:
    """The records as whole archives, each with its own dictionary, that end once they have ``archive_bytes``."""
    while True:
        frames, size = [], 0
        # The sample is smaller than an archive, so none of its records is left over at the end of one.
        for frame in compressed(records, min(4 << 20, archive_bytes // 4)):
            frames.append(frame)
            size += len(frame)
            if size >= archive_bytes and len(frames) > 1:
                break
        if not frames:
            return
        yield b"".join(frames)


def write_archives(pages: DataFrame, folder: str, date: str, min_bytes: int = 1000, archive_bytes: int = 64 << 20) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to archives in ``folder``.

    A null html is an empty payload; missing ids and urls leave out their
    header. Rows that repeat the largest page id of a payload all hold it.
    Other columns aren't archived. ``date`` is the capture time in ISO format.
    No archive is larger than ``archive_bytes`` and its last record.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in small_batches(batches, "payload"):
                for row in zip(*(c.to_pylist() for c in batch.columns)):
                    yield make_record(*row, date)

        for archive in archives_of(records(), archive_bytes):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], ["archive"])

    archives = link_revisits(pages, min_bytes).mapInArrow(run, "archive binary")
    # A cast from binary to string keeps the bytes as they are.
    lines = archives.select(F.col("archive").cast("string").alias("value"))
    lines.write.option("lineSep", SEPARATOR).option("maxRecordsPerFile", 1).text(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """A row for each record of the archives in ``folder``; revisits have no payload of their own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in records_of(archive.as_buffer()):
                    rows.append(parse_record(record))
                    size += len(record)
                    if size > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(n, kinds[k]) for n, k in (f.split() for f in PAGE_COLUMNS.split(", "))])
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(run, PAGE_COLUMNS)
