"""Web archives: WARC files with an index of their records, and reads of selected records by byte range.

Every record is a gzip member of its own.  The index holds each record's file,
offset and length, so any selection is read with few requests: ranges are
sorted and neighbours read together.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxdemand.llm.storage import filesystem, make_folder
from rxdemand.llm.texts import keep

INDEX = "page_id string, url string, file string, offset bigint, length bigint, payload_digest string, record_type string"
RECORD = "page_id string, url string, record_type string, refers_to string, payload_bytes bigint, payload_digest string, payload binary"
READ_BYTES, GAP_BYTES, BLOCK_BYTES = 8 << 20, 64 << 10, 16 << 20
PREFIX = "urn:page:"


def _record(page: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One record.  A revisit keeps the HTTP header, and with it the length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{PREFIX}{page}>",
        f"WARC-Date: {date}",
        *([] if url is None else [f"WARC-Target-URI: {url.translate({10: '%0A', 13: '%0D'})}"]),
        f"WARC-Payload-Digest: sha256:{digest}",
        *([] if refers_to is None else [
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            f"WARC-Refers-To: <{PREFIX}{refers_to}>",
        ]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    member = zlib.compressobj(4, wbits=31)
    return member.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def _parse(member: bytes) -> tuple:
    """The fields of RECORD from one gzip member; a payload that its digest disowns is an error."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = next(int(line[16:]) for line in http.decode().split("\r\n") if line.startswith("Content-Length: "))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    name = lambda key: fields[key][1 + len(PREFIX) : -1] if key in fields else None
    return (name("WARC-Record-ID"), fields.get("WARC-Target-URI"), fields["WARC-Type"], name("WARC-Refers-To"), size, digest, None if revisit else payload)


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 100) -> DataFrame:
    """Write a record for every page (page_id, url, html) and return the stored index.

    Of equal payloads of at least ``least_bytes`` the one with the smallest
    page_id is a response and the others revisit it; smaller payloads are all
    responses.  Null html is an empty payload, null urls have no URI field.
    Repeated rows of one page and payload are equal records.  Files of failed
    attempts may remain in the folder; the index does not name them.
    """
    spark = pages.sparkSession
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.length("payload") >= least_bytes).select("page_id", "digest")
    first = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    copies = large.distinct().join(first.where("last > refers_to").drop("last"), "digest").where("page_id > refers_to")
    make_folder(folder)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        system, inner = filesystem(folder)
        for batch in batches:
            if out is None and len(batch):
                out = system.open_output_stream(f"{inner}/{name}", compression=None)
            index = []
            for page, url, payload, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                record = _record(page, url, payload, digest, refers_to, date)
                out.write(record)
                index.append((page, url, name, offset, len(record), digest, "response" if refers_to is None else "revisit"))
                offset += len(record)
            columns = zip(*index) if index else [()] * 7
            kinds = [pa.int64() if i in (3, 4) else pa.string() for i in range(7)]
            names = ["page_id", "url", "file", "offset", "length", "payload_digest", "record_type"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        if out is not None:
            out.close()

    typed = rows.join(copies, ["page_id", "digest"], "left")
    text = lambda name: F.col(name).cast("string").alias(name)
    return keep(spark, typed.select(text("page_id"), "url", "payload", "digest", text("refers_to")).mapInArrow(write, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records that the given index rows name.

    Rows are grouped by stretches of a file and read in order, with a task for
    every 16 MiB of records; ranges less than 64 KiB apart share a request of up
    to 8 MiB.  Revisits have a null payload, and an empty index gives no rows.
    """

    def fetch(path: str, ranges: list[tuple[int, int]], system) -> list[tuple]:
        start = ranges[0][0]
        with system.open_input_file(path) as file:
            data = file.read_at(ranges[-1][0] + ranges[-1][1] - start, start)
        return [_parse(data[offset - start : offset - start + length]) for offset, length in ranges]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = filesystem(folder)
        names = [part.split(" ")[0] for part in RECORD.split(", ")]
        kinds = [pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.string() for n in names]
        for batch in batches:
            open_file, ranges = None, []
            groups = []
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                end = sum(ranges[-1]) if ranges else 0
                if file != open_file or offset > end + GAP_BYTES or offset + length - ranges[0][0] > READ_BYTES:
                    open_file, ranges = file, []
                    groups.append((file, ranges))
                ranges.append((offset, length))
            for file, ranges in groups:
                rows = fetch(f"{inner}/{file}", ranges, system)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    # The index is far smaller than what it names, so its own size would leave all reading to a task or two.
    tasks = index.agg(F.ceil(F.sum("length") / BLOCK_BYTES)).first()[0] or 1
    stretches = index.select("file", "offset", "length").repartition(tasks, "file", F.floor(F.col("offset") / BLOCK_BYTES))
    return stretches.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
