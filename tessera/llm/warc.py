"""WARC archives of web pages, written and read by Spark.

Every record is a gzip member of its own, so an archive can be read from any place
where a member starts.  Tasks scan byte ranges for the gzip magic; Spark's line
reader does that when the magic is its line separator, on any file system, and gives
each task the records that start in its range.  The magic may also occur inside
compressed data, so a candidate only counts as a record if it decodes and begins with
a WARC header; otherwise it continues the one before it.  Where the range of a task ends
within such a record, its parts are handed over by file and place and put together.

Pages with equal payloads are stored once: the one with the smallest id as a response,
the others as revisits that refer to it and hold no payload, only its length and digest.

Defined results: a null page is an empty payload; repeated rows give repeated records;
a null id is kept, as the last in order; an empty table gives an empty archive; other
columns may have any name.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import documents
from tessera.session import run_dir

MAGIC = b"\x1f\x8b\x08"
_PAGE = re.compile(r"<urn:page:(\d+)>")
_NO_ID = 2**63 - 1

RECORD_COLUMNS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
                  "refers_to long, payload binary, record_id string")
# what a task could not finish: members in order of file, range and place
_PART_COLUMNS = "file string, range long, place long, part binary"


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(data: bytes) -> bytes:
    """``data`` as a gzip member in which the magic occurs only at the start."""
    for level in (6, 9, 1, 4, 7, 2):
        packer = zlib.compressobj(level, zlib.DEFLATED, 31)
        member = packer.compress(data) + packer.flush()
        if MAGIC not in member[1:]:
            break
    return member


def _record(page: int | None, url: str | None, payload: bytes, first: int | None) -> bytes:
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    body = http if first is not None else http + payload
    fields = [("WARC-Type", "response" if first is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page is None else page}>"),
              ("WARC-Target-URI", " ".join((url or "").split())),
              ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response")]
    if first is not None:
        fields += [("WARC-Refers-To", f"<urn:page:{first}>"),
                   ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")]
    fields.append(("Content-Length", str(len(body))))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + body + b"\r\n\r\n"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 200):
            members = []
            for row in batch.slice(start, 200).to_pylist():
                member = _member(_record(row["page_id"], row["url"], (row["html"] or "").encode(), row["refers_to"]))
                if member[-1]:  # from 16 MB on, the length does not end in a zero byte; an empty member does
                    member += _member(b"")
                members.append(member[:-1])
            yield pa.record_batch({"member": pa.array(members, pa.binary())})


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> None:
    """Store ``pages`` (``page_id``, ``url``, ``html``) as WARC records below the
    new folder ``folder``.  Payloads shorter than ``min_revisit_bytes`` are always
    stored in full."""
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html")
    html = F.coalesce("html", F.lit(""))
    seen = rows.select(F.coalesce("page_id", F.lit(_NO_ID)).alias("key"), F.sha1(html.cast("binary")).alias("digest"),
                       F.octet_length(html).alias("size")).where(F.col("size") >= min_revisit_bytes)
    # only payloads that several pages share take part in the join by digest
    firsts = seen.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last")).where("refers_to < last")
    revisits = seen.join(firsts, "digest").where("key <> refers_to").select("key", "digest", "refers_to").distinct()
    marked = rows.withColumn("key", F.coalesce("page_id", F.lit(_NO_ID))).withColumn(
        "digest", F.sha1(html.cast("binary"))).join(revisits, ["key", "digest"], "left")
    members = marked.select("page_id", "url", "html", "refers_to").mapInArrow(_pack, "member binary")
    # the text writer stores the bytes as they are; its separator is the zero byte that ends each member
    members.select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


def _decoded(member: bytes) -> list | None:
    """The columns of a record, or nothing if ``member`` is not a whole one."""
    unpacker = zlib.decompressobj(31)
    try:
        if not unpacker.decompress(member, 9).startswith(b"WARC/1."):
            return None
        unpacker = zlib.decompressobj(31)
        data = unpacker.decompress(member)
    except zlib.error:
        return None
    if not unpacker.eof:
        return None
    head, _, rest = data.partition(b"\r\n\r\n")
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    fields = {name.strip().lower(): value.strip() for name, _, value in lines}
    kind, block = fields.get("warc-type", ""), rest[:int(fields.get("content-length", len(rest)))]
    http, _, payload = block.partition(b"\r\n\r\n") if kind in ("response", "revisit") else (b"", b"", block)
    # a revisit holds no payload, but the headers that came with it
    sizes = [x.split(b":")[1].strip() for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")]
    size = int(sizes[0]) if kind == "revisit" and sizes and sizes[0].isdigit() else len(payload)
    digest = fields.get("warc-payload-digest", "sha1:" + payload_digest(payload)).rpartition(":")[2]
    number = lambda name: int(found[1]) if (found := _PAGE.match(fields.get(name, ""))) else None
    return [number("warc-record-id"), fields.get("warc-target-uri"), size, digest, kind, number("warc-refers-to"),
            None if kind == "revisit" else payload, fields.get("warc-record-id")]


def _starts_record(member: bytes) -> bool:
    """Whether a WARC header follows a gzip header here."""
    try:
        return zlib.decompressobj(31).decompress(member[:4096], 7) == b"WARC/1."
    except zlib.error:
        return False


_TYPES = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary(), pa.string()]
_PART_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.binary()]


def _batch(rows: list[list], columns: str) -> pa.RecordBatch:
    types = _TYPES if columns == RECORD_COLUMNS else _PART_TYPES
    names = [c.split()[0] for c in columns.split(", ")]
    return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * len(names), types)], names=names)


def _unpack(batches: Iterator[pa.RecordBatch], wanted: str) -> Iterator[pa.RecordBatch]:
    """Put the members of each range together.  Gives the records that end there, or what
    comes before the first one and what the last one lacks, for :func:`_join_parts`."""
    held: list | None = None  # file, range, place and bytes of the record that is being read
    here, place = None, 0
    records, parts = [], []
    rows = records if wanted == RECORD_COLUMNS else parts

    def finish(last: bool) -> None:
        if held is not None:
            record = _decoded(held[3])
            if record:
                records.append(record)
            elif last:
                parts.append(held)
            else:
                raise ValueError("a WARC record is damaged or cut off")

    for batch in batches:
        for file, start, part in zip(*(c.to_pylist() for c in batch.columns)):
            member = MAGIC + part
            if (file, start) != here:
                finish(last=True)
                held, here, place = None, (file, start), 0
            place += 1
            if _starts_record(member):
                finish(last=False)
                held = [file, start, place, member]
            elif held is None:
                parts.append([file, start, place, member])
            elif _decoded(held[3]) is None:
                held[3] += member
            if len(records) + len(parts) >= 200:
                yield _batch(rows, wanted)
                records.clear()
                parts.clear()
    finish(last=True)
    yield _batch(rows, wanted)


def _join_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Complete the records that go on in the next range, from parts in order.  A part
    that follows a whole record belongs to none, such as an empty member."""
    held, where = None, None
    for batch in batches:
        records = []
        for file, part in zip(batch.column("file").to_pylist(), batch.column("part").to_pylist()):
            if file != where or _starts_record(part):
                if held is not None:
                    raise ValueError("a WARC record is damaged or cut off")
                held, where = (part if _starts_record(part) else None), file
            elif held is not None:
                held += part
                if record := _decoded(held):
                    records.append(record)
                    held = None
        yield _batch(records, RECORD_COLUMNS)
    if held is not None:
        raise ValueError("a WARC record is damaged or cut off")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``, of any type; revisits have no payload.

    ``page_id`` and ``refers_to`` are set for records of :func:`write_archive`, and
    ``record_id`` for all.  The payload of a response is what follows its HTTP headers.
    Spark gives a file named ``.gz`` to one task; any other name is read in ranges.
    """
    # files named .gz would be unpacked as a whole: this codec hands them over as they are; its
    # setting has a longer name in Hadoop's client with shaded packages
    raw = (spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1")
           .option("io.compression.codecs", "org.apache.hadoop.io.compress.PassthroughCodec")
           .options(**{f"{prefix}io.compress.passthrough.extension": ".gz" for prefix in ("", "org.apache.hadoop.shaded.")})
           .text(folder))
    members = raw.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    # the archives are read once for each kind of row, which takes less than storing all records
    unpacked = lambda wanted: members.mapInArrow(lambda batches: _unpack(batches, wanted), wanted)
    parts = unpacked(_PART_COLUMNS).repartition("file").sortWithinPartitions("file", "range", "place")
    return unpacked(RECORD_COLUMNS).unionByName(parts.mapInArrow(_join_parts, RECORD_COLUMNS))


def archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back and describe each record."""
    where = run_dir(spark, "warc")
    write_archive(documents(spark, folder, "pages"), where)
    return read_archive(spark, where).drop("payload", "url", "record_id")
