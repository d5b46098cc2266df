"""Web archives in WARC form, Zstandard-compressed record by record.

An archive is a byte string laid out as the public ``.warc.zst`` convention
has it: a skippable frame holding the compression dictionary, then one
Zstandard frame per record. Archives are kept as rows of a Parquet folder, so
any store that Spark can reach holds them and a lost task leaves no half file.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backroom.session import job_dir

DICTIONARY_MAGIC = 0x184D2A5D  # the skippable frame that the convention sets aside for dictionaries
FRAME_MAGIC = 0xFD2FB528
ARCHIVE_BYTES = 16 << 20
#: Pages taken for the compression dictionary, and its size.
SAMPLE_PAGES, DICTIONARY_BYTES = 500, 64 << 10
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def train_dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary from a bounded sample (``SAMPLE_PAGES``) of
    the payloads; empty when there is too little text to learn from. It only
    affects size, never content."""
    some = pages.select(F.substring("html", 1, 20_000).alias("h")).where("h <> ''").limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [r.h.encode() for r in some]).as_bytes()
    except zstandard.ZstdError:
        return b""


def pack_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in [*fields, ("Content-Length", str(len(block)))])
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Headers (names in lower case) and block of one record; ValueError when
    the version line, a required header or the length is wrong."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    if not gap or not version.startswith("WARC/"):
        raise ValueError("not a WARC record")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"record lacks {name}")
    n = int(fields["content-length"])
    if len(rest) != n + 4 or rest[n:] != b"\r\n\r\n":
        raise ValueError(f"record holds {len(rest) - 4} bytes, not {n}")
    return fields, rest[:n]


def frame_end(data: memoryview, at: int) -> int:
    """Where the Zstandard frame that starts at ``at`` ends, from its block
    headers alone."""
    if struct.unpack_from("<I", data, at)[0] != FRAME_MAGIC:
        raise ValueError(f"no frame at byte {at}")
    info = zstandard.get_frame_parameters(bytes(data[at:at + 18]))
    at += zstandard.frame_header_size(bytes(data[at:at + 18]))
    last = False
    while not last:
        block = int.from_bytes(data[at:at + 3], "little")
        last, kind, size = bool(block & 1), block >> 1 & 3, block >> 3
        at += 3 + (1 if kind == 1 else size)  # a run-length block stores one byte
    at += 4 * info.has_checksum
    if at > len(data):
        raise ValueError("the last frame is cut off")
    return at


def pack_archive(records: list[bytes], dictionary: bytes) -> bytes:
    """``records``: compressed frames."""
    return struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary + b"".join(records)


def read_archive(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Every record of an archive, decompressed with the dictionary that the
    archive carries and checked."""
    data = memoryview(archive)
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_MAGIC or 8 + size > len(data):
        raise ValueError("the archive doesn't begin with its dictionary")
    words = zstandard.ZstdCompressionDict(bytes(data[8:8 + size])) if size else None
    decoder, at = zstandard.ZstdDecompressor(dict_data=words), 8 + size
    while at < len(data):
        end = frame_end(data, at)
        yield parse_record(decoder.decompress(data[at:end]))
        at = end


def record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("none")), F.lit(">"))


def mark_revisits(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Adds ``digest`` (hex SHA-1 of the payload), ``payload_bytes`` and
    ``original``: among payloads of at least ``least_bytes`` that are equal,
    the largest page id; null for the original itself and for all others.
    Only digests found more than once take part in the join, whose hot keys
    adaptive execution can split."""
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    marked = pages.select("page_id", "url", body.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "payload_bytes": F.length("payload").cast("long")})
    originals = (pages.select("page_id", body.alias("payload")).where(F.length("payload") >= least_bytes)
                 .groupBy(F.sha1("payload").alias("digest"))
                 .agg(F.max("page_id").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return marked.join(originals, "digest", "left").withColumn(
        "original", F.when(F.col("page_id") != F.col("original"), F.col("original")))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 1000, date: str = "2024-01-01T00:00:00Z") -> None:
    """Writes one record per row of ``pages`` (page_id, url, html; null html is
    an empty payload). Rows with an equal payload of at least ``least_bytes``
    become revisit records, which keep the HTTP headers but not the payload,
    of the one with the largest id."""
    dictionary = train_dictionary(pages)
    marked = mark_revisits(pages, least_bytes).select(
        record_id(F.col("page_id")).alias("id"), F.when(F.col("original").isNotNull(), record_id(F.col("original"))).alias("refers"),
        "url", "payload", "digest")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        held, size = [], 0
        for batch in batches:
            for page, refers, url, payload, digest in zip(*(c for c in batch.columns), strict=True):
                page, refers, url, payload, digest = (x.as_py() for x in (page, refers, url, payload, digest))
                fields = [("WARC-Type", "revisit" if refers else "response"), ("WARC-Record-ID", page), ("WARC-Date", date),
                          ("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response")]
                if url:
                    fields.append(("WARC-Target-URI", "".join(url.split())))
                if refers:
                    fields += [("WARC-Refers-To", refers), ("WARC-Profile", REVISIT_PROFILE)]
                block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
                frame = encoder.compress(pack_record(fields, block if refers else block + payload))
                held.append(frame)
                size += len(frame)
                if size >= ARCHIVE_BYTES:
                    yield pa.record_batch({"archive": [pack_archive(held, dictionary)]})
                    held, size = [], 0
        if held:
            yield pa.record_batch({"archive": [pack_archive(held, dictionary)]})

    marked.mapInArrow(pack, "archive binary").write.option("compression", "none").parquet(folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the archives in ``folder``: record id, type, the
    id it refers to, url, the payload's digest and length as the headers give
    them, and the payload (null for revisits). A response whose payload
    doesn't have the stated length and digest raises ValueError."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes", "payload")
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for fields, block in read_archive(archive.as_py()):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    n = int(head.decode().lower().partition("content-length:")[2].partition("\r\n")[0])
                    digest, revisit = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "revisit"
                    if not revisit and (len(payload) != n or hashlib.sha1(payload).hexdigest() != digest):
                        raise ValueError(f"{fields['warc-record-id']}: the payload doesn't match its headers")
                    rows.append((fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"),
                                 fields.get("warc-target-uri"), digest, n, None if revisit else payload))
                    size += len(payload)
                    if size >= ARCHIVE_BYTES:
                        yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names).cast(kinds)
                        rows, size = [], 0
                if rows:
                    yield pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names).cast(kinds)

    kinds = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("url", pa.string()),
                       ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])
    return spark.read.parquet(folder).mapInArrow(
        unpack, "record_id string, record_type string, refers_to string, url string, payload_digest string, payload_bytes long, payload binary")


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Writes all ``pages`` to archives, reads them back, and reports every
    page's record: type, payload size and digest, and the page it repeats."""
    folder = job_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1)
    page = lambda c: F.when(number(c) != "", number(c)).cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
