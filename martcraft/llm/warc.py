"""Web archives: WARC records in Zstandard frames that share a dictionary.

An archive starts with a skippable frame that holds the dictionary; after it,
each record is a frame of its own, so a reader can start at any record.  Pages
with equal payloads are stored once: the others refer to that record.  Archives
of other writers may hold the dictionary compressed, or have none.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcraft.llm.shared import load, new_folder

#: Pages the dictionary is trained on, and the bytes taken of all of them together.
SAMPLE_PAGES, SAMPLE_BYTES, DICTIONARY_BYTES = 2_000, 8 << 20, 64 << 10
#: Compressed size at which an archive is closed and the next begun; bounds what a reader holds.
ARCHIVE_BYTES = 32 << 20
_DICTIONARY_FRAME, _EMPTY_FRAME = 0x184D2A5D, 0x184D2A50  # skippable frames' magic numbers
_FRAME = b"\x28\xb5\x2f\xfd"  # how a compressed frame begins
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "record_id string, payload_bytes bigint, payload_digest string, record_type string, refers_to string, url string, payload binary"


def _dictionary(pages: DataFrame) -> bytes:
    """A compression dictionary learned from some pages; empty if they are too few or too small."""
    filled = pages.where(F.length("payload") > 0)
    # The ids are chosen first, so that tasks do not each send their best payloads.
    chosen = filled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    rows = filled.join(F.broadcast(chosen), "page_id", "left_semi").select(
        F.substring("payload", 1, SAMPLE_BYTES // SAMPLE_PAGES).alias("payload"))
    sample = [bytes(r.payload) for r in rows.limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample).as_bytes()
    except zstandard.ZstdError:
        return b""


def _line(text: str) -> str:
    return " ".join(text.split())


def _record(page_id, url: str | None, payload: bytes, digest: str, response_id, date: str) -> bytes:
    """One WARC record: a response with its payload, or a revisit with the response's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    again = page_id != response_id
    block = http if again else http + payload
    headers = [("WARC-Type", "revisit" if again else "response"), ("WARC-Record-ID", f"<urn:page:{page_id}>"), ("WARC-Date", date),
               ("WARC-Target-URI", _line(url or "")), ("WARC-Payload-Digest", f"sha1:{digest}"),
               *([("WARC-Refers-To", f"<urn:page:{response_id}>"), ("WARC-Profile", _PROFILE)] if again else []),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Writes a record for each row ``page_id, url, html`` to archives in ``folder``.

    Of rows with equal payloads the one with the largest ``page_id`` is the
    response.  A null page is an empty one; a null ``url`` is written as empty,
    a null id as ``None``.  Repeated rows give a record each, and all records carry
    the time at which writing began.  An archive is closed once it holds ``archive_bytes``,
    so archives stay small however many pages a task gets.
    """
    bodies = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn("digest", F.sha1("payload"))
    dictionary = _dictionary(bodies)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    responses = bodies.groupBy("digest").agg(F.max("page_id").alias("response_id"))

    def compress(batches):
        opening = struct.pack("<II", _DICTIONARY_FRAME, len(dictionary)) + dictionary
        packer = zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
        archive = bytearray(opening)
        for batch in batches:
            for page_id, url, payload, digest, response_id in zip(*(c.to_pylist() for c in batch.columns)):
                digest = base64.b32encode(bytes.fromhex(digest)).decode()
                archive += packer.compress(_record(page_id, url, payload, digest, response_id, date))
                if len(archive) >= archive_bytes:
                    yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)])], ["archive"])
                    archive = bytearray(opening)
        if len(archive) > len(opening):
            yield pa.RecordBatch.from_arrays([pa.array([bytes(archive)])], ["archive"])

    archives = bodies.join(responses, "digest").select("page_id", "url", "payload", "digest", "response_id").mapInArrow(compress, "archive binary")
    # Spark's text writer puts bytes out unchanged on any file system, here one row a file.  It ends
    # each row with a separator, for which an empty skippable frame serves: readers pass over it.
    separator = struct.pack("<II", _EMPTY_FRAME, 0).decode()
    archives.select(F.col("archive").cast("string")).write.options(lineSep=separator, maxRecordsPerFile=1).text(folder)


def _frames(archive: bytes) -> Iterator[tuple[int | None, bytes]]:
    """The frames of an archive; skippable ones with their magic number and content."""
    at, view = 0, memoryview(archive)
    while at < len(archive):
        (magic,) = struct.unpack_from("<I", archive, at)
        if magic & ~15 == _EMPTY_FRAME:
            (size,) = struct.unpack_from("<I", archive, at + 4)
            yield magic, archive[at + 8:at + 8 + size]
            at += 8 + size
            continue
        head = view[at:at + 18]
        end, last = at + zstandard.frame_header_size(head), 0
        while not last:  # each block has a header of three bytes: last block, kind, size
            block = int.from_bytes(archive[end:end + 3], "little")
            last, kind, size = block & 1, block >> 1 & 3, block >> 3
            end += 3 + (1 if kind == 1 else size)
        end += 4 * zstandard.get_frame_parameters(head).has_checksum
        yield None, archive[at:end]
        at = end


def _parsed(record: bytes) -> tuple:
    """The fields of a record.  Raises ValueError if its headers, lengths or digest are wrong."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    headers = {k.lower(): v.strip() for k, _, v in (x.partition(":") for x in lines)}
    size = int(headers.get("content-length", -1))
    if not version.startswith("WARC/1.") or size < 0 or len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"damaged WARC record {headers.get('warc-record-id')}")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    declared = next((int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), -1)
    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
    if kind == "response":
        if declared != len(payload) or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"payload of WARC record {headers['warc-record-id']} is not what its headers say")
    named = {k: headers[k].removeprefix("<urn:page:").removesuffix(">") for k in ("warc-record-id", "warc-refers-to") if k in headers}
    return (named["warc-record-id"], declared, digest, kind, named.get("warc-refers-to"), headers["warc-target-uri"],
            payload if kind == "response" else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records in the archives of ``folder``, validated.  A damaged archive is an error."""

    def read(batches):
        for batch in batches:
            for archive in batch.column(0):
                frames = _frames(archive.as_py())
                magic, dictionary = first = next(frames)
                if magic != _DICTIONARY_FRAME:
                    frames, dictionary = chain([first], frames), b""
                elif dictionary.startswith(_FRAME):
                    dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
                rows = []
                for magic, frame in frames:
                    if magic is None:
                        rows.append(_parsed(unpacker.decompress(frame)))
                    if len(rows) == 500:
                        yield _batch(rows)
                        rows = []
                yield _batch(rows)

    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("content")
    return files.mapInArrow(read, _RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [x.split()[0] for x in _RECORD.split(", ")]
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.binary()]
    columns = list(zip(*rows)) or [[]] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to archives in the shared folder and lists the records read back."""
    archives = new_folder(spark, "archives")
    write_archives(load(spark, folder, "pages"), archives)
    records = read_archives(spark, archives)
    return records.select(F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast("long").alias("refers_to"))
