"""Zstandard-compressed web archives: written from a table of pages, and read back record by record.

A `.warc.zst` archive begins with a skippable frame that holds a compression
dictionary, and has one frame for each record after it, so that a record can be
decoded without those before it. Archives are written and read by Spark, so they can
lie in any store that it reaches.
"""

from __future__ import annotations

import datetime
import hashlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.operators.skew import join_group_values, written

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: A skippable frame without content, in characters. Spark puts it between the frames in place of line ends.
NOTHING = "P*M\x18\0\0\0\0"
#: The dictionary is learnt from the first part of so many pages.
SAMPLE_PAGES, SAMPLE_CHARS, DICTIONARY_BYTES = 500, 20_000, 16_384
#: An archive is closed when it has reached this size, so that it can be read as one value.
ARCHIVE_BYTES = 16 << 20
#: Payloads under this size are written out even if they repeat.
LEAST_REVISIT = 100
BATCH_BYTES = 4 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NEEDED = ("WARC-Record-ID", "WARC-Date", "WARC-Type", "Content-Length")
RECORD_TYPE = "archive string, position long, record_id string, record_type string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary, fault string"


class Record(NamedTuple):
    record_id: str | None = None
    record_type: str | None = None
    target_uri: str | None = None
    refers_to: str | None = None
    payload_digest: str | None = None
    payload_bytes: int | None = None
    payload: bytes | None = None
    fault: str | None = None


def learn_dictionary(pages: DataFrame, payload: str) -> bytes:
    """A compression dictionary for pages like these; empty where there is too little to learn from."""
    sample = pages.where(F.length(payload) > 0).select(F.substring(payload, 1, SAMPLE_CHARS)).limit(SAMPLE_PAGES).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [text.encode() for (text,) in sample]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def with_revisits(pages: DataFrame, page_id: str, url: str, payload: str) -> DataFrame:
    """id, url, payload, its digest, and refers_to: the first page with the same payload, if that is another.

    The first is the one with the least id. Only payloads of `LEAST_REVISIT` bytes or
    more are compared; rows equal in id and payload don't refer to each other.
    """
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), text.alias("payload"), F.coalesce(F.sha2(text, 256), F.lit("")).alias("digest"))
    long = rows.where(F.octet_length("payload") >= LEAST_REVISIT)
    repeated = written(long.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("pages")).where("pages > 1"), "repeated-payloads")
    joined = join_group_values(rows, repeated, "digest", "pages", rows.count())
    return joined.select("id", "url", "payload", "digest", F.when(F.col("first") < F.col("id"), F.col("first")).alias("refers_to"))


def record_bytes(page: dict, date: str) -> bytes:
    """A response record, or a revisit without the payload if the page refers to another."""
    payload = page["payload"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = page["refers_to"] is not None
    block = http if revisit else http + payload
    headers = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<urn:page:{quote(page['id'] or '')}>", "WARC-Date": date,
        "WARC-Payload-Digest": f"sha256:{page['digest']}", "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
    }
    if page["url"]:
        headers["WARC-Target-URI"] = quote(page["url"], safe="%/:?#[]@!$&'()*+,;=-._~")
    if revisit:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{quote(page['refers_to'])}>"}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", payload: str = "html", archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write a record for every page to archives below the new folder `path`.

    A missing payload is empty, a missing address is left out, repeated rows have a
    record each, other columns are left out, and an empty table gives no records.
    """
    dictionary = learn_dictionary(pages, payload)
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        packer = zstandard.ZstdCompressor(dict_data=known, write_checksum=True)
        head = [DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary] if dictionary else []
        archive, size, place = 0, 0, 0
        for batch in batches:
            frames, places = [], []
            for page in batch.to_pylist():
                if size > archive_bytes:
                    archive, size = archive + 1, 0
                for frame in [*(head if size == 0 else []), packer.compress(record_bytes(page, date))]:
                    frames.append(frame)
                    places.append((archive, place))
                    size, place = size + len(frame), place + 1
            yield pa.RecordBatch.from_arrays([pa.array([a for a, _ in places], pa.int32()), pa.array([p for _, p in places], pa.int64()), pa.array(frames, pa.binary())], names=["archive", "place", "frame"])

    rows = with_revisits(pages, page_id, url, payload).select(F.col("id").cast("string").alias("id"), "url", "payload", "digest", F.col("refers_to").cast("string").alias("refers_to"))
    frames = rows.mapInArrow(pack, "archive int, place long, frame binary").sortWithinPartitions("archive", "place")
    frames.select("archive", F.col("frame").cast("string").alias("value")).write.partitionBy("archive").option("lineSep", NOTHING).text(path)


def frame_end(data: memoryview, at: int) -> int:
    """Where the frame that begins at `at` ends, told by the sizes of its blocks."""
    start = bytes(data[at : at + 18])
    end = at + zstandard.frame_header_size(start)
    last = False
    while not last:
        if end + 3 > len(data):
            raise ValueError("frame is cut off")
        block = int.from_bytes(data[end : end + 3], "little")
        last, repeats_one_byte = block & 1, (block >> 1) & 3 == 1
        end += 3 + (1 if repeats_one_byte else block >> 3)
    end += 4 * zstandard.get_frame_parameters(start).has_checksum
    if end > len(data):
        raise ValueError("frame is cut off")
    return end


def headers_of(text: bytes) -> dict[str, str]:
    """Header fields by name in lower case; a value may go on in lines that begin with a space."""
    fields: dict[str, str] = {}
    name = ""
    for line in text.decode("utf-8", "replace").split("\r\n"):
        if line[:1] in (" ", "\t") and name:
            fields[name] += " " + line.strip()
        elif ":" in line:
            name, value = line.split(":", 1)
            name = name.strip().lower()
            fields[name] = value.strip()
        elif line:
            raise ValueError(f"no header field: {line[:40]}")
    return fields


def read_record(data: bytes) -> Record:
    """A record with what is wrong with it, if anything."""
    head, parted, rest = data.partition(b"\r\n\r\n")
    version, _, lines = head.partition(b"\r\n")
    if not parted or not version.startswith(b"WARC/1."):
        return Record(fault="not a record")
    try:
        fields = headers_of(lines)
    except ValueError as error:
        return Record(fault=str(error))
    digest = fields.get("warc-payload-digest")
    record = Record(
        fields.get("warc-record-id", "").strip("<>") or None, fields.get("warc-type"), fields.get("warc-target-uri"),
        fields.get("warc-refers-to", "").strip("<>") or None, digest,
    )
    missing = [name for name in NEEDED if not fields.get(name.lower())]
    if missing:
        return record._replace(fault=f"no {missing[0]}")
    length = fields["content-length"]
    if not length.isdecimal() or int(length) != len(rest) - 4 or not rest.endswith(b"\r\n\r\n"):
        return record._replace(fault="wrong length of block")
    payload = rest[:-4]
    if fields.get("content-type", "").startswith("application/http"):
        http, parted, payload = payload.partition(b"\r\n\r\n")
        try:
            stated = headers_of(http.partition(b"\r\n")[2]).get("content-length", str(len(payload)))
        except ValueError as error:
            return record._replace(fault=str(error))
        if record.record_type == "revisit":
            return record._replace(payload_bytes=int(stated)) if stated.isdecimal() else record._replace(fault="wrong length of payload")
        if not parted or stated != str(len(payload)):
            return record._replace(fault="wrong length of payload")
    record = record._replace(payload=payload, payload_bytes=len(payload))
    if digest and digest.startswith("sha256:") and digest[7:] != hashlib.sha256(payload).hexdigest():
        return record._replace(fault="wrong digest of payload")
    return record


def read_frames(data: memoryview) -> Iterator[tuple[int, Record]]:
    """Position and record of each frame of an archive; after a frame of unknown length nothing can be read."""
    at, known = 0, None
    while at < len(data):
        magic, size = (int.from_bytes(data[at + i : at + i + 4], "little") for i in (0, 4))
        if magic in SKIPPABLE_FRAMES:
            if magic == DICTIONARY_FRAME and at == 0:
                held = bytes(data[8 : 8 + size])
                if held.startswith(zstandard.FRAME_HEADER):
                    held = zstandard.ZstdDecompressor().decompressobj().decompress(held)
                known = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        try:
            end = frame_end(data, at)
        except (ValueError, zstandard.ZstdError) as error:
            yield at, Record(fault=str(error))
            return
        try:
            record = read_record(zstandard.ZstdDecompressor(dict_data=known).decompressobj().decompress(data[at:end]))
        except zstandard.ZstdError as error:
            record = Record(fault=str(error))
        yield at, record
        at = end


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """A row for each record of the archives below `path`, whoever wrote them.

    Columns: archive, position (of the frame), record_id, record_type, target_uri,
    refers_to, payload_digest (as the record states it), payload_bytes, payload and
    fault. A revisit has no payload, but the stated length of it. A record that is no
    valid one, or that differs from its stated lengths or digest, has a fault that
    says so; the others of the archive are read all the same.
    """
    schema = pa.schema([
        ("archive", pa.string()), ("position", pa.int64()), ("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
        ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary()), ("fault", pa.string()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                rows, size = [], 0
                for position, record in read_frames(memoryview(content.as_buffer())):
                    rows.append((name, position, *record))
                    size += len(record.payload or b"") + 500
                    if size > BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "content").mapInArrow(read, RECORD_TYPE)
