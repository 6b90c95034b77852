import hashlib

import pyarrow as pa
import zstandard
from pyspark.sql import functions as F

from tabulon.llm.web_archive import DICTIONARY_FRAME, read_archives, read_frames, write_archives

LONG = "<html>" + "é" * 60 + "</html>"


def test_pages_survive_the_round_trip(spark, tmp_path):
    # Made-up pages, with addresses that are no valid ones.
    rows = [(i, f"http://x.example/{i}?q=a b\r\nX: y", f"<p>{'page ' * (i % 50)}{i}</p>") for i in range(400)]
    rows += [(900 + i, None, LONG) for i in range(300)] + [(5000, "u", None), (5001, "u", ""), (5002, "u", "short"), (5003, "u", "short"), (None, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("payload", F.lit(1)).repartition(3)
    path = str(tmp_path / "archives")
    write_archives(pages, path, archive_bytes=3000)
    got = read_archives(spark, path).collect()
    assert len({r.archive for r in got}) > 3 and not [r.fault for r in got if r.fault]
    found = {r.record_id: r for r in got}
    assert len(found) == len(got) == len(rows)
    for page, _, html in rows:
        text = (html or "").encode()
        r = found[f"urn:page:{'' if page is None else page}"]
        revisit = html == LONG and page > 900
        assert (r.payload_bytes, r.payload_digest) == (len(text), "sha256:" + hashlib.sha256(text).hexdigest())
        assert (r.record_type, r.refers_to, r.payload) == (("revisit", "urn:page:900", None) if revisit else ("response", None, text))


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert read_archives(spark, path).count() == 0


def record(body: bytes, length: int, *more: str) -> bytes:
    lines = ["WARC/1.0", "WARC-Type: resource", "WARC-Record-ID: <urn:x:1>", "WARC-Date: 2020-01-01T00:00:00Z", f"Content-Length: {length}", *more]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def test_archives_of_other_tools_and_damaged_ones():
    # Made-up records, some deliberately damaged.
    samples = [f"WARC-Type: resource {i} {'abc' * (i % 9)}".encode() for i in range(2000)]
    known = zstandard.train_dictionary(2000, samples)
    packed = zstandard.ZstdCompressor().compress(known.as_bytes())
    packer = zstandard.ZstdCompressor(dict_data=known)
    streamed = packer.compressobj()  # does not state its size
    records = [record(b"one", 3), record(b"two", 4), record(b"three", 5, "WARC-Payload-Digest: sha256:00"), b"no record", record(b"x" * 300_000, 300_000)]
    frames = [packer.compress(r) for r in records] + [streamed.compress(record(b"six", 3)) + streamed.flush()]
    data = DICTIONARY_FRAME.to_bytes(4, "little") + len(packed).to_bytes(4, "little") + packed + b"".join(frames) + packer.compress(record(b"cut", 3))[:-5]
    got = [r for _, r in read_frames(memoryview(pa.py_buffer(data)))]
    assert [r.fault for r in got] == [None, "wrong length of block", "wrong digest of payload", "not a record", None, None, "frame is cut off"]
    assert got[0].payload == b"one" and got[4].payload_bytes == 300_000 and got[5].payload == b"six"
