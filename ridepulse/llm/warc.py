"""WARC archives with dictionary-compressed records, written and read by Spark tasks.

Each archive starts with a skippable Zstandard frame that holds a dictionary
made from the archive's own records; every record is then a frame of its own,
so a reader can start at any record once it has the dictionary.  A payload
that many pages share is stored once, and the others refer to it.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridepulse.session import ensure_checkpoint_dir, ship_package

#: Magic number of the skippable frame that carries a dictionary.
DICTIONARY_MAGIC = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10
#: A dictionary is made from records spread over the archive's first buffer of this many payload bytes.
BUFFER_BYTES = 4 << 20
SAMPLES = 400
LEVEL = 3
#: What stands before a page in its record, as the response to a request.
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=UTF-8\r\n\r\n"
#: The kind of revisit whose payload is that of another record.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are always stored.
LEAST_SHARED = 1000

PAGE = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def classify(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``; the last is null for pages to store in full.

    Of pages with equal payloads of at least ``LEAST_SHARED`` bytes, the one with the largest id is stored (each
    row of it, if it is repeated).  A null payload is an empty one.  Pages without an id are stored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha1("payload"))
    # Only the digests of long payloads that come twice need a partner; their table is small beside the pages.
    shared = (hashed.where(F.length("payload") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count("*").alias("n")).where("n > 1").select("digest", "last"))
    return hashed.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("last") != F.col("page_id"), F.col("last")).alias("refers_to"))


def record_id(run: uuid.UUID, page_id: int | None) -> str:
    """The id of a page's record in one run of the writer; any task can name it."""
    return f"<{(uuid.uuid4() if page_id is None else uuid.uuid5(run, str(page_id))).urn}>"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           run: uuid.UUID = uuid.NAMESPACE_URL, date: str = "1970-01-01T00:00:00Z") -> bytes:
    """One WARC 1.1 record: an HTTP response with the page, or a revisit without a block."""
    target = (url or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {record_id(run, page_id)}",
             f"WARC-Date: {date}", f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
             f"X-Payload-Length: {len(payload)}"]
    if page_id is not None:
        lines.append(f"X-Page-ID: {page_id}")
    if refers_to is None:
        block = HTTP_HEAD + payload
    else:
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_id(run, refers_to)}", f"X-Refers-To-Page: {refers_to}"]
        block = b""
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}"]).encode()
    return head + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse(raw: bytes) -> tuple[dict[str, str], bytes]:
    """Fields and block of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return fields, rest[:int(fields["Content-Length"])]


def compress(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive: the dictionary's, then one for each record."""
    head, size = [], 0
    for raw in records:
        head.append(raw)
        size += len(raw)
        if size >= BUFFER_BYTES:
            break
    if not head:
        return
    try:
        samples = [r[:DICTIONARY_BYTES] for r in head[::max(1, len(head) // SAMPLES)]]
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8).as_bytes()
    except zstandard.ZstdError:
        # Too few or too uniform records to train on: their own bytes serve as the dictionary.
        dictionary = b"".join(head)[:DICTIONARY_BYTES]
    yield struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary
    encoder = zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(dictionary))
    for raw in head:
        yield encoder.compress(raw)
    for raw in records:
        yield encoder.compress(raw)


def read_archive(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of an archive, one at a time."""
    start = stream.read(8)
    if len(start) < 8:
        return
    magic, size = struct.unpack("<II", start)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive doesn't start with a dictionary")
    decoder = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(stream.read(size)))
    rest = b""
    while True:
        frame = decoder.decompressobj()
        parts = []
        while not frame.eof:
            rest = rest or stream.read(1 << 20)
            if not rest:
                if parts:
                    raise ValueError("the archive ends within a record")
                return
            parts.append(frame.decompress(rest))
            rest = frame.unused_data
        yield parse(b"".join(parts))


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write ``pages`` (columns ``page_id, url, html``) as one archive per task under ``folder``; returns their paths.

    ``folder`` is a URI or path of storage that all executors share.  Each attempt of a task writes a file of its
    own and only finished ones are returned, so a lost executor leaves at most an unused file.
    """
    ship_package(pages.sparkSession)
    this_run, date = uuid.uuid4(), datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        rows = (record(*row, this_run, date) for b in batches for row in zip(*(c.to_pylist() for c in b.columns), strict=True))
        frames = compress(rows)
        first = next(frames, None)
        if first is not None:
            store, path = fs.FileSystem.from_uri(folder)
            name = f"{uuid.uuid4().hex}.warc.zst"
            # By its name the file would be compressed once more, as a whole.
            with store.open_output_stream(f"{path}/{name}", compression=None) as out:
                out.write(first)
                for frame in frames:
                    out.write(frame)
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["name"])

    from pyarrow import fs

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return [f"{folder}/{r.name}" for r in classify(pages).mapInArrow(run, "name string").collect()]


def read_archives(spark, archives: list[str]) -> DataFrame:
    """What the records say: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    ship_package(spark)

    def number(text: str | None) -> int | None:
        return int(text) if text else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib

        from pyarrow import fs

        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = fs.FileSystem.from_uri(archive)
                rows = []
                with store.open_input_stream(path, compression=None) as stream:
                    for fields, block in read_archive(stream):
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and hashlib.sha1(block.removeprefix(HTTP_HEAD)).hexdigest() != digest:
                            raise ValueError(f"{archive}: a payload doesn't match its digest")
                        rows.append((number(fields.get("X-Page-ID")), int(fields["X-Payload-Length"]), digest,
                                     fields["WARC-Type"], number(fields.get("X-Refers-To-Page"))))
                for first in range(0, len(rows), 10_000):
                    columns = zip(*rows[first:first + 10_000], strict=True)
                    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                                     names=[f.split()[0] for f in PAGE.split(", ")])

    names = spark.createDataFrame([(a,) for a in archives], "archive string").repartition(max(1, len(archives)))
    return names.mapInArrow(run, PAGE)


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the checkpoint folder and read it back."""
    base = ensure_checkpoint_dir(spark)
    folder = f"{base if ':' in base else 'file://' + base}/warc-{uuid.uuid4().hex}"
    return read_archives(spark, write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder))
