"""Web archives: pages written as gzipped WARC records, and a splittable reader.

Every record is a gzip member of its own. A reading task takes a range of bytes,
looks for the start of a member there, checks by decoding that it is a record,
and owns the records that start in its range, wherever they end. So one large
archive is read by many tasks without an index.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metrogrid.llm.checkpoints import saved

MAGIC = b"\x1f\x8b\x08"
ID_PREFIX = "urn:page:"
MIN_SHARED_BYTES = 100
FILE_BYTES = 256 << 20
SPLIT_BYTES = 8 << 20
SPLITS_PER_TASK = 16
READ_BYTES = 1 << 20
PIECE_BYTES = 4 << 10
BATCH_BYTES = 8 << 20
RECORD = ("record_type string, record_id string, target_uri string, refers_to string, "
          "payload_digest string, payload_bytes long, payload binary")


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, as tasks see it, and the path there."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _record(page: dict, captured: str) -> bytes:
    payload, revisit = page["payload"], page["refers_to"] is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = (page["url"] or "").replace("\r", "%0D").replace("\n", "%0A")
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
             f"WARC-Record-ID: <{ID_PREFIX}{'' if page['page_id'] is None else page['page_id']}>",
             f"WARC-Date: {captured}", *([f"WARC-Target-URI: {url}"] if url else []),
             f"WARC-Payload-Digest: sha256:{page['digest']}", "Content-Type: application/http;msgtype=response"]
    if revisit:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{ID_PREFIX}{page['refers_to']}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress(head + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, captured: str = "2026-01-01T00:00:00Z",
                   html: str = "html") -> DataFrame:
    """Write a record for each row of `page_id`, `url` and `html` below `folder`, a
    folder that all executors share. Returns the archives' `path` and `bytes`.

    Of records with equal payloads of at least MIN_SHARED_BYTES, the one with
    the smallest page_id has the payload, the others revisit it. A null html is
    an empty payload; a null page_id gives a record with an empty id. A task that
    is run again writes new files; only those of its successful run are returned.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = rows.where(F.length("payload") >= MIN_SHARED_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").drop("_n")
    records = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(~F.col("page_id").eqNullSafe(F.col("_first")), F.col("_first")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _open(folder)
        out, size, done = None, 0, []
        for batch in batches:
            for i in range(batch.num_rows):
                if out is None or size >= FILE_BYTES:
                    if out is not None:
                        out.close()
                        done[-1][1] = size
                    name = f"pages-{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(f"{base}/{name}", compression=None), 0
                    done.append([f"{folder}/{name}", 0])
                member = _record({c: batch.column(c)[i].as_py() for c in batch.schema.names}, captured)
                out.write(member)
                size += len(member)
        if out is not None:
            out.close()
            done[-1][1] = size
        yield pa.RecordBatch.from_arrays(
            [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())], ["path", "bytes"])

    store, base = _open(folder)
    store.create_dir(base, recursive=True)
    return saved(records.mapInArrow(write, "path string, bytes long"))


def _parse(data: bytes) -> tuple | None:
    """A record as a tuple in the order of RECORD, or None if `data` is none."""
    head, _, block = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not version.startswith("WARC/1.") or not fields.get("content-length", "").isdigit():
        return None
    block, revisit = block[:int(fields["content-length"])], fields.get("warc-type") == "revisit"
    payload, http = block, b""
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    size = len(payload)
    if revisit:  # the size of what it refers to is in the HTTP header it repeats
        size = next((int(v) for k, _, v in (h.partition(b":") for h in http.split(b"\r\n"))
                     if k.strip().lower() == b"content-length"), None)
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return (fields.get("warc-type"), name("warc-record-id"), fields.get("warc-target-uri"), name("warc-refers-to"),
            fields.get("warc-payload-digest", "").removeprefix("sha256:") or None, size, None if revisit else payload)


def records_from(source, start: int, end: int) -> Iterator[tuple]:
    """Records of an open archive that start at a byte in [start, end)."""
    total, position, buffer, origin = source.size(), start, b"", start
    while position < end:
        # Find the next candidate; a few bytes more tell a magic at the border.
        while (at := buffer.find(MAGIC, position - origin)) < 0:
            position = max(position, origin + len(buffer) - len(MAGIC) + 1)
            if position >= end or origin + len(buffer) >= total:
                return
            source.seek(position)
            buffer, origin = source.read(READ_BYTES), position
        position = origin + at
        if position >= end:
            return
        unpack, pieces, is_record = zlib.decompressobj(31), [], False
        try:
            while not unpack.eof:
                if at == len(buffer):
                    origin, at = origin + len(buffer), 0
                    source.seek(origin)
                    if not (buffer := source.read(READ_BYTES)):
                        raise zlib.error("cut off")
                # Short pieces: what follows the member is copied by the unpacker.
                packed = buffer[at:at + PIECE_BYTES]
                at += len(packed)
                pieces.append(unpack.decompress(packed))
                if not is_record:
                    data = b"".join(pieces)
                    is_record = data.startswith(b"WARC/1.")
                    if not is_record and len(data) >= 7:
                        raise zlib.error("not a record")
            record = _parse(b"".join(pieces))
        except zlib.error:
            record = None
        if record is None:
            position += 1  # the magic bytes were part of something else
            if position < origin:
                buffer, origin = b"", position
            continue
        yield record
        position = origin + at - len(unpack.unused_data)


def read_archives(spark: SparkSession, files: DataFrame, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Records of the archives in `files` (`path`, `bytes`), with the columns of
    RECORD. A revisit has no payload but the digest and size of the payload it
    refers to. Bytes that are no whole record are skipped."""
    splits = files.where("bytes > 0").select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in RECORD.split(", ")]
        kinds = [pa.string()] * 5 + [pa.int64(), pa.binary()]
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, name = _open(path)
                rows, size = [], 0
                with store.open_input_file(name) as source:
                    for row in records_from(source, start, start + split_bytes):
                        rows.append(row)
                        size += len(row[-1] or b"")
                        if size >= BATCH_BYTES:
                            yield batch_of(rows)
                            rows, size = [], 0
                if rows:
                    yield batch_of(rows)

    # Rows of splits are tiny; without a number of partitions, Spark would merge them all into one task.
    total = splits.count()
    tasks = max(min(total, 2 * spark.sparkContext.defaultParallelism), total // SPLITS_PER_TASK, 1)
    return splits.repartition(tasks, "path", "start").mapInArrow(read, RECORD)
