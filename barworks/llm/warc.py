"""Writing pages to WARC archives, and reading archives in splits.

Archives are gzip files with one member for each record, so reading can start at any record. A
task reads a byte range: it looks for the first bytes of a gzip member, takes a place for a member
only if a WARC header comes out when it is decoded, and returns the records that start inside its
range, however far the last one reaches beyond it.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from barworks.llm.batches import text_bytes
from barworks.sources.history import arrow_store, hadoop_fs

SUFFIX = ".warc.gz"
#: Compressed bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20
#: Payload bytes that a task gathers before it hands them on.
BATCH_BYTES = 8 << 20
READ_BYTES, PIECE_BYTES = 1 << 20, 1 << 14
#: Parts that the copies of one payload are dealt out to when they look up their first record.
SALTS = 16

#: Start of a gzip member: two magic bytes and the only compression method.
MAGIC = b"\x1f\x8b\x08"
#: What the standard calls a revisit of an identical payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_digest string, payload_bytes long, payload binary, file string, offset long")


def _member(kind: str, record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One record as a gzip member. A revisit keeps the HTTP header and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    head = [("WARC-Type", kind), ("WARC-Record-ID", f"<{record_id}>"), ("WARC-Date", date)]
    if uri is not None:
        # A header line can't hold spaces, line ends or control characters.
        head.append(("WARC-Target-URI", quote(uri, safe="%/:?#[]@!$&'()*+,;=~")))
    if kind == "revisit":
        head += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{refers_to}>")]
    head += [("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
             ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packed.compress(text.encode() + block + b"\r\n\r\n") + packed.flush()


def _writer(folder: str, date: str, archive_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = arrow_store(folder)
        task = TaskContext.get()
        out, files, records, size = None, 0, 0, 0

        def finish() -> pa.RecordBatch:
            # Another attempt at this task writes the same archive; whichever is last replaces it whole.
            out.close()
            name = f"part-{task.partitionId():06d}-{files:04d}{SUFFIX}"
            store.move(part, f"{root}/{name}")
            return pa.RecordBatch.from_pylist([{"file": name, "records": records, "bytes": size}])

        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i].as_py() for c in batch.schema.names}
                if out is None:
                    part = f"{root}/_attempt-{task.taskAttemptId()}-{files}"
                    out, records, size = store.open_output_stream(part), 0, 0
                name = lambda i: f"urn:page:{i}"
                own = name(row["_id"]) if row["_id"] is not None else uuid.uuid5(
                    uuid.NAMESPACE_URL, f"{task.partitionId()}/{files}/{records}").urn
                first = row["_first"]
                kind = "response" if first is None or first == row["_id"] else "revisit"
                data = _member(kind, own, row["_url"], date, row["_payload"], name(first))
                out.write(data)
                records, size = records + 1, size + len(data)
                if size >= archive_bytes:
                    yield finish()
                    out, files = None, files + 1
        if out is not None:
            yield finish()

    return write


def write_warc(pages: DataFrame, folder: str, payload: str = "html", page_id: str = "page_id", url: str = "url",
               least_shared: int = 1000, date: dt.datetime | None = None, archive_bytes: int = ARCHIVE_BYTES) -> int:
    """Writes one record for each row to archives in ``folder`` and returns their number.

    The payload is the column's text in UTF-8 (null: empty). Of rows with equal payloads of at
    least ``least_shared`` bytes, the one with the largest id is a response that holds the payload;
    the others are revisits that refer to it. Rows that share the largest id are all responses. A
    row without an id gets a record name of its own. A null url is left out. An empty table writes
    no archive. Other columns aren't stored.

    ``folder`` must be new, and reachable from every task under the same name.
    """
    spark = pages.sparkSession
    store, path = hadoop_fs(spark, folder)
    store.mkdirs(path)
    rows = pages.select(F.col(page_id).cast("long").alias("_id"), F.col(url).cast("string").alias("_url"),
                        text_bytes(payload).alias("_payload"))
    shared = F.length("_payload") >= least_shared
    # Payloads that nothing can refer to are dealt out by their row, as many may be equal.
    rows = rows.withColumn("_key", F.when(shared, F.sha2("_payload", 256)).otherwise(F.xxhash64("_id", "_url").cast("string")))
    firsts = (rows.where(shared).groupBy("_key").agg(F.max("_id").alias("_first"), F.count("*").alias("_n"))
              .where("_n > 1").select("_key", "_first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64("_url", "_id"), F.lit(SALTS)).cast("int"))
    records = salted.join(firsts, ["_key", "_salt"], "left").select("_id", "_url", "_payload", "_first")
    date = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    done = records.mapInArrow(_writer(folder, date, archive_bytes), "file string, records long, bytes long")
    return done.agg(F.sum("records")).first()[0] or 0


class _Source:
    """A file read in pieces from any position."""

    def __init__(self, file: pa.NativeFile):
        self.file, self.start, self.data = file, 0, b""

    def seek(self, position: int) -> int:
        """Makes sure that ``data`` holds the bytes from ``position`` on; returns their place in it."""
        if not self.start <= position <= self.start + len(self.data) - PIECE_BYTES:
            self.file.seek(position)
            self.start, self.data = position, self.file.read(READ_BYTES)
        return position - self.start

    def magic(self, position: int, end: int) -> int | None:
        """Where the next member may start, from ``position`` up to ``end``."""
        while position < end:
            place = self.seek(position)
            found = self.data.find(MAGIC, place)
            if found >= 0:
                return self.start + found if self.start + found < end else None
            if len(self.data) < READ_BYTES:
                return None
            position = self.start + len(self.data) - len(MAGIC) + 1
        return None

    def member(self, position: int) -> tuple[bytes, int] | None:
        """The content of the member at ``position`` and where it ends; None if no record starts there."""
        unzip, parts, at, known = zlib.decompressobj(31), [], position, False
        while not unzip.eof:
            place = self.seek(at)
            data = self.data[place:place + PIECE_BYTES]
            try:
                # A little is enough to tell a record from bytes that only look like one.
                some = unzip.decompress(data) if known else unzip.decompress(data, 64)
                if not known:
                    if not some.startswith(b"WARC/"):
                        return None
                    known = True
                    some += unzip.decompress(unzip.unconsumed_tail)
            except zlib.error as error:
                if known:
                    raise ValueError(f"broken record at byte {position}: {error}") from error
                return None
            if not data:
                if known:
                    raise ValueError(f"the file ends inside the record at byte {position}")
                return None
            parts.append(some)
            at += len(data) - len(unzip.unused_data)
        return b"".join(parts), at


def _digest(value: str | None) -> str | None:
    """A labelled SHA-1 as lower-case hex; other digests stay as they are."""
    kind, _, text = (value or "").partition(":")
    if kind.lower() == "sha1":
        return base64.b32decode(text.upper()).hex() if len(text) == 32 else text.lower()
    return value


def _headers(text: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in text.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _parsed(content: bytes) -> Iterator[dict]:
    """The responses and revisits in a member's content; most members hold one record."""
    at = 0
    while content.startswith(b"WARC/", at):
        body = content.index(b"\r\n\r\n", at) + 4
        head = _headers(content[at:body - 4])
        at = body + int(head["content-length"])
        kind = head.get("warc-type")
        if kind in ("response", "revisit"):
            block, length = content[body:at], None
            if head.get("content-type", "").startswith("application/http"):
                http, _, block = block.partition(b"\r\n\r\n")
                length = _headers(http).get("content-length")
            named = lambda n: head[n].strip("<>") if n in head else None
            yield {"record_id": named("warc-record-id"), "record_type": kind, "target_uri": named("warc-target-uri"),
                   "date": head.get("warc-date"), "refers_to": named("warc-refers-to"),
                   "payload_digest": _digest(head.get("warc-payload-digest")),
                   "payload_bytes": len(block) if kind == "response" else int(length) if length else None,
                   "payload": block if kind == "response" else None}
        at += 4


def _reader(schema: pa.Schema, split_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for split in batch.to_pylist():
                store, path = arrow_store(split["path"])
                with store.open_input_file(path) as file:
                    source, end = _Source(file), split["start"] + split_bytes
                    at = source.magic(split["start"], end)
                    while at is not None:
                        found = source.member(at)
                        if found:
                            new = [r | {"file": split["path"], "offset": at} for r in _parsed(found[0])]
                            rows, size = rows + new, size + len(found[0])
                        if size >= BATCH_BYTES:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                        at = source.magic(found[1] if found else at + 1, end)
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return read


def read_warc(spark: SparkSession, path: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Responses and revisits of the archives (``*.warc.gz``) in a folder, one row for each.

    ``payload`` is a response's content without its HTTP header, and null for a revisit, whose
    ``payload_bytes`` comes from its HTTP header. ``payload_digest`` is what the archive says (a
    SHA-1 as lower-case hex). A folder without archives gives no rows; a broken or cut record is an
    error. Each file must have a member for each record, as the standard recommends. If payloads
    are gzipped archives themselves, ``split_bytes`` must be above the largest file: reading that
    starts inside such a payload can't tell its records from the file's own.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", f"*{SUFFIX}").load(path).select("path", "length")
    starts = F.sequence(F.lit(0).cast("long"), F.col("length"), F.lit(split_bytes).cast("long"))
    splits = files.select("path", F.explode(starts).alias("start"))
    number = splits.count()
    schema = pa.schema([(n, pa.int64() if t == "long" else pa.binary() if t == "binary" else pa.string())
                        for n, t in (c.split() for c in RECORDS.split(", "))])
    # One split a task.
    return splits.repartition(max(1, number)).mapInArrow(_reader(schema, split_bytes), RECORDS)
