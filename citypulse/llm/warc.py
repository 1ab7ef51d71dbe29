"""Web archives: gzip-per-record WARC files written from pages and read back in byte ranges."""

from __future__ import annotations

import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citypulse.sources.workspace import materialize, shared_dir

MIN_REVISIT_BYTES = 100
RANGE_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
_BLOCK, _STEP = 1 << 20, 1 << 14
_ARCHIVE = "path string, records long, bytes long"
_RECORD = ("record_id string, record_type string, target_uri string, refers_to string, "
           "payload_digest string, payload_length long, payload binary")


def mark_revisits(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                  payload_col: str = "html", min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages as records: id, url, payload, its SHA-256 and the id of the page it revisits, if any.

    Of equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is kept whole
    and the others refer to it. A null payload is empty.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
             .agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
             .where("copies > 1").drop("copies"))
    return (rows.join(first, "digest", "left")
            .withColumn("refers_to", F.when(F.col("first_id") != F.col("id"), F.col("first_id")))
            .drop("first_id"))


def _record(row: dict, written: str) -> bytes:
    """One WARC record, uncompressed. A revisit keeps the payload's digest and length, not its bytes."""
    revisit = row["refers_to"] is not None
    block = b"" if revisit else row["payload"]
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{row['id']}>", f"WARC-Date: {written}",
            "WARC-Target-URI: " + "".join((row["url"] or "").splitlines()),
            f"WARC-Payload-Digest: sha256:{row['digest']}", f"Payload-Length: {len(row['payload'])}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: text/html; charset=utf-8", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``mark_revisits`` below ``folder``, a file per task; returns the files written.

    A task that is run again writes another file. Only the files of the attempts that Spark has
    accepted are in the returned table, which is the archive's table of contents. All records carry
    the time at which the writing was asked for.
    """
    written = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, count = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    store, base = fs.FileSystem.from_uri(folder)
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                member = zlib.compressobj(6, zlib.DEFLATED, 31)
                out.write(member.compress(_record(row, written)) + member.flush())
                count += 1
        if out is not None:
            size = out.tell()
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count], "bytes": [size]})

    return materialize(records.mapInArrow(write, _ARCHIVE))


class _Bytes:
    """A file's bytes from ``start`` on, read block by block."""

    def __init__(self, file, start: int, size: int):
        self.file, self.size, self.data, self.pos, self.next = file, size, b"", 0, start

    @property
    def at(self) -> int:
        """The present position in the file."""
        return self.next - len(self.data) + self.pos

    def peek(self, offset: int, n: int) -> bytes:
        """Up to ``n`` bytes from ``offset`` bytes after the present position."""
        while self.pos + offset + n > len(self.data) and self.next < self.size:
            more = self.file.read_at(min(_BLOCK, self.size - self.next), self.next)
            if not more:
                break
            self.data, self.pos = self.data[self.pos:] + more, 0
            self.next += len(more)
        return self.data[self.pos + offset:self.pos + offset + n]

    def seek_magic(self) -> bool:
        """Go on to the next place that holds gzip's magic number, if there is one."""
        while self.peek(0, len(MAGIC)):
            found = self.data.find(MAGIC, self.pos)
            if found >= 0:
                self.pos = found
                return True
            if self.next >= self.size:
                return False
            self.pos = max(self.pos, len(self.data) - len(MAGIC) + 1)
        return False


def _member(source: _Bytes) -> tuple[bytes, int] | None:
    """The content and compressed length of the member at the present position, if it is a record."""
    unpack, out, used = zlib.decompressobj(31), io.BytesIO(), 0
    while not unpack.eof:
        data = source.peek(used, _STEP)
        if not data:
            return None
        try:
            out.write(unpack.decompress(data))
        except zlib.error:
            return None
        used += len(data) - len(unpack.unused_data)
        if not b"WARC/".startswith(bytes(out.getbuffer()[:5])):
            return None
    return (out.getvalue(), used) if out.tell() >= 5 else None


def _parsed(content: bytes) -> dict:
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)
    bare = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    payload = rest[:int(fields["Content-Length"])]
    response = fields["WARC-Type"] == "response"
    return {"record_id": bare("WARC-Record-ID"), "record_type": fields["WARC-Type"],
            "target_uri": fields.get("WARC-Target-URI"), "refers_to": bare("WARC-Refers-To"),
            "payload_digest": hashlib.sha256(payload).hexdigest() if response
            else fields["WARC-Payload-Digest"].removeprefix("sha256:"),
            "payload_length": len(payload) if response else int(fields["Payload-Length"]),
            "payload": payload if response else None}


def records_from(file, size: int, start: int, end: int) -> Iterator[dict]:
    """The records whose first byte lies in ``start`` to ``end``, which may reach past the end.

    The range may begin anywhere: the bytes are searched for gzip's magic number, and a place that
    has it counts only if a whole member can be unpacked there and begins as a WARC record.
    """
    source = _Bytes(file, start, size)
    while source.seek_magic() and source.at < end:
        member = _member(source)
        if member is None:
            source.pos += 1
            continue
        source.pos += member[1]
        yield _parsed(member[0])


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the files in ``archives`` (path, bytes), each file read by several tasks.

    The digest and length of a response are those of the bytes read; a revisit carries those that
    were noted when it was written. ``payloads=False`` leaves the payload column null.
    """
    ranges = archives.select("path", "bytes", F.explode(
        F.expr(f"sequence(0L, greatest(bytes - 1, 0L), {int(range_bytes)}L)")).alias("start"))
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                        ("refers_to", pa.string()), ("payload_digest", pa.string()),
                        ("payload_length", pa.int64()), ("payload", pa.binary())])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                held, held_bytes = [], 0
                store, path = fs.FileSystem.from_uri(row["path"])
                with store.open_input_file(path) as file:
                    for record in records_from(file, row["bytes"], row["start"], row["start"] + range_bytes):
                        held_bytes += len(record["payload"] or b"")
                        held.append(record if payloads else record | {"payload": None})
                        if held_bytes > 8 * _BLOCK or len(held) >= 5000:
                            yield pa.RecordBatch.from_pylist(held, schema)
                            held, held_bytes = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    return ranges.repartition(max(1, ranges.count())).mapInArrow(read, _RECORD)


def new_archive_folder(spark: SparkSession) -> str:
    """The address of a new folder below the cluster's shared one, on the file system that Spark takes it to be on."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    base = hadoop.Path(shared_dir(spark))
    address = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toString()
    if address.startswith("file:/"):
        address = f"file:///{address.removeprefix('file:').lstrip('/')}"
    return f"{address}/warc/{uuid.uuid4().hex}"
