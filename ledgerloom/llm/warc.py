"""Web archives: compressed WARC files written and read back in parallel.

Each task writes one archive whose records are separate gzip members.  Reading splits
the archives into byte ranges.  A task searches its range for the gzip magic number,
accepts a place only if a member there decodes to a WARC header, and then reads on
member by member; it owns the records that start in its range, also when the last one
ends beyond it.  Damaged members raise an error; the first one of a range is tested by the
task that reads up to it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.tables import join_split, settled
from ledgerloom.workspace import path_exists, run_folder

MAGIC = b"\x1f\x8b\x08"
RANGE_BYTES = 16 << 20
READ_BYTES = 1 << 20
# Smaller payloads are stored again rather than referred to.
REVISIT_BYTES = 1000
_RECORD = "<urn:page:{}>"
_DATE = "2000-01-01T00:00:00Z"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:/") and not path.startswith("file:///"):
        path = "file:///" + path[6:].lstrip("/")
    return pafs.FileSystem.from_uri(path)


def record_bytes(page_id: int, url: str, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record as a gzip member.  A revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_RECORD.format(page_id)}", f"WARC-Date: {_DATE}",
            f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response",
            f"Content-Length: {len(block)}"]
    if url:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_RECORD.format(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    member = zlib.compressobj(4, zlib.DEFLATED, 31)
    return member.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + member.flush()


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write (page_id, url, html) as WARC files below ``folder``, one per task.

    Of records with equal payloads of at least 1000 bytes, the one with the largest
    ``page_id`` holds the payload and the others refer to it.  Null html is an empty
    payload.  A task writes under a name of its own and renames the whole file at the
    end, so a repeated task replaces its archive instead of adding records twice.
    """
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    keyed = keyed.withColumn("digest", F.sha1("payload"))
    equal = (keyed.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.max("page_id").alias("holder"), F.count(F.lit(1)).alias("n"))
             .where("n > 1").select("digest", "holder"))
    records = join_split(keyed, settled(equal), "digest", "page_id", how="left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        files, root = _filesystem(folder)
        files.create_dir(root, recursive=True)
        draft = f"{root}/_part-{task.partitionId():06d}-{task.taskAttemptId()}"
        n = 0
        with files.open_output_stream(draft, compression=None) as out:
            for batch in batches:
                for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "holder"))):
                    page_id, url, payload, digest, holder = (value.as_py() for value in row)
                    out.write(record_bytes(page_id, url, payload, digest,
                                           None if holder == page_id else holder))
                    n += 1
        files.move(draft, f"{root}/part-{task.partitionId():06d}.warc.gz")
        yield pa.record_batch([pa.array([n], pa.int64())], ["records"])

    settled(records.select("page_id", "url", "payload", "digest", "holder").mapInArrow(write, "records long"))


def members(source: pa.NativeFile, start: int, stop: int) -> Iterator[bytes]:
    """Decoded WARC records whose gzip member starts at or after ``start`` and before ``stop``.

    Raises ValueError if a member does not follow another, or the start of the file, whole.
    """
    source.seek(start)
    at, held, aligned = start, source.read(READ_BYTES), start == 0
    while at < stop:
        if not aligned:
            if len(held) < len(MAGIC):
                more = source.read(READ_BYTES)
                if not more:
                    return
                held += more
            found = held.find(MAGIC)
            skip = found if found >= 0 else len(held) - len(MAGIC) + 1
            at, held = at + skip, held[skip:]
            if found < 0:
                more = source.read(READ_BYTES)
                if not more:
                    return
                held += more
                continue
            if at >= stop:
                return
        record, rest = _decode(source, held)
        if record is None and aligned:
            raise ValueError(f"damaged archive member at byte {at}")
        if record is None:
            at, held = at + 1, rest[1:]
            continue
        yield record
        at, held, aligned = source.tell() - len(rest), rest, True
        if not held:
            held = source.read(READ_BYTES)
            if not held:
                return
    if aligned and _decode(source, held)[0] is None:
        raise ValueError(f"damaged archive member at byte {at}")


def _decode(source: pa.NativeFile, held: bytes) -> tuple[bytes | None, bytes]:
    """The record that ``held`` starts with, read to its end, and the bytes behind it.

    If no WARC record starts here, returns None and all bytes read so far.
    """
    member = zlib.decompressobj(31)
    parts, seen, part = [], [held], held
    size = 0
    try:
        while True:
            text = member.decompress(part)
            parts.append(text)
            size += len(text)
            if size >= 5 and not b"".join(parts[:8])[:5] == b"WARC/":
                return None, b"".join(seen)
            if member.eof:
                return (b"".join(parts), member.unused_data) if size else (None, b"".join(seen))
            part = source.read(READ_BYTES)
            if not part:
                return None, b"".join(seen)
            seen.append(part)
    except zlib.error:
        return None, b"".join(seen)


def parse_record(record: bytes) -> dict:
    """Fields of a response or revisit record; the payload of a revisit is None.

    Size and digest of a response are those of the payload read; ValueError if its headers differ.
    """
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: (int(fields[name][10:-1]) if fields.get(name, "")[10:-1].lstrip("-").isdigit()
                           else None)
    size = int(http.rsplit(b"Content-Length: ", 1)[1].split(b"\r\n")[0])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if fields["WARC-Type"] == "response":
        stated, (size, digest) = (size, digest), (len(payload), sha1(payload).hexdigest())
        if stated != (size, digest):
            raise ValueError(f"payload of {fields['WARC-Record-ID']} differs from its headers")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": size, "payload_digest": digest,
        "payload": payload if fields["WARC-Type"] == "response" else None,
    }


_RECORD_DDL = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
               "payload_digest string, payload binary")
_PARSED = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
    ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
    ("payload", pa.binary())])


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all records of the WARC files in ``folder``, one task per range of bytes."""
    ranges = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
        .select("path", "length")
        .select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1,
                                             F.lit(range_bytes).cast("long"))).alias("start"))
    )
    ranges = ranges.repartition(max(2 * spark.sparkContext.defaultParallelism,
                                    int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                files, name = _filesystem(path)
                with files.open_input_file(name) as source:
                    rows, size = [], 0
                    for record in members(source, start, start + range_bytes):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > READ_BYTES * 8:
                            yield pa.RecordBatch.from_pylist(rows, _PARSED)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _PARSED)

    return ranges.mapInArrow(read, _RECORD_DDL)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` to new archives in the shared folder and read every record back.

    Without pages there are no archives, and the result is empty.
    """
    spark = pages.sparkSession
    folder = run_folder(spark, "warc")
    write_archives(pages, folder)
    if not path_exists(spark, folder):
        return spark.createDataFrame([], _RECORD_DDL)
    return read_archives(spark, folder)
