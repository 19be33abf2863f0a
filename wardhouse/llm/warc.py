"""Write web pages as WARC archives, the same bytes on every run, and read them back.

Pages are dealt to ranges of their ids and each range is written in order by
one task, which starts a new file when the last has its size.  A file is
written under a temporary name and renamed when complete; the archive counts
as written once the manifest of its files is.  A task that is run again writes
the same files again.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Compressed bytes after which a new file is begun.
FILE_BYTES = 128 << 20
#: Payload bytes that one range should hold, and the most ranges there are; files bound their size beyond that.
RANGE_BYTES = 32 << 20
MOST_RANGES = 4096
#: Ids drawn for each range to find its bounds.
DRAWN = 16
#: Payloads shorter than this are written out again each time.
LEAST_REPEATED = 0
#: Date of all records, as pages don't carry one.
DATE = "1970-01-01T00:00:00Z"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "file string, records long, bytes long, sha256 string"
READ = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1) if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def _digest(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page: int | None, url: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page}/{url}')}>"


def record(page: int | None, url: str | None, html: str | None, refers_to: int | None = None) -> bytes:
    """One record, compressed on its own: a response, or a revisit of the page ``refers_to``."""
    payload = (html or "").encode("utf-8", "replace")
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    target = "".join(c if c > " " else f"%{ord(c):02X}" for c in url or "about:blank")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page, target),
        "WARC-Date": DATE,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
    }
    if page is not None:
        headers["Page-Id"] = str(page)
    if refers_to is None:
        block += payload
    else:
        headers |= {"WARC-Profile": PROFILE, "Refers-To-Page-Id": str(refers_to)}
    headers |= {"WARC-Block-Digest": f"sha1:{_digest(block)}", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 6, mtime=0)


class _Files:
    """The files of one range, written one after another."""

    def __init__(self, folder: str, number: int, limit: int):
        self.store, self.path = _store(folder)
        self.number, self.limit, self.count, self.out = number, limit, 0, None

    def add(self, data: bytes) -> Iterator[tuple]:
        """Write a record; yields the file it completes, if it does."""
        if self.out is None:
            self.name = f"pages-{self.number:05d}-{self.count:05d}.warc.gz"
            self.temporary = f"{self.path}/.{self.name}.{uuid.uuid4().hex}"
            self.out, self.sum, self.bytes, self.records = self.store.open_output_stream(self.temporary, compression=None), hashlib.sha256(), 0, 0
        self.out.write(data)
        self.sum.update(data)
        self.bytes, self.records = self.bytes + len(data), self.records + 1
        if self.bytes >= self.limit:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.store.move(self.temporary, f"{self.path}/{self.name}")
            self.out, self.count = None, self.count + 1
            yield self.name, self.records, self.bytes, self.sum.hexdigest()


def _bounds(sized: DataFrame) -> np.ndarray:
    """Ids that divide the pages into ranges of like size, from ids drawn by their hash, so always the same."""
    size = sized.agg(F.sum("payload_bytes")).first()[0] or 0
    ranges = int(min(MOST_RANGES, size // RANGE_BYTES + 1))
    drawn = sized.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(ranges * DRAWN)
    ids = np.sort(np.array([r[0] for r in drawn.collect()], dtype=np.int64))
    return ids[np.arange(1, ranges) * len(ids) // ranges] if len(ids) else ids


def write(pages: DataFrame, folder: str, least_repeated: int = LEAST_REPEATED, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write ``pages`` (page_id, url, html) into ``folder``, which is new, and return the manifest of its files.

    Of pages with equal payloads of at least ``least_repeated`` bytes, that
    with the largest id is written out and the others refer to it.  Null html
    is an empty payload, a null url is about:blank.  Pages without an id are
    written out; rows that repeat a page are written as often as they occur.
    No pages make an empty manifest and no file.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    sized = pages.select(F.col("page_id").cast("long"), F.sha1(html).alias("digest"), F.octet_length(html).cast("long").alias("payload_bytes"))
    repeated = (
        sized.where(F.col("payload_bytes") >= least_repeated).groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    )
    revisits = sized.join(repeated, "digest").where("page_id < refers_to").select("page_id", "refers_to").distinct()
    bounds = _bounds(sized)

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, ids.fillna(-(2**63)).astype("int64"), "right").astype("int32"))

    # What a page refers to travels as a row of its own, just before the page, so html is moved only once.
    rows = revisits.select("page_id", "refers_to", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), F.lit(0).alias("part")).unionByName(
        pages.select(F.col("page_id").cast("long"), F.lit(None).cast("long").alias("refers_to"), F.col("url").cast("string"), F.col("html").cast("string"), F.lit(1).alias("part")))
    dealt = rows.withColumn("range", range_of("page_id")).repartitionById(len(bounds) + 1, "range").sortWithinPartitions("range", "page_id", "part", "url", "html")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, reference = None, (None, None)
        done: list[tuple] = []
        for batch in batches:
            columns = [batch.column(c) for c in ("range", "page_id", "refers_to", "url", "html", "part")]
            for i in range(batch.num_rows):
                number, page, refers_to, url, text, part = (c[i].as_py() for c in columns)
                if part == 0:
                    reference = page, refers_to
                    continue
                if files is None or files.number != number:
                    done += files.close() if files else ()
                    files = _Files(folder, number, file_bytes)
                done += files.add(record(page, url, text, reference[1] if page is not None and reference[0] == page else None))
        done += files.close() if files else ()
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done) if done else [()] * 4, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                         ["file", "records", "bytes", "sha256"])

    store, path = _store(folder)
    store.create_dir(path)
    dealt.mapInArrow(run, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an open archive."""
    with gzip.GzipFile(fileobj=stream) as archive:
        while version := archive.readline():
            if version.strip() != b"WARC/1.1":
                raise ValueError(f"no WARC record begins with {version[:40]!r}")
            headers = {}
            while line := archive.readline().strip():
                name, _, value = line.decode().partition(": ")
                headers[name] = value
            block = archive.read(int(headers["Content-Length"]))
            if headers["WARC-Block-Digest"] != f"sha1:{_digest(block)}":
                raise ValueError(f"damaged record {headers['WARC-Record-ID']}")
            archive.read(4)
            yield headers, block


def read(spark: SparkSession, folder: str) -> DataFrame:
    """The pages of an archive, one row per record.  Only files of the manifest are read; a damaged record is an error.

    ``payload`` is null for revisits; their size and digest are those of the page they refer to.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    rows, size = [], 0
                    for headers, block in records(stream):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        repeats = headers["WARC-Type"] == "revisit"
                        digest = headers["WARC-Payload-Digest"].removeprefix("sha1:") if repeats else _digest(payload)
                        page, to = headers.get("Page-Id"), headers.get("Refers-To-Page-Id")
                        rows.append((page and int(page), headers["WARC-Target-URI"], int(http.rpartition(b": ")[2]), digest, headers["WARC-Type"], to and int(to), None if repeats else payload.decode()))
                        size += len(block)
                        if size > 4 << 20:
                            yield _rows(rows)
                            rows, size = [], 0
                    if rows:
                        yield _rows(rows)

    files = manifest.count()
    return manifest.repartition(max(1, min(files, 100_000)), "file").mapInArrow(run, READ)


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], [c.split()[0] for c in READ.split(", ")])
