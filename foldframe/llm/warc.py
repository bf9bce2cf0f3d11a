"""Writing web pages as WARC archives, in parallel and with the same bytes each time, and reading them back."""

from __future__ import annotations

import gzip
import io
import math
import posixpath
import uuid
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldframe.llm.tables import saved
from foldframe.session import work_path

#: Compressed bytes after which a file is closed and the next one begun.
FILE_BYTES = 256 << 20
#: Payloads below this size are stored each time, since a reference would save nothing.
REVISIT_BYTES = 0
#: Date of all records, so that a repeated run gives equal files.
RECORD_DATE = "2000-01-01T00:00:00Z"
#: Values looked at to find the border of a part.
BORDER_SAMPLES = 100
MANIFEST = "file string, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"


def storage(folder: str):
    """The file system that holds a folder, and the folder's path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def record(kind: str, headers: dict[str, object], block: bytes) -> bytes:
    """One record as a gzip member of its own."""
    lines = {"WARC-Type": kind, "WARC-Date": RECORD_DATE, **headers, "WARC-Block-Digest": f"sha1:{digest(block)}", "Content-Length": len(block)}
    head = "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None)
    out = io.BytesIO()
    with gzip.GzipFile(fileobj=out, mode="wb", mtime=0) as member:
        member.write(f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n")
    return out.getvalue()


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that has the response's headers and names the page that holds the payload.

    The page's id is kept in a field of its own, which other readers skip.
    """
    target = "".join((url or "").split()) or None
    response = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    same = refers_to is not None
    headers = {
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {target}')}>",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if same else None,
        "Page-ID": page_id,
        "Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response",
    }
    return record("revisit" if same else "response", headers, response if same else response + payload)


def revisits(pages: DataFrame, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``digest`` and ``refers_to`` of pages whose payload a page with a smaller id has."""
    payload = pages.select("page_id", F.sha2("html", 256).alias("digest"), F.octet_length("html").alias("bytes")).where(F.col("bytes") >= least_bytes)
    rows = saved(payload.drop("bytes"), "payloads")
    first = rows.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    return rows.join(first.drop("pages"), "digest").where("page_id > refers_to").distinct()


def in_parts(rows: DataFrame, column: str, known: DataFrame, parts: int) -> DataFrame:
    """``rows`` in ``parts`` partitions by ranges of ``column``, the same ones for the same ``known`` values.

    The borders come from about ``BORDER_SAMPLES`` different values a part, drawn by their hashes, so
    they do not depend on how the rows are stored. Nulls are in the first partition.
    """
    share = max(1, known.count() // (parts * BORDER_SAMPLES))
    drawn = known.where(F.pmod(F.xxhash64(column), F.lit(share)) == 0).select(F.col(column).cast("double").alias("v")).dropna().distinct()
    values = sorted(row.v for row in drawn.collect())
    cuts = sorted({values[len(values) * i // parts] for i in range(1, parts)}) if values else []
    if not cuts:
        return rows.repartition(1)
    value = F.coalesce(F.col(column).cast("double"), F.lit(-math.inf))
    numbered = Bucketizer(splits=[-math.inf, *cuts, math.inf], inputCol="value", outputCol="part").transform(rows.withColumn("value", value))
    return numbered.repartitionById(parts, F.col("part").cast("int")).drop("value", "part")


def write_archives(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write a record per row of ``pages`` (``page_id``, ``url``, ``html``) and return the manifest.

    Records are sorted by page and dealt out to parts by borders that depend on the ids alone, as many
    as the session has shuffle partitions. So the same pages give the same files each time. Of equal
    payloads the first page holds the bytes and the others refer to it. Each task writes its own files
    under temporary names and renames them when they are whole, so a task that runs again replaces equal
    files. The manifest in ``folder`` is written last; only files in it count. Null html is an empty
    payload. Rows that repeat a page's id and payload are all written, with the same type; a page
    without an id holds its own payload.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce("html", F.lit("")).alias("html"))
    known = revisits(rows, least_bytes).select("page_id", F.lit(None).cast("string").alias("url"), F.col("digest").alias("html"), "refers_to")
    merged = saved(known, "revisits").unionByName(rows.withColumn("refers_to", F.lit(None).cast("long")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import sha256

        from pyspark import TaskContext

        files, root = storage(folder)
        part, number, out = TaskContext.get().partitionId(), 0, None
        written, page, earlier = [], None, {}

        def finish() -> None:
            out.close()
            name = f"part-{part:06d}-{number:04d}.warc.gz"
            files.move(temporary, posixpath.join(root, name))
            written.append((name, count, size, whole.hexdigest()))

        for batch in batches:
            for row in zip(*(batch[name] for name in ("page_id", "url", "html", "refers_to"))):
                page_id, url, html, refers_to = (value.as_py() for value in row)
                if page_id != page:
                    page, earlier = page_id, {}
                if refers_to is not None:  # announces a payload of this page that is stored before
                    earlier[html] = refers_to
                    continue
                payload = html.encode()
                same = earlier.get(sha256(payload).hexdigest()) if earlier else None
                data = page_record(page_id, url, payload, same)
                if out is None:
                    temporary = posixpath.join(root, f".{uuid.uuid4().hex}.tmp")
                    out, count, size, whole = files.open_output_stream(temporary, compression=None), 0, 0, sha1()
                    info = b"software: foldframe\r\nformat: WARC File Format 1.1\r\n"
                    name = f"{part}/{number}"
                    head = {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>", "Content-Type": "application/warc-fields"}
                    data = record("warcinfo", head, info) + data
                out.write(data)
                whole.update(data)
                count, size = count + 1, size + len(data)
                if size >= file_bytes:
                    finish()
                    out, number = None, number + 1
        if out is not None:
            finish()
        if written:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*written))), ["file", "records", "bytes", "sha1"])

    files, root = storage(folder)
    files.create_dir(root)
    order = ["page_id", F.col("refers_to").isNull()]
    parts = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = in_parts(merged, "page_id", rows.select("page_id"), parts)
    done = dealt.sortWithinPartitions(*order, "url", "html").mapInArrow(write, MANIFEST)
    done.write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an uncompressed archive stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no record where one should begin: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode().partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers["content-length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{digest(block)}" != headers["warc-block-digest"]:
            raise ValueError(f"damaged record {headers.get('warc-record-id')}")
        yield headers, block


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """The page records of the archives in a folder's manifest; a revisit has no payload of its own.

    Every block is held against its digest, every stored payload against its own.
    """

    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORDS.split(", "))])

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), fields)], schema=fields)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = storage(folder)
        for name in (name.as_py() for batch in batches for name in batch["file"]):
            out = []
            with files.open_input_stream(posixpath.join(root, name), compression=None) as raw, gzip.open(raw) as stream:
                for headers, block in records(stream):
                    if headers["warc-type"] == "warcinfo":
                        continue
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.lower().rpartition(b"content-length:")[2])
                    expected = headers["warc-payload-digest"].removeprefix("sha1:")
                    stored = headers["warc-type"] == "response"
                    if stored and (len(payload), digest(payload)) != (size, expected):
                        raise ValueError(f"damaged payload of page {headers.get('page-id')}")
                    ids = [int(headers[n]) if n in headers else None for n in ("page-id", "refers-to-page-id")]
                    kept = payload if stored and with_payload else None
                    out.append((ids[0], headers.get("warc-target-uri"), kept, size, expected, headers["warc-type"], ids[1]))
                    if len(out) == 500:
                        yield batch_of(out)
                        out = []
            if out:
                yield batch_of(out)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    spread = manifest.select("file").repartition(max(1, manifest.count()))
    return spread.mapInArrow(read, RECORDS)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the ``pages`` table as archives and return what the archives hold of each page."""
    folder = work_path(spark, "llm", "archives", unique=True)
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_archives(spark, folder, with_payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
