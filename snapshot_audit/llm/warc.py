"""WARC archives that store every payload once.

The headers of all pages meet by payload digest: the page with the smallest id
keeps the payload as a response record, the others become revisit records that
refer to it. Each task writes its own gzip archive (one member per record); the
manifest lists the archives of tasks that finished.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_audit.llm.storage import new_folder, open_input, open_output, stored

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:page:"
LEVEL = 4


def resolve_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Rows (page_id, url, digest, size, html, first_id, first_url) to write.

    Of pages with the same payload, where it has ``min_bytes`` or more, the one
    with the smallest page_id keeps its html; the others have none and name that
    page as first_id and first_url. Null html is an empty payload. Pages without
    page_id come last; if all lack one, or rows repeat a page_id, one of them is
    the first. Every row of ``pages`` gives one row.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    named = F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "url")
    heads = pages.select(named.alias("page"), F.sha1(html.cast("binary")).alias("digest"), F.octet_length(html).cast("bigint").alias("size"), html.alias("html"))
    # Headers meet by digest, which many pages may share; html is only dealt out by page.
    first = stored(heads.where(F.col("size") >= min_bytes).groupBy("digest").agg(F.min("page").alias("first")), "originals")
    origins = heads.select("page", "digest").distinct().join(first, "digest", "left")
    own = heads.groupBy("page", "digest").agg(F.count("*").alias("n"), F.first("size").alias("size"), F.first("html").alias("html"))
    joined = own.join(origins.hint("merge"), ["page", "digest"])
    copy = F.explode(F.sequence(F.lit(1).cast("bigint"), "n")).alias("copy")
    again = F.col("first").isNotNull() & ((F.col("first") != F.col("page")) | (F.col("copy") > 1))
    return joined.select("*", copy).select(
        "page.page_id", "page.url", "digest", "size", F.when(~again, F.col("html")).alias("html"),
        F.when(again, F.col("first.page_id")).alias("first_id"), F.when(again, F.col("first.url")).alias("first_url"),
    )


def record(page_id, url, digest: str, size: int, html: bytes | None, first_id, first_url, date: str) -> bytes:
    """One WARC/1.1 record; its HTTP header states the full payload's length, also where the payload is left out."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    head = {"WARC-Type": "response" if html is not None else "revisit", "WARC-Record-ID": f"<{RECORD_ID}{page_id}>", "WARC-Date": date}
    if url is not None:
        head["WARC-Target-URI"] = quote(url, safe="%/:=&?~#+!$,;'@()*[]")
    head["WARC-Payload-Digest"] = f"sha1:{sha1}"
    if html is None:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{RECORD_ID}{first_id}>", "WARC-Refers-To-Date": date}
        if first_url is not None:
            head["WARC-Refers-To-Target-URI"] = quote(first_url, safe="%/:=&?~#+!$,;'@()*[]")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(http) + len(html or b"")}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), http, html or b"", b"\r\n\r\n"])


def write_archives(records: DataFrame, folder: str, date: datetime | None = None) -> DataFrame:
    """Write the rows of ``resolve_revisits`` as archives into ``folder``; return the manifest (file, records)."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches):
        uri, n, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or open_output(uri)
                page_id, url, digest, size, html, first_id, first_url = row
                packer = zlib.compressobj(LEVEL, wbits=31)
                data = record(page_id, url, digest, size, html, first_id, first_url, stamp)
                out.write(packer.compress(data) + packer.flush())
                n += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [uri], "records": [n]})

    manifest = records.withColumn("html", F.col("html").cast("binary")).mapInArrow(run, "file string, records bigint")
    manifest.write.parquet(f"{folder}/manifest")
    return records.sparkSession.read.schema(manifest.schema).parquet(f"{folder}/manifest")


def read_records(uri: str):
    """(WARC headers, HTTP headers, payload) of each record of an archive, one record in memory at a time."""
    with open_input(uri) as file:
        rest = file.read(1 << 20)
        while rest:
            member, parts = zlib.decompressobj(wbits=31), []
            while True:
                parts.append(member.decompress(rest))
                rest = member.unused_data
                if member.eof:
                    rest = rest or file.read(1 << 20)
                    break
                rest = file.read(1 << 20)
                if not rest:
                    raise ValueError(f"{uri} ends inside a record")
            head, _, block = b"".join(parts).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
            yield fields, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_archives(manifest: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) of every record.

    A response's length and digest are taken from its payload, a revisit's from
    its headers. A payload that does not match its header's digest ends the job.
    """
    page = lambda value: None if value[1:-1] == f"{RECORD_ID}None" else int(value[len(RECORD_ID) + 1 : -1])

    def run(batches):
        rows = []
        for batch in batches:
            for uri in batch.column("file").to_pylist():
                for head, http, payload in read_records(uri):
                    digest, revisit = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "revisit"
                    if not revisit and digest != base64.b32encode(hashlib.sha1(payload).digest()).decode():
                        raise ValueError(f"{uri}: payload of {head['WARC-Record-ID']} is damaged")
                    size = int(http["Content-Length"]) if revisit else len(payload)
                    rows.append((page(head["WARC-Record-ID"]), size, digest, head["WARC-Type"], page(head["WARC-Refers-To"]) if revisit else None))
                    if len(rows) == 10000:
                        yield table(rows)
                        rows = []
        yield table(rows)

    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()}

    def table(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    return manifest.select("file").repartition(max(1, manifest.count())).mapInArrow(run, schema)


def run_page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all ``pages`` as deduplicated archives and describe every record as read back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(resolve_revisits(pages), new_folder(spark, "archives")))
