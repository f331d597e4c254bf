"""Deterministic WARC archives of web pages, written and read by Spark tasks.

Records are sorted by key over shards of about equal size, whose limits come from a sample
picked by hash; so the same pages always give the same files, byte for byte. A file is closed
once its compressed size reaches a limit. Tasks write under temporary names and report their
files; the list of the tasks that Spark accepted is the manifest, and only files in it get
their final names. Readers go by the manifest, so files of lost or repeated tasks don't matter.

Of pages with equal content one is stored as a response, and the others refer to it as revisits.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.session import new_run_dir

#: Shorter pages are always stored whole.
REVISIT_BYTES = 1000
SHARD_BYTES = 32 << 20
FILE_BYTES = 8 << 20
#: Keys sampled for each shard limit.
SAMPLE = 50
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "shard int, temporary string, name string, records long, bytes long, sha256 string"
RECORD = "key long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string"


def store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; a path without a scheme is local or a shared mount."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", folder))


def record(key: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One compressed record; headers, lengths and digests are all worked out from the page."""
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x.group()):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{key}>",
            f"WARC-Date: {date}", *([f"WARC-Target-URI: {target}"] if target else []),
            f"WARC-Payload-Digest: sha1:{sha1}", f"WARC-Block-Digest: sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
            *([f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"] if refers_to is not None else []),
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 6, mtime=0)


def with_originals(pages: DataFrame, least: int = REVISIT_BYTES) -> DataFrame:
    """Add ``digest`` and ``refers_to``: of equal pages of at least ``least`` bytes, the largest key, null for that page itself."""
    rows = pages.withColumn("payload", F.coalesce("payload", F.lit(""))).withColumn("digest", F.sha1(F.encode("payload", "UTF-8")))
    copied = (rows.where(F.octet_length("payload") >= least).groupBy(F.col("digest").alias("same"))
              .agg(F.max("key").alias("original"), F.count("*").alias("n")).where("n > 1").drop("n"))
    # As a table it has a known size; where it is small, the pages need not be shuffled to meet it.
    path = new_run_dir(pages.sparkSession, "originals")
    copied.write.parquet(path)
    copied = pages.sparkSession.read.parquet(path)
    return rows.join(copied, F.col("digest") == F.col("same"), "left").withColumn(
        "refers_to", F.when(F.col("key") != F.col("original"), F.col("original"))).drop("same", "original")


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   date: str = "2000-01-01T00:00:00Z", shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write all rows of ``pages`` to new archives in ``folder`` and return the manifest.

    Null pages are stored as empty, null urls without a target. Rows with a null key are left
    out, as nothing could refer to them; rows that share a key are all written.
    """
    spark = pages.sparkSession
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"), F.col(html).alias("payload")).where(
        "key is not null")
    total = rows.agg(F.coalesce(F.sum(F.octet_length("payload")), F.lit(0))).first()[0]
    shards = 1 + total // shard_bytes
    sample = rows.select("key").orderBy(F.xxhash64("key"), "key").limit(int(SAMPLE * shards)).toPandas()["key"].sort_values()
    limits = sample.to_numpy()[SAMPLE // 2::SAMPLE][1:] if shards > 1 else np.empty(0, np.int64)

    def shard(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(limits, keys, "right").astype(np.int32))

    run = f"{folder.rstrip('/')}/_temporary-{uuid.uuid4().hex}"

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = store(run)
        path = f"{path}/{uuid.uuid4().hex}"
        system.create_dir(path, recursive=True)
        done, out, at = [], None, (-1, 0)

        def close() -> None:
            out.close()
            done.append((at[0], f"{path}/{at[0]:06d}-{at[1]:05d}", f"{at[0]:06d}-{at[1]:05d}.warc.gz", count, size, digest.hexdigest()))

        for batch in batches:
            for x in batch.itertuples():
                if out is None or x.shard != at[0] or size >= file_bytes:
                    if out is not None:
                        close()
                    at = x.shard, at[1] + 1 if x.shard == at[0] else 0
                    out, count, size, digest = system.open_output_stream(f"{path}/{at[0]:06d}-{at[1]:05d}", compression=None), 0, 0, hashlib.sha256()
                refers_to = None if pd.isna(x.refers_to) else int(x.refers_to)
                data = record(x.key, x.url, x.payload.encode("utf-8", "surrogatepass"), x.digest, refers_to, date)
                out.write(data)
                digest.update(data)
                count, size = count + 1, size + len(data)
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["shard", "temporary", "name", "records", "bytes", "sha256"])

    placed = with_originals(rows).withColumn("shard", F.pandas_udf(shard, "int")("key")).withColumn(
        "refers_to", F.col("refers_to").cast("string"))  # pandas would turn longs beside nulls into floats
    (placed.repartitionById(int(shards), F.col("shard")).sortWithinPartitions("shard", "key", "digest", "url")
     .mapInPandas(write, MANIFEST).write.parquet(f"{folder}/manifest"))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = store(folder)
        for batch in batches:
            for x in batch.itertuples():  # a repeated task finds the file in its place
                if system.get_file_info(x.temporary).type != fs.FileType.NotFound:
                    system.move(x.temporary, f"{path}/{x.name}")
            yield batch[["name"]]

    manifest = spark.read.parquet(f"{folder}/manifest")
    manifest.mapInPandas(name, "name string").count()
    system, path = store(run)
    if system.get_file_info(path).type != fs.FileType.NotFound:
        system.delete_dir(path)
    return manifest.drop("temporary")


def read_records(stream: gzip.GzipFile) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record of an open archive."""

    def headers() -> dict[str, str]:
        found = {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            found[name.strip().lower()] = value.strip()
        return found

    while stream.readline():
        warc = headers()
        start = stream.tell()
        http = headers()
        payload = stream.read(int(warc["content-length"]) - (stream.tell() - start))
        stream.read(4)
        yield warc, http, payload


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in ``folder``; length and digest of responses are taken from what is stored."""

    def number(urn: str | None) -> str | None:
        return urn.removeprefix("<urn:page:").removesuffix(">") if urn else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = store(folder)
        for name in (x for batch in batches for x in batch["name"]):
            rows, size = [], 0
            with system.open_input_stream(f"{path}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for warc, http, payload in read_records(stream):
                    response = warc["warc-type"] == "response"
                    digest = hashlib.sha1(payload).hexdigest() if response else base64.b32decode(
                        warc["warc-payload-digest"].removeprefix("sha1:")).hex()
                    rows.append((number(warc["warc-record-id"]), warc.get("warc-target-uri"), warc["warc-type"],
                                 str(len(payload) if response else http["content-length"]), digest,
                                 number(warc.get("warc-refers-to")), payload.decode("utf-8", "surrogatepass") if payloads and response else None))
                    size += len(payload)
                    if size > 16 << 20 or len(rows) == 10_000:
                        yield pd.DataFrame(rows, columns=columns, dtype=object)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=columns, dtype=object)

    columns = [x.split()[0] for x in RECORD.split(", ")]
    files = spark.read.parquet(f"{folder}/manifest").select("name")
    text = ", ".join(f"{x} string" for x in columns)
    return files.repartition(spark.sparkContext.defaultParallelism, "name").mapInPandas(read, text).select(
        *[F.col(x.split()[0]).cast(x.split()[1]) for x in RECORD.split(", ")])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to archives in the session's shared folder and report each record as read back."""
    target = new_run_dir(spark, "archives")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), target)
    return read_archives(spark, target, payloads=False).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
