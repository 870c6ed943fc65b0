"""Write web pages as WARC records in ZIP packages with the WACZ layout: an archive, an index and a manifest.

Each task streams its pages into its own packages, with file names unique to the task attempt. Only
packages listed in the ``packages`` table, which Spark commits, are valid. Partial files left by a
failed task are never listed there, so they are never read.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha2

from staywatch.llm import warc
from staywatch.llm.batches import Columns, map_partitions, slice_bounds
from staywatch.llm.joins import join_to_texts
from staywatch.sources.folder import locate

MIN_REVISIT_BYTES = 100
PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 200_000
ARCHIVE_NAME = "data.warc.gz"
PACKAGES_SCHEMA = "package string, records bigint"


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``pages (page_id, url, html)`` to a new ``folder`` and return the packages table.

    The payload is the UTF-8 encoded html, or empty if html is null. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the row with the smallest ``page_id`` becomes a response record
    and the others become revisit records. Rows that share that id or have a null id are also responses.
    A missing url is written as ``urn:unknown``. ``folder`` must be accessible to PyArrow on the executors.
    """
    spark = pages.sparkSession
    payload = coalesce("html", lit("")).cast("binary")
    payloads_df = pages.select(
        col("page_id").cast("bigint"), "url", payload.alias("payload")
    )
    payloads_df = payloads_df.withColumns(
        {"digest": sha2("payload", 256), "payload_bytes": length("payload")}
    )
    by_digest = payloads_df.filter(col("payload_bytes") >= min_revisit_bytes).groupBy(
        "digest"
    )
    id_bounds_df = by_digest.agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    flagged_df = join_to_texts(
        payloads_df,
        id_bounds_df.filter("first_id < last_id").drop("last_id"),
        ["digest"],
        "left",
    )
    flagged_df = flagged_df.withColumn(
        "is_revisit", coalesce(col("first_id") < col("page_id"), lit(False))
    )

    folder_uri = locate(spark, str(folder))[1].toUri().toASCIIString()
    timestamp = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    packages_df = map_partitions(
        flagged_df,
        partial(_write_partition, folder=folder_uri, captured_at=timestamp),
        PACKAGES_SCHEMA,
    )
    packages_df.write.parquet(f"{folder}/packages")
    return spark.read.schema(PACKAGES_SCHEMA).parquet(f"{folder}/packages")


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, captured_at: str
) -> Iterator[Columns]:
    pages = (
        page
        for batch in batches
        for bounds in slice_bounds(batch["payload"])
        for page in batch[bounds].to_pylist()
    )
    for first_page in pages:
        fs, path = FileSystem.from_uri(folder)
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.wacz"
        with fs.open_output_stream(f"{path}/{filename}", buffer_size=2**20) as stream:
            record_count = _write_package(
                stream, chain([first_page], pages), captured_at
            )
        yield [[f"{folder}/{filename}"], [record_count]]


def _write_package(
    stream: pa.NativeFile, pages: Iterator[dict], captured_at: str
) -> int:
    """Write pages until the package is full. ZIP members are stored uncompressed to support range reads."""
    index_lines = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            record = warc.serialize_record(page, captured_at)
            index_lines.append(
                warc.format_index_line(
                    page, captured_at, ARCHIVE_NAME, offset, len(record)
                ).encode()
            )
            offset += len(record)
            yield record
            if offset >= PACKAGE_BYTES or len(index_lines) >= PACKAGE_RECORDS:
                return

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _write_member(package, f"archive/{ARCHIVE_NAME}", generate_records())
        ]
        resources.append(
            _write_member(package, "indexes/index.cdxj", sorted(index_lines))
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(index_lines)


def _write_member(package: zipfile.ZipFile, path: str, pieces: Iterable[bytes]) -> dict:
    digest, size = hashlib.sha256(), 0
    with package.open(path, "w", force_zip64=True) as member:
        for piece in pieces:
            digest.update(piece)
            size += member.write(piece)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }
