"""Read WARC records directly from ZIP packages (WACZ) without extracting them.

The ZIP central directory locates a package's archives and indexes, and the indexes locate each record
within its archive. The result is a DataFrame of byte ranges that can be filtered as usual and is
partitioned into splits, so even a single large package is read by many tasks in parallel.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, floor

from staywatch.llm import warc
from staywatch.llm.batches import Columns, map_partitions
from staywatch.llm.zip_directory import (
    DEFLATED,
    STORED,
    ArchiveError,
    ZipMember,
    list_members,
)
from staywatch.operators.lookup import left_join_lookup
from staywatch.sources.scratch import materialize

ARCHIVE_SUFFIXES = (".warc", ".warc.gz")
INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
SPLIT_BYTES = 2**18
RANGES_PER_BATCH = 10_000
RANGES_SCHEMA = "package string, offset bigint, length bigint, url string"
RECORDS_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, captured_at string, "
    "refers_to_record string, payload_digest string, payload binary"
)


def locate_records(packages: DataFrame) -> DataFrame:
    """Return the byte range and ``url`` of each indexed record for the URIs in the ``package`` column.

    Null and duplicate URIs are dropped. Raises :class:`ArchiveError` with the package URI if a package
    is corrupt, or if its archives use ZIP-level compression or have no index.
    """
    num_partitions = packages.sparkSession.sparkContext.defaultParallelism
    package_uris = (
        packages.select("package")
        .dropna()
        .repartition(num_partitions, "package")
        .distinct()
    )
    return map_partitions(package_uris, _locate_partition_records, RANGES_SCHEMA)


def read_records(ranges: DataFrame) -> DataFrame:
    """Fetch and parse the records at the given byte ranges, coalescing nearby ranges into a single read.

    ``payload`` is the HTTP body as stored, or null for a revisit record. ``payload_digest`` is its hex
    SHA-256, validated against the record's declared digest. Revisit records use the declared digest.
    """
    splits = ranges.select(
        "package", floor(col("offset") / SPLIT_BYTES).alias("split"), "offset", "length"
    )
    num_partitions = int(ranges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Set the partition count explicitly: AQE would coalesce by the size of the range rows, not of the records.
    partitioned = splits.repartition(
        num_partitions, "package", "split"
    ).sortWithinPartitions("package", "offset")
    return map_partitions(partitioned, _read_partition_records, RECORDS_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Replace ``payload`` with its size, ``payload_bytes``, and link revisit records to their original responses.

    For a revisit, ``refers_to`` is the original response's ``page_id`` and ``payload_bytes`` is that
    response's payload size. Both are null if the response is not in ``records``.
    """
    metadata = materialize(
        records.withColumn("payload_bytes", F.length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    responses = metadata.filter(col("record_type") != "revisit").select(
        "record_id", "page_id", "payload_bytes"
    )
    responses = responses.toDF("refers_to_record", "page_id", "bytes")
    revisited = responses.join(
        metadata.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    originals = revisited.groupBy("refers_to_record").agg(
        F.min("page_id").alias("refers_to"), F.min("bytes").alias("bytes")
    )
    resolved = left_join_lookup(metadata, originals, ["refers_to_record"])
    return resolved.withColumn(
        "payload_bytes", coalesce("payload_bytes", "bytes")
    ).drop("bytes")


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = FileSystem.from_uri(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except ArchiveError as error:
            raise ArchiveError(f"{package}: {error}") from error


def _locate_partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for package in (uri for batch in batches for uri in batch["package"].to_pylist()):
        with _open_package(package) as file:
            for ranges in batched(_read_index_ranges(file), RANGES_PER_BATCH):
                yield [[package] * len(ranges), *map(list, zip(*ranges))]


def _read_index_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int, str | None]]:
    members = list(list_members(file.read_at, file.size()))
    archives = {
        member.name.rpartition("/")[2]: member
        for member in members
        if member.name.endswith(ARCHIVE_SUFFIXES)
    }
    indexes = [member for member in members if member.name.endswith(INDEX_SUFFIXES)]
    if any(member.method != STORED for member in archives.values()) or (
        archives and not indexes
    ):
        raise ArchiveError(
            "range reads need archives that are stored as they are, and an index"
        )
    data_offsets = {
        name: member.data_offset(file.read_at) for name, member in archives.items()
    }
    for line in (line for index in indexes for line in _read_index_lines(file, index)):
        if line.strip() and not line.startswith(b"!"):
            name, offset, length, url = warc.parse_index_line(line)
            if (
                name not in archives
                or not 0 <= offset <= offset + length <= archives[name].stored_bytes
            ):
                raise ArchiveError(f"the index points outside the archive {name}")
            yield data_offsets[name] + offset, length, url


def _read_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    """Stream the lines of an index, which may be a deflated ZIP member, a gzip file, or both."""
    if index.method not in (STORED, DEFLATED):
        raise ArchiveError(
            f"{index.name} is compressed by the unknown method {index.method}"
        )
    stream = file.get_stream(index.data_offset(file.read_at), index.stored_bytes)
    stream = io.BufferedReader(
        _InflatingStream(stream) if index.method == DEFLATED else stream, SPLIT_BYTES
    )
    return gzip.GzipFile(fileobj=stream) if index.name.endswith(".gz") else stream


class _InflatingStream(io.RawIOBase):
    """A readable stream that decompresses a deflated ZIP member."""

    def __init__(self, deflated: pa.NativeFile) -> None:
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                SPLIT_BYTES
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not compressed and not data and not self._inflater.eof:
                raise ArchiveError("a deflated index is cut off")
        buffer[: len(data)] = data
        return len(data)


def _read_partition_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for package, package_rows in groupby(rows, itemgetter("package")):
        with _open_package(package) as file:
            for _, split_rows in groupby(package_rows, itemgetter("split")):
                ranges = [
                    (row["offset"], row["offset"] + row["length"]) for row in split_rows
                ]
                base = ranges[0][0]
                data = file.read_at(max(end for _, end in ranges) - base, base)
                yield list(
                    map(
                        list,
                        zip(
                            *(
                                _parse_record_row(data[start - base : end - base])
                                for start, end in ranges
                            )
                        ),
                    )
                )


def _parse_record_row(record: bytes) -> tuple:
    headers, payload = warc.parse_record(record)
    record_type = headers.get("warc-type")
    page_id = headers.get(warc.PAGE_ID_FIELD.lower())
    digest = declared_digest = warc.get_declared_sha256(headers)
    if record_type == "revisit":
        payload = None
    else:
        digest = hashlib.sha256(payload).hexdigest()
        if declared_digest not in (None, digest):
            raise ArchiveError(
                f"the payload of {headers.get('warc-record-id')} does not match its digest"
            )
    metadata = (
        headers.get("warc-record-id"),
        record_type,
        int(page_id) if page_id else None,
        headers.get("warc-target-uri"),
    )
    return (
        *metadata,
        headers.get("warc-date"),
        headers.get("warc-refers-to"),
        digest,
        payload,
    )
