import gzip
import io
import json
import zipfile
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from staywatch.llm import archive_writer, joins, queries, warc
from staywatch.llm.archive_reader import locate_records, read_records, resolve_revisits
from staywatch.llm.archive_writer import write_packages
from staywatch.llm.key_filter import BLOCK_BITS
from staywatch.llm.zip_directory import ArchiveError, list_members
from staywatch.sources.local import create_local_df
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.texts import make_edge_case_rows, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
# Synthetic page content that mimics WARC record headers and a ZIP signature.
FAKE_ARCHIVE_MARKERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\nPK\x05\x06" * 4


def make_zip(members, comment=b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data, compression in members:
            package.writestr(name, data, compression)
    return buffer.getvalue()


def make_range_reader(data: bytes):
    return lambda length, offset: data[offset : offset + length]


def make_package_df(spark, *paths: Path | None):
    return create_local_df(
        spark, [(path and str(path),) for path in paths], "package string"
    )


def test_archived_pages_match_brute_force(spark, corpus_folder, corpus_rows):
    expected = brute_force.archive_records(corpus_rows("pages", "page_id", "html"))
    assert_same_rows(queries.archived_pages(spark, corpus_folder), expected)


@pytest.mark.parametrize("broadcast_bytes", [BLOCK_BITS // 8, 0])
def test_detects_revisits_when_duplicate_payloads_exceed_broadcast_threshold(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    pages = [(i, f"{i % 400 if i % 3 else 0:0100}") for i in range(600)]
    pages_df = create_local_df(
        spark, [(page_id, None, html) for page_id, html in pages], PAGES_SCHEMA
    )
    records = resolve_revisits(
        read_records(locate_records(write_packages(pages_df, tmp_path / "crawl")))
    )
    actual = records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
    assert_same_rows(actual, brute_force.archive_records(pages))


def test_edge_case_pages_and_revisits_round_trip_through_valid_zip_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_writer, "PACKAGE_RECORDS", 5)
    htmls = [
        "é" * 50,
        "é" * 50,
        "x" * 99,
        "x" * 99,
        FAKE_ARCHIVE_MARKERS,
        FAKE_ARCHIVE_MARKERS,
        FAKE_ARCHIVE_MARKERS,
    ]
    pages = [
        *make_edge_case_rows(),
        *enumerate(htmls),
        (None, FAKE_ARCHIVE_MARKERS),
        (6, FAKE_ARCHIVE_MARKERS),
    ]
    urls = [
        None,
        "",
        "http://example.com/a b\r\nWARC-Type: revisit",
        "https://example.org/é",
    ]
    pages_df = create_local_df(
        spark,
        [(i, urls[n % 4], html) for n, (i, html) in enumerate(pages)],
        PAGES_SCHEMA,
    )
    output_dir = tmp_path / "a crawl é"
    records = read_records(
        locate_records(
            write_packages(with_clashing_columns(pages_df).coalesce(2), output_dir)
        )
    )

    expected = brute_force.archive_records(pages)
    metadata_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    assert_same_rows(resolve_revisits(records).select(metadata_columns), expected)
    expected_payloads = [
        (page_id, html or "")
        for (page_id, html), row in zip(pages, expected)
        if row[3] == "response"
    ]
    responses = records.filter("record_type = 'response'")
    assert_same_rows(
        responses.select("page_id", col("payload").cast("string")), expected_payloads
    )

    assert len(list(output_dir.glob("*.wacz"))) >= len(pages) / 5
    for path in output_dir.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )
            for resource in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    resource["hash"]
                    == f"sha256:{brute_force.sha256(package.read(resource['path']))}"
                )


@pytest.mark.parametrize("zip64_from", [zipfile.ZIP64_LIMIT, 50, 0])
def test_lists_members_from_standard_and_zip64_central_directories(
    monkeypatch, zip64_from
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    contents = {"first": b"1" * 100, "é/empty": b"", "last": b"PK\x05\x06"}
    data = make_zip(
        [(*member, zipfile.ZIP_STORED) for member in contents.items()],
        comment=b"PK\x05\x06" * 20,
    )
    assert (b"PK\x06\x06" in data) == (zip64_from < 100)
    read = make_range_reader(data)
    assert {
        m.name: read(m.stored_bytes, m.data_offset(read))
        for m in list_members(read, len(data))
    } == contents


@pytest.mark.parametrize("kept", [slice(0), slice(-1), slice(60), slice(10, None)])
def test_rejects_truncated_package(kept):
    data = make_zip([("first", b"1" * 100, zipfile.ZIP_STORED)])[kept]
    with pytest.raises(ArchiveError):
        list(list_members(make_range_reader(data), len(data)))


@pytest.mark.parametrize(
    "record",
    [b"", b"\x1f\x8bno", b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort", b"<html>"],
)
def test_rejects_corrupt_record(record):
    with pytest.raises(ArchiveError):
        warc.parse_record(record)


def test_reads_third_party_package_with_multiple_archives_and_compressed_indexes(
    spark, tmp_path
):
    def make_record(url: str) -> bytes:
        headers = [
            "WARC/1.0",
            "warc-type: resource",
            f"WARC-Target-URI: {url}",
            "Content-Length: 1",
        ]
        return "\r\n".join([*headers, "", url, "", ""]).encode()

    def make_index_line(url: str, filename: str, offset: int, data: bytes) -> bytes:
        entry = {
            "url": url,
            "filename": filename,
            "offset": str(offset),
            "length": len(data),
        }
        return f"key 0 {json.dumps(entry)}\n".encode()

    a = make_record("a")
    b = make_record("b")
    c = gzip.compress(make_record("c"))
    plain_index = (
        b"!meta 0 {}\n"
        + make_index_line("a", "1.warc", 0, a)
        + make_index_line("b", "1.warc", len(a), b)
    )
    members = [
        ("indexes/plain.cdxj", plain_index, zipfile.ZIP_DEFLATED),
        (
            "indexes/packed.cdx.gz",
            gzip.compress(make_index_line("c", "2.warc.gz", 0, c)),
            zipfile.ZIP_STORED,
        ),
        ("archive/1.warc", a + b, zipfile.ZIP_STORED),
        ("archive/2.warc.gz", c, zipfile.ZIP_STORED),
    ]
    (path := tmp_path / "foreign.wacz").write_bytes(make_zip(members))
    ranges = locate_records(make_package_df(spark, path, path, None))
    assert_same_rows(
        read_records(ranges).select("url", "payload"),
        [("a", b"a"), ("b", b"b"), ("c", b"c")],
    )
    assert_same_rows(
        read_records(ranges.filter("url = 'b'")).select("payload", "page_id"),
        [(b"b", None)],
    )

    path.write_bytes(
        make_zip([(name, data, zipfile.ZIP_DEFLATED) for name, data, _ in members])
    )
    with pytest.raises(Exception, match="foreign.wacz: range reads need"):
        locate_records(make_package_df(spark, path)).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    packages = write_packages(create_local_df(spark, [], PAGES_SCHEMA), tmp_path)
    assert resolve_revisits(read_records(locate_records(packages))).collect() == []
