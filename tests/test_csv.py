"""Tests for reading and writing CSV files. The malformed lines are synthetic."""

import csv
import gzip
from itertools import product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from staywatch.errors import LayoutError
from staywatch.functions.csv_text import NULL_MARKERS, is_well_formed, split_fields
from staywatch.layout import SUBSCRIBER
from staywatch.operators.export_lines import infer_types, parse_records
from staywatch.plans.staging import stage_files, stage_lines
from staywatch.sources import csv_files
from staywatch.sources.csv_files import (
    read_csv,
    read_export,
    read_export_lines,
    write_csv,
)
from staywatch.sources.local import create_local_df
from staywatch.sources.snapshots import read_snapshot
from staywatch.sources.tables import EXPORT_LINES_SCHEMA
from tests import brute_force
from tests.builders import column, record, table
from tests.comparison import assert_same_rows

HEADER = ",".join(SUBSCRIBER.columns)
LINE = "C1,North,T1,Rolling,Fibre,Card,Yes,1,12,50.0,600.5,No"


def enumerate_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(1, max_length + 1)
        for chars in product(alphabet, repeat=length)
    ]


def make_export_df(spark, lines):
    rows = [
        (line_no, "a.csv", line_no, line)
        for line_no, line in enumerate([HEADER, *lines], 1)
    ]
    return create_local_df(spark, rows, EXPORT_LINES_SCHEMA)


def test_split_fields_matches_reference_parser_on_all_short_lines(spark):
    lines = enumerate_strings('a,"', 9) + enumerate_strings('a," \\#\r\n\0', 5)
    valid_df = (
        column(spark, lines, "string")
        .repartition(8)
        .filter(is_well_formed(col("x"), 2))
    )
    parsed_rows = valid_df.select(
        "x", split_fields(col("x"), ["first", "second"])
    ).collect()
    expected = {
        line: fields
        for line in lines
        if len(fields := brute_force.parse_csv_line(line) or []) == 2
    }
    assert {
        line: [field or "" for field in fields] for line, fields in parsed_rows
    } == expected


def test_long_quoted_field_is_not_truncated(spark):
    long_value = 'say "hi", ' * 30_000
    line = LINE.replace("T1", '"' + long_value.replace('"', '""') + '"')
    assert parse_records(make_export_df(spark, [line])).first().tariff == long_value


def test_null_markers_match_exactly_after_unquoting(spark):
    fields = [*NULL_MARKERS, '"NA"', '""', " NA", "na", " "]
    parsed_df = parse_records(
        make_export_df(spark, [LINE.replace("North", field) for field in fields])
    )
    assert [row.market for row in sorted(parsed_df.collect())] == [None] * (
        len(NULL_MARKERS) + 2
    ) + [" NA", "na", " "]


def test_lines_are_skipped_staged_or_quarantined_and_rerun_overwrites(spark, tmp_path):
    paths = str(tmp_path / "staged"), str(tmp_path / "quarantine")
    stage_lines(make_export_df(spark, [LINE] * 5 + ["old"]), *paths)
    staged_df = stage_lines(
        make_export_df(
            spark, [LINE, "", LINE, LINE + ',"x"', LINE.replace("T1", 'T"1')]
        ),
        *paths,
    )
    assert sorted(row.row_id for row in staged_df.collect()) == [2, 4]
    assert_same_rows(
        spark.read.parquet(paths[1]).select(
            "file_name", "line_no", "line_text", "reason"
        ),
        [
            ("a.csv", 5, LINE + ',"x"', "wrong_field_count"),
            ("a.csv", 6, LINE.replace("T1", 'T"1'), "stray_quote"),
        ],
    )


def test_single_value_widens_inferred_column_type(spark):
    lines_df = make_export_df(
        spark, ["1,1,1,1,1,1,", f"-2,2147483648,{2**63},12.0, 7,NA,"]
    )
    inferred = dict(
        infer_types(lines_df, "abcdefg")
        .select("column_name", "inferred_type")
        .collect()
    )
    assert [inferred[name] for name in "abcdefg"] == [
        "int",
        "bigint",
        "double",
        "double",
        "double",
        "string",
        "string",
    ]


def test_edge_case_text_round_trips_with_spark_and_python_csv_readers(spark, tmp_path):
    texts = [
        *enumerate_strings('a," \\#\r\n', 4),
        "None",
        "NaN",
        "\U0001f4cd",
        "\ufeffx",
        "x" * 50_000,
    ]
    df = (
        column(spark, [*texts, "", None], "string")
        .select("x", "row_id", col("x").alias("y"))
        .repartition(3)
    )
    write_csv(df, tmp_path / "out")
    expected = [
        (text, row_id, text) for row_id, text in enumerate([*texts, None, None])
    ]
    assert_same_rows(
        read_csv(spark, tmp_path / "out", df.schema, multi_line=True), expected
    )
    stdlib_rows = []
    for path in (tmp_path / "out").glob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            stdlib_rows += [
                (row["x"] or None, int(row["row_id"]), row["y"] or None)
                for row in csv.DictReader(file)
            ]
    assert_same_rows(stdlib_rows, expected)


@pytest.mark.parametrize("multi_line", [False, True])
def test_infers_types_without_schema(spark, tmp_path, multi_line):
    (tmp_path / "a.csv").write_bytes(b'a,b,c\r\n1,1.5,"x""y"\r\n2,, \r\n')
    df = read_csv(spark, tmp_path / "a.csv", multi_line=multi_line)
    assert df.dtypes == [("a", "int"), ("b", "double"), ("c", "string")]
    assert df.collect() == [(1, 1.5, 'x"y'), (2, None, " ")]


@pytest.mark.parametrize("split_bytes", ["700", "128m"])
def test_line_numbers_are_independent_of_partition_size(
    spark, set_conf, many_partitions, tmp_path, split_bytes
):
    set_conf("spark.sql.files.maxPartitionBytes", split_bytes)
    long_file = [HEADER, *(f"line {n}" for n in range(500)), "", "end"]
    files = {"a.csv": long_file, "b.csv": [HEADER], "c.csv.gz": ["x", "y"]}
    for name, lines in files.items():
        content = "\r\n".join(lines).encode("utf-8-sig")
        (tmp_path / name).write_bytes(
            gzip.compress(content) if name.endswith(".gz") else content
        )
    rows = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert sorted(read_export_lines(spark, tmp_path).collect()) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]


def test_infers_layout_and_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, LINE, LINE.replace(",12,", ",NA,")])
    )
    assert read_export(spark, tmp_path)[1] == SUBSCRIBER
    (tmp_path / "b.csv").write_text(HEADER.replace("market,tariff", "tariff,market"))
    with pytest.raises(LayoutError, match="one header for all files"):
        read_export(spark, tmp_path, SUBSCRIBER)
    with pytest.raises(LayoutError, match="has the columns"):
        read_export(spark, tmp_path / "b.csv", SUBSCRIBER)


MULTILINE_VALUES = [
    "two\nlines",
    "cr\rlf\r\n",
    "\n\n",
    f'"\n{HEADER}\n{LINE}\n"',
    "plain",
]


def write_multiline_csv(path, row_ids):
    with path.open("w", newline="") as file:
        rows = [
            list(record(row_id, tariff=MULTILINE_VALUES[row_id % 5]).values())[1:]
            for row_id in row_ids
        ]
        csv.writer(file).writerows([SUBSCRIBER.columns, *rows])


def test_large_file_is_read_in_multiple_partitions(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "a.csv").write_text("\n".join([HEADER, *[LINE] * 200]))
    partition_counts = (
        read_csv(spark, tmp_path / "a.csv")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 4
        and sum(row_count for _, row_count in partition_counts) == 200
    )


def test_multiline_records_get_sequential_ids_across_partitions_and_files(
    spark, set_conf, tmp_path
):
    set_conf("spark.sql.files.maxPartitionBytes", "2500")
    write_multiline_csv(tmp_path / "a.csv", range(1, 120))
    write_multiline_csv(tmp_path / "b.csv", [])
    write_multiline_csv(tmp_path / "c.csv", range(120, 130))
    expected_df = table(
        spark,
        [
            record(row_id, tariff=MULTILINE_VALUES[row_id % 5])
            for row_id in range(1, 130)
        ],
    )
    assert_same_rows(read_snapshot(spark, tmp_path).records, expected_df)


def test_assigns_ids_to_duplicate_and_all_null_records_but_skips_empty_lines(
    spark, tmp_path
):
    multiline = LINE.replace("T1", '"a\n\nb"')
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [HEADER, "", multiline, "\r", "," * 11, multiline, *[LINE] * 2500, "", ""]
        )
    )
    (tmp_path / "b.csv").touch()
    (tmp_path / "c.csv").write_text("\n".join([HEADER, *[LINE] * 2500]))
    edge_cases = [
        record(1, tariff="a\n\nb"),
        record(2, **dict.fromkeys(SUBSCRIBER.columns)),
        record(3, tariff="a\n\nb"),
    ]
    assert_same_rows(
        read_snapshot(spark, tmp_path).records,
        table(spark, [*edge_cases, *map(record, range(4, 5004))]),
    )


def test_validates_lines_against_full_multiline_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text('a,"b\nc",d\n1,2,3\n')
    assert read_csv(spark, tmp_path / "a.csv", multi_line=True).collect() == [(1, 2, 3)]
    (tmp_path / "b.csv").write_text('a,"b\nc",d\n1,2,3\n4,5\n')
    with pytest.raises(LayoutError, match="line 4 of b.csv is malformed"):
        read_csv(spark, tmp_path / "b.csv", multi_line=True)


def test_replaces_invalid_utf8_in_records_and_malformed_lines(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, LINE.replace("T1", "caf\xe9"), "cut,\xe9"]), "latin-1"
    )
    export = read_export(spark, tmp_path, SUBSCRIBER, multi_line=True)
    assert export.records().toArrow().to_pylist() == [record(2, tariff="caf\ufffd")]
    line = {"line_id": 3, "file_name": "a.csv", "line_no": 3, "line_text": "cut,\ufffd"}
    assert export.malformed().toArrow().to_pylist() == [
        line | {"reason": "wrong_field_count"}
    ]


def test_restaging_export_preserves_keys_and_line_breaks(spark, tmp_path):
    df = table(
        spark,
        [
            record(-7 * i, tariff=value, churn=value)
            for i, value in enumerate(MULTILINE_VALUES)
        ],
    )
    write_csv(df, tmp_path / "files")
    staged_df = stage_files(
        spark,
        tmp_path / "files",
        tmp_path / "staged",
        tmp_path / "aside",
        multi_line=True,
    )
    assert_same_rows(staged_df, df)
    assert spark.read.parquet(str(tmp_path / "aside")).isEmpty()


def test_malformed_files_raise_without_quarantine(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("\n".join([HEADER, LINE, 'cut,"off', LINE]))
    with pytest.raises(LayoutError, match="line 3 of a.csv is malformed"):
        read_snapshot(spark, tmp_path)
    monkeypatch.setattr(csv_files, "LONGEST_RECORD_LINES", 3)
    (tmp_path / "a.csv").write_text(
        "\n".join([HEADER, 'stray"', *[LINE] * 5, 'stray"'])
    )
    with pytest.raises(Exception, match="runs over 3 lines"):
        read_snapshot(spark, tmp_path)
