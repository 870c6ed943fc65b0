import math

import pytest
from pyspark.sql.functions import col

from staywatch.functions.numbers import (
    cast_to_double,
    parse_integer,
    round_to_cents,
    truncate_to_int,
)
from tests.builders import column

# Input string, followed by the expected results of cast_to_double, truncate_to_int and parse_integer.
TEXT_CASES = [
    ("29.85", 29.85, 29, None),
    ("-2.7", -2.7, -2, None),
    (" 7\t\n", 7.0, 7, 7),
    ("+88.", 88.0, 88, 88),
    (".75", 0.75, 0, None),
    ("12.0", 12.0, 12, 12),
    ("1e3", 1000.0, None, 1000),
    ("2147483647.9", 2147483647.9, 2147483647, None),
    ("-2147483648.9", -2147483648.9, -2147483648, None),
    ("2147483648", 2147483648.0, None, None),
    ("0" * 40 + "5", 5.0, 5, 5),
    *(
        (text, None, None, None)
        for text in [None, "", " ", ".", "12d", "0x1p3", "1,204.50", "NaN", "Infinity"]
    ),
    *(
        (text, None, None, None)
        for text in [
            "1e999",
            "9" * 400,
            "\uff14\uff12",
            "\u00a07",
            "7\x00",
            "1 2",
            "--1",
        ]
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_numeric_strings_are_parsed_strictly(spark, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    df = column(spark, [case[0] for case in TEXT_CASES], "string").repartition(2)
    parsed_df = df.select(
        "row_id",
        "x",
        cast_to_double(df, "x"),
        truncate_to_int(df, "x"),
        parse_integer(col("x")),
    )
    assert [tuple(row[1:]) for row in sorted(parsed_df.collect())] == TEXT_CASES


def test_non_finite_and_out_of_range_doubles_cast_to_null(spark):
    df = column(spark, [1.9, -1.9, 3e9, math.nan, math.inf, -math.inf, None], "double")
    actual = df.select(cast_to_double(df, "x"), truncate_to_int(df, "x")).collect()
    assert actual == [(1.9, 1), (-1.9, -1), (3e9, None), *[(None, None)] * 4]


def test_parse_integer_preserves_bigint_precision(spark):
    df = column(spark, [str(2**63 - 1)], "string")
    assert df.select(parse_integer(col("x"), "bigint")).first()[0] == 2**63 - 1


def test_round_to_cents_rounds_half_up(spark):
    df = column(spark, [0.125, 2.004, 1e300], "double")
    assert df.select(round_to_cents(col("x"))).collect() == [(0.13,), (2.0,), (1e300,)]
