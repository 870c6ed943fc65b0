import re

from staywatch.operators.payloads import parse_payloads
from tests.builders import column, model


def make_records_payload(*records):
    return '{"dataframe_records": [' + ", ".join(records) + "]}"


def make_split_payload(columns, rows):
    return f'{{"dataframe_split": {{"columns": {columns}, "data": {rows}}}}}'


VALID_RECORD = '{"a": 1, "b": 2.5}'

# Synthetic request payloads, each paired with its expected records or rejection reason.
PAYLOAD_CASES = [
    (
        make_records_payload(VALID_RECORD, '{"b": -1e2, "other": "x", "a": 0}'),
        [[1.0, 2.5], [0.0, -100.0]],
    ),
    (make_split_payload('["b", 5, "a"]', "[[2.5, null, 1]]"), [[1.0, 2.5]]),
    (
        "\n " + make_records_payload(VALID_RECORD).replace(" ", "\r\n\t") + "\n",
        [[1.0, 2.5]],
    ),
    (make_records_payload('{"a": "first", "b": 2, "a": 3}'), [[3.0, 2.0]]),
    (make_split_payload('["a", "b", "a"]', "[[null, 2, 3]]"), [[3.0, 2.0]]),
    (make_records_payload(VALID_RECORD)[:-1] + ', "params": {}}', [[1.0, 2.5]]),
    (None, "no_payload"),
    ("", "invalid_json"),
    (make_records_payload(VALID_RECORD)[:-1], "invalid_json"),
    (make_records_payload(VALID_RECORD) + " x", "invalid_json"),
    (make_records_payload('{"a": NaN, "b": 1}'), "invalid_json"),
    ("[" * 100_000, "invalid_json"),
    *(
        (make_records_payload(VALID_RECORD) + suffix, "invalid_json")
        for suffix in [
            "]",
            ",",
            ",1",
            ',"seal"]',
            "],[1",
            " " + make_records_payload(VALID_RECORD),
        ]
    ),
    *(
        (prefix + make_records_payload(VALID_RECORD), "invalid_json")
        for prefix in ["[", "]", "1,", '"', "/* note */"]
    ),
    (make_records_payload(VALID_RECORD).replace('"', "'"), "invalid_json"),
    *(
        (make_records_payload(VALID_RECORD.replace("2.5", value)), "invalid_json")
        for value in ["02", "+2", ".5", "2.", "Infinity"]
    ),
    *(
        (text, "unknown_shape")
        for text in [
            "null",
            "7",
            "{}",
            '{"dataframe_records": null}',
            make_records_payload("null"),
        ]
    ),
    (
        make_records_payload(VALID_RECORD)[:-1] + ', "dataframe_split": null}',
        "unknown_shape",
    ),
    (make_split_payload('["a", "b"]', "[[1, 2], null]"), "ragged_rows"),
    (make_split_payload('["a", "c"]', "[[1, 2]]"), "missing_feature"),
    (
        make_split_payload('["a", "b"]', f"[[0.1234567890123456789, {10**40}]]"),
        [[0.1234567890123456789, 1e40]],
    ),
    (f"[{VALID_RECORD}]", "unknown_shape"),
    (make_records_payload(VALID_RECORD, "[1, 2]"), "unknown_shape"),
    (
        make_records_payload(VALID_RECORD)[:-1]
        + ", "
        + make_split_payload('["a", "b"]', "[[1, 2]]")[1:],
        "unknown_shape",
    ),
    (make_split_payload('"ab"', "[[1, 2]]"), "unknown_shape"),
    (make_records_payload(), "no_records"),
    (make_split_payload('["a", "b"]', "[]"), "no_records"),
    (make_split_payload('["a", "b"]', "[[1, 2], [1, 2, 3]]"), "ragged_rows"),
    (make_records_payload(VALID_RECORD, '{"a": 1, "B": 2}'), "missing_feature"),
    *(
        (make_records_payload(VALID_RECORD.replace("2.5", value)), "not_a_number")
        for value in ['"2"', "null", "true", "[2]"]
    ),
    *(
        (make_records_payload(VALID_RECORD.replace("2.5", value)), "not_a_number")
        for value in ["1e999", "9" * 5000]
    ),
    (make_records_payload('{"a": 3, "b": 2, "a": null}'), "not_a_number"),
]


def test_payload_is_either_fully_parsed_or_rejected(spark):
    calls_df = column(spark, [payload for payload, _ in PAYLOAD_CASES], "string").toDF(
        "call_id", "payload"
    )
    parsed_rows = sorted(parse_payloads(calls_df, ["a", "b"]).collect())
    assert [row.records or row.reason for row in parsed_rows] == [
        expected for _, expected in PAYLOAD_CASES
    ]
    rejected_payloads = [
        payload if isinstance(expected, str) else None
        for payload, expected in PAYLOAD_CASES
    ]
    assert [row.payload for row in parsed_rows] == rejected_payloads
