"""Builders for test rows, models and table folders. All data, including the malformed text, is synthetic."""

from __future__ import annotations

import csv
import io
import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staywatch.layout import SUBSCRIBER
from staywatch.operators.scoring import ChurnModel
from staywatch.sources import tables
from staywatch.sources.local import create_local_df

SNAPSHOT_SCHEMA = f"row_id bigint, {SUBSCRIBER.ddl()}"
CANDIDATE_SCHEMA = SNAPSHOT_SCHEMA.replace(
    "`total_charges` string", "`total_charges` double"
)
START = datetime(2025, 3, 8)

DEFAULT_RECORD = dict(
    zip(
        SUBSCRIBER.columns,
        [
            "C1",
            "North",
            "T1",
            "Rolling",
            "Fibre",
            "Card",
            "Yes",
            1,
            12,
            50.0,
            "600.5",
            "No",
        ],
    )
)


def record(row_id: int, **changes) -> dict:
    return {"row_id": row_id, **DEFAULT_RECORD, **changes}


def request(request_id: int, hours: float = 0, **changes) -> dict:
    timestamp = START + timedelta(hours=hours)
    metadata = {
        "request_id": request_id,
        "requested_at": timestamp,
        "received_at": timestamp,
        "caller": "web",
    }
    return metadata | DEFAULT_RECORD | changes


def feed_row(row_id: int, day: int = 0, **changes) -> dict:
    dates = {
        "feed_date": START.date() + timedelta(day),
        "loaded_at": START + timedelta(day + 1),
    }
    return record(row_id) | dates | changes


def table(
    spark: SparkSession, rows: Iterable[dict], schema: str = SNAPSHOT_SCHEMA
) -> DataFrame:
    columns = StructType.fromDDL(schema).names
    return create_local_df(
        spark, ([row[name] for name in columns] for row in rows), schema
    )


def column(spark: SparkSession, values: Iterable, data_type: str) -> DataFrame:
    """Create a DataFrame with the values in column ``x`` and a zero-based ``row_id``."""
    return create_local_df(spark, enumerate(values), f"row_id bigint, x {data_type}")


def write_parquet(
    path: Path, rows: Iterable[dict], schema: str = SNAPSHOT_SCHEMA
) -> str:
    """Write a Parquet file atomically, as streaming file sources require."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema))),
        temp_path,
    )
    return str(temp_path.replace(path))


def make_learnable_records(
    count: int, seed: int = 0, first_id: int = 1, longest_tenure: int = 72
) -> list[dict]:
    """Generate clean records in which short tenure and many support calls make churn more likely."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(first_id, first_id + count):
        tenure = rng.randrange(longest_tenure)
        calls = rng.randrange(6)
        bill = rng.randrange(2000, 12000) / 100
        churned = rng.random() < 1 / (1 + math.exp(0.1 * tenure - 0.6 * calls - 0.5))
        numeric = {
            "tenure": tenure,
            "support_calls": calls,
            "monthly_charges": bill,
            "total_charges": str(tenure * 50),
        }
        strings = {
            "customer_id": f"C{row_id}",
            "market": rng.choice(["North", "South"]),
            "tariff": f"T{row_id % 7}",
        }
        rows.append(
            record(row_id, churn="Yes" if churned else "No", **numeric, **strings)
        )
    return rows


def registry_row(version: int, **changes) -> dict:
    """Build a registry row for a model that predicts churn for tenures below 20 months."""
    return (
        {
            "model_version": version,
            "run_id": f"run-{version}",
            "registered_at": START,
            "intercept": 1.0,
        }
        | {f"w_{name}": 0.0 for name in SUBSCRIBER.features}
        | {f"cats_{name}": [DEFAULT_RECORD[name]] for name in SUBSCRIBER.text_features}
        | {"w_tenure": -0.05, "total_fill": 100, "sigmoid_a": 1.5, "sigmoid_b": 0.0}
        | changes
    )


def model(spark: SparkSession, version: int = 1, **changes) -> ChurnModel:
    return tables.models_from_registry(
        table(spark, [registry_row(version, **changes)], tables.registry_schema())
    )[0]


UNICODE_TEXTS = ["\u00e9", "e\u0301", "\uff2b", "\U0001f4cd"]
TEXTS = [
    None,
    "",
    " ",
    "a",
    "A",
    "a ",
    "b,c",
    'say "hi"',
    "back\\",
    *UNICODE_TEXTS,
    "NA",
    "#1",
]
TOTALS = [
    None,
    "",
    " ",
    " 7\t",
    "-2.7",
    "+88.",
    ".75",
    "1e3",
    "1e999",
    "12d",
    "1,204.50",
    "NaN",
    "3000000000",
    "29.85",
]


def _make_edge_case_record(rng: random.Random) -> dict:
    """Return the default record with a random label a third of the time; otherwise use edge cases in every column."""
    if rng.random() < 1 / 3:
        return DEFAULT_RECORD | {"churn": rng.choice(["Yes", "No"])}
    return {
        name: rng.choice([*TEXTS, DEFAULT_RECORD[name]])
        for name in SUBSCRIBER.text_features
    } | {
        "customer_id": rng.choice(
            [None, "", "c1", "C1 ", *(f"C{number}" for number in range(40))]
        ),
        "tariff": rng.choice(
            [
                *TEXTS,
                "two\nlines",
                "cr\rlf\r\n",
                "note " * 300,
                *(f"T{n}" for n in range(9)),
            ]
        ),
        "support_calls": rng.choice([None, -1, *range(12)]),
        "tenure": rng.choice([None, -3, *range(0, 60, 3)]),
        "monthly_charges": rng.choice(
            [None, math.nan, math.inf, -12.5, *(20.25 + 4 * n for n in range(30))]
        ),
        "total_charges": rng.choice(TOTALS),
        "churn": rng.choice([None, "yes", "No ", *["Yes"] * 5, *["No"] * 9]),
    }


def _make_edge_case_registry(rng: random.Random) -> list[dict]:
    """Build a registry with duplicate categories, empty lists, a reused run id and out-of-order registrations."""
    rows = []
    for version, hours, run_id in [
        (2, 5, "same/run"),
        (3, 60, "b"),
        (7, 30, ""),
        (9, 80, "same/run"),
    ]:
        weights = {
            f"w_{name}": rng.uniform(-0.05, 0.05) for name in SUBSCRIBER.features
        } | {"w_total_charges": -1e-3}
        categories = {
            f"cats_{name}": rng.choices([*TEXTS, DEFAULT_RECORD[name]], k=12)
            for name in SUBSCRIBER.text_features
        }
        categories |= {
            "cats_paperless": [],
            "cats_tariff": rng.choices([*TEXTS, "note " * 300, "T1", "T2"], k=30),
        }
        changes = (
            weights
            | categories
            | {"run_id": run_id, "registered_at": START + timedelta(hours=hours)}
        )
        rows.append(
            registry_row(version, **changes)
            | {"w_monthly_charges": 0.01, "w_tenure": -0.007 * version}
        )
    return rows


def _make_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for file_no, size in enumerate([0, 1, 3, 40, 120]):
        csv_lines = [",".join(SUBSCRIBER.columns)]
        for _ in range(size):
            values = _make_edge_case_record(rng) | {"tariff": rng.choice(TEXTS)}
            values["tenure"] = rng.choice(
                [
                    values["tenure"],
                    "12.0",
                    "12.5",
                    " 4",
                    "+5",
                    "1e1",
                    "3000000000",
                    "N/A",
                ]
            )
            buffer = io.StringIO()
            writer = csv.writer(
                buffer,
                quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                lineterminator="",
            )
            writer.writerow([values[name] for name in SUBSCRIBER.columns])
            line = buffer.getvalue()
            csv_lines.append(
                rng.choice(
                    [
                        *[line] * 15,
                        "",
                        line[:20],
                        line + ",x",
                        'x"' + line,
                        line.replace(",", ";"),
                    ]
                )
            )
        lines += [
            (f"part-{file_no}.csv", line_no, text)
            for line_no, text in enumerate(csv_lines, 1)
        ]
    return [
        dict(zip(["line_id", "file_name", "line_no", "line_text"], (n, *line)))
        for n, line in enumerate(lines)
    ]


def _make_payload(rng: random.Random) -> str | None:
    columns = rng.sample([*SUBSCRIBER.features, "extra"], rng.choice([10, 11, 11, 11]))
    rows = [
        [rng.choice([*range(60), 2.5, None, "7", True]) for _ in columns]
        for _ in range(rng.randrange(3))
    ]
    records_body = {"dataframe_records": [dict(zip(columns, row)) for row in rows]}
    split_body = {"dataframe_split": {"columns": columns, "data": rows}}
    text = json.dumps(
        rng.choice([records_body, split_body] * 4 + [records_body | split_body, rows]),
        indent=rng.choice([None, 1]),
    )
    return rng.choice([*[text] * 8, text[:-1], None])


def write_edge_case_tables(
    folder: Path, empty: Iterable[str] = (), seed: int = 1
) -> str:
    """Write small input tables with nulls, ties, duplicates, hot keys and late rows. Those in ``empty`` get no rows."""
    rng = random.Random(seed)

    def random_ts() -> datetime:
        return START + timedelta(
            hours=rng.randrange(100), minutes=rng.choice([0, 0, 31])
        )

    def make_snapshot(size: int) -> list[dict]:
        return [
            _make_edge_case_record(rng) | {"row_id": row_id}
            for row_id in rng.sample(range(-50, 1000), size)
        ]

    def with_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.choices(rows, k=20) + rows[:1] * (len(rows) // 2)

    doubles = [None, math.nan, -math.inf, 3e9, -2.7, 0.5, 600.5, 1200.99]
    timestamps = [
        {
            "requested_at": rng.choice([None, random_ts(), random_ts()]),
            "received_at": random_ts(),
        }
        for _ in range(300)
    ]
    callers = [{"caller": rng.choice([None, "web", "web", "Web"])} for _ in timestamps]
    requests = [
        _make_edge_case_record(rng) | timestamps[n] | callers[n] | {"request_id": n}
        for n in range(300)
    ]
    feed = [
        row
        | {
            "feed_date": random_ts().date(),
            "loaded_at": START + timedelta(rng.randrange(20)),
        }
        for row in make_snapshot(300)
    ]
    calls = [
        {"call_id": n, "received_at": random_ts(), "payload": _make_payload(rng)}
        for n in range(80)
    ]
    dates = [None, datetime(1997, 12, 31, 23), datetime(1998, 1, 1)]
    prices = [*doubles[:3], *range(11)]
    orders = [
        {"o_totalprice": rng.choice(prices), "o_orderdate": rng.choice(dates)}
        for _ in range(300)
    ]
    table_specs = {
        "subscribers_initial": (make_snapshot(150), SNAPSHOT_SCHEMA),
        "subscribers_current": (make_snapshot(201), SNAPSHOT_SCHEMA),
        "subscribers_candidate": (
            [
                row | {"total_charges": rng.choice(doubles)}
                for row in make_snapshot(220)
            ],
            CANDIDATE_SCHEMA,
        ),
        "daily_feed": (with_duplicates(feed), tables.feed_schema()),
        "score_requests": (with_duplicates(requests), tables.requests_schema()),
        "request_payloads": (with_duplicates(calls), tables.PAYLOADS_SCHEMA),
        "export_lines": (_make_export_lines(rng), tables.EXPORT_LINES_SCHEMA),
        "model_versions": (_make_edge_case_registry(rng), tables.registry_schema()),
        "orders": (orders, "o_totalprice double, o_orderdate timestamp_ntz"),
    }
    for name, (rows, schema) in table_specs.items():
        write_parquet(folder / f"{name}.parquet", [] if name in empty else rows, schema)
    return str(folder)
