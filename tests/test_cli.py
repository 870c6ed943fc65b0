"""CLI tests, including exports with a custom schema. All customer data is synthetic."""

import csv

import pytest

from staywatch.cli import main
from staywatch.layout import SUBSCRIBER
from staywatch.queries.catalog import all_queries
from staywatch.sources.store import ModelStore
from tests.builders import SNAPSHOT_SCHEMA, make_learnable_records, table, write_parquet
from tests.comparison import assert_same_rows

COLUMN_ROLE_ARGS = [
    "--identifier=Account No",
    "--total=Billed",
    "--label=Status",
    "--churned=gone",
    "--stayed=here",
]


def write_export(path, rows):
    with path.open("w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["Account No", "Region", "Status", "Months", "Fee", "Billed"])
        for row in rows:
            status = "gone" if row["churn"] == "Yes" else "here"
            billed = row["total_charges"] if row["tenure"] else " "
            writer.writerow(
                [
                    row["customer_id"],
                    row["market"],
                    status,
                    row["tenure"],
                    row["monthly_charges"],
                    billed,
                ]
            )
        file.write("a line that was cut off\n")


def run(*args):
    assert main([str(arg) for arg in args]) == 0


def test_trains_from_csv_export_and_replaces_model_after_drift(spark, tmp_path, capsys):
    export, staged, shifted, store = (
        tmp_path / name for name in ("export.csv", "staged", "shifted", "store")
    )
    write_export(export, make_learnable_records(1000))
    run("retrain", export, store, *COLUMN_ROLE_ARGS)
    assert ModelStore(spark, store).load().layout.features == [
        "Region",
        "Months",
        "Fee",
        "Billed",
    ]
    assert spark.read.parquet(f"{store}/malformed_lines/*").first().line_no == 1002

    run("stage", export, staged, tmp_path / "quarantine", *COLUMN_ROLE_ARGS)
    drift_args = [
        "--chance",
        1,
        "--bias",
        -2,
        "--whole",
        "Months",
        "--fractional",
        "Fee",
        "Billed",
        "--exclude",
        "Status",
    ]
    run("perturb", staged, shifted, *COLUMN_ROLE_ARGS, *drift_args)
    run("export", shifted, tmp_path / "candidate", "--drop", "row_id")
    run("monitor", tmp_path / "candidate", store)
    assert "version 2 is live" in capsys.readouterr().out

    run("score", staged, store, tmp_path / "scores", "--version", 1)
    scores = spark.read.parquet(str(tmp_path / "scores")).toPandas()
    assert (
        len(scores) == 1000
        and set(scores.prediction) == {"gone", "here"}
        and "Account No" in scores
    )


@pytest.mark.parametrize(
    ("command", "column"),
    [
        ("prepare", "churn"),
        ("split", "split"),
        ("dictionary", "code"),
        ("validate", "rule_name"),
    ],
)
def test_commands_write_derived_tables(spark, small_tables, tmp_path, command, column):
    run(command, small_tables.path("subscribers_candidate"), tmp_path / "out")
    assert spark.read.parquet(str(tmp_path / "out")).select(column).count() > 0


def read_csv_rows(folder):
    return [
        row
        for path in sorted(folder.glob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_split_and_perturb_support_csv_input_and_output(spark, tmp_path):
    rows = make_learnable_records(30)
    source = tmp_path / "in.csv"
    source.write_text(
        "\n".join(
            ",".join(map(str, fields))
            for _, *fields in [rows[0], *map(dict.values, rows)]
        )
    )
    run("split", source, tmp_path / "splits", "--csv")
    features, labels = (
        read_csv_rows(tmp_path / "splits" / f"test_{part}")
        for part in ("features", "labels")
    )
    assert len(labels) == 6 and {row["row_id"] for row in features} == {
        row["row_id"] for row in labels
    }
    assert len(read_csv_rows(tmp_path / "splits" / "encoded")) == 30
    run("perturb", source, tmp_path / "candidate", "--csv", "--exclude", "customer_id")
    perturbed_rows = read_csv_rows(tmp_path / "candidate")
    assert list(perturbed_rows[0]) == SUBSCRIBER.columns
    assert [row["customer_id"] for row in perturbed_rows] == [
        row["customer_id"] for row in rows
    ]


def test_blank_and_float_formatted_numbers_do_not_change_feature_types(
    spark, tmp_path, capsys
):
    rows = make_learnable_records(200, first_id=2)
    export = tmp_path / "export.csv"
    store = tmp_path / "store"
    csv_rows = [row | {"tenure": float(row["tenure"])} for row in rows]
    rows[0]["monthly_charges"], csv_rows[0]["monthly_charges"] = None, " "
    export.write_text(
        "\n".join(
            ",".join(map(str, fields))
            for _, *fields in [rows[0], *map(dict.values, csv_rows)]
        )
    )
    ddl = SUBSCRIBER.ddl().replace("`tenure` int", "`tenure` bigint")
    for options, schema in {
        (): SNAPSHOT_SCHEMA,
        ("--schema", ddl): f"row_id bigint, {ddl}",
    }.items():
        run("stage", export, tmp_path / "staged", tmp_path / "quarantine", *options)
        staged_df = spark.read.parquet(str(tmp_path / "staged"))
        expected_df = table(spark, rows, schema)
        assert staged_df.dtypes == expected_df.dtypes
        assert_same_rows(staged_df, expected_df)

    run("retrain", export, store, "--schema", ddl)
    run("promote", export, store)
    assert ModelStore(spark, store).current().records().dtypes == expected_df.dtypes
    run("score", export, store, tmp_path / "scores")
    assert (
        spark.read.parquet(str(tmp_path / "scores")).where("margin IS NOT NULL").count()
        == 199
    )
    string_typed_path = write_parquet(
        tmp_path / "text.parquet", [], SNAPSHOT_SCHEMA.replace("double", "string")
    )
    assert main(["retrain", string_typed_path, str(store)]) == 1
    assert (
        "monthly_charges would change between text and number"
        in capsys.readouterr().err
    )


def test_commands_run_on_imported_store(spark, small_tables, tmp_path, capsys):
    store = tmp_path / "store"
    table_path = small_tables.path
    run("init", table_path("subscribers_current"), table_path("model_versions"), store)
    run(
        "merge",
        table_path("subscribers_current"),
        table_path("daily_feed"),
        tmp_path / "state",
        tmp_path / "next",
    )
    run("promote", tmp_path / "next", store)
    assert (
        ModelStore(spark, store).current().row_count
        == spark.read.parquet(str(tmp_path / "next")).count()
    )
    run("backfill", store)
    run("show", store, "tracking")
    assert "training_accuracy" in capsys.readouterr().out
    run(
        "catch-up",
        table_path("daily_feed"),
        store,
        "--bins",
        5,
        "--threshold",
        100,
        "--output",
        tmp_path / "checks",
    )
    assert "live_version" in capsys.readouterr().out
    feed_dates_df = small_tables.feed().select("feed_date").distinct()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "checks")).select("feed_date"), feed_dates_df
    )
    run("show", store, "tracking", "--output", tmp_path / "tracking")
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "tracking")),
        ModelStore(spark, store).tracking(),
    )
    latest_model = small_tables.latest_model()
    run("curves", store, latest_model.run_id)
    assert "true_positive_rate" in capsys.readouterr().out
    run("stream", table_path("score_requests"), store, tmp_path / "service")
    assert (
        spark.read.parquet(f"{tmp_path}/service/answers").count()
        == small_tables.requests().count()
    )
    log_paths = table_path("score_requests"), tmp_path / "service" / "answers"
    run(
        "roll-back",
        store,
        *log_paths,
        tmp_path / "corrections",
        "--version",
        latest_model.version,
    )
    assert f"version {latest_model.version + 1} is live" in capsys.readouterr().out


def test_query_runs_by_name_and_all_queries_have_docstrings(
    spark, small_tables, capsys
):
    run("query", small_tables.folder, "order_value_psi")
    assert "psi_term" in capsys.readouterr().out
    assert all(query.__doc__ for query in all_queries().values())


def test_handled_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["monitor", str(tmp_path / "candidate"), str(tmp_path / "store")]) == 1
    assert "holds no registered model" in capsys.readouterr().err
