"""The command line. Each command is one job, for a scheduler or a person to start."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from staywatch.errors import StaywatchError
from staywatch.layout import RecordLayout
from staywatch.operators.perturbation import Perturbation
from staywatch.operators.split import TEST_FRACTION, TRAIN, exact_split
from staywatch.operators.svm import TrainingSettings
from staywatch.plans import (
    batch_scoring,
    feed_merge,
    monitoring,
    preparation,
    rollback,
    staging,
    training,
    validation,
)
from staywatch.plans.catch_up import FeedMonitor
from staywatch.plans.monitoring import Gate
from staywatch.plans.run_curves import RunCurves
from staywatch.queries.catalog import all_queries
from staywatch.session import build_session
from staywatch.sources.csv_files import write_csv
from staywatch.sources.outputs import ensure_no_path_overlap, overwrite_table
from staywatch.sources.scratch import scratch_scope
from staywatch.sources.snapshots import Snapshot, read_snapshot
from staywatch.sources.store import ModelStore
from staywatch.sources.tables import models_from_registry
from staywatch.streaming.running_reports import (
    DailyAccuracy,
    DailyDrift,
    HourlyPredictions,
    LatestRisk,
)
from staywatch.streaming.serving import AsOfService, PayloadService, RequestService
from staywatch.streaming.staging import ExportFileStaging, ExportStaging

PREVIEW_ROWS = 100

ROLES = {
    "key": "column with the unique row number",
    "identifier": "column that names the customer",
    "total": "numeric column that may hold text and whose gaps are filled",
    "label": "column to predict",
    "churned": "label of customers who left",
    "stayed": "label of customers who stayed",
}

STREAM_JOBS = {
    "requests": RequestService,
    "requests-following": lambda store, output: RequestService(
        store, output, follow=True
    ),
    "requests-as-of": AsOfService,
    "payloads": PayloadService,
    "export-files": lambda store, output: ExportFileStaging(
        store.spark, output, store.load().layout
    ),
    "export-lines": lambda store, output: ExportStaging(
        store.spark, output, store.load().layout
    ),
    "hourly-predictions": HourlyPredictions,
    "daily-drift": lambda store, output: DailyDrift(
        store, output, store.current().records()
    ),
    "latest-risk": LatestRisk,
    "daily-accuracy": DailyAccuracy,
}

STORE_TABLES = {
    "registry": ModelStore.registry,
    "tracking": ModelStore.tracking,
    "checks": monitoring.recorded_checks,
}


def _get_column_roles(args: Namespace) -> dict[str, str]:
    return {role: name for role in ROLES if (name := getattr(args, role)) is not None}


def _record(args: Namespace) -> dict:
    """The keywords that describe the source's record: its declared layout, or the roles from which to infer one."""
    if args.schema is None:
        return {"layout": None, **_get_column_roles(args)}
    columns = (
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(args.schema)
    )
    return {"layout": RecordLayout.of_columns(columns, **_get_column_roles(args))}


def _load_snapshot(spark: SparkSession, args: Namespace) -> Snapshot:
    return read_snapshot(spark, args.source, **_record(args))


def _gate(args: Namespace) -> Gate:
    return Gate(args.threshold, args.bins)


def _settings(args: Namespace) -> TrainingSettings:
    return TrainingSettings(cost=args.cost, max_iterations=args.max_iterations)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Read CSV files into a typed Parquet table, setting malformed lines aside."""
    staging.stage_files(
        spark,
        args.source,
        args.target,
        args.quarantine,
        multi_line=args.multi_line,
        **_record(args),
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Write a Parquet table as header CSV files."""
    ensure_no_path_overlap(spark, args.target, args.source)
    write_csv(spark.read.parquet(args.source).drop(*args.drop), args.target)


def validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count and list the rows of a snapshot that would break or distort a model."""
    ensure_no_path_overlap(spark, args.target, args.source)
    records, layout = _load_snapshot(spark, args)
    return validation.validate({args.source: records}, args.target, layout)


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn a snapshot into an all-numeric table."""
    options = {"fractional": args.fractional, "as_csv": args.csv}
    preparation.write_encoded(
        spark, args.source, args.target, **options, **_record(args)
    )


def dictionary(spark: SparkSession, args: Namespace) -> None:
    """Write the category codes of a snapshot."""
    preparation.write_dictionary(spark, args.source, args.target, **_record(args))


def split(spark: SparkSession, args: Namespace) -> None:
    """Encode a snapshot and split it into training and test rows."""
    options = {"test_share": args.test_share, "seed": args.seed, "as_csv": args.csv}
    preparation.write_splits(
        spark, args.source, args.target, **options, **_record(args)
    )


def perturb(spark: SparkSession, args: Namespace) -> None:
    """Write a repeatably disturbed copy of a snapshot."""
    perturbation = Perturbation(
        args.chance, args.bias, args.seed, args.fractional, args.whole, args.exclude
    )
    options = {"perturbation": perturbation, "as_csv": args.csv}
    preparation.write_perturbed(
        spark, args.source, args.target, **options, **_record(args)
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Upsert a feed into a snapshot, keeping the progress in STATE, and write the next candidate."""
    ensure_no_path_overlap(spark, args.target, args.source, args.feed, args.state)
    records, layout = _load_snapshot(spark, args)
    customers = feed_merge.merge_feed(
        records, spark.read.parquet(args.feed), args.state, layout
    )
    overwrite_table(customers.as_snapshot(), args.target)


def init(spark: SparkSession, args: Namespace) -> None:
    """Start a store from a snapshot and a registry table of models trained elsewhere."""
    records, layout = _load_snapshot(spark, args)
    models = models_from_registry(spark.read.parquet(args.registry), layout)
    monitoring.initialise(ModelStore(spark, args.store), records, models)


def retrain(spark: SparkSession, args: Namespace) -> None:
    """Train, evaluate and register a model on an export or a snapshot."""
    options = {
        "settings": _settings(args),
        "run_id": args.run_id,
        "multi_line": args.multi_line,
    }
    version = training.retrain_from(
        spark, args.source, args.store, **options, **_record(args)
    )
    print(f"version {version} is live")


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Check a candidate for drift; if it has drifted, adopt it, retrain and publish."""
    options = {
        "gate": _gate(args),
        "saved_codes": args.saved_codes,
        "settings": _settings(args),
    }
    outcome = monitoring.monitor_from(
        spark, args.source, args.store, args.multi_line, **options
    )
    action = (
        f"version {outcome.new_version} is live"
        if outcome.check.drifted
        else "nothing was changed"
    )
    print(f"psi {outcome.check.psi}: {action}")


def promote(spark: SparkSession, args: Namespace) -> None:
    """Make a snapshot the store's current table without retraining."""
    store = ModelStore(spark, args.store)
    store.promote(
        staging.stage_source(
            args.source, store, multi_line=args.multi_line, **_record(args)
        )[0]
    )


def catch_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the monitor over the days of a feed that are new or have got late rows."""
    feed_monitor = FeedMonitor(
        ModelStore(spark, args.store), _gate(args), _settings(args)
    )
    return feed_monitor.catch_up(spark.read.parquet(args.feed)).orderBy("check_no")


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Log every version's accuracy on both splits of the store's current table, and its training curves."""
    store = ModelStore(spark, args.store)
    records = store.current().records()
    cut = exact_split(records, store.load().layout.key)
    training.backfill_metrics(store, records, split=cut)
    RunCurves(store).log_versions(cut.side(records, TRAIN))


def roll_back(spark: SparkSession, args: Namespace) -> None:
    """Withdraw the latest version in favour of the one before it, and correct the answers that it gave."""
    rollback.roll_back(
        spark, args.version, args.store, args.requests, args.answers, args.target
    )
    print(f"version {ModelStore(spark, args.store).registration().version} is live")


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a snapshot with a stored model, by default the latest."""
    batch_scoring.write_scores(
        spark, args.source, args.store, args.target, args.version, args.run_id
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run the prediction service or a running report on the files that arrive in SOURCE."""
    job = STREAM_JOBS[args.job](ModelStore(spark, args.store), args.output)
    job.start(args.source, args.interval, args.files_per_batch).awaitTermination()


def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a store's registry, logged figures or drift checks."""
    return STORE_TABLES[args.table](ModelStore(spark, args.store))


def curves(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show a run's ROC and precision-recall curves, or its confusion matrix."""
    log = RunCurves(ModelStore(spark, args.store))
    if args.confusion_matrix:
        return log.confusion_matrix(args.run_id, args.version)
    return log.curves(args.run_id, args.version).orderBy("point_no")


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of the standard tables."""
    return all_queries()[args.name](spark, args.folder)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staywatch", description="Train, serve and monitor a churn model on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit names"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    roles = argparse.ArgumentParser(add_help=False)
    for role, meaning in ROLES.items():
        roles.add_argument(
            f"--{role}",
            help=f"{meaning} (the live model's, or {getattr(RecordLayout, role)})",
        )
    roles.add_argument(
        "--schema",
        help="the record's columns and types, such as 'customer_id string, tenure int'",
    )
    lines = argparse.ArgumentParser(add_help=False)
    lines.add_argument(
        "--multi-line",
        action="store_true",
        help="the files are sound, and values may hold line breaks",
    )
    files = argparse.ArgumentParser(add_help=False)
    files.add_argument(
        "--csv", action="store_true", help="write header CSV files instead of Parquet"
    )
    report = argparse.ArgumentParser(add_help=False)
    report.add_argument(
        "--output",
        dest="report",
        metavar="PATH",
        help="write the whole result here, as Parquet",
    )
    fit = argparse.ArgumentParser(add_help=False)
    fit.add_argument("--cost", type=float, default=TrainingSettings.cost)
    fit.add_argument(
        "--max-iterations", type=int, default=TrainingSettings.max_iterations
    )
    gate = argparse.ArgumentParser(add_help=False)
    gate.add_argument(
        "--threshold",
        type=float,
        default=Gate.threshold,
        help="alarm level of the stability index",
    )
    gate.add_argument(
        "--bins",
        type=int,
        default=Gate.bins,
        help="number of bins in which scores are compared",
    )
    seed = argparse.ArgumentParser(add_help=False)
    seed.add_argument("--seed", type=int, default=Perturbation.seed)

    def command(
        run: Callable, locations: str, *shared: argparse.ArgumentParser
    ) -> Callable:
        """Add a command that takes the given locations, and return the function that adds its options."""
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, parents=shared
        )
        added.description = run.__doc__
        added.set_defaults(run=run, locations=locations.split(), report=None)
        for location in locations.split():
            added.add_argument(location, metavar=location.upper())
        return added.add_argument

    command(stage, "source target quarantine", roles, lines)
    command(export, "source target")(
        "--drop", nargs="*", default=(), help="columns to leave out, such as the key"
    )
    command(validate, "source target", roles, report)
    option = command(prepare, "source target", roles, files)
    option("--fractional", action="store_true", help="keep fractions, code from 0")
    command(dictionary, "source target", roles)
    command(split, "source target", roles, seed, files)(
        "--test-share", type=float, default=TEST_FRACTION
    )
    option = command(perturb, "source target", roles, seed, files)
    option(
        "--chance",
        type=float,
        default=Perturbation.chance,
        help="chance that a cell is disturbed",
    )
    option(
        "--bias",
        type=float,
        default=Perturbation.bias,
        help="-1 moves numbers only down, 1 only up",
    )
    option(
        "--fractional",
        nargs="*",
        default=Perturbation.fractional,
        help="columns moved by a share of their mean",
    )
    option(
        "--whole",
        nargs="*",
        default=Perturbation.whole,
        help="columns moved by whole steps",
    )
    option("--exclude", nargs="*", default=(), help="columns to leave alone")
    command(merge, "source feed state target", roles)
    command(init, "source registry store", roles)
    option = command(retrain, "source store", roles, lines, fit)
    option("--run-id", help="name of the run; a finished run is not repeated")
    option = command(monitor, "source store", lines, fit, gate)
    option("--saved-codes", action="store_true", help="use the model's encoding")
    command(promote, "source store", roles, lines)
    command(catch_up, "feed store", fit, gate, report)
    option = command(roll_back, "store requests answers target")
    option("--version", type=int, required=True, help="the version to withdraw")
    command(backfill, "store")
    option = command(score, "source store target")
    option("--version", type=int)
    option("--run-id")
    option = command(stream, "source store output")
    option("--job", choices=STREAM_JOBS, default="requests")
    option(
        "--interval",
        help="keep running and look for files this often, such as '10 seconds'",
    )
    option("--files-per-batch", type=int)
    command(show, "store", report)("table", choices=STORE_TABLES)
    option = command(curves, "store", report)
    option("run_id", metavar="RUN_ID")
    option(
        "--version", type=int, help="which of several versions that share the run id"
    )
    option("--confusion-matrix", action="store_true")
    option = command(query, "folder", report)
    option("name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s")
    return parser


def _run_and_report(spark: SparkSession, args: Namespace) -> None:
    """A command's result is previewed on the screen, and written whole if there is an ``--output``."""
    if args.report:
        ensure_no_path_overlap(
            spark,
            args.report,
            *(getattr(args, location) for location in args.locations),
        )
    if (result := args.run(spark, args)) is not None:
        (overwrite_table(result, args.report) if args.report else result).show(
            PREVIEW_ROWS, truncate=60
        )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("staywatch").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        with scratch_scope(spark):
            _run_and_report(spark, args)
    except StaywatchError as error:
        print(f"staywatch: {error}", file=sys.stderr)
        return 1
    return 0
