"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendloom.config import CALENDAR, Calendar
from lendloom.errors import LendloomError
from lendloom.jobs import (
    infer,
    ingest,
    leakage,
    monitor,
    recalibrate,
    score,
    train,
    warehouse,
)
from lendloom.jobs.end_to_end import STAGES, EndToEnd
from lendloom.jobs.workspace import Workspace
from lendloom.models.boosting import BOOSTING, STOPPING_MEASURES
from lendloom.operators.evidence import BINNING
from lendloom.plans.book import LoanBook
from lendloom.plans.catalog import QUERIES
from lendloom.session import build_session
from lendloom.sources import csv_extract
from lendloom.sources.releases import Release, Releases
from lendloom.streaming.requests import DecisionStream, RequestHealthStream
from lendloom.streaming.scores import ScoreDriftStream
from lendloom.streaming.servicing import LoanStatusStream, OutcomeCalibrationStream

MAX_DISPLAY_ROWS = 50


class CommandContext:
    """Parsed command arguments, with the source tables and workspace they point to."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark = spark
        self.args = args
        self.book = LoanBook(spark, args.data) if "data" in args else None
        self.home = Workspace(spark, args.home) if "home" in args else None

    @property
    def calendar(self) -> Calendar:
        return replace(
            CALENDAR, snapshot=self.args.snapshot, test_start=self.args.test_start
        )

    @property
    def training(self) -> train.TrainingOptions:
        args = self.args
        binning = replace(BINNING, precision_bits=args.precision_bits)
        boosting = replace(BOOSTING, max_trees=args.max_trees, stop_on=args.stop_on)
        return train.TrainingOptions(args.sample, args.lender_grade, binning, boosting)


def declare(context: CommandContext) -> None:
    """Write the manifest of a CSV extract: each file's size and SHA-256."""
    manifest = csv_extract.declare_extract(context.spark, context.args.extract)
    manifest.write.parquet(context.args.manifest)


def build_warehouse(context: CommandContext) -> None:
    """Build the typed raw table and the modelling population."""
    release = context.home.warehouse.build(
        context.args.extract, context.book.contract, context.calendar
    )
    _print_release(release, "funnel", "attrition", "splits")


def load_csv(context: CommandContext) -> None:
    """Load a CSV extract, inferring its schema from all values."""
    release = infer.load_with_inferred_schema(
        context.args.extract, context.home.series("inferred")
    )
    print(json.dumps(release.report()["types"], indent=2))
    _print_release(release)


def verify_deliveries(context: CommandContext) -> None:
    """Verify incremental deliveries against the sizes and checksums in the manifest."""
    out = context.home.series("delivery_checks")
    _print_release(
        ingest.verify_deliveries(*context.book.delivery(), out), "verification"
    )


def load_deliveries(context: CommandContext) -> None:
    """Load valid deliveries into a typed table and reject the rest."""
    book = context.book
    out = context.home.series("deliveries")
    _print_release(
        ingest.load_deliveries(*book.delivery(), book.contract, out), "refused_files"
    )


def merge_deliveries(context: CommandContext) -> None:
    """Merge the last loaded deliveries into the warehouse's raw table."""
    raw_releases = context.home.warehouse.raw
    delivery_release = context.home.series("deliveries").latest()
    _print_release(
        ingest.merge_deliveries(
            raw_releases.latest().read("raw_loans"), delivery_release, raw_releases
        )
    )


def refresh(context: CommandContext) -> None:
    """Apply the servicing updates and advance the population to a later snapshot."""
    loan_warehouse = context.home.warehouse
    updates = context.book.tables.read("loan_updates")
    release = warehouse.refresh_loans(
        loan_warehouse.raw_loans(),
        loan_warehouse.loans(),
        updates,
        context.calendar,
        loan_warehouse.population,
    )
    _print_release(release, "changes")


def measure_leakage(context: CommandContext) -> None:
    """Measure how much outcome columns and a random split overstate AUC."""
    loan_warehouse = context.home.warehouse
    out = context.home.series("leakage")
    release = leakage.run_leakage_experiment(
        loan_warehouse.loans(),
        context.book.contract,
        out,
        context.args.sample,
        calendar=loan_warehouse.calendar(),
    )
    _print_release(release, "cells", "single_columns")


def train_model(context: CommandContext) -> None:
    """Train, evaluate and publish a model."""
    workspace = context.home
    loan_warehouse = context.home.warehouse
    run_log = workspace.run_log if context.args.run_log else None
    loans = loan_warehouse.loans()
    calendar = loan_warehouse.calendar()
    release = train.run_training(
        loans,
        context.book.contract,
        workspace.models,
        context.training,
        run_log,
        calendar,
    )
    _print_release(release, "metrics", "policies")


def recalibrate_model(context: CommandContext) -> None:
    """Recalibrate a model on the latest vintages, and show the decisions that change."""
    workspace = context.home
    book = context.book
    args = context.args
    model = workspace.model(args.model)
    out = Releases(context.spark, args.out or workspace.models.path)
    release = recalibrate.run_recalibration(
        workspace.warehouse.loans(), book.contract, book.valid_requests, model, out
    )
    _show(release.read("decisions").filter("changed"))
    _print_release(release)


def monitor_model(context: CommandContext) -> None:
    """Measure a model's drift and performance, and run the promotion gate."""
    workspace, args = context.home, context.args
    model = workspace.model(args.model)
    release = monitor.run_monitoring(
        workspace.warehouse.loans(),
        context.book.contract,
        model,
        workspace.series("monitoring"),
        args.sample,
    )
    _print_release(release, "score_psi", "performance", "gate")


def score_requests(context: CommandContext) -> None:
    """Score all valid requests and quarantine the invalid ones."""
    model = context.home.model(context.args.model)
    requests = context.book.tables.read("score_requests")
    out = context.home.series("decisions")
    _print_release(
        score.run_scoring(requests, model, out, context.args.derive_payment_ratio)
    )


def model_card(context: CommandContext) -> None:
    """Print the selected model's metadata, or fail if no model exists."""
    print(json.dumps(context.home.model(context.args.model).describe(), indent=2))


def list_runs(context: CommandContext) -> None:
    """Show the run log, newest run first."""
    run_log = context.home.run_log.read()
    _show(run_log.orderBy(run_log.run_id.desc(), "entry_name"))


def run_stages(context: CommandContext) -> None:
    """Run the pipeline from extract to promotion decision, skipping completed stages."""
    args = context.args
    pipeline = EndToEnd(
        context.home,
        args.extract,
        context.spark.read.parquet(args.manifest),
        context.book.contract,
        context.calendar,
        training=context.training,
    )
    if args.only:
        print(pipeline.run_stage(args.only))
    else:
        _show(pipeline.run(args.until))


def run_stream(context: CommandContext) -> None:
    """Run a stream, resuming from its checkpoint."""
    args = context.args
    workspace = context.home
    tables = context.book.tables
    job_class, source_table = STREAMS[args.name]
    job = job_class(
        context.spark, f"{workspace.path}/streams/{args.name}", args.interval
    )
    inputs = [tables.stream(source_table, args.files_per_batch)]
    if source_table == "score_requests":
        inputs.append(workspace.model(args.model))
    elif job_class is not LoanStatusStream:
        inputs.append(tables.read("loan_scores"))
    job.start(*inputs).awaitTermination()
    print(f"up to date in {job.path}")


def run_query(context: CommandContext) -> None:
    """Run a named query on the source tables, and show or export its result."""
    args = context.args
    result = QUERIES[args.name](context.spark, args.data)
    if not args.out:
        _show(result)
    elif args.format == "csv":
        csv_extract.write_extract(result, args.out)
    else:
        result.write.format(args.format).save(args.out)


STREAMS = {
    "decisions": (DecisionStream, "score_requests"),
    "request-health": (RequestHealthStream, "score_requests"),
    "score-drift": (ScoreDriftStream, "loan_scores"),
    "loan-status": (LoanStatusStream, "loan_updates"),
    "outcome-calibration": (OutcomeCalibrationStream, "loan_updates"),
}

_BOOL_ARG = {"action": argparse.BooleanOptionalAction, "default": True}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "DATE"}
_OPTIONS = {
    "data": {"required": True, "help": "folder of the source tables"},
    "home": {"required": True, "help": "folder in which the jobs publish"},
    "extract": {"required": True, "help": "CSV file, folder or pattern"},
    "manifest": {
        "required": True,
        "help": "Parquet table of the extract's sizes and digests",
    },
    "model": {"help": "folder of a model; by default the newest one under --home"},
    "sample": {"type": int, "help": "use only this many loans, for a quick trial"},
    "snapshot": {
        **_DATE_ARG,
        "default": CALENDAR.snapshot,
        "help": "terms must have ended by then",
    },
    "test-start": {
        **_DATE_ARG,
        "default": CALENDAR.test_start,
        "help": "first test vintage",
    },
    "max-trees": {
        "type": int,
        "default": BOOSTING.max_trees,
        "help": "most trees to boost",
    },
    "stop-on": {
        "choices": STOPPING_MEASURES,
        "default": BOOSTING.stop_on,
        "help": "early stopping",
    },
    "derive-payment-ratio": {
        "action": "store_true",
        "help": "relate a quoted payment to income",
    },
    "precision-bits": {
        "type": int,
        "help": "bin on this many binary digits; exact by default",
    },
    "lender-grade": {
        **_BOOL_ARG,
        "help": "use the lender's grade, sub-grade and interest rate",
    },
    "run-log": {**_BOOL_ARG, "help": "record the run in the run log"},
    "interval": {
        "help": "keep running with this trigger, like '1 minute'; else catch up and end"
    },
    "files-per-batch": {"type": int, "help": "most new files to take per batch"},
}
_CALENDAR_OPTIONS = ("snapshot", "test-start")
_TRAINING_OPTIONS = ("sample", "max-trees", "stop-on", "precision-bits", "lender-grade")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lendloom", description="Lending analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit names"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, action: Callable[[CommandContext], None], *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add_command("declare", declare, "extract", "manifest")
    warehouse_parser = add_command(
        "warehouse", build_warehouse, "data", "home", *_CALENDAR_OPTIONS
    )
    source_group = warehouse_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--extract", help=_OPTIONS["extract"]["help"])
    source_group.add_argument(
        "--reuse-raw", action="store_true", help="start from the stored raw table"
    )
    add_command("load-csv", load_csv, "home", "extract")
    add_command("verify-deliveries", verify_deliveries, "data", "home")
    add_command("load-deliveries", load_deliveries, "data", "home")
    add_command("merge-deliveries", merge_deliveries, "home")
    refresh_parser = add_command("refresh", refresh, "data", "home", "test-start")
    refresh_parser.add_argument(
        "--snapshot", **_DATE_ARG, required=True, help="the day to move forward to"
    )
    add_command("leakage", measure_leakage, "data", "home", "sample")
    add_command("train", train_model, "data", "home", *_TRAINING_OPTIONS, "run-log")
    recalibrate_parser = add_command(
        "recalibrate", recalibrate_model, "data", "home", "model"
    )
    recalibrate_parser.add_argument(
        "--out", help="folder for the new model; by default with the trained ones"
    )
    add_command("monitor", monitor_model, "data", "home", "model", "sample")
    add_command(
        "score", score_requests, "data", "home", "model", "derive-payment-ratio"
    )
    add_command("model-card", model_card, "home", "model")
    add_command("runs", list_runs, "home")
    run_parser = add_command(
        "run",
        run_stages,
        "data",
        "home",
        "extract",
        "manifest",
        *_CALENDAR_OPTIONS,
        *_TRAINING_OPTIONS,
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument(
        "--until", choices=STAGES, default=STAGES[-1], help="stop after this stage"
    )
    stage_group.add_argument(
        "--only", choices=STAGES, help="run this stage alone, even if finished"
    )
    stream_parser = add_command(
        "stream", run_stream, "data", "home", "model", "interval", "files-per-batch"
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command("query", run_query, "data")
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    query_parser.add_argument("--out", help="new folder to write the whole result to")
    query_parser.add_argument(
        "--format", choices=("parquet", "csv", "json"), default="parquet"
    )
    return parser


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=60)


def _print_release(release: Release, *tables: str) -> None:
    for name in tables:
        print(name)
        _show(release.read(name))
    print(f"published {release.path}")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. On ``LendloomError``, print a one-line message and return exit status 1."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.master)
    try:
        args.action(CommandContext(spark, args))
    except LendloomError as error:
        print(f"lendloom: {error}", file=sys.stderr)
        return 1
    return 0
