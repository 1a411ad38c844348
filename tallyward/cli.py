"""Load a wealth management warehouse and run data quality checks, as a single job or stage by stage.

The exit code is 0 on success, 1 if a critical check failed or could not run, and 2 if the job itself failed.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyward.defects.drill import export_corrupted_crm, run_drill
from tallyward.learning import imputation, matching, segments, slips
from tallyward.operators.sampling import DEFAULT_SEED
from tallyward.plans import increments, landing, marts, models, upserts
from tallyward.plans.nightly import run_nightly_load
from tallyward.plans.restatement import restate_from_feed
from tallyward.plans.sql_models import run_sql_models
from tallyward.quality.changes import record_failure_changes
from tallyward.quality.checks import Check, parse_checks, standard_checks
from tallyward.quality.custom import run_stored_checks
from tallyward.quality.quarantine import quarantine_holdings
from tallyward.quality.runner import HISTORY_TABLE, run_checks, normalize_run_timestamp
from tallyward.quality.suggestions import suggest_checks
from tallyward.session import build_session
from tallyward.sources.filesystem import read_text
from tallyward.sources.inputs import SCHEMAS
from tallyward.sources.warehouse import Warehouse
from tallyward.streaming.jobs import STREAM_JOBS
from tallyward.streaming.sink import run_available_now

log = logging.getLogger(__name__)

EXIT_JOB_FAILED = 2

Command = Callable[[SparkSession, argparse.Namespace], int | None]


def run(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the full nightly load: FX rates, ingestion, models and checks."""
    report = run_nightly_load(
        args.source,
        _open_warehouse(spark, args),
        args.run_ts,
        sep=args.sep,
        payloads=_read_fx_payloads(spark, args) if args.payloads else None,
        checks=_load_checks(spark, args),
        models_dir=args.models,
        partition_fact=args.partition_fact,
    )
    return report.exit_code


def rates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the FX rate file in the source folder from the latest valid feed payload."""
    sep = landing.get_delimiter(landing.RATE_FILE, args.sep)
    landing.refresh_rate_file(_read_fx_payloads(spark, args), args.source, sep=sep)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest each CSV file in the source folder into a raw table of string columns."""
    landing.land_folder(_open_warehouse(spark, args), args.source, args.sep)


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the staging and core tables from the raw layer, then any SQL models."""
    warehouse = models.build(_open_warehouse(spark, args), args.partition_fact)
    if args.models:
        run_sql_models(warehouse, args.models)


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run checks on the warehouse tables, record the results and exit non-zero on critical failures."""
    return run_checks(
        _open_warehouse(spark, args), _load_checks(spark, args), args.run_ts
    ).exit_code


def changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Record which failing keys are new, resolved or persisting since this command last ran."""
    record_failure_changes(
        _open_warehouse(spark, args), _load_checks(spark, args), _get_run_date(args)
    )


def check_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run user-defined SQL checks from a config table and record the results. Failures do not block the load."""
    run_stored_checks(
        _open_warehouse(spark, args),
        _table(spark, args.configs, "check_configs"),
        args.run_ts,
    )


def suggest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print suggested checks based on the warehouse tables and the check history."""
    warehouse = _open_warehouse(spark, args)
    for suggestion in suggest_checks(
        warehouse,
        warehouse.read(HISTORY_TABLE),
        _load_checks(spark, args),
        _get_run_date(args),
    ).collect():
        warning = (
            f"  # rests on {suggestion.observations} observations only"
            if suggestion.thin_evidence
            else ""
        )
        print(f"- {suggestion.config}{warning}")


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the fact table into trusted and quarantined holdings."""
    warehouse = _open_warehouse(spark, args)
    quarantine_holdings(
        warehouse, warehouse.read(models.FCT_HOLDING), _get_run_date(args)
    )


def merge_clients(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert incoming client files into the client dimension."""
    upserts.upsert_clients(
        _open_warehouse(spark, args), _table(spark, args.files, "csv_files")
    )


def deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally load new files into the raw tables and all models, without a full rebuild."""
    increments.apply_deliveries(
        _open_warehouse(spark, args), _table(spark, args.files, "csv_files")
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge revised FX rates from the feed and restate the affected dates in the fact table."""
    warehouse = _open_warehouse(spark, args)
    warehouse.replace(
        "dq.last_restatement",
        restate_from_feed(warehouse, _read_fx_payloads(spark, args)),
    )


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Impute book values, segment clients, train any models with labels provided, and save the results."""
    warehouse = _open_warehouse(spark, args)
    holdings, prices, clients = map(
        warehouse.read, (models.STG_HOLDINGS, models.STG_PRICES, models.DIM_CLIENT)
    )
    warehouse.replace(
        "ml.book_value_estimates",
        imputation.impute_book_values(warehouse, holdings, prices),
    )
    warehouse.replace(
        "ml.segment_members",
        segments.segment_clients(warehouse, marts.CLIENT_AUM_MODEL.plan(warehouse)),
    )
    if args.manifest:
        slips.train_slip_model(
            warehouse, holdings, prices, _table(spark, args.manifest, "defect_manifest")
        )
    if args.reviews:
        reviews = _table(spark, args.reviews, "match_reviews")
        warehouse.replace(
            "ml.match_scores", matching.train_match_model(warehouse, reviews, clients)
        )


def score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score current holdings for quantity entry errors using the saved model, without retraining."""
    warehouse = _open_warehouse(spark, args)
    features = slips.build_slip_features(
        warehouse.read(models.STG_HOLDINGS), warehouse.read(models.STG_PRICES)
    )
    warehouse.replace(
        "ml.slip_scores",
        slips.score_slips(warehouse, features).select("holding_id", "score"),
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that have arrived since its last run."""
    run_available_now(
        STREAM_JOBS[args.job].writer(_open_warehouse(spark, args), args.arrivals)
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the asset, price and data quality reports to the marts layer."""
    marts.build_marts(_open_warehouse(spark, args), _get_run_date(args), args.only)


def corrupt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the raw CRM tables with injected defects, along with the defect manifest."""
    export_corrupted_crm(_open_warehouse(spark, args), args.out, seed=args.seed)


def drill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a corrupted copy of the warehouse and show which injected defects the checks detect."""
    run_drill(
        _open_warehouse(spark, args), args.out, _get_run_date(args), seed=args.seed
    ).show(truncate=False)


def delimiters(text: str) -> landing.Delimiters:
    """Parse a single delimiter such as ``;``, or per-file delimiters such as ``clients=; prices=\\t``."""
    entries = [entry.replace("\\t", "\t") for entry in text.split()]
    if not any("=" in entry[1:] for entry in entries):
        return text.replace("\\t", "\t")
    return dict(entry.split("=", 1) for entry in entries)


OPTIONS = {
    "sep": {
        "type": delimiters,
        "default": ",",
        "help": "the delimiter of all files, or 'clients=; prices=\\t'",
    },
    "source": {"metavar": "FOLDER", "help": "the CSV exports"},
    "warehouse": {"metavar": "FOLDER", "help": "the root of the warehouse"},
    "out": {"metavar": "FOLDER", "help": "where to write"},
    "payloads": {"metavar": "PARQUET", "help": "the stored answers of the rate feed"},
    "files": {"metavar": "PARQUET", "help": "the delivered CSV files, one per row"},
    "configs": {
        "metavar": "PARQUET",
        "help": "the stored check lists, one check per row",
    },
    "manifest": {"metavar": "PARQUET", "help": "testers' labels of broken records"},
    "reviews": {"metavar": "PARQUET", "help": "stewards' verdicts on pairs of clients"},
    "arrivals": {
        "metavar": "FOLDER",
        "help": "where the stream's Parquet files arrive",
    },
    "job": {"choices": list(STREAM_JOBS), "help": "the stream to run"},
    "checks": {
        "metavar": "YAML",
        "help": "a check list to use instead of the standard one",
    },
    "models": {
        "metavar": "FOLDER",
        "help": "further SQL models, under staging/, core/ and marts/",
    },
    "run-ts": {
        "metavar": "TIME",
        "type": datetime.fromisoformat,
        "help": "the run's ISO time (default: now, UTC)",
    },
    "partition-fact": {
        "action": "store_true",
        "help": "lay the fact table out by day, as restatements need",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "decides which records are corrupted",
    },
    "only": {
        "metavar": "MART",
        "nargs": "+",
        "default": (),
        "help": "build just these marts",
    },
}

# Maps each command to its (required, optional) options.
COMMANDS: dict[Command, tuple[list[str], list[str]]] = {
    run: (
        ["source", "warehouse"],
        ["sep", "payloads", "checks", "models", "run-ts", "partition-fact"],
    ),
    rates: (["source", "payloads"], ["sep"]),
    land: (["source", "warehouse"], ["sep"]),
    build: (["warehouse"], ["models", "partition-fact"]),
    check: (["warehouse"], ["checks", "run-ts"]),
    changes: (["warehouse"], ["checks", "run-ts"]),
    check_lists: (["warehouse", "configs"], ["run-ts"]),
    suggest: (["warehouse"], ["checks", "run-ts"]),
    quarantine: (["warehouse"], ["run-ts"]),
    merge_clients: (["warehouse", "files"], []),
    deliver: (["warehouse", "files"], []),
    restate: (["warehouse", "payloads"], []),
    train: (["warehouse"], ["manifest", "reviews"]),
    score: (["warehouse"], []),
    stream: (["job", "arrivals", "warehouse"], []),
    publish: (["warehouse"], ["only", "run-ts"]),
    corrupt: (["warehouse", "out"], ["seed"]),
    drill: (["warehouse", "out"], ["seed", "run-ts"]),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyward").setLevel(logging.INFO)
    try:
        spark = SparkSession.getActiveSession() or build_session(
            f"tallyward {args.command.__name__}"
        )
        return args.command(spark, args) or 0
    except Exception:
        # An uncaught exception exits with 1, which a scheduler could not distinguish from a critical check failure.
        log.exception("%s broke", args.command.__name__)
        return EXIT_JOB_FAILED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyward", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, (required, optional) in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required + optional:
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    return parser


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, catalog=True)


def _get_run_date(args: argparse.Namespace) -> date:
    return normalize_run_timestamp(args.run_ts).date()


def _table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _read_fx_payloads(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _table(spark, args.payloads, "fx_payloads")


def _load_checks(spark: SparkSession, args: argparse.Namespace) -> list[Check]:
    return (
        parse_checks(read_text(spark, args.checks))
        if args.checks
        else standard_checks()
    )
