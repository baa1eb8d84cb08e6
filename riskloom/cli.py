"""Command-line interface with one subcommand per job and options generated from the job's signature."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from riskloom.catalog import discover_queries
from riskloom.models.settings import TrainingSettings
from riskloom.plans import (
    batch_scoring,
    exploration,
    feature_tables,
    gradual_rollout,
    ingestion,
    labelling,
    model_checks,
    request_intake,
    retraining,
    training,
    velocity_refresh,
)
from riskloom.session import build_session
from riskloom.sources.sinks import replace_table
from riskloom.sources.tables import MissingColumnsError
from riskloom.streaming import (
    deliveries,
    live_history,
    performance,
    requests,
    scoring,
    totals,
    travel,
    velocity,
)
from riskloom.streaming.runner import Pacing

PREVIEW_ROWS = 25


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame:
    """Run a named query on a directory of input tables, optionally writing the result to an output directory."""
    result_df = discover_queries()[name](spark, data)
    return replace_table(result_df, f"{output}/{name}") if output else result_df


COMMANDS: dict[str, Callable] = {
    "query": run_query,
    "ingest": ingestion.load_transactions,
    "store-labelled": labelling.store_transactions,
    "merge-verdicts": labelling.merge_verdicts,
    "load-requests": request_intake.load_requests,
    "load-batches": request_intake.load_batches,
    "explore": exploration.explore,
    "chart-data": exploration.write_chart_data,
    "undersample": exploration.undersample,
    "features": feature_tables.write_feature_table,
    "flags": feature_tables.write_flag_table,
    "flag-training-set": feature_tables.write_flag_training_set,
    "training-set": feature_tables.write_training_set,
    "feature-store": feature_tables.write_feature_store,
    "standardize": feature_tables.standardize_inputs,
    "refresh-velocity": velocity_refresh.refresh_velocity,
    "train": training.train_for_production,
    "train-quick": training.train_model,
    "train-on-features": training.train_on_features,
    "train-member": training.train_member,
    "learning-curve": training.train_with_patience,
    "network-curve": training.train_network_with_patience,
    "select-features": training.select_features,
    "retrain": retraining.retrain,
    "roll-out": gradual_rollout.roll_out,
    "score-batches": batch_scoring.score_batches,
    "rescore": batch_scoring.rescore_history,
    "check-performance": model_checks.check_performance,
    "check-drift": model_checks.check_feature_drift,
    "publish-history": live_history.publish_history,
    "publish-profiles": requests.publish_profiles,
    "publish-baseline": requests.publish_amount_baseline,
    "stream-score": scoring.score_stream,
    "stream-dedupe": requests.drop_retries,
    "stream-enrich": requests.enrich_requests,
    "stream-drift": requests.watch_amounts,
    "stream-velocity": velocity.stream_velocity,
    "stream-travel": travel.watch_travel,
    "stream-fraud-rate": totals.track_fraud_rate,
    "stream-hours": totals.close_hours,
    "stream-profiles": totals.maintain_profiles,
    "stream-log": deliveries.store_prediction_log,
    "stream-performance": performance.track_performance,
}


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp as a naive UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def training_settings(text: str) -> TrainingSettings:
    return TrainingSettings(**json.loads(text))


_CONVERTERS = {"str": str, "int": int, "float": float, "datetime": utc_time}


def build_parser(
    jobs: Mapping[str, Callable] = COMMANDS,
    program: str = "riskloom",
    description: str = "Card-fraud risk analytics on Apache Spark.",
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    run_command(COMMANDS, build_parser().parse_args(argv))


def run_command(jobs: Mapping[str, Callable], args: argparse.Namespace) -> None:
    options = dict(vars(args))
    job = jobs[options.pop("command")]
    if "interval" in options:
        options["pacing"] = Pacing(
            options.pop("files_per_batch"), options.pop("interval")
        )
    try:
        result = job(build_session(), **options)
    except MissingColumnsError as error:
        raise SystemExit(f"riskloom: {error}") from error
    for item in result if isinstance(result, tuple) else [result]:
        if isinstance(item, DataFrame):
            item.show(PREVIEW_ROWS)
        elif item is not None:
            print(item)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation == "Pacing":
        parser.add_argument(
            "--files-per-batch",
            type=int,
            help="the most input files in one micro-batch",
        )
        parser.add_argument(
            "--interval",
            help='keep running, with a micro-batch this often, such as "1 minute"',
        )
    elif parameter.annotation == "TrainingSettings":
        help_text = """training settings to change, such as '{"max_depth": 6}'"""
        parser.add_argument(
            "--settings",
            type=training_settings,
            default=parameter.default,
            help=help_text,
        )
    elif parameter.name == "name":
        parser.add_argument(
            "name",
            choices=sorted(discover_queries()),
            metavar="NAME",
            help="one of: %(choices)s",
        )
    else:
        required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=_CONVERTERS[parameter.annotation.removesuffix(" | None")],
            required=required,
            default=None if required else parameter.default,
            help=None if required else "default: %(default)s",
        )
