"""Command-line interface: ``python -m shelfcast <command>``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from shelfcast.plans import updates
from shelfcast.plans.exploration import exploratory_analysis_run
from shelfcast.plans.features import read_panel_features
from shelfcast.plans.models import model_experiment_run, train_grid_models
from shelfcast.plans.runs import (
    forecast_and_order_run,
    run_inference,
    run_inference_on_files,
)
from shelfcast.session import build_session
from shelfcast.settings import (
    COMPACT,
    DEFAULTS,
    FOUR_LAGS,
    BoostingSettings,
    DateRange,
    RunSettings,
)
from shelfcast.sources.sinks import write_parquet

STREAMS = {
    "demand": updates.stream_weekly_demand,
    "quality": updates.stream_sales_quality,
    "deliveries": updates.stream_csv_sales_load,
    "accuracy": updates.stream_estimate_accuracy,
    "orders": updates.stream_order_plan,
}
STREAMS_OVER_HISTORY = {
    "baselines": updates.stream_next_week_baselines,
    "alerts": updates.stream_outlier_alerts,
}
_SOURCE_FOLDER_ARG = {"sources": "folder of tables or CSV files"}
_COMMAND_INPUTS = {
    "infer-files": dict.fromkeys(
        ["sales", "products", "stock"], "CSV file or folder of CSV files"
    ),
    "features": {"panel": "Parquet table of a weekly panel"},
}
_FEATURE_STYLES = {
    feature_set.style: feature_set for feature_set in (FOUR_LAGS, COMPACT)
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        "shelfcast", description="Forecast demand and plan orders."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, handler, arg_builders in (
        ("explore", _run_explore, [_add_output_arg]),
        (
            "backtest",
            _run_backtest,
            [_add_output_arg, _add_history_args, _add_folds_arg, _add_boosting_args],
        ),
        (
            "plan",
            _run_plan,
            [_add_output_arg, _add_history_args, _add_folds_arg, _add_boosting_args],
        ),
        ("train-grid", _run_train_grid, [_add_models_arg, _add_boosting_args]),
        ("infer", _run_infer, [_add_models_arg, _add_output_arg, _add_history_args]),
        ("infer-files", _run_infer_files, [_add_models_arg, _add_output_arg]),
        ("features", _run_features, [_add_output_arg, _add_style_arg]),
        (
            "catch-up",
            _run_incremental_update,
            [_add_stream_arg, _add_output_arg, _add_history_args],
        ),
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for flag, help_text in _COMMAND_INPUTS.get(name, _SOURCE_FOLDER_ARG).items():
            command.add_argument(f"--{flag}", required=True, help=help_text)
        command.add_argument(
            "--master", help="Spark master; leave out under spark-submit"
        )
        for add_args in arg_builders:
            add_args(command)
        command.set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    options.run(build_session(options.master), options)


def _run_explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write every profile and summary of the sources."""
    exploratory_analysis_run(spark, options.sources, options.output)


def _run_backtest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compare the candidate models with the baselines."""
    model_experiment_run(
        spark, options.sources, options.output, _build_run_settings(options)
    )


def _run_plan(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backtest, train, forecast next week and write the orders."""
    forecast_and_order_run(
        spark, options.sources, options.output, _build_run_settings(options)
    )


def _run_train_grid(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fit and save models that need nothing but sales."""
    train_grid_models(
        spark,
        options.sources,
        options.models,
        boosting=_build_boosting_settings(options),
    )


def _run_infer(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast next week and write the orders with saved models."""
    run_inference(
        spark,
        options.sources,
        options.models,
        options.output,
        _build_history_range(options),
    )


def _run_infer_files(spark: SparkSession, options: argparse.Namespace) -> None:
    """Forecast and order with saved grid models, from three CSV sources of any name."""
    source_paths = (options.sales, options.products, options.stock)
    run_inference_on_files(spark, *source_paths, options.models, options.output)


def _run_features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a stored weekly panel with its model features."""
    features_df = read_panel_features(
        spark, options.panel, _FEATURE_STYLES[options.style]
    )
    write_parquet(features_df, f"{options.output}/features")


def _run_incremental_update(spark: SparkSession, options: argparse.Namespace) -> None:
    """Update a stored table with the files that have arrived since the last run."""
    folders = (options.sources, options.output)
    if options.stream in STREAMS:
        STREAMS[options.stream](spark, *folders)
    else:
        STREAMS_OVER_HISTORY[options.stream](
            spark, *folders, _build_history_range(options)
        )


def _add_output_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument("--output", required=True, help="folder for the results")


def _add_models_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument("--models", required=True, help="folder of the model set")


def _add_style_arg(command: argparse.ArgumentParser) -> None:
    help_text = (
        "full for a panel by week, compact for one by week label (default %(default)s)"
    )
    command.add_argument(
        "--style", choices=list(_FEATURE_STYLES), default="full", help=help_text
    )


def _add_stream_arg(command: argparse.ArgumentParser) -> None:
    command.add_argument("stream", choices=[*STREAMS, *STREAMS_OVER_HISTORY])


def _add_history_args(command: argparse.ArgumentParser) -> None:
    for name, label in (("start", "first"), ("end", "last")):
        default = getattr(DEFAULTS.history, name)
        help_text = f"{label} day of the history (default {default})"
        command.add_argument(
            f"--{name}", type=date.fromisoformat, default=default, help=help_text
        )


def _add_folds_arg(command: argparse.ArgumentParser) -> None:
    help_text = "validation weeks (default %(default)s)"
    command.add_argument("--folds", type=int, default=DEFAULTS.folds, help=help_text)


def _add_boosting_args(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("boosting")
    for field in fields(BoostingSettings):
        flag = f"--{field.name.replace('_', '-')}"
        default = field.default
        group.add_argument(
            flag, type=type(default), default=default, help=f"default {default}"
        )


def _build_history_range(options: argparse.Namespace) -> DateRange:
    return DateRange(options.start, options.end)


def _build_boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        *(getattr(options, field.name) for field in fields(BoostingSettings))
    )


def _build_run_settings(options: argparse.Namespace) -> RunSettings:
    return RunSettings(
        _build_history_range(options),
        options.folds,
        boosting=_build_boosting_settings(options),
    )
