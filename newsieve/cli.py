"""Command-line interface: ``python -m newsieve JOB --input FOLDER [--output FOLDER] ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from newsieve.operators.csv_blocks import CsvLimits
from newsieve.operators.splits import FIXED_SIZES, SplitSizes
from newsieve.operators.training import Recipe
from newsieve.plans import (
    corpus,
    end_to_end,
    fitting,
    gradients,
    intake,
    run_reports,
    scoring,
    sequences,
    splits,
    training,
    words,
    workflows,
)
from newsieve.session import build_session
from newsieve.sources.store import get_latest_version_path, replace_table
from newsieve.streaming import feed, logs, uploads

JOB_MODULES = (
    intake,
    corpus,
    splits,
    words,
    sequences,
    training,
    fitting,
    gradients,
    scoring,
    end_to_end,
    workflows,
    run_reports,
    uploads,
    feed,
    logs,
)


def _sizes(text: str) -> SplitSizes:
    return FIXED_SIZES if text == "fixed" else SplitSizes(*map(int, text.split(",")))


# Maps each configurable job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "model_dir": (
        "--model",
        {"help": "folder of the saved model, if not the input folder"},
    ),
    "model_dirs": (
        "--models",
        {"nargs": 4, "help": "folders of the logistic, cnn, rnn and head"},
    ),
    "inbox": (
        "--inbox",
        {"help": "folder where files arrive (default: backfill from the input)"},
    ),
    "pieces_path": (
        "--pieces",
        {"help": "sub-word vocabulary: a .txt file or a model folder"},
    ),
    "vectors_dir": (
        "--vectors",
        {"help": "a table of encoder vectors (default: the input's)"},
    ),
    "sizes": (
        "--sizes",
        {"type": _sizes, "help": "TRAIN,DEV,TEST per class, or 'fixed'"},
    ),
    "until_epoch": ("--until-epoch", {"type": int, "help": "stop after this epoch"}),
    "run_ids": (
        "--runs",
        {"type": int, "nargs": "+", "help": "runs to publish (default: all)"},
    ),
    "decays": (
        "--decays",
        {"type": float, "nargs": "+", "help": "the weight decays to try"},
    ),
}
_HYPERPARAMETER_OPTIONS = {
    "epochs": int,
    "batch_size": int,
    "rate": float,
    "decay": float,
    "seed": int,
    "shard_rows": int,
    "min_shards": int,
    "block_momentum": float,
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job modules' public functions that take `spark` and `data_dir`, keyed by name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, deriving its options from the job's signature."""
    parser = argparse.ArgumentParser(
        prog="newsieve", description="News classification on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        command = subparsers.add_parser(name, help=doc.splitlines()[0], description=doc)
        command.add_argument(
            "--input", required=True, help="folder of the input tables"
        )
        command.add_argument(
            "--output",
            required="out_dir" in parameters,
            help="folder to write the results to",
        )
        for parameter, (flag, settings) in _OPTIONS.items():
            if parameter in parameters:
                required = parameters[parameter].default is inspect.Parameter.empty
                command.add_argument(
                    flag,
                    dest=parameter,
                    required=required,
                    default=argparse.SUPPRESS,
                    **settings,
                )
        if "limits" in parameters:
            for field, default in vars(CsvLimits()).items():
                flag = f"--{field.replace('_', '-')}"
                command.add_argument(
                    flag, type=int, default=default, help="default: %(default)s"
                )
        if "recipe" in parameters:
            for field, arg_type in _HYPERPARAMETER_OPTIONS.items():
                flag = f"--{field.replace('_', '-')}"
                default = getattr(Recipe, field)
                command.add_argument(
                    flag, type=arg_type, default=default, help="default: %(default)s"
                )
            command.add_argument(
                "--resumable", action="store_true", help="store every epoch"
            )
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the selected job and return its result.

    If ``--output`` is set and the job doesn't write its own output, save the result to a table
    named after the job.
    """
    job, arg_values = discover_jobs()[args.job], vars(args)
    parameters = inspect.signature(job).parameters
    options = {
        parameter: arg_values[parameter]
        for parameter in _OPTIONS
        if parameter in arg_values
    }
    if "recipe" in parameters:
        hyperparameters = {
            field: arg_values[field] for field in _HYPERPARAMETER_OPTIONS
        }
        options["recipe"] = Recipe(**hyperparameters, resumable=args.resumable)
    if "limits" in parameters:
        options["limits"] = CsvLimits(
            **{field: arg_values[field] for field in vars(CsvLimits())}
        )
    if "out_dir" in parameters:
        options["out_dir"] = args.output
    result = job(spark, get_latest_version_path(spark, args.input), **options)
    if args.output and "out_dir" not in parameters:
        return replace_table(result, f"{args.output}/{args.job}")
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("newsieve").setLevel(logging.INFO)
    run(build_session(), args).show(truncate=40)
