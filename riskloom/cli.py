"""Command-line interface: `python -m riskloom COMMAND`."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from inspect import signature

from pyspark.sql import SparkSession

from riskloom.features.vocabularies import ENCODINGS
from riskloom.models.boosting import BoostingSettings
from riskloom.operators.encoding import EncodingOptions
from riskloom.operators.folds import NUM_FOLDS
from riskloom.plans.blending import BLEND_WEIGHTS, write_blend
from riskloom.plans.catalog import discover_jobs
from riskloom.plans.runs import run_default_risk, score_applicants, train_model
from riskloom.session import build_session
from riskloom.sources.predictions import read_prediction_files
from riskloom.storage import write_table


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    if options.command == "list":
        for name, job in sorted(discover_jobs().items()):
            print(f"{name}: {job.__doc__.splitlines()[0]}")
    else:
        options.action(build_session(), options)


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> None:
    run_default_risk(
        spark,
        options.input,
        options.output,
        options.folds,
        options.stratified,
        options.debug,
        _build_settings(options),
        dict(options.encoding),
        options.source_rows,
        options.vocabulary,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    train_model(
        spark, options.input, options.model, _build_settings(options), options.trees
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    score_applicants(spark, options.input, options.model, options.output)


def _blend(spark: SparkSession, options: argparse.Namespace) -> None:
    if len(options.weights) != len(options.files):
        raise SystemExit(f"{len(options.files)} files need as many --weights")
    paths = {f"m{n}": path for n, path in enumerate(options.files, start=1)}
    total = sum(options.weights) if options.normalize else 1.0
    weights = {model: weight / total for model, weight in zip(paths, options.weights)}
    write_blend(read_prediction_files(spark, paths), weights, options.output)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.name]
    available_kwargs = {
        "output_dir": options.output,
        "settings": _build_settings(options),
    }
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in signature(job).parameters
    }
    result_df = job(spark, options.input, **job_kwargs)
    write_table(result_df, f"{options.output}/results/{options.name}").show(truncate=40)


def _build_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{f.name: getattr(options, f.name) for f in fields(BoostingSettings)}
    )


def _parse_encoding(text: str) -> tuple[str, EncodingOptions]:
    stage, _, raw_options = text.partition("=")
    enabled = set(raw_options.split(",")) - {""}
    supported = [field.name for field in fields(EncodingOptions)]
    if stage not in ENCODINGS or not enabled <= set(supported):
        raise argparse.ArgumentTypeError(
            f"stages are {list(ENCODINGS)} and options {supported}"
        )
    return stage, EncodingOptions(**{option: option in enabled for option in supported})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Loan-default risk scoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    dir_help = {
        "input": "folder of the source tables, as CSV or Parquet",
        "output": "folder for the results",
        "model": "folder of the saved model",
    }

    def add_command(
        name: str, summary: str, action: object, *required_dirs: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for dir_arg in required_dirs:
            subparser.add_argument(
                f"--{dir_arg}", required=True, help=dir_help[dir_arg]
            )
        return subparser

    run = add_command(
        "run",
        "build features, cross-validate and score",
        _run_pipeline,
        "input",
        "output",
    )
    run.add_argument("--folds", type=int, default=NUM_FOLDS)
    run.add_argument(
        "--stratified", action="store_true", help="keep the label mix in each fold"
    )
    run.add_argument(
        "--debug", action="store_true", help="cut the sources short; no submission"
    )
    run.add_argument(
        "--source-rows", type=int, help="read only so many rows of each source"
    )
    run.add_argument(
        "--vocabulary", help="a table saved by the category_vocabulary job"
    )
    run.add_argument(
        "--encoding",
        type=_parse_encoding,
        action="append",
        default=[],
        metavar="STAGE=OPTIONS",
        help="a stage's indicators, as in bureau=null_level,drop_first",
    )

    train = add_command("train", "fit and save one model", _train, "input", "model")
    train.add_argument(
        "--trees", type=int, help="skip cross-validation and fit so many"
    )

    add_command(
        "score",
        "score new applicants with a saved model",
        _score,
        "input",
        "model",
        "output",
    )

    blend = add_command("blend", "blend prediction files", _blend, "output")
    blend.add_argument(
        "files", nargs="+", help="CSV files with SK_ID_CURR and one score column"
    )
    blend.add_argument(
        "--weights", nargs="+", type=float, default=list(BLEND_WEIGHTS.values())
    )
    blend.add_argument(
        "--normalize", action="store_true", help="scale the weights to add up to 1"
    )

    job = add_command(
        "job",
        "run one ready-made job and store its result",
        _run_job,
        "input",
        "output",
    )
    job.add_argument("name", choices=sorted(discover_jobs()), metavar="name")

    for training_parser in (run, train, job):
        for field in fields(BoostingSettings):
            flag = f"--{field.name.replace('_', '-')}"
            training_parser.add_argument(flag, type=field.type, default=field.default)

    add_command("list", "list the ready-made jobs", None)
    return parser
