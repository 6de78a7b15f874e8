"""Command-line interface to run built-in jobs, ingest and prepare tables, train models and score data."""

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fitloom import jobs
from fitloom.errors import InputError, require_choice
from fitloom.jobs.files import load_csv_folder
from fitloom.models.catalogue import LEARNERS
from fitloom.operators.ranking import with_row_key
from fitloom.operators.splitting import Holdout
from fitloom.plans.automl import automl
from fitloom.plans.experiment import Experiment
from fitloom.plans.preparation import PreparationStep, prepare_table
from fitloom.plans.scoring import score_with_saved_model
from fitloom.plans.tracking import record_result
from fitloom.session import build_session
from fitloom.sources.table_store import TableStore, ingest_folder
from fitloom.sources.text_files import read_delimited
from fitloom.sources.workspace import OUTPUT_SETTING, Workspace
from fitloom.stages import ROW_KEY
from fitloom.streaming.ingest import ingest_watched_folder


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in the job modules that take ``spark`` and ``data_dir`` and return a DataFrame."""
    jobs_by_name = {}
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            sig = inspect.signature(function)
            is_job = (
                list(sig.parameters)[:2] == ["spark", "data_dir"]
                and sig.return_annotation is DataFrame
            )
            if (
                is_job
                and not name.startswith("_")
                and function.__module__ == module.name != "fitloom.jobs.datasets"
            ):
                jobs_by_name[name] = function
    return jobs_by_name


def _parse_settings(pairs: Sequence[str]) -> dict:
    """Parse ``name=value`` pairs, decoding values as JSON and falling back to the raw string."""
    settings = {}
    for name, _, value in (pair.partition("=") for pair in pairs):
        try:
            settings[name] = json.loads(value)
        except json.JSONDecodeError:
            settings[name] = value
    return settings


def _read_input_table(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Read an ingested table, CSV files or a Parquet table, adding a row key if it is missing."""
    if options.table:
        return TableStore(Workspace(spark, options.input)).keyed_table(options.table)
    is_csv = options.input.rstrip("/").endswith(".csv")
    return with_row_key(
        (
            read_delimited(spark, options.input)
            if is_csv
            else spark.read.parquet(options.input)
        ),
        options.key,
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    jobs_by_name = discover_jobs()
    job = jobs_by_name[require_choice("job", options.job, jobs_by_name)]
    spark.conf.set(OUTPUT_SETTING, options.output)
    result = job(spark, options.input, **_parse_settings(options.set))
    return Workspace.fresh(spark, f"{options.job}_result").save(result, "result")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = ingest_folder(
        spark,
        options.input,
        options.output,
        options.encoding,
        options.separator,
        options.typed,
    )
    return store.table_sizes()


def _load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    workspace = Workspace(spark, options.output)
    records = load_csv_folder(
        spark,
        options.input,
        options.encoding,
        options.separator,
        options.schema,
        workspace,
    )
    return (
        records.groupBy("file_name")
        .count()
        .unionByName(workspace.load("rejected_files"), allowMissingColumns=True)
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    store = TableStore(Workspace(spark, options.output), options.typed)
    ingest_watched_folder(options.input, store, options.interval).awaitTermination()
    return store.table_sizes()


def _prepare(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    steps = [
        PreparationStep(kind, mode, _parse_settings(pairs))
        for kind, mode, *pairs in options.step
    ]
    df = _read_input_table(spark, options)
    workspace = Workspace(spark, options.output)
    return prepare_table(
        df, options.name, options.target, steps, workspace, options.key
    ).table


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    learner = LEARNERS[options.model](**_parse_settings(options.set))
    workspace = Workspace(spark, options.output)
    holdout = Holdout(
        options.train_share, options.seed, options.validation_share, options.key
    )
    df = _read_input_table(spark, options)
    experiment = Experiment.of(
        df, options.features, options.target, not options.regression, holdout
    )
    result = experiment.run(learner, workspace)
    record_result(result, learner, options.model, workspace)
    return result.metrics


def _automl(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    budget = {
        "max_models": options.max_models,
        "max_seconds": options.max_seconds,
        "stacked": options.stacked,
    }
    df = _read_input_table(spark, options)
    holdout = Holdout(seed=options.seed, key=options.key)
    return automl(
        df,
        options.target,
        Workspace(spark, options.output),
        seed=options.seed,
        holdout=holdout,
        **budget,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    predictions = score_with_saved_model(
        _read_input_table(spark, options), options.model, options.key
    )
    return Workspace(spark, options.output).save(predictions, "predictions")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("fitloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the ready-made jobs")

    def add_command(
        name: str,
        action: Callable,
        summary: str,
        input_help: str = "a Parquet or .csv table",
    ) -> Callable:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        subparser.add_argument("--input", required=True, help=input_help)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder for results; nothing in it is overwritten",
        )
        return subparser.add_argument

    add_run_arg = add_command(
        "run", _run, "run a ready-made job", "the folder that holds the tables"
    )
    add_run_arg("job")
    add_ingest_arg = add_command(
        "ingest",
        _ingest,
        "load CSV files and workbooks into tables",
        "the folder of uploaded files",
    )
    add_ingest_arg("--encoding", default="latin-1")
    add_ingest_arg("--separator", default=",")
    add_load_arg = add_command(
        "load",
        _load,
        "load CSV files of any size into one table",
        "a file, a folder or a pattern",
    )
    add_load_arg("--encoding", default="UTF-8")
    add_load_arg("--separator", default=",")
    add_load_arg(
        "--schema",
        help="such as 'id BIGINT, note STRING'; by default every column is kept as text",
    )
    add_watch_arg = add_command(
        "watch",
        _watch,
        "load each file once as it arrives; run it again to resume",
        "the watched folder",
    )
    add_watch_arg(
        "--interval",
        help="look again this often, such as '1 minute', instead of stopping when all is loaded",
    )
    for add_arg in (add_ingest_arg, add_watch_arg):
        add_arg(
            "--typed",
            action="store_true",
            help="type each table by its first file, and set aside what does not fit",
        )
    add_prepare_arg = add_command(
        "prepare",
        _prepare,
        "take a table through preparation steps; run it again to resume",
    )
    add_prepare_arg(
        "--step",
        nargs="+",
        action="append",
        required=True,
        metavar="KIND MODE [NAME=VALUE]",
    )
    add_prepare_arg(
        "--name", default="table", help="the name that the stages' names start from"
    )
    add_train_arg = add_command("train", _train, "fit, test and save a model")
    add_train_arg("--model", choices=LEARNERS, required=True)
    add_train_arg("--features", required=True, help="column names, separated by commas")
    add_train_arg(
        "--regression", action="store_true", help="predict a value instead of a class"
    )
    add_train_arg("--train-share", type=float, default=0.8)
    add_train_arg("--validation-share", type=float, default=0.0)
    add_automl_arg = add_command(
        "automl", _automl, "rank a budget of models on a raw table"
    )
    add_automl_arg("--max-models", type=int, default=10)
    add_automl_arg("--max-seconds", type=float)
    add_automl_arg(
        "--stacked",
        action="store_true",
        help="also rank a model that learns from all the others",
    )
    add_score_arg = add_command("score", _score, "score a table with a saved model")
    add_score_arg("--model", required=True, help="the folder of the saved model")
    for add_arg in (add_run_arg, add_train_arg):
        add_arg(
            "--set",
            nargs="+",
            default=[],
            metavar="NAME=VALUE",
            help="parameters of the job or model",
        )
    for add_arg in (add_train_arg, add_automl_arg):
        add_arg("--seed", type=int, default=42)
    for add_arg in (add_prepare_arg, add_train_arg, add_automl_arg):
        add_arg("--target", required=True)
    for add_arg in (add_prepare_arg, add_train_arg, add_automl_arg, add_score_arg):
        add_arg(
            "--key",
            default=ROW_KEY,
            help="the column that identifies a row; made up if absent",
        )
        add_arg("--table", help="read this table from the output folder of an ingest")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name:32}{job.__doc__.splitlines()[0]}")
        return 0
    try:
        options.action(build_session(), options).show(truncate=60)
    except InputError as error:
        print(f"fitloom: {error}", file=sys.stderr)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
