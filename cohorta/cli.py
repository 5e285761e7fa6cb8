"""Command-line interface to load profiles, train, score requests, export a run, or query a directory of tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohorta import schema
from cohorta.plans.database_load import load_profile_folder
from cohorta.plans.results import export_run
from cohorta.plans.scoring import run_scoring
from cohorta.plans.training import run_training
from cohorta.queries import (
    deliveries,
    exchange,
    features,
    integration,
    models,
    requests,
    segments,
    training,
)
from cohorta.session import build_session
from cohorta.sources.jdbc import DatabaseTable
from cohorta.sources.live import read_live_sources
from cohorta.sources.model_store import ModelStore
from cohorta.sources.streams import read_stream
from cohorta.streaming.requests import ReloadingScoringJob, RequestScoringJob


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of ``cohorta.queries``, keyed by name."""
    return {
        name: function
        for module in (
            integration,
            deliveries,
            exchange,
            features,
            training,
            models,
            segments,
            requests,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _list(_: argparse.Namespace) -> None:
    print(
        "\n".join(
            f"{name:26}{inspect.getdoc(query).splitlines()[0]}"
            for name, query in all_queries().items()
        )
    )


def _run(arguments: argparse.Namespace) -> None:
    query = all_queries()[arguments.query]
    cli_options = {"output_dir": arguments.output, "strict": arguments.strict}
    options = {name: value for name, value in cli_options.items() if value}
    if unsupported := options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{arguments.query} has no setting {', '.join(sorted(unsupported))}"
        )
    result_df = query(build_session(arguments.master), arguments.tables, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
    else:
        result_df.show(truncate=40)


def _profile_table(spark: SparkSession, arguments: argparse.Namespace) -> DatabaseTable:
    properties = (
        json.loads(arguments.jdbc_properties.read_text())
        if arguments.jdbc_properties
        else {}
    )
    return DatabaseTable(
        spark, arguments.profiles_url, arguments.profiles_table, properties=properties
    )


def _train(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    sources = read_live_sources(
        spark,
        arguments.usage_csv,
        _profile_table(spark, arguments),
        arguments.commercial_url,
    )
    run = run_training(sources, arguments.output, strict=arguments.strict)
    run.read("profile").show()
    print(f"The run is in {run.path}")
    if arguments.models:
        model = ModelStore(spark, arguments.models).put_into_service(
            run.models.newest()
        )
        print(f"Its model is in service as number {model.model_id}")


def _score(arguments: argparse.Namespace) -> None:
    spark = build_session(arguments.master)
    store = ModelStore(spark, arguments.models)
    if arguments.every:
        job = ReloadingScoringJob(spark, arguments.output, store)
    elif arguments.stream:
        job = RequestScoringJob(spark, arguments.output, store.newest())
    else:
        requests_df = spark.read.schema(schema.SCORING_REQUESTS).parquet(
            arguments.requests
        )
        run_scoring(requests_df, store.newest(), arguments.output)
        return
    job.start(
        read_stream(spark, arguments.requests, schema.SCORING_REQUESTS), arguments.every
    ).awaitTermination()


def _export(arguments: argparse.Namespace) -> None:
    export_run(build_session(arguments.master), arguments.runs, arguments.output)


def _load(arguments: argparse.Namespace) -> None:
    table = _profile_table(build_session(arguments.master), arguments)
    load_profile_folder(arguments.profiles_csv, table, arguments.output)


def _add_profile_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--profiles-url", required=True, help="the JDBC address of the profile database"
    )
    parser.add_argument("--profiles-table", required=True, help="the profile table")
    parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a JSON file of connection properties, such as the user",
    )


def _configure_run_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("query", choices=all_queries(), metavar="QUERY")
    parser.add_argument("--tables", required=True, help="the folder of input tables")
    parser.add_argument("--output", help="the folder for the job's own outputs")
    parser.add_argument(
        "--strict", action="store_true", help="stop at the first failed check"
    )
    parser.add_argument(
        "--save",
        help="a new folder for the result as Parquet, instead of showing its first rows",
    )
    parser.set_defaults(action=_run)


def _configure_train_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--usage-csv",
        required=True,
        help="the usage export: a CSV file or a folder of them",
    )
    _add_profile_table_args(parser)
    parser.add_argument(
        "--commercial-url",
        required=True,
        nargs="+",
        help="the endpoints of the commercial records",
    )
    parser.add_argument("--output", required=True, help="the folder of runs")
    parser.add_argument(
        "--models", help="a model store, to put the new model into service"
    )
    parser.add_argument(
        "--strict",
        action="store_true",
        help="stop at bad keys instead of setting their rows aside",
    )
    parser.set_defaults(action=_train)


def _configure_score_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--requests", required=True, help="the folder of requests, as Parquet"
    )
    parser.add_argument("--models", required=True, help="the model store")
    parser.add_argument(
        "--output", required=True, help="the folder for scored and refused requests"
    )
    parser.add_argument(
        "--stream",
        action="store_true",
        help="score only what has arrived since the last such call",
    )
    parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help="answer every '1 minute' or so, taking up new models",
    )
    parser.set_defaults(action=_score)


def _configure_export_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--runs", required=True, help="the folder of runs, which is only read"
    )
    parser.add_argument("--output", required=True, help="the folder for the export")
    parser.set_defaults(action=_export)


def _configure_load_parser(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--profiles-csv",
        required=True,
        help="a folder of files named as 20250303T120000_17.csv is",
    )
    _add_profile_table_args(parser)
    parser.add_argument(
        "--output", required=True, help="the folder for the list of refused files"
    )
    parser.set_defaults(action=_load)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cohorta", description="Customer segmentation on Apache Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives it"
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(action=_list)
    _configure_run_parser(
        subparsers.add_parser("run", help="run a query on a folder of Parquet tables")
    )
    _configure_train_parser(
        subparsers.add_parser(
            "train", help="train from a CSV export, a database table and HTTP endpoints"
        )
    )
    _configure_score_parser(
        subparsers.add_parser(
            "score", help="assign requests to the segments of the newest model"
        )
    )
    _configure_export_parser(
        subparsers.add_parser(
            "export", help="export the latest training run as JSON records"
        )
    )
    _configure_load_parser(
        subparsers.add_parser(
            "load", help="load profile CSV files into a database table"
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cohorta").setLevel(logging.INFO)
    arguments.action(arguments)
