"""Command line for the disaster recovery cost jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stormledger import catalog
from stormledger.plans.exploration.report import explore
from stormledger.plans.facts import csv_jobs
from stormledger.plans.ingestion.download import (
    SERVICE_URL,
    download_model_data,
    download_sources,
    plan_pulls,
)
from stormledger.plans.modelling.training import train_on_fact_table
from stormledger.schemas import SOURCE_NAMES
from stormledger.session import build_session
from stormledger.sources.live_feed import FeedClient
from stormledger.workspace import store


def _source_paths(args: argparse.Namespace) -> dict[str, str | None]:
    return {name: getattr(args, name) for name in SOURCE_NAMES}


def _create_client(args: argparse.Namespace) -> FeedClient:
    return FeedClient(
        connections=args.connections, requests_per_second=args.requests_per_second
    )


def _model_data_path(args: argparse.Namespace) -> str:
    return args.output or f"{args.output_dir}/model_data.csv"


def _download(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    report = download_sources(
        spark, args.service_url, args.output_dir, _create_client(args)
    )
    if failed := report.filter("failed_pulls > 0").select("source_name").collect():
        raise SystemExit(
            f"Could not download: {', '.join(row.source_name for row in failed)}"
        )
    return report


def _import_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    paths = csv_jobs.locate_sources(spark, args.input_dir, _source_paths(args))
    return csv_jobs.import_csv_sources(spark, paths, args.data_dir)


def _model_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    output_path = _model_data_path(args)
    return csv_jobs.write_model_data(
        spark, output_path, args.input_dir, **_source_paths(args)
    )


def _download_model_data(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    pulls = plan_pulls(spark, args.service_url)
    return download_model_data(
        pulls, args.download_dir, _model_data_path(args), _create_client(args)
    )


def _explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return explore(csv_jobs.read_stored_facts(spark, args.facts), args.output_dir)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return train_on_fact_table(spark, args.facts, args.output_dir)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = catalog.queries()[args.query]
    if catalog.has_parameter(query, "interval"):
        if args.interval and not args.output_dir:
            raise SystemExit("A stream that keeps running needs --output-dir")
        return query(
            spark, args.data_dir, output_dir=args.output_dir, interval=args.interval
        )
    if args.interval:
        raise SystemExit(
            f"--interval is for streams, and {args.query} is a batch query"
        )
    if catalog.has_parameter(query, "output_dir"):
        return query(spark, args.data_dir, output_dir=args.output_dir)
    result = query(spark, args.data_dir)
    return (
        store(result, f"{args.output_dir}/{args.query}") if args.output_dir else result
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stormledger", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log warnings only")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="name and describe the queries")

    csv_options = argparse.ArgumentParser(add_help=False)
    csv_options.add_argument(
        "--input-dir", help="holds <source>.csv; wins over the three paths"
    )
    for name in SOURCE_NAMES:
        csv_options.add_argument(
            f"--{name.replace('_', '-')}", help="CSV file or folder"
        )

    service_options = argparse.ArgumentParser(add_help=False)
    service_options.add_argument(
        "--service-url", default=SERVICE_URL, help="default: %(default)s"
    )
    service_options.add_argument(
        "--connections", type=int, default=FeedClient.connections
    )
    service_options.add_argument(
        "--requests-per-second", type=float, default=FeedClient.requests_per_second
    )

    output_options = argparse.ArgumentParser(add_help=False)
    output_group = output_options.add_mutually_exclusive_group(required=True)
    output_group.add_argument("--output", help="the CSV folder to write")
    output_group.add_argument(
        "--output-dir", help="write model_data.csv in this folder"
    )

    fact_options = argparse.ArgumentParser(add_help=False)
    fact_options.add_argument(
        "--facts", required=True, help="fact_table or fact_table.csv folder"
    )
    fact_options.add_argument("--output-dir", required=True)

    command = commands.add_parser(
        "download",
        parents=[service_options],
        help="land the sources from the live service as CSV",
    )
    command.add_argument("--output-dir", required=True)
    command.set_defaults(job=_download)

    command = commands.add_parser(
        "import-csv",
        parents=[csv_options],
        help="store CSV sources as the tables to query",
    )
    command.add_argument("--data-dir", required=True)
    command.set_defaults(job=_import_csv)

    command = commands.add_parser(
        "model-data",
        parents=[csv_options, output_options],
        help="build the model table from CSV",
    )
    command.set_defaults(job=_model_data)

    command = commands.add_parser(
        "download-model-data",
        parents=[service_options, output_options],
        help="download, then model-data",
    )
    command.add_argument("--download-dir", required=True)
    command.set_defaults(job=_download_model_data)

    command = commands.add_parser(
        "explore",
        parents=[fact_options],
        help="write the chart tables of a stored fact table",
    )
    command.set_defaults(job=_explore)

    command = commands.add_parser(
        "train",
        parents=[fact_options],
        help="fit and compare the models on a stored fact table",
    )
    command.set_defaults(job=_train)

    command = commands.add_parser("run", help="run a query over the stored tables")
    command.add_argument("query", choices=catalog.queries(), metavar="query")
    command.add_argument("--data-dir", required=True)
    command.add_argument(
        "--output-dir", help="where to keep the output; else it is only shown"
    )
    command.add_argument(
        "--interval", help='keep a stream running, for example "1 minute"'
    )
    command.set_defaults(job=_run_query)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and show the first rows of its result."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in catalog.queries().items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stormledger").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    spark = SparkSession.getActiveSession() or build_session(
        f"stormledger {args.command}"
    )
    args.job(spark, args).show(truncate=40)
