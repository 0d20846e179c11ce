"""Command-line interface: ``python -m airlag <command> ...``, or ``spark-submit`` with the same arguments."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from airlag.errors import InputError
from airlag.learning.classifiers import CLASSIFIERS, Logistic
from airlag.learning.model import DelayModel
from airlag.plans import loading
from airlag.plans.route_refresh import RouteTable
from airlag.plans.study import run_study
from airlag.plans.training import publish_model
from airlag.queries import (
    clusters,
    delays,
    disruptions,
    features,
    flights,
    models,
    quality,
    upkeep,
)
from airlag.session import build_session
from airlag.sources.csv_files import MISSING_VALUES, Dialect
from airlag.sources.outputs import OutputFolder
from airlag.sources.tables import read_parquet, read_tables
from airlag.streaming.criticality import start_airport_ranking
from airlag.streaming.daily import start_daily_delays
from airlag.streaming.ingest import start_ingest
from airlag.streaming.job import Pace
from airlag.streaming.scoring import start_scoring

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        quality,
        flights,
        delays,
        disruptions,
        features,
        models,
        clusters,
        upkeep,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

Arguments = argparse.Namespace


def _study(args: Arguments, output: OutputFolder) -> None:
    """Run the whole study on airlines.csv, airports.csv and flights.csv."""
    dialect = Dialect(tuple(args.missing_values), args.line_breaks)
    summary_df = run_study(args.input, output, args.max_rows, args.save_models, dialect)
    summary_df.show(vertical=True, truncate=False)


def _query(args: Arguments, output: OutputFolder) -> None:
    """Run one ready-made query on a folder of Parquet tables and write its result."""
    query = QUERIES[args.name]
    writes_files = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        output.spark,
        args.input,
        **({"output_dir": output.root} if writes_files else {}),
    )
    output.write_table(f"results/{args.name}", result_df).show(truncate=False)


def _load_flights(args: Arguments, output: OutputFolder) -> None:
    """Load raw flight CSV files into a typed table, setting unreadable lines aside."""
    _show_verdict_counts(loading.load_flights(args.input, output))


def _load_lookups(args: Arguments, output: OutputFolder) -> None:
    """Load a folder's airlines.csv and airports.csv into typed tables."""
    for table in loading.load_lookup_tables(args.input, output):
        _show_verdict_counts(table)


def _train(args: Arguments, output: OutputFolder) -> None:
    """Fit one classifier on a Parquet table of flights and save it."""
    print(
        publish_model(
            read_parquet(output.spark, args.input), output, CLASSIFIERS[args.classifier]
        ).root
    )


def _score(args: Arguments, output: OutputFolder) -> None:
    """Score a Parquet table of planned flights with a saved model."""
    model = DelayModel.load(OutputFolder(output.spark, args.model))
    output.write_table(
        "scored_flights", model.score_planned(read_parquet(output.spark, args.input))
    )


def _refresh_routes(args: Arguments, output: OutputFolder) -> None:
    """Merge a Parquet delivery of flights into the stored route table."""
    was_merged = RouteTable(output).apply(
        args.delivery or args.input, read_parquet(output.spark, args.input)
    )
    print(
        "Merged." if was_merged else "This delivery was merged before; nothing changed."
    )


def _stream_ingest(args: Arguments, output: OutputFolder) -> None:
    """Load, enrich and label flight CSV files as they arrive."""
    airlines_df, airports_df = read_tables(
        output.spark, args.lookups, "airlines", "airports"
    )
    start_ingest(
        args.input, airlines_df, airports_df, output, _build_pace(args)
    ).result()


def _stream_ranking(args: Arguments, output: OutputFolder) -> None:
    """Keep the airport criticality ranking current as Parquet files of flights arrive."""
    start_airport_ranking(args.input, output, _build_pace(args)).result()


def _stream_daily(args: Arguments, output: OutputFolder) -> None:
    """Keep daily counts per origin current as Parquet files of flights arrive."""
    start_daily_delays(args.input, output, _build_pace(args)).result()


def _stream_scores(args: Arguments, output: OutputFolder) -> None:
    """Score Parquet files of planned flights as they arrive."""
    start_scoring(
        args.input, OutputFolder(output.spark, args.model), output, _build_pace(args)
    ).result()


def _build_pace(args: Arguments) -> Pace:
    return Pace(args.files_per_batch, args.interval, args.bytes_per_batch)


def _show_verdict_counts(table: loading.LoadedTable) -> None:
    table.lines.groupBy("verdict").count().show()


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument("--input", required=True, help="file or folder to read")
    io_parser.add_argument("--output", required=True, help="folder for the results")
    trigger_parser = argparse.ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--bytes-per-batch", type=int, default=Pace.bytes_per_batch
    )
    trigger_parser.add_argument(
        "--files-per-batch",
        type=int,
        help="bound batches by files rather than by bytes",
    )
    trigger_parser.add_argument(
        "--interval",
        help='keep running and look for files this often, such as "5 minutes"',
    )
    model_parser = argparse.ArgumentParser(add_help=False)
    model_parser.add_argument("--model", required=True, help="folder of a saved model")

    parser = argparse.ArgumentParser(
        prog="airlag", description="Flight delay analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=[io_parser, *parents], help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    study = add_command("study", _study)
    study.add_argument(
        "--max-rows",
        type=int,
        default=0,
        help="use only the first flights; 0 means all",
    )
    study.add_argument(
        "--no-save",
        dest="save_models",
        action="store_false",
        help="do not save the models",
    )
    study.add_argument(
        "--missing-values",
        nargs="+",
        default=MISSING_VALUES,
        help="fields that read as null",
    )
    study.add_argument(
        "--line-breaks", action="store_true", help="quoted text may hold line breaks"
    )
    add_command("query", _query).add_argument(
        "name", choices=QUERIES, metavar="name", help="one of %(choices)s"
    )
    add_command("load-flights", _load_flights)
    add_command("load-lookups", _load_lookups)
    add_command("train", _train).add_argument(
        "--classifier", choices=CLASSIFIERS, default=Logistic.name
    )
    add_command("score", _score, model_parser)
    refresh = add_command("refresh-routes", _refresh_routes)
    refresh.add_argument(
        "--delivery", help="a name that identifies the delivery; by default its path"
    )
    ingest = add_command("stream-ingest", _stream_ingest, trigger_parser)
    ingest.add_argument(
        "--lookups",
        required=True,
        help="folder with airlines.parquet and airports.parquet",
    )
    add_command("stream-ranking", _stream_ranking, trigger_parser)
    add_command("stream-daily", _stream_daily, trigger_parser)
    add_command("stream-scores", _stream_scores, trigger_parser, model_parser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. On invalid input, exit with an error message instead of a stack trace."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("airlag").setLevel(logging.INFO)
    try:
        args.run(args, OutputFolder(spark or build_session(), args.output))
    except InputError as error:
        raise SystemExit(f"airlag: {error}") from error
