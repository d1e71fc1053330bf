"""Run the pipelines and queries from a shell or from ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from curbgrid.plans import declared, exploration, medallion, tuned
from curbgrid.queries import discover_queries
from curbgrid.runtime import session_builder
from curbgrid.sources.warehouse import (
    DATABASE_SETTING,
    DEFAULT_DATABASE,
    ROOT_SETTING,
    Warehouse,
)

PIPELINES = {
    "medallion": medallion,
    "declared": declared,
    "explore": exploration,
    "tuned": tuned,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.action(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="curbgrid", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries.").set_defaults(
        action=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="Run one query on a folder of input tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument("data_dir", help="folder that holds the input tables")
    query_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, print a few rows",
    )
    _add_warehouse_options(query_parser, required=False)
    query_parser.set_defaults(action=_run_query)

    for name, module in PIPELINES.items():
        pipeline_parser = subparsers.add_parser(name, help=_docstring_summary(module))
        zones_help = (
            "a table of features"
            if module is tuned
            else "GeoJSON files, or a .parquet table of them"
        )
        pipeline_parser.add_argument("--zones", required=True, help=zones_help)
        pipeline_parser.add_argument("--trips", required=True, help="the raw trips")
        pipeline_parser.add_argument(
            "--source",
            default="parquet",
            help="their format: parquet, orc, csv or json",
        )
        pipeline_parser.add_argument(
            "--level", type=int, help="the level of the grid cells"
        )
        _add_warehouse_options(pipeline_parser, required=True)
        pipeline_parser.set_defaults(action=_run_pipeline)
    return parser


def _add_warehouse_options(parser: argparse.ArgumentParser, required: bool) -> None:
    parser.add_argument(
        "--root", required=required, help="folder that keeps tables between runs"
    )
    parser.add_argument(
        "--database", default=DEFAULT_DATABASE, help="their database; created if absent"
    )


def _docstring_summary(obj: object) -> str:
    return obj.__doc__.partition("\n")[0]


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:30}{_docstring_summary(query)}")


def _run_query(options: argparse.Namespace) -> None:
    spark = session_builder().getOrCreate()
    if options.root:
        spark.conf.set(ROOT_SETTING, options.root)
        spark.conf.set(DATABASE_SETTING, options.database)
    result = discover_queries()[options.name](spark, options.data_dir)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


def _run_pipeline(options: argparse.Namespace) -> None:
    warehouse = Warehouse.open(
        session_builder().getOrCreate(), options.database, options.root
    )
    run_kwargs = {"source": options.source} | (
        {} if options.level is None else {"level": options.level}
    )
    result = PIPELINES[options.command].run(
        warehouse, options.zones, options.trips, **run_kwargs
    )
    if isinstance(result, exploration.Exploration):
        result.zone_measures.drop("geometry").show(truncate=40)
        result.level_metrics.show()
        result = result.gold
    print(f"{result.count()} gold rows in {warehouse.root}")
