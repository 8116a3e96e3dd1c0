"""The command line. A scheduler calls one command per job and reads its exit status."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from careledger import registry
from careledger.changes.diff import compare_snapshots
from careledger.defaults import AVERAGE_VALUE_SINCE
from careledger.models.marts import MARTS
from careledger.models.raw import RAW_TABLES
from careledger.operators.conform import MissingColumnsError
from careledger.plans import build, extract, reporting, retention, sync
from careledger.plans.source_hashing import HashingDialect, HashingSource
from careledger.reports.dashboard import REPORTING_LAG
from careledger.session import build_session
from careledger.sources.base import Source, SourceUnavailableError
from careledger.sources.jdbc import Database, JdbcSource
from careledger.sources.parquet import ParquetSource
from careledger.sources.schemas import PRIMARY_KEYS
from careledger.storage.warehouse import PRODUCTION, Warehouse

log = logging.getLogger("careledger")

# Exit statuses. 1 and 2 are Python's own, for a crash and for wrong arguments.
SUCCESS = 0
MARTS_SKIPPED = 3
SOURCE_UNUSABLE = 4
OLD_VERSIONS_LEFT = 5

MAX_DISPLAY_ROWS = 50

OPTION_TYPES = {date: date.fromisoformat, int: int}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.command(args) or SUCCESS
    except (SourceUnavailableError, MissingColumnsError) as error:
        log.error("%s", error)
        return SOURCE_UNUSABLE


def _sync(args: argparse.Namespace) -> int:
    """Load the source, test it, build the marts and export them."""
    spark = build_session()
    warehouse = _get_warehouse(spark, args)
    layer = _get_reporting_layer(spark, args)
    outcome = sync.sync_and_build(_source(spark, args), warehouse, layer, args.resume)
    sync.describe_sync(warehouse, layer, outcome).show(MAX_DISPLAY_ROWS, truncate=False)
    return SUCCESS if outcome.complete else MARTS_SKIPPED


def _extract(args: argparse.Namespace) -> None:
    """Load source tables into the raw layer."""
    spark = build_session()
    extract.load_raw_tables(
        _source(spark, args), _get_warehouse(spark, args), args.table or RAW_TABLES
    )


def _build(args: argparse.Namespace) -> int:
    """Test the raw layer and rebuild the marts from it."""
    warehouse = _get_warehouse(build_session(), args)
    outcome = build.refresh_warehouse(warehouse)
    build.describe_build(warehouse, outcome).show(MAX_DISPLAY_ROWS, truncate=False)
    return SUCCESS if outcome.complete else MARTS_SKIPPED


def _export(args: argparse.Namespace) -> None:
    """Copy the dashboard's two marts into the reporting layer."""
    spark = build_session()
    layer = _get_reporting_layer(spark, args)
    reporting.export_marts(_get_warehouse(spark, args), layer)
    reporting.describe_export(layer).show(truncate=False)


def _dashboard(args: argparse.Namespace) -> None:
    """Compute and store the dashboard's reports from the last export."""
    layer = _get_reporting_layer(build_session(), args)
    reporting.refresh_dashboard(layer, args.as_of, args.since, args.lag).show(
        truncate=False
    )


def _purge(args: argparse.Namespace) -> int:
    """Erase expired patients, and print the folders of earlier versions that must still be deleted."""
    spark = build_session()
    warehouse = _get_warehouse(spark, args)
    layer = _get_reporting_layer(spark, args)
    retention.purge_expired_patients(warehouse, layer, args.cut_off).show(
        truncate=False
    )
    left = retention.list_stale_version_folders(warehouse, layer)
    print(*left, sep="\n")
    return OLD_VERSIONS_LEFT if left else SUCCESS


def _obsolete(args: argparse.Namespace) -> None:
    """Print the folders that no table uses any more. Run it while no job is writing."""
    spark = build_session()
    warehouse = _get_warehouse(spark, args)
    layer = _get_reporting_layer(spark, args)
    for table in [*map(warehouse.stored, [*RAW_TABLES, *MARTS]), *layer.tables()]:
        for location in table.obsolete_locations():
            print(location)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in registry.queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of source tables."""
    options = {
        name: getattr(args, name) for name in _get_optional_parameters(args.query)
    }
    _write_or_show(args.query(build_session(), args.source, **options), args.output)


def _diff(args: argparse.Namespace) -> None:
    """List the records that differ between two extracts of a source table."""
    spark = build_session()
    old, new = (
        ParquetSource(spark, folder).read(args.table) for folder in (args.old, args.new)
    )
    _write_or_show(compare_snapshots(old, new, PRIMARY_KEYS[args.table]), args.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def _source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.source:
        return ParquetSource(spark, args.source)
    options = json.loads(args.database.read_text())
    dialect = HashingDialect(**options.pop("hashing", {}))
    connection = (
        spark,
        Database(options.pop("url"), options),
        args.database_schema,
        args.connections,
    )
    return (
        HashingSource(*connection, dialect)
        if args.hash_at_source
        else JdbcSource(*connection)
    )


def _get_reporting_layer(
    spark: SparkSession, args: argparse.Namespace
) -> reporting.ReportingLayer:
    """Another target's exports get names of their own, so that they never take over those of production."""
    name = "careledger" if args.target == PRODUCTION else f"careledger_{args.target}"
    return reporting.ReportingLayer(spark, args.reporting, name)


def _get_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.target)


def _get_optional_parameters(query: Callable) -> dict[str, object]:
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _build_parser() -> argparse.ArgumentParser:
    source = argparse.ArgumentParser(add_help=False)
    origin = source.add_mutually_exclusive_group(required=True)
    origin.add_argument(
        "--source", help="folder with one <table>.parquet per source table"
    )
    origin.add_argument(
        "--database",
        type=Path,
        help="JSON file with the JDBC url, user, password and other options",
    )
    source.add_argument(
        "--database-schema", help="schema of the tables in the database, such as dbo"
    )
    source.add_argument(
        "--connections", type=int, default=8, help="database connections per table"
    )
    source.add_argument(
        "--hash-at-source",
        action="store_true",
        help="let the database compute the pseudonyms",
    )

    target = argparse.ArgumentParser(add_help=False)
    target.add_argument(
        "--target",
        default=PRODUCTION,
        help="prod, or a name for a separate set of models",
    )

    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )

    layer = argparse.ArgumentParser(add_help=False)
    layer.add_argument(
        "--reporting", required=True, help="folder of the reporting layer"
    )

    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="new Parquet folder for the whole result; default: show the first rows",
    )

    parser = argparse.ArgumentParser(
        prog="careledger", description="A Spark warehouse for therapy practices."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        parents = (
            [*shared, target] if warehouse in shared or layer in shared else shared
        )
        added = commands.add_parser(
            command.__name__.lstrip("_"), parents=parents, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(_sync, source, warehouse, layer).add_argument(
        "--resume", action="store_true", help="continue the last run"
    )
    add(_extract, source, warehouse).add_argument(
        "--table", action="append", choices=RAW_TABLES, help="default: all"
    )
    add(_build, warehouse)
    add(_export, warehouse, layer)
    dashboard = add(_dashboard, layer)
    dashboard.add_argument(
        "--as-of", type=date.fromisoformat, default=date.today(), help="default: today"
    )
    dashboard.add_argument(
        "--since",
        type=date.fromisoformat,
        default=AVERAGE_VALUE_SINCE,
        help="start of the means",
    )
    dashboard.add_argument(
        "--lag",
        type=int,
        default=REPORTING_LAG,
        help="months back to the reported month",
    )
    purge = add(_purge, warehouse, layer)
    purge.add_argument(
        "--cut-off",
        type=date.fromisoformat,
        required=True,
        help="patients last seen earlier go",
    )
    add(_obsolete, warehouse, layer)
    diff = add(_diff, output)
    diff.add_argument("--table", required=True, choices=PRIMARY_KEYS)
    diff.add_argument("--old", required=True, help="folder of the earlier extract")
    diff.add_argument("--new", required=True, help="folder of the later extract")
    add(_list)

    names = add(_query).add_subparsers(required=True, metavar="name")
    for name, query in registry.queries().items():
        _add_query_options(
            names.add_parser(name, parents=[output], description=query.__doc__), query
        )
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query: Callable) -> None:
    """One option for each optional parameter of the query. The reporting date defaults to today."""
    parser.set_defaults(query=query)
    parser.add_argument(
        "--source",
        required=True,
        help="folder with one <table>.parquet per source table",
    )
    for option, default in _get_optional_parameters(query).items():
        parser.add_argument(
            f"--{option.replace('_', '-')}",
            type=OPTION_TYPES.get(type(default), str),
            default=date.today() if option == "as_of" else default,
            help="default: %(default)s",
        )
