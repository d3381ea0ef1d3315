"""The command line: ``python -m landfall``, or ``spark-submit`` of ``landfall/__main__.py``."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from landfall.jobs import all_jobs, stream_jobs
from landfall.operators.checks import QualityError, enforce_checks
from landfall.plans.quality.named_tables import TableRequest, check_named_tables
from landfall.plans.staging.datasets import stage_sources
from landfall.plans.star.dimensions import reload_table
from landfall.plans.star.fact_loads import validate_and_append_facts, undo_fact_load
from landfall.plans.star.facts import load_port_city_lookup
from landfall.plans.star.refresh import refresh_star
from landfall.plans.star.resumable import RunRecord, build_star
from landfall.plans.star.schema import DIMENSIONS, FACT, TABLES
from landfall.session import session_builder
from landfall.sources.folders import Folder
from landfall.sources.inputs import SCHEMAS
from landfall.sources.raw_files import RawFiles, import_raw_files
from landfall.sources.warehouse import Warehouse, register_existing_tables
from landfall.streaming.job import read_landing_stream
from landfall.streaming.star import FactAppend

_DIMENSIONS_BY_NAME = {table.name: table for table in DIMENSIONS.values()}


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()


def _create_raw_files(args: argparse.Namespace) -> RawFiles:
    names = (args.arrivals, args.temperatures, args.port_labels)
    return RawFiles(_spark(), args.raw, *names, multiline=args.multiline)


def _create_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_spark(), args.database, args.location)


def _show_and_enforce(report: DataFrame) -> None:
    report.show(truncate=False)
    enforce_checks(report)


def _list(args: argparse.Namespace) -> None:
    """List the jobs that `run` knows."""
    for name, job in all_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run one job on a folder of input tables."""
    result = all_jobs()[args.job](_spark(), args.data)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(truncate=False)


def _import(args: argparse.Namespace) -> None:
    """Store the three raw files as input tables for `run`."""
    import_raw_files(_create_raw_files(args), args.data)


def _stream(args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that land in an inbox."""
    spark = _spark()
    if args.job == FactAppend.__name__:
        if not args.database:
            raise SystemExit(
                "landfall: FactAppend needs --database for its ports and climates"
            )
        job = FactAppend(
            spark, args.folder, load_port_city_lookup(_create_warehouse(args))
        )
    else:
        job = stream_jobs()[args.job](spark, args.folder)
    job.start(
        read_landing_stream(spark, args.inbox, SCHEMAS[job.source]), args.every
    ).awaitTermination()
    job.read().show(truncate=False)


def _stage(args: argparse.Namespace) -> None:
    """Clean the three raw files into Parquet datasets."""
    stage_sources(_create_raw_files(args), args.staged, enforce=True).show()


def _refresh(args: argparse.Namespace) -> None:
    """Rebuild the star from the staged datasets."""
    _show_and_enforce(refresh_star(_create_warehouse(args), args.staged))


def _build(args: argparse.Namespace) -> None:
    """Stage and refresh in one run, which the same command resumes after a stop."""
    record = RunRecord(Folder(_spark(), args.progress))
    build_star(_create_raw_files(args), args.staged, _create_warehouse(args), record)


def _load(args: argparse.Namespace) -> None:
    """Replace one dimension table with one Parquet folder, if that fits it."""
    outcome = reload_table(
        _create_warehouse(args), _DIMENSIONS_BY_NAME[args.table], args.path
    )
    if outcome.status != "loaded":
        faulty = (outcome.mistyped_rows or 0) + (outcome.broken_rows or 0)
        raise QualityError(
            [Row(table_name=args.table, check_name=outcome.status, observed=faulty)]
        )


def _append(args: argparse.Namespace) -> None:
    """Append a SQL query with cicid, city and code to the fact table, if it breaks no rule."""
    warehouse = _create_warehouse(args)
    warehouse.create(*TABLES)
    _show_and_enforce(validate_and_append_facts(warehouse, args.query))


def _undo(args: argparse.Namespace) -> None:
    """Delete one load from the fact table."""
    print(
        f"{undo_fact_load(_create_warehouse(args), args.load_no).count()} facts deleted"
    )


def _check(args: argparse.Namespace) -> None:
    """Check that tables exist, have rows and hold no key twice."""
    spark = _spark()
    register_existing_tables(spark, args.database, args.location, TABLES)
    usual_keys = {table.name: table.key for table in TABLES} | {FACT.name: "cicid"}
    requests = []
    for table, _, key in (argument.partition(":") for argument in args.tables):
        if not (key := key or usual_keys.get(table)):
            raise SystemExit(
                f"landfall: name the key of {table}, as in {table}:column,column"
            )
        requests.append(TableRequest(args.database, table, key.split(",")))
    check_named_tables(spark, requests, enforce=True).show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    raw = argparse.ArgumentParser(add_help=False)
    raw.add_argument("--raw", required=True, help="folder of the raw files")
    raw.add_argument("--arrivals", default=RawFiles.arrivals_name)
    raw.add_argument("--temperatures", default=RawFiles.temperatures_name)
    raw.add_argument("--port-labels", default=RawFiles.port_labels_name)
    raw.add_argument(
        "--multiline", action="store_true", help="CSV fields may hold line breaks"
    )
    staged = argparse.ArgumentParser(add_help=False)
    staged.add_argument(
        "--staged", required=True, help="folder of the clean Parquet datasets"
    )
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--database", required=True)
    warehouse.add_argument(
        "--location", help="folder of the tables (default: Spark's warehouse)"
    )

    parser = argparse.ArgumentParser(prog="landfall")
    commands = parser.add_subparsers(required=True)

    def command(action, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        subparser = commands.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    command(_list)
    run = command(_run)
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("--data", required=True, help="folder of the input tables")
    run.add_argument("--out", help="new Parquet folder (default: print the first rows)")
    command(_import, raw).add_argument(
        "--data", required=True, help="folder for the tables"
    )
    command(_stage, raw, staged)
    command(_refresh, staged, warehouse)
    build = command(_build, raw, staged, warehouse)
    build.add_argument(
        "--progress", required=True, help="folder that records this run's tasks"
    )
    command(_append, warehouse).add_argument("query")
    command(_undo, warehouse).add_argument("load_no", type=int)
    load = command(_load, warehouse)
    load.add_argument("table", choices=_DIMENSIONS_BY_NAME)
    load.add_argument("path", help="Parquet folder")
    command(_check, warehouse).add_argument(
        "--tables",
        nargs="+",
        metavar="TABLE[:KEY,...]",
        default=[table.name for table in TABLES],
    )
    stream = command(_stream)
    stream.add_argument("job", choices=stream_jobs())
    stream.add_argument("--inbox", required=True, help="folder in which the files land")
    stream.add_argument(
        "--folder", required=True, help="folder for checkpoint and result"
    )
    stream.add_argument(
        "--every", help="interval such as '1 minute' (default: until caught up)"
    )
    stream.add_argument(
        "--database", help="warehouse with the dimensions for FactAppend"
    )
    stream.add_argument("--location", help="folder of that warehouse's tables")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if the data failed a check."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    try:
        args.action(args)
    except QualityError as error:
        print(f"landfall: {error}", file=sys.stderr)
        return 1
    return 0
