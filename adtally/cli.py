"""Run the warehouse jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from adtally import schemas
from adtally.intake import queries as intake_queries
from adtally.intake import setup
from adtally.models import queries as model_queries
from adtally.operators.frames import union_with_label
from adtally.plans import queries as load_queries
from adtally.plans.archive import archive_facts
from adtally.plans.compaction import compact
from adtally.plans.dimensions import CALENDAR_END
from adtally.plans.publishing import publish_by_inserts, publish_daily
from adtally.plans.refresh import refresh
from adtally.plans.repair import backfill_facts, repair
from adtally.reports import queries as report_queries
from adtally.reports import star, stats
from adtally.session import build_session
from adtally.sources.database import Database
from adtally.sources.inputs import Sources
from adtally.sources.tables import Warehouse
from adtally.streaming.jobs import STREAM_JOBS, register_current_views
from adtally.synthetic import queries as synthetic_queries
from adtally.synthetic.generator import Generator

_EVENT_KINDS_BY_NAME = {kind.name: kind for kind in schemas.EVENT_KINDS}
_CREDENTIAL_ENV_VARS = {"user": "ADTALLY_DB_USER", "password": "ADTALLY_DB_PASSWORD"}
_PARSERS = {
    "str": str,
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "datetime": datetime.fromisoformat,
}


def find_functions_with_parameter(
    parameter: str, *modules: ModuleType
) -> dict[str, Callable]:
    """The public functions of some modules that have a certain parameter, by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and parameter in inspect.signature(function).parameters
    }


QUERIES = find_functions_with_parameter(
    "source_dir",
    report_queries,
    model_queries,
    intake_queries,
    synthetic_queries,
    load_queries,
)
KPIS = find_functions_with_parameter("warehouse", star)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("adtally").setLevel(logging.INFO)
    result = args.command(build_session(), args)
    if result is None:
        return
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show(args.rows or result.count(), truncate=False)


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the missing source and warehouse tables, and take in exported source rows."""
    warehouse = Warehouse(spark, args.warehouse)
    setup.create_tables(warehouse)
    if args.exports:
        setup.ingest(warehouse, args.exports)


def _tables(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the tables with their row counts."""
    return setup.list_tables(Warehouse(spark, args.warehouse))


def _generate(spark: SparkSession, args: Namespace) -> None:
    """Add generated source rows: a whole data set, or rows below one advertiser or campaign."""
    generator = Generator(Warehouse(spark, args.warehouse), args.now, args.seed)
    parent = range(args.parent_id, args.parent_id + 1)
    match args.what:
        case "dataset":
            generator.add_dataset(
                args.advertisers, args.campaigns, args.impressions, args.ratio
            )
        case "advertisers":
            generator.add_advertisers(args.advertisers)
        case "campaigns":
            generator.add_campaigns(parent, args.campaigns)
        case "impressions":
            generator.add_impressions(parent, args.impressions)
        case "clicks":
            if (
                status := generator.add_clicks(parent, args.ratio).first().status
            ) != "ok":
                raise SystemExit(f"campaign {args.parent_id} got no clicks: {status}")


def _stats(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the size of the source tables and each campaign's lifetime figures."""
    sources = _load_sources(spark, args)
    stats.source_stats(sources).show()
    lines = stats.format_stats_lines(stats.campaign_stats(sources))
    return lines.orderBy("id").select("line").toDF(stats.TEXT_HEADER)


def _reset(spark: SparkSession, args: Namespace) -> DataFrame:
    """Empty the four source tables."""
    return setup.reset_sources(Warehouse(spark, args.warehouse), confirm=args.yes)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load the star schema, for the first time or incrementally."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = _load_sources(spark, args)
    calendar_end = max(CALENDAR_END, datetime(args.until.year + 1, 1, 1))
    refresh(warehouse, sources, args.restate_since, calendar_end)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Reload some months of facts."""
    warehouse = Warehouse(spark, args.warehouse)
    backfill_facts(
        warehouse,
        _load_sources(spark, args),
        _EVENT_KINDS_BY_NAME[args.kind],
        args.months,
    )


def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the facts and counts that are missing, and show the days that exceed the source."""
    warehouse = Warehouse(spark, args.warehouse)
    sources = _load_sources(spark, args)
    repairs = {
        name: repair(warehouse, sources, kind, args.since)
        for name, kind in _EVENT_KINDS_BY_NAME.items()
    }
    return union_with_label(
        "kind", {name: done.surplus for name, done in repairs.items()}
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move old facts to the archive tables."""
    for kind in schemas.EVENT_KINDS:
        archive_facts(Warehouse(spark, args.warehouse), kind, args.keep_from)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the files in a landing folder."""
    warehouse = Warehouse(spark, args.warehouse)
    job = STREAM_JOBS[args.job]
    job.start(
        warehouse, args.landing, _load_sources(spark, args), args.every
    ).awaitTermination()
    if args.fold:
        job.fold(warehouse)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a table as few sorted files."""
    warehouse = Warehouse(spark, args.warehouse)
    compact(
        warehouse,
        {spec.name: spec for spec in warehouse.specs()}[args.table],
        args.month,
    )


def _unused(spark: SparkSession, args: Namespace) -> None:
    """Print the folders that no table uses any more."""
    warehouse = Warehouse(spark, args.warehouse)
    for spec in warehouse.specs():
        for folder in warehouse.table(spec).unused_folders():
            print(folder)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Insert the new rows of all six tables into a database, or mirror the daily tables there."""
    warehouse = Warehouse(spark, args.warehouse)
    database = _build_database(spark, args.url, args)
    if args.mirror_daily:
        for kind in schemas.EVENT_KINDS:
            publish_daily(warehouse, database, kind)
    else:
        publish_by_inserts(warehouse, database)


def _kpi(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a KPI from the stored star schema."""
    return KPIS[args.name](Warehouse(spark, args.warehouse))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the stored tables."""
    register_current_views(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a report, model or replay on a folder of source tables."""
    query = QUERIES[args.name]
    parsers = _get_option_parsers(query)
    if unknown := [name for name, _ in args.set if name not in parsers]:
        raise SystemExit(
            f"{args.name} has no parameter {unknown[0]}; it has {list(parsers)}"
        )
    return query(
        spark, args.source_dir, **{name: parsers[name](text) for name, text in args.set}
    )


def _get_option_parsers(query: Callable) -> dict[str, Callable[[str], object]]:
    """The optional parameters of a query that can be given as text, each with its parser."""
    types = {
        name: parameter.annotation.removesuffix(" | None")
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.default is not parameter.empty
    }
    return {
        name: _PARSERS[type_name]
        for name, type_name in types.items()
        if type_name in _PARSERS
    }


def _load_sources(spark: SparkSession, args: Namespace) -> Sources:
    if args.source.startswith("jdbc:"):
        sources = Sources.in_database(_build_database(spark, args.source, args))
    else:
        sources = Sources.in_folder(spark, args.source)
    return sources.created_by(args.until) if "until" in args else sources


def _build_database(spark: SparkSession, url: str, args: Namespace) -> Database:
    properties = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    table_names = dict(args.table_name)
    return Database(
        spark, url, properties, table_names, args.connections, args.batch_size
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adtally", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def options(*parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False, parents=parents)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name, text = run.__name__.lstrip("_"), run.__doc__
        sub = commands.add_parser(name, help=text, description=text, parents=parents)
        sub.set_defaults(command=run)
        return sub

    output = options()
    output.add_argument(
        "--out", help="write the whole result to this new Parquet folder"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="rows to show without --out; 0: all"
    )
    database = options()
    database.add_argument("--connections", type=int, default=Database.connections)
    database.add_argument("--batch-size", type=int, default=Database.batch_size)
    database.add_argument(
        "--table-name",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME_IN_DATABASE"),
    )
    source = options(database)
    source.add_argument("source", help="folder or JDBC URL of the source tables")
    warehouse = options()
    warehouse.add_argument("warehouse", help="folder of stored tables")
    load = options(source, warehouse)
    load.add_argument(
        "--until",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="leave events dated after this time to a later run (default: now)",
    )

    command(_init, warehouse).add_argument(
        "--exports", help="folder of <table>.parquet files"
    )
    command(_tables, warehouse, output)
    sub = command(_generate, warehouse)
    sub.add_argument(
        "what", choices=["dataset", "advertisers", "campaigns", "impressions", "clicks"]
    )
    sub.add_argument(
        "--parent-id", type=int, default=1, help="advertiser or campaign to add to"
    )
    sub.add_argument("--advertisers", type=int, default=2)
    sub.add_argument("--campaigns", type=int, default=3, help="per advertiser")
    sub.add_argument("--impressions", type=int, default=100, help="per campaign")
    sub.add_argument("--ratio", type=float, default=0.1, help="clicks per impression")
    sub.add_argument("--now", type=datetime.fromisoformat, default=datetime.now())
    sub.add_argument("--seed", type=int, default=0)
    command(_stats, source, output)
    command(_reset, warehouse, output).add_argument(
        "--yes", action="store_true", required=True
    )

    sub = command(_refresh, load)
    sub.add_argument(
        "--restate-since", type=date.fromisoformat, help="recount days from this date"
    )
    sub = command(_backfill, load)
    sub.add_argument("kind", choices=_EVENT_KINDS_BY_NAME)
    sub.add_argument("months", type=int, nargs="+", help="as YYYYMM")
    sub = command(_repair, load, output)
    sub.add_argument(
        "--since", type=date.fromisoformat, help="look only at days from this date"
    )
    command(_archive, warehouse).add_argument("keep_from", type=datetime.fromisoformat)
    sub = command(_stream, source, warehouse)
    sub.add_argument("job", choices=STREAM_JOBS)
    sub.add_argument(
        "landing", help="folder with a subfolder of arriving files per table"
    )
    sub.add_argument("--every", help='keep running at an interval such as "5 minutes"')
    sub.add_argument(
        "--fold", action="store_true", help="end by folding in all waiting changes"
    )
    sub = command(_compact, warehouse)
    sub.add_argument("table")
    sub.add_argument(
        "--month", type=int, action="append", help="only this month, as YYYYMM"
    )
    command(_unused, warehouse)
    sub = command(_publish, warehouse, database)
    sub.add_argument("url", help="JDBC URL")
    sub.add_argument(
        "--mirror-daily", action="store_true", help="needs deletes and transactions"
    )

    command(_kpi, warehouse, output).add_argument("name", choices=KPIS)
    command(_sql, warehouse, output).add_argument("statement")
    sub = command(_query, output)
    sub.add_argument("source_dir")
    sub.add_argument("name", choices=QUERIES, metavar="name")
    sub.add_argument(
        "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "VALUE")
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter
    sub.epilog = "\n".join(
        f"{name}({', '.join(_get_option_parsers(query))})\n    {query.__doc__.splitlines()[0]}"
        for name, query in QUERIES.items()
    )
    return parser
