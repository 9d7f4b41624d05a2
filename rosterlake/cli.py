"""Load a workforce warehouse and report from it."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections import defaultdict
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from rosterlake.measures.catalogue import SUBJECTS, build_measure_catalogue
from rosterlake.measures.query import query_measures
from rosterlake.model.mart import LiveMart
from rosterlake.plans import incremental, validation
from rosterlake.plans.publish import publish_views
from rosterlake.plans.refresh import RefreshError, refresh
from rosterlake.plans.warehouse import Warehouse
from rosterlake.registry import QUERIES
from rosterlake.reports import dashboard
from rosterlake.session import build_session
from rosterlake.settings import DEFAULTS, Settings
from rosterlake.sources.feeds import EMPLOYEES, FEEDS
from rosterlake.sources.store import Store
from rosterlake.streaming import jobs, totals
from rosterlake.streaming.runner import StreamJob

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], DataFrame | None]

_FEEDS = {feed.name: feed for feed in FEEDS}
# Each job factory takes a mart over the inbox's raw tables, which supplies any static inputs.
_STREAMS: dict[str, Callable[[LiveMart], StreamJob]] = {
    "bronze_landing": lambda _: jobs.bronze_landing(),
    "silver_employees": lambda _: jobs.silver_table(EMPLOYEES),
    "survey_load_monitor": lambda _: jobs.survey_load_monitor(),
    "engagement_alerts": lambda mart: totals.engagement_alerts(mart.silver(EMPLOYEES)),
    "recruitment_funnel": lambda _: totals.recruitment_funnel(),
}


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ingest new files, then rebuild, publish and validate the warehouse."""
    settings = Settings(
        args.as_of,
        *args.calendar,
        aliases_dir=args.input if args.standard_names else None,
        one_answer_per_period=args.one_answer_per_period,
        history=args.history,
    )
    return refresh(
        spark,
        args.input,
        args.warehouse,
        args.as_of,
        settings=settings,
        strict=args.strict,
        incremental=args.incremental,
        precompute=args.precompute,
        database=args.database,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Roll back bad files from Silver. The next refresh publishes the result."""
    warehouse = Warehouse(spark, args.warehouse)
    feed = _FEEDS[args.feed]
    bronze_df = warehouse.bronze().read(feed.name)
    return incremental.withdraw_files(
        warehouse.silver(), feed, bronze_df, args.prefixes
    )


def _validate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run validation checks on the published warehouse."""
    return validation.validate(Warehouse(spark, args.warehouse))


def _list_unused_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders from old versions and failed loads that can be deleted."""
    for folder in Warehouse(spark, args.warehouse).unused_folders(args.keep):
        print(folder)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL over the published Gold tables and reporting views."""
    publish_views(Warehouse(spark, args.warehouse))
    return spark.sql(args.statement)


def _measures(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute KPIs from the published warehouse."""
    filters = defaultdict(list)
    for name, value in args.where:
        filters[name].append(value)
    result = query_measures(
        Warehouse(spark, args.warehouse).mart(), args.names, args.by, filters
    )
    return result.orderBy(args.by) if args.by else result


def _dashboard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the dashboard for the given filters, rebuilding its extract if Gold has changed."""
    warehouse = Warehouse(spark, args.warehouse)
    extracts = warehouse.extracts()
    version = warehouse.gold().version
    if extracts.notes.get("gold_version") != version:
        dashboard.store_extract(extracts, warehouse.mart(version), gold_version=version)
    visuals = dashboard.read_visuals(
        extracts, args.period, args.department, args.location
    )
    return visuals.orderBy("visual", "item")


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a registered query directly on a directory of raw tables."""
    return QUERIES[args.name](spark, args.input)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """Run a streaming job on the files that arrive in an inbox directory."""
    job = _STREAMS[args.name](LiveMart.open(spark, args.inbox))
    job.start(spark, args.inbox, args.state, args.every).awaitTermination()
    store = Store(spark, args.state)
    return job.result(store) if store.version else None


def _parse_condition(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected SLICE=VALUE, not {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "list", help="Show the available queries, measures and slices."
    )

    def add_command(
        name: str, handler: Command, *dir_options: str, returns_df: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(f"--{option}", required=True, metavar="DIR")
        if returns_df:
            subparser.add_argument(
                "--output", metavar="DIR", help="write the result as Parquet"
            )
            subparser.add_argument(
                "--show", type=int, default=50, help="or print this many rows"
            )
        return subparser

    _add_refresh_options(add_command("refresh", _refresh, "input", "warehouse"))
    withdraw_parser = add_command("withdraw", _withdraw, "warehouse")
    withdraw_parser.add_argument("feed", choices=_FEEDS)
    withdraw_parser.add_argument("prefixes", nargs="+", metavar="FILE_PREFIX")
    add_command("validate", _validate, "warehouse")
    unused_parser = add_command(
        "unused", _list_unused_folders, "warehouse", returns_df=False
    )
    unused_parser.add_argument(
        "--keep", type=int, default=7, help="published versions to keep"
    )
    add_command("sql", _sql, "warehouse").add_argument("statement")
    measures_parser = add_command("measures", _measures, "warehouse")
    measures_parser.add_argument("names", nargs="+", metavar="MEASURE")
    measures_parser.add_argument("--by", nargs="+", default=[], metavar="SLICE")
    measures_parser.add_argument(
        "--where", nargs="+", default=[], type=_parse_condition, metavar="SLICE=VALUE"
    )
    dashboard_parser = add_command("dashboard", _dashboard, "warehouse")
    dashboard_parser.add_argument(
        "--period", default=dashboard.ALL_TIME, help="all, 2024 or 2024-Q3"
    )
    dashboard_parser.add_argument("--department")
    dashboard_parser.add_argument("--location")
    add_command("query", _query, "input").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    stream_parser = add_command("stream", _stream, "inbox", "state")
    stream_parser.add_argument("name", choices=_STREAMS)
    stream_parser.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    return parser


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--as-of", required=True, type=date.fromisoformat, metavar="YYYY-MM-DD"
    )
    parser.add_argument(
        "--calendar",
        nargs=2,
        type=int,
        default=(DEFAULTS.first_year, DEFAULTS.last_year),
        metavar=("FIRST_YEAR", "LAST_YEAR"),
    )
    parser.add_argument(
        "--database", help="publish the names in this database of the catalog"
    )
    flags = {
        "--strict": "publish nothing if a constraint is broken",
        "--incremental": "merge new files into Silver and Gold instead of rebuilding them",
        "--history": "credit each month to the department and manager of its time",
        "--precompute": "store the rows of the views for quick dashboards",
        "--standard-names": "map labels through the input's label_aliases table",
        "--one-answer-per-period": "count only a person's last answer to a question",
    }
    for flag, help_text in flags.items():
        parser.add_argument(flag, action="store_true", help=help_text)


def _print_names() -> None:
    print("Queries:")
    for name, query in QUERIES.items():
        print(f"  {name}: {inspect.getdoc(query)}")
    print("Measures:", ", ".join(build_measure_catalogue(DEFAULTS)))
    for subject in SUBJECTS:
        print(f"Slices of {subject.name}:", ", ".join(sorted(subject.slices)))


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_names()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rosterlake").setLevel(logging.INFO)
    try:
        result = args.run(build_session(), args)
    except (RefreshError, AnalysisException, LookupError, ValueError) as error:
        log.error("%s", error)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
