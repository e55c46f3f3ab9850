"""Command-line interface: ``python -m scorebook COMMAND``. Configure Spark via spark-submit."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scorebook.jobs import updates
from scorebook.jobs.analysis import analyse, create_temp_views
from scorebook.jobs.checked import validate_and_load, summarize_load
from scorebook.jobs.refresh import refresh_warehouse, initialize_histories
from scorebook.jobs.reporting import write_chart_data, write_reports, publish_and_report
from scorebook.jobs.warehouse import Warehouse, check_external_freshness, load_warehouse
from scorebook.operators.rows import preview
from scorebook.queries import discover_queries
from scorebook.session import build_session
from scorebook.sinks.folders import write_folder
from scorebook.sources.csv_files import read_csv_feeds
from scorebook.sources.tables import DataFolder, read_folder
from scorebook.streaming import ingest, leaders, monitors, scoreboard

UPDATES = {
    "players": updates.update_players,
    "matches": updates.update_matches,
    "deliveries": updates.update_deliveries,
}

# Streaming job factories. Each takes a data folder and an output location.
STREAMS = {
    "ingest": lambda data, location: ingest.DeliveryIngest(data.spark, location),
    "scoreboard": lambda data, location: scoreboard.LiveScoreboard(
        data.spark, location
    ),
    "odds": lambda data, location: scoreboard.LiveChaseOdds.trained_on(
        data.balls, location
    ),
    "alerts": lambda data, location: monitors.HighImpactAlerts(
        data.spark, location, data.players
    ),
    "windows": lambda data, location: monitors.ScoringWindows(data.spark, location),
    "sessions": lambda data, location: monitors.PlaySessions(data.spark, location),
    "corrections": lambda data, location: monitors.CorrectionPairs(
        data.spark, location
    ),
    "leaders": lambda data, location: leaders.SeasonRunLeaders(
        data.spark, location, data.players
    ),
}


def _warehouse_from_args(args: argparse.Namespace) -> Warehouse:
    return Warehouse(args.warehouse, args.database, args.provider)


def load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the five CSV feeds into the warehouse's folders and tables."""
    warehouse = _warehouse_from_args(args)
    table_sizes = load_warehouse(
        spark,
        args.raw_dir,
        warehouse,
        legacy_forms=args.legacy_forms,
        as_of_year=args.as_of_year,
        replace_external=args.replace_external,
    )
    if args.reports:
        write_reports(spark, warehouse).show(truncate=False)
        write_chart_data(spark, warehouse)
    return table_sizes


def check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Validate CSV files, quarantine invalid lines and load the rest by column name."""
    return summarize_load(validate_and_load(spark, args.raw_dir, args.location))


def refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a CSV export into the five history tables and refresh the reports."""
    warehouse = _warehouse_from_args(args)
    if args.start_from is not None:
        initialize_histories(DataFolder(spark, args.start_from).feeds(), warehouse)
    return refresh_warehouse(spark, args.raw_dir, warehouse, args.load, args.as_of_year)


def show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Show the rows of a published table."""
    return _warehouse_from_args(args).read(spark, args.table)


def sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run SQL on the published tables."""
    return _warehouse_from_args(args).query(spark, args.statement)


def report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Publish the typed tables, then write the standard reports and their chart data."""
    warehouse = _warehouse_from_args(args)
    tables = DataFolder(spark, args.data_dir).feeds()
    control_totals = publish_and_report(spark, tables, warehouse, args.as_of_year)
    write_chart_data(spark, warehouse)
    return control_totals


def verify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Report which external tables are stale relative to the latest load."""
    return check_external_freshness(spark, _warehouse_from_args(args))


def explore(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the CSV feeds through temporary views without publishing them."""
    feeds = read_csv_feeds(spark, args.raw_dir, legacy_forms=args.legacy_forms)
    if args.sql is None:
        return analyse(feeds, args.as_of_year)
    create_temp_views(feeds, args.as_of_year)
    return spark.sql(args.sql)


def update(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge an export or scorer events into a stored table."""
    return UPDATES[args.table](
        DataFolder(spark, args.data_dir), args.location, args.load
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a streaming job, resuming from its last checkpoint."""
    data = DataFolder(spark, args.data_dir)
    job = STREAMS[args.name](data, args.location)
    job.start(
        data.stream(job.source, args.files_per_batch), args.every
    ).awaitTermination()
    return job.read()


def run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query."""
    result = discover_queries()[args.query](spark, args.data_dir)
    if args.output is None:
        return result
    write_folder(result, args.output)
    return read_folder(spark, args.output, result.schema)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    year_opts, csv_opts, warehouse_opts, location_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    year_opts.add_argument(
        "--as-of-year", type=int, help="count years up to this one, not to today"
    )
    raw_dir_help = "folder of ball_by_ball.csv, match.csv, player.csv and so on"
    csv_opts.add_argument("raw_dir", help=raw_dir_help)
    csv_opts.add_argument(
        "--legacy-forms", action="store_true", help="read 1/0, 4/18/2024 and NULL too"
    )
    warehouse_opts.add_argument(
        "--warehouse", required=True, help="where the tables and reports go"
    )
    warehouse_opts.add_argument(
        "--database", default=Warehouse.database, help="catalog database"
    )
    warehouse_opts.add_argument(
        "--provider", default=Warehouse.provider, help="format of the tables"
    )
    location_opts.add_argument(
        "--location", required=True, help="where the result is kept between runs"
    )
    data_dir_help = "folder of ball_by_ball.parquet, player.parquet and so on"

    parser = argparse.ArgumentParser(
        prog="scorebook", description="Cricket data jobs on Spark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, job: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        summary = inspect.getdoc(job)
        command = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        command.add_argument(
            "--rows", type=int, default=70, help="how many result rows to print"
        )
        command.set_defaults(job=job)
        return command

    command = add_command("load", load, csv_opts, warehouse_opts, year_opts)
    command.add_argument(
        "--replace-external", action="store_true", help="renew external tables"
    )
    command.add_argument(
        "--reports", action="store_true", help="then deliver reports and charts"
    )

    add_command("check", check, location_opts).add_argument(
        "raw_dir", help=raw_dir_help
    )

    command = add_command("refresh", refresh, warehouse_opts, year_opts)
    command.add_argument("raw_dir", help=raw_dir_help)
    command.add_argument(
        "--load", required=True, help="a name for this export, such as its date"
    )
    command.add_argument("--start-from", help=f"for the first run, a {data_dir_help}")

    add_command("verify", verify, warehouse_opts)
    add_command("show", show, warehouse_opts).add_argument(
        "table", help="such as live_match or external_team"
    )
    add_command("sql", sql, warehouse_opts).add_argument(
        "statement", help="a query on live_ and external_ tables"
    )

    command = add_command("report", report, warehouse_opts, year_opts)
    command.add_argument("data_dir", help=data_dir_help)

    command = add_command("analyse", explore, csv_opts, year_opts)
    command.add_argument(
        "--sql", help="a query on the views, instead of the reports' first rows"
    )

    command = add_command("update", update, location_opts)
    command.add_argument("table", choices=UPDATES)
    command.add_argument("data_dir", help=data_dir_help)
    command.add_argument(
        "--load", required=True, help="a name for this input, such as its date"
    )

    command = add_command("stream", stream, location_opts)
    command.add_argument("name", choices=STREAMS)
    command.add_argument("data_dir", help=data_dir_help)
    command.add_argument(
        "--every", help="keep running, with a batch as often as '30 seconds'"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="work off a backlog in steps"
    )

    command = add_command("run", run)
    command.add_argument("query", choices=discover_queries(), metavar="query")
    command.add_argument("data_dir", help=data_dir_help)
    command.add_argument(
        "--output", help="also store the whole result in this new Parquet folder"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return
    result = args.job(build_session(f"scorebook {args.command}"), args)
    preview(result, args.rows).show(args.rows, truncate=False)
