"""Command-line interface for the weekly pipeline, its individual steps and all named queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from postingmill.catalog import all_queries
from postingmill.market.adhoc import run_sql
from postingmill.plans.history_table import HistoryTable
from postingmill.plans.jobs_table import JobsTable
from postingmill.plans.weekly import (
    TABLE_NAME,
    Outputs,
    analyze,
    rebuild_from_backup,
    run_weekly,
)
from postingmill.reporting.per_search import read_search_report
from postingmill.reporting.report import ReportOptions, write_report
from postingmill.session import build_session
from postingmill.sources.documents import write_document
from postingmill.sources.landing import read_landing_folder

_ROWS_SHOWN = 20
_CHARACTERS_SHOWN = 100


def weekly(spark: SparkSession, landing_dir: str, output: str) -> None:
    """Ingest JSON files from a landing directory and write the backup, jobs table, CSV export and report."""
    _show_analysis(
        run_weekly(read_landing_folder(spark, landing_dir), Outputs.under(output))
    )


def rebuild(spark: SparkSession, output: str) -> None:
    """Rebuild the jobs table, CSV export and report of a weekly run from its backup."""
    _show_analysis(rebuild_from_backup(spark, Outputs.under(output)))


def define(spark: SparkSession, output: str) -> None:
    """Create an empty "jobs" catalog table before the first weekly run, if it does not already exist."""
    JobsTable(spark, Outputs.under(output).table, TABLE_NAME).define()


def backfill(
    spark: SparkSession, archive: str, output: str, *, weeks: Sequence[str] = ()
) -> DataFrame:
    """Backfill the history table from the CSV exports in some or all of an archive's week=YYYY-MM-DD partitions."""
    table = HistoryTable(spark, f"{output}/history")
    table.load(archive, [date.fromisoformat(week) for week in weeks] or None)
    return table.read()


def report(
    spark: SparkSession,
    output: str,
    *,
    title: str = ReportOptions.title,
    introduction: str = ReportOptions.introduction,
    max_applicants: int = ReportOptions.max_applicants,
    top_companies: int = ReportOptions.top_companies,
    newest_postings: int = ReportOptions.newest_postings,
    links: bool = True,
) -> None:
    """Regenerate a weekly run's report from its jobs table."""
    limits = {
        "max_applicants": max_applicants,
        "top_companies": top_companies,
        "newest_postings": newest_postings,
    }
    options = ReportOptions(title, introduction, with_links=links, **limits)
    print(
        write_report(_load_jobs(spark, output), Outputs.under(output).report, options)
    )


def sql(
    spark: SparkSession, output: str, statement: str, *, parameters: Sequence[str] = ()
) -> DataFrame:
    """Run SQL against a weekly run's "jobs" table. Each NAME=VALUE parameter is bound to :NAME."""
    return run_sql(
        _load_jobs(spark, output),
        statement,
        dict(pair.split("=", 1) for pair in parameters),
    )


def search_report(
    spark: SparkSession, reports: str, search_id: int, output: str
) -> None:
    """Export one search's report from the per_search_reports output as a standalone document."""
    write_document(
        read_search_report(spark, reports, search_id), f"{output}/report_{search_id}"
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline job or query selected on the command line."""
    jobs = weekly, rebuild, define, backfill, report, sql, search_report
    run_cli(
        argparse.ArgumentParser("postingmill", description=__doc__),
        [*jobs, *all_queries().values()],
        argv,
    )


def run_cli(
    parser: argparse.ArgumentParser,
    functions: Sequence[Callable],
    argv: Sequence[str] | None,
) -> None:
    """Run the selected subcommand with a Spark session, then show or save any DataFrame it returns."""
    _add_commands(parser, functions)
    args = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("postingmill").setLevel(logging.INFO)
    command = args.pop("command")
    save_to = args.pop("save_to", None)
    result = command(build_session(), **args)
    if save_to:
        result.write.parquet(save_to)
    elif result is not None:
        result.show(_ROWS_SHOWN, _CHARACTERS_SHOWN)


def _load_jobs(spark: SparkSession, output: str) -> DataFrame:
    table = JobsTable(spark, Outputs.under(output).table)
    if not table.exists():
        raise SystemExit(f"There is no jobs table under {output}.")
    return table.read()


def _show_analysis(jobs: DataFrame) -> None:
    for result in analyze(jobs):
        result.show(_ROWS_SHOWN, _CHARACTERS_SHOWN)


def _add_commands(
    parser: argparse.ArgumentParser, functions: Sequence[Callable]
) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for function in functions:
        summary = inspect.getdoc(function)
        _add_arguments(
            subparsers.add_parser(function.__name__, help=summary, description=summary),
            function,
        )


def _add_arguments(parser: argparse.ArgumentParser, function: Callable) -> None:
    """Add a CLI argument for each parameter after ``spark``: positional if required, otherwise an option."""
    signature = inspect.signature(function)
    parser.set_defaults(command=function)
    for parameter in list(signature.parameters.values())[1:]:
        option = "--" + parameter.name.replace("_", "-")
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(parameter.name, type=parameter.annotation)
        elif isinstance(default, bool):
            parser.add_argument(
                option, action=argparse.BooleanOptionalAction, default=default
            )
        elif isinstance(default, tuple):
            parser.add_argument(option, nargs="+", default=default)
        else:
            parser.add_argument(option, type=type(default), default=default)
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--save-to",
            metavar="PATH",
            help="write the whole result to a new Parquet folder",
        )
