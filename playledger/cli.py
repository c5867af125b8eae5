"""Track game accounts: fetch API responses, load them into a store, and run jobs on it."""

from __future__ import annotations

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from playledger import loading
from playledger.erasing import delete_session
from playledger.operators.monitoring import compute_endpoint_health
from playledger.operators.runs import session_filter, count_outcomes
from playledger.plans.catalogue import Job, discover_jobs
from playledger.schemas import INPUTS
from playledger.scratch import tidy_scratch
from playledger.session import create_cluster_session, create_local_session
from playledger.sources.account_files import read_account_file
from playledger.sources.database import Database, copy_database
from playledger.sources.fetching import fetch_and_land
from playledger.sources.json_lines import LandingZone
from playledger.sources.platform import ENDPOINT_URLS, Platform
from playledger.sources.store import Store
from playledger.sql import SqlStore
from playledger.streaming.batches import compact_stream
from playledger.streaming.ingest import load_landed_runs
from playledger.watching import run_watch_list

# Read secrets from environment variables to keep them out of process listings.
API_KEY_VARIABLE = "PLAYLEDGER_API_KEY"
PASSWORD_VARIABLE = "PLAYLEDGER_DB_PASSWORD"


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command is _print_jobs:
        _print_jobs()
        return
    spark = create_local_session() if options.local else create_cluster_session()
    with tidy_scratch(spark):
        options.command(spark, options)


def _print_jobs() -> None:
    """List the available jobs."""
    summaries = {
        name: inspect.getdoc(job).splitlines()[0]
        for name, job in discover_jobs().items()
    }
    sys.stdout.write(
        "".join(f"{name:30}{summary}\n" for name, summary in summaries.items())
    )


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a store or a directory of tables."""
    job = discover_jobs()[options.job]
    job_params = {
        name: _coerce_job_param(job, name, value) for name, value in options.set
    }
    if options.output:
        job_params["output"] = options.output
    try:
        inspect.signature(job).bind(spark, options.tables, **job_params)
    except TypeError as error:
        raise SystemExit(f"{options.job}: {error}") from error
    _output_result(job(spark, options.tables, **job_params), options)


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=60)


def _run_monitoring_session(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch, store and report on the accounts in a text file in a single run."""
    now = datetime.now(timezone.utc)
    store = Store(spark, options.store)
    inputs_df = read_account_file(spark, options.accounts, 0, now)
    landing = LandingZone(spark, options.landing or store.location)
    _, observations_df = run_watch_list(
        store, landing, inputs_df, now, _build_platform_client(options)
    )
    count_outcomes(observations_df).show()


def _build_platform_client(options: argparse.Namespace) -> Platform:
    return Platform(
        api_key=os.environ.get(API_KEY_VARIABLE, ""),
        urls={**ENDPOINT_URLS, **dict(options.url)},
        calls_per_second=options.calls_per_second,
        connections=options.connections,
    )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Call the platform API for each account in a text file and write the run to the landing zone."""
    now = datetime.now(timezone.utc)
    session_id = (
        int(now.timestamp()) if options.session_id is None else options.session_id
    )
    inputs_df = read_account_file(spark, options.accounts, session_id, now)
    landing = LandingZone(spark, options.landing)
    fetch_and_land(inputs_df, _build_platform_client(options), landing)
    # Report failed calls now, since ingestion loads them as placeholders.
    compute_endpoint_health(
        landing.answers().filter(session_filter([session_id]))
    ).orderBy("endpoint").show()
    print(f"landed run {session_id}")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load landed runs that are missing from the store or still pending."""
    landing = LandingZone(spark, options.landing)
    load_fn = loading.load_runs if options.again else loading.load_unfinished_runs
    loaded_ids = load_fn(
        Store(spark, options.store), landing.lists(), landing.answers()
    )
    print(f"loaded runs: {', '.join(map(str, loaded_ids)) or 'none'}")


def _ingest_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally load the account list files that have landed since the stream last ran."""
    landing = LandingZone(spark, options.landing)
    load_landed_runs(
        Store(spark, options.store), landing.stream(INPUTS), landing.answers
    )


def _run_sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL query against a store's tables and the session_summary view."""
    _output_result(SqlStore(spark, options.store).sql(options.query), options)


def _delete_session(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete a run and its snapshots, failed inputs and report from a store."""
    found = delete_session(Store(spark, options.store), options.session_id)
    print(
        f"deleted run {options.session_id}" if found else f"no run {options.session_id}"
    )


def _list_superseded_dirs(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the store directories that are no longer read and can be deleted."""
    for path in Store(spark, options.store).superseded_folders():
        print(path)


def _compact_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the journal of a stopped stream and list the directories that can then be deleted."""
    for path in compact_stream(spark, options.folder):
        print(path)


def _copy_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy sessions, profiles and snapshots from a relational database into a new store."""
    credentials = {"user": options.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        spark,
        options.url,
        options={name: value for name, value in credentials.items() if value},
        renames=dict(options.rename),
        connections=options.connections,
    )
    copy_database(database, Store(spark, options.store))


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _coerce_job_param(job: Job, name: str, value: str) -> str | int | float:
    """Return `value` unchanged if the job parameter accepts `str`; otherwise parse it as a number."""
    if "str" in inspect.get_annotations(job).get(name, "").split(" | "):
        return value
    try:
        return float(value) if "." in value else int(value)
    except ValueError:
        raise SystemExit(f"{name} must be a number, not {value!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playledger", description=__doc__)
    parser.add_argument(
        "--local", action="store_true", help="use settings for one machine"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(name: str, handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("jobs", _print_jobs)

    run_parser = add_command("run", _run_job)
    run_parser.add_argument("job", choices=discover_jobs(), metavar="job")
    run_parser.add_argument("tables", help="a store, or a folder of <table>.parquet")
    run_parser.add_argument("--output", help="the folder for what the job writes")
    run_parser.add_argument(
        "--set", **key_value_kwargs, metavar="NAME=VALUE", help="a job parameter"
    )

    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("store")
    sql_parser.add_argument("query")
    for command_parser in (run_parser, sql_parser):
        command_parser.add_argument(
            "--save", metavar="PATH", help="write the result as Parquet"
        )
        command_parser.add_argument(
            "--rows", type=int, default=20, help="rows to show without --save"
        )

    watch_parser = add_command("watch", _run_monitoring_session)
    fetch_parser = add_command("fetch", _fetch)
    for command_parser in (watch_parser, fetch_parser):
        command_parser.add_argument(
            "accounts", help="a text file with one id or profile link per line"
        )
        command_parser.add_argument(
            "--url", **key_value_kwargs, metavar="ENDPOINT=TEMPLATE"
        )
        command_parser.add_argument(
            "--calls-per-second", type=float, default=Platform.calls_per_second
        )
        command_parser.add_argument(
            "--connections", type=int, default=Platform.connections
        )
    watch_parser.add_argument("store")
    watch_parser.add_argument(
        "--landing", help="the folder for the raw answers; by default the store"
    )
    fetch_parser.add_argument("landing")
    fetch_parser.add_argument(
        "--session-id", type=int, help="by default the current Unix time"
    )

    ingest_parser = add_command("ingest", _ingest)
    catch_up_parser = add_command("catch-up", _ingest_stream)
    for command_parser in (ingest_parser, catch_up_parser):
        command_parser.add_argument("landing")
        command_parser.add_argument("store")
    ingest_parser.add_argument(
        "--again", action="store_true", help="load finished runs again too"
    )

    delete_parser = add_command("delete-session", _delete_session)
    delete_parser.add_argument("store")
    delete_parser.add_argument("session_id", type=int)
    add_command("superseded", _list_superseded_dirs).add_argument("store")
    add_command("compact-stream", _compact_stream).add_argument(
        "folder", help="holds its checkpoint"
    )

    copy_parser = add_command("copy-database", _copy_database)
    copy_parser.add_argument(
        "url", help="a JDBC address or sqlite:PATH that the executors can reach"
    )
    copy_parser.add_argument("store")
    copy_parser.add_argument("--user")
    copy_parser.add_argument(
        "--rename", **key_value_kwargs, metavar="THEIRS=OURS", help="a column's names"
    )
    copy_parser.add_argument("--connections", type=int, default=Database.connections)
    return parser
