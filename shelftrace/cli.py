"""Fetch marketplace listings' histories, build daily panels from them and analyse them."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from shelftrace.jobs import database, expiry, fetch, ingest, loads, panels
from shelftrace.operators.validation import HISTORIES
from shelftrace.plans.catalog import get_named_queries
from shelftrace.plans.ingestion import watchlist_requests
from shelftrace.session import build_session
from shelftrace.sinks.versioned import get_versioned_table
from shelftrace.sources.database import Database
from shelftrace.sources.service import FetchLimits, HttpClient
from shelftrace.sources.tables import read_table, read_top_categories
from shelftrace.versions import VersionLog

# Secrets come from the environment, where process lists and shell histories do not show them.
ACCESS_KEY_VARIABLE = "SHELFTRACE_ACCESS_KEY"
CREDENTIAL_VARIABLES = {
    "user": "SHELFTRACE_DB_USER",
    "password": "SHELFTRACE_DB_PASSWORD",
}


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _fetch(args: argparse.Namespace) -> None:
    """Request the watchlist of SOURCE from the service and land the responses in TARGET."""
    if not os.environ.get(ACCESS_KEY_VARIABLE):
        raise SystemExit(f"put the service's access key into {ACCESS_KEY_VARIABLE}")
    spark = build_session(args.master)
    requests = watchlist_requests(spark, args.source)
    if args.resume_since:
        fetch.recover_interrupted_run(spark, args.target)
        landed = fetch.get_responses_table(spark, args.target).read()
        requests = fetch.save_pending_requests(
            requests, landed, args.resume_since, args.target
        )
    client = HttpClient(args.endpoint, os.environ[ACCESS_KEY_VARIABLE])
    limits = FetchLimits(args.tasks, args.requests_per_task, args.timeout)
    fetch.run_fetch(requests, client, args.target, limits)


def _ingest(args: argparse.Namespace) -> None:
    """Decode the responses of SOURCE into the six histories of TARGET."""
    options = {"currency_symbol": args.currency, "fetched_since": args.fetched_since}
    ingest.run_ingest(
        build_session(args.master), args.source, args.target, args.as_of, **options
    )


def _load(args: argparse.Namespace) -> None:
    """Publish the new responses of SOURCE as a version of TARGET that keeps all other listings."""
    responses = read_table(build_session(args.master), args.source, "responses")
    print(loads.publish_load(responses, args.target, args.as_of, args.currency).number)


def _retire(args: argparse.Namespace) -> None:
    """Retire the old versions of FOLDER, and list the folders that can then be deleted."""
    for unused in VersionLog(build_session(args.master), args.folder).retire(args.keep):
        print(unused)


def _panels(args: argparse.Namespace) -> None:
    """Build the three daily panels of TARGET, and their CSV copies, from histories in SOURCE."""
    spark = build_session(args.master)
    top = read_top_categories(spark, args.top_categories_in or args.source)
    panels.run_panels(
        spark, args.source, args.target, args.as_of, top, args.marketplaces
    )


def _run(args: argparse.Namespace) -> None:
    """Ingest the responses of SOURCE and build the panels, all in TARGET."""
    spark = build_session(args.master)
    panels.run_ingest_and_panels(
        spark, args.source, args.target, args.as_of, args.fetched_since
    )


def _expire(args: argparse.Namespace) -> None:
    """Move the rows of FOLDER that SOURCE no longer watches, or of other years, to ARCHIVE."""
    watched = watchlist_requests(build_session(args.master), args.source)
    expiry.expire_histories(watched, args.folder, args.archive, args.as_of)


def _build_database(args: argparse.Namespace) -> Database:
    credentials = {
        option: os.environ[variable]
        for option, variable in CREDENTIAL_VARIABLES.items()
        if variable in os.environ
    }
    return Database(
        args.url, credentials, args.session_statement, text_type=args.text_type
    )


def _export(args: argparse.Namespace) -> None:
    """Reload a SQL database's tables, one per marketplace, from FOLDER."""
    spark = build_session(args.master)
    for name in args.tables:
        rows = read_table(spark, args.folder, name)
        database.export_table(rows, _build_database(args), name, args.marketplaces)


def _import(args: argparse.Namespace) -> None:
    """Copy a SQL database's tables, one per marketplace, into FOLDER."""
    spark = build_session(args.master)
    for name in args.tables:
        rows = database.import_table(
            spark, _build_database(args), name, args.marketplaces
        )
        get_versioned_table(spark, args.folder, name).replace(rows, args.marketplaces)


def _list(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _query(args: argparse.Namespace) -> None:
    """Run a named query on the tables of SOURCE and show or save its result."""
    query = get_named_queries()[args.name]
    parameters = inspect.signature(query).parameters
    accepted = {
        name: getattr(args, name) for name in ("target", "as_of") if name in parameters
    }
    result = query(build_session(args.master), args.source, **accepted)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelftrace", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler: Callable[[argparse.Namespace], None], *folders: str):
        name = handler.__name__.removeprefix("_")
        summary = handler.__doc__
        options = commands.add_parser(name, help=summary, description=summary)
        options.set_defaults(handler=handler)
        for folder in folders:
            options.add_argument(folder, metavar=folder.upper())
        return options

    fetching = command(_fetch, "source", "target")
    fetching.add_argument(
        "--endpoint", required=True, help="the address of the product service"
    )
    fetching.add_argument("--tasks", type=int, default=FetchLimits.tasks)
    fetching.add_argument(
        "--requests-per-task", type=int, default=FetchLimits.requests_per_task
    )
    fetching.add_argument(
        "--timeout", type=float, default=FetchLimits.timeout, help="in seconds"
    )
    fetching.add_argument(
        "--resume-since", type=_utc_time, help="when the stopped run began"
    )

    ingesting = command(_ingest, "source", "target")
    loading = command(_load, "source", "target")
    for decoder in (ingesting, loading):
        decoder.add_argument(
            "--currency", default="$", help="the symbol in coupon labels"
        )

    filling = command(_panels, "source", "target")
    filling.add_argument(
        "--top-categories-in", metavar="FOLDER", help="default: SOURCE"
    )
    filling.add_argument("--marketplaces", nargs="+", help="default: all")

    running = command(_run, "source", "target")
    for reader in (ingesting, running):
        reader.add_argument(
            "--fetched-since", type=_utc_time, help="ignore older responses"
        )

    for exchange in (command(_export, "folder"), command(_import, "folder")):
        tables = [*HISTORIES, *panels.PANELS]
        exchange.add_argument(
            "--url", required=True, help="the database's JDBC address"
        )
        exchange.add_argument("--tables", nargs="+", required=True, choices=tables)
        exchange.add_argument("--marketplaces", nargs="+", required=True)
        exchange.add_argument("--session-statement", help="SQL to run before each read")
        exchange.add_argument(
            "--text-type", default=Database.text_type, help="for long text"
        )

    expiring = command(_expire, "source", "folder", "archive")

    retiring = command(_retire, "folder")
    retiring.add_argument(
        "--keep", type=int, required=True, help="how many versions stay readable"
    )

    command(_list)
    querying = command(_query)
    querying.add_argument("name", metavar="NAME", choices=get_named_queries())
    querying.add_argument("source", metavar="SOURCE")
    querying.add_argument(
        "--target", help="where the query keeps its tables, if it writes any"
    )
    querying.add_argument("--output", help="a new Parquet folder for the result")

    now = datetime.now(timezone.utc).replace(tzinfo=None, microsecond=0)
    for timed in (ingesting, loading, filling, running, expiring, querying):
        timed.add_argument(
            "--as-of", type=_utc_time, default=now, help="in UTC; default: now"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shelftrace").setLevel(logging.INFO)
    args.handler(args)
