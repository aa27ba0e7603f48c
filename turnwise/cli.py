"""Conversation analytics for help-desk bots. Credentials are taken from the environment."""

import logging
import os
import sys
import time
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from turnwise.functions.times import LOCAL_ZONE
from turnwise.jobs import STREAMS, discover_jobs
from turnwise.plans.billing.report import write_billing_report
from turnwise.plans.call_flow.report import FIRST_REPORT_DATE, write_call_flow_report
from turnwise.plans.ingest.api import SchemaOptions, ingest_api
from turnwise.plans.ingest.backfill import backfill_conversations
from turnwise.plans.ingest.fetch import LiveApi, fetch_run
from turnwise.plans.ingest.runs import LOOKBACK_DAYS, list_landed_runs
from turnwise.plans.ingest.snapshots import copy_database
from turnwise.plans.nightly import run_nightly
from turnwise.session import build_session
from turnwise.sources.api import ApiClient
from turnwise.sources.database import JdbcSource
from turnwise.sources.requests import MAX_ATTEMPTS
from turnwise.sources.schemas import API_TABLES
from turnwise.sources.tables import ParquetSource, Source
from turnwise.storage.journal import Journal, JobStopped
from turnwise.storage.warehouse import Warehouse
from turnwise.streaming.runner import StreamTarget

# Exit status of a run that stopped at its deadline and should be restarted.
EXIT_INCOMPLETE = 75


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("turnwise").setLevel(logging.INFO)
    try:
        options.command(options)
    except JobStopped as exc:
        print(exc, file=sys.stderr)
        return EXIT_INCOMPLETE
    return 0


def _fetch(options: Namespace) -> None:
    """Fetch a run from the reporting API into the landed tables."""
    credentials = _read_credentials("API", "client_id", "username", "password")
    api = LiveApi(
        _get_spark_session(options),
        ApiClient(options.url, options.token_url, credentials),
        options.landed,
        options.channel,
        options.days,
        options.zone,
        options.connections,
    )
    fetch_run(api, options.run_at, options.attempts)


def _nightly(options: Namespace) -> None:
    """Copy the database, load new API runs and write both reports, resuming after a stop."""
    deadline = time.monotonic() + 60 * options.minutes
    landing_source = ParquetSource(_get_spark_session(options), options.landed)
    run_nightly(
        _build_database_source(options),
        landing_source,
        _warehouse(options),
        options.night,
        should_stop=lambda _: time.monotonic() >= deadline,
        top_up=options.top_up,
    )


def _copy_database(options: Namespace) -> None:
    """Replace the stored copies of the bot's four database tables."""
    copy_database(
        _build_database_source(options), _warehouse(options), top_up=options.top_up
    )


def _ingest_api(options: Namespace) -> None:
    """Load landed API runs into the conversation, message, tags and answer tables."""
    warehouse = _warehouse(options)
    source = ParquetSource(warehouse.spark, options.landed)
    schema_options = SchemaOptions(options.infer_schema, options.typed_fields)
    if options.reload_from:
        start_times = [run.at for run in list_landed_runs(map(source.read, API_TABLES))]
        runs = [start for start in start_times if start >= options.reload_from]
        ingest_api(source, warehouse, runs, options=schema_options)
    else:
        ingest_api(
            source, warehouse, journal=Journal(warehouse), options=schema_options
        )


def _billing(options: Namespace) -> None:
    """Write the daily billing report from the stored database copies."""
    write_billing_report(_warehouse(options))


def _call_flow(options: Namespace) -> None:
    """Write the daily call-flow report from the stored tags table."""
    write_call_flow_report(_warehouse(options), options.since)


def _backfill(options: Namespace) -> None:
    """Add language and confidence columns to the conversation table from its raw responses."""
    backfill_conversations(_warehouse(options), since=options.since)


def _stream(options: Namespace) -> None:
    """Keep a table current from the files that are added to the input tables."""
    target = StreamTarget(_warehouse(options), options.checkpoint, options.every)
    STREAMS[options.name].start(
        options.data, target, options.files_per_batch
    ).awaitTermination()


def _run(options: Namespace) -> None:
    """Run one job on a folder of input tables, and show or save its result."""
    result_df = discover_jobs()[options.name](_get_spark_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)


def _list(_: Namespace) -> None:
    """List the jobs that "run" knows."""
    print("\n".join(f"{name:32}{job.__doc__}" for name, job in discover_jobs().items()))


def _get_spark_session(options: Namespace) -> SparkSession:
    active_session = SparkSession.getActiveSession()
    return active_session or build_session(
        options.master, metastore="warehouse" in options
    )


def _warehouse(options: Namespace) -> Warehouse:
    return Warehouse(_get_spark_session(options), options.warehouse, options.location)


def _build_database_source(options: Namespace) -> Source:
    spark = _get_spark_session(options)
    if not options.database.startswith("jdbc:"):
        return ParquetSource(spark, options.database)
    credentials = _read_credentials("DB", "user", "password")
    table_mapping = dict(pair.split("=", 1) for pair in options.table)
    return JdbcSource(
        spark, options.database, credentials, table_mapping, options.slices
    )


def _read_credentials(system: str, *names: str) -> dict[str, str]:
    env_values = {
        name: os.environ.get(f"TURNWISE_{system}_{name.upper()}") for name in names
    }
    return {name: value for name, value in env_values.items() if value is not None}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    now = datetime.now(UTC).replace(microsecond=0)

    warehouse, database, landed, data = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="catalog database to write to"
    )
    warehouse.add_argument("--location", help="folder for that database, if it is new")
    database.add_argument(
        "--database", required=True, help="JDBC URL, or folder of exports"
    )
    database.add_argument("--slices", type=int, default=8, help="connections per table")
    database.add_argument(
        "--top-up", action="store_true", help="copy only the logs' new rows"
    )
    database.add_argument(
        "--table",
        action="append",
        default=[],
        metavar="OURS=THEIRS",
        help="a table's other name",
    )
    landed.add_argument(
        "--landed", required=True, help="folder of the landed API tables"
    )
    data.add_argument("--data", required=True, help="folder of the input tables")

    parser = ArgumentParser(prog="turnwise", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *parents: ArgumentParser
    ):
        summary = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    option = add_command("fetch", _fetch, landed)
    option("--url", required=True, help="address of the bot in the reporting API")
    option("--token-url", required=True, help="address that issues its tokens")
    option("--channel", action="append", default=[], help="id of a channel to list")
    option(
        "--run-at",
        type=_parse_timestamp,
        default=now,
        help="start of a run to finish; default: now",
    )
    option("--days", type=int, default=LOOKBACK_DAYS, help="length of the look-back")
    option("--zone", default=LOCAL_ZONE, help="time zone of the look-back's dates")
    option("--connections", type=int, default=10, help="calls under way at once")
    option("--attempts", type=int, default=MAX_ATTEMPTS, help="tries for each request")

    option = add_command("nightly", _nightly, warehouse, database, landed)
    option(
        "--night",
        default=now.date().isoformat(),
        help="name that a restart must repeat",
    )
    option(
        "--minutes",
        type=float,
        default=float("inf"),
        help="start no step after this long",
    )

    add_command("copy-database", _copy_database, warehouse, database)

    option = add_command("ingest-api", _ingest_api, warehouse, landed)
    option(
        "--reload-from",
        type=_parse_timestamp,
        help="load all runs since then, not just the new ones",
    )
    option(
        "--infer-schema",
        action="store_true",
        help="infer a new conversation table's columns",
    )
    option(
        "--typed-fields",
        action="store_true",
        help="store new answer fields with their types",
    )

    add_command("billing", _billing, warehouse)

    option = add_command("call-flow", _call_flow, warehouse)
    option(
        "--since", type=date.fromisoformat, default=FIRST_REPORT_DATE, help="first date"
    )

    option = add_command("backfill", _backfill, warehouse)
    option("--since", type=date.fromisoformat, help="first date; default: all")

    option = add_command("stream", _stream, warehouse, data)
    option("name", choices=STREAMS)
    option(
        "--checkpoint", required=True, help="shared folder for this stream's progress"
    )
    option("--every", help='interval such as "5 minutes"; default: catch up and stop')
    option("--files-per-batch", type=int, help="most files of a table in one batch")

    option = add_command("run", _run, data)
    option(
        "name", choices=discover_jobs(), metavar="NAME", help='a job that "list" shows'
    )
    option("--output", help="new folder for the result as Parquet")

    add_command("list", _list)
    return parser
