"""The command line: ``python -m streamhealth --help``. Each command prints one line of JSON."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from streamhealth.feeds import FEEDS, Refused
from streamhealth.frames import create_metadata_df
from streamhealth.operators.facts import FACT_MODELS
from streamhealth.plans import (
    detail_load,
    export_load,
    history,
    hourly_load,
    maintenance,
    retention,
    upsert,
    withdrawal,
)
from streamhealth.plans.outbox import CopyFailed
from streamhealth.queries.catalog import discover_queries
from streamhealth.sinks.connector import Connector
from streamhealth.sinks.database import Database
from streamhealth.sinks.warehouse import Warehouse
from streamhealth.sources.files import list_archive_files
from streamhealth.sources.manifest import build_export_manifest
from streamhealth.sources.tables import read_table
from streamhealth.streaming.facts import start_inbox_load

Arguments = argparse.Namespace
Report = dict[str, object]


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"streamhealth {arguments.command}")
    spark = SparkSession.getActiveSession() or builder.enableHiveSupport().getOrCreate()
    try:
        print(json.dumps(arguments.run(spark, arguments)))
    except Refused as error:
        print(f"{error.status}: {error}", file=sys.stderr)
        return 1
    except CopyFailed as error:
        print(f"copy_failed: {error}", file=sys.stderr)
        return 3
    return 0


def _load(spark: SparkSession, arguments: Arguments) -> Report:
    """Append one CSV export's 15-minute facts to its component's table."""
    warehouse = _build_warehouse(spark, arguments)
    database = _build_database(arguments)
    feed = FEEDS[arguments.feed]
    component = arguments.component
    written = export_load.load_component(
        warehouse, feed, component, arguments.path, database, arguments.blank_rejects
    )
    return {feed.fact_table(component): written}


def _load_details(spark: SparkSession, arguments: Arguments) -> Report:
    """Append one CSV export's lines, typed but not summed, to its component's detail table."""
    warehouse = _build_warehouse(spark, arguments)
    feed = FEEDS[arguments.feed]
    manifest = build_export_manifest(spark, feed, arguments.component, arguments.path)
    connector = _build_connector(arguments)
    return detail_load.load_details(
        warehouse, manifest, connector, arguments.blank_rejects
    )


def _resume_copies(spark: SparkSession, arguments: Arguments) -> Report:
    """Finish the copies to a database or another store that load or load-details left undone."""
    warehouse = _build_warehouse(spark, arguments)
    copied = {}
    if database := _build_database(arguments):
        copied |= export_load.resume_copies(warehouse, database)
    if connector := _build_connector(arguments):
        copied |= detail_load.resume_replication(warehouse, connector)
    return copied


def _load_inbox(spark: SparkSession, arguments: Arguments) -> Report:
    """Load every CSV export of an inbox that hasn't been loaded yet."""
    warehouse = _build_warehouse(spark, arguments)
    database = _build_database(arguments)
    return export_load.load_inbox(warehouse, arguments.inbox, database)


def _watch_inbox(spark: SparkSession, arguments: Arguments) -> Report:
    """Load the CSV exports of an inbox as they land."""
    warehouse = _build_warehouse(spark, arguments)
    database = _build_database(arguments)
    start_inbox_load(
        arguments.inbox, warehouse, database, arguments.poll_every
    ).awaitTermination()
    return {"last_batch": warehouse.last_stream_batch}


def _load_deliveries(spark: SparkSession, arguments: Arguments) -> Report:
    """Load and archive a feed table's new deliveries."""
    warehouse = _build_warehouse(spark, arguments)
    model = FACT_MODELS[arguments.feed]
    rows, deliveries = _read_feed_tables(spark, arguments)
    return {
        "facts_written": hourly_load.load_new_deliveries(
            warehouse, model, rows, deliveries
        )
    }


def _withdraw(spark: SparkSession, arguments: Arguments) -> Report:
    """Remove deliveries from the facts, quarantine and archive that load-deliveries keeps."""
    warehouse = _build_warehouse(spark, arguments)
    feed = FEEDS[arguments.feed]
    ids = create_metadata_df(spark, zip(arguments.delivery_ids), "delivery_id long")
    open_feed = (
        (lambda: _read_feed_tables(spark, arguments)[0]) if arguments.data_dir else None
    )
    return {
        "deliveries_withdrawn": withdrawal.withdraw_deliveries(
            warehouse, feed, ids, open_feed
        )
    }


def _compact_history(spark: SparkSession, arguments: Arguments) -> Report:
    """Gather the pieces of the ledger, audit and quarantine that load-deliveries leaves."""
    tables = hourly_load.FeedTables.of(FEEDS[arguments.feed]).history
    pieces = history.compact_history(_build_warehouse(spark, arguments), tables)
    return {table: counts._asdict() for table, counts in pieces.items()}


def _merge_deliveries(spark: SparkSession, arguments: Arguments) -> Report:
    """Add a feed table's new deliveries to the sums that give one current fact per bucket."""
    warehouse = _build_warehouse(spark, arguments)
    model = FACT_MODELS[arguments.feed]
    rows, deliveries = _read_feed_tables(spark, arguments)
    return {
        "groups_touched": upsert.merge_new_deliveries(
            warehouse, model, rows, deliveries
        )
    }


def _fold_deltas(spark: SparkSession, arguments: Arguments) -> Report:
    """Fold the batches that merge-deliveries has added into their dates now."""
    table = upsert.get_current_table(FACT_MODELS[arguments.feed])
    return {"dates_rewritten": table.fold(_build_warehouse(spark, arguments))}


def _backfill(spark: SparkSession, arguments: Arguments) -> Report:
    """Rebuild a range of dates in the table that load-deliveries keeps."""
    rows = partial(read_table, spark, arguments.data_dir, f"{arguments.feed}_feed")
    warehouse = _build_warehouse(spark, arguments)
    model = FACT_MODELS[arguments.feed]
    written = maintenance.backfill(
        warehouse, model, rows, arguments.first, arguments.last
    )
    return {"facts_written": written}


def _compact(spark: SparkSession, arguments: Arguments) -> Report:
    """Merge that table's facts for buckets that were split over deliveries."""
    warehouse = _build_warehouse(spark, arguments)
    model = FACT_MODELS[arguments.feed]
    return {"facts_written": maintenance.compact(warehouse, model, arguments.date_key)}


def _expire_archive(spark: SparkSession, arguments: Arguments) -> Report:
    """Remove the deliveries that are due from the archive table."""
    warehouse = _build_warehouse(spark, arguments)
    feed = FEEDS[arguments.feed]
    return {
        "deliveries_expired": hourly_load.expire_archive(
            warehouse, feed, *_get_expiry_options(arguments)
        )
    }


def _expire_files(spark: SparkSession, arguments: Arguments) -> Report:
    """Move a feed folder's files that are due from the stored listing to expired_files."""
    warehouse = _build_warehouse(spark, arguments)
    if arguments.store:
        retention.overwrite_listing(
            warehouse, list_archive_files(spark, arguments.store)
        )
    elif arguments.listing_from:
        listing = read_table(spark, arguments.listing_from, "archive_listing")
        retention.overwrite_listing(warehouse, listing)
    expired = retention.expire_files(
        warehouse, [arguments.feed], *_get_expiry_options(arguments)
    )
    return {"files_expired": expired}


def _unused_folders(spark: SparkSession, arguments: Arguments) -> Report:
    """List the warehouse's folders whose rows were replaced or expired, and may be deleted."""
    return {"unused_folders": _build_warehouse(spark, arguments).unused_folders()}


def _query(spark: SparkSession, arguments: Arguments) -> Report:
    """Run a ready-made query over a data folder and write its result as Parquet."""
    discover_queries()[arguments.name](spark, arguments.data_dir).write.parquet(
        arguments.output
    )
    return {"output": arguments.output}


def _build_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(spark, arguments.warehouse, arguments.location)


def _read_feed_tables(
    spark: SparkSession, arguments: Arguments
) -> tuple[DataFrame, DataFrame]:
    # In this order, every delivery that is seen has its rows among the files that are seen.
    deliveries = read_table(spark, arguments.data_dir, "deliveries")
    return read_table(spark, arguments.data_dir, f"{arguments.feed}_feed"), deliveries


def _build_connector(arguments: Arguments) -> Connector | None:
    return Connector(**_read_json(arguments.connector)) if arguments.connector else None


def _build_database(arguments: Arguments) -> Database | None:
    return Database(**_read_json(arguments.database)) if arguments.database else None


def _read_json(path: str) -> dict:
    """Settings come from a file so that passwords stay off the command line."""
    return json.loads(Path(path).read_text())


def _get_expiry_options(arguments: Arguments) -> tuple[date | None, int, bool]:
    return arguments.run_date, arguments.age_days, arguments.catch_up


def _format_query_list() -> str:
    entries = (
        f"  {name}\n      {query.__doc__}" for name, query in discover_queries().items()
    )
    return "\n".join(["queries:", *entries])


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="streamhealth")
    commands = parser.add_subparsers(dest="command", required=True)

    def options() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    def command(
        run: Callable[[SparkSession, Arguments], Report],
        *shared: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, parents=shared, help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    warehouse = options()
    warehouse.add_argument(
        "--warehouse", required=True, help="the catalog database to write to"
    )
    warehouse.add_argument("--location", help="its folder, if it has to be created")
    database = options()
    database.add_argument(
        "--database",
        help="a JSON file with the url and properties of a SQL database for the facts",
    )
    connector = options()
    connector.add_argument(
        "--connector",
        help="a JSON file with the format and options of a store for the records",
    )
    feed = options()
    feed.add_argument("feed", choices=FEEDS)
    export = options()
    export.add_argument("component", help="the monitored service")
    export.add_argument("path", help="a CSV file, or a folder of part files")
    export.add_argument(
        "--blank-rejects",
        action="store_true",
        help="write a blank record for each rejected one",
    )
    inbox = options()
    inbox.add_argument(
        "inbox", help="a folder of feed=<feed>/component=<component>/<export>"
    )
    data = options()
    data.add_argument("data_dir", help="the folder of Parquet tables")
    expiry = options()
    expiry.add_argument(
        "--run-date", type=date.fromisoformat, help="by default today in UTC"
    )
    expiry.add_argument("--age-days", type=int, default=retention.RETENTION_DAYS)
    expiry.add_argument(
        "--catch-up", action="store_true", help="also expire older days"
    )

    command(_load, feed, export, warehouse, database)
    command(_load_details, feed, export, warehouse, connector)
    command(_resume_copies, warehouse, database, connector)
    command(_load_inbox, inbox, warehouse, database)
    watch = command(_watch_inbox, inbox, warehouse, database)
    watch.add_argument(
        "--poll-every", help="such as '1 minute'; without it, catch up and stop"
    )
    command(_load_deliveries, feed, data, warehouse)
    withdraw = command(_withdraw, feed, warehouse)
    withdraw.add_argument("delivery_ids", type=int, nargs="+", metavar="delivery_id")
    withdraw.add_argument(
        "--data-dir", help="the feed's folder, needed if their facts were merged"
    )
    command(_compact_history, feed, warehouse)
    command(_merge_deliveries, feed, data, warehouse)
    command(_fold_deltas, feed, warehouse)
    backfill = command(_backfill, feed, data, warehouse)
    backfill.add_argument("--first", type=date.fromisoformat, required=True)
    backfill.add_argument("--last", type=date.fromisoformat, required=True)
    compact = command(_compact, feed, warehouse)
    compact.add_argument(
        "--date-key", type=int, action="append", help="yyyyMMdd; by default all"
    )
    command(_expire_archive, feed, warehouse, expiry)
    listing = command(
        _expire_files, feed, warehouse, expiry
    ).add_mutually_exclusive_group()
    listing.add_argument(
        "--store", help="first list this folder, which holds <feed>/archive/"
    )
    listing.add_argument(
        "--listing-from", help="first store this data folder's archive_listing"
    )
    command(_unused_folders, warehouse)
    query = command(_query, data)
    query.formatter_class, query.epilog = (
        argparse.RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of those below"
    )
    query.add_argument("output", help="a folder that doesn't exist yet")
    return parser
