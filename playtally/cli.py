"""Command-line interface: `python -m playtally <command>`. Results are printed as JSON, one object per line."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from playtally.operators.ranking import LeaderboardLimits
from playtally.operators.validation import MissingColumnsError
from playtally.plans.archive_check import (
    INTACT,
    filter_damaged,
    repair_archive,
    verify_archive,
)
from playtally.plans.erasure import IncompleteErasureError
from playtally.plans.etl import EtlConfig, EtlRun, new_run_id
from playtally.plans.load import BadExportError, load_exports
from playtally.plans.lock import RunInProgressError
from playtally.plans.rebuild import rebuild_from_folder
from playtally.plans.reconciliation import ReconciliationError, reconcile
from playtally.plans.serving_history import ServingHistory
from playtally.queries import all_queries
from playtally.schemas import EXPORT_FILES, REQUIRED_COLUMNS, RESULT_TABLES
from playtally.session import build_session
from playtally.sources import storage
from playtally.sources.serving import ServingTable
from playtally.streaming.arrivals import ArrivalIngest
from playtally.streaming.notices import NoticeIngest, notices_in

_TABLES = {table.name: table for table in RESULT_TABLES}
_HANDLED_ERRORS = (
    MissingColumnsError,
    BadExportError,
    RunInProgressError,
    ReconciliationError,
    IncompleteErasureError,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command is _list_queries:
        return _list_queries()
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("playtally").setLevel(logging.INFO)
    try:
        args.command(SparkSession.getActiveSession() or build_session(args.cores), args)
    except _HANDLED_ERRORS as error:
        sys.exit(f"playtally: {error}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playtally", description=__doc__)
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores; leave out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command, parents=()) -> argparse.ArgumentParser:
        summary = inspect.getdoc(command)
        subparser = commands.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    etl = argparse.ArgumentParser(add_help=False)
    etl.add_argument(
        "--landing", required=True, help="folder in which play files arrive"
    )
    etl.add_argument("--songs", required=True, help="the catalog CSV file")
    etl.add_argument("--users", help="the users CSV file, whose header is checked")
    etl.add_argument(
        "--output",
        required=True,
        help="folder for the store, serving tables, exports and ledger",
    )
    etl.add_argument(
        "--archive", help="folder for consumed files (default: OUTPUT/archive)"
    )
    etl.add_argument("--top-songs", type=int, default=LeaderboardLimits.top_songs)
    etl.add_argument("--top-genres", type=int, default=LeaderboardLimits.top_genres)
    etl.add_argument(
        "--required-columns",
        type=json.loads,
        default={},
        help='such as \'{"users": ["user_id"]}\'',
    )
    etl.add_argument(
        "--prune", action="store_true", help="delete served keys that no longer exist"
    )
    etl.add_argument(
        "--recursive", action="store_true", help="also take play files from subfolders"
    )
    etl.add_argument(
        "--archive-all",
        action="store_true",
        help="also archive landed objects that are not read",
    )
    etl.add_argument(
        "--monthly-exports",
        action="store_true",
        help="export by month, and only the changed months",
    )
    etl.add_argument(
        "--quote-escape",
        default=EtlConfig.quote_escape,
        help="'\"' for files that double their quotes",
    )

    add_command("run", _run, [etl]).add_argument("--run-id")
    add_command("validate", _validate, [etl])
    add_command("transform", _transform, [etl])
    add_command("archive", _archive, [etl]).add_argument("--run-id")
    add_command("refresh", _refresh, [etl]).add_argument("--run-id")
    add_command("audit", _audit, [etl])
    add_command("status", _status, [etl]).add_argument(
        "--depth", type=int, default=1, help="how deep to show subfolders"
    )
    add_command("reconcile", _reconcile, [etl]).add_argument("--run-id", required=True)
    erase = add_command("erase", _erase, [etl])
    erase.add_argument("--run-id")
    erase.add_argument(
        "--dry-run", action="store_true", help="only count what would be erased"
    )
    watch = add_command("watch", _watch, [etl])
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, stop when nothing is waiting"
    )
    watch.add_argument(
        "--max-files", type=int, help="the most files that one run takes"
    )
    watch.add_argument(
        "--history",
        action="store_true",
        help="log every run with what waited and what was served",
    )
    follow = add_command("follow", _follow, [etl])
    follow.add_argument(
        "--notices",
        required=True,
        help="folder in which JSON Lines files of upload events appear",
    )
    follow.add_argument(
        "--key-path",
        default="$.object_key",
        help="where an event has the key of its object",
    )
    follow.add_argument(
        "--key-prefix", default="", help="the landing folder's own part of those keys"
    )
    follow.add_argument(
        "--every", help="such as '1 minute'; without it, stop when no notice is waiting"
    )
    follow.add_argument(
        "--sweep-every",
        help="with --every, also list the landing folder this often, such as '1 day'",
    )
    verify = add_command("verify-archive", _verify_archive, [etl])
    verify.add_argument(
        "--repair",
        action="store_true",
        help="restore missing and damaged copies from their originals",
    )

    rebuild = add_command("rebuild", _rebuild)
    rebuild.add_argument("--archive", required=True)
    rebuild.add_argument("--songs", required=True, help="the catalog CSV file")
    rebuild.add_argument(
        "--output",
        required=True,
        help="folder for the new store, serving tables and exports",
    )
    rebuild.add_argument("--top-songs", type=int, default=LeaderboardLimits.top_songs)
    rebuild.add_argument("--top-genres", type=int, default=LeaderboardLimits.top_genres)
    rebuild.add_argument(
        "--recursive",
        action="store_true",
        help="if the runs took play files from subfolders",
    )
    rebuild.add_argument("--quote-escape", default=EtlConfig.quote_escape)

    load = add_command("load", _load)
    load.add_argument("--exports", required=True)
    load.add_argument("--serving", required=True)

    record = add_command("record-loads", _record_loads)
    record.add_argument(
        "--loads",
        required=True,
        help="Parquet table of load_id, object_key and file_text",
    )
    record.add_argument("--history", required=True)

    restore = add_command("restore", _restore)
    restore.add_argument("load_id", type=int)
    restore.add_argument("--history", required=True)
    restore.add_argument("--serving", required=True)

    lookup = add_command("lookup", _lookup)
    lookup.add_argument("table", choices=_TABLES)
    lookup.add_argument("key", help="'<day>#<genre>', or the day alone for top_genres")
    lookup.add_argument("--serving", required=True)

    add_command("queries", _list_queries)
    query = add_command("query", _query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("--data", required=True, help="folder of raw Parquet tables")
    query.add_argument(
        "--save",
        help="write the result to this new Parquet folder instead of printing it",
    )
    return parser


def _build_config(args: argparse.Namespace) -> EtlConfig:
    return EtlConfig(
        landing_folder=args.landing,
        songs_file=args.songs,
        users_file=args.users,
        output_folder=args.output,
        archive_folder=args.archive,
        required_columns=REQUIRED_COLUMNS | args.required_columns,
        limits=LeaderboardLimits(args.top_songs, args.top_genres),
        prune=args.prune,
        recursive=args.recursive,
        quote_escape=args.quote_escape,
        archive_all=args.archive_all,
        monthly_exports=args.monthly_exports,
    )


def _print_rows(df: DataFrame) -> None:
    for line in df.toJSON().toLocalIterator():
        print(line)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate, store, publish, export and archive the pending play files."""
    print(json.dumps(asdict(EtlRun(spark, _build_config(args), args.run_id).run())))


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the headers of the catalog, the users file and the pending play files."""
    print(json.dumps({"play_files": EtlRun(spark, _build_config(args)).check()}))


def _transform(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the pending play files and export the results of the whole store as JSON Lines."""
    EtlRun(spark, _build_config(args)).transform()


def _archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Archive everything that is pending in the landing folder without processing it."""
    print(
        json.dumps(
            asdict(EtlRun(spark, _build_config(args), args.run_id).archive_everything())
        )
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Republish and re-export all days from the store, without ingesting any files."""
    print(json.dumps(asdict(EtlRun(spark, _build_config(args), args.run_id).refresh())))


def _audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compare the serving tables with a full recomputation. If any days differ, list them and fail."""
    differences = EtlRun(spark, _build_config(args)).audit()
    _print_rows(differences.orderBy("result_name", "listen_date"))
    if not differences.isEmpty():
        sys.exit(
            "playtally: the serving tables differ from the store; `refresh` publishes them again"
        )


def _status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show each folder's backlog, how long it has been pending, and the space still used by consumed files."""
    _print_rows(
        EtlRun(spark, _build_config(args)).inventory(args.depth).orderBy("folder")
    )


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reconcile every object a run archived, and fail if the listing, store, serving tables and manifest disagree."""
    _print_rows(reconcile(spark, _build_config(args), args.run_id).orderBy("path"))


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase listeners missing from the users file from the store and results, and exclude them from future runs."""
    run = EtlRun(spark, _build_config(args), args.run_id)
    print(json.dumps(asdict(run.preview_erasure() if args.dry_run else run.erase())))


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a run whenever play files arrive."""
    watcher = ArrivalIngest(spark, _build_config(args), args.history)
    watcher.start(args.every, args.max_files).awaitTermination()
    if watcher.failure:
        raise watcher.failure


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a run for only the play files named in upload notifications, without listing the landing folder."""
    job = NoticeIngest(spark, _build_config(args))
    events = storage.create_file_stream_reader(spark, None).text(args.notices)
    streaming_query = job.follow(
        notices_in(events, args.key_path, args.key_prefix), args.every
    )
    if args.every and args.sweep_every:
        job.start(args.sweep_every)
    streaming_query.awaitTermination()
    if job.failure:
        raise job.failure


def _verify_archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify the content of every archived copy, list those that are not intact, and fail if any remain damaged."""
    run = EtlRun(spark, _build_config(args))
    reports_folder = storage.join(args.output, "archive_checks")
    archive_root = run.config.archive_root
    check_id = run.manifest.run_id
    with run.lock():
        findings = verify_archive(run.ledger, archive_root, reports_folder, check_id)
        restored_count = repair_archive(findings, archive_root) if args.repair else 0
    _print_rows(findings.filter(findings.status != INTACT).orderBy("archive_key"))
    if damaged_count := filter_damaged(findings).count() - restored_count:
        sys.exit(
            f"playtally: {damaged_count} archived copies are damaged; see {storage.join(reports_folder, check_id)}"
        )


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the store and all results from the archive and the catalog, and count archived objects by outcome."""
    limits = LeaderboardLimits(args.top_songs, args.top_genres)
    outcomes = rebuild_from_folder(
        spark,
        args.archive,
        args.songs,
        args.output,
        limits,
        args.quote_escape,
        args.recursive,
    )
    print(json.dumps(dict(outcomes.groupBy("fate").count().collect()), sort_keys=True))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert JSON Lines exports into the serving tables."""
    print(json.dumps(load_exports(spark, args.exports, args.serving, new_run_id())))


def _record_loads(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append newer loads to the version history of the serving tables, and list all failed loads."""
    history = ServingHistory(spark, args.history)
    history.extend(
        spark.read.schema(EXPORT_FILES).parquet(storage.literal_path(args.loads))
    )
    _print_rows(history.failed_loads.read().orderBy("load_id"))


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Restore the serving tables to their state after a recorded load."""
    ServingHistory(spark, args.history).restore(args.load_id, args.serving)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch one key from a serving table."""
    _print_rows(ServingTable(spark, args.serving, _TABLES[args.table]).lookup(args.key))


def _list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a built-in query over a folder of raw Parquet tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.save:
        result.write.parquet(args.save)
    else:
        _print_rows(result)
