"""Run the jobs from a shell or a scheduler: ``python -m regtrail <command> --help``."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regtrail.errors import JobError
from regtrail.functions.codes import format_codes
from regtrail.functions.text import split_tokens
from regtrail.operators.requests import (
    get_valid_requests,
    get_rejected_requests,
    parse_upload_requests,
)
from regtrail.plans import build, repair, update
from regtrail.plans.serve import lookup
from regtrail.session import start_session
from regtrail.sources.export import export_answers
from regtrail.sources.files import list_files
from regtrail.sources.uploads import load_uploads, read_uploads
from regtrail.storage.health import require_files
from regtrail.storage.scratch import materialize
from regtrail.storage.store import SNAPSHOTS, HistoryStore
from regtrail.storage.versions import COMPRESSION

Command = Callable[[HistoryStore, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the job refused or stopped early."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("regtrail").setLevel(options.log_level)
    try:
        options.run(HistoryStore(start_session(), options.store), options)
    except (JobError, ValueError) as error:
        print(f"regtrail: {error}", file=sys.stderr)
        return 1
    return 0


def _build(store: HistoryStore, options: argparse.Namespace) -> None:
    """Build snapshots and history from a folder of <month>/Estabelecimentos*.zip."""
    archives = list_files(store.spark, options.downloads)
    months = (options.start, options.end)
    if options.listings:
        pages = store.spark.read.parquet(options.listings)
        result = build.history_from_catalog(store, pages, archives, *months)
    else:
        result = build.history_from_archives(store, archives, *months)
    _status(store, options)
    if result.stopped_at:
        why = (
            f"see {result.check.report}" if result.check.report else "it has no shards"
        )
        raise JobError(f"stopped before {result.stopped_at}: {why}")


def _update(store: HistoryStore, options: argparse.Namespace) -> None:
    """Load new downloads, apply the months that are complete, and merge late shards."""
    archives = list_files(store.spark, options.downloads)
    listed = (
        store.spark.read.parquet(options.listed_shards)
        if options.listed_shards
        else None
    )
    result = update.update_from_archives(store, archives, listed, options.compression)
    _status(store, options)
    if result.stopped_at:
        raise JobError(f"stopped before {result.stopped_at}: {result.describe_wait()}")


def _adopt(store: HistoryStore, options: argparse.Namespace) -> None:
    """Start a store from existing interval tables, without copying them."""
    store.adopt(options.open_table, options.closed_parts, options.months)


def _lookup(store: HistoryStore, options: argparse.Namespace) -> None:
    """Print or export the activity codes of establishments, now or in a past month."""
    if not options.keys and not options.export:
        raise ValueError(
            "a file may hold any number of keys, so its answers need --export"
        )
    answers = lookup(
        store,
        options.keys or _read_keys_from_files(store.spark, options),
        options.as_of,
    )
    if options.export:
        print(export_answers(answers, options.export))
    else:
        for key, codes in answers.select("cnpj", format_codes("cnaes")).collect():
            print(key, codes)


def _compact(store: HistoryStore, options: argparse.Namespace) -> None:
    """Merge overlapping intervals."""
    repair.compact(store)


def _rollback(store: HistoryStore, options: argparse.Namespace) -> None:
    """Put the store back to an earlier month."""
    repair.roll_back(store, options.month)


def _withdraw(store: HistoryStore, options: argparse.Namespace) -> None:
    """Repair the history as if a faulty month had never been published."""
    repair.withdraw(store, options.month)


def _restore(store: HistoryStore, options: argparse.Namespace) -> None:
    """Rebuild lost and damaged parts of the closed history from the snapshots."""
    print("rebuilt:", *repair.restore_history(store))


def _status(store: HistoryStore, options: argparse.Namespace) -> None:
    """Show what the store holds."""
    version = store.current()
    print("version:", version.number)
    print("applied months:", *version.applied_months)
    print("snapshots:", *version.parts(SNAPSHOTS))
    readable = version.open_table_is_readable()
    print("open table:", version.open_location if readable else "unreadable")


def _unused(store: HistoryStore, options: argparse.Namespace) -> None:
    """List the folders that only older versions or failed jobs refer to."""
    print(*store.current().unused_folders(), sep="\n")


def _read_keys_from_files(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    if options.text:
        lines = spark.read.text(require_files(spark, options.text))
        return lines.select(F.explode(split_tokens("value")).alias("key_text"))
    files = load_uploads(
        spark, options.file, None, options.sep, options.column, options.sheet
    )
    asked = materialize(
        parse_upload_requests(materialize(read_uploads(files)), detect_column=True)
    )
    if (
        problem := get_rejected_requests(asked)
        .join(files, "request_id")
        .drop("file_bytes")
        .first()
    ):
        raise JobError(f"{problem.file_name}: {problem.detail or problem.status}")
    return get_valid_requests(asked).select(F.col("cnpj").alias("key_text"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="regtrail", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=logging.getLevelNamesMapping()
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Command) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        sub.add_argument("--store", required=True, help="the store's root folder")
        sub.set_defaults(run=run)
        return sub

    sub = command(_build)
    sub.add_argument("--downloads", required=True, help="the folder of month folders")
    sub.add_argument("--start", required=True, metavar="MONTH", help="the first month")
    sub.add_argument(
        "--end", metavar="MONTH", help="the last month; by default the newest"
    )
    sub.add_argument(
        "--listings", help="a table of index pages naming the published months"
    )

    sub = command(_update)
    sub.add_argument("--downloads", required=True, help="the folder of month folders")
    sub.add_argument(
        "--listed-shards", help="a table of release_month, file_name to wait for"
    )
    sub.add_argument(
        "--compression", default=COMPRESSION, help="the snapshots' Parquet codec"
    )

    sub = command(_adopt)
    sub.add_argument("--open-table", required=True, help="a Parquet file or folder")
    sub.add_argument(
        "--closed-parts", required=True, help="a Parquet file, folder or glob"
    )
    sub.add_argument(
        "--months", required=True, nargs="+", help="the months applied to them"
    )

    sub = command(_lookup)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument("keys", nargs="*", default=[], help="keys in any spelling")
    source.add_argument(
        "--file", help="a .csv, .txt or .xlsx file with a header, or a folder"
    )
    source.add_argument("--text", help="a free text file in which every token is a key")
    sub.add_argument(
        "--as-of", metavar="MONTH", help="a past month; by default the current state"
    )
    sub.add_argument(
        "--column", help="the key column of --file; by default it is detected"
    )
    sub.add_argument("--sep", help="the delimiter of --file; by default it is detected")
    sub.add_argument("--sheet", help="the sheet of --file; by default the active one")
    sub.add_argument(
        "--export", metavar="FOLDER", help="write CSV files here instead of printing"
    )

    command(_compact)
    command(_rollback).add_argument("month")
    command(_withdraw).add_argument("month")
    command(_restore)
    command(_status)
    command(_unused)
    return parser
