"""The command line. Each command runs one job on the locations it is given.

The session takes its master and its settings from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, greatest, lit

from dropmill import queries
from dropmill.errors import DropmillError
from dropmill.functions.quoting import RFC_4180, QuoteConfig
from dropmill.functions.text import BACKSLASH, QUOTE
from dropmill.operators import dialects
from dropmill.operators.dependencies import discover_dataset_dependencies
from dropmill.plans import (
    compaction,
    convert,
    extract,
    extracted,
    output_zone,
    population,
    salvage,
    splitting,
    typed_tables,
)
from dropmill.plans.intake import Intake, find_contained_members, list_datasets
from dropmill.plans.landing_tables import LandingTables
from dropmill.sinks.indexed import ROWS_PER_FILE, IndexedExport
from dropmill.sources.archive_source import VERIFY_MODES
from dropmill.sources.blocks import read_blocks
from dropmill.sources.landing import list_all_archives
from dropmill.sources.registry import Registry
from dropmill.streaming.archives import convert_new_archives
from dropmill.workspace import intermediates, get_shared_folder

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]

_PATH_OPTIONS = {
    "landing": "the folder that holds the monthly directories",
    "registry": "the schema registry, a JSON file",
    "extraction": "the folder that holds the unpacked members, by month",
    "output": "the folder into which results are published",
    "staging": "the folder that holds <period>/<keyword>/part-*",
    "state": "the folder in which progress is kept between runs",
    "snapshot": "the folder that holds the snapshot's Parquet tables",
    "parts": "a folder of staging directories, or a zone of datasets",
    "file": "a delimited file with a header",
    "table": "the folder of a stored table",
    "export": "the folder of an indexed export",
    "history": "a Parquet table of all the rows that were merged",
    "reviews": "a Parquet table with load_id and faulty",
}


def _log_dataset_counts(datasets: Sequence[Row]) -> None:
    for period, keyword, n_members, n_records in datasets:
        log.info(
            "%s/%s: %d records from %d members", period, keyword, n_records, n_members
        )


def _dialect_from_args(args: argparse.Namespace) -> dialects.Dialect:
    return dialects.Dialect(
        **{field.name: getattr(args, field.name) for field in fields(dialects.Dialect)}
    )


def _show_or_save(df: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(truncate=60)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Test and route the latest directory, and fail if any of it can't be used. Publishes nothing."""
    intake = Intake.of_latest(spark, args.landing, Registry.load(args.registry))
    _log_dataset_counts(list_datasets(intake.members))
    intake.require_clean(args.reports or get_shared_folder(spark))


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert the archives of the latest monthly directory."""
    option_names = (
        "on_collision",
        "single_file",
        "strict",
        "max_member_bytes",
        "decompress",
    )
    options = {name: getattr(args, name) for name in option_names}
    paths = args.landing, args.registry, args.extraction, args.output
    _log_dataset_counts(
        convert.convert_latest(
            spark, *paths, **options, dialect=_dialect_from_args(args)
        ).datasets
    )


def _preview(spark: SparkSession, args: argparse.Namespace) -> None:
    """Count the lines that ``convert`` would add and remove, and publish nothing."""
    changes = convert.preview_latest(spark, args.landing, args.registry, args.output)
    delta = col("n_after") - col("n_before")
    added, removed = (F.sum(greatest(n, lit(0))) for n in (delta, -delta))
    changes.groupBy("period", "keyword").agg(
        added.alias("added"), removed.alias("removed")
    ).show()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert every month."""
    paths = args.landing, args.registry, args.output
    options = {
        "single_file": args.single_file,
        "dialect": _dialect_from_args(args),
        "decompress": args.decompress,
    }
    _log_dataset_counts(convert.convert_all(spark, *paths, **options).datasets)


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Convert again the months with archives that are newer than what is published of them."""
    convert.convert_stale(spark, args.landing, args.registry, args.output).show()


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the archives that have landed since the last run, in any month."""
    convert_new_archives(
        spark, args.landing, Registry.load(args.registry), args.output, args.state
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack the latest directory, or every archive into a folder of its own."""
    job = extract.extract_all if args.all_months else extract.extract_latest
    log.info(
        "%d files written",
        job(spark, args.landing, args.extraction, args.reports).count(),
    )


def _salvage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the intact members of cut or damaged archives."""
    members = salvage.salvage_archives(
        list_all_archives(spark, args.landing), args.output
    )
    log.info("%d members recovered", members.where("written").count())


def _convert_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish files that are already unpacked, each replacing the file of its month and keyword."""
    files = extracted.list_extracted(spark, args.extraction, args.period)
    extracted.convert_files(files, Registry.load(args.registry), args.output).show(
        truncate=False
    )


def _load_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load every month into one typed Parquet table per keyword."""
    entries = typed_tables.load_tables(spark, args.landing, args.registry, args.output)
    log.info("tables loaded: %s", [entry.keyword for entry in entries])


def _merge_parts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the part files of one staging directory into one file with a single header."""
    output_zone.merge_parts(
        spark, args.staging, [(args.period, args.keyword)], args.output
    )


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """After a crash, publish the staged writes that had finished."""
    for directory, action in output_zone.resume_publishing(
        spark, args.staging, args.output
    ).items():
        log.info("%s/%s: %s", *directory, action)


def _upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the published files that carry an older header."""
    for file in output_zone.migrate_outdated_files(
        spark, args.output, Registry.load(args.registry)
    ):
        log.info("%s/%s: rewritten", *file)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Pack the small parts of staging directories or of a zone of datasets into files of a target size."""
    index = compaction.compact_parts(spark, args.parts, args.output, args.target_bytes)
    log.info(
        "%d parts packed into %d files",
        *index.agg(count("*"), count_distinct("out_file")).first(),
    )


def _split(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut a large delimited file between records into pieces that each have the header."""
    quote_config = QuoteConfig(args.delimiter, args.quote, args.escape)
    pieces = splitting.split_file(
        spark, args.file, args.output, args.piece_bytes, quote_config
    )
    log.info("%d pieces written", pieces.count())


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export a table as delimited files with an index of the ranges of some columns."""
    IndexedExport.write(
        spark.read.parquet(args.table), args.export, args.columns, args.file_rows
    )


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Read a range of an indexed column from an export, opening only the files that can hold it."""
    _show_or_save(
        IndexedExport.open(spark, args.export).read(
            {args.column: (args.low, args.high)}
        ),
        args,
    )


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take the loads that are marked faulty back out of the table of current observations."""
    history = spark.read.parquet(args.history)
    faulty_loads = spark.read.parquet(args.reviews).where("faulty")
    rollback_log = population.roll_back_loads(
        population.open_current_table(spark, args.table), history, faulty_loads
    )
    _show_or_save(rollback_log.where("action != 'kept'"), args)


def _resends(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the members of any month whose records are mostly contained in another member."""
    intake = Intake.of_all(spark, args.landing, Registry.load(args.registry))
    _show_or_save(find_contained_members(intake, args.percent), args)


def _keys(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find each dataset's minimal keys and column dependencies in the archives of all months."""
    intake = Intake.of_all(spark, args.landing, Registry.load(args.registry))
    _show_or_save(
        discover_dataset_dependencies(
            read_blocks(intake.members, ["keyword"]), intake.registry, args.percent
        ),
        args,
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run SQL on {members}, {records} or {<keyword>}, straight from the archives that its filters leave."""
    tables = LandingTables(
        spark, args.landing, Registry.load(args.registry), args.verify
    )
    _show_or_save(tables.sql(args.statement), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a snapshot, and show its first rows or save all of them."""
    _show_or_save(queries.get_queries_by_name()[args.name](spark, args.snapshot), args)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dropmill", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while the job runs"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Command, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        return subparser

    check_parser = add_command("check", _check, "landing", "registry")
    convert_parser = add_command("convert", _convert, "landing", "registry", "output")
    convert_parser.add_argument(
        "--extraction", help="also keep the unpacked members in this folder"
    )
    convert_parser.add_argument(
        "--on-collision",
        choices=convert.COLLISION_RULES,
        default="union",
        help="combine the members of a keyword, or keep only the last",
    )
    convert_parser.add_argument(
        "--strict", action="store_true", help="stop on any unusable input"
    )
    convert_parser.add_argument(
        "--max-member-bytes", type=int, help="stop if a member unpacks to more"
    )
    backfill_parser = add_command(
        "backfill", _backfill, "landing", "registry", "output"
    )
    for subparser in (convert_parser, backfill_parser):
        subparser.add_argument(
            "--single-file", action="store_true", help="write <period>/<keyword>.csv"
        )
        subparser.add_argument(
            "--encoding", choices=dialects.ENCODINGS, default=dialects.UTF_8
        )
        subparser.add_argument(
            "--delimiter",
            default=",",
            help=f"of the members: a character, or {dialects.DETECT}",
        )
        subparser.add_argument(
            "--binding",
            choices=dialects.BINDINGS,
            default="position",
            help="of fields to columns",
        )
        subparser.add_argument("--quote", default=QUOTE)
        subparser.add_argument(
            "--escape",
            default=BACKSLASH,
            help=f"the quote itself if doubled, or {dialects.DETECT}",
        )
        subparser.add_argument(
            "--multi-line",
            action="store_true",
            help="quoted values may hold line breaks",
        )
        subparser.add_argument(
            "--decompress",
            action="store_true",
            help="read members named *.gz or *.bz2 as such",
        )
        subparser.add_argument("--output-delimiter", default="|")
        subparser.add_argument("--output-quote", default=QUOTE)
        subparser.add_argument("--output-escape", default=BACKSLASH)
    add_command("preview", _preview, "landing", "registry", "output")
    add_command("refresh", _refresh, "landing", "registry", "output")
    add_command("catch-up", _catch_up, "landing", "registry", "output", "state")
    extract_parser = add_command("extract", _extract, "landing", "extraction")
    extract_parser.add_argument(
        "--all-months", action="store_true", help="not only the latest directory"
    )
    for subparser in (check_parser, extract_parser):
        subparser.add_argument(
            "--reports", help="write the report below this folder, not the shared one"
        )
    add_command("salvage", _salvage, "landing", "output")
    convert_files_parser = add_command(
        "convert-files", _convert_files, "extraction", "registry", "output"
    )
    convert_files_parser.add_argument(
        "--period", action="append", help="only this month; may be repeated"
    )
    add_command("load-tables", _load_tables, "landing", "registry", "output")
    merge_parser = add_command("merge-parts", _merge_parts, "staging", "output")
    merge_parser.add_argument("period")
    merge_parser.add_argument("keyword")
    add_command("recover", _recover, "staging", "output")
    add_command("upgrade", _upgrade, "registry", "output")
    compact_parser = add_command("compact", _compact, "parts", "output")
    compact_parser.add_argument(
        "--target-bytes", type=int, default=compaction.TARGET_BYTES
    )
    split_parser = add_command("split", _split, "file", "output")
    split_parser.add_argument("--piece-bytes", type=int, required=True)
    for name in ("delimiter", "quote", "escape"):
        split_parser.add_argument(f"--{name}", default=getattr(RFC_4180, name))
    export_parser = add_command("export", _export, "table", "export")
    export_parser.add_argument(
        "columns", nargs="+", metavar="COLUMN", help="a column to index"
    )
    export_parser.add_argument("--file-rows", type=int, default=ROWS_PER_FILE)
    fetch_parser = add_command("fetch", _fetch, "export")
    fetch_parser.add_argument("column")
    fetch_parser.add_argument("--low", help="the least wanted value")
    fetch_parser.add_argument("--high", help="the greatest wanted value")
    withdraw_parser = add_command("withdraw", _withdraw, "table", "history", "reviews")
    resends_parser = add_command("resends", _resends, "landing", "registry")
    resends_parser.add_argument(
        "--percent",
        type=int,
        default=80,
        help="of a member's lines that another must have",
    )
    keys_parser = add_command("keys", _keys, "landing", "registry")
    keys_parser.add_argument(
        "--percent", type=int, default=5, help="of the records that may break a rule"
    )
    sql_parser = add_command("sql", _sql, "landing", "registry")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--verify",
        choices=VERIFY_MODES,
        default="archive",
        help="what must be intact to give rows",
    )
    query_parser = add_command("query", _query, "snapshot")
    query_parser.add_argument(
        "name", choices=sorted(queries.get_queries_by_name()), metavar="NAME"
    )
    for subparser in (
        fetch_parser,
        withdraw_parser,
        resends_parser,
        keys_parser,
        sql_parser,
        query_parser,
    ):
        subparser.add_argument(
            "--save", help="write the result to this new folder, as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if the job failed on invalid input."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("dropmill")
        .config("spark.ui.enabled", args.ui)
        .getOrCreate()
    )
    try:
        with intermediates(spark):
            args.command(spark, args)
    except DropmillError as error:
        log.error("%s", error)
        return 1
    return 0
