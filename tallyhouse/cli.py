"""Command-line interface with one subcommand per job, each operating on the warehouse at `--root`."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import (
    adhoc,
    daily,
    gold,
    index,
    metrics,
    objects,
    reports,
    silver,
)
from tallyhouse.plans.warehouse import Warehouse
from tallyhouse.schemas import GOLD
from tallyhouse.session import build_session
from tallyhouse.sources.chunk_index import IndexEmpty
from tallyhouse.sources.database import Database
from tallyhouse.sources.layers import Layer
from tallyhouse.sources.markdown import read_markdown_folder, write_markdown_folder

# Read secrets from the environment because command-line arguments are visible in process listings.
SALT_ENV_VAR = "TALLYHOUSE_SALT"
NEW_SALT_ENV_VAR = "TALLYHOUSE_NEW_SALT"
DB_CREDENTIAL_ENV_VARS = {
    "user": "TALLYHOUSE_DB_USER",
    "password": "TALLYHOUSE_DB_PASSWORD",
}


def _read_salt(env_var: str = SALT_ENV_VAR) -> str:
    if not os.environ.get(env_var):
        raise SystemExit(f"Set {env_var} to the salt for account pseudonyms")
    return os.environ[env_var]


def _get_database(url: str | None) -> Database | None:
    credentials = {
        option: os.environ[env_var]
        for option, env_var in DB_CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(url, credentials) if url else None


def _show(df: DataFrame, limit: int = adhoc.MAX_ROWS) -> None:
    df.show(limit, truncate=False)


def _reload(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Rebuild the warehouse from a CSV extract, or resume an interrupted reload."""
    database = _get_database(args.database)
    stages = daily.daily_reload(
        spark,
        args.extract,
        warehouse.root,
        _read_salt(),
        database,
        multiline=args.multiline,
    )
    print("Finished", ", ".join(stages))


def _merge(spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Merge a CSV delivery into the warehouse without a full reload."""
    changed_months = daily.daily_merge(
        spark,
        args.delivery,
        args.date,
        warehouse.root,
        _read_salt(),
        _get_database(args.database),
    )
    print("Changed months:", ", ".join(changed_months) or "none")


def _rotate(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Rotate the salt and regenerate all account pseudonyms."""
    salts = _read_salt(), _read_salt(NEW_SALT_ENV_VAR)
    line_count = silver.rotate_salt(
        spark, warehouse.bronze, warehouse.silver, *salts, _get_database(args.database)
    )
    print(f"Renewed {line_count} lines; from now on set {SALT_ENV_VAR} to the new salt")
    print("The old pseudonyms stay in the superseded folders until you remove those")


def _compact(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Compact the incremental files that merges and edits added to silver and the search index."""
    line_count = silver.compact_silver(spark, warehouse.silver)
    chunk_count = index.compact_index(spark, warehouse.index)
    print(f"Compacted {line_count} lines and {chunk_count} chunks")


def _list_superseded(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """List folders that are no longer referenced by any published table."""
    gold_paths = [
        f"{warehouse.gold}/{name}"
        for name in (*GOLD, "totals/invoices", "totals/products")
    ]
    for path in (
        warehouse.bronze,
        warehouse.silver,
        *gold_paths,
        warehouse.objects,
        warehouse.index,
    ):
        for folder in Layer.open(spark, path).superseded_folders():
            print(folder)


def _export(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Export the five published tables to a new folder as plain Parquet for external tools."""
    for name, df in adhoc.published_tables(
        spark, warehouse.silver, warehouse.gold
    ).items():
        df.write.parquet(f"{args.folder}/{name}")


def _publish_objects(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Publish customers, transactions, products and transaction lines as linked tables."""
    objects.publish_business_objects(spark, warehouse.silver, warehouse.objects)
    for name, df in objects.read_business_objects(spark, warehouse.objects).items():
        print(f"{name}: {df.count()}")


def _show_anomalies(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Show the anomalies flagged in the current reports."""
    _show(reports.read_anomalies(spark, warehouse.reports).orderBy("period", "kind"))


def _refresh_reports(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Refresh the five reports if the warehouse has changed."""
    options = {"force": args.force, "check_only": args.check_only}
    print(
        reports.refresh_reports(
            spark, warehouse.silver, warehouse.gold, warehouse.reports, **options
        )
    )
    if args.export:
        write_markdown_folder(
            reports.read_reports(spark, warehouse.reports), args.export
        )


def _rebuild_index(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Rebuild the search index from the stored reports or a folder of Markdown files."""
    reports_df = reports.read_reports(spark, warehouse.reports)
    result = index.build_index(
        read_markdown_folder(spark, args.folder) if args.folder else reports_df,
        warehouse.index,
    )
    if result.status != "indexed":
        raise SystemExit(f"The old index stays: {result.status}")
    print(
        f"Indexed {result.chunks} chunks from {result.sources} documents; {result.set_aside.count()} set aside"
    )


def _show_metric(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Show a named metric."""
    print(metrics.METRICS[args.metric_id].description)
    _show(metrics.run_metric(spark, warehouse.gold, args.metric_id))


def _run_sql(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Run a single read-only query against the published tables."""
    console = adhoc.open_console(spark, warehouse.silver, warehouse.gold)
    result = adhoc.run_query(
        console, args.query, args.max_rows, args.timeout, args.schema
    )
    if result.status != "ok":
        raise SystemExit(f"{result.status}: {result.message}")
    _show(result.rows, args.max_rows)
    if result.truncated:
        print(f"Cut off after {result.row_count} rows")


def _run_script(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Run every statement in a SQL file against the published tables and preview each result."""
    console = adhoc.open_console(spark, warehouse.silver, warehouse.gold)
    results = adhoc.run_script(
        console, args.file.read_text(encoding="utf-8"), args.schema, args.timeout
    )
    for statement_number, result in enumerate(results, 1):
        print(
            f"Statement {statement_number}: {result.status}: {result.message or f'{result.row_count} rows'}"
        )
        if result.rows is not None:
            _show(result.rows.orderBy(1))
    if args.output:
        adhoc.answer_cells(console, results).write.parquet(args.output)
    if any(result.status != "ok" for result in results):
        raise SystemExit("Not every statement ran")


def _search(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Search the index for the sections most similar to each question."""
    questions_df = spark.createDataFrame(
        list(enumerate(args.questions, 1)), "question_id bigint, question string"
    )
    try:
        _show(
            index.search_reports(questions_df, warehouse.index, args.hits).orderBy(
                "question_id", "rank"
            )
        )
    except IndexEmpty as exc:
        raise SystemExit(str(exc)) from None


def _reconcile(
    spark: SparkSession, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Reconcile published revenue against the silver lines and fail on any mismatch."""
    mismatches_df = gold.reconcile(spark, warehouse.silver, warehouse.gold).filter(
        "NOT ok"
    )
    if not mismatches_df.isEmpty():
        _show(mismatches_df.orderBy("period"))
        raise SystemExit("The gold tables do not match silver")
    print("The gold tables match silver")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--root", required=True, help="folder of the warehouse")
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__)
        subparser.set_defaults(run=handler)
        return subparser

    reload_parser = add_command("reload", _reload)
    reload_parser.add_argument("extract", help="CSV file or folder")
    reload_parser.add_argument(
        "--no-multiline",
        dest="multiline",
        action="store_false",
        help="promise that no field holds a line break",
    )
    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("delivery", help="CSV file or folder")
    merge_parser.add_argument(
        "date",
        type=date.fromisoformat,
        help="the day that identifies it, as YYYY-MM-DD",
    )
    for load_parser in (reload_parser, merge_parser, add_command("rotate", _rotate)):
        load_parser.add_argument(
            "--database", metavar="JDBC_URL", help="also publish the tables there"
        )
    add_command("compact", _compact)
    add_command("superseded", _list_superseded)
    add_command("export", _export).add_argument("folder")
    add_command("objects", _publish_objects)
    add_command("anomalies", _show_anomalies)
    reports_parser = add_command("reports", _refresh_reports)
    reports_parser.add_argument(
        "--force", action="store_true", help="rewrite them in any case"
    )
    reports_parser.add_argument(
        "--check-only", action="store_true", help="write nothing"
    )
    reports_parser.add_argument(
        "--export", metavar="FOLDER", help="also write them there as .md files"
    )
    add_command("index", _rebuild_index).add_argument("folder", nargs="?")
    add_command("metric", _show_metric).add_argument(
        "metric_id", choices=sorted(metrics.METRICS)
    )
    sql_parser = add_command("sql", _run_sql)
    sql_parser.add_argument("query")
    sql_parser.add_argument("--max-rows", type=int, default=adhoc.MAX_ROWS)
    script_parser = add_command("script", _run_script)
    script_parser.add_argument("file", type=Path)
    script_parser.add_argument(
        "--output", metavar="FOLDER", help="write every cell of every answer there"
    )
    for query_parser in (sql_parser, script_parser):
        query_parser.add_argument(
            "--schema",
            default=adhoc.SCHEMA,
            help="the one schema under which tables may be named",
        )
        query_parser.add_argument("--timeout", type=float, metavar="SECONDS")
    search_parser = add_command("search", _search)
    search_parser.add_argument("questions", nargs="+")
    search_parser.add_argument("--hits", type=int, default=index.HITS_PER_QUESTION)
    add_command("reconcile", _reconcile)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the command-line arguments) and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    try:
        args.run(build_session(), Warehouse(args.root), args)
    except silver.SaltMismatch as exc:
        raise SystemExit(str(exc)) from None


if __name__ == "__main__":
    main()
