"""Keep a marketplace seller's books and reorder advice up to date."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from stallbook.catalog import JOBS
from stallbook.plans.drop_folder import load_deliveries
from stallbook.plans.tabulation import write_input_tables
from stallbook.reports.quality import find_ledger_total_mismatches
from stallbook.schemas import CANCELLED_SCHEMA, SALES_SCHEMA
from stallbook.session import build_session
from stallbook.settings import Settings
from stallbook.sources.books import Warehouse
from stallbook.sources.deliveries import read_deliveries
from stallbook.sources.filesystem import HadoopFolder, escape_glob
from stallbook.sources.spreadsheets import (
    read_workbook,
    with_workbook_headers,
    write_csv,
)

_BOOK_TABLES = {
    "sales": Warehouse.sales,
    "ledger": Warehouse.ledger,
    "cancelled": Warehouse.cancelled,
    "inventory": lambda warehouse: warehouse.inventory.read(),
    "rejects": Warehouse.rejects,
    "skipped": Warehouse.skipped,
}
# argparse keyword arguments for each setting type. List settings can only be set from Python.
_OPTION_KWARGS_BY_TYPE = {
    str: {},
    int: {"type": int},
    date: {"type": date.fromisoformat},
    bool: {"action": argparse.BooleanOptionalAction},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    args.command(args)


def _run(args: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(args.master), args.books)
    added_df = load_deliveries(
        warehouse, read_deliveries(warehouse.spark, args.drop_folder), _settings(args)
    )
    print(
        f"Order lines added: {added_df.count()}. Files set aside: {warehouse.rejects().count()}."
    )


def _import_history(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    warehouse = Warehouse(spark, args.books)
    if warehouse.finished_loads():
        raise SystemExit(
            "These books are in use already. A history can only be imported into new ones."
        )

    def read(path: str, schema: StructType) -> DataFrame:
        return (
            read_workbook(spark, path, schema)
            if path.endswith(".xlsx")
            else spark.read.parquet(escape_glob(path))
        )

    warehouse.open_with(
        read(args.history, SALES_SCHEMA),
        read(args.cancelled, CANCELLED_SCHEMA) if args.cancelled else None,
    )
    warehouse.rebuild_ledger()
    print(f"Order lines imported: {warehouse.sales().count()}.")


def _rebuild_ledger(args: argparse.Namespace) -> None:
    _open_existing_books(args).rebuild_ledger()


def _compact(args: argparse.Namespace) -> None:
    _open_existing_books(args).compact()


def _check(args: argparse.Namespace) -> None:
    warehouse = _open_existing_books(args)
    print(
        f"Loads finished: {len(warehouse.finished_loads())}. Drops waiting for a feed: {warehouse.skipped().count()}."
    )
    for folder in warehouse.obsolete_folders():
        print(f"May be deleted: {folder}")
    if mismatch_count := find_ledger_total_mismatches(
        warehouse.sales(), warehouse.ledger()
    ).count():
        raise SystemExit(
            f"The ledger differs from the sales table in {mismatch_count} totals. Run rebuild-ledger."
        )
    print("The ledger agrees with the sales table.")


def _export(args: argparse.Namespace) -> None:
    df = _BOOK_TABLES[args.table](_open_existing_books(args))
    df = with_workbook_headers(df) if args.workbook_headers else df
    if args.parquet:
        df.write.parquet(args.to)
    else:
        write_csv(df, args.to)


def _tabulate(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    write_input_tables(
        read_deliveries(spark, args.drop_folder),
        Warehouse(spark, args.books).sales(),
        args.to,
        _settings(args),
    )


def _run_job(args: argparse.Namespace) -> None:
    job = JOBS[args.name]
    available_kwargs = {"output": args.output, "settings": _settings(args)}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(build_session(args.master), args.data, **job_kwargs)
    if args.csv:
        write_csv(result_df, args.csv)
    elif args.parquet:
        result_df.write.parquet(args.parquet)
    else:
        result_df.show()


def _list_jobs(_args: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def _open_existing_books(args: argparse.Namespace) -> Warehouse:
    spark = build_session(args.master)
    if not HadoopFolder(spark, args.books).exists():
        raise SystemExit(f"There are no books in {args.books}.")
    return Warehouse(spark, args.books)


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{
            field.name: getattr(args, field.name)
            for field in fields(Settings)
            if field.name in args
        }
    )


def _build_parser() -> argparse.ArgumentParser:
    spark_opts, warehouse_opts, settings_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    spark_opts.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    warehouse_opts.add_argument(
        "--books", required=True, help="the folder of the stored tables"
    )
    settings_group = settings_opts.add_argument_group("settings")
    for field in fields(Settings):
        if field.type in _OPTION_KWARGS_BY_TYPE:
            option = "--" + field.name.replace("_", "-")
            option_kwargs = _OPTION_KWARGS_BY_TYPE[field.type]
            settings_group.add_argument(
                option,
                default=field.default,
                help="default: %(default)s",
                **option_kwargs,
            )

    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    run_parser = add_command(
        "run",
        _run,
        "load the new exports in a folder and refresh the reorder advice",
        spark_opts,
        warehouse_opts,
        settings_opts,
    )
    run_parser.add_argument("drop_folder")

    history_parser = add_command(
        "import-history",
        _import_history,
        "open new books with earlier order lines",
        spark_opts,
        warehouse_opts,
    )
    history_parser.add_argument("history", help="an .xlsx workbook or a Parquet table")
    history_parser.add_argument(
        "--cancelled", help="likewise, the earlier failed payments"
    )

    add_command(
        "rebuild-ledger",
        _rebuild_ledger,
        "work the ledger out afresh from the sales table",
        spark_opts,
        warehouse_opts,
    )

    add_command(
        "compact",
        _compact,
        "merge the files of all loads so far, which makes the books quicker to read",
        spark_opts,
        warehouse_opts,
    )

    add_command(
        "check",
        _check,
        "compare the ledger with the sales table, and list what may be deleted",
        spark_opts,
        warehouse_opts,
    )

    export_parser = add_command(
        "export",
        _export,
        "copy a table of the books for another program to read",
        spark_opts,
        warehouse_opts,
    )
    export_parser.add_argument("table", choices=_BOOK_TABLES)
    export_parser.add_argument("--to", required=True, help="a new folder")
    export_parser.add_argument(
        "--parquet", action="store_true", help="write Parquet instead of CSV"
    )
    export_parser.add_argument(
        "--workbook-headers",
        action="store_true",
        help="head the columns as the seller's sheets do",
    )

    tabulate_parser = add_command(
        "tabulate",
        _tabulate,
        "turn exports and books into input tables for the jobs",
        spark_opts,
        warehouse_opts,
        settings_opts,
    )
    tabulate_parser.add_argument("drop_folder")
    tabulate_parser.add_argument(
        "--to", required=True, help="the folder of input tables"
    )

    job_parser = add_command(
        "job",
        _run_job,
        "run a job on a folder of input tables",
        spark_opts,
        settings_opts,
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument(
        "--output", help="the folder for the tables that the job keeps"
    )
    format_group = job_parser.add_mutually_exclusive_group()
    format_group.add_argument(
        "--csv",
        help="a new folder for the result; without one, its first rows are shown",
    )
    format_group.add_argument("--parquet", help="likewise, as Parquet")

    add_command("jobs", _list_jobs, "list the jobs")
    return parser
