"""Command-line interface to import invoice lines, refresh or inspect a warehouse, or run a query."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from tillroll.errors import MissingInputError, ValidationError
from tillroll.functions.calendar import WEEKDAY_NAMES
from tillroll.jobs import ingest, refresh
from tillroll.operators.exports import merge_multiline_records
from tillroll.plans.catalog import QUERIES, writes_output
from tillroll.session import build_session
from tillroll.sources.schemas import RAW_COLUMNS
from tillroll.sources.tables import INVOICE_LINES, read_export_files
from tillroll.sources.warehouse import Warehouse


def _import_csv(args: argparse.Namespace) -> None:
    """Initialize a data directory from CSV exports, quarantining invalid records in the warehouse."""
    spark = build_session(args.master)
    records_df = merge_multiline_records(read_export_files(spark, args.exports))
    lines_df = ingest.ingest_exports(Warehouse(spark, args.warehouse), records_df)
    lines_df.select(*RAW_COLUMNS).write.parquet(f"{args.data}/{INVOICE_LINES}")


def _refresh(args: argparse.Namespace) -> None:
    """Run all or selected stages from raw lines to forecast. An interrupted full run is resumed."""
    warehouse = Warehouse(build_session(args.master), args.warehouse)
    settings = refresh.Settings(
        edge_weight=args.edge_weight,
        exact_betweenness=not args.estimate_betweenness,
        closed_weekdays=tuple(map(WEEKDAY_NAMES.index, args.closed)),
        segments=args.segments,
        compared_ks=tuple(args.compare_k),
        thresholds=tuple(args.thresholds),
        top_pairs=args.top_pairs,
    )
    if args.run_id:
        warehouse = replace(warehouse, run_id=args.run_id)
    elif not args.stage:
        warehouse = refresh.next_run(warehouse, args.data, settings)
    published_stages = refresh.refresh(
        warehouse, args.data, args.stage or refresh.STAGES, settings
    )
    print(
        f"run {warehouse.run_id} published: {', '.join(published_stages) or 'nothing new'}"
    )


def _show(args: argparse.Namespace) -> None:
    """Print the path and first rows of the current version of a published table."""
    warehouse = Warehouse(build_session(args.master), args.warehouse)
    print(warehouse.path(args.stage, args.table))
    if (args.stage, args.table) == (ingest.CLEAN, ingest.CLEAN_CSV):
        df = ingest.read_published_lines(warehouse)
    else:
        df = warehouse.read(args.stage, args.table)
    df.show(args.rows, truncate=60)


def _sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement with the current transactions table as the `transactions` view."""
    spark = build_session(args.master)
    ingest.transactions(Warehouse(spark, args.warehouse)).createOrReplaceTempView(
        "transactions"
    )
    spark.sql(args.statement).show(args.rows, truncate=60)


def _list_superseded(args: argparse.Namespace) -> None:
    """List the superseded versions in a warehouse, which are safe to expire."""
    for path in Warehouse(build_session(args.master), args.warehouse).superseded():
        print(path)


def _run_query(args: argparse.Namespace) -> None:
    """Run one query, and print or save its result."""
    options = {"output_dir": args.output} if writes_output(args.name) else {}
    result_df = QUERIES[args.name](build_session(args.master), args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in QUERIES.items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillroll", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, what spark-submit was given"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    import_parser = add_command("import-csv", _import_csv)
    import_parser.add_argument("exports", help="CSV file, or folder of them")
    import_parser.add_argument(
        "data", help="folder that does not hold invoice_lines.parquet yet"
    )
    import_parser.add_argument("warehouse", help="folder to publish into")

    defaults = refresh.Settings()
    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("data", help="folder with invoice_lines.parquet")
    refresh_parser.add_argument("warehouse", help="folder to publish into")
    refresh_parser.add_argument(
        "--stage", action="append", choices=refresh.STAGES, help="may be repeated"
    )
    refresh_parser.add_argument(
        "--run-id", help="stages already published under this id are skipped"
    )
    for option, default, help_text in (
        ("--edge-weight", defaults.edge_weight, "shared invoices for an edge"),
        ("--thresholds", defaults.thresholds, "edge weights whose graphs are compared"),
        ("--top-pairs", defaults.top_pairs, "length of the list of strongest pairs"),
        ("--segments", defaults.segments, "customer segments to publish"),
        ("--compare-k", defaults.compared_ks, "numbers of segments that are compared"),
    ):
        nargs = "+" if isinstance(default, tuple) else None
        refresh_parser.add_argument(
            option, type=int, nargs=nargs, default=default, help=help_text
        )
    refresh_parser.add_argument(
        "--estimate-betweenness", action="store_true", help="for very large graphs"
    )
    refresh_parser.add_argument(
        "--closed",
        nargs="*",
        choices=WEEKDAY_NAMES,
        default=[WEEKDAY_NAMES[weekday] for weekday in defaults.closed_weekdays],
        help="weekdays without trade",
    )

    show_parser = add_command("show", _show)
    for name in ("warehouse", "stage", "table"):
        show_parser.add_argument(name)
    show_parser.add_argument("--rows", type=int, default=20)

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    sql_parser.add_argument("--rows", type=int, default=20)

    add_command("superseded", _list_superseded).add_argument("warehouse")

    query_parser = add_command("query", _run_query)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="see the list command"
    )
    query_parser.add_argument("data", help="folder with the input tables")
    query_parser.add_argument(
        "--output", help="folder for the tables that the query publishes"
    )
    query_parser.add_argument(
        "--save", help="new folder to write the result to, as Parquet"
    )
    query_parser.add_argument("--rows", type=int, default=20)

    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        args.handler(args)
    except (MissingInputError, ValidationError) as error:
        print(f"stopped: {error}", file=sys.stderr)
        return 1
    return 0
