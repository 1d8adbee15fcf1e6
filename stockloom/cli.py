"""Command-line interface: ``python -m stockloom COMMAND``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from stockloom.plans import (
    brands,
    catalog,
    customers,
    dashboard,
    inventory,
    maintenance,
    products,
    quality,
    sales,
)
from stockloom.plans.catalog.ingest import ingest_files
from stockloom.plans.dashboard.selection import Selection
from stockloom.plans.dashboard.summary import compute_filtered_kpis
from stockloom.plans.inventory.counts import merge_stock_counts
from stockloom.plans.maintenance.refresh import STAGES, run_stages
from stockloom.plans.maintenance.setup import load_tables
from stockloom.plans.products.features import english_stop_words
from stockloom.plans.quality.validated_load import VALIDATION_MODES, load_all_validated
from stockloom.schemas import SCHEMAS, WAREHOUSE_TABLES
from stockloom.session import build_session
from stockloom.sources.exports import export_tables
from stockloom.sources.loads import LOAD_MODES
from stockloom.sources.sql_warehouse import SqlWarehouse
from stockloom.sources.tables import MissingTableError
from stockloom.sources.text_files import READ_OPTIONS, WRITE_OPTIONS, read_files
from stockloom.sources.warehouse import open_tables, open_warehouse
from stockloom.streaming.products import (
    PRODUCT_LOG,
    PRODUCT_VIEW,
    start_catalog_products,
)
from stockloom.streaming.runner import Landing
from stockloom.streaming.sales import start_daily_revenue, start_sales_load
from stockloom.streaming.stock import STOCK_LOG, STOCK_VIEW, start_stock_levels

JOB_MODULES = (
    maintenance,
    catalog,
    brands,
    quality,
    dashboard,
    sales,
    customers,
    inventory,
    products,
)
JOBS = {
    name: getattr(module, name) for module in JOB_MODULES for name in module.__all__
}

STREAMS = {
    "catalog_products": start_catalog_products,
    "stock_levels": start_stock_levels,
}
STREAMS_WITH_DIMENSIONS = {
    "sales_load": start_sales_load,
    "daily_revenue": start_daily_revenue,
}

# Maps each streaming changelog table to the view that resolves it to the current state.
LOG_TO_VIEW = {PRODUCT_LOG: PRODUCT_VIEW, STOCK_LOG: STOCK_VIEW}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stockloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingTableError, FileNotFoundError, FileExistsError) as exc:
        raise SystemExit(str(exc)) from exc


def list_jobs(_: argparse.Namespace) -> None:
    """List the available jobs and reports."""
    for module in JOB_MODULES:
        print(f"\n{module.__doc__}")
        for name in module.__all__:
            print(f"  {name:<28} {inspect.getdoc(JOBS[name]).splitlines()[0]}")


def run(options: argparse.Namespace) -> None:
    """Run a single job or report."""
    job = JOBS[options.name]
    settings = {
        "warehouse_dir": options.warehouse,
        "export_dir": options.export,
        "use_stored": options.use_stored,
        "stop_words": options.stop_words,
    }
    job_kwargs = {name: value for name, value in settings.items() if value}
    if unsupported := set(job_kwargs) - set(inspect.signature(job).parameters):
        raise SystemExit(
            f"{options.name} takes no --{unsupported.pop().removesuffix('_dir').replace('_', '-')}."
        )
    spark = build_session()
    if options.stop_words == ["english"]:
        job_kwargs["stop_words"] = english_stop_words()
    _write_or_show(job(spark, options.data, **job_kwargs), options)


def query(options: argparse.Namespace) -> None:
    """Run a SQL statement using unqualified table names. A SQL warehouse also allows inserts, new columns and views."""
    tables = open_tables(build_session(), options.data)
    tables.use()
    _write_or_show(
        (
            tables.execute(options.text)
            if isinstance(tables, SqlWarehouse)
            else tables.sql(options.text)
        ),
        options,
    )


def list_tables(options: argparse.Namespace) -> None:
    """List the tables and views with their schemas."""
    tables = open_tables(build_session(), options.data)
    for kind, names in (("table", tables.names()), ("view", tables.views())):
        for name in names:
            print(
                f"{kind} {name} ({', '.join(map(' '.join, tables.read(name).dtypes))})"
            )


def setup(options: argparse.Namespace) -> None:
    """Create any missing warehouse tables."""
    spark, root = build_session(), options.warehouse
    warehouse = (
        SqlWarehouse(spark, root, options.buckets)
        if options.sql
        else open_warehouse(spark, root)
    )
    warehouse.create(WAREHOUSE_TABLES)


def load(options: argparse.Namespace) -> None:
    """Load source tables into the warehouse."""
    if options.validate and options.mode != "append":
        raise SystemExit("A validated load always appends.")
    spark = build_session()
    source = open_tables(spark, options.data)
    warehouse = open_warehouse(spark, options.warehouse)
    if options.validate:
        reports = load_all_validated(
            source, warehouse, options.tables, options.validate
        )
        is_rejected = not all(report.published for report in reports)
    else:
        is_rejected = (
            "refused"
            in load_tables(
                source, warehouse, dict.fromkeys(options.tables, options.mode)
            ).values()
        )
    if is_rejected:
        raise SystemExit(1)


def land(options: argparse.Namespace) -> None:
    """Ingest a directory of scraped files into the staging table."""
    warehouse = open_warehouse(build_session(), options.warehouse)
    ingest_files(
        warehouse, options.folder, options.format, numbered=not options.unnumbered
    )


def merge_counts(options: argparse.Namespace) -> None:
    """Merge stock counts from a Parquet directory into the snapshot table."""
    spark = build_session()
    counts_df = read_files(spark, options.folder, "parquet", SCHEMAS["fact_inventory"])
    merge_stock_counts(open_warehouse(spark, options.warehouse), counts_df)


def compact(options: argparse.Namespace) -> None:
    """Compact a table's small incremental loads. Stop the table's stream first."""
    warehouse = open_warehouse(build_session(), options.warehouse)
    warehouse.write(
        options.table,
        warehouse.read(LOG_TO_VIEW.get(options.table, options.table)),
        mode="replace",
    )


def export(options: argparse.Namespace) -> None:
    """Export current table snapshots to fixed paths for downstream tools."""
    tables = open_tables(build_session(), options.data)
    snapshots = {name: tables.read(name) for name in options.tables}
    export_tables(tables.spark, snapshots, options.export, options.format)


def refresh(options: argparse.Namespace) -> None:
    """Refresh the catalog, brands and customer segments."""
    spark = build_session()
    source = open_tables(spark, options.data)
    warehouse = open_warehouse(spark, options.warehouse)
    run_stages(source, warehouse, options.stage or tuple(STAGES), options.run_id)


def publish_dashboard(options: argparse.Namespace) -> None:
    """Publish the datasets for all dashboard pages."""
    dashboard_filter = Selection(
        options.first_day, options.last_day, options.store, options.category
    )
    results_df = dashboard.dashboard_refresh(
        build_session(), options.data, options.warehouse, dashboard_filter
    )
    results_df.show(truncate=False)


def figures(options: argparse.Namespace) -> None:
    """Compute KPIs for a dashboard filter from the stored sales summary, without scanning the sales table."""
    dashboard_filter = Selection(
        options.first_day, options.last_day, options.store, options.category
    )
    _write_or_show(
        compute_filtered_kpis(
            open_tables(build_session(), options.data), dashboard_filter
        ),
        options,
    )


def stream(options: argparse.Namespace) -> None:
    """Incrementally update a table by streaming Parquet files from a landing directory."""
    stream_args = (
        build_session(),
        Landing(options.landing, options.every),
        options.warehouse,
    )
    if options.name in STREAMS:
        STREAMS[options.name](*stream_args).awaitTermination()
    else:
        STREAMS_WITH_DIMENSIONS[options.name](
            *stream_args, options.data or options.warehouse
        ).awaitTermination()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.out:
        df.write.save(
            options.out, format=options.format, **WRITE_OPTIONS[options.format]
        )
    else:
        df.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    data_parser = argparse.ArgumentParser(add_help=False)
    data_parser.add_argument(
        "--data", required=True, help="a warehouse, or a folder of NAME.parquet tables"
    )
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--warehouse", required=True, help="the warehouse to write to"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out",
        help="a new folder for the whole result; without it, some rows are printed",
    )
    output_parser.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")
    output_parser.add_argument(
        "--rows", type=int, default=20, help="the number of rows to print"
    )
    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument("--first-day", type=date.fromisoformat)
    filter_parser.add_argument("--last-day", type=date.fromisoformat)
    filter_parser.add_argument("--store")
    filter_parser.add_argument("--category")

    parser = argparse.ArgumentParser(
        prog="stockloom", description="Retail analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    add_command("list", list_jobs)
    add_command("tables", list_tables, data_parser)
    add_command(
        "dashboard", publish_dashboard, data_parser, warehouse_parser, filter_parser
    )
    add_command("figures", figures, data_parser, filter_parser, output_parser)
    add_command("sql", query, data_parser, output_parser).add_argument("text")
    add_command("merge-counts", merge_counts, warehouse_parser).add_argument("folder")
    add_command("compact", compact, warehouse_parser).add_argument("table")

    subparser = add_command("setup", setup, warehouse_parser)
    subparser.add_argument(
        "--sql", action="store_true", help="make a warehouse of bucketed catalog tables"
    )
    subparser.add_argument(
        "--buckets",
        type=int,
        help="their number of buckets; by default the shuffle partitions",
    )

    subparser = add_command("run", run, data_parser, output_parser)
    subparser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of those that 'list' shows"
    )
    subparser.add_argument(
        "--warehouse", help="where a job stores its tables; without it, a trial run"
    )
    subparser.add_argument("--export", help="where an export puts its files")
    subparser.add_argument(
        "--use-stored",
        action="store_true",
        help="use the last stored segments or clusters",
    )
    subparser.add_argument(
        "--stop-words",
        nargs="+",
        help="words to leave out of descriptions, or just 'english'",
    )

    subparser = add_command("load", load, data_parser, warehouse_parser)
    subparser.add_argument("tables", nargs="+")
    subparser.add_argument("--mode", choices=LOAD_MODES, default="append")
    subparser.add_argument(
        "--validate",
        choices=VALIDATION_MODES,
        help="refuse rows or loads that break a rule",
    )

    subparser = add_command("export", export, data_parser)
    subparser.add_argument("tables", nargs="+")
    subparser.add_argument(
        "--export",
        required=True,
        help="the folder in which each table gets one of its name",
    )
    subparser.add_argument("--format", choices=WRITE_OPTIONS, default="parquet")

    subparser = add_command("land", land, warehouse_parser)
    subparser.add_argument("folder")
    subparser.add_argument("--format", choices=READ_OPTIONS, required=True)
    subparser.add_argument(
        "--unnumbered",
        action="store_true",
        help="the files have the scraper's own columns",
    )

    subparser = add_command("refresh", refresh, data_parser, warehouse_parser)
    subparser.add_argument(
        "--stage",
        action="append",
        choices=STAGES,
        help="run only this stage; repeatable",
    )
    subparser.add_argument(
        "--run-id", help="skip the stages that have finished under this id"
    )

    subparser = add_command("stream", stream, warehouse_parser)
    subparser.add_argument("name", choices=[*STREAMS, *STREAMS_WITH_DIMENSIONS])
    subparser.add_argument(
        "--landing", required=True, help="the folder in which the files arrive"
    )
    subparser.add_argument(
        "--data", help="where the dimensions are, if not in the warehouse"
    )
    subparser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    return parser
