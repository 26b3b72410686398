"""Run the shop's data jobs. The exit status is 1 when a job's verdict is negative."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from argparse import Namespace
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillwise import queries
from tillwise.operators import profiling
from tillwise.plans import (
    analytics,
    assessment,
    campaign,
    cleaning,
    database_sync,
    export,
    history,
    incremental,
    loading,
    refresh,
    saved_models,
)
from tillwise.schemas import RAW_SCHEMAS, REVIEWS_SCHEMA, SALES_SCHEMA, TABLE_SCHEMAS
from tillwise.session import build_session
from tillwise.sources import csv_files, dataset
from tillwise.sources.database import URL_VARIABLE, Database
from tillwise.sources.warehouse import SEGMENTS_TABLE, Warehouse
from tillwise.streaming import live_tables
from tillwise.streaming.inbox import Inbox

Result = TypeVar("Result")

MAX_DISPLAY_ROWS = 50
# The streaming jobs, and the schema of the files that each one reads.
STREAM_INPUTS = {
    "sales": RAW_SCHEMAS["sales"],
    "quality": SALES_SCHEMA,
    "customer-stats": SALES_SCHEMA,
    "monthly-revenue": SALES_SCHEMA,
    "product-ratings": REVIEWS_SCHEMA,
    "churn-scores": SALES_SCHEMA,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwise").setLevel(logging.INFO)
    spark = spark or build_session(args.master)
    target = (
        Warehouse(spark, args.warehouse, args.source) if "warehouse" in args else spark
    )
    return 1 if args.run(target, args) is False else 0


def _load(warehouse: Warehouse, args: Namespace) -> None:
    """Append the four CSV inputs to the tables, and verify what was stored."""
    _show_reports({"load_report": loading.load_dataset(warehouse, args.folder)})
    _show_reports(
        warehouse.publish(
            {"load_control_totals": loading.compute_control_totals(warehouse)}
        )
    )


def _review_files(warehouse: Warehouse, args: Namespace) -> None:
    """Store the records of a folder of review files, setting aside malformed ones."""
    records = loading.read_review_files(warehouse, args.folder)
    _show_reports(warehouse.publish({"review_file_records": records}))


def _merge(warehouse: Warehouse, args: Namespace) -> None:
    """Upsert delivered records into the tables, and list the values that were unreadable."""
    spark = warehouse.spark
    delivered = {
        name: dataset.read_raw_table(spark, args.deliveries, name)
        for name in args.tables
    }
    loading.merge_deliveries(warehouse, delivered)
    _show_reports(
        {"unreadable_values": loading.quarantine_invalid_values(warehouse, delivered)}
    )


def _assess(warehouse: Warehouse, _: Namespace) -> bool:
    """Assess the quality of the tables without changing them."""
    reports = _show_reports(assessment.assess(warehouse))
    return reports[assessment.VERDICT_TABLE].first().dataset_clean


def _quick_clean(warehouse: Warehouse, _: Namespace) -> bool:
    """Apply the least repairs that analytics needs, and check readiness."""
    return (
        _show_reports(cleaning.quick_cleaning(warehouse))[cleaning.QUICK_REPORT_TABLE]
        .first()
        .ready
    )


def _clean(warehouse: Warehouse, _: Namespace) -> bool:
    """Back up the tables, repair impossible dates and wrong totals, and recheck them."""
    report = cleaning.full_cleaning(warehouse)
    _show_reports({cleaning.FULL_REPORT_TABLE: report})
    return report.first().passed


def _audited_clean(warehouse: Warehouse, _: Namespace) -> None:
    """Apply both cleanings, and store a log of every change."""
    changes = cleaning.audited_cleaning(warehouse)
    _show_reports({"changes": changes.groupBy("table_name", "change_kind").count()})


def _analyse(warehouse: Warehouse, args: Namespace) -> None:
    """Segment, score and value the customers, and write the insights document."""
    published = analytics.customer_analytics(
        warehouse, args.as_of, args.min_lifetime_days
    )
    _show_reports(
        {name: rows for name, rows in published.items() if name != SEGMENTS_TABLE}
    )


def _train(warehouse: Warehouse, args: Namespace) -> None:
    """Fit the cluster and churn models, and save them in the warehouse."""
    if not saved_models.train(warehouse, args.as_of):
        raise SystemExit("there are too few active customers to fit a model")


def _score(warehouse: Warehouse, args: Namespace) -> None:
    """Give every active customer a cluster and a churn probability by the saved models."""
    _show_reports(
        {
            saved_models.SCORES_TABLE: _require_trained(
                saved_models.score(warehouse, args.as_of)
            )
        }
    )


def _export(warehouse: Warehouse, args: Namespace) -> bool:
    """Write the five dashboard extracts as CSV."""
    manifest = export.export_marts(warehouse, args.extracts)
    _show_reports({export.MANIFEST_TABLE: manifest})
    return manifest.filter("NOT export_ok OR error IS NOT NULL").isEmpty()


def _campaign(warehouse: Warehouse, args: Namespace) -> None:
    """Write each segment's email list, with three offers per customer."""
    offers = campaign.publish_campaign(warehouse, args.as_of, args.lists)
    _show_reports({"offers": offers.groupBy("rfm_segment").count()})


def _customer_history(warehouse: Warehouse, args: Namespace) -> None:
    """Enter delivered customer records in the history, and credit the sales to its versions."""
    records = dataset.read_raw_table(warehouse.spark, args.deliveries, "customers")
    history.update_customer_history(warehouse, records)
    _show_reports(
        warehouse.publish({"customer_versions": history.customer_versions(warehouse)})
    )


def _refresh(warehouse: Warehouse, args: Namespace) -> None:
    """Merge, assess, clean, analyse and export, resuming an unfinished run."""
    delivered = dataset.read_raw_tables(warehouse.spark, args.deliveries)
    _show_reports(
        {"outputs": refresh.refresh(warehouse, delivered, args.as_of, args.extracts)}
    )


def _update_trends(warehouse: Warehouse, args: Namespace) -> None:
    """Merge delivered sales, and update the monthly trends by their changes alone."""
    records = dataset.read_raw_table(warehouse.spark, args.deliveries, "sales")
    _show_reports(
        {
            incremental.TRENDS_TABLE: incremental.update_monthly_trends(
                warehouse, records
            )
        }
    )


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Keep a live table current with the Parquet files that arrive in a folder."""
    inbox = Inbox(
        warehouse.spark,
        args.inbox,
        STREAM_INPUTS[args.job],
        args.files_per_batch,
        args.poll_every,
    )
    match args.job:
        case "sales":
            live_tables.ingest_sales(inbox, warehouse)
        case "quality":
            live_tables.monitor_quality(inbox, warehouse)
        case "customer-stats":
            live_tables.track_customer_stats(inbox, warehouse, args.as_of)
        case "monthly-revenue":
            live_tables.track_monthly_revenue(inbox, warehouse)
        case "product-ratings":
            live_tables.track_product_ratings(inbox, warehouse)
        case "churn-scores":
            model = _require_trained(saved_models.churn_model(warehouse))
            live_tables.score_churn(inbox, warehouse, model, args.as_of)


def _from_database(warehouse: Warehouse, args: Namespace) -> None:
    """Replace the four tables with those of the database."""
    shop = database_sync.download_shop(
        _get_database(warehouse.spark), warehouse, args.prefix
    )
    _show_reports({"row_counts": profiling.row_counts(shop.tables())})


def _to_database(warehouse: Warehouse, args: Namespace) -> None:
    """Write tables, such as customer_segments, to the database."""
    database = _get_database(warehouse.spark)
    database_sync.upload_tables(
        database, warehouse, args.tables, args.prefix, args.append
    )


def _database_totals(spark: SparkSession, args: Namespace) -> None:
    """Refresh the database's per-customer totals from its sales."""
    _show_reports(
        {
            "customer_totals": database_sync.refresh_customer_totals(
                _get_database(spark), args.prefix
            )
        }
    )


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Answer Spark SQL over the warehouse's tables."""
    _output_result(warehouse.sql(args.text), args.to)


def _superseded(warehouse: Warehouse, _: Namespace) -> None:
    """List the data files of earlier table versions, removable while no job is unfinished."""
    for name in warehouse.names():
        for write in warehouse.table(name).superseded():
            print(f"{write.path}/*.parquet")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a data set."""
    _output_result(discover_queries()[args.name](spark, args.dataset), args.to)


def _format_query_catalogue() -> str:
    entries = (
        f"  {name}\n      {query.__doc__.splitlines()[0]}"
        for name, query in discover_queries().items()
    )
    return "\n".join(["queries:", *entries])


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions under `tillwise.queries` that take a data set, by name."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(entry.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if (
                not name.startswith("_")
                and "data_dir" in inspect.signature(function).parameters
            ):
                found[name] = function
    return dict(sorted(found.items()))


def _get_database(spark: SparkSession) -> Database:
    if database := Database.from_environment(spark):
        return database
    raise SystemExit(f"set {URL_VARIABLE} to the address of the database")


def _require_trained(result: Result | None) -> Result:
    if result is None:
        raise SystemExit("the warehouse holds no saved models; run train first")
    return result


def _show_reports(reports: Mapping[str, DataFrame]) -> Mapping[str, DataFrame]:
    for title, rows in reports.items():
        print(title)
        rows.show(MAX_DISPLAY_ROWS, truncate=60)
    return reports


def _output_result(rows: DataFrame, csv_path: str | None) -> None:
    if csv_path:
        csv_files.write_csv(rows, csv_path)
    else:
        _show_reports({"result": rows})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillwise", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def option(*flags: str, **details) -> argparse.ArgumentParser:
        shared = argparse.ArgumentParser(add_help=False)
        shared.add_argument(*flags, **details)
        return shared

    def command(
        run: Callable, *options: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        summary = run.__doc__
        added = commands.add_parser(
            name, parents=options, help=summary, description=summary
        )
        added.set_defaults(run=run)
        return added

    warehouse = option("--warehouse", required=True, help="folder of the stored tables")
    warehouse.add_argument(
        "--source", help="data set that the four tables start out as"
    )
    as_of = option(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="recency counts to this day",
    )
    folder = option("folder", help="folder of CSV files")
    deliveries = option(
        "--deliveries", required=True, help="data set with raw_<table>.parquet"
    )
    extracts = option("--extracts", required=True, help="folder for the CSV extracts")
    to_csv = option(
        "--to", help="write the whole result here as CSV instead of showing its start"
    )

    command(_load, warehouse, folder)
    command(_review_files, warehouse, folder)
    command(_merge, warehouse, deliveries).add_argument(
        "--tables", nargs="+", choices=list(TABLE_SCHEMAS), default=list(TABLE_SCHEMAS)
    )
    for job in (_assess, _quick_clean, _clean, _audited_clean):
        command(job, warehouse)
    command(_analyse, warehouse, as_of).add_argument(
        "--min-lifetime-days",
        type=int,
        default=1,
        help="shortest span to take an order rate over",
    )
    for job in (_train, _score):
        command(job, warehouse, as_of)
    command(_export, warehouse, extracts)
    command(_refresh, warehouse, deliveries, extracts, as_of)
    for job in (_update_trends, _customer_history):
        command(job, warehouse, deliveries)
    command(_campaign, warehouse, as_of).add_argument(
        "lists", help="folder for the CSV lists"
    )

    stream = command(_stream, warehouse, as_of)
    stream.add_argument("job", choices=list(STREAM_INPUTS))
    stream.add_argument("inbox", help="folder where Parquet files arrive")
    stream.add_argument("--files-per-batch", type=int, default=Inbox.files_per_batch)
    stream.add_argument(
        "--poll-every", help="keep watching at this interval, such as '1 minute'"
    )

    prefix = option(
        "--prefix", default="", help="start of the table names, such as 'analytics.'"
    )
    command(_from_database, warehouse, prefix)
    upload = command(_to_database, warehouse, prefix)
    upload.add_argument("tables", nargs="+")
    upload.add_argument(
        "--append", action="store_true", help="keep the rows that are there"
    )
    command(_database_totals, prefix)

    command(_sql, warehouse, to_csv).add_argument("text")
    command(_superseded, warehouse)
    query = command(_query, to_csv)
    query.epilog, query.formatter_class = (
        _format_query_catalogue(),
        argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="see below"
    )
    query.add_argument(
        "dataset", help="folder with shop_<table>.parquet and raw_<table>.parquet"
    )
    return parser
