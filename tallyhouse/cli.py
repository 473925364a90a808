"""The command line: one command per job. ``root`` is the folder that holds the stored layers."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Collection, Sequence
from datetime import date
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.catalogue import all_queries
from tallyhouse.operators.frames import constant_table, row_counts
from tallyhouse.operators.merge import RANGE_WIDTH, range_partition_expr
from tallyhouse.plans.clinical import load as clinical
from tallyhouse.plans.clinical.records import read_practice_files
from tallyhouse.plans.history.line_store import LINE_STORE, upsert_batch
from tallyhouse.plans.intake.exports import (
    INTAKE,
    SALES_LAYOUT,
    SALES_LAYOUT_BY_NAME,
    UNUSUAL_HEADERS,
    load_by_header,
)
from tallyhouse.plans.mart import refresh, reports
from tallyhouse.plans.mart.increments import update_mart
from tallyhouse.plans.mart.model import MART, TOTALS
from tallyhouse.plans.mart.orders import get_order_details
from tallyhouse.plans.mart.periods import Period, read_period_facts
from tallyhouse.plans.mart.views import create_views
from tallyhouse.plans.profiling.columns import profile_files
from tallyhouse.plans.publishing.totals import compute_column_totals
from tallyhouse.plans.quality import layers
from tallyhouse.plans.vault import load as vault_load
from tallyhouse.plans.vault.inbox import INBOX, load_new_exports
from tallyhouse.plans.vault.model import LOADED_FILES, VAULT
from tallyhouse.plans.warehouse import load as warehouse_load
from tallyhouse.plans.warehouse.model import LOAD_COUNTS, WAREHOUSE
from tallyhouse.session import build_session
from tallyhouse.sources.database import Database, ColumnNamer, compact_name, stored_name
from tallyhouse.sources.database_merge import merge_into
from tallyhouse.sources.delimited import Layout, infer_layout_from_header
from tallyhouse.sources.inputs import read_with_input_schema
from tallyhouse.sources.layer import Layer
from tallyhouse.sources.schema import Model
from tallyhouse.sources.sql_tables import publish_tables
from tallyhouse.streaming import customers, revenue, validation, warehouse
from tallyhouse.streaming.feed import read_file_stream, start_pipeline

log = logging.getLogger(__name__)

PASSWORD_ENV_VAR = "TALLYHOUSE_DB_PASSWORD"

# Each report on the facts, with the dimensions that it needs.
REPORTS = {
    "by-year-country": (reports.by_year_and_country, "DimDate", "DimCountry"),
    "by-year": (reports.by_year, "DimDate"),
    "by-month": (reports.by_month, "DimDate"),
    "top-products": (reports.best_sellers, "DimProduct"),
    "totals": (reports.totals,),
}
FEEDS = {
    "validation": validation.FEED,
    "warehouse": warehouse.FEED,
    "customers": customers.PIPELINE,
    "revenue": revenue.FEED,
}
_OTHER_MODELS = (
    INTAKE,
    INBOX,
    LINE_STORE,
    clinical.CLINICAL,
    *(feed.model for feed in FEEDS.values()),
)
STORES = layers.MODELS | {model.name: model for model in _OTHER_MODELS}


def profile(
    spark: SparkSession, source: str, any_layout: bool, date_field: list[str]
) -> DataFrame:
    """Preview export files, or any other semicolon files, and infer the type of each column."""
    layout = infer_layout_from_header(spark, source) if any_layout else SALES_LAYOUT
    found = profile_files(spark, source, layout, ["order_date", *date_field])
    found.preview().show(truncate=False)
    return found.columns.orderBy("position")


def load_records(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Store the records of export files by their header names, and list the unusual headers."""
    intake = Layer(spark, root, INTAKE)
    load_by_header(intake, source)
    return intake[UNUSUAL_HEADERS.name]


def load_warehouse(
    spark: SparkSession, source: str, root: str, layout: Layout
) -> DataFrame:
    """Validate export files and add them to the normalized warehouse."""
    layer = Layer(spark, root, WAREHOUSE)
    warehouse_load.load_exports(layer, source, layout)
    return layer[LOAD_COUNTS.name]


def load_vault(
    spark: SparkSession,
    source: str,
    root: str,
    load_date: date,
    layout: Layout,
    reset: bool,
) -> DataFrame:
    """Add export files to the Data Vault."""
    vault = Layer(spark, root, VAULT)
    vault_load.load_exports(vault, source, load_date, layout=layout, reset=reset)
    return vault_load.tier_summary(vault_load.control_totals(vault))


def load_new(
    spark: SparkSession, source: str, root: str, load_date: date, layout: Layout
) -> DataFrame:
    """Add to the Data Vault the export files whose content it lacks, and list the files of this load date."""
    vault = Layer(spark, root, VAULT)
    load_new_exports(vault, source, load_date, layout=layout)
    return (
        vault[LOADED_FILES.name]
        .filter(F.col("load_date") == load_date)
        .select("file_name", "records", "digest")
    )


def merge_facts(spark: SparkSession, source: str, root: str) -> None:
    """Add the facts of text records in Parquet to the warehouse, where their keys are not stored yet."""
    warehouse_load.merge_facts(
        Layer(spark, root, WAREHOUSE),
        read_with_input_schema(spark, source, "export_records"),
    )


def append_vault(
    spark: SparkSession, source: str, root: str, source_system: str
) -> None:
    """Add typed records in Parquet to the Data Vault, each under its own load date."""
    vault_load.load_records(
        Layer(spark, root, VAULT),
        read_with_input_schema(spark, source, "order_lines"),
        source_system,
    )


def upsert_lines(spark: SparkSession, source: str, root: str, range_width: int) -> None:
    """Apply a batch of typed records in Parquet to the table of current order lines."""
    upsert_batch(
        Layer(spark, root, _with_range_partitions(LINE_STORE, range_width)),
        read_with_input_schema(spark, source, "order_lines"),
    )


def refresh_mart(spark: SparkSession, root: str, incremental: bool) -> DataFrame:
    """Rebuild the star mart from the vault, or bring it up to date."""
    mart = Layer(spark, root, MART)
    (update_mart if incremental else refresh.refresh_from_layer)(
        mart, Layer(spark, root, VAULT)
    )
    return mart[TOTALS.name]


def run(
    spark: SparkSession, source: str, root: str, load_date: date, layout: Layout
) -> DataFrame:
    """Take export files through vault and mart to a report, skipping the layers that are finished."""
    return refresh.run_pipeline(spark, source, root, load_date, layout)


def report(
    spark: SparkSession, root: str, report_name: str, period: list[date] | None = None
) -> DataFrame:
    """Show a standard report on the mart."""
    mart = Layer(spark, root, MART)
    facts = read_period_facts(mart, period and Period(*period))
    if report_name == "row-counts":
        return reports.count_table_rows({**mart, "FactSales": facts})
    summarize, *dimensions = REPORTS[report_name]
    return summarize(reports.star_join(mart, *dimensions, facts=facts))


def order(
    spark: SparkSession, root: str, order_number: int, item: int | None
) -> DataFrame:
    """Show the facts of one order with their dimensions."""
    return get_order_details(Layer(spark, root, MART), order_number, item).orderBy(
        "order_item", "sales_key"
    )


def publish(spark: SparkSession, root: str, layer: str, namespace: str | None) -> None:
    """Give a layer's tables lasting names in Spark's catalog, which follow all later loads."""
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "This catalog ends with the application. Set spark.sql.catalogImplementation=hive to keep it."
        )
    publish_tables(Layer(spark, root, layers.MODELS[layer]), namespace)


def control_totals(spark: SparkSession, layer: str, namespace: str | None) -> DataFrame:
    """Count and total every column of a published layer, as plain SQL finds it by name."""
    return compute_column_totals(
        spark, namespace or layer, (table.name for table in layers.MODELS[layer].tables)
    )


def sql(spark: SparkSession, root: str, statement: str) -> DataFrame:
    """Run a SQL query on the mart's tables."""
    create_views(Layer(spark, root, MART))
    return spark.sql(statement)


def audit(spark: SparkSession, root: str) -> DataFrame:
    """List the declared constraints that the stored layers break."""
    return layers.audit_layers(layers.open_layers(spark, root).values()).filter(
        "violations > 0"
    )


def reset(spark: SparkSession, root: str, layer: str) -> None:
    """Drop one layer and recreate its tables empty."""
    Layer(spark, root, layers.MODELS[layer]).reset()


def unused(spark: SparkSession, root: str, layer: str) -> None:
    """Print the folders of a layer that its current version does not need."""
    for folder in Layer(spark, root, STORES[layer]).unused_folders():
        print(folder)


def export(
    spark: SparkSession,
    root: str,
    layer: str,
    url: str,
    user: str | None,
    column_name: ColumnNamer,
) -> DataFrame:
    """Replace a layer's tables in a relational database."""
    stored = _open_published_layer(spark, root, layer)
    counts = Database(
        spark, url, _get_db_credentials(user), column_name=column_name
    ).export(stored.model, stored)
    return constant_table(spark, list(counts.items()), "name string, row_count bigint")


def merge_database(
    spark: SparkSession,
    root: str,
    layer: str,
    url: str,
    report_folder: str,
    user: str | None,
    column_name: ColumnNamer,
) -> DataFrame:
    """Add a layer's rows to a relational database where it lacks their keys, and report the refused ones."""
    stored = _open_published_layer(spark, root, layer)
    database = Database(spark, url, _get_db_credentials(user), column_name=column_name)
    tables = {
        name: rows.withColumn("row_key", F.struct(*stored.model[name].key))
        for name, rows in stored.items()
    }
    outcomes = merge_into(database, stored.model, tables, "row_key", report_folder)
    counts = [(name, *outcome) for name, outcome in outcomes.items()]
    return constant_table(
        spark, counts, "name string, inserted bigint, skipped bigint, refused bigint"
    )


def stream(
    spark: SparkSession,
    feed: str,
    source: str,
    root: str,
    every: str | None,
    range_width: int,
) -> None:
    """Load Parquet files of sales records as they arrive in a folder."""
    chosen = FEEDS[feed]
    records = read_file_stream(spark, source, chosen.input_table)
    layer = Layer(spark, root, _with_range_partitions(chosen.model, range_width))
    start_pipeline(records, layer, chosen.job, every).awaitTermination()


def load_practices(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Load a folder of the practices' history and measurement files."""
    layer = Layer(spark, root, clinical.CLINICAL)
    histories, exams = (
        read_practice_files(spark, source, table)
        for table in ("patient_histories", "eye_exams")
    )
    clinical.load_practices(layer, histories, exams)
    return row_counts(layer)


def query(spark: SparkSession, query_name: str, data_dir: str) -> DataFrame:
    """Run a query on the input tables of a data folder."""
    return all_queries()[query_name](spark, data_dir)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. Each command's arguments are passed to its function by name."""
    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="Build and query a sales warehouse on Spark."
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="how many rows of a result to print"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    day = date.fromisoformat

    def command(
        job: Callable, *positional: str, **choices: Collection[str]
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for name in positional:
            added.add_argument(name, choices=choices.get(name))
        if get_type_hints(job)["return"] is DataFrame:
            added.add_argument(
                "--output",
                help="a new folder for the whole result as Parquet, instead of printing",
            )
        return added

    profiling = command(profile, "source")
    profiling.add_argument(
        "--any-layout", action="store_true", help="take the columns from the header"
    )
    profiling.add_argument(
        "--date-field",
        action="append",
        default=[],
        help="a further column to read as dates",
    )
    command(load_records, "source", "root")
    into_warehouse, into_vault, *of_new_files = (
        command(job, "source", "root")
        for job in (load_warehouse, load_vault, load_new, run)
    )
    into_vault.add_argument("--reset", action="store_true", help="drop the vault first")
    for dated in (into_vault, *of_new_files):
        dated.add_argument(
            "--load-date", type=day, default=date.today(), help="yyyy-mm-dd, or today"
        )
    for load in (into_warehouse, into_vault, *of_new_files):
        by_name = {
            "dest": "layout",
            "action": "store_const",
            "const": SALES_LAYOUT_BY_NAME,
            "default": SALES_LAYOUT,
        }
        load.add_argument(
            "--by-header",
            **by_name,
            help="match fields by their heading and allow quoted line breaks",
        )
    command(merge_facts, "source", "root")
    command(append_vault, "source", "root", "source_system")
    streaming = command(stream, "feed", "source", "root", feed=FEEDS)
    streaming.add_argument("--every", help="such as '5 minutes'; else stop when done")
    for upserting in (command(upsert_lines, "source", "root"), streaming):
        upserting.add_argument(
            "--range-width",
            type=int,
            default=RANGE_WIDTH,
            help="orders per partition, if new",
        )
    command(refresh_mart, "root").add_argument(
        "--incremental", action="store_true", help="keep the sales keys"
    )
    reporting = command(
        report, "root", "report_name", report_name=[*REPORTS, "row-counts"]
    )
    reporting.add_argument(
        "--period", nargs=2, type=day, metavar=("FIRST", "LAST"), help="only these days"
    )
    finding = command(order, "root")
    finding.add_argument("order_number", type=int)
    finding.add_argument("--item", type=int, help="only this line of the order")
    for named in (
        command(publish, "root", "layer", layer=layers.MODELS),
        command(control_totals, "layer", layer=layers.MODELS),
    ):
        named.add_argument("--namespace", help="by default the layer's name")
    command(sql, "root", "statement")
    command(audit, "root")
    command(reset, "root", "layer", layer=layers.MODELS)
    command(unused, "root", "layer", layer=STORES)
    for sending in (
        command(export, "root", "layer", "url", layer=layers.MODELS),
        command(
            merge_database, "root", "layer", "url", "report_folder", layer=layers.MODELS
        ),
    ):
        compact = {
            "dest": "column_name",
            "action": "store_const",
            "const": compact_name,
            "default": stored_name,
        }
        sending.add_argument(
            "--compact-names",
            **compact,
            help="column names such as hubcustomerid and custdescr",
        )
        sending.add_argument("--user", help=f"with a password in ${PASSWORD_ENV_VAR}")
    command(load_practices, "source", "root")
    command(query, "query_name", "data_dir", query_name=sorted(all_queries()))
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command, and write its whole result or print the first rows."""
    options = vars(build_parser().parse_args(arguments))
    job = options.pop("job")
    rows = options.pop("rows")
    output = options.pop("output", None)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if output is not None:
        result.write.parquet(output)
    elif result is not None:
        result.show(rows, truncate=False)


def _with_range_partitions(model: Model, width: int) -> Model:
    ranged = (
        table.name
        for table in model.tables
        if table.partition == range_partition_expr("order_number")
    )
    return model.with_partitions(
        dict.fromkeys(ranged, range_partition_expr("order_number", width))
    )


def _open_published_layer(spark: SparkSession, root: str, layer: str) -> Layer:
    stored = Layer(spark, root, layers.MODELS[layer])
    if not stored.version:
        raise SystemExit(
            f"Nothing has been published in {stored.path}; the database is left as it is."
        )
    return stored


def _get_db_credentials(user: str | None) -> dict[str, str]:
    login = {"user": user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    return {name: value for name, value in login.items() if value}
