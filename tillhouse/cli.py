"""Command-line interface: `python -m tillhouse COMMAND --help`.

Each command is a function whose parameters define its CLI options. It returns a report, which is
printed or saved in full. The exit code is 1 if the job or its validation fails.
"""

import argparse
import csv
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from importlib import import_module
from itertools import permutations
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tillhouse.errors import SPARK_ERRORS, JobError, get_root_cause
from tillhouse.incremental.surrogates import load_keyed_star
from tillhouse.lake.compaction import TARGET_BYTES, compact_table
from tillhouse.lake.marts import MARTS
from tillhouse.lake.sheets import ingest_workbooks
from tillhouse.lake.star import STAR_BUILDERS
from tillhouse.lake.storage import read_complete_tables, read_gold, read_layers
from tillhouse.plans import explore as exploration
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.lake import Lake, build_star, quarantine_of, run_lake, table_sizes
from tillhouse.plans.nightly import run_nightly
from tillhouse.plans.publish import export_marts, publish_marts
from tillhouse.plans.refresh import REFRESHED_TABLES, refresh_lake
from tillhouse.plans.sync import sync_warehouse
from tillhouse.plans.warehouse import (
    check_warehouse_table,
    extract_fact,
    load_warehouse,
)
from tillhouse.profiling.impute import impute
from tillhouse.quality import star
from tillhouse.quality.columns import check_columns
from tillhouse.quality.exports import audit_headers
from tillhouse.quality.layers import Verdict, verify_lake
from tillhouse.quality.repair import repair_star
from tillhouse.session import create_session_builder
from tillhouse.sources import catalog
from tillhouse.sources.csv_files import read_ordered_lines, read_csv, write_csv
from tillhouse.sources.files import qualify_path
from tillhouse.sources.jdbc import URL_VARIABLE, Warehouse
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import read_parquet, store
from tillhouse.sources.workbooks import workbook_files
from tillhouse.streaming import landing, monitors
from tillhouse.streaming.layers import stream_feed_to_layers
from tillhouse.streaming.watch import Watch, await_all

log = logging.getLogger(__name__)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = [
    "lake",
    "plans",
    "quality",
    "profiling",
    "reports",
    "incremental",
    "models",
]

_REQUIRED_ARGS = {
    "source": "the file or folder to read",
    "output": "the folder to write; it is overwritten",
    "bronze": "the bronze table",
    "silver": "the silver table",
    "gold": "the folder of the gold tables",
    "checkpoint": "a shared folder in which the stream notes its progress",
    "database": "a catalog database",
    "table": "a table's name",
    "data": "a folder of input tables, each NAME.parquet",
}
_OPTIONAL_ARGS = {
    "location": {"help": "the folder of a database that has to be created"},
    "jdbc_url": {"help": f"the warehouse's JDBC URL; by default ${URL_VARIABLE}"},
    "connections": {"type": int, "default": 8, "help": "connections to use at once"},
    "source_format": {
        "choices": ["parquet", "csv", "multiline-csv"],
        "default": "parquet",
        "help": "multiline-csv allows line breaks in fields, but reads each file in one task",
    },
    "target": {
        "default": "quantity",
        "help": "the column to correlate the others with",
    },
    "columns": {"nargs": "+", "help": "the columns to fill; by default all"},
    "interval": {
        "help": "such as '5 minutes'; without it the job ends when no file is left"
    },
    "file_bytes": {
        "type": int,
        "default": TARGET_BYTES,
        "help": "the size of file to aim at",
    },
    "cutoff": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "a date or time in UTC",
    },
    "partitioned": {
        "action": "store_true",
        "help": "lay tables out to take incremental updates",
    },
    "allow_default": {
        "action": "store_true",
        "help": "permit resetting the default database",
    },
}
_SAVE_TO_HELP = (
    "store the report as Parquet here instead of printing it; it is overwritten"
)
_TABLE_LOCATION_ARGS = ["bronze", "silver", "output", "save_to"]
_LOCATION_ARGS = [*_TABLE_LOCATION_ARGS, "source", "gold", "checkpoint", "data"]


def lake(
    spark: SparkSession,
    source: str,
    bronze: str,
    silver: str,
    gold: str,
    partitioned: bool,
) -> DataFrame:
    """Build bronze, silver, the star schema and the marts from CSV exports."""
    return run_lake(
        spark, source, Lake(bronze, silver, gold, partitioned), with_marts=True
    )


def rebuild(
    spark: SparkSession, bronze: str, silver: str, gold: str, partitioned: bool
) -> DataFrame:
    """Rebuild silver, the star schema and the marts from bronze."""
    return build_star(spark, Lake(bronze, silver, gold, partitioned), with_marts=True)


def verify(spark: SparkSession, silver: str, gold: str) -> Verdict:
    """Check that silver and both marts are ready for the warehouse."""
    return verify_lake(spark, silver, gold)


def verify_star(spark: SparkSession, gold: str) -> Verdict:
    """Validate an existing star schema against its declared columns, types and keys."""
    return star.verify_star(spark, gold)


def verify_columns(spark: SparkSession, silver: str, gold: str) -> Verdict:
    """Validate an existing lake's column names and types against the declared schemas."""
    return _check_all_ok(check_columns(spark, read_layers(spark, silver, gold)))


def verify_headers(spark: SparkSession, source: str) -> Verdict:
    """Find CSV exports with missing, reordered or mismatched headers, without loading them."""
    return _check_all_ok(materialize(audit_headers(read_ordered_lines(spark, source))))


def repair(spark: SparkSession, gold: str, output: str) -> DataFrame:
    """Copy a star schema, deduplicating keys and adding dimension rows for orphaned facts."""
    return repair_star(read_gold(spark, gold, STAR_BUILDERS), output)


def refresh(spark: SparkSession, source: str, silver: str, gold: str) -> Verdict:
    """Merge feed records into a partitioned lake and check that its tables are consistent."""
    return refresh_lake(read_parquet(spark, source), silver, gold)


def compact(spark: SparkSession, source: str, file_bytes: int) -> DataFrame:
    """Compact a Parquet table's small files in place, per partition directory."""
    return compact_table(spark, source, file_bytes)


def erase(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    partitioned: bool,
    cutoff: datetime,
) -> DataFrame:
    """Erase the IDs of customers last active before the cutoff from every layer."""
    return erase_inactive_customers(
        spark, Lake(bronze, silver, gold, partitioned), cutoff
    )


def key_star(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Load a separate star schema with stable surrogate keys for customer and product versions."""
    fact_df = load_keyed_star(
        read_complete_tables(spark, {"silver": silver})["silver"], gold
    )
    return table_sizes({"fact_sales": fact_df})


def workbooks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Ingest a directory of .xlsx workbooks into one table and list skipped files and sheets."""
    return ingest_workbooks(workbook_files(spark, source), output).skipped


def nightly(
    spark: SparkSession,
    bronze: str,
    silver: str,
    gold: str,
    partitioned: bool,
    jdbc_url: str | None,
    connections: int,
) -> Verdict:
    """Rebuild the lake from bronze, verify it, and load the warehouse if it is valid."""
    warehouse = _create_warehouse(jdbc_url, connections)
    return run_nightly(spark, Lake(bronze, silver, gold, partitioned), warehouse)


def load(
    spark: SparkSession, gold: str, jdbc_url: str | None, connections: int
) -> DataFrame:
    """Overwrite the warehouse tables with the gold star schema."""
    return load_warehouse(spark, gold, _create_warehouse(jdbc_url, connections))


def sync(
    spark: SparkSession, gold: str, jdbc_url: str | None, connections: int
) -> DataFrame:
    """Sync a loaded warehouse with the gold star schema, sending only changed rows."""
    return sync_warehouse(spark, gold, _create_warehouse(jdbc_url, connections))


def check(
    spark: SparkSession, table: str, jdbc_url: str | None, connections: int
) -> DataFrame:
    """Test the warehouse connection by reading and profiling one table."""
    return check_warehouse_table(spark, _create_warehouse(jdbc_url, connections), table)


def extract(
    spark: SparkSession, output: str, jdbc_url: str | None, connections: int
) -> DataFrame:
    """Extract the sales fact table from the warehouse, with daily control totals."""
    return extract_fact(spark, _create_warehouse(jdbc_url, connections), output)


def publish(
    spark: SparkSession, gold: str, database: str, location: str | None
) -> DataFrame:
    """Publish the marts and a segment view to the catalog, and count customers per segment."""
    segments_df = publish_marts(
        spark, read_gold(spark, gold, MARTS), database, location
    )
    return segments_df.groupBy("CustomerSegment").count()


def export(spark: SparkSession, gold: str, output: str) -> DataFrame:
    """Export the marts as CSV directories and read them back."""
    return export_marts(spark, read_gold(spark, gold, MARTS), output)


def inventory(spark: SparkSession, database: str) -> DataFrame:
    """List a catalog database's tables with their columns and sizes."""
    return catalog.build_inventory(spark, database)


def describe(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Show all catalog metadata for a table or view."""
    return catalog.describe_table(spark, database, table)


def reset(spark: SparkSession, database: str, allow_default: bool) -> DataFrame:
    """Drop every table and view in a catalog database."""
    return catalog.reset_database(spark, database, allow_default=allow_default)


def explore(
    spark: SparkSession, source: str, source_format: str, output: str, target: str
) -> DataFrame:
    """Profile any table: shape, duplicates, distributions, correlations and normality."""
    return exploration.explore(_read(spark, source, source_format), output, target)


def fill(
    spark: SparkSession,
    source: str,
    source_format: str,
    output: str,
    columns: list[str] | None,
) -> None:
    """Impute a table's missing values with medians and modes, and save it as CSV."""
    write_csv(impute(_read(spark, source, source_format), columns), output)


def land_exports(
    spark: SparkSession, source: str, checkpoint: str, bronze: str, interval: str | None
) -> DataFrame:
    """Stream CSV exports into bronze, appending each file exactly once."""
    config = Watch(source, checkpoint, interval=interval)
    await_all(landing.ingest_csv_exports(spark, config, bronze, quarantine_of(bronze)))
    return landing.summarize_ingested_files(spark, bronze, quarantine_of(bronze))


def land_feed(
    spark: SparkSession, source: str, checkpoint: str, bronze: str, interval: str | None
) -> None:
    """Stream feed records into a bronze table, appending each record exactly once."""
    await_all(
        landing.land_feed(spark, Watch(source, checkpoint, interval=interval), bronze)
    )


def follow(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    silver: str,
    gold: str,
    interval: str | None,
) -> None:
    """Stream feed updates into a partitioned lake's silver table, star schema and marts."""
    config = Watch(source, checkpoint, interval=interval)
    await_all(stream_feed_to_layers(spark, config, silver, gold, REFRESHED_TABLES))


def monitor(
    spark: SparkSession, source: str, checkpoint: str, gold: str, interval: str | None
) -> None:
    """Update the hourly sales, late sales and daily feed quality tables from the feed stream."""
    sales_config = Watch(source, f"{checkpoint}/sales", interval=interval)
    quality_config = replace(sales_config, checkpoint=f"{checkpoint}/quality")
    await_all(
        monitors.monitor_hourly_sales(
            spark, sales_config, f"{gold}/hourly_sales", f"{gold}/late_sales"
        ),
        monitors.monitor_quality(spark, quality_config, f"{gold}/feed_quality"),
    )


def query(spark: SparkSession, name: str, data: str) -> DataFrame:
    """Run a built-in report, audit or model on a directory of tables."""
    return discover_queries()[name](spark, data)


COMMANDS = [
    *(lake, rebuild, repair, refresh, compact, erase, key_star),
    *(verify, verify_star, verify_columns, verify_headers),
    *(nightly, load, sync, check, extract),
    *(publish, export, inventory, describe, reset),
    *(workbooks, explore, fill),
    *(land_exports, land_feed, follow, monitor),
    query,
]


def discover_queries() -> dict[str, Query]:
    """Return the public (spark, data_dir) functions in each package's `queries` module, by name."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per entry in `COMMANDS`."""
    parser = argparse.ArgumentParser(
        "tillhouse", description="A retail invoice lakehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            _to_kebab_case(command.__name__), help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("--save-to", help=_SAVE_TO_HELP)
        for name in list(inspect.signature(command).parameters)[1:]:
            if name in _REQUIRED_ARGS:
                subparser.add_argument(
                    f"--{name}", required=True, help=_REQUIRED_ARGS[name]
                )
            elif name in _OPTIONAL_ARGS:
                subparser.add_argument(
                    f"--{_to_kebab_case(name)}", **_OPTIONAL_ARGS[name]
                )
            else:
                _add_query_choice(subparser, name, discover_queries())
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, or a new one, and return the exit code."""
    return _execute(**vars(build_parser().parse_args(argv)))


def run_query(
    query_functions: Sequence[Query], argv: Sequence[str] | None = None
) -> int:
    """Run one of the given queries. Like `main`, but for programs that define their own queries."""
    queries = {function.__name__: function for function in query_functions}

    def query(spark: SparkSession, name: str, data: str) -> DataFrame:
        return queries[name](spark, data)

    parser = argparse.ArgumentParser()
    _add_query_choice(parser, "name", queries)
    parser.add_argument("--data", required=True, help=_REQUIRED_ARGS["data"])
    parser.add_argument("--save-to", help=_SAVE_TO_HELP)
    return _execute(query, **vars(parser.parse_args(argv)))


def _execute(command: Callable, **options: Any) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session_builder().getOrCreate()
    try:
        _require_separate_locations(spark, options)
        save_to = options.pop("save_to")
        result = command(spark, **options)
        passed, report_df = result if isinstance(result, Verdict) else (True, result)
        if report_df is not None:
            _save_or_print_report(report_df, save_to)
    except (JobError, *SPARK_ERRORS) as error:
        log.error(
            "%s failed: %s", _to_kebab_case(command.__name__), get_root_cause(error)
        )
        return 1
    return 0 if passed else 1


def _save_or_print_report(report_df: DataFrame, save_to: str | None) -> None:
    """Save a report, or print all its rows as TSV, fetching one partition at a time."""
    if save_to:
        store(report_df, save_to)
        return
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(report_df.columns)
    writer.writerows(report_df.toLocalIterator())


def _check_all_ok(report_df: DataFrame) -> Verdict:
    return Verdict(report_df.where(report_df["status"] != "ok").isEmpty(), report_df)


def _add_query_choice(
    parser: argparse.ArgumentParser, arg_name: str, queries: Mapping[str, Query]
) -> None:
    parser.add_argument(
        arg_name, choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{name}\n    {function.__doc__}" for name, function in queries.items()
    )


def _require_separate_locations(
    spark: SparkSession, options: Mapping[str, Any]
) -> None:
    """Reject other paths at or under a table's directory, which an overwrite would clear."""
    paths = {
        name: qualify_path(spark, options[name])
        for name in _LOCATION_ARGS
        if options.get(name)
    }
    for outer, inner in permutations(paths, 2):
        if outer in _TABLE_LOCATION_ARGS and f"{paths[inner]}/".startswith(
            f"{paths[outer]}/"
        ):
            raise JobError(
                f"--{_to_kebab_case(inner)} must lie outside --{_to_kebab_case(outer)}"
            )


def _create_warehouse(url: str | None, connections: int) -> Warehouse:
    return replace(
        Warehouse.from_environment(url), readers=connections, writers=connections
    )


def _read(spark: SparkSession, source: str, source_format: str) -> DataFrame:
    if source_format == "parquet":
        return read_parquet(spark, source)
    return read_csv(spark, source, multi_line=source_format == "multiline-csv")


def _to_kebab_case(name: str) -> str:
    return name.replace("_", "-")
