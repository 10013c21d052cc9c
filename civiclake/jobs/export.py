"""Export job: write warehouse tables as CSV for BI tools, without modifying the warehouse."""

import logging

from pyspark.sql import DataFrame

from civiclake.schema import LONG, TEXT, make_schema
from civiclake.sources.csv_files import write_csv
from civiclake.sources.warehouse import Warehouse
from civiclake.storage import run_concurrently, create_small_dataframe

logger = logging.getLogger(__name__)

MART_PREFIX = "mart_"
ENRICHED_PREFIX = "int_"

_MANIFEST_SCHEMA = make_schema(table_name=TEXT, row_count=LONG, header=TEXT)


def list_exportable_tables(
    warehouse: Warehouse, include_enriched: bool = False
) -> list[str]:
    """List the mart tables and, optionally, the enriched tables. Prefix matching is case-insensitive."""
    prefixes = (MART_PREFIX, ENRICHED_PREFIX) if include_enriched else (MART_PREFIX,)
    return [
        name for name in warehouse.table_names() if name.lower().startswith(prefixes)
    ]


def export_warehouse(
    warehouse: Warehouse,
    export_dir: str,
    *,
    include_enriched: bool = False,
    single_file: bool = False,
) -> DataFrame:
    """Write each exportable table to `export_dir/<table>` and return a manifest of names, row counts and headers.

    Each directory holds one file per task, each with a header. Use `single_file` for tools that need one file per
    table, at the cost of writing the whole table in a single task.
    """
    if not warehouse.exists():
        raise FileNotFoundError(f"There is no warehouse at {warehouse.root}.")

    tables = warehouse.tables(list_exportable_tables(warehouse, include_enriched))

    def export_table(name: str) -> tuple[str, int, str]:
        df = tables[name]
        write_csv(df.coalesce(1) if single_file else df, f"{export_dir}/{name}")
        return name, df.count(), ",".join(df.columns)

    manifest = run_concurrently(warehouse.spark, export_table, tables)
    if not manifest:
        logger.warning("No table in %s is meant for export.", warehouse.root)
    logger.info(
        "Exported %d tables with %d rows to %s.",
        len(manifest),
        sum(row[1] for row in manifest),
        export_dir,
    )
    return create_small_dataframe(warehouse.spark, manifest, _MANIFEST_SCHEMA)
