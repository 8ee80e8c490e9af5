"""Expose the warehouse layers as namespaces in the session catalog for SQL-only users."""

from __future__ import annotations

from collections import defaultdict
from functools import partial

from starloom.model import ENTITIES, TARGETS
from starloom.plans.warehouse import Warehouse
from starloom.session import run_concurrently
from starloom.sources.tables import Table

# Above this limit, folders are read with a single glob, which keeps the view small but makes Spark log a warning.
MAX_NAMED_FOLDERS = 32


def list_layer_tables(warehouse: Warehouse) -> list[tuple[str, Table]]:
    """Return a (namespace, table) pair for every staging, temp and target table."""
    return [
        *(("STG", warehouse.staging[entity]) for entity in ENTITIES),
        *(("TMP", warehouse.temp[entity]) for entity in ENTITIES),
        *(("TGT", warehouse.targets[target]) for target in TARGETS),
    ]


def publish_layers(warehouse: Warehouse) -> None:
    """Point a view such as ``TGT.DWH_F_SALES_TRXN_B`` at each table's current folders. Call it after every run.

    The views hold no data, so dropping them or their namespaces loses nothing.
    """
    spark = warehouse.spark
    tables = list_layer_tables(warehouse)
    for layer in dict(tables):
        location = f"{warehouse.root}/catalog/{layer}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} LOCATION '{location}'")
    statements = [
        f"CREATE OR REPLACE VIEW {layer}.{table.name} AS {_current_rows_query(table)}"
        for layer, table in tables
    ]
    run_concurrently(
        spark, *(partial(spark.sql, statement) for statement in statements)
    )


def _current_rows_query(table: Table) -> str:
    """Build a query over a table's live folders that restores the partition column from their paths."""

    def build_select_list(literals: dict[str, str]) -> str:
        types = {column.name: column.dataType.simpleString() for column in table.schema}
        return ", ".join(
            f"CAST({literals.get(name, name)} AS {types[name]}) AS {name}"
            for name in types
        )

    versions_by_partition = defaultdict(list)
    for folder in table.live_folders():
        root, _, subpath = folder.rpartition("/version=")
        version, _, partition = subpath.partition("/")
        versions_by_partition[root.replace("`", "``"), partition].append(version)
    scans = []
    for (root, partition), versions in versions_by_partition.items():
        column, _, value = partition.partition("=")
        for pattern in (
            versions
            if len(versions) <= MAX_NAMED_FOLDERS
            else [f"{{{','.join(versions)}}}"]
        ):
            scans.append(
                f"SELECT {build_select_list({column: repr(value)})} FROM parquet.`{root}/version={pattern}/{partition}`"
            )
    return (
        " UNION ALL ".join(scans)
        or f"SELECT {build_select_list(dict.fromkeys(table.schema.names, 'NULL'))} LIMIT 0"
    )
