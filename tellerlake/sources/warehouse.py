"""Warehouse layout: each layer has a folder of tables and a catalog namespace for SQL access."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tellerlake.sources.folders import Folder, input_digests, scratch_folder
from tellerlake.sources.tables import Table

BRONZE = "bronze"
STAGING = "staging"
SNAPSHOT = "snapshot"
SILVER = "silver"
GOLD = "gold"
QUARANTINE = "quarantine"
AUDIT = "audit"
MODELS = "models"

# Table tag listing the upsert key columns. For each key, the row with the highest batch_id is current.
UPSERT_KEYS = "upsert_keys"

# Jobs sharing a session may register temp views with the same name, so creation and lookup must be atomic.
_VIEW_LOCK = Lock()


class Warehouse:
    """Manages tables under ``<root>/<layer>/<name>``. The root defaults to a new scratch folder.

    Args:
        listed: Whether to register each committed table as a view in the session catalog and update
            it on every commit. Defaults to true, except for scratch warehouses.
        write_options: Spark writer options, such as ``COMPACT_PARQUET``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        file_format: str = "parquet",
        listed: bool | None = None,
        write_options: Mapping[str, object] | None = None,
    ) -> None:
        self.spark = spark
        self.root = Folder(spark, root) if root else scratch_folder(spark, "warehouse")
        self.file_format = file_format
        self.listed = bool(root) if listed is None else listed
        self.write_options = write_options
        self._is_scratch = not root
        self._tables: dict[tuple[str, str], Table] = {}

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        on_publish = partial(self._announce, layer, name)
        table = Table(
            self.root / layer / name, self.file_format, on_publish, self.write_options
        )
        return self._tables.setdefault((layer, name), table)

    def path(self, category: str, name: str) -> str:
        """Return the path for non-table data, such as landing files."""
        return (self.root / category / name).path

    def write_table(
        self, layer: str, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace a table with ``df`` and read it back."""
        table = self.table(layer, name)
        table.replace(df, partition_by)
        return table.read()

    def read_source(self, feed: str) -> DataFrame:
        """Read a feed's bronze table."""
        return self.table(BRONZE, feed).read()

    def origins(self, sources: Mapping[str, DataFrame]) -> dict[str, int]:
        """Return ``input_digests`` to identify inputs across runs. Random in scratch warehouses, which never resume."""
        return (
            dict.fromkeys(sources, uuid4().int)
            if self._is_scratch
            else input_digests(sources)
        )

    def namespace(self, layer: str) -> str:
        """Return a layer's catalog database name, built from the root folder name and the layer."""
        return re.sub(
            r"\W", "_", f"{self.root.path.rpartition('/')[2]}_{layer}", flags=re.ASCII
        ).lower()

    def catalog_name(self, layer: str, name: str) -> str:
        """Return the qualified SQL name of a table or view."""
        return f"`{self.namespace(layer)}`.`{name}`"

    def define_view(self, layer: str, name: str, query: str) -> None:
        """Create or update a persistent catalog view."""
        view_name = self.catalog_name(layer, name)
        if self.spark.catalog.tableExists(view_name):
            # Unlike CREATE OR REPLACE, ALTER VIEW keeps the name resolvable throughout the update.
            self.spark.sql(f"ALTER VIEW {view_name} AS {query}")
            return
        # Give the database its own location so dropping it cannot delete table data.
        location = _quote_sql_string(self.path("catalog", layer))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace(layer)}` LOCATION {location}"
        )
        self.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")

    def _announce(self, layer: str, name: str) -> None:
        table = self.table(layer, name)
        if self.listed and table.latest().contents.schema.fields:
            self.define_view(layer, name, _as_query(table))


def create_view(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as a temp view without materializing it, and return the view."""
    with _VIEW_LOCK:
        df.createOrReplaceTempView(name)
        return df.sparkSession.table(name)


def path_relation_sql(file_format: str, path: str) -> str:
    """Build the ``FROM`` clause relation for querying a path directly."""
    return f"{file_format}.`{path.replace('`', '``')}`"


def _as_query(table: Table) -> str:
    version = table.latest()
    folders = version.contents.folders
    dtypes = {
        field.name: field.dataType.simpleString() for field in version.contents.schema
    }
    if not folders:
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS `{name}`' for name, dtype in dtypes.items())} WHERE false"
    base_path = table.folder.qualified()
    path_glob = base_path + "/{" + ",".join(folders) + "}"
    source = f"{path_relation_sql(table.file_format, path_glob)} WITH (basePath = {_quote_sql_string(base_path)})"
    if keys := version.tags.get(UPSERT_KEYS):
        row_number_sql = (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY batch_id DESC)"
        )
        source = f"(SELECT *, {row_number_sql} AS _age FROM {source}) WHERE _age = 1"
    return f"SELECT {', '.join(f'CAST(`{name}` AS {dtype}) AS `{name}`' for name, dtype in dtypes.items())} FROM {source}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
