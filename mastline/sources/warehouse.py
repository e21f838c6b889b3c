"""Tables and views in the Spark catalog, stored as Parquet under one location.

Every write goes to a new folder, and the catalog is updated only after the write completes. A failed job
therefore leaves the previous version intact, and running queries keep their files. This module never deletes
data; `unused_folders` lists what can be cleaned up. Each version also has a manifest next to the data, so a
session without a metastore can still discover the tables. Only one job may write to a table at a time.

A DataFrame from `table` is pinned to one version, and reads never touch the catalog. When several warehouses
share a catalog, a table name in SQL resolves to the warehouse that last published or attached it.
"""

import logging
import os.path
import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from mastline.functions.sql import literal
from mastline.sources import storage

log = logging.getLogger(__name__)

LOAD_ID = "load_id"

_VERSIONS_FOLDER = "_versions"
_APPEND_ONLY_KEY = "only_adds"
_FULL_MANIFEST_INTERVAL = 64
_TABLE_COMMENT_PREFIX = "Mastline table, as noted in "


@dataclass(frozen=True)
class TableLayout:
    """A table's schema and data location: a single folder, or one per partition with `column=value` in its path."""

    columns: dict[str, str]
    folder: str | None = None
    partition_by: str | None = None
    partitions: dict[str, str] | None = None

    @property
    def folders(self) -> list[str]:
        return list(self.partitions.values()) if self.partition_by else [self.folder]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )


def column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


class Warehouse:
    """The tables under one location. Names are qualified, such as `raw.estacoes_smp`."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        """Open the warehouse at `location`, or create an empty one in the cluster's shared folder if it is omitted."""
        self.spark = spark
        self.location = storage.qualify_path(
            spark, location or storage.new_folder(spark, "warehouse")
        )
        self._versions: dict[str, tuple[int, TableLayout]] = {}
        self._schemas: set[str] = set()

    def has_table(self, name: str) -> bool:
        """Return whether the table exists in this warehouse."""
        return self.layout(name) is not None

    def table_names(self, schemas: Iterable[str] = ("raw", "analytics")) -> list[str]:
        """List the qualified names of the tables in the given schemas."""
        names = (
            f"{schema}.{folder}"
            for schema in schemas
            for folder in storage.list_names(self.spark, f"{self.location}/{schema}")
        )
        return list(filter(self.has_table, names))

    def layout(self, name: str) -> TableLayout | None:
        """Return the table's current layout, or None if the table does not exist."""
        if name not in self._versions:
            version = len(
                storage.list_metadata_files(
                    self.spark, f"{self.folder(name)}/{_VERSIONS_FOLDER}"
                )
            )
            if not version:
                return None
            self._versions[name] = (
                version,
                self._noted_layout(self._note(name, version)),
            )
        return self._versions[name][1]

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of the table's current version, preserving the written column order."""
        layout = self._required_layout(name)
        if not layout.folders:
            return storage.create_literal_df(self.spark, [], layout.schema)
        reader = self.spark.read.schema(layout.schema)
        if layout.partition_by:
            # Partitions from different writes have different parent folders, which Spark rejects by default.
            parents = [
                folder.rpartition(f"{layout.partition_by}=")[0]
                for folder in layout.folders
            ]
            base_path = os.path.commonprefix(parents).rpartition("/")[0]
            reader = reader.options(
                basePath=f"{base_path}/", ignoreInvalidPartitionPaths=True
            )
        return reader.parquet(*layout.folders).selectExpr(
            *(f"`{column}`" for column in layout.columns)
        )

    def attach(self, name: str) -> None:
        """Sync the catalog entry with the table's current version. This is a no-op if it is already up to date."""
        layout = self._required_layout(name)
        manifest_path = self._note(name, self._versions[name][0])
        old_manifest_path = self._note_in_catalog(name)
        old_layout = (
            self._noted_layout(old_manifest_path) if old_manifest_path else None
        )
        if old_layout == layout:
            return
        is_compatible = old_layout is not None and (
            old_layout.schema,
            old_layout.partition_by,
        ) == (layout.schema, layout.partition_by)
        if is_compatible and old_manifest_path.startswith(f"{self.folder(name)}/"):
            # Clear the manifest reference so a partially updated entry is not mistaken for the old version.
            self.spark.sql(f"COMMENT ON TABLE {name} IS NULL")
        else:
            self._create_entry(name, layout)
            old_layout = replace(layout, partitions={})
        if layout.partition_by:
            self._point_partitions(
                name, layout.partition_by, old_layout.partitions, layout.partitions
            )
        elif layout.folder != old_layout.folder:
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {literal(layout.folder)}")
        self.spark.sql(
            f"COMMENT ON TABLE {name} IS {literal(_TABLE_COMMENT_PREFIX + manifest_path)}"
        )

    def register(self, name: str, parquet_path: str) -> None:
        """Register existing Parquet data as a table without copying it."""
        columns = column_types(self.spark.read.parquet(parquet_path).schema)
        self.publish(
            name,
            TableLayout(columns, folder=storage.qualify_path(self.spark, parquet_path)),
        )

    def replace_table(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the whole table. Disable `rebalance` if each task already holds rows for only a few partitions."""
        self.publish(name, self._write(name, df, partition_by, rebalance))

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str,
        also: Iterable = (),
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite the partitions in `df`, drop those in `also` that are absent from `df`, and keep the rest."""
        self.switch_partitions(
            name, self._write(name, df, partition_by, rebalance), also
        )

    def append(self, name: str, df: DataFrame, load_id: str) -> None:
        """Append rows as one load. Reusing a `load_id` overwrites that load, so reruns are idempotent.

        An empty load creates no partition.
        """
        df = df.drop(LOAD_ID)
        escaped_id = "".join(
            quote(char, safe="") if char.isascii() else char for char in load_id
        )
        partitions = {load_id: f"{self.new_folder(name)}/{LOAD_ID}={escaped_id}"}
        storage.write_parquet(df, partitions[load_id])
        if self.spark.read.schema(df.schema).parquet(partitions[load_id]).isEmpty():
            partitions = {}
        columns = column_types(df.schema) | {LOAD_ID: "string"}
        self.switch_partitions(
            name,
            TableLayout(columns, partition_by=LOAD_ID, partitions=partitions),
            [load_id],
        )

    def partitions_like(self, name: str, df: DataFrame, partition_by: str) -> DataFrame:
        """Read only the table partitions whose values appear in `df`."""
        partition_values = [
            row[0] for row in df.select(partition_by).distinct().collect()
        ]
        return self.table(name).filter(col(partition_by).isin(partition_values))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view with schema evolution, so each read picks up new rows and new columns."""
        self._create_schema(name)
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION AS {query}"
        )

    def create_alias(self, name: str) -> None:
        """Create a temporary view that exposes a table or view under its unqualified name."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name.partition('.')[2]} AS TABLE {name}"
        )

    def folder(self, name: str) -> str:
        """Return the table's root folder, which holds its manifests and any data written by the warehouse."""
        return f"{self.location}/{name.replace('.', '/')}"

    def new_folder(self, name: str) -> str:
        """Return a unique output path for data to be published as the table or some of its partitions."""
        return f"{self.folder(name)}/{uuid.uuid4().hex}"

    def publish(self, name: str, layout: TableLayout) -> None:
        """Commit `layout` as the table's current version and sync the catalog. Its folders must be fully written."""
        old_layout = self.layout(name)
        if old_layout != layout:
            version = self._versions[name][0] + 1 if old_layout else 1
            storage.write_metadata_file(
                self.spark,
                self._note(name, version),
                _build_manifest(layout, old_layout, version),
            )
            self._versions[name] = (version, layout)
            log.info("published version %d of %s", version, name)
        self.attach(name)

    def switch_partitions(
        self, name: str, written: TableLayout, partitions_to_drop: Iterable = ()
    ) -> None:
        """Publish fully written partitions, and drop those in `partitions_to_drop` that were not rewritten."""
        current = self.layout(name) or replace(written, partitions={})
        if current.partition_by != written.partition_by:
            raise ValueError(
                f"{name} is partitioned by {current.partition_by}, not by {written.partition_by}"
            )
        if type_conflicts := [
            c
            for c, dtype in written.columns.items()
            if current.columns.get(c, dtype) != dtype
        ]:
            raise ValueError(
                f"{name} stores other types in {', '.join(type_conflicts)}"
            )
        partitions_to_drop = set(map(str, partitions_to_drop))
        retained = {
            value: folder
            for value, folder in current.partitions.items()
            if value not in partitions_to_drop
        }
        merged = replace(
            current,
            columns=current.columns | written.columns,
            partitions=retained | written.partitions,
        )
        self.publish(name, merged)

    def used_folders(self) -> set[str]:
        """Return the data folders referenced by the current version of each table."""
        return {
            folder
            for name in self.table_names()
            for folder in self.layout(name).folders
        }

    def unused_folders(self) -> list[str]:
        """List folders from old versions and incomplete writes, safe to delete once no job or query is running."""
        unused = []
        for name in self.table_names():
            root, in_use = self.folder(name), set(self.layout(name).folders)
            parents = {root} | {
                folder.rpartition("/")[0]
                for folder in in_use
                if folder.startswith(f"{root}/")
            }
            for parent in parents:
                entries = (
                    entry
                    for entry in storage.list_names(self.spark, parent)
                    if not entry.startswith("_")
                )
                unused += {f"{parent}/{entry}" for entry in entries} - in_use - parents
        return sorted(unused)

    def _required_layout(self, name: str) -> TableLayout:
        if layout := self.layout(name):
            return layout
        raise LookupError(f"{name} has not been stored in {self.location}")

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, rebalance: bool
    ) -> TableLayout:
        folder = self.new_folder(name)
        columns = column_types(df.schema)
        if partition_by is None:
            storage.write_parquet(df, folder)
            return TableLayout(columns, folder=folder)
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        storage.write_parquet(
            df.hint("rebalance", partition_by) if rebalance else df,
            folder,
            partition_by,
        )
        partitions = storage.list_partition_folders(self.spark, folder, partition_by)
        return TableLayout(columns, partition_by=partition_by, partitions=partitions)

    def _note(self, name: str, version: int) -> str:
        return f"{self.folder(name)}/{_VERSIONS_FOLDER}/{version:09}.json"

    def _noted_layout(self, manifest_path: str) -> TableLayout:
        manifest = storage.read_metadata_file(self.spark, manifest_path)
        if manifest.pop(_APPEND_ONLY_KEY, False):
            folder, _, file_name = manifest_path.rpartition("/")
            previous = self._noted_layout(
                f"{folder}/{int(file_name.removesuffix('.json')) - 1:09}.json"
            )
            manifest["partitions"] = previous.partitions | manifest["partitions"]
        return TableLayout(**manifest)

    def _note_in_catalog(self, name: str) -> str | None:
        """Return the catalog entry's manifest path, if any. Reject managed tables: dropping one deletes its files."""
        if not self.spark.catalog.tableExists(name):
            return None
        entry = self.spark.catalog.getTable(name)
        if entry.tableType != "EXTERNAL":
            raise RuntimeError(
                f"{name} exists and is no external table; drop or rename it first"
            )
        manifest_path = (entry.description or "").partition(_TABLE_COMMENT_PREFIX)[2]
        return (
            manifest_path
            if manifest_path and storage.exists(self.spark, manifest_path)
            else None
        )

    def _point_partitions(
        self, name: str, column: str, old: dict[str, str], new: dict[str, str]
    ) -> None:
        partition_specs = {
            value: f"PARTITION ({column} = {literal(value)})" for value in old | new
        }
        if added := [
            f"{partition_specs[value]} LOCATION {literal(new[value])}"
            for value in new
            if value not in old
        ]:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(added)}")
        for value in old:
            if value not in new:
                self.spark.sql(f"ALTER TABLE {name} DROP {partition_specs[value]}")
            elif new[value] != old[value]:
                self.spark.sql(
                    f"ALTER TABLE {name} {partition_specs[value]} SET LOCATION {literal(new[value])}"
                )

    def _create_entry(self, name: str, layout: TableLayout) -> None:
        partition_clause = (
            f"PARTITIONED BY ({layout.partition_by})" if layout.partition_by else ""
        )
        location = literal(layout.folder or self.folder(name))
        self._create_schema(name)
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({layout.schema}) USING parquet {partition_clause} LOCATION {location}"
        )

    def _create_schema(self, name: str) -> None:
        schema = name.partition(".")[0]
        if schema not in self._schemas:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {literal(f'{self.location}/{schema}')}"
            )
            self._schemas.add(schema)


def _build_manifest(
    layout: TableLayout, previous: TableLayout | None, version: int
) -> dict:
    """Build a version's manifest. Append-only versions list only new partitions, with a periodic full manifest."""
    is_append = (
        previous
        and previous.partitions
        and previous.partitions.items() <= (layout.partitions or {}).items()
    )
    if not is_append or version % _FULL_MANIFEST_INTERVAL == 0:
        return asdict(layout)
    added = {
        value: folder
        for value, folder in layout.partitions.items()
        if value not in previous.partitions
    }
    return asdict(replace(layout, partitions=added)) | {_APPEND_ONLY_KEY: True}
