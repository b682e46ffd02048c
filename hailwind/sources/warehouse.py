"""Manage named tables and views in a Spark catalog namespace."""

from __future__ import annotations

import atexit
import re
import uuid
from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hailwind.functions.columns import quote_identifier
from hailwind.session import create_scratch_folder
from hailwind.sources.files import AtomicJsonDocument, StoragePath
from hailwind.sources.table_folder import BatchId, BatchRange, TableFolder, TableState


class Layer(StrEnum):
    """Warehouse model layers. Only marts are materialized as tables; the others are views."""

    STAGING = "staging"
    INTERMEDIATE = "intermediate"
    MART = "mart"


class UnknownTableError(LookupError):
    """Raised when a table or view does not exist in the warehouse."""


class Warehouse:
    """A catalog namespace, created if missing, with tables stored under ``location``.

    The files are the source of truth, and the catalog is synced with them on every read or write
    through this class. Jobs therefore work with either a persistent metastore or an in-memory
    catalog. A failed write leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, namespace: str, location: str) -> None:
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        self.location = StoragePath(spark, location).absolute()
        # Cached catalog state: table -> (schema fingerprint, location by partition).
        # The "" key holds the location of the table itself.
        self._entered: dict[str, tuple[str, dict[str, str]]] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {_text(self.location)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty, temporary warehouse whose files last until the application exits."""
        warehouse = cls(
            spark, f"scratch_{uuid.uuid4().hex}", create_scratch_folder(spark)
        )
        if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
            atexit.register(_drop_scratch_namespace, spark, warehouse.namespace)
        return warehouse

    def name(self, table: str) -> str:
        """Return the qualified name of a table or view, for use in SQL."""
        return f"{self.namespace}.{_validate_identifier(table)}"

    def folder(self, table: str) -> str:
        """Return the directory that holds a table's data and metadata."""
        return f"{self.location}/{_validate_identifier(table)}"

    def files(self, table: str) -> TableFolder:
        """Return a handle to the table's files that bypasses the catalog."""
        return TableFolder(self.spark, self.folder(table))

    def declare(
        self,
        table: str,
        schema: str,
        partition_by: str | None = None,
        replace: bool = False,
    ) -> None:
        """Create an empty table with ``schema``. Existing rows are kept unless ``replace`` is set."""
        parsed_schema = StructType.fromDDL(schema)
        table_folder = self.files(table)
        if replace:
            table_folder.replace(
                self.spark.createDataFrame([], parsed_schema).limit(0), partition_by
            )
        self._enter(
            table, table_folder, table_folder.declare(parsed_schema, partition_by)
        )

    def append(
        self, table: str, rows: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Append rows to a declared table by column name, skipping an already committed batch."""
        table_folder = self.files(table)
        table_folder.append(rows, batch_id)
        self._enter(table, table_folder, table_folder.state())

    def append_each(self, table: str, rows: DataFrame, batches: BatchRange) -> None:
        """Append several batches in order, skipping those already committed."""
        table_folder = self.files(table)
        table_folder.append_each(rows, batches)
        self._enter(table, table_folder, table_folder.state())

    def replace(
        self, table: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Create or replace a table and return it. Readers see the old data until the commit."""
        self.files(table).replace(rows, partition_by)
        return self.read(table)

    def define_view(self, view: str, query: str, reads: Sequence[str]) -> DataFrame:
        """Save a SQL view over the tables in ``reads``. The query is evaluated on every read."""
        self._view_note(view).write(
            {"query": query, "reads": {t: self.name(t) for t in reads}}
        )
        return self.read(view)

    def materialize(self, model: str, rows: DataFrame, layer: Layer) -> DataFrame:
        """Materialize a mart as a table, and other models as temp view ``<namespace>_<model>``."""
        if Layer(layer) is Layer.MART:
            return self.replace(model, rows)
        view = f"{self.namespace}_{_validate_identifier(model)}"
        rows.createOrReplaceTempView(view)
        return self.spark.table(view)

    def read(self, table: str) -> DataFrame:
        """Return the current rows of a table or view, even if another application wrote it."""
        table_folder = self.files(table)
        if state := table_folder.state():
            self._enter(table, table_folder, state)
        elif view_definition := self._view_note(table).read():
            self._enter_view(table, **view_definition)
        elif not self.spark.catalog.tableExists(self.name(table)):
            raise UnknownTableError(
                f"There is no table or view {table!r} in {self.location}"
            )
        return self.spark.table(self.name(table))

    def _view_note(self, view: str) -> AtomicJsonDocument:
        return AtomicJsonDocument(StoragePath(self.spark, self.folder(view)), "view")

    def _enter_view(self, view: str, query: str, reads: dict[str, str]) -> None:
        for table, stored_name in reads.items():
            self.read(table)
            query = re.sub(rf"\b{re.escape(stored_name)}\b", self.name(table), query)
        command = (
            "ALTER" if self.spark.catalog.tableExists(self.name(view)) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.name(view)} AS {query}")

    def _enter(self, table: str, table_folder: TableFolder, state: TableState) -> None:
        """Sync the catalog with the current table and partition locations. Tables are external."""
        name = self.name(table)
        table_location = f"{self.folder(table)}/{state.home}"
        registered = self._known_folders(table, state, table_location)
        locations = {"": table_location}
        if state.partition_column:
            locations |= {
                partition: str(path)
                for partition, path in table_folder.partitions().items()
            }

        for partition in registered.keys() - locations.keys():
            self.spark.sql(
                f"ALTER TABLE {name} DROP IF EXISTS {_partition_clause(partition)}"
            )
        add_clauses = [
            f"{_partition_clause(p)} LOCATION {_text(locations[p])}"
            for p in locations
            if p not in registered
        ]
        if add_clauses:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(add_clauses)}"
            )
        for partition, location in locations.items():
            if registered.get(partition, location) != location:
                target = f"{name} {_partition_clause(partition)}"
                self.spark.sql(f"ALTER TABLE {target} SET LOCATION {_text(location)}")
        self._entered[table] = _schema_fingerprint(state), locations
        self.spark.catalog.refreshTable(name)

    def _known_folders(
        self, table: str, state: TableState, table_location: str
    ) -> dict[str, str | None]:
        """Return the registered locations, (re)creating the catalog table if missing or changed."""
        name = self.name(table)
        partition_column = state.partition_column
        fingerprint, locations = self._entered.get(table, (None, {}))
        if (
            fingerprint == _schema_fingerprint(state)
            and locations[""] == table_location
        ):
            return locations
        if self.spark.catalog.tableExists(name):
            # Dropping the table makes it briefly unavailable, so only do so on a schema change.
            fingerprint = (
                self.spark.sql(f"SHOW TBLPROPERTIES {name} ('shape')").first().value
            )
            if fingerprint != _schema_fingerprint(state):
                self.spark.sql(f"DROP TABLE {name}")
            else:
                partitions = (
                    self.spark.sql(f"SHOW PARTITIONS {name}").collect()
                    if partition_column
                    else []
                )
                return dict.fromkeys(["", *(row[0] for row in partitions)])
        partitioning = (
            f"PARTITIONED BY ({quote_identifier(partition_column)})"
            if partition_column
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE {name} ({state.schema.toDDL()}) USING parquet {partitioning} "
            f"LOCATION {_text(table_location)} TBLPROPERTIES (shape = '{_schema_fingerprint(state)}')"
        )
        return {"": table_location}


def _schema_fingerprint(state: TableState) -> str:
    """Return a short hash of a table's schema and partition column."""
    return uuid.uuid5(
        uuid.NAMESPACE_OID, f"{state.schema.json()} {state.partition_column}"
    ).hex


def _partition_clause(partition: str) -> str:
    """Build the PARTITION clause for a ``column=value`` directory; empty for the table itself."""
    if not partition:
        return ""
    column, _, value = partition.partition("=")
    literal = "NULL" if value == "__HIVE_DEFAULT_PARTITION__" else _text(value)
    return f"PARTITION ({quote_identifier(column)} = {literal})"


def _drop_scratch_namespace(spark: SparkSession, scratch_namespace: str) -> None:
    """Drop a scratch namespace from a persistent metastore, unless the session has stopped."""
    if SparkSession.getActiveSession():
        spark.sql(f"DROP DATABASE IF EXISTS {scratch_namespace} CASCADE")


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} is not a plain name of letters, digits and underscores"
        )
    return name


def _text(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
