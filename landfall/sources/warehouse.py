"""Typed warehouse tables registered in the Spark catalog."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import NumericType

from landfall.functions.values import read_decimal, read_integer
from landfall.sources.folders import Folder
from landfall.sources.versions import VersionedDataset
from landfall.sources.workspace import create_scratch_folder

_COUNTERS = "_counters"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    Parquet does not enforce constraints, so ``landfall.operators.checks`` checks them before loads.
    """

    name: str
    columns: Mapping[str, str]
    key: str
    not_null: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )

    def lacking_in(self, rows: DataFrame) -> list[str]:
        """Return the table columns missing from ``rows``."""
        return [
            name for name in self.columns if name not in map(str.lower, rows.columns)
        ]

    def typed(self, rows: DataFrame) -> dict[str, Column]:
        """Return each column cast to its declared type, or null if missing or not castable."""
        source_types = {field.name.lower(): field.dataType for field in rows.schema}

        def cast_column(name: str, sql_type: str) -> Column:
            if name not in source_types:
                return lit(None).cast(sql_type)
            if sql_type == "string" or isinstance(source_types[name], NumericType):
                return col(name).try_cast(sql_type)
            parse = read_decimal if sql_type == "double" else read_integer
            return parse(col(name).cast("string")).try_cast(sql_type)

        return {
            name: cast_column(name, sql_type) for name, sql_type in self.columns.items()
        }

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast them with :meth:`typed`."""
        if missing_columns := self.lacking_in(rows):
            raise ValueError(
                f"the rows for {self.name} lack {', '.join(missing_columns)}"
            )
        return rows.select(
            *(column.alias(name) for name, column in self.typed(rows).items())
        )


class Warehouse:
    """A database whose tables are versioned Parquet folders under ``location``.

    The folders are the source of truth and the catalog only references them, so a new session can
    recover the tables without a persistent metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        if not re.fullmatch(r"\w+", database, re.ASCII):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.database = database
        self._root = _get_database_root(spark, database, location)
        # Keep managed tables in a separate folder so dropping the database preserves the versions.
        managed_location = _quote_sql_literal((self._root / "managed").uri())
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {managed_location}"
        )

    def name_of(self, table: TableSpec) -> str:
        """Return the database-qualified table name."""
        return f"{self.database}.{table.name}"

    def versions(self, table: TableSpec) -> VersionedDataset:
        """Return the versioned dataset backing the table."""
        return VersionedDataset(self.spark, (self._root / table.name).path)

    def read(self, table: TableSpec) -> DataFrame:
        """Read the table, creating it empty if it has never been loaded."""
        self.create(table)
        return self.spark.table(self.name_of(table))

    def create(self, *tables: TableSpec) -> None:
        """Sync the catalog with each table's latest version, creating missing tables as empty.

        The catalog may be stale after a crash or a load by another application.
        """
        for table in tables:
            name = self.name_of(table)
            current = self.versions(table).current()
            if not self.spark.catalog.tableExists(name):
                self._register(table, current or self.versions(table).publish())
            elif current and current.name != self._shown_version(table):
                self._point_at(table, current)
            else:
                self.spark.catalog.refreshTable(name)

    def reset(self, *tables: TableSpec) -> None:
        """Drop each table if it exists and recreate it empty with its declared schema."""
        for table in tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name_of(table)}")
            self._register(table, self.versions(table).publish())

    def replace(self, table: TableSpec, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. A failed write leaves the existing data intact."""
        self.create(table)
        counter_markers = self._counter_marks(table)[-1:]
        self._point_at(
            table, self.versions(table).publish(table.conform(rows), counter_markers)
        )

    def append(self, table: TableSpec, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        self.create(table)
        table.conform(rows).write.insertInto(self.name_of(table))

    def counters(self, table: TableSpec) -> tuple[int, ...] | None:
        """Return the latest :meth:`advance_counters` values since the last reset, or ``None``."""
        markers = self._counter_marks(table)
        return tuple(map(int, markers[-1].split("-")[1:])) if markers else None

    def advance_counters(self, table: TableSpec, *values: int) -> None:
        """Persist monotonic counters (high-water marks) that survive deletion of the rows."""
        marker = "-".join([_COUNTERS, *(f"{value:019d}" for value in values)])
        self.versions(table).current().mark(marker)

    def _counter_marks(self, table: TableSpec) -> list[str]:
        current = self.versions(table).current()
        return (
            [name for name in current.names() if name.startswith(_COUNTERS)]
            if current
            else []
        )

    def _shown_version(self, table: TableSpec) -> str:
        metadata = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.name_of(table)} AS JSON"
        ).first()
        return Folder(self.spark, json.loads(metadata[0])["location"]).name

    def _point_at(self, table: TableSpec, version: Folder) -> None:
        self.spark.sql(
            f"ALTER TABLE {self.name_of(table)} SET LOCATION {_quote_sql_literal(version.uri())}"
        )

    def _register(self, table: TableSpec, version: Folder) -> None:
        self.spark.sql(
            f"CREATE TABLE {self.name_of(table)} ({table.ddl}) "
            f"USING parquet LOCATION {_quote_sql_literal(version.uri())}"
        )


def register_existing_tables(
    spark: SparkSession,
    database: str,
    location: str | None,
    tables: Iterable[TableSpec],
) -> None:
    """Register the tables that already exist in storage with the catalog, skipping the rest."""
    root = _get_database_root(spark, database, location)
    if existing := [
        t for t in tables if VersionedDataset(spark, (root / t.name).path).current()
    ]:
        Warehouse(spark, database, location).create(*existing)


def _get_database_root(
    spark: SparkSession, database: str, location: str | None
) -> Folder:
    return Folder(
        spark, location or f"{spark.conf.get('spark.sql.warehouse.dir')}/{database}"
    )


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def scratch_warehouse(spark: SparkSession) -> Iterator[Warehouse]:
    """Yield an empty temporary warehouse and drop it from the catalog on exit.

    Its files are kept until the application exits, so DataFrames read from it remain valid.
    """
    database = f"landfall_{uuid.uuid4().hex}"
    warehouse = Warehouse(spark, database, create_scratch_folder(spark))
    try:
        yield warehouse
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")
