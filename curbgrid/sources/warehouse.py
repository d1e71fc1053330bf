"""A database of external tables, with the catalog operations that the lakehouse jobs need."""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from curbgrid.runtime import new_scratch_path, get_shared_dir
from curbgrid.sources import files
from curbgrid.sources.versions import SUCCESS_MARKER_OPTION, VersionedDirectory

ROOT_SETTING = "spark.curbgrid.warehouse.root"
DATABASE_SETTING = "spark.curbgrid.warehouse.database"
DEFAULT_DATABASE = "curbgrid"


def quote_sql_string(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Warehouse:
    """The tables of ``database``, stored under ``root`` with one directory per table.

    A table is registered only after its files are committed, and can be recovered from them if the
    catalog is lost. Table names are always qualified, so temporary views cannot shadow them.
    """

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def open(cls, spark: SparkSession, database: str, root: str) -> Self:
        """Open or create the database. Raise ``ValueError`` if it exists at a different location."""
        root = files.qualify_path(spark, root)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {quote_sql_string(root)}"
        )
        actual_location = spark.catalog.getDatabase(
            _quote_identifier(database)
        ).locationUri
        if root not in (actual_location, unquote(actual_location)):
            raise ValueError(
                f"database {database} lies in {actual_location}; name another one for {root}"
            )
        return cls(spark, database, root)

    @classmethod
    def of_session(cls, spark: SparkSession, only_for: str | None = None) -> Self:
        """Open the session's configured warehouse, where jobs persist tables and resume from them.

        If ``ROOT_SETTING`` is unset, create an empty warehouse in the shared directory for a one-off run.
        A job that writes no data can pass its input location as ``only_for`` to reuse one keyed by it.
        """
        if root := spark.conf.get(ROOT_SETTING, None):
            return cls.open(
                spark, spark.conf.get(DATABASE_SETTING, DEFAULT_DATABASE), root
            )
        if only_for is None:
            root = new_scratch_path(spark)
        else:
            shared_dir = get_shared_dir(spark).rstrip("/")
            digest = hashlib.sha256(
                f"{shared_dir} {files.qualify_path(spark, only_for)}".encode()
            )
            root = f"{shared_dir}/curbgrid_{digest.hexdigest()[:32]}"
        return cls.open(spark, root.rpartition("/")[2], root)

    def use(self) -> None:
        """Make this the session's current database."""
        self.spark.sql(f"USE {_quote_identifier(self.database)}")

    def full_name(self, table: str) -> str:
        """Return the quoted, database-qualified table name for use in SQL."""
        return f"{_quote_identifier(self.database)}.{_quote_identifier(table)}"

    def folder(self, table: str) -> str:
        """Return the table's storage directory."""
        return f"{self.root}/{table}"

    def versions(self, table: str) -> VersionedDirectory:
        """Return the versioned directory that holds the table's full history."""
        return VersionedDirectory(self.spark, self.folder(table))

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name(table))

    def read(self, table: str) -> DataFrame:
        """Read a catalog table by name."""
        return self.spark.table(self.full_name(table))

    def drop(self, table: str) -> None:
        """Drop an external table from the catalog if it exists, keeping its data files."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.full_name(table)}")

    def register(
        self,
        table: str,
        location: str,
        schema: StructType | None = None,
        source: str = "parquet",
        **options: str,
    ) -> DataFrame:
        """Register existing files as an external table, unless it is already in the catalog."""
        if not self.exists(table):
            location = files.qualify_path(self.spark, location)
            self.spark.catalog.createTable(
                self.full_name(table), location, source, schema, **options
            )
        return self.read(table)

    def create_if_absent(
        self, table: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return the table, calling ``build_df`` only if it has no catalog entry or committed version."""
        if self.exists(table):
            return self.read(table)
        if latest_path := self.versions(table).latest():
            return self.register(table, latest_path)
        return self.replace(table, build_df())

    def create_by_sql(self, table: str, query: str) -> DataFrame:
        """Run ``CREATE TABLE IF NOT EXISTS ... AS query`` using the standard versioned layout."""
        if latest_path := self.versions(table).latest():
            return self.register(table, latest_path)
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.full_name(table)} USING parquet
            OPTIONS ('{SUCCESS_MARKER_OPTION}' 'true') LOCATION {quote_sql_string(self.versions(table).new_folder())}
            AS {query}"""
        )
        return self.read(table)

    def replace(self, table: str, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``. The previous version stays readable during the write."""
        return self._point_at(table, self.versions(table).write(df), df.schema)

    def replace_split(
        self, df: DataFrame, routing_sql: str, tables: Mapping[str, Sequence[str]]
    ) -> list[DataFrame]:
        """Replace multiple tables in a single pass over ``df``.

        ``routing_sql`` evaluates to each row's target table name; ``tables`` maps each name to its columns.
        """
        routed_df = df.withColumn("table", F.expr(routing_sql))
        folder = self.versions("_and_".join(tables)).write(
            routed_df, partition_by=["table"]
        )
        table_dfs = []
        for table, columns in tables.items():
            location = f"{folder}/table={table}"
            files.ensure_dir(self.spark, location)
            table_dfs.append(
                self._point_at(table, location, df.select(*columns).schema)
            )
        return table_dfs

    def append_new(self, table: str, df: DataFrame, key: str) -> None:
        """Append rows whose unique ``key`` is not already in the table, creating the table if needed."""
        files.ensure_dir(self.spark, self.folder(table))
        existing_df = self.register(table, self.folder(table), df.schema)
        new_df = df.join(existing_df.select(key), key, "left_anti")
        new_df.select(*existing_df.columns).write.insertInto(self.full_name(table))

    def _point_at(self, table: str, location: str, schema: StructType) -> DataFrame:
        if self.exists(table):
            if self.read(table).schema.simpleString() == schema.simpleString():
                qualified_name = self.full_name(table)
                self.spark.sql(
                    f"ALTER TABLE {qualified_name} SET LOCATION {quote_sql_string(location)}"
                )
            else:
                self.drop(table)
        return self.register(table, location, schema.toNullable())
