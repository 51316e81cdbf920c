"""Expose a store to Spark SQL as a database with a view of each table's current rows."""

import hashlib
from collections.abc import Sequence
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import SparkSession

from squadbook import folders
from squadbook.sources.commits import Segment
from squadbook.sources.schemas import TABLES


class Database:
    """Catalog entries for the store at ``location``. The default name is derived from that path."""

    def __init__(
        self, spark: SparkSession, location: str, name: str | None, buckets: int
    ):
        self.spark = spark
        self.location = location
        self.buckets = buckets
        self.name = (
            name or f"league_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        )
        self._declaring = {name: Lock() for name in TABLES}
        self._declared: dict[str, Sequence[Segment]] = {}

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view."""
        return f"`{self.name}`.`{name}`"

    def files_table(self, name: str) -> str:
        """Return the qualified name of the backing table over all slots, active or not."""
        return self.qualified(f"{name}_files")

    def other_location(self) -> str | None:
        """Return the database's location if it exists and belongs to another store."""
        if not self.spark.catalog.databaseExists(f"`{self.name}`"):
            return None
        location = unquote(self.spark.catalog.getDatabase(f"`{self.name}`").locationUri)
        return None if location == unquote(self.location) else location

    def has(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def declare(self, name: str, segments: Sequence[Segment]) -> None:
        """Register a table in the catalog if it is missing, and point its view at ``segments``."""
        table = self.files_table(name)
        with self._declaring[name]:
            if not self.has(name):
                self._create_files_table(name)
            elif self._declared.get(name) is segments:
                return
            if segments:
                partitions = " ".join(f"PARTITION ({s.terms(', ')})" for s in segments)
                self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
            self.define_view(name, build_current_rows_sql(name, table, segments))
            self._declared[name] = segments

    def define_view(self, name: str, query: str) -> None:
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")

    def drop(self) -> None:
        """Drop the database. Spark also deletes its directory, so use only on scratch stores."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.name}` CASCADE")

    def _create_files_table(self, name: str) -> None:
        schema = TABLES[name]
        table_dir = f"{self.location}/{name}"
        layout = f"PARTITIONED BY ({', '.join(schema.partitioning)})"
        if self.buckets and schema.manager_column:
            layout += (
                f" CLUSTERED BY ({schema.manager_column}) INTO {self.buckets:d} BUCKETS"
            )
        folders.create_directory(self.spark, table_dir)
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_quote_sql_string(self.location)}"
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.files_table(name)} ({schema.stored.ddl}) "
            f"USING parquet OPTIONS (partitionOverwriteMode 'dynamic') {layout} "
            f"LOCATION {_quote_sql_string(table_dir)}"
        )


def build_current_rows_sql(
    name: str, relation: str, segments: Sequence[Segment]
) -> str:
    """Build a query that selects the current rows from ``segments`` of ``relation``.

    A merge writes a delete marker for each merge key it replaces, masking that key's older rows.
    """
    schema = TABLES[name]
    query = f"SELECT {', '.join(schema.columns)} FROM {relation} old WHERE ({build_partition_predicate(segments)})"
    oldest_by_gw = {segment.gw: segment for segment in reversed(segments)}
    if deltas := [
        segment for segment in segments if segment != oldest_by_gw[segment.gw]
    ]:
        key_condition = " AND ".join(
            f"new.{column} <=> old.{column}" for column in schema.merge_key
        )
        query += (
            f" AND NOT EXISTS (SELECT 1 FROM {relation} new WHERE ({build_partition_predicate(deltas)}) AND new.marker"
            f" AND new.version > old.version AND {key_condition})"
        )
    return (
        f"{query} AND NOT marker"
        if any(segment.marked for segment in segments)
        else query
    )


def build_partition_predicate(segments: Sequence[Segment]) -> str:
    """Build a SQL predicate on the partition columns that matches ``segments``."""
    return " OR ".join(f"({segment.terms(' AND ')})" for segment in segments) or "false"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
