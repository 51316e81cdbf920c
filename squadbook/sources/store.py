"""The league store: Parquet tables under one directory, with weekly tables partitioned by ``gw``.

Writes never modify rows in place. Each goes to an unused ``slot`` partition and becomes visible on
commit, so a task, executor or application failure leaves the existing data intact.
Concurrent writers to the same table are not supported.
"""

from collections import Counter
from collections.abc import Collection, Iterable, Sequence
from functools import partial
from threading import Lock

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from squadbook import folders
from squadbook.concurrency import run_concurrently
from squadbook.scratch import new_scratch_dir
from squadbook.sources.catalog import (
    Database,
    build_partition_predicate,
    build_current_rows_sql,
)
from squadbook.sources.commits import Commit, CommitLog, Segment
from squadbook.sources.folder import DataFolder, Tables
from squadbook.sources.schemas import (
    IMPORTED_TABLES,
    LANDING_TABLES,
    LEAGUE_TABLES,
    TABLES,
    VIEWS,
)


class StoreError(Exception):
    """The requested store operation is invalid or unsupported."""


class InvalidRowsError(StoreError):
    """Rows have duplicate keys or fall outside the target gameweeks. Nothing was written."""


def collect_gameweeks(df: DataFrame) -> list[int]:
    """Collect the sorted distinct gameweeks in ``df``; a season has only a few dozen."""
    return sorted(row.gw for row in df.select("gw").distinct().collect())


class Store:
    """Named tables at ``location``, queryable in ``store.database`` after ``create_tables``.

    ``buckets`` is the number of manager id buckets for managers, picks and penalties, which lets
    reports join and aggregate them without a shuffle. It is persisted on first use. Tables in
    ``borrowed``, by default the landing tables, are read-only and served from ``base``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        database: str | None = None,
        buckets: int | None = None,
        base: Tables | None = None,
        borrowed: Collection[str] = tuple(LANDING_TABLES),
    ):
        self.spark = spark
        self.location = folders.qualify_path(spark, location)
        self.buckets = self._settle_buckets(buckets)
        self.base = base
        self.borrowed = frozenset(borrowed)
        self._catalog = Database(spark, self.location, database, self.buckets)
        self.database = self._catalog.name
        if database and (conflicting_location := self._catalog.other_location()):
            raise StoreError(
                f"the database {database} belongs to {conflicting_location}"
            )
        self._logs = {
            name: CommitLog(spark, f"{self.location}/{name}") for name in TABLES
        }
        self._appending = {name: Lock() for name in TABLES}
        self._refuse_plain_tables()

    @classmethod
    def scratch(cls, spark: SparkSession, **options) -> "Store":
        """Create an empty store in a scratch directory. Its database is dropped on cleanup."""
        scratch_dir = new_scratch_dir(
            spark, "store", before_removal=lambda: store._catalog.drop()
        )
        store = cls(spark, scratch_dir, **options)
        return store

    @classmethod
    def working_copy(cls, folder: DataFolder, *writable_tables: str) -> "Store":
        """Create a scratch store backed by ``folder``, with its own copy of ``writable_tables``."""
        read_only_tables = {*LANDING_TABLES, *IMPORTED_TABLES} - set(writable_tables)
        store = cls.scratch(folder.spark, base=folder, borrowed=read_only_tables)
        store.import_tables(folder, writable_tables)
        return store

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table's current snapshot, which remains valid through the next write."""
        if name not in self.borrowed:
            return self._read(name, self._latest(name).segments)
        if self.base is None:
            raise StoreError(f"{name} is needed, but no folder of feeds was given")
        return self.base[name]

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view in the Spark catalog."""
        return self._catalog.qualified(name)

    def stamp(self, name: str) -> str | None:
        """Return the idempotency token of a table's latest commit, if any."""
        return self._latest(name).stamp

    def create_tables(self, names: Iterable[str] = LEAGUE_TABLES) -> None:
        """Sync the given tables and the published views to the catalog without modifying data.

        This store's writes then keep it in sync. Call again to pick up other applications' writes.
        """
        self._record_buckets()
        published_views = folders.list_directory(self.spark, f"{self.location}/_views")
        for name in {
            *names,
            *(table for view in published_views for table in VIEWS[view].tables),
        }:
            self._catalog.declare(name, self._latest(name).segments)
        for view in published_views:
            qualified_names = {
                name: self.qualified(name) for name in VIEWS[view].tables
            }
            self._catalog.define_view(view, VIEWS[view].query.format(**qualified_names))

    def publish_view(self, view: str) -> None:
        """Register one of the ``VIEWS`` and persist it with the store for future catalogs."""
        if view not in VIEWS:
            raise StoreError(f"there is no view {view}; choose from {', '.join(VIEWS)}")
        folders.create_directory(self.spark, f"{self.location}/_views/{view}")
        self.create_tables([])

    def import_tables(
        self, source: Tables, names: Iterable[str] = IMPORTED_TABLES
    ) -> None:
        """Import tables unchanged, overwriting the gameweeks or lookup tables they cover."""
        run_concurrently(
            self.spark, *(partial(self.overwrite, name, source[name]) for name in names)
        )

    def overwrite(self, name: str, df: DataFrame) -> None:
        """Overwrite a lookup table, or the gameweeks present in ``df``, without validating keys."""
        snapshot = self._latest(name)
        row_counts = self._write(name, df, snapshot)
        self._commit(
            name,
            snapshot.followed_by(snapshot.outside({None, *row_counts}), row_counts),
        )

    def append_new(self, name: str, df: DataFrame) -> None:
        """Append rows with new keys to a lookup table. ``df`` must have one row per key."""
        with self._appending[name]:
            snapshot = self._latest(name)
            segments_to_compact = snapshot.fragments()
            existing_df = self._read(name, segments_to_compact)
            new_df = df.join(self[name], list(TABLES[name].key), "left_anti")
            if row_counts := self._write(
                name, existing_df.union(new_df.select(existing_df.columns)), snapshot
            ):
                self._commit(
                    name,
                    snapshot.followed_by(
                        snapshot.without(segments_to_compact), row_counts
                    ),
                )

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the entire contents of a table with ``df``."""
        snapshot = self._latest(name)
        if TABLES[name].by_gameweek:
            self._check_keys(name, df)
        self._commit(name, snapshot.followed_by([], self._write(name, df, snapshot)))

    def truncate(self, name: str) -> None:
        """Remove all rows from a table, keeping its schema."""
        self._commit(name, self._latest(name).followed_by([], {}))

    def replace_gameweeks(
        self, gameweeks: Iterable[int], stamp: str | None = None, **tables: DataFrame
    ) -> None:
        """Replace ``gameweeks`` in each named table, clearing those that have no new rows.

        All keys are validated before anything is written, and all writes finish before the first
        commit. ``stamp`` is stored in each commit as an idempotency token for detecting replays.
        """
        target_gws = set(gameweeks)
        snapshots = {name: self._latest(name) for name in tables}
        if not target_gws:
            return
        checks = [partial(self._check_keys, name, df) for name, df in tables.items()]
        row_counts = dict(
            zip(tables, run_concurrently(self.spark, *checks), strict=True)
        )
        for name, counts_by_gw in row_counts.items():
            if unexpected_gws := sorted(counts_by_gw.keys() - target_gws):
                raise InvalidRowsError(
                    f"{name}: rows of other gameweeks {unexpected_gws}"
                )
        writes = [
            partial(self._write, n, tables[n], snapshots[n])
            for n in tables
            if row_counts[n]
        ]
        run_concurrently(self.spark, *writes)
        for name, snapshot in snapshots.items():
            self._commit(
                name,
                snapshot.followed_by(
                    snapshot.outside(target_gws), row_counts[name], stamp
                ),
            )

    def merge(self, name: str, df: DataFrame, replacing: DataFrame) -> None:
        """Upsert ``df``, first deleting the stored rows whose merge key is in ``replacing``.

        ``replacing`` must have the table's merge key columns and cover every key in ``df``. Only
        the delta is written, compacted with any earlier deltas that are not much larger. The
        operation is idempotent.
        """
        snapshot = self._latest(name)
        merge_key = list(TABLES[name].merge_key)
        replacing = replacing.select(*merge_key)
        key_counts, row_counts = run_concurrently(
            self.spark,
            lambda: Counter(dict(replacing.groupBy("gw").count().collect())),
            lambda: self._check_keys(name, df),
        )
        if not key_counts:
            return
        row_counts += key_counts
        segments_to_compact = snapshot.absorbed_by(row_counts)
        retained_segments = snapshot.without(segments_to_compact)
        existing_df = self._read(name, segments_to_compact)
        join_condition = [
            F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
            for column in merge_key
        ]
        unchanged_df = existing_df.alias("old").join(
            replacing.alias("new"), join_condition, "left_anti"
        )
        markers = (
            self._files(name, segments_to_compact)
            .filter("marker")
            .select(*merge_key)
            .unionByName(replacing)
        )
        markers = markers.filter(
            F.col("gw").isin([segment.gw for segment in retained_segments])
        ).distinct()
        written_counts = self._write(
            name,
            unchanged_df.union(df.select(*unchanged_df.columns)),
            snapshot,
            markers,
        )
        for segment in segments_to_compact:
            row_counts[segment.gw] += segment.rows
        self._commit(
            name,
            snapshot.followed_by(
                retained_segments, {gw: row_counts[gw] for gw in written_counts}
            ),
        )

    def _settle_buckets(self, requested: int | None) -> int:
        """Resolve the bucket count (0 if unbucketed). Reject a mismatch: joins would miss rows."""
        recorded = folders.list_directory(self.spark, f"{self.location}/_buckets")
        buckets = int(recorded[0]) if recorded else requested or 0
        if requested not in (None, buckets):
            raise StoreError(f"the store has {buckets} buckets, not {requested}")
        return buckets

    def _refuse_plain_tables(self) -> None:
        """Reject plain Parquet tables: without a commit log, reads and loads see them as empty."""
        for name in sorted(
            TABLES.keys() & folders.list_directory(self.spark, self.location)
        ):
            table_dir = f"{self.location}/{name}"
            if not self._logs[name].latest().version and _has_files_outside_slots(
                self.spark, table_dir
            ):
                raise StoreError(
                    f"{table_dir} is a plain Parquet table; import it into a new store"
                )

    def _record_buckets(self) -> None:
        folders.create_directory(
            self.spark, f"{self.location}/_buckets/{self.buckets:d}"
        )

    def _bucketed(self, name: str) -> bool:
        """Return whether a table is bucketed, so Spark must read and write it via the catalog."""
        return bool(self.buckets and TABLES[name].manager_column)

    def _latest(self, name: str) -> Commit:
        if name in self.borrowed:
            raise StoreError(f"{name} is borrowed and cannot be written")
        return self._logs[name].latest()

    def _commit(self, name: str, commit: Commit) -> None:
        self._record_buckets()
        self._logs[name].append(commit)
        self._show(name)

    def _show(self, name: str) -> None:
        if self._bucketed(name) or self._catalog.has(name):
            self._catalog.declare(name, self._latest(name).segments)

    def _files(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        """Read all rows in ``segments``, including delete markers and the rows they mask."""
        schema = TABLES[name].stored
        table_dir = f"{self.location}/{name}"
        if not segments:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS {column}"
                for column, dtype in schema.columns.items()
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        if self._bucketed(name):
            self._show(name)
            return self.spark.table(self._catalog.files_table(name)).filter(
                build_partition_predicate(segments)
            )
        reader = self.spark.read.schema(schema.ddl).option("basePath", table_dir)
        return reader.parquet(
            *(f"{table_dir}/{segment.terms('/')}" for segment in segments)
        )

    def _read(self, name: str, segments: Sequence[Segment]) -> DataFrame:
        raw_df = self._files(name, segments)
        if any(segment.marked for segment in segments):
            return self.spark.sql(
                build_current_rows_sql(name, "{files}", segments), files=raw_df
            )
        return raw_df.select(*TABLES[name].columns)

    def _check_keys(self, name: str, df: DataFrame) -> Counter[int]:
        """Raise if ``df`` has duplicate keys; otherwise return its row count per gameweek."""
        key = TABLES[name].key
        aggregates = F.count("*").alias("size"), F.count_if(F.col("count") > 1).alias(
            "repeats"
        )
        gw_stats = df.groupBy(*key).count().groupBy("gw").agg(*aggregates).collect()
        if duplicates := {row.gw: row.repeats for row in gw_stats if row.repeats}:
            raise InvalidRowsError(
                f"{name}: repeated values of {key}, by gameweek: {duplicates}"
            )
        return Counter({row.gw: row.size for row in gw_stats})

    def _write(
        self,
        name: str,
        df: DataFrame,
        snapshot: Commit,
        markers: DataFrame | None = None,
    ) -> dict[int | None, int]:
        """Write to slots unused by ``snapshot``; return estimated rows per partition written."""
        schema, observation = TABLES[name], Observation()
        df = df.select(*schema.columns, F.lit(False).alias("marker"))
        if markers is not None:
            markers = markers.withColumn("marker", F.lit(True))
            df = df.unionByName(markers, allowMissingColumns=True)
        slot = (
            _free_slot_expr(snapshot)
            if schema.by_gameweek
            else F.lit(snapshot.free_slot(None))
        )
        df = df.withColumns({"version": F.lit(snapshot.version + 1), "slot": slot})
        df = df.to(StructType.fromDDL(schema.stored.ddl))
        if self._bucketed(name):
            df = df.repartition(self.buckets, schema.manager_column)
        partitions_metric = F.collect_set("gw" if schema.by_gameweek else "slot").alias(
            "weeks"
        )
        df = df.observe(observation, partitions_metric, F.count("*").alias("rows"))

        # Sorting by key improves compression and lets readers aggregate a squad map-side.
        sort_columns = dict.fromkeys([*schema.partitioning, *schema.key])
        writer = df.sortWithinPartitions(*sort_columns).write.mode("overwrite")
        if self._bucketed(name):
            self._show(name)
            writer.insertInto(self._catalog.files_table(name))
        else:
            writer = writer.option("partitionOverwriteMode", "dynamic")
            writer.parquet(f"{self.location}/{name}", partitionBy=schema.partitioning)
        partitions = observation.get["weeks"]
        row_count = observation.get["rows"]
        return {
            gw if schema.by_gameweek else None: row_count // len(partitions)
            for gw in partitions
        }


def _has_files_outside_slots(spark: SparkSession, path: str) -> bool:
    """Return whether a table or gameweek directory has Parquet files outside slot partitions."""
    names = folders.list_directory(spark, path)
    if any(name.endswith(".parquet") for name in names):
        return True
    return any(
        _has_files_outside_slots(spark, f"{path}/{n}")
        for n in names
        if n.startswith("gw=")
    )


def _free_slot_expr(snapshot: Commit) -> Column:
    """Build an expression that maps each row's gameweek to its free slot."""
    stored_gws = {segment.gw for segment in snapshot.segments}
    map_entries = ", ".join(
        f"{gw}, {snapshot.free_slot(gw)}" for gw in sorted(stored_gws)
    )
    slot_by_gw = F.expr(f"CAST(map({map_entries}) AS map<int, int>)")
    return F.coalesce(F.try_element_at(slot_by_gw, F.col("gw").cast("int")), F.lit(0))
