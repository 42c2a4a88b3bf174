"""Warehouse table storage, with writes that can be interrupted at any point and retried."""

import json
import logging
import re
from collections import defaultdict
from collections.abc import Collection
from functools import cached_property
from hashlib import sha256
from secrets import randbelow
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from pulseloom.plans.bulk import TASK_COLUMN, create_bulk_session, bind_to_session
from pulseloom.plans.scratch import materialize, get_scratch_root
from pulseloom.plans.sizing import rebalance_by, is_broadcastable
from pulseloom.plans.skew import join_lookup
from pulseloom.sources.literals import create_dataframe
from pulseloom.sources.paths import ManagedFolder, SharedPath, unique_name
from pulseloom.warehouse.revisions import (
    build_revision,
    apply_revisions,
    get_revisions_table,
)
from pulseloom.warehouse.table import Table, to_sql_literal

log = logging.getLogger(__name__)

# With Spark's constant attempt ID, an append would also commit task output left behind by a killed append.
_APPEND = (
    "INSERT INTO {table} WITH ('mapreduce.job.application.attempt.id' = '{attempt}')"
)
_OVERWRITE_ALL = "INSERT OVERWRITE {table} WITH (partitionOverwriteMode = 'static')"
_OVERWRITE_PARTITIONS = (
    "INSERT OVERWRITE {table} WITH (partitionOverwriteMode = 'dynamic')"
)


def _hash_path(path: SharedPath) -> str:
    return sha256(str(path).encode()).hexdigest()[:16]


def _stringify_partitions(partitions: Collection) -> list[str | None]:
    return [None if value is None else str(value) for value in partitions]


def _is_bulk_write(table: Table, df: DataFrame) -> bool:
    return table.per_sample and not is_broadcastable(df)


class Warehouse:
    """A Spark catalog database whose tables are stored under ``root``.

    If ``root`` is omitted, an empty warehouse is created in the shared checkpoint directory. Tables are
    created on first use, or registered as external tables if they already exist under ``root``, so no
    persistent metastore is needed. Each table supports one writer at a time; pass ``reader=True`` to open
    a warehouse that others write to.

    Writes shuffle by the partition column, unless ``gathered`` indicates the rows are already clustered by it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        database: str | None = None,
        reader: bool = False,
    ):
        self.spark = spark
        self.root = (
            SharedPath(spark, root)
            if root
            else get_scratch_root(spark) / f"warehouses/{unique_name()}"
        )
        self.database = database or f"pulseloom_{_hash_path(self.root)}"
        self._reader = reader
        self._opened: set[str] = set()
        self._publishing: dict[str, Lock] = defaultdict(Lock)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {to_sql_literal(self.root)}"
        )
        if database and str(
            SharedPath(spark, spark.catalog.getDatabase(database).locationUri)
        ) != str(self.root):
            raise ValueError(
                f"Database {database} exists but does not lie at {self.root}."
            )

    def qualified(self, name: str) -> str:
        """Return the database-qualified Spark SQL name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def exists(self, table: Table) -> bool:
        return (self.root / table.name).exists()

    def create(self, table: Table) -> None:
        """Create the table or register its existing files, and complete any interrupted rewrite."""
        if table.name not in self._opened:
            qualified_name = self.qualified(table.name)
            path_exists = self.exists(table)
            if self._reader and not path_exists:
                raise FileNotFoundError(
                    f"Table {table.name} has not been built in {self.root}."
                )
            partition_clause = (
                f"PARTITIONED BY ({table.partition.name})" if table.partition else ""
            )
            location_clause = (
                f"LOCATION {to_sql_literal(self.root / table.name)}"
                if path_exists
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.stored_columns}) USING parquet "
                f"{partition_clause} {location_clause} COMMENT {to_sql_literal(table.description)}"
            )
            if path_exists and table.partition:
                self.spark.catalog.recoverPartitions(qualified_name)
            self._opened.add(table.name)
        if not self._reader:
            with self._publishing[table.name]:
                self._finish_rewrites(table)

    def create_view(self, name: str, query: str) -> DataFrame:
        """Create or replace a catalog view and return it as a DataFrame."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")
        return self.spark.table(self.qualified(name))

    def scan(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the table or the given partitions, including the partition column, without applying revisions."""
        self.create(table)
        self.spark.catalog.refreshTable(self.qualified(table.name))
        df = self.spark.table(self.qualified(table.name))
        return (
            df if partitions is None else df.filter(table.partition.is_in(partitions))
        )

    def scan_by_file(self, table: Table, partitions: Collection) -> DataFrame:
        """Scan ``partitions``, preserving their on-disk clustering. Large per-sample scans use one task per file."""
        df = self.scan(table, partitions)
        return (
            bind_to_session(self._by_file(table, partitions), self.spark)
            if _is_bulk_write(table, df)
            else df
        )

    def read(self, table: Table) -> DataFrame:
        """Read the table's declared columns with revisions applied."""
        df = self.scan(table).selectExpr(*table.schema.names)
        revisions_table = get_revisions_table(table)
        return (
            apply_revisions(table, df, self.scan(revisions_table))
            if self.last_revision(table)
            else df
        )

    def append(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Append rows. An interrupted commit may leave a partial write, which ``upsert`` would replace."""
        self.create(table)
        self._insert(_APPEND, table, df, gathered)

    def replace(self, table: Table, df: DataFrame, gathered: bool = False) -> DataFrame:
        """Atomically replace the table and read it back. If evaluating ``df`` fails, the existing rows are kept."""
        if self.exists(table):
            self.rewrite(table, df, None, gathered)
        else:
            self.append(table, df, gathered)
        return self.read(table)

    def revise(self, table: Table, df: DataFrame, subjects: DataFrame) -> DataFrame:
        """Atomically replace all rows for ``subjects`` with ``df`` and return only the rows written."""
        self.create(table)
        revisions_table = get_revisions_table(table)
        revision_number = self.last_revision(table) + 1
        self.overwrite_partitions(
            revisions_table,
            build_revision(df, subjects, revision_number),
            gathered=True,
        )
        return (
            self.scan(revisions_table, [revision_number])
            .filter("is_mark IS NULL")
            .selectExpr(*table.schema.names)
        )

    def last_revision(self, table: Table) -> int:
        """Return the latest revision number, or 0 if the table has not been revised since it was last replaced."""
        paths = (self.root / get_revisions_table(table).name).children()
        return max(
            (
                int(n)
                for path in paths
                for n in re.findall(r"/revision=(\d+)$", str(path))
            ),
            default=0,
        )

    def needs_fill(self, table: Table) -> bool:
        """Return whether the table has never been loaded or written to, or its initial load was interrupted."""
        if self._fill_mark(table, "finished").exists():
            return False
        return (
            not self.exists(table)
            or self._fill_mark(table, "started").exists()
            or self.scan(table).isEmpty()
        )

    def fill_once(self, table: Table, df: DataFrame, gathered: bool = False) -> None:
        """Run the table's initial load if ``needs_fill`` is true; otherwise do nothing."""
        if self.needs_fill(table):
            self._fill_mark(table, "started").touch()
            self.create(table)
            if not gathered and _is_bulk_write(table, df):
                with_task_ids, num_tasks = table.with_write_task(df)
                df = with_task_ids.repartitionById(num_tasks, TASK_COLUMN)
                gathered = True
            self._insert(_OVERWRITE_ALL, table, df, gathered)
            self._fill_mark(table, "finished").touch()

    def overwrite_partitions(
        self, table: Table, df: DataFrame, gathered: bool = False
    ) -> None:
        """Overwrite the partitions present in ``df``.

        Spark swaps partitions one at a time, so an interruption can lose one. Use ``rewrite`` unless they
        can be rebuilt.
        """
        self.create(table)
        self._insert(_OVERWRITE_PARTITIONS, table, df, gathered)

    def drop_partitions(self, table: Table, partitions: Collection) -> None:
        self.create(table)
        self._drop(table, partitions)

    def rewrite(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection | None = (),
        gathered: bool = False,
    ) -> None:
        """Atomically overwrite the partitions present in ``df`` and drop any others listed in ``partitions``.

        Rows are written to a staging directory first. An interruption during staging leaves the table
        unchanged; after staging, the next use of the table completes the rewrite from the staged rows.
        Pass ``partitions=None`` to replace the whole table and clear its revisions.
        """
        self.create(table)
        staging_dir = ManagedFolder(self.root / f"_rewrites/{table.name}")
        try:
            self._to_write(table, table.conform(df)).write.parquet(
                str(staging_dir / "rows")
            )
        except Exception:
            staging_dir.remove()
            raise
        (staging_dir / "partitions.json").write_text(
            json.dumps(
                None if partitions is None else _stringify_partitions(partitions)
            )
        )
        with self._publishing[table.name]:
            (staging_dir / "STAGED").touch()
            self._publish(table, staging_dir, gathered)
            staging_dir.remove("STAGED")
        staging_dir.remove()

    def upsert(
        self, table: Table, df: DataFrame, keys: DataFrame, gathered: bool = False
    ) -> DataFrame:
        """Upsert ``df``, replacing existing rows that match ``keys``, and return the matched keys.

        Only partitions with a match are rewritten. Rows for other partitions are appended first, so an
        interruption loses no data and a retry replaces any partial write.
        """
        stale_partitions, matched_keys = self._matches(table, keys)
        df = table.conform(df)
        in_stale_partition = coalesce(
            table.partition.is_in(stale_partitions), lit(False)
        )
        self.append(table, df.filter(~in_stale_partition), gathered)
        if stale_partitions:
            retained_df, is_clustered = self._others(
                table, stale_partitions, matched_keys
            )
            self.rewrite(
                table,
                retained_df.unionByName(df.filter(in_stale_partition)),
                stale_partitions,
                gathered and is_clustered,
            )
        return matched_keys

    def remove(self, table: Table, keys: DataFrame) -> None:
        """Delete the rows that match ``keys``, rewriting only the affected partitions."""
        stale_partitions, matched_keys = self._matches(table, keys)
        if stale_partitions:
            retained_df, is_clustered = self._others(
                table, stale_partitions, matched_keys
            )
            self.rewrite(table, retained_df, stale_partitions, is_clustered)

    def _matches(self, table: Table, keys: DataFrame) -> tuple[list, DataFrame]:
        """Return the partitions containing rows that match ``keys``, and the matched keys."""
        key_columns = keys.columns
        partition = table.partition
        existing_df = self.scan(table)
        if existing_df.isEmpty():
            return [], keys.limit(0)
        matches = materialize(
            existing_df.select(*key_columns, partition.name)
            .distinct()
            .join(keys, key_columns, "left_semi")
        )
        return partition.values_in(matches), matches.select(*key_columns).distinct()

    def _others(
        self, table: Table, partitions: Collection, keys: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Anti-join ``partitions`` with ``keys``; return the rows and whether they keep their on-disk clustering.

        Large per-sample data is read file by file without a shuffle, unless ``keys`` is too large to broadcast.
        """
        existing_df = self.scan(table, partitions)
        if not is_broadcastable(keys):
            keys = materialize(keys.hint("rebalance"))
        if read_by_file := _is_bulk_write(table, existing_df) and is_broadcastable(
            keys
        ):
            existing_df = self._by_file(table, partitions)
        return (
            join_lookup(existing_df, keys, keys.columns, table.time, "left_anti"),
            read_by_file,
        )

    def _by_file(self, table: Table, partitions: Collection) -> DataFrame:
        self._bulk.catalog.refreshTable(self.qualified(table.name))
        return self._bulk.table(self.qualified(table.name)).filter(
            table.partition.is_in(partitions)
        )

    @cached_property
    def _bulk(self) -> SparkSession:
        return create_bulk_session(self.spark)

    def _to_write(self, table: Table, df: DataFrame) -> DataFrame:
        return bind_to_session(df, self._bulk) if _is_bulk_write(table, df) else df

    def _fill_mark(self, table: Table, status: str) -> SharedPath:
        return self.root / f"_fills/{table.name}.{status}"

    def _insert(
        self, sql_template: str, table: Table, df: DataFrame, gathered: bool = False
    ) -> None:
        df = self._to_write(table, table.conform(df))
        sort_columns = list(table.sort_by)
        if table.partition:
            df = df if gathered else rebalance_by(df, table.partition.name)
            sort_columns.insert(0, table.partition.name)
        if sort_columns:
            df = df.sortWithinPartitions(*sort_columns)
        insert_clause = sql_template.format(
            table=self.qualified(table.name), attempt=randbelow(2**31)
        )
        df.sparkSession.sql(insert_clause + " BY NAME SELECT * FROM {rows}", rows=df)
        if df.sparkSession is not self.spark:
            self.spark.catalog.refreshTable(self.qualified(table.name))

    def _drop(self, table: Table, partitions: Collection) -> None:
        if not partitions:
            return
        qualified_name = self.qualified(table.name)
        specs = [
            f"PARTITION ({table.partition.name} = {to_sql_literal(value)})"
            for value in partitions
        ]
        if self.spark.catalog.getTable(qualified_name).tableType == "EXTERNAL":
            # Dropping an external partition only removes metadata; its rows would reappear on the next registration.
            empty_df = create_dataframe(self.spark, [], table.stored_columns).drop(
                table.partition.name
            )
            for spec in specs:
                self.spark.sql(
                    f"{_OVERWRITE_ALL.format(table=qualified_name)} {spec} TABLE {{no_rows}}",
                    no_rows=empty_df,
                )
        self.spark.sql(
            f"ALTER TABLE {qualified_name} DROP IF EXISTS {', '.join(specs)}"
        )

    def _publish(
        self, table: Table, staging_dir: SharedPath, gathered: bool = False
    ) -> None:
        session = self._bulk if gathered and table.per_sample else self.spark
        staged_df = session.read.schema(table.stored_columns).parquet(
            str(staging_dir / "rows")
        )
        partitions = json.loads((staging_dir / "partitions.json").read_text())
        self._insert(
            _OVERWRITE_ALL if partitions is None else _OVERWRITE_PARTITIONS,
            table,
            staged_df,
            gathered,
        )
        if partitions:
            self._drop(
                table,
                set(partitions)
                - set(_stringify_partitions(table.partition.values_in(staged_df))),
            )
        elif partitions is None and self.last_revision(table):
            self.create(revisions_table := get_revisions_table(table))
            self._insert(
                _OVERWRITE_ALL,
                revisions_table,
                create_dataframe(self.spark, [], revisions_table.columns),
            )

    def _finish_rewrites(self, table: Table) -> None:
        for staging_dir in (self.root / f"_rewrites/{table.name}").children():
            if (staging_dir / "STAGED").exists() and not (
                staging_dir / "FINISHED"
            ).exists():
                log.warning(
                    "Finishing a stopped rewrite of %s; %s can then be removed.",
                    table.name,
                    staging_dir,
                )
                self._publish(table, staging_dir)
                (staging_dir / "FINISHED").touch()
