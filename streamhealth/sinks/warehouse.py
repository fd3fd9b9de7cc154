"""Parquet tables that are updated through numbered, atomic loads.

Jobs write several tables at once (facts, quarantine, archive, ledger). They may fail between any
two writes and may run concurrently, so each load follows the write-then-publish pattern:

1. It writes to its own directories and registers them as ``load_id`` partitions that are not yet
   visible to readers.
2. It commits the next sequence number in the :mod:`~streamhealth.sinks.load_log`, along with the
   partitions it replaces. Of the loads that started from the same state, only one can commit.
3. The replaced partitions and those of conflicting loads are dropped, by this load or the next.

Between loads the tables contain exactly their current rows, so plain SQL can read them too.

Files from earlier runs are never deleted. A persistent warehouse uses external tables, so dropping
a partition only removes it from the catalog, and :meth:`Warehouse.unused_folders` lists it for the
storage owner to clean up. Only a scratch warehouse, which is private to one run, has managed tables.
"""

import re
import threading
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamhealth import scratch
from streamhealth.frames import run_concurrently
from streamhealth.sinks.catalog import (
    NULL_PARTITION_VALUE,
    Catalog,
    ConcurrentLoadError,
    validate_identifier,
    partition_name,
    partition_name_column,
    partition_values,
)
from streamhealth.sinks.load_log import (
    LOG_TABLE,
    LogEntry,
    LoadLog,
    LogState,
    get_sequence_number,
)
from streamhealth.sources.files import escape_glob, list_files, list_partition_dirs

LOAD_ID = "load_id"
STREAM_BATCH = "stream_batch"

#: Placeholder table name in a multi-table write, for rows with no target that must be accounted for.
NO_TABLE = "no-table"

# Each retry means that another load has committed.
MAX_ATTEMPTS = 20

Slice = int | str | None
T = TypeVar("T")


@dataclass(frozen=True)
class TableSpec:
    """A table's name and partition layout.

    Attributes:
        sliced_by: the partition column whose values (*slices*) can be overwritten independently.
            Values are numbers, plain words or null.
        regroup: whether to rebalance rows by slice before writing. This produces few files per
            slice, and is worth the shuffle for summaries but not for tables as large as a feed.
    """

    name: str
    sliced_by: str | None = None
    regroup: bool = True

    def __post_init__(self) -> None:
        validate_identifier(self.name)

    @property
    def partitioning(self) -> list[str]:
        return [self.sliced_by, LOAD_ID] if self.sliced_by else [LOAD_ID]

    def in_slices(self, slices: Collection[Slice]) -> Column:
        """Return a predicate that matches rows in the given slices and never evaluates to null."""
        slice_col = F.col(self.sliced_by)
        matches_non_null = slice_col.isNotNull() & slice_col.isin(
            [value for value in slices if value is not None]
        )
        return (
            matches_non_null | slice_col.isNull()
            if None in slices
            else matches_non_null
        )


class Warehouse:
    """A database in the session's catalog that supports concurrent loads and reads.

    Concurrent loads are serializable: one commits and the others must retry. Give long-running jobs
    on unrelated tables separate warehouses, or a ``JobStore`` if they only append. For tables to
    outlive the session, the catalog must be persistent, such as a Hive metastore.
    """

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = database
        self.catalog = Catalog(spark, database, location)
        self.log = LoadLog(self.catalog)
        self._is_scratch = False
        self._prepared: dict[str, tuple[str, list[tuple[str, str]]]] = {}
        self._turn = threading.Lock()

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory. It deletes replaced data."""
        database = f"streamhealth_{uuid.uuid4().hex}"
        warehouse = cls(spark, database, scratch.new_scratch_path(spark, "warehouse"))
        warehouse._is_scratch = True
        return warehouse

    @property
    def location(self) -> str:
        return self.catalog.location

    @property
    def last_stream_batch(self) -> int:
        """The ID of the last committed micro-batch, or -1 if there is none."""
        return self.log.state().last.marks.get(STREAM_BATCH, -1)

    def table_names(self) -> list[str]:
        return self.catalog.table_names()

    def exists(self, table: TableSpec) -> bool:
        return self.catalog.exists(table.name)

    def pieces(self, table: TableSpec) -> int:
        """Return the number of partitions that a full table scan has to list."""
        return len(self.catalog.partitions(table.name)) if self.exists(table) else 0

    def snapshot(self) -> "Snapshot":
        """Return a snapshot of the current state, for consistent reads across tables."""
        return Snapshot(self, self.log.state())

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table's committed rows; see :meth:`Snapshot.read`."""
        return self.snapshot().read(table)

    @contextmanager
    def turn(self) -> Iterator[None]:
        """Hold a lock that serializes jobs on this instance, to avoid conflicts and retries.

        This is only an optimization: the log still resolves conflicts with these or any other jobs.
        """
        # A job's child threads inherit this local property, so they never block on its lock.
        spark_context = self.spark.sparkContext
        lock_property = f"streamhealth.turn.{self.database}"
        if spark_context.getLocalProperty(lock_property):
            yield
            return
        with self._turn:
            spark_context.setLocalProperty(lock_property, "true")
            try:
                yield
            finally:
                spark_context.setLocalProperty(lock_property, None)

    def apply(self, write_fn: Callable[["Load"], T]) -> T:
        """Run ``write_fn`` as a single load, retrying from the start on a commit conflict.

        All warehouse reads must happen inside ``write_fn``, so that a retry sees the other commit.
        """
        for _ in range(MAX_ATTEMPTS - 1):
            with suppress(ConcurrentLoadError), self.load() as load:
                return write_fn(load)
        with self.load() as load:
            return write_fn(load)

    @contextmanager
    def load(self) -> Iterator["Load"]:
        """Commit all writes in the ``with`` block on exit, or roll them back if it raises.

        Raises:
            ConcurrentLoadError: another load committed first.
        """
        load = self._begin()
        conflict_error = ConcurrentLoadError(
            f"load {load.number} of {self.database} was overtaken"
        )
        try:
            yield load
        except Exception as error:
            # If the rollback also fails, the load stays open, as if its process had crashed.
            with suppress(Exception):
                self._abandon(load)
            # A concurrent commit may have caused the error by dropping partitions this load reads.
            if self.log.is_overtaken(load.number):
                raise conflict_error from error
            raise

        entry = load.entry()
        if entry and (state := self.log.publish(entry)):
            self._settle(state)
            return
        self._abandon(load)
        if self.log.is_overtaken(load.number):
            raise conflict_error

    def sweep(self) -> None:
        """Drop orphaned partitions left by loads that kept writing after a conflict and crashed."""
        self._drop_loads(self.log.state().lost_loads)

    def unused_folders(self) -> list[str]:
        """List the directories that are safe to delete: replaced, expired or never committed."""
        # An in-flight load may have written files that are not registered in the catalog yet.
        latest_id = self.log.state().last.load_id
        table_names = self._loaded_tables()
        all_files = list_files(
            self.spark, self.log.folder, *map(self.catalog.folder_of, table_names)
        )
        referenced_files = [
            file
            for name in table_names
            for file in self.catalog.read(name).inputFiles()
        ]
        return sorted(
            directory
            for directory in _get_parent_dirs(all_files)
            - _get_parent_dirs(referenced_files)
            if (
                load_id_match := re.fullmatch(
                    rf".*/{LOAD_ID}=([0-9]+)(/.*)?", directory
                )
            )
            and get_sequence_number(int(load_id_match[1]))
            <= get_sequence_number(latest_id)
        )

    def prepare(
        self, table: TableSpec, df: DataFrame
    ) -> tuple[str, list[tuple[str, str]]]:
        """Create or validate the table for ``df``, and return its directory and column types."""
        if table.name not in self._prepared:
            if not self.exists(table):
                columns_ddl = ", ".join(
                    f"`{column}` {dtype}" for column, dtype in df.dtypes
                )
                # A unique directory avoids picking up files from an earlier table of the same name.
                dir_name = f"{table.name}-{uuid.uuid4().hex}"
                table_dir = None if self._is_scratch else f"{self.location}/{dir_name}"
                columns_ddl += f", {LOAD_ID} long"
                self.catalog.create(
                    table.name, columns_ddl, table.partitioning, table_dir
                )
            if not self._is_scratch and not self.catalog.is_external(table.name):
                raise ValueError(
                    f"{table.name} must be an external table, whose files stay"
                )
            dtypes = self.catalog.read(table.name).drop(LOAD_ID).dtypes
            self._prepared[table.name] = self.catalog.folder_of(table.name), dtypes
        table_dir, dtypes = self._prepared[table.name]
        if (expected_columns := sorted(dict(dtypes))) != sorted(df.columns):
            raise ValueError(
                f"{table.name} has the columns {expected_columns}, not {df.columns}"
            )
        return table_dir, dtypes

    def _begin(self) -> "Load":
        while True:
            state = self.log.state()
            self._settle(state)
            if load_id := self.log.open(state):
                return Load(Snapshot(self, state), load_id)

    def _settle(self, state: LogState) -> None:
        """Finalize the latest commit. Drops are permanent, so it is safe to run late or twice."""
        if state.is_settled:
            return
        for table_name, partitions in state.last.replaced.items():
            self.catalog.drop(table_name, partitions)
        sequence_number = get_sequence_number(state.last.load_id)
        self._drop_loads(
            [
                load_id
                for load_id in state.lost_loads
                if get_sequence_number(load_id) == sequence_number
            ]
        )
        self.log.mark_settled(state)

    def _abandon(self, load: "Load") -> None:
        for table_name, partition_dirs in load.attached.items():
            self.catalog.drop(table_name, partition_dirs)
        self.log.close(load.number)

    def _drop_loads(self, load_ids: Sequence[int]) -> None:
        for name in self._loaded_tables() if load_ids else []:
            for load_id in load_ids:
                self.catalog.drop(
                    name, self.catalog.partitions(name, f"{LOAD_ID}={load_id}")
                )

    def _loaded_tables(self) -> list[str]:
        names = (name for name in self.table_names() if name != LOG_TABLE)
        return list(filter(self.catalog.was_created_here, names))


@dataclass(frozen=True)
class Snapshot:
    """A view of a warehouse's tables as of one load, unaffected by later appends."""

    warehouse: Warehouse
    state: LogState

    def read(self, table: TableSpec, with_load_id: bool = False) -> DataFrame:
        """Return the table's rows, optionally with the ID of the load that wrote each.

        The DataFrame never returns partial results: it raises if evaluated after a later load has
        replaced rows of this table. In that case, read the table again.
        """
        df = self.unchecked(table).filter(
            self.warehouse.log.assert_intact(table.name, self.state)
        )
        return df if with_load_id else df.drop(LOAD_ID)

    def unchecked(self, table: TableSpec) -> DataFrame:
        """Return the rows with their ``load_id``, without checking for a stale snapshot.

        Intended for use within a load, which fails anyway if another load commits first.
        """
        load_id, state = F.col(LOAD_ID), self.state
        df = self.warehouse.catalog.read(table.name)
        df = df.filter(
            (load_id <= state.last.load_id) & ~load_id.isin(state.lost_loads)
        )
        stale_partitions = (
            None if state.is_settled else state.last.replaced.get(table.name)
        )
        return (
            df.filter(~_partition_filter(stale_partitions)) if stale_partitions else df
        )


@dataclass(frozen=True)
class Split:
    """The result of a multi-table write, with the row ``counts`` per table."""

    counts: dict[TableSpec, int]
    folder: str
    schema: StructType

    def read(self, spark: SparkSession) -> DataFrame:
        """Return all written rows, with every table's columns and the target in ``into_table``."""
        return spark.read.schema(self.schema).parquet(escape_glob(self.folder))


class Load:
    """The writes of a single load. Tables are created on first use, and write errors propagate.

    Attributes:
        marks: progress counters that are committed with the rows and carried over to later loads.
        attached: per table, the directory of each partition that the load has registered.
    """

    def __init__(self, before: Snapshot, number: int) -> None:
        self.warehouse = before.warehouse
        self.number = number
        self.marks = dict(before.state.last.marks)
        self.attached: dict[str, dict[str, str]] = {}
        self._before = before
        self._replaced: dict[str, set[str]] = {}

    def append(self, table: TableSpec, df: DataFrame) -> int:
        """Append rows to a table, matching columns by name, and return the number written."""
        output_dir, dtypes = self.warehouse.prepare(table, df)
        output_dir = f"{output_dir}/{LOAD_ID}={self.number}"
        partition_cols = table.partitioning[:-1]
        df = _cast_columns(df, dtypes)
        if partition_cols and table.regroup:
            # Unlike a repartition, this lets adaptive execution split a skewed slice across tasks.
            df = df.hint("rebalance", *partition_cols)
        (count,) = _write(df, output_dir, partition_cols, [F.lit(True)])
        if count:
            spark = self.warehouse.spark
            slice_dirs = (
                list_partition_dirs(spark, output_dir)
                if partition_cols
                else {NULL_PARTITION_VALUE: output_dir}
            )
            self._attach(table, slice_dirs)
        return count

    def append_slices(self, table: TableSpec, slices: Mapping[Slice, DataFrame]) -> int:
        """Like :meth:`append`, but for pre-partitioned data with one DataFrame per slice.

        There is no shuffle or sort by slice, so a task does not have to buffer its whole input.
        """

        def write_slice(value: Slice, df: DataFrame) -> tuple[str, str, int]:
            partition = partition_name(**{table.sliced_by: value})
            slice_dir = f"{table_dir}/{LOAD_ID}={self.number}/{partition}"
            (count,) = _write(
                _cast_columns(df, dtypes).drop(table.sliced_by),
                slice_dir,
                [],
                [F.lit(True)],
            )
            return partition_values(partition)[table.sliced_by], slice_dir, count

        for df in slices.values():
            table_dir, dtypes = self.warehouse.prepare(table, df)
        write_tasks = [partial(write_slice, *item) for item in slices.items()]
        results = run_concurrently(self.warehouse.spark, write_tasks)
        if non_empty_slices := {
            value: slice_dir for value, slice_dir, count in results if count
        }:
            self._attach(table, non_empty_slices)
        return sum(count for *_, count in results)

    def append_split(
        self,
        df: DataFrame,
        table_name: Column,
        columns_by_table: Mapping[TableSpec, Sequence[str]],
        regrouped_by: str | None = None,
    ) -> Split:
        """Route each row to the table given by ``table_name``, unless ``NO_TABLE``, in one pass.

        A single Spark job writes one directory per table and slice, and each table reads only its
        own columns from those files. The rows are computed once, regardless of the number of tables.
        Input that is already partitioned by the ``regrouped_by`` column is not shuffled again. That
        column must hold each row's slice value, or null if its table has no slices.
        """
        slice_value = F.lit(None)
        for table, table_columns in columns_by_table.items():
            projected_df = df.select(*table_columns)
            if sorted(self.warehouse.prepare(table, projected_df)[1]) != sorted(
                projected_df.dtypes
            ):
                raise ValueError(
                    f"{table.name} has other types than {projected_df.dtypes}"
                )
            if table.sliced_by:
                is_target_table = F.col("into_table") == table.name
                slice_col = F.col(table.sliced_by)
                slice_value = F.when(
                    is_target_table, slice_col.cast("string")
                ).otherwise(slice_value)
        routing_cols = ["into_table", "into_slice"]
        data_cols = dict.fromkeys(
            column
            for table_columns in columns_by_table.values()
            for column in table_columns
        )
        into_slice = F.col(regrouped_by) if regrouped_by else slice_value.cast("string")
        df = df.withColumn("into_table", table_name).withColumn(
            "into_slice", into_slice
        )
        df = df.select(*data_cols, *routing_cols)
        if not regrouped_by and all(table.regroup for table in columns_by_table):
            df = df.hint("rebalance", *routing_cols)

        output_dir = f"{self.warehouse.log.folder}/split/{LOAD_ID}={self.number}/{uuid.uuid4().hex}"
        count_conditions = [
            F.col("into_table") == table.name for table in columns_by_table
        ]
        has_target_table = ~F.col("into_table").eqNullSafe(NO_TABLE)
        total, *counts = _write(
            df, output_dir, routing_cols, [has_target_table, *count_conditions]
        )
        if total != sum(counts):
            raise ValueError(f"{total - sum(counts)} rows name none of the tables")
        for table, count in zip(columns_by_table, counts, strict=True):
            if count:
                table_dir = f"{output_dir}/into_table={table.name}"
                self._attach(
                    table, list_partition_dirs(self.warehouse.spark, table_dir)
                )
        return Split(
            dict(zip(columns_by_table, counts, strict=True)), output_dir, df.schema
        )

    def replace(
        self, table: TableSpec, df: DataFrame, slices: Collection[Slice] | None = None
    ) -> int:
        """Overwrite the given slices, or the whole table, with ``df``."""
        rows_written = self.append(table, df)
        self.clear(table, slices)
        return rows_written

    def clear(self, table: TableSpec, slices: Collection[Slice] | None = None) -> None:
        """Delete the rows that earlier loads wrote to the given slices, or to the whole table."""
        self.warehouse.prepare(table, self.published(table))
        slice_specs = (
            partition_name(**{table.sliced_by: value}) for value in slices or []
        )
        for partition_spec in [""] if slices is None else slice_specs:
            partitions = self.warehouse.catalog.partitions(table.name, partition_spec)
            self._retire(
                table,
                [partition for partition in partitions if self._is_earlier(partition)],
            )

    def remove(
        self,
        table: TableSpec,
        keys: DataFrame,
        min_load_id: int = 0,
        found: Collection[str] | None = None,
    ) -> None:
        """Delete the committed rows that match a row of ``keys`` on all of its columns.

        Only partitions that contain matches are rewritten. Loads before ``min_load_id`` are not
        scanned, and the scan is skipped if the caller passes the affected partitions in ``found``.
        """
        if found is None:
            matched_df = self.published(table, min_load_id, True).join(
                keys, keys.columns, "left_semi"
            )
            partition_rows = matched_df.select(*table.partitioning).distinct().collect()
            found = [partition_name(**row.asDict()) for row in partition_rows]
        partitions = set(found) - self._replaced.get(table.name, set())
        if not table.sliced_by:
            self.rewrite(
                table, partitions, lambda df: df.join(keys, keys.columns, "left_anti")
            )
        elif partitions:
            df = self.published(table, with_load_id=True).filter(
                _partition_filter(partitions)
            )
            remaining_df = df.drop(LOAD_ID).join(keys, keys.columns, "left_anti")
            raw_values = {
                partition_values(partition)[table.sliced_by] for partition in partitions
            }
            slice_values = [
                None if raw_value == NULL_PARTITION_VALUE else raw_value
                for raw_value in raw_values
            ]
            self.append_slices(
                table,
                {
                    value: remaining_df.filter(table.in_slices([value]))
                    for value in slice_values
                },
            )
            self._retire(table, partitions)

    def rewrite(
        self,
        table: TableSpec,
        partitions: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Replace the given committed partitions with ``transform`` applied to their rows."""
        if partitions:
            df = self.published(table, with_load_id=True).filter(
                _partition_filter(partitions)
            )
            self.append(table, transform(df.drop(LOAD_ID)))
            self._retire(table, partitions)

    def published(
        self, table: TableSpec, min_load_id: int = 0, with_load_id: bool = False
    ) -> DataFrame:
        """Return the committed rows from ``min_load_id`` onward that this load has not replaced."""
        df = self._before.unchecked(table).filter(F.col(LOAD_ID) >= min_load_id)
        if replaced_partitions := self._replaced.get(table.name):
            df = df.filter(~_partition_filter(replaced_partitions))
        return df if with_load_id else df.drop(LOAD_ID)

    def written(self, table: TableSpec) -> DataFrame:
        """Return only the rows that this load has written to the table."""
        df = self.warehouse.catalog.read(table.name)
        return df.filter(F.col(LOAD_ID) == self.number).drop(LOAD_ID)

    def read(self, table: TableSpec) -> DataFrame:
        """Return the table with this load's uncommitted changes applied."""
        return self.published(table).union(self.written(table))

    def entry(self) -> LogEntry | None:
        """Build the log entry to commit, or return None if nothing has changed."""
        previous_entry = self._before.state.last
        if (
            not self.attached
            and not self._replaced
            and self.marks == previous_entry.marks
        ):
            return None
        replaced = {
            name: sorted(partitions) for name, partitions in self._replaced.items()
        }
        replaced_by = {
            **previous_entry.replaced_by,
            **dict.fromkeys(replaced, self.number),
        }
        return LogEntry(self.number, self.marks, replaced, replaced_by)

    def _attach(self, table: TableSpec, slices: Mapping[str, str]) -> None:
        partition_dirs = self.attached.setdefault(table.name, {})
        for value, slice_dir in slices.items():
            slice_spec = {table.sliced_by: value} if table.sliced_by else {}
            if (
                partition_dirs.setdefault(
                    partition_name(**slice_spec, load_id=self.number), slice_dir
                )
                != slice_dir
            ):
                raise ValueError(
                    f"{table.name} shares a write with others, so it takes no second"
                )
        self.warehouse.catalog.attach(table.name, partition_dirs)

    def _is_earlier(self, partition: str) -> bool:
        return (
            int(partition_values(partition)[LOAD_ID]) <= self._before.state.last.load_id
        )

    def _retire(self, table: TableSpec, partitions: Collection[str]) -> None:
        if partitions:
            self._replaced.setdefault(table.name, set()).update(partitions)


def _cast_columns(df: DataFrame, dtypes: Sequence[tuple[str, str]]) -> DataFrame:
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) `{name}`" for name, dtype in dtypes)
    )


def _write(
    df: DataFrame,
    output_dir: str,
    partition_cols: Sequence[str],
    count_conditions: Sequence[Column],
) -> list[int]:
    """Write ``df`` as Parquet and return the number of rows that match each condition."""
    observation = Observation()
    count_exprs = {
        f"count_{index}": F.count_if(condition)
        for index, condition in enumerate(count_conditions)
    }
    df = df.observe(
        observation, *(expr.alias(name) for name, expr in count_exprs.items())
    )
    df.write.mode("append").partitionBy(*partition_cols).parquet(output_dir)
    metrics = observation.get
    return [metrics[name] for name in count_exprs]


def _partition_filter(partitions: Collection[str]) -> Column:
    """Match rows in the given partitions. The ``load_id`` filter can push down to the metastore."""
    partition_specs = [partition_values(partition) for partition in partitions]
    load_id_filter = F.col(LOAD_ID).isin(
        {int(spec[LOAD_ID]) for spec in partition_specs}
    )
    return load_id_filter & partition_name_column(list(partition_specs[0])).isin(
        list(partitions)
    )


def _get_parent_dirs(files: Collection[str]) -> set[str]:
    return {unquote(uri).rpartition("/")[0] for uri in files}
