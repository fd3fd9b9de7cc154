"""Append-only tables that support concurrent loads from many jobs and from several runs of each.

A run writes to its own staging directory, which no table references yet. It then commits by adding
the job's next numbered partition to the audit table. The catalog lets only one caller create a
partition, so if two runs start from the same state, one commits and the other's files are never
registered in any table. Different jobs use different partitions and never conflict.

The committed run then registers the same partition in its other tables. If it fails before that,
the job's next run or reader completes the registration. Files are never deleted.

A job's loads are grouped into *generations*. The first load of each checkpoints the job's full
audit history in its own partition, so readers need only the latest generation and the cost of a run
does not grow with the number of loads. The previous generation is retained for in-flight readers;
older ones are expired.
"""

import threading
import uuid
from collections.abc import Mapping
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamhealth import scratch
from streamhealth.feeds import FEEDS, Feed, normalize_component_name
from streamhealth.sinks.catalog import (
    Catalog,
    ConcurrentLoadError,
    partition_name,
    partition_values,
)

AUDIT_SCHEMA = "delivery_id long, rows_read long, facts_written long, groups_rejected long, loaded_by long"

# Part of the storage layout: all jobs and readers of a store must use the same value.
LOADS_PER_GENERATION = 16

_AUDIT = "job_audit"
_PARTITIONING = {"feed": "string", "component": "string", "load_number": "long"}


@dataclass(frozen=True)
class Job:
    """An ingestion job that loads one component's deliveries of a feed."""

    feed: Feed
    component: str

    def __post_init__(self) -> None:
        if normalize_component_name(self.component) != self.component:
            raise ValueError(
                f"a job's component is in lower case, unlike {self.component!r}"
            )

    @property
    def tables(self) -> dict[str, str]:
        """The target table for each group outcome. A feed's jobs share one quarantine table."""
        feed_name = self.feed.name
        return {
            "fact": f"{feed_name}_{self.component}_facts",
            "reject": f"{feed_name}_rejected_groups",
        }


class JobStore:
    """A database with a fact table per job, a quarantine table per feed and one audit table.

    Jobs in different Spark applications need a shared catalog, such as a Hive metastore.
    """

    def __init__(self, spark: SparkSession, database: str, location: str) -> None:
        self.spark = spark
        self.database = database
        self.location = location.rstrip("/")
        self._catalog = Catalog(spark, database, location)
        self._turns: dict[Job, AbstractContextManager] = {}
        self._create(_AUDIT, StructType.fromDDL(AUDIT_SCHEMA))
        # Reading a legacy audit table (written without generations) would miss deliveries.
        if "loaded_by" not in self._catalog.read(_AUDIT).columns:
            raise ValueError(
                f"the audit of {database} has an older layout; start a new store"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "JobStore":
        """Create an empty store in the shared scratch directory."""
        return cls(
            spark,
            f"streamhealth_{uuid.uuid4().hex}",
            scratch.new_scratch_path(spark, "store"),
        )

    def turn(self, job: Job) -> AbstractContextManager:
        """Return a lock that serializes the job's runs on this instance.

        Only one of two concurrent runs can commit, so the lock avoids wasted work. It is only an
        optimization: the catalog still resolves conflicts between these runs and any others.
        """
        return self._turns.setdefault(job, threading.RLock())

    def prepare(self, job: Job, schemas: Mapping[str, StructType]) -> None:
        """Create the job's missing tables, given the schema for each outcome."""
        for outcome, table in job.tables.items():
            self._create(table, schemas[outcome])

    def audit(self, job: Job | None = None) -> DataFrame:
        """Return one row per loaded delivery, for one job or all, with its load in ``loaded_by``.

        The DataFrame never returns partial results: it raises if evaluated after its generation
        has expired. In that case, call this method again.
        """
        return self._audit_after(
            {
                listed_job: max(load_numbers)
                for listed_job, load_numbers in self._listed(job).items()
            }
        )

    def audit_before(self, run: "Run") -> DataFrame:
        """Return the job's audit rows as of the start of the run."""
        return self._audit_after({run.job: run.number - 1}).filter(
            _matches_job(run.job)
        )

    def write_audit(self, run: "Run", rows: DataFrame) -> None:
        """Write the audit rows for a run's deliveries. Must be called before :meth:`publish`."""
        rows = rows.withColumn("loaded_by", F.lit(run.number).cast("long"))
        if run.opens_generation:
            rows = rows.unionByName(self.audit_before(run).select(*rows.columns)).hint(
                "rebalance"
            )
        rows.write.parquet(run.audit_folder)

    def pieces(self, job: Job) -> int:
        """Return the number of audit partitions that a run of the job has to list."""
        return len(self._loads(job))

    def is_overtaken(self, run: "Run") -> bool:
        return max(self._loads(run.job), default=0) >= run.number

    def read(self, job: Job, outcome: str) -> DataFrame:
        """Return the job's committed rows for an outcome, ``fact`` or ``reject``."""
        is_committed = F.col("load_number") <= self.settle(job)
        return self._catalog.read(job.tables[outcome]).filter(
            _matches_job(job) & is_committed
        )

    def begin(self, job: Job) -> "Run":
        """Start a run from the job's latest committed load."""
        run_dir = (
            f"{self.location}/runs/{job.feed.name}/{job.component}/{uuid.uuid4().hex}"
        )
        return Run(job, self.settle(job) + 1, run_dir)

    def publish(self, run: "Run") -> None:
        """Commit a run by registering its files as table partitions.

        Raises:
            ConcurrentLoadError: another run of the job has committed since this one started.
        """
        partition = _job_partition_name(run.job, run.number)
        if self._catalog.claim(_AUDIT, partition, run.audit_folder):
            self._attach(run)
            # An expired load number can be reclaimed, but the fact table keeps the original run.
            # Readers ignore audit partitions of expired generations, and the next run drops them.
            if f"/{run.token}/" in self._catalog.folder_of(
                run.job.tables["fact"], partition
            ):
                return
        raise ConcurrentLoadError(
            f"load {run.number} of {run.job.component} was overtaken"
        )

    def settle(self, job: Job) -> int:
        """Finalize the job's latest commit and return its load number, or 0 if there is none."""
        while load_numbers := self._loads(job):
            latest_load = max(load_numbers)
            try:
                audit_dir = self._catalog.folder_of(
                    _AUDIT, _job_partition_name(job, latest_load)
                )
            except AnalysisException:
                if max(self._loads(job)) == latest_load:
                    raise
                continue
            self._attach(Run(job, latest_load, audit_dir.rpartition("/")[0]))
            oldest_retained = _generation_start(latest_load) - LOADS_PER_GENERATION
            self._catalog.drop(
                _AUDIT,
                [
                    _job_partition_name(job, number)
                    for number in load_numbers
                    if number < oldest_retained
                ],
            )
            return latest_load
        return 0

    def _loads(self, job: Job) -> list[int]:
        return self._listed(job).get(job, [])

    def _listed(self, job: Job | None) -> dict[Job, list[int]]:
        """Return the load numbers in the audit table, for one job or all."""
        loads_by_job: dict[Job, list[int]] = {}
        for partition in self._catalog.partitions(
            _AUDIT, _job_partition_name(job) if job else ""
        ):
            feed_name, component, number = partition_values(partition).values()
            loads_by_job.setdefault(Job(FEEDS[feed_name], component), []).append(
                int(number)
            )
        return loads_by_job

    def _audit_after(self, latest_loads: Mapping[Job, int]) -> DataFrame:
        """Return the audit rows as of each job's given load.

        The filter uses only partition columns, so Spark evaluates it during partition pruning.
        """
        load_number = F.col("load_number")
        is_current = F.when(F.lit(False), False)
        expired_error = F.raise_error(
            "this audit was retired after it was read; read it again"
        )
        for job, latest_load in latest_loads.items():
            first_load = _generation_start(latest_load)
            expiry_check = F.when(
                load_number >= first_load + 2 * LOADS_PER_GENERATION, expired_error
            )
            is_current = is_current.when(
                _matches_job(job),
                expiry_check.otherwise(load_number.between(first_load, latest_load)),
            )
        return self._catalog.read(_AUDIT).filter(is_current).drop("load_number")

    def _attach(self, run: "Run") -> None:
        """Register the run's partition in each of the job's tables that does not have it yet."""
        for outcome, table in run.job.tables.items():
            outcome_dir = f"{run.groups_folder}/outcome={outcome}"
            self._catalog.claim(
                table, _job_partition_name(run.job, run.number), outcome_dir
            )

    def _create(self, table: str, schema: StructType) -> None:
        columns_ddl = ", ".join([schema.toDDL(), *map(" ".join, _PARTITIONING.items())])
        self._catalog.create(
            table, columns_ddl, list(_PARTITIONING), f"{self.location}/{table}"
        )


@dataclass(frozen=True)
class Run:
    """A single attempt at a job's load ``number``, with its staging directory."""

    job: Job
    number: int
    folder: str

    @property
    def token(self) -> str:
        """The run's unique ID, which is the last segment of its directory path."""
        return self.folder.rpartition("/")[2]

    @property
    def opens_generation(self) -> bool:
        return self.number == _generation_start(self.number)

    @property
    def groups_folder(self) -> str:
        """The output directory for the groups, stored as Parquet partitioned by ``outcome``."""
        return f"{self.folder}/groups"

    @property
    def audit_folder(self) -> str:
        return f"{self.folder}/audit"


def _generation_start(number: int) -> int:
    return number - number % LOADS_PER_GENERATION


def _matches_job(job: Job) -> Column:
    return (F.col("feed") == job.feed.name) & (F.col("component") == job.component)


def _job_partition_name(job: Job, number: int | None = None) -> str:
    load_spec = {} if number is None else {"load_number": number}
    return partition_name(feed=job.feed.name, component=job.component, **load_spec)
