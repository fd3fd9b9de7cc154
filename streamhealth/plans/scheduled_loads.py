"""Scheduled loads for all components, supporting concurrent runs of the same or different jobs."""

import re
from collections.abc import Mapping, Sequence
from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import COMPONENT_PATTERN, FEEDS
from streamhealth.frames import run_concurrently, create_metadata_df, union_all
from streamhealth.operators.facts import FACT_MODELS
from streamhealth.plans.ledger import DELIVERIES_PER_LOAD, Claim, filter_by_feed
from streamhealth.sinks.catalog import ConcurrentLoadError
from streamhealth.sinks.job_store import Job, JobStore, Run
from streamhealth.sources.files import escape_glob

_DELIVERY_KEYS = ("delivery_id",)


def get_scheduled_jobs(schedule_df: DataFrame) -> list[Job]:
    """Return the scheduled jobs, skipping unknown feeds and components invalid in a table name."""
    return [
        Job(FEEDS[feed], component)
        for feed, component in schedule_df.select("feed", "component")
        .distinct()
        .collect()
        if feed in FEEDS and re.fullmatch(COMPONENT_PATTERN, component or "")
    ]


def run_jobs_concurrently(
    store: JobStore,
    jobs: Sequence[Job],
    rows_by_feed: Mapping[str, DataFrame],
    deliveries: DataFrame,
) -> list[int]:
    """Run all jobs concurrently and return the number of deliveries each one loaded."""
    tasks = [
        partial(run_job, store, job, rows_by_feed[job.feed.name], deliveries)
        for job in jobs
    ]
    return run_concurrently(store.spark, tasks, at_once=max(len(tasks), 1))


def run_job(store: JobStore, job: Job, rows: DataFrame, deliveries: DataFrame) -> int:
    """Load each of the job's deliveries not yet in the audit table once, and return the count.

    A delivery's rows are attributed to the job's component, regardless of their ``component``
    value. Runs of the same job that share the ``store`` object are serialized. If a concurrent run
    commits first, this run retries with the remaining deliveries.
    """
    model = FACT_MODELS[job.feed.name]
    groups_df = _judged(job, rows)
    dfs_by_outcome = {
        "fact": model.facts_of(groups_df, _DELIVERY_KEYS),
        "reject": model.rejects_of(groups_df, _DELIVERY_KEYS),
    }
    store.prepare(job, {outcome: df.schema for outcome, df in dfs_by_outcome.items()})
    job_deliveries_df = filter_by_feed(deliveries, job.feed.name).filter(
        F.col("component") == job.component
    )
    delivery_ids_df = job_deliveries_df.select("delivery_id").dropna().distinct()
    loaded_count = 0
    with store.turn(job):
        batch_size = DELIVERIES_PER_LOAD
        while batch_size == DELIVERIES_PER_LOAD:
            with suppress(ConcurrentLoadError):
                batch_size = _load_next_batch(
                    store, store.begin(job), rows, delivery_ids_df
                )
                loaded_count += batch_size
        if loaded_count:
            store.settle(job)
    return loaded_count


def summarize_loaded_deliveries(store: JobStore, jobs: Sequence[Job]) -> DataFrame:
    """Return rows read and the jobs' stored fact and error counts for each audited delivery."""
    join_keys = ["delivery_id", "feed", "component"]
    audit_df = store.audit().select(*join_keys, "rows_read")
    empty_df = audit_df.limit(0).withColumnRenamed("rows_read", "error_count")
    fact_dfs = [
        store.read(job, "fact").select(*join_keys, "error_count") for job in jobs
    ]
    fact_totals_df = (
        union_all([empty_df, *fact_dfs])
        .groupBy(*join_keys)
        .agg(F.count("*").alias("fact_rows"), F.sum("error_count").alias("error_count"))
    )
    return audit_df.join(fact_totals_df, join_keys, "left").fillna(
        {"fact_rows": 0, "error_count": 0}
    )


def _judged(job: Job, rows: DataFrame) -> DataFrame:
    model = FACT_MODELS[job.feed.name]
    keyed_df = model.keyed(rows.withColumn("component", F.lit(job.component)))
    outcome = (
        F.when(~model.in_scope(), "filtered")
        .when(F.col("reject_reason").isNull(), "fact")
        .otherwise("reject")
    )
    return model.judge(model.sum_up(keyed_df, _DELIVERY_KEYS)).withColumn(
        "outcome", outcome
    )


def _load_next_batch(
    store: JobStore, run: Run, rows: DataFrame, delivery_ids_df: DataFrame
) -> int:
    """Load and publish the next batch of new deliveries, and return the batch size."""
    try:
        pending_df = delivery_ids_df.join(
            store.audit_before(run), "delivery_id", "left_anti"
        )
        batch_ids = [
            row.delivery_id
            for row in pending_df.orderBy(*_DELIVERY_KEYS).take(DELIVERIES_PER_LOAD)
        ]
        if not batch_ids:
            return 0
        _write(
            store,
            run,
            rows,
            Claim(
                create_metadata_df(store.spark, zip(batch_ids), "delivery_id long"),
                batch_ids,
            ),
        )
    except Exception as error:
        # Concurrent runs may have caused the error by removing the audit version this run reads.
        if store.is_overtaken(run):
            raise ConcurrentLoadError(f"load {run.number} was overtaken") from error
        raise
    store.publish(run)
    return len(batch_ids)


def _write(store: JobStore, run: Run, rows: DataFrame, claim: Claim) -> None:
    """Write all groups in one pass over the feed, then write audit counts from that output."""
    groups_df = _judged(run.job, claim.rows_of(rows))
    groups_df.write.partitionBy("outcome").parquet(run.groups_folder)
    written_df = rows.sparkSession.read.schema(groups_df.schema).parquet(
        escape_glob(run.groups_folder)
    )
    counts_df = written_df.groupBy(*_DELIVERY_KEYS).agg(
        F.sum("row_count").alias("rows_read"),
        F.count_if(F.col("outcome") == "fact").alias("facts_written"),
        F.count_if(F.col("outcome") == "reject").alias("groups_rejected"),
    )
    store.write_audit(
        run, claim.deliveries.join(counts_df, "delivery_id", "left").fillna(0)
    )
