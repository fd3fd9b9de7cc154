import threading
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException

from streamhealth.feeds import AVAILABILITY
from streamhealth.plans import scheduled_loads
from streamhealth.plans.scheduled_loads import (
    summarize_loaded_deliveries,
    run_job,
    run_jobs_concurrently,
)
from streamhealth.sinks import job_store
from streamhealth.sinks.catalog import Catalog
from streamhealth.sinks.job_store import Job, JobStore
from tests.compare import assert_rows
from tests.plans import recorded_writes
from tests.rows import delivery, feed, make_df, report
from tests.stops import Stop, is_interrupted

EDGE = Job(AVAILABILITY, "edge")
PILLAR = Job(AVAILABILITY, "pillar")
EDGE_METRICS = [
    (1, "availability", "edge", 4, 1, 3),
    (2, "availability", "edge", 0, 0, 0),
]


@pytest.fixture
def store(spark) -> JobStore:
    return JobStore.scratch(spark)


@pytest.fixture
def rows(spark):
    versions = [
        {"errors": 1, "app_version": "1.1"},
        {"errors": 2, "app_version": "1.10"},
    ]
    reports = [
        report(delivery_id=delivery_id, **fields)
        for delivery_id in (1, 3)
        for fields in versions
    ]
    return feed(spark, [*reports, report(title="short"), report(time_text=None)])


@pytest.fixture
def listed(spark):
    return make_df(
        spark, "deliveries", [delivery(1), delivery(2), delivery(3, component="pillar")]
    )


def test_concurrent_jobs_load_each_delivery_once(store, rows, listed):
    assert (
        sum(
            run_jobs_concurrently(
                store, [EDGE, PILLAR] * 3, {"availability": rows}, listed
            )
        )
        == 3
    )
    expected = [*EDGE_METRICS, (3, "availability", "pillar", 2, 2, 3)]
    assert_rows(summarize_loaded_deliveries(store, [EDGE, PILLAR]), expected)
    assert_rows(store.read(EDGE, "reject").select("reject_reason"), [("bad_time",)])


def test_concurrent_runs_of_same_job_aggregate_deliveries_once(spark, store, rows):
    deliveries_df = make_df(spark, "deliveries", map(delivery, (1, 1, 2, None)))
    with recorded_writes() as writes:
        loaded_counts = run_jobs_concurrently(
            store, [EDGE] * 3, {"availability": rows}, deliveries_df
        )
    assert sorted(loaded_counts) == [0, 0, 2]
    assert sum(path.endswith("/groups") for path, _ in writes) == 1
    assert_rows(summarize_loaded_deliveries(store, [EDGE]), EDGE_METRICS)


def test_different_jobs_do_not_block_each_other(store, rows, listed):
    publish = store.publish
    barrier = threading.Barrier(2)

    def publish_after_barrier(run):
        barrier.wait(timeout=300)
        publish(run)

    with patch.object(store, "publish", publish_after_barrier):
        assert run_jobs_concurrently(
            store, [EDGE, PILLAR], {"availability": rows}, listed
        ) == [2, 1]


@pytest.mark.parametrize(("per_load", "searches"), [(3, 1), (2, 2), (1, 3)])
def test_run_checks_for_more_deliveries_only_after_full_batch(
    store, rows, listed, monkeypatch, per_load, searches
):
    monkeypatch.setattr(scheduled_loads, "DELIVERIES_PER_LOAD", per_load)
    with patch.object(store, "audit_before", wraps=store.audit_before) as audit_spy:
        assert run_job(store, EDGE, rows, listed) == 2
    assert audit_spy.call_count == searches
    assert_rows(summarize_loaded_deliveries(store, [EDGE]), EDGE_METRICS)


def test_conflicting_run_discards_output_and_retries_remaining_deliveries(
    spark, store, rows, listed
):
    publish = store.publish

    def publish_after_competing_run(run):
        with patch.object(store, "publish", publish):
            run_job(store, EDGE, rows, listed.filter("delivery_id = 1"))
        publish(run)

    with patch.object(store, "publish", publish_after_competing_run):
        assert run_job(store, EDGE, rows, listed) == 1
    assert_rows(summarize_loaded_deliveries(store, [EDGE]), EDGE_METRICS)
    assert spark.table(f"{store.database}.availability_edge_facts").count() == 1


@pytest.mark.parametrize(
    ("step", "visible"), [("publish", []), ("_attach", EDGE_METRICS)]
)
def test_interrupted_run_is_atomic(store, rows, listed, step, visible):
    with patch.object(store, step, side_effect=Stop), pytest.raises(Stop):
        run_job(store, EDGE, rows, listed)
    assert_rows(summarize_loaded_deliveries(store, [EDGE]), visible)
    run_job(store, EDGE, rows, listed)
    assert_rows(summarize_loaded_deliveries(store, [EDGE]), EDGE_METRICS)


@pytest.fixture
def load(spark, store, monkeypatch):
    """Return a job runner with two loads per generation. Each delivery's error count equals its ID."""
    monkeypatch.setattr(job_store, "LOADS_PER_GENERATION", 2)
    feed_df = feed(
        spark,
        [
            report(errors=delivery_id, delivery_id=delivery_id)
            for delivery_id in range(100)
        ],
    )

    def load_deliveries(*delivery_ids, job=EDGE):
        deliveries = [
            delivery(delivery_id, component=job.component)
            for delivery_id in delivery_ids
        ]
        return run_job(store, job, feed_df, make_df(spark, "deliveries", deliveries))

    return load_deliveries


def assert_loaded_once(store, delivery_ids, jobs=(EDGE,)):
    metrics_df = summarize_loaded_deliveries(store, jobs).select(
        "delivery_id", "fact_rows", "error_count"
    )
    assert_rows(
        metrics_df, [(delivery_id, 1, delivery_id) for delivery_id in delivery_ids]
    )


def test_audit_partition_count_stays_bounded_without_losing_history(store, load):
    load(50, job=PILLAR)
    partition_counts = []
    for last_id in range(1, 9):
        assert load(*range(1, last_id + 1)) == 1
        partition_counts.append(store.pieces(EDGE))
    assert partition_counts == [1, 2, 3, 3, 4, 3, 4, 3]
    assert_loaded_once(store, [*range(1, 9), 50], [EDGE, PILLAR])
    assert_rows(
        store.audit(EDGE).select("delivery_id", "loaded_by"),
        [(n, n) for n in range(1, 9)],
    )


@pytest.mark.parametrize("step", ["write_audit", "publish"])
def test_stalled_run_retries_when_its_load_number_is_retired(store, load, step):
    load(1)
    original_method = getattr(store, step)

    def call_after_competing_loads(*args):
        setattr(store, step, original_method)
        for delivery_id in range(2, 7):
            load(delivery_id)
        original_method(*args)

    setattr(store, step, call_after_competing_loads)
    assert load(2, 9) == 1
    assert_loaded_once(store, [*range(1, 7), 9])


def test_run_interrupted_after_claiming_retired_load_number_is_never_visible(
    store, load
):
    publish = store.publish

    def publish_stale_run_and_crash(run):
        store.publish = publish
        for delivery_id in range(1, 5):
            load(delivery_id)
        with patch.object(store, "_attach", side_effect=Stop):
            publish(run)

    store.publish = publish_stale_run_and_crash
    assert is_interrupted(lambda: load(9))
    assert_loaded_once(store, range(1, 5))
    assert load(9) == 1
    assert_loaded_once(store, [*range(1, 5), 9])


def test_stale_audit_dataframe_stays_consistent_or_raises(store, load):
    load(1)
    stale_df = store.audit()
    load(2), load(3)
    assert stale_df.count() == 1
    load(4)
    with pytest.raises(SparkRuntimeException, match="read it again"):
        stale_df.count()


def test_rejects_legacy_audit_table_without_generations(spark, tmp_path):
    schema = "delivery_id long, load_number long"
    catalog = Catalog(spark, "older_store", str(tmp_path))
    catalog.create("job_audit", schema, ["load_number"], f"{tmp_path}/job_audit")
    with pytest.raises(ValueError, match="older layout"):
        JobStore(spark, "older_store", str(tmp_path))
