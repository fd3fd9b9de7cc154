"""Tests that full-feed jobs limit the rows per task and avoid unnecessary shuffles."""

import pyarrow.parquet as pq
import pytest

from streamhealth import frames
from streamhealth.feeds import SUCCESS
from streamhealth.models.anomalies import score_buckets
from streamhealth.operators.duplicates import deduplicate_measurements
from streamhealth.operators.quality import profile_defects
from streamhealth.operators.sampling import downsample_reports
from streamhealth.sources.exports import read_lines
from streamhealth.sources.manifest import build_export_manifest
from streamhealth.sources.tables import stream_table
from streamhealth.streaming import dedupe
from tests.compare import assert_rows
from tests.exports import SUCCESS_CSV, write
from tests.plans import find_first_shuffle, get_physical_plan, recorded_writes
from tests.rows import make_arrow_table, delivery, feed, make_df, report


@pytest.fixture
def rows(spark):
    """Return 100 distinct reports, each appearing twice."""
    return feed(spark, [report(15 * i, errors=i) for i in range(100)] * 2)


@pytest.fixture
def listed(spark):
    return make_df(spark, "deliveries", [delivery(1)])


def assert_work_is_distributed(job, monkeypatch):
    expected = [tuple(row) for row in job().collect()]
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    result_df = job()
    num_tasks, upstream_plan = find_first_shuffle(get_physical_plan(result_df))
    assert num_tasks > 20 and "Aggregate" not in upstream_plan
    assert_rows(result_df, expected)


def test_deduplication_repartitions_before_aggregating(rows, listed, monkeypatch):
    assert_work_is_distributed(
        lambda: deduplicate_measurements(rows, listed), monkeypatch
    )


def test_streaming_deduplication_shuffles_once_per_batch(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 10)
    source_dir = tmp_path / "availability_feed.parquet"
    source_dir.mkdir()
    for num_reports in (100, 120):
        reports = [report(minute, errors=None) for minute in range(num_reports)] * 2
        pq.write_table(
            make_arrow_table("availability_feed", reports),
            source_dir / f"{num_reports}.parquet",
        )
        stream_df = stream_table(spark, str(tmp_path), "availability_feed")
        with recorded_writes() as writes:
            dedupe.start_dedupe(stream_df, warehouse).awaitTermination()
        ((_, plan),) = writes
        num_tasks, upstream_plan = find_first_shuffle(plan)
        assert (
            plan.count("Exchange") == 1
            and num_tasks > 20
            and "Aggregate" not in upstream_plan
        )
        assert dedupe.distinct_rows(warehouse).count() == num_reports


def test_downsampling_repartitions_before_aggregating(rows, monkeypatch):
    assert_work_is_distributed(lambda: downsample_reports(rows), monkeypatch)


def test_defect_profiling_repartitions_before_aggregating(rows, listed, monkeypatch):
    assert_work_is_distributed(lambda: profile_defects(rows, listed), monkeypatch)


def test_scoring_parallelism_scales_with_bucket_count(rows, monkeypatch):
    expected = [tuple(row) for row in score_buckets(rows).collect()]
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 20)
    scored_df = score_buckets(rows)
    assert find_first_shuffle(get_physical_plan(scored_df))[0] > 20
    assert_rows(scored_df, expected)


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "ShuffledHashJoin")]
)
def test_header_lookup_uses_hash_join_without_sorting(
    spark, tmp_path, monkeypatch, no_automatic_broadcasts, limit, join
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", limit, raising=False)
    for file_name in ("a.csv", "b.csv"):
        write(tmp_path / file_name, SUCCESS_CSV)
    lines_df = read_lines(build_export_manifest(spark, SUCCESS, "edge", str(tmp_path)))
    plan = get_physical_plan(lines_df)
    assert join in plan and "BuildRight" in plan and "Sort" not in plan
    assert_rows(lines_df, zip(SUCCESS_CSV.splitlines()[1:] * 2))
