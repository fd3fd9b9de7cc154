"""Test that each stream matches its batch query despite out-of-order input and interruptions."""

import random
import shutil
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from streamhealth.operators.facts import AVAILABILITY_FACTS, SUCCESS_FACTS
from streamhealth.plans.upsert import current_facts
from streamhealth.queries.definitions import load_query_sql
from streamhealth.sources.tables import read_table, stream_table
from streamhealth.streaming import dedupe, facts, hosts, windows
from tests.compare import assert_matches_sql, assert_rows, run_sql
from tests.rows import make_arrow_table, at, delivery, report
from tests.stops import run_with_interruptions

FEEDS = ("availability_feed", "success_feed")


class IncrementalSource:
    """A source directory where feed data is appended one Parquet file at a time."""

    def __init__(self, spark, folder: Path) -> None:
        self.spark = spark
        self.folder = folder
        self.files = 0

    def land(self, table_name: str, table) -> None:
        self.files += 1
        (self.folder / f"{table_name}.parquet").mkdir(exist_ok=True)
        pq.write_table(
            table, self.folder / f"{table_name}.parquet" / f"{self.files}.parquet"
        )

    @property
    def availability(self):
        return stream_table(self.spark, str(self.folder), "availability_feed")

    @property
    def success(self):
        return stream_table(self.spark, str(self.folder), "success_feed")

    def deliveries(self):
        return read_table(self.spark, str(self.folder), "deliveries")


JOBS = {
    "streaming_availability_facts": (
        lambda source, sink: facts.start_facts(
            source.availability, sink, AVAILABILITY_FACTS
        ),
        partial(current_facts, model=AVAILABILITY_FACTS),
    ),
    "streaming_success_facts": (
        lambda source, sink: facts.start_facts(source.success, sink, SUCCESS_FACTS),
        partial(current_facts, model=SUCCESS_FACTS),
    ),
    "streaming_dedupe": (
        lambda source, sink: dedupe.start_dedupe(source.availability, sink),
        dedupe.distinct_rows,
    ),
    "streaming_late_cutoff": (
        lambda source, sink: windows.start_late_cutoff(
            source.availability, source.deliveries, sink
        ),
        windows.published_buckets,
    ),
    "streaming_sliding_availability": (
        lambda source, sink: windows.start_sliding_availability(
            source.availability, sink
        ),
        windows.sliding_availability,
    ),
    "streaming_feed_join": (
        lambda source, sink: windows.start_feed_join(
            source.availability, source.success, sink
        ),
        windows.confirmed_outages,
    ),
    "streaming_error_sessions": (
        lambda source, sink: hosts.start_error_bursts(source.availability, sink),
        hosts.error_bursts,
    ),
    "streaming_host_status": (
        lambda source, sink: hosts.start_host_status(
            source.availability, source.deliveries, sink
        ),
        hosts.host_status,
    ),
    "streaming_alerts": (
        lambda source, sink: hosts.start_alerts(source.availability, sink),
        hosts.alerts,
    ),
}


@pytest.fixture
def arrivals(spark, tmp_path):
    return IncrementalSource(spark, tmp_path)


@pytest.mark.parametrize("name", JOBS)
def test_stream_matches_batch_query_despite_reordering_and_interruptions(
    warehouse, arrivals, odd_dir, name
):
    start_stream, read_result = JOBS[name]
    shutil.copy(Path(odd_dir, "deliveries.parquet"), arrivals.folder)
    tables = {feed: pq.read_table(Path(odd_dir, f"{feed}.parquet")) for feed in FEEDS}

    def write_batch(batch_index: int) -> None:
        for feed, table in tables.items():
            shuffled_indices = random.Random(3).sample(
                range(table.num_rows), table.num_rows
            )
            arrivals.land(feed, table.take(shuffled_indices[batch_index::2]))

    def run_stream() -> None:
        start_stream(arrivals, warehouse).awaitTermination()

    write_batch(0)
    run_stream()
    write_batch(1)
    run_with_interruptions(run_stream)
    assert_matches_sql(read_result(warehouse), odd_dir, load_query_sql(name))

    if name == "streaming_late_cutoff":
        late_row_count = sum(
            run_sql(odd_dir, load_query_sql(name))["late_rows"].to_pylist()
        )
        assert warehouse.read(windows.LATE_ROWS).count() == late_row_count > 0


def ingest_rows(source, warehouse, start_stream, rows) -> None:
    source.land("availability_feed", make_arrow_table("availability_feed", rows))
    start_stream(source.availability, warehouse).awaitTermination()


def test_late_rows_update_alerts(warehouse, arrivals):
    def ingest_and_read_alerts(*rows):
        ingest_rows(arrivals, warehouse, hosts.start_alerts, rows)
        return hosts.alerts(warehouse).drop("component")

    day = 24 * 60
    other_alert = ("other", at(0), None, 1, 500)
    assert_rows(
        ingest_and_read_alerts(
            *(report(0, 30), report(15, 0), report(day - 15, 30), report(day, 10)),
            *(report(2 * day, 0), report(0, 500, host="other")),
        ),
        [
            ("host_0", at(0), at(15), 1, 30),
            ("host_0", at(day - 15), at(2 * day), 2, 40),
            other_alert,
        ],
    )
    # Late errors make the closing bucket unhealthy, so an alert from two days earlier stays open.
    assert_rows(
        ingest_and_read_alerts(report(2 * day, 10)),
        [
            ("host_0", at(0), at(15), 1, 30),
            ("host_0", at(day - 15), None, 3, 50),
            other_alert,
        ],
    )
    # More healthy traffic lowers the first bucket's error rate, which retracts its alert.
    assert_rows(
        ingest_and_read_alerts(report(0, 0)),
        [("host_0", at(day - 15), None, 3, 50), other_alert],
    )
    assert_rows(
        ingest_and_read_alerts(report(title=None)),
        [("host_0", at(day - 15), None, 3, 50), other_alert],
    )


def test_late_row_merges_error_bursts_across_midnight(warehouse, arrivals):
    ingest_rows(
        arrivals, warehouse, hosts.start_error_bursts, [report(-20, 50), report(20, 50)]
    )
    assert hosts.error_bursts(warehouse).count() == 2
    ingest_rows(
        arrivals,
        warehouse,
        hosts.start_error_bursts,
        [report(0, 50), report(40.001, 50)],
    )
    assert_rows(
        hosts.error_bursts(warehouse).select("first_at", "last_at", "row_count"),
        [(at(-20), at(20), 3), (at(40.001), at(40.001), 1)],
    )


@pytest.mark.parametrize("name", ["streaming_host_status", "streaming_late_cutoff"])
def test_rows_are_buffered_until_delivery_is_listed_and_counted_once(
    spark, warehouse, tmp_path, name
):
    (start_stream, read_result), source = JOBS[name], IncrementalSource(spark, tmp_path)
    steps = [(1, 1, 1), (3, 2, 1), (2, 3, 111), (4, 4, 1111)]
    for listed_delivery_id, row_delivery_id, expected_total in steps:
        source.land(
            "deliveries", make_arrow_table("deliveries", [delivery(listed_delivery_id)])
        )
        row = report(total=10 ** (row_delivery_id - 1), delivery_id=row_delivery_id)
        source.land("availability_feed", make_arrow_table("availability_feed", [row]))
        start_stream(source, warehouse).awaitTermination()
        assert_rows(read_result(warehouse).select("total_count"), [(expected_total,)])


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "availability_feed")


def test_deduplicates_rows_with_malformed_timestamps(spark, warehouse, tmp_path):
    malformed_timestamps = ["235959", "9999999", "-999999", "9999-99-99 99", None]
    feed_table = make_arrow_table(
        "availability_feed",
        [report(time_text=text) for text in malformed_timestamps * 2],
    )
    pq.write_table(feed_table, tmp_path / "availability_feed.parquet")
    stream_df = stream_table(spark, str(tmp_path), "availability_feed")
    dedupe.start_dedupe(stream_df, warehouse).awaitTermination()
    assert_rows(
        dedupe.distinct_rows(warehouse).select("time_text"), zip(malformed_timestamps)
    )


def test_outlier_timestamp_does_not_rewrite_other_alert_partitions(
    spark, warehouse, tmp_path
):
    def ingest_and_list_files(file_name, rows):
        feed_dir = tmp_path / "availability_feed.parquet"
        feed_dir.mkdir(exist_ok=True)
        pq.write_table(
            make_arrow_table("availability_feed", rows), feed_dir / file_name
        )
        stream_df = stream_table(spark, str(tmp_path), "availability_feed")
        hosts.start_alerts(stream_df, warehouse).awaitTermination()
        tables = hosts.HOST_BUCKETS, hosts.ALERT_INTERVALS
        return {file for table in tables for file in warehouse.read(table).inputFiles()}

    files_before = ingest_and_list_files(
        "a.parquet", [report(0, 10), report(24 * 60, 10), report(48 * 60, 0)]
    )
    assert hosts.alerts(warehouse).count() == 0
    files_after = ingest_and_list_files(
        "b.parquet", [report(errors=500, time_text="1970-01-01 00:00:00.000 UTC")]
    )
    assert files_before < files_after and all(
        "date_key=19700101" in file for file in files_after - files_before
    )
    alerts_df = hosts.alerts(warehouse).select(
        "closed_at", "bucket_count", "error_count"
    )
    assert_rows(alerts_df, [(at(48 * 60), 3, 520)])
