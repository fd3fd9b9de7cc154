"""Tests for writing late-arriving rows as deltas and compacting them into the base table."""

import pytest
from pyspark.sql import functions as F

from streamhealth.operators.facts import AVAILABILITY_FACTS
from streamhealth.plans import upsert
from tests.compare import assert_rows
from tests.rows import delivery, feed, make_df, report
from tests.stops import interrupt_before_publish, run_with_interruptions

CURRENT_FACTS_TABLE = upsert.get_current_table(AVAILABILITY_FACTS)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def merge(spark, warehouse):
    def merge_delivery(delivery_id, *rows):
        feed_df = feed(spark, [{**row, "delivery_id": delivery_id} for row in rows])
        deliveries_df = make_df(spark, "deliveries", [delivery(delivery_id)])
        return upsert.merge_new_deliveries(
            warehouse, AVAILABILITY_FACTS, feed_df, deliveries_df
        )

    return merge_delivery


def read_totals(warehouse):
    groups_df = upsert.read_current_groups(warehouse, AVAILABILITY_FACTS)
    return groups_df.select("date_key", "total_count", "delivery_count")


def list_table_files(warehouse, table):
    return {
        file for (file,) in warehouse.read(table).select(F.input_file_name()).collect()
    }


def test_late_rows_append_deltas_and_compaction_rewrites_only_affected_dates(
    warehouse, merge
):
    merge(
        1,
        report(0),
        report(MINUTES_PER_DAY),
        report(2 * MINUTES_PER_DAY),
        report(time_text=None),
    )
    assert CURRENT_FACTS_TABLE.fold(warehouse) == 4
    files_before = list_table_files(warehouse, CURRENT_FACTS_TABLE.folded)
    assert (
        merge(
            2,
            report(MINUTES_PER_DAY + 1),
            report(MINUTES_PER_DAY + 2),
            report(time_text="junk"),
        )
        == 2
    )
    assert list_table_files(warehouse, CURRENT_FACTS_TABLE.folded) == files_before
    assert (
        warehouse.read(CURRENT_FACTS_TABLE.deltas).count() == 2
        and len(list_table_files(warehouse, CURRENT_FACTS_TABLE.deltas)) == 1
    )

    expected = [
        (20200301, 1000, 1),
        (20200302, 3000, 2),
        (20200303, 1000, 1),
        (None, 2000, 2),
    ]
    assert_rows(read_totals(warehouse), expected)
    run_with_interruptions(lambda: CURRENT_FACTS_TABLE.fold(warehouse))
    assert_rows(read_totals(warehouse), expected)
    assert (
        len(list_table_files(warehouse, CURRENT_FACTS_TABLE.folded) & files_before) == 2
    )
    assert warehouse.pieces(CURRENT_FACTS_TABLE.deltas) == 0


def test_concurrent_merge_and_compaction_count_each_batch_once(warehouse, merge):
    merge(1, report())
    with interrupt_before_publish(lambda: merge(2, report())):
        CURRENT_FACTS_TABLE.fold(warehouse)
    with interrupt_before_publish(lambda: CURRENT_FACTS_TABLE.fold(warehouse)):
        merge(3, report())
    assert_rows(read_totals(warehouse), [(20200301, 3000, 3)])


def test_merge_compacts_deltas_when_limit_is_exceeded(warehouse, merge, monkeypatch):
    monkeypatch.setattr(upsert, "MAX_DELTAS", 2)
    delta_counts = [
        merge(i, report()) and warehouse.pieces(CURRENT_FACTS_TABLE.deltas)
        for i in range(5)
    ]
    assert delta_counts == [1, 2, 0, 1, 2]
    assert_rows(read_totals(warehouse), [(20200301, 5000, 5)])


def test_reading_date_without_deltas_prunes_other_partitions(warehouse, merge):
    merge(1, report(0), report(MINUTES_PER_DAY), report(2 * MINUTES_PER_DAY))
    CURRENT_FACTS_TABLE.fold(warehouse)
    merge(2, report(0))
    files = read_totals(warehouse).filter("date_key = 20200302").inputFiles()
    assert ["date_key=20200302" in file for file in files if "date_key=" in file] == [
        True
    ]
