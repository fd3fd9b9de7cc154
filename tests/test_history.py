"""Tests for compacting the partitions of ledger, audit and quarantine tables."""

from functools import partial

import pytest

from streamhealth.feeds import AVAILABILITY
from streamhealth.operators.facts import AVAILABILITY_FACTS
from streamhealth.plans import history, hourly_load
from streamhealth.plans.history import compact_history
from streamhealth.plans.hourly_load import FeedTables
from streamhealth.sinks.catalog import Catalog
from streamhealth.sinks.warehouse import TableSpec
from tests.compare import assert_rows
from tests.rows import delivery, feed, make_df, report
from tests.stops import interrupt_before_publish, run_with_interruptions

TABLES = FeedTables.of(AVAILABILITY)


@pytest.fixture
def load(spark, warehouse):
    def load_up_to(last_id, run_number=None):
        overrides = [
            {},
            {"time_text": "junk"},
            {"total": 0, "host": "idle"},
            {"title": "short"},
        ]
        feed_df = feed(
            spark,
            [
                report(delivery_id=n, **fields)
                for n in range(last_id + 1)
                for fields in overrides
            ],
        )
        deliveries_df = make_df(spark, "deliveries", map(delivery, range(last_id + 1)))
        model = AVAILABILITY_FACTS
        return hourly_load.load_new_deliveries(
            warehouse, model, feed_df, deliveries_df, run_number
        )

    return load_up_to


def test_compaction_preserves_rows_and_delivery_history(warehouse, load):
    load(0), load(1), load(2, run_number=7)
    history_tables = [TABLES.ledger, TABLES.audit, TABLES.rejects]
    rows_before = [warehouse.read(table).collect() for table in history_tables]
    fact_files = warehouse.read(TABLES.facts).inputFiles()

    run_with_interruptions(partial(compact_history, warehouse, TABLES.history))
    for table, expected in zip(history_tables, rows_before, strict=True):
        assert_rows(warehouse.read(table), expected)
        assert warehouse.pieces(table) == 1
    assert sorted(warehouse.read(TABLES.facts).inputFiles()) == sorted(fact_files)

    assert load(3) == 1
    with interrupt_before_publish(partial(load, 4)):
        partition_counts = compact_history(warehouse, TABLES.history)
    assert list(partition_counts.values()) == [(2, 1), (2, 1), (2, 1), (0, 0), (0, 0)]
    assert load(4) == 0
    assert_rows(
        hourly_load.summarize_delivery_outcomes(warehouse, AVAILABILITY),
        [
            (delivery_id, run, 4, 1, 1, 0, 0, 1)
            for delivery_id, run in enumerate([1, 2, 7, 8, 9])
        ],
    )


def test_partition_listing_stays_bounded_across_runs(warehouse, load, monkeypatch):
    partition_counts = []
    original_partitions = Catalog.partitions

    def list_and_count_partitions(*args):
        partitions = original_partitions(*args)
        partition_counts[-1] += len(partitions)
        return partitions

    monkeypatch.setattr(history, "MAX_PIECES", 2)
    monkeypatch.setattr(Catalog, "partitions", list_and_count_partitions)
    for delivery_id in range(9):
        partition_counts.append(0)
        load(delivery_id)
    assert partition_counts[7:] == partition_counts[1:3]
    assert (
        max(map(warehouse.pieces, TABLES.history)) <= 2 < warehouse.pieces(TABLES.facts)
    )


def test_compaction_skips_large_partition_until_others_exceed_it(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(history, "LARGE_PIECE_ROWS", 10)
    table = TableSpec("quarantine")

    def append_and_compact(*sizes):
        for size in sizes:
            warehouse.apply(
                lambda load, size=size: load.append(table, spark.range(size))
            )
        compact_history(warehouse, [table])
        counts_df = (
            warehouse.snapshot()
            .read(table, with_load_id=True)
            .groupBy("load_id")
            .count()
        )
        return sorted(row["count"] for row in counts_df.collect())

    assert append_and_compact(20, 1, 2) == [3, 20]
    assert append_and_compact(9, 9) == [41]
    with pytest.raises(ValueError):
        compact_history(warehouse, [TABLES.facts])
