"""Test delivery withdrawal, including concurrent hourly loads and interruptions."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from streamhealth.feeds import AVAILABILITY
from streamhealth.frames import run_concurrently, create_metadata_df
from streamhealth.operators.facts import AVAILABILITY_FACTS, FactModel
from streamhealth.plans import hourly_load, maintenance
from streamhealth.plans.hourly_load import FeedTables
from streamhealth.plans.withdrawal import (
    MergedFactsError,
    summarize_delivery_storage,
    withdraw_deliveries,
)
from tests.compare import assert_rows
from tests.plans import get_physical_plan, recorded_writes
from tests.rows import delivery, feed, make_df, report
from tests.stops import interrupt_before_publish, run_with_interruptions

TABLES = FeedTables.of(AVAILABILITY)


@pytest.fixture
def rows(spark):
    """Return a feed where each delivery has facts on two dates, a rejected group and a filtered row."""
    variants = [{}, {"minutes": 24 * 60}, {"time_text": "junk"}, {"title": None}]
    return feed(
        spark,
        [
            report(delivery_id=delivery_id, **fields)
            for delivery_id in range(6)
            for fields in variants
        ],
    )


@pytest.fixture
def load(spark, warehouse, rows):
    def load_deliveries(*delivery_ids):
        deliveries_df = make_df(spark, "deliveries", map(delivery, delivery_ids))
        return hourly_load.load_new_deliveries(
            warehouse, AVAILABILITY_FACTS, rows, deliveries_df
        )

    return load_deliveries


@pytest.fixture
def withdraw(spark, warehouse):
    def withdraw_ids(*delivery_ids, open_feed=None):
        ids_df = create_metadata_df(spark, zip(delivery_ids), "delivery_id long")
        return withdraw_deliveries(warehouse, AVAILABILITY, ids_df, open_feed)

    return withdraw_ids


def assert_delivery_holdings(warehouse, stored_ids, withdrawn_ids, never_loaded=()):
    expected = [(delivery_id, False, 2, 1, 4, 0) for delivery_id in stored_ids]
    expected += [(delivery_id, True, 0, 0, 0, 2) for delivery_id in withdrawn_ids]
    expected += [(delivery_id, True, 0, 0, 0, 0) for delivery_id in never_loaded]
    assert_rows(summarize_delivery_storage(warehouse, AVAILABILITY), expected)


def test_withdrawal_is_idempotent_and_prevents_reload(warehouse, load, withdraw):
    load(0), load(1, 2), load(3)
    files_before = set(warehouse.read(TABLES.facts).inputFiles())
    run_with_interruptions(partial(withdraw, 1, 1, 5, None))
    assert len(files_before & set(warehouse.read(TABLES.facts).inputFiles())) == 4
    assert_rows(warehouse.read(TABLES.withdrawn), [(1, 2, 1, 4), (5, 0, 0, 0)])

    last_commit = warehouse.log.state().last
    assert (withdraw(1), withdraw(), load(0, 1, 5)) == (0, 0, 0)
    assert warehouse.log.state().last == last_commit
    assert_delivery_holdings(warehouse, [0, 2, 3], [1], never_loaded=[5])


def test_loads_and_withdrawals_recover_from_commit_conflicts(warehouse, load, withdraw):
    load(0, 1, 2, 3)
    with interrupt_before_publish(partial(load, 4)):
        assert withdraw(0) == 1
    with interrupt_before_publish(partial(withdraw, 1)):
        assert withdraw(1, 2) == 1
    with interrupt_before_publish(partial(withdraw, 5)):
        assert load(0, 1, 2, 5) == 0
    assert_delivery_holdings(warehouse, [3, 4], [0, 1, 2], never_loaded=[5])


def test_concurrent_loads_and_withdrawals_do_not_duplicate_writes(
    spark, warehouse, load, withdraw
):
    load(0, 1)
    run_load = partial(load, 0, 1, 2, 3, None)
    with recorded_writes() as writes:
        withdrawn_count, *fact_counts = run_concurrently(
            spark, [partial(withdraw, 1, 1, None), run_load, run_load]
        )
    assert (withdrawn_count, sorted(fact_counts)) == (1, [0, 4])
    for table in (TABLES.ledger, TABLES.withdrawn):
        assert sum(table.name in path for path, _ in writes) == 1
    assert_delivery_holdings(warehouse, [0, 2, 3], [1])


def test_withdrawing_merged_facts_requires_rebuild_and_persists_after_backfill(
    warehouse, rows, load, withdraw
):
    load(0, 1)
    maintenance.compact(warehouse, AVAILABILITY_FACTS, [20200302])
    with pytest.raises(MergedFactsError, match="delivery 1"):
        withdraw(1)
    maintenance.rebuild_facts(warehouse, AVAILABILITY_FACTS, rows)
    assert_delivery_holdings(warehouse, [0, 1], [])
    assert withdraw(1) == 1
    maintenance.backfill(
        warehouse, AVAILABILITY_FACTS, rows, date(2020, 3, 1), date(2020, 3, 2)
    )
    assert_rows(warehouse.read(TABLES.facts).select("total_count"), [(1000,), (1000,)])


def read_stored_facts(warehouse):
    return warehouse.read(TABLES.facts).select("date_key", "delivery_id", "total_count")


def test_withdrawal_with_feed_reaggregates_only_merged_dates(
    warehouse, rows, load, withdraw
):
    load(0, 1, 2)
    maintenance.compact(warehouse, AVAILABILITY_FACTS, [20200302])
    with pytest.raises(MergedFactsError, match="no longer has all rows of delivery 1"):
        withdraw(1, open_feed=lambda: rows.filter("time_text NOT LIKE '2020-03-02%'"))
    with interrupt_before_publish(partial(load, 3)):
        assert withdraw(1, open_feed=lambda: rows) == 1
    unmerged_rows = [(20200301, delivery_id, 1000) for delivery_id in (0, 2, 3)]
    assert_rows(read_stored_facts(warehouse), [*unmerged_rows, (20200302, None, 3000)])


def test_withdrawal_removes_rejected_group_merged_by_backfill(
    spark, warehouse, withdraw
):
    reports = [report(), report(24 * 60), report(errors=None, total=7, delivery_id=2)]
    feed_df = feed(spark, reports)
    deliveries_df = make_df(spark, "deliveries", map(delivery, (1, 2)))
    hourly_load.load_new_deliveries(
        warehouse, AVAILABILITY_FACTS, feed_df, deliveries_df
    )
    maintenance.backfill(
        warehouse, AVAILABILITY_FACTS, feed_df, date(2020, 3, 1), date(2020, 3, 2)
    )
    assert_rows(
        read_stored_facts(warehouse), [(20200301, None, 1007), (20200302, None, 1000)]
    )
    files_before = set(warehouse.read(TABLES.facts).inputFiles())

    with pytest.raises(MergedFactsError, match="delivery 2"):
        withdraw(2)
    assert withdraw(2, open_feed=lambda: feed_df) == 1
    assert_rows(
        read_stored_facts(warehouse), [(20200301, None, 1000), (20200302, None, 1000)]
    )
    (unchanged_file,) = files_before & set(warehouse.read(TABLES.facts).inputFiles())
    assert "20200302" in unchanged_file


def test_archiving_and_removing_raw_rows_avoids_sort_and_shuffle(
    spark, warehouse, rows, withdraw
):
    deliveries_df = make_df(
        spark, "deliveries", [delivery(n, n % 2 * 24) for n in range(6)]
    )
    with recorded_writes() as writes:
        hourly_load.load_new_deliveries(
            warehouse, AVAILABILITY_FACTS, rows, deliveries_df
        )
        withdraw(0)
    archive_writes = [
        (path, plan) for path, plan in writes if TABLES.archive.name in path
    ]
    partition_values = sorted(
        path.rpartition("/name_dates=")[2] for path, _ in archive_writes
    )
    assert partition_values == ["20200301", "20200301", "20200302"]
    assert not any(
        "Sort" in plan or "partitioning(" in plan for _, plan in archive_writes
    )
    assert_delivery_holdings(warehouse, [1, 2, 3, 4, 5], [0])


def test_archive_lookup_runs_once_with_id_range_pushdown(
    warehouse, rows, load, withdraw
):
    load(0, 1, 2, 3, 4)
    collect_patch = patch.object(
        type(rows), "collect", autospec=True, side_effect=type(rows).collect
    )
    with recorded_writes() as writes, collect_patch as collect_spy:
        assert withdraw(1, 3) == 2
    plans = [plan for path, plan in writes if TABLES.archive.name not in path]
    plans += [get_physical_plan(call.args[0]) for call in collect_spy.call_args_list]
    (lookup_plan,) = (plan for plan in plans if f".{TABLES.archive.name}[" in plan)
    assert (
        "GreaterThanOrEqual(delivery_id,1), LessThanOrEqual(delivery_id,3)"
        in lookup_plan
    )
    assert_delivery_holdings(warehouse, [0, 2, 4], [1, 3])


def test_withdrawal_records_counts_for_duplicate_and_empty_deliveries(
    warehouse, load, withdraw
):
    load(0, 1, 1, 9, None)
    withdraw(1, 9, None)
    assert_rows(
        warehouse.read(TABLES.withdrawn), [(1, 2, 1, 4), (1, 2, 1, 4), (9, 0, 0, 0)]
    )
    assert_rows(warehouse.read(TABLES.archive).select("delivery_id"), [(0,)] * 4)


def test_finds_dates_to_reaggregate_without_rollup(
    warehouse, rows, load, withdraw, monkeypatch
):
    load(0, 1, 2)
    maintenance.compact(warehouse, AVAILABILITY_FACTS, [20200302])
    monkeypatch.setattr(
        FactModel, "rollup", lambda *_: pytest.fail("only the dates are needed")
    )
    assert withdraw(1, open_feed=lambda: rows) == 1
    assert_rows(
        read_stored_facts(warehouse).filter("date_key = 20200302"),
        [(20200302, None, 2000)],
    )
