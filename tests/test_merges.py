"""Tests for jobs that merge deliveries into a stored table, covering replays and interruptions."""

from streamhealth.operators.facts import AVAILABILITY_FACTS
from streamhealth.plans import reexport, stream_catalog, upsert
from tests.compare import assert_rows
from tests.rows import (
    STREAM_ID,
    at,
    delivery,
    feed,
    make_df,
    report,
    success_report,
    title,
)
from tests.stops import run_with_interruptions


def test_late_rows_can_make_a_group_valid_or_invalid(spark, warehouse):
    rows = [
        *(report(0, None, 4), report(0, 1, None, delivery_id=2)),
        *(report(15, 0, 5), report(15, 0, -5, delivery_id=2)),
        *(report(30, 1, 2, host=None), report(31, 0, 2, host=None, delivery_id=2)),
        *(report(time_text=None), report(time_text="junk", delivery_id=2)),
        report(24 * 60),
    ]

    def merge(*delivery_ids):
        deliveries_df = make_df(spark, "deliveries", map(delivery, delivery_ids))
        upsert.merge_new_deliveries(
            warehouse, AVAILABILITY_FACTS, feed(spark, rows), deliveries_df
        )

    def read_facts():
        facts_df = upsert.current_facts(warehouse, AVAILABILITY_FACTS, "delivery_count")
        return facts_df.select(
            "date_key", "minute_key", "availability", "delivery_count"
        )

    merge(1)
    assert_rows(
        read_facts(),
        [(20200301, 15, 100.0, 1), (20200301, 30, 50.0, 1), (20200302, 0, 100.0, 1)],
    )
    run_with_interruptions(lambda: merge(1, 2))
    assert_rows(
        read_facts(),
        [(20200301, 0, 75.0, 2), (20200301, 30, 75.0, 2), (20200302, 0, 100.0, 1)],
    )
    groups_df = upsert.read_current_groups(warehouse, AVAILABILITY_FACTS)
    assert_rows(
        groups_df.filter("reject_reason IS NOT NULL").select(
            "reject_reason", "row_count"
        ),
        [("null_rate", 2), ("bad_time", 2)],
    )


def test_keeps_only_latest_export_per_hour(spark, warehouse):
    initial, older, newer, tied = (
        delivery(delivery_id, arrived_at=at(minutes))
        for delivery_id, minutes in [(5, 80), (6, 70), (1, 90), (2, 90)]
    )
    other_hour = delivery(7, hour=1)
    other_day = delivery(8, hour=24)
    empty_reexport = delivery(9, hour=24, arrived_at=at(9999))
    feed_df = feed(
        spark, [report(delivery_id=delivery_id) for delivery_id in range(1, 9)]
    )

    def apply_deliveries(*deliveries):
        deliveries_df = make_df(spark, "deliveries", deliveries)
        reexport.apply_exports(warehouse, AVAILABILITY_FACTS, feed_df, deliveries_df)

    def read_delivery_ids():
        return reexport.read_latest_facts(warehouse, AVAILABILITY_FACTS).select(
            "delivery_id"
        )

    apply_deliveries(initial, other_hour, other_day)
    apply_deliveries(older)
    assert_rows(read_delivery_ids(), [(5,), (7,), (8,)])
    run_with_interruptions(lambda: apply_deliveries(newer, tied, empty_reexport))
    apply_deliveries(initial, newer, other_day)
    assert_rows(read_delivery_ids(), [(2,), (7,)])


def test_stream_catalog_merges_titles_and_ignores_replays(spark, warehouse):
    title_b = f"b_{STREAM_ID}"
    title_a = f"a_{STREAM_ID}"
    availability_df = feed(
        spark,
        [
            *(report(title=title()), report(title=title_b)),
            report(title="no_id_in_this_long_title"),
            *(
                report(title=title_b, delivery_id=2),
                report(title=title_a, delivery_id=2),
            ),
        ],
    )
    success_df = make_df(
        spark,
        "success_feed",
        [success_report(delivery_id=3), success_report(delivery_id=3, stream_id=7)],
    )
    deliveries = [
        delivery(1, hour=0),
        delivery(2, hour=5),
        delivery(3, hour=9, feed="success"),
    ]

    def update(batch):
        input_dfs = availability_df, success_df, make_df(spark, "deliveries", batch)
        stream_catalog.update_catalog(warehouse, *input_dfs)

    update(deliveries[1:2])
    run_with_interruptions(lambda: update(deliveries))
    assert_rows(
        warehouse.read(stream_catalog.CATALOG),
        [
            (STREAM_ID, title_a, 3, at(0), at(540), 4, 1),
            (7, None, 0, at(540), at(540), 0, 1),
        ],
    )
