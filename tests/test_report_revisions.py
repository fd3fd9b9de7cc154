from datetime import date

from streamhealth.plans.report_revisions import publish_revisions, read_revisions
from tests.compare import assert_rows
from tests.rows import at, delivery, feed, make_df, report, title

MINUTES_PER_DAY = 24 * 60
FIRST_RUN = at(MINUTES_PER_DAY + 70)
SECOND_RUN = at(2 * MINUTES_PER_DAY + 70)


def make_revision_row(
    published_at, revision, errors, total, availability, previous_availability
):
    stream_day = "edge", title(), date(2020, 3, 1)
    return (
        *stream_day,
        published_at,
        revision,
        errors,
        total,
        availability,
        previous_availability,
    )


def test_delivery_arriving_exactly_at_run_time_goes_into_next_revision(
    spark, warehouse
):
    feed_df = feed(spark, [report(0, 10, 100, delivery_id=n) for n in (1, 2, 3, 4)])
    feed_df = feed_df.union(
        feed(spark, [report(5, 100, 100, delivery_id=3), report(9, 101, 100)])
    )
    arrivals = {1: at(80), 2: at(MINUTES_PER_DAY + 69.99), 3: FIRST_RUN}
    deliveries_df = make_df(
        spark, "deliveries", [delivery(n, arrived_at=t) for n, t in arrivals.items()]
    )
    first_revision = make_revision_row(FIRST_RUN, 1, 20, 200, 90.0, None)

    assert publish_revisions(warehouse, feed_df, deliveries_df, before=FIRST_RUN) == 0
    assert publish_revisions(warehouse, feed_df, deliveries_df, before=SECOND_RUN) == 1
    assert_rows(read_revisions(warehouse), [first_revision])
    assert [publish_revisions(warehouse, feed_df, deliveries_df) for _ in range(2)] == [
        1,
        0,
    ]
    assert_rows(
        read_revisions(warehouse),
        [first_revision, make_revision_row(SECOND_RUN, 2, 130, 400, 67.5, 90.0)],
    )


def test_late_registered_delivery_does_not_change_published_revision(spark, warehouse):
    feed_df = feed(spark, [report(0, 0, 100), report(0, 100, 100, delivery_id=2)])
    for delivery_id in (1, 2):
        publish_revisions(
            warehouse, feed_df, make_df(spark, "deliveries", [delivery(delivery_id)])
        )
    assert_rows(
        read_revisions(warehouse),
        [
            make_revision_row(FIRST_RUN, 1, 0, 100, 100.0, None),
            make_revision_row(SECOND_RUN, 2, 100, 200, 50.0, 100.0),
        ],
    )
