from datetime import date
from functools import partial
from itertools import count

import pytest

from streamhealth.feeds import AVAILABILITY, SUCCESS
from streamhealth.operators.facts import AVAILABILITY_FACTS, SUCCESS_FACTS
from streamhealth.plans import hourly_load, maintenance
from streamhealth.plans.hourly_load import FeedTables
from tests.compare import assert_rows
from tests.rows import delivery, feed, make_df, report, success_report
from tests.stops import is_interrupted, run_with_interruptions, stop_after

TABLES = FeedTables.of(AVAILABILITY)
MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def load(spark, warehouse):
    def load_deliveries(rows, deliveries):
        deliveries_df = make_df(spark, "deliveries", deliveries)
        return hourly_load.load_new_deliveries(
            warehouse, AVAILABILITY_FACTS, feed(spark, rows), deliveries_df
        )

    return load_deliveries


def facts(warehouse, *columns):
    return warehouse.read(TABLES.facts).select(*columns)


def test_deliveries_load_exactly_once_despite_interruptions(warehouse, load):
    rows = [
        report(0, 1, 4),
        report(14, 0, 12, delivery_id=2),
        report(time_text="junk", delivery_id=2),
        report(delivery_id=3),
        report(delivery_id=99),
    ]
    deliveries = [
        delivery(1),
        delivery(2, hour=1),
        delivery(3, feed="success"),
        delivery(4, hour=2),
    ]
    assert load(rows, deliveries[:1]) == 1
    for write_limit in count(1):
        with stop_after(write_limit):
            if not is_interrupted(lambda: load(rows, deliveries)):
                break
    assert write_limit > 5
    assert load(rows, deliveries) == 0

    assert_rows(
        facts(warehouse, "delivery_id", "availability"), [(1, 75.0), (2, 100.0)]
    )
    assert_rows(warehouse.read(TABLES.rejects).select("reject_reason"), [("bad_time",)])
    assert_rows(
        warehouse.read(TABLES.archive).select("delivery_id"), [(1,), (2,), (2,)]
    )
    assert_rows(warehouse.read(TABLES.ledger).select("delivery_id"), [(1,), (2,), (4,)])


def test_expiry_deletes_archived_rows_keeps_facts_and_causes_no_reload(
    spark, warehouse, load
):
    file_names = [
        *(
            "a_2024_01_06_23.csv",
            "a_2024_01_07_00.csv",
            "a_2024_01_08_00.csv",
            "a_2024_01_07.csv",
        ),
        "a_2024_01_09_to_2024_01_07_.csv",
    ]
    deliveries = [delivery(i, file_name=name) for i, name in enumerate(file_names)]
    rows = [report(delivery_id=i) for i in range(len(file_names))]
    load(rows, deliveries)

    def expire(**options) -> int:
        return hourly_load.expire_archive(
            warehouse, AVAILABILITY, date(2024, 1, 10), **options
        )

    def read_archive_from_disk():
        archive_path = f"{warehouse.location}/{TABLES.archive.name}"
        return spark.read.parquet(archive_path).select("delivery_id")

    run_with_interruptions(expire)
    assert_rows(read_archive_from_disk(), [(0,), (2,), (3,)])
    assert (expire(), expire(catch_up=True), load(rows, deliveries)) == (0, 1, 0)
    assert_rows(read_archive_from_disk(), [(2,), (3,)])
    assert_rows(
        hourly_load.build_delivery_inventory(
            warehouse, AVAILABILITY, summed="total_count"
        ),
        [(i, i not in (2, 3), int(i in (2, 3)), 1, 1000) for i in range(5)],
    )


def test_backfill_overwrites_only_requested_dates(spark, warehouse, load):
    rows = [
        *(report(0, 1, 4), report(5, 0, 4, delivery_id=2)),
        # These two rows are valid facts individually, but their request counts sum to zero.
        *(report(MINUTES_PER_DAY, 0, 5), report(MINUTES_PER_DAY, 0, -5, delivery_id=2)),
        *(report(2 * MINUTES_PER_DAY), report(2 * MINUTES_PER_DAY, delivery_id=2)),
    ]
    load(rows, [delivery(1), delivery(2)])

    def get_march_3_files():
        return set(
            warehouse.read(TABLES.facts).filter("date_key = 20200303").inputFiles()
        )

    original_files = {file for file in get_march_3_files() if "20200303" in file}
    run_with_interruptions(
        lambda: maintenance.backfill(
            warehouse,
            AVAILABILITY_FACTS,
            feed(spark, rows),
            date(2020, 3, 1),
            date(2020, 3, 2),
        )
    )
    assert_rows(
        facts(warehouse, "date_key", "delivery_id", "availability"),
        [(20200301, None, 87.5), (20200303, 1, 100.0), (20200303, 2, 100.0)],
    )
    assert original_files and original_files <= get_march_3_files()


@pytest.mark.parametrize(
    "repair",
    [
        partial(maintenance.backfill, first=date(2020, 3, 1), last=date(2020, 3, 1)),
        maintenance.rebuild_facts,
    ],
    ids=["backfill", "rebuild"],
)
def test_repair_leaves_pending_deliveries_for_next_load(spark, warehouse, load, repair):
    rows = [report(total=4), report(total=8, delivery_id=2)]
    load(rows, [delivery(1)])
    repair(warehouse, AVAILABILITY_FACTS, feed(spark, rows))
    load(rows, [delivery(1), delivery(2)])
    assert_rows(facts(warehouse, "total_count"), [(4,), (8,)])


def test_backfill_uses_success_facts_time_zone(spark, warehouse):
    minutes = [299, 300, MINUTES_PER_DAY + 299, MINUTES_PER_DAY + 300]
    feed_df = make_df(spark, "success_feed", map(success_report, minutes))
    maintenance.backfill(
        warehouse, SUCCESS_FACTS, feed_df, date(2020, 3, 1), date(2020, 3, 1)
    )
    facts_df = warehouse.read(FeedTables.of(SUCCESS).facts)
    assert_rows(
        facts_df.select("date_key", "hour_key"), [(20200301, 0), (20200301, 23)]
    )


def test_compaction_preserves_totals_despite_interruptions(warehouse, load):
    rows = [
        *(report(0, 1, 4), report(0, 1, 4, delivery_id=2), report(15)),
        *(report(MINUTES_PER_DAY), report(MINUTES_PER_DAY, delivery_id=2)),
    ]
    load(rows, [delivery(1), delivery(2)])
    run_with_interruptions(
        lambda: maintenance.compact(warehouse, AVAILABILITY_FACTS, [20200301])
    )
    assert_rows(
        facts(
            warehouse,
            "date_key",
            "delivery_id",
            "total_count",
            "availability",
            "merged_facts",
        ),
        [
            (20200301, None, 8, 75.0, 2),
            (20200301, 1, 1000, 100.0, 1),
            (20200302, 1, 1000, 100.0, 1),
            (20200302, 2, 1000, 100.0, 1),
        ],
    )
