from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from streamhealth.feeds import AVAILABILITY
from streamhealth.operators.facts import AVAILABILITY_FACTS, PER_DELIVERY
from streamhealth.plans import replay
from streamhealth.plans.hourly_load import FeedTables
from tests.compare import assert_rows
from tests.plans import get_physical_plan
from tests.rows import feed, report, title
from tests.stops import run_with_interruptions


def test_replay_loads_repaired_rows_once_and_keeps_others_quarantined(spark, warehouse):
    # Synthetic rows with deliberately malformed timestamps and titles.
    rows = [
        report(0, 1, 10),
        report(0, 2, 10, time_text=" 2020-03-01T00:14:59.5"),
        report(0, 3, 10, time_text="2020-03-01 05:30:00+0530"),
        report(0, 4, 10, title=f"{title()} "),
        report(0, 5, 10, time_text="2020-02-29 23:45:00-0030"),
        report(0, 6, 10, time_text="2020-03-01 00:00:00+1500"),
        report(0, 7, 10, title=f"{title()}\t"),
        report(0, 8, 10, title=f"{title()[3:]} "),
        report(0, 9, 0, time_text="2020-03-01 09:00:00", host=None),
    ]
    assert replay.store_with_quarantine(warehouse, feed(spark, rows)) == 8
    run_with_interruptions(lambda: replay.replay_quarantine(warehouse))

    facts_df = warehouse.read(FeedTables.of(AVAILABILITY).facts)
    assert_rows(
        facts_df.select(
            "date_key", "hour_key", "minute_key", "error_count", "total_count"
        ),
        [(20200301, 0, 0, 1, 10), (20200301, 0, 0, 9, 30), (20200301, 0, 15, 5, 10)],
    )
    assert_rows(warehouse.read(replay.RELEASES).select("released_rows"), [(3,), (1,)])
    assert_rows(
        warehouse.read(replay.QUARANTINE).select(
            "error_count", "title", "reject_reason"
        ),
        [
            (6, title(), "bad_time"),
            (7, f"{title()}\t", "bad_stream_id"),
            (8, f"{title()[3:]} ", "bad_stream_id"),
            (9, title(), "null_rate"),
        ],
    )


def test_fact_write_shuffles_and_sorts_only_aggregates(spark, warehouse):
    write = DataFrameWriter.parquet
    with patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=write
    ) as spy:
        replay.store_with_quarantine(
            warehouse, feed(spark, [report(), report(24 * 60)])
        )
    (groups_df,) = (
        call.args[0]._df for call in spy.call_args_list if "/split/" in call.args[1]
    )
    after_sort, before_sort = get_physical_plan(groups_df).split("- Sort ")
    assert "REBALANCE" in before_sort and "Exchange" not in after_sort
    for column in (
        "stream_id",
        "availability",
        "merged_facts",
        "reject_reason",
        "into_table",
    ):
        assert f" AS {column}#" in after_sort
    # Any other ordering would make the writer add a second sort.
    ordering = (
        groups_df._jdf.queryExecution().sparkPlan().outputOrdering().mkString("\n")
    )
    assert [key.partition("#")[0] for key in ordering.splitlines()] == [
        "into_table",
        "into_slice",
    ]


def test_edge_case_rows_are_routed_to_correct_table_and_date(spark, warehouse):
    # Synthetic rows with deliberately missing or malformed values, each included twice.
    edge_cases = [
        *({}, {"minutes": 24 * 60}, {"time_text": "0001-01-01 00:00:00Z"}),
        *({"delivery_id": None}, {"component": None}, {"host": None}, {"host": ""}),
        *({"time_text": None}, {"title": None}, {"title": "x" * 25}),
        *({"errors": None, "host": "silent"}, {"total": 0, "host": "idle"}),
    ]
    df = feed(spark, [report(**kwargs) for kwargs in edge_cases] * 2)
    tables = FeedTables.of(AVAILABILITY)
    assert replay.store_with_quarantine(warehouse, feed(spark, [])) == 0
    assert replay.store_with_quarantine(warehouse, df) == 4
    for table, expected_df, expected_pieces in (
        (tables.facts, AVAILABILITY_FACTS.facts(df, PER_DELIVERY), 3),
        (tables.rejects, AVAILABILITY_FACTS.rejects(df, PER_DELIVERY), 1),
    ):
        assert_rows(
            warehouse.read(table).select(*expected_df.columns), expected_df.collect()
        )
        assert warehouse.pieces(table) == expected_pieces
