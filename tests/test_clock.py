from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.functions import clock
from streamhealth.functions.clock import TIME_KEYS
from streamhealth.operators import event_time
from tests.compare import assert_rows
from tests.rows import feed, report, time_text

NULL_KEYS = (None, None, None)

# Each case is (timestamp string, expected UTC keys, expected UTC-5 keys).
CASES = [
    ("2024-01-01 00:14:59.990 UTC", (20240101, 0, 0), (20231231, 19, 0)),
    ("2024-01-01 00:15:00.000 UTC", (20240101, 0, 15), (20231231, 19, 15)),
    ("2024-03-01 02:44:00.000 UTC", (20240301, 2, 30), (20240229, 21, 30)),
    ("2024-03-10 02:30:00.000 UTC", (20240310, 2, 30), (20240309, 21, 30)),
    ("2024-07-01 04:30:00.000 UTC", (20240701, 4, 30), (20240630, 23, 30)),
    ("1969-12-31 23:59:59.990 UTC", (19691231, 23, 45), (19691231, 18, 45)),
    ("9999-12-31 23:59:59.999 UTC", (99991231, 23, 45), (99991231, 18, 45)),
    ("2024-01-01 00:07:00.123 UTC", (20240101, 0, 0), (20231231, 19, 0)),
    ("2024-01-01 00:07:00 UTC", (20240101, 0, 0), (20231231, 19, 0)),
    ("2024-01-01T00:07:00Z", (20240101, 0, 0), (20231231, 19, 0)),
    ("2024-01-01T00:07:00.000-0700", NULL_KEYS, (20231231, 19, 0)),
    ("2024-01-01 00:07:00.0123456789 UTC", NULL_KEYS, (20231231, 19, 0)),
    ("2024-01-01 00:07:60 UTC", NULL_KEYS, (20231231, 19, 0)),
    ("2024-01-01 24:00:00 UTC", NULL_KEYS, NULL_KEYS),
    ("2024-02-30 00:00:00.000 UTC", NULL_KEYS, NULL_KEYS),
    ("2024", NULL_KEYS, NULL_KEYS),
    (None, NULL_KEYS, NULL_KEYS),
]


@pytest.fixture
def texts(spark):
    return create_metadata_df(spark, [case[:1] for case in CASES], "time_text string")


def test_utc_keys(texts):
    assert_rows(
        event_time.with_utc_keys(texts), [(text, *keys) for text, keys, _ in CASES]
    )


def test_offset_keys_ignore_dst_and_explicit_offsets(texts):
    assert_rows(
        event_time.with_offset_keys(texts), [(text, *keys) for text, _, keys in CASES]
    )


def test_timestamp_validation_accepts_only_valid_calendar_dates(spark):
    def is_valid_date(year: int, month: int, day: int) -> bool:
        try:
            return bool(date(year, month, day))
        except ValueError:
            return False

    date_parts = [(year, 2, 29) for year in range(10_000)] + [
        (year, month, day)
        for year in (0, 2023, 2024)
        for month in range(14)
        for day in range(33)
    ]
    rows = [
        (f"{y:04}-{m:02}-{d:02} 00:00:00Z", is_valid_date(y, m, d))
        for y, m, d in date_parts
    ]
    text, expected = F.col("text"), F.col("real")
    mismatch = (clock.is_utc_time(text) != expected) | (
        clock.has_minute_prefix(text) != expected
    )
    assert (
        create_metadata_df(spark, rows, "text string, real boolean")
        .filter(mismatch)
        .collect()
        == []
    )


def test_epoch_ms_truncates_submillisecond_digits(spark):
    cases = [
        ("1970-01-01 00:00:00.0019 UTC", 1),
        ("1970-01-01T00:00:00.5Z", 500),
        ("1969-12-31 23:59:59.999999999 UTC", -1),
        ("1970-01-01 00:00:00", None),
    ]
    df = create_metadata_df(spark, [case[:1] for case in cases], "time_text string")
    assert_rows(event_time.with_epoch_ms(df), cases)


def test_calendar_columns_across_year_boundary(spark):
    base_ms = 1704067205000
    timestamps = [0, base_ms, base_ms - 5000, base_ms - 5830, base_ms - 86_400_000]
    calendar_df = event_time.with_calendar(
        create_metadata_df(spark, zip(timestamps), "epoch_ms long")
    )
    assert_rows(
        calendar_df.select("date_text", "minute_of_hour", *TIME_KEYS),
        [
            ("1970-01-01", 0, 19700101, 0, 0),
            ("2024-01-01", 0, 20240101, 0, 0),
            ("2024-01-01", 0, 20240101, 0, 0),
            ("2023-12-31", 59, 20231231, 23, 45),
            ("2023-12-31", 0, 20231231, 0, 0),
        ],
    )


def test_buckets_restart_every_hour(spark):
    feed_df = feed(spark, [report(55), report(56), report(59), report(60), report(68)])
    buckets_df = event_time.aggregate_by_bucket(feed_df, 7, by=())
    expected = [(0, 49, 1), (0, 56, 2), (1, 0, 1), (1, 7, 1)]
    assert_rows(buckets_df.select("hour_key", "minute_key", "row_count"), expected)


@pytest.mark.parametrize("width", [0, -15])
def test_bucket_width_must_be_positive(spark, width):
    with pytest.raises(ValueError, match="positive"):
        event_time.aggregate_by_bucket(feed(spark, []), width, by=())


def test_run_date_defaults_to_today_in_utc(spark):
    now = datetime.now(UTC).replace(tzinfo=None)
    days = [now + timedelta(days=offset) for offset in range(-3, 3)]
    feed_df = feed(spark, [report(time_text=time_text(day)) for day in days])
    labels = dict(
        event_time.filter_today_and_yesterday(feed_df)
        .select("day_label", "time_text")
        .collect()
    )
    assert set(labels) == {"today", "yesterday"}
    assert labels["today"][:10] in {
        now.date().isoformat(),
        event_time.utc_today().isoformat(),
    }
