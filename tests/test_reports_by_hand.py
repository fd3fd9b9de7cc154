"""Boundary tests for the reports, using small synthetic inputs and hand-computed results."""

from datetime import date
from itertools import accumulate, count

import pyarrow.parquet as pq
import pytest

from streamhealth.operators.series import smooth_error_rates
from streamhealth.queries import facts, quality, reports, trouble
from tests.compare import assert_rows
from tests.rows import (
    STREAM_ID,
    make_arrow_table,
    at,
    delivery,
    feed,
    report,
    success_report,
    title,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def folder(tmp_path):
    """Return a function that writes tables as Parquet to a new data directory."""
    dir_ids = count()

    def write_tables(**tables):
        path = tmp_path / str(next(dir_ids))
        path.mkdir()
        for name, rows in tables.items():
            pq.write_table(make_arrow_table(name, rows), path / f"{name}.parquet")
        return str(path)

    return write_tables


@pytest.fixture
def run(spark, folder):
    return lambda query, rows, *columns: query(
        spark, folder(availability_feed=rows)
    ).select(*columns)


def test_reporting_gap_must_exceed_thirty_minutes(run):
    rows = [report(0), report(30), report(30), report(61), report(200, host="other")]
    gaps = run(
        trouble.host_reporting_gaps, rows, "last_seen_at", "gap_ms", "empty_buckets"
    )
    assert_rows(gaps, [(at(30), 31 * 60_000, 1)])


def test_error_budget_is_not_breached_at_limit_and_resets_monthly(run):
    rows = [
        report(-MINUTES_PER_DAY, 9),
        report(0, 1),
        report(MINUTES_PER_DAY, 2),
        report(2 * MINUTES_PER_DAY, 0, 8000),
    ]
    budget = run(
        reports.daily_error_budget,
        rows,
        "utc_date",
        "budget_used",
        "breached",
        "first_breach_date",
    )
    assert_rows(
        budget,
        [
            (date(2020, 2, 29), 9.0, True, date(2020, 2, 29)),
            (date(2020, 3, 1), 1.0, False, None),
            (date(2020, 3, 2), 1.5, True, date(2020, 3, 2)),
            (date(2020, 3, 3), 0.3, False, date(2020, 3, 2)),
        ],
    )


def test_burn_rate_thresholds_are_exclusive(run):
    rows = [report(0, errors, c_facility=f"at {errors}") for errors in (6, 7, 14, 15)]
    rows += [report(0, 0, c_facility="diluted"), report(45, 20, c_facility="diluted")]
    alerts = run(trouble.burn_rate_alerts, rows, "c_facility", "burn_1h", "severity")
    expected = [("at 7", 7.0), ("at 14", 14.0), ("diluted", 10.0)]
    assert_rows(
        alerts, [*((*alert, "ticket") for alert in expected), ("at 15", 15.0, "page")]
    )


def test_top_streams_break_ties_by_title_and_compute_share_of_all_traffic(run):
    rows = [report(0, 0, 100, title=title(n)) for n in range(11)] + [
        report(5, 0, 900, title=title(9))
    ]
    top_streams = run(
        reports.top_streams_per_hour, rows, "traffic_rank", "title", "traffic_share"
    )
    assert_rows(
        top_streams, [(1, title(9), 0.5), *((n + 2, title(n), 0.05) for n in range(9))]
    )


def test_worst_streams_break_ties_by_error_count_and_sort_null_hosts_last(run):
    rows = [
        report(0, 10),
        report(0, 10, title=title(1), host=None),
        report(0, 10, title=title(1)),
    ]
    rows += [report(0, 999, 999, title=title(2)), report(0, 0, title=title(3))]
    worst_streams = run(
        reports.worst_streams_per_day, rows, "worst_rank", "title", "worst_host"
    )
    assert_rows(worst_streams, [(1, title(1), "host_0"), (2, title(0), "host_0")])


def test_rollback_starts_new_version_interval_but_reporting_gap_does_not(run):
    versions = [
        (0, "1.1"),
        (90, "1.10"),
        (91, "1.1"),
        (120, "1.10"),
        (150, "1.1"),
        (170, ""),
    ]
    rows = [
        report(minute, component="pillar", app_version=version)
        for minute, version in versions
    ]
    columns = (
        "valid_from",
        "valid_to",
        "app_version",
        "previous_version",
        "bucket_count",
    )
    assert_rows(
        run(reports.host_version_history, rows, *columns),
        [
            (at(0), at(120), "1.1", None, 2),
            (at(120), at(150), "1.10", "1.1", 1),
            (at(150), None, "1.1", "1.10", 1),
        ],
    )


def test_day_over_day_flags_new_and_removed_streams(run):
    rows = [report(7 * MINUTES_PER_DAY, 100), report(8 * MINUTES_PER_DAY, 50)]
    rows += [
        report(8 * MINUTES_PER_DAY - 1, title=title(1)),
        report(9 * MINUTES_PER_DAY - 1, title=title(2)),
    ]
    result = run(
        reports.day_over_day_availability,
        rows,
        "total_today",
        "change_points",
        "presence",
    )
    assert_rows(result, [(1000, 5.0, "both"), (0, None, "gone"), (1000, None, "new")])


def test_rolling_windows_are_time_based(run):
    rows = [report(0, 500), report(45, 0, 3000), report(60), report(MINUTES_PER_DAY)]
    result = run(
        reports.rolling_availability, rows, "total_1h", "availability_1h", "total_24h"
    )
    expected = [
        (1000, 50.0, 1000),
        (4000, 87.5, 4000),
        (4000, 100.0, 5000),
        (1000, 100.0, 5000),
    ]
    assert_rows(result, expected)


def test_outage_spans_midnight_and_ends_at_one_percent_error_rate(run):
    rows = [
        report(-15, 11),
        report(0, 500),
        report(15, 10),
        report(30, 20),
        report(60, 20),
    ]
    columns = (
        "started_at",
        "duration_minutes",
        "worst_availability",
        "minutes_since_previous",
    )
    expected = [
        (at(-15), 30, 50.0, None),
        (at(30), 15, 98.0, 15),
        (at(60), 15, 98.0, 15),
    ]
    assert_rows(run(trouble.outage_episodes, rows, *columns), expected)


def test_percentiles_use_nearest_rank(run):
    rows = [report(15 * errors, errors, 100) for errors in range(21)]
    columns = "cell_count", "worst", "p01", "p05", "p25", "p50", "perfect_cells"
    expected = [(21, 80.0, 80.0, 81.0, 85.0, 90.0, 1)]
    assert_rows(run(reports.availability_percentiles, rows, *columns), expected)


def test_host_exactly_three_mads_above_median_is_not_an_outlier(run):
    errors = {"edge": (1, 2, 3, 4, 6), "other": (1, 2, 3, 4, 7)}
    rows = [
        report(0, n, 1024, component=c, host=f"h{n}")
        for c, counts in errors.items()
        for n in counts
    ]
    rows.append(report(0, 999, 999, host="too quiet"))
    hosts = run(
        trouble.host_outliers, rows, "component", "host", "peer_median", "is_outlier"
    )
    assert_rows(
        hosts,
        [
            (c, f"h{n}", 3 / 1024, n == 7)
            for c, counts in errors.items()
            for n in counts
        ],
    )


def test_smoothing_skips_empty_buckets_and_spans_days(run):
    rows = [report(0, 500), report(15, 0), report(3 * MINUTES_PER_DAY, 1000)]
    assert_rows(
        run(reports.smoothed_error_rate, rows, "smoothed_rate"),
        [(0.5,), (0.4,), (0.52,)],
    )


@pytest.mark.parametrize("weight", [1, 0.2, 0.0001])
def test_smoothing_matches_ewma_recurrence_over_many_years(spark, weight):
    minutes = [
        day * MINUTES_PER_DAY + 15 * bucket
        for day in range(4500)
        for bucket in range(1 + day % 3)
    ]
    errors = [(n * n + 900) % 997 for n in range(len(minutes))]
    rates = [error_count / 1000 for error_count in errors]
    expected = accumulate(rates, lambda acc, rate: weight * rate + (1 - weight) * acc)
    smoothed = smooth_error_rates(feed(spark, map(report, minutes, errors)), weight)
    assert_rows(
        smoothed.select("bucket_start", "smoothed_rate"),
        zip(map(at, minutes), expected),
    )


def test_availability_is_a_ratio_of_sums(run):
    rows = [
        report(0, 1, 4),
        report(0, None, 12, time_text="junk"),
        report(0, 0, 0, c_facility=None),
    ]
    ratios = run(facts.weighted_availability, rows, "c_facility", "availability_ratio")
    assert_rows(ratios, [("fac_0", 15 / 16), (None, None)])


def test_deduplication_keeps_latest_arrival(spark, folder):
    rows = [
        report(0, 1, delivery_id=1),
        report(0, 2, delivery_id=2),
        report(0, 3, delivery_id=9),
    ]
    data_dir = folder(
        availability_feed=rows, deliveries=[delivery(1, hour=5), delivery(2)]
    )
    deduplicated = quality.dedupe_feed_rows(spark, data_dir)
    assert_rows(
        deduplicated.select("delivery_id", "error_count", "copies"), [(1, 1, 3)]
    )


def test_sql_over_feed_uses_caller_supplied_view_name(spark, folder):
    first = facts.sql_over_feed(spark, folder(success_feed=[success_report(0)]))
    second = facts.sql_over_feed(
        spark, folder(success_feed=[success_report(314)] * 2), "mine"
    )
    keys = "date_text", "hour_key", "minute_key"
    assert_rows(first.select(*keys), [("2020-02-29", 19, 0)])
    assert_rows(second.select(*keys), [("2020-03-01", 0, 0)] * 2)
    assert spark.table("mine").count() == 2


def test_reconciliation_counts_filtered_rejected_and_loaded_rows_and_requests(run):
    rows = [report(0, 1, 4), report(0, None, None), report(total=10, title="short")]
    rows += [report(15, 0, 5), report(16, 0, -5), report(total=7, time_text="junk")]
    assert_rows(
        run(quality.load_reconciliation, rows, "*"), [(1, 6, 1, 3, 2, 21, 10, 7, 4)]
    )


def test_export_is_late_only_after_fifteen_minute_grace_period(spark, folder):
    arrivals = [(1, 0, 95), (2, 0, 500), (3, 1, 156), (4, 3, 260)]
    data_dir = folder(
        load_schedule=[{"component": "edge", "feed": "availability", "run_minute": 20}],
        deliveries=[
            delivery(n, hour, arrived_at=at(minute)) for n, hour, minute in arrivals
        ],
        availability_feed=[
            report(delivery_id=delivery_id) for delivery_id in (1, 2, 2, 3)
        ],
        success_feed=[success_report(delivery_id=4)],
    )
    assert_rows(
        quality.delivery_completeness(spark, data_dir).drop("component", "feed"),
        [
            *((at(0), 2, 3, at(95), "ok"), (at(60), 1, 1, at(156), "late")),
            *((at(120), 0, 0, None, "missing"), (at(180), 1, 0, at(260), "empty")),
        ],
    )


def test_lateness_is_measured_in_signed_whole_hours(spark, folder):
    data_dir = folder(
        deliveries=[delivery(1, hour=2)],
        availability_feed=[*map(report, (119, 120, 179, 180)), report(delivery_id=9)],
        success_feed=[success_report(0)],
    )
    assert_rows(
        quality.late_row_profile(spark, data_dir).drop("feed"),
        [
            ("edge", -1, 1, 0.25),
            ("edge", 0, 2, 0.75),
            ("edge", 1, 1, 1.0),
            ("recorder", 2, 1, 1.0),
        ],
    )


def test_quality_profile_counts_every_defect_in_a_row(spark, folder):
    rows = [
        report(),
        report(),
        report(0, 1, 0, host=""),
        report(0, None, -1, title=None),
    ]
    rows += [
        report(time_text="junk", title="a long title without an id"),
        report(delivery_id=9),
    ]
    data_dir = folder(deliveries=[delivery(1)], availability_feed=rows)
    assert_rows(
        quality.feed_quality_profile(spark, data_dir).drop("component"),
        [(date(2020, 3, 1), 5, 1, 1, 1, 1, 1, 1, 2, 1), (None, 1, *[0] * 8)],
    )


def test_rate_mismatch_check_tolerates_rounding_but_flags_wrong_scale(spark, folder):
    data_dir = folder(
        availability_feed=[
            report(0, 1, 4, availability_pct=pct) for pct in (75.06, 75.07, 0.75)
        ],
        success_feed=[success_report(success_rate=rate) for rate in (1.0, 100.0, None)],
    )
    assert_rows(
        quality.reported_rate_mismatches(spark, data_dir).select(
            "reported_pct", "computed_pct"
        ),
        [(75.07, 75.0), (0.75, 75.0), (10000.0, 100.0)],
    )


def test_daily_rollup_sums_hourly_counts_instead_of_averaging_percentages(run):
    rows = [report(0, 5, 10), report(1, 0, 10, host="other"), report(15, 0, 80)]
    rows.append(report(60, 45, 900))
    assert_rows(
        run(reports.availability_time_rollups, rows, "*").drop("component", "title"),
        [
            ("hour", at(0), 5, 100, 95.0, 2, 75.0),
            ("hour", at(60), 45, 900, 95.0, 1, 95.0),
            ("day", at(0), 50, 1000, 95.0, 3, 75.0),
        ],
    )


def test_drilldown_distinguishes_null_host_from_subtotal(run):
    rows = [
        report(0, 1, 4),
        report(0, 0, 4, title=title(1)),
        report(0, 1, 2, host=None),
    ]
    columns = "depth", "c_facility", "host", "availability", "title_count"
    assert_rows(
        run(reports.availability_drilldown, rows, *columns),
        [
            *(
                (0, None, None, 80.0, 2),
                (1, None, None, 80.0, 2),
                (2, "fac_0", None, 80.0, 2),
            ),
            *((3, "fac_0", "host_0", 87.5, 2), (3, "fac_0", None, 50.0, 1)),
        ],
    )


def test_cross_feed_comparison_joins_on_utc_buckets(spark, folder):
    data_dir = folder(
        availability_feed=[
            report(0, 1, 4),
            report(1, 0, 6, title=f"b_{STREAM_ID}"),
            report(15),
        ],
        success_feed=[
            success_report(14, failures=1),
            success_report(0, stream_id=STREAM_ID + 1),
        ],
    )
    assert_rows(
        reports.cross_feed_comparison(spark, data_dir),
        [
            (STREAM_ID, at(0), 10, 90.0, 5, 80.0, "both"),
            (STREAM_ID, at(15), 1000, 100.0, None, None, "availability_only"),
            (STREAM_ID + 1, at(0), None, None, 4, 100.0, "success_only"),
        ],
    )


def test_end_to_end_availability_multiplies_components_and_breaks_ties_by_name(run):
    rows = [
        report(0, 1, 2, component="b"),
        report(59, 2, 4, component="a"),
        report(0, 1, 5),
    ]
    rows += [report(60, 3, 3), report(60, 0, 3, component="a")]
    assert_rows(
        run(reports.end_to_end_availability, rows, "*").drop("title"),
        [(at(0), 3, 20.0, "a", 50.0), (at(60), 2, 0.0, "edge", 0.0)],
    )


def test_version_is_compared_with_all_other_versions_on_same_day(run):
    samples = [
        (0, 10, 100, "1.1"),
        (0, 15, 300, "1.10"),
        (MINUTES_PER_DAY, 1, 10, None),
    ]
    rows = [report(*s[:3], component="pillar", app_version=s[3]) for s in samples] + [
        report()
    ]
    columns = (
        "app_version",
        "availability",
        "traffic_share",
        "others_availability",
        "error_ratio",
    )
    assert_rows(
        run(reports.version_comparison, rows, *columns),
        [
            ("1.1", 90.0, 0.25, 95.0, 2.0),
            ("1.10", 95.0, 0.75, 90.0, 0.5),
            (None, 90.0, 1.0, None, None),
        ],
    )


def test_upgrade_impact_compares_six_hours_before_and_after(run):
    samples = [(39, 0, 1, "a"), (40, 1, 10, "a"), (400, 2, 4, "b")]
    samples += [(759, 0, 4, "a"), (760, 0, 1, "b")]
    rows = [report(*s[:3], component="pillar", app_version=s[3]) for s in samples]
    impact = run(reports.upgrade_impact, rows, "*")
    assert_rows(impact, [("host_0", "b", at(400), 10, 8, 90.0, 75.0)])


def test_error_sources_are_weighted_by_error_count_not_row_count(run):
    rows = [report(0, 986), report(0, 10, title=title(1), time_text=None)]
    rows += [report(0, 1, title=title(2))] * 4 + [report(0, -50, title=title(1))]
    assert_rows(
        run(
            reports.approx_top_error_sources,
            rows,
            "title",
            "component_errors",
            "approx_errors",
        ),
        [(title(), 1000, 986), (title(1), 1000, 10)],
    )


def test_failures_are_counted_until_thirty_minutes_after_outage(spark, folder):
    minutes = [-1, 0, 44, 45, 89, 90]
    data_dir = folder(
        availability_feed=[
            report(0, 11),
            report(15, 10),
            report(30, 20),
            report(45, 30),
        ],
        success_feed=[
            success_report(minute, failures=10**n) for n, minute in enumerate(minutes)
        ],
    )
    assert_rows(
        trouble.failures_during_outages(spark, data_dir).drop("stream_id"),
        [(at(0), at(15), 11, 2, 110, 8), (at(30), at(60), 50, 3, 11100, 12)],
    )


def test_facility_outage_requires_majority_of_hosts(run):
    errors = {0: [11, 11, 10], 15: [11, 11, 0, 0], 30: [500]}
    rows = [
        report(minute, error_count, host=f"host_{n}", title=title(n))
        for minute, counts in errors.items()
        for n, error_count in enumerate(counts)
    ]
    assert_rows(
        run(trouble.facility_outages, rows, "*"), [("fac_0", at(0), 3, 2, 2, 32, 3000)]
    )


def test_success_rate_is_computed_from_counts_not_mean_of_rates(spark, folder):
    rows = [
        success_report(299, failures=1, successes=1, success_rate=0.5),
        success_report(0),
    ]
    rows.append(success_report(1, success_rate=None))
    rows.append(success_report(300, successes=0, success_rate=None))
    rates = facts.success_rate_from_counts(spark, folder(success_feed=rows))
    assert_rows(
        rates.drop("component", "c_region", "stream_id"),
        [(20200229, 3, 1, 9, 90.0, 75.0), (20200301, 1, 0, 0, None, None)],
    )


def test_dense_day_series_forward_fills_last_availability(run):
    observed = {1: (4, 75.0), 50: (2, 50.0)}
    columns = "bucket_start", "total_count", "availability", "last_availability"
    assert_rows(
        run(reports.dense_day_series, [report(15, 1, 4), report(750, 1, 2)], *columns),
        [
            (
                at(15 * n),
                *observed.get(n, (0, None)),
                None if n < 1 else 75.0 if n < 50 else 50.0,
            )
            for n in range(96)
        ],
    )
