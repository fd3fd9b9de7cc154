import math
import random
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamhealth.models import anomalies, degradation, forecast, usage_clusters
from streamhealth.queries import learned
from streamhealth.queries.common import availability_feed
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import at, feed, report, title

MINUTES_PER_DAY = 24 * 60


def median_total(rows: list[dict]) -> float:
    return float(statistics.median(row["total_count"] for row in rows))


def scale_counter_from(df, start_time: str, column: str):
    """Triple the given counter column for rows at or after `start_time`."""
    should_scale = F.replace("time_text", F.lit("T"), F.lit(" ")) >= start_time
    return df.withColumn(
        column, F.col(column).cast("long") * F.when(should_scale, 3).otherwise(1)
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_forecast_actuals_and_baselines_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    day = date(2020, 3, 9)
    expected = []
    usable_rows = brute_force.read_usable_rows(data_dir)
    series = brute_force.group_rows(usable_rows, lambda r: (r["component"], r["title"]))
    for key, rows in series.items():
        rows_by_hour = brute_force.group_rows(rows, lambda row: row["hour_start"])
        actual = {
            hour: median_total(hour_rows) for hour, hour_rows in rows_by_hour.items()
        }
        if history := [value for hour, value in actual.items() if hour.date() < day]:
            baseline = statistics.median(history)
            expected += [
                (*key, h, actual[h], baseline) for h in actual if h.date() == day
            ]
    result = learned.traffic_forecast(spark, data_dir)
    assert_rows(result.drop("predicted"), expected)
    assert expected and all(0 < row.predicted < math.inf for row in result.collect())


def test_forecast_beats_baseline_without_data_leakage(spark, sample_dir):
    feed_df = availability_feed(spark, sample_dir)
    day = date(2020, 3, 9)
    result = forecast.forecast_traffic(feed_df, day).collect()

    def median_log_error(column: str) -> float:
        return statistics.median(
            abs(math.log(row[column] / row.actual)) for row in result
        )

    assert len(result) >= 200 and median_log_error(
        "predicted"
    ) <= 0.6 * median_log_error("baseline")
    rerun_df = forecast.forecast_traffic(
        scale_counter_from(feed_df, "2020-03-09", "total_count"), day
    )
    rerun_by_key = {row[:3]: row.predicted for row in rerun_df.collect()}
    assert [rerun_by_key[row[:3]] for row in result] == pytest.approx(
        [row.predicted for row in result]
    )


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_degradation_labels_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    host_rows = [
        row for row in brute_force.read_usable_rows(data_dir) if row["host"] is not None
    ]
    buckets = brute_force.group_rows(
        host_rows, lambda r: (r["component"], r["host"], r["bucket_start"])
    )
    counts = {key: brute_force.counts(rows) for key, rows in buckets.items()}
    degraded = {key: 100 * errors > total for key, (errors, total) in counts.items()}
    expected = [
        (*key, degraded[next_key])
        for key, is_degraded in degraded.items()
        if not is_degraded
        and key[2] >= datetime(2020, 3, 7)
        and (next_key := (*key[:2], key[2] + brute_force.BUCKET_DURATION)) in degraded
    ]
    result = learned.degradation_prediction(spark, data_dir)
    assert_rows(result.drop("probability"), expected)
    assert expected and all(0 <= row.probability <= 1 for row in result.collect())


def test_degradation_meets_holdout_auc_without_data_leakage(spark, sample_dir):
    feed_df = availability_feed(spark, sample_dir)
    from_date = date(2020, 3, 7)
    result = degradation.predict_degradation(feed_df, from_date).collect()
    negatives = sorted(row.probability for row in result if not row.next_degraded)
    positives = [row.probability for row in result if row.next_degraded]
    u_statistic = (
        sum(bisect_left(negatives, p) + bisect_right(negatives, p) for p in positives)
        / 2
    )
    assert len(positives) >= 40 and u_statistic / len(negatives) / len(positives) > 0.65

    scaled_df = scale_counter_from(feed_df, "2020-03-08", "error_count")
    rerun_df = degradation.predict_degradation(scaled_df, from_date)
    rerun_by_key = {row[:3]: row.probability for row in rerun_df.collect()}
    earlier = [row for row in result if row.bucket_start < datetime(2020, 3, 7, 23, 45)]
    assert [rerun_by_key[row[:3]] for row in earlier] == pytest.approx(
        [row.probability for row in earlier]
    )


def test_degradation_uses_default_probability_without_training_data(spark):
    feed_df = feed(spark, [report(0, 5), report(15, 50)])
    result = degradation.predict_degradation(feed_df, date(2020, 3, 1))
    assert_rows(result, [("edge", "host_0", at(0), True, 0.5)])


def test_usage_clusters_are_compact_and_deterministic(spark, sample_dir):
    profiles = {}
    streams = brute_force.group_rows(
        brute_force.read_usable_rows(sample_dir), lambda r: r["title"]
    )
    for name, rows in streams.items():
        quarters = brute_force.group_rows(rows, lambda row: row["event_time"].hour // 6)
        if len(quarters) == 4:
            requests = np.array(
                [median_total(quarters[quarter]) for quarter in range(4)]
            )
            profiles[name] = requests / requests.sum()
    rows = availability_feed(spark, sample_dir)
    result = usage_clusters.cluster_streams(rows).collect()
    assert {row.title for row in result} == set(profiles)
    assert all(np.allclose(row.profile, profiles[row.title]) for row in result)

    def compute_inertia(members) -> float:
        return np.var([row.profile for row in members], axis=0).sum() * len(members)

    clusters = brute_force.group_rows(result, lambda row: row.cluster_id)
    assert set(clusters) == {0, 1, 2, 3}
    assert sum(map(compute_inertia, clusters.values())) <= 0.4 * compute_inertia(result)
    assert sorted(
        usage_clusters.cluster_streams(rows.repartition(5)).collect()
    ) == sorted(result)


@pytest.mark.parametrize("streams", [0, 1, 3])
def test_fewer_profiles_than_clusters(spark, streams):
    rows = [
        report(360 * quarter, title=title(n))
        for n in range(streams)
        for quarter in range(4)
    ]
    result = usage_clusters.cluster_streams(
        feed(spark, [*rows, report(title=title(9))])
    )
    assert_rows(result.select("profile", "cluster_id"), [([0.25] * 4, 0)] * streams)


def test_detects_injected_anomalies_and_ignores_daily_seasonality(spark):
    rng = random.Random(4)
    injected = {
        2 * MINUTES_PER_DAY + 360: (1, 30),
        3 * MINUTES_PER_DAY + 360: (0.1, 1),
        4 * MINUTES_PER_DAY + 1080: (5, 1),
    }
    rows = []
    for minute in range(0, 6 * MINUTES_PER_DAY, 15):
        traffic_factor, error_factor = injected.get(minute, (1, 1))
        seasonality = math.exp(
            math.sin(2 * math.pi * minute / MINUTES_PER_DAY) + rng.gauss(0, 0.05)
        )
        total = int(20_000 * seasonality * traffic_factor)
        rows.append(
            report(
                minute, int(total * 0.001 * error_factor * rng.uniform(0.8, 1.2)), total
            )
        )
    edge_cases = [
        report(0, 900, host=None, title=title(1)),
        report(time_text="junk"),
        report(0, 5, 0),
    ]
    anomalies_df = anomalies.find_anomalies(
        feed(spark, [*rows, *rows[:100], *edge_cases])
    )
    findings = zip(
        injected, ["error_spike", "traffic_drop", "traffic_surge"], strict=True
    )
    expected = [
        (kind, at(minute), finding)
        for minute, finding in findings
        for kind in ("stream", "host")
    ]
    # The stream with a null host has a single bucket, with a 90% error rate.
    expected.append(("stream", at(0), "error_spike"))
    assert_rows(anomalies_df.select("kind", "bucket_start", "finding"), expected)


def test_detects_new_host_failing_from_first_bucket(spark):
    rows = [
        report(15 * n, 1 + n % 3, host=f"old_{k}", title=title(k))
        for n in range(96)
        for k in (0, 1)
    ]
    rows += [report(15 * n, 1000, host="failing", title=title(2)) for n in range(5)]
    rows += [report(15 * n, 2, 900, host="healthy", title=title(3)) for n in range(5)]
    counts_df = (
        anomalies.find_anomalies(feed(spark, rows)).groupBy("name", "finding").count()
    )
    assert_rows(
        counts_df, [("failing", "error_spike", 5), (title(2), "error_spike", 5)]
    )
