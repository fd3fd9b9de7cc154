"""Tests for the physical plan properties that determine whether a job scales."""

import random
import re

import pytest

from streamhealth.feeds import AVAILABILITY, SUCCESS
from streamhealth.operators.facts import AVAILABILITY_FACTS
from streamhealth.plans import ledger
from streamhealth.queries import facts, reports, trouble
from streamhealth.sinks.warehouse import TableSpec
from streamhealth.sources.exports import read_exports
from streamhealth.sources.manifest import build_export_manifest
from streamhealth.sources.tables import read_table
from tests.exports import AVAILABILITY_CSV, SUCCESS_CSV, write
from tests.rows import title

# The JVM does not JIT-compile methods larger than this, which halves scan throughput.
JIT_LIMIT_BYTES = 8000


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (facts.availability_raw_rows, 0),
        (facts.sql_over_feed, 0),
        (facts.availability_facts, 1),
        (facts.availability_facts_versioned, 1),
        (facts.success_facts, 1),
        (reports.day_over_day_availability, 1),
        (reports.top_streams_per_hour, 2),
        (reports.rolling_availability, 2),
        (reports.smoothed_error_rate, 2),
        (reports.dense_day_series, 2),
        (trouble.outage_episodes, 2),
        (trouble.host_reporting_gaps, 2),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_plan_has_single_scan_expected_shuffles_and_no_udfs(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert len(re.findall(r"\bExchange ", plan)) == shuffles
    assert plan.count("FileScan") == 1
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


def test_rankings_apply_window_group_limit_before_shuffle(spark, sample_dir):
    for query in (reports.top_streams_per_hour, reports.worst_streams_per_day):
        assert re.search(
            "WindowGroupLimit .* Partial", get_physical_plan(query(spark, sample_dir))
        )


@pytest.fixture
def first_scan(capsys):
    def describe_scan(df) -> dict[str, str]:
        df.explain("formatted")
        matches = re.findall(
            r"^(PushedFilters|ReadSchema): (.*)$", capsys.readouterr().out, re.M
        )
        return dict(reversed(matches))

    return describe_scan


def test_date_filters_are_pushed_down_and_columns_are_pruned(
    spark, sample_dir, first_scan
):
    scan = first_scan(reports.day_over_day_availability(spark, sample_dir))
    assert "GreaterThanOrEqual(time_text,2020-03-08)" in scan["PushedFilters"]
    assert "LessThan(time_text,2020-03-10)" in scan["PushedFilters"]
    assert "host" not in scan["ReadSchema"]


@pytest.mark.parametrize(("count", "loads"), [(10, 1), (1000, 3)])
def test_delivery_filter_is_pushed_down_regardless_of_delivery_count(
    spark, sample_dir, warehouse, first_scan, monkeypatch, count, loads
):
    monkeypatch.setattr(ledger, "DELIVERIES_PER_LOAD", 400)
    feed_df = read_table(spark, sample_dir, "availability_feed")
    ids_df = (
        feed_df.select("delivery_id")
        .distinct()
        .orderBy("delivery_id")
        .limit(count // 2)
    )
    ids_df = ids_df.union(spark.range(-count // 2, 0))
    claims = ledger.ingest_new_deliveries(
        warehouse, TableSpec("ledger"), lambda: ids_df, lambda _, claim: claim
    )
    assert len(claims) == loads
    assert all(
        "In(delivery_id" in first_scan(claim.rows_of(feed_df))["PushedFilters"]
        for claim in claims
    )
    expected = feed_df.join(ids_df, "delivery_id").count()
    assert sum(claim.rows_of(feed_df).count() for claim in claims) == expected > 0


def test_lines_are_split_once_and_only_required_fields_are_cast(spark, tmp_path):
    padded = (f"a,b,{line}" for line in SUCCESS_CSV.splitlines())
    manifest = build_export_manifest(
        spark, SUCCESS, "recorder", write(tmp_path / "a.csv", "\n".join(padded))
    )
    hosts_df = (
        read_exports(SUCCESS, manifest)
        .where("host > c_region OR host < 'x'")
        .select("host")
    )
    plan = hosts_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("split(") == plan.count("] text") == 1 and "RLIKE" not in plan


def test_codegen_for_exports_with_many_headers_stays_under_jit_limit(
    spark, tmp_path, capsys
):
    rng = random.Random(3)
    columns = [
        *AVAILABILITY_CSV.splitlines()[0].split(","),
        *(f"extra_{n}" for n in range(40)),
    ]
    for file_index in range(5):
        header = ",".join(rng.sample(columns, len(columns)))
        write(
            tmp_path / f"{file_index}.csv",
            f"{header}\n{','.join([title()] * len(columns))}",
        )
    manifest = build_export_manifest(spark, AVAILABILITY, "edge", str(tmp_path))
    feed_df = read_exports(AVAILABILITY, manifest)
    for result in (
        AVAILABILITY_FACTS.facts(feed_df),
        AVAILABILITY_FACTS.judge_rows(feed_df),
    ):
        result.collect()
        result.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert method_sizes and max(map(int, method_sizes)) < JIT_LIMIT_BYTES
