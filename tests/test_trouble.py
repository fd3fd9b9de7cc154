import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.operators import co_failure, diagnosis, incidents
from streamhealth.operators.graph import connected_components
from streamhealth.queries import trouble
from tests import brute_force
from tests.compare import assert_rows
from tests.rows import at, feed, report, title

REFERENCE_IMPLEMENTATIONS = {
    trouble.incident_groups: brute_force.incidents,
    trouble.root_cause_search: brute_force.root_causes,
    trouble.host_stream_fault_factors: brute_force.fault_factors,
}


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize(
    "query", REFERENCE_IMPLEMENTATIONS, ids=lambda query: query.__name__
)
def test_query_matches_reference_implementation(spark, request, query, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows(
        query(spark, data_dir),
        REFERENCE_IMPLEMENTATIONS[query](brute_force.read_usable_rows(data_dir)),
    )


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, node) for node in range(1001, 1200)]
    edges_df = create_metadata_df(
        spark,
        [*chain_edges, *star_edges, (-1, -2), (-2, -1), (-5, -5)],
        "a long, b long",
    )
    labels = dict(connected_components(edges_df).select("node", "group").collect())
    assert sorted(Counter(labels.values()).values()) == [2, 200, 301]
    assert all(labels[a] == labels[b] for a, b in chain_edges + star_edges)


def test_star_graph_converges_in_one_iteration(spark):
    edges_df = spark.range(1, 5000).select(
        F.lit(0).cast("long").alias("a"), F.col("id").alias("b")
    )
    labels_df = connected_components(edges_df)
    # Labels are read from one materialized table per iteration, so one directory means one iteration.
    assert len({path.rsplit("/", 1)[0] for path in labels_df.inputFiles()}) == 1
    assert labels_df.groupBy("group").count().select("count").collect() == [(5000,)]


def test_incidents_span_hosts_and_streams_but_split_on_time_gaps(spark):
    failures = [
        (0, "a", 0),
        (15, "a", 1),
        (30, "b", 1),
        (30, "b", 2),
        (60, "b", 2),
        (0, "c", 3),
    ]
    rows = [
        report(minutes, 50, host=host, title=title(n)) for minutes, host, n in failures
    ]
    assert_rows(
        incidents.find_incidents(
            feed(spark, [*rows, report(45, 10, host="b", title=title(2))])
        ),
        [
            (at(0), "a", title(0), at(45), 4, 2, 3, 200),
            (at(60), "b", title(2), at(75), 1, 1, 1, 50),
            (at(0), "c", title(3), at(15), 1, 1, 1, 50),
        ],
    )


def test_healthy_feed_has_no_incidents_root_causes_or_co_failures(spark):
    healthy_df = feed(spark, [report()])
    assert incidents.find_incidents(healthy_df).isEmpty()
    assert diagnosis.find_root_causes(healthy_df).isEmpty()
    assert co_failure.find_co_failing_hosts(healthy_df).isEmpty()


def test_co_failing_pairs_are_complete_when_buckets_are_tiled(spark):
    rng = random.Random(2)
    failing_buckets = {
        f"h{n:02}": {0, 1, *rng.sample(range(2, 14), rng.randrange(4))}
        for n in range(40)
    }
    rows = [
        report(15 * bucket, 50, host=host)
        for host, buckets in failing_buckets.items()
        for bucket in buckets
    ]
    expected = [
        (
            "fac_0",
            a,
            b,
            len(shared),
            len(buckets_a),
            len(buckets_b),
            len(shared) / len(buckets_a | buckets_b),
        )
        for (a, buckets_a), (b, buckets_b) in combinations(failing_buckets.items(), 2)
        if len(shared := buckets_a & buckets_b) >= 3
    ]
    assert 0 < len(expected) < 40 * 39 / 2
    assert_rows(
        co_failure.find_co_failing_hosts(feed(spark, rows), tile_size=2), expected
    )


def test_pairs_from_skewed_failure_pattern_are_distributed_across_partitions(spark):
    rows = [
        report(minutes, 500, host=f"host_{n}")
        for n in range(3000)
        for minutes in (0, 15, 30)
    ]
    pairs_df = co_failure.find_co_failing_hosts(feed(spark, rows))
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )
