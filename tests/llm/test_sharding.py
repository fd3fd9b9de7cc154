from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from streamhealth.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_text,
    documents_from_texts,
)


def group_by_shard(assigned_df):
    shards = defaultdict(list)
    for row in assigned_df.orderBy("shard", "slot").collect():
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in rows] == list(range(len(rows))) for rows in shards.values()
    )
    return shards


def test_shards_are_balanced_with_a_hot_key(spark):
    texts = [generate_text(i // 2, 5 + i // 2 % 40) for i in range(3000)] + [
        generate_text("hot", 25)
    ] * 1500
    shards = group_by_shard(assign_shards(documents_from_texts(spark, texts), 6))
    sizes = [sum(row["size"] for row in rows) for rows in shards.values()]
    assert len(sizes) == 6 and max(sizes) - min(sizes) < 0.02 * sum(sizes) / 6
    shards_per_text = Counter(
        text for rows in shards.values() for text in {row.text for row in rows}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == [texts[-1]]


@pytest.mark.usefixtures("lose_executors_after_each_write")
def test_range_partitioning_matches_global_sort(spark):
    docs_df = documents_from_texts(
        spark,
        [generate_text(i // 2, 5 + i // 2 % 40) for i in range(600)] + ["hot"] * 300,
    )
    text_hash = F.xxhash64(F.lit(0), "text")
    row_hash = F.xxhash64(F.lit(0), "doc_id", "text")
    rows = docs_df.select(
        text_hash, row_hash, "doc_id", F.octet_length("text") + 8
    ).collect()
    rows.sort(key=lambda row: (row[0] % 2**64, row[1] % 2**22, row[1]))
    assigned = [
        row
        for shard_rows in group_by_shard(assign_shards(docs_df, 9)).values()
        for row in shard_rows
    ]
    assert [row.doc_id for row in assigned] == [row.doc_id for row in rows]

    shard_bytes = sum(row[3] for row in rows) / 9
    offset = 0
    shard_ids = (row.shard for row in assigned)
    for _, (*group_rows,) in groupby(rows, lambda row: row[0]):
        group_start = offset
        group_bytes = sum(row[3] for row in group_rows)
        for *_, size in group_rows:
            # An oversized group is assigned in chunks, split at the sampled range boundaries.
            tolerance = shard_bytes / 32 if group_bytes > shard_bytes / 16 else 0
            midpoint = offset + size / 2 if tolerance else group_start + group_bytes / 2
            min_shard, max_shard = (
                (midpoint + delta) // shard_bytes for delta in (-tolerance, tolerance)
            )
            assert min_shard <= next(shard_ids) <= max_shard
            offset += size


def test_assignment_is_deterministic_across_partition_counts(spark):
    rows = [(i, generate_text(i % 150, 20), "en", "a") for i in range(400)]
    first_run, second_run = (
        sorted(
            assign_shards(documents(spark, rows, n), 5)
            .select("doc_id", "shard", "slot")
            .collect()
        )
        for n in (1, 9)
    )
    assert first_run == second_run


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    assigned_df = assign_shards(documents(spark, edge_case_rows()), 4)
    write_shards(assigned_df, str(tmp_path / "shards"))
    rows = [
        row
        for shard_rows in group_by_shard(
            spark.read.parquet(str(tmp_path / "shards"))
        ).values()
        for row in shard_rows
    ]
    assert Counter(
        (row.doc_id, row.text, row["size"], row.key) for row in rows
    ) == Counter(
        (doc_id, text, len((text or "").encode()) + 8, "mine")
        for doc_id, text, *_ in edge_case_rows()
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
