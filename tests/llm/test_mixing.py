from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from streamhealth.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from streamhealth.llm.mixing import (
    MAX_SHARDS_PER_SOURCE,
    MixConfig,
    mix_documents,
    plan_mix,
    cycle_weights,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words

RECIPE = MixConfig(cycle_weights(5, 2, 1), volume=1.5, max_repeats=2)
SOURCES = ["hot"] * 4 + ["B", "é", "a", None]
ROWS = [(i, generate_text(i, 5 + i % 90), "en", SOURCES[i % 8]) for i in range(1200)]


def reference_apportion(seats, parties):
    allocation = [0] * len(parties)
    for _ in range(seats):
        quotients = [
            (w / (2 * allocation[i] + 1), -i)
            for i, (w, cap) in enumerate(parties)
            if w and allocation[i] < cap
        ]
        if quotients:
            allocation[-max(quotients)[1]] += 1
    return allocation


def reference_targets(sizes, weights):
    capped = set()
    while True:
        remaining = 1.5 * sum(sizes) - sum(2 * sizes[i] for i in capped)
        rate = remaining / sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        over_cap = {
            i for i, weight in enumerate(weights) if rate * weight > 2 * sizes[i]
        }
        if over_cap <= capped:
            return [
                min(2 * size, rate * weight) for size, weight in zip(sizes, weights)
            ]
        capped |= over_cap


@example(2, [(9, 2), (3, 1)])
@given(
    st.integers(0, 80),
    st.lists(st.tuples(st.integers(0, 9), st.integers(0, 30)), min_size=1),
)
def test_sainte_lague_matches_sequential_allocation(seats, parties):
    assert allocate_sainte_lague(
        seats, *np.array(parties).T
    ).tolist() == reference_apportion(seats, parties)


def test_excess_over_cap_is_redistributed():
    shares = allocate_capped_shares(
        100, np.array([5, 2, 1, 0]), np.array([10, 50, 500, 500])
    )
    assert shares.tolist() == [10, 50, 40, 0]


def test_sources_reach_their_targets(spark):
    planned = plan_mix(documents(spark, ROWS), RECIPE).collect()
    sorted_sources = ["B", "a", "hot", "é", None]
    sizes = np.array(
        [
            sum(len(split_words(row[1])) for row in ROWS if row[3] == s)
            for s in sorted_sources
        ]
    )
    targets = reference_targets(sizes, [5, 2, 1, 5, 2])
    for source, size, target in zip(sorted_sources, sizes, targets, strict=True):
        source_rows = [row for row in planned if row.source == source]
        assert [*{(row.source_size, row.target) for row in source_rows}] == [
            (size, pytest.approx(target))
        ]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, rel=0.002)
    assert all(0 <= row.taken <= 2 * row["size"] for row in planned)


def test_plan_matches_brute_force_with_partial_block_for_tiny_source(spark):
    docs = documents(spark, [*ROWS, (-1, "just three words", "en", "tiny")])
    block_words = 16
    sort_key = F.xxhash64(F.lit(0), "doc_id", "text")
    rows = sorted(
        docs.select(
            sort_key, F.xxhash64(sort_key), "doc_id", "text", "source"
        ).collect()
    )
    shard_ids_df = spark.range(6 * 4).select(
        F.expr(f"id div 4 * {MAX_SHARDS_PER_SOURCE} + id % 4 AS n")
    )
    shard_hashes = [
        shard_hash
        for (shard_hash,) in shard_ids_df.select(F.xxhash64(F.lit(0), "n")).collect()
    ]

    source_shards = []
    for source in ["B", "a", "hot", "tiny", "é", None]:
        source_rows = [row for row in rows if row.source == source]
        source_shards.append([[] for _ in range(max(len(source_rows) // 128, 1))])
        for _, doc_hash, doc_id, text, _ in source_rows:
            source_shards[-1][doc_hash % len(source_shards[-1])] += [doc_id] * len(
                split_words(text)
            )
    sizes = [sum(map(len, shards)) for shards in source_shards]
    weights = [5, 2, 1] * 2
    caps = [-(-2 * size // block_words) for size in sizes]
    source_blocks = reference_apportion(
        round(1.5 * sum(sizes) / block_words), list(zip(weights, caps))
    )
    sampled_words, uses_full_blocks = Counter(), []
    for i, target in enumerate(reference_targets(sizes, weights)):
        uses_full_blocks.append(
            abs(source_blocks[i] * block_words - target) <= 0.001 * target
        )
        quota = (
            source_blocks[i] * block_words if uses_full_blocks[-1] else round(target)
        )
        shard_blocks = reference_apportion(
            quota // block_words,
            [(len(s), 2 * len(s) // block_words) for s in source_shards[i]],
        )
        remaining = quota - sum(shard_blocks) * block_words
        for shard, word_doc_ids in enumerate(source_shards[i]):
            extra = min(
                remaining, 2 * len(word_doc_ids) - shard_blocks[shard] * block_words
            )
            start = (
                shard_hashes[4 * i + shard]
                % -(-len(word_doc_ids) // block_words)
                * block_words
            )
            sampled_words.update(
                (word_doc_ids * 3)[
                    start : start + shard_blocks[shard] * block_words + extra
                ]
            )
            remaining -= extra

    planned = plan_mix(docs, replace(RECIPE, block_words=block_words)).collect()
    assert Counter({row.doc_id: row.taken for row in planned}) == sampled_words
    assert (
        sampled_words[-1] == 6
        and not uses_full_blocks[3]
        and sum(uses_full_blocks) >= 4
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    def sample_word_counts(partitions, seed):
        config = MixConfig({"hot": 1, "a": 1}, volume=0.1, seed=seed)
        planned = plan_mix(documents(spark, ROWS, partitions), config)
        return dict(planned.select("doc_id", "taken").collect())

    baseline = sample_word_counts(1, seed=0)
    assert baseline == sample_word_counts(7, seed=0) != sample_word_counts(1, seed=1)
    assert {
        ROWS[doc_id][3] for doc_id, word_count in baseline.items() if word_count
    } == {"hot", "a"}


def test_edge_case_rows_are_planned_and_mixed_without_truncation(spark):
    docs = documents(spark, edge_case_rows())
    planned = plan_mix(docs, RECIPE).collect()
    assert Counter((row.text, row["size"]) for row in planned) == Counter(
        (row[1], len(split_words(row[1]))) for row in edge_case_rows()
    )
    assert all(0 <= row.taken <= 2 * row["size"] for row in planned)
    mixed = mix_documents(docs, RECIPE)
    assert mixed.columns == docs.columns
    expected = Counter(row.text for row in planned for _ in range(row.copies))
    assert Counter(row.text for row in mixed.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_input_and_null_text(spark, rows):
    assert [
        row.taken for row in plan_mix(documents(spark, rows), RECIPE).collect()
    ] == [0] * len(rows)
