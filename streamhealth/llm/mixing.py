"""Mix sources to target weights by allocating fixed-size word blocks with the Sainte-Lague method.

Blocks are allocated to sources first, then to each source's shards. A shard's documents, in seeded
order, form a circular sequence of words (a ring), and the shard fills its quota with consecutive
blocks from a seeded offset. Work is partitioned by shard regardless of source size, and at most two
documents per shard are split.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import join_null_safe, create_metadata_df
from streamhealth.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from streamhealth.llm.columns import word_count
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.scratch import repartition_for_write, materialize

MAX_SOURCES = 100_000
MAX_SHARDS_PER_SOURCE = 1 << 16
MIN_DOCUMENTS_PER_SHARD = 128

Weights = Mapping[str | None, float] | Callable[[Sequence[str | None]], Sequence[float]]


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    ``weights`` maps sources to weights, or computes them from the sorted list of sources. The mix
    contains ``volume`` times the corpus word count, and no word appears more than ``max_repeats``
    times. Each block has ``block_words`` words. If whole blocks miss a source's target by a relative
    error above ``tolerance``, as happens for very small sources, its last block is a partial one.
    """

    weights: Weights
    volume: float = 1.0
    max_repeats: int = 1
    block_words: int = 2048
    seed: int = 0
    tolerance: float = 0.001

    def weights_of(self, sources: Sequence[str | None]) -> np.ndarray:
        if callable(self.weights):
            return np.array(self.weights(sources), float)
        return np.array([self.weights.get(source, 0) for source in sources], float)


def cycle_weights(*pattern: float) -> Weights:
    """Return a weight function that cycles through ``pattern`` in source order."""
    return lambda sources: [pattern[i % len(pattern)] for i in range(len(sources))]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Add columns describing how much of each document is sampled into the mix.

    ``size`` and ``source_size`` are word counts. ``target`` is the source's share of the volume,
    capped at ``max_repeats`` times its size, with the excess redistributed to the others by weight.
    ``taken`` counts the document's words in the selected blocks, including repeats, and ``copies``
    rounds that to whole documents. The same rows and seed give the same plan in any partitioning.

    Sources are sorted by code point. Null is a separate source and sorts last; a source with no
    weight contributes nothing. A null or empty text has no words and is never sampled. Duplicate
    rows split their sampled words evenly, rounded down. Input columns are preserved unless an output
    column has the same name. A text longer than a block spans several, and empty input gives an
    empty plan. Weights are set per source, so more than ``MAX_SOURCES`` sources raises ValueError.
    """
    sources = _collect_sources(docs)
    sources_df = create_metadata_df(
        docs.sparkSession,
        [
            (name, source_id, shard_count)
            for source_id, (name, shard_count) in enumerate(sources)
        ],
        "source string, number long, shards long",
    )
    rows = stash_columns(
        docs,
        source=F.col("source").cast("string"),
        size=word_count("text"),
        order=F.xxhash64(F.lit(config.seed), "doc_id", "text"),
    )
    shard_index = F.pmod(F.xxhash64("order"), F.col("shards"))
    rows = join_null_safe(rows, F.broadcast(sources_df), ["source"]).withColumn(
        "shard", F.col("number") * MAX_SHARDS_PER_SOURCE + shard_index
    )
    shard_sizes = rows.groupBy("number", "shard").agg(F.sum("size").alias("ring"))
    shard_sizes = materialize(
        repartition_for_write(
            shard_sizes, sum(shard_count for _, shard_count in sources)
        )
    )
    quotas = _compute_shard_quotas(shard_sizes, [name for name, _ in sources], config)

    shard_window = Window.partitionBy("shard").orderBy("order")
    duplicates_window = shard_window.rangeBetween(Window.currentRow, Window.currentRow)
    rows = rows.join(quotas, "shard").withColumns(
        {
            "end": F.sum("size").over(shard_window),
            "length": F.sum("size").over(duplicates_window),
        }
    )
    selected_words = _count_words_before(
        F.col("first") + F.col("quota")
    ) - _count_words_before(F.col("first"))
    words_per_row = F.when(
        F.col("size") > 0,
        _integer_divide(selected_words, _integer_divide("length", "size")),
    ).otherwise(0)
    return restore_columns(
        rows,
        docs.columns,
        size=F.col("size"),
        source_size=F.col("source_size"),
        target=F.col("target"),
        taken=words_per_row,
        copies=F.coalesce(F.round(F.try_divide(words_per_row, "size")), F.lit(0)).cast(
            "int"
        ),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row unchanged, repeated by the ``copies`` count from ``plan_mix``."""
    required_columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    plan = plan_mix(stash_columns(docs, **required_columns), config)
    repeated = plan.select("*", F.explode(F.array_repeat(F.lit(0), "copies")))
    return restore_columns(repeated, docs.columns)


def _collect_sources(docs: DataFrame) -> list[tuple[str | None, int]]:
    """Return ``(source, shard_count)`` pairs sorted by source, with null last."""
    counts = (
        docs.groupBy(F.col("source").cast("string"))
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise ValueError(
            f"more than {MAX_SOURCES} sources; group them into domains first"
        )
    counts.sort(key=lambda row: (row[0] is None, row[0]))
    return [
        (name, min(max(count // MIN_DOCUMENTS_PER_SHARD, 1), MAX_SHARDS_PER_SOURCE))
        for name, count in counts
    ]


def _compute_shard_quotas(
    shard_sizes: DataFrame, sources: Sequence[str | None], config: MixConfig
) -> DataFrame:
    """Compute each shard's word quota and the ring offset where its selected blocks start."""
    source_sizes = np.zeros(len(sources), np.int64)
    for source_id, size in shard_sizes.groupBy("number").sum("ring").collect():
        source_sizes[source_id] = size
    weights = config.weights_of(sources)
    max_repeats = config.max_repeats
    if not (weights >= 0).all():
        raise ValueError("weights must be numbers from zero up")
    targets = allocate_capped_shares(
        config.volume * source_sizes.sum(), weights, max_repeats * source_sizes
    )
    block_words = config.block_words
    source_blocks = allocate_sainte_lague(
        round(targets.sum() / block_words),
        weights,
        -(-max_repeats * source_sizes // block_words),
    )
    source_quotas = source_blocks * block_words
    exceeds_tolerance = np.abs(source_quotas - targets) > config.tolerance * targets
    source_quotas[exceeds_tolerance] = np.rint(targets[exceeds_tolerance])

    def allocate_to_shards(shards: pa.Table) -> pa.Table:
        shards = shards.sort_by("shard")
        source_id = shards["number"][0].as_py()
        ring_sizes = shards["ring"].to_numpy()
        caps = max_repeats * ring_sizes
        quotas = (
            allocate_sainte_lague(
                source_quotas[source_id] // block_words, ring_sizes, caps // block_words
            )
            * block_words
        )
        # If whole blocks cannot fill the source's quota, cover the shortfall with partial blocks.
        spare_capacity = caps - quotas
        shortfall = source_quotas[source_id] - quotas.sum()
        quotas += np.clip(
            shortfall - (np.cumsum(spare_capacity) - spare_capacity), 0, spare_capacity
        )
        return pa.table(
            {
                "shard": shards["shard"],
                "ring": ring_sizes,
                "quota": quotas,
                "source_size": np.full(len(ring_sizes), source_sizes[source_id]),
                "target": np.full(len(ring_sizes), targets[source_id]),
            }
        )

    quotas = shard_sizes.groupBy("number").applyInArrow(
        allocate_to_shards,
        "shard long, ring long, quota long, source_size long, target double",
    )
    ring_blocks = F.greatest(F.ceil(F.col("ring") / block_words), F.lit(1))
    start_offset = (
        F.pmod(F.xxhash64(F.lit(config.seed), "shard"), ring_blocks) * block_words
    )
    return materialize(quotas.withColumn("first", start_offset))


def _count_words_before(position: Column) -> Column:
    """Count the document's words in ``[0, position)``, wrapping around the shard's ring."""
    offset_in_doc = position % F.col("ring") - (F.col("end") - F.col("length"))
    partial_words = F.least(F.greatest(offset_in_doc, F.lit(0)), F.col("length"))
    return _integer_divide(position, "ring") * F.col("length") + partial_words


def _integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    return F.call_function("div", dividend, divisor)
