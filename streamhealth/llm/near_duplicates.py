"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Sketch all texts in one pass and deduplicate identical shingle sets.
2. Bucket the sketches by LSH band and compare each with its bucket's most central member. This
   connects a cluster of any size with a linear number of comparisons.
3. A bucket that still spans several components may contain missed links between its other members.
   Find these exactly, among those members only, by prefix filtering on each set's rarest shingles.
   Texts that only share a passage have their unique words as their rarest, so they are never
   paired. When even the rarest shingles are common, as in templated pages, members probe in batches
   of increasing size. Each batch merges components, and later batches skip pairs within them.

Every candidate pair is first filtered by its sketch estimate and then verified on the full sets.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.llm.hashing import (
    WHITESPACE_SEPARATORS,
    GOLDEN_GAMMA,
    RaggedArray,
    mix64,
    map_texts,
    build_shingle_sets,
    hash_words,
)
from streamhealth.llm.hyperminhash import (
    NUM_BUCKETS,
    compute_band_keys,
    estimate_jaccard,
    compute_sketches,
)
from streamhealth.llm.rows import (
    NarrowTableStore,
    filter_by_keys,
    restore_columns,
    stash_columns,
)
from streamhealth.operators.graph import connected_components
from streamhealth.scratch import materialize, materialize_with_count

# First-batch budget of set-component pairs: per set, and minimum total. It grows 4x per batch.
INITIAL_PAIR_BUDGET_PER_SET = 1024
MIN_PAIR_BUDGET = 2_000_000
# Sets that share a shingle are joined in tiles of roughly TILE_SETS x TILE_SETS.
TILE_SETS = 64

_PARITY_WORDS = 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts are linked if the Jaccard similarity of their shingles is at least ``threshold``.

    A pair exactly at the threshold shares no band with a probability of about
    ``(1 - threshold ** band_rows) ** bands``, five in a million by default. Its estimate may be up
    to ``estimate_slack`` standard errors below the threshold.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    estimate_slack: float = 5.0

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 < self.bands * self.band_rows <= NUM_BUCKETS:
            raise ValueError(f"the bands must fit into {NUM_BUCKETS} registers")

    def reached(self, intersection: Column, union: Column) -> Column:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic."""
        numerator, denominator = self._ratio()
        return intersection.cast("long") * denominator >= union.cast("long") * numerator

    def allows(self, difference_size: Column, total_size: Column) -> Column:
        """Check whether two sets can meet the threshold given their symmetric difference size."""
        numerator, denominator = self._ratio()
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def sets_of(self, texts: list[bytes]) -> RaggedArray:
        return build_shingle_sets(
            hash_words(texts, WHITESPACE_SEPARATORS)[0], self.shingle_words
        )

    def _ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest doc_id in the connected component, and that document is kept.
    Words are split on whitespace, with A-Z lowercased. A text shorter than a shingle is one shingle.

    A null or empty text has no shingles and matches nothing. Long texts are never truncated.
    Duplicate rows get the same result. A null doc_id sorts last, so it is the component ID only if
    the component has no other. Other columns are ignored, and empty input gives empty output.
    """
    component_id = F.col("keeper.doc_id")
    rows, _ = _assign_groups(docs, config)
    return rows.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    Rows with the same doc_id and text count as one document and are deduplicated to a single row.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("keeper.doc_id")) & (
        F.col("text_hash") == F.col("keeper.text_hash")
    )
    rows, store = _assign_groups(docs, config)
    counts = rows.groupBy(
        "doc_id", "text_hash", is_representative.alias("stays")
    ).count()
    duplicate_keys = materialize(
        store.gathered(counts.filter(~F.col("stays") | (F.col("count") > 1)))
    )
    key_columns = {"doc_id": F.col("doc_id"), "text_hash": F.xxhash64("text")}
    unique_docs = filter_by_keys(docs, duplicate_keys, "left_anti", **key_columns)
    repeated_keys = duplicate_keys.filter("stays")
    if repeated_keys.isEmpty():
        return unique_docs
    repeated_docs = stash_columns(
        filter_by_keys(docs, repeated_keys, "left_semi", **key_columns), **key_columns
    )
    return unique_docs.union(
        restore_columns(repeated_docs.dropDuplicates(list(key_columns)), docs.columns)
    )


def _assign_groups(
    docs: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, NarrowTableStore]:
    """Assign each row its group's representative as ``keeper``.

    Returns the rows, including doc_id, text_hash and n_shingles, and a store sized for them.
    """
    docs = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    sketches = materialize(_build_sketches(docs, config))
    # Intermediate tables have one row per band or per shingle for a subset of the texts.
    estimated_rows = F.sum(F.greatest("n_shingles", F.lit(config.bands)))
    store = NarrowTableStore(sketches.agg(estimated_rows).first()[0] or 0)
    non_empty = sketches.filter(F.col("n_shingles") > 0)
    digest_columns = ["set_high", "set_low"]
    first_per_set = non_empty.groupBy(*digest_columns).agg(
        F.min("node").alias("first"),
        F.min_by("doc_id", "node").alias("first_id"),
        F.count("*").alias("rows"),
    )
    exact_duplicates = store.for_join(
        non_empty.join(
            store.for_join(first_per_set.filter(F.col("rows") > 1)), digest_columns
        )
        .filter(F.col("node") != F.col("first"))
        .select(
            "node",
            "first",
            F.col("doc_id").eqNullSafe(F.col("first_id")).alias("same_id"),
        )
    )
    has_duplicate_ids = not exact_duplicates.filter("same_id").isEmpty()
    labels = _find_components(
        docs,
        non_empty.join(exact_duplicates, "node", "left_anti"),
        config,
        store,
        has_duplicate_ids,
    )

    rows = sketches.select("node", "doc_id", "text_hash", "n_shingles").join(
        exact_duplicates, "node", "left"
    )
    rows = _with_component_label(
        rows.withColumn("node", F.coalesce("first", "node")), labels
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash")
    groups = rows.groupBy("label").agg(
        F.min(sort_key).alias("keeper"), F.count("*").alias("rows")
    )
    rows = rows.join(store.for_join(groups.filter(F.col("rows") > 1)), "label", "left")
    return rows.withColumn("keeper", F.coalesce("keeper", sort_key)), store


def _build_sketches(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each row's unique ``node`` ID, 128-bit set digest, sketch registers and band keys."""

    def compute_columns(texts: list[bytes]) -> list:
        shingle_sets = config.sets_of(texts)
        registers = compute_sketches(shingle_sets)
        band_keys = compute_band_keys(registers, config.bands, config.band_rows)
        return [
            shingle_sets.counts,
            shingle_sets.sums(shingle_sets.values).view(np.int64),
            shingle_sets.sums(mix64(shingle_sets.values + GOLDEN_GAMMA)).view(np.int64),
            [row.tobytes() for row in registers],
            RaggedArray(
                band_keys.ravel(), np.arange(len(texts) + 1) * config.bands
            ).to_arrow(),
        ]

    schema = "n_shingles long, set_high long, set_low long, registers binary, buckets array<long>"
    return map_texts(docs, compute_columns, schema).withColumn(
        "node", F.monotonically_increasing_id()
    )


def _find_components(
    docs: DataFrame,
    sketches: DataFrame,
    config: SimilarityConfig,
    store: NarrowTableStore,
    has_duplicate_ids: bool,
) -> DataFrame:
    """Return the connected component (``group``) of each ``node``. Isolated nodes may be omitted."""
    size = F.col("n_shingles")
    # Skip sets so small that one extra shingle fails the threshold: they only match identical sets.
    banded = sketches.filter(config.reached(size, size + 1))
    banded = banded.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = store.for_join(
        banded.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    members = materialize(banded.join(shared_buckets, "bucket"))
    centrality = store.for_join(
        members.groupBy("node").agg(F.sum("count").alias("centrality"))
    )
    candidate_nodes = sketches.join(centrality, "node").select(
        "node", "doc_id", "text_hash"
    )
    candidates = _with_shingle_sets(
        docs, store.for_join(candidate_nodes), config, has_duplicate_ids
    )

    hubs = members.join(centrality, "node").groupBy("bucket")
    hubs = store.for_join(
        hubs.agg(F.max(F.struct("centrality", "node"))["node"].alias("b"))
    )
    hub_pairs = members.join(hubs, "bucket").select(F.col("node").alias("a"), "b")
    labels = store.for_join(
        connected_components(_confirmed(hub_pairs, candidates, config, store))
    )

    large_bucket_members = _with_component_label(
        members.filter(F.col("count") > 2), labels
    )
    mixed_buckets = large_bucket_members.groupBy("bucket").agg(
        (F.min("label") != F.max("label")).alias("mixed")
    )
    mixed_buckets, mixed_count = store.counted(mixed_buckets.filter("mixed"))
    if not mixed_count:
        return labels
    unresolved = (
        large_bucket_members.join(mixed_buckets, "bucket")
        .select("node", "label")
        .distinct()
    )
    unresolved, unresolved_count = store.counted(unresolved)
    prefixes = _build_prefix_index(candidates, unresolved, config, store)
    budget = max(INITIAL_PAIR_BUDGET_PER_SET * unresolved_count, MIN_PAIR_BUDGET)
    progress = 0.0
    while True:
        pairs, progress = _next_candidate_batch(
            prefixes, progress, budget, config, store
        )
        edges, edge_count = materialize_with_count(
            _confirmed(pairs, candidates, config, store)
        )
        if edge_count:
            labels = _merge_components(labels, edges, candidates.select("node"), store)
        if progress >= 1:
            return labels
        prefixes = materialize(store.gathered(_with_component_label(prefixes, labels)))
        budget *= 4


def _merge_components(
    labels: DataFrame, edges: DataFrame, nodes: DataFrame, store: NarrowTableStore
) -> DataFrame:
    """Merge the components connected by ``edges`` and return the updated node labels."""
    for endpoint in ("a", "b"):
        labelled = _with_component_label(
            edges.withColumnRenamed(endpoint, "node"), labels
        )
        edges = labelled.drop("node").withColumnRenamed("label", endpoint)
    merged = store.for_join(connected_components(edges))
    rows = _with_component_label(nodes, labels).toDF("member", "node")
    return store.for_join(
        _with_component_label(rows, merged)
        .select("member", "label")
        .toDF("node", "group")
    )


def _with_component_label(rows: DataFrame, labels: DataFrame) -> DataFrame:
    labelled = rows.join(labels, "node", "left")
    return labelled.withColumn("label", F.coalesce("group", "node")).drop("group")


def _with_shingle_sets(
    docs: DataFrame, nodes: DataFrame, config: SimilarityConfig, has_duplicate_ids: bool
) -> DataFrame:
    """Re-read the texts to compute each node's registers and full set of ``shingles``.

    Nodes are joined to texts on doc_id and text hash. A node can match several rows only if
    ``has_duplicate_ids`` is true, so the shuffle to deduplicate the texts is skipped otherwise.
    """
    node_keys = nodes.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    join_condition = F.col("doc_id").eqNullSafe(F.col("id")) & (
        F.col("text_hash") == F.col("hash")
    )
    texts_df = docs.join(node_keys, join_condition).select("node", "text")
    if has_duplicate_ids:
        texts_df = texts_df.dropDuplicates(["node"])

    def compute_columns(texts: list[bytes]) -> list:
        shingle_sets = config.sets_of(texts)
        registers = [row.tobytes() for row in compute_sketches(shingle_sets)]
        return [
            shingle_sets.counts,
            registers,
            _build_parity_bitmaps(shingle_sets).to_arrow(),
            shingle_sets.to_arrow(),
        ]

    schema = "size long, registers binary, parity array<long>, shingles array<long>"
    return materialize(map_texts(texts_df, compute_columns, schema))


def _build_parity_bitmaps(shingle_sets: RaggedArray) -> RaggedArray:
    """Build one bitmap per set, in which each shingle toggles a bit.

    The Hamming distance between two bitmaps is a lower bound on the sets' symmetric difference.
    """
    bit_count = 64 * _PARITY_WORDS
    set_count = len(shingle_sets.counts)
    bit_indices = shingle_sets.owners * bit_count + (
        shingle_sets.values % bit_count
    ).view(np.int64)
    parity = np.bincount(bit_indices, minlength=set_count * bit_count) & 1
    return RaggedArray(
        np.packbits(parity).view(np.uint64), np.arange(set_count + 1) * _PARITY_WORDS
    )


def _confirmed(
    pairs: DataFrame,
    candidates: DataFrame,
    config: SimilarityConfig,
    store: NarrowTableStore,
) -> DataFrame:
    """Return the ``(a, b)`` pairs that pass both the estimated and the exact Jaccard check."""

    def join_both_sides(pair_ids: DataFrame, *columns: str) -> DataFrame:
        pair_ids = store.for_join(pair_ids)
        a, b = (
            candidates.select("node", *columns).toDF(
                side, *(f"{side}_{name}" for name in columns)
            )
            for side in "ab"
        )
        return a.join(pair_ids, "a").join(b.join(pair_ids, "b", "left_semi"), "b")

    threshold = config.threshold
    slack = config.estimate_slack

    def filter_by_estimate(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = [
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint16).reshape(
                    -1, NUM_BUCKETS
                )
                for name in ("a_registers", "b_registers")
            ]
            sizes = [batch[name].to_numpy() for name in ("a_size", "b_size")]
            estimate, filled_registers = estimate_jaccard(*registers, *sizes)
            standard_error = np.sqrt(threshold * (1 - threshold) / filled_registers)
            # The 0.01 margin stops the estimator's correction from rejecting a perfect match.
            yield batch.select(["a", "b"]).filter(
                estimate >= threshold - slack * standard_error - 0.01
            )

    pairs = pairs.filter(F.col("a") != F.col("b")).distinct()
    likely_pairs = join_both_sides(pairs, "size", "registers").mapInArrow(
        filter_by_estimate, "a long, b long"
    )
    intersection_size = F.size(F.array_intersect("a_shingles", "b_shingles"))
    overlaps = join_both_sides(likely_pairs, "size", "shingles").select(
        "a",
        "b",
        "a_size",
        "b_size",
        F.explode(F.array(intersection_size)).alias("shared"),
    )
    union_size = F.col("a_size") + F.col("b_size") - F.col("shared")
    edges = overlaps.filter(config.reached(F.col("shared"), union_size)).select(
        "a", "b"
    )
    return store.gathered(edges)


def _build_prefix_index(
    candidates: DataFrame,
    nodes: DataFrame,
    config: SimilarityConfig,
    store: NarrowTableStore,
) -> DataFrame:
    """Index each node's rarest shared shingles. Shingles found in the same sets share one ``key``.

    With every set sorted by ascending shingle frequency, the overlap of two sets is at most either
    one's suffix length (``rest``) from their first common shingle (Xiao, Wang, Lin and Yu, 2008).
    The smaller set of a pair probes the index and needs fewer keys to do so. Only those probe keys
    have a ``turn``, a per-node pseudorandom number in [0, 1) that determines the node's batch.
    """
    size, suffix_length = F.col("size"), F.col("rest")
    shingles = candidates.join(nodes, "node").select(
        "node", "label", "size", F.explode("shingles").alias("shingle")
    )
    shingle_aggs = F.count("*").alias("count"), F.bit_xor(F.xxhash64("node")).alias(
        "key"
    )
    shared_shingles = store.for_join(
        shingles.groupBy("shingle").agg(*shingle_aggs).filter(F.col("count") > 1)
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "key")
    probe_order = F.shiftright(F.xxhash64("node"), 32) / 2**32 + 0.5
    prefixes = (
        shingles.join(shared_shingles, "shingle")
        .groupBy("node", "label", "size", "count", "key")
        .agg(F.count("*").alias("rest"))
        .withColumn("rest", F.sum(suffix_length).over(frequency_window))
        .filter(config.reached(suffix_length, size))
        .withColumn(
            "turn", F.when(_can_reach_threshold(config, "rest", "size"), probe_order)
        )
        .join(candidates.select("node", "parity"), "node")
    )
    return materialize(store.gathered(prefixes.drop("count")))


def _next_candidate_batch(
    prefixes: DataFrame,
    batch_start: float,
    budget: int,
    config: SimilarityConfig,
    store: NarrowTableStore,
) -> tuple[DataFrame, float]:
    """Return the candidate pairs for the batch at ``turn`` ``batch_start``, and the next start.

    Each probing set is paired with every set in another component that could meet the threshold.
    It is joined to whole components first, so pairs within a component are never generated. Both
    joins are salted by tile, which spreads a skewed key over many tasks.
    """

    def assign_tile(node_col: str, count_col: str) -> Column:
        return F.pmod(F.hash(node_col), F.ceil(F.col(count_col) / TILE_SETS))

    def explode_tiles(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count_col) / TILE_SETS) - 1))

    pending_probes = F.count_if(F.col("turn") >= batch_start).alias("searchers")
    key_stats = prefixes.groupBy("key").agg(
        pending_probes, (F.count_distinct("label") - 1).alias("rivals")
    )
    pair_count = F.col("searchers") * F.col("rivals").cast("double")
    key_stats = store.for_join(key_stats.filter(pair_count > 0))
    batch_fraction = budget / max(
        key_stats.agg(F.sum(pair_count)).first()[0] or 0, budget
    )
    batch_end = 1 - (1 - batch_start) * (1 - batch_fraction)
    rows = prefixes.join(key_stats, "key").withColumn(
        "searchers", F.ceil(F.col("searchers") * batch_fraction)
    )

    index_entries = rows.select(
        *("key", "searchers", F.col("label").alias("other"), F.col("node").alias("b")),
        *(F.col(name).alias(f"b_{name}") for name in ("rest", "size", "parity")),
    )
    components = index_entries.groupBy("key", "searchers", "other").agg(
        F.count("*").alias("members"),
        F.max("b_rest").alias("most_rest"),
        F.min("b_size").alias("least_size"),
    )
    salted_components = store.for_join(
        components.withColumn("lane", explode_tiles("searchers")).drop("searchers")
    )
    index_entries = index_entries.join(
        salted_components.filter(F.col("lane") == 0), ["key", "other"]
    ).select(
        "key",
        "other",
        assign_tile("b", "members").alias("tile"),
        "b",
        "b_rest",
        "b_size",
        "b_parity",
    )
    # Set the partition count explicitly, or AQE would coalesce these small but expensive partitions.
    num_partitions = int(prefixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hamming_distance = sum(
        F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("b_parity")[i]))
        for i in range(_PARITY_WORDS)
    )
    pairs = (
        rows.filter((F.col("turn") >= batch_start) & (F.col("turn") < batch_end))
        .withColumn("lane", assign_tile("node", "searchers"))
        .repartition(num_partitions, "key", "lane")
        .join(salted_components, ["key", "lane"])
        .filter(F.col("label") != F.col("other"))
        .filter(_can_reach_threshold(config, "most_rest", "least_size"))
        .withColumn("tile", explode_tiles("members"))
        .join(index_entries, ["key", "other", "tile"])
        .filter(
            F.array("size", F.xxhash64("node")) <= F.array("b_size", F.xxhash64("b"))
        )
        .filter(_can_reach_threshold(config, "b_rest", "b_size"))
        .filter(config.allows(hamming_distance, F.col("size") + F.col("b_size")))
    )
    return pairs.select(F.col("node").alias("a"), "b"), batch_end


def _can_reach_threshold(
    config: SimilarityConfig, other_suffix_col: str, other_size_col: str
) -> Column:
    max_overlap = F.least("rest", other_suffix_col)
    return config.reached(
        max_overlap, F.col("size") + F.greatest("size", other_size_col) - max_overlap
    )
