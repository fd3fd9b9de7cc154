"""An n-gram language model that stores its counts in log-frequency Bloom filters.

Training counts every n-gram in the corpus. Tasks pre-aggregate their n-grams, so a common word
produces one record per few megabytes of text, and the partial counts are shuffled to shards by hash
range. The number of shards scales with the corpus, and each shard is stored as one filter.

A model within the size limit is broadcast, so scoring takes one pass with no shuffle. A larger
model stays distributed, and lookup requests are shuffled to its shards. Both give the same scores.
Lookups run in a few passes, and each pass releases its shuffle files before the next one starts.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from streamhealth.frames import union_all
from streamhealth.llm.bloom_counts import LogScale, build_bloom_filter, lookup_levels
from streamhealth.llm.hashing import (
    WHITESPACE_SEPARATORS,
    GOLDEN_GAMMA,
    RaggedArray,
    find,
    mix64,
    counts_to_offsets,
    map_texts,
    hash_words,
    iter_text_slices,
)
from streamhealth.llm.routing import PACKED_RECORDS_SCHEMA, RecordPartitioner
from streamhealth.llm.rows import restore_columns
from streamhealth.llm.shared_arrays import SharedArrays
from streamhealth.scratch import materialize, shuffles_released

MAX_BROADCAST_BYTES = 256 << 20
SCORE_SCHEMA = "n_tokens long, n_known long, base_score double, score double"

_END_TOKEN = 0
_SHARD_ARRAY_COLUMNS = ("filter", "words", "counts")
_BLOCK_BYTES = 4 << 20
_NUM_SHUFFLE_PASSES = 3
_CANDIDATE_PRIOR_WEIGHTS = 2.0 ** np.arange(-2, 31)
_SHARD_SCHEMA = (
    "target long, filter binary, words binary, counts binary,"
    " tokens long, vocabulary long, level long, bytes long"
)
_COUNT_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])
# ``place`` is the key's index within its block, so the response does not need to repeat the key.
_REQUEST_DTYPE = np.dtype([("key", "u8"), ("block", "u4"), ("place", "u4")])
_RESPONSE_DTYPE = np.dtype(
    [("block", "u4"), ("place", "u4"), ("level", "u2"), ("count", "i8")]
)
# Maps sorted, distinct keys to their filter levels and, for unigrams, their exact counts.
_LookupFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]
# Maps a batch of texts to output columns with one value per text.
_ComputeFn = Callable[[list[bytes], _LookupFn], list[np.ndarray]]


@dataclass(frozen=True)
class LanguageModelConfig:
    """Training settings. ``prior_weight`` is the pseudo-count of the next lower-order estimate.

    By default it is fitted by leave-one-out cross-validation: the power of two that best predicts
    the distinct training texts, each from the counts of all the others, is selected.
    """

    order: int = 2
    prior_weight: float | None = None
    base: float = 1.25
    bits_per_insertion: int = 12
    text_bytes_per_shard: int = 8 << 20


@dataclass(frozen=True)
class ModelSummary:
    """Model metadata required for scoring, in addition to the counts."""

    settings: LanguageModelConfig
    shard_count: int
    tokens: int
    vocabulary: int
    highest_level: int
    size_bytes: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` holds a filter and exact unigram counts per ``target`` shard."""

    shards: DataFrame
    summary: ModelSummary
    # Caches the broadcast shards so that fitting and all scoring calls reuse one copy.
    _sent: list[SharedArrays] = field(default_factory=list, repr=False, compare=False)


def train_model(
    docs: DataFrame,
    settings: LanguageModelConfig = LanguageModelConfig(),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> LanguageModel:
    """Train a model by counting all n-grams in the ``text`` column.

    Each text is tokenized into words, with A-Z lowercased, followed by an end token. The end token
    also serves as the context of the first word. A null or empty text yields only the end token,
    and duplicate rows are each counted. With empty input, every token gets probability 1.
    """
    docs = docs.select("text")
    with shuffles_released(docs.sparkSession):
        text_bytes = (
            docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
        )
    shard_count = (
        text_bytes * max(settings.order - 1, 1) // settings.text_bytes_per_shard + 1
    )
    scale = LogScale.with_base(settings.base)
    partitioner = RecordPartitioner(
        _COUNT_DTYPE,
        shard_count,
        lambda records: _get_shard_ids(records["key"], shard_count),
        _sum_counts_by_key,
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in iter_text_slices(batch["text"], _BLOCK_BYTES):
                ngrams, _ = _build_ngram_keys(_tokenize_texts(texts), settings.order)
                key_counts = np.unique(np.concatenate(ngrams), return_counts=True)
                yield partitioner.parcels(_build_records(_COUNT_DTYPE, *key_counts))

    def build_shard(packed: pa.Table) -> pa.Table:
        records = partitioner.unpacked(packed)
        levels = scale.levels(records["count"])
        unigrams = records[records["key"] & 1 == 0]
        keys = _rescale_shard_keys(records["key"], shard_count)
        bloom_filter = build_bloom_filter(keys, levels, settings.bits_per_insertion)
        row = {
            "target": packed["target"][0].as_py(),
            "filter": bloom_filter.tobytes(),
            "words": unigrams["key"].tobytes(),
            "counts": unigrams["count"].tobytes(),
            "tokens": int(unigrams["count"].sum()),
            "vocabulary": len(unigrams),
            "level": int(levels.max()),
            "bytes": bloom_filter.nbytes + unigrams.nbytes,
        }
        return pa.Table.from_pylist([row])

    partial_counts = partitioner.delivered(
        docs.mapInArrow(count_ngrams, PACKED_RECORDS_SCHEMA)
    )
    with shuffles_released(docs.sparkSession):
        shards = materialize(
            partial_counts.groupBy("target").applyInArrow(build_shard, _SHARD_SCHEMA)
        )
    totals = shards.agg(
        F.sum("tokens"), F.sum("vocabulary"), F.max("level"), F.sum("bytes")
    )
    summary = ModelSummary(
        settings, shard_count, *(value or 0 for value in totals.first())
    )
    model = LanguageModel(shards.select("target", *_SHARD_ARRAY_COLUMNS), summary)
    if settings.prior_weight is None:
        fitted_settings = replace(
            settings, prior_weight=_fit_prior_weight(model, docs, max_broadcast_bytes)
        )
        model = replace(model, summary=replace(summary, settings=fitted_settings))
    return model


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    carry: Sequence[str] = ("doc_id",),
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row's ``carry`` columns and the log10 probability of its text as ``score``.

    The unigram probability is ``(c + 1) / (tokens + vocabulary + 1)``. Given a context, it is
    ``(c + prior_weight * lower_order) / (context_count + prior_weight)``, where ``lower_order`` is
    the probability given one less word of context. Counts are read by repeatedly probing the
    filter. ``base_score`` is a unigram baseline computed from exact counts. ``n_known`` is the
    number of the ``n_tokens`` that were seen in training.

    A null or empty text is scored as a single end token, and long texts are never truncated.
    Duplicate rows are preserved, and empty input gives empty output. A ``carry`` column with the
    same name as an output column is overwritten.
    """
    positional_df = docs.toDF(*map(str, range(len(docs.columns))))
    rows = positional_df.select(
        *(str(docs.columns.index(name)) for name in (*carry, "text"))
    )
    rows = rows.toDF(*(f"input_{i}" for i in range(len(carry))), "text")
    compute_fn = partial(_compute_scores, summary=model.summary)
    scored = _map_with_counts(
        rows, model, compute_fn, SCORE_SCHEMA, max_broadcast_bytes
    )
    return restore_columns(
        scored, carry, **{name: F.col(name) for name in scored.columns[len(carry) :]}
    )


def _map_with_counts(
    rows: DataFrame,
    model: LanguageModel,
    compute_fn: _ComputeFn,
    schema: str,
    max_broadcast_bytes: int,
) -> DataFrame:
    """Replace ``text`` with the columns ``compute_fn`` derives from it and the model's counts."""
    can_broadcast = model.summary.size_bytes <= max_broadcast_bytes
    return (_map_via_broadcast if can_broadcast else _map_via_shuffle)(
        rows, model, compute_fn, schema
    )


def _map_via_broadcast(
    rows: DataFrame, model: LanguageModel, compute_fn: _ComputeFn, schema: str
) -> DataFrame:
    summary = model.summary
    if not model._sent:
        sc = rows.sparkSession.sparkContext
        shards = (
            (shard_id, arrays) for shard_id, *arrays in model.shards.toLocalIterator()
        )
        model._sent.append(
            SharedArrays(sc, shards, summary.shard_count, len(_SHARD_ARRAY_COLUMNS))
        )
    shared = model._sent[0]

    def lookup(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        levels, counts = np.zeros((2, len(keys)), np.int64)
        shard_ids = _get_shard_ids(keys, summary.shard_count)
        filter_spans = np.array(
            [shared.edges[:, 0], shared.edges[:, 1] - shared.edges[:, 0]]
        )
        chunk_ids = shared.pieces[shard_ids]
        # Probe all filters in a broadcast chunk in a single pass.
        for chunk_id in set(shared.pieces.tolist()) - {-1}:
            indices = np.flatnonzero(chunk_ids == chunk_id)
            rescaled_keys = _rescale_shard_keys(keys[indices], summary.shard_count)
            spans = filter_spans.take(shard_ids[indices], axis=1)
            levels[indices] = lookup_levels(
                shared.piece(chunk_id), rescaled_keys, summary.highest_level, spans
            )
        for shard_id, indices in _iter_run_slices(shard_ids):
            if shared.pieces[shard_id] >= 0:
                _, _, *unigram_arrays, _ = np.split(
                    shared.piece(shared.pieces[shard_id]), shared.edges[shard_id]
                )
                counts[indices] = _lookup_exact_counts(*unigram_arrays, keys[indices])
        return levels, counts

    return map_texts(rows, lambda texts: compute_fn(texts, lookup), schema)


def _map_via_shuffle(
    rows: DataFrame, model: LanguageModel, compute_fn: _ComputeFn, schema: str
) -> DataFrame:
    """Hash rows into blocks and process them in passes, keeping one pass's shuffle files on disk."""
    with shuffles_released(rows.sparkSession):
        materialized = materialize(
            rows.withColumn("row", F.monotonically_increasing_id()), "zstd"
        )
    stats = materialized.agg(
        F.sum(F.octet_length("text").cast("long")), F.count("*")
    ).first()
    required_blocks = ((stats[0] or 0) + 256 * stats[1]) // _BLOCK_BYTES + 1
    pass_count = min(required_blocks, _NUM_SHUFFLE_PASSES)
    block_count = -(-required_blocks // pass_count)
    block_id = F.pmod(F.xxhash64("row"), pass_count * block_count)
    blocks = materialized.withColumn("target", block_id % block_count)

    def run_pass(pass_index: int) -> DataFrame:
        pass_blocks = blocks.where(F.floor(block_id / block_count) == pass_index).drop(
            "row"
        )
        return materialize(
            _run_shuffle_pass(pass_blocks, block_count, model, compute_fn, schema)
        )

    with shuffles_released(rows.sparkSession):
        return union_all(map(run_pass, range(pass_count)))


def _run_shuffle_pass(
    blocks: DataFrame,
    block_count: int,
    model: LanguageModel,
    compute_fn: _ComputeFn,
    schema: str,
) -> DataFrame:
    """Look up each block's distinct n-grams, one request per shard, and apply ``compute_fn``."""
    summary = model.summary
    shard_count = model.summary.shard_count
    carry_schema = blocks.drop("text", "target").schema
    output_schema = StructType([*carry_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    request_partitioner = RecordPartitioner(
        _REQUEST_DTYPE,
        shard_count,
        lambda records: _get_shard_ids(records["key"], shard_count),
    )
    response_partitioner = RecordPartitioner(
        _RESPONSE_DTYPE, block_count, lambda records: records["block"]
    )

    def get_texts(block: pa.Table) -> list[bytes]:
        return [
            text or b"" for text in block["text"].cast(pa.large_binary()).to_pylist()
        ]

    def build_requests(block: pa.Table) -> pa.Table:
        ngrams, _ = _build_ngram_keys(
            _tokenize_texts(get_texts(block)), summary.settings.order
        )
        keys = np.unique(np.concatenate(ngrams))
        requests = _build_records(
            _REQUEST_DTYPE, keys, block["target"][0].as_py(), np.arange(len(keys))
        )
        return pa.table(request_partitioner.parcels(requests))

    def serve_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_cache = {}
        for batch in batches:
            for shard_id, shard_slice in _iter_run_slices(batch["target"].to_numpy()):
                packed = batch[shard_slice]
                if packed["filter"][0].is_valid:
                    shard_cache = {shard_id: _decode_shard_arrays(packed)}
                    packed = packed[1:]
                requests = request_partitioner.unpacked(packed)
                results = _lookup_in_shard(
                    shard_cache.get(shard_id), requests["key"], summary
                )
                yield response_partitioner.parcels(
                    _build_records(
                        _RESPONSE_DTYPE, requests["block"], requests["place"], *results
                    )
                )

    def score_block(block: pa.Table, packed: pa.Table) -> pa.Table:
        responses = response_partitioner.unpacked(packed)
        responses = responses[np.argsort(responses["place"], kind="stable")]
        scores = compute_fn(
            get_texts(block), lambda keys: (responses["level"], responses["count"])
        )
        return pa.table(
            [*(block[name] for name in carry_schema.names), *scores],
            schema=arrow_schema,
        )

    requests_df = request_partitioner.delivered(
        blocks.groupBy("target").applyInArrow(build_requests, PACKED_RECORDS_SCHEMA)
    )
    # Sort each shard's filter row before its requests so that the requests can be streamed.
    responses_df = response_partitioner.delivered(
        requests_df.unionByName(model.shards, allowMissingColumns=True)
        .repartition("target")
        .sortWithinPartitions("target", F.isnull("filter"))
        .mapInArrow(serve_requests, PACKED_RECORDS_SCHEMA)
    )
    return (
        blocks.groupBy("target")
        .cogroup(responses_df.groupBy("target"))
        .applyInArrow(score_block, output_schema)
    )


def _fit_prior_weight(
    model: LanguageModel, docs: DataFrame, max_broadcast_bytes: int
) -> float:
    """Maximize leave-one-out likelihood over all distinct texts. Ties go to the larger weight."""
    column_names = [f"fit_{i}" for i in range(len(_CANDIDATE_PRIOR_WEIGHTS))]
    rows = docs.where(F.col("text").isNotNull()).select(
        F.xxhash64("text").alias("hash"), "text"
    )
    compute_fn = partial(_leave_one_out_log_probs, summary=model.summary)
    schema = ", ".join(f"{name} double" for name in column_names)
    log_probs = _map_with_counts(rows, model, compute_fn, schema, max_broadcast_bytes)
    # Sum as decimals so that the result does not depend on summation order.
    sums = (F.sum(F.col(name).cast("decimal(28,12)")) for name in column_names)
    with shuffles_released(docs.sparkSession):
        (totals,) = log_probs.dropDuplicates(["hash"]).agg(*sums).collect()
    return float(
        max(
            zip((total or 0 for total in totals), _CANDIDATE_PRIOR_WEIGHTS, strict=True)
        )[1]
    )


def _leave_one_out_log_probs(
    texts: list[bytes], lookup: _LookupFn, summary: ModelSummary
) -> list[np.ndarray]:
    """Return each text's log probability per candidate weight, excluding its own n-gram counts."""
    tokens = _tokenize_texts(texts)
    ngrams, max_lengths = _build_ngram_keys(tokens, summary.settings.order)
    corpus_counts, _ = _lookup_ngram_counts(ngrams, lookup, summary)
    text_ids = tokens.owners.view(np.uint64)
    leave_one_out_counts = []
    for length, (keys, counts) in enumerate(
        zip(ngrams, corpus_counts, strict=True), start=1
    ):
        per_text_keys = mix64(keys) + text_ids[max_lengths >= length]
        _, inverse, per_text_counts = np.unique(
            per_text_keys, return_inverse=True, return_counts=True
        )
        leave_one_out_counts.append(np.maximum(counts - per_text_counts[inverse], 0))
    probabilities_by_weight = _iter_token_probabilities(
        leave_one_out_counts, max_lengths, _CANDIDATE_PRIOR_WEIGHTS, summary
    )
    return [
        tokens.sums(np.log(probabilities)) for probabilities in probabilities_by_weight
    ]


def _compute_scores(
    texts: list[bytes], lookup: _LookupFn, summary: ModelSummary
) -> list[np.ndarray]:
    settings = summary.settings
    tokens = _tokenize_texts(texts)
    ngrams, max_lengths = _build_ngram_keys(tokens, settings.order)
    counts, exact_counts = _lookup_ngram_counts(ngrams, lookup, summary)
    (probabilities,) = _iter_token_probabilities(
        counts, max_lengths, [settings.prior_weight], summary
    )
    return [
        tokens.counts,
        tokens.sums((exact_counts > 0).astype(np.int64)),
        tokens.sums(
            np.log10((exact_counts + 1) / (summary.tokens + summary.vocabulary + 1))
        ),
        tokens.sums(np.log10(probabilities)),
    ]


def _lookup_ngram_counts(
    ngrams: list[np.ndarray], lookup: _LookupFn, summary: ModelSummary
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the approximate counts for each n-gram length, and the exact unigram counts."""
    keys, inverse = np.unique(np.concatenate(ngrams), return_inverse=True)
    levels, exact_counts = lookup(keys)
    counts = LogScale.with_base(summary.settings.base).values[levels][inverse]
    counts = np.split(
        counts, counts_to_offsets([len(ngram_keys) for ngram_keys in ngrams])[1:-1]
    )
    return counts, exact_counts[inverse[: len(ngrams[0])]]


def _iter_token_probabilities(
    counts: Sequence[np.ndarray],
    max_lengths: np.ndarray,
    weights: Iterable[float],
    summary: ModelSummary,
) -> Iterator[np.ndarray]:
    """Yield token probabilities per weight, given counts aligned with :func:`_build_ngram_keys`."""
    lower_order_counts, steps = counts[0], []
    unigram_probabilities = (lower_order_counts + 1) / (
        summary.tokens + summary.vocabulary + 1
    )
    for length, ngram_counts in enumerate(counts[1:], start=2):
        # np.roll puts an end token before each text's first word, which is the correct context.
        positions = (
            slice(None) if length == 2 else np.flatnonzero(max_lengths >= length)
        )
        context_counts = np.roll(lower_order_counts, 1)[positions]
        # An n-gram cannot be more frequent than its prefix or suffix. Clipping to those counts
        # removes most Bloom filter false positives.
        clipped_counts = np.minimum(
            ngram_counts, np.minimum(context_counts, lower_order_counts[positions])
        )
        steps.append((positions, clipped_counts, context_counts))
        lower_order_counts = np.zeros(len(max_lengths))
        lower_order_counts[positions] = clipped_counts
    for weight in weights:
        probabilities = unigram_probabilities.copy()
        for positions, clipped_counts, context_counts in steps:
            probabilities[positions] = (
                clipped_counts + weight * probabilities[positions]
            ) / (context_counts + weight)
        yield np.minimum(probabilities, 1, out=probabilities)


def _tokenize_texts(texts: list[bytes]) -> RaggedArray:
    words, _ = hash_words(texts, WHITESPACE_SEPARATORS)
    token_hashes = np.insert(words.values, words.offsets[1:], _END_TOKEN)
    return RaggedArray(token_hashes, words.offsets + np.arange(len(words.offsets)))


def _build_ngram_keys(
    tokens: RaggedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-gram keys for each length, and the maximum n-gram length ending at each token.

    The lowest bit of a key is 0 for a unigram and 1 for a higher-order n-gram.
    """
    max_lengths = (
        np.arange(len(tokens.values))
        - np.repeat(tokens.offsets[:-1], tokens.counts)
        + 2
    )
    ngrams = [tokens.values >> 1 << 1]
    hashes = tokens.values
    for length in range(2, order + 1):
        hashes = mix64(np.roll(hashes, 1) * GOLDEN_GAMMA + tokens.values + length)
        ngrams.append(hashes[max_lengths >= length] | 1)
    return ngrams, max_lengths


def _get_shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * shard_count >> 32).view(np.int64)


def _rescale_shard_keys(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Rescale one shard's key range to the full 64-bit range."""
    return keys * shard_count


def _iter_run_slices(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    starts = np.flatnonzero(np.diff(values, prepend=-1)).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield int(values[start]), slice(start, end)


def _build_records(record: np.dtype, *columns: np.ndarray | int) -> np.ndarray:
    records = np.empty(len(columns[0]), record)
    for name, column in zip(record.names, columns, strict=True):
        records[name] = column
    return records


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    sort_order = np.argsort(records["key"], kind="stable")
    keys = records["key"][sort_order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return _build_records(
        _COUNT_DTYPE,
        keys[starts],
        np.add.reduceat(records["count"][sort_order], starts),
    )


def _decode_shard_arrays(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.frombuffer(batch[name][0].as_py(), np.uint64)
        for name in _SHARD_ARRAY_COLUMNS
    ]


def _lookup_in_shard(
    shard: list | None, keys: np.ndarray, summary: ModelSummary
) -> tuple[np.ndarray, ...]:
    if shard is None:
        return tuple(np.zeros((2, len(keys)), np.int64))
    bloom_filter, words, counts = shard
    levels = lookup_levels(
        bloom_filter,
        _rescale_shard_keys(keys, summary.shard_count),
        summary.highest_level,
    )
    return levels, _lookup_exact_counts(words, counts, keys)


def _lookup_exact_counts(
    words: np.ndarray, counts: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    exact_counts = np.zeros(len(keys), np.int64)
    unigram_indices = np.flatnonzero(keys & 1 == 0)
    found, positions = find(words, keys[unigram_indices])
    exact_counts[unigram_indices[found]] = counts[positions]
    return exact_counts
