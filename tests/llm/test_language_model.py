import math
import random
from collections import Counter
from glob import glob
from pathlib import Path

import numpy as np
import pytest

from streamhealth.llm import language_model, routing
from streamhealth.llm.bloom_counts import LogScale, build_bloom_filter, lookup_levels
from streamhealth.llm.language_model import (
    LanguageModelConfig,
    score_texts,
    train_model,
)
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    documents_from_texts,
)
from tests.plans import recorded_writes


def generate_markov_text(seed):
    """Generate text in which each word has only three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    for _ in range(60):
        word_ids.append((word_ids[-1] * 7 + rng.randint(1, 3)) % 50)
    return " ".join(f"W{word_id}" for word_id in word_ids)


TRAINING_TEXTS = [generate_markov_text(seed) for seed in range(200)] + [None, "", "one"]


def tokens(text):
    return [*split_lowercase_words(text), None]


def reference_scores(text, order, prior_weight):
    """Return the known-token count, unigram baseline score and model score.

    Uses exact counts, so there is no quantization error and no Bloom filter false positives.
    """
    counts = Counter()
    for sequence in map(tokens, TRAINING_TEXTS):
        sequence = [None, *sequence]
        for end in range(1, len(sequence)):
            counts.update(
                tuple(sequence[end - k : end + 1]) for k in range(min(order, end + 1))
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    sequence, base_score, score = [None, *tokens(text)], 0, 0
    for end in range(1, len(sequence)):
        prob = (counts[sequence[end],] + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        base_score += math.log10(prob)
        for k in range(1, min(order, end + 1)):
            ngram = tuple(sequence[end - k : end + 1])
            prob = (counts[ngram] + prior_weight * prob) / (
                counts[ngram[:-1]] + prior_weight
            )
        score += math.log10(prob)
    return sum(counts[token,] > 0 for token in sequence[1:]), base_score, score


@pytest.mark.parametrize("order", [1, 2, 3])
def test_broadcast_and_shuffle_scores_match_reference(spark, order):
    config = LanguageModelConfig(
        order, prior_weight=5, base=1.05, text_bytes_per_shard=10_000
    )
    model = train_model(documents_from_texts(spark, TRAINING_TEXTS), config)
    rows = edge_case_rows() + [
        (i, generate_markov_text(-i), "en", "a") for i in range(1, 6)
    ]
    broadcast_rows, shuffle_rows = (
        sorted(
            score_texts(
                documents(spark, rows), model, ["doc_id", "text"], broadcast_limit
            ).collect(),
            key=repr,
        )
        for broadcast_limit in (1 << 20, 0)
    )
    assert (
        broadcast_rows == shuffle_rows
        and len(broadcast_rows) == len(rows)
        and model.summary.shard_count > 1
    )
    for row in broadcast_rows:
        n_known, base_score, score = reference_scores(row.text, order, 5)
        assert (row.n_tokens, row.n_known) == (len(tokens(row.text)), n_known)
        assert row.base_score == pytest.approx(
            base_score
        ) and row.score == pytest.approx(score, rel=0.03)


def test_default_config_fits_prior_weight_and_matches_reference(spark):
    model = train_model(documents_from_texts(spark, TRAINING_TEXTS))
    prior_weight = model.summary.settings.prior_weight
    texts = [generate_markov_text(-i) for i in range(1, 6)] + ["never seen"]
    for row in score_texts(
        documents_from_texts(spark, texts), model, ["text", "a.b"]
    ).collect():
        assert row.score == pytest.approx(
            reference_scores(row.text, 2, prior_weight)[2], rel=0.05
        )
    shuffled_texts = [
        " ".join(random.Random(i).sample(TRAINING_TEXTS[i].split(), 61))
        for i in range(200)
    ]
    assert (
        prior_weight <= 2
        and train_model(
            documents_from_texts(spark, shuffled_texts)
        ).summary.settings.prior_weight
        > 500
    )


def test_multi_stage_routing_preserves_scores(spark, monkeypatch):
    docs = documents(
        spark,
        edge_case_rows()
        + [(i, text, "en", "a") for i, text in enumerate(TRAINING_TEXTS)],
    )
    config = LanguageModelConfig(text_bytes_per_shard=40_000)
    expected = score_texts(docs, train_model(docs, config)).collect()
    monkeypatch.setattr(routing, "FAN_OUT", 3)
    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 60_000)
    model = train_model(docs, config)
    assert model.summary.shard_count > 9
    assert Counter(
        score_texts(docs, model, max_broadcast_bytes=0).collect()
    ) == Counter(expected)


def test_word_order_matters_on_held_out_text(spark):
    model = train_model(
        documents_from_texts(spark, TRAINING_TEXTS),
        LanguageModelConfig(prior_weight=20),
    )
    fluent = generate_markov_text("held out")
    scored = score_texts(
        documents_from_texts(spark, [fluent, " ".join(sorted(fluent.split()))]), model
    )
    fluent, shuffled = scored.orderBy("doc_id").collect()
    assert fluent.score > fluent.base_score / 2 and shuffled.score < shuffled.base_score


def test_empty_training_set_and_empty_input(spark):
    model = train_model(documents(spark, []))
    assert score_texts(documents_from_texts(spark, ["a b"]), model).collect() == [
        (0, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(documents(spark, []), model).count() == 0


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    scale = LogScale.with_base(1.25)
    keys, absent_keys = rng.integers(0, 1 << 64, (2, 50_000), np.uint64)
    counts = rng.zipf(1.7, len(keys))
    levels = scale.levels(counts)
    bloom_filter = build_bloom_filter(keys, levels, 12)
    estimated_levels = lookup_levels(bloom_filter, keys, levels.max())
    assert (estimated_levels >= levels).all() and (
        estimated_levels > levels
    ).mean() < 0.02
    assert (lookup_levels(bloom_filter, absent_keys, levels.max()) > 0).mean() < 0.02
    assert np.abs(np.log(scale.values[levels] / counts)).max() < math.log(1.25) / 2


def test_shard_lookups_clean_up_shuffle_files(spark, monkeypatch):
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(local_dir.getPath()) for local_dir in disk_manager.localDirs()]

    def get_shuffle_ids():
        filenames = (
            Path(path).name
            for local_dir in local_dirs
            for path in glob(f"{local_dir}/*/shuffle_*.data")
        )
        return {name.split("_")[1] for name in filenames}

    monkeypatch.setattr(language_model, "_BLOCK_BYTES", 20_000)
    docs = documents_from_texts(spark, TRAINING_TEXTS)
    initial_shuffle_ids = get_shuffle_ids()
    model = train_model(docs, LanguageModelConfig(prior_weight=5))
    with recorded_writes() as writes:
        scored = score_texts(docs, model, max_broadcast_bytes=0)
    assert sum("CoGroups" in plan for _, plan in writes) == 3
    assert sorted(scored.collect()) == sorted(score_texts(docs, model).collect())
    # Shuffle files remain only for two size aggregations and the input of the lazy scoring above.
    assert len(get_shuffle_ids() - initial_shuffle_ids) <= 3


@pytest.mark.parametrize("limit", [1 << 20, 0])
def test_prior_weight_fitting_includes_very_long_texts(spark, limit):
    texts = [" ".join(TRAINING_TEXTS[i::2][:100]) + " " * (1 << 20) for i in (0, 1)]
    model = train_model(documents_from_texts(spark, texts), max_broadcast_bytes=limit)
    assert model.summary.settings.prior_weight <= 2
