"""Classifiers that score a document as junk or toxic from its text alone.

Each defect type has a logistic regression on two kinds of features: text style, and the weights of
the text's words and stems. Every word has a weight in a fixed-size hash table: its log odds, times
the probability that it is associated with the defect at all. The regression and the word weights
are both trained on a bounded sample of labelled documents.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import alias_columns
from streamhealth.llm.hashing import (
    PUNCTUATION_SEPARATORS,
    RaggedArray,
    find,
    fold_case,
    map_texts,
    ragged_from_arrow,
    build_shingle_sets,
    hash_words,
)
from streamhealth.scratch import repartition_for_write, materialize

DEFECT_TYPES = ("junk", "toxic")

# Words are hashed into 2^24 slots. Stemming lets inflected forms of a word share statistics.
SLOT_BITS = 24
STEM_BYTES = 6
# Prior probability that a word is informative about a defect.
MIN_INFORMATIVE_SHARE = 0.0005

# Byte classes whose relative frequencies are used as style features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    "#*$%&|<>^~",
    "!?",
    ".,;:",
    "\n",
    " ",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(b) in chars for chars in _BYTE_CLASSES] for b in range(256)], float
)
_NUM_STYLE_FEATURES = 2 * len(_BYTE_CLASSES) + 6
_RIDGE_PENALTY = 2.0
_NEWTON_STEPS = 25
# Approximate number of distinct words per text, used to size the training sample's files.
_TYPICAL_WORD_COUNT = 250


@dataclass(frozen=True)
class DefectModel:
    """Trained model for one defect type.

    ``slots`` is sorted ascending, and unlisted slots have zero weight. All weights are zero unless
    the training data contained both classes.
    """

    slots: np.ndarray
    slot_weights: np.ndarray
    weights: np.ndarray
    base_rate: float

    def evidence(self, style: np.ndarray, words: RaggedArray) -> np.ndarray:
        """Return each text's log likelihood ratio: its log odds minus the training sample's."""
        found, indices = find(self.slots, words.values)
        return (
            _build_feature_matrix(style, words, found, self.slot_weights[indices])
            @ self.weights
        )


def aggregate_defect_labels(labels: DataFrame) -> DataFrame:
    """Return ``junk`` and ``toxic`` per doc_id as 0, 1 or null (unknown). Conflicts resolve to 1."""
    return (
        labels.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.max((F.col("quality") == 0).cast("int")).alias("junk"),
            F.max((F.col("toxic") != 0).cast("int")).alias("toxic"),
        )
    )


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_training_docs: int = 20_000, seed: int = 0
) -> dict[str, DefectModel]:
    """Fit a model per defect type on a seeded sample of at most ``max_training_docs`` IDs.

    Labels with a null ID or no matching document are ignored. Null text is treated as empty, and
    texts are never truncated. Duplicates and near-duplicates count once. If a defect type lacks
    labelled examples of either class, as with empty input, its model scores every text as zero.
    """
    sampled_labels = (
        aggregate_defect_labels(labels)
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_training_docs)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )

    def compute_features(texts: list[bytes]) -> list:
        style, words, minhashes = extract_text_features(texts)
        return [style.tolist(), words.to_arrow(), minhashes.view(np.int64)]

    features_df = materialize(
        map_texts(
            labelled_docs,
            compute_features,
            "style array<double>, words array<long>, family long",
        )
    )
    # Keep one text per near-duplicate cluster, or its rare words would seem to predict its label.
    representatives = features_df.groupBy("doc_id").agg(F.min("family").alias("family"))
    representatives = representatives.groupBy("family").agg(
        F.min("doc_id").alias("doc_id")
    )
    sample = features_df.join(F.broadcast(representatives), ["family", "doc_id"])
    expected_words = max_training_docs * _TYPICAL_WORD_COUNT
    sample = materialize(
        repartition_for_write(sample.dropDuplicates(["family"]), expected_words)
    )

    count_exprs = [
        F.count_if(F.col(defect) == label).alias(f"{defect}_{label}")
        for defect in DEFECT_TYPES
        for label in (0, 1)
    ]
    totals = sample.agg(*count_exprs).first()
    word_counts = (
        sample.select(F.explode("words").alias("word"), *DEFECT_TYPES)
        .groupBy("word")
        .agg(*count_exprs)
    )
    word_counts = materialize(repartition_for_write(word_counts, expected_words))
    return {
        defect: _fit_defect_model(
            sample, word_counts, defect, totals[f"{defect}_0"], totals[f"{defect}_1"]
        )
        for defect in DEFECT_TYPES
    }


def extract_text_features(
    texts: list[bytes],
) -> tuple[np.ndarray, RaggedArray, np.ndarray]:
    """Return each text's style features, word and stem slots, and near-duplicate MinHash."""
    folded = fold_case(texts)
    words, lengths = hash_words(folded, PUNCTUATION_SEPARATORS)
    stems, _ = hash_words(folded, PUNCTUATION_SEPARATORS, STEM_BYTES)
    interleaved = np.column_stack([words.values, stems.values]).ravel()
    slots = build_shingle_sets(
        RaggedArray(interleaved >> 64 - SLOT_BITS, 2 * words.offsets), 1
    )
    distinct_words = build_shingle_sets(words, 1)
    shingles = build_shingle_sets(words, 4)
    histograms = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    shares = (
        histograms @ _BYTE_CLASS_MATRIX / np.maximum(histograms.sum(axis=1), 1)[:, None]
    )
    n_words = np.maximum(words.counts, 1)
    style = np.column_stack(
        [
            shares,
            np.sqrt(shares),
            np.log(n_words),
            1 / np.sqrt(n_words),
            np.log1p(words.sums(lengths) / n_words),
            words.sums((lengths <= 3).astype(np.int64)) / n_words,
            distinct_words.counts / n_words,
            shingles.counts / np.maximum(n_words - 3, 1),
        ]
    )
    minhashes = np.zeros(len(texts), np.uint64)
    minhashes[shingles.counts > 0] = shingles.values[
        shingles.offsets[:-1][shingles.counts > 0]
    ]
    return style, slots, minhashes


def _fit_defect_model(
    sample: DataFrame,
    word_counts: DataFrame,
    defect: str,
    n_negative: int,
    n_positive: int,
) -> DefectModel:
    if not n_negative or not n_positive:
        empty_lexicon = np.zeros(0, np.uint64), np.zeros(0)
        return DefectModel(
            *empty_lexicon, np.zeros(_NUM_STYLE_FEATURES + 5), float(n_positive > 0)
        )
    base_rate = n_positive / (n_negative + n_positive)
    positives = F.col(f"{defect}_1")
    negatives = F.col(f"{defect}_0")
    # Use leave-one-out word weights for training examples to avoid target leakage. Otherwise the
    # regression would learn to expect a stronger signal than unseen texts provide.
    weight_exprs = {
        "clean_left_out": _compute_word_weight(positives, negatives - 1, base_rate),
        "faulty_left_out": _compute_word_weight(positives - 1, negatives, base_rate),
        "weight": _compute_word_weight(positives, negatives, base_rate),
    }
    word_weights = word_counts.select("word", *alias_columns(weight_exprs))
    lexicon = word_weights.filter(F.greatest(*map(F.abs, weight_exprs)) > 0).toArrow()
    slots = lexicon["word"].to_numpy().view(np.uint64)
    order = np.argsort(slots)
    slots, weight_table = slots[order], np.array(
        [lexicon[name].to_numpy()[order] for name in weight_exprs]
    )

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            style = batch["style"].flatten().to_numpy().reshape(-1, _NUM_STYLE_FEATURES)
            words = ragged_from_arrow(batch["words"])
            found, indices = find(slots, words.values)
            labels = batch[defect].to_numpy()[words.owners[found]]
            features = _build_feature_matrix(
                style, words, found, weight_table[labels, indices]
            )
            feature_array = pa.array(features.tolist(), pa.list_(pa.float64()))
            yield batch.select(["family", defect]).append_column(
                "features", feature_array
            )

    examples = (
        sample.filter(F.col(defect).isNotNull())
        .mapInArrow(featurize, f"family long, {defect} int, features array<double>")
        .toArrow()
        .sort_by("family")
    )
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    weights = _fit_logistic_regression(features, examples[defect].to_numpy())
    weights[-1] -= math.log(base_rate / (1 - base_rate))
    return DefectModel(slots, weight_table[-1], weights, base_rate)


def _compute_word_weight(
    positives: Column, negatives: Column, base_rate: float
) -> Column:
    """Compute a word's weight from its document count in each class, rounded to one decimal."""

    def log_likelihood_ratio(observed: Column, expected_share: float) -> Column:
        return F.when(
            observed > 0,
            observed * F.ln(observed / ((positives + negatives) * expected_share)),
        ).otherwise(0)

    p_informative = 1 / (
        1
        + F.exp(
            -log_likelihood_ratio(positives, base_rate)
            - log_likelihood_ratio(negatives, 1 - base_rate)
        )
        / MIN_INFORMATIVE_SHARE
    )
    log_odds = F.ln(
        (positives + base_rate)
        / (negatives + 1 - base_rate)
        * (1 - base_rate)
        / base_rate
    )
    return F.when(
        F.least(positives, negatives) >= 0, F.rint(10 * p_informative * log_odds) / 10
    ).otherwise(0.0)


def _build_feature_matrix(
    style: np.ndarray, words: RaggedArray, found: np.ndarray, word_weights: np.ndarray
) -> np.ndarray:
    """Stack the style features, four aggregates of ``found`` word weights, and an intercept."""
    doc_indices = words.owners[found]
    max_weights = np.zeros(len(style))
    np.maximum.at(max_weights, doc_indices, word_weights)
    pos_sums, neg_sums = (
        np.bincount(doc_indices, np.maximum(w, 0), len(style))
        for w in (word_weights, -word_weights)
    )
    neg_density = neg_sums / np.maximum(words.counts, 1)
    return np.column_stack(
        [
            style,
            max_weights,
            np.log1p(pos_sums),
            np.log1p(neg_sums),
            neg_density,
            np.ones(len(style)),
        ]
    )


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with an L2 penalty on standardised features. The intercept is last."""
    means = features.mean(axis=0)
    stds = features.std(axis=0)
    means[-1] = 0
    stds[stds < 1e-9] = 1
    scaled = (features - means) / stds
    ridge = np.append(np.full(len(means) - 1, _RIDGE_PENALTY), 1e-6)
    weights = np.zeros(len(means))
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(scaled @ weights / 2)) / 2
        gradient = scaled.T @ (labels - probs) - ridge * weights
        hessian = (scaled.T * (probs * (1 - probs))) @ scaled + np.diag(ridge)
        weights += np.linalg.solve(hessian, gradient)
    weights /= stds
    weights[-1] -= weights @ means
    return weights
