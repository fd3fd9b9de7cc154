"""Score document quality from text features and site-level priors, using empirical Bayes.

Each defect rate is estimated hierarchically: for the corpus, per host, and per path within a host.
Each level is shrunk towards its parent, more strongly when it has few documents or when variance
between groups is low. The path-level rate is the prior, which is updated with the classifier's
evidence for the document.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import join_null_safe
from streamhealth.llm.document_classifier import (
    DEFECT_TYPES,
    DefectModel,
    extract_text_features,
    aggregate_defect_labels,
)
from streamhealth.llm.hashing import map_texts
from streamhealth.llm.rows import filter_by_keys
from streamhealth.scratch import materialize

# Bounds on prior strength: the parent level's weight, as a pseudo-count of documents.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e9
_RATE_MARGIN = 1e-4


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    models: dict[str, DefectModel],
    host: Column,
    path: Column,
    max_risk: float = 0.5,
) -> DataFrame:
    """Return each row's doc_id, text_hash, host, path, per-defect prior and risk, and ``kept``.

    ``models`` come from ``train_classifier``. For web pages, use ``url_host`` and ``url_section``
    as ``host`` and ``path``. Defect rates include all documents, using the label where available
    and the classifier's probability otherwise. Priors are leave-one-out, so a document's own label
    affects its risks only through the models. ``kept`` is true unless a risk exceeds ``max_risk``.
    ``labelled_faulty`` holds the label (or null) for comparison and does not affect ``kept``.

    Null text is treated as empty, and text is never truncated. A null host falls back to the corpus
    rate, and a null path forms its own group. Duplicate rows are all counted and returned. A defect
    type with no labels never causes a rejection. Other columns are ignored, and empty input returns
    no rows.
    """

    def compute_evidence(texts: list[bytes]) -> list:
        style_features, word_features, _ = extract_text_features(texts)
        return [
            models[defect].evidence(style_features, word_features)
            for defect in DEFECT_TYPES
        ]

    df = docs.select("doc_id", *_build_identity_columns(host, path), "text")
    df = map_texts(
        df,
        compute_evidence,
        ", ".join(f"{defect}_evidence double" for defect in DEFECT_TYPES),
    )
    df = df.join(aggregate_defect_labels(labels), "doc_id", "left")
    df = df.withColumn("labelled_faulty", F.greatest(*DEFECT_TYPES) == 1)
    outcomes = {
        defect: F.coalesce(defect, _risk(defect, F.lit(models[defect].base_rate)))
        for defect in DEFECT_TYPES
    }
    df = materialize(df.withColumns(outcomes))
    site_stats_df = _aggregate_site_outcomes(df)
    df = join_null_safe(df, site_stats_df, ["host", "path"])

    score_cols, risks = [], []
    for defect, (rate, host_strength, path_strength) in _estimate_hyperparameters(
        site_stats_df
    ).items():
        prior = F.lit(rate)
        for level, strength in (("host", host_strength), ("path", path_strength)):
            leave_one_out_sum = F.col(f"{level}_{defect}") - F.col(defect)
            prior = (strength * prior + leave_one_out_sum) / (
                strength + F.col(f"{level}_docs") - 1
            )
        prior = F.when(F.col("host").isNull(), rate).otherwise(prior)
        risks.append(_risk(defect, prior))
        score_cols += [
            prior.alias(f"{defect}_prior"),
            risks[-1].alias(f"{defect}_risk"),
        ]
    is_accepted = (F.greatest(*risks) <= max_risk).alias("kept")
    return df.select(
        "doc_id",
        "text_hash",
        "host",
        "path",
        *score_cols,
        is_accepted,
        "labelled_faulty",
    )


def drop_rejected(
    docs: DataFrame, scores: DataFrame, host: Column, path: Column
) -> DataFrame:
    """Filter out the documents rejected by ``score_quality``, preserving all columns."""
    text_hash, host, path = _build_identity_columns(host, path)
    score_digest = F.xxhash64("text_hash", "host", F.col("host").isNull(), "path")
    rejected_df = materialize(
        scores.filter(~F.col("kept")).select("doc_id", score_digest.alias("digest"))
    )
    doc_digest = F.xxhash64(text_hash, host, host.isNull(), path)
    return filter_by_keys(
        docs, rejected_df, "left_anti", doc_id=F.col("doc_id"), digest=doc_digest
    )


def _build_identity_columns(host: Column, path: Column) -> list[Column]:
    return [
        F.xxhash64("text").alias("text_hash"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
    ]


def _risk(defect: str, prior: Column) -> Column:
    prior = F.least(F.greatest(prior, F.lit(_RATE_MARGIN)), F.lit(1 - _RATE_MARGIN))
    return 1 / (1 + F.exp(-F.col(f"{defect}_evidence")) * (1 - prior) / prior)


def _aggregate_site_outcomes(df: DataFrame) -> DataFrame:
    """Return path-level and host-level document counts and outcome sums for each (host, path)."""
    path_stats_df = df.groupBy("host", "path").agg(
        F.count("*").alias("path_docs"),
        *(F.sum(defect).alias(f"path_{defect}") for defect in DEFECT_TYPES),
    )
    host_stats_df = path_stats_df.groupBy("host").agg(
        *(
            F.sum(f"path_{name}").alias(f"host_{name}")
            for name in ("docs", *DEFECT_TYPES)
        )
    )
    return materialize(join_null_safe(path_stats_df, host_stats_df, ["host"]))


def _estimate_hyperparameters(
    site_stats_df: DataFrame,
) -> dict[str, tuple[float, float, float]]:
    """Estimate the corpus rate and the host and path beta prior strengths for each defect type.

    Strengths are fitted by the method of moments to match the overdispersion of group rates, that
    is, their variance beyond sampling noise.
    """
    path_docs = F.col("path_docs")
    host_docs = F.col("host_docs")
    measures = {
        "docs": path_docs,
        "paths": F.lit(1),
        "hosts": path_docs / host_docs,
        "host_squares": path_docs * host_docs.cast("double"),
        "path_squares": path_docs / host_docs * path_docs,
    }
    for defect in DEFECT_TYPES:
        measures[defect] = F.col(f"path_{defect}")
        measures[f"{defect}_by_host"] = (
            path_docs * (F.col(f"host_{defect}") / host_docs) ** 2
        )
        measures[f"{defect}_by_path"] = F.col(f"path_{defect}") ** 2 / path_docs
    sums = site_stats_df.agg(
        *(F.sum(expr).alias(name) for name, expr in measures.items())
    ).first()
    if not sums.docs:
        return dict.fromkeys(DEFECT_TYPES, (0.0, _MAX_STRENGTH, _MAX_STRENGTH))

    def fit_strength(chi_squared: float, dof: float, effective_size: float) -> float:
        if min(chi_squared - dof, effective_size - dof, dof) <= 1e-6:
            return _MAX_STRENGTH
        return min(
            max((effective_size - dof) / (chi_squared - dof) - 1, _MIN_STRENGTH),
            _MAX_STRENGTH,
        )

    def estimate(defect: str) -> tuple[float, float, float]:
        rate = sums[defect] / sums.docs
        variance = max(rate * (1 - rate), _RATE_MARGIN)
        between_hosts = (sums[f"{defect}_by_host"] - sums.docs * rate**2) / variance
        between_paths = (
            sums[f"{defect}_by_path"] - sums[f"{defect}_by_host"]
        ) / variance
        return (
            rate,
            fit_strength(
                between_hosts, sums.hosts - 1, sums.docs - sums.host_squares / sums.docs
            ),
            fit_strength(
                between_paths, sums.paths - sums.hosts, sums.docs - sums.path_squares
            ),
        )

    return {defect: estimate(defect) for defect in DEFECT_TYPES}
