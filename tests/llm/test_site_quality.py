"""The junk and toxic text in these tests is synthetic."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm.document_classifier import (
    DEFECT_TYPES,
    DefectModel,
    extract_text_features,
    train_classifier,
)
from streamhealth.llm.site_quality import drop_rejected, score_quality
from streamhealth.llm.tables import read_corpus_table
from tests.llm.corpus import documents, edge_case_rows, generate_text

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def site_columns():
    return {"host": F.col("source"), "path": F.col("lang")}


def make_labeled_example(doc_id):
    text = generate_text(doc_id, 40 + doc_id % 200)
    if doc_id % 7 == 0:
        return " | ".join(text.split()), 0, 0
    if doc_id % 7 == 1:
        return (
            f"{text} {random.Random(doc_id).choice(['Nitwit!', 'dolt', 'oaf'])}",
            1,
            1,
        )
    return text, 1, 0


def test_classifies_held_out_documents_correctly(spark):
    docs_df = documents(
        spark, [(i, make_labeled_example(i)[0], "en", f"s{i % 5}") for i in range(900)]
    )
    rows = [(i, *make_labeled_example(i)[1:]) for i in range(600)]
    labels_df = create_metadata_df(
        spark,
        [*rows, *rows[:9], (None, 0, 1), (2, None, None), (-5, 0, 1)],
        LABELS_SCHEMA,
    )
    models = train_classifier(docs_df, labels_df, max_training_docs=400)
    filtered_df = drop_rejected(
        docs_df,
        score_quality(docs_df, labels_df, models, **site_columns()),
        **site_columns(),
    )
    assert filtered_df.columns == docs_df.columns
    held_out_ids = {row.doc_id for row in filtered_df.collect() if row.doc_id >= 600}
    assert held_out_ids == {i for i in range(600, 900) if i % 7 > 1}


def test_priors_match_large_site_rates_and_shrink_for_sparse_sites(spark):
    rates = {("spam", "a"): 0.9, ("mixed", "bad"): 0.9, ("mixed", "good"): 0.05}
    rates |= {(f"fine{i}", path): 0.05 for i in range(6) for path in "ab"}
    samples = [
        (*site, i < 100 * rate) for site, rate in rates.items() for i in range(100)
    ]
    samples += [
        ("tiny", "a", True),
        ("tiny", "a", True),
        (None, "a", True),
        (None, "a", True),
    ]
    docs_df = documents(
        spark, [(i, "x", path, host) for i, (host, path, _) in enumerate(samples)]
    )
    labels_df = create_metadata_df(
        spark,
        [(i, int(not sample[2]), 0) for i, sample in enumerate(samples)],
        LABELS_SCHEMA,
    )
    untrained_models = train_classifier(docs_df, labels_df.limit(0))
    assert all(
        isinstance(untrained_models[defect], DefectModel) for defect in DEFECT_TYPES
    )
    scores_df = score_quality(docs_df, labels_df, untrained_models, **site_columns())
    priors = scores_df.groupBy("host", "path").avg("junk_prior").collect()
    priors = {(host, path): prior for host, path, prior in priors}
    global_rate = np.mean([sample[2] for sample in samples])
    for site, rate in rates.items():
        assert priors[site] == pytest.approx(rate, abs=0.03)
    assert global_rate < priors["tiny", "a"] < 0.8 and priors[
        None, "a"
    ] == pytest.approx(global_rate)
    rejected_sites = {
        (row.host, row.path) for row in scores_df.filter("not kept").collect()
    }
    assert rejected_sites - {("tiny", "a")} == {("spam", "a"), ("mixed", "bad")}


def test_labels_are_reported_but_do_not_override_predictions(spark):
    docs_df = documents(spark, [(i, "x", "en", "a") for i in range(40)])
    rows = [(0, 1, 1), (1, 0, None), (2, None, 1), (2, 1, 0), (3, None, None)]
    labels_df = create_metadata_df(
        spark, rows + [(i, 1, 0) for i in range(4, 30)], LABELS_SCHEMA
    )
    scores_df = score_quality(
        docs_df,
        labels_df,
        train_classifier(docs_df, labels_df.limit(0)),
        **site_columns(),
    )
    actual = sorted(scores_df.collect())
    expected = [True] * 3 + [None] + [False] * 26 + [None] * 10
    assert [row.labelled_faulty for row in actual] == expected
    assert all(row.kept for row in actual)


def reference_priors(sites, outcomes):
    """Compute leave-one-out shrinkage priors using ANOVA method-of-moments estimates."""
    levels = [defaultdict(list) for _ in range(3)]
    num_docs = len(sites)
    global_rate = np.mean(outcomes)
    for site, outcome in zip(sites, outcomes, strict=True):
        for depth, groups in enumerate(levels):
            groups[site[:depth]].append(outcome)
    priors = np.full(num_docs, global_rate)
    for depth, (parent_groups, groups) in enumerate(zip(levels, levels[1:]), start=1):
        pairs = [(group, parent_groups[key[:-1]]) for key, group in groups.items()]
        ss_between = sum(
            len(group) * (np.mean(group) - np.mean(parent)) ** 2
            for group, parent in pairs
        )
        effective_size = num_docs - sum(
            len(group) ** 2 / len(parent) for group, parent in pairs
        )
        dof = len(groups) - len(parent_groups)
        overdispersion = ss_between / (global_rate * (1 - global_rate)) - dof
        prior_strength = (
            max((effective_size - dof) / overdispersion - 1, 2)
            if overdispersion > 0
            else 1e9
        )
        sums, counts = np.array(
            [[agg(groups[site[:depth]]) for site in sites] for agg in (sum, len)]
        )
        priors = (prior_strength * priors + sums - outcomes) / (
            prior_strength + counts - 1
        )
    return np.where([host is None for host, _ in sites], global_rate, priors)


def test_priors_and_risks_match_reference_including_edge_cases(spark):
    rows = [
        (i, make_labeled_example(i)[0], f"p{i % 14 // 5}", f"s{i % 21 // 4}")
        for i in range(400)
    ]
    labels_by_id = {i: make_labeled_example(i)[1:] for i in range(250)}
    docs_df = documents(spark, rows + edge_case_rows())
    labels_df = create_metadata_df(
        spark, [(i, *labels) for i, labels in labels_by_id.items()], LABELS_SCHEMA
    )
    models = train_classifier(docs_df, labels_df)
    rows = docs_df.select(
        "doc_id", F.xxhash64("text"), "text", "source", "lang"
    ).collect()
    actual = {
        row[:2]: row
        for row in score_quality(docs_df, labels_df, models, **site_columns()).collect()
    }
    style_features, word_features, _ = extract_text_features(
        [(row.text or "").encode() for row in rows]
    )
    for i, defect in enumerate(DEFECT_TYPES):
        likelihood_ratios = np.exp(
            models[defect].evidence(style_features, word_features)
        )
        base_rate = models[defect].base_rate
        posteriors = (
            likelihood_ratios
            * base_rate
            / (likelihood_ratios * base_rate + 1 - base_rate)
        )
        outcomes = [
            (
                labels_by_id[row.doc_id][i] == i
                if row.doc_id in labels_by_id
                else posterior
            )
            for row, posterior in zip(rows, posteriors, strict=True)
        ]
        priors = reference_priors([row[3:] for row in rows], np.array(outcomes))
        assert np.ptp(priors) > 0.1
        for row, prior, ratio in zip(rows, priors, likelihood_ratios, strict=True):
            risk = 1 / (1 + (1 / max(prior, 1e-4) - 1) / ratio)
            assert math.isclose(actual[row[:2]][f"{defect}_prior"], prior, rel_tol=1e-6)
            assert math.isclose(actual[row[:2]][f"{defect}_risk"], risk, rel_tol=1e-6)


def test_held_out_recall_on_sample_corpus(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    train_labels_df = labels_df.filter("doc_id % 4 != 0")
    scores_df = score_quality(
        docs_df,
        train_labels_df,
        train_classifier(docs_df, train_labels_df),
        **site_columns(),
    )
    held_out = scores_df.join(labels_df.filter("doc_id % 4 = 0"), "doc_id").collect()
    assert np.mean([row.toxic_risk > 0.5 for row in held_out if row.toxic]) >= 0.9
    assert np.mean([row.junk_risk > 0.5 for row in held_out if not row.quality]) >= 0.95
    assert (
        np.mean([row.kept for row in held_out if row.quality and not row.toxic]) >= 0.99
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    "known", [[], [(9001, 1, 0), (9008, 1, None)]], ids=["none", "clean"]
)
def test_keeps_all_rows_when_no_defects_are_labeled(spark, rows, known):
    docs_df = documents(spark, rows)
    labels_df = create_metadata_df(spark, known, LABELS_SCHEMA)
    scores_df = score_quality(
        docs_df, labels_df, train_classifier(docs_df, labels_df), **site_columns()
    )
    assert Counter((row.doc_id, row.kept) for row in scores_df.collect()) == Counter(
        (row[0], True) for row in rows
    )
