"""Tests for the source audit and its frequent-term search. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from streamhealth.llm import queries, source_audit
from streamhealth.llm.iceberg_terms import (
    FIRST_PREFIX_BYTES,
    find_frequent_prefixes,
    count_terms,
)
from streamhealth.llm.source_audit import audit_sources
from streamhealth.scratch import materialize
from tests.compare import assert_rows, assert_same_table
from tests.llm.corpus import documents, edge_case_rows, generate_text


def extract_terms(text):
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def audit(rows, min_documents=3, top_terms=200):
    """Yield the expected audit rows by brute force, computing a share for every source and term."""
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_shares(counts, terms):
        total = sum(counts[term] + 1 for term in terms)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in terms}

    for lang, counts_by_source in term_counts.items():
        terms = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        q = compute_shares(sum(counts_by_source.values(), Counter()), terms)
        shares_by_source = {
            source: compute_shares(counts, terms)
            for source, counts in counts_by_source.items()
        }
        for source, p in shares_by_source.items():
            divergences = {
                other_source.encode(): sum(
                    (p[t] - other_p[t]) ** 2 // other_p[t] for t in terms
                )
                for other_source, other_p in shares_by_source.items()
                if other_source != source
            }
            overrepresented = (
                t for t in terms if counts_by_source[source][t] and p[t] > q[t]
            )
            term_scores = {t: (p[t] - q[t]) ** 2 // q[t] for t in overrepresented}
            for part, values, limit in (
                ("pair", divergences, None),
                ("term", term_scores, top_terms),
            ):
                ranked = sorted((-value, item) for item, value in values.items())[
                    :limit
                ]
                for rank, (value, item) in enumerate(ranked, start=1):
                    yield lang, source, part, item.decode(), -value, rank


def generate_mixed_rows(num_rows, num_sources):
    """Generate rows with terms that prefix each other and multibyte characters spanning prefix boundaries."""
    rng = random.Random(num_rows)

    def random_term():
        return "".join(
            rng.choices(
                "aAbéÉ😀", [9, 3, 3, 2, 1, 1], k=rng.choice([1, 3, 4, 7, 8, 16])
            )
        )

    def random_text():
        return "".join(
            random_term() + rng.choice(" _1@[`{\x7f\0")
            for _ in range(rng.randrange(40))
        )

    langs = ["en", "en", "en", "de", None, ""]
    return [
        (i, random_text(), rng.choice(langs), f"s{rng.randrange(num_sources)}é")
        for i in range(num_rows)
    ]


def test_each_level_counts_distinct_documents_per_prefix(spark):
    rows = generate_mixed_rows(200, 3) + [
        (None, "zzzza zzzzb zzzzc zzzzd", "en", "one document")
    ]
    levels = list(
        find_frequent_prefixes(materialize(count_terms(documents(spark, rows))), 3)
    )
    assert len(levels) >= 3
    for level, prefixes_df in enumerate(levels):
        prefix_length, doc_freqs = FIRST_PREFIX_BYTES << level, Counter()
        for _, text, lang, _ in rows:
            candidates = (
                term
                for term in extract_terms(text)
                if not level or len(term) >= prefix_length // 2
            )
            doc_freqs.update(
                {(lang or "", term[:prefix_length]) for term in candidates}
            )
        expected = [(*key, count) for key, count in doc_freqs.items() if count >= 3]
        assert len(expected) < len(doc_freqs)
        assert_rows(prefixes_df.select("lang", "prefix", "documents"), expected)


def test_two_sources_match_hand_computed_values(spark):
    samples = [("A a, b", "x"), ("a b rare", "x"), ("a b2b b", "y")]
    rows = [(i, text, "en", source) for i, (text, source) in enumerate(samples)]
    x = (571428572, 428571429)
    y = (333333334, 666666667)
    en = (454545455, 545454546)
    assert_rows(
        audit_sources(documents(spark, rows)).drop("lang", "rank"),
        [
            ("x", "pair", "y", (x[0] - y[0]) ** 2 // y[0] + (x[1] - y[1]) ** 2 // y[1]),
            ("y", "pair", "x", (x[0] - y[0]) ** 2 // x[0] + (x[1] - y[1]) ** 2 // x[1]),
            ("x", "term", "a", (x[0] - en[0]) ** 2 // en[0]),
            ("y", "term", "b", (y[1] - en[1]) ** 2 // en[1]),
        ],
    )


@pytest.mark.usefixtures("lose_executors_after_each_write")
def test_many_sources_with_small_tiles_and_executor_loss(spark, monkeypatch):
    monkeypatch.setattr(source_audit, "TILE_SOURCES", 4)
    monkeypatch.setattr(source_audit, "TILE_TERMS", 50)
    rows = generate_mixed_rows(400, 23)
    assert_rows(audit_sources(documents(spark, rows, 5), 2, 7), audit(rows, 2, 7))


def test_edge_case_rows_long_terms_and_ties(spark):
    rows = edge_case_rows() + [
        (i, generate_text(i, 50), "en", "abc"[i % 3]) for i in range(30)
    ]
    rows += [(1, f"{'q' * 300} {'q' * 299}r tied tíed", "en", "long")] * 3
    rows += [
        (2, "123", "en", "no terms"),
        (3, None, "en", "none either"),
        (4, "", "xx", "b"),
    ]
    expected = list(audit(rows))
    assert ("xx", "", "pair", "b", 0, 1) in expected
    assert any(item == "q" * 300 for _, _, _, item, *_ in expected)
    assert_rows(audit_sources(documents(spark, rows)), expected)


def test_fixed_point_shares_are_exact_for_large_counts(spark):
    totals_df = spark.range(1).selectExpr(
        "30000000000007 AS total", "999999937 AS vocabulary"
    )
    share = totals_df.select(
        source_audit._fixed_point_share(F.lit(2 * 10**12), "total")
    ).first()[0]
    assert share == 1 + 10**9 * (2 * 10**12 + 1) // (30000000000007 + 999999937)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_empty_or_all_null_input_returns_no_rows(spark, rows):
    assert audit_sources(documents(spark, rows)).collect() == []


def test_source_divergence_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert_same_table(queries.source_divergence(spark, sample_dir).toArrow(), expected)
