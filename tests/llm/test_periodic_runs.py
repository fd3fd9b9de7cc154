"""Tests for periodic run detection and the longest common extension index. All texts are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from streamhealth.llm.common_extension import (
    DIFFERENCE_COVER,
    MODULUS,
    CommonExtensionIndex,
)
from streamhealth.llm.periodic_runs import RunThresholds, collapse_runs, find_runs
from streamhealth.llm.word_lists import dictionary_encode_words
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    edge_case_rows,
    generate_text,
    documents_from_texts,
    split_words,
)


def reference_periodic_runs(words, thresholds=RunThresholds()):
    """Return (start, length, period) for every run by comparing every word at every period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // thresholds.min_turns + 1):
        matches = word_ids[period:] == word_ids[:-period]
        bounds = np.flatnonzero(np.diff(matches, prepend=False, append=False)).reshape(
            -1, 2
        )
        min_matches = max(thresholds.min_words, thresholds.min_turns * period) - period
        for start, end in bounds[bounds[:, 1] - bounds[:, 0] >= min_matches].tolist():
            period_by_span.setdefault((start, end + period - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda r: (r[0], r[2]),
    )


def kept(words, runs):
    dropped = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def generate_nested_repeats(rng, depth):
    """Generate nested repeats, some of which end in a partial repetition."""
    if not depth:
        return rng.choices("abc", k=rng.randint(1, 3))
    pattern = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return pattern * rng.randint(1, 5) + pattern[: rng.randrange(len(pattern))]


def collect_detected_runs(word_lists, thresholds):
    runs_by_text = [[] for _ in word_lists]
    word_ids, _ = dictionary_encode_words(
        [" ".join(words).encode() for words in word_lists]
    )
    for text_index, start, period, length in find_runs(word_ids, thresholds).tolist():
        runs_by_text[text_index].append((start, length, period))
    return runs_by_text


def test_difference_cover_generates_every_residue():
    assert {
        (a - b) % MODULUS for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(MODULUS))


@pytest.mark.parametrize("seed", range(12))
def test_common_extensions_match_brute_force_for_all_pairs(seed):
    rng = random.Random(seed)
    word_ids = np.array(
        [ord(word) for word in generate_nested_repeats(rng, 4) * 3][
            : rng.randint(1, 700)
        ]
    )
    expected = np.zeros((len(word_ids) + 1,) * 2, int)
    for i in reversed(range(len(word_ids))):
        expected[i, :-1] = (expected[i + 1, 1:] + 1) * (word_ids == word_ids[i])
    left, right = np.nonzero(~np.eye(len(word_ids) + 1, dtype=bool))
    assert (
        CommonExtensionIndex(word_ids).lengths(left, right) == expected[left, right]
    ).all()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("ab"), max_size=40), min_size=1, max_size=4),
    st.builds(RunThresholds, st.integers(1, 9), st.integers(2, 5)),
)
def test_short_texts_match_brute_force_for_any_thresholds(word_lists, thresholds):
    assert collect_detected_runs(word_lists, thresholds) == [
        reference_periodic_runs(words, thresholds) for words in word_lists
    ]


@pytest.mark.parametrize("rule", [RunThresholds(), RunThresholds(2, 2)])
def test_detects_nested_overlapping_and_duplicated_runs(rule):
    rng, fibonacci = random.Random(1), ["b", "a"]
    while len(fibonacci[-1]) < 2000:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    word_lists = [
        generate_nested_repeats(rng, rng.randint(1, 5)) for _ in range(150)
    ] + [list(fibonacci[-1])] * 3
    expected = [reference_periodic_runs(words, rule) for words in word_lists]
    assert collect_detected_runs(word_lists, rule) == expected
    assert max(period for runs in expected for *_, period in runs) > 4 * MODULUS


def test_collapse_runs_matches_known_examples(spark):
    cases = {
        "x a a a a a y": ([], "x a a a a a y"),
        "x a\ta\na a  a a y": ([(1, 6, 1)], "x a y"),
        "a b a b a b a": ([], "a b a b a b a"),
        "a b a b a b a b a c": ([(0, 9, 2)], "a b c"),
        "a A a a a a a": ([], "a A a a a a a"),
        "a a a a a a b a b a b a b": ([(0, 6, 1), (5, 8, 2)], "a b"),
    }
    rows = collapse_runs(documents_from_texts(spark, list(cases))).collect()
    assert {
        row.text: (list(map(tuple, row.runs)), row.collapsed) for row in rows
    } == cases


def test_handles_edge_case_rows_and_long_runs(spark):
    repetitive_texts = [
        "é " * 70_000,
        f"{generate_text(1, 9)} {(generate_text(2, 3000) + ' ') * 5} end",
    ]
    rows = edge_case_rows() + [
        (i, text, None, None) for i, text in enumerate(repetitive_texts)
    ]
    docs = documents(spark, rows).selectExpr("*", "1 AS runs", "2 AS found")
    result = collapse_runs(docs)
    assert result.columns[4:] == [
        *CONFLICTING_COLUMN_NAMES,
        "found",
        "runs",
        "collapsed",
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        runs = reference_periodic_runs(split_words(text))
        expected[doc_id, tuple(runs), kept(split_words(text), runs)] += 1
    actual = (
        (row.doc_id, tuple(map(tuple, row.runs)), row.collapsed)
        for row in result.collect()
    )
    assert Counter(actual) == expected


def test_empty_input_shuffle_free_plan_and_invalid_thresholds(spark):
    assert collapse_runs(documents(spark, [])).collect() == []
    result = collapse_runs(spark.range(3).selectExpr("'a' AS text")).filter(
        "size(runs) = 0"
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1
    with pytest.raises(ValueError):
        RunThresholds(min_turns=1)
