"""All credentials in these tests are fake."""

import math
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm.randomness import ALPHABETS, run_randomness_tests, infer_encoding
from streamhealth.llm.secret_scan import _compute_fdr_cutoffs, find_secrets
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    uses_python_udf,
    documents_from_texts,
)

SECRET_KEY_PATTERN = "password|passwd|secret|token|api_?key"
PATTERNS = [
    ("assign", rf"""(?ai)(?:{SECRET_KEY_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
]


def reference_pattern_spans(text, whole_matches=False):
    spans = [
        (match.start(0 if whole_matches else 1), priority, kind, match.end(1))
        for priority, (kind, pattern, min_length) in enumerate(PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_known_patterns_match_brute_force(spark):
    rng = random.Random(1)
    fragments = [
        "token",
        "API_KEY",
        "Secret",
        " = ",
        ":",
        "=",
        '"',
        "😀",
        "é ",
        "AKIA",
        "ABCD2345",
        "\n",
    ]
    fragments += ["0123abcdef12", "abc", " ", "paſſword", "-"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(150)]
    texts += [
        "token=token: abcdefg",
        "token=abcde",
        "a" * 23,
        "a" * 24,
        "token=abcdef " * 5000,
    ]
    rows = edge_case_rows() + [(i, text, "en", "a") for i, text in enumerate(texts)]
    result_df = find_secrets(documents(spark, rows), carry=["text", "size"])
    actual = result_df.collect()
    assert len(actual) == len(rows) and not uses_python_udf(result_df)
    for row in actual:
        assert [
            tuple(span) for span in row.secrets if span.kind != "random"
        ] == reference_pattern_spans(row.text)


def test_detects_random_tokens_and_ignores_non_random_tokens(spark):
    rng = random.Random(2)
    keys = [
        "".join(rng.choices(ALPHABETS[encoding], k=length))
        for encoding in ("upper_hex", "base32", "base62", "base64")
        for length in (24, 40, 64) * 10
    ]
    non_random = ["".join(rng.choices(SYLLABLES, k=11)) for _ in range(100)]
    non_random += [
        "A" * 30 + "1",
        "0123456789" * 4,
        "ABAB12" * 8,
        "abcdefghijklmnopqrstuvwxyz0123456789",
    ]
    rows = find_secrets(
        documents_from_texts(spark, [f"é {token} ." for token in keys + non_random])
    ).collect()
    # The long run of digits matches the hex pattern regardless of the randomness test results.
    spans = {
        row.doc_id: row.secrets
        for row in rows
        if row.secrets not in ([], [("hex", 2, 42)])
    }
    assert max(spans) < len(keys) and len(spans) >= 0.95 * len(keys)
    assert all(
        doc_spans == [("random", 2, 2 + len(keys[doc_id]))]
        for doc_id, doc_spans in spans.items()
    )


def test_pattern_match_is_not_reported_twice(spark):
    [row] = find_secrets(
        documents_from_texts(spark, ["token = 9f2c47e1b86a03d5c7f1e49a2b60d83e"])
    ).collect()
    assert row.secrets == [("assign", 8, 40), ("hex", 8, 40)]


def test_detects_keys_in_mixed_encoding_tokens(spark):
    url_key = "q7Xf-2LmZ0a_Rk9TbV4wHs8Ny1Ec"
    key = "Zp3Kd+8uWq1Hx/6GtYb0Mn5Rj2Lc"
    two_part_key = "h4Tq9XbL2mWz7KdP0sVy5Nc+G8rJ1fYe6UaM3xQo9BtZ2k"
    texts = [
        f"é https://example.org/v1/{url_key}/raw",
        f"é sk_live_{key}",
        f"é k_{two_part_key}",
        "token=" + "/".join([url_key] * 6),
        "example.org/some-long-path/with_ordinary_words_in_it/and-nothing-else-at-all",
        f"é https://example.org/v1/{url_key}",
    ]
    actual = {
        row.doc_id: row.secrets
        for row in find_secrets(documents_from_texts(spark, texts)).collect()
    }
    assert actual == {
        # The key's suffix and the trailing path also form a random base64 sequence.
        0: [("random", 25, len(texts[0]))],
        1: [("random", 10, 10 + len(key))],
        2: [("random", 2, 4 + len(two_part_key))],
        3: [("assign", 6, len(texts[3]))],
        4: [],
        5: [("random", 25, 25 + len(url_key))],
    }


def test_p_values_of_random_tokens_are_uniformly_distributed(spark):
    rng = random.Random(3)
    rows = [("".join(rng.choices(ALPHABETS["base64"], k=200)),) for _ in range(400)]
    token_col = F.col("token")
    p_values_df = create_metadata_df(spark, rows, "token string").select(
        run_randomness_tests(token_col, infer_encoding(token_col)).alias("p")
    )
    for p_values in zip(*p_values_df.select("p.*").collect()):
        assert sum(p_values) / len(p_values) == pytest.approx(0.5, abs=0.06)
        assert sum(p < 0.01 for p in p_values) <= 12


def reference_randomness_tests(token, alphabet):
    def chi_square_p_value(categorize):
        observed = Counter(map(categorize, token))
        category_sizes = Counter(map(categorize, alphabet))
        expected = {
            category: len(token) * count / len(alphabet)
            for category, count in category_sizes.items()
        }
        statistic = sum(
            (observed[category] - mean) ** 2 / mean
            for category, mean in expected.items()
        )
        variance = 2 / 9 / (len(category_sizes) - 1)
        cube_root = (statistic / (len(category_sizes) - 1)) ** (1 / 3)
        return 1 - NormalDist(1 - variance, math.sqrt(variance)).cdf(cube_root)

    def two_sided_p_value(terms):
        return 2 * NormalDist().cdf(-abs(sum(terms)) / math.sqrt(len(terms)))

    centred = [alphabet.index(symbol) - (len(alphabet) - 1) / 2 for symbol in token]
    products = [
        left * right * 12 / (len(alphabet) ** 2 - 1)
        for left, right in pairwise(centred)
    ]
    char_class_p = chi_square_p_value(
        lambda symbol: (symbol.isdigit(), symbol.isupper(), symbol.islower())
    )
    runs_p = two_sided_p_value([math.copysign(1, product) for product in products])
    return chi_square_p_value(str), char_class_p, runs_p, two_sided_p_value(products)


def test_p_values_match_reference(spark):
    rng = random.Random(4)
    rows = [
        ("".join(rng.choices(ALPHABETS[encoding][:num_symbols], k=length)), encoding)
        for encoding in ("hex", "base32", "base62", "base64url")
        for num_symbols, length in ((64, 20), (64, 150), (14, 33), (3, 40))
    ]
    tokens_df = create_metadata_df(spark, rows, "token string, encoding string")
    for token, encoding, actual in tokens_df.select(
        "*", run_randomness_tests(*map(F.col, tokens_df.columns))
    ).collect():
        assert tuple(actual) == pytest.approx(
            reference_randomness_tests(token, ALPHABETS[encoding]), abs=3e-5
        )


def test_fdr_cutoffs_match_benjamini_hochberg_reference(spark):
    rng, rows, expected = random.Random(5), [], {}
    for stratum, num_non_random in (("none", 0), ("few", 10), ("most", 300)):
        steps = [int(-20 * math.log10(rng.random())) for _ in range(100)]
        steps += [rng.randrange(30, 120) for _ in range(num_non_random)]
        rows += [(stratum, step, token) for token, step in enumerate(steps)] * 2
        for rank, step in enumerate(sorted(steps, reverse=True), start=1):
            if 10 ** (-step / 20) <= 0.01 * rank / len(steps):
                expected[stratum] = step
    cutoffs = _compute_fdr_cutoffs(
        create_metadata_df(spark, rows, "stratum string, step int, token long"), 0.01
    )
    assert spark.range(1).select(cutoffs).first()[0] == expected and len(expected) == 2


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).count() == 0
