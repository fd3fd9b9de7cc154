import math
import unicodedata
from collections import Counter

import pytest
from pyspark.sql import functions as F

from streamhealth.llm.divergence import (
    jensen_shannon_divergence,
    evaluate_documents,
    build_language_references,
)
from tests.llm.corpus import (
    STOP_WORDS,
    documents,
    edge_case_rows,
    generate_text,
    uses_python_udf,
    documents_from_texts,
    split_words,
)

LATIN_TO_CYRILLIC = {ord("a") + i: ord("а") + i for i in range(26)}


def reference_text_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    return build_language_references(
        documents_from_texts(spark, [generate_text(seed, 300) for seed in range(30)])
    )


def test_statistics_match_brute_force(spark):
    passage = generate_text("half", 25)
    texts = [
        "a a a a",
        "a b c",
        "a b c x A b c",
        "#*$ <b>|\r\n#*$ <b>|\n#*$ <b>|",
        "a b " * 9000,
    ]
    texts += [
        f"{passage} {generate_text(1, 50)} {passage}",
        f"{passage} {generate_text(1, 49)} {passage}",
        generate_text(2, 49),
    ]
    rows = edge_case_rows() + [(i, text, "en", "a") for i, text in enumerate(texts)]
    result = evaluate_documents(documents(spark, rows))
    evaluated = result.collect()
    assert len(evaluated) == len(rows) and not uses_python_udf(result)
    for row in evaluated:
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert (*counts, row.base_failed) == reference_text_stats(row.text)
        assert row.kept is (not row.base_failed) and row["a.b"] == "mine"


def test_rejects_divergent_texts_and_keeps_prose(spark, references):
    clean_text = generate_text("clean", 400)
    divergent_texts = [
        clean_text.upper(),
        " ".join(word + "###" for word in clean_text.split()),
        " ".join(word for word in clean_text.split() if word not in STOP_WORDS),
    ]
    prose_texts = [generate_text(f"good {size}", size) for size in (50, 60, 100, 5000)]
    evaluated = evaluate_documents(
        documents_from_texts(spark, divergent_texts + prose_texts), references
    )
    assert sorted(row.doc_id for row in evaluated.filter("kept").collect()) == [
        3,
        4,
        5,
        6,
    ]


@pytest.mark.parametrize("others", [0, 20])
def test_rejects_noise_in_languages_with_few_documents(spark, others):
    noise = " ".join(f"{number}###" for number in range(3000))
    rows = [
        (1, generate_text(1, 200), "xx", "a"),
        (2, generate_text(2, 90), "xx", "a"),
        (3, noise, "xx", "a"),
    ]
    if others:
        rows += [
            (4, noise, "yy", "a"),
            (5, generate_text(5, 200).translate(LATIN_TO_CYRILLIC), "zz", "a"),
        ]
    rows += [(10 + i, generate_text(i, 200), "en", "a") for i in range(others)]
    rejected = evaluate_documents(documents(spark, rows)).filter("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == ([3, 4] if others else [3])


def character_class(character):
    category = unicodedata.category(character)
    matches = [
        "a" <= character <= "z",
        character in " \t\n\x0b\x0c\r",
        category == "Lu",
    ]
    matches += [
        category[0] in "LM",
        category[0] == "N",
        character in ".,;:?'\"()-",
        True,
    ]
    return matches.index(True)


def reference_js_divergence(counts, reference_probs):
    def entropy(probs):
        return -sum(prob * math.log2(prob) for prob in probs if prob)

    observed_probs = [count / sum(counts) for count in counts]
    mixture = [
        (p + q) / 2 for p, q in zip(observed_probs, reference_probs, strict=True)
    ]
    return entropy(mixture) - (entropy(observed_probs) + entropy(reference_probs)) / 2


def test_distances_and_filter_decisions_match_brute_force(spark, references):
    (reference,) = references.collect()
    noise_variants = [f"{n}É٣#!" for n in range(60)], [
        f"{word}x" for word in generate_text(0, 900).split()
    ]
    texts = [
        " ".join([generate_text(i, 150), *noise[: len(noise) * i // 12]])
        for noise in noise_variants
        for i in range(12)
    ]
    evaluated = evaluate_documents(
        documents_from_texts(spark, texts), references
    ).collect()
    for row in evaluated:
        class_counts, tokens = Counter(map(character_class, row.text)), split_words(
            row.text
        )
        common_counts = [tokens.count(word) for word in reference.common_words]
        char_divergence = reference_js_divergence(
            [class_counts[i] for i in range(7)], reference.char_shares
        )
        word_divergence = reference_js_divergence(
            [*common_counts, len(tokens) - sum(common_counts)], reference.word_shares
        )
        assert (row.char_distance**2, row.word_distance**2) == pytest.approx(
            (char_divergence, word_divergence)
        )
        sampling_tolerance = 2 / (8 * math.log(2))
        assert row.kept == (
            char_divergence <= 0.17**2 + sampling_tolerance * 6 / len(row.text)
            and word_divergence * 30 / 40
            <= 0.25**2 + sampling_tolerance * 16 / len(tokens)
        )
    assert 3 < sum(row.kept for row in evaluated) < 21


def test_short_texts_and_unknown_languages_have_null_distances(spark, references):
    rows = [(1, "SHORT ###", "en", "a"), (2, generate_text(1, 200).upper(), "xx", "a")]
    evaluated = (
        evaluate_documents(documents(spark, rows), references)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.char_distance, row.word_distance, row.kept) for row in evaluated] == [
        (None, None, False),
        (None, None, True),
    ]


def test_divergence_matches_known_values(spark):
    def divergence(counts, reference_probs):
        return jensen_shannon_divergence(F.lit(counts), F.lit(reference_probs))

    cases = (
        divergence([2, 2], [0.5, 0.5]),
        divergence([3, 0], [0.0, 1.0]),
        divergence([1, 0], [0.5, 0.5]),
        divergence([0], [1.0]),
    )
    *values, zero_count_value = spark.range(1).select(*cases).first()
    assert (
        values == pytest.approx([0, 1, 1.5 - 0.75 * math.log2(3)])
        and zero_count_value is None
    )


def test_empty_input(spark):
    assert evaluate_documents(documents(spark, [])).count() == 0
