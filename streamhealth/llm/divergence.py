"""Quality rules that compare a document's character and word distributions with its language's.

Only built-in Spark functions are used. Each document is evaluated from its own row and one small
reference row, so the texts are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import join_null_safe
from streamhealth.llm.columns import (
    WORD_PATTERN,
    bind_once,
    null_to_empty,
    total,
    extract_words,
)
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.scratch import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 3

# Character classes in addition to a-z, whitespace and the final catch-all class: uppercase
# letters, other letters and marks, digits, and prose punctuation.
EXTRA_CHAR_CLASSES = (
    r"\p{Lu}",
    r"\p{L}\p{M}&&[^\p{Lu}]",
    r"\p{N}",
    r""".,;:?'"()\-’“”«»¿¡。、""",
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document. Distances are base-2 Jensen-Shannon, from 0 to 1."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.17
    max_word_distance: float = 0.25
    # Histograms with fewer characters or words than this are too noisy to compare.
    min_chars_to_compare: int = 200
    min_words_to_compare: int = 50
    # Extra tolerance for longer texts, as a multiple of the divergence due to sampling noise.
    noise_allowance: float = 2.0
    # Word divergence is weighted by n / (n + this) for a reference built from n texts, because
    # the common words of a small sample reflect its topics rather than the language.
    word_prior_documents: float = 10.0


def build_language_references(
    docs: DataFrame,
    num_common_words: int = 16,
    prior_documents: float = 2.0,
    min_chars: int = 200,
) -> DataFrame:
    """Build reference distributions per ``lang`` from texts of at least ``min_chars`` characters.

    Returns lang, the number of ``documents``, ``char_shares``, the ``common_words`` and their
    ``word_shares``, where the last share covers all other words. Character shares are medians over
    documents, which makes them robust to junk in the corpus. They are smoothed towards the pooled
    shares of all languages in the same script (Latin or non-Latin), with ``prior_documents`` as
    the prior weight. This keeps the reference for a single-document language from simply matching
    that document. A null lang is treated as a separate language.
    """
    docs = docs.select("lang", "text").filter(F.length("text") >= max(min_chars, 1))
    # Rounding limits the median aggregate to about a thousand distinct values per group.
    shares = bind_once(
        F.length("text"),
        lambda size: F.transform(
            _count_char_classes(F.col("text")), lambda n: F.round(n / size, 3)
        ),
    )
    medians = [F.median(F.col("shares")[i]) for i in range(len(EXTRA_CHAR_CLASSES) + 3)]
    char_stats = (
        docs.select("lang", F.explode(F.array(shares)).alias("shares"))
        .groupBy("lang")
        .agg(F.array(*medians).alias("char_shares"), F.count("*").alias("documents"))
    )
    char_stats = _smooth_char_shares(
        materialize(char_stats), len(medians), prior_documents
    )
    vocabulary = (
        docs.select("lang", F.explode(extract_words(F.col("text"))).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    vocabulary = materialize(vocabulary)
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top_words = (
        vocabulary.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"))
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= num_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top")
        )
    )
    word_totals = vocabulary.groupBy("lang").agg(F.sum("count").alias("size"))
    lang_stats = join_null_safe(char_stats, word_totals, ["lang"])
    joined = join_null_safe(lang_stats, top_words, ["lang"], "left")
    word_counts = _append_remainder(F.col("top.count"), F.col("size"))
    return materialize(
        joined.select(
            "lang",
            "documents",
            _normalise_counts(F.col("char_shares")).alias("char_shares"),
            F.col("top.word").alias("common_words"),
            _normalise_counts(word_counts).alias("word_shares"),
        )
    )


def evaluate_documents(
    docs: DataFrame,
    references: DataFrame | None = None,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add text statistics, distances from the ``lang`` reference, and pass/fail flags.

    ``references`` is the output of ``build_language_references``, built from ``docs`` by default.

    * ``n_words``, ``word_chars`` and ``n_symbols`` count words, their code points, and symbols.
    * ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
    * ``n_repeat_words`` counts the words covered by trigrams that occur more than once.
    * ``base_failed``: the text has too few words, or too many repeated words.
    * ``char_distance`` and ``word_distance`` are null if the text is too short to compare or its
      language has no reference. A null distance never rejects a document.
    * ``kept``: the text passed the base rules and both distance checks.

    Null text is treated as empty and is rejected. Texts are never truncated. Each input row,
    including duplicates, produces one output row, so empty input gives empty output. Other columns
    are preserved unless a result column has the same name. When the reference selects its common
    words, ties in frequency are broken by code point order.
    """
    if references is None:
        references = build_language_references(
            docs, min_chars=thresholds.min_chars_to_compare
        )
    df = stash_columns(docs, lang=F.col("lang"), text=null_to_empty("text"))
    df = join_null_safe(df, references, ["lang"], "left")
    # Use a generator so the statistics are computed once, however the caller filters on them.
    df = df.select("*", F.inline(F.array(_compute_text_stats(F.col("text")))))

    n_words = F.col("n_words")
    n_chars = F.length("text")
    too_repetitive = (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | too_repetitive
    char_divergence = F.when(
        n_chars >= thresholds.min_chars_to_compare, F.col("char_divergence")
    )
    word_divergence = F.when(
        n_words >= thresholds.min_words_to_compare, F.col("word_divergence")
    )

    def exceeds_threshold(
        divergence: Column, max_distance: float, shares_col: str, sample_size: Column
    ) -> Column:
        noise = F.try_divide(F.size(shares_col) - 1, 8 * math.log(2) * sample_size)
        return F.coalesce(
            divergence > max_distance**2 + thresholds.noise_allowance * noise,
            F.lit(False),
        )

    diverges = exceeds_threshold(
        char_divergence, thresholds.max_char_distance, "char_shares", n_chars
    )
    weight = F.col("documents") / (F.col("documents") + thresholds.word_prior_documents)
    diverges |= exceeds_threshold(
        weight * word_divergence, thresholds.max_word_distance, "word_shares", n_words
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return restore_columns(
        df,
        docs.columns,
        **{name: F.col(name).cast("long") for name in count_cols},
        base_failed=base_failed,
        kept=~base_failed & ~diverges,
        char_distance=F.sqrt(char_divergence),
        word_distance=F.sqrt(word_divergence),
    )


def jensen_shannon_divergence(counts: Column, shares: Column) -> Column:
    """Return the divergence in bits of a histogram from a distribution; null if it is empty."""

    def half_kl_term(p: Column, q: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(p * F.log2(2 * p / (p + q)) / 2)

    terms = F.zip_with(
        _normalise_counts(counts),
        shares,
        lambda p, q: half_kl_term(p, q) + half_kl_term(q, p),
    )
    return F.abs(total(terms))


def _smooth_char_shares(
    char_stats: DataFrame, num_classes: int, prior_documents: float
) -> DataFrame:
    shares = F.col("char_shares")
    documents = F.col("documents")
    # Class 0 is a-z and class 3 is all other non-uppercase letters.
    languages = char_stats.withColumn("is_latin", shares[0] >= shares[3])
    means = (
        F.sum(shares[i] * documents) / F.sum(documents) for i in range(num_classes)
    )
    script_priors = languages.groupBy("is_latin").agg(F.array(*means).alias("pooled"))
    smoothed = F.zip_with(
        shares,
        "pooled",
        lambda share, pooled: share * documents + pooled * prior_documents,
    )
    return languages.join(script_priors, "is_latin").withColumn("char_shares", smoothed)


def _compute_text_stats(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_stats(tokens: Column, class_counts: Column) -> Column:
        return F.struct(
            F.size(tokens).alias("n_words"),
            (F.length(text) - class_counts[1]).alias("word_chars"),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)).alias("n_symbols"),
            bind_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ).alias("n_dup_lines"),
            _measure_word_repetition(tokens).alias("n_repeat_words"),
            jensen_shannon_divergence(class_counts, F.col("char_shares")).alias(
                "char_divergence"
            ),
            jensen_shannon_divergence(
                _count_common_words(tokens), F.col("word_shares")
            ).alias("word_divergence"),
        )

    return bind_once(
        extract_words(text),
        lambda tokens: bind_once(
            _count_char_classes(text), lambda c: build_stats(tokens, c)
        ),
    )


def _count_char_classes(text: Column) -> Column:
    """Count characters by class: a-z, whitespace, each of ``EXTRA_CHAR_CLASSES``, and the rest."""

    def build_histogram(n_spaces: Column, other_chars: Column) -> Column:
        def count_class(char_class: str) -> Column:
            return F.length(other_chars) - F.length(
                F.regexp_replace(other_chars, f"[{char_class}]+", "")
            )

        base_counts = [
            F.length(text) - n_spaces - F.length(other_chars),
            n_spaces + count_class(r"\x09-\x0D"),
        ]
        return _append_remainder(
            F.array(*base_counts, *map(count_class, EXTRA_CHAR_CLASSES)), F.length(text)
        )

    # Strip a-z and spaces first, which leaves little text to scan for the other classes.
    other_chars = F.array_join(F.regexp_extract_all(text, F.lit(r"[^a-z\x20]+"), 0), "")
    return bind_once(
        _count_occurrences(text, F.lit(" ")),
        lambda n: bind_once(other_chars, lambda s: build_histogram(n, s)),
    )


def _count_common_words(tokens: Column) -> Column:
    """Count each of the reference's common words, with a final count for all other words."""

    def pad_with_spaces(text: Column) -> Column:
        return F.concat(F.lit(" "), text, F.lit(" "))

    common_counts = bind_once(
        pad_with_spaces(F.array_join(tokens, "  ")),
        lambda text: F.transform(
            "common_words", lambda word: _count_occurrences(text, pad_with_spaces(word))
        ),
    )
    return _append_remainder(common_counts, F.size(tokens))


def _count_occurrences(text: Column, substring: Column) -> Column:
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, substring, F.lit(""))
    )
    return F.call_function("div", removed_bytes, F.octet_length(substring))


def _measure_word_repetition(tokens: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicates adjacent, which avoids quadratic time on long texts. All n-grams are
    first sorted as longs, with the hash in the high bits and the start index in the low bits. Only
    those that share a hash are then sorted and compared as text.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [
            tokens[start + shift] if shift else tokens[start]
            for shift in range(REPEAT_WINDOW)
        ]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def filter_sorted(sorted_values: Column) -> Column:
            def is_duplicate(x: Column, i: Column) -> Column:
                prev_key, next_key = (
                    key(F.get(sorted_values, i + offset)) for offset in (-1, 1)
                )
                return (key(x) == prev_key) | (key(x) == next_key)

            return F.filter(sorted_values, is_duplicate)

        return bind_once(F.sort_array(values), filter_sorted)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return total(F.transform(starts, count_new_words), "long")

    hashed = F.transform(
        F.sequence(F.lit(0), F.size(tokens) - REPEAT_WINDOW),
        lambda start: F.shiftleft(F.xxhash64(*get_ngram(start)), 32) + start,
    )
    candidates = F.transform(
        find_duplicates(hashed, lambda packed: F.shiftright(packed, 32)), unpack_ngram
    )
    repeated = find_duplicates(candidates, lambda ngram: ngram["phrase"])
    count = bind_once(F.sort_array(repeated["start"]), count_covered_words)
    return F.when(F.size(tokens) > REPEAT_WINDOW, count).otherwise(0)


def _append_remainder(counts: Column, total_count: Column) -> Column:
    return bind_once(
        counts, lambda arr: F.concat(arr, F.array(total_count - total(arr, "long")))
    )


def _normalise_counts(counts: Column) -> Column:
    return bind_once(
        counts,
        lambda arr: bind_once(
            total(arr), lambda n: F.transform(arr, lambda x: F.try_divide(x, n))
        ),
    )
