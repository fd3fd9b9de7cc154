"""Column expressions that test whether a token looks like a random string in a known encoding."""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamhealth.llm.columns import bind_once, total

_DIGITS = string.digits
_LOWER = string.ascii_lowercase
_UPPER = string.ascii_uppercase

# Ordered smallest to largest. A token's encoding is the first one containing all its characters.
ALPHABETS = {
    "decimal": _DIGITS,
    "hex": _DIGITS + "abcdef",
    "upper_hex": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "upper_base36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _UPPER + _LOWER + _DIGITS + "+/",
    "base64url": _UPPER + _LOWER + _DIGITS + "-_",
}
_CHAR_CLASS_PATTERNS = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
_MIN_P_VALUE = 1e-300


def infer_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers the token, or null if none does.

    Letter-only tokens are classified as base62. Random strings in a smaller alphabet almost always
    contain a digit, and a long word would otherwise be misclassified as base32 or base36.
    """
    encoding = F.when(token.rlike(r"^[A-Za-z]+\z"), "base62")
    for name, alphabet in ALPHABETS.items():
        char_class = alphabet.replace("-", r"\-")
        encoding = encoding.when(token.rlike(rf"^[{char_class}]+\z"), name)
    return encoding


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """Return a struct of four p-values, where small values suggest the token is not random.

    ``symbols`` and ``kinds`` are chi-squared uniformity tests over the alphabet and over its
    character classes (digits, uppercase, lowercase and punctuation); the latter retains its power
    on short tokens. ``runs`` counts transitions between the two halves of the alphabet, and
    ``serial`` measures the correlation between adjacent symbols.
    """
    alphabet_map = F.create_map(
        *(F.lit(text) for pair in ALPHABETS.items() for text in pair)
    )

    def compute_p_values(alphabet: Column) -> Column:
        symbols = F.transform(F.split(token, ""), lambda c: F.position(c, alphabet) - 1)
        return bind_once(
            symbols,
            lambda indices: F.struct(
                _symbol_uniformity_test(indices, F.length(alphabet)).alias("symbols"),
                _char_class_uniformity_test(token, alphabet).alias("kinds"),
                _runs_test(indices, F.length(alphabet)).alias("runs"),
                _serial_correlation_test(indices, F.length(alphabet)).alias("serial"),
            ),
        )

    return bind_once(alphabet_map[encoding], compute_p_values)


def combined_p_value(test_results: Column) -> Column:
    """Combine the four p-values from ``run_randomness_tests`` using Fisher's method."""

    def combine(results: Column) -> Column:
        p_values = F.array(
            results["symbols"], results["kinds"], results["runs"], results["serial"]
        )
        neg_log_sum = total(
            F.transform(p_values, lambda p: -F.ln(F.greatest(p, F.lit(_MIN_P_VALUE))))
        )
        return bind_once(
            neg_log_sum, lambda x: F.exp(-x) * (1 + x + x * x / 2 + x * x * x / 6)
        )

    return bind_once(test_results, combine)


def _symbol_uniformity_test(symbols: Column, alphabet_size: Column) -> Column:
    length = F.size(symbols)
    squared_counts = F.transform(
        F.array_distinct(symbols),
        lambda s: F.pow(length - F.size(F.array_remove(symbols, s)), 2),
    )
    return _chi_squared_tail(
        total(squared_counts) * alphabet_size / length - length, alphabet_size - 1
    )


def _char_class_uniformity_test(token: Column, alphabet: Column) -> Column:
    def compute_term(pattern: Column) -> Column:
        expected_fraction = F.regexp_count(alphabet, pattern) / F.length(alphabet)
        return F.try_divide(
            F.pow(F.regexp_count(token, pattern), 2),
            expected_fraction * F.length(token),
        )

    def compute_p_value(terms: Column) -> Column:
        statistic = total(terms) - F.length(token)
        return F.when(
            F.size(terms) > 1, _chi_squared_tail(statistic, F.size(terms) - 1)
        ).otherwise(1)

    return bind_once(
        F.array_compact(
            F.transform(F.array(*map(F.lit, _CHAR_CLASS_PATTERNS)), compute_term)
        ),
        compute_p_value,
    )


def _runs_test(symbols: Column, alphabet_size: Column) -> Column:
    """Return the two-sided p-value of a runs test over the two halves of the alphabet.

    Every alphabet has an even size, so each step starts a new run with probability 0.5.
    """
    num_steps = F.size(symbols) - 1
    transitions = F.filter(
        symbols,
        lambda s, i: (2 * s < alphabet_size)
        != (2 * F.get(symbols, i + 1) < alphabet_size),
    )
    return 2 * _normal_tail(
        F.abs(2 * F.size(transitions) - num_steps) / F.sqrt(num_steps)
    )


def _serial_correlation_test(symbols: Column, alphabet_size: Column) -> Column:
    mean = (alphabet_size - 1) / 2
    variance = (alphabet_size * alphabet_size - 1) / 12
    products = F.transform(
        symbols,
        lambda s, i: F.coalesce((s - mean) * (F.get(symbols, i + 1) - mean), F.lit(0)),
    )
    return 2 * _normal_tail(
        F.abs(total(products)) / variance / F.sqrt(F.size(symbols) - 1)
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper tail using the Wilson-Hilferty cube-root transformation."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) using formula 26.2.16 of Abramowitz and Stegun."""

    def compute_tail(x: Column) -> Column:
        t = 1 / (1 + 0.33267 * F.abs(x))
        density = F.exp(-x * x / 2) / math.sqrt(2 * math.pi)
        upper_tail = density * t * (0.4361836 + t * (-0.1201676 + t * 0.9372980))
        return F.when(x >= 0, upper_tail).otherwise(1 - upper_tail)

    return bind_once(z, compute_tail)
