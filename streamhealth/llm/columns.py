"""Column expressions that several operators share. All are built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of anything but the space and the controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once per row.

    The optimizer may inline a column into a lambda, which then computes it again for every element
    of an array. A lambda's own variable is safe from that.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def extract_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(null_to_empty(text), F.lit(WORD_PATTERN)).cast("long")


def total(numbers: Column, kind: str = "double") -> Column:
    """The sum of an array."""
    return F.aggregate(
        numbers, F.lit(0).cast(kind), lambda so_far, number: so_far + number
    )


def prefix_sums(numbers: Column) -> Column:
    """The inclusive prefix sums of an array, in a logarithmic number of sweeps."""

    def sweep(sums: Column, gap: Column) -> Column:
        return F.transform(
            sums, lambda x, at: x + F.coalesce(F.get(sums, at - gap), F.lit(0))
        )

    return bind_once(
        numbers, lambda values: F.aggregate(_powers_of_two(values), values, sweep)
    )


def prefix_maxima(numbers: Column) -> Column:
    """The inclusive prefix maxima of an array, in a logarithmic number of sweeps."""

    def sweep(maxima: Column, gap: Column) -> Column:
        return F.transform(maxima, lambda x, at: F.greatest(x, F.get(maxima, at - gap)))

    return bind_once(
        numbers, lambda values: F.aggregate(_powers_of_two(values), values, sweep)
    )


def sorted_contains(ascending: Column, value: Column) -> Column:
    """``array_contains`` by binary search, for an ascending array without nulls."""

    def advance(at: Column, step: Column) -> Column:
        return F.when(F.get(ascending, at + step) <= value, at + step).otherwise(at)

    found = F.aggregate(F.reverse(_powers_of_two(ascending)), F.lit(0), advance)
    return F.get(ascending, found).eqNullSafe(value)


def _powers_of_two(array: Column) -> Column:
    """1, 2, 4 and so on, up to the length of the array."""
    exponents = F.sequence(
        F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
    )
    return F.transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
