import math
import random
import statistics

import pytest

from streamhealth.frames import create_metadata_df
from streamhealth.operators.quantiles import (
    SORT_LIMIT,
    compute_medians,
    nearest_rank,
    compute_order_statistics,
)
from tests.compare import assert_rows

PERCENTS = (0, 1, 5, 50, 99, 100)


def generate_value_groups() -> dict[str | None, list[float]]:
    rng = random.Random(5)
    return {
        "even": [rng.random() for _ in range(3000)],
        "lopsided": [
            10 ** rng.uniform(-200, 200) * rng.choice([-1, 1]) for _ in range(60)
        ],
        "tied": [100.0] * 2000 + [100 - rng.expovariate(50) for _ in range(999)],
        "close": [1 + n * 2**-52 for n in range(100)],
        "single": [3.0],
        None: [1.0, 2.0],
    }


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 20], ids=["sorted", "narrowed"])
def test_order_statistics_are_exact(spark, sort_limit):
    rows = [
        (key, value)
        for key, values in generate_value_groups().items()
        for value in [*values, None]
    ]
    positions = {f"p{percent}": nearest_rank(percent) for percent in PERCENTS}
    result = compute_order_statistics(
        create_metadata_df(spark, rows, "key string, x double"),
        ["key"],
        "x",
        positions,
        sort_limit,
    )

    def percentile(values: list[float], percent: int) -> float:
        return sorted(values)[max(math.ceil(len(values) * percent / 100), 1) - 1]

    expected = {
        key: (len(values), *(percentile(values, percent) for percent in PERCENTS))
        for key, values in generate_value_groups().items()
    }
    assert {key: tuple(stats) for key, *stats in result.collect()} == expected


@pytest.mark.parametrize("sort_limit", [SORT_LIMIT, 20], ids=["sorted", "narrowed"])
def test_medians_of_integers(spark, sort_limit):
    rng = random.Random(6)
    values = {
        size: [rng.randrange(2**31) for _ in range(size)]
        for size in (1, 2, 3, 500, 501)
    }
    df = create_metadata_df(
        spark, [(k, x) for k, xs in values.items() for x in xs], "key int, x int"
    )
    assert_rows(
        compute_medians(df, ["key"], "x", "median", sort_limit),
        [(size, size, float(statistics.median(xs))) for size, xs in values.items()],
    )
