from datetime import date

import pytest
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.functions.text import (
    decimal_number,
    is_stream_title,
    name_dates,
    title_id,
    whole_number,
)

CASES = {
    title_id: {
        "c0000000000000000042": 42,
        "c-000000000000000042": -42,
        "c+000000000000000042": 42,
        "c9223372036854775807": 2**63 - 1,
        "c9223372036854775808": None,
        "c 000000000000000042": None,
        "c000000000000000042\n": None,
        "c00000000000000001.5": None,
        "c" + "٣" * 19: None,
    },
    is_stream_title: {"x" * 20: True, "x" * 19: False, "📺" * 19: False, None: False},
    whole_number: {
        "007": 7,
        "+7": 7,
        "-9223372036854775808": -(2**63),
        " 7": None,
        "7.0": None,
    },
    decimal_number: {
        **{"1": 1.0, "-1.5e-3": -0.0015, "2E2": 200.0},
        **dict.fromkeys([".5", "1.", "NaN", "Infinity", "1d", "0x10", "1,204"]),
    },
    name_dates: {
        "a_2020_03_09_to_2020_03_07_.csv": [date(2020, 3, 7), date(2020, 3, 9)],
        "s992020_03_05_1.csv": [date(2020, 3, 5)],
        "a_2020_03_07.csv": [],
        "a_2020_02_30_.csv": [],
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_functions_return_expected_values(spark, function):
    input_df = create_metadata_df(spark, zip(CASES[function]), "text string")
    assert (
        dict(input_df.select("text", function(F.col("text"))).collect())
        == CASES[function]
    )
