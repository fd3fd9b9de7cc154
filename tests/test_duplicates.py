import pytest
from pyspark.sql import functions as F

from streamhealth.operators.duplicates import find_duplicate_deliveries
from tests.compare import assert_rows
from tests.rows import feed, report


def colliding_hash(*columns):
    return F.lit(0)


@pytest.mark.parametrize("row_hash", [F.xxhash64, colliding_hash])
def test_duplicate_detection_is_exact_despite_hash_collisions(spark, row_hash):
    a, b = report(0), report(5)
    rows_by_delivery = {
        1: [a, a, b],
        2: [b, a, a],
        3: [a, b, b],
        4: [b, b, a],
        5: [a, b, a],
        6: [report(c_facility=None, c_region="x")],
        7: [report(c_facility="x", c_region=None)],
        8: [report(c_facility="", c_region="x")],
        9: [report(c_facility="x", c_region=None)],
    }
    rows = [
        {**row, "delivery_id": delivery_id}
        for delivery_id, reports in rows_by_delivery.items()
        for row in reports
    ]
    duplicates_df = find_duplicate_deliveries(feed(spark, rows), row_hash)
    assert_rows(duplicates_df, [(2, 1, 3), (4, 3, 3), (5, 1, 3), (9, 7, 1)])
