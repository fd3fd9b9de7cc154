"""Tests that job results are unchanged when all executor state is lost between writes."""

import pytest

from streamhealth.queries import loads, quality, trouble
from streamhealth.scratch import cached
from tests import brute_force
from tests.compare import assert_rows

pytestmark = pytest.mark.usefixtures("lose_executors_after_each_write")


def test_cached_rows_are_recomputed_after_executor_loss(spark, tmp_path):
    uuid_expr = "reflect('java.util.UUID', 'randomUUID') AS id"
    with cached(spark.range(1).selectExpr(uuid_expr).repartition(2)) as df:
        original_ids = df.select("id").collect()
        assert df.select("id").collect() == original_ids
        df.write.parquet(str(tmp_path / "rows"))
        assert df.select("id").collect() != original_ids


def test_iterative_job_tolerates_executor_loss(spark, odd_dir):
    expected = brute_force.incidents(brute_force.read_usable_rows(odd_dir))
    assert_rows(trouble.incident_groups(spark, odd_dir), expected)
