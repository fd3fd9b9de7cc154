from unittest.mock import patch

import pytest
from streamhealth.operators.facts import AVAILABILITY_FACTS
from streamhealth.sinks.database import Database
from tests.compare import assert_rows
from tests.rows import feed, report, title

EDGE_TABLE = "w_edge_raw_streams_15m_a"


@pytest.fixture
def database(spark):
    return Database.embedded(spark)


def list_user_tables(spark, database):
    subquery = "(SELECT tablename FROM sys.systables WHERE tabletype = 'T') listing"
    return {
        name.lower() for (name,) in spark.read.jdbc(database.url, subquery).collect()
    }


def test_task_retry_does_not_insert_duplicates(spark, database):
    facts_df = AVAILABILITY_FACTS.facts(feed(spark, [report(0), report(15)]))
    table_df = AVAILABILITY_FACTS.as_table_rows(facts_df, "edge")
    original_write = Database._write
    retries = iter([True])

    def write_with_one_retry(self, table, df):
        original_write(self, table, df)
        if table != EDGE_TABLE and next(retries, False):
            original_write(self, table, table_df.limit(1))

    with patch.object(Database, "_write", write_with_one_retry):
        assert database.append(EDGE_TABLE, table_df) == 2
    assert database.read_facts(spark, EDGE_TABLE).count() == 2
    assert list_user_tables(spark, database) == {EDGE_TABLE}


def test_concurrent_appends_insert_each_delivery_once(spark, database):
    df = spark.range(3).selectExpr("id AS N", "string(id) AS delivery")
    original_append = Database._append

    def append_after_concurrent_write(self, *args):
        with patch.object(Database, "_append", original_append):
            assert database.append_once("numbers", df.filter("N < 2"), "delivery") in (
                2,
                0,
            )
        return original_append(self, *args)

    with patch.object(Database, "_append", append_after_concurrent_write):
        assert database.append_once("numbers", df, "delivery") == 1
    assert_rows(spark.read.jdbc(database.url, "numbers"), zip(range(3)))


def test_failed_write_raises_and_inserts_no_rows(spark, database):
    with database._connection(spark) as connection:
        connection.createStatement().execute(
            "CREATE TABLE checked (N BIGINT CHECK (N < 5))"
        )
    with pytest.raises(Exception, match="check constraint"):
        database.append("checked", spark.range(0, 8, 1, 4).toDF("N"))
    assert spark.read.jdbc(database.url, "checked").count() == 0
    assert list_user_tables(spark, database) == {"checked"}
