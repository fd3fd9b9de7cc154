"""SQL database sink built on Spark's JDBC connector.

Spark commits each task independently, so a failed job would leave a partial write, and a task
retried after its commit would insert duplicates. To avoid this, rows are written to a staging table
first, then copied to the target table in a single statement that is committed only if the row count
matches the source DataFrame.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from streamhealth import scratch
from streamhealth.frames import collect_distinct_values, create_metadata_df

URL_SETTING = "spark.streamhealth.jdbc.url"
STAGING_ATTEMPTS = 3
RECEIPTS_TABLE_PATTERN = "{table}_receipts"

# Disable predicate pushdown: some databases can't compare the CLOB columns Spark uses for strings.
_READ_OPTIONS = {"pushDownPredicate": "false", "fetchsize": "10000"}
# SQLSTATE class for integrity constraint violations.
_CONSTRAINT_VIOLATION_SQLSTATE = "23"


class _DuplicateReceiptError(Exception):
    """Raised when a concurrent job has already committed one of the receipts being inserted."""


@dataclass(frozen=True)
class Database:
    """A JDBC database and its connection settings. The user needs permission to create tables.

    Attributes:
        url: the JDBC URL. The driver JAR must be on the Spark classpath.
        properties: user, password and any other Spark JDBC options.
        connections: maximum number of concurrent tasks per table.
        batch_size: number of rows per insert batch.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000

    @classmethod
    def of_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured in ``URL_SETTING``, falling back to an embedded one."""
        url = spark.conf.get(URL_SETTING, None)
        return cls(url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an empty embedded Derby database. Requires a local session."""
        db_uri = urlparse(scratch.new_scratch_path(spark, "database"))
        if not scratch.is_local_mode(spark) or db_uri.scheme not in ("", "file"):
            raise RuntimeError(
                f"an embedded database needs a local session; set {URL_SETTING}"
            )
        # Additional writers to the same Derby table would only block each other.
        return cls(
            f"jdbc:derby:{db_uri.path};create=true", connections=2, batch_size=1000
        )

    def append(self, table: str, df: DataFrame) -> int:
        """Atomically append rows to a table and return the number written. Raises on failure.

        The table is created if it does not exist, and existing rows are preserved. ``df`` is
        counted before it is written, so cache it if it is expensive to compute.
        """
        return self._append(table, df, receipts=[])

    def append_once(self, table: str, df: DataFrame, key: str) -> int:
        """Idempotently :meth:`append` rows, skipping deliveries that are already loaded.

        The ``key`` column holds each row's delivery ID. IDs are recorded in ``<table>_receipts`` in
        the same transaction as the rows, so a failed job can safely retry with the same input. The
        ID is that table's primary key, so if two jobs load the same delivery concurrently, only
        one commits it.
        """
        spark = df.sparkSession
        receipts_table = RECEIPTS_TABLE_PATTERN.format(table=table)
        # CREATE TABLE fails if the table exists. Any other failure surfaces in the read below.
        with suppress(Py4JJavaError), self._connection(spark) as connection:
            table_ddl = f"{receipts_table} (RECEIPT VARCHAR(255) PRIMARY KEY)"
            connection.createStatement().executeUpdate(f"CREATE TABLE {table_ddl}")
        options = {**_READ_OPTIONS, **self.properties}
        loaded_ids_df = spark.read.jdbc(
            self.url, receipts_table, properties=options
        ).toDF(key)
        receipts = collect_distinct_values(
            df.select(key).distinct().join(loaded_ids_df, key, "left_anti"), key
        )
        new_df = df.join(
            create_metadata_df(spark, zip(receipts), f"{key} string"), key, "left_semi"
        )
        try:
            return self._append(table, new_df.drop(key), receipts)
        except _DuplicateReceiptError:
            return self.append_once(table, df, key)

    def read_facts(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a fact table over parallel JDBC connections, partitioned by hour of day."""
        return spark.read.jdbc(
            self.url,
            table,
            column="HOUR_KEY",
            lowerBound=0,
            upperBound=24,
            numPartitions=self.connections,
            properties={**_READ_OPTIONS, **self.properties},
        )

    def _append(self, table: str, df: DataFrame, receipts: Sequence[str]) -> int:
        spark = df.sparkSession
        # Write an empty DataFrame with the same columns, all nullable, to create or validate the table.
        self._write(
            table, create_metadata_df(spark, [], ", ".join(map(" ".join, df.dtypes)))
        )
        expected_count = df.count()
        for _ in range(STAGING_ATTEMPTS):
            with self._staging_table(spark) as staging_table:
                self._write(staging_table, df)
                with self._transaction(spark) as connection:
                    _insert_receipts(connection, table, receipts)
                    if (
                        _copy_rows(connection, staging_table, table, df.columns)
                        == expected_count
                    ):
                        connection.commit()
                        return expected_count
        raise RuntimeError(
            f"tasks kept repeating their rows, so nothing was added to {table}"
        )

    def _write(self, table: str, df: DataFrame) -> None:
        options = {
            "batchsize": str(self.batch_size),
            "numPartitions": str(self.connections),
        }
        df.write.jdbc(self.url, table, "append", {**options, **self.properties})

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Yield a connection whose transaction is rolled back unless the caller commits it."""
        with self._connection(spark) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    @contextmanager
    def _staging_table(self, spark: SparkSession) -> Iterator[str]:
        name = f"STAGING_{uuid.uuid4().hex[:20].upper()}"
        try:
            yield name
        finally:
            # The table may not exist if the write failed early. Don't mask the original error.
            with suppress(Py4JJavaError), self._connection(spark) as connection:
                connection.createStatement().executeUpdate(f"DROP TABLE {name}")

    @contextmanager
    def _connection(self, spark: SparkSession) -> Iterator[JavaObject]:
        jdbc_properties = spark._jvm.java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, jdbc_properties
        )
        try:
            yield connection
        finally:
            connection.close()


def _copy_rows(
    connection: JavaObject, source: str, target: str, columns: Sequence[str]
) -> int:
    quote = connection.getMetaData().getIdentifierQuoteString()
    column_list = ", ".join(f"{quote}{column}{quote}" for column in columns)
    statement = (
        f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {source}"
    )
    return connection.createStatement().executeUpdate(statement)


def _insert_receipts(
    connection: JavaObject, table: str, receipts: Sequence[str]
) -> None:
    if not receipts:
        return
    receipts_table = RECEIPTS_TABLE_PATTERN.format(table=table)
    statement = connection.prepareStatement(f"INSERT INTO {receipts_table} VALUES (?)")
    # Insert in sorted order to avoid deadlocks between concurrent jobs.
    for receipt in sorted(receipts):
        statement.setString(1, receipt)
        try:
            statement.executeUpdate()
        except Py4JJavaError as error:
            if (error.java_exception.getSQLState() or "").startswith(
                _CONSTRAINT_VIOLATION_SQLSTATE
            ):
                raise _DuplicateReceiptError from error
            raise
