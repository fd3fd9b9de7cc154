"""Catalog operations for partitioned tables whose partitions point to pre-written directories.

Partition names use the ``SHOW PARTITIONS`` format, e.g. ``date_key=20200301/load_id=7``. Partition
values must be integers or simple identifiers.
"""

import re
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from streamhealth.sources.files import make_directory

#: Placeholder for null values in partition names and partition directory names.
NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class ConcurrentLoadError(RuntimeError):
    """Raised when another load was published after this one started. No changes were applied."""


class Catalog:
    """Wrapper around one database in the session catalog, created if it does not exist."""

    def __init__(
        self, spark: SparkSession, database: str, location: str | None = None
    ) -> None:
        self.spark = spark
        self.database = validate_identifier(database)
        self._run(
            f"CREATE DATABASE IF NOT EXISTS `{database}` {_location_clause(location)}"
        )

    @property
    def location(self) -> str:
        return unquote(self.spark.catalog.getDatabase(self.database).locationUri)

    def table_names(self) -> list[str]:
        tables = self._run(f"SHOW TABLES IN `{self.database}`")
        return [table.tableName for table in tables if not table.isTemporary]

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def is_external(self, table: str) -> bool:
        return self.spark.catalog.getTable(self._name(table)).tableType == "EXTERNAL"

    def was_created_here(self, table: str) -> bool:
        """Return whether the table was created by :meth:`create` rather than by another tool."""
        (loaded_by,) = self._run(
            f"SHOW TBLPROPERTIES {self._name(table)} ('loaded_by')"
        )
        return loaded_by.value == "streamhealth"

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def create(
        self,
        table: str,
        schema_ddl: str,
        partition_cols: Sequence[str],
        path: str | None,
        file_format: str = "parquet",
    ) -> None:
        """Create a table if it does not exist. Without a ``path``, it is a managed table."""
        if path:
            make_directory(self.spark, path)
        try:
            self._run(
                f"CREATE TABLE IF NOT EXISTS {self._name(table)} ({schema_ddl}) USING {file_format}"
                f" PARTITIONED BY ({', '.join(partition_cols)}) {_location_clause(path)}"
                " TBLPROPERTIES ('loaded_by' = 'streamhealth')"
            )
        except AnalysisException:
            if not self.exists(table):
                raise

    def folder_of(self, table: str, partition: str = "") -> str:
        details = self._run(
            f"DESCRIBE EXTENDED {self._name(table)} {_partition_clause(partition)}"
        )
        return next(row.data_type for row in details if row.col_name == "Location")

    def partitions(self, table: str, partial_spec: str = "") -> list[str]:
        """List a table's partitions, optionally filtered by a partial spec like ``load_id=7``."""
        rows = self._run(
            f"SHOW PARTITIONS {self._name(table)} {_partition_clause(partial_spec)}"
        )
        return [partition for (partition,) in rows]

    def attach(self, table: str, partition_paths: Mapping[str, str]) -> None:
        """Idempotently register partitions from a mapping of partition name to directory.

        Some catalogs repoint an existing partition to the new directory, so concurrent writers
        must use :meth:`claim`.
        """
        if partition_paths:
            clauses = " ".join(
                f"{_partition_clause(name)} {_location_clause(path)}"
                for name, path in partition_paths.items()
            )
            self._add(f"ALTER TABLE {self._name(table)} ADD IF NOT EXISTS {clauses}")

    def claim(self, table: str, partition: str, path: str) -> bool:
        """Atomically add a partition. Return True if added, or False if it already exists."""
        clause = f"{_partition_clause(partition)} {_location_clause(path)}"
        return self._add(f"ALTER TABLE {self._name(table)} ADD {clause}")

    def drop(self, table: str, partitions: Collection[str]) -> None:
        """Drop partitions from a table. Data files are deleted only for managed tables."""
        if partitions:
            clauses = ", ".join(map(_partition_clause, partitions))
            self._run(f"ALTER TABLE {self._name(table)} DROP IF EXISTS {clauses}")

    def _add(self, statement: str) -> bool:
        try:
            self._run(statement)
        except AnalysisException as error:
            if error.getCondition() != "PARTITIONS_ALREADY_EXIST":
                raise
            return False
        return True

    def _run(self, statement: str) -> list[Row]:
        return self.spark.sql(statement).collect()

    def _name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"


def partition_name(**values: object) -> str:
    return "/".join(
        f"{column}={NULL_PARTITION_VALUE if value is None else validate_identifier(str(value))}"
        for column, value in values.items()
    )


def partition_values(partition: str) -> dict[str, str]:
    return dict(segment.split("=") for segment in partition.split("/"))


def partition_name_column(partition_cols: Sequence[str]) -> Column:
    """Return an expression that builds each row's partition name from its partition columns."""
    values = (
        F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION_VALUE))
        for column in partition_cols
    )
    return F.format_string(
        "/".join(f"{column}=%s" for column in partition_cols), *values
    )


def validate_identifier(identifier: str) -> str:
    if not re.fullmatch(r"-?[A-Za-z0-9_]+", identifier):
        raise ValueError(
            f"expected letters, digits and underscores, not {identifier!r}"
        )
    return identifier


def _partition_clause(partition: str) -> str:
    if not partition:
        return ""
    assignments = (
        f"`{column}` = {'NULL' if value == NULL_PARTITION_VALUE else _quote_literal(validate_identifier(value))}"
        for column, value in partition_values(partition).items()
    )
    return f"PARTITION ({', '.join(assignments)})"


def _location_clause(path: str | None) -> str:
    return f"LOCATION {_quote_literal(path)}" if path else ""


def _quote_literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
