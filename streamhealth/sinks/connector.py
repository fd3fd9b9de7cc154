"""Generic sink for any external store that has a Spark data source."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from streamhealth.frames import collect_distinct_values
from streamhealth.scratch import materialize


@dataclass(frozen=True)
class Connector:
    """A data source format and its options, with ``{namespace}`` and ``{table}`` placeholders.

    For files, use e.g. ``Connector("orc", {"path": "/details/{namespace}/{table}"})``. Cassandra
    requires the format ``org.apache.spark.sql.cassandra``, the options ``keyspace`` and ``table``,
    and its connector JAR on the Spark classpath. Whether task retries are idempotent depends on
    the data source.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def append(self, namespace: str, table: str, df: DataFrame) -> int:
        """Append materialized rows and return their count. A failure may leave a partial write."""
        options = self._options(namespace, table)
        df.write.format(self.format).options(**options).mode("append").save()
        return df.count()

    def append_missing(
        self, namespace: str, table: str, df: DataFrame, key_cols: Sequence[str]
    ) -> int:
        """Resume an interrupted :meth:`append` by writing only rows whose keys are missing.

        The first key column must have low cardinality in ``df``. Its values are pushed down as a
        filter on the target table, so stores that support predicate pushdown skip the other rows.
        Nothing is deleted or overwritten.
        """
        self.append(namespace, table, df.limit(0))
        existing_df = self.read(df.sparkSession, namespace, table, df.schema).select(
            *key_cols
        )
        # Materialize the existing keys so that a retried task doesn't see rows added by this write.
        existing_df = materialize(
            existing_df.filter(
                F.col(key_cols[0]).isin(collect_distinct_values(df, key_cols[0]))
            )
        )
        missing_df = df.join(existing_df, list(key_cols), "left_anti").select(
            *df.columns
        )
        return self.append(namespace, table, missing_df)

    def read(
        self, spark: SparkSession, namespace: str, table: str, schema: StructType
    ) -> DataFrame:
        options = self._options(namespace, table)
        return spark.read.format(self.format).schema(schema).options(**options).load()

    def _options(self, namespace: str, table: str) -> dict[str, str]:
        return {
            name: value.replace("{namespace}", namespace).replace("{table}", table)
            for name, value in self.options.items()
        }
