"""Transform feed rows into 15-minute facts or unaggregated detail records.

Both feeds follow the same steps, so jobs are written once against :class:`FactModel`: assign rows
to buckets, aggregate by bucket and dimensions, then validate each group. The plan has a single
shuffle, after partial aggregation, so a hot stream or host doesn't cause skew.

A group that fails validation gets the first ``reject_reason`` that applies:

``bad_time``       the timestamp can't be parsed
``bad_stream_id``  there is no valid stream id
``null_count``     a count is null
``null_rate``      the percentage can't be computed
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import AVAILABILITY, SUCCESS, VERSIONED_COMPONENT, Feed
from streamhealth.frames import alias_columns, sums
from streamhealth.functions import clock
from streamhealth.functions.clock import TIME_KEYS
from streamhealth.functions.health import availability
from streamhealth.functions.text import is_stream_title, title_id

PER_COMPONENT = ("component",)
PER_DELIVERY = ("delivery_id", "component")
PER_EXPORT = ("export", "component")
REJECT_REASONS = ("bad_time", "bad_stream_id", "null_count", "null_rate")

# Success facts use this fixed offset all year (no DST), while availability facts use UTC.
SUCCESS_UTC_OFFSET_MINUTES = -5 * 60


class FactModel(ABC):
    """Base class for building facts from a feed. ``by`` lists additional grouping columns."""

    feed: Feed
    #: The dimension columns that, together with the bucket, define a fact's grain.
    dimensions: tuple[str, ...]
    #: The columns that are summed; each sum ignores nulls independently.
    measures: tuple[str, ...]
    #: The measures that count requests.
    counts: tuple[str, ...]
    #: The name of the percentage column in facts and in detail records, respectively.
    metric: str
    detail_metric: str
    #: The fact columns, and their order in the SQL tables that dashboards read.
    fact_columns: tuple[str, ...]
    table_columns: tuple[str, ...]

    @property
    def detail_columns(self) -> tuple[str, ...]:
        shared_columns = (
            column for column in self.fact_columns if column != self.metric
        )
        return *shared_columns, self.detail_metric, "time_text"

    @abstractmethod
    def keyed(self, df: DataFrame) -> DataFrame:
        """Add the dimensions, measures and ``bucket``, which is null for unparseable timestamps."""

    @abstractmethod
    def in_scope(self) -> Column:
        """Return the predicate for in-scope keyed rows or groups. Others are dropped, not rejected."""

    @abstractmethod
    def _stream_id(self) -> Column: ...

    @abstractmethod
    def _metric_of_sums(self) -> Column: ...

    @abstractmethod
    def _metric_of_row(self) -> Column: ...

    @abstractmethod
    def _metric_of_facts(self) -> Column: ...

    def sum_up(self, keyed_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Aggregate by bucket and dimensions, returning time keys, ``row_count`` and the sums."""
        aggregated_df = keyed_df.groupBy(*by, "bucket", *self.dimensions).agg(
            F.count("*").alias("row_count"), *self.measure_sums()
        )
        return aggregated_df.select(
            *by, *_time_key_columns(), *self.dimensions, "row_count", *self.measures
        )

    def measure_sums(self) -> list[Column]:
        """Return a sum per measure. Overflow yields null, so only the affected group is rejected."""
        return [F.try_sum(measure).alias(measure) for measure in self.measures]

    def rollup(self, df: DataFrame, by: Sequence[str] = PER_COMPONENT) -> DataFrame:
        """Aggregate the in-scope rows without validating them."""
        return self.sum_up(self.keyed(df).filter(self.in_scope()), by)

    def judge(self, aggregated_df: DataFrame) -> DataFrame:
        """Validate groups, adding ``stream_id``, the metric and ``reject_reason`` (null if valid)."""
        return self._judged(aggregated_df, self.metric, self._metric_of_sums())

    def facts_of(
        self, validated_df: DataFrame, by: Sequence[str], *extra_columns: str
    ) -> DataFrame:
        return filter_accepted(validated_df).select(
            *by, *self.fact_columns, *extra_columns
        )

    def rejects_of(self, validated_df: DataFrame, by: Sequence[str]) -> DataFrame:
        return filter_rejected(validated_df).select(
            *by,
            *TIME_KEYS,
            *self.dimensions,
            "row_count",
            *self.counts,
            "reject_reason",
        )

    def facts(self, df: DataFrame, by: Sequence[str] = PER_COMPONENT) -> DataFrame:
        """Aggregate the rows and return the groups that pass validation."""
        return self.facts_of(self.judge(self.rollup(df, by)), by)

    def rejects(self, df: DataFrame, by: Sequence[str] = PER_COMPONENT) -> DataFrame:
        """Aggregate the rows and return the groups that fail validation, with their reasons."""
        return self.rejects_of(self.judge(self.rollup(df, by)), by)

    def blanked_facts_of(self, validated_df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return one fact per group, applying :func:`blank_rejected_records` to rejected groups."""
        return blank_rejected_records(
            validated_df.select(*by, *self.fact_columns, "reject_reason"), keep=by
        )

    def judge_rows(self, df: DataFrame, by: Sequence[str] = PER_COMPONENT) -> DataFrame:
        """Validate each in-scope row as a detail record, with its exported rate and timestamp."""
        keyed_df = (
            self.keyed(df).filter(self.in_scope()).select("*", *_time_key_columns())
        )
        validated_df = self._judged(keyed_df, self.detail_metric, self._metric_of_row())
        return validated_df.select(*by, *self.detail_columns, "reject_reason")

    def merge_facts(
        self, facts: DataFrame, by: Sequence[str], *extra_aggs: Column
    ) -> DataFrame:
        """Re-aggregate facts that share a bucket and dimensions, including any ``extra_aggs``."""
        keys = [
            name
            for name in self.fact_columns
            if name not in (*self.counts, self.metric)
        ]
        return facts.groupBy(*by, *keys).agg(
            *sums(*self.counts), self._metric_of_facts().alias(self.metric), *extra_aggs
        )

    def as_table_rows(
        self, facts: DataFrame, component: str, *extra_columns: str
    ) -> DataFrame:
        """Rename the columns of a component's facts to match its fact table schema."""
        column_mapping = {column: column.upper() for column in self.table_columns}
        column_mapping[self.metric] = self.feed.metric_column(component)
        return facts.select(
            *(F.col(column).alias(name) for column, name in column_mapping.items()),
            *extra_columns,
        )

    def from_table_rows(
        self, df: DataFrame, component: str, *extra_columns: str
    ) -> DataFrame:
        """Convert fact table rows back to facts; the inverse of :meth:`as_table_rows`."""
        column_mapping = {column: column.upper() for column in self.fact_columns}
        column_mapping[self.metric] = self.feed.metric_column(component)
        return df.select(
            *extra_columns,
            *(F.col(name).alias(column) for column, name in column_mapping.items()),
        )

    def _judged(
        self, df: DataFrame, metric_name: str, metric_expr: Column
    ) -> DataFrame:
        first_count, second_count = map(F.col, self.counts)
        reject_reason = (
            F.when(F.col("hour_key").isNull(), "bad_time")
            .when(F.col("stream_id").isNull(), "bad_stream_id")
            .when(first_count.isNull() | second_count.isNull(), "null_count")
            .when(F.col(metric_name).isNull(), "null_rate")
        )
        derived_columns = {"stream_id": self._stream_id(), metric_name: metric_expr}
        return df.withColumns(derived_columns).withColumn(
            "reject_reason", reject_reason
        )


class AvailabilityModel(FactModel):
    """Facts per UTC bucket, stream title and location, and per version for the versioned component.

    ``availability`` is a ratio of sums and isn't clamped, so it is negative when errors exceed
    requests. Rows whose title is a bare id, or shorter, are out of scope.
    """

    feed = AVAILABILITY
    dimensions = ("stream_name", "facility", "region", "host", "version")
    measures = counts = ("error_count", "total_count")
    metric = "availability"
    detail_metric = "error_free"
    fact_columns = (
        *TIME_KEYS,
        *("stream_name", "stream_id", "facility", "region", "host", "version"),
        *("error_count", "total_count", "availability"),
    )
    table_columns = (
        *TIME_KEYS,
        *("stream_name", "stream_id", "facility", "region"),
        *("error_count", "total_count", "availability", "host", "version"),
    )

    def keyed(self, df: DataFrame) -> DataFrame:
        is_versioned = F.col("component") == VERSIONED_COMPONENT
        return df.withColumns(
            {
                "bucket": clock.minute_to_bucket(
                    clock.parse_utc_minute(F.col("time_text"))
                ),
                "stream_name": F.col("title"),
                "facility": F.col("c_facility"),
                "region": F.col("c_region"),
                "version": F.when(is_versioned, F.col("app_version")).otherwise(""),
                "error_count": F.col("error_count").cast("long"),
                "total_count": F.col("total_count").cast("long"),
            }
        )

    def in_scope(self) -> Column:
        return is_stream_title(F.col("stream_name"))

    def _stream_id(self) -> Column:
        return title_id(F.col("stream_name"))

    def _metric_of_sums(self) -> Column:
        return availability()

    def _metric_of_row(self) -> Column:
        return F.col("availability_pct")

    def _metric_of_facts(self) -> Column:
        return availability(F.sum("error_count"), F.sum("total_count"))


class SuccessModel(FactModel):
    """Facts per bucket, region, host and stream id, at a fixed offset of UTC-5.

    ``success_rate`` is the **sum** of the row-level rates times 100, as consumers of the fact
    tables expect: rates of 0.75 and 1 give 175. Derive a true percentage from the two counts.

    If ``zone`` is set, buckets use that time zone instead, including daylight saving time, and
    ``utc_offset_minutes`` disambiguates the hour that repeats when DST ends.
    """

    feed = SUCCESS
    measures = ("error_count", "success_count", "rate_sum")
    counts = ("error_count", "success_count")
    metric = detail_metric = "success_rate"

    def __init__(self, zone: str | None = None) -> None:
        self.zone = zone
        self.dimensions = (
            *(["utc_offset_minutes"] if zone else []),
            "region",
            "host",
            "stream_id",
        )
        self.fact_columns = (*TIME_KEYS, *self.dimensions, *self.counts, self.metric)
        self.table_columns = self.fact_columns

    def keyed(self, df: DataFrame) -> DataFrame:
        utc_minute = F.col("utc_minute")
        zone_offset = (
            clock.utc_offset_seconds(utc_minute, self.zone) / 60 if self.zone else None
        )
        return (
            df.withColumn("utc_minute", clock.parse_minute_prefix(F.col("time_text")))
            .withColumn(
                "offset",
                (
                    F.lit(SUCCESS_UTC_OFFSET_MINUTES)
                    if zone_offset is None
                    else zone_offset
                ),
            )
            .withColumns(
                {
                    "bucket": clock.minute_to_bucket(utc_minute + F.col("offset")),
                    "utc_offset_minutes": F.col("offset").cast("int"),
                    "region": F.col("c_region"),
                    "error_count": F.col("failures").cast("long"),
                    "success_count": F.col("successes").cast("long"),
                    "rate_sum": F.col("success_rate"),
                }
            )
            .drop("utc_minute", "offset")
        )

    def in_scope(self) -> Column:
        return F.lit(True)

    def _stream_id(self) -> Column:
        return F.col("stream_id")

    def _metric_of_sums(self) -> Column:
        return F.col("rate_sum") * 100

    def _metric_of_row(self) -> Column:
        return self._metric_of_sums()

    def _metric_of_facts(self) -> Column:
        return F.sum("success_rate")


AVAILABILITY_FACTS = AvailabilityModel()
SUCCESS_FACTS = SuccessModel()
FACT_MODELS = {model.feed.name: model for model in (AVAILABILITY_FACTS, SUCCESS_FACTS)}


def filter_accepted(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def filter_rejected(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("reject_reason").isNotNull())


def blank_rejected_records(validated_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Replace rejected records' values with zeros or empty strings, except in ``keep`` columns.

    This supports consumers that detect failures by counting blank records. The ``reject_reason``
    column is dropped.
    """
    is_valid = F.col("reject_reason").isNull()
    blanked_columns = {
        column: F.when(is_valid, F.col(column)).otherwise(
            "" if dtype == "string" else 0
        )
        for column, dtype in validated_df.dtypes
        if column not in (*keep, "reject_reason")
    }
    return validated_df.select(*keep, *alias_columns(blanked_columns))


def _time_key_columns() -> list[Column]:
    return alias_columns(clock.build_time_keys(F.col("bucket") * clock.BUCKET_MINUTES))
