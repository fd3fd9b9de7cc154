"""Weighted sampling of reports for long-term storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import repartition_by_keys
from streamhealth.functions.health import is_degraded
from streamhealth.operators.reports import filter_valid_reports

SAMPLE_COLUMNS = (
    *("delivery_id", "component", "time_text", "title", "host"),
    *("error_count", "total_count"),
)
ROWS_PER_CHUNK = 10_000


def downsample_reports(feed: DataFrame, one_in: int = 20, seed: int = 0) -> DataFrame:
    """Keep all degraded reports and one in ``one_in`` of the rest, adding ``sample_weight``.

    Sampling is based on a row hash, so it is deterministic across retries and repartitioning.
    Duplicate rows share a hash, so they are counted and sampled systematically instead: every
    ``one_in``-th copy is kept, starting from an offset derived from the hash.
    """
    if one_in < 1:
        raise ValueError(f"one_in must be at least 1, not {one_in}")
    weight = F.when(is_degraded(), 1).otherwise(one_in)
    hash_offset = F.pmod(
        F.xxhash64(*SAMPLE_COLUMNS, F.lit(seed)), F.col("sample_weight")
    )
    sampled_df = (
        repartition_by_keys(
            filter_valid_reports(feed).select(*SAMPLE_COLUMNS),
            SAMPLE_COLUMNS,
            feed.count(),
        )
        .groupBy(*SAMPLE_COLUMNS)
        .count()
        .withColumn("sample_weight", weight)
        .withColumn(
            "count", F.floor((F.col("count") + hash_offset) / F.col("sample_weight"))
        )
        .filter(F.col("count") > 0)
    )
    dtypes = dict(feed.dtypes)
    return _replicate_rows(sampled_df).select(
        *(F.col(column).cast(dtypes[column]) for column in SAMPLE_COLUMNS),
        "sample_weight",
    )


def _replicate_rows(df: DataFrame) -> DataFrame:
    """Repeat each row ``count`` times, spreading large counts across tasks to avoid skew."""
    offsets = F.sequence(F.lit(0), F.col("count") - 1, F.lit(ROWS_PER_CHUNK))
    chunk_size = F.least(F.col("count") - F.col("offset"), F.lit(ROWS_PER_CHUNK))
    return (
        df.withColumn("offset", F.explode(offsets))
        .repartition(*SAMPLE_COLUMNS, "offset")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), chunk_size)))
    )
