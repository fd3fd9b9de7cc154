"""Split a corpus into shards of equal byte size using range partitioning with weighted sampling.

Splitters drawn from size-weighted samples divide the key space into many more ranges than shards,
and oversized ranges are resampled and subdivided. Each range is then sorted independently, and
the exact sizes of the preceding ranges give each row its global offset. No task has to sort a
whole shard.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm.columns import null_to_empty
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.scratch import materialize

RECORD_OVERHEAD_BYTES = 8
MAX_SAMPLE_ROWS = 1_000_000

_SAMPLES_PER_RANGE = 8
_OVERFULL_FACTOR = 4
# A key's high bits come from the group hash and these low bits from the row hash, so a skewed
# group can be split.
_MEMBER_BITS = 22


@dataclass(frozen=True)
class _KeyRanges:
    splitters: np.ndarray
    filled: list[Row]
    total: int
    limit: float


def assign_shards(
    docs: DataFrame,
    shards: int,
    group: str = "text",
    seed: int = 0,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Add ``size`` (bytes), ``shard`` and ``slot`` (contiguous index within the shard) columns.

    Rows are ordered by a seeded hash of the ``group`` column. Rows with the same value go to the
    same shard unless together they exceed ``4 / ranges_per_shard`` of a shard's bytes. A shard
    deviates from the target size by at most that amount or the size of the largest document.
    Results are deterministic regardless of input partitioning.

    Null text counts as zero bytes, but every record adds ``RECORD_OVERHEAD_BYTES``. Null is treated
    as a regular group value. Duplicate rows get separate slots. Small inputs may leave some shards
    empty. A document is never split: it goes to the shard containing its midpoint, or to the later
    shard on an exact boundary. Input columns are preserved unless an output column shares the name.
    """
    if shards < 1 or ranges_per_shard < 1:
        raise ValueError("shards and ranges_per_shard must be positive")
    row_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    group_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), group), _MEMBER_BITS + 2)
    keyed_df = stash_columns(
        docs,
        key=F.shiftleft(group_bits, _MEMBER_BITS)
        + F.pmod(row_hash, F.lit(1 << _MEMBER_BITS)),
        member=row_hash,
        size=F.octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES,
    )
    keys = materialize(keyed_df.select("key", "member", "size"))
    ranges = _choose_ranges(keys, shards * ranges_per_shard)
    min_ranks_df = (
        _with_rank_and_shard(keys, ranges, shards)
        .groupBy("shard")
        .agg(F.min("rank").alias("first"))
    )
    sharded_df = _with_rank_and_shard(keyed_df, ranges, shards).join(
        materialize(min_ranks_df), "shard"
    )
    slot = F.col("rank") - F.col("first")
    return restore_columns(
        sharded_df, docs.columns, size=F.col("size"), shard=F.col("shard"), slot=slot
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _choose_ranges(keys: DataFrame, num_ranges: int) -> _KeyRanges:
    total_bytes = keys.agg(F.sum("size")).first()[0] or 0
    max_bytes = _OVERFULL_FACTOR * total_bytes / num_ranges
    splitters = np.zeros(0, np.int64)
    oversized = {0: Row(bytes=total_bytes, low=0, high=1 << 62)}
    for attempt in count():
        oversized_bytes = sum(stats.bytes for stats in oversized.values())
        sample_size = min(
            (oversized_bytes * num_ranges // max(total_bytes, 1) + 1)
            * _SAMPLES_PER_RANGE,
            MAX_SAMPLE_ROWS // 2,
        )
        oversized_df = keys.filter(_get_range_id(splitters).isin(list(oversized)))
        sample = _draw_weighted_sample(
            oversized_df, oversized_bytes / sample_size, attempt
        )
        boundaries = [splitters]
        sample_range_ids = np.searchsorted(splitters, sample[:, 0], side="right")
        for range_id, stats in oversized.items():
            boundaries.append(
                _compute_range_boundaries(
                    sample[sample_range_ids == range_id],
                    stats,
                    num_ranges / max(total_bytes, 1),
                )
            )
        splitters = np.unique(np.concatenate(boundaries))
        range_stats = (
            keys.groupBy(_get_range_id(splitters).alias("range"))
            .agg(
                F.sum("size").alias("bytes"),
                F.count("*").alias("rows"),
                F.min("key").alias("low"),
                F.max("key").alias("high"),
            )
            .collect()
        )
        oversized = {
            stats.range: stats
            for stats in range_stats
            if stats.bytes > max_bytes and stats.low < stats.high
        }
        if not oversized:
            return _KeyRanges(splitters, sorted(range_stats), total_bytes, max_bytes)


def _draw_weighted_sample(
    keys: DataFrame, bytes_per_sample: float, attempt: int
) -> np.ndarray:
    """Sample keys with probability proportional to size, returning (key, byte weight) pairs."""
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(attempt), "member"), 11) / 2.0**53
    sample = (
        keys.filter(uniform * bytes_per_sample < F.col("size"))
        .groupBy("key")
        .agg(F.sum(F.greatest("size", F.lit(int(bytes_per_sample)))).alias("bytes"))
        .orderBy("key")
        .limit(MAX_SAMPLE_ROWS)
        .toArrow()
    )
    return np.column_stack([sample["key"].to_numpy(), sample["bytes"].to_numpy()])


def _compute_range_boundaries(
    sample: np.ndarray, stats: Row, ranges_per_byte: float
) -> np.ndarray:
    """Return splitters for one range, aligned to group boundaries unless it holds a single group."""
    step = (
        1
        if stats.low >> _MEMBER_BITS == stats.high >> _MEMBER_BITS
        else 1 << _MEMBER_BITS
    )
    split_keys = np.array([stats.low])
    if len(sample):
        cum_weights = np.cumsum(sample[:, 1])
        quantiles = np.linspace(
            0, cum_weights[-1], int(stats.bytes * ranges_per_byte) + 2
        )[1:-1]
        split_keys = np.append(
            split_keys, sample[np.searchsorted(cum_weights, quantiles), 0]
        )
    starts, counts = np.unique(split_keys // step * step, return_counts=True)
    # Isolate any group or key that spans several quantiles. Isolate the first too, for progress.
    return np.concatenate([starts, starts[counts > 1] + step, starts[:1] + step])


def _get_range_id(splitters: np.ndarray) -> Column:
    def search(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(splitters, keys.to_numpy(), side="right"), pa.int64()
        )

    return F.arrow_udf(search, "long")("key")


def _with_rank_and_shard(df: DataFrame, ranges: _KeyRanges, shards: int) -> DataFrame:
    """Add each row's global ``rank`` in key order and the ``shard`` containing its midpoint."""
    sizes = np.array(
        [(stats.bytes, stats.rows) for stats in ranges.filled], np.int64
    ).reshape(-1, 2)
    offsets = (np.cumsum(sizes, axis=0) - sizes).tolist()
    offsets_df = create_metadata_df(
        df.sparkSession,
        [
            (stats.range, *offset)
            for stats, offset in zip(ranges.filled, offsets, strict=True)
        ],
        "range long, bytes_before long, rows_before long",
    )
    df = df.withColumns(
        {
            "range": _get_range_id(ranges.splitters),
            "group": F.shiftright("key", _MEMBER_BITS),
        }
    ).join(F.broadcast(offsets_df), "range")
    row_window = Window.partitionBy("range").orderBy("group", "key", "member")
    group_window = Window.partitionBy("range").orderBy("group")
    df = df.withColumns(
        {
            "rank": F.col("rows_before") + F.row_number().over(row_window),
            "row_end": F.sum("size").over(
                row_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    ).withColumns(
        {
            "group_end": F.sum("size").over(group_window),
            "group_size": F.sum("size").over(group_window.rangeBetween(0, 0)),
        }
    )
    midpoint = F.when(
        F.col("group_size") <= ranges.limit,
        F.col("group_end") - F.col("group_size") / 2,
    ).otherwise(F.col("row_end") - F.col("size") / 2)
    relative_offset = (F.col("bytes_before") + midpoint) / max(ranges.total, 1)
    return df.withColumn("shard", F.floor(relative_offset * shards).cast("int"))
