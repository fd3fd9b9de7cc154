"""Quarantine, repair and replay of availability rows with an invalid timestamp or title.

A replay trims both fields and also accepts timestamps with no time zone or with an offset. It
reads only the quarantine table, and removes rows from it in the same load that appends their facts.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import AVAILABILITY
from streamhealth.frames import join_null_safe, alias_columns
from streamhealth.functions import clock
from streamhealth.functions.text import title_id
from streamhealth.operators.facts import (
    AVAILABILITY_FACTS,
    PER_DELIVERY,
    filter_rejected,
)
from streamhealth.plans.hourly_load import FeedTables, with_merge_count, write_facts
from streamhealth.scratch import cached
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

#: Unmodified feed rows with their ``reject_reason``.
QUARANTINE = TableSpec("availability_quarantined_rows")
#: Facts added by replays, each with its ``released_rows`` count.
RELEASES = TableSpec("availability_released_facts")

_MODEL = AVAILABILITY_FACTS
_GROUP_KEYS = (*PER_DELIVERY, *clock.TIME_KEYS, *_MODEL.dimensions)


def store_with_quarantine(warehouse: Warehouse, rows: DataFrame) -> int:
    """Append facts, quarantine rows with an invalid time or ID, and return the quarantined count."""
    validated_df = _with_reject_reason(_MODEL.keyed(rows).filter(_MODEL.in_scope()))

    def write_tables(load: Load) -> int:
        write_facts(load, _MODEL, rows)
        return load.append(
            QUARANTINE,
            filter_rejected(validated_df).select(*rows.columns, "reject_reason"),
        )

    return warehouse.apply(write_tables)


def replay_quarantine(warehouse: Warehouse) -> int:
    """Append facts for the repairable quarantined rows and return the number of facts added.

    Existing facts are unchanged. The remaining rows stay quarantined in their original form with an
    updated reject reason: the row's own, or its group's if the aggregate fails validation.
    """

    def release_repaired_rows(load: Load) -> int:
        quarantined_df = load.published(QUARANTINE).drop("reject_reason")
        repaired_df = _with_reject_reason(_repair_rows(quarantined_df))
        valid_df = repaired_df.filter(F.col("reject_reason").isNull()).drop(
            "reject_reason"
        )
        with cached(_MODEL.judge(_MODEL.sum_up(valid_df, PER_DELIVERY))) as groups_df:
            facts_df = _MODEL.facts_of(groups_df, PER_DELIVERY, "row_count")
            load.append(
                RELEASES, facts_df.withColumnRenamed("row_count", "released_rows")
            )
            time_keys = alias_columns(
                clock.build_time_keys(F.col("bucket") * clock.BUCKET_MINUTES)
            )
            rejected_groups_df = filter_rejected(groups_df).select(
                *_GROUP_KEYS, "reject_reason"
            )
            rejected_group_rows_df = join_null_safe(
                valid_df.select("*", *time_keys), rejected_groups_df, _GROUP_KEYS
            )
            remaining_dfs = [
                df.select("original.*", "reject_reason")
                for df in (filter_rejected(repaired_df), rejected_group_rows_df)
            ]
            load.replace(QUARANTINE, remaining_dfs[0].union(remaining_dfs[1]))
        recovered_df = load.written(RELEASES).drop("released_rows")
        return load.append(
            FeedTables.of(AVAILABILITY).facts, with_merge_count(recovered_df)
        )

    return warehouse.apply(release_repaired_rows)


def _repair_rows(rows: DataFrame) -> DataFrame:
    """Derive keys from the repaired title and timestamp, keeping the raw row in ``original``."""
    trimmed_df = rows.withColumn("original", F.struct("*")).withColumn(
        "title", F.trim("title")
    )
    minute = clock.parse_zoned_minute(F.trim("time_text"))
    return _MODEL.keyed(trimmed_df).withColumn("bucket", clock.minute_to_bucket(minute))


def _with_reject_reason(keyed_df: DataFrame) -> DataFrame:
    reason = F.when(F.col("bucket").isNull(), "bad_time").when(
        ~_MODEL.in_scope() | title_id(F.col("stream_name")).isNull(), "bad_stream_id"
    )
    return keyed_df.withColumn("reject_reason", reason)
