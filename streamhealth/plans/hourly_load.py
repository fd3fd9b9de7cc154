"""Incremental hourly load of a feed's deliveries, with an archive of their raw rows."""

from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import Feed
from streamhealth.frames import run_concurrently, collect_distinct_values, union_all
from streamhealth.functions.text import name_dates
from streamhealth.operators.event_time import utc_today
from streamhealth.operators.facts import PER_DELIVERY, REJECT_REASONS, FactModel
from streamhealth.plans.ledger import Claim, filter_by_feed, ingest_new_deliveries
from streamhealth.plans.retention import RETENTION_DAYS, is_expired
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse


@dataclass(frozen=True)
class FeedTables:
    """The tables that the hourly load maintains for a feed."""

    ledger: TableSpec
    audit: TableSpec
    facts: TableSpec
    rejects: TableSpec
    archive: TableSpec
    expired: TableSpec
    withdrawn: TableSpec

    @classmethod
    def of(cls, feed: Feed) -> "FeedTables":
        return cls(
            ledger=TableSpec(f"{feed.name}_loaded_deliveries"),
            audit=TableSpec(f"{feed.name}_delivery_audit"),
            facts=TableSpec(f"{feed.name}_facts", sliced_by="date_key"),
            rejects=TableSpec(f"{feed.name}_rejects"),
            archive=TableSpec(
                f"{feed.name}_archive", sliced_by="name_dates", regroup=False
            ),
            expired=TableSpec(f"{feed.name}_expired_deliveries"),
            withdrawn=TableSpec(f"{feed.name}_withdrawn_deliveries"),
        )

    @property
    def history(self) -> list[TableSpec]:
        """The tables that gain a partition with every run or cleanup."""
        return [self.ledger, self.audit, self.rejects, self.expired, self.withdrawn]


def load_new_deliveries(
    warehouse: Warehouse,
    model: FactModel,
    rows: DataFrame,
    deliveries: DataFrame,
    run_number: int | None = None,
) -> int:
    """Load the listed deliveries that are not yet loaded and return the number of facts written.

    Each delivery is aggregated separately, so late rows and re-exports add more facts to a bucket.
    Rows are skipped until their delivery is listed. A delivery is loaded only once, even across
    concurrent runs, so list it only after all of its rows have landed, and open ``deliveries``
    before ``rows``. The audit table records it under the scheduler's ``run_number``, which defaults
    to the last recorded run number plus one.
    """
    tables = FeedTables.of(model.feed)
    listed_df = filter_by_feed(deliveries, model.feed.name).withColumn(
        "name_dates", _filename_dates_key()
    )

    def get_candidates() -> DataFrame:
        if not warehouse.exists(tables.withdrawn):
            return listed_df
        return listed_df.join(
            warehouse.read(tables.withdrawn), "delivery_id", "left_anti"
        )

    def write_batch(load: Load, new: Claim) -> int:
        facts_task = partial(write_facts, load, model, new.rows_of(rows))
        archive_task = partial(_write_archive, load, tables.archive, new, rows)
        fact_count, _ = run_concurrently(warehouse.spark, [facts_task, archive_task])
        _write_audit(load, tables, new, run_number)
        return fact_count

    with warehouse.turn():
        return sum(
            ingest_new_deliveries(
                warehouse,
                tables.ledger,
                get_candidates,
                write_batch,
                tables.history[1:],
            )
        )


def write_facts(load: Load, model: FactModel, rows: DataFrame) -> int:
    """Append one fact per delivery and group, and quarantine invalid groups, in one pass."""
    tables = FeedTables.of(model.feed)
    aggregated_df = model.rollup(rows, PER_DELIVERY)
    fact_date = F.when(F.isnull("reject_reason"), F.col("date_key")).alias("fact_date")
    target_table = F.when(F.isnull("fact_date"), tables.rejects.name).otherwise(
        tables.facts.name
    )
    # Shuffle and sort only the aggregates for the write. Derived columns are added afterwards.
    rebalanced_df = (
        model.judge(aggregated_df)
        .select(fact_date, *aggregated_df.columns)
        .hint("rebalance", "fact_date")
    )
    groups_df = with_merge_count(
        model.judge(rebalanced_df.sortWithinPartitions(target_table, "fact_date"))
    )
    columns_by_table = {
        tables.facts: model.facts_of(groups_df, PER_DELIVERY, "merged_facts").columns,
        tables.rejects: model.rejects_of(groups_df, PER_DELIVERY).columns,
    }
    return load.append_split(
        groups_df, target_table, columns_by_table, regrouped_by="fact_date"
    ).counts[tables.facts]


def with_merge_count(facts_df: DataFrame) -> DataFrame:
    """Add a ``merged_facts`` count of 1, which compaction sums when it merges facts."""
    return facts_df.withColumn("merged_facts", F.lit(1).cast("long"))


def expire_archive(
    warehouse: Warehouse,
    feed: Feed,
    run_date: date | None = None,
    age_days: int = RETENTION_DAYS,
    catch_up: bool = False,
) -> int:
    """Delete expired deliveries from the archive table and return how many were deleted.

    The archive is partitioned by the dates in the file names, so no row is read or rewritten. Facts
    and ledger entries are retained, which prevents an expired delivery from being reloaded.
    """
    tables = FeedTables.of(feed)
    run_date = run_date or utc_today()
    cutoff_date = run_date - timedelta(days=age_days)

    def expire_deliveries(load: Load) -> int:
        expired_df = load.published(tables.ledger).filter(
            is_expired(F.col("file_name"), cutoff_date, catch_up)
        )
        if warehouse.exists(tables.expired):
            expired_df = expired_df.join(
                load.published(tables.expired), "delivery_id", "left_anti"
            )
        expiry_log_df = expired_df.select(
            "delivery_id", "name_dates", F.lit(run_date).alias("expired_on")
        )
        expired_count = load.append(tables.expired, expiry_log_df)
        load.clear(
            tables.archive,
            collect_distinct_values(load.written(tables.expired), "name_dates"),
        )
        return expired_count

    return warehouse.apply(expire_deliveries)


def summarize_delivery_outcomes(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return each loaded delivery's run, rows read, fact count and rejected groups by reason."""
    tables = FeedTables.of(feed)
    snapshot = warehouse.snapshot()
    audit_df = snapshot.read(tables.audit).select(
        "delivery_id", "run_number", "rows_read"
    )
    loaded_df = audit_df.join(snapshot.read(tables.ledger), "delivery_id", "left_semi")
    reject_counts_df = (
        snapshot.read(tables.rejects)
        .groupBy("delivery_id")
        .agg(
            *(
                F.count_if(F.col("reject_reason") == reason).alias(reason)
                for reason in REJECT_REASONS
            )
        )
    )
    fact_counts_df = with_row_counts(loaded_df, fact_rows=snapshot.read(tables.facts))
    return fact_counts_df.join(reject_counts_df, "delivery_id", "left").fillna(0)


def with_row_counts(deliveries: DataFrame, **named_dfs: DataFrame) -> DataFrame:
    """Add one column per keyword argument, holding that DataFrame's row count per delivery."""
    tagged_dfs = (
        df.select("delivery_id", F.lit(name).alias("of"))
        for name, df in named_dfs.items()
    )
    count_exprs = (F.count_if(F.col("of") == name).alias(name) for name in named_dfs)
    counts_df = union_all(tagged_dfs).groupBy("delivery_id").agg(*count_exprs)
    return deliveries.join(counts_df, "delivery_id", "left").fillna(0, list(named_dfs))


def build_delivery_inventory(
    warehouse: Warehouse, feed: Feed, summed: str
) -> DataFrame:
    """Return each loaded delivery's expiry flag, archive and fact counts, and ``summed`` total."""
    tables = FeedTables.of(feed)
    snapshot = warehouse.snapshot()
    archive_by_delivery = snapshot.read(tables.archive).groupBy("delivery_id")
    facts_by_delivery = snapshot.read(tables.facts).groupBy("delivery_id")
    loaded_df = snapshot.read(tables.ledger).select("delivery_id")
    has_expired_table = warehouse.exists(tables.expired)
    expired_df = (
        snapshot.read(tables.expired) if has_expired_table else loaded_df.limit(0)
    )
    expired_flags_df = expired_df.select("delivery_id", F.lit(True).alias("expired"))
    return (
        loaded_df.join(expired_flags_df, "delivery_id", "left")
        .join(
            archive_by_delivery.agg(F.count("*").alias("archived_rows")),
            "delivery_id",
            "left",
        )
        .join(
            facts_by_delivery.agg(
                F.count("*").alias("fact_rows"), F.sum(summed).alias("fact_total")
            ),
            "delivery_id",
            "left",
        )
        .fillna({"expired": False, "archived_rows": 0, "fact_rows": 0, "fact_total": 0})
    )


def _write_archive(load: Load, archive: TableSpec, new: Claim, rows: DataFrame) -> None:
    """Write each archive partition separately to avoid sorting the raw rows by partition."""
    # With no deliveries, write an empty partition so that the table is still created.
    claims = new.split_by("name_dates") or {"undated": new}
    partition_dfs = {
        dates_key: claim.rows_of(rows).withColumn("name_dates", F.lit(dates_key))
        for dates_key, claim in claims.items()
    }
    load.append_slices(archive, partition_dfs)


def _write_audit(
    load: Load, tables: FeedTables, new: Claim, run_number: int | None
) -> None:
    """Append per-delivery row counts of the load's output, scanning only ``delivery_id``."""
    if run_number is None:
        run_number = load.marks.get(tables.audit.name, 0) + 1
    load.marks[tables.audit.name] = run_number
    loaded_df = new.deliveries.select(
        "delivery_id",
        F.lit(run_number).alias("run_number"),
        F.lit(load.number).alias("loaded_by"),
    )
    audit_df = with_row_counts(
        loaded_df,
        rows_read=load.written(tables.archive),
        facts_written=load.written(tables.facts),
        groups_rejected=load.written(tables.rejects),
    )
    load.append(tables.audit, audit_df.coalesce(1))


def _filename_dates_key() -> Column:
    """Build a partition key from a file name's dates. Deliveries that share it expire together."""
    dates = name_dates(F.col("file_name")).cast("array<string>")
    dates_key = F.replace(F.array_join(dates, "_"), F.lit("-"))
    return F.coalesce(F.nullif(dates_key, F.lit("")), F.lit("undated"))
