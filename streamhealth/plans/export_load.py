"""Load CSV exports into one fact table per component.

Each export is aggregated separately, so a bucket that appears in two exports yields two facts. All
exports of a feed are read, aggregated and written in one pass, regardless of the component count.
Audit counts come from the written files, so nothing is cached and no line is parsed twice.

Rejected groups always go to a quarantine table. With ``blank_rejects``, each one also produces a
blank placeholder record in its component's table, for consumers that count those.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import FEEDS, Feed, normalize_component_name, list_components
from streamhealth.frames import (
    run_concurrently,
    alias_columns,
    create_metadata_df,
    union_all,
)
from streamhealth.operators.facts import FACT_MODELS, PER_EXPORT, blank_rejected_records
from streamhealth.plans import outbox
from streamhealth.plans.history import keep_short
from streamhealth.sinks.database import Database
from streamhealth.sinks.warehouse import (
    LOAD_ID,
    NO_TABLE,
    Load,
    Split,
    TableSpec,
    Warehouse,
)
from streamhealth.sources.exports import empty_exports_df, read_exports
from streamhealth.sources.manifest import (
    get_validated_paths,
    list_inbox,
    filter_loadable,
    build_export_manifest,
    build_inbox_manifest,
)

#: One row per loaded or rejected export.
AUDIT = TableSpec("load_audit")

_AUDIT_COUNTS = ("rows_read", "rows_filtered", "facts_written", "groups_rejected")
_DESTINATION = "database"


def fact_table(feed: Feed, component: str) -> TableSpec:
    return TableSpec(feed.fact_table(component), sliced_by="DATE_KEY")


def group_quarantine(feed: Feed) -> TableSpec:
    """Return the feed's rejected-groups table. Columns shared with facts use the same casing."""
    return TableSpec(f"{feed.name}_rejected_export_groups")


def load_component(
    warehouse: Warehouse,
    feed: Feed,
    component: str,
    path: str,
    database: Database | None = None,
    blank_rejects: bool = False,
) -> int:
    """Load the export at ``path`` for a component and return the number of facts written.

    Not idempotent: reloading appends the facts again, as the file at a fixed path changes hourly.

    Raises:
        Refused: the component name or the header is missing or invalid.
    """
    normalize_component_name(component)
    manifest = build_export_manifest(warehouse.spark, feed, component, path)
    return load_exports(warehouse, manifest, database, blank_rejects)[
        feed.fact_table(component)
    ]


def load_exports(
    warehouse: Warehouse,
    manifest: DataFrame,
    database: Database | None = None,
    blank_rejects: bool = False,
) -> dict[str, int]:
    """Load a manifest's exports, which must all be loadable, and return fact counts per table.

    With a ``database``, the facts are also replicated to its tables of the same names. Replication
    runs after the commit, so retrying a failed load cannot create duplicates there.

    Raises:
        Refused: an export failed validation, and nothing was written.
        CopyFailed: the facts were committed but not fully replicated. Retry with
            :func:`resume_copies`.
    """
    feed_components = list(get_validated_paths(manifest))
    row_counts = warehouse.apply(
        lambda load: _write_exports(
            load, manifest, feed_components, bool(database), blank_rejects
        )
    )
    follow_up(warehouse, database)
    return row_counts


def follow_up(warehouse: Warehouse, database: Database | None) -> None:
    """Run the post-load steps: compact history tables if needed and replicate pending loads."""
    keep_short(warehouse, [AUDIT, *map(group_quarantine, FEEDS.values())])
    if database:
        resume_copies(warehouse, database)


def resume_copies(warehouse: Warehouse, database: Database) -> dict[str, int]:
    """Replicate the facts missing from the database and return row counts per table."""
    pending_loads = outbox.get_pending_loads(warehouse, _DESTINATION)
    return outbox.replicate_pending(
        warehouse, _DESTINATION, pending_loads, partial(_send, database)
    )


def load_inbox(
    warehouse: Warehouse, inbox: str, database: Database | None = None
) -> dict[str, int]:
    """Load each inbox export that is not yet in the audit table, exactly once.

    A rejected export is audited and does not block the others. To retry it, deliver it under a
    new name. With a ``database``, facts are replicated as in :func:`load_exports`.
    """
    listing_df = list_inbox(warehouse.spark, inbox)
    row_counts = warehouse.apply(
        lambda load: write_new_exports(load, listing_df, bool(database))
    )
    follow_up(warehouse, database)
    return row_counts


def write_new_exports(
    load: Load, listing_df: DataFrame, to_copy: bool = False
) -> dict[str, int]:
    """Write the exports in an inbox listing that are not yet in the audit table.

    The anti-join runs on the executors, and only new exports are inspected.
    """
    if load.warehouse.exists(AUDIT):
        listing_df = listing_df.join(load.published(AUDIT), "export", "left_anti")
    manifest = build_inbox_manifest(listing_df)
    feed_components = list(get_validated_paths(filter_loadable(manifest)))
    return _write_exports(load, manifest, feed_components, to_copy, blank_rejects=False)


def read_facts(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Read all of a feed's facts into one DataFrame, with ``export`` and ``component`` columns."""
    model = FACT_MODELS[feed.name]
    snapshot = warehouse.snapshot()
    dfs = [
        model.from_table_rows(
            snapshot.read(fact_table(feed, component)).withColumn(
                "component", F.lit(component)
            ),
            component,
            *PER_EXPORT,
        )
        for component in list_components(
            warehouse.table_names(), feed.fact_table_pattern
        )
    ]
    return union_all(
        dfs or [model.facts(empty_exports_df(warehouse.spark, feed), PER_EXPORT)]
    )


def _write_exports(
    load: Load,
    manifest: DataFrame,
    feed_components: list[tuple[Feed, str]],
    to_copy: bool,
    blank_rejects: bool,
) -> dict[str, int]:
    """Write facts, rejected groups and audit rows. Rejected exports only get an audit row."""
    spark = load.warehouse.spark
    components_by_feed = {}
    for feed, component in feed_components:
        components_by_feed.setdefault(feed, []).append(component)
    write_feed = partial(_write_groups, load, filter_loadable(manifest), blank_rejects)
    splits = run_concurrently(
        spark, [partial(write_feed, *item) for item in components_by_feed.items()]
    )

    count_dfs = [
        create_metadata_df(
            spark, [], f"export string, {' long, '.join(_AUDIT_COUNTS)} long"
        )
    ]
    row_counts = {}
    for (feed, components), split in zip(
        components_by_feed.items(), splits, strict=True
    ):
        count_dfs.append(_compute_audit_counts(feed, split.read(spark)))
        row_counts |= {
            feed.fact_table(name): split.counts[fact_table(feed, name)]
            for name in components
        }
    load.append(
        AUDIT, _build_audit_rows(manifest, feed_components, union_all(count_dfs))
    )
    if to_copy and row_counts:
        outbox.enqueue(load, _DESTINATION, row_counts)
    return row_counts


def _write_groups(
    load: Load,
    manifest: DataFrame,
    blank_rejects: bool,
    feed: Feed,
    components: list[str],
) -> Split:
    """Route each group to its component's table, the quarantine, or ``NO_TABLE`` if out of scope."""
    model = FACT_MODELS[feed.name]
    quarantine = group_quarantine(feed)
    groups_df = model.judge(
        model.sum_up(model.keyed(read_exports(feed, manifest)), PER_EXPORT)
    )
    rename_map = {
        name: name.upper() for name in model.table_columns if name != model.metric
    }
    columns_by_table = {
        fact_table(feed, name): model.as_table_rows(groups_df, name, "export").columns
        for name in components
    }
    columns_by_table[quarantine] = (
        model.rejects_of(groups_df, PER_EXPORT).withColumnsRenamed(rename_map).columns
    )

    component_table = F.format_string(
        feed.fact_table_pattern.format(component="%s"), "component"
    )
    target_table = (
        F.when(~model.in_scope(), NO_TABLE)
        .when(F.col("reject_reason").isNull(), component_table)
        .otherwise(quarantine.name)
    )
    groups_df = groups_df.withColumn("target", target_table)
    if blank_rejects:
        groups_df = _with_blank_records(groups_df, quarantine, component_table)
    metric_columns = {
        feed.metric_column(name): F.col(model.metric) for name in components
    }
    other_columns = {
        rename_map.get(name, name): F.col(name)
        for name in groups_df.drop(model.metric).columns
    }
    return load.append_split(
        groups_df.select(*alias_columns(other_columns | metric_columns)),
        F.col("target"),
        columns_by_table,
    )


def _with_blank_records(
    groups_df: DataFrame, quarantine: TableSpec, component_table: Column
) -> DataFrame:
    """Add a blank placeholder for each quarantined group, routed to its component's table.

    Placeholders do not represent any source rows.
    """
    target_table = F.col("target")
    is_blank = F.col("is_blank")
    placeholder_flags = F.when(
        target_table == quarantine.name, F.lit([False, True])
    ).otherwise(F.lit([False]))
    exploded_df = groups_df.withColumn(
        "is_blank", F.explode(placeholder_flags)
    ).withColumns(
        {
            "target": F.when(is_blank, component_table).otherwise(target_table),
            "reason": F.col("reject_reason"),
            "reject_reason": F.when(is_blank, F.col("reject_reason")),
        }
    )
    records_df = blank_rejected_records(
        exploded_df.drop("is_blank"), keep=(*PER_EXPORT, "target", "reason")
    )
    return records_df.withColumnRenamed("reason", "reject_reason")


def _send(database: Database, table_name: str, facts: DataFrame) -> int:
    """Append facts idempotently by load ID, with ``DATE_KEY`` first to match the SQL schema."""
    other_columns = facts.drop("DATE_KEY", "export", LOAD_ID).columns
    output_df = facts.select("DATE_KEY", *other_columns, F.col(LOAD_ID).cast("string"))
    return database.append_once(table_name, output_df, key=LOAD_ID)


def _compute_audit_counts(feed: Feed, written_df: DataFrame) -> DataFrame:
    target_table = F.col("into_table")
    row_count = F.col("row_count")
    return written_df.groupBy("export").agg(
        F.sum(row_count).alias("rows_read"),
        F.sum(F.when(target_table == NO_TABLE, row_count).otherwise(0)).alias(
            "rows_filtered"
        ),
        F.count_if((target_table != NO_TABLE) & F.isnull("reject_reason")).alias(
            "facts_written"
        ),
        F.count_if(target_table == group_quarantine(feed).name).alias(
            "groups_rejected"
        ),
    )


def _build_audit_rows(
    manifest: DataFrame, feed_components: list[tuple[Feed, str]], counts_df: DataFrame
) -> DataFrame:
    targets_df = create_metadata_df(
        manifest.sparkSession,
        [
            ("loaded", feed.name, name, feed.fact_table(name), feed.metric_column(name))
            for feed, name in feed_components
        ],
        "status string, feed string, component string, target_table string, metric_column string",
    )
    status_df = (
        manifest.select("export", "feed", "component", "refusal.*")
        .coalesce(1)
        .distinct()
    )
    status_df = status_df.fillna({"status": "loaded"})
    is_loaded = F.col("status") == "loaded"
    return (
        status_df.join(targets_df, ["status", "feed", "component"], "left")
        .select("export", "status", "problem", "target_table", "metric_column")
        .join(counts_df, "export", "left")
        .withColumns(
            {
                name: F.when(is_loaded, F.coalesce(name, F.lit(0)))
                for name in _AUDIT_COUNTS
            }
        )
    )
