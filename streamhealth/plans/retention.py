"""Retention policy for archived export files, applied to a listing of the file store.

A file's age comes from the date in its name, never its modification time. This module removes
expired entries from the stored listing and records them in ``expired_files``. It does not delete
files; that table is the deletion queue for the tool that manages the store.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.feeds import FEEDS
from streamhealth.functions.text import name_dates
from streamhealth.operators.event_time import utc_today
from streamhealth.sinks.warehouse import Load, TableSpec, Warehouse

RETENTION_DAYS = 3

LISTING = TableSpec("archive_listing", sliced_by="feed", regroup=False)
EXPIRED_FILES = TableSpec("expired_files")

_ARCHIVED_FILE_PATTERN = r"\A/([A-Za-z0-9_]+)/archive/[^/]*\z"
_NON_ARCHIVE_PARTITION = "-elsewhere"


def is_expired(file_name: Column, cutoff_date: date, catch_up: bool = False) -> Column:
    """Check whether a file name contains ``cutoff_date`` or, with ``catch_up``, an earlier date."""
    if catch_up:
        return F.exists(
            name_dates(file_name), lambda file_date: file_date <= F.lit(cutoff_date)
        )
    return file_name.contains(f"{cutoff_date:%Y_%m_%d_}")


def overwrite_listing(warehouse: Warehouse, listing_df: DataFrame) -> int:
    """Overwrite the stored file listing.

    Files directly under ``/<feed>/archive/`` go to that feed's partition. No other entries can
    expire, including directories and files in subdirectories.
    """
    folder = F.regexp_extract("file_path", _ARCHIVED_FILE_PATTERN, 1)
    feed = F.when(folder.isin(*FEEDS) & ~F.col("is_dir"), folder).otherwise(
        _NON_ARCHIVE_PARTITION
    )
    return warehouse.apply(
        lambda load: load.replace(LISTING, listing_df.withColumn("feed", feed))
    )


def expire_files(
    warehouse: Warehouse,
    feed_folders: Sequence[str],
    run_date: date | None = None,
    age_days: int = RETENTION_DAYS,
    catch_up: bool = False,
) -> int:
    """Remove listing entries dated exactly ``age_days`` ago and return the number removed.

    Older entries from missed runs are retained unless ``catch_up`` is set. The run date defaults
    to today in UTC.
    """
    if unknown_feeds := set(feed_folders) - set(FEEDS):
        raise ValueError(
            f"the feed folders are {', '.join(FEEDS)}, not {', '.join(unknown_feeds)}"
        )
    run_date = run_date or utc_today()
    cutoff_date = run_date - timedelta(days=age_days)
    file_name = F.substring_index("file_path", "/", -1)
    expiry_condition = is_expired(file_name, cutoff_date, catch_up)

    def expire_entries(load: Load) -> int:
        entries_df = load.published(LISTING).filter(LISTING.in_slices(feed_folders))
        expired_df = entries_df.filter(expiry_condition).select(
            *(
                "file_path",
                "feed",
                F.array_min(name_dates(file_name)).alias("archive_date"),
            ),
            F.datediff(F.lit(cutoff_date), "archive_date").alias("days_overdue"),
            *("size_bytes", F.lit(run_date).alias("expired_on")),
        )
        expired_count = load.append(EXPIRED_FILES, expired_df)
        if expired_count:
            load.replace(LISTING, entries_df.filter(~expiry_condition), feed_folders)
        return expired_count

    return warehouse.apply(expire_entries)
