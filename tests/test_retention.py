from datetime import date

import pytest

from streamhealth.plans import retention
from tests.compare import assert_rows
from tests.rows import START, make_df
from tests.stops import run_with_interruptions

RUN_DATE = date(2024, 1, 10)
OVERDUE_PATH = "/success/archive/a_2024_01_06_23.csv"
DUE_PATH = "/success/archive/a_2024_01_07_00.csv"
FOLDER_PATH = "/success/archive/held_2024_01_07_"
RETAINED_PATHS = [
    "/success/archive/a_2024_01_08_00.csv",
    "/success/archive/a_2024_01_07.csv",
    "/success/archive/held_2024_01_07_/a_2024_01_07_00.csv",
    "/availability/archive/a_2024_01_07_00.csv",
    FOLDER_PATH,
]


def test_expire_files_removes_only_due_entries_and_is_idempotent(spark, warehouse):
    entries = [
        {
            "file_path": path,
            "is_dir": path == FOLDER_PATH,
            "size_bytes": 1,
            "modified_at": START,
        }
        for path in [OVERDUE_PATH, DUE_PATH, *RETAINED_PATHS]
    ]
    retention.overwrite_listing(warehouse, make_df(spark, "archive_listing", entries))

    def expire(**options) -> int:
        return retention.expire_files(warehouse, ["success"], RUN_DATE, **options)

    run_with_interruptions(expire)
    assert_rows(
        warehouse.read(retention.LISTING).select("file_path"),
        zip([OVERDUE_PATH, *RETAINED_PATHS]),
    )
    assert (expire(), expire(catch_up=True), expire(catch_up=True)) == (0, 1, 0)
    assert_rows(
        warehouse.read(retention.LISTING).select("file_path"), zip(RETAINED_PATHS)
    )
    expired_df = warehouse.read(retention.EXPIRED_FILES)
    assert_rows(
        expired_df.select("file_path", "days_overdue"),
        [(DUE_PATH, 0), (OVERDUE_PATH, 1)],
    )


def test_expire_files_rejects_unknown_folder(warehouse):
    with pytest.raises(ValueError, match="scratch"):
        retention.expire_files(warehouse, ["scratch"], RUN_DATE)
