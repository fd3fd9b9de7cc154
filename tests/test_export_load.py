import time

import pytest
from pyspark.sql import functions as F

from streamhealth.feeds import (
    AVAILABILITY,
    SUCCESS,
    InvalidComponentError,
    InvalidHeaderError,
)
from streamhealth.plans import export_load
from streamhealth.plans.export_load import AUDIT
from streamhealth.sinks.database import Database
from streamhealth.sources import exports, manifest
from streamhealth.streaming.facts import start_inbox_load
from tests.compare import assert_rows
from tests.exports import AVAILABILITY_CSV, SUCCESS_CSV, write_export, write
from tests.stops import interrupt_before_publish, run_with_interruptions

HEADER, FIRST_LINE, SECOND_LINE, *_ = AVAILABILITY_CSV.splitlines()


def test_loads_component_into_warehouse_and_database(spark, warehouse, tmp_path):
    path = write(tmp_path / "pillar.csv", AVAILABILITY_CSV)
    database = Database.embedded(spark)
    for _ in range(2):
        assert (
            export_load.load_component(
                warehouse, AVAILABILITY, "Pillar", path, database
            )
            == 4
        )

    table = export_load.fact_table(AVAILABILITY, "pillar")
    expected = [(93.75,), (56.25,), (100.0,), (-50.0,)] * 2
    assert_rows(warehouse.read(table).select("ERROR_FREE"), expected)
    assert_rows(database.read_facts(spark, table.name).select("ERROR_FREE"), expected)
    assert warehouse.read(export_load.group_quarantine(AVAILABILITY)).count() == 2 * 5
    audit_row = (
        path,
        "loaded",
        None,
        "w_pillar_raw_streams_15m_a",
        "ERROR_FREE",
        12,
        2,
        4,
        5,
    )
    assert_rows(warehouse.read(AUDIT), [audit_row] * 2)


def test_rejected_export_writes_nothing(warehouse, tmp_path):
    path = write(tmp_path / "a.csv", SUCCESS_CSV)
    with pytest.raises(InvalidComponentError):
        export_load.load_component(warehouse, SUCCESS, "", path)
    with pytest.raises(InvalidHeaderError, match="lacks title"):
        export_load.load_component(warehouse, AVAILABILITY, "edge", path)
    assert not warehouse.exists(AUDIT)


def test_blank_rejects_option_writes_placeholder_records(spark, warehouse, tmp_path):
    path = write(tmp_path / "a.csv", SUCCESS_CSV)
    assert (
        export_load.load_component(
            warehouse, SUCCESS, "recorder", path, blank_rejects=True
        )
        == 6
    )
    facts_df = export_load.read_facts(warehouse, SUCCESS).filter("date_key = 0")
    assert_rows(facts_df, [(path, "recorder", 0, 0, 0, "", "", 0, 0, 0, 0.0)] * 2)
    assert warehouse.read(export_load.group_quarantine(SUCCESS)).count() == 2


@pytest.mark.parametrize("blank_rejects", [False, True])
def test_populates_all_tables_from_single_parse_without_caching(
    spark, warehouse, tmp_path, monkeypatch, blank_rejects
):
    edge = write_export(tmp_path, "availability", "edge", "a.csv", AVAILABILITY_CSV)
    pillar = write_export(tmp_path, "availability", "Pillar", "b.csv", AVAILABILITY_CSV)
    recorder = write_export(tmp_path, "success", "recorder", "c.csv", SUCCESS_CSV)
    inbox = manifest.build_inbox_manifest(manifest.list_inbox(spark, str(tmp_path)))
    original_split = exports.split_fields
    parse_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda line: parse_count.add(1) or line, "string")
    monkeypatch.setattr(
        exports, "split_fields", lambda line: original_split(counting_udf(line))
    )
    monkeypatch.setattr(
        type(inbox), "persist", lambda *_: pytest.fail("rows were cached")
    )

    row_counts = export_load.load_exports(warehouse, inbox, blank_rejects=blank_rejects)
    assert parse_count.value == 12 + 12 + 7
    assert sorted(row_counts.values()) == ([6, 8, 9] if blank_rejects else [3, 4, 4])
    audit_df = warehouse.read(AUDIT).drop(
        "status", "problem", "target_table", "metric_column"
    )
    assert_rows(
        audit_df, [(edge, 12, 2, 3, 5), (pillar, 12, 2, 4, 5), (recorder, 7, 0, 4, 2)]
    )
    rejects_df = warehouse.read(export_load.group_quarantine(SUCCESS))
    assert_rows(
        rejects_df.select(
            "DATE_KEY", "STREAM_ID", "row_count", "ERROR_COUNT", "reject_reason"
        ),
        [
            (None, 1000000000000000001, 1, 1, "bad_time"),
            (20240101, None, 1, 1, "bad_stream_id"),
        ],
    )
    facts_df = export_load.read_facts(warehouse, AVAILABILITY).filter(
        "date_key > 0 AND minute_key = 0"
    )
    assert_rows(
        facts_df.select("component", "availability"),
        [("edge", 75.0), ("pillar", 93.75), ("pillar", 56.25)],
    )


def test_audit_counts_tab_only_line_and_records_empty_file(warehouse, tmp_path):
    tab_export = write_export(
        tmp_path, "success", "recorder", "a.csv", f"{SUCCESS_CSV}\t\n  \n"
    )
    empty_export = write_export(tmp_path, "success", "recorder", "b.csv", "")
    export_load.load_inbox(warehouse, str(tmp_path))
    audit_df = warehouse.read(AUDIT).select("export", "status", "rows_read")
    assert_rows(
        audit_df, [(tab_export, "loaded", 8), (empty_export, "bad_header", None)]
    )


def test_inbox_load_scans_only_new_exports(warehouse, tmp_path, monkeypatch):
    for i in range(40):
        write_export(tmp_path, "success", "recorder", f"{i}/part.csv", SUCCESS_CSV)
    export_load.load_inbox(warehouse, str(tmp_path))
    new_export = write_export(tmp_path, "success", "recorder", "new.csv", SUCCESS_CSV)
    scanned_paths = []
    original_text_files = manifest.TextFiles

    def record_scanned_paths(spark, paths):
        scanned_paths.extend(paths)
        return original_text_files(spark, paths)

    monkeypatch.setattr(manifest, "TextFiles", record_scanned_paths)
    assert list(export_load.load_inbox(warehouse, str(tmp_path)).values()) == [4]
    assert export_load.load_inbox(warehouse, str(tmp_path)) == {}
    assert scanned_paths == [f"file:{tmp_path}/{new_export}"]


def test_concurrent_inbox_loads_ingest_each_export_once(warehouse, tmp_path):
    write_export(tmp_path, "success", "recorder", "a.csv", SUCCESS_CSV)
    with interrupt_before_publish(
        lambda: export_load.load_inbox(warehouse, str(tmp_path))
    ):
        assert export_load.load_inbox(warehouse, str(tmp_path)) == {}
    assert export_load.read_facts(warehouse, SUCCESS).count() == 4
    assert warehouse.read(AUDIT).count() == 1


def scheduled(warehouse, inbox, database):
    export_load.load_inbox(warehouse, str(inbox), database)


def streamed(warehouse, inbox, database):
    start_inbox_load(
        str(inbox), warehouse, database, files_per_batch=2
    ).awaitTermination()


def test_running_stream_ingests_exports_as_they_arrive(warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    component_dir = inbox / "feed=availability" / "component=edge"
    component_dir.mkdir(parents=True)
    query = start_inbox_load(str(inbox), warehouse, poll_every="100 milliseconds")
    try:
        for batch_id, line in enumerate([FIRST_LINE, SECOND_LINE]):
            write(tmp_path / "upload", f"{HEADER}\n{line}")
            (tmp_path / "upload").rename(component_dir / f"{batch_id}.csv")
            deadline = time.monotonic() + 120
            while (
                warehouse.last_stream_batch < batch_id and time.monotonic() < deadline
            ):
                query.processAllAvailable()
            assert (
                export_load.read_facts(warehouse, AVAILABILITY).count() == batch_id + 1
            )
    finally:
        query.stop()


@pytest.mark.parametrize("run", [scheduled, streamed])
def test_inbox_exports_are_loaded_exactly_once_across_crashes(
    spark, warehouse, tmp_path, run
):
    database = Database.embedded(spark)
    single_file = write_export(
        tmp_path, "availability", "edge", "1.csv", f"{HEADER}\n{FIRST_LINE}"
    )
    bad_component = write_export(
        tmp_path, "availability", "edge;old", "2.csv", AVAILABILITY_CSV
    )
    run(warehouse, tmp_path, database)

    for part in "abc":
        write_export(
            tmp_path,
            "availability",
            "edge",
            f"3/{part}.csv",
            f"{HEADER}\n{SECOND_LINE}",
        )
    multipart = "feed=availability/component=edge/3"
    bad_header = write_export(
        tmp_path, "success", "recorder", "4.csv", AVAILABILITY_CSV
    )
    header_only = write_export(
        tmp_path, "success", "recorder", "5.csv", SUCCESS_CSV.splitlines()[0]
    )
    run_with_interruptions(lambda: run(warehouse, tmp_path, database))

    facts_df = export_load.read_facts(warehouse, AVAILABILITY)
    assert_rows(
        facts_df.select("export", "minute_key", "total_count", "availability"),
        [(single_file, 0, 4, 75.0), (multipart, 0, 36, 100.0)],
    )
    db_facts_df = database.read_facts(spark, AVAILABILITY.fact_table("edge"))
    assert_rows(
        db_facts_df.select("TOTAL_COUNT", "AVAILABILITY"), [(4, 75.0), (36, 100.0)]
    )
    assert db_facts_df.columns[0] == "DATE_KEY" and len(db_facts_df.columns) == 12
    assert_rows(
        warehouse.read(AUDIT).select("export", "status", "rows_read"),
        [
            (single_file, "loaded", 1),
            (bad_component, "bad_component", None),
            (multipart, "loaded", 3),
            (bad_header, "bad_header", None),
            (header_only, "loaded", 0),
        ],
    )
