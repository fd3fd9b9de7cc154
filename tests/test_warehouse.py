import uuid
from contextlib import ExitStack
from functools import partial
from itertools import count

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from streamhealth import scratch
from streamhealth.frames import run_concurrently, create_metadata_df
from streamhealth.sinks.catalog import ConcurrentLoadError
from streamhealth.sinks.load_log import LOG_TABLE
from streamhealth.sinks.warehouse import NO_TABLE, TableSpec, Warehouse
from tests.compare import assert_rows
from tests.stops import (
    interrupt_before_publish,
    interrupt_at,
    is_interrupted,
    run_with_interruptions,
    stop_after,
)

DAYS_TABLE = TableSpec("days", sliced_by="day")
NOTES_TABLE = TableSpec("notes")


@pytest.fixture
def rows(spark):
    return lambda *records: create_metadata_df(spark, records, "value string, day int")


def test_replace_overwrites_only_specified_partitions(spark, warehouse, rows):
    with warehouse.load() as load:
        assert (
            load.append(DAYS_TABLE, rows(("a", 1), ("b", 2), ("c", 3), ("d", None)))
            == 4
        )
    with warehouse.load() as load:
        load.replace(DAYS_TABLE, rows(("new", 1)).select("day", "value"), slices=[1, 2])
        assert_rows(load.written(DAYS_TABLE), [("new", 1)])
        assert load.read(DAYS_TABLE).count() == 3
        assert warehouse.read(DAYS_TABLE).count() == 4
    expected = [("new", 1), ("c", 3), ("d", None)]
    assert_rows(warehouse.read(DAYS_TABLE), expected)
    assert_rows(
        spark.read.parquet(f"{warehouse.location}/days").drop("load_id"), expected
    )


def test_load_is_atomic_at_every_interruption_point(spark, warehouse, rows):
    with warehouse.load() as load:
        load.append(DAYS_TABLE, rows(("old", 1), ("kept", 2)))
        load.append(NOTES_TABLE, rows(("old", 0)))

    def read_values() -> set[str]:
        return {
            row.value
            for row in warehouse.read(DAYS_TABLE)
            .union(warehouse.read(NOTES_TABLE))
            .collect()
        }

    for write_count in count(1):
        values_before, new_value = read_values(), f"try {write_count}"

        def replace_values(new_value: str = new_value) -> None:
            with warehouse.load() as load:
                load.replace(DAYS_TABLE, rows((new_value, 1)), slices=[1])
                load.replace(NOTES_TABLE, rows((new_value, 0)))

        with stop_after(write_count):
            interrupted = is_interrupted(replace_values)
        assert read_values() in (values_before, {"kept", new_value})
        if not interrupted:
            break
    assert write_count > 6
    assert_rows(
        spark.table(f"{warehouse.database}.days").select("value"),
        [(new_value,), ("kept",)],
    )


def test_failed_write_raises_and_publishes_nothing(warehouse, rows):
    with pytest.raises(
        SparkRuntimeException, match="disk full"
    ), warehouse.load() as load:
        load.append(NOTES_TABLE, rows(("a", 1)))
        error_expr = F.raise_error("disk full").cast("string")
        load.append(DAYS_TABLE, rows(("a", 1)).withColumn("value", error_expr))
    with pytest.raises(ValueError, match="has the columns"), warehouse.load() as load:
        load.append(NOTES_TABLE, rows(("a", 1)).drop("day"))
    assert warehouse.read(NOTES_TABLE).count() == 0


def test_conflicting_load_is_not_published(warehouse, rows):
    with pytest.raises(ConcurrentLoadError), warehouse.load() as slow_load:
        slow_load.append(NOTES_TABLE, rows(("slow", 1)))
        with warehouse.load() as fast_load:
            fast_load.append(NOTES_TABLE, rows(("fast", 1)))
    assert_rows(warehouse.read(NOTES_TABLE), [("fast", 1)])


def test_writes_from_stale_load_are_never_visible(spark, warehouse, rows):
    with pytest.raises(ConcurrentLoadError), warehouse.load() as slow_load:
        for value in ("fast", "faster"):
            with warehouse.load() as fast_load:
                fast_load.append(NOTES_TABLE, rows((value, 1)))
                assert ("slow", 1) not in fast_load.read(NOTES_TABLE).collect()
            slow_load.append(NOTES_TABLE, rows(*[("slow", 1)] * 10))
            assert ("slow", 1) not in warehouse.read(NOTES_TABLE).collect()
    with warehouse.load() as load:
        load.append(NOTES_TABLE, rows(("next", 1)))
    expected = [("fast", 1), ("faster", 1), ("next", 1)]
    assert_rows(warehouse.read(NOTES_TABLE), expected)
    assert_rows(spark.table(f"{warehouse.database}.notes").drop("load_id"), expected)


def test_concurrent_loads_get_distinct_load_numbers(warehouse):
    with warehouse.load() as first_load, warehouse.load() as second_load:
        assert first_load.number != second_load.number


def add_name(warehouse, name):
    """Append `name` to each value via read-modify-write, so an undetected conflict loses an update."""

    def append_suffix(load):
        updated_df = load.published(DAYS_TABLE).withColumn(
            "value", F.concat("value", F.lit(name))
        )
        load.replace(DAYS_TABLE, updated_df, slices=[None])

    warehouse.apply(append_suffix)


@pytest.mark.parametrize(
    "rivals", ["b", "bc"], ids=["next place taken", "next place retired"]
)
def test_loads_interleaved_at_any_catalog_step_apply_exactly_once(
    spark, warehouse, rows, rivals
):
    other_warehouse = Warehouse(spark, warehouse.database)
    other_warehouse._is_scratch = True
    warehouse.apply(lambda load: load.append(DAYS_TABLE, rows(("", None))))
    value = ""
    for step in count():
        with interrupt_at(
            step, lambda: [add_name(other_warehouse, name) for name in rivals]
        ) as statements:
            add_name(warehouse, "a")
        if len(statements) <= step:
            break
        previous_value, ((value, _),) = (
            value,
            other_warehouse.read(DAYS_TABLE).collect(),
        )
        assert value in (f"{previous_value}a{rivals}", f"{previous_value}{rivals}a")
    assert step > 7
    assert_rows(
        spark.table(f"{warehouse.database}.days").select("value"), [(f"{value}a",)]
    )
    assert len(warehouse.catalog.partitions(LOG_TABLE)) == 1


def test_concurrent_loads_do_not_lose_updates(spark, warehouse, rows):
    warehouse.apply(lambda load: load.append(DAYS_TABLE, rows(("", None))))
    run_concurrently(spark, [partial(add_name, warehouse, name) for name in "abcdef"])
    ((value, _),) = warehouse.read(DAYS_TABLE).collect()
    assert sorted(value) == list("abcdef")


def test_load_interrupted_after_claiming_retired_log_position_is_never_visible(
    warehouse, rows
):
    def replace_notes(value):
        warehouse.apply(lambda load: load.replace(NOTES_TABLE, rows((value, 1))))

    def commit_competing_loads_and_inject_failure():
        replace_notes("b"), replace_notes("c")
        stack.enter_context(stop_after(1))

    replace_notes("old")
    with interrupt_before_publish(
        commit_competing_loads_and_inject_failure
    ), ExitStack() as stack:
        assert is_interrupted(partial(replace_notes, "a"))
    assert_rows(warehouse.read(NOTES_TABLE), [("c", 1)])
    replace_notes("d")
    assert_rows(warehouse.read(NOTES_TABLE), [("d", 1)])


def test_snapshot_is_consistent_at_every_catalog_step(warehouse, rows):
    def replace_tables(value, load):
        load.replace(DAYS_TABLE, rows((value, 1)))
        load.replace(NOTES_TABLE, rows((value, 1)))

    def record_snapshot():
        snapshot = warehouse.snapshot()
        combined_df = snapshot.read(DAYS_TABLE).union(snapshot.read(NOTES_TABLE))
        observed_values.append([row.value for row in combined_df.collect()])

    observed_values = []
    warehouse.apply(partial(replace_tables, "-1"))
    for step in count():
        with interrupt_at(step, record_snapshot) as statements:
            warehouse.apply(partial(replace_tables, str(step)))
        if len(statements) <= step:
            break
        assert observed_values[-1] in ([str(step - 1)] * 2, [str(step)] * 2)
    assert (
        observed_values[0] == ["-1"] * 2 and observed_values[-1] == [str(step - 1)] * 2
    )


def test_stale_dataframe_ignores_appends_and_raises_after_replace(warehouse, rows):
    warehouse.apply(lambda load: load.append(DAYS_TABLE, rows(("a", 1), ("b", 2))))
    stale_df = warehouse.read(DAYS_TABLE)
    warehouse.apply(lambda load: load.append(DAYS_TABLE, rows(("c", 1))))
    assert stale_df.count() == 2
    warehouse.apply(lambda load: load.replace(DAYS_TABLE, rows(("d", 1)), [1]))
    with pytest.raises(Py4JJavaError, match="read it again"):
        stale_df.count()


def test_remove_rewrites_only_affected_partitions(warehouse, rows):
    for batch in ([("a", 1), ("b", 1), ("c", 2), ("a", None)], [("d", 1)]):
        warehouse.apply(lambda load, batch=batch: load.append(DAYS_TABLE, rows(*batch)))
    files_before = dict(
        warehouse.read(DAYS_TABLE).select("value", F.input_file_name()).collect()
    )
    warehouse.apply(
        lambda load: load.remove(DAYS_TABLE, rows(("a", 0)).select("value"))
    )
    files_after = dict(
        warehouse.read(DAYS_TABLE).select("value", F.input_file_name()).collect()
    )
    file_unchanged = {
        value: file == files_before[value] for value, file in files_after.items()
    }
    assert file_unchanged == {"b": False, "c": True, "d": True}


def test_append_split_routes_rows_to_multiple_tables(warehouse, rows):
    columns_by_table = {
        DAYS_TABLE: ["value", "day"],
        NOTES_TABLE: ["day"],
        TableSpec("unused"): ["value"],
    }
    input_df = rows(("days", 1), ("days", None), ("notes", 2), ("notes", 3))
    with warehouse.load() as load:
        split = load.append_split(
            input_df.union(rows((NO_TABLE, 9))), F.col("value"), columns_by_table
        )
        assert list(split.counts.values()) == [2, 2, 0]
        written_df = split.read(warehouse.spark).select("into_table", "day")
        assert_rows(written_df, [*map(tuple, input_df.collect()), (NO_TABLE, 9)])
    with pytest.raises(ValueError, match="name none"), warehouse.load() as load:
        load.append_split(
            input_df.union(rows(("lost", 1))), F.col("value"), columns_by_table
        )
    assert_rows(warehouse.read(DAYS_TABLE), [("days", 1), ("days", None)])
    assert_rows(warehouse.read(NOTES_TABLE), [(2,), (3,)])
    assert (
        warehouse.pieces(NOTES_TABLE) == 1
        and warehouse.read(TableSpec("unused")).count() == 0
    )


def test_unrelated_files_and_tables_are_not_modified(spark, tmp_path, rows):
    unrelated_file = tmp_path / "notes" / "precious.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    warehouse = Warehouse(spark, "beside_other_data", str(tmp_path))
    unrelated_df = rows(("a", 99)).withColumnRenamed("day", "load_id")
    unrelated_df.write.partitionBy("load_id").saveAsTable(
        "beside_other_data.foreign_table"
    )

    def replace_notes():
        with warehouse.load() as load:
            load.replace(NOTES_TABLE, rows(("a", 1)))

    run_with_interruptions(replace_notes)
    assert_rows(warehouse.read(NOTES_TABLE), [("a", 1)])
    assert all("/notes-" in folder for folder in warehouse.unused_folders())
    assert unrelated_file.read_text() == "keep"
    assert spark.table("beside_other_data.foreign_table").count() == 1


def test_rejects_invalid_table_and_database_names(spark):
    with pytest.raises(ValueError):
        TableSpec("a`; DROP TABLE b")
    with pytest.raises(ValueError):
        Warehouse(spark, "a.b")


def test_materialize_writes_to_scratch_dir(spark, rows):
    file, *_ = scratch.materialize(rows(("a", 1))).inputFiles()
    assert scratch.get_scratch_dir(spark).removeprefix("file:") in file


def test_only_skewed_partition_is_split_across_write_tasks(spark, warehouse):
    table = TableSpec("skewed", sliced_by="day")
    ids_df = spark.range(200_000, numPartitions=8)
    skewed_df = ids_df.selectExpr("IF(id % 1000 = 0, 1, 2) AS day", "hash(id) AS value")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        with warehouse.load() as load:
            assert load.append(table, skewed_df) == 200_000
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files_df = warehouse.read(table).select("day", F.input_file_name()).distinct()
    file_counts = dict(files_df.groupBy("day").count().collect())
    assert file_counts[1] == 1
    assert file_counts[2] >= 4


def test_persistent_warehouse_retains_files_and_lists_unused_folders(
    spark, rows, tmp_path
):
    warehouse_dir = tmp_path / "a wäre%20house"
    warehouse = Warehouse(spark, f"lasting_{uuid.uuid4().hex}", str(warehouse_dir))
    warehouse.prepare(NOTES_TABLE, rows())
    assert warehouse.unused_folders() == []
    with warehouse.load() as load:
        load.append(DAYS_TABLE, rows(("a", 1), ("b", 11), ("c", None)))
    files_before = set(warehouse_dir.rglob("*.parquet"))

    def replace_partition():
        with warehouse.load() as load:
            load.replace(DAYS_TABLE, rows(("new", 1)), slices=[1])

    run_with_interruptions(replace_partition)
    assert_rows(
        spark.table(f"{warehouse.database}.days").select("value"),
        zip(["new", "b", "c"]),
    )
    assert files_before < set(warehouse_dir.rglob("*.parquet"))
    (table_dir,) = warehouse_dir.glob("days-*")
    *unused_dirs, active_dir = sorted(
        f"file://{path}" for path in table_dir.glob("load_id=*/day=1")
    )
    assert len(unused_dirs) >= 2 and warehouse.unused_folders() == unused_dirs


def test_persistent_warehouse_rejects_managed_table(spark, warehouse, rows):
    with warehouse.load() as load:
        load.append(DAYS_TABLE, rows(("a", 1)))
    with pytest.raises(ValueError, match="external"):
        with Warehouse(spark, warehouse.database).load() as load:
            load.replace(DAYS_TABLE, rows(("new", 1)))
    assert_rows(warehouse.read(DAYS_TABLE), [("a", 1)])
