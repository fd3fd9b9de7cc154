import json

import pytest

from streamhealth.cli import main
from streamhealth.plans.withdrawal import MergedFactsError
from streamhealth.plans.retention import EXPIRED_FILES
from streamhealth.queries.catalog import discover_queries
from tests.compare import assert_rows
from tests.exports import AVAILABILITY_CSV, SUCCESS_CSV, write_export, write


@pytest.fixture
def run(spark, warehouse, capsys):
    def run_command(*args):
        assert main([*map(str, args), "--warehouse", warehouse.database]) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def test_export_load_commands(run, tmp_path):
    path = write(tmp_path / "export.csv", AVAILABILITY_CSV)
    db_config = {"url": f"jdbc:derby:{tmp_path}/database;create=true"}
    db_config_path = write(tmp_path / "database.json", json.dumps(db_config))
    row_counts = run("load", "availability", "Edge", path, "--database", db_config_path)
    assert row_counts == {"w_edge_raw_streams_15m_a": 3}
    assert run("load-details", "availability", "edge", path) == {
        "availability_edge_raw": 5
    }
    sink_config = {"format": "json", "options": {"path": f"{tmp_path}/{{table}}"}}
    options = (
        "--connector",
        write(tmp_path / "store.json", json.dumps(sink_config)),
        "--blank-rejects",
    )
    row_counts = run("load-details", "availability", "origin", path, *options)
    assert row_counts == {"availability_origin_raw": 10}
    assert (tmp_path / "origin_raw" / "_SUCCESS").exists()
    write_export(tmp_path / "inbox", "success", "recorder", "a.csv", SUCCESS_CSV)
    assert run("load-inbox", tmp_path / "inbox") == {
        "rio_recorder_availability_15m_a": 4
    }
    assert run("load-inbox", tmp_path / "inbox") == {}
    assert run("watch-inbox", tmp_path / "inbox") == {"last_batch": 0}


def test_failed_copy_returns_distinct_exit_code_and_can_resume(
    run, warehouse, tmp_path, capsys
):
    def make_sink_args(output_dir):
        sink_config = {
            "format": "json",
            "options": {"path": f"{tmp_path}/{output_dir}/{{table}}"},
        }
        return "--connector", write(tmp_path / "store.json", json.dumps(sink_config))

    load_args = [
        "load-details",
        "success",
        "edge",
        write(tmp_path / "export.csv", SUCCESS_CSV),
    ]
    assert (
        main(
            [
                *load_args,
                *make_sink_args("export.csv"),
                "--warehouse",
                warehouse.database,
            ]
        )
        == 3
    )
    assert "copy_failed" in capsys.readouterr().err
    assert run("resume-copies", *make_sink_args("working")) == {"success_edge_raw": 5}
    assert run("resume-copies", *make_sink_args("working")) == {}


def test_withdrawal_and_compaction_commands(run, odd_dir):
    run("load-deliveries", "success", odd_dir)
    assert run("withdraw", "success", 5, 6) == {"deliveries_withdrawn": 2}
    assert run("withdraw", "success", 6, 7) == {"deliveries_withdrawn": 1}
    partition_counts = run("compact-history", "success")["success_withdrawn_deliveries"]
    assert partition_counts == {"before": 2, "after": 1}
    assert run("merge-deliveries", "success", odd_dir)["groups_touched"] > 0
    assert run("fold-deltas", "success")["dates_rewritten"] > 0
    assert run("fold-deltas", "success") == {"dates_rewritten": 0}


def test_withdrawing_compacted_facts_requires_source_feed(run, odd_dir):
    run("load-deliveries", "success", odd_dir)
    run("compact", "success")
    with pytest.raises(MergedFactsError):
        run("withdraw", "success", *range(500))
    assert run("withdraw", "success", *range(500), "--data-dir", odd_dir) == {
        "deliveries_withdrawn": 500
    }


def test_load_fails_on_missing_or_invalid_component(spark, warehouse, tmp_path, capsys):
    path = write(tmp_path / "export.csv", SUCCESS_CSV)
    with pytest.raises(SystemExit) as exc_info:
        main(["load", "success", path, "--warehouse", warehouse.database])
    assert exc_info.value.code != 0
    assert (
        main(["load", "success", "a;b", path, "--warehouse", warehouse.database]) == 1
    )
    assert "bad_component" in capsys.readouterr().err


def test_table_maintenance_commands(run, odd_dir):
    loaded_count = run("load-deliveries", "success", odd_dir)["facts_written"]
    assert 0 < run("compact", "success")["facts_written"] < loaded_count
    backfill = run(
        "backfill", "success", odd_dir, "--first", "2020-03-04", "--last", "2020-03-04"
    )
    assert backfill["facts_written"] > 0
    assert (
        run("expire-archive", "success", "--run-date", "2020-03-07")[
            "deliveries_expired"
        ]
        > 0
    )
    assert any(
        "/success_archive-" in folder
        for folder in run("unused-folders")["unused_folders"]
    )
    expire_args = ("expire-files", "success", "--run-date", "2020-03-10")
    assert run(*expire_args, "--listing-from", odd_dir) == {"files_expired": 4}
    assert run(*expire_args) == {"files_expired": 0}


def test_expired_files_on_disk_are_recorded_but_not_deleted(run, warehouse, tmp_path):
    store_dir = tmp_path / "störe [1] 100%"
    file_name = "a b_2020_03_07_%20.csv"
    paths = [
        *(f"success/archive/{file_name}", "success/archive/a_2020_03_08_00.csv"),
        *(
            f"success/archive/success/archive/{file_name}",
            f"success/archive/k=v/{file_name}",
        ),
        f"availability/archive/{file_name}",
    ]
    for path in paths:
        write(store_dir / path, "text")
    result = run(
        "expire-files",
        "success",
        "--run-date",
        "2020-03-10",
        "--store",
        f"{store_dir}/",
    )
    assert result == {"files_expired": 1}
    expired_df = warehouse.read(EXPIRED_FILES).select("file_path", "size_bytes")
    assert_rows(expired_df, [(f"/{paths[0]}", 4)])
    assert all((store_dir / path).exists() for path in paths)


def test_query_help_lists_names_and_docstrings(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(
        name in stdout and query.__doc__ in stdout
        for name, query in discover_queries().items()
    )


def test_query_writes_result_to_parquet(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "result")
    assert main(["query", odd_dir, "outage_episodes", output_path]) == 0
    assert "duration_minutes" in spark.read.parquet(output_path).columns
