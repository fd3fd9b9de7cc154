"""Tests for reading CSV exports. All test data is synthetic, including the malformed lines."""

import csv
import gzip
import io
import random

import pytest

from streamhealth.feeds import (
    AVAILABILITY,
    SUCCESS,
    InvalidComponentError,
    InvalidHeaderError,
)
from streamhealth.frames import union_all
from streamhealth.sources import inspection
from streamhealth.sources.exports import read_exports, read_lines
from streamhealth.sources.manifest import build_export_manifest
from tests.compare import assert_rows
from tests.exports import SUCCESS_CSV, write

HEADER = "_time,title,cFacility,cRegion,host,ErrorCount,Total"


def scan_exports(spark, feed, *paths):
    manifest_df = union_all(
        build_export_manifest(spark, feed, "Edge", path) for path in paths
    )
    return read_exports(feed, manifest_df).drop("export", "component")


def test_parses_each_file_using_its_own_header(spark, tmp_path):
    all_columns_path = write(
        tmp_path / "full.csv",
        "_time,title,cFacility,cRegion,host,version,SuccessCount,Total,availability%\n"
        "t,a,f,r,h,1.10,1,4,75\n"
        "t,a,f,r,h,,1.5,n/a,NaN\n",
    )
    reordered_path = write(
        tmp_path / "reordered.csv",
        '"TOTAL","origin","host","cregion","cFacility","ErrorCount","title","_time"\n'
        "9,x,h,r,f,2,b,t\n",
    )
    assert_rows(
        scan_exports(spark, AVAILABILITY, all_columns_path, reordered_path),
        [
            ("t", "a", "f", "r", "h", "1.10", 1, 4, 75.0),
            ("t", "a", "f", "r", "h", None, None, None, None),
            ("t", "b", "f", "r", "h", "", 2, 9, 0.0),
        ],
    )


def test_parses_csv_edge_cases(spark, tmp_path):
    lines = [
        HEADER,
        "",
        "   ",
        "#t",
        ' t ,"a ""b"", c\\",""',
        "t,a,f,r,h,1,2,more,more",
        HEADER,
    ]
    path = write(tmp_path / "odd.csv", "\N{BYTE ORDER MARK}" + "\r\n".join(lines))
    assert_rows(
        scan_exports(spark, AVAILABILITY, path).select(
            "time_text", "title", "c_facility", "total_count"
        ),
        [
            ("#t", None, None, None),
            (" t ", 'a "b", c\\', None, None),
            ("t", "a", "f", 2),
            ("_time", "title", "cFacility", None),
        ],
    )


def test_skips_only_empty_and_space_only_lines(spark, tmp_path):
    nonblank_lines = ["\t", " \t ", "\x01", "\x1f\x0c", "\0", ",", '""']
    path = write(
        tmp_path / "controls.csv", "\n".join([HEADER, "", *nonblank_lines, "  "])
    )
    time_text_df = scan_exports(spark, AVAILABILITY, path).select("time_text")
    assert_rows(time_text_df, zip([*nonblank_lines[:-2], None, None]))


def test_random_text_round_trips_across_input_splits(spark, tmp_path):
    rng = random.Random(1)
    alphabet = ['"', ",", "\\", " ", "'", "a", "é", "📺", "#", ";", "\t"]
    rows = [
        (
            "t",
            *("".join(rng.choices(alphabet, k=rng.randrange(1, 7))) for _ in range(4)),
            1,
            n,
        )
        for n in range(3000)
    ]
    buffer = io.StringIO()
    header = HEADER.split(",")
    csv.writer(buffer).writerows([header, *rows[:2000], *[header] * 400, *rows[2000:]])
    rows += [(*header[:5], None, None)] * 400
    path = write(tmp_path / "large.csv", buffer.getvalue())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        result_df = scan_exports(spark, AVAILABILITY, path).drop(
            "app_version", "availability_pct"
        )
        assert result_df.rdd.getNumPartitions() > 5
        assert_rows(result_df, rows)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_handles_special_characters_in_paths_gzip_and_part_files(spark, tmp_path):
    export_dir = tmp_path / "copie [1] {é} 100%25"
    write(export_dir / "a b*+%20.csv", SUCCESS_CSV)
    write(export_dir / "_SUCCESS", "")
    (export_dir / "c.csv.gz").write_bytes(gzip.compress(SUCCESS_CSV.encode()))
    counts_df = (
        scan_exports(spark, SUCCESS, str(export_dir)).groupBy("stream_id").count()
    )
    assert_rows(
        counts_df, [(1000000000000000001, 10), (1000000000000000002, 2), (None, 2)]
    )


def test_invalid_exports_raise_descriptive_errors(spark, tmp_path):
    with pytest.raises(InvalidHeaderError, match="empty.csv: the header lacks _time"):
        scan_exports(spark, SUCCESS, write(tmp_path / "empty.csv", ""))
    with pytest.raises(InvalidHeaderError, match="junk.csv"):
        scan_exports(spark, SUCCESS, write(tmp_path / "junk.csv", "x" * 200_000))
    with pytest.raises(InvalidHeaderError, match="late.csv: the header lacks _time"):
        scan_exports(spark, SUCCESS, write(tmp_path / "late.csv", f"\n{SUCCESS_CSV}"))
    (tmp_path / "folder").mkdir()
    with pytest.raises(InvalidHeaderError, match="no file"):
        scan_exports(spark, SUCCESS, str(tmp_path / "folder"))
    valid_path = write(tmp_path / "good.csv", SUCCESS_CSV)
    with pytest.raises(InvalidComponentError, match="a;b"):
        read_exports(SUCCESS, build_export_manifest(spark, SUCCESS, "a;b", valid_path))


def test_inspection_finds_malformed_lines_and_infers_column_types(spark, tmp_path):
    lines = [
        HEADER,
        '"t",a,f,r,h,1,2',
        '"t",a,f,r,h,1,2',
        ' t,"a,b",f,r,h,"1,204",3000000000',
        "t",
    ]
    manifest_df = build_export_manifest(
        spark, AVAILABILITY, "edge", write(tmp_path / "a.csv", "\n".join(lines))
    )
    lines_df = read_lines(manifest_df, "file")
    assert_rows(lines_df.select("line_text"), zip(lines[1:]))
    malformed_df = inspection.find_malformed_lines(lines_df, manifest_df, "file")
    assert_rows(
        malformed_df.drop("file"),
        [(lines[3], "bad_number", 7, 1), ("t", "too_few_fields", 1, 1)],
    )
    types_df = inspection.infer_column_types(lines_df, manifest_df, "file")
    assert_rows(
        types_df.filter("column_position > 5").drop("file"),
        [(6, "ErrorCount", "string", 3, 1), (7, "Total", "bigint", 3, 1)],
    )


def test_inspection_and_reader_agree_on_valid_numbers(spark, tmp_path):
    valid = ["7", "-7", "+7", str(2**63 - 1)]
    invalid = ['"7"', '7"', '"', " 7", "7.0", "1,204", "NaN", str(2**63)]
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=csv.QUOTE_ALL)
    writer.writerow(HEADER.split(","))
    writer.writerows(
        [n, "a", "f", "r", "h", "", total] for n, total in enumerate(valid + invalid)
    )
    manifest_df = build_export_manifest(
        spark, AVAILABILITY, "edge", write(tmp_path / "a.csv", buffer.getvalue())
    )

    unparsed_df = read_exports(AVAILABILITY, manifest_df).filter("total_count IS NULL")
    assert_rows(
        unparsed_df.select("time_text"),
        [(str(len(valid) + n),) for n in range(len(invalid))],
    )
    malformed_df = inspection.find_malformed_lines(
        read_lines(manifest_df, "file"), manifest_df, "file"
    )
    bad_lines = buffer.getvalue().splitlines()[1 + len(valid) :]
    assert_rows(
        malformed_df.select("line_text", "reason"),
        [(line, "bad_number") for line in bad_lines],
    )
