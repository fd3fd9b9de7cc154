"""The crawl records in these tests are synthetic."""

import gzip
import random
from collections import defaultdict
import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm import revisits
from streamhealth.llm import warc
from streamhealth.llm.revisits import resolve_revisits
from streamhealth.llm.warc import parse_records, read_warc_files

START = datetime(2024, 3, 10)
URL = "http://example.com/"
ETAG_HEADER = 'ETag: "1"'


def record(
    record_id, minute, status, headers=(ETAG_HEADER,), payload=b"", url=URL, fields=()
):
    block = "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload
    date = (
        minute
        if isinstance(minute, str)
        else f"{START + timedelta(minutes=minute):%FT%TZ}"
    )
    warc_headers = [
        f"WARC-Record-ID: {record_id}",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        *fields,
    ]
    if status == 304:
        warc_headers += [
            "WARC-Type: revisit",
            "WARC-Profile: http://example.org/revisit/server-not-modified",
        ]
    else:
        warc_headers += ["warc-type: response"]
    return (
        "\r\n".join(
            ["WARC/1.1", *warc_headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def collect_resolved_revisits(spark, records):
    raw_df = create_metadata_df(
        spark, [(rec,) for rec in records], "record binary"
    ).repartition(3)
    parsed_df = parse_records(raw_df.withColumn("block", F.lit("mine")))
    return resolve_revisits(parsed_df.withColumn("content", F.lit("mine"))).collect()


def test_originals_match_brute_force_search(spark, monkeypatch):
    monkeypatch.setattr(revisits, "REVISITS_PER_TASK", 2)
    rng = random.Random(0)
    captures = [
        (
            f"r{i:03}",
            20 * rng.randrange(40),
            rng.choice([200, 404, 304, 304, 304]),
            rng.choice("aaabc"),
        )
        for i in range(300)
    ]
    records = [
        record(*capture[:3], payload=capture[0].encode(), url=URL + capture[3])
        for capture in captures
    ]
    expected = []
    for record_id, minute, status, path in captures + captures[:40]:
        candidates = [
            (m, n) for n, m, s, p in captures if s == 200 and p == path and m < minute
        ]
        original_id = max(candidates)[1] if candidates else None
        expected += [(record_id, original_id, original_id and original_id.encode())] * (
            status == 304
        )
    rows = collect_resolved_revisits(spark, records + records[:40])
    assert sorted(
        (row.record_id, row.original_id, row.payload) for row in rows
    ) == sorted(expected)


def test_cache_validators_and_malformed_records(spark):
    last_modified = "Last-Modified: Mon, 01 Jan 2024 00:00:00 GMT"
    weak_etag_url = URL + "weak"
    records = [
        record(
            "full",
            0,
            200,
            [ETAG_HEADER, last_modified],
            fields=["WARC-Payload-Digest: sha1:A"],
        ),
        record("cut", 1, 200, ['ETag: "2"'], fields=["WARC-Truncated: length"]),
        record("short", 2, 200, ['ETag: "2"'], b"abc")[:-1],
        record("weak original", 0, 200, ['ETag: W/"1"'], url=weak_etag_url),
        record("resolved by tag", 5, 304, url="HTTP://EXAMPLE.com:80#x"),
        record("resolved by weak tag", 5, 304, ['ETag: W/"1"']),
        record("resolved by date", 5, 304, [last_modified]),
        record(
            "resolved by digest", 5, 304, [], fields=["WARC-Payload-Digest: sha1:a"]
        ),
        record("mismatch of tags", 5, 304, ['ETag: "2"', last_modified]),
        record("mismatch of strength", 5, 304, url=weak_etag_url),
        record("mismatch of dates", 5, 304, ["Last-Modified: other"]),
        record("mismatch of digests", 5, 304, fields=["WARC-Payload-Digest: sha1:B"]),
        record("unvalidated", 5, 304, []),
        record("no_original at the same instant", 0, 304),
        record("invalid date", "2024-02-30T00:00:00Z", 304),
        record("invalid url", 5, 304, url=""),
        *(None, b"", b"\xff\xfe\r\n\r\n", b"WARC/1.1\r\nContent-Length: -4\r\n\r\nabc"),
    ]
    rows = collect_resolved_revisits(spark, records)
    assert len(rows) == 12
    for row in rows:
        assert row.outcome == row.record_id.split()[0]
        assert row.payload == (b"" if row.outcome == "resolved" else None)


def test_updates_only_allowed_headers_and_preserves_payload(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\n"
    old_headers = [
        ETAG_HEADER,
        "Content-Type: a/b",
        "Vary: x",
        "Vary: y",
        "Expires: then",
        "X-Note: one\r\n two",
    ]
    new_headers = [
        ETAG_HEADER,
        "Content-Type: c/d",
        "VARY: z",
        "Set-Cookie: s",
        "Age: 3",
    ]
    [row] = collect_resolved_revisits(
        spark,
        [
            record("a", 0, 200, old_headers, payload),
            record("b", 9000, 304, new_headers),
        ],
    )
    assert row.payload == payload
    assert [f"{name}: {value}" for name, value in row.headers] == [
        *("content-type: a/b", "expires: then", "x-note: one two"),
        *('etag: "1"', "vary: z", "age: 3"),
    ]


def test_empty_input(spark):
    assert collect_resolved_revisits(spark, []) == []


def test_reads_plain_gzipped_and_truncated_warc_files(spark, tmp_path):
    records = [
        record(f"r{i}", i, 200, payload=b"WARC/1.1\r\n\r\n\xff" * i) for i in range(4)
    ]
    members = [gzip.compress(rec + b"\r\n\r\n") for rec in records]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\n".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(members))
    (tmp_path / "torn.warc.gz").write_bytes(members[0] + members[1][:20])
    rows = read_warc_files(spark, str(tmp_path)).collect()
    assert sorted(row.record for row in rows if not row.damage) == sorted(
        records * 2 + records[:1]
    )
    ((file, _, error),) = (row for row in rows if row.record is None)
    assert file.endswith("torn.warc.gz") and error.endswith("breaks off")


def test_reports_corrupt_gzip_member_and_recovers_other_records(
    spark, tmp_path, monkeypatch
):
    # The corruption is synthetic. Gzip members over this size use the large-member code path.
    monkeypatch.setattr(warc, "_BATCH_BYTES", 1000)
    rng = random.Random(0)
    records = [
        record(f"r{i}", i, 200, payload=rng.randbytes(i * 20)) for i in range(100)
    ]
    members = [gzip.compress(rec + b"\r\n\r\n") for rec in records]
    byte_flips = {
        "checksum": (2, -6),
        "first byte": (0, 0),
        "body": (80, 900),
        "last": (99, -1),
    }
    for name, (index, offset) in byte_flips.items():
        corrupted = bytearray(members[index])
        corrupted[offset] ^= 0xFF
        (tmp_path / name).write_bytes(
            b"".join([*members[:index], corrupted, *members[index + 1 :]])
        )
    warc_bytes = b"\r\n\r\n".join(records)
    blocks = (
        gzip.compress(warc_bytes[offset : offset + 777])
        for offset in range(0, len(warc_bytes), 777)
    )
    (tmp_path / "blocks").write_bytes(b"".join(blocks) + bytes(50))
    (tmp_path / "torn").write_bytes(gzip.compress(warc_bytes)[:-1000])

    recovered = defaultdict(list)
    errors = defaultdict(list)
    for row in read_warc_files(spark, str(tmp_path)).collect():
        name = row.file.rpartition("/")[2]
        (errors if row.damage else recovered)[name].append(row.record or row.damage)
    for name, (index, _) in byte_flips.items():
        start = len(b"".join(members[:index]))
        assert recovered[name] == records[:index] + records[index + 1 :]
        (error,) = errors.pop(name)
        assert error.startswith(f"bytes {start} to {start + len(members[index])}:")
    assert (
        recovered["blocks"] == records
        and recovered["torn"] == records[:-1]
        and list(errors) == ["torn"]
    )
