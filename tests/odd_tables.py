"""Generate a small synthetic test dataset with a high density of edge cases.

Low cardinality and small counts produce many ties, duplicates and values exactly at thresholds.
The data is skewed: one title and one host each account for about a third of the rows.
"""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.rows import (
    STREAM_ID,
    make_arrow_table,
    delivery,
    report,
    success_report,
    time_text,
    title,
)

# Time ranges that span a leap day, a month boundary, the initial load and a DST transition.
HOURS = [
    start + timedelta(hours=offset)
    for start in (
        datetime(2020, 2, 29, 21),
        datetime(2020, 3, 4, 21),
        datetime(2020, 3, 8, 6),
    )
    for offset in range(5)
] + [datetime(2020, 3, 9, 1), datetime(2020, 11, 1, 5), datetime(2020, 11, 1, 6)]

EDGE_CASE_TIMES = [
    *(None, "", "2020", "junk", "2020-03-01_00:30", "2020-03-01 00:30:00"),
    *(
        "2020-02-30 00:00:00.000 UTC",
        "2021-02-29 00:00:00.000 UTC",
        "2020-03-01 24:00:00.000 UTC",
    ),
    *(
        "2020-03-01 00:60:00.000 UTC",
        "2020-03-01 00:00:60.000 UTC",
        "2020-03-01 00:00:00. UTC",
    ),
    *(
        " 2020-03-01 00:00:00.000 UTC",
        "2020-03-01 00:00:00.000 UTC\n",
        "2020-03-01 00:00:00 utc",
    ),
    *(
        "2020-03-01T00:07:00.000-0700",
        "2020-03-01T00:07:00Z",
        "2020-03-01 00:14:59.999999999 UTC",
    ),
    *(
        "1969-12-31 23:59:59.990 UTC",
        "1970-01-01 00:00:00.000 UTC",
        "2024-03-10 02:30:00.000 UTC",
    ),
    *("2020-03-01\n00:30", "2020-03-01📺00:30", "２０２０-03-01 00:00:00.000 UTC"),
    *("0000-03-01 00:00:00.000 UTC", "235959", "9999999", "-999999"),
]
EDGE_CASE_TITLES = [
    *(None, "", "short", str(STREAM_ID), "📺" + "1" * 18, "channel_without_any_id"),
    *("ch_9223372036854775808", "ch_-000000000000000042", "ch_+000000000000000042"),
    *(
        "ch_ 000000000000000042",
        title() + " ",
        title().upper(),
        "放送" * 600 + title(1),
    ),
    *("ch_" + "٣" * 19, "￮" + title(2), "📺" + title(2)),
]
EDGE_CASE_COUNTS = [None, 0, -3, 2**31 - 1]
EDGE_CASE_LOCATIONS = [None, "", "Fac_0", "fac_0 "]

HEADERS = {
    "availability": [
        "_time,title,cFacility,cRegion,host,version,SuccessCount,Total,availability%",
        '"Total","TITLE","_time","host","cRegion","cFacility","ErrorCount","extra, ""quoted"""',
        "_time,title,cFacility,cRegion,host,ErrorCount,SuccessCount,Total",
        "_time,title,cFacility,cRegion,host,ErrorCount",
        None,
    ],
    "success": [
        "_time,cRegion,host,streamID,Failures,Successes,successRate",
        "streamid,successes,failures,host,cregion,_time",
        "_time,cRegion,host,streamID,Failures,Successes,HOST",
    ],
}
EDGE_CASE_FIELDS = [
    *(
        "",
        '""',
        " ",
        "n/a",
        "NaN",
        "1.5",
        '"1,204"',
        "+7",
        "007",
        " 5",
        "1e-3",
        "2E2",
        ".5",
    ),
    *("2147483648", "9223372036854775808", "back\\slash\\", '"a ""b"", c"', "#"),
]
ARCHIVE_PATHS = [
    f"{prefix}{name}"
    for prefix in (
        *(
            "/availability/archive/",
            "/success/archive/",
            "/success/Archive/",
            "/other/archive/",
        ),
        *("/success/archive/held_2020_03_07_/", "/x/success/archive/"),
        "/success/archive_2020_03_07_",
    )
    for name in (
        *(
            "a_2020_03_06_23.csv",
            "a_2020_03_07_00.csv",
            "a_2020_03_08_00.csv",
            "a_2020_03_07.csv",
        ),
        *("a_2020_03_09_to_2020_03_07_.csv", "a_2020_03_01_to_2020_03_07_.csv"),
        *("a_2020-03-07_.csv", "a_2020_02_30_.csv", "s992020_03_05_é.csv"),
        *("2020_13_2020_03_04_", "line\nbreak_2020_03_07_"),
    )
]


def write_edge_case_tables(data_dir: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    deliveries = _generate_deliveries(rng)
    files = _generate_inbox_files()
    tables = {
        "deliveries": deliveries,
        "availability_feed": _generate_availability_rows(rng, deliveries),
        "success_feed": _generate_success_rows(rng, deliveries),
        "load_schedule": [
            {"component": "pillar", "feed": "availability", "run_minute": 0},
            {"component": "edge", "feed": "availability", "run_minute": 20},
            {"component": "recorder", "feed": "success", "run_minute": 5},
            {"component": "silent", "feed": "success", "run_minute": 40},
        ],
        "inbox_files": files,
        "inbox_lines": [
            line for file in files[1:] for line in _generate_inbox_lines(rng, file)
        ],
        "archive_listing": [
            dict(
                file_path=path + suffix,
                is_dir=bool(suffix),
                size_bytes=1,
                modified_at=HOURS[0],
            )
            for path in ARCHIVE_PATHS
            for suffix in ("", "d")
        ],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), data_dir / f"{name}.parquet")


def _maybe_edge_case(
    rng: random.Random, default: object, edge_cases: Sequence, probability: float = 0.06
) -> object:
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_deliveries(rng: random.Random) -> list[dict]:
    sources = [
        ("availability", "pillar"),
        ("availability", "edge"),
        ("success", "recorder"),
    ]
    source_hours = [
        (source, hour)
        for source in sources
        for hour in HOURS
        for _ in range(rng.randrange(3))
    ]
    rng.shuffle(source_hours)
    return [
        delivery(
            delivery_id,
            feed=feed,
            component=component,
            export_hour=_maybe_edge_case(rng, hour, [hour + timedelta(minutes=30)]),
            arrived_at=hour
            + timedelta(minutes=rng.choice([30, 75, 80, 95, 210, 225, 600])),
            file_name=_maybe_edge_case(
                rng, f"{hour:%Y_%m_%d_%H}", ["2020_02_28_2020_03_01_", "x"], 0.2
            )
            + f"-{delivery_id}.csv",
        )
        for delivery_id, ((feed, component), hour) in enumerate(source_hours, start=1)
    ]


def _generate_delivery_fields(
    rng: random.Random, deliveries: list[dict], feed: str
) -> dict:
    """Generate a row's delivery ID, component and timestamp, with occasional inconsistencies."""
    source_delivery = rng.choice(
        [candidate for candidate in deliveries[4:] if candidate["feed"] == feed]
    )
    hour = _maybe_edge_case(rng, source_delivery["export_hour"], HOURS)
    event_time = hour + timedelta(
        minutes=5 * rng.randrange(12), milliseconds=rng.choice([0, 0, 1])
    )
    return {
        "delivery_id": _maybe_edge_case(
            rng, source_delivery["delivery_id"], [-1, deliveries[-1]["delivery_id"]]
        ),
        "component": _maybe_edge_case(
            rng, source_delivery["component"], ["Pillar", "edge;old", ""], 0.02
        ),
        "time_text": _maybe_edge_case(rng, time_text(event_time), EDGE_CASE_TIMES),
    }


def _generate_availability_rows(
    rng: random.Random, deliveries: list[dict]
) -> list[dict]:
    rows = []
    for _ in range(1500):
        host_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 5, 6])
        row = report(
            errors=_maybe_edge_case(
                rng, rng.choice([0, 0, 0, 0, 1, 2, 4, 10, 40, 200]), EDGE_CASE_COUNTS
            ),
            total=_maybe_edge_case(rng, rng.choice([200, 400, 1000]), EDGE_CASE_COUNTS),
            title=_maybe_edge_case(
                rng,
                title(rng.choice([0] * 7 + list(range(1, 14)))),
                EDGE_CASE_TITLES,
                0.1,
            ),
            c_facility=_maybe_edge_case(rng, f"fac_{host_id % 2}", EDGE_CASE_LOCATIONS),
            c_region=_maybe_edge_case(rng, f"reg_{host_id % 2}", EDGE_CASE_LOCATIONS),
            host=_maybe_edge_case(rng, f"host_{host_id}", EDGE_CASE_LOCATIONS),
            app_version=rng.choice(["1.1", "1.1", "1.10", "1.9", "", None]),
            availability_pct=rng.choice([100.0, 99.5, 0.99, -0.0, None]),
            **_generate_delivery_fields(rng, deliveries, "availability"),
        )
        rows.extend([row] * rng.choice([1, 1, 1, 1, 2]))
    original_rows = [
        row for row in rows if row["delivery_id"] == rows[0]["delivery_id"]
    ]
    duplicates = [
        {**row, "delivery_id": delivery_id}
        for delivery_id in (900, 901, 902)
        for row in original_rows
    ]
    return rows + duplicates + duplicates[-1:]


def _generate_success_rows(rng: random.Random, deliveries: list[dict]) -> list[dict]:
    return [
        success_report(
            stream_id=_maybe_edge_case(
                rng, STREAM_ID + rng.choice([0, 0, 1, 2, 50]), [None, -1, -42]
            ),
            failures=_maybe_edge_case(rng, rng.choice([0, 0, 1, 5]), EDGE_CASE_COUNTS),
            successes=_maybe_edge_case(rng, rng.choice([0, 99, 495]), EDGE_CASE_COUNTS),
            success_rate=rng.choice([1.0, 0.75, 0.99, 99.0, None]),
            host=_maybe_edge_case(rng, f"host_{rng.randrange(2)}", EDGE_CASE_LOCATIONS),
            c_region=_maybe_edge_case(rng, "reg_0", EDGE_CASE_LOCATIONS),
            **_generate_delivery_fields(rng, deliveries, "success"),
        )
        for _ in range(700)
    ]


def _generate_inbox_files() -> list[dict]:
    components = {
        "availability": ["edge", "Pillar", "edge;old", ""],
        "success": ["recorder"],
    }
    variants = [(f, c, h) for f in HEADERS for c in components[f] for h in HEADERS[f]]
    return [
        {
            "file_id": n,
            "feed": f,
            "component": c,
            "file_name": f"{n}.csv",
            "header_line": h,
        }
        for n, (f, c, h) in enumerate(variants)
    ]


def _generate_inbox_lines(rng: random.Random, file: dict) -> list[dict]:
    header = file["header_line"] or "a,b"
    lines = ["", "   ", header]
    for _ in range(60):
        defaults = {
            "_time": _maybe_edge_case(
                rng, time_text(rng.choice(HOURS[:2])), ["junk", "2020-03-01_00:30"]
            ),
            "title": _maybe_edge_case(
                rng, title(rng.randrange(2)), ["short", f'"a, ""b"" {title()}"']
            ),
            "version": rng.choice(["1.1", "1.10"]),
            "streamid": str(STREAM_ID + rng.randrange(2)),
            "availability%": "99.5",
            "successrate": rng.choice(["1", "0.75"]),
        }
        column_names = [
            name.strip('"').lower() for name in header.replace(", ", " ").split(",")
        ]
        fields = [
            _maybe_edge_case(
                rng, defaults.get(name, str(rng.randrange(2))), EDGE_CASE_FIELDS
            )
            for name in column_names
        ]
        lines.append(
            ",".join(
                _maybe_edge_case(rng, fields, [fields[:3], fields + ["more", ""]], 0.1)
            )
        )
    return [
        {"file_id": file["file_id"], "line_text": line} for line in lines + lines[-5:]
    ]
