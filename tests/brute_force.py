"""Brute-force reference implementations of algorithms that are hard to express in SQL."""

from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from datetime import timedelta

from streamhealth.queries.definitions import prepend_shared_ctes
from tests.compare import run_sql

BUCKET_DURATION = timedelta(minutes=15)


def read_usable_rows(data_dir: str) -> list[dict]:
    return run_sql(
        data_dir, prepend_shared_ctes("SELECT * FROM usable_rows")
    ).to_pylist()


def group_rows(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def counts(rows: list[dict]) -> tuple[int, int]:
    return sum(row["error_count"] for row in rows), sum(
        row["total_count"] for row in rows
    )


def incidents(rows: list[dict]) -> list[tuple]:
    host_rows = [row for row in rows if row["host"] is not None]
    cells = group_rows(
        host_rows, lambda row: (row["bucket_start"], row["host"], row["title"])
    )
    errors = {cell: counts(group)[0] for cell, group in cells.items()}
    unvisited = {
        cell for cell, group in cells.items() if 100 * errors[cell] > counts(group)[1]
    }
    results = []
    while unvisited:
        members = [unvisited.pop()]
        for start, host, title in members:
            neighbors = {
                cell
                for cell in unvisited
                if abs(cell[0] - start) <= BUCKET_DURATION
                and (cell[1] == host or cell[2] == title)
            }
            unvisited -= neighbors
            members.extend(neighbors)
        starts, hosts, titles = zip(*members, strict=True)
        sizes = len(members), len(set(hosts)), len(set(titles))
        results.append(
            (
                *min(members),
                max(starts) + BUCKET_DURATION,
                *sizes,
                sum(map(errors.get, members)),
            )
        )
    return results


def root_causes(rows: list[dict]) -> list[tuple]:
    dimensions = ["host", "title", "app_version", "c_facility", "c_region"]
    causes = []
    for component_hour, remaining in group_rows(
        rows, lambda row: (row["component"], row["hour_start"])
    ).items():
        for rank in range(1, 6):
            candidates = [
                (
                    counts(group)[1] - 100 * counts(group)[0],
                    dimension_index,
                    value,
                    counts(group),
                )
                for dimension_index, dimension in enumerate(dimensions)
                for value, group in group_rows(
                    remaining, lambda row, d=dimension: row[d]
                ).items()
                if value is not None
            ]
            if not candidates or min(candidates)[0] >= 0:
                break
            _, dimension_index, value, removed_counts = min(candidates)
            causes.append(
                (
                    *component_hour,
                    rank,
                    dimensions[dimension_index],
                    value,
                    *removed_counts,
                )
            )
            remaining = [
                row for row in remaining if row[dimensions[dimension_index]] != value
            ]
    return causes


def fault_factors(rows: list[dict]) -> list[tuple]:
    host_rows = [row for row in rows if row["host"] is not None]
    groups = {
        dimension: group_rows(host_rows, lambda row, d=dimension: row[d])
        for dimension in ("host", "title")
    }
    factors = {"host": {}, "title": dict.fromkeys(groups["title"], 1.0)}
    for _ in range(10):
        for dimension, other in (("host", "title"), ("title", "host")):
            for name, group in groups[dimension].items():
                weighted_total = sum(
                    row["total_count"] * factors[other][row[other]] for row in group
                )
                factors[dimension][name] = (
                    counts(group)[0] / weighted_total if weighted_total else 0.0
                )
    return [
        (dimension, name, *counts(group), factors[dimension][name])
        for dimension in groups
        for name, group in groups[dimension].items()
    ]
