"""Boilerplate removal: strip lines repeated across a site's pages, such as menus and footers.

Uses only built-in Spark functions. Counting shuffles only line hashes, after partial aggregation
within each task, so a site that makes up much of the crawl doesn't cause skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.columns import WORD_PATTERN, bind_once, sorted_contains
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.scratch import materialize


def find_boilerplate_lines(
    pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 5, min_majority: int = 3
) -> DataFrame:
    """Return the ``line`` hashes found on over ``max_ratio`` of a ``host``'s pages, with counts.

    A line must also appear on at least ``min_pages`` pages, or a small site would lose all its
    content. If it appears on most of the host's pages, ``min_majority`` pages are enough.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must be above 0 and at most 1")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    hashes = F.array_distinct(F.transform(lines, _hash_line))
    pages_with_host = pages.select("host", "text").filter(F.col("host").isNotNull())
    frequent_lines = (
        pages_with_host.select("host", F.explode_outer(hashes).alias("line"))
        .groupBy("host", "line")
        .agg(F.count("line").alias("line_pages"))
        .filter(F.col("line_pages") >= max(min(min_pages, min_majority), 1))
    )
    host_totals = pages_with_host.groupBy("host").agg(F.count("*").alias("host_pages"))
    page_ratio = F.col("line_pages") / F.col("host_pages")
    is_repeated = (F.col("line_pages") >= min_pages) | (page_ratio > 0.5)
    return frequent_lines.join(host_totals, "host").filter(
        is_repeated & (page_ratio > max_ratio)
    )


def strip_boilerplate(
    pages: DataFrame, max_ratio: float = 0.05, min_pages: int = 5, min_majority: int = 3
) -> DataFrame:
    """Remove each host's boilerplate from ``text``, and add ``n_lines`` and ``n_dropped_lines``.

    Lines are compared after trimming whitespace and counted once per page. Lines without a word
    are always kept, as are lines whose page ratio is exactly ``max_ratio``.

    Every row counts as a page, including duplicates and rows with a null text, which stays null and
    has zero lines. Pages with a null host keep all their lines. Texts are never truncated. Other
    columns are preserved unless an output column has the same name. Empty input yields no rows.
    """
    # Each host's array is bounded by 1 / max_ratio times the line count of its average page.
    boilerplate_by_host = (
        find_boilerplate_lines(pages, max_ratio, min_pages, min_majority)
        .groupBy("host")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )
    df = stash_columns(pages, host=F.col("host"), text=F.col("text"))
    df = df.join(materialize(boilerplate_by_host), "host", "left")

    def is_content(line: Column) -> Column:
        return ~bind_once(
            _hash_line(line),
            lambda line_hash: sorted_contains(F.col("boilerplate"), line_hash),
        )

    def build_result(lines: Column, content_lines: Column) -> Column:
        return F.struct(
            F.array_join(content_lines, "\n").alias("stripped"),
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(content_lines)).alias("n_dropped"),
        )

    stripped = bind_once(
        F.split("text", "\n"),
        lambda lines: bind_once(
            F.filter(lines, is_content), lambda content: build_result(lines, content)
        ),
    )
    df = df.select("*", F.inline(F.array(stripped)))
    has_text = F.col("stripped").isNotNull()
    return restore_columns(
        df,
        pages.columns,
        text=F.col("stripped"),
        n_lines=F.when(has_text, F.col("n_lines")).otherwise(0).cast("long"),
        n_dropped_lines=F.when(has_text, F.col("n_dropped")).otherwise(0).cast("long"),
    )


def _hash_line(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))
