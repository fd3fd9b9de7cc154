from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql import functions as F

from streamhealth.frames import create_metadata_df
from streamhealth.llm.boilerplate import strip_boilerplate
from streamhealth.llm.queries import pages_without_boilerplate
from streamhealth.llm.web import canonical_url, url_host, url_section, visible_text
from tests.llm.corpus import documents, edge_case_rows, uses_python_udf, split_words


def make_pages_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("source", "host")


def reference_remove_boilerplate(rows, max_ratio, min_pages):
    def is_repeated(count, host):
        return count >= min_pages or (count >= 3 and 2 * count > pages_per_host[host])

    def split_lines(text):
        return [] if text is None else text.split("\n")

    pages_per_host = Counter(host for *_, host in rows)
    pages_per_line = Counter(
        (host, line)
        for _, text, _, host in rows
        for line in {
            line.strip(" \t\r") for line in split_lines(text) if split_words(line)
        }
    )
    for page_id, text, _, host in rows:
        counts = [
            pages_per_line[host, line.strip(" \t\r")] for line in split_lines(text)
        ]
        retained_lines = [
            line
            for line, count in zip(split_lines(text), counts, strict=True)
            if host is None
            or not is_repeated(count, host)
            or count / pages_per_host[host] <= max_ratio
        ]
        yield page_id, text and "\n".join(retained_lines), len(counts), len(
            counts
        ) - len(retained_lines)


def test_drops_lines_by_per_host_page_frequency(spark):
    rows = (
        edge_case_rows() + [(-1, "\n".join(map(str, range(20_000))), "en", "long")] * 3
    )
    for host, page_count in (("big", 40), ("small", 2), ("other", 12), (None, 10)):
        for i in range(page_count):
            lines = [" menu\r", f"own {i}", "", f"quarter {i % 4}", f"own {i}", "menu"]
            rows.append((i, "\n".join(lines + ["third"] * (i % 3 == 0)), "en", host))
    result = strip_boilerplate(make_pages_df(spark, rows), max_ratio=0.25, min_pages=3)
    stripped = result.select("doc_id", "text", "n_lines", "n_dropped_lines").collect()
    assert Counter(map(tuple, stripped)) == Counter(
        reference_remove_boilerplate(rows, 0.25, 3)
    )
    assert (1, "own 1\n\nquarter 1\nown 1", 6, 2) in stripped and not uses_python_udf(
        result
    )


def test_query_matches_brute_force(spark, sample_dir):
    pages = spark.read.parquet(f"{sample_dir}/pages.parquet")
    pages = pages.select("page_id", visible_text(F.col("html")), "url").collect()
    rows = [
        (page_id, text, None, urlsplit(url).hostname) for page_id, text, url in pages
    ]
    stripped = pages_without_boilerplate(spark, sample_dir)
    stripped = stripped.select(
        "page_id", "text", "n_lines", "n_dropped_lines"
    ).collect()
    assert Counter(map(tuple, stripped)) == Counter(
        reference_remove_boilerplate(rows, 0.05, 5)
    )
    assert any(row.n_dropped_lines for row in stripped)


def test_small_sites_drop_boilerplate_and_keep_unique_lines(spark):
    sites = {
        "one": (1, 1),
        "two": (2, 2),
        "three": (3, 3),
        "four": (4, 4),
        "most": (4, 7),
    }
    sites |= {"half": (4, 8), "pair": (2, 3)}
    rows = [
        (i, "menu\n" * (i < pages_with_menu) + f"own {i}", "en", host)
        for host, (pages_with_menu, page_count) in sites.items()
        for i in range(page_count)
    ]
    result = strip_boilerplate(make_pages_df(spark, rows)).collect()
    assert all(row.text.endswith(f"own {row.doc_id}") for row in result)
    assert {row.host for row in result if "menu" in row.text} == {
        "one",
        "two",
        "half",
        "pair",
    }


def test_empty_input(spark):
    assert strip_boilerplate(make_pages_df(spark, [])).count() == 0


def apply_column_function(spark, function, values):
    df = create_metadata_df(spark, [(value,) for value in values], "value string")
    return [value for (value,) in df.select(function(F.col("value"))).collect()]


def test_visible_text(spark):
    cases = {
        '<title>t</title><script>a="</p>"</script><P>a <b>b</b>': "a b",
        "a<br/> c &amp;lt; 1 < 2": "a\nc &lt; 1 < 2",
        "seen<!-- never closed <p>hidden": "seen",
        "": "",
        None: None,
    }
    assert apply_column_function(spark, visible_text, cases) == list(cases.values())


def test_url_canonicalization_and_parsing(spark):
    cases = {
        "HTTP://me@Example.COM.:80?b=1&utm_source=x&a=2#top": "http://example.com/?a=2&b=1",
        "<https://example.com:8443/En/Page>": "https://example.com:8443/En/Page",
        "https://[::1]:443/x?": "https://[::1]/x",
        "no url": None,
        None: None,
    }
    assert apply_column_function(spark, canonical_url, cases) == list(cases.values())
    assert apply_column_function(spark, url_host, cases) == [
        "example.com",
        "example.com",
        "[::1]",
        None,
        None,
    ]
    assert apply_column_function(spark, url_section, cases) == ["", "En", "", "", None]
