"""Measure vocabulary divergence between sources in the same language and find overused terms.

For each source, and for the language overall, each of the language's V frequent terms gets the
smoothed share ``p = 1 + floor(FIXED_POINT_SCALE * (count + 1) / (N + V))``, where N is the sum of
the counts. The distance between two shares is the chi-squared term ``floor((p - q)^2 / q)``. All
arithmetic is on integers, so results don't depend on summation order.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamhealth.frames import sums
from streamhealth.llm.columns import null_to_empty
from streamhealth.llm.iceberg_terms import find_frequent_terms, count_terms
from streamhealth.scratch import (
    repartition_for_write,
    materialize,
    materialize_with_count,
)

FIXED_POINT_SCALE = 1_000_000_000

# Approximate tile dimensions (sources x terms) for pairwise comparison. These bound task size.
TILE_SOURCES = 32
TILE_TERMS = 8192

_GROUP_KEYS = ["lang", "source"]


def audit_sources(
    docs: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return two rankings of ``item`` by descending ``value`` for each ``lang`` and ``source``.

    * ``part = 'pair'``: every other source in the language, ranked by this source's distance from
      it, summed over all frequent terms. The sum is 0 if the language has no frequent terms.
    * ``part = 'term'``: the ``top_terms`` terms overrepresented in the source relative to its
      language, ranked by distance from the language's share.

    A term is a run of ASCII letters and non-ASCII characters, with A-Z lowercased. It is frequent
    if it appears in at least ``min_documents`` of the language's documents. ``rank`` starts at 1,
    and ties are broken by the UTF-8 byte order of ``item``.

    A null text, lang or source is treated as ''. Sources with no terms are still compared. Texts
    and terms are never truncated. Duplicate rows count as separate documents, and other columns
    are ignored. Empty input returns no rows.
    """
    term_counts_df, num_rows = materialize_with_count(count_terms(docs))
    frequent_terms_df = find_frequent_terms(term_counts_df, min_documents)
    counts = (
        term_counts_df.select("lang", "term", "sources", "counts")
        .join(frequent_terms_df, ["lang", "term"])
        .select(
            "*", F.inline(F.arrays_zip("sources", "counts")).alias("source", "count")
        )
        .groupBy("lang", "term", "occurrences", "source")
        .agg(*sums("count"))
    )
    counts = materialize(repartition_for_write(counts, num_rows))
    totals_df = materialize(
        repartition_for_write(_compute_group_totals(docs, frequent_terms_df, counts), 0)
    )
    shares_df = counts.join(totals_df, _GROUP_KEYS).withColumn(
        "p", _fixed_point_share(F.col("count"), "source_total")
    )

    q = F.col("q")
    overused_df = shares_df.withColumn(
        "q", _fixed_point_share(F.col("occurrences"), "lang_total")
    ).filter("p > q")
    distance = F.call_function("div", (F.col("p") - q) * (F.col("p") - q), q)
    overused_df = overused_df.withColumns(
        {"item": F.col("term").cast("string"), "value": distance}
    )
    # Spark also applies the rank limit before the shuffle, so a large source doesn't cause skew.
    top_terms_df = _rank_items(overused_df, "term").filter(F.col("rank") <= top_terms)
    return _rank_items(
        _sum_pairwise_distances(shares_df, totals_df), "pair"
    ).unionByName(top_terms_df)


def _compute_group_totals(
    docs: DataFrame, frequent_terms_df: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return every (lang, source) with its total term count and language-level statistics."""
    groups_df = docs.select(
        *(null_to_empty(F.col(key).cast("string")).alias(key) for key in _GROUP_KEYS)
    )
    groups_df = groups_df.distinct().withColumn("count", F.lit(0))
    grouped_counts = groups_df.unionByName(counts.select(*groups_df.columns)).groupBy(
        *_GROUP_KEYS
    )
    lang_stats_df = frequent_terms_df.groupBy("lang").agg(
        F.count("*").alias("vocabulary"), F.sum("occurrences").alias("lang_total")
    )
    return (
        grouped_counts.agg(F.sum("count").alias("source_total"))
        .withColumn("lang_sources", F.count("*").over(Window.partitionBy("lang")))
        .join(lang_stats_df, "lang", "left")
        .fillna(0)
    )


def _fixed_point_share(count: Column, total: str) -> Column:
    """Return the smoothed share. Uses decimal, as a long overflows above nine billion occurrences."""
    numerator = (count + 1).cast("decimal(20, 0)") * FIXED_POINT_SCALE
    denominator = F.greatest(F.col(total) + F.col("vocabulary"), F.lit(1))
    return F.call_function("div", numerator, denominator) + 1


def _sum_pairwise_distances(shares_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Sum distances by tile, without creating rows for unused terms or per term and source pair."""
    num_buckets = F.greatest(F.ceil(F.col("vocabulary") / TILE_TERMS), F.lit(1))
    num_tiles = F.ceil(F.col("lang_sources") / TILE_SOURCES)
    observed_df = shares_df.withColumn(
        "bucket", F.pmod(F.xxhash64("term"), num_buckets)
    )
    # A null-term row gives each bucket the source's default share for terms it doesn't use.
    defaults_df = totals_df.withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    defaults_df = defaults_df.withColumn(
        "p", _fixed_point_share(F.lit(0), "source_total")
    )
    return (
        observed_df.unionByName(defaults_df, allowMissingColumns=True)
        .withColumn("tile", F.pmod(F.xxhash64("source"), num_tiles))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn(
            "meeting",
            F.least("tile", "partner") * num_tiles + F.greatest("tile", "partner"),
        )
        .select(
            *_GROUP_KEYS,
            "bucket",
            "meeting",
            "tile",
            "partner",
            "vocabulary",
            "term",
            "p",
        )
        .groupBy("lang", "bucket", "meeting")
        .applyInArrow(
            _compare_tiles, "lang string, source string, item string, value long"
        )
        .groupBy(*_GROUP_KEYS, "item")
        .agg(*sums("value"))
    )


def _compare_tiles(rows: pa.Table) -> pa.Table:
    """Compute one bucket's partial distance sums for source pairs across two tiles or within one.

    Bucket 0 contributes a baseline that treats the whole vocabulary as unused by both sources.
    Each bucket then adds the correction for its own terms.
    """
    sources, terms = (
        rows[key].combine_chunks().dictionary_encode() for key in ("source", "term")
    )
    source_ids = sources.indices.to_numpy()
    term_ids = terms.indices.fill_null(-1).to_numpy()
    p, has_term = rows["p"].to_numpy(), term_ids >= 0
    source_rows = rows.filter(~has_term).take(np.argsort(source_ids[~has_term]))
    default_shares = source_rows["p"].to_numpy()
    shares = np.repeat(default_shares[:, None], len(terms.dictionary), axis=1)
    shares[source_ids[has_term], term_ids[has_term]] = p[has_term]

    baseline_weight = (
        rows["vocabulary"][0].as_py() * (rows["bucket"][0].as_py() == 0)
        - shares.shape[1]
    )
    distances = np.array(
        [
            ((source_shares - shares) ** 2 // shares).sum(axis=1)
            for source_shares in shares
        ]
    )
    distances += (
        (default_shares[:, None] - default_shares) ** 2
        // default_shares
        * baseline_weight
    )
    pair_mask = (
        source_rows["partner"].to_numpy()[:, None] == source_rows["tile"].to_numpy()
    )
    left, right = np.nonzero(pair_mask & ~np.eye(len(source_rows), dtype=bool))
    pairs = (
        source_rows.select(_GROUP_KEYS)
        .take(left)
        .append_column("item", source_rows["source"].take(right))
    )
    return pairs.append_column("value", pa.array(distances[left, right]))


def _rank_items(rows: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "item")
    )
    return rows.select(
        *_GROUP_KEYS, F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )
