"""Find terms above a minimum document frequency (an iceberg query) using prefix pruning.

Most distinct terms in a corpus are rare. A term's document frequency cannot exceed its prefix's,
so prefixes are counted first, doubling in length at each level. Terms with an infrequent prefix
are pruned and never shuffled again. The texts are scanned once, into counts reused by all levels.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.frames import union_all
from streamhealth.llm.columns import null_to_empty
from streamhealth.llm.hashing import counts_to_offsets, iter_text_slices
from streamhealth.llm.word_lists import dictionary_encode_words
from streamhealth.scratch import (
    repartition_for_write,
    materialize,
    materialize_with_count,
)

FIRST_PREFIX_BYTES = 4

# Terms are runs of ASCII letters and non-ASCII characters. Only A-Z are lowercased.
_LETTERS_ONLY_TRANSLATION = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
).lower()
_BLOCK_BYTES = 8 << 20
_TERM_COUNT_SCHEMA = (
    "lang string, term binary, occurrences long, first_in array<int>,"
    " sources array<string>, counts array<int>"
)


def count_terms(docs: DataFrame) -> DataFrame:
    """Return partial counts, one row per ``lang`` and ``term`` in each few-megabyte text block.

    ``counts`` breaks down the term's ``occurrences`` by ``sources``. ``first_in[level]`` counts the
    documents in which the term sorts first, in byte order, among the terms sharing its prefix at
    that level. Summing it over a prefix's rows therefore counts each document exactly once.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids = batch["lang"].dictionary_encode().indices.to_numpy()
            for row_indices in np.split(
                np.argsort(lang_ids), np.cumsum(np.bincount(lang_ids))[:-1]
            ):
                rows = batch.take(row_indices)
                for start, texts in iter_text_slices(rows["text"], _BLOCK_BYTES):
                    yield _count_block_terms(
                        rows["lang"][0], rows["source"].slice(start, len(texts)), texts
                    )

    input_cols = (
        null_to_empty(F.col(name).cast("string")).alias(name)
        for name in ("lang", "source", "text")
    )
    return docs.select(*input_cols).mapInArrow(count_batches, _TERM_COUNT_SCHEMA)


def find_frequent_terms(term_counts: DataFrame, min_documents: int) -> DataFrame:
    """Return terms in at least ``min_documents`` per lang, with ``documents`` and ``occurrences``.

    ``term_counts`` is the materialized output of :func:`count_terms`.
    """
    complete_terms = (
        df.filter("complete")
        for df in find_frequent_prefixes(term_counts, min_documents)
    )
    terms = union_all(complete_terms).withColumnRenamed("prefix", "term")
    return terms.select("lang", "term", "documents", "occurrences")


def find_frequent_prefixes(
    term_counts: DataFrame, min_documents: int
) -> Iterator[DataFrame]:
    """Yield each level's frequent prefixes. One shorter than the width is a ``complete`` term."""
    candidates = term_counts.select("lang", "term", "occurrences", "first_in")
    row_count = term_counts.count()
    for level in count():
        width = FIRST_PREFIX_BYTES << level
        candidates = candidates.withColumn("prefix", F.substring("term", 1, width))
        frequent_prefixes = (
            candidates.groupBy("lang", "prefix")
            .agg(
                F.sum(F.col("first_in")[level]).alias("documents"),
                F.sum("occurrences").alias("occurrences"),
            )
            .filter(F.col("documents") >= min_documents)
            .withColumn("complete", F.length("prefix") < width)
        )
        frequent_prefixes = materialize(
            repartition_for_write(frequent_prefixes, row_count)
        )
        yield frequent_prefixes
        remaining = candidates.filter(F.length("term") >= width)
        remaining = remaining.join(
            frequent_prefixes.filter(~F.col("complete")),
            ["lang", "prefix"],
            "left_semi",
        )
        candidates, row_count = materialize_with_count(
            repartition_for_write(remaining.drop("prefix"), row_count)
        )
        if not row_count:
            return


def _count_block_terms(
    lang: pa.Scalar, sources: pa.Array, texts: list[bytes]
) -> pa.RecordBatch:
    words, terms = dictionary_encode_words(texts, _LETTERS_ONLY_TRANSLATION)
    order = pc.sort_indices(terms).to_numpy()
    terms = terms.take(order)
    ranks = np.argsort(order)[words.values]
    doc_indices = words.owners

    sources = sources.dictionary_encode()
    num_sources = len(sources.dictionary)
    term_source_keys, counts = np.unique(
        ranks * num_sources + sources.indices.to_numpy()[doc_indices],
        return_counts=True,
    )
    offsets = counts_to_offsets(np.bincount(term_source_keys // num_sources)).astype(
        np.int32
    )
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(terms)),
            "term": terms.cast(pa.binary()),
            "occurrences": np.bincount(ranks),
            "first_in": _count_prefix_documents(terms, ranks, doc_indices),
            "sources": pa.ListArray.from_arrays(
                offsets, sources.dictionary.take(term_source_keys % num_sources)
            ),
            "counts": pa.ListArray.from_arrays(offsets, counts.astype(np.int32)),
        }
    )


def _count_prefix_documents(
    terms: pa.Array, ranks: np.ndarray, doc_indices: np.ndarray
) -> pa.Array:
    """Compute ``first_in`` for each sorted term: one count per level until the term is complete."""
    doc_term_keys = np.sort(doc_indices << 32 | ranks)
    doc_term_keys = doc_term_keys[np.diff(doc_term_keys, prepend=-1) != 0]
    is_doc_start = np.diff(doc_term_keys >> 32, prepend=-1) != 0
    ranks = doc_term_keys & 0xFFFFFFFF
    # The exponent is the number of doublings needed for the prefix width to exceed the term length.
    num_levels = (
        np.frexp(pc.binary_length(terms).to_numpy() // FIRST_PREFIX_BYTES)[1] + 1
    )
    offsets = counts_to_offsets(num_levels)
    counts = np.zeros(offsets[-1], np.int32)
    for level in range(num_levels.max(initial=0)):
        prefixes = pc.binary_slice(
            terms, 0, FIRST_PREFIX_BYTES << level
        ).dictionary_encode()
        is_first = is_doc_start | (
            np.diff(prefixes.indices.to_numpy()[ranks], prepend=-1) != 0
        )
        first_counts = np.bincount(ranks[is_first], minlength=len(terms))
        has_level = num_levels > level
        counts[offsets[:-1][has_level] + level] = first_counts[has_level]
    return pa.ListArray.from_arrays(offsets.astype(np.int32), counts)
