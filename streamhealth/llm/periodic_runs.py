"""Detect periodic runs (tandem repeats) in text and collapse each to a single repetition.

Crawler traps, keyword stuffing and stuck text generators repeat a phrase many times in a row. A run
of period q is long enough that it must cross a grid of positions spaced about q apart. The number
of grid points over all periods is a harmonic sum, O(n log n), and each costs two longest common
extension (LCE) queries. Texts are processed within their input partition, with no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamhealth.llm.common_extension import CommonExtensionIndex
from streamhealth.llm.hashing import (
    RaggedArray,
    counts_to_offsets,
    ragged_arange,
    iter_text_slices,
)
from streamhealth.llm.rows import restore_columns, stash_columns
from streamhealth.llm.word_lists import dictionary_encode_words

_RESULT_SCHEMA = "struct<runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


@dataclass(frozen=True)
class RunThresholds:
    """A run must span at least ``min_words`` words and ``min_turns`` repetitions of its period."""

    min_words: int = 6
    min_turns: int = 4

    def __post_init__(self) -> None:
        if self.min_turns < 2:
            raise ValueError("a run needs at least two turns")

    def shortest(self, periods: np.ndarray) -> np.ndarray:
        return np.maximum(self.min_turns * periods, self.min_words)


def collapse_runs(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Add each text's ``runs`` and a ``collapsed`` text that keeps one repetition of each run.

    Words are split on ASCII whitespace, indexed from 0, and compared exactly. A run is a maximal
    repetition, given as a struct of start, length and smallest period, all in words. Runs may
    overlap or nest, and are sorted by start and then period. A word is dropped if it falls after
    the first repetition of any run containing it; the remaining words are joined by single spaces.

    Null or empty text has no runs and collapses to ''. There is no limit on text or period length.
    Each input row, including duplicates, produces one output row, so empty input gives empty
    output. Other columns are preserved unless a result column has the same name.
    """

    def collapse_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [_collapse_texts(chunk, thresholds) for _, chunk in iter_text_slices(texts)]
        )

    # Wrap the UDF in a generator so it runs once per text even if the caller filters on the result.
    result_cols = F.inline(F.array(F.arrow_udf(collapse_batch, _RESULT_SCHEMA)("text")))
    df = stash_columns(docs, text=F.col("text")).select("*", result_cols)
    return restore_columns(
        df, docs.columns, runs=F.col("runs"), collapsed=F.col("collapsed")
    )


def find_runs(words: RaggedArray, thresholds: RunThresholds) -> np.ndarray:
    """Return the runs in dictionary-encoded words as sorted (text, start, period, length) rows."""
    text_ids = np.arange(len(words.counts))
    # Append a unique sentinel to each text so that runs cannot cross text boundaries.
    joined = np.insert(words.values + len(text_ids), words.offsets[1:], text_ids)
    text_starts = words.offsets[:-1] + text_ids
    forward_lce = CommonExtensionIndex(joined)
    backward_lce = CommonExtensionIndex(joined[::-1])

    run_batches = [np.zeros((0, 4), np.int64)]
    for text_id, period, point in _iter_grid_points(words.counts, thresholds):
        pos = text_starts[text_id] + point
        left_extent = backward_lce.lengths(
            len(joined) - pos, len(joined) - pos - period
        )
        length = left_extent + period + forward_lce.lengths(pos, pos + period)
        min_length = thresholds.shortest(period)
        # A long run covers several grid points; report it only from the first.
        matches = np.flatnonzero(
            (length >= min_length) & (left_extent <= min_length - period)
        )
        run_batches.append(
            np.column_stack(
                [col[matches] for col in (text_id, point - left_extent, period, length)]
            )
        )
    runs = np.unique(np.concatenate(run_batches), axis=0)
    # Multiples of a run's period match the same span, so deduplicate and keep the smallest period.
    return runs[np.sort(np.unique(runs[:, [0, 1, 3]], axis=0, return_index=True)[1])]


def _iter_grid_points(
    word_counts: np.ndarray, thresholds: RunThresholds
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text, period, position) arrays of grid points, per power-of-two range of periods.

    Within a run, every word before the last repetition equals the word one period later. The grid
    step is the minimum number of such words, so at least one of them is a grid point.
    """
    max_periods = np.where(
        word_counts >= thresholds.min_words, word_counts // thresholds.min_turns, 0
    )
    for exponent in range(int(max_periods.max(initial=0)).bit_length()):
        min_period = 1 << exponent
        period_counts = np.clip(max_periods - min_period + 1, 0, min_period)
        text_id = np.repeat(np.arange(len(word_counts)), period_counts)
        period = min_period + ragged_arange(period_counts)
        step = thresholds.shortest(period) - period
        point_counts = (word_counts[text_id] - period) // step
        positions = (ragged_arange(point_counts) + 1) * step.repeat(point_counts) - 1
        yield text_id.repeat(point_counts), period.repeat(point_counts), positions


def _collapse_texts(texts: list[bytes], thresholds: RunThresholds) -> pa.Array:
    words, vocabulary = dictionary_encode_words(texts)
    text_id, start, period, length = find_runs(words, thresholds).T
    runs = pa.StructArray.from_arrays(
        [start, length, period], ["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(
        np.searchsorted(text_id, np.arange(len(texts) + 1)), runs
    )

    run_starts = words.offsets[text_id] + start
    num_bins = len(words.values) + 1
    drop_starts, drop_ends = (
        np.bincount(run_starts + offset, minlength=num_bins)
        for offset in (period, length)
    )
    keep_mask = np.cumsum(drop_starts - drop_ends)[:-1] == 0
    kept_words = vocabulary.cast(pa.binary()).take(words.values[keep_mask])
    words_by_text = pa.ListArray.from_arrays(
        counts_to_offsets(keep_mask)[words.offsets], kept_words
    )
    collapsed = pc.binary_join(words_by_text, b" ")
    return pa.StructArray.from_arrays(
        [runs, collapsed.view(pa.string())], ["runs", "collapsed"]
    )
