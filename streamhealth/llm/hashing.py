"""Vectorized 64-bit hashing of words and shingles for batches of texts within a Spark task."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
GOLDEN_GAMMA = 0x9E3779B97F4A7C15

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase A-Z and map every word separator to a space.
WHITESPACE_SEPARATORS = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in range(256)
).lower()
PUNCTUATION_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length row per text: text ``i`` has ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each value belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def sums(self, numbers: np.ndarray) -> np.ndarray:
        """Sum ``numbers``, an array aligned with ``values``, for each text."""
        result = np.zeros(len(self.offsets) - 1, numbers.dtype)
        non_empty = self.counts > 0
        result[non_empty] = np.add.reduceat(numbers, self.offsets[:-1][non_empty])
        return result

    def to_arrow(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def ragged_from_arrow(list_array: pa.Array) -> RaggedArray:
    values = list_array.flatten().to_numpy().view(np.uint64)
    return RaggedArray(values, counts_to_offsets(list_array.value_lengths().to_numpy()))


def counts_to_offsets(counts: np.ndarray | Sequence[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_arange(counts: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(count)`` for each count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def find(sorted_values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Look up keys in an ascending array. Return a mask of the keys found and their indices."""
    indices = np.searchsorted(sorted_values, keys)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == keys[found]
    return found, indices[found]


def hash_words(
    texts: Sequence[bytes], separators: bytes, stem_bytes: int | None = None
) -> tuple[RaggedArray, np.ndarray]:
    """Return the hashes and byte lengths of the words in UTF-8 texts, or of their stems."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(separators)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    lengths = boundaries[1::2] - boundaries[0::2]
    if stem_bytes:
        lengths = np.minimum(lengths, stem_bytes)
    # Hash words in 8-byte chunks, using a strided view that reads a uint64 at every byte offset.
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    heads = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)
    long_words = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, tail_counts)
    tail_offsets = (ragged_arange(tail_counts) + 1) * 8
    tails = (
        chunks[starts[word_indices] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - tail_offsets, 8)]
    )
    tails = mix64(tails + mix64(tail_offsets.view(np.uint64)))
    hashes[long_words] = mix64(
        hashes[long_words] + np.add.reduceat(tails, counts_to_offsets(tail_counts)[:-1])
    )
    text_starts = counts_to_offsets([len(text) + 1 for text in texts])
    return RaggedArray(hashes, np.searchsorted(starts, text_starts)), lengths


def fold_case(texts: Sequence[bytes]) -> list[bytes]:
    """Lowercase texts in any script, mapping ß to ss to match its uppercase form.

    Pure ASCII texts are returned unchanged, since the separator tables already lowercase A-Z.
    """
    return [text if text.isascii() else _casefold(text) for text in texts]


def _casefold(text: bytes) -> bytes:
    return text.decode(errors="replace").lower().replace("ß", "ss").encode()


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def build_shingle_sets(words: RaggedArray, width: int) -> RaggedArray:
    """Return each text's distinct shingle hashes in ascending order.

    A non-empty text with fewer than ``width`` words produces one shingle.
    """
    padding = width - 1
    counts = np.where(words.counts > padding, words.counts - padding, words.counts > 0)
    padded = np.zeros(len(words.values) + padding * len(counts), np.uint64)
    padded[np.arange(len(words.values)) + words.owners * padding] = words.values
    text_starts = words.offsets[:-1] + np.arange(len(counts)) * padding
    shingles = rolling_hashes(padded, width)[
        np.repeat(text_starts, counts) + ragged_arange(counts)
    ]
    offsets = counts_to_offsets(counts)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = shingles[1:] != shingles[:-1]
    is_first[offsets[:-1][counts > 0]] = True
    return RaggedArray(shingles[is_first], counts_to_offsets(is_first)[offsets])


def iter_text_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES
) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start index, texts)`` slices of about ``max_bytes``, without splitting any text.

    Null is treated as empty. Processing one slice at a time bounds a task's memory by its longest
    text.
    """
    # Add a fixed overhead per text so that a slice of empty texts is also bounded.
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 256
    slice_ids = counts_to_offsets(sizes)[:-1] // max_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    texts = texts.cast(pa.large_binary())
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield start, [text or b"" for text in texts[start:end].to_pylist()]


def map_texts(
    df: DataFrame, func: Callable[[list[bytes]], Sequence], schema: str
) -> DataFrame:
    """Replace the ``text`` column with the ``schema`` columns that ``func`` computes from it.

    Sets a small Arrow batch byte limit on the session unless one is already configured. Each batch
    is held both off-heap and in the Python worker, and both retain that memory.
    """
    if df.sparkSession.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_ARROW_BATCH_BYTES_CONF, _BATCH_BYTES)
    passthrough_schema = df.drop("text").schema
    output_schema = StructType([*passthrough_schema, *StructType.fromDDL(schema)])
    arrow_schema = to_arrow_schema(output_schema)
    passthrough_cols = passthrough_schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in iter_text_slices(batch["text"]):
                passthrough = [
                    batch[name].slice(start, len(texts)) for name in passthrough_cols
                ]
                yield pa.record_batch([*passthrough, *func(texts)], schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_batches, output_schema)
