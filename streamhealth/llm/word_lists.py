"""Dictionary-encode the words in a batch of texts within a task, using exact IDs, not hashes."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from streamhealth.llm.hashing import RaggedArray, counts_to_offsets

_SPACE = ord(" ")

#: Byte translation table that maps the control characters from tab to carriage return to spaces.
CASE_PRESERVING_TRANSLATION = bytes(
    _SPACE if 9 <= byte <= 13 else byte for byte in range(256)
)


def dictionary_encode_words(
    texts: Sequence[bytes], translation: bytes = CASE_PRESERVING_TRANSLATION
) -> tuple[RaggedArray, pa.Array]:
    """Return each text's word indices and the dictionary of distinct words they refer to.

    A word is a run of bytes that ``translation`` doesn't map to spaces.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]).translate(translation), np.uint8)
    is_word_byte = data != _SPACE
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    text_offsets = np.searchsorted(
        boundaries[0::2], counts_to_offsets([len(text) + 1 for text in texts])
    )
    words = to_binary_array(
        data[is_word_byte], counts_to_offsets(boundaries[1::2] - boundaries[0::2])
    ).dictionary_encode()
    return RaggedArray(words.indices.to_numpy(), text_offsets), words.dictionary


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from the bytes between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
