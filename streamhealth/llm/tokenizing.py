"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library.

Ids are stored as packed little-endian uint32 bytes. Training jobs can memory-map this format, and
Spark can slice and concatenate it without decoding.
"""

import json
from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from streamhealth.llm.hashing import RaggedArray, counts_to_offsets, iter_text_slices
from streamhealth.llm.word_lists import to_binary_array, dictionary_encode_words

ID_BYTES = 4

# Size limit of the per-worker token id cache. It keeps the first words seen, which include the
# most common ones.
REMEMBERED_BYTES = 96 << 20
_BLOCK_BYTES = 4 << 20
_WORDS_PER_CALL = 4096

# Normalizers and pre-tokenizer steps that never depend on context across whitespace.
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenize(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Return each row's ``doc_id`` and token ``ids``, adding only a trailing ``end_id``.

    The tokenizer file is read on the driver and broadcast to the executors. Null or empty text
    yields only ``end_id``, text is never truncated, and each input row produces one output row.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder_cls = (
        _PerWordEncoder
        if supports_per_word_encoding(json.loads(definition))
        else _Encoder
    )
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder here keeps its cache.
        if not (encoder := broadcast.value.get("encoder")):
            encoder = broadcast.value["encoder"] = encoder_cls(
                broadcast.value["definition"]
            )
        for batch in batches:
            for start, texts in iter_text_slices(batch["text"], _BLOCK_BYTES):
                tokens = encoder.encode(texts)
                ids = np.insert(tokens.values, tokens.offsets[1:], end_id).astype(
                    "<u4", copy=False
                )
                ids = to_binary_array(
                    ids, counts_to_offsets(tokens.counts + 1) * ID_BYTES
                ).cast(pa.binary())
                yield batch.select(["doc_id"]).slice(start, len(texts)).append_column(
                    "ids", ids
                )

    texts_df = docs.select("doc_id", "text")
    return texts_df.mapInArrow(
        encode_batches, StructType([texts_df.schema["doc_id"]]).add("ids", "binary")
    )


def supports_per_word_encoding(definition: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the full text."""
    normalizer = definition["normalizer"] or {"normalizers": []}
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and (definition["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_SPLIT
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class _Encoder:
    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        decoded = (text.decode(errors="replace") for text in texts)
        ids = [
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in decoded
        ]
        return RaggedArray(
            np.fromiter(chain(*ids), np.uint32), counts_to_offsets(list(map(len, ids)))
        )


class _PerWordEncoder(_Encoder):
    """Encoder that caches ids per distinct word, several times faster than encoding full texts."""

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: Sequence[bytes]) -> RaggedArray:
        words, vocabulary = dictionary_encode_words(texts)
        # Look up cached words in the batch vocabulary so the hash table is built on the smaller side.
        vocab_indices = pc.index_in(self._words, vocabulary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        is_new = cache_indices < 0
        new_words = vocabulary.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        batches = (
            new_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids_by_word = pa.concat_arrays([self._ids, *map(self._ids_of, batches)])
        if (
            self._words.nbytes + new_words.nbytes + ids_by_word.nbytes
            <= REMEMBERED_BYTES
        ):
            self._words, self._ids = (
                pa.concat_arrays([self._words, new_words]),
                ids_by_word,
            )
        ids = ids_by_word.take(cache_indices[words.values])
        return RaggedArray(ids.values.to_numpy(), ids.offsets.to_numpy()[words.offsets])

    def _ids_of(self, words: pa.Array) -> pa.Array:
        decoded = [word.decode(errors="replace") for word in words.to_pylist()]
        encoding = self._tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return pa.LargeListArray.from_arrays(
            counts_to_offsets(counts), np.array(encoding.ids, np.uint32)
        )
