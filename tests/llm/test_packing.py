"""Tests for tokenization and sequence packing. All texts and ids are synthetic."""

import json
import math
import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from streamhealth.frames import create_metadata_df
from streamhealth.llm import packing, queries, tokenizing
from streamhealth.llm.pack_patterns import shortest_pack_first
from streamhealth.llm.packing import plan_packing
from streamhealth.llm.tokenizing import supports_per_word_encoding, tokenize
from tests.llm.corpus import documents, edge_case_rows

PAD_ID = 7


def tokenizer_path(name=queries.TOKENIZER_FILENAME):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def reference_token_ids(rows, name=queries.TOKENIZER_FILENAME):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        (
            doc_id,
            ids_to_bytes(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
            ),
        )
        for doc_id, text, *_ in rows
    ]


def reference_pack_sizes(lengths, capacity):
    """Return the sorted pack sizes from placing each length, longest first, in the shortest pack."""
    packs = []
    for length in sorted(lengths, reverse=True):
        if packs and min(packs) + length <= capacity:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    return sorted(packs)


def unpacked(plan):
    """Validate the plan's packed sequences and reconstruct the documents from them."""
    placed = plan.place(plan.pieces())
    row_by_position = {
        (piece.sequence_id, piece.offset): piece.row for piece in placed.collect()
    }
    sequences = plan.assemble(placed, PAD_ID).collect()
    chunks_by_doc = defaultdict(dict)
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(plan.sequences)
    )
    for sequence_id, ids, n_tokens, pieces in sequences:
        end = 0
        for offset, doc_id, start, length in pieces:
            assert offset == end
            end += length
            chunks_by_doc[doc_id, row_by_position[sequence_id, offset]][start] = ids[
                4 * offset : 4 * end
            ]
        padding = 0 if end.bit_count() == 1 else plan.capacity - end
        assert end == n_tokens <= plan.capacity and ids[4 * end :] == ids_to_bytes(
            [PAD_ID] * padding
        )
    return Counter(
        (key[0], b"".join(map(chunks.get, sorted(chunks))))
        for key, chunks in chunks_by_doc.items()
    )


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 24), st.integers(0, 30)))
def test_pack_patterns_match_sequential_placement(histogram):
    patterns = shortest_pack_first(histogram, 24)
    placed = Counter()
    for pack_size, runs, pack_count in patterns:
        assert pack_size == sum(length * copies for length, copies in runs)
        placed.update({length: copies * pack_count for length, copies in runs})
    assert placed == Counter(histogram) and len(patterns) <= 3 * len(histogram)
    pack_sizes = sorted(
        pack_size for pack_size, _, pack_count in patterns for _ in range(pack_count)
    )
    assert pack_sizes == reference_pack_sizes(Counter(histogram).elements(), 24)


def test_pattern_count_is_bounded_for_billions_of_documents():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    assert len(shortest_pack_first(histogram, 4096)) <= 3 * 4096


@pytest.mark.parametrize(
    ("name", "remembered"),
    [
        (queries.TOKENIZER_FILENAME, 10**8),
        (queries.TOKENIZER_FILENAME, 50_000),
        ("byte_bpe_50k.json", 0),
    ],
)
def test_token_ids_match_full_text_encoding(spark, monkeypatch, name, remembered):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", remembered)
    monkeypatch.setattr(tokenizing, "_BLOCK_BYTES", 5000)
    tokenizer_config = json.loads(Path(tokenizer_path(name)).read_text())
    assert supports_per_word_encoding(tokenizer_config) == (
        name == queries.TOKENIZER_FILENAME
    )
    rng = random.Random(1)
    fragments = [
        *"aeSs'.,1٣ΣİÅ한😀\0\u0301\u0338\u1161\xa0\x85\x1c\u2028 \t\n\x0b\x0c\r",
        "'ll",
        "  ",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>", "word", " "]
    rows = edge_case_rows() + [
        (i, "".join(rng.choices(fragments, k=40)), None, None) for i in range(600)
    ]
    actual = tokenize(documents(spark, rows), tokenizer_path(name), 2).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_token_ids(rows, name))


@pytest.mark.usefixtures("lose_executors_after_each_write")
def test_edge_case_documents_round_trip_despite_executor_loss(spark):
    tokens = tokenize(documents(spark, edge_case_rows()), tokenizer_path(), 2)
    assert unpacked(plan_packing(tokens, 512)) == Counter(
        reference_token_ids(edge_case_rows())
    )


def test_skewed_length_is_ranked_across_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_TOKENS", 100)
    rng = random.Random(2)
    rows = [(i, ids_to_bytes(range(i, i + rng.randint(1, 150)))) for i in range(400)]
    rows += [(5, ids_to_bytes([9] * 11))] * 300 + [(None, ids_to_bytes(range(128)))]
    tokens = create_metadata_df(
        spark, [*rows, (1, None), (2, b"")], "doc_id long, ids binary"
    )
    tokens = tokens.selectExpr("*", "0 AS row", "0 AS length").repartition(5)
    plan = plan_packing(tokens, 64, max_padding=1)
    assert plan.rest_limit == 64 and unpacked(plan) == Counter(rows)
    placed = plan.place(
        plan.pieces().selectExpr("*", "'mine' AS rank", "'old' AS offset")
    )
    assert placed.columns[-3:] == ["rank", "sequence_id", "offset"]
    pack_sizes = [
        row[1] for row in placed.groupBy("sequence_id").sum("length").collect()
    ]
    assert sorted(pack_sizes) == reference_pack_sizes(
        [piece.length for piece in placed.collect()], 64
    )


def test_packing_is_independent_of_row_order_and_partitioning(spark, monkeypatch):
    monkeypatch.setattr(packing, "_BUCKET_SHARE", 0.01)
    rng = random.Random(3)
    rows = [
        (i % 150 or None, ids_to_bytes(range(i, i + rng.randint(1, 150))))
        for i in range(400)
    ]
    rows += (
        rows[:50]
        + [(5, ids_to_bytes(range(139)))] * 300
        + [(None, ids_to_bytes([8] * 11))] * 200
    )

    def pack_sequences(partitions):
        tokens = create_metadata_df(
            spark, rng.sample(rows, len(rows)), "doc_id long, ids binary"
        )
        plan = plan_packing(tokens.repartition(partitions), 64)
        assembled = plan.assemble(plan.place(plan.pieces()), PAD_ID)
        return {sequence.sequence_id: sequence for sequence in assembled.collect()}

    assert pack_sequences(1) == pack_sequences(7)


def test_splits_documents_further_to_reduce_padding(spark):
    rows = [(i, ids_to_bytes([i] * 35)) for i in range(200)]
    tokens = create_metadata_df(spark, rows, "doc_id long, ids binary")
    assert plan_packing(tokens, 64, max_padding=1).sequences == 200
    plan = plan_packing(tokens, 64)
    assert (
        plan.rest_limit == 32
        and plan.sequences == 110
        and unpacked(plan) == Counter(rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, ids_to_bytes([3] * 16))]])
def test_empty_input_and_single_unpadded_document(spark, rows):
    plan = plan_packing(create_metadata_df(spark, rows, "doc_id long, ids binary"), 64)
    assert unpacked(plan) == Counter(rows)


def test_query_packs_every_token_exactly_once(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    expected = dict(
        reference_token_ids(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
    )
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    tokens_per_doc = Counter()
    tokens_per_sequence = Counter()
    for doc_id, start, length, checksum, doc_length, *_ in sorted(pieces):
        ids = expected[doc_id]
        assert (start, doc_length) == (tokens_per_doc[doc_id], len(ids) // 4)
        assert checksum == zlib.crc32(ids[4 * start : 4 * (start + length)])
        tokens_per_doc[doc_id] += length
    assert tokens_per_doc == {doc_id: len(ids) // 4 for doc_id, ids in expected.items()}
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == tokens_per_sequence[piece.sequence_id]
        tokens_per_sequence[piece.sequence_id] += piece.length
    assert max(tokens_per_sequence.values()) <= 4096 and len(
        tokens_per_sequence
    ) <= math.ceil(1.01 * tokens_per_doc.total() / 4096)
