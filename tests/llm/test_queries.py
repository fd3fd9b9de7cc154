"""Check the predefined queries against Python reference implementations on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from streamhealth.llm import queries
from tests.llm.corpus import split_lowercase_words, split_words
from tests.llm.test_divergence import reference_text_stats
from tests.llm.test_secret_scan import reference_pattern_spans


@pytest.fixture(scope="module")
def table(sample_dir):
    return lambda name: pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def own_texts(table):
    return {row["doc_id"]: row["text"] for row in table("documents")}


@pytest.fixture
def run(spark, sample_dir, own_texts):
    def run_query(query):
        rows = query(spark, sample_dir).collect()
        assert sorted(row.doc_id for row in rows) == sorted(own_texts)
        return rows

    return run_query


def test_divergence_verdicts(run, own_texts, table):
    rows = run(queries.divergence_verdicts)
    assert all(row[1:7] == reference_text_stats(own_texts[row.doc_id]) for row in rows)
    is_high_quality = {row["doc_id"]: row["quality"] == 1 for row in table("labels")}
    eval_rows = [
        row for row in rows if row.doc_id in is_high_quality and not row.base_failed
    ]
    assert sum(
        row.kept == is_high_quality[row.doc_id] for row in eval_rows
    ) > 0.98 * len(eval_rows)


def test_secret_spans(run, own_texts):
    for row in run(queries.secret_spans):
        spans = reference_pattern_spans(own_texts[row.doc_id], whole_matches=True)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(kind for kind, *_ in spans)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


def test_secret_spans_cover_full_matches_and_enforce_min_value_length(spark, tmp_path):
    # These credentials are fake.
    expected = {
        '😀 Api_Key": "abcdef"': "assign:2:19",
        "password = abcde; token:abcdef": "assign:18:30",
        "token=" + "a" * 24: "assign:0:30,hex:6:30",
        "secret=AKIA" + "A" * 16: "assign:0:27,access:7:27",
        "password = abcde": "",
        None: "",
    }
    docs_table = pa.table({"doc_id": range(len(expected)), "text": list(expected)})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    for row, expected_spans in zip(rows, expected.values(), strict=True):
        assert row.spans == expected_spans
        assert row[1:4] == tuple(map(expected_spans.count, ("assign", "access", "hex")))
        assert row.base_sha256 == hashlib.sha256(expected_spans.encode()).hexdigest()


def test_source_mix(run, own_texts):
    rows = run(queries.source_mix)
    assert all(row["size"] == len(split_words(own_texts[row.doc_id])) for row in rows)
    sampling_ratio = sum(row.taken for row in rows) / sum(row["size"] for row in rows)
    assert sampling_ratio == pytest.approx(1.5, rel=0.001)


def test_shard_assignment(run, own_texts):
    shard_sizes = Counter()
    rows = run(queries.shard_assignment)
    for row in rows:
        text_bytes = own_texts[row.doc_id].encode()
        assert (row["size"], row.text_crc32) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        shard_sizes[row.shard] += row["size"]
    tolerance = max(shard_sizes.total() / 24 / 16, *(row["size"] for row in rows))
    assert all(
        abs(shard_sizes[shard] - shard_sizes.total() / 24) <= tolerance
        for shard in range(24)
    )


def test_language_model_scores(run, own_texts):
    tokens = {
        doc_id: [*split_lowercase_words(text), None]
        for doc_id, text in own_texts.items()
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    train_size = train_counts.total()
    rows = run(queries.language_model_scores)
    for row in rows:
        counts = [train_counts[token] for token in tokens[row.doc_id]]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(counts),
            sum(map(bool, counts)),
            train_size,
        )
        base_score = sum(
            math.log10((count + 1) / (train_size + len(train_counts) + 1))
            for count in counts
        )
        assert row.base_score == pytest.approx(base_score)
    assert sum(row.score - row.base_score for row in rows if row.held_out) >= 0


def test_quality_verdicts_keep_clean_documents(run, table):
    is_clean = {
        row["doc_id"]: row["quality"] == 1 and not row["toxic"]
        for row in table("labels")
    }
    rows = [row for row in run(queries.quality_verdicts) if row.doc_id in is_clean]
    verdict_counts = Counter((is_clean[row.doc_id], row.kept) for row in rows)
    assert verdict_counts[True, False] < 0.01 * verdict_counts[True, True]
    assert all(row.labelled_faulty is not is_clean[row.doc_id] for row in rows)
    assert all(row.kept is (max(row.junk_risk, row.toxic_risk) <= 0.5) for row in rows)
    risk_counts = Counter(
        (is_clean[row.doc_id], max(row.junk_risk, row.toxic_risk) > 0.5) for row in rows
    )
    assert risk_counts[False, False] < risk_counts[False, True] / 3
