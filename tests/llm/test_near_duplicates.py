import random
from collections import Counter
from itertools import combinations

import duckdb
import numpy as np
import pytest

from streamhealth.llm import near_duplicates
from streamhealth.llm.hashing import (
    WHITESPACE_SEPARATORS,
    RaggedArray,
    counts_to_offsets,
    build_shingle_sets,
    hash_words,
)
from streamhealth.llm.hyperminhash import (
    estimate_jaccard,
    expected_collisions,
    compute_sketches,
)
from streamhealth.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from streamhealth.llm.queries import (
    NEAR_DUPLICATE_COMPONENTS_SQL,
    near_duplicate_components,
)
from streamhealth.scratch import materialize_with_count
from tests.compare import assert_same_table
from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    edge_case_rows,
    generate_text,
    documents_from_texts,
)


def reference_shingles(text):
    words = split_lowercase_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}


def reference_near_duplicates(texts):
    shingles, labels = [reference_shingles(text) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 4 * len(shingles[a] & shingles[b]) >= 3 * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(i, len(shingles[i]), labels[i], i == labels[i]) for i in range(len(texts))]


def apply_random_edits(text, edit_count, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(edit_count):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("session", ["spark", "many_partitions"])
def test_groups_match_brute_force(spark, request, session):
    request.getfixturevalue(session)
    template = generate_text("template", 150)
    passage = generate_text("passage", 100)
    chain_words = generate_text("chain", 400).split()
    texts = [apply_random_edits(template, 1 + seed % 8, seed) for seed in range(120)]
    texts += [apply_random_edits(texts[i], 2, -i) for i in range(5, 120, 8)]
    texts += [f"{passage} {generate_text(seed, 8 + seed)}" for seed in range(60)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    texts += [
        "a b c d e f g",
        "A b\tc d e f g h",
        "a b c d e f g h i j k",
        "a b",
        "A  B",
        "b a",
        "É",
        "é",
    ]
    texts += [None, None, "", " ", template.upper()]
    random.Random(0).shuffle(texts)
    assert sorted(
        map(
            tuple,
            find_near_duplicate_groups(documents_from_texts(spark, texts)).collect(),
        )
    ) == reference_near_duplicates(texts)


def generate_templated_pages(count):
    """Yield pages from one 300-word template whose 16 slots each have 6 possible values."""
    template = generate_text("template", 300).split()
    rng = random.Random(0)
    for _ in range(count):
        template[10::18] = [
            f"slot{slot}value{rng.randrange(6)}" for slot in range(16)
        ] + ["end"]
        yield " ".join(template)


def test_templated_pages_match_brute_force_with_few_candidates(spark, monkeypatch):
    texts = list(generate_templated_pages(2000))
    candidate_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pairs, count = materialize_with_count(pairs.distinct())
        candidate_counts.append(count)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    monkeypatch.setattr(near_duplicates, "TILE_SETS", 40)
    actual = (
        find_near_duplicate_groups(documents_from_texts(spark, texts))
        .orderBy("doc_id")
        .collect()
    )

    shingle_ids = {}
    incidence = np.zeros((len(texts), 1000), np.float32)
    for i, text in enumerate(texts):
        incidence[
            i,
            [
                shingle_ids.setdefault(shingle, len(shingle_ids))
                for shingle in reference_shingles(text)
            ],
        ] = 1
    intersections = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    adjacency = 4 * intersections >= 3 * (sizes + sizes[:, None] - intersections)
    labels = np.arange(len(texts))
    while (
        (min_labels := np.where(adjacency, labels, len(texts)).min(axis=1)) != labels
    ).any():
        labels = min_labels
    assert [row.component_id for row in actual] == labels.tolist() and len(
        set(labels)
    ) > 5
    assert (
        len(candidate_counts) > 2
        and sum(candidate_counts[1:]) < 0.01 * len(texts) ** 2 / 2
    )


def test_query_matches_reference_sql(spark, sample_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(NEAR_DUPLICATE_COMPONENTS_SQL).to_arrow_table()
    assert_same_table(near_duplicate_components(spark, sample_dir).toArrow(), expected)


def test_deduplicates_edge_case_rows_to_one_per_group(spark):
    duplicate_rows = [
        (9100, generate_text("long", 80_000) + " more", "en", "a"),
        (None, "ONE", "en", "a"),
    ]
    docs = documents(spark, edge_case_rows() + duplicate_rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(tuple(row[:4]) for row in deduplicated.collect()) == Counter(
        set(edge_case_rows())
    )


@pytest.mark.usefixtures("lose_executors_after_each_write")
def test_exact_duplicate_rows_are_grouped_like_a_single_row(spark):
    text = generate_text("repeated", 100)
    rows = [(7, text, "en", "a")] * 500 + [
        (3, apply_random_edits(text, 1, 0), "en", "a")
    ]
    groups = find_near_duplicate_groups(documents(spark, rows)).select(
        "doc_id", "component_id", "kept"
    )
    assert Counter(map(tuple, groups.collect())) == {
        (7, 3, False): 500,
        (3, 3, True): 1,
    }


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


def test_word_and_shingle_hashes_have_no_collisions():
    texts = [row[1] or "" for row in edge_case_rows()] + [
        "abcdefgh abcdefghi abcdefghj a\0 a abcdefghi"
    ]
    word_hashes, _ = hash_words(
        [text.encode() for text in texts], WHITESPACE_SEPARATORS
    )
    words = [word for text in texts for word in split_lowercase_words(text)]
    assert (
        len(set(zip(words, word_hashes.values, strict=True)))
        == len(set(words))
        == len(set(word_hashes.values))
    )
    assert build_shingle_sets(word_hashes, 5).counts.tolist() == [
        len(reference_shingles(text)) for text in texts
    ]


def build_sketches(sets):
    return compute_sketches(
        RaggedArray(
            np.concatenate([np.sort(s) for s in sets]),
            counts_to_offsets(list(map(len, sets))),
        )
    )


@pytest.mark.parametrize("size", [40, 400, 8000])
def test_jaccard_estimate_is_unbiased(size):
    hashes = np.random.default_rng(0).integers(0, 1 << 64, (200, size), np.uint64)
    left = build_sketches(hashes[:, : size * 7 // 8])
    right = build_sketches(hashes[:, size // 8 :])
    sizes = np.full(200, size * 7 // 8)
    assert estimate_jaccard(left, right, sizes, sizes)[0].mean() == pytest.approx(
        0.75, abs=0.01
    )


def test_disjoint_sets_collide_at_expected_rate():
    registers = build_sketches(
        np.random.default_rng(1).integers(0, 1 << 64, (300, 5000), np.uint64)
    )
    mean_collisions = np.mean([(a == b).sum() for a, b in combinations(registers, 2)])
    assert mean_collisions == pytest.approx(
        expected_collisions(*np.full((2, 1), 5000))[0], rel=0.1
    )
