"""Tests for MinHash near-duplicate detection against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest

from graftline.llm import queries, queries_sql
from graftline.llm.minhash import MinHash, drop_near_duplicates, near_duplicates
from tests.compare import assert_same_table, run_sql, collect_sorted_tuples


def brute_force_clusters(texts, threshold_percent):
    tokenized_texts = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for text in texts
    ]
    shingles = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in tokenized_texts
    ]
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(
            shingles[left] & shingles[right]
        ) >= threshold_percent * len(shingles[left] | shingles[right]):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def make_near_duplicate_texts():
    rng = random.Random(5)

    def generate_words(count):
        return [f"w{rng.randrange(10**6)}" for _ in range(count)]

    def mutate(original, n_edits):
        positions = rng.sample(range(len(original)), n_edits)
        return [
            generate_words(1)[0] if i in positions else word
            for i, word in enumerate(original)
        ]

    original = generate_words(200)
    shared_prefix = generate_words(60)
    long_text = generate_words(30_000)
    edit_chain = [generate_words(150)]
    for _ in range(25):
        edit_chain.append(mutate(edit_chain[-1], 1))
    texts = (
        [mutate(original, rng.randrange(1, 5)) for _ in range(120)]
        + [original] * 3
        + edit_chain
    )
    texts += [shared_prefix + generate_words(rng.randrange(2, 40)) for _ in range(60)]
    texts += [long_text, long_text[:-900], long_text[:9000]]
    # Pairs sharing 85, 84, 80 and 79 of 100 shingles fall exactly on and just below the Jaccard thresholds.
    texts += [
        text
        for size in (85, 84, 80, 79)
        for base in [generate_words(104)]
        for text in (base, base[: size + 4])
    ]
    texts = [" ".join(text) for text in texts] + [
        None,
        "",
        " \t",
        " \t",
        "One  two",
        "one\ntwo",
        "one two three",
    ]
    texts += [
        "É a",
        "é a",
        "a\xa0b",
        "a b",
        "x " * 5,
        "x " * 500,
        "y" * 100 + "a",
        "y" * 100 + "b",
        "z\0",
        "z",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "method",
    [MinHash(85), MinHash(80, block_documents=8)],
    ids=["whole groups", "tiles"],
)
def test_connected_components_match_brute_force(frame, method):
    texts = make_near_duplicate_texts()
    clusters_df = near_duplicates(
        frame("doc_id BIGINT, text STRING", *enumerate(texts)), method
    )
    assert collect_sorted_tuples(clusters_df) == brute_force_clusters(
        texts, method.percent
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(frame):
    rows = [
        (2, "a b", "x"),
        (1, "A b", "y"),
        (1, "A b", "y"),
        (None, "a b", "z"),
        (3, None, None),
        (4, None, None),
    ]
    deduplicated_df = drop_near_duplicates(
        frame("doc_id BIGINT, text STRING, kept STRING", *rows)
    )
    assert deduplicated_df.columns == ["doc_id", "text", "kept"]
    assert collect_sorted_tuples(deduplicated_df) == [rows[3], rows[1], *rows[4:]]


def test_deduplication_avoids_sort_when_ids_are_unique(frame, capsys):
    deduplicated_df = drop_near_duplicates(
        frame(
            "doc_id BIGINT, text STRING", (1, "a b"), (2, "a b"), (3, "c"), (None, "c")
        )
    )
    deduplicated_df.explain()
    assert "Sort" not in capsys.readouterr().out
    assert collect_sorted_tuples(deduplicated_df) == [(None, "c"), (1, "a b"), (3, "c")]


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_sorted_tuples(near_duplicates(frame("doc_id BIGINT, text STRING")))
        == []
    )


def test_query_matches_reference_sql(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    expected = run_sql(queries_sql.NEAR_DUPLICATE_DOCUMENTS, dataset_dir)
    assert_same_table(
        queries.near_duplicate_documents(spark, dataset_dir).toArrow(), expected
    )
