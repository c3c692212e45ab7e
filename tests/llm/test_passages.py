"""Tests for repeated-passage detection against a brute-force count of every sliding window."""

import hashlib
import random
import tracemalloc
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from graftline.llm import queries
from graftline.llm.passages.dedup import (
    ShardingSettings,
    remove_repeats,
    find_repeated_spans,
)
from graftline.llm.passages.induced_sort import sort_suffixes
from graftline.llm.passages.spill import SpillManager


def find_duplicate_spans(texts, window_size):
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window_size]
        for text in texts
        for i in range(len(text) - window_size + 1)
    )
    result = []
    for text in texts:
        spans = []
        for i in range(len(text) - window_size + 1):
            if counts[text[i : i + window_size]] > 1:
                start = spans.pop()[0] if spans and i <= spans[-1][1] else i
                spans.append((start, i + window_size))
        result.append(spans)
    return result


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 1, 2, 7, 2**64 - 1]), max_size=6),
            st.integers(1, 9),
        ),
        max_size=8,
    ),
    st.sampled_from([3, 16, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, patterns, memory_budget
):
    text = [symbol for pattern, repeats in patterns for symbol in pattern * repeats]
    suffix_array, lcp = sort_suffixes(
        np.array(text, np.uint64),
        SpillManager(str(tmp_path_factory.getbasetemp()), memory_budget),
    )
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert suffix_array.tolist() == expected
    assert lcp[1:].tolist() == [
        len(commonprefix([text[a:], text[b:]])) for a, b in zip(expected, expected[1:])
    ]


def test_sorts_oversized_shard_within_memory_budget(tmp_path):
    rng = np.random.default_rng(1)
    text = rng.integers(5000, size=(600, 40))[rng.integers(600, size=10_000)].ravel()
    text[rng.random(len(text)) < 0.3] = 77
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(text, SpillManager(str(tmp_path), 4096))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < suffix_array.nbytes + lcp.nbytes
    assert np.array_equal(np.sort(suffix_array), np.arange(len(text)))
    terminated_text = np.append(text, -1)
    assert (
        terminated_text[suffix_array[:-1] + lcp[1:]]
        < terminated_text[suffix_array[1:] + lcp[1:]]
    ).all()
    for depth in range(lcp.max()):
        ranks = np.flatnonzero(lcp > depth)
        assert (
            text[suffix_array[ranks] + depth] == text[suffix_array[ranks - 1] + depth]
        ).all()


def make_edge_case_texts(size):
    rng = random.Random(size)

    def random_text(length):
        return "".join(rng.choices("abcdefgh é€\0", k=length))

    passage = random_text(3 * size)
    short_passage = "x" + "".join(rng.choices("klmnop", k=size - 2))
    texts = [
        None,
        "",
        "a" * size,
        "b" * (size + 1),
        "c" * 9000,
        "dé " * 2000,
        "fghij" * size,
        random_text(70_000),
    ]
    texts += [f"{i}{short_passage}{i}" for i in range(3)] + [
        f"y{short_passage}",
        f"y{short_passage}z",
    ]
    texts += [
        random_text(rng.randrange(size))
        + passage[rng.randrange(size) :]
        + random_text(size)
        for _ in range(60)
    ]
    texts += [passage[:i] + "!" + passage[i + 1 :] for i in range(0, 3 * size, 7)]
    split_text = random_text(size)
    return (
        texts
        + [random_text(2 * size)] * 5
        + [
            split_text[: size // 2],
            split_text[size // 2 :],
            split_text,
            texts[7][40_000:41_000],
        ]
    )


@pytest.mark.parametrize(
    "size, sharding",
    [
        (8, ShardingSettings()),
        (50, ShardingSettings(4096, 256, crowd=3)),
        (400, ShardingSettings()),
    ],
)
def test_spans_match_brute_force_regardless_of_sharding(frame, size, sharding):
    texts = make_edge_case_texts(size)
    spans_df = find_repeated_spans(
        frame("doc_id BIGINT, text STRING", *enumerate(texts)), size, sharding
    )
    spans = [
        [tuple(span) for span in row.spans]
        for row in spans_df.orderBy("doc_id").collect()
    ]
    assert spans == find_duplicate_spans(texts, size)


def test_removal_preserves_rows_columns_and_character_boundaries(frame):
    rows = [
        (1, "aé0123456789é", "p", 1),
        (1, "b©0123456789è", "q", 2),
        (None, None, "r", 3),
        (None, "alone", None, 4),
    ]
    rows += [(5, "a repeated row", "s", 5)] * 2
    documents_df = frame(
        "doc_id BIGINT, text STRING, spans STRING, `owner.rest` INT", *rows
    )
    cleaned_df = remove_repeats(documents_df, 10)
    assert cleaned_df.columns == documents_df.columns
    expected = [
        (1, "a", "p", 1),
        (1, "b", "q", 2),
        *rows[2:4],
        (5, "", "s", 5),
        (5, "", "s", 5),
    ]
    assert sorted(map(tuple, cleaned_df.collect()), key=lambda row: row[3]) == expected


def test_empty_input_returns_no_rows(frame):
    assert remove_repeats(frame("doc_id BIGINT, text STRING")).collect() == []


def test_query_reports_removed_bytes_and_retained_text_hash(spark, data_root):
    documents = (
        pq.read_table(data_root / "sf0.001" / "documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = []
    for doc_id, text, spans in zip(
        documents["doc_id"],
        documents["text"],
        find_duplicate_spans(documents["text"], 400),
    ):
        data = text.encode()
        retained = bytes(
            byte
            for i, byte in enumerate(data)
            if not any(start <= i < end for start, end in spans)
        )
        expected.append(
            (
                doc_id,
                len(data),
                len(data) - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert any(row[3] for row in expected)
    assert (
        sorted(
            map(
                tuple,
                queries.repeated_passages(spark, str(data_root / "sf0.001")).collect(),
            )
        )
        == expected
    )
