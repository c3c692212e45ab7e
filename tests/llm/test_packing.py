"""Tests for sequence packing against a brute-force reference that scans every bin."""

import random
from collections import defaultdict
from itertools import accumulate
from operator import itemgetter

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from graftline.llm.packing import BinPacker, PackingSettings, pack_documents, pack_texts
from tests.compare import collect_dicts, collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING, size STRING"
CODES = st.one_of(st.none(), st.integers(0, 4))


@given(
    st.lists(st.tuples(st.integers(1, 12), CODES, CODES), max_size=60),
    st.integers(1, 2),
)
def test_places_each_piece_in_best_fit_compatible_bin(pieces, max_per_source):
    packer = BinPacker(12, max_per_source)
    pieces_by_bin = defaultdict(list)
    for size, source, cluster in pieces:
        compatible_bins = {
            bin_id: used
            for bin_id, bin_pieces in pieces_by_bin.items()
            if (used := sum(piece[0] for piece in bin_pieces)) + size <= 12
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < max_per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        } or {len(pieces_by_bin): 0}
        bin_id, offset = packer.place(size, source, cluster)
        assert offset == compatible_bins[bin_id] == max(compatible_bins.values())
        pieces_by_bin[bin_id].append((size, source, cluster))


def best_fit_decreasing(pieces, capacity):
    def sort_key(piece):
        return (
            -piece["size"],
            piece["doc_id"] is None,
            piece["doc_id"],
            piece["copy"],
            piece["start"],
        )

    def has_conflict(left, right):
        return (
            left["cluster"] == right["cluster"]
            or left["source"] == right["source"] is not None
        )

    bins, used = [], []
    for piece in sorted(pieces, key=sort_key):
        bins_with_space = (
            i for i in range(len(bins)) if used[i] + piece["size"] <= capacity
        )
        candidates = [
            i
            for i in bins_with_space
            if not any(has_conflict(piece, other) for other in bins[i])
        ]
        if not candidates:
            bins, used, candidates = [*bins, []], [*used, 0], [len(bins)]
        best = min(
            candidates, key=lambda i: (-used[i], bins[i] and sort_key(bins[i][-1]))
        )
        bins[best].append(piece)
        used[best] += piece["size"]
    return bins


def test_every_word_is_packed_once_without_conflicts(frame, many_partitions):
    rng = random.Random(4)
    sources = rng.choices(["hot", None, *"abcdefgh"], [4, *[1] * 9], k=2000)
    rows = [
        (i, f"w{i % 700} " * (1 + i % 700 % 130), source, "s")
        for i, source in enumerate(sources)
    ]
    rows += [(None, "a b", "a", None), (-1, None, "a", "s"), (-2, " ", "a", "s")]
    rows += [(-3, "w " * 10_050, "a", "s"), *rows[:9]]
    packed_df = pack_documents(
        frame(SCHEMA, *rows), PackingSettings(capacity=100, shard_pieces=700)
    )
    by_bin = defaultdict(list)
    by_document = defaultdict(list)
    for piece in collect_dicts(packed_df):
        by_bin[piece["bin_id"]].append(piece)
        by_document[piece["doc_id"], piece["copy"]].append(
            (piece["start"], piece["size"])
        )
    assert sorted((piece["doc_id"], piece["size"]) for piece in by_bin.pop(None)) == [
        (-2, 0),
        (-1, 0),
    ]
    word_counts = {doc_id: len((text or "").split()) for doc_id, text, *_ in rows}
    assert len(by_document) == len(rows)
    for (doc_id, _), pieces in by_document.items():
        assert sorted(pieces) == [
            (i, min(100, word_counts[doc_id] - i))
            for i in range(0, max(word_counts[doc_id], 1), 100)
        ]
    for bin_pieces in by_bin.values():
        bin_pieces.sort(key=lambda piece: piece["offset"])
        *offsets, used = accumulate((piece["size"] for piece in bin_pieces), initial=0)
        bin_sources = [piece["source"] for piece in bin_pieces if piece["source"]]
        assert offsets == [piece["offset"] for piece in bin_pieces] and used <= 100
        assert len(set(bin_sources)) == len(bin_sources) and len(
            {piece["cluster"] for piece in bin_pieces}
        ) == len(bin_pieces)
    for shard in {bin_id >> 32 for bin_id in by_bin}:
        shard_bins = [
            bin_pieces
            for bin_id, bin_pieces in sorted(by_bin.items())
            if bin_id >> 32 == shard
        ]
        assert shard_bins == best_fit_decreasing(
            [piece for bin_pieces in shard_bins for piece in bin_pieces], 100
        )
    repacked_df = pack_documents(
        frame(SCHEMA, *reversed(rows)).repartition(3),
        PackingSettings(capacity=100, shard_pieces=700),
    )
    assert collect_sorted_tuples(repacked_df) == collect_sorted_tuples(packed_df)


def test_truncated_epoch_gets_distinct_copy_number(frame):
    epochs_df = frame(
        SCHEMA, (1, "a b c", "x", None), (1, "a b", "x", None), (1, "a b c", "x", None)
    )
    assert collect_sorted_tuples(
        pack_documents(epochs_df, cluster=col("doc_id")), "copy", "size"
    ) == [(0, 3), (1, 3), (2, 2)]


def test_packed_sequences_reconstruct_original_texts(frame):
    rows = [
        (1, " a\tb  c\nd é f g", "x", "s"),
        (None, "h i", None, None),
        (2, None, "x", "s"),
        (3, " ", "y", "s"),
    ]
    rows += [(4, " ".join(map(str, range(1001))), "y", "s"), *[(5, "j", "z", "s")] * 2]
    documents_df = frame(SCHEMA, *rows)
    settings = PackingSettings(capacity=5)
    sequences = collect_dicts(pack_texts(documents_df, settings))
    placements = collect_sorted_tuples(
        pack_documents(documents_df, settings).filter("size > 0"),
        "bin_id",
        "offset",
        "doc_id",
        "start",
        "size",
    )
    pieces = [
        (row["bin_id"], piece)
        for row in sorted(sequences, key=itemgetter("bin_id"))
        for piece in row["pieces"]
    ]
    actual = [
        (bin_id, piece["doc_id"], piece["start"], len(piece["text"].split()))
        for bin_id, piece in pieces
    ]
    assert actual == [(bin_id, *rest) for bin_id, _, *rest in placements]
    texts = defaultdict(str)
    for piece in sorted((piece for _, piece in pieces), key=itemgetter("start")):
        texts[piece["doc_id"]] += piece["text"]
    assert texts == {1: rows[0][1], None: "h i", 4: rows[4][1], 5: "jj"}


def test_empty_input_returns_no_rows(frame):
    assert (
        collect_sorted_tuples(pack_documents(frame(SCHEMA)))
        == collect_sorted_tuples(pack_texts(frame(SCHEMA)))
        == []
    )
