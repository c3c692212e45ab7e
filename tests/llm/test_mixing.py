"""Tests for source mixing against an iterative reference that redistributes budgets and counts words."""

import random
from collections import Counter

import pytest

from graftline.llm.mixing import MixRecipe, mix_documents, plan_mix
from tests.compare import collect_dicts, collect_sorted_tuples

SCHEMA = "doc_id BIGINT, text STRING, source STRING, size STRING"


def compute_expected_targets(sizes, weights, total_budget):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        budget_per_weight = (total_budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def corpus():
    rng = random.Random(3)
    sources = rng.choices(
        ["hot", "B", "a", "", "é", "￿", "😀", None], [60, 1, 9, 4, 5, 2, 9, 5], k=500
    )
    rows = [
        (doc_id, " w\tw\n" * rng.randrange(30) + "x", source, "s")
        for doc_id, source in enumerate(sources)
    ]
    return (
        rows
        + [
            (None, "a b", "a", None),
            (600, None, "blank", "s"),
            (601, "w " * 20_000, "hot", "s"),
        ]
        + rows[:5] * 2
    )


def test_allocates_exact_budget_to_each_source(frame, many_partitions):
    rows, sizes = corpus(), Counter()
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)},
        sizes.total(),
    )
    plan_df = plan_mix(frame(SCHEMA, *rows), MixRecipe((5, 2, 1)))
    plan_rows = collect_dicts(plan_df)
    assert len(plan_rows) == len(rows)
    for source in sizes:
        source_rows = sorted(
            (row for row in plan_rows if row["source"] == source),
            key=lambda row: (row["key"], -row["taken"]),
        )
        assert all(row["source_size"] == sizes[source] for row in source_rows)
        assert all(
            row["target"] == pytest.approx(targets[source]) for row in source_rows
        )
        remaining = int(targets[source] + 0.5)
        expected = [0] * len(source_rows)
        for i in list(range(len(source_rows))) * 3:
            expected[i] += min(remaining, source_rows[i]["size"])
            remaining -= min(remaining, source_rows[i]["size"])
        assert [row["taken"] for row in source_rows] == expected and remaining == 0
    assert collect_sorted_tuples(
        plan_mix(frame(SCHEMA, *reversed(rows)).repartition(3), MixRecipe((5, 2, 1)))
    ) == collect_sorted_tuples(plan_df)


def test_mix_repeats_epochs_and_truncates_last_document(frame):
    rows = [(1, " a\tb  c\nd ", "small", "x")] * 2 + [(2, "w " * 99, None, "y")]
    rows += [(3, "z", "other", "z"), (4, None, None, None)]
    mixed_df = mix_documents(
        frame(SCHEMA, *rows), MixRecipe({"small": 15, None: 3}, share=18 / 108)
    )
    assert mixed_df.columns == ["doc_id", "text", "source", "size"]
    assert collect_sorted_tuples(mixed_df) == [
        (1, " a\tb  c", "small", "x"),
        *rows[:1] * 3,
        (2, "w w w", None, "y"),
    ]


@pytest.mark.parametrize("copies", [0, 400])
def test_mix_matches_planned_word_counts_even_when_cutoff_falls_among_duplicates(
    frame, many_partitions, copies
):
    rows = (
        corpus()
        + [(700, "a b c d e f g " * 40, "hot", "s"), (None, "h i j " * 90, None, "s")]
        * copies
    )
    documents_df = frame(SCHEMA, *rows)
    recipe = MixRecipe((5, 2, 1))
    planned_counts = Counter()
    actual_counts = Counter()
    for doc_id, source, n_words in collect_sorted_tuples(
        plan_mix(documents_df, recipe), "doc_id", "source", "taken"
    ):
        planned_counts[doc_id, source] += n_words
    mixed_rows = collect_sorted_tuples(mix_documents(documents_df, recipe))
    for doc_id, text, source, _ in mixed_rows:
        actual_counts[doc_id, source] += len(text.split())
    assert actual_counts == planned_counts
    truncated_per_source = Counter(
        source
        for _, _, source, _ in (row for row in mixed_rows if row not in set(rows))
    )
    assert max(truncated_per_source.values()) == 1


def test_mix_uses_broadcast_join_without_shuffling_documents(frame, capsys):
    mix_documents(frame(SCHEMA, *corpus()[:500]), MixRecipe((5, 2, 1))).explain()
    physical_plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in physical_plan and "partitioning" not in physical_plan


def test_budget_exceeding_all_caps_uses_max_epochs(frame):
    documents_df = frame(SCHEMA, (1, "a b", "x", None), (2, "c", "y", None))
    assert collect_sorted_tuples(
        plan_mix(documents_df, MixRecipe((1,), share=9)), "doc_id", "taken"
    ) == [(1, 6), (2, 3)]


def test_empty_input_returns_no_rows(frame):
    assert collect_sorted_tuples(mix_documents(frame(SCHEMA), MixRecipe((1,)))) == []
