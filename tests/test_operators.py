"""Tests for the shared operators, checked against plain Python implementations on data with skewed keys."""

import random
import statistics
from collections import defaultdict
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from graftline.analytes import ANALYTES
from graftline.analytics import lab_series
from graftline.errors import LayoutError
from graftline.operators import merge
from graftline.operators.components import connected_components
from graftline.operators.dedup import first_per_key, last_per_key
from graftline.operators.intervals import merge_spans, build_time_spans, rolling_min
from graftline.operators.joins import join_as_of, join_within_days, lookup_join
from graftline.operators.merge import assign_missing_ids, upsert, add_merge_action
from graftline.operators.numbering import number_rows
from graftline.operators.order_statistics import histogram, compute_medians
from graftline.operators.reshape import (
    ColumnPair,
    normalize_column_names,
    resolve_wide_layout,
)
from graftline.queries import analytics_sql
from graftline.schema import conform_to_schema
from graftline.sources.dataset import Dataset
from tests.compare import assert_same_table, run_sql, collect_sorted_tuples

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def chance():
    return random.Random(1)


def make_skewed_keys(rng, count):
    return rng.choices(range(6), weights=[10, 1, 1, 1, 1, 1], k=count)


def make_keyed_dates(rng, count):
    return [
        (key, date(1969, 11, 1) + timedelta(rng.randrange(120)))
        for key in make_skewed_keys(rng, count)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_number_rows_follows_sort_order_regardless_of_partitioning(
    frame, chance, partitions
):
    rows = [
        (key, f"row {index}") for index, key in enumerate(make_skewed_keys(chance, 500))
    ]
    df = frame("key INT, name STRING", *rows).repartition(partitions)
    numbered = number_rows(df, ["key", "name"], "id", after=40)
    assert collect_sorted_tuples(numbered) == [
        (*row, number) for number, row in enumerate(sorted(rows), 41)
    ]


@pytest.mark.parametrize("after", [0, 50])
def test_assign_missing_ids_sorts_and_numbers_only_null_ids(frame, monkeypatch, after):
    sorted_row_counts = []

    def spy_number_rows(input_df, *args):
        sorted_row_counts.append(input_df.count())
        return number_rows(input_df, *args)

    monkeypatch.setattr(merge, "number_rows", spy_number_rows)
    df = frame(
        "name STRING, id BIGINT", ("d", None), ("c", after), ("b", None), ("a", -3)
    )
    numbered = collect_sorted_tuples(assign_missing_ids(df, "id", ["name"], after))
    assert numbered == [
        ("a", -3, False),
        ("b", after + 1, True),
        ("c", after, False),
        ("d", after + 2, True),
    ]
    assert sorted_row_counts == [2]


def test_first_and_last_per_key_preserve_entire_rows(frame):
    df = frame(
        "key INT, place INT, a STRING, b STRING",
        (1, 2, "x", None),
        (1, None, None, "y"),
        (None, 5, "z", "z"),
    )
    assert collect_sorted_tuples(first_per_key(df, ["key"], ["place"])) == [
        (None, 5, "z", "z"),
        (1, None, None, "y"),
    ]
    assert collect_sorted_tuples(
        last_per_key(df, ["key"], ["place"], F.count("*").alias("n"))
    )[1] == (1, 2, "x", None, 2)


def test_upsert_overwrites_with_null_and_is_idempotent(frame):
    existing = frame("id BIGINT, note STRING", (1, "kept"), (2, "wiped"), (3, None))
    incoming = frame("id BIGINT, note STRING", (2, None), (3, None), (4, None))
    merged = upsert(existing, incoming, "id")
    assert collect_sorted_tuples(merged, "id", "note") == [
        (1, "kept"),
        (2, None),
        (3, None),
        (4, None),
    ]
    actions = dict(
        collect_sorted_tuples(add_merge_action(merged, existing, "id"), "id", "action")
    )
    assert actions == {1: "unchanged", 2: "updated", 3: "unchanged", 4: "inserted"}
    assert set(
        collect_sorted_tuples(
            add_merge_action(upsert(merged, incoming, "id"), merged, "id"), "action"
        )
    ) == {("unchanged",)}


def test_lookup_join_matches_across_integer_types_but_not_null_keys(frame):
    df = frame("key INT", (1,), (None,))
    lookup_df = frame("key BIGINT, name STRING", (1, "one"), (None, "none"))
    assert collect_sorted_tuples(lookup_join(df, lookup_df, "key", "left")) == [
        (None, None),
        (1, "one"),
    ]


@pytest.mark.parametrize("span", [(-30, -1), (-3, 3), (0, 0)])
def test_join_within_days(frame, chance, span):
    events = make_keyed_dates(chance, 200)
    anchors = set(make_keyed_dates(chance, 60))
    input_dfs = frame("key INT, day DATE", *events), frame("key INT, at DATE", *anchors)
    joined = join_within_days(*input_dfs, "key", "day", "at", span)
    pairs = [
        (key, day, anchor_day)
        for key, day in events
        for anchor_key, anchor_day in anchors
        if key == anchor_key
    ]
    assert collect_sorted_tuples(joined) == sorted(
        pair for pair in pairs if span[0] <= (pair[1] - pair[2]).days <= span[1]
    )


def test_join_as_of(frame, chance):
    events = make_keyed_dates(chance, 200)
    anchors = set(make_keyed_dates(chance, 30))
    joined = join_as_of(
        frame("key INT, day DATE", *events),
        frame("key INT, at DATE", *anchors),
        "key",
        "day",
        "at",
    )
    candidates = {
        (key, day): [
            anchor_day
            for anchor_key, anchor_day in anchors
            if anchor_key == key and anchor_day <= day
        ]
        for key, day in events
    }
    assert collect_sorted_tuples(joined) == sorted(
        (*event, max(candidates[event])) for event in events if candidates[event]
    )


def test_medians_are_exact(frame, chance):
    rows = [
        (key or None, float(chance.randrange(-40, 40)))
        for key in make_skewed_keys(chance, 400)
    ] + [(9, 1.5)]
    expected = {
        key: statistics.median(value for row_key, value in rows if row_key == key)
        for key, _ in rows
    }
    counts = histogram(frame("key INT, x DOUBLE", *rows, (9, None)), ["key"], "x")
    assert (
        dict(collect_sorted_tuples(compute_medians(counts, ["key"], "median")))
        == expected
    )


def test_connected_components_on_path_star_and_random_graphs(frame, chance):
    path_nodes = chance.sample(range(200), 200)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((500, leaf) for leaf in range(300, 450)),
        (7, 7),
        (999, 999),
        (None, 3),
    ]
    edges += [
        (chance.randrange(600, 700), chance.randrange(600, 700)) for _ in range(70)
    ]
    components = {}
    for endpoints in (edge for edge in edges if None not in edge):
        merged = set(endpoints).union(*(components.get(node, ()) for node in endpoints))
        components |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_tuples(connected_components(frame("a BIGINT, b BIGINT", *edges)))
        == expected
    )


def make_keyed_timestamps(rng, count, range_seconds):
    start = datetime(1969, 12, 31, 23, 58)
    return [
        (key, start + timedelta(seconds=rng.randrange(range_seconds)))
        for key in make_skewed_keys(rng, count)
    ]


def test_rolling_min(frame, chance):
    rows = [
        (*event, chance.random()) for event in make_keyed_timestamps(chance, 400, 300)
    ]

    def expected_min(key, time):
        return min(
            (
                v
                for k, t, v in rows
                if k == key and 0 < (time - t).total_seconds() <= 10
            ),
            default=None,
        )

    result = rolling_min(
        frame("key INT, time TIMESTAMP_NTZ, x DOUBLE", *rows),
        "key",
        "time",
        "x",
        10,
        "least",
    )
    assert collect_sorted_tuples(result) == sorted(
        {(key, time, expected_min(key, time)) for key, time, _ in rows}
    )


def test_merge_spans_is_independent_of_batching(frame, chance):
    events = sorted(set(make_keyed_timestamps(chance, 300, 900)))
    episodes = defaultdict(list)
    for key, time in events:
        if not episodes[key] or (time - episodes[key][-1][-1]).total_seconds() > 5:
            episodes[key].append([])
        episodes[key][-1].append(time)
    batches = (
        frame("key INT, time TIMESTAMP_NTZ", *events[start::2]) for start in (0, 1)
    )
    first_spans, second_spans = (
        merge_spans(build_time_spans(batch, "key", "time", 5), "key", 5)
        for batch in batches
    )
    expected = [
        (key, run[0], run[-1], len(run))
        for key, runs in episodes.items()
        for run in runs
    ]
    assert (
        collect_sorted_tuples(merge_spans(first_spans.union(second_spans), "key", 5))
        == expected
    )


@pytest.mark.parametrize(
    "long_series_rows", [60, 0], ids=["long series in ranges", "all series in ranges"]
)
def test_range_partitioning_series_preserves_results(
    spark, data_dir, configured, long_series_rows
):
    dataset = Dataset(spark, data_dir)
    with configured({"spark.sql.shuffle.partitions": "23"}):
        changes = lab_series.changes(dataset["labs"], long_series_rows).toArrow()
        episodes = lab_series.find_abnormal_episodes(
            dataset["labs"], dataset["analyte_map"], long_series_rows
        ).toArrow()
    assert_same_table(changes, run_sql(analytics_sql.LAB_CHANGES, data_dir))
    assert_same_table(episodes, run_sql(analytics_sql.ABNORMAL_LAB_EPISODES, data_dir))


def test_episode_can_span_all_range_partitions(frame):
    results = [
        (lab_id, 1, date(2020, 1, 1), "afp", 11.0 + lab_id) for lab_id in range(100)
    ]
    labs = frame(
        "lab_id BIGINT, patient_id BIGINT, date_of_lab DATE, analyte STRING, analyte_value DOUBLE",
        *results,
    )
    reference_ranges = frame(
        "analyte STRING, normal_low DOUBLE, normal_high DOUBLE", ("afp", None, 10.0)
    )
    episodes = lab_series.find_abnormal_episodes(
        labs, reference_ranges, long_series_rows=10
    )
    assert collect_sorted_tuples(
        episodes, "first_lab_id", "n_results", "worst_value", "next_date"
    ) == [(0, 100, 110.0, None)]


def test_wide_layout_prefers_longer_result_column_name_and_skips_incomplete_pairs():
    columns = "PAT_MRN_ID NA_RESULT NA_LAB_RESULT NA_LAB_DATE ALB_LAB_DATE EGFR_LAB_DATE eGFR_RESULT".split()
    assert resolve_wide_layout(columns, ANALYTES).pairs == (
        ColumnPair("sodium", "NA_LAB_DATE", "NA_LAB_RESULT"),
    )
    for invalid_columns in (columns[1:], columns[:3]):
        with pytest.raises(LayoutError):
            resolve_wide_layout(invalid_columns, ANALYTES)


def test_column_names_are_normalized_and_validated(frame):
    assert normalize_column_names(
        frame("` Record_ID ` STRING"), ["record_id"]
    ).columns == ["record_id"]
    with pytest.raises(LayoutError, match="Repeated headings: sex"):
        normalize_column_names(frame("sex STRING, `SEX ` STRING"))
    with pytest.raises(LayoutError, match="Absent columns: organ"):
        normalize_column_names(frame("sex STRING"), ["sex", "organ"])


def test_conform_to_schema_reorders_casts_and_adds_missing_columns(frame):
    df = frame("analyte_value DOUBLE, extra INT, lab_id INT", (float("nan"), 0, 1))
    assert collect_sorted_tuples(conform_to_schema(df, "labs")) == [
        (1, None, None, None, None, None)
    ]
