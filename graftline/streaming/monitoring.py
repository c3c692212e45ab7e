"""Streaming jobs that monitor each patient's lab results and update their output when late data arrives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, floor, unix_date

from graftline.analytes import ANALYTES, Analyte
from graftline.functions.cells import to_integer, to_time
from graftline.functions.dates import SECONDS_PER_HOUR, epoch_seconds
from graftline.operators.frames import column, select_without_inlining
from graftline.operators.intervals import merge_spans, build_time_spans, rolling_min
from graftline.operators.joins import lookup_join
from graftline.operators.reshape import resolve_wide_layout
from graftline.plans.labs import extract_valid_results
from graftline.sources.scratch import materialized
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob
from graftline.streaming.tables import (
    PERIOD_COLUMN,
    HistoryTable,
    KeyedTable,
    get_distinct_periods,
)

CREATININE = Analyte("creatinine", "CREAT")

ALERTS = KeyedTable(
    "rise_alerts", ("patient_number", "timestamp_of_lab", "analyte_value")
)
EPISODES = KeyedTable("testing_episodes", ("patient_number", "first_time"))
_MONITORED_RESULTS = HistoryTable("watched_results")
_TESTING_TIMES = HistoryTable("testing_times")


def alert_on_rises(
    extract: DataFrame,
    analyte: Analyte = CREATININE,
    factor: float = 1.5,
    span_hours: int = 168,
) -> StreamJob:
    """Build a job that maintains ``ALERTS``: results at least ``factor`` times the minimum of the prior ``span_hours``.

    The defaults match the creatinine criterion for acute kidney injury. A new result only affects the window after
    it, which in turn needs one window of lookback, so each batch reprocesses only those periods for its patients.
    """
    window_seconds = span_hours * SECONDS_PER_HOUR
    time_keys = ["patient_number", "timestamp_of_lab"]
    period_keys = ["patient_number", PERIOD_COLUMN]

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        store, periods = _MONITORED_RESULTS.append(
            store, batch_df
        ), get_distinct_periods(batch_df)

        def read_history(*offsets: int) -> DataFrame:
            shifted_df = batch_df.withColumn(
                PERIOD_COLUMN,
                explode(array(*(col(PERIOD_COLUMN) + offset for offset in offsets))),
            )
            history_df = _MONITORED_RESULTS.read(
                store, {period + offset for period in periods for offset in offsets}
            )
            return lookup_join(
                history_df,
                shifted_df.select(*period_keys).distinct(),
                period_keys,
                "left_semi",
            )

        baselines_df = rolling_min(
            read_history(-1, 0, 1),
            *time_keys,
            "analyte_value",
            window_seconds,
            "baseline"
        )
        alerts_df = lookup_join(read_history(0, 1), baselines_df, time_keys).filter(
            col("analyte_value") >= factor * col("baseline")
        )
        # A baseline can only decrease, so alerts never need to be retracted.
        return ALERTS.upsert(
            store, alerts_df.select(*ALERTS.key, "baseline").distinct()
        )

    positive_results_df = extract_valid_results(extract, [analyte]).filter(
        col("analyte_value") > 0
    )
    period = floor(epoch_seconds(col("timestamp_of_lab")) / window_seconds).alias(
        PERIOD_COLUMN
    )
    return StreamJob(positive_results_df.select(*ALERTS.key, period), process_batch)


def track_testing_episodes(
    extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES, gap_hours: int = 72
) -> StreamJob:
    """Build a job that maintains ``EPISODES``: each patient's lab times, sessionized with a maximum gap of ``gap_hours``.

    Spark's session windows require a watermark and would drop late rows. Here a late timestamp can extend an episode
    or merge two, and the superseded episodes are deleted.
    """
    gap_seconds = gap_hours * SECONDS_PER_HOUR

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        new_times_df = _TESTING_TIMES.unseen(store, batch_df)
        store = _TESTING_TIMES.append(store, new_times_df)
        spans_df = build_time_spans(new_times_df, "patient_number", "time", gap_seconds)
        if EPISODES.name not in store:
            return EPISODES.upsert(
                store, merge_spans(spans_df, "patient_number", gap_seconds)
            )
        existing_df = EPISODES.read(store, among=batch_df.select("patient_number"))
        with materialized(
            store.spark,
            merge_spans(
                spans_df.unionByName(existing_df), "patient_number", gap_seconds
            ),
        ) as episodes_df:
            changed_df = episodes_df.join(existing_df, episodes_df.columns, "left_anti")
            return EPISODES.upsert(
                store,
                changed_df,
                removed=existing_df.join(episodes_df, list(EPISODES.key), "left_anti"),
            )

    # Analytes in a row usually share a timestamp, so deduplicate first to parse and store it only once.
    layout = resolve_wide_layout(extract.columns, analytes)
    raw_times = array_distinct(array(*(column(pair.time) for pair in layout.pairs)))
    raw_times_df = select_without_inlining(
        extract, patient_number=to_integer(column(layout.patient)), written=raw_times
    ).dropna()
    exploded_df = raw_times_df.select(
        "patient_number", explode("written").alias("raw_time")
    )
    times_df = select_without_inlining(
        exploded_df, "patient_number", time=to_time(col("raw_time"))
    ).dropna()
    return StreamJob(
        times_df.withColumn(PERIOD_COLUMN, unix_date(col("time").cast("date"))),
        process_batch,
    )
