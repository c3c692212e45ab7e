"""Streaming jobs for wide-format lab rows.

Results can be months late, duplicated, or dated a year in the future. These jobs therefore use no watermark, and
their output is independent of arrival order and batch boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_dt_interval, unix_date

from graftline.analytes import ANALYTES, Analyte
from graftline.analytics.common import SERIES_KEYS, get_latest_results, measured
from graftline.operators.dedup import last_per_key
from graftline.operators.identity import join_by_patient_number
from graftline.operators.reshape import unpivot_pairs
from graftline.plans.labs import (
    RESULT_COLUMNS,
    extract_valid_results,
    readable,
    add_lab_date,
)
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob
from graftline.streaming.tables import PERIOD_COLUMN, HistoryTable, KeyedTable

# Ordering columns that determine the latest result, mapped to their names in LATEST_LABS.
_LATEST_COLUMN_NAMES = {
    "date_of_lab": "latest_date",
    "timestamp_of_lab": "latest_time",
    "analyte_value": "latest_value",
}

LAB_RESULTS = HistoryTable("lab_results")
LATEST_LABS = KeyedTable(
    "latest_labs", SERIES_KEYS, order=tuple(_LATEST_COLUMN_NAMES.values())
)
DAILY_VOLUME = KeyedTable("daily_lab_volume", ("date_of_lab", "analyte"))


def load_results(
    extract: DataFrame, patients: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> StreamJob:
    """Build a job that appends deduplicated, valid results to ``LAB_RESULTS``.

    Each result is stored once per patient with a matching patient number, or once with a null ID if none matches.
    """

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        return LAB_RESULTS.append(
            store,
            join_by_patient_number(
                LAB_RESULTS.unseen(store, batch_df), patients, "left"
            ),
        )

    period = unix_date("date_of_lab").alias(PERIOD_COLUMN)
    return StreamJob(
        extract_valid_results(extract, analytes).select(
            "patient_number", *RESULT_COLUMNS, period
        ),
        process_batch,
    )


def loaded_results(store: Snapshot) -> DataFrame:
    """Return the results that :func:`load_results` matched to a patient."""
    return add_lab_date(
        store[LAB_RESULTS.name]
        .filter(col("patient_id").isNotNull())
        .select("patient_id", *RESULT_COLUMNS)
    )


def get_unmatched_results(store: Snapshot) -> DataFrame:
    """Return the results that :func:`load_results` could not match to a patient."""
    return add_lab_date(
        store[LAB_RESULTS.name]
        .filter(col("patient_id").isNull())
        .select("patient_number", *RESULT_COLUMNS)
    )


def keep_latest(
    extract: DataFrame,
    patients: DataFrame,
    labs: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
) -> StreamJob:
    """Build a job that maintains ``LATEST_LABS``, the latest value per patient and analyte, seeded from ``labs``.

    On the same date, a streamed result (which has a timestamp) takes precedence over one from ``labs``. Timestamp
    ties resolve to the larger value. The table applies this ordering itself, so batches are upserted without reading
    existing rows.
    """

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        latest_df = last_per_key(
            batch_df, ["patient_number", "analyte"], list(_LATEST_COLUMN_NAMES)
        )
        updates_df = join_by_patient_number(latest_df, patients).drop("patient_number")
        if LATEST_LABS.name not in store:
            seeded_df = updates_df.unionByName(
                get_latest_results(measured(labs)), allowMissingColumns=True
            )
            updates_df = last_per_key(
                seeded_df, SERIES_KEYS, list(_LATEST_COLUMN_NAMES)
            )
        return LATEST_LABS.upsert(
            store,
            updates_df.select(*SERIES_KEYS, *_LATEST_COLUMN_NAMES).withColumnsRenamed(
                _LATEST_COLUMN_NAMES
            ),
        )

    return StreamJob(extract_valid_results(extract, analytes), process_batch)


def count_daily_volume(
    extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES, late_hours: int = 48
) -> StreamJob:
    """Build a job that maintains ``DAILY_VOLUME``: total, late and future-dated result counts per day and analyte."""
    is_late = col("received_at") > col("timestamp_of_lab") + make_dt_interval(
        hours=lit(late_hours)
    )
    metrics = {
        "n_results": (lit(1), F.sum),
        "n_late": (is_late.cast("int"), F.sum),
        "n_future": ((col("timestamp_of_lab") > col("received_at")).cast("int"), F.sum),
        "min_value": (col("analyte_value"), F.min),
        "max_value": (col("analyte_value"), F.max),
    }

    def aggregate_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*DAILY_VOLUME.key).agg(
            *(agg_func(name).alias(name) for name, (_, agg_func) in metrics.items())
        )

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        return DAILY_VOLUME.upsert(
            store,
            aggregate_metrics(
                DAILY_VOLUME.with_stored(store, aggregate_metrics(batch_df))
            ),
        )

    results_df = readable(unpivot_pairs(extract, analytes, "received_at"))
    return StreamJob(
        results_df.select(
            *DAILY_VOLUME.key,
            *(expr.alias(name) for name, (expr, _) in metrics.items())
        ),
        process_batch,
    )
