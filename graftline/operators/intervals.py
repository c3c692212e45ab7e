"""Sessionization and rolling windows over timestamps, with work per step bounded by time range, not row count."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    lit,
    pmod,
    when,
)

from graftline.functions.dates import epoch_seconds


def build_time_spans(
    df: DataFrame, key_col: str, time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate timestamps into spans (``first_time``, ``last_time``, ``n_times``) for :func:`merge_spans`.

    Timestamps in the same gap-sized bucket always belong to the same session, so each key keeps one row per bucket.
    """
    bucket = floor(epoch_seconds(col(time_col)) / (gap_seconds + 1)).alias("_period")
    span_aggs = (
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        count("*").alias("n_times"),
    )
    return df.groupBy(key_col, bucket).agg(*span_aggs).drop("_period")


def merge_spans(spans_df: DataFrame, key_col: str, gap_seconds: int) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap_seconds`` apart, summing their ``n_times``."""
    window = Window.partitionBy(key_col).orderBy("first_time", "last_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "_opens",
        epoch_seconds(col("first_time")) - epoch_seconds(previous_max_end)
        > gap_seconds,
    )
    grouped_spans = flagged_df.withColumn(
        "_span", count_if("_opens").over(window)
    ).groupBy(key_col, "_span")
    span_aggs = (
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
    )
    return grouped_spans.agg(*span_aggs, F.sum("n_times").alias("n_times")).drop(
        "_span"
    )


def rolling_min(
    df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Return the minimum value in the preceding ``window_seconds`` per key and distinct timestamp, or null if none.

    The window includes its start and excludes the current timestamp. Time is split into window-sized buckets, so a
    window is a prefix of its own bucket plus a suffix of the previous one, and both are running minima (van Herk 1992;
    Gil and Werman 1993). The cost is linear regardless of timestamp density, and a window partition holds at most two
    buckets of one key.
    """
    seconds = epoch_seconds(col(time_col))
    min_per_time_df = df.groupBy(key_col, time_col).agg(
        F.min(value_col).alias("_least")
    )
    # Replicate each timestamp into its own bucket and the next one.
    exploded_df = min_per_time_df.withColumn(
        "_carried", explode(lit([0, 1]))
    ).withColumns(
        {
            "_period": floor(seconds / window_seconds) + col("_carried"),
            "_offset": pmod(seconds, lit(window_seconds)),
        }
    )
    bucket_window = Window.partitionBy(key_col, "_period")
    is_original = col("_carried") == 0
    prefix_window = bucket_window.orderBy("_offset").rangeBetween(
        Window.unboundedPreceding, -1
    )
    suffix_window = bucket_window.orderBy(desc("_offset")).rangeBetween(
        Window.unboundedPreceding, 0
    )
    min_value = least(
        F.min(when(is_original, col("_least"))).over(prefix_window),
        F.min(when(~is_original, col("_least"))).over(suffix_window),
    )
    return (
        exploded_df.withColumn(output_col, min_value)
        .filter(is_original)
        .select(key_col, time_col, output_col)
    )
