"""Skew-resistant joins for data where a single key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    floor,
    last,
    sequence,
    struct,
    unix_date,
)
from pyspark.sql.types import IntegralType

_KEY_HASH = "_key_hash"
_PERIOD = "_period"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join a possibly skewed DataFrame to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough, and otherwise splits the skewed partitions of ``df``.
    It only does so when the join's shuffles are not reused: an aggregation on the same keys directly before or after
    the join shares them, sending the hot key to one task. Adding the key hash to the join keys prevents that reuse.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    # Cast integer keys to long: equal integers only have the same hash if they have the same width.
    integer_cols = {
        field.name
        for field in lookup_df.schema
        if isinstance(field.dataType, IntegralType)
    }
    key_hash = F.hash(
        *(col(key).cast("long") if key in integer_cols else key for key in keys)
    )
    left = df.withColumn(_KEY_HASH, key_hash)
    right = lookup_df.withColumn(_KEY_HASH, key_hash)
    return left.join(right, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def join_within_days(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_date_col: str,
    anchor_date_col: str,
    day_range: tuple[int, int],
) -> DataFrame:
    """Join events to anchors on ``key`` where event date minus anchor date is within ``day_range``, inclusive.

    Dates are binned into periods as long as the range, which turns the range join into an equi-join. With one
    anchor per key and date, each event is compared with at most two periods' worth of anchors.
    """
    joined = lookup_join(
        _add_period(events, event_date_col, day_range),
        _explode_periods(anchors, anchor_date_col, day_range),
        [key, _PERIOD],
    )
    return joined.filter(
        datediff(event_date_col, anchor_date_col).between(*day_range)
    ).drop(_PERIOD)


def prefilter_near_anchors(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_date_col: str,
    anchor_date_col: str,
    day_range: tuple[int, int],
) -> DataFrame:
    """Cheaply prefilter events for :func:`join_within_days`, keeping each match once plus some false positives."""
    periods = (
        _explode_periods(anchors, anchor_date_col, day_range)
        .select(key, _PERIOD)
        .distinct()
    )
    return lookup_join(
        _add_period(events, event_date_col, day_range),
        periods,
        [key, _PERIOD],
        "left_semi",
    ).drop(_PERIOD)


def join_as_of(
    events: DataFrame,
    anchors: DataFrame,
    key: str,
    event_date_col: str,
    anchor_date_col: str,
) -> DataFrame:
    """Join each event to the latest anchor for its key on or before its date, dropping events that have none.

    ``anchors`` must have one row per key and date. The window runs over each key's distinct dates, so its size is
    bounded by the date range rather than the event count. The result is then joined back to the events.
    """
    anchor_cols = [name for name in anchors.columns if name != key]
    anchor_structs = anchors.select(
        key,
        col(anchor_date_col).alias(event_date_col),
        struct(*anchor_cols).alias("anchor"),
    )
    timeline = (
        events.select(key, event_date_col)
        .distinct()
        .unionByName(anchor_structs, allowMissingColumns=True)
    )
    is_event = col("anchor").isNull()
    running_window = (
        Window.partitionBy(key)
        .orderBy(event_date_col, is_event)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    forward_filled = timeline.withColumn(
        "latest", last("anchor", ignorenulls=True).over(running_window)
    )
    anchor_by_date = forward_filled.filter(is_event & col("latest").isNotNull()).select(
        key, event_date_col, "latest.*"
    )
    return lookup_join(events, anchor_by_date, [key, event_date_col])


def _period(date_col: str, day_range: tuple[int, int], offset: int = 0) -> Column:
    return floor((unix_date(date_col) + offset) / (day_range[1] - day_range[0] + 1))


def _add_period(
    events: DataFrame, date_col: str, day_range: tuple[int, int]
) -> DataFrame:
    return events.withColumn(_PERIOD, _period(date_col, day_range))


def _explode_periods(
    anchors: DataFrame, date_col: str, day_range: tuple[int, int]
) -> DataFrame:
    if day_range[0] > day_range[1]:
        raise ValueError(f"The span of days {day_range} is empty")
    return anchors.withColumn(
        _PERIOD,
        explode(
            sequence(*(_period(date_col, day_range, offset) for offset in day_range))
        ),
    )
