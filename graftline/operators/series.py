"""Skew-resistant window calculations over ordered series of any length.

A window processes each series in one task, which works for all but the few series that hold a large share of the
table. Those are range-partitioned, and boundary values or running totals are carried over between ranges.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    xxhash64,
)

from graftline.operators.frames import isin_with_pushdown
from graftline.operators.numbering import RANGE_ID, SEQUENCE_NO, partition_by_range

# Series with at most this many rows are never worth range-partitioning.
_SHORT_SERIES_ROWS = 100_000
_BUCKETS_PER_PARTITION = 16
_MAX_BUCKETS = 2**17
_BUCKET = "_bucket"


class WindowedSeries:
    """Window calculations for series that each fit in one task. Keys must be non-null and the order free of ties."""

    def __init__(self, keys: Sequence[str], order: Sequence[str]):
        self._window = Window.partitionBy(*keys).orderBy(*order)

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the previous row's value, or null for the first row of a series."""
        return df.withColumn(output_col, lag(value).over(self._window))

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        """Add the next row's value, or null for the last row of a series."""
        return df.withColumn(output_col, lead(value).over(self._window))

    def with_count_before(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        """Add the count of preceding rows that satisfy ``condition``."""
        preceding_window = self._window.rowsBetween(Window.unboundedPreceding, -1)
        return df.withColumn(output_col, count_if(condition).over(preceding_window))


class RangePartitionedSeries(WindowedSeries):
    """The same calculations on :func:`partition_by_range` output. Carried-over values are structs, so never null."""

    def __init__(self, keys: Sequence[str]):
        self._piece = [*keys, RANGE_ID]
        self._across = Window.partitionBy(*keys).orderBy(RANGE_ID)
        super().__init__(self._piece, [SEQUENCE_NO])

    def with_previous(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        carryover = self._handed_on(df, max_by(value, SEQUENCE_NO), lag)
        return self._combined(
            super().with_previous(df, output_col, value),
            carryover,
            output_col,
            coalesce(output_col, "_handed"),
        )

    def with_next(self, df: DataFrame, output_col: str, value: Column) -> DataFrame:
        carryover = self._handed_on(df, min_by(value, SEQUENCE_NO), lead)
        return self._combined(
            super().with_next(df, output_col, value),
            carryover,
            output_col,
            coalesce(output_col, "_handed"),
        )

    def with_count_before(
        self, df: DataFrame, output_col: str, condition: Column
    ) -> DataFrame:
        carryover = self._handed_on(df, count_if(condition), F.sum)
        total = col(output_col) + col("_handed") - col("_own")
        return self._combined(
            super().with_count_before(df, output_col, condition),
            carryover,
            output_col,
            total,
        )

    def _handed_on(
        self, df: DataFrame, agg_expr: Column, window_fn: Callable[[str], Column]
    ) -> DataFrame:
        range_aggregates = df.groupBy(*self._piece).agg(agg_expr.alias("_own"))
        return range_aggregates.withColumn(
            "_handed", window_fn("_own").over(self._across)
        )

    def _combined(
        self, df: DataFrame, carryover: DataFrame, output_col: str, value: Column
    ) -> DataFrame:
        return (
            df.join(carryover, self._piece)
            .withColumn(output_col, value)
            .drop("_own", "_handed")
        )


def apply_per_series(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame, WindowedSeries], DataFrame],
    skew_threshold: int | None = None,
) -> DataFrame:
    """Apply ``transform`` to every series, using range partitioning for skewed series and plain windows otherwise.

    By default, a series is skewed if it would fill half a shuffle partition. Counting rows per series would shuffle
    about as much as the transform itself, so rows are counted per hash bucket, and any bucket with more than
    ``skew_threshold`` rows is range-partitioned as a whole.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = min(n_partitions * _BUCKETS_PER_PARTITION, _MAX_BUCKETS)
    bucketed = df.withColumn(_BUCKET, pmod(xxhash64(*keys), lit(n_buckets)))
    bucket_sizes = dict(bucketed.groupBy(_BUCKET).count().collect())
    if skew_threshold is None:
        skew_threshold = max(
            _SHORT_SERIES_ROWS,
            sum(bucket_sizes.values()) * _BUCKETS_PER_PARTITION // (2 * n_buckets),
        )
    skewed_buckets = [
        bucket for bucket, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not skewed_buckets:
        return transform(df, WindowedSeries(keys, order))
    is_skewed = isin_with_pushdown(_BUCKET, skewed_buckets)
    regular_df = transform(
        bucketed.filter(~is_skewed).drop(_BUCKET), WindowedSeries(keys, order)
    )
    skewed_df = transform(
        partition_by_range(bucketed.filter(is_skewed).drop(_BUCKET), [*keys, *order]),
        RangePartitionedSeries(keys),
    )
    return regular_df.unionByName(skewed_df.drop(RANGE_ID, SEQUENCE_NO))
