"""Deduplicate to one row per key. Uses aggregations, so rows are reduced map-side before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the first full row per key, sorted by ``order_by`` with nulls first, plus any ``extra_aggs``."""
    return _pick_row_per_key(F.min, df, keys, order_by, extra_aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last full row per key, sorted by ``order_by`` with nulls first, plus any ``extra_aggs``."""
    return _pick_row_per_key(F.max, df, keys, order_by, extra_aggs)


def _pick_row_per_key(
    agg_fn: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[Column],
) -> DataFrame:
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    aggregated_df = df.groupBy(*keys).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    return aggregated_df.select(
        *keys, "_row.*", *aggregated_df.columns[len(keys) + 1 :]
    )
