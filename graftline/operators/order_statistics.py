"""Exact medians and k-th smallest values per group.

Spark's exact ``percentile`` holds each group's distinct values in one task's memory. Here the values are counted,
range-partitioned, and ranked within each partition, so a group can be as large as the whole table.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, exists, floor, struct, when

from graftline.operators.numbering import RANGE_ID, SEQUENCE_NO, partition_by_range


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values as ``value``, with their frequencies as ``n_rows``."""
    non_null = df.filter(col(value_col).isNotNull())
    return non_null.groupBy(*keys, col(value_col).alias("value")).agg(
        count("*").alias("n_rows")
    )


def values_at_ranks(
    counts: DataFrame, keys: Sequence[str], **ranks: Callable[[Column], Column]
) -> DataFrame:
    """Return the value at each named rank for every group of a :func:`histogram`.

    Ranks are 1-based, ascending, and given as functions of the group size. Keys may be null.
    """
    # Wrap the keys in a struct to make the join below null-safe: structs compare null fields as equal.
    partitioned = partition_by_range(counts, [*keys, "value"]).select(
        struct(*keys).alias("group"), RANGE_ID, SEQUENCE_NO, "value", "n_rows"
    )
    group_window = Window.partitionBy("group")
    range_stats = partitioned.groupBy("group", RANGE_ID).agg(
        F.sum("n_rows").alias("piece_size")
    )
    range_stats = range_stats.withColumns(
        {
            "group_size": F.sum("piece_size").over(group_window),
            "before": F.sum("piece_size").over(group_window.orderBy(RANGE_ID))
            - col("piece_size"),
        }
    )
    local_ranks = {
        name: rank_fn(col("group_size")) - col("before")
        for name, rank_fn in ranks.items()
    }
    target_ranges = range_stats.filter(
        exists(
            array(*local_ranks.values()),
            lambda rank: rank.between(1, col("piece_size")),
        )
    )
    cumulative_count = F.sum("n_rows").over(
        Window.partitionBy("group", RANGE_ID).orderBy(SEQUENCE_NO)
    )
    ranked = partitioned.join(target_ranges, ["group", RANGE_ID]).withColumn(
        "last_rank", cumulative_count
    )
    agg_exprs = (
        F.min(when(col("last_rank") >= rank, col("value"))).alias(name)
        for name, rank in local_ranks.items()
    )
    return ranked.groupBy("group").agg(*agg_exprs).select("group.*", *ranks)


def compute_medians(
    counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Return the median of each :func:`histogram` group, averaging the two middle values if its size is even."""
    middle_values = values_at_ranks(
        counts, keys, lower=lambda n: ceil(n / 2), upper=lambda n: floor(n / 2) + 1
    )
    return middle_values.select(
        *keys, (col("lower") / 2 + col("upper") / 2).alias(output_col)
    )
