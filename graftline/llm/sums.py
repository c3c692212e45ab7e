"""Distributed prefix sums that scale to any table size by avoiding an unpartitioned window."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, from_json, lit

from graftline.operators.numbering import RANGE_ID, SEQUENCE_NO, partition_by_range


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], **sum_columns: str
) -> DataFrame:
    """Add an exclusive prefix sum for each ``name=column``. Only per-range totals are collected to the driver."""
    partitioned = partition_by_range(df, order_by)
    totals = partitioned.groupBy(RANGE_ID).agg(
        *(F.sum(column).alias(name) for name, column in sum_columns.items())
    )
    dtypes = dict(totals.dtypes)
    totals_by_range = {row[RANGE_ID]: row for row in totals.collect()}
    n_ranges = max(totals_by_range, default=0) + 1
    window = (
        Window.partitionBy(RANGE_ID)
        .orderBy(SEQUENCE_NO)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def prefix_sum(name: str) -> Column:
        range_totals = (
            totals_by_range[i][name] if i in totals_by_range else 0
            for i in range(n_ranges)
        )
        offsets = from_json(
            lit(json.dumps(list(accumulate(range_totals, initial=0)))),
            f"ARRAY<{dtypes[name]}>",
        )
        return (
            offsets[col(RANGE_ID)]
            + coalesce(F.sum(sum_columns[name]).over(window), lit(0))
        ).alias(name)

    return partitioned.repartitionById(n_ranges, RANGE_ID).select(
        *df.columns, *map(prefix_sum, sum_columns)
    )
