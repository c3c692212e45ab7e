"""Generate ordered, gap-free surrogate keys without a single-partition sort."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from graftline.sources.scratch import materialize

RANGE_ID = "_range"
SEQUENCE_NO = "_tick"


def partition_by_range(df: DataFrame, order: Sequence[str | Column]) -> DataFrame:
    """Range-partition rows into sorted partitions of similar size.

    Adds ``RANGE_ID``, the partition ID, and ``SEQUENCE_NO``, which follows the sort order and is consecutive within
    a partition. Spark resamples the range boundaries on every action, so the result is materialized before use.
    """
    partitioned = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(
        partitioned.withColumns(
            {RANGE_ID: spark_partition_id(), SEQUENCE_NO: monotonically_increasing_id()}
        )
    )


def number_rows(
    df: DataFrame, order: Sequence[str | Column], output_col: str, after: int = 0
) -> DataFrame:
    """Add a row number column starting at ``after + 1`` in the given order.

    If the order has no ties, the numbers are deterministic regardless of partitioning, input order or task retries.
    Only one summary row per shuffle partition is collected to the driver.
    """
    partitioned = partition_by_range(df, order)
    range_stats = (
        partitioned.groupBy(RANGE_ID).agg(F.min(SEQUENCE_NO), count("*")).collect()
    )
    offsets = [0] * (max((range_id for range_id, *_ in range_stats), default=0) + 1)
    for range_id, min_sequence_no, row_count in sorted(range_stats):
        offsets[range_id] = after + 1 - min_sequence_no
        after += row_count
    # Pass the list as a single JSON literal; lit() would send it to the JVM element by element.
    offset = from_json(lit(json.dumps(offsets)), "ARRAY<BIGINT>")[col(RANGE_ID)]
    return partitioned.select(
        *df.columns, (col(SEQUENCE_NO) + offset).alias(output_col)
    )


def get_max_id(df: DataFrame, key: str) -> int:
    """Return the largest existing ID, or 0 if there is none."""
    return df.agg(F.max(key)).first()[0] or 0
