"""Helpers for building and combining DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from datetime import date
from functools import reduce
from itertools import pairwise
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

# Spark pushes up to ten IN values down to Parquet individually. Longer lists are pruned only by their min and max.
_SHORT_LIST, _MAX_RANGES = 10, 32


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping it because names from files may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def isin_with_pushdown(name: str, values: Collection[int] | Collection[date]) -> Column:
    """Build an ``isin`` filter for thousands of integers or dates, adding a few range predicates for data skipping."""
    sorted_values = sorted(values)
    literals = [
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in sorted_values
    ]
    in_predicate = (
        expr(f"`{name}` IN ({', '.join(literals)})") if values else lit(False)
    )
    if len(values) <= _SHORT_LIST:
        return in_predicate
    largest_gap_indices = sorted(
        range(1, len(sorted_values)),
        key=lambda i: sorted_values[i - 1] - sorted_values[i],
    )[: _MAX_RANGES - 1]
    boundaries = [0, *sorted(largest_gap_indices), len(sorted_values)]
    range_predicates = (
        f"`{name}` >= {literals[start]} AND `{name}` <= {literals[end - 1]}"
        for start, end in pairwise(boundaries)
    )
    return in_predicate & expr(" OR ".join(range_predicates))


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``fill``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows. Using Arrow gives Spark an accurate size estimate."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def select_without_inlining(
    rows: DataFrame, *passthrough_cols: str | Column, **computed_cols: Column
) -> DataFrame:
    """Select columns, evaluating each of ``computed_cols`` only once per row.

    Catalyst inlines a column's expression into every filter and join condition that uses it, which repeats expensive
    string parsing. It does not inline through generators, so the columns are produced by a single-row generator.
    """
    return rows.select(
        *passthrough_cols,
        inline(
            array(struct(*(value.alias(name) for name, value in computed_cols.items())))
        ),
    )


@contextmanager
def started(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> Iterator[list[Future[Result]]]:
    """Submit independent Spark actions concurrently and yield their futures. Waits for all of them on exit."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        yield [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Collection[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that small jobs do not leave the cluster idle."""
    if len(items) < 2:
        return [action(item) for item in items]
    with started(spark, action, items) as futures:
        return [future.result() for future in futures]
