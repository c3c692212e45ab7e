"""Key-based merge operations. Parquet has no MERGE, so each returns the table's new contents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from graftline.operators.numbering import number_rows
from graftline.sources.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def upsert(stored: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return ``stored`` with matching rows replaced by ``incoming`` rows and new rows appended.

    ``key`` must be unique and non-null on both sides. An incoming row overwrites every column, even with null. The
    stored table is not shuffled if the incoming keys are small enough to broadcast.
    """
    return (
        stored.join(incoming, key, "left_anti")
        .select(*stored.columns)
        .unionByName(incoming)
    )


def add_merge_action(rows: DataFrame, previous: DataFrame, key: str) -> DataFrame:
    """Add an ``action`` column marking each row as inserted, updated or unchanged relative to ``previous``."""
    row_struct = struct(*previous.columns)
    old_row = col("_old")
    action = (
        when(old_row.isNull(), INSERTED)
        .when(old_row.eqNullSafe(row_struct), UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = rows.join(previous.select(key, row_struct.alias("_old")), key, "left")
    return joined.select(*rows.columns, action.alias("action"))


def assign_missing_ids(
    rows: DataFrame, key: str, order: Sequence[str], after: int
) -> DataFrame:
    """Fill null ``key`` values with sequential IDs from ``after + 1`` in the given order, flagged by ``is_new``.

    Only rows without an ID are sorted, and a typical delivery has few of them.
    """
    # On an initial load Spark infers from the empty table that no row has an ID, so the input is read only once.
    rows = materialize(rows) if after else rows
    new_rows = number_rows(
        rows.filter(col(key).isNull()).drop(key), order, key, after
    ).withColumn("is_new", lit(True))
    return (
        rows.filter(col(key).isNotNull())
        .withColumn("is_new", lit(False))
        .unionByName(new_rows)
    )
