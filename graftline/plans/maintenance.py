"""Table maintenance: deduplication and clustering to reduce storage and speed up reads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    shiftright,
    struct,
    when,
)

from graftline.functions.cells import is_finite
from graftline.operators.frames import union_all
from graftline.operators.joins import lookup_join
from graftline.plans.layout import EVENT_DATE_COLUMNS, apply_table_layout
from graftline.schema import PRIMARY_KEYS
from graftline.sources.store import Snapshot

_LAB_DEDUP_KEYS = ("patient_id", "date_of_lab", "analyte", "analyte_value")
_TRANSPLANT_DEDUP_KEYS = (
    "patient_id",
    "date_of_trans",
    "organ",
    "tx_multiorgan",
    "tx_graft_type",
    "tx_donor_type",
)


def find_duplicate_labs(labs: DataFrame) -> DataFrame:
    """Return duplicates by patient, date, analyte and value, with the earliest row's id in ``kept_lab_id``.

    Rows without a date or a finite value cannot be compared reliably, so they are never treated as duplicates.
    Neither are equal values with different timestamps.
    """
    comparable = labs.filter(
        col("date_of_lab").isNotNull() & is_finite(col("analyte_value"))
    )
    # Most results are unique, so a groupBy's partial aggregation would buffer and spill nearly all of them for no gain.
    dedup_window = Window.partitionBy(*_LAB_DEDUP_KEYS, "timestamp_of_lab")
    with_kept_id = comparable.withColumn(
        "kept_lab_id", F.min("lab_id").over(dedup_window)
    )
    return with_kept_id.filter(col("lab_id") > col("kept_lab_id")).select(
        "lab_id", "kept_lab_id", *_LAB_DEDUP_KEYS
    )


def remove_repeated_labs(warehouse: Snapshot) -> Snapshot:
    """Deduplicate ``labs``, preserving ids, and log the removed rows in ``removed_labs``."""
    return _archive_rows(warehouse, "labs", find_duplicate_labs(warehouse["labs"]))


def find_duplicate_transplants(transplants: DataFrame) -> DataFrame:
    """Return duplicates by recipient, date and details, with the retained row's id in ``kept_transplant_id``.

    Every full registry export appends all existing transplants again. The first row with a donor is retained, or the
    first row if none has one. Groups with conflicting donors need manual review, so all their rows are retained.
    """
    # Wrapping the keys in a struct makes the comparison null-safe.
    keyed = transplants.withColumn("operation", struct(*_TRANSPLANT_DEDUP_KEYS))
    first_linked_id = F.min(when(col("donor_id").isNotNull(), col("transplant_id")))
    groups = keyed.groupBy("operation").agg(
        coalesce(first_linked_id, F.min("transplant_id")).alias("kept_transplant_id"),
        ((count("*") > 1) & F.min("donor_id").eqNullSafe(F.max("donor_id"))).alias(
            "is_repeated"
        ),
    )
    with_kept_id = lookup_join(keyed, groups.filter("is_repeated"), "operation")
    duplicates = with_kept_id.filter(col("transplant_id") != col("kept_transplant_id"))
    return duplicates.select(*transplants.columns, "kept_transplant_id")


def remove_repeated_transplants(warehouse: Snapshot) -> Snapshot:
    """Deduplicate ``transplants`` and log the removed rows in ``removed_transplants``."""
    return _archive_rows(
        warehouse, "transplants", find_duplicate_transplants(warehouse["transplants"])
    )


def cluster_by_patient(warehouse: Snapshot) -> Snapshot:
    """Rewrite labs and transplants clustered by patient and sorted by date, across all loads."""
    return warehouse.replace(
        **{
            name: apply_table_layout(warehouse[name], name, by_year=False)
            for name in EVENT_DATE_COLUMNS
        }
    )


def summarize_patient_events(warehouse: Snapshot) -> DataFrame:
    """Return each patient's row count and first and last date, separately for labs and transplants."""
    return union_all(
        warehouse[name]
        .groupBy(lit(name).alias("table_name"), "patient_id")
        .agg(
            count("*").alias("n_rows"),
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
        )
        for name, date_col in EVENT_DATE_COLUMNS.items()
    )


def _archive_rows(warehouse: Snapshot, table_name: str, rows: DataFrame) -> Snapshot:
    """Move rows from a table to its ``removed_`` log table."""
    log_table = f"removed_{table_name}"
    archived = warehouse.append(**{log_table: rows})
    remaining = _anti_join_ids(
        warehouse[table_name],
        archived.written_since(warehouse, log_table),
        PRIMARY_KEYS[table_name],
    )
    return archived.replace(**{table_name: apply_table_layout(remaining, table_name)})


def _anti_join_ids(df: DataFrame, removed: DataFrame, id_col: str) -> DataFrame:
    """Anti-join using one bitmask per block of 64 ids. Adjacent rows stay together, so the shuffle compresses well."""
    block = shiftright(id_col, 6).alias("_block")
    bit = expr(f"shiftleft(1L, int({id_col} & 63))")
    bitmasks = removed.groupBy(block).agg(bit_or(bit).alias("_removed"))
    joined = df.select("*", block).join(bitmasks.hint("shuffle_hash"), "_block", "left")
    return joined.filter(coalesce(col("_removed").bitwiseAND(bit), lit(0)) == 0).select(
        *df.columns
    )
