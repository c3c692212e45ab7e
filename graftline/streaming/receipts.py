"""Streaming job that records a receipt for every incoming file and quarantines invalid files and records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from graftline.analytes import ANALYTES, Analyte
from graftline.functions.csv_text import split_cells
from graftline.operators.frames import select_without_inlining, union_all
from graftline.plans import labs, registry
from graftline.sources import site_files
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob
from graftline.streaming.tables import StreamTable

RECEIPTS = StreamTable("receipts")
QUARANTINE = StreamTable("quarantine")


def issue_receipts(
    analytes: Sequence[Analyte] = ANALYTES, **feeds: DataFrame
) -> StreamJob:
    """Build a job that appends a row to ``RECEIPTS`` for each file in the ``registry_files`` and ``lab_files`` streams.

    A receipt holds the file's ``status``, its record count, and the counts of records with fewer or more cells than the
    header. Rejected files (in full) and individual overlong records are written to ``QUARANTINE`` with a reason.
    """
    header = col("header")
    header_errors = {
        "registry_files": registry.header_problem(header),
        "lab_files": labs.get_header_error(header, analytes),
    }

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        store = RECEIPTS.append(store, batch_df.drop("reason", "set_aside"))
        return QUARANTINE.append(
            store,
            batch_df.select("table_name", "file_name", "reason", inline("set_aside")),
        )

    return StreamJob(
        union_all(
            _validate_files(files_df, name, header_errors[name])
            for name, files_df in feeds.items()
        ),
        process_batch,
    )


def _validate_files(
    files_df: DataFrame, table_name: str, header_error: Column
) -> DataFrame:
    """Return one receipt per file, with the content to quarantine in ``set_aside`` and its rejection ``reason``."""
    parsed_df = site_files.parse_header(
        files_df.select("file_name", "csv_text", col("csv_text").alias("whole"))
    )
    cell_count_diffs = transform(
        "records", lambda record: size(split_cells(record)) - size("header")
    )
    validated_df = select_without_inlining(
        parsed_df,
        "*",
        reason=coalesce("damage", header_error),
        surplus=cell_count_diffs,
    )
    numbered_records = transform(
        "records",
        lambda record, i: struct((i + 1).alias("record_no"), record.alias("text")),
    )
    overlong_records = F.filter(numbered_records, lambda _, i: get("surplus", i) > 0)
    whole_file = array(
        struct(lit(None).cast("int").alias("record_no"), col("whole").alias("text"))
    )
    status = (
        when(col("reason").isNull(), "accepted")
        .when(col("damage") == site_files.EMPTY_FILE, "empty")
        .otherwise(coalesce("damage", lit("bad_header")))
    )
    arrays_to_count = {
        "n_records": "records",
        "n_short": F.filter("surplus", lambda diff: diff < 0),
        "n_overlong": overlong_records,
    }
    is_countable = ~col("damage").eqNullSafe(site_files.UNCLOSED_QUOTE)
    return validated_df.select(
        lit(table_name).alias("table_name"),
        "file_name",
        status.alias("status"),
        *(
            when(is_countable, array_size(array_col).cast("long")).alias(name)
            for name, array_col in arrays_to_count.items()
        ),
        coalesce("reason", lit(site_files.OVERLONG_RECORD)).alias("reason"),
        when(col("reason").isNull(), overlong_records)
        .otherwise(whole_file)
        .alias("set_aside"),
    )
