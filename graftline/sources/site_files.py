"""Read small CSV files from external sites, where each file has its own header.

A folder is read in a single pass regardless of how many layouts it contains. Each header is parsed into an array,
and the required column positions are computed once per file and attached to its records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    posexplode_outer,
    size,
    try_element_at,
    when,
)

from graftline.functions.csv_text import ends_inside_quotes, split_cells, split_records
from graftline.operators.frames import select_without_inlining
from graftline.sources.folders import read_folder

EMPTY_FILE = "empty_file"
UNCLOSED_QUOTE = "unclosed_quote"
OVERLONG_RECORD = "overlong_record"


def read_site_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively and return the ``file_name`` and ``csv_text`` of each file."""
    files_df = read_folder(spark, folder, recursive=True)
    return files_df.select("file_name", col("content").cast("string").alias("csv_text"))


def parse_header(files_df: DataFrame) -> DataFrame:
    """Split ``csv_text`` into ``header`` (the raw column names) and ``records`` (the unparsed data records).

    ``damage`` holds any file-level error unrelated to the header, including the decoder's ``error`` if present.
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in ("csv_text", "error")
    ]
    read_error = concat_ws(
        ": ", lit("unreadable_file"), *{"error"} & set(files_df.columns)
    )
    lines_df = select_without_inlining(
        files_df,
        *passthrough_cols,
        unreadable=read_error,
        lines=split_records(col("csv_text"))
    )
    file_error = (
        when(col("lines").isNull(), col("unreadable"))
        .when(size("lines") == 0, EMPTY_FILE)
        .when(ends_inside_quotes(try_element_at("lines", lit(-1))), UNCLOSED_QUOTE)
    )
    header = coalesce(split_cells(get("lines", 0)), array())
    return select_without_inlining(
        lines_df,
        *passthrough_cols,
        header=header,
        records=F.slice("lines", 2, size("lines")),
        damage=file_error
    )


def explode_records(files_df: DataFrame, error: Column, **layout: Column) -> DataFrame:
    """Explode the output of :func:`parse_header` into one row per record: ``record_no``, ``record`` and ``cells``.

    ``error`` is the header validation error, or null for a valid header. It and the ``layout`` columns are evaluated
    once per file. ``reason`` is null for valid records and set for records with more cells than the header. A
    rejected file produces a single row with a ``reason`` and a null ``record``.
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in ("header", "records", "damage")
    ]
    width = size("header")
    error = coalesce("damage", error)
    validated_df = select_without_inlining(
        files_df, *passthrough_cols, "records", width=width, problem=error, **layout
    )
    file_cols = [*passthrough_cols, *layout, "width", "problem"]
    accepted_records = when(col("problem").isNull(), col("records"))
    records_df = validated_df.select(
        *file_cols, posexplode_outer(accepted_records).alias("index", "record")
    )
    records_df = records_df.filter(
        col("problem").isNotNull() | col("record").isNotNull()
    )
    cells_df = select_without_inlining(
        records_df, "*", cells=split_cells(col("record"))
    )
    reason = coalesce("problem", when(size("cells") > col("width"), OVERLONG_RECORD))
    record_no = (col("index") + 1).cast("long")
    return cells_df.select(
        *passthrough_cols,
        *layout,
        record_no.alias("record_no"),
        "record",
        "cells",
        reason.alias("reason")
    )


def get_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records_df.filter(col("reason").isNull())


def get_quarantined_records(records_df: DataFrame) -> DataFrame:
    """Return the rejected files and records with their rejection reason."""
    return records_df.filter(col("reason").isNotNull()).select(
        "file_name", "record_no", "reason", "record"
    )
