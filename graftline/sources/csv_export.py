"""Read and write CSV exports: a single file, or a folder of part files with the same header. Cells are read as strings.

Files of any size are read line by line across all executors in a single scan. A task cannot know whether its input
split starts inside a quoted cell, so it numbers the records for both initial quote states. One summary row per split
then resolves the actual state, and only the lines of multiline records are shuffled for reassembly.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    get,
    left,
    length,
    lit,
    max_by,
    monotonically_increasing_id,
    nullif,
    raise_error,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from graftline.errors import LayoutError
from graftline.functions.csv_text import (
    always_ends_outside_quotes,
    ends_inside_quotes,
    has_valid_multiline_cells,
    split_cells,
)
from graftline.operators.frames import create_local_dataframe, select_without_inlining
from graftline.sources.filesystem import Folder
from graftline.sources.scratch import materialize

# Quotes inside a quoted cell are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Above this many rows per task, repartitioning across idle cores is faster than parsing in place.
_MIN_ROWS_TO_REPARTITION = 10_000

# A split starts either outside or inside quotes. For each initial state, a line stores the running count of records
# started in the split, and whether the line starts and ends inside quotes.
_QUOTE_STATES = ("outside", "inside")
_LINE_STATE_FIELDS = {"begun": "BIGINT", "continues": "BOOLEAN", "is_open": "BOOLEAN"}
_LINE_SCHEMA = "file STRING, start BIGINT, tick BIGINT, line BINARY, " + ", ".join(
    f"{field}_{state} {data_type}"
    for state in _QUOTE_STATES
    for field, data_type in _LINE_STATE_FIELDS.items()
)
_SPLIT_SCHEMA = "file STRING, start BIGINT, is_inside BOOLEAN, in_file BIGINT, in_earlier_files BIGINT"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export and add a 1-based record number, ``row_no``. Part files are ordered by name.

    Loads rely on this order for deduplication and ID assignment. Short records are padded with nulls. An unclosed
    quote, a part file with a different header, or a record with more cells than the header fails the job, since
    values would end up in the wrong rows or columns.
    """
    if not Folder(spark, path).exists():
        raise FileNotFoundError(f"There is no export at {path}")
    lines = materialize(
        _scan_lines(spark, path).mapInArrow(_track_quote_state, _LINE_SCHEMA)
    )
    splits, n_records, has_multiline = _resolve_splits(lines)
    resolved_lines = lines.join(
        broadcast(create_local_dataframe(spark, splits, _SPLIT_SCHEMA)),
        ["file", "start"],
    )
    resolved_lines = resolved_lines.withColumns(
        {
            field: expr(f"if(is_inside, {field}_inside, {field}_outside)")
            for field in _LINE_STATE_FIELDS
        }
    )
    index_in_file = col("in_file") + col("begun") - 1
    resolved_lines = resolved_lines.withColumn(
        "row_no", col("in_earlier_files") + index_in_file
    )
    # The first filter is pushed down to Parquet, which skips all but the start of each split.
    header_lines = resolved_lines.filter(
        "begun_outside <= 1 OR begun_inside <= 1"
    ).filter(index_in_file == 0)
    column_names = _parse_column_names(
        _assemble_records(header_lines, has_multiline, path), path
    )

    records = _assemble_records(
        resolved_lines.filter(index_in_file > 0), has_multiline, path
    )
    n_cores = spark.sparkContext.defaultParallelism
    if len(splits) < n_cores and n_records > _MIN_ROWS_TO_REPARTITION * len(splits):
        records = records.repartition(n_cores, "row_no")
    parsed_records = select_without_inlining(
        records, "row_no", cells=split_cells(col("record"))
    )
    has_valid_cell_count = _assert_true(
        size("cells") <= len(column_names),
        f"A record has more cells than the header in {path}",
    )
    output_cols = (
        nullif(get("cells", index), lit("")).alias(name)
        for index, name in enumerate(column_names)
    )
    return parsed_records.filter(has_valid_cell_count).select(*output_cols, "row_no")


def write_export(
    records: DataFrame, path: str, records_per_part: int = 100_000
) -> None:
    """Write records to a new folder of CSV part files, sorted by ``row_no``, which is dropped from the output."""
    sorted_records = (
        records.repartitionByRange("row_no")
        .sortWithinPartitions("row_no")
        .drop("row_no")
    )
    sorted_records.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=records_per_part
    ).csv(path)


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line and flag whether it ends inside quotes, for both possible initial quote states."""
    line = col("value")
    may_end_in_quotes = col("in_doubt")
    lines = spark.read.text(path, lineSep="\n").select(
        line, "_metadata", (~always_ends_outside_quotes(line)).alias("in_doubt")
    )
    return lines.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("start"),
        monotonically_increasing_id().alias("tick"),
        line.cast("binary").alias("line"),
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        line.isin("", "\r").alias("is_blank"),
        (may_end_in_quotes & ends_inside_quotes(line)).alias("opens"),
        (
            may_end_in_quotes
            & (~line.contains('"') | ends_inside_quotes(concat(lit('"'), line)))
        ).alias("stays_open"),
    )


def _track_quote_state(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate both initial quote states through each split's lines, avoiding a window function's full shuffle."""
    carryover = {}
    for batch in batches:
        split_ids = batch["split"].to_numpy()
        boundaries = [
            0,
            *np.flatnonzero(split_ids[1:] != split_ids[:-1]) + 1,
            len(batch),
        ]
        for start, end in zip(boundaries, boundaries[1:]):
            lines = batch[start:end]
            is_blank, opens, stays_open = (
                np.asarray(lines[name]) for name in ("is_blank", "opens", "stays_open")
            )
            # Each line preserves the quote state, toggles it, or resets it regardless of the previous state.
            toggle_parity = np.append(
                False, np.logical_xor.accumulate(opens & ~stays_open)
            )
            last_reset = np.maximum.accumulate(
                np.append(True, opens == stays_open) * np.arange(len(toggle_parity))
            )
            lines = lines.select(["file", "start", "tick", "line"])
            for state in _QUOTE_STATES:
                was_open, n_started = carryover.get(
                    (split_ids[start], state), (state == "inside", 0)
                )
                is_open = (
                    np.append(was_open, opens)[last_reset]
                    ^ toggle_parity[last_reset]
                    ^ toggle_parity
                )
                n_started = n_started + np.cumsum(~is_open[:-1] & ~is_blank)
                carryover[split_ids[start], state] = is_open[-1], n_started[-1]
                for field, values in zip(
                    _LINE_STATE_FIELDS, (n_started, is_open[:-1], is_open[1:])
                ):
                    lines = lines.append_column(f"{field}_{state}", pa.array(values))
            yield lines


def _resolve_splits(lines: DataFrame) -> tuple[list[tuple], int, bool]:
    """Return the resolved splits as ``_SPLIT_SCHEMA`` rows, the record count, and whether any record is multiline.

    Only one row per split is collected and broadcast, and Spark already plans that many splits on the driver.
    """
    aggregations = (
        struct(
            F.max(f"begun_{state}"),
            max_by(f"is_open_{state}", "tick"),
            F.max(f"is_open_{state}"),
        ).alias(state)
        for state in _QUOTE_STATES
    )
    summaries = lines.groupBy("file", "start").agg(*aggregations).collect()
    summaries.sort(key=lambda summary: (_natural_sort_key(summary.file), summary.start))
    splits, n_records, has_multiline = [], 0, False
    for file, file_summaries in groupby(summaries, lambda summary: summary.file):
        is_inside, n_file_records = False, 0
        for summary in file_summaries:
            splits.append((file, summary.start, is_inside, n_file_records, n_records))
            n_started, is_inside, split_has_multiline = summary[
                _QUOTE_STATES[is_inside]
            ]
            n_file_records = n_file_records + n_started
            has_multiline = has_multiline or split_has_multiline
        if is_inside:
            raise LayoutError(
                f"A quote in record {n_file_records - 1} of {file} is never closed"
            )
        n_records += max(n_file_records - 1, 0)
    return splits, n_records, has_multiline


def _assemble_records(lines: DataFrame, has_multiline: bool, path: str) -> DataFrame:
    """Assemble lines with a resolved quote state into ``record`` strings, each with its ``row_no``."""
    line = col("line").cast("string")
    is_fragment = col("continues") | col("is_open")
    single_line_records = lines.filter(~is_fragment & ~line.isin("", "\r")).select(
        "row_no", _strip_carriage_return(line)
    )
    if not has_multiline:
        return single_line_records
    record_text = array_join(
        sort_array(collect_list(struct("start", "tick", line.alias("line"))))["line"],
        "\n",
    )
    multiline_records = (
        lines.filter(is_fragment)
        .groupBy("file", "row_no")
        .agg(_strip_carriage_return(record_text))
        .drop("file")
    )
    has_valid_quoting = _assert_true(
        has_valid_multiline_cells(col("record")), f"A quote in {path} is never closed"
    )
    return single_line_records.unionByName(multiline_records.filter(has_valid_quoting))


def _strip_carriage_return(text: Column) -> Column:
    return (
        when(text.endswith("\r"), left(text, length(text) - 1))
        .otherwise(text)
        .alias("record")
    )


def _parse_column_names(headers: DataFrame, path: str) -> list[str]:
    """Parse the header. Blank names, ``row_no`` and duplicates after the first get placeholders that loads ignore."""
    distinct_headers = headers.select(split_cells(col("record"))).distinct().take(2)
    if len(distinct_headers) != 1:
        raise LayoutError(
            f"A part of {path} has another header"
            if distinct_headers
            else f"The export at {path} is empty"
        )
    ((column_names,),) = distinct_headers
    return [
        f"_unnamed_{index}" if name in ("", "row_no", *column_names[:index]) else name
        for index, name in enumerate(column_names)
    ]


def _assert_true(condition: Column, message: str) -> Column:
    """Return an expression that raises ``message`` if the condition is false, and is true otherwise."""
    return when(~condition, raise_error(message)).otherwise(True)


def _natural_sort_key(path: str) -> tuple:
    """Return a sort key that compares numbers in a path by value, so that part 10 follows part 9."""
    tokens = re.split(r"([0-9]+)", path)
    return [
        int(token) if index % 2 else token for index, token in enumerate(tokens)
    ], path
