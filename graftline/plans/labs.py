"""Load labs by unpivoting wide extracts (a time and a result column per analyte) into one row per result.

Results are deduplicated before the patient lookup. That shuffle is keyed on the whole result, so it avoids skew even
when one patient number makes up a third of the extract, and the lookup then processes each result only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from graftline.analytes import ANALYTES, PATIENT_HEADING, Analyte
from graftline.functions.cells import missing_to_null, to_integer, to_result, to_time
from graftline.functions.csv_text import header_index
from graftline.operators.dedup import last_per_key
from graftline.operators.frames import isin_with_pushdown, select_without_inlining
from graftline.operators.identity import join_by_patient_number, parse_patient_numbers
from graftline.operators.joins import lookup_join
from graftline.operators.numbering import get_max_id, number_rows
from graftline.operators.reshape import unpivot_pairs
from graftline.plans import registry
from graftline.plans.layout import apply_table_layout
from graftline.schema import conform_to_schema
from graftline.sources import site_files
from graftline.sources.scratch import materialize
from graftline.sources.store import Snapshot

# Deduplication key for the results of a single patient.
RESULT_COLUMNS = ("timestamp_of_lab", "analyte", "analyte_value")

_MAX_PUSHDOWN_PATIENTS = 1000


def clean_pairs(pairs: DataFrame, spellings: Sequence[str] = ()) -> DataFrame:
    """Parse ``raw_time`` and ``raw_result`` into ``timestamp_of_lab``, ``date_of_lab`` and ``analyte_value``."""
    timestamp = to_time(col("raw_time"), spellings)
    value = to_result(col("raw_result"))
    return add_lab_date(
        select_without_inlining(
            pairs, "*", timestamp_of_lab=timestamp, analyte_value=value
        )
    )


def add_lab_date(results: DataFrame) -> DataFrame:
    """Derive ``date_of_lab`` from ``timestamp_of_lab``."""
    return results.withColumn("date_of_lab", col("timestamp_of_lab").cast("date"))


def readable(pairs: DataFrame, spellings: Sequence[str] = ()) -> DataFrame:
    """Parse time/result pairs and keep those where both values are valid."""
    non_null = pairs.filter(col("raw_time").isNotNull() & col("raw_result").isNotNull())
    parsed = clean_pairs(non_null, spellings).drop("raw_time", "raw_result")
    return parsed.filter(
        col("timestamp_of_lab").isNotNull() & col("analyte_value").isNotNull()
    )


def to_long_format(
    extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Unpivot an extract into time/result pairs with both raw and parsed values, dropping fully empty pairs."""
    pairs = unpivot_pairs(extract, analytes, "row_no")
    normalized = pairs.withColumns(
        {name: missing_to_null(col(name)) for name in ("raw_time", "raw_result")}
    )
    parsed = clean_pairs(
        normalized.filter(coalesce("raw_time", "raw_result").isNotNull())
    )
    parsed_cols = ("timestamp_of_lab", "date_of_lab", "analyte_value")
    return parsed.select(
        "row_no", "analyte", "patient_number", "raw_time", "raw_result", *parsed_cols
    )


def extract_valid_results(
    extract: DataFrame,
    analytes: Sequence[Analyte],
    *keep_cols: str,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Return the valid results of rows with a ``patient_number``, including duplicates. Supports streaming input."""
    return readable(
        unpivot_pairs(extract, analytes, *keep_cols).filter(
            col("patient_number").isNotNull()
        ),
        spellings,
    )


def match_distinct_results(
    results: DataFrame, patients: DataFrame, source_col: str
) -> DataFrame:
    """Deduplicate results, keeping the minimum ``source_col``, and join them to every patient with a matching number."""
    deduplicated = results.groupBy("patient_number", *RESULT_COLUMNS).agg(
        F.min(source_col).alias(source_col)
    )
    return add_lab_date(join_by_patient_number(deduplicated, patients)).select(
        "patient_id", *RESULT_COLUMNS, "date_of_lab", source_col
    )


def filter_new_results(results: DataFrame, labs: DataFrame) -> DataFrame:
    """Return the results that have no match in ``labs`` on patient, date, analyte and value.

    ``labs`` is much larger than a batch, so it is first filtered to the batch's dates, and to its patients if there
    are few enough to push down. Depending on the table layout, either filter lets the scan skip most rows.
    """
    join_keys = ["patient_id", "date_of_lab", "analyte", "analyte_value"]
    results = materialize(results)
    # Distinct dates are few enough to collect. With a range filter, one mistyped year could force a full table scan.
    lab_dates = [
        lab_date for (lab_date,) in results.select("date_of_lab").distinct().collect()
    ]
    candidates = labs.filter(isin_with_pushdown("date_of_lab", lab_dates)).select(
        *join_keys
    )
    patient_ids = [
        patient_id
        for (patient_id,) in results.select("patient_id")
        .distinct()
        .take(_MAX_PUSHDOWN_PATIENTS + 1)
    ]
    if len(patient_ids) <= _MAX_PUSHDOWN_PATIENTS:
        candidates = candidates.filter(isin_with_pushdown("patient_id", patient_ids))
    existing = lookup_join(
        candidates, results.select(*join_keys).distinct(), join_keys, "left_semi"
    ).distinct()
    return lookup_join(results, existing, join_keys, "left_anti")


def append_results(
    warehouse: Snapshot,
    results: DataFrame,
    order_by: Sequence[str],
    skip_stored: bool = False,
) -> Snapshot:
    """Append results to ``labs``, assigning ids after the current maximum ``lab_id`` in ``order_by`` order.

    Reloading the same results creates duplicates unless ``skip_stored`` is set.
    """
    if skip_stored:
        results = filter_new_results(results, warehouse["labs"])
    numbered = number_rows(
        results, order_by, "lab_id", after=_get_max_lab_id(warehouse)
    )
    return warehouse.append(
        labs=apply_table_layout(conform_to_schema(numbered, "labs"), "labs")
    )


def load(
    warehouse: Snapshot,
    extract: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
    skip_stored: bool = False,
    spellings: Sequence[str] = (),
) -> Snapshot:
    """Append an extract's results for known patients, ordered by analyte and then by source row."""
    valid_results = extract_valid_results(
        extract, analytes, "row_no", spellings=spellings
    )
    results = match_distinct_results(valid_results, warehouse["patients"], "row_no")
    load_order = array_position(
        lit([analyte.name for analyte in analytes]), col("analyte")
    )
    with_load_order = results.withColumn("load_order", load_order)
    return append_results(
        warehouse, with_load_order, ["load_order", "row_no", "patient_id"], skip_stored
    )


def get_latest_from_sources(
    export: DataFrame, extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Return the latest value per recipient and analyte, directly from the raw registry export and lab extract.

    Ties on the timestamp are broken by the largest value. ``n_results`` counts distinct results.
    """
    recipients = (
        registry.filter_patient_rows(registry.parse_export(export))
        .select("source_patient_id")
        .distinct()
    )
    results = (
        extract_valid_results(extract, analytes)
        .select("patient_number", *RESULT_COLUMNS)
        .distinct()
    )
    latest = last_per_key(
        results,
        ["patient_number", "analyte"],
        ["timestamp_of_lab", "analyte_value"],
        count("*").alias("n_results"),
    )
    return lookup_join(
        latest, parse_patient_numbers(recipients, "source_patient_id"), "patient_number"
    ).select(
        "source_patient_id",
        "analyte",
        col("timestamp_of_lab").alias("latest_time"),
        col("timestamp_of_lab").cast("date").alias("latest_date"),
        col("analyte_value").alias("latest_value"),
        "n_results",
    )


def find_header_pairs(header: Column, analytes: Sequence[Analyte]) -> Column:
    """Return the analytes found in a site file's header, each with its ``time`` and ``result`` column indices."""

    def locate_pair(spec: Column) -> Column:
        analyte, time_heading, result_heading, alt_result_heading = (
            spec[index] for index in range(4)
        )
        result_index = coalesce(
            header_index(header, result_heading),
            header_index(header, alt_result_heading),
        )
        time_index = header_index(header, time_heading)
        return struct(
            analyte.alias("analyte"),
            time_index.alias("time"),
            result_index.alias("result"),
        )

    specs = lit(
        [
            [analyte.name, analyte.time_heading, *analyte.result_headings]
            for analyte in analytes
        ]
    )
    return F.filter(
        transform(specs, locate_pair),
        lambda pair: pair["time"].isNotNull() & pair["result"].isNotNull(),
    )


def get_header_error(header: Column, analytes: Sequence[Analyte]) -> Column:
    """Return a site file's header error code, or null if it has the patient column and a complete time/result pair."""
    patient_index = header_index(header, PATIENT_HEADING)
    pairs = find_header_pairs(header, analytes)
    return when(patient_index.isNull(), "no_patient_column").when(
        size(pairs) == 0, "no_usable_pair"
    )


def parse_site_records(
    files: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Parse lab files from external sites into records."""
    patient_index = header_index(col("header"), PATIENT_HEADING)
    pairs = find_header_pairs(col("header"), analytes)
    header_error = get_header_error(col("header"), analytes)
    return site_files.explode_records(
        site_files.parse_header(files), header_error, patient=patient_index, pairs=pairs
    )


def to_wide_site_rows(
    records: DataFrame, analytes: Sequence[Analyte], *keep_cols: str
) -> DataFrame:
    """Map valid records from :func:`parse_site_records` to the full extract schema, regardless of file layout."""
    columns = [get("cells", "patient").alias(PATIENT_HEADING)]
    for analyte in analytes:
        pair = get("pairs", header_index(col("pairs.analyte"), analyte.name))
        columns.append(get("cells", pair["time"]).alias(analyte.time_heading))
        columns.append(get("cells", pair["result"]).alias(analyte.result_headings[0]))
    return site_files.get_valid_records(records).select(*keep_cols, *columns)


def extract_site_results(
    records: DataFrame, patients: DataFrame, spellings: Sequence[str] = ()
) -> DataFrame:
    """Return known patients' distinct results from :func:`parse_site_records`, each with its first source file."""
    with_patient_number = select_without_inlining(
        site_files.get_valid_records(records),
        "*",
        patient_number=to_integer(get("cells", "patient")),
    )
    pairs = with_patient_number.select(
        "file_name", "patient_number", "cells", inline("pairs")
    )
    raw_pairs = pairs.withColumns(
        {"raw_time": get("cells", "time"), "raw_result": get("cells", "result")}
    )
    return match_distinct_results(readable(raw_pairs, spellings), patients, "file_name")


def stage_site_files(
    store: Snapshot,
    files: DataFrame,
    patients: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
    spellings: Sequence[str] = (),
) -> Snapshot:
    """Append site file results to ``site_labs`` as one batch, and invalid records to ``lab_quarantine``."""
    records = materialize(parse_site_records(files, analytes))
    results = extract_site_results(records, patients, spellings)
    return store.append(
        site_labs=results, lab_quarantine=site_files.get_quarantined_records(records)
    )


def load_site_files(
    warehouse: Snapshot,
    files: DataFrame,
    analytes: Sequence[Analyte] = ANALYTES,
    skip_stored: bool = False,
    spellings: Sequence[str] = (),
) -> Snapshot:
    """Stage site files and append their results to ``labs``, ordered by file name."""
    staged = stage_site_files(
        warehouse, files, warehouse["patients"], analytes, spellings
    )
    results = staged.written_since(warehouse, "site_labs")
    return append_results(
        staged, results, ["file_name", "patient_id", *RESULT_COLUMNS], skip_stored
    )


def _get_max_lab_id(warehouse: Snapshot) -> int:
    """Return the maximum ``lab_id``. It is usually in the latest load, so Parquet statistics can skip older files."""
    labs = warehouse["labs"]
    if len(warehouse.paths("labs")) > 1 and (
        last_load_max_id := get_max_id(warehouse.newest_parts("labs", 1), "lab_id")
    ):
        labs = labs.filter(col("lab_id") >= last_load_max_id)
    return get_max_id(labs, "lab_id")
