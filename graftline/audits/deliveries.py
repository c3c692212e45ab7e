"""Data profiling and dry-run load audits for raw deliveries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    length,
    lit,
    max_by,
    min_by,
    regexp_count,
    size,
    stack,
    struct,
    when,
)

from graftline.analytes import ANALYTES, PATIENT_HEADING, Analyte
from graftline.functions.cells import NUMBER_PATTERN, missing_to_null, strip, to_number
from graftline.functions.csv_text import header_index
from graftline.operators.frames import (
    column,
    create_local_dataframe,
    select_without_inlining,
    union_all,
)
from graftline.operators.identity import parse_patient_numbers
from graftline.operators.joins import lookup_join
from graftline.operators.reshape import unpivot_pairs, resolve_wide_layout
from graftline.plans import labs, registry
from graftline.schema import DEMOGRAPHICS
from graftline.sources import site_files

# Columns added at ingestion time.
_INGESTION_METADATA_COLUMNS = ("row_no", "received_at")


def profile_columns(deliveries: Mapping[str, DataFrame]) -> DataFrame:
    """Profile each delivery's text columns: missing count, plus distinct count, max length and mode of other values.

    All columns are unpivoted and counted in a single scan, instead of running one distinct count per column.
    """
    columns_by_table = {
        name: [c for c in df.columns if c not in _INGESTION_METADATA_COLUMNS]
        for name, df in deliveries.items()
    }
    keys = ["table_name", "column_name"]
    cells = union_all(
        deliveries[name]
        .unpivot([], list(map(column, column_names)), "column_name", "text")
        .withColumn("table_name", lit(name))
        for name, column_names in columns_by_table.items()
    )
    value_counts = cells.groupBy(*keys, missing_to_null(col("text")).alias("text")).agg(
        count("*").alias("n")
    )
    # Zero-count placeholder rows keep the columns of an empty delivery in the report.
    placeholder_rows = [
        (name, column_name, None, 0)
        for name, column_names in columns_by_table.items()
        for column_name in column_names
    ]
    is_missing = col("text").isNull()
    return (
        value_counts.union(
            create_local_dataframe(
                value_counts.sparkSession, placeholder_rows, value_counts.schema
            )
        )
        .groupBy(*keys)
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum(when(is_missing, col("n"))).alias("n_missing"),
            count("text").alias("n_distinct"),
            F.max(length("text")).alias("max_length"),
            _most_frequent_text().alias("commonest"),
            F.max(when(is_missing, 0).otherwise(col("n"))).alias("n_commonest"),
        )
    )


def profile_result_formats(
    extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Profile each analyte's raw results by format. Only ``plain`` results parse to a number without losing detail."""
    cleaned_result = strip(missing_to_null(col("raw_result")))
    cells = unpivot_pairs(extract, analytes).select(
        "analyte", cleaned_result.alias("text")
    )
    text = col("text")
    result_format = (
        when(to_number(text).isNotNull(), "plain")
        .when(~text.rlike(r"\d"), "no_number")
        .when(text.rlike(r"\A[<>]"), "comparator")
        .when(regexp_count(text, lit(NUMBER_PATTERN)) > 1, "several_numbers")
        .otherwise("annotated")
    )
    value_counts = (
        cells.filter(text.isNotNull())
        .groupBy("analyte", "text")
        .agg(count("*").alias("n"))
    )
    return value_counts.groupBy("analyte", result_format.alias("form")).agg(
        F.sum("n").alias("n_cells"),
        count("*").alias("n_distinct"),
        _most_frequent_text().alias("commonest"),
    )


def lab_file_layouts(
    files: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Report the analytes found in each site file's header and the columns that a load would ignore."""
    header = col("header")
    patient_index = col("patient")
    with_header = site_files.parse_header(files.select("file_name", "csv_text"))
    layouts = select_without_inlining(
        with_header,
        "file_name",
        header,
        patient=header_index(header, PATIENT_HEADING),
        pairs=labs.find_header_pairs(header, analytes),
    )
    used_indices = array_compact(
        concat(array(patient_index), col("pairs.time"), col("pairs.result"))
    )
    return layouts.select(
        "file_name",
        size(header).alias("n_columns"),
        patient_index.isNotNull().alias("has_patient_column"),
        col("pairs.analyte").alias("analytes"),
        F.filter(header, lambda _, index: ~array_contains(used_indices, index)).alias(
            "ignored_columns"
        ),
        (patient_index.isNotNull() & (size("pairs") > 0)).alias("loadable"),
    )


def registry_rejects(export: DataFrame) -> DataFrame:
    """Return the export rows that an initial load would reject, adding ``record_number`` and ``reason``."""
    parsed = registry.parse_export(export)
    recipients = registry.deduplicate_recipients(parsed)
    first_rows = recipients.select(
        "source_patient_id", col("row_no").alias("first_row_no")
    )
    patient_records = registry.filter_patient_rows(parsed).select(
        "record_id", lit(False).alias("is_held")
    )
    retained_records = recipients.select("redcap_record_id", lit(True))
    records = (
        patient_records.union(retained_records)
        .groupBy("record_id")
        .agg(bool_or("is_held").alias("is_held"))
    )

    patient_reason = when(col("source_patient_id").isNull(), "no_source_id").when(
        col("row_no") > col("first_row_no"), "later_patient_row"
    )
    transplant_reason = (
        when(col("date_of_trans").isNull(), "no_date")
        .when(col("is_held").isNull(), "no_parent")
        .when(~col("is_held"), "superseded_record")
    )
    reason = (
        when(col("instrument") == registry.PATIENT_INSTRUMENT, patient_reason)
        .when(col("instrument") == registry.TRANSPLANT_INSTRUMENT, transplant_reason)
        .otherwise("other_instrument")
    )
    joined = lookup_join(
        lookup_join(parsed, first_rows, "source_patient_id", "left"),
        records,
        "record_id",
        "left",
    )
    with_reason = joined.select(
        "row_no", col("record_id").alias("record_number"), reason.alias("reason")
    )
    return export.join(with_reason.filter(col("reason").isNotNull()), "row_no")


def registry_changes(
    export: DataFrame, patients: DataFrame, recipient_demo: DataFrame
) -> DataFrame:
    """Return a field-level diff of the stored demographics that loading an export would fill, update or set to null."""

    def to_string_struct(name: str) -> Column:
        return struct(
            *(col(field).cast("string").alias(field) for field in DEMOGRAPHICS)
        ).alias(name)

    exported = registry.deduplicate_recipients(registry.parse_export(export)).select(
        "source_patient_id", to_string_struct("new")
    )
    stored = recipient_demo.select("patient_id", to_string_struct("old"))
    joined = exported.join(patients, "source_patient_id").join(stored, "patient_id")
    stack_args = [
        expr
        for field in DEMOGRAPHICS
        for expr in (lit(field), col("old")[field], col("new")[field])
    ]
    stacked = stack(lit(len(DEMOGRAPHICS)), *stack_args).alias(
        "field", "old_value", "new_value"
    )
    unpivoted = joined.select("patient_id", stacked)
    old, new = col("old_value"), col("new_value")
    change_type = (
        when(old.isNull(), "filled").when(new.isNull(), "wiped").otherwise("changed")
    )
    return unpivoted.filter(~old.eqNullSafe(new)).withColumn("change", change_type)


def reconcile_lab_load(
    extract: DataFrame, patients: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Count each analyte's time/result pairs by load outcome. The first six counts sum to the extract's row count.

    ``n_loaded`` exceeds ``n_kept`` when several patients share a patient number.
    """
    pairs = labs.clean_pairs(unpivot_pairs(extract, analytes))
    reject_reason = (
        when(
            coalesce(
                missing_to_null(col("raw_time")), missing_to_null(col("raw_result"))
            ).isNull(),
            "empty",
        )
        .when(col("timestamp_of_lab").isNull(), "bad_time")
        .when(col("analyte_value").isNull(), "bad_result")
    )
    pair_counts = pairs.groupBy(
        "patient_number", reject_reason.alias("flaw"), *labs.RESULT_COLUMNS
    ).agg(count("*").alias("n_pairs"))
    patient_counts = (
        parse_patient_numbers(patients)
        .groupBy("patient_number")
        .agg(count("*").alias("n_patients"))
    )
    reject_reason = col("flaw")
    n_pairs = col("n_pairs")
    status = (
        when(reject_reason == "empty", reject_reason)
        .when(col("n_patients").isNull(), "unmatched")
        .otherwise(coalesce(reject_reason, lit("kept")))
    )
    dropped_statuses = ("empty", "unmatched", "bad_time", "bad_result")
    counts = (
        lookup_join(pair_counts, patient_counts, "patient_number", "left")
        .groupBy("analyte")
        .agg(
            *(
                F.sum(when(status == name, n_pairs)).alias(f"n_{name}")
                for name in dropped_statuses
            ),
            F.sum(when(status == "kept", n_pairs - 1)).alias("n_repeated"),
            count_if(status == "kept").alias("n_kept"),
            F.sum(when(status == "kept", col("n_patients"))).alias("n_loaded"),
        )
    )
    analyte_rows = [
        (pair.analyte,) for pair in resolve_wide_layout(extract.columns, analytes).pairs
    ]
    return (
        create_local_dataframe(extract.sparkSession, analyte_rows, "analyte STRING")
        .join(counts, "analyte", "left")
        .fillna(0)
    )


def find_conflicting_results(
    extract: DataFrame, analytes: Sequence[Analyte] = ANALYTES
) -> DataFrame:
    """Find results with different values for the same patient, timestamp and analyte, usually due to a lab correction.

    A load removes only exact duplicates, so it stores all of these values. ``first_value`` and ``last_value`` come
    from the lowest and highest ``row_no``.
    """
    grouped = labs.extract_valid_results(extract, analytes, "row_no").groupBy(
        "patient_number", "timestamp_of_lab", "analyte"
    )
    aggregated = grouped.agg(
        min_by("analyte_value", "row_no").alias("first_value"),
        max_by("analyte_value", "row_no").alias("last_value"),
        F.max("row_no").alias("last_row_no"),
        count("*").alias("n_rows"),
        (F.min("analyte_value") < F.max("analyte_value")).alias("differs"),
    )
    return aggregated.filter("differs").drop("differs")


def _most_frequent_text() -> Column:
    """Build an aggregate that selects the non-null ``text`` with the highest count ``n``; ties go to the smallest."""
    return min_by("text", when(col("text").isNotNull(), struct(-col("n"), "text")))
