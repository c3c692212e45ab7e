"""Individual load steps exposed as standalone queries, for debugging a delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, length, sha2

from graftline.functions.cells import to_integer
from graftline.operators.constraints import violations
from graftline.operators.frames import select_without_inlining
from graftline.operators.identity import chart_ids, join_by_patient_number
from graftline.operators.joins import lookup_join
from graftline.operators.numbering import number_rows
from graftline.plans import donors, labs, registry
from graftline.queries.loads import restore_source_files
from graftline.schema import (
    DEMOGRAPHICS,
    NOT_NULL,
    REFERENCE,
    INTEGRITY_RULES,
    UNIQUE,
    IntegrityRule,
    conform_to_schema,
)
from graftline.sources.csv_export import read_export
from graftline.sources.dataset import Dataset
from graftline.sources.folders import read_folder


def scan_registry_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry export's CSV files as raw strings, with each record's row number."""
    return read_export(
        spark,
        restore_source_files(
            Dataset(spark, data_dir), "registry_export"
        ).registry_export,
    )


def scan_wide_labs_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lab extract's CSV files as raw strings, with each record's row number."""
    return read_export(
        spark, restore_source_files(Dataset(spark, data_dir), "lab_extract").lab_extract
    )


def scan_chart_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the chart files that a load would ingest, with their size and checksum."""
    files = read_folder(
        spark,
        restore_source_files(Dataset(spark, data_dir), "donor_charts").donor_charts,
        ".pdf",
    )
    size = length("content").cast("long")
    checksum = sha2("content", 256)
    return files.select("file_name", size.alias("n_bytes"), checksum.alias("sha256"))


def typed_registry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registry export with normalized column names, parsed integers and dates, and missing values as null."""
    return registry.parse_export(Dataset(spark, data_dir)["registry_export"])


def registry_patient_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that the load treats as patient records."""
    patient_rows = registry.filter_patient_rows(typed_registry_rows(spark, data_dir))
    return patient_rows.select(
        "row_no", "record_id", "source_patient_id", *DEMOGRAPHICS
    )


def registry_transplant_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export rows that the load treats as transplants, excluding those without a parseable date."""
    return registry.filter_transplant_rows(typed_registry_rows(spark, data_dir))


def exported_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the export to one row per recipient, keeping their first row's demographics and latest record."""
    return registry.deduplicate_recipients(typed_registry_rows(spark, data_dir))


def identified_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match exported recipients to stored patients by exact source ID, assigning new IDs to unmatched recipients."""
    return registry.identify(
        exported_recipients(spark, data_dir), Dataset(spark, data_dir)["patients"]
    )


def attached_transplants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join exported transplants to stored patients on the registry record ID."""
    return registry.join_to_patients(
        registry_transplant_rows(spark, data_dir), Dataset(spark, data_dir)["patients"]
    )


def matched_lab_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each lab extract row to every stored patient with a numerically equal ID."""
    dataset = Dataset(spark, data_dir)
    lab_rows = select_without_inlining(
        dataset["lab_extract"],
        "row_no",
        "pat_mrn_id",
        patient_number=to_integer(col("pat_mrn_id")),
    )
    return join_by_patient_number(lab_rows, dataset["patients"])


def distinct_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extract's deduplicated valid results for stored patients, with the first row number of each."""
    dataset = Dataset(spark, data_dir)
    valid_results = labs.extract_valid_results(
        dataset.spread("lab_extract"), dataset.analytes, "row_no"
    )
    return labs.match_distinct_results(valid_results, dataset["patients"], "row_no")


def charts_in_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts that have a donor ID, with ``place`` as the row number by donor ID and file name."""
    charts = donors.parse_distinct_charts(
        Dataset(spark, data_dir).spread("chart_texts")
    ).dropna(subset="donor_id")
    return number_rows(
        charts.select("source_file", "raw_donor_id", "donor_id"),
        ["donor_id", "source_file"],
        "place",
    )


def chart_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each linkable chart to the stored patients that match its recipient ID."""
    dataset = Dataset(spark, data_dir)
    charts = donors.filter_linkable_charts(
        donors.parse_distinct_charts(dataset.spread("chart_texts"))
    )
    matched_charts = lookup_join(
        charts, chart_ids(dataset["patients"]), "recipient_source_id"
    )
    return matched_charts.select(
        "source_file", "donor_id", *donors.LINK_KEYS, "patient_id"
    )


def staged_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the parsed charts to the ``donors`` schema, before any are filtered out or assigned a patient ID."""
    return conform_to_schema(
        donors.parse_distinct_charts(Dataset(spark, data_dir).spread("chart_texts")),
        "donors",
    )


def repeated_donor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the charts that would violate the ``donors`` primary key without deduplication by donor ID."""
    charts = donors.parse_distinct_charts(
        Dataset(spark, data_dir).spread("chart_texts")
    ).select("donor_id", "source_file")
    key_violations = violations(
        {"donors": charts}, [IntegrityRule(UNIQUE, "donors", "donor_id")]
    )
    return key_violations.select(from_json("row", charts.schema).alias("chart")).select(
        "chart.*"
    )


def undated_transplants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exported transplants, by ``row_no``, that would violate the not-null date rule if not dropped."""
    transplant_rows = typed_registry_rows(spark, data_dir).filter(
        col("instrument") == registry.TRANSPLANT_INSTRUMENT
    )
    staged = conform_to_schema(
        transplant_rows.withColumnRenamed("row_no", "transplant_id"), "transplants"
    )
    return violations(
        {"transplants": staged},
        [IntegrityRule(NOT_NULL, "transplants", "date_of_trans")],
    ).drop("row")


def dangling_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report foreign key violations: stored rows that reference a missing patient or donor."""
    return violations(
        Dataset(spark, data_dir),
        [rule for rule in INTEGRITY_RULES if rule.kind == REFERENCE],
    ).drop("row")


def renumbered_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored ``lab_id`` to a gap-free sequential ID ordered by patient and date."""
    order_cols = ["patient_id", "date_of_lab", "lab_id"]
    return number_rows(
        Dataset(spark, data_dir)["labs"].select(*order_cols), order_cols, "new_lab_id"
    )
