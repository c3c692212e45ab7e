"""Load jobs for raw files. Archived source deliveries are first restored to their original file formats."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftline.audits.stored import count_date_values
from graftline.plans import donors, labs, registry, reports, warehouse
from graftline.plans.deliveries import Delivery
from graftline.sources.dataset import Dataset
from graftline.sources.documents import read_pdf_folder
from graftline.sources.scratch import create_scratch_path
from graftline.sources.site_files import read_site_files
from graftline.sources.store import Snapshot

ALL_SOURCES = ("registry_export", "lab_extract", "donor_charts")
LAB_COLUMNS = (
    "lab_id",
    "patient_id",
    "timestamp_of_lab",
    "date_of_lab",
    "analyte",
    "analyte_value",
)


def restore_source_files(data: Dataset, *source_names: str) -> Delivery:
    """Restore the named sources of a dataset as raw files and return a ``Delivery`` with their paths."""
    folder = data.restore(*source_names)
    options = {"analytes": data.analytes} if "lab_extract" in source_names else {}
    return Delivery(**{name: f"{folder}/{name}" for name in source_names}, **options)


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all five tables from the three sources and return their row counts after each stage."""
    sources = restore_source_files(Dataset(spark, data_dir), *ALL_SOURCES)
    return warehouse.count_rows_by_stage(
        warehouse.build(spark, sources.stages(), create_scratch_path(spark))
    )


def load_with_date_forms(
    spark: SparkSession,
    data_dir: str,
    spellings: Sequence[str] = ("yyyy/M/d", "d.M.yyyy", "d/M/yyyy"),
) -> DataFrame:
    """Build the warehouse with the additional date formats in ``spellings``, and count rows per stored date."""
    return count_date_values(
        _build_snapshot(Dataset(spark, data_dir), date_spellings=spellings)
    )


def lookup_after_load(
    spark: SparkSession,
    data_dir: str,
    patient_id: int = 1,
    first_day: date = reports.LOOKUP_DATE_RANGE[0],
    last_day: date = reports.LOOKUP_DATE_RANGE[1],
    keep_in: str = "",
) -> DataFrame:
    """Build the warehouse, then query its files for one patient's lab results and transplants in a date range."""
    return reports.patient_events(
        _build_snapshot(Dataset(spark, data_dir), keep_in),
        patient_id,
        first_day,
        last_day,
    )


def compare_rebuilt_warehouse(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Build a separate warehouse and diff it against the stored one per person, to preview a full refresh."""
    data = Dataset(spark, data_dir)
    return warehouse.diff_by_person(data, _build_snapshot(data, keep_in))


def update_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the three sources into the stored warehouse, preserving its keys, and return the changes per table."""
    data = Dataset(spark, data_dir)
    stages = restore_source_files(data, *ALL_SOURCES).stages()
    return warehouse.diff_snapshots(
        *warehouse.update(spark, stages, data.working_copy().folder)
    )


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the registry export into an empty warehouse and return each patient with demographics and transplants."""
    sources = restore_source_files(Dataset(spark, data_dir), "registry_export")
    return registry.build_roster(
        warehouse.build(spark, sources.stages(), create_scratch_path(spark))["registry"]
    )


def load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the lab extract's valid results for known patients to ``labs`` and return the inserted rows."""
    data = Dataset(spark, data_dir)
    before, after = warehouse.update(
        spark,
        restore_source_files(data, "lab_extract").stages(),
        data.working_copy().folder,
    )
    return after.written_since(before, "labs").select(*LAB_COLUMNS)


def load_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the donor chart folder into the stored warehouse and return the load outcome of each chart."""
    data = Dataset(spark, data_dir)
    _, after = warehouse.update(
        spark,
        restore_source_files(data, "donor_charts").stages(),
        data.working_copy().folder,
    )
    return donors.get_chart_outcomes(after)


def extract_chart_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of each PDF in the chart folder, or the error if it is unreadable."""
    return read_pdf_folder(
        spark,
        restore_source_files(Dataset(spark, data_dir), "donor_charts").donor_charts,
    )


def read_registry_files(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Stage the per-site registry files as one typed table, parsing each file with its own header."""
    data = Dataset(spark, data_dir)
    files_df = read_site_files(
        spark, f"{data.restore('registry_files')}/registry_files"
    )
    return registry.stage_site_files(data.new_store(keep_in), files_df).publish()[
        "registry_staging"
    ]


def recipient_history(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Write every version of each recipient's demographics in the site files with its validity period (SCD Type 2)."""
    data = Dataset(spark, data_dir)
    files_df = read_site_files(
        spark, f"{data.restore('registry_files')}/registry_files"
    )
    history_df = registry.build_demographic_history(
        files_df.join(data["registry_files"].drop("csv_text"), "file_name")
    )
    return (
        data.new_store(keep_in)
        .replace(recipient_history=history_df)
        .publish()["recipient_history"]
    )


def load_lab_files(spark: SparkSession, data_dir: str, keep_in: str = "") -> DataFrame:
    """Load the per-site lab files, whose schemas differ, into one table of cleaned results."""
    data = Dataset(spark, data_dir)
    files_df = read_site_files(spark, f"{data.restore('lab_files')}/lab_files")
    return labs.stage_site_files(
        data.new_store(keep_in), files_df, data["patients"], data.analytes
    ).publish()["site_labs"]


def latest_labs_from_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exported recipient's latest value per analyte, without building a warehouse first."""
    data = Dataset(spark, data_dir)
    return labs.get_latest_from_sources(
        data["registry_export"], data.spread("lab_extract"), data.analytes
    )


def unpivot_lab_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the full lab extract to long format, with both raw and parsed timestamps and results."""
    data = Dataset(spark, data_dir)
    return labs.to_long_format(data.spread("lab_extract"), data.analytes)


def parse_donor_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct chart text into a donor record."""
    return donors.parse_distinct_charts(Dataset(spark, data_dir).spread("chart_texts"))


def _build_snapshot(
    data: Dataset, folder: str = "", date_spellings: Sequence[str] = ()
) -> Snapshot:
    sources = replace(
        restore_source_files(data, *ALL_SOURCES), date_spellings=date_spellings
    )
    return warehouse.build(
        data.spark, sources.stages(), folder or create_scratch_path(data.spark)
    )["donors"]
