"""Standard reports on the stored warehouse."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from graftline.analytes import PANEL
from graftline.plans.reports import register_views, run_report
from graftline.sources.dataset import Dataset

PATIENT_COVERAGE = """
SELECT patient_type, count(*) AS n_patients, count(r.patient_id) AS with_demographics,
       count(t.patient_id) AS with_transplants, count(d.patient_id) AS with_chart, count(l.patient_id) AS with_labs
FROM patients p
LEFT JOIN recipient_demo r ON r.patient_id = p.patient_id
LEFT JOIN (SELECT DISTINCT patient_id FROM transplants) t ON t.patient_id = p.patient_id
LEFT JOIN (SELECT DISTINCT patient_id FROM donors) d ON d.patient_id = p.patient_id
LEFT JOIN (SELECT DISTINCT patient_id FROM labs) l ON l.patient_id = p.patient_id
GROUP BY patient_type
"""


def patient_latest_panel(
    spark: SparkSession,
    data_dir: str,
    patient_id: int = 1,
    panel: Sequence[str] = PANEL,
) -> DataFrame:
    """Return one patient's latest result for each analyte in a panel."""
    return run_report(
        "patient_latest_panel",
        Dataset(spark, data_dir),
        patient_id=patient_id,
        panel=panel,
    )


def transplant_donor_details(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Return linked transplants with their donor's blood group and sex, ordered by date."""
    return run_report("transplant_donor_details", Dataset(spark, data_dir), preview)


def lab_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored lab results per analyte."""
    return run_report("lab_counts", Dataset(spark, data_dir))


def latest_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest lab value for each patient and analyte."""
    return run_report("latest_labs", Dataset(spark, data_dir))


def latest_labs_first_page(
    spark: SparkSession, data_dir: str, page_size: int = 15
) -> DataFrame:
    """Return the first page of latest lab values, ordered by patient and analyte."""
    return run_report(
        "latest_labs_first_page", Dataset(spark, data_dir), page_size=page_size
    )


def donor_recipient_links(
    spark: SparkSession, data_dir: str, preview: bool = False
) -> DataFrame:
    """Return each linked transplant with its recipient and the donor ID from the chart."""
    return run_report("donor_recipient_links", Dataset(spark, data_dir), preview)


def transplant_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transplants by donor type and graft type."""
    return run_report("transplant_volume", Dataset(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables as SQL views and return the row count of each."""
    data = Dataset(spark, data_dir)
    register_views(data)
    return run_report("table_row_counts", data)


def transplant_donor_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five earliest linked transplants with their donor's details."""
    return transplant_donor_details(spark, data_dir, preview=True)


def first_donor_recipient_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five donor-recipient links, ordered by recipient."""
    return donor_recipient_links(spark, data_dir, preview=True)


def query_tables(
    spark: SparkSession, data_dir: str, sql: str = PATIENT_COVERAGE
) -> DataFrame:
    """Run a SQL query against the five tables.

    The default query counts, per patient type, the patients that have rows in each of the other tables.
    """
    register_views(Dataset(spark, data_dir))
    return spark.sql(sql)
