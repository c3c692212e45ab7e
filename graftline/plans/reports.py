"""Standard warehouse reports. Each takes a mapping of tables by name and returns sorted rows unless noted."""

import logging
from collections.abc import Callable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from graftline.analytes import PANEL
from graftline.analytics.common import get_latest_results
from graftline.operators.frames import (
    run_concurrently,
    create_local_dataframe,
    union_all,
)
from graftline.operators.joins import lookup_join
from graftline.plans.layout import EVENT_DATE_COLUMNS
from graftline.schema import PRIMARY_KEYS, TABLES, Tables

PREVIEW_ROWS = 5
LOOKUP_DATE_RANGE = date(2009, 1, 1), date(2026, 1, 31)

_log = logging.getLogger(__name__)


def patient_latest_panel(
    tables: Tables, patient_id: int = 1, panel: Sequence[str] = PANEL
) -> DataFrame:
    """Return one patient's latest result for each analyte in a panel."""
    results = tables["labs"].filter(
        (col("patient_id") == patient_id) & col("analyte").isin(*panel)
    )
    latest = get_latest_results(results).withColumnRenamed(
        "date_of_lab", "latest_lab_date"
    )
    return latest.select(
        "patient_id", "analyte", "latest_lab_date", "analyte_value"
    ).orderBy("analyte")


def latest_labs(tables: Tables) -> DataFrame:
    """Return the latest value per patient and analyte. The output grows with the patient count, so it is not sorted."""
    return get_latest_results(tables["labs"]).select(
        "patient_id",
        "analyte",
        col("analyte_value").alias("latest_value"),
        col("date_of_lab").alias("latest_date"),
    )


def latest_labs_first_page(tables: Tables, page_size: int = 15) -> DataFrame:
    """Return the first page of :func:`latest_labs`, ordered by patient and analyte."""
    labs = tables["labs"]
    # Each patient yields at least one row, so the scan can skip all but the first page_size patients.
    first_patients = (
        labs.select("patient_id").distinct().orderBy("patient_id").limit(page_size)
    )
    page_labs = labs.filter(
        col("patient_id") <= first_patients.agg(F.max("patient_id")).scalar()
    )
    return (
        latest_labs({"labs": page_labs})
        .orderBy("patient_id", "analyte")
        .limit(page_size)
    )


def lab_counts(tables: Tables) -> DataFrame:
    """Count results per analyte, in descending order of count."""
    return (
        tables["labs"]
        .groupBy("analyte")
        .agg(count("*").alias("n_rows"))
        .orderBy(desc("n_rows"), "analyte")
    )


def transplant_donor_details(tables: Tables) -> DataFrame:
    """Return linked transplants with the donor's blood type and sex, ordered by date."""
    donor_cols = ("donor_id", "donor_bloodtype", "donor_sex")
    linked = lookup_join(
        tables["transplants"], tables["donors"].select(*donor_cols), "donor_id"
    )
    report = linked.select("transplant_id", "patient_id", "date_of_trans", *donor_cols)
    return report.orderBy("date_of_trans", "transplant_id")


def donor_recipient_links(tables: Tables) -> DataFrame:
    """Return linked transplants ordered by recipient. ``donor_id`` holds the donor's ``source_patient_id``."""
    donor_source_ids = lookup_join(
        tables["donors"], tables["patients"], "patient_id"
    ).select("donor_id", "source_patient_id")
    links = lookup_join(tables["transplants"], donor_source_ids, "donor_id").select(
        col("transplant_id").alias("tx_id"),
        col("patient_id").alias("recipient_id"),
        col("source_patient_id").alias("donor_id"),
        col("date_of_trans").alias("tx_date"),
        "organ",
        col("tx_graft_type").alias("graft_type"),
        col("tx_donor_type").alias("donor_type"),
    )
    return links.orderBy("recipient_id", "tx_id")


def transplant_volume(tables: Tables) -> DataFrame:
    """Count transplants per donor type and graft type."""
    group_keys = (
        col("tx_donor_type").alias("donor_type"),
        col("tx_graft_type").alias("graft_type"),
    )
    counts = (
        tables["transplants"]
        .groupBy(*group_keys)
        .agg(count("*").alias("transplant_count"))
    )
    return counts.orderBy("donor_type", desc("transplant_count"), "graft_type")


def table_row_counts(tables: Tables) -> DataFrame:
    """Count the rows in each warehouse table. Unreadable tables are logged and get a null count."""
    spark = SparkSession.active()

    def count_rows(name: str) -> tuple[str, int | None]:
        try:
            return name, tables[name].count()
        except (PySparkException, Py4JJavaError, KeyError) as error:
            _log.warning("Table %s cannot be read: %s", name, error)
            return name, None

    return create_local_dataframe(
        spark,
        run_concurrently(spark, count_rows, TABLES),
        "table_name STRING, row_count BIGINT",
    )


def patient_events(
    tables: Tables,
    patient_id: int = 1,
    first_day: date = LOOKUP_DATE_RANGE[0],
    last_day: date = LOOKUP_DATE_RANGE[1],
) -> DataFrame:
    """Return one patient's labs and transplants in an inclusive date range. The scans skip most other rows."""

    def select_events(name: str, *detail_cols: str) -> DataFrame:
        event_date = col(EVENT_DATE_COLUMNS[name])
        rows = tables[name].filter(
            (col("patient_id") == patient_id)
            & (event_date >= first_day)
            & (event_date <= last_day)
        )
        id_cols = lit(name).alias("table_name"), col(PRIMARY_KEYS[name]).alias("row_id")
        return rows.select(
            *id_cols, "patient_id", event_date.alias("event_date"), *detail_cols
        )

    events = union_all(
        [
            select_events("labs", "analyte", "analyte_value"),
            select_events("transplants", "donor_id"),
        ],
        fill=True,
    )
    return events.orderBy("event_date", "table_name", "row_id")


REPORTS: dict[str, Callable[..., DataFrame]] = {
    report.__name__: report
    for report in (
        patient_latest_panel,
        patient_events,
        latest_labs,
        latest_labs_first_page,
        lab_counts,
        transplant_donor_details,
        donor_recipient_links,
        transplant_volume,
        table_row_counts,
    )
}


def run_report(
    name: str, tables: Tables, preview: bool = False, **parameters
) -> DataFrame:
    """Run a report by name. ``preview`` limits it to the first five rows, which Spark finds without a full sort."""
    report = REPORTS[name](tables, **parameters)
    return report.limit(PREVIEW_ROWS) if preview else report


def register_views(tables: Tables, names: Sequence[str] = TABLES) -> None:
    """Register tables as temporary views for ``spark.sql``. Tables that cannot be opened are logged and skipped."""
    for name in names:
        try:
            tables[name].createOrReplaceTempView(name)
        except (PySparkException, KeyError) as error:
            _log.warning("Table %s cannot be opened: %s", name, error)
