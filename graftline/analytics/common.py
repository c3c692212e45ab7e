"""Filters and aggregations shared by most analyses.

Where possible, results are first aggregated to one row per day. That aggregation is distributed across all tasks and
limits skew: a patient's rows in a window partition are then bounded by the number of days, not the number of results.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, when

from graftline.functions.cells import is_finite
from graftline.operators.dedup import first_per_key

# The last date covered by the warehouse. Analyses accept a parameter to override it.
FOLLOW_UP_END = date(2025, 12, 31)

SERIES_KEYS = ("patient_id", "analyte")
PATIENT_DAY_KEYS = ("patient_id", "date_of_lab")

# Sorts results by date (nulls first), then by load order, since many have no time of day. Encoding both as one exact
# decimal allows hash aggregation; a struct would force a sort-based aggregation over the whole labs table.
_RECENCY_SORT_EXPR = "CAST(coalesce(unix_date(date_of_lab), -3000000000) AS DECIMAL(10)) * 100000000000000000000 + lab_id"


def measured(
    labs: DataFrame, analytes: Sequence[str] | None = None, positive: bool = False
) -> DataFrame:
    """Filter to results with a date and a finite value, optionally restricted to ``analytes`` or positive values."""
    results = labs.filter(
        col("date_of_lab").isNotNull() & is_finite(col("analyte_value"))
    )
    if analytes is not None:
        results = results.filter(col("analyte").isin(*analytes))
    if positive:
        results = results.filter(col("analyte_value") > 0)
    return results.select(
        "lab_id", "patient_id", "analyte", "date_of_lab", "analyte_value"
    )


def get_latest_results(labs: DataFrame) -> DataFrame:
    """Return the date and value of the latest row per patient and analyte, even if they are null."""
    return labs.groupBy(*SERIES_KEYS).agg(
        F.max("date_of_lab").alias("date_of_lab"),
        max_by("analyte_value", expr(_RECENCY_SORT_EXPR)).alias("analyte_value"),
    )


def get_daily_values(results: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one row per patient, analyte and day, keeping the most recently loaded value."""
    latest_value = max_by("analyte_value", "lab_id").alias("analyte_value")
    return results.groupBy(*SERIES_KEYS, "date_of_lab").agg(latest_value, *extra_aggs)


def build_daily_panels(
    results: DataFrame, analytes: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per patient and day, with a column for each analyte's most recently loaded value."""
    lab_ids = {name: when(col("analyte") == name, col("lab_id")) for name in analytes}
    latest_values = (
        max_by("analyte_value", lab_id).alias(name) for name, lab_id in lab_ids.items()
    )
    return results.groupBy(*PATIENT_DAY_KEYS).agg(*latest_values, *extra_aggs)


def analyte_result_date(analyte: str) -> Column:
    """Return the date of a :func:`build_daily_panels` row if it has a value for ``analyte``, otherwise null."""
    return when(col(analyte).isNotNull(), col("date_of_lab"))


def latest_value_aggs(analytes: Sequence[str]) -> list[Column]:
    """Build aggregates that select each analyte's latest non-null value from :func:`build_daily_panels` output."""
    return [max_by(name, analyte_result_date(name)).alias(name) for name in analytes]


def get_first_transplant_dates(transplants: DataFrame) -> DataFrame:
    """Return each recipient's earliest transplant date as ``first_transplant``."""
    return transplants.groupBy("patient_id").agg(
        F.min("date_of_trans").alias("first_transplant")
    )


def get_first_transplants(transplants: DataFrame) -> DataFrame:
    """Return each recipient's first transplant row, ordered by date and then id."""
    return first_per_key(
        transplants, ["patient_id"], ["date_of_trans", "transplant_id"]
    )
