"""Perioperative lab analyses: the pre-transplant baseline and the postoperative course.

Results are joined to each patient's distinct operation dates, and transplant rows are joined last. Duplicate rows
for the same operation therefore do not fan out the join with lab results.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lit,
    max_by,
    row_number,
    when,
)

from graftline.analytes import PANEL
from graftline.analytics.common import (
    build_daily_panels,
    get_daily_values,
    latest_value_aggs,
    measured,
)
from graftline.functions.dates import age_in_years
from graftline.operators.dedup import last_per_key
from graftline.operators.joins import (
    join_as_of,
    join_within_days,
    lookup_join,
    prefilter_near_anchors,
)
from graftline.operators.order_statistics import compute_medians
from graftline.sources.scratch import materialize

BASELINE_DAYS = 90
FEATURE_ANALYTES = (*PANEL, "inr")
# Start of each follow-up period in days after transplant: first week, month, quarter, year, five years, and beyond.
PERIOD_START_DAYS = (0, 8, 31, 91, 366, 1826)

_OPERATION_DAY_KEYS = ("patient_id", "date_of_trans")
_PATIENT_DAY_COLUMNS = ("patient_id", "date_of_lab", "date_of_trans")


def get_baseline_results(
    transplants: DataFrame, labs: DataFrame, max_days: int = BASELINE_DAYS
) -> DataFrame:
    """Return the latest result per transplant and analyte in the ``max_days`` before the operation date."""
    operations = transplants.select(*_OPERATION_DAY_KEYS).distinct()
    lookback = (-max_days, -1)
    daily_values = get_daily_values(
        prefilter_near_anchors(
            measured(labs), operations, *_PATIENT_DAY_COLUMNS, lookback
        ),
        count("*").alias("n"),
    )
    latest = (
        join_within_days(daily_values, operations, *_PATIENT_DAY_COLUMNS, lookback)
        .groupBy(*_OPERATION_DAY_KEYS, "analyte")
        .agg(
            F.max("date_of_lab").alias("date_of_lab"),
            max_by("analyte_value", "date_of_lab").alias("analyte_value"),
            F.sum("n").alias("n_results"),
        )
    )
    days_before = datediff("date_of_trans", "date_of_lab").alias("days_before")
    return lookup_join(transplants, latest, _OPERATION_DAY_KEYS).select(
        "transplant_id",
        "analyte",
        "patient_id",
        "date_of_lab",
        "analyte_value",
        days_before,
        "n_results",
    )


def features(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    donors: DataFrame,
    labs: DataFrame,
    analytes: Sequence[str] = FEATURE_ANALYTES,
    max_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Build point-in-time features per transplant: type, recipient and donor age, prior transplants, baseline labs."""
    patient_window = Window.partitionBy("patient_id").orderBy("date_of_trans")
    operations = transplants.select(*_OPERATION_DAY_KEYS).distinct()
    prior_counts = operations.withColumn(
        "n_prior_transplants", row_number().over(patient_window).cast("long") - 1
    )
    preop_features = prior_counts.join(
        build_baseline_panels(operations, labs, analytes, max_days),
        list(_OPERATION_DAY_KEYS),
        "left",
    )

    joined = lookup_join(transplants, preop_features, _OPERATION_DAY_KEYS)
    joined = lookup_join(
        joined,
        recipient_demo.select("patient_id", col("date_of_birth").alias("born")),
        "patient_id",
        "left",
    )
    joined = lookup_join(
        joined,
        donors.select("donor_id", col("date_of_birth").alias("donor_born")),
        "donor_id",
        "left",
    )
    return joined.select(
        "transplant_id",
        "patient_id",
        col("tx_donor_type").alias("donor_type"),
        col("tx_graft_type").alias("graft_type"),
        "tx_multiorgan",
        age_in_years(col("born"), col("date_of_trans")).alias("recipient_age"),
        age_in_years(col("donor_born"), col("date_of_trans")).alias("donor_age"),
        "n_prior_transplants",
        coalesce("n_lab_days", lit(0)).alias("n_lab_days"),
        *analytes,
    )


def build_baseline_panels(
    operations: DataFrame,
    labs: DataFrame,
    analytes: Sequence[str] = FEATURE_ANALYTES,
    max_days: int = BASELINE_DAYS,
) -> DataFrame:
    """Return ``n_lab_days`` and each analyte's latest value in the ``max_days`` before each operation.

    ``operations`` must be unique by patient and date. Operations with no results in that range are omitted.
    """
    operations = operations.select(*_OPERATION_DAY_KEYS)
    lookback = (-max_days, -1)
    daily_panels = build_daily_panels(
        prefilter_near_anchors(
            measured(labs), operations, *_PATIENT_DAY_COLUMNS, lookback
        ),
        analytes,
    )
    eligible = join_within_days(
        daily_panels, operations, *_PATIENT_DAY_COLUMNS, lookback
    )
    return eligible.groupBy(*_OPERATION_DAY_KEYS).agg(
        count("*").alias("n_lab_days"), *latest_value_aggs(analytes)
    )


def summarize_postoperative_course(
    transplants: DataFrame,
    labs: DataFrame,
    period_starts: Sequence[int] = PERIOD_START_DAYS,
) -> DataFrame:
    """Compute each analyte's exact min, median and max by donor type and period since the most recent transplant."""
    operations = transplants.select(
        *_OPERATION_DAY_KEYS, "transplant_id", col("tx_donor_type").alias("donor_type")
    )
    deduped_operations = last_per_key(
        operations, _OPERATION_DAY_KEYS, ["transplant_id"]
    )
    joined = join_as_of(measured(labs), deduped_operations, *_PATIENT_DAY_COLUMNS)
    elapsed_days = datediff("date_of_lab", "date_of_trans")
    from_day = coalesce(
        *(
            when(elapsed_days >= start, start)
            for start in sorted(period_starts, reverse=True)
        )
    )
    results = joined.withColumns(
        {"from_day": from_day, "value": col("analyte_value")}
    ).dropna(subset="from_day")

    # Use grouping sets to count per value and per patient in a single pass.
    group_cols = ["donor_type", "analyte", "from_day"]
    grouped = results.groupingSets(
        [[*group_cols, "value"], [*group_cols, "patient_id"]],
        *group_cols,
        "value",
        "patient_id",
    )
    counts = materialize(grouped.agg(count("*").alias("n_rows")))
    medians = compute_medians(
        counts.filter(col("value").isNotNull()).drop("patient_id"),
        group_cols,
        "median_value",
    )
    return (
        counts.unionByName(medians, allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(
            F.sum(when(col("value").isNotNull(), col("n_rows"))).alias("n_results"),
            count("patient_id").alias("n_patients"),
            F.min("value").alias("min_value"),
            F.max("median_value").alias("median_value"),
            F.max("value").alias("max_value"),
        )
    )
