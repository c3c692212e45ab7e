"""Graft and recipient survival analyses."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    lead,
    least,
    lit,
    product,
    row_number,
    when,
)

from graftline.analytics.common import FOLLOW_UP_END, get_first_transplants
from graftline.functions.dates import date_literal


def graft_outcomes(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    follow_up_end: date = FOLLOW_UP_END,
) -> DataFrame:
    """Compute the outcome and duration of each graft, identified by patient and transplant date.

    A graft is followed until retransplant, death or the end of follow-up, whichever comes first.
    """
    cutoff = date_literal(follow_up_end)
    tx_date = col("date_of_trans")
    grafts = (
        transplants.filter(tx_date <= cutoff)
        .groupBy("patient_id", tx_date)
        .agg(F.min("transplant_id").alias("transplant_id"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy(tx_date)
    ranked_grafts = grafts.join(recipient_demo, "patient_id", "left").withColumns(
        {
            "graft_no": row_number().over(patient_window),
            "next_graft": lead(tx_date).over(patient_window),
        }
    )
    death_date = when(col("date_of_death") >= tx_date, col("date_of_death"))
    end_date = least("next_graft", death_date, cutoff)
    outcome = (
        when(col("next_graft") == end_date, "retransplant")
        .when(death_date == end_date, "death")
        .otherwise("ongoing")
    )
    return ranked_grafts.select(
        "transplant_id",
        "patient_id",
        tx_date,
        "graft_no",
        end_date.alias("end_date"),
        outcome.alias("outcome"),
        datediff(end_date, tx_date).alias("graft_days"),
    )


def compute_survival_times(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    follow_up_end: date = FOLLOW_UP_END,
) -> DataFrame:
    """Return each recipient's first transplant and demographics, with follow-up ``days`` and a ``died`` event flag.

    Recipients with no demographics, or with a death date before the transplant, are excluded.
    """
    cutoff = date_literal(follow_up_end)
    tx_date = col("date_of_trans")
    death_date = col("date_of_death")
    recipients = get_first_transplants(transplants.filter(tx_date <= cutoff)).join(
        recipient_demo, "patient_id"
    )
    return recipients.filter(death_date.isNull() | (death_date >= tx_date)).withColumns(
        {
            "days": datediff(least(death_date, cutoff), tx_date),
            "died": coalesce(death_date <= cutoff, lit(False)),
        }
    )


def survival_curves(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    follow_up_end: date = FOLLOW_UP_END,
) -> DataFrame:
    """Compute Kaplan-Meier survival after the first transplant, by donor type.

    Counts are pre-aggregated, so each window partition has at most one row per day.
    """
    survival_times = compute_survival_times(transplants, recipient_demo, follow_up_end)
    daily_counts = survival_times.groupBy(
        col("tx_donor_type").alias("donor_type"), "days"
    ).agg(
        count_if("died").alias("n_deaths"), count_if(~col("died")).alias("n_censored")
    )
    donor_type_window = Window.partitionBy("donor_type")
    at_risk = F.sum(col("n_deaths") + col("n_censored")).over(
        donor_type_window.orderBy(desc("days"))
    )
    survival = product(1 - col("n_deaths") / col("n_at_risk")).over(
        donor_type_window.orderBy("days")
    )
    return daily_counts.withColumn("n_at_risk", at_risk).select(
        "donor_type",
        "days",
        "n_at_risk",
        "n_deaths",
        "n_censored",
        survival.alias("survival"),
    )
