"""Clinical analytics queries over the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from graftline.analytics import (
    activity,
    follow_up,
    lab_panels,
    lab_series,
    lab_sketches,
    outcomes,
    perioperative,
)
from graftline.analytics.common import FOLLOW_UP_END
from graftline.sources.dataset import Dataset


def latest_lab_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the latest value of all nineteen analytes into one row per patient."""
    return lab_panels.latest_matrix(Dataset(spark, data_dir)["labs"])


def meld_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MELD score for each patient and day with bilirubin, creatinine and INR results."""
    return lab_panels.meld_scores(Dataset(spark, data_dir)["labs"])


def analyte_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between configured analytes measured in the same patient on the same day."""
    dataset = Dataset(spark, data_dir)
    return lab_panels.correlations(
        dataset["labs"], [analyte.name for analyte in dataset.analytes]
    )


def lab_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each lab result with the patient's previous result for the same analyte."""
    return lab_series.changes(Dataset(spark, data_dir)["labs"])


def rolling_lab_stats(
    spark: SparkSession, data_dir: str, window_days: int = 30
) -> DataFrame:
    """Compute rolling statistics for each lab series over a trailing window of calendar days."""
    return lab_series.compute_rolling_stats(
        Dataset(spark, data_dir)["labs"], window_days
    )


def lab_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each recipient's long-term trend per analyte after recovery from the first transplant."""
    dataset = Dataset(spark, data_dir)
    return lab_series.compute_trends(dataset["transplants"], dataset["labs"])


def monthly_lab_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the follow-up panel to a forward-filled monthly time series per patient."""
    return lab_series.build_monthly_grid(Dataset(spark, data_dir)["labs"])


def abnormal_lab_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes of consecutive results outside the normal range, and when each ended."""
    dataset = Dataset(spark, data_dir)
    return lab_series.find_abnormal_episodes(dataset["labs"], dataset["analyte_map"])


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles per analyte and year."""
    return lab_sketches.compute_yearly_quantiles(Dataset(spark, data_dir)["labs"])


def approx_patients_tested(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct patients per test by month, by year and overall."""
    dataset = Dataset(spark, data_dir)
    store = (
        dataset.new_store(keep_in)
        .replace(monthly_summaries=lab_sketches.monthly_summaries(dataset["labs"]))
        .publish()
    )
    return lab_sketches.count_patients_tested(store["monthly_summaries"])


def pre_transplant_labs(
    spark: SparkSession, data_dir: str, max_days: int = perioperative.BASELINE_DAYS
) -> DataFrame:
    """Return each transplant's baseline labs: the latest preoperative value of each analyte."""
    dataset = Dataset(spark, data_dir)
    return perioperative.get_baseline_results(
        dataset["transplants"], dataset["labs"], max_days
    )


def post_transplant_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize postoperative results by analyte, donor type and time since transplant."""
    dataset = Dataset(spark, data_dir)
    return perioperative.summarize_postoperative_course(
        dataset["transplants"], dataset["labs"]
    )


def transplant_features(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Write a feature table with one row per transplant, using only data known before the operation."""
    dataset = Dataset(spark, data_dir)
    features_df = perioperative.features(
        dataset["transplants"],
        dataset["recipient_demo"],
        dataset["donors"],
        dataset["labs"],
    )
    return (
        dataset.new_store(keep_in)
        .replace(transplant_features=features_df)
        .publish()["transplant_features"]
    )


def transplant_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transplant activity by year, donor type and graft type, with all subtotals (cube)."""
    dataset = Dataset(spark, data_dir)
    return activity.summarize_transplant_activity(
        dataset["transplants"], dataset["donors"]
    )


def donor_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize donor counts, sex and age by year and cause of death."""
    dataset = Dataset(spark, data_dir)
    return activity.donor_profile(dataset["donors"], dataset["transplants"])


def normalize_recipient_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize recipients' sex, blood group and Rh factor to the codes used for donors."""
    return activity.normalize_recipients(Dataset(spark, data_dir)["recipient_demo"])


def blood_group_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify ABO compatibility between each linked donor and the recipient."""
    dataset = Dataset(spark, data_dir)
    return activity.blood_group_matches(
        dataset["transplants"], dataset["donors"], dataset["recipient_demo"]
    )


def low_egfr_cohort(
    spark: SparkSession,
    data_dir: str,
    analyte: str = "egfr",
    limit: float = 60.0,
    min_days: int = 90,
) -> DataFrame:
    """Find living recipients with persistently low kidney function after transplant."""
    dataset = Dataset(spark, data_dir)
    tables = (dataset["transplants"], dataset["recipient_demo"], dataset["labs"])
    return follow_up.persistently_low(*tables, analyte, limit, min_days)


def overdue_follow_up(
    spark: SparkSession, data_dir: str, report_day: date = FOLLOW_UP_END
) -> DataFrame:
    """List the panel tests that living recipients have not had for over a year."""
    dataset = Dataset(spark, data_dir)
    return follow_up.overdue_tests(
        dataset["transplants"], dataset["recipient_demo"], dataset["labs"], report_day
    )


def patient_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a numbered event timeline per patient covering birth, transplants, lab days and death."""
    dataset = Dataset(spark, data_dir)
    return follow_up.timelines(
        dataset["recipient_demo"], dataset["transplants"], dataset["labs"]
    )


def graft_outcomes(
    spark: SparkSession, data_dir: str, follow_up_end: date = FOLLOW_UP_END
) -> DataFrame:
    """Return each graft's outcome and duration up to retransplant, death or the end of follow-up."""
    dataset = Dataset(spark, data_dir)
    return outcomes.graft_outcomes(
        dataset["transplants"], dataset["recipient_demo"], follow_up_end
    )


def survival_curves(
    spark: SparkSession, data_dir: str, follow_up_end: date = FOLLOW_UP_END
) -> DataFrame:
    """Compute Kaplan-Meier survival after the first transplant, by donor type."""
    dataset = Dataset(spark, data_dir)
    return outcomes.survival_curves(
        dataset["transplants"], dataset["recipient_demo"], follow_up_end
    )
