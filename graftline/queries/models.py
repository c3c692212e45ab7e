"""Models fitted on the stored warehouse."""

from pyspark.sql import DataFrame, SparkSession

from graftline.models import (
    forecast,
    hazards,
    imputation,
    matching,
    mortality,
    profiles,
)
from graftline.models.common import log_metrics
from graftline.sources.dataset import Dataset


def fit_survival_hazards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of age, a living donor and a multi-organ transplant on the hazard of death.

    Logs whether the fit converged.
    """
    data = Dataset(spark, data_dir)
    return hazards.fit_recipient_hazards(
        data["transplants"], data["recipient_demo"]
    ).summary(spark)


def predict_first_year_death(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Train and save the first-year mortality model, score every recipient, and record the test metrics."""
    data = Dataset(spark, data_dir)
    store = data.new_store(keep_in)
    cohort_df = mortality.build_cohort(
        data["transplants"], data["recipient_demo"], data["donors"], data["labs"]
    )
    model_path = f"{store.folder}/first_year_model/{store.version + 1}"
    mortality.train(cohort_df, model_path)
    scored_df = mortality.score(cohort_df, model_path)
    log_metrics(
        "First-year risk",
        store.replace(quality=mortality.quality(scored_df)).publish()["quality"],
    )
    return scored_df


def forecast_next_creatinine(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Predict each patient's last creatinine from their earlier results, and record the test error."""
    data = Dataset(spark, data_dir)
    forecasts_df = forecast.forecast_last_result(data["labs"])
    store = (
        data.new_store(keep_in)
        .replace(quality=forecast.quality(forecasts_df))
        .publish()
    )
    log_metrics("Creatinine forecast", store["quality"])
    return forecasts_df


def impute_lab_panel(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Estimate each daily follow-up lab panel, and write the panels with missing values imputed."""
    data = Dataset(spark, data_dir)
    estimates_df = imputation.estimate_panels(data["labs"], analytes=data.analytes)
    store = (
        data.new_store(keep_in)
        .replace(completed_panels=imputation.completed_panels(estimates_df))
        .publish()
    )
    return store["completed_panels"].select(*estimates_df.columns)


def cluster_lab_profiles(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Cluster patients into four profiles by their latest panel, and write each cluster's centroid and size."""
    data = Dataset(spark, data_dir)
    assignments_df = profiles.assign_profiles(data["labs"])
    store = (
        data.new_store(keep_in)
        .replace(lab_profiles=profiles.describe_profiles(assignments_df))
        .publish()
    )
    return profiles.add_centroid_distances(assignments_df, store["lab_profiles"])


def match_comparable_recipients(
    spark: SparkSession,
    data_dir: str,
    caliper: float = matching.CALIPER,
    keep_in: str = "",
) -> DataFrame:
    """Match living-donor to deceased-donor recipients by propensity score, and write the covariate balance."""
    data = Dataset(spark, data_dir)
    scored_df = matching.estimate_propensity_scores(
        data["transplants"], data["recipient_demo"], data["labs"]
    )
    store = data.new_store(keep_in).replace(
        matched_pairs=matching.match(scored_df, caliper)
    )
    return store.replace(
        covariate_balance=matching.compute_covariate_balance(
            scored_df, store["matched_pairs"]
        )
    ).publish()["matched_pairs"]
