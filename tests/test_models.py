"""Tests for model accuracy on held-out patients, data leakage and degenerate inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from graftline.analytes import PANEL, Analyte
from graftline.models import (
    forecast,
    hazards,
    imputation,
    matching,
    mortality,
    profiles,
)
from graftline.queries import models
from graftline.queries.common_sql import VALID_LABS_CTE
from graftline.sources.dataset import Dataset
from tests.compare import assert_same_table, run_sql, collect_sorted_tuples

SPLIT_SQL = "CASE WHEN patient_id % 5 = 0 THEN 'test' ELSE 'train' END AS split"
FIRST_TRANSPLANTS_CTE = """firsts AS (
    FROM (
        FROM transplants QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY date_of_trans, transplant_id) = 1
    )
    JOIN recipient_demo USING (patient_id) WHERE coalesce(date_of_death >= date_of_trans, true)
)"""
DAILY_LABS_CTE = f"""{VALID_LABS_CTE}, daily AS (
    SELECT patient_id, analyte, date_of_lab, arg_max(analyte_value, lab_id) AS value
    FROM measured WHERE analyte_value > 0 GROUP BY ALL
)"""


@pytest.fixture
def largest_dir(data_root):
    return str(data_root / "sf0.1")


def assert_matches_sql(result, sql, folder):
    """Assert that the result matches the SQL query's output, comparing only the columns the query returns."""
    expected = run_sql(sql, folder)
    assert_same_table(result.select(expected.column_names), expected)


def with_scaled_values(labs, condition):
    return labs.withColumn(
        "analyte_value", col("analyte_value") * when(expr(condition), 1.2).otherwise(1)
    )


def test_cox_fit_maximizes_the_partial_likelihood(spark, data_dir):
    sql = f"""
        WITH {FIRST_TRANSPLANTS_CTE}
        SELECT least(date_of_death, DATE '2025-12-31') - date_of_trans, coalesce(date_of_death <= '2025-12-31', false),
               (date_of_trans - date_of_birth) / 3652.5, tx_donor_type IS NOT DISTINCT FROM 'Living Donor',
               tx_multiorgan IS NOT DISTINCT FROM 1
        FROM firsts WHERE date_of_trans BETWEEN date_of_birth AND '2025-12-31'
    """
    cohort = run_sql(sql, data_dir).to_pandas().to_numpy(float)
    days = cohort[:, 0]
    death_indices = np.flatnonzero(cohort[:, 1])
    x = cohort[:, 2:]
    fit = models.fit_survival_hazards(spark, data_dir).toPandas()
    assert (set(fit.n_patients), set(fit.n_deaths)) == (
        {len(days)},
        {len(death_indices)},
    )

    risk_sets = [
        np.exp(x @ fit.coefficient.to_numpy()) * (days >= days[i])
        for i in death_indices
    ]
    gradient = x[death_indices].sum(axis=0) - sum(
        np.average(x, axis=0, weights=weights) for weights in risk_sets
    )
    information = sum(np.cov(x.T, aweights=weights, ddof=0) for weights in risk_sets)
    assert np.allclose(gradient, 0, atol=1e-8)
    assert np.allclose(
        fit.std_error, np.sqrt(np.linalg.inv(information).diagonal()), rtol=1e-7
    )
    assert np.allclose(fit.hazard_ratio, np.exp(fit.coefficient))


def test_cox_fit_drops_constant_covariates_and_reports_non_convergence(frame):
    rows = [
        (day, day != 3, 1.0, float(day % 2), float(day < 3), float(day % 2) * 2)
        for day in range(8)
    ]
    patients = frame(
        "days INT, died BOOLEAN, same DOUBLE, odd DOUBLE, dies_first DOUBLE, twice_odd DOUBLE",
        *rows,
    )
    assert list(hazards.fit_cox(patients, ["same", "odd"]).estimates) == ["odd"]
    assert (
        hazards.fit_cox(patients, ["odd", "dies_first"]).outcome == hazards.NO_MAXIMUM
    )
    assert (
        hazards.fit_cox(patients, ["odd"], max_passes=1).outcome
        == hazards.NOT_CONVERGED
    )
    assert not hazards.fit_cox(patients, ["odd", "twice_odd"]).converged
    assert not hazards.fit_cox(
        patients.withColumn("died", lit(False)), ["odd"]
    ).converged


def test_first_year_risk_auc_and_calibration_on_held_out_patients(spark, largest_dir):
    scored = models.predict_first_year_death(spark, largest_dir)
    sql = f"""
        WITH {FIRST_TRANSPLANTS_CTE}
        SELECT patient_id, transplant_id, {SPLIT_SQL}, coalesce(date_of_death - date_of_trans <= 365, false)::INT AS died
        FROM firsts WHERE date_of_trans <= '2024-12-31'
    """
    assert_matches_sql(scored.toArrow(), sql, largest_dir)
    test = scored.toPandas().query("split == 'test'")
    auc = np.greater.outer(
        *(test.risk[test.died == died].to_numpy() for died in (1, 0))
    ).mean()
    assert (
        auc >= 0.7
        and abs(test.risk.mean() - test.died.mean()) <= 0.04
        and test.risk.between(0, 1).all()
    )
    assert mortality.quality(scored).first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_forecast_beats_last_value_baseline(spark, largest_dir):
    forecasts = models.forecast_next_creatinine(spark, largest_dir).toArrow()
    sql = f"""
        WITH {DAILY_LABS_CTE}
        SELECT patient_id, max(date_of_lab) AS target_date, {SPLIT_SQL},
               list(value ORDER BY date_of_lab)[-1] AS actual, list(value ORDER BY date_of_lab)[-2] AS previous
        FROM daily WHERE analyte = 'creatinine' GROUP BY patient_id HAVING count(*) >= 3
    """
    assert_matches_sql(forecasts, sql, largest_dir)
    test = forecasts.to_pandas().query("split == 'test'")
    assert (test.predicted > 0).all()
    assert (test.predicted - test.actual).abs().mean() < (
        test.previous - test.actual
    ).abs().mean()


def test_forecast_has_no_leakage_from_target_date(spark, data_dir):
    labs = Dataset(spark, data_dir)["labs"]
    original = forecast.forecast_last_result(labs)
    target = original.where("split = 'test'").first()
    perturbed_labs = with_scaled_values(
        labs,
        f"patient_id = {target.patient_id} AND date_of_lab >= '{target.target_date}'",
    )
    perturbed = forecast.forecast_last_result(perturbed_labs)
    assert_same_table(
        perturbed.drop("actual").toArrow(), original.drop("actual").toArrow()
    )


def test_imputation_beats_median_baseline_on_held_out_patients(spark, largest_dir):
    estimates = models.impute_lab_panel(spark, largest_dir).toArrow()
    sql = f"""
        WITH {DAILY_LABS_CTE}
        SELECT patient_id, date_of_lab, analyte, {SPLIT_SQL}, value AS measured
        FROM (SELECT DISTINCT patient_id, date_of_lab, unnest({list(PANEL)}) AS analyte FROM daily)
        LEFT JOIN daily USING (patient_id, date_of_lab, analyte)
    """
    assert_matches_sql(estimates, sql, largest_dir)
    for analyte, group in estimates.to_pandas().groupby("analyte"):
        assert group.estimate.between(0, np.inf, inclusive="neither").all()
        train, test = (
            group[group.split == split].dropna() for split in ("train", "test")
        )
        baseline_mae = (test.measured - train.measured.median()).abs().mean()
        assert (
            test.measured - test.estimate
        ).abs().mean() <= 0.9 * baseline_mae, analyte


def test_imputation_has_no_target_leakage(spark, data_dir):
    labs = Dataset(spark, data_dir)["labs"]

    def impute_creatinine(labs_df):
        return imputation.estimate_panels(
            labs_df, panel=["creatinine"], analytes=[Analyte("egfr", "eGFR")]
        )

    original = impute_creatinine(labs)
    target = original.where("split = 'test' AND measured IS NOT NULL").first()
    target_filter = (
        f"patient_id = {target.patient_id} AND date_of_lab = '{target.date_of_lab}'"
    )
    perturbed = impute_creatinine(
        with_scaled_values(labs, f"{target_filter} AND analyte = 'creatinine'")
    )
    unaffected_filter = f"split = 'train' OR {target_filter}"
    assert_same_table(
        *(
            df.where(unaffected_filter).drop("measured").toArrow()
            for df in (perturbed, original)
        )
    )


def test_profile_clusters_are_compact_converged_and_deterministic(spark, data_root):
    dataset_dir = str(data_root / "sf0.01")
    result = models.cluster_lab_profiles(spark, dataset_dir)
    latest_exprs = ", ".join(
        f"arg_max(value, date_of_lab) FILTER (analyte = '{name}') AS {name}"
        for name in PANEL
    )
    sql = f"WITH {DAILY_LABS_CTE} FROM (SELECT patient_id, {latest_exprs} FROM daily GROUP BY ALL) WHERE COLUMNS(*) IS NOT NULL"
    assert_matches_sql(result.toArrow(), sql, dataset_dir)

    assignments = result.toPandas()
    log_values = np.log(assignments[list(PANEL)])
    z_scores = (log_values - log_values.mean()) / log_values.std(ddof=0)
    distances = np.linalg.norm(
        z_scores.to_numpy()[:, None]
        - z_scores.groupby(assignments.profile).mean().to_numpy(),
        axis=2,
    )
    assert set(assignments.profile) == {0, 1, 2, 3}
    assert np.allclose(
        assignments.distance, distances[assignments.index, assignments.profile]
    )
    assert (distances.argmin(axis=1) == assignments.profile).mean() >= 0.98 and (
        assignments.distance**2
    ).mean() <= 3.5

    rerun = profiles.assign_profiles(Dataset(spark, dataset_dir)["labs"].repartition(5))
    assert collect_sorted_tuples(
        rerun, "patient_id", "profile"
    ) == collect_sorted_tuples(result, "patient_id", "profile")


def test_propensity_matching_removes_injected_age_imbalance(spark, data_root):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    # Confound donor type with age: younger recipients are more likely to be assigned a living donor.
    is_living = expr("pmod(xxhash64(transplant_id), 120) < year(date_of_birth) - 1935")
    donor_type = when(is_living, "Living Donor").otherwise("Deceased (Unknown)")
    original_transplants = dataset["transplants"]
    demographics = dataset["recipient_demo"]
    transplants = original_transplants.join(demographics, "patient_id").withColumn(
        "tx_donor_type", donor_type
    )
    scored = matching.estimate_propensity_scores(
        transplants.select(*original_transplants.columns), demographics, dataset["labs"]
    )
    matched = matching.match(scored)

    patients = scored.toPandas().set_index("patient_id")
    pairs = matched.toPandas()
    living, deceased = (
        patients.loc[pairs[f"{group}_patient_id"]] for group in ("living", "deceased")
    )
    assert (
        living.is_living.all()
        and not deceased.is_living.any()
        and len(pairs) > 0.9 * patients.is_living.sum()
    )
    assert living.index.is_unique and deceased.index.is_unique
    logit = np.log(patients.propensity / (1 - patients.propensity))
    assert (
        np.abs(logit[living.index].to_numpy() - logit[deceased.index].to_numpy()).max()
        <= 0.2 * logit.std()
    )

    balance = (
        matching.compute_covariate_balance(scored, matched)
        .toPandas()
        .set_index("covariate")
        .abs()
    )
    assert balance.before["age"] > 0.4 and (balance.after < 0.1).all()
