"""Tests for the models on small synthetic cohorts with known ground truth and some invalid lab results."""

import math
import random
from datetime import date, timedelta

import pytest

from graftline.analytes import PANEL
from graftline.analytics import lab_series
from graftline.models import forecast, imputation, mortality, profiles
from graftline.schema import SCHEMAS
from tests.compare import assert_same_table, collect_dicts, collect_sorted_tuples

DAY = date(2020, 6, 1)
INVALID_RESULTS = [
    (None, 5.0),
    *((DAY - timedelta(1), value) for value in (None, math.nan, math.inf, 0.0, -3.0)),
]


@pytest.fixture
def chance():
    return random.Random(3)


@pytest.fixture
def labs_of(frame):
    """Return a factory that builds a labs DataFrame from (patient ID, days after ``DAY``, analyte, value) tuples.

    The factory also adds invalid results for patients 1 and 5.
    """

    def build_labs(results):
        rows = [
            (patient, DAY + timedelta(days), analyte, float(value))
            for patient, days, analyte, value in results
        ]
        rows += [
            (patient, day, analyte, value)
            for patient in (1, 5)
            for analyte in PANEL
            for day, value in INVALID_RESULTS
        ]
        return frame(
            SCHEMAS["labs"], *((lab_id, *row) for lab_id, row in enumerate(rows))
        )

    return build_labs


def test_clustering_recovers_four_groups_with_a_constant_analyte(labs_of, chance):
    results = [(patient, -1, PANEL[4], 40) for patient in range(41)]
    for patient in range(40):
        results += [
            (
                patient,
                -1,
                PANEL[i],
                chance.uniform(9, 11) * (5 if patient % 4 == i else 1),
            )
            for i in range(4)
        ]
    assignments = collect_sorted_tuples(
        profiles.assign_profiles(labs_of(results)), "patient_id", "profile"
    )
    assert [patient for patient, _ in assignments] == list(range(40))
    assert sorted(
        profile
        for _, profile in {(patient % 4, profile) for patient, profile in assignments}
    ) == [0, 1, 2, 3]


def test_centroid_distance_is_zero_with_fewer_patients_than_clusters(labs_of):
    assignments = profiles.assign_profiles(
        labs_of(
            [(patient, 0, analyte, patient) for patient in (1, 2) for analyte in PANEL]
        )
    )
    distances = profiles.add_centroid_distances(
        assignments, profiles.describe_profiles(assignments)
    )
    assert collect_sorted_tuples(distances, "patient_id", "distance") == [
        (1, 0),
        (2, 0),
    ]


def test_risk_tracks_baseline_bilirubin_and_ignores_post_transplant_labs(
    frame, labs_of, chance, tmp_path
):
    is_high_risk = {patient: patient % 3 == 0 for patient in range(1, 91)}
    transplants = frame(
        SCHEMAS["transplants"],
        *((patient, patient, 99, DAY) for patient in is_high_risk),
    )
    deaths = (
        (patient, None, DAY + timedelta(365 if high_risk else 366))
        for patient, high_risk in is_high_risk.items()
    )
    cohort_tables = (
        transplants,
        frame(SCHEMAS["recipient_demo"], *deaths),
        frame(SCHEMAS["donors"]),
    )
    baseline = [
        (
            p,
            -9,
            "total_bilirubin",
            chance.uniform(10, 20) * (10 if is_high_risk[p] else 1),
        )
        for p in range(11, 91)
    ]
    post_op = [
        (patient, 0, analyte, chance.uniform(1, 500))
        for patient in is_high_risk
        for analyte in PANEL
    ]

    model_path = str(tmp_path / "model")
    cohort = mortality.build_cohort(*cohort_tables, labs_of(baseline))
    mortality.train(cohort, model_path)
    scored = mortality.score(cohort, model_path)
    assert collect_sorted_tuples(scored, "patient_id", "died") == list(
        is_high_risk.items()
    )
    assert all(0 < row["risk"] < 1 for row in collect_dicts(scored))
    assert all(
        (row["risk"] > 0.5) == row["died"]
        for row in collect_dicts(scored.filter("patient_id > 10"))
    )
    scored_with_post_op = mortality.score(
        mortality.build_cohort(*cohort_tables, labs_of(baseline + post_op)), model_path
    )
    assert_same_table(scored_with_post_op.toArrow(), scored.toArrow())


def test_forecast_learns_return_to_baseline_after_spike(labs_of, chance):
    results = []
    for patient in range(60):
        baseline = chance.uniform(60, 200)
        series = [baseline, baseline, baseline * chance.uniform(1.1, 2), baseline]
        results += [
            (patient, 30 * step, "creatinine", value)
            for step, value in enumerate(series)
        ]
    metrics = forecast.quality(forecast.forecast_last_result(labs_of(results))).first()
    assert metrics.n_patients == 12 and metrics.model_error < 0.1 * metrics.repeat_error


def test_imputes_missing_value_from_correlated_same_day_analyte(labs_of, chance):
    ground_truth = {
        (patient, days): chance.uniform(80, 160)
        for patient in range(1, 41)
        for days in range(4)
    }
    results = [
        (*visit, "hematocrit", value / 330) for visit, value in ground_truth.items()
    ]
    results += [
        (*visit, "hemoglobin", value)
        for visit, value in ground_truth.items()
        if visit != (10, 2)
    ]
    panels = imputation.completed_panels(
        imputation.estimate_panels(labs_of(results), panel=["hemoglobin", "sodium"])
    )
    assert all(
        0 < estimate < math.inf
        for (estimate,) in collect_sorted_tuples(panels, "estimate")
    )
    imputed = collect_sorted_tuples(
        panels.filter("is_estimated AND analyte = 'hemoglobin'"),
        "patient_id",
        "analyte_value",
    )
    assert imputed == [(10, pytest.approx(ground_truth[10, 2], rel=0.02))]


def test_trend_requires_three_distinct_days_regardless_of_spacing(frame, labs_of):
    days_by_patient = {
        1: [90, 90, 2_000_000, 2_000_000],
        2: [90, 91, 2_000_000],
        3: [89, 90, 91],
        4: [90, 91, 92],
    }
    labs = labs_of(
        [
            (patient, day, "afp", day)
            for patient in days_by_patient
            for day in days_by_patient[patient]
        ]
    )
    transplants = frame(
        SCHEMAS["transplants"],
        *((patient, patient, None, DAY) for patient in days_by_patient),
    )
    slopes = collect_sorted_tuples(
        lab_series.compute_trends(transplants, labs), "patient_id", "slope_per_year"
    )
    assert slopes == [(2, pytest.approx(365.25)), (4, pytest.approx(365.25))]


def test_imputes_missing_value_from_any_predictive_analyte(labs_of):
    levels = {patient: 100 + patient * 37 % 50 for patient in range(1, 200)}
    results = [
        (patient, 0, "neutrophils", level / 20) for patient, level in levels.items()
    ]
    results += [
        (patient, 0, "sodium", float(level))
        for patient, level in levels.items()
        if patient != 15
    ]
    estimates = imputation.estimate_panels(labs_of(results), panel=["sodium"])
    assert collect_sorted_tuples(estimates.filter("patient_id = 15"), "estimate") == [
        (pytest.approx(levels[15], rel=0.02),)
    ]
