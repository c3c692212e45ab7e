"""Cox proportional hazards regression with Breslow's method for ties.

Each Newton step is one Spark aggregation that sums patient weights per day of follow-up. Risk-set totals are
cumulative sums of those, so the data collected to the driver scales with the number of days, not of patients.
"""

import itertools
import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, exp, expr, struct

from graftline.analytics.common import FOLLOW_UP_END
from graftline.analytics.outcomes import compute_survival_times
from graftline.functions.dates import age_in_years
from graftline.operators.frames import create_local_dataframe
from graftline.schema import LIVING_DONOR
from graftline.sources.scratch import materialize

CONVERGED = "converged"
NO_MAXIMUM = "found no finite maximum"
NOT_CONVERGED = "did not converge"

MAX_PASSES = 60
# The fit has converged when the step size, in units of a covariate's range, is below this tolerance.
_STEP_TOLERANCE = 1e-8
# Information per death below this threshold means a flat likelihood, whose maximum is not unique or lies at infinity.
_SINGULAR_INFORMATION_THRESHOLD = 1e-10

_SUMMARY_SCHEMA = "covariate STRING, coefficient DOUBLE, hazard_ratio DOUBLE, std_error DOUBLE, n_patients BIGINT, n_deaths BIGINT"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CoxFit:
    """A fitted Cox model. ``estimates`` maps each non-constant covariate to its coefficient and standard error."""

    covariates: tuple[str, ...]
    estimates: dict[str, tuple[float, float]]
    n_patients: int
    n_deaths: int
    outcome: str

    @property
    def converged(self) -> bool:
        return self.outcome == CONVERGED

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per covariate, with nulls where there is no estimate."""
        rows = []
        for name in self.covariates:
            coefficient, std_error = self.estimates.get(name, (None, None))
            hazard_ratio = None if coefficient is None else float(np.exp(coefficient))
            rows.append(
                (
                    name,
                    coefficient,
                    hazard_ratio,
                    std_error,
                    self.n_patients,
                    self.n_deaths,
                )
            )
        return create_local_dataframe(spark, rows, _SUMMARY_SCHEMA)


class _Likelihood(NamedTuple):
    value: float
    gradient: np.ndarray
    information: np.ndarray


def fit_recipient_hazards(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    follow_up_end: date = FOLLOW_UP_END,
) -> CoxFit:
    """Fit a Cox model of death after the first transplant on age, living-donor status and multi-organ status."""
    covariates = {
        "age_decades": age_in_years(col("date_of_birth"), col("date_of_trans")) / 10,
        "living_donor": col("tx_donor_type").eqNullSafe(LIVING_DONOR).cast("double"),
        "multiorgan": col("tx_multiorgan").eqNullSafe(1).cast("double"),
    }
    return fit_cox(
        compute_survival_times(transplants, recipient_demo, follow_up_end).withColumns(
            covariates
        ),
        list(covariates),
    )


def fit_cox(
    patients: DataFrame, covariates: Sequence[str], max_passes: int = MAX_PASSES
) -> CoxFit:
    """Fit a Cox model to integer ``days``, boolean ``died`` and numeric covariates, dropping rows with nulls."""
    patients = materialize(patients.select("days", "died", *covariates).dropna())
    stats = (struct(avg(name), F.max(name) - F.min(name)) for name in covariates)
    n_patients, n_deaths, *stats = patients.agg(
        count("*"), count_if("died"), *stats
    ).first()
    non_constant_stats = {
        name: (mean, value_range)
        for name, (mean, value_range) in zip(covariates, stats)
        if value_range
    }

    outcome, estimates = NO_MAXIMUM, {}
    if non_constant_stats and n_deaths:
        scaled_cols = [
            (col(name) - mean) / value_range
            for name, (mean, value_range) in non_constant_stats.items()
        ]
        likelihood_fn = _build_partial_likelihood(patients, scaled_cols)
        outcome, optimum = _maximize_likelihood(
            likelihood_fn,
            len(scaled_cols),
            _SINGULAR_INFORMATION_THRESHOLD * n_deaths,
            max_passes,
        )
        for (name, (_, value_range)), (coefficient, std_error) in zip(
            non_constant_stats.items(), optimum
        ):
            estimates[name] = (
                float(coefficient / value_range),
                float(std_error / value_range),
            )

    log_level = logging.INFO if outcome == CONVERGED else logging.WARNING
    _log.log(
        log_level,
        "The Cox fit %s on %d patients and %d deaths",
        outcome,
        n_patients,
        n_deaths,
    )
    return CoxFit(tuple(covariates), estimates, n_patients, n_deaths, outcome)


def _build_partial_likelihood(
    patients: DataFrame, covariates: Sequence[Column]
) -> Callable[[np.ndarray], _Likelihood]:
    n_covariates = len(covariates)
    design_df = patients.select(
        "days",
        col("died").cast("double"),
        *(x.alias(f"x{i}") for i, x in enumerate(covariates)),
    )
    terms = ["1", *design_df.columns[2:]]
    sum_aggs = [expr(f"sum(died * {x})") for x in terms]
    sum_aggs += [
        expr(f"sum(weight * {x} * {y})") for x, y in itertools.product(terms, terms)
    ]

    def evaluate(coefficients: np.ndarray) -> _Likelihood:
        weight = exp(sum(col(x) * float(b) for x, b in zip(terms[1:], coefficients)))
        daily_table = (
            design_df.withColumn("weight", weight)
            .groupBy("days")
            .agg(*sum_aggs)
            .toArrow()
            .sort_by([("days", "descending")])
        )
        daily_sums = np.column_stack(
            [column.to_numpy() for column in daily_table.columns[1:]]
        )
        deaths = daily_sums[:, 0]
        event_covariate_sums = daily_sums[:, 1 : n_covariates + 1].sum(axis=0)
        # Weighted moments of (1, x) over the risk set, for each day with a death.
        risk_moments = (
            daily_sums[:, n_covariates + 1 :]
            .cumsum(axis=0)[deaths > 0]
            .reshape(-1, n_covariates + 1, n_covariates + 1)
        )
        deaths = deaths[deaths > 0]
        total_weight = risk_moments[:, 0, 0]
        with np.errstate(all="ignore"):
            mean = risk_moments[:, 0, 1:] / total_weight[:, None]
            covariance = (
                risk_moments[:, 1:, 1:] / total_weight[:, None, None]
                - mean[:, :, None] * mean[:, None, :]
            )
            log_likelihood = event_covariate_sums @ coefficients - deaths @ np.log(
                total_weight
            )
            return _Likelihood(
                log_likelihood,
                event_covariate_sums - deaths @ mean,
                np.tensordot(deaths, covariance, 1),
            )

    return evaluate


def _maximize_likelihood(
    likelihood_fn: Callable[[np.ndarray], _Likelihood],
    n_covariates: int,
    min_eigenvalue: float,
    max_passes: int,
) -> tuple[str, list[tuple[float, float]]]:
    """Run Newton's method with step halving. Return the outcome and, if converged, coefficients and standard errors."""
    coefficients = np.zeros(n_covariates)
    step = np.zeros(n_covariates)
    best_value = -math.inf
    for _ in range(max_passes):
        trial = likelihood_fn(coefficients + step)
        is_worse = trial.value < best_value and not math.isclose(
            trial.value, best_value, rel_tol=1e-12
        )
        if is_worse or not np.isfinite(trial.information).all():
            step = step / 2
            continue
        if np.linalg.eigvalsh(trial.information)[0] < min_eigenvalue:
            return NO_MAXIMUM, []
        coefficients = coefficients + step
        best_value = trial.value
        covariance = np.linalg.inv(trial.information)
        step = covariance @ trial.gradient
        if np.abs(step).max() < _STEP_TOLERANCE:
            return CONVERGED, list(
                zip(coefficients + step, np.sqrt(covariance.diagonal()))
            )
    return NOT_CONVERGED, []
