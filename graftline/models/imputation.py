"""Impute missing results in daily lab panels.

Each panel analyte is regressed on three groups of features: the patient's mean level of every analyte, the deviation
of the day's other results from those levels, and the patient's nearest earlier and later results for that analyte.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    exp,
    expr,
    greatest,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from graftline.analytes import ANALYTES, PANEL, Analyte
from graftline.analytics.common import (
    PATIENT_DAY_KEYS,
    build_daily_panels,
    analyte_result_date,
    measured,
)
from graftline.models import common
from graftline.operators.frames import run_concurrently
from graftline.sources.scratch import materialize

# Values with a larger absolute robust z-score are treated as unit or typing errors and excluded from estimation.
_MAX_SCORE = 5.0
# The distance between the 10th and the 90th percentile of a normal distribution, in standard deviations.
_INTERDECILE_RANGE_SIGMAS = 2.56
# A neighbouring result this many days away gets half weight.
_WEIGHT_HALF_LIFE_DAYS = 30
# The SQL offset window function for each direction.
_OFFSET_FUNCTIONS = {"before": "lag", "after": "lead"}


class _LogScale(NamedTuple):
    """The median and robust standard deviation of an analyte's log values."""

    centre: float = 0.0
    spread: float = 1.0


def estimate_panels(
    labs: DataFrame,
    panel: Sequence[str] = PANEL,
    analytes: Sequence[Analyte] = ANALYTES,
) -> DataFrame:
    """Return the ``measured`` value and an ``estimate`` per patient, day with any positive result, and panel analyte.

    An estimate's features exclude the value being estimated, so measured rows can be used to evaluate accuracy.
    """
    analyte_names = list(
        dict.fromkeys([*panel, *(analyte.name for analyte in analytes)])
    )
    results_df = measured(labs, positive=True)
    scales = _compute_log_scales(
        results_df.filter(common.split() == common.TRAIN), analyte_names
    )
    features_df = materialize(
        _add_history_features(
            build_daily_panels(results_df, analyte_names), scales, panel
        )
    )

    def fit_analyte_model(analyte: str) -> Column:
        other_cols = [
            f"{prefix}_{name}"
            for name in analyte_names
            if name != analyte
            for prefix in ("level", "deviation")
        ]
        history_cols = [
            f"{prefix}_{analyte}"
            for prefix in ("elsewhere", "before", "soon_before", "after", "soon_after")
        ]
        train_df = features_df.filter(col("split") == common.TRAIN)
        return common.fit_linear(
            train_df,
            [col(name) for name in other_cols + history_cols],
            col(f"score_{analyte}"),
        )

    predicted_scores = run_concurrently(labs.sparkSession, fit_analyte_model, panel)
    analyte_structs = [
        struct(
            lit(name).alias("analyte"),
            col(name).alias("measured"),
            _value(score, scales[name]).alias("estimate"),
        )
        for name, score in zip(panel, predicted_scores)
    ]
    estimates_df = features_df.select(
        *PATIENT_DAY_KEYS, "split", inline(array(*analyte_structs))
    )
    return estimates_df.select(
        *PATIENT_DAY_KEYS, "analyte", "split", "measured", "estimate"
    )


def completed_panels(estimates_df: DataFrame) -> DataFrame:
    """Add ``analyte_value``, the measured value or else the estimate, and flag imputed rows with ``is_estimated``."""
    value = coalesce("measured", "estimate")
    is_missing = col("measured").isNull()
    return estimates_df.withColumns(
        {"analyte_value": value, "is_estimated": is_missing}
    )


def _compute_log_scales(
    results_df: DataFrame, analyte_names: Sequence[str]
) -> dict[str, _LogScale]:
    deciles = percentile_approx(log("analyte_value"), [0.1, 0.5, 0.9], 1000)
    decile_rows = (
        results_df.filter(col("analyte").isin(*analyte_names))
        .groupBy("analyte")
        .agg(deciles)
        .collect()
    )
    scales = {
        name: _LogScale(median, (p90 - p10) / _INTERDECILE_RANGE_SIGMAS or 1.0)
        for name, (p10, median, p90) in decile_rows
    }
    return {name: scales.get(name, _LogScale()) for name in analyte_names}


def _value(score: Column, scale: _LogScale) -> Column:
    return exp(
        greatest(least(score, lit(_MAX_SCORE)), lit(-_MAX_SCORE)) * scale.spread
        + scale.centre
    )


def _add_history_features(
    daily_df: DataFrame, scales: dict[str, _LogScale], panel: Sequence[str]
) -> DataFrame:
    """Add each day's z-scores and features from the patient's other days. Windows operate on one row per day."""
    scores = {
        name: (log(name) - scale.centre) / scale.spread
        for name, scale in scales.items()
    }
    plausible_scores = (
        when(F.abs(score) <= _MAX_SCORE, score).alias(f"score_{name}")
        for name, score in scores.items()
    )
    scored_df = daily_df.select(
        *PATIENT_DAY_KEYS, common.split().alias("split"), *panel, *plausible_scores
    )
    result_date_cols = {
        f"day_{name}": analyte_result_date(f"score_{name}") for name in panel
    }

    # All windows share one ordering, so rows are sorted once, before the history columns make them several times wider.
    ordered_window = Window.partitionBy("patient_id").orderBy("date_of_lab")
    history_cols = {}
    patient_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    for name in scales:
        score = col(f"score_{name}")
        total = F.sum(score).over(patient_window)
        count = F.count(score).over(patient_window)
        # A pseudocount of one shrinks the level of a rarely tested patient towards the median.
        history_cols[f"level_{name}"] = level = total / (count + 1)
        history_cols[f"deviation_{name}"] = score - level
        if name in panel:
            history_cols[f"elsewhere_{name}"] = leave_one_out_level = when(
                score.isNull(), level
            ).otherwise((total - score) / count)
            for direction in _OFFSET_FUNCTIONS:
                gap_days = F.abs(
                    datediff("date_of_lab", _nearest_non_null(f"day_{name}", direction))
                )
                history_cols[f"{direction}_{name}"] = neighbour_deviation = (
                    _nearest_non_null(f"score_{name}", direction) - leave_one_out_level
                )
                history_cols[f"soon_{direction}_{name}"] = neighbour_deviation / (
                    1 + gap_days / _WEIGHT_HALF_LIFE_DAYS
                )
    return (
        scored_df.withColumns(result_date_cols)
        .withColumns(history_cols)
        .drop(*result_date_cols)
    )


def _nearest_non_null(col_name: str, direction: str) -> Column:
    """Return the patient's nearest non-null value before or after the current day. ``IGNORE NULLS`` requires SQL."""
    escaped_name = col_name.replace("`", "``")
    return expr(
        f"{_OFFSET_FUNCTIONS[direction]}(`{escaped_name}`) IGNORE NULLS OVER (PARTITION BY patient_id ORDER BY date_of_lab)"
    )
