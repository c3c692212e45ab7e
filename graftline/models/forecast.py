"""Forecast a patient's next result for an analyte from their earlier results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    datediff,
    exp,
    lag,
    lead,
    least,
    lit,
    log,
    log1p,
    row_number,
)

from graftline.analytics.common import build_daily_panels, measured
from graftline.functions.dates import DAYS_PER_YEAR
from graftline.models import common
from graftline.sources.scratch import materialize

# Liver tests from the day of the previous result. They distinguish transient acute illness from a patient's usual state.
CONTEXT_ANALYTES = ("total_bilirubin", "albumin", "inr")

_MIN_DAYS = 3
# Log ratios are clipped to this bound (a factor of about 2.7) so that tenfold entry errors do not dominate the fit.
_MAX_LOG_RATIO = 1.0


def forecast_last_result(
    labs: DataFrame,
    analyte: str = "creatinine",
    context_analytes: Sequence[str] = CONTEXT_ANALYTES,
) -> DataFrame:
    """Return the last value (``actual``) and its prediction for each patient with at least three days of results.

    The model regresses the log change since the previous result on that result's deviation from the patient's
    recent and long-term means, the elapsed time, and the ``context_analytes`` measured on the same day as that result.
    """
    context_analytes = [name for name in context_analytes if name != analyte]
    analyte_names = [analyte, *context_analytes]
    daily_df = build_daily_panels(
        measured(labs, analyte_names, positive=True), analyte_names
    ).dropna(subset=analyte)
    window = Window.partitionBy("patient_id").orderBy("date_of_lab")
    log_value = log(analyte)
    lagged_df = daily_df.select(
        "patient_id",
        col("date_of_lab").alias("target_date"),
        common.split().alias("split"),
        col(analyte).alias("actual"),
        lag(analyte).over(window).alias("previous"),
        *(lag(name).over(window).alias(name) for name in context_analytes),
        avg(log_value).over(window.rowsBetween(-3, -1)).alias("recent_level"),
        avg(log_value)
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("usual_level"),
        (
            datediff("date_of_lab", lag("date_of_lab").over(window)) / DAYS_PER_YEAR
        ).alias("years"),
        row_number().over(window).alias("day_no"),
        lead("date_of_lab").over(window).isNull().alias("is_last"),
    )
    targets_df = materialize(
        lagged_df.filter(col("is_last") & (col("day_no") >= _MIN_DAYS))
    )

    log_previous = log("previous")
    features = [
        *(
            _clip_log_ratio(col(name) - log_previous)
            for name in ("recent_level", "usual_level")
        ),
        log1p("years"),
        least("years", lit(10.0)),
        *(
            feature
            for name in context_analytes
            for feature in (log(name), col(name).isNotNull().cast("int"))
        ),
    ]
    train_df = targets_df.filter(col("split") == common.TRAIN)
    log_change = common.fit_linear(
        train_df, features, _clip_log_ratio(log("actual") - log_previous)
    )
    predicted = col("previous") * exp(_clip_log_ratio(col("change")))
    return targets_df.withColumn("change", log_change).select(
        *targets_df.columns[:5], predicted.alias("predicted")
    )


def quality(forecasts_df: DataFrame) -> DataFrame:
    """Return one row with the test-set mean absolute error of the model and of a naive previous-value baseline."""
    return forecasts_df.filter(col("split") == common.TEST).agg(
        count("*").alias("n_patients"),
        avg(F.abs(col("predicted") - col("actual"))).alias("model_error"),
        avg(F.abs(col("previous") - col("actual"))).alias("repeat_error"),
    )


def _clip_log_ratio(log_ratio: Column) -> Column:
    return common.clip(log_ratio, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)
