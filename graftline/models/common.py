"""Shared model utilities: the train/test split and MLlib regression helpers that take column expressions."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, log, when

from graftline.operators.frames import create_local_dataframe

# One in every N patients goes to the test set. Splitting by patient prevents leakage between train and test.
TEST_SPLIT_MODULUS = 5
TRAIN, TEST = "train", "test"

# Plausible (min, max) of each baseline analyte, in stored units. Model inputs are clipped to these bounds.
PLAUSIBLE_RANGES = {
    "sodium": (115.0, 155.0),
    "creatinine": (30.0, 600.0),
    "total_bilirubin": (3.0, 700.0),
    "hemoglobin": (50.0, 190.0),
    "albumin": (15.0, 55.0),
    "inr": (0.8, 5.0),
}

_RIDGE_PENALTY = 0.001
_EXAMPLE_SCHEMA = "inputs ARRAY<DOUBLE>, label DOUBLE"

_log = logging.getLogger(__name__)


def split() -> Column:
    """Assign each row to the ``train`` or ``test`` split by patient ID."""
    return when(col("patient_id") % TEST_SPLIT_MODULUS == 0, TEST).otherwise(TRAIN)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip a value to the given bounds, preserving nulls."""
    return when(value < lower, lower).when(value > upper, upper).otherwise(value)


def assemble_features(features: Sequence[Column]) -> Column:
    """Assemble features into an array column. Nulls are filled with 0, so features should be centred."""
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def baseline_features() -> list[Column]:
    """Return preoperative severity features: a log-scaled value and a missing indicator per baseline analyte."""
    features = []
    for name, (lower, upper) in PLAUSIBLE_RANGES.items():
        features += [
            log(clip(col(name), lower, upper) / (lower * upper) ** 0.5),
            col(name).isNull(),
        ]
    return features


def fit_linear(df: DataFrame, features: Sequence[Column], label: Column) -> Column:
    """Fit a ridge regression and return its prediction as a column expression, so that scoring uses codegen."""
    # This needs one pass over the data, whereas LinearRegression would make a second for its training summary.
    model = GeneralizedLinearRegression(regParam=_RIDGE_PENALTY).fit(
        _build_training_examples(df, features, label, prior=[0.0])
    )
    terms = (
        coalesce(feature * float(weight), lit(0.0))
        for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))


def fit_logistic(
    df: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression with a small ridge penalty."""
    return LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-5).fit(
        _build_training_examples(df, features, label, prior=[0.0, 1.0])
    )


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add a column with the positive-class probability predicted by a logistic model."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(assemble_features(features)))
    )
    return scored_df.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_col)
    )


def log_metrics(model_name: str, metrics_df: DataFrame) -> None:
    """Collect and log a model's test metrics, which should be only a few rows."""
    for row in metrics_df.collect():
        _log.info("%s on held-out patients: %s", model_name, row.asDict())


def _build_training_examples(
    df: DataFrame, features: Sequence[Column], label: Column, prior: Sequence[float]
) -> DataFrame:
    """Return training rows plus an all-zero row per ``prior`` label, so fitting works on empty or single-class data."""
    observed_df = df.select(
        assemble_features(features), label.cast("double").alias("label")
    ).dropna(subset="label")
    prior_df = create_local_dataframe(
        df.sparkSession,
        [([0.0] * len(features), value) for value in prior],
        _EXAMPLE_SCHEMA,
    )
    return (
        prior_df.coalesce(1)
        .union(observed_df)
        .select(array_to_vector(col("inputs")).alias("features"), "label")
    )
