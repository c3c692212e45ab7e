"""Predict one-year mortality after a recipient's first transplant from preoperative features."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from graftline.analytics.common import FOLLOW_UP_END
from graftline.analytics.outcomes import compute_survival_times
from graftline.analytics.perioperative import build_baseline_panels
from graftline.functions.dates import age_in_years, date_literal
from graftline.models import common
from graftline.operators.joins import lookup_join
from graftline.schema import LIVING_DONOR
from graftline.sources.scratch import materialize

HORIZON_DAYS = 365


def build_cohort(
    transplants: DataFrame,
    recipient_demo: DataFrame,
    donors: DataFrame,
    labs: DataFrame,
    follow_up_end: date = FOLLOW_UP_END,
) -> DataFrame:
    """Return first transplants with a year of follow-up, with baseline labs, ``split`` and the ``died`` label."""
    has_full_follow_up = col("date_of_trans") <= date_literal(
        follow_up_end - timedelta(HORIZON_DAYS)
    )
    first_transplants_df = compute_survival_times(
        transplants.filter(has_full_follow_up), recipient_demo, follow_up_end
    )
    cohort_df = first_transplants_df.join(
        build_baseline_panels(first_transplants_df, labs),
        ["patient_id", "date_of_trans"],
        "left",
    )
    cohort_df = lookup_join(
        cohort_df,
        donors.select("donor_id", col("date_of_birth").alias("donor_born")),
        "donor_id",
        "left",
    )
    died = (col("died") & (col("days") <= HORIZON_DAYS)).cast("int")
    return materialize(cohort_df.withColumns({"split": common.split(), "died": died}))


def train(cohort_df: DataFrame, model_path: str) -> None:
    """Fit the model on the training split of the :func:`build_cohort` output and save it to a new directory."""
    common.fit_logistic(
        cohort_df.filter(col("split") == common.TRAIN),
        _build_feature_columns(),
        col("died"),
    ).save(model_path)


def score(cohort_df: DataFrame, model_path: str) -> DataFrame:
    """Load a saved model and predict the ``risk`` of each recipient in the :func:`build_cohort` output."""
    scored_df = common.with_probability(
        cohort_df,
        LogisticRegressionModel.load(model_path),
        _build_feature_columns(),
        "risk",
    )
    return scored_df.select("patient_id", "transplant_id", "split", "died", "risk")


def quality(scored_df: DataFrame) -> DataFrame:
    """Return one row of test-set metrics: ROC AUC, mean predicted risk and observed death rate."""
    test_df = scored_df.filter(col("split") == common.TEST)
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="risk", labelCol="died"
    ).evaluate(test_df)
    return test_df.agg(
        count("*").alias("n_patients"),
        avg("died").alias("death_rate"),
        avg("risk").alias("mean_risk"),
        when(F.min("died") < F.max("died"), auc).alias("area_under_roc"),
    )


def _build_feature_columns() -> list[Column]:
    ages = [
        age_in_years(col(birth_date_col), col("date_of_trans"))
        for birth_date_col in ("date_of_birth", "donor_born")
    ]
    return [
        *((common.clip(age, 0, 90) - 50) / 10 for age in ages),
        *(age.isNull() for age in ages),
        col("tx_donor_type") == LIVING_DONOR,
        col("tx_multiorgan") == 1,
        *common.baseline_features(),
    ]
