"""Propensity score matching of living-donor recipients to comparable deceased-donor recipients."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    lit,
    log,
    sqrt,
    stddev_pop,
    try_divide,
    var_pop,
    when,
    xxhash64,
    year,
)

from graftline.analytics.outcomes import compute_survival_times
from graftline.analytics.perioperative import build_baseline_panels
from graftline.functions.codes import normalize_sex
from graftline.functions.dates import age_in_years
from graftline.models import common
from graftline.operators.joins import lookup_join
from graftline.operators.numbering import number_rows
from graftline.schema import LIVING_DONOR
from graftline.sources.scratch import materialize

# Maximum distance within a pair, in standard deviations of the logit of the propensity score (Austin 2011).
CALIPER = 0.2

_DECEASED_PREFIX = "Deceased"
_PAIR_MEMBER_COLUMNS = ("patient_id", "transplant_id", "propensity", "days", "died")
_BALANCE_COVARIATES = (
    "age",
    "tx_year",
    "is_female",
    "is_multiorgan",
    *common.PLAUSIBLE_RANGES,
)


def estimate_propensity_scores(
    transplants: DataFrame, recipient_demo: DataFrame, labs: DataFrame
) -> DataFrame:
    """Return first transplants with a known donor type, with ``propensity``, the fitted probability of ``is_living``."""
    donor_type = col("tx_donor_type")
    first_transplants_df = compute_survival_times(transplants, recipient_demo)
    first_transplants_df = first_transplants_df.filter(
        (donor_type == LIVING_DONOR) | donor_type.startswith(_DECEASED_PREFIX)
    )
    covariates_df = first_transplants_df.join(
        build_baseline_panels(first_transplants_df, labs),
        ["patient_id", "date_of_trans"],
        "left",
    ).withColumns(
        {
            "is_living": donor_type == LIVING_DONOR,
            "age": age_in_years(col("date_of_birth"), col("date_of_trans")),
            "tx_year": year("date_of_trans"),
            "is_female": normalize_sex(col("sex")) == "Female",
            "is_multiorgan": col("tx_multiorgan") == 1,
        }
    )
    recipients_df = materialize(
        covariates_df.select(
            "patient_id",
            "transplant_id",
            "days",
            "died",
            "is_living",
            *_BALANCE_COVARIATES,
        )
    )
    features = [
        (common.clip(col("age"), 0, 90) - 50) / 10,
        col("age").isNull(),
        (col("tx_year") - 2015) / 10,
        col("is_female"),
        col("is_multiorgan"),
        *common.baseline_features(),
    ]
    model = common.fit_logistic(recipients_df, features, col("is_living"))
    return materialize(
        common.with_probability(recipients_df, model, features, "propensity")
    )


def match(scored_df: DataFrame, caliper: float = CALIPER) -> DataFrame:
    """Match recipients 1:1 without replacement, returning one row per pair with ``living_`` and ``deceased_`` outcomes.

    Nearest-neighbour matching is sequential, so the logit scale is instead bucketed into bands one caliper wide.
    Within a band, each donor group is ranked by a hash of the patient ID and recipients of equal rank are paired.
    Recipients without a counterpart in their band are dropped.
    """
    logit = log(try_divide("propensity", 1 - col("propensity")))
    band_width = caliper * (scored_df.agg(stddev_pop(logit)).first()[0] or 1.0)
    banded_df = scored_df.select(
        floor(logit / band_width).alias("band"), "is_living", *_PAIR_MEMBER_COLUMNS
    )

    # Number rows globally and subtract each group's offset, so a skewed band never lands in one window partition.
    group_keys = ["band", "is_living"]
    numbered_df = number_rows(
        banded_df, [*group_keys, xxhash64("patient_id"), "patient_id"], "place"
    )
    offsets_df = numbered_df.groupBy(*group_keys).agg(F.min("place").alias("start"))
    ranked_df = lookup_join(numbered_df, offsets_df, group_keys).withColumn(
        "turn", col("place") - col("start")
    )

    def select_group(prefix: str, condition: Column) -> DataFrame:
        prefixed_cols = (
            col(name).alias(f"{prefix}_{name}") for name in _PAIR_MEMBER_COLUMNS
        )
        return ranked_df.filter(condition).select("band", "turn", *prefixed_cols)

    pairs_df = select_group("living", col("is_living")).join(
        select_group("deceased", ~col("is_living")), ["band", "turn"]
    )
    return pairs_df.drop("band", "turn")


def compute_covariate_balance(scored_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Return each covariate's standardized mean difference between the donor groups, before and after matching.

    An absolute value below 0.1 is commonly considered balanced.
    """
    matched_ids_df = pairs_df.select(
        explode(array("living_patient_id", "deceased_patient_id")).alias("patient_id")
    )
    flagged_df = scored_df.join(
        matched_ids_df.withColumn("is_paired", lit(True)), "patient_id", "left"
    )
    covariates = [col(name).cast("double").alias(name) for name in _BALANCE_COVARIATES]
    unpivoted_df = flagged_df.unpivot(
        ["is_living", "is_paired"], covariates, "covariate", "value"
    )

    def standardized_difference(condition: Column) -> Column:
        living, deceased = (
            when(condition & in_group, col("value"))
            for in_group in (col("is_living"), ~col("is_living"))
        )
        return try_divide(
            avg(living) - avg(deceased), sqrt((var_pop(living) + var_pop(deceased)) / 2)
        )

    before = standardized_difference(lit(True))
    after = standardized_difference(col("is_paired"))
    return unpivoted_df.groupBy("covariate").agg(
        before.alias("before"), after.alias("after")
    )
