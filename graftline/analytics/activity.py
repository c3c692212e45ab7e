"""Activity reports: transplant volumes, donor profiles and donor-recipient compatibility."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    lower,
    median,
    when,
    year,
)

from graftline.functions.cells import blank_to_null
from graftline.functions.codes import abo_group, normalize_sex, split_blood_type
from graftline.functions.dates import age_in_years
from graftline.operators.joins import lookup_join


def summarize_transplant_activity(
    transplants: DataFrame, donors: DataFrame
) -> DataFrame:
    """Count transplants by year, donor type and graft type, including all subtotals.

    ``level`` is the grouping ID bitmask, which distinguishes a rolled-up dimension from a null in the data: 4 for
    year, 2 for donor type and 1 for graft type.
    """
    joined = lookup_join(
        transplants,
        donors.select("donor_id", lit(True).alias("is_linked")),
        "donor_id",
        "left",
    )
    dimensions = {
        "tx_year": year("date_of_trans"),
        "donor_type": col("tx_donor_type"),
        "graft_type": col("tx_graft_type"),
    }
    metrics = {
        "n_transplants": count("*"),
        "n_recipients": count_distinct("patient_id"),
        "n_multiorgan": count_if(col("tx_multiorgan") == 1),
        "n_linked": count("is_linked"),
    }
    cube = joined.withColumns(dimensions).cube(*dimensions)
    level = grouping_id().cast("int").alias("level")
    aggregated = cube.agg(
        level, *(metric.alias(name) for name, metric in metrics.items())
    )
    return aggregated.select("level", *dimensions, *metrics)


def donor_profile(donors: DataFrame, transplants: DataFrame) -> DataFrame:
    """Return the donor count, female count and median age by year of first donation and cause of death."""
    first_donations = transplants.groupBy("donor_id").agg(
        F.min("date_of_trans").alias("first_use")
    )
    cause = lower(blank_to_null(col("donor_cod"))).alias("cause")
    # An exact median keeps one counter per distinct value, which is cheap as ages in whole days have low cardinality.
    return (
        donors.join(first_donations, "donor_id")
        .groupBy(year("first_use").alias("tx_year"), cause)
        .agg(
            count("*").alias("n_donors"),
            count_if(col("donor_sex") == "Female").alias("n_female"),
            median(age_in_years(col("date_of_birth"), col("first_use"))).alias(
                "median_age"
            ),
        )
    )


def normalize_recipients(recipient_demo: DataFrame) -> DataFrame:
    """Normalize recipient sex, blood group and Rh factor to the values used in the donors table."""
    blood_group, rh = split_blood_type(col("bloodtype"), col("blood_rh"))
    sex = normalize_sex(col("sex"))
    return recipient_demo.select(
        "patient_id",
        sex.alias("sex"),
        blood_group.alias("bloodtype"),
        rh.alias("blood_rh"),
    )


def blood_group_matches(
    transplants: DataFrame, donors: DataFrame, recipient_demo: DataFrame
) -> DataFrame:
    """Classify the ABO compatibility of each linked donor and recipient. ``incompatible`` often means a wrong link."""
    donor_groups = donors.select(
        "donor_id", abo_group(col("donor_bloodtype")).alias("donor_group")
    )
    recipient_groups = recipient_demo.select(
        "patient_id", abo_group(col("bloodtype")).alias("recipient_group")
    )
    pairs = lookup_join(
        lookup_join(transplants, donor_groups, "donor_id"),
        recipient_groups,
        "patient_id",
        "left",
    )
    donor_abo = col("donor_group")
    recipient_abo = col("recipient_group")
    abo_match = (
        when(donor_abo.isNull() | recipient_abo.isNull(), "unknown")
        .when(donor_abo == recipient_abo, "identical")
        .when((donor_abo == "O") | (recipient_abo == "AB"), "compatible")
        .otherwise("incompatible")
    )
    return pairs.select(
        "transplant_id",
        "patient_id",
        "donor_id",
        donor_abo,
        recipient_abo,
        abo_match.alias("abo_match"),
    )
