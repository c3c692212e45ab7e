"""Audits of donor chart parsing and chart-to-transplant record linkage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, when

from graftline.functions.chart_fields import LENIENT_RULES, STRICT_RULES, ChartRules
from graftline.operators.dedup import first_per_key
from graftline.operators.identity import chart_ids, add_recipient_source_id
from graftline.operators.joins import join_within_days, lookup_join
from graftline.plans.donors import LINK_KEYS, filter_linkable_charts, add_donor_record


def compare_rules(
    chart_texts: DataFrame,
    rules: ChartRules = STRICT_RULES,
    baseline: ChartRules = LENIENT_RULES,
) -> DataFrame:
    """Parse each chart with ``rules``, setting ``differs`` if the ``baseline`` rules produce a different record."""
    parsed = add_donor_record(
        add_donor_record(chart_texts, "record", rules), "baseline", baseline
    )
    differs = ~col("record").eqNullSafe(col("baseline"))
    return parsed.select("source_file", "record.*", differs.alias("differs")).distinct()


def audit_chart_links(
    charts: DataFrame, patients: DataFrame, transplants: DataFrame
) -> DataFrame:
    """Report each parsed chart's link status and the number of transplants it matches.

    The status is the first check that fails or, if all pass, the effect of applying the link.
    """
    recipients = (
        chart_ids(patients)
        .groupBy("recipient_source_id")
        .agg(count("*").alias("n_patients"))
    )
    operations = (
        add_recipient_source_id(transplants, patients)
        .groupBy(*LINK_KEYS)
        .agg(
            count("*").alias("n_claimed"),
            F.min("donor_id").alias("least_stored"),
            F.max("donor_id").alias("greatest_stored"),
        )
    )
    selected_donors = (
        filter_linkable_charts(charts)
        .groupBy(*LINK_KEYS)
        .agg(F.max("donor_id").alias("winner"))
    )
    with_recipients = lookup_join(charts, recipients, "recipient_source_id", "left")
    joined = lookup_join(
        with_recipients,
        operations.join(selected_donors, list(LINK_KEYS)),
        LINK_KEYS,
        "left",
    )

    donor_id = col("donor_id")
    status = (
        when(donor_id.isNull(), "no_donor_id")
        .when(col("recipient_source_id").isNull(), "no_recipient_id")
        .when(col("date_of_trans").isNull(), "no_date")
        .when(col("n_patients").isNull(), "unknown_recipient")
        .when(col("n_claimed").isNull(), "no_transplant")
        .when(col("winner") > donor_id, "outranked")
        .when(
            (col("least_stored") != donor_id) | (col("greatest_stored") != donor_id),
            "replaces",
        )
        .otherwise("linked")
    )
    n_transplants = coalesce(when(donor_id.isNotNull(), col("n_claimed")), lit(0))
    return joined.select(
        "source_file",
        "donor_id",
        *LINK_KEYS,
        status.alias("status"),
        n_transplants.alias("n_transplants")
    )


def find_near_miss_links(
    charts: DataFrame, patients: DataFrame, transplants: DataFrame, max_days: int = 7
) -> DataFrame:
    """Find the recipient's nearest transplant within ``max_days`` for each parsed chart with no exact date match.

    Ties are broken by the earlier date, then the lower ``transplant_id``.
    """
    stored_donor_id = col("donor_id").alias("stored_donor_id")
    candidates = add_recipient_source_id(transplants, patients).select(
        *LINK_KEYS, "transplant_id", stored_donor_id
    )
    operations = first_per_key(candidates, LINK_KEYS, ["transplant_id"])
    chart_date = col("date_of_trans").alias("chart_date")
    linkable_charts = filter_linkable_charts(charts).select(
        "source_file", "donor_id", "recipient_source_id", chart_date
    )
    day_range = (-max_days, max_days)
    nearby = join_within_days(
        linkable_charts,
        operations,
        "recipient_source_id",
        "chart_date",
        "date_of_trans",
        day_range,
    )
    day_offset = datediff("date_of_trans", "chart_date")
    with_distance = nearby.withColumns(
        {"days_off": day_offset, "distance": F.abs(day_offset)}
    )
    nearest = first_per_key(
        with_distance, ["source_file"], ["distance", "days_off"]
    ).filter(col("days_off") != 0)
    return nearest.select(
        "source_file",
        "donor_id",
        "chart_date",
        "transplant_id",
        "days_off",
        "stored_donor_id",
    )
