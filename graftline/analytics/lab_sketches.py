"""Low-cost approximate aggregations over all lab results, using fixed-size, mergeable sketches."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    trunc,
    year,
)
from pyspark.sql.group import GroupedData

from graftline.analytics.common import measured
from graftline.functions.dates import date_literal

PERCENTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def compute_yearly_quantiles(labs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate percentiles per analyte and year.

    Each estimate is an observed value with a rank error of about n / ``accuracy``.
    """
    estimates = percentile_approx("analyte_value", list(PERCENTILES.values()), accuracy)
    by_year = measured(labs).groupBy("analyte", year("date_of_lab").alias("lab_year"))
    percentile_cols = (
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return by_year.agg(count("*").alias("n_results"), *percentile_cols)


def monthly_summaries(labs: DataFrame, precision: int = 13) -> DataFrame:
    """Compute the result count and a HyperLogLog sketch of the patients tested, per analyte and month.

    Sketches merge losslessly, so any range of months can be estimated from these summaries alone. The default
    precision gives a standard error of about 1%.
    """
    dated_results = labs.filter(col("date_of_lab").isNotNull())
    return dated_results.groupBy(
        "analyte", trunc("date_of_lab", "month").alias("month_start")
    ).agg(
        count("*").alias("n_results"),
        hll_sketch_agg("patient_id", precision).alias("patients"),
    )


def count_patients_tested(summaries: DataFrame) -> DataFrame:
    """Roll up :func:`monthly_summaries` to result and approximate patient counts per analyte and period.

    The periods are each month, each year and ``all``.
    """
    periods = array(
        date_format("month_start", "yyyy-MM"),
        date_format("month_start", "yyyy"),
        lit("all"),
    )
    return _merged(
        summaries.withColumn("period", explode(periods)).groupBy("analyte", "period")
    )


def count_patients_tested_between(
    summaries: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Roll up :func:`monthly_summaries` to result and approximate patient counts per analyte for a range of months."""
    in_range = col("month_start").between(
        date_literal(first_month.replace(day=1)), date_literal(last_month)
    )
    return _merged(summaries.filter(in_range).groupBy("analyte"))


def _merged(grouped: GroupedData) -> DataFrame:
    approx_patients = hll_sketch_estimate(hll_union_agg("patients"))
    return grouped.agg(
        F.sum("n_results").alias("n_results"), approx_patients.alias("approx_patients")
    )
