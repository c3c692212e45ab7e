"""Time series analyses of lab results per patient and analyte."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    datediff,
    explode,
    last,
    lead,
    lit,
    months_between,
    regr_slope,
    sequence,
    struct,
    trunc,
    try_divide,
    unix_date,
    when,
)

from graftline.analytes import PANEL
from graftline.analytics.common import (
    SERIES_KEYS,
    build_daily_panels,
    get_first_transplant_dates,
    latest_value_aggs,
    measured,
)
from graftline.functions.dates import DAYS_PER_YEAR
from graftline.operators.joins import lookup_join
from graftline.operators.series import WindowedSeries, apply_per_series

_ORDER_COLUMNS = ("date_of_lab", "lab_id")
# Slopes smaller than this are rounding noise.
_FLAT_SLOPE_TOLERANCE = 1e-6


def changes(labs: DataFrame, long_series_rows: int | None = None) -> DataFrame:
    """Compare each result with the previous one in its series, adding the days elapsed, difference and ratio."""

    def compare_with_previous(results: DataFrame, series: WindowedSeries) -> DataFrame:
        value = col("analyte_value")
        previous_value = col("previous.analyte_value")
        return series.with_previous(
            results, "previous", struct("date_of_lab", "analyte_value")
        ).select(
            *results.columns,
            previous_value.alias("previous_value"),
            datediff("date_of_lab", "previous.date_of_lab").alias("days_since"),
            (value - previous_value).alias("change"),
            try_divide(value, previous_value).alias("ratio"),
        )

    return apply_per_series(
        measured(labs),
        SERIES_KEYS,
        _ORDER_COLUMNS,
        compare_with_previous,
        long_series_rows,
    )


def find_abnormal_episodes(
    labs: DataFrame, analyte_map: DataFrame, long_series_rows: int | None = None
) -> DataFrame:
    """Find runs of consecutive results below or above the normal range, with the date of the result that ended each."""
    value = col("analyte_value")
    range_flag = (
        when(value < col("normal_low"), "low")
        .when(value > col("normal_high"), "high")
        .otherwise("normal")
    )
    flagged = lookup_join(measured(labs), analyte_map, "analyte").select(
        *SERIES_KEYS, *_ORDER_COLUMNS, value, range_flag.alias("side")
    )

    def find_runs(results: DataFrame, series: WindowedSeries) -> DataFrame:
        with_next = series.with_next(results, "next", struct("side", "date_of_lab"))
        is_run_end = col("next.side") != col("side")
        runs = series.with_count_before(with_next, "run", is_run_end).filter(
            col("side") != "normal"
        )
        episodes = runs.groupBy(*SERIES_KEYS, "run", "side").agg(
            F.min(struct(*_ORDER_COLUMNS)).alias("first"),
            F.max("date_of_lab").alias("end_date"),
            count("*").alias("n_results"),
            when(col("side") == "low", F.min(value))
            .otherwise(F.max(value))
            .alias("worst_value"),
            F.max(when(is_run_end, col("next.date_of_lab"))).alias("next_date"),
        )
        first_id = col("first.lab_id").alias("first_lab_id")
        start_date = col("first.date_of_lab").alias("start_date")
        return episodes.select(
            first_id,
            *SERIES_KEYS,
            "side",
            start_date,
            "end_date",
            "n_results",
            "worst_value",
            "next_date",
        )

    return apply_per_series(
        flagged, SERIES_KEYS, _ORDER_COLUMNS, find_runs, long_series_rows
    )


def compute_rolling_stats(labs: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute the trailing-window count, mean, min and max of positive results for each day that has one."""
    daily = (
        measured(labs, positive=True)
        .groupBy(*SERIES_KEYS, "date_of_lab")
        .agg(
            count("*").alias("n"),
            F.sum("analyte_value").alias("total"),
            F.min("analyte_value").alias("least"),
            F.max("analyte_value").alias("greatest"),
        )
    )
    trailing_window = (
        Window.partitionBy(*SERIES_KEYS).orderBy("day").rangeBetween(1 - window_days, 0)
    )
    return daily.withColumn("day", unix_date("date_of_lab")).select(
        *SERIES_KEYS,
        "date_of_lab",
        F.sum("n").over(trailing_window).alias("n_results"),
        (F.sum("total").over(trailing_window) / F.sum("n").over(trailing_window)).alias(
            "mean_value"
        ),
        F.min("least").over(trailing_window).alias("min_value"),
        F.max("greatest").over(trailing_window).alias("max_value"),
    )


def compute_trends(
    transplants: DataFrame, labs: DataFrame, recovery_days: int = 90
) -> DataFrame:
    """Fit a least-squares slope per year to each series with at least three result dates after the recovery period."""
    results = lookup_join(
        measured(labs), get_first_transplant_dates(transplants), "patient_id"
    )
    with_day_offset = results.withColumn(
        "day", datediff("date_of_lab", "first_transplant").cast("long")
    )
    day = col("day")
    n = count("*").cast("decimal(19)")
    min_day = F.min("day")
    max_day = F.max("day")
    # The sum of (day - min_day) * (max_day - day) is positive only if a third day lies between the two. Its expanded
    # form needs only exact aggregates, whereas a distinct count of days would shuffle nearly every result.
    sum_days, sum_squares = (
        F.sum(term.cast("decimal(18)")) for term in (day, day * day)
    )
    has_third_day = (min_day + max_day) * sum_days - sum_squares > n * (
        min_day * max_day
    )
    fits = (
        with_day_offset.filter(day >= recovery_days)
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_results"),
            F.min("date_of_lab").alias("first_date"),
            F.max("date_of_lab").alias("last_date"),
            (regr_slope("analyte_value", day) * DAYS_PER_YEAR).alias("slope"),
            has_third_day.alias("has_third_day"),
        )
    )
    slope = (
        when(F.abs("slope") < _FLAT_SLOPE_TOLERANCE, 0.0)
        .otherwise(col("slope"))
        .alias("slope_per_year")
    )
    return fits.filter("has_third_day").select(
        *SERIES_KEYS, "n_results", "first_date", "last_date", slope
    )


def build_monthly_grid(labs: DataFrame, panel: Sequence[str] = PANEL) -> DataFrame:
    """Resample to one row per patient and month, from their first panel result to their last, forward-filling gaps."""
    daily_panels = build_daily_panels(
        measured(labs, panel), panel, count("*").alias("n")
    )
    # Repartition by patient so the monthly aggregation and the window share one shuffle.
    by_month = daily_panels.repartition("patient_id").groupBy(
        "patient_id", trunc("date_of_lab", "month").alias("month")
    )
    patient_window = Window.partitionBy("patient_id").orderBy("month")
    months_to_next = months_between(lead("month").over(patient_window), "month").cast(
        "int"
    )
    forward_filled = by_month.agg(
        *latest_value_aggs(panel), F.sum("n").alias("n")
    ).withColumns(
        {
            "lasts": coalesce(months_to_next, lit(1)),
            **{name: last(name, True).over(patient_window) for name in panel},
        }
    )
    grid = forward_filled.withColumn(
        "step", explode(sequence(lit(0), col("lasts") - 1))
    )
    n_results = when(col("step") == 0, col("n")).otherwise(0).alias("n_results")
    return grid.select(
        "patient_id",
        add_months("month", "step").alias("month_start"),
        *panel,
        n_results,
    )
