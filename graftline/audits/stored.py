"""Data quality audits for stored rows that violate integrity constraints or hold implausible values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    datediff,
    inline,
    lit,
    struct,
    when,
)

from graftline.analytics.common import SERIES_KEYS, measured
from graftline.functions.cells import is_finite
from graftline.operators.constraints import RULE_COLUMNS
from graftline.operators.frames import create_local_dataframe, union_all
from graftline.operators.joins import lookup_join
from graftline.operators.order_statistics import histogram, values_at_ranks
from graftline.operators.series import WindowedSeries, apply_per_series
from graftline.schema import (
    DATE,
    INTEGRITY_RULES,
    SCHEMAS,
    STRING,
    TABLES,
    Tables,
    columns,
)
from graftline.sources.scratch import materialize


def summarize_constraint_violations(violations: DataFrame, tables: Tables) -> DataFrame:
    """Count table rows, violations and distinct violating values per integrity rule, including rules that pass."""
    rule_rows = [(rule.kind, rule.table, rule.column) for rule in INTEGRITY_RULES]
    rules = create_local_dataframe(
        violations.sparkSession,
        rule_rows,
        columns(**dict.fromkeys(RULE_COLUMNS, STRING)),
    )
    row_counts = union_all(
        tables[name].select(lit(name).alias("table_name")) for name in TABLES
    )
    row_counts = row_counts.groupBy("table_name").agg(count("*").alias("n_rows"))
    violation_counts = violations.groupBy(*RULE_COLUMNS).agg(
        count("*").alias("n_violations"), count_distinct("value").alias("n_values")
    )
    summary = rules.join(row_counts, "table_name", "left").join(
        violation_counts, list(RULE_COLUMNS), "left"
    )
    return summary.select(*RULE_COLUMNS, "n_rows", "n_violations", "n_values").fillna(0)


def implausible_dates(
    recipient_demo: DataFrame, transplants: DataFrame, labs: DataFrame
) -> DataFrame:
    """Find events dated before the patient's birth or after their death, with one row per violated rule."""

    def select_events(
        df: DataFrame, kind: str, id_col: str, date_col: str
    ) -> DataFrame:
        return df.select(lit(kind), id_col, "patient_id", date_col).toDF(
            "kind", "row_id", "patient_id", "event_date"
        )

    def check_limit(rule_suffix: str, limit_col: str, direction: int) -> Column:
        days_off = datediff("event_date", limit_col) * direction
        rule_name = concat("kind", lit(rule_suffix))
        return struct(
            rule_name.alias("rule"),
            col(limit_col).alias("limit_date"),
            days_off.alias("days_off"),
        )

    events = union_all(
        [
            select_events(labs, "lab", "lab_id", "date_of_lab"),
            select_events(transplants, "transplant", "transplant_id", "date_of_trans"),
            select_events(recipient_demo, "death", "patient_id", "date_of_death"),
        ]
    )
    event_date = col("event_date")
    is_outside_lifespan = (event_date < col("date_of_birth")) | (
        event_date > col("date_of_death")
    )
    invalid_events = lookup_join(events, recipient_demo, "patient_id").filter(
        is_outside_lifespan
    )
    checks = array(
        check_limit("_before_birth", "date_of_birth", -1),
        check_limit("_after_death", "date_of_death", 1),
    )
    violations = invalid_events.select("*", inline(checks)).filter(col("days_off") > 0)
    return violations.select(
        "rule", "row_id", "patient_id", "event_date", "limit_date", "days_off"
    )


def find_lab_outliers(labs: DataFrame, one_in: int = 200) -> DataFrame:
    """Find results beyond each analyte's k-th smallest or k-th largest value, where ``k = ceil(n / one_in)``."""
    value = col("analyte_value")
    results = labs.filter(is_finite(value)).select(
        "lab_id", "patient_id", "analyte", value
    )
    limits = values_at_ranks(
        histogram(results, ["analyte"], "analyte_value"),
        ["analyte"],
        low_limit=lambda n: ceil(n / one_in),
        high_limit=lambda n: n + 1 - ceil(n / one_in),
    )
    side = when(value < col("low_limit"), "low").when(value > col("high_limit"), "high")
    # Materialize the limits so that Spark knows they are small up front and does not shuffle the labs.
    with_limits = lookup_join(results, materialize(limits), "analyte")
    return with_limits.filter(side.isNotNull()).select(
        *results.columns, side.alias("side"), "low_limit", "high_limit"
    )


def find_lab_spikes(labs: DataFrame, factor: float = 5.0) -> DataFrame:
    """Find results at least ``factor`` times above, or below, both the patient's previous and next positive result.

    A misplaced decimal point in a low value is not a population outlier, but stands out in the patient's time series.
    """
    value = col("analyte_value")
    previous_value = col("previous_value")
    next_value = col("next_value")

    def add_adjacent_values(results: DataFrame, series: WindowedSeries) -> DataFrame:
        with_adjacent = series.with_next(
            series.with_previous(results, "previous", struct(value)),
            "next",
            struct(value),
        )
        adjacent_cols = (
            col(f"{name}.analyte_value").alias(f"{name}_value")
            for name in ("previous", "next")
        )
        return with_adjacent.select(*results.columns, *adjacent_cols)

    lab_series = apply_per_series(
        measured(labs, positive=True),
        SERIES_KEYS,
        ["date_of_lab", "lab_id"],
        add_adjacent_values,
    )
    is_high = (value >= factor * previous_value) & (value >= factor * next_value)
    is_low = (value * factor <= previous_value) & (value * factor <= next_value)
    return lab_series.filter(is_high | is_low).withColumn(
        "side", when(is_high, "high").otherwise("low")
    )


def count_date_values(tables: Tables) -> DataFrame:
    """Count rows per value of each date column, including null. For transplants, also count the rows with a donor."""

    def count_values(table_name: str, column_name: str) -> DataFrame:
        group_cols = (
            lit(table_name).alias("table_name"),
            lit(column_name).alias("column_name"),
            col(column_name).alias("date_value"),
        )
        n_linked = (
            count("donor_id") if table_name == "transplants" else lit(None).cast("long")
        )
        return (
            tables[table_name]
            .groupBy(*group_cols)
            .agg(count("*").alias("n_rows"), n_linked.alias("n_linked"))
        )

    fields = ((name, field) for name, schema in SCHEMAS.items() for field in schema)
    return union_all(
        count_values(name, field.name)
        for name, field in fields
        if field.dataType == DATE
    )
