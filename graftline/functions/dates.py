"""Date arithmetic that does not depend on the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import datediff, expr, lit, when

DAYS_PER_YEAR = 365.25
SECONDS_PER_HOUR = 3600


def date_literal(value: date) -> Column:
    """Build a date literal via an ISO string, since ``lit`` would apply the JVM's time zone and calendar to a date."""
    return lit(value.isoformat()).cast("date")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to whole seconds since the Unix epoch."""
    return (timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")).cast("long")


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in fractional years, or null if the birth date is unknown or after ``as_of_date``."""
    return when(
        birth_date <= as_of_date, datediff(as_of_date, birth_date) / DAYS_PER_YEAR
    )
