"""Parse registry and lab cells into typed values.

Invalid input returns null instead of raising, with ANSI mode on or off. Spark's casts are more permissive than
these rules (``0x1p3``, ``2020-3``, time zone suffixes), so a regex validates the text and the cast only converts
it. Each parser has a fast path for the format that nearly all cells use.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    find_in_set,
    lit,
    lower,
    ltrim,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    when,
)

from graftline.errors import LayoutError

# Tokens that exports use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")

# The characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

MONTHS = "january february march april may june july august september october november december".split()

# Supported date formats. Each has named groups for the year, the day, and the month (number, name or abbreviation).
DATE_PATTERNS = (
    r"(?<year>\d{4})-(?<month>\d\d)-(?<day>\d\d)",
    r"(?<month>\d\d?)/(?<day>\d\d?)/(?<year>\d{4})",
    r"(?<year>\d{4})(?<month>\d\d)(?<day>\d\d)",
    rf"(?<name>{'|'.join(MONTHS)}) (?<day>\d\d?), (?<year>\d{{4}})",
    rf"(?<day>\d\d?) (?<name>{'|'.join(month[:3] for month in MONTHS)}) (?<year>\d{{4}})",
)

# Tokens for user-defined date formats, such as d.M.yyyy. Non-letter characters are matched literally.
DATE_TOKEN_PATTERNS = {
    "yyyy": r"(?<year>\d{4})",
    "M": r"(?<month>\d\d?)",
    "MM": r"(?<month>\d\d)",
    "MMM": f"(?<name>{'|'.join(month[:3] for month in MONTHS)})",
    "MMMM": f"(?<name>{'|'.join(MONTHS)})",
    "d": r"(?<day>\d\d?)",
    "dd": r"(?<day>\d\d)",
}

# Used to extract the first number from a free-text result.
NUMBER_PATTERN = r"-?\d+(?:\.\d+)?"

_TIME_OF_DAY_PATTERN = (
    r"(?:(?-i:[ T])(?<minute>\d\d?:\d\d)(?:(?<second>:\d\d)(?:\.\d+)?)?)?"
)
_PLAIN_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d?:\d\d(?::\d\d)?)?\z"
_PLAIN_INTEGER_PATTERN = r"\A\d++\z"
_PLAIN_NUMBER_PATTERN = r"\A\d{1,15}+(?:\.\d++)?\z"
_MANTISSA_PATTERN = r"\A[+-]?(?=\.?\d)\d*+\.?\d*+"
_DECIMAL_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?\d+)?\z"
_ZERO_PATTERN = r"\A[+-]?(?=\.?0)0*+\.?0*+(?:[eE][+-]?\d+)?\z"
# Limit the exponent: rounding 1e-999999999 as a decimal would take minutes, and no integer is written that way.
_ROUNDABLE_PATTERN = rf"{_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})?\z"


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` leaves tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def blank_to_null(text: Column) -> Column:
    """Strip whitespace and convert empty strings to null."""
    return nullif(strip(text), lit(""))


def missing_to_null(cell: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Return null if the cell exactly matches a missing-value token, otherwise the cell unchanged."""
    return when(~cell.isin(*tokens), cell)


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity. Null input returns null."""
    return (number > float("-inf")) & (number < float("inf"))


def to_integer(cell: Column) -> Column:
    """Parse a decimal literal with an integral value that fits in 64 bits: ``007``, ``7.0`` and ``70e-1`` are all 7.

    Patient numbers above 2^53 would collide as doubles, so the text is rounded as a decimal. The value is
    integral if rounding leaves its significant digits unchanged.
    """
    text = strip(cell)
    rounded = text.try_cast("decimal(19, 0)").cast("string")
    return (
        when(cell.rlike(_PLAIN_INTEGER_PATTERN), cell)
        .when(text.rlike(_ZERO_PATTERN), "0")
        .when(
            text.rlike(_ROUNDABLE_PATTERN)
            & (_significant_digits(text) == _significant_digits(rounded)),
            rounded,
        )
        .try_cast("long")
    )


def to_number(cell: Column) -> Column:
    """Parse a cell as a double if the entire cell is a finite decimal literal."""
    text = strip(cell)
    return when(text.rlike(_DECIMAL_PATTERN), _parse_finite_number(text))


def to_result(cell: Column) -> Column:
    """Parse a lab result as a number, falling back to the first number in the text (``<0.4`` is 0.4)."""
    # Adding zero normalizes -0 to 0, which streaming state would otherwise treat as distinct values.
    value = (
        coalesce(
            to_number(cell),
            _parse_finite_number(regexp_substr(cell, lit(NUMBER_PATTERN))),
        )
        + 0.0
    )
    return when(cell.rlike(_PLAIN_NUMBER_PATTERN), cell.try_cast("double")).otherwise(
        value
    )


def to_time(cell: Column, spellings: Sequence[str] = ()) -> Column:
    """Parse a date with an optional time as a ``timestamp_ntz``, truncated to whole seconds.

    The custom formats in ``spellings`` are tried in order before ``DATE_PATTERNS``; the first valid date is used.
    Each format is rewritten to an ISO string and cast, because ``to_timestamp`` would apply the session time zone and
    shift times that fall in a daylight saving transition.
    """
    default_iso = when(cell.rlike(_PLAIN_TIMESTAMP_PATTERN), cell).otherwise(
        _to_iso_format(cell, DATE_PATTERNS)
    )
    custom_isos = (
        _to_iso_format(cell, [_date_format_to_regex(date_format)])
        for date_format in spellings
    )
    return coalesce(
        *(iso.try_cast("timestamp_ntz") for iso in (*custom_isos, default_iso))
    )


def to_date(cell: Column, spellings: Sequence[str] = ()) -> Column:
    """Parse a cell with :func:`to_time` and return the date part."""
    return to_time(cell, spellings).cast("date")


def _date_format_to_regex(date_format: str) -> str:
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    letter_tokens = [token for token in tokens if token.isascii() and token.isalpha()]
    if sorted(token[0] for token in letter_tokens) != ["M", "d", "y"] or not set(
        letter_tokens
    ) <= set(DATE_TOKEN_PATTERNS):
        raise LayoutError(
            f"The spelling {date_format} must name year, month and day once, by {' '.join(DATE_TOKEN_PATTERNS)}"
        )
    return "".join(
        DATE_TOKEN_PATTERNS.get(token) or re.escape(token) for token in tokens
    )


def _to_iso_format(cell: Column, date_patterns: Sequence[str]) -> Column:
    # Combine all patterns into one regex, suffixing group names with an index. Groups of unmatched patterns are empty.
    alternatives = "|".join(
        re.sub(r"\(\?<(\w+)>", rf"(?<\g<1>{index}>", regex)
        for index, regex in enumerate(date_patterns)
    )
    pattern = rf"(?i)\A(?:{alternatives.replace('(?<year', '(?!0000)(?<year')}){_TIME_OF_DAY_PATTERN}\z"
    year, month, day = (
        "".join(
            f"${{{group}}}" for group in re.findall(rf"<({part}\d+)>", alternatives)
        )
        for part in ("year", "month", "day")
    )
    text = strip(cell)
    template = concat(
        lit(f"{year}-{month}"),
        _month_name_to_number(text),
        lit(f"-{day} ${{minute}}${{second}}"),
    )
    return when(text.rlike(pattern), regexp_replace(text, pattern, template))


def _significant_digits(literal: Column) -> Column:
    return btrim(regexp_replace(literal, r"[eE].*|\D", ""), lit("0"))


def _parse_finite_number(literal: Column) -> Column:
    value = literal.try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def _month_name_to_number(text: Column) -> Column:
    """Return the number of the month named in the text, or an empty string if there is none."""
    abbreviation = lower(regexp_extract(text, "[A-Za-z]{3}", 0))
    month_number = find_in_set(
        abbreviation, lit(",".join(month[:3] for month in MONTHS))
    )
    return ltrim(month_number.cast("string"), lit("0"))
