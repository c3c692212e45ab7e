"""Normalize sex, blood group, Rh factor and identifier values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    split,
    transform,
    upper,
    when,
)

from graftline.functions.cells import blank_to_null, strip

# Canonical codes mapped to their accepted lowercase spellings.
SEX_SPELLINGS = {"Male": ("m", "male"), "Female": ("f", "female")}
RH_SPELLINGS = {"+": ("positive", "pos", "+"), "-": ("negative", "neg", "-")}

# An ABO group with an optional Rh sign.
_BLOOD_TYPE_PATTERN = r"\A(AB|A|B|O)\p{IsWhite_Space}*([+-]?)\z"


def normalize_sex(text: Column) -> Column:
    """Normalize to ``Male`` or ``Female``. Other values are kept and converted to title case."""
    return coalesce(_map_to_code(text, SEX_SPELLINGS), _title_case(blank_to_null(text)))


def normalize_rh(text: Column) -> Column:
    """Normalize an Rh factor to ``+`` or ``-``, or null if unrecognized."""
    return _map_to_code(text, RH_SPELLINGS)


def abo_group(blood_type: Column) -> Column:
    """Extract the ABO group (A, B, AB or O) without the Rh sign, or null if unrecognized."""
    return _extract_blood_type_part(blood_type, 1)


def split_blood_type(blood_type: Column, rh: Column) -> tuple[Column, Column]:
    """Split a blood type into its blood group and Rh sign.

    A valid ``rh`` takes precedence over a sign after the group. Text that is not an ABO group is kept, in uppercase.
    """
    group = coalesce(abo_group(blood_type), upper(blank_to_null(blood_type)))
    return group, coalesce(normalize_rh(rh), _extract_blood_type_part(blood_type, 2))


def id_digits(identifier: Column) -> Column:
    """Extract the first run of digits in an identifier as an integer: ``DN-0042`` is 42."""
    return regexp_substr(identifier, lit(r"\d+")).try_cast("long")


def canonical_id(identifier: Column) -> Column:
    """Strip surrounding whitespace and the ``.0`` suffix that spreadsheets append, preserving leading zeros."""
    return regexp_replace(strip(identifier), r"\.0\z", "")


def _map_to_code(text: Column, spellings: Mapping[str, Sequence[str]]) -> Column:
    normalized = lower(strip(text))
    return coalesce(
        *(when(normalized.isin(*aliases), code) for code, aliases in spellings.items())
    )


def _extract_blood_type_part(blood_type: Column, group_index: int) -> Column:
    return nullif(
        regexp_extract(upper(strip(blood_type)), _BLOOD_TYPE_PATTERN, group_index),
        lit(""),
    )


def _title_case(text: Column) -> Column:
    # initcap treats only spaces as word boundaries, so first split wherever a letter follows a non-letter.
    return array_join(transform(split(text, r"(?<=\P{L})(?=\p{L})"), initcap), "")
