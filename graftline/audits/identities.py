"""Audits for patient numbers that are mistyped, shared, overused, or duplicates for the same person."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    flatten,
    inline,
    length,
    lit,
    overlay,
    reverse,
    sequence,
    struct,
    substr,
    transform,
)

from graftline.functions.cells import to_integer
from graftline.operators.components import connected_components
from graftline.operators.frames import column, select_without_inlining
from graftline.operators.identity import parse_patient_numbers
from graftline.operators.joins import lookup_join
from graftline.operators.reshape import find_patient_column
from graftline.plans import registry
from graftline.schema import RECIPIENT
from graftline.sources.scratch import materialize


def find_id_collisions(patients: DataFrame, extract: DataFrame) -> DataFrame:
    """Find patients whose source IDs parse to the same number, so that one lab row joins to all of them."""
    parsed = parse_patient_numbers(patients, "patient_id", "source_patient_id")
    patient_counts = parsed.groupBy("patient_number").agg(
        count("*").alias("n_patients"), F.min("patient_id").alias("first_patient_id")
    )
    collisions = patient_counts.filter(col("n_patients") > 1).join(
        _count_rows_per_patient_number(extract), "patient_number", "left"
    )
    return lookup_join(parsed, collisions, "patient_number").select(
        *parsed.columns,
        "n_patients",
        "first_patient_id",
        coalesce("n_rows", lit(0)).alias("n_extract_rows")
    )


def suggest_matches(extract: DataFrame, patients: DataFrame) -> DataFrame:
    """Return each unmatched lab patient number with all candidate patients one typo away, if any.

    Joins on the typo variants of each unmatched number (at most 189) to avoid a pairwise comparison. Spark estimates
    the exploded variants at the size of their input and would broadcast them, so the joins use strategy hints.
    """
    stored = parse_patient_numbers(patients, "patient_id")
    extract_counts = _count_rows_per_patient_number(extract).filter(
        col("patient_number") >= 0
    )
    # An anti-join would be pushed below the aggregation and sort all rows of a skewed key in one task.
    stored_numbers = stored.select("patient_number", lit(True).alias("is_stored"))
    unmatched = extract_counts.join(
        stored_numbers.hint("merge"), "patient_number", "left"
    ).filter(col("is_stored").isNull())
    unmatched = unmatched.select(col("patient_number").alias("lab_number"), "n_rows")
    variants = unmatched.select(
        "lab_number", inline(_typo_variants(col("lab_number").cast("string")))
    )
    # Join on strings so that a variant with a leading zero or beyond 64 bits simply has no match.
    stored_with_digits = stored.withColumn(
        "digits", col("patient_number").cast("string")
    )
    candidates = variants.join(stored_with_digits.hint("shuffle_hash"), "digits")
    suggestions = unmatched.join(candidates.hint("merge"), "lab_number", "left")
    return suggestions.select(
        "lab_number", "n_rows", "patient_id", "patient_number", "slip"
    )


def find_frequent_patient_numbers(
    extract: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find patient numbers on at least ``share`` of an extract's rows, such as placeholders and control samples.

    Builds a fixed-size frequent-items sketch in a single pass. The count error is less than ``tolerance`` times the
    total, and no number with a frequency below ``share - tolerance`` is returned.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must lie between 0 and the share")
    # The sketch's error is below 3.5 / max_items_tracked, which is less than half the tolerance.
    k = math.ceil(1 / (share - tolerance))
    max_items_tracked = math.ceil(8 / tolerance)
    top_k = call_function(
        "approx_top_k", col("patient_number"), lit(k), lit(max_items_tracked)
    )
    summary = _extract_patient_numbers(extract).agg(
        top_k.alias("top"), count("*").alias("n_total")
    )
    approx_counts = summary.select(
        inline("top").alias("patient_number", "approx_rows"), "n_total"
    )
    return approx_counts.filter(
        col("approx_rows") >= (share - tolerance / 2) * col("n_total")
    )


def resolve_identities(export: DataFrame, patients: DataFrame) -> DataFrame:
    """Group patient numbers that are linked by registry records, directly or transitively.

    Each person is identified by their smallest patient number; ``n_numbers`` and ``n_records`` are per-person counts.
    """
    exported = registry.filter_patient_rows(registry.parse_export(export)).select(
        "source_patient_id", "record_id"
    )
    stored = patients.filter(col("patient_type") == RECIPIENT).select(
        "source_patient_id", "redcap_record_id"
    )
    links = materialize(
        parse_patient_numbers(exported.union(stored), "record_id").distinct()
    )

    # Link each of a record's numbers to its smallest one, which connects them without generating all pairs.
    record_minimums = (
        links.dropna()
        .groupBy("record_id")
        .agg(F.min("patient_number").alias("smallest"))
    )
    edges = lookup_join(links, record_minimums, "record_id", "left").select(
        "patient_number", "smallest"
    )
    roots = connected_components(edges).toDF("patient_number", "root")

    # A record belongs to one component, so counting it only at its smallest number avoids double counting.
    is_smallest = col("patient_number") == col("smallest")
    record_counts = edges.groupBy("patient_number").agg(
        count_if(is_smallest).alias("n_own")
    )
    with_roots = record_counts.join(roots, "patient_number", "left")
    members = with_roots.withColumn("person_number", coalesce("root", "patient_number"))
    people = members.groupBy("person_number").agg(
        count("*").alias("n_numbers"), F.sum("n_own").alias("n_records")
    )
    return lookup_join(members, people, "person_number").select(
        "patient_number", *people.columns
    )


def _extract_patient_numbers(extract: DataFrame) -> DataFrame:
    return select_without_inlining(
        extract, patient_number=to_integer(column(find_patient_column(extract.columns)))
    ).dropna()


def _count_rows_per_patient_number(extract: DataFrame) -> DataFrame:
    return (
        _extract_patient_numbers(extract)
        .groupBy("patient_number")
        .agg(count("*").alias("n_rows"))
    )


def _typo_variants(digits: Column) -> Column:
    """Generate all single-digit substitutions and adjacent transpositions of ``digits``. Some equal the input."""

    def variants_at(position: Column) -> Column:
        def make_variant(kind: str, replacement: Column) -> Column:
            return struct(
                overlay(digits, replacement, position).alias("digits"),
                lit(kind).alias("slip"),
            )

        transposition = make_variant("swap", reverse(substr(digits, position, lit(2))))
        return array(
            transposition,
            *(make_variant("digit", lit(digit)) for digit in "0123456789")
        )

    return flatten(transform(sequence(lit(1), length(digits)), variants_at))
