"""Patient join keys for each source system.

The registry uses the exact source ID. Lab systems treat it as a number, so ``007`` is 7. Charts store it as text,
so leading zeros matter but a trailing ``.0`` does not. An unparseable ID matches no patient.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from graftline.functions.cells import to_integer
from graftline.functions.codes import canonical_id
from graftline.operators.frames import select_without_inlining
from graftline.operators.joins import lookup_join


def parse_patient_numbers(patients: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` and the parsed ``patient_number`` for patients whose source ID is an integer."""
    parsed_df = select_without_inlining(
        patients, *passthrough_cols, patient_number=to_integer(col("source_patient_id"))
    )
    return parsed_df.filter(col("patient_number").isNotNull())


def join_by_patient_number(
    df: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on ``patient_number`` to add ``patient_id``, producing one row per matching patient."""
    return lookup_join(
        df, parse_patient_numbers(patients, "patient_id"), "patient_number", how
    )


def chart_ids(patients: DataFrame) -> DataFrame:
    """Map each ``patient_id`` to the ``recipient_source_id`` that identifies the patient in charts."""
    return patients.select(
        "patient_id",
        canonical_id(col("source_patient_id")).alias("recipient_source_id"),
    )


def add_recipient_source_id(
    transplants: DataFrame, patients: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``recipient_source_id``, the join key that a chart must match to be linked to a transplant."""
    return lookup_join(transplants, chart_ids(patients), "patient_id", how)
