"""Normalize column names and reshape source extracts into the layout the loads expect."""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, stack

from graftline.analytes import PATIENT_HEADING, Analyte
from graftline.errors import LayoutError
from graftline.functions.cells import to_integer
from graftline.operators.frames import column, select_without_inlining


def normalize_column_names(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Strip and lowercase the column names. Raises ``LayoutError`` on duplicates or missing required columns."""
    names = [name.strip().lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(names).items() if count > 1]:
        raise LayoutError(f"Repeated headings: {', '.join(duplicates)}")
    if missing := [name for name in required if name not in names]:
        raise LayoutError(f"Absent columns: {', '.join(missing)}")
    return df.toDF(*names)


@dataclass(frozen=True)
class ColumnPair:
    """The time and result columns for one analyte in a wide extract."""

    analyte: str
    time: str
    result: str


@dataclass(frozen=True)
class WideLayout:
    """A wide extract's patient number column and its analyte column pairs, in load order."""

    patient: str
    pairs: tuple[ColumnPair, ...]


def find_patient_column(columns: Sequence[str]) -> str:
    """Return the name of the patient number column in a wide extract."""
    for name in (PATIENT_HEADING, PATIENT_HEADING.lower()):
        if name in columns:
            return name
    raise LayoutError(f"The lab extract has no {PATIENT_HEADING} column")


def resolve_wide_layout(
    columns: Sequence[str], analytes: Sequence[Analyte]
) -> WideLayout:
    """Find each analyte's column pair, skipping analytes that are missing either column.

    Column names are matched exactly. Extracts that passed through a database have all-lowercase names, which is
    detected from the patient column.
    """
    patient_col = find_patient_column(columns)
    match_case = str.lower if patient_col.islower() else str
    pairs = []
    for analyte in analytes:
        result_cols = [
            match_case(name)
            for name in analyte.result_headings
            if match_case(name) in columns
        ]
        if result_cols and match_case(analyte.time_heading) in columns:
            pairs.append(
                ColumnPair(
                    analyte.name, match_case(analyte.time_heading), result_cols[0]
                )
            )
    if not pairs:
        raise LayoutError(
            "The lab extract has no usable pair of a time and a result column"
        )
    return WideLayout(patient_col, tuple(pairs))


def unpivot_pairs(
    extract: DataFrame, analytes: Sequence[Analyte], *id_cols: str
) -> DataFrame:
    """Unpivot a wide extract to one row per input row and column pair, in a single scan with no shuffle.

    Returns ``id_cols``, ``patient_number``, ``analyte``, and the unparsed ``raw_time`` and ``raw_result``.
    Empty pairs are kept.
    """
    layout = resolve_wide_layout(extract.columns, analytes)
    stack_args = [
        expr
        for pair in layout.pairs
        for expr in (lit(pair.analyte), column(pair.time), column(pair.result))
    ]
    stacked = stack(lit(len(layout.pairs)), *stack_args).alias(
        "analyte", "raw_time", "raw_result"
    )
    with_patient_number = select_without_inlining(
        extract, "*", patient_number=to_integer(column(layout.patient))
    )
    return with_patient_number.select(*id_cols, "patient_number", stacked)
