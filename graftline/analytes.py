"""Supported analytes and their column headers in wide-format lab files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

PATIENT_HEADING = "PAT_MRN_ID"

# Maps lab header codes to stored analyte names, in load order.
LAB_CODES = {
    "NA": "sodium",
    "CREAT": "creatinine",
    "BILT": "total_bilirubin",
    "AST": "ast",
    "ALT": "alt",
    "ALK_PHOS": "alk_phos",
    "ALB": "albumin",
    "HGB": "hemoglobin",
    "HCT": "hematocrit",
    "aPTT": "aptt",
    "PT": "pt",
    "INR": "inr",
    "HBA1C": "hba1c",
    "PLATELETS": "platelets",
    "LYMPH": "lymphocytes",
    "eGFR": "egfr",
    "AFP": "afp",
    "WBC": "wbc",
    "NEUTROPHIL": "neutrophils",
}

# The five tests of a routine follow-up visit.
PANEL = ("sodium", "creatinine", "total_bilirubin", "hemoglobin", "albumin")

# Each analyte takes two columns in a wide file, and Spark's CSV reader is limited to 20,480 columns.
MAX_ANALYTES = 10_000


@dataclass(frozen=True)
class Analyte:
    """A stored analyte name and its code in lab column headers."""

    name: str
    code: str

    @property
    def time_heading(self) -> str:
        return f"{self.code}_LAB_DATE"

    @property
    def result_headings(self) -> tuple[str, str]:
        """Accepted headers for the result column. The first takes precedence if a file has both."""
        return f"{self.code}_LAB_RESULT", f"{self.code}_RESULT"


ANALYTES = tuple(Analyte(name, code) for code, name in LAB_CODES.items())


def analytes_from_map(analyte_map: DataFrame) -> tuple[Analyte, ...]:
    """Read analytes from a configuration table (``analyte``, ``lab_code``, ``map_order``), in load order."""
    rows = analyte_map.select("map_order", "analyte", "lab_code").take(MAX_ANALYTES + 1)
    if len(rows) > MAX_ANALYTES:
        raise ValueError(
            f"An analyte map describes the columns of one file and cannot exceed {MAX_ANALYTES} rows"
        )
    return tuple(Analyte(name, code) for _, name, code in sorted(rows))
