"""DuckDB reference SQL for the parsing profiles of distinct raw values."""

from graftline.queries import common_sql as sql


def _parse_distinct_values(relation: str, raw_expr: str, parsed_expr: str) -> str:
    return f"SELECT *, {parsed_expr} AS value FROM (SELECT {raw_expr} AS text, count(*) AS n_cells FROM {relation} GROUP BY ALL)"


def _unpivot_lab_cells(suffix: str) -> str:
    return f"lab_extract UNPIVOT INCLUDE NULLS (cell FOR heading IN (COLUMNS('{suffix}$')))"


_EXTRACTED_CHART_FIELDS = f"(WITH {sql.CHARTS_CTE} FROM found JOIN (SELECT DISTINCT * FROM chart_texts) USING (source_file))"
_BLANK_CAUSE = "CASE WHEN contains(lower(chart_text), 'cause of death:') THEN '' END"

PATIENT_NUMBER_READINGS = _parse_distinct_values(
    "lab_extract", "pat_mrn_id", sql.to_integer("text")
)
MULTIORGAN_FLAG_READINGS = _parse_distinct_values(
    "registry_export", "tx_multiorgan", sql.number("text")
)
LAB_RESULT_READINGS = _parse_distinct_values(
    _unpivot_lab_cells("_result"), "cell", sql.result("text")
)
LAB_TIME_READINGS = f"SELECT *, value::DATE AS day FROM ({_parse_distinct_values(_unpivot_lab_cells('_date'), 'cell', sql.time('text'))})"
CHART_DATE_READINGS = _parse_distinct_values(
    _EXTRACTED_CHART_FIELDS, sql.strip_whitespace("transplant"), sql.day("text")
)
DONOR_ID_READINGS = _parse_distinct_values(
    _EXTRACTED_CHART_FIELDS,
    "donor",
    "try_cast(regexp_extract(text, '[0-9]+') AS BIGINT)",
)
CAUSE_OF_DEATH_READINGS = _parse_distinct_values(
    _EXTRACTED_CHART_FIELDS,
    f"coalesce({sql.strip_whitespace('cause')}, {_BLANK_CAUSE})",
    "nullif(text, '')",
)
SOURCE_ID_READINGS = _parse_distinct_values(
    "patients", "source_patient_id", sql.to_chart_id("text")
)
SEX_READINGS = _parse_distinct_values("recipient_demo", "sex", sql.sex("text"))
RH_READINGS = _parse_distinct_values("recipient_demo", "blood_rh", sql.rh("text"))
BLOOD_GROUP_READINGS = f"""
SELECT *, coalesce({sql.extract_blood_type_part("bloodtype", 1)}, upper(nullif({sql.strip_whitespace("bloodtype")}, ''))) AS blood_group,
       coalesce({sql.rh("blood_rh")}, {sql.extract_blood_type_part("bloodtype", 2)}) AS rh
FROM (SELECT bloodtype, blood_rh, count(*) AS n_cells FROM recipient_demo GROUP BY ALL)
"""
