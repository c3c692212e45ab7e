"""DuckDB SQL equivalents of the individual load steps."""

from graftline.queries.common_sql import (
    CHARTS_CTE,
    CHART_LINKS_CTE,
    MATCHED_RESULTS_CTE,
    PATIENT_NUMBERS_CTE,
    REGISTRY_CTE,
    to_integer,
)
from graftline.schema import PRIMARY_KEYS, REFERENCE, INTEGRITY_RULES

SCAN_REGISTRY_CSV = """
SELECT row_number() OVER (ORDER BY row_no) AS row_no, nullif(COLUMNS(* EXCLUDE (row_no)), '') FROM registry_export
"""

SCAN_WIDE_LABS_CSV = """
SELECT row_number() OVER (ORDER BY row_no) AS row_no, nullif(COLUMNS(* EXCLUDE (row_no, received_at)), '')
FROM lab_extract
"""

SCAN_CHART_FOLDER = """
SELECT source_file AS file_name, octet_length(pdf_bytes) AS n_bytes, sha256(pdf_bytes) AS sha256
FROM donor_charts WHERE source_file ILIKE '%.pdf' AND source_file NOT LIKE '%/%'
"""

TYPED_REGISTRY_ROWS = f"WITH {REGISTRY_CTE} SELECT * FROM registry"

REGISTRY_PATIENT_ROWS = f"""
WITH {REGISTRY_CTE}
SELECT row_no, record_id, source_patient_id, date_of_birth, date_of_death, bloodtype, blood_rh, sex FROM person_rows
"""

REGISTRY_TRANSPLANT_ROWS = f"""
WITH {REGISTRY_CTE}
SELECT row_no, record_id, date_of_trans, organ, tx_multiorgan, tx_graft_type, tx_donor_type FROM operation_rows
"""

EXPORTED_RECIPIENTS = f"WITH {REGISTRY_CTE} SELECT * FROM people"

IDENTIFIED_RECIPIENTS = f"""
WITH {REGISTRY_CTE}
SELECT people.*, p.patient_id IS NULL AS is_new,
       coalesce(p.patient_id, (SELECT coalesce(max(patient_id), 0) FROM patients)
                              + row_number() OVER (PARTITION BY p.patient_id ORDER BY row_no)) AS patient_id
FROM people LEFT JOIN patients p USING (source_patient_id)
"""

ATTACHED_TRANSPLANTS = f"""
SELECT o.*, patient_id FROM ({REGISTRY_TRANSPLANT_ROWS}) o JOIN patients ON record_id = redcap_record_id
"""

MATCHED_LAB_ROWS = f"""
WITH {PATIENT_NUMBERS_CTE}
SELECT row_no, pat_mrn_id, patient_number, patient_id
FROM lab_extract JOIN numbers ON patient_number = {to_integer("pat_mrn_id")}
"""

DISTINCT_LAB_RESULTS = (
    f"WITH {MATCHED_RESULTS_CTE} SELECT * EXCLUDE (map_order) FROM matched"
)

CHARTS_IN_LOAD_ORDER = f"""
WITH {CHARTS_CTE}
SELECT source_file, raw_donor_id, donor_id, row_number() OVER (ORDER BY donor_id, source_file) AS place
FROM charts WHERE donor_id IS NOT NULL
"""

CHART_RECIPIENTS = f"""
WITH {CHART_LINKS_CTE}
SELECT source_file, donor_id, recipient_source_id, date_of_trans, patient_id
FROM charts JOIN named USING (recipient_source_id) WHERE donor_id IS NOT NULL AND date_of_trans IS NOT NULL
"""

STAGED_DONORS = f"""
WITH {CHARTS_CTE}
SELECT donor_id, NULL::BIGINT AS patient_id, date_of_birth, donor_sex, donor_bloodtype, donor_blood_rh, donor_cod,
       NULL::BIGINT AS idx_first
FROM charts
"""

REPEATED_DONOR_KEYS = f"""
WITH {CHARTS_CTE}
SELECT donor_id, source_file FROM charts QUALIFY count(donor_id) OVER (PARTITION BY donor_id) > 1
"""

UNDATED_TRANSPLANTS = f"""
WITH {REGISTRY_CTE}
SELECT 'not_null' AS kind, 'transplants' AS table_name, 'date_of_trans' AS column_name,
       NULL::VARCHAR AS value, row_no AS row_id
FROM registry WHERE instrument = 'transplant_and_donor_information' AND date_of_trans IS NULL
"""

DANGLING_REFERENCES = " UNION ALL ".join(
    f"""SELECT 'reference' AS kind, '{rule.table}' AS table_name, '{rule.column}' AS column_name,
               {rule.column}::VARCHAR AS value, {PRIMARY_KEYS[rule.table]} AS row_id
        FROM {rule.table} ANTI JOIN {rule.parent} USING ({rule.column}) WHERE {rule.column} IS NOT NULL"""
    for rule in INTEGRITY_RULES
    if rule.kind == REFERENCE
)

RENUMBERED_LABS = """
SELECT patient_id, date_of_lab, lab_id,
       row_number() OVER (ORDER BY patient_id, date_of_lab NULLS FIRST, lab_id) AS new_lab_id
FROM labs
"""
