"""DuckDB reference SQL for the results of the warehouse write operations."""

from graftline.queries.common_sql import (
    CHARTS_CTE,
    CHART_LINKS_CTE,
    MATCHED_RESULTS_CTE,
    VALID_LABS_CTE,
    REGISTRY_CTE,
)

_MERGED_PATIENTS_CTE = f"""{REGISTRY_CTE},
identified AS (
    SELECT patient_id, people.* FROM people JOIN patients USING (source_patient_id)
    UNION ALL
    SELECT (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY row_no), *
    FROM people ANTI JOIN patients USING (source_patient_id)
),
merged AS (
    SELECT patient_id, source_patient_id, 'recipient' AS patient_type, redcap_record_id FROM identified
    UNION ALL
    SELECT * FROM patients ANTI JOIN identified USING (patient_id)
)"""

UPSERT_PATIENTS = f"""
WITH {_MERGED_PATIENTS_CTE}
SELECT *, CASE WHEN patient_id NOT IN (SELECT patient_id FROM patients) THEN 'inserted'
               WHEN patient_id IN (SELECT patient_id FROM (FROM merged EXCEPT FROM patients)) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM merged
"""

UPSERT_DEMOGRAPHICS = f"""
WITH {_MERGED_PATIENTS_CTE},
demo AS (
    SELECT patient_id, date_of_birth, date_of_death, bloodtype, blood_rh, sex FROM identified
    UNION ALL
    SELECT * FROM recipient_demo ANTI JOIN identified USING (patient_id)
)
SELECT *, CASE WHEN patient_id NOT IN (SELECT patient_id FROM recipient_demo) THEN 'inserted'
               WHEN patient_id IN (SELECT patient_id FROM (FROM demo EXCEPT FROM recipient_demo)) THEN 'updated'
               ELSE 'unchanged' END AS action
FROM demo
"""

APPEND_TRANSPLANTS = f"""
WITH {_MERGED_PATIENTS_CTE}
SELECT (SELECT coalesce(max(transplant_id), 0) FROM transplants)
           + row_number() OVER (ORDER BY row_no, patient_id) AS transplant_id,
       row_no, patient_id, NULL::BIGINT AS donor_id, date_of_trans, organ, tx_multiorgan, tx_graft_type, tx_donor_type
FROM operation_rows JOIN merged ON record_id = redcap_record_id
"""

REGISTER_DONORS = f"""
WITH {CHARTS_CTE},
charted AS (SELECT raw_donor_id, donor_id, count(*) AS n_charts FROM charts WHERE donor_id IS NOT NULL GROUP BY ALL)
SELECT raw_donor_id, donor_id, CASE WHEN patient_type = 'donor' THEN patient_id END AS patient_id,
       CASE WHEN patient_type = 'donor' THEN 'known' ELSE 'conflict' END AS action, n_charts
FROM charted JOIN patients ON raw_donor_id = source_patient_id
UNION ALL
SELECT raw_donor_id, donor_id,
       (SELECT coalesce(max(patient_id), 0) FROM patients) + row_number() OVER (ORDER BY donor_id, raw_donor_id),
       'inserted', n_charts
FROM charted ANTI JOIN patients ON raw_donor_id = source_patient_id
"""

LINK_DONORS = f"""
WITH {CHART_LINKS_CTE}
SELECT t.transplant_id, t.patient_id, t.date_of_trans, t.donor_id AS old_donor_id,
       coalesce(max(c.donor_id), t.donor_id) AS donor_id, count(DISTINCT c.donor_id) AS n_claims
FROM transplants t LEFT JOIN claims c ON c.transplant_id = t.transplant_id
GROUP BY t.transplant_id, t.patient_id, t.date_of_trans, t.donor_id
"""

MERGE_NEW_LABS = f"""
WITH {MATCHED_RESULTS_CTE}
SELECT (SELECT coalesce(max(lab_id), 0) FROM labs)
           + row_number() OVER (ORDER BY map_order, analyte, row_no, patient_id) AS lab_id,
       patient_id, timestamp_of_lab, date_of_lab, analyte, analyte_value
FROM matched ANTI JOIN labs USING (patient_id, date_of_lab, analyte, analyte_value)
"""

REMOVE_REPEATED_LABS = f"""
WITH {VALID_LABS_CTE}
SELECT *, min(lab_id) OVER (PARTITION BY patient_id, date_of_lab, analyte, analyte_value) AS kept_lab_id
FROM measured QUALIFY lab_id <> kept_lab_id
"""

REMOVE_REPEATED_TRANSPLANTS = """
SELECT *, first_value(transplant_id) OVER (copies ORDER BY donor_id IS NULL, transplant_id) AS kept_transplant_id
FROM transplants
WINDOW copies AS (PARTITION BY patient_id, date_of_trans, organ, tx_multiorgan, tx_graft_type, tx_donor_type)
QUALIFY transplant_id <> kept_transplant_id AND count(DISTINCT donor_id) OVER copies <= 1
"""

CLUSTER_BY_PATIENT = """
SELECT 'labs' AS table_name, patient_id, count(*) AS n_rows,
       min(date_of_lab) AS first_date, max(date_of_lab) AS last_date
FROM labs GROUP BY patient_id
UNION ALL
SELECT 'transplants', patient_id, count(*), min(date_of_trans), max(date_of_trans) FROM transplants GROUP BY patient_id
"""
