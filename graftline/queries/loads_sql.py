"""DuckDB reference SQL for the load jobs. Jobs that decode PDF or CSV files have no SQL equivalent."""

from graftline.queries.common_sql import (
    CHARTS_CTE,
    LAB_PAIRS_CTE,
    MATCHED_RESULTS_CTE,
    REGISTRY_CTE,
    to_integer,
)

LOAD_REGISTRY = f"""
WITH {REGISTRY_CTE},
keyed AS (SELECT row_number() OVER (ORDER BY row_no) AS patient_id, 'recipient' AS patient_type, * FROM people),
operations AS (
    SELECT row_number() OVER (ORDER BY o.row_no, patient_id) AS transplant_id, patient_id,
           date_of_trans, organ, tx_multiorgan, tx_graft_type, tx_donor_type
    FROM operation_rows o JOIN keyed ON record_id = redcap_record_id
)
SELECT * EXCLUDE (row_no) FROM keyed LEFT JOIN operations USING (patient_id)
"""

LOAD_LABS = f"""
WITH {MATCHED_RESULTS_CTE}
SELECT (SELECT coalesce(max(lab_id), 0) FROM labs)
           + row_number() OVER (ORDER BY map_order, analyte, row_no, patient_id) AS lab_id,
       patient_id, timestamp_of_lab, date_of_lab, analyte, analyte_value
FROM matched
"""

LATEST_LABS_FROM_SOURCES = f"""
WITH {REGISTRY_CTE}, {LAB_PAIRS_CTE},
own AS (
    SELECT DISTINCT source_patient_id, analyte, timestamp_of_lab, date_of_lab, analyte_value
    FROM people JOIN results ON patient_number = {to_integer("source_patient_id")}
)
SELECT source_patient_id, analyte, timestamp_of_lab AS latest_time, date_of_lab AS latest_date,
       analyte_value AS latest_value, count(*) OVER (PARTITION BY source_patient_id, analyte) AS n_results
FROM own
QUALIFY row_number() OVER (PARTITION BY source_patient_id, analyte ORDER BY latest_time DESC, latest_value DESC) = 1
"""

UNPIVOT_LAB_EXTRACT = f"""
WITH {LAB_PAIRS_CTE}
SELECT row_no, analyte, patient_number, raw_time, raw_result, timestamp_of_lab, date_of_lab, analyte_value FROM pairs
"""

PARSE_DONOR_CHARTS = f"WITH {CHARTS_CTE} SELECT * FROM charts"
