"""DuckDB reference SQL for the standard reports."""

from graftline.queries.common_sql import PANEL
from graftline.schema import TABLES

LATEST_LABS = """
SELECT DISTINCT ON (patient_id, analyte) patient_id, analyte, analyte_value AS latest_value, date_of_lab AS latest_date
FROM labs ORDER BY patient_id, analyte, date_of_lab DESC NULLS LAST, lab_id DESC
"""

LATEST_LABS_FIRST_PAGE = f"{LATEST_LABS} LIMIT 15"

PATIENT_LATEST_PANEL = f"""
SELECT patient_id, analyte, latest_date AS latest_lab_date, latest_value AS analyte_value
FROM ({LATEST_LABS}) WHERE patient_id = 1 AND analyte IN {PANEL} ORDER BY analyte
"""

LAB_COUNTS = "SELECT analyte, count(*) AS n_rows FROM labs GROUP BY ALL ORDER BY n_rows DESC, analyte"

TRANSPLANT_DONOR_DETAILS = """
SELECT transplant_id, transplants.patient_id, date_of_trans, donor_id, donor_bloodtype, donor_sex
FROM transplants JOIN donors USING (donor_id) ORDER BY date_of_trans, transplant_id
"""

DONOR_RECIPIENT_LINKS = """
WITH chart_ids AS (SELECT donor_id, source_patient_id FROM donors JOIN patients USING (patient_id))
SELECT transplant_id AS tx_id, patient_id AS recipient_id, source_patient_id AS donor_id, date_of_trans AS tx_date,
       organ, tx_graft_type AS graft_type, tx_donor_type AS donor_type
FROM transplants JOIN chart_ids USING (donor_id) ORDER BY recipient_id, tx_id
"""

TRANSPLANT_VOLUME = """
SELECT tx_donor_type AS donor_type, tx_graft_type AS graft_type, count(*) AS transplant_count
FROM transplants GROUP BY ALL ORDER BY donor_type NULLS FIRST, transplant_count DESC, graft_type NULLS FIRST
"""

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in TABLES
)

TRANSPLANT_DONOR_PREVIEW = f"{TRANSPLANT_DONOR_DETAILS} LIMIT 5"

FIRST_DONOR_RECIPIENT_LINKS = f"{DONOR_RECIPIENT_LINKS} LIMIT 5"

QUERY_TABLES = """
SELECT patient_type, count(*) AS n_patients,
       count(*) FILTER (patient_id IN (SELECT patient_id FROM recipient_demo)) AS with_demographics,
       count(*) FILTER (patient_id IN (SELECT patient_id FROM transplants)) AS with_transplants,
       count(*) FILTER (patient_id IN (SELECT patient_id FROM donors)) AS with_chart,
       count(*) FILTER (patient_id IN (SELECT patient_id FROM labs)) AS with_labs
FROM patients GROUP BY patient_type
"""
