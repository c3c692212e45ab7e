"""DuckDB SQL batch equivalents of the streaming jobs' final output tables."""

from graftline.queries.common_sql import (
    CHART_LINKS_CTE,
    LAB_PAIRS_CTE,
    MATCHED_RESULTS_CTE,
    VALID_LABS_CTE,
)

STREAM_LOAD_LABS = f"""
WITH {MATCHED_RESULTS_CTE} SELECT patient_id, timestamp_of_lab, analyte, analyte_value, date_of_lab FROM matched
"""

STREAM_LATEST_LABS = f"""
WITH {MATCHED_RESULTS_CTE}, {VALID_LABS_CTE}
SELECT patient_id, analyte, date_of_lab AS latest_date, timestamp_of_lab AS latest_time, analyte_value AS latest_value
FROM (FROM matched UNION ALL BY NAME FROM measured)
QUALIFY row_number() OVER (
    PARTITION BY patient_id, analyte
    ORDER BY date_of_lab DESC, lab_id DESC NULLS FIRST, timestamp_of_lab DESC, analyte_value DESC
) = 1
"""

STREAM_DAILY_LAB_VOLUME = f"""
WITH {LAB_PAIRS_CTE}
SELECT date_of_lab, analyte, count(*) AS n_results,
       count(*) FILTER (received_at > timestamp_of_lab + INTERVAL 48 HOURS) AS n_late,
       count(*) FILTER (timestamp_of_lab > received_at) AS n_future,
       min(analyte_value) AS min_value, max(analyte_value) AS max_value
FROM results GROUP BY ALL
"""

STREAM_CREATININE_ALERTS = f"""
WITH {LAB_PAIRS_CTE}
SELECT *, min(analyte_value) OVER (
    PARTITION BY patient_number ORDER BY timestamp_of_lab
    RANGE BETWEEN INTERVAL 168 HOURS PRECEDING AND INTERVAL 1 SECOND PRECEDING
) AS baseline
FROM (
    SELECT DISTINCT patient_number, timestamp_of_lab, analyte_value
    FROM results WHERE analyte = 'creatinine' AND analyte_value > 0 AND patient_number IS NOT NULL
)
QUALIFY analyte_value >= 1.5 * baseline
"""

STREAM_TESTING_EPISODES = f"""
WITH {LAB_PAIRS_CTE},
times AS (
    SELECT DISTINCT patient_number, timestamp_of_lab AS t
    FROM pairs WHERE patient_number IS NOT NULL AND timestamp_of_lab IS NOT NULL
),
marked AS (SELECT *, t > lag(t) OVER (PARTITION BY patient_number ORDER BY t) + INTERVAL 72 HOURS AS opens FROM times),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY patient_number ORDER BY t) AS episode FROM marked)
SELECT patient_number, min(t) AS first_time, max(t) AS last_time, count(*) AS n_times
FROM numbered GROUP BY patient_number, episode
"""

STREAM_DONOR_LINKS = f"""
WITH {CHART_LINKS_CTE}
SELECT transplant_id, patient_id, date_of_trans, max(donor_id) AS donor_id,
       first(source_file ORDER BY donor_id DESC, source_file) AS source_file, count(DISTINCT source_file) AS n_charts
FROM claims GROUP BY transplant_id, patient_id, date_of_trans
"""
