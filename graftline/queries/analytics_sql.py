"""DuckDB reference queries for the clinical analytics. Sketch-based estimates have no exact SQL equivalent."""

from graftline import analytes
from graftline.queries.common_sql import (
    VALID_LABS_CTE,
    PANEL,
    extract_blood_type_part,
    rh,
    sex,
    strip_whitespace,
)

_FOLLOW_UP_END = "DATE '2025-12-31'"
_FIRST_TRANSPLANT_CTE = "first_days AS (SELECT patient_id, min(date_of_trans) AS first_day FROM transplants GROUP BY ALL)"
_QUALIFY_LATEST_PER_DAY = "QUALIFY row_number() OVER (PARTITION BY patient_id, analyte, date_of_lab ORDER BY lab_id DESC) = 1"


def _pivot_latest_values(*analyte_names: str) -> str:
    return ", ".join(
        f"last(analyte_value ORDER BY date_of_lab, lab_id) FILTER (analyte = '{name}') AS {name}"
        for name in analyte_names
    )


LATEST_LAB_MATRIX = f"""
WITH {VALID_LABS_CTE},
latest AS (
    FROM measured WHERE analyte IN {tuple(analytes.LAB_CODES.values())}
    QUALIFY row_number() OVER (PARTITION BY patient_id, analyte ORDER BY date_of_lab DESC, lab_id DESC) = 1
)
SELECT patient_id, {_pivot_latest_values(*analytes.LAB_CODES.values())},
       count(*)::INT AS n_analytes, max(date_of_lab) AS newest_date, min(date_of_lab) AS oldest_date
FROM latest GROUP BY patient_id
"""

MELD_SCORES = f"""
WITH {VALID_LABS_CTE},
days AS (
    SELECT patient_id, date_of_lab, {_pivot_latest_values("total_bilirubin", "creatinine", "inr")}
    FROM measured WHERE analyte_value > 0 GROUP BY patient_id, date_of_lab
)
SELECT *, least(40, 3.78 * ln(greatest(total_bilirubin / 17.1, 1)) + 9.57 * ln(least(greatest(creatinine / 88.4, 1), 4))
                    + 11.2 * ln(greatest(inr, 1)) + 6.43) AS meld
FROM days WHERE total_bilirubin + creatinine + inr IS NOT NULL
"""

ANALYTE_CORRELATIONS = f"""
WITH {VALID_LABS_CTE}, daily AS (FROM measured SEMI JOIN analyte_map USING (analyte) {_QUALIFY_LATEST_PER_DAY})
SELECT a.analyte AS analyte_a, b.analyte AS analyte_b, count(*) AS n_pairs,
       CASE WHEN min(a.analyte_value) < max(a.analyte_value) AND min(b.analyte_value) < max(b.analyte_value)
            THEN corr(a.analyte_value, b.analyte_value) END AS correlation
FROM daily a JOIN daily b USING (patient_id, date_of_lab) WHERE a.analyte < b.analyte GROUP BY a.analyte, b.analyte
"""

LAB_CHANGES = f"""
WITH {VALID_LABS_CTE}
SELECT *, analyte_value - previous_value AS change, analyte_value / nullif(previous_value, 0) AS ratio
FROM (
    SELECT *, lag(analyte_value) OVER w AS previous_value, (date_of_lab - lag(date_of_lab) OVER w)::INT AS days_since
    FROM measured WINDOW w AS (PARTITION BY patient_id, analyte ORDER BY date_of_lab, lab_id)
)
"""

ROLLING_LAB_STATS = f"""
WITH {VALID_LABS_CTE}
SELECT patient_id, analyte, date_of_lab, count(*) OVER w AS n_results, avg(analyte_value) OVER w AS mean_value,
       min(analyte_value) OVER w AS min_value, max(analyte_value) OVER w AS max_value
FROM measured WHERE analyte_value > 0
WINDOW w AS (PARTITION BY patient_id, analyte ORDER BY date_of_lab RANGE INTERVAL 29 DAYS PRECEDING)
{_QUALIFY_LATEST_PER_DAY}
"""

LAB_TRENDS = f"""
WITH {VALID_LABS_CTE}, {_FIRST_TRANSPLANT_CTE}
SELECT * EXCLUDE (slope), CASE WHEN abs(slope) < 1e-6 THEN 0 ELSE slope END AS slope_per_year
FROM (
    SELECT patient_id, analyte, count(*) AS n_results, min(date_of_lab) AS first_date, max(date_of_lab) AS last_date,
           regr_slope(analyte_value, (date_of_lab - first_day) / 365.25) AS slope
    FROM measured JOIN first_days USING (patient_id) WHERE date_of_lab >= first_day + 90
    GROUP BY ALL HAVING count(DISTINCT date_of_lab) >= 3
)
"""

_FORWARD_FILLED_COLUMNS = ", ".join(
    f"last_value({name} IGNORE NULLS) OVER w AS {name}" for name in analytes.PANEL
)

MONTHLY_LAB_GRID = f"""
WITH {VALID_LABS_CTE},
months AS (
    SELECT patient_id, date_trunc('month', date_of_lab)::DATE AS month_start, count(*) AS n,
           {_pivot_latest_values(*analytes.PANEL)}
    FROM measured WHERE analyte IN {PANEL} GROUP BY patient_id, month_start
),
grid AS (
    SELECT patient_id,
           unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
    FROM months GROUP BY patient_id
)
SELECT patient_id, month_start, {_FORWARD_FILLED_COLUMNS}, coalesce(n, 0) AS n_results
FROM grid LEFT JOIN months USING (patient_id, month_start) WINDOW w AS (PARTITION BY patient_id ORDER BY month_start)
"""

ABNORMAL_LAB_EPISODES = f"""
WITH {VALID_LABS_CTE},
judged AS (
    SELECT *, CASE WHEN analyte_value < normal_low THEN 'low' WHEN analyte_value > normal_high THEN 'high' END AS side
    FROM measured JOIN analyte_map USING (analyte)
),
runs AS (
    SELECT *, lead(date_of_lab) OVER series AS after, row_number() OVER series - row_number() OVER same_side AS run
    FROM judged
    WINDOW series AS (PARTITION BY patient_id, analyte ORDER BY date_of_lab, lab_id),
           same_side AS (PARTITION BY patient_id, analyte, side ORDER BY date_of_lab, lab_id)
)
SELECT first(lab_id ORDER BY date_of_lab, lab_id) AS first_lab_id, patient_id, analyte, side,
       min(date_of_lab) AS start_date, max(date_of_lab) AS end_date, count(*) AS n_results,
       CASE side WHEN 'low' THEN min(analyte_value) ELSE max(analyte_value) END AS worst_value,
       last(after ORDER BY date_of_lab, lab_id) AS next_date
FROM runs WHERE side IS NOT NULL GROUP BY patient_id, analyte, side, run
"""

PRE_TRANSPLANT_LABS = f"""
WITH {VALID_LABS_CTE}
SELECT transplant_id, analyte, patient_id, date_of_lab, analyte_value,
       (date_of_trans - date_of_lab)::INT AS days_before,
       count(*) OVER (PARTITION BY transplant_id, analyte) AS n_results
FROM transplants JOIN measured USING (patient_id) WHERE days_before BETWEEN 1 AND 90
QUALIFY row_number() OVER (PARTITION BY transplant_id, analyte ORDER BY date_of_lab DESC, lab_id DESC) = 1
"""

POST_TRANSPLANT_COURSE = f"""
WITH {VALID_LABS_CTE},
operations AS (
    FROM transplants QUALIFY row_number() OVER (PARTITION BY patient_id, date_of_trans ORDER BY transplant_id DESC) = 1
),
assigned AS (
    SELECT m.*, tx_donor_type, date_of_lab - date_of_trans AS elapsed
    FROM measured m ASOF JOIN operations o ON m.patient_id = o.patient_id AND date_of_lab >= date_of_trans
)
SELECT tx_donor_type AS donor_type, analyte,
       CASE WHEN elapsed < 8 THEN 0 WHEN elapsed < 31 THEN 8 WHEN elapsed < 91 THEN 31 WHEN elapsed < 366 THEN 91
            WHEN elapsed < 1826 THEN 366 ELSE 1826 END AS from_day,
       count(*) AS n_results, count(DISTINCT patient_id) AS n_patients,
       min(analyte_value) AS min_value, median(analyte_value) AS median_value, max(analyte_value) AS max_value
FROM assigned GROUP BY ALL
"""

TRANSPLANT_FEATURES = f"""
WITH {VALID_LABS_CTE},
baseline AS (
    SELECT transplant_id, count(DISTINCT date_of_lab) AS n_days, {_pivot_latest_values(*analytes.PANEL, "inr")}
    FROM transplants JOIN measured USING (patient_id) WHERE date_of_trans - date_of_lab BETWEEN 1 AND 90
    GROUP BY transplant_id
)
SELECT t.transplant_id, t.patient_id, tx_donor_type AS donor_type, tx_graft_type AS graft_type, tx_multiorgan,
       CASE WHEN r.date_of_birth <= date_of_trans THEN (date_of_trans - r.date_of_birth) / 365.25 END AS recipient_age,
       CASE WHEN d.date_of_birth <= date_of_trans THEN (date_of_trans - d.date_of_birth) / 365.25 END AS donor_age,
       (SELECT count(DISTINCT e.date_of_trans) FROM transplants e
        WHERE e.patient_id = t.patient_id AND e.date_of_trans < t.date_of_trans) AS n_prior_transplants,
       coalesce(n_days, 0) AS n_lab_days, b.* EXCLUDE (transplant_id, n_days)
FROM transplants t
LEFT JOIN recipient_demo r ON r.patient_id = t.patient_id
LEFT JOIN donors d ON d.donor_id = t.donor_id
LEFT JOIN baseline b ON b.transplant_id = t.transplant_id
"""

TRANSPLANT_DASHBOARD = """
WITH operations AS (
    SELECT year(date_of_trans)::INT AS tx_year, tx_donor_type AS donor_type, tx_graft_type AS graft_type, patient_id,
           tx_multiorgan, donor_id IN (SELECT donor_id FROM donors) AS linked
    FROM transplants
)
SELECT grouping(tx_year, donor_type, graft_type)::INT AS level, tx_year, donor_type, graft_type,
       count(*) AS n_transplants, count(DISTINCT patient_id) AS n_recipients,
       count(*) FILTER (tx_multiorgan = 1) AS n_multiorgan, count(*) FILTER (linked) AS n_linked
FROM operations GROUP BY CUBE (tx_year, donor_type, graft_type) HAVING count(*) > 0
"""

DONOR_PROFILE = f"""
WITH used AS (SELECT donor_id, min(date_of_trans) AS first_use FROM transplants GROUP BY ALL)
SELECT year(first_use)::INT AS tx_year, nullif(lower({strip_whitespace("donor_cod")}), '') AS cause, count(*) AS n_donors,
       count(*) FILTER (donor_sex = 'Female') AS n_female,
       median((first_use - date_of_birth) / 365.25) FILTER (date_of_birth <= first_use) AS median_age
FROM donors JOIN used USING (donor_id) GROUP BY ALL
"""

NORMALIZE_RECIPIENT_CODES = f"""
SELECT patient_id, {sex("sex")} AS sex,
       coalesce({extract_blood_type_part("bloodtype", 1)}, nullif(upper({strip_whitespace("bloodtype")}), '')) AS bloodtype,
       coalesce({rh("blood_rh")}, {extract_blood_type_part("bloodtype", 2)}) AS blood_rh
FROM recipient_demo
"""

BLOOD_GROUP_MATCHES = f"""
SELECT *, CASE WHEN donor_group IS NULL OR recipient_group IS NULL THEN 'unknown'
               WHEN donor_group = recipient_group THEN 'identical'
               WHEN donor_group = 'O' OR recipient_group = 'AB' THEN 'compatible'
               ELSE 'incompatible' END AS abo_match
FROM (
    SELECT transplant_id, t.patient_id, donor_id,
           {extract_blood_type_part("donor_bloodtype", 1)} AS donor_group, {extract_blood_type_part("bloodtype", 1)} AS recipient_group
    FROM transplants t JOIN donors USING (donor_id) LEFT JOIN recipient_demo r ON r.patient_id = t.patient_id
)
"""

LOW_EGFR_COHORT = f"""
WITH {VALID_LABS_CTE}, {_FIRST_TRANSPLANT_CTE},
days AS (
    FROM measured JOIN first_days USING (patient_id) LEFT JOIN recipient_demo USING (patient_id)
    WHERE analyte = 'egfr' AND date_of_lab > first_day AND date_of_death IS NULL {_QUALIFY_LATEST_PER_DAY}
)
SELECT patient_id, min(date_of_lab) AS low_since, max(date_of_lab) AS latest_date,
       last(analyte_value ORDER BY date_of_lab) AS latest_value, count(*) AS n_days
FROM (FROM days QUALIFY max(analyte_value) OVER (PARTITION BY patient_id ORDER BY date_of_lab DESC) < 60)
GROUP BY patient_id HAVING latest_date - low_since >= 90
"""

OVERDUE_FOLLOW_UP = f"""
WITH {VALID_LABS_CTE}, {_FIRST_TRANSPLANT_CTE},
due AS (
    SELECT patient_id, first_day, unnest({list(analytes.PANEL)}) AS analyte
    FROM first_days LEFT JOIN recipient_demo USING (patient_id)
    WHERE first_day <= {_FOLLOW_UP_END} AND (date_of_death IS NULL OR date_of_death > {_FOLLOW_UP_END})
),
done AS (
    SELECT patient_id, analyte, max(date_of_lab) AS last_date FROM measured WHERE date_of_lab <= {_FOLLOW_UP_END} GROUP BY ALL
)
SELECT patient_id, analyte, last_date, ({_FOLLOW_UP_END} - coalesce(last_date, first_day))::INT AS days_waiting
FROM due LEFT JOIN done USING (patient_id, analyte) WHERE days_waiting > 365
"""

PATIENT_TIMELINES = """
WITH events(patient_id, event_date, event_type, place) AS (
    SELECT patient_id, date_of_birth, 'birth', 1 FROM recipient_demo
    UNION ALL SELECT patient_id, date_of_trans, 'transplant', 2 FROM transplants
    UNION ALL SELECT patient_id, date_of_lab, 'labs', 3 FROM labs
    UNION ALL SELECT patient_id, date_of_death, 'death', 4 FROM recipient_demo
),
counted AS (SELECT *, count(*) AS n_rows FROM events WHERE event_date IS NOT NULL GROUP BY ALL)
SELECT e.patient_id, row_number() OVER (PARTITION BY e.patient_id ORDER BY event_date, place) AS event_no,
       event_date, event_type, n_rows, (event_date - date_of_trans)::INT AS days_since_transplant
FROM counted e ASOF LEFT JOIN transplants t ON e.patient_id = t.patient_id AND event_date >= date_of_trans
"""

GRAFT_OUTCOMES = f"""
WITH grafts AS (
    SELECT min(transplant_id) AS transplant_id, patient_id, date_of_trans,
           (row_number() OVER w)::INT AS graft_no, lead(date_of_trans) OVER w AS next_graft
    FROM transplants WHERE date_of_trans <= {_FOLLOW_UP_END} GROUP BY patient_id, date_of_trans
    WINDOW w AS (PARTITION BY patient_id ORDER BY date_of_trans)
),
endings(transplant_id, end_date, outcome, place) AS (
    SELECT transplant_id, next_graft, 'retransplant', 1 FROM grafts WHERE next_graft IS NOT NULL
    UNION ALL
    SELECT transplant_id, date_of_death, 'death', 2
    FROM grafts JOIN recipient_demo USING (patient_id) WHERE date_of_death >= date_of_trans
    UNION ALL
    SELECT transplant_id, {_FOLLOW_UP_END}, 'ongoing', 3 FROM grafts
)
SELECT * EXCLUDE (next_graft, place), (end_date - date_of_trans)::INT AS graft_days
FROM grafts JOIN endings USING (transplant_id)
QUALIFY row_number() OVER (PARTITION BY transplant_id ORDER BY end_date, place) = 1
"""

SURVIVAL_CURVES = f"""
WITH firsts AS (
    FROM transplants QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY date_of_trans, transplant_id) = 1
),
times AS (
    SELECT tx_donor_type AS donor_type, coalesce(date_of_death <= {_FOLLOW_UP_END}, false) AS died,
           (CASE WHEN died THEN date_of_death ELSE {_FOLLOW_UP_END} END - date_of_trans)::INT AS days
    FROM firsts JOIN recipient_demo USING (patient_id)
    WHERE date_of_trans <= {_FOLLOW_UP_END} AND coalesce(date_of_death >= date_of_trans, true)
),
steps AS (
    SELECT donor_type, days, (sum(count(*)) OVER (PARTITION BY donor_type ORDER BY days DESC))::BIGINT AS n_at_risk,
           count(*) FILTER (died) AS n_deaths, count(*) FILTER (NOT died) AS n_censored
    FROM times GROUP BY donor_type, days
)
SELECT *, product(1 - n_deaths / n_at_risk) OVER (PARTITION BY donor_type ORDER BY days) AS survival FROM steps
"""
