"""DuckDB reference queries for the data-quality reports."""

from graftline.queries.common_sql import (
    CHART_LINKS_CTE,
    EXTRACT_NUMBERS_CTE,
    FIRST_NUMBER_PATTERN,
    LAB_PAIRS_CTE,
    PATIENT_NUMBERS_CTE,
    REGISTRY_CTE,
    to_integer,
    number,
    missing_to_null,
    strip_whitespace,
)
from graftline.schema import DEMOGRAPHICS, NOT_NULL, REFERENCE, INTEGRITY_RULES, UNIQUE

PROFILE_SOURCES = f"""
WITH cells AS (
    SELECT 'registry_export' AS table_name, column_name, cell
    FROM registry_export UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    UNION ALL
    SELECT 'lab_extract', column_name, cell
    FROM lab_extract UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_no, received_at))))
),
texts AS (SELECT table_name, column_name, {missing_to_null("cell")} AS written, count(*) AS n FROM cells GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (written IS NULL), 0)::BIGINT AS n_missing,
       count(written) AS n_distinct, max(length(written))::INT AS max_length,
       first(written ORDER BY n DESC, written) FILTER (written IS NOT NULL) AS commonest,
       coalesce(max(n) FILTER (written IS NOT NULL), 0) AS n_commonest
FROM texts GROUP BY ALL
"""

LAB_RESULT_FORMS = f"""
WITH {LAB_PAIRS_CTE},
texts AS (
    SELECT analyte, {strip_whitespace("raw_result")} AS written, count(*) AS n
    FROM raw_pairs WHERE raw_result IS NOT NULL GROUP BY ALL
)
SELECT analyte,
       CASE WHEN {number("written")} IS NOT NULL THEN 'plain'
            WHEN NOT regexp_matches(written, '[0-9]') THEN 'no_number'
            WHEN written[1] IN ('<', '>') THEN 'comparator'
            WHEN regexp_matches(regexp_replace(written, '{FIRST_NUMBER_PATTERN}', ''), '[0-9]') THEN 'several_numbers'
            ELSE 'annotated' END AS form,
       sum(n)::BIGINT AS n_cells, count(*) AS n_distinct, first(written ORDER BY n DESC, written) AS commonest
FROM texts GROUP BY ALL
"""

REGISTRY_REJECTS = f"""
WITH {REGISTRY_CTE},
judged AS (
    SELECT row_no, record_id, CASE instrument
        WHEN 'patient_information' THEN CASE
            WHEN source_patient_id IS NULL THEN 'no_source_id'
            WHEN row_no NOT IN (SELECT row_no FROM people) THEN 'later_patient_row' END
        WHEN 'transplant_and_donor_information' THEN CASE
            WHEN date_of_trans IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM person_rows p WHERE p.record_id = r.record_id) THEN 'no_parent'
            WHEN NOT EXISTS (FROM people WHERE redcap_record_id = r.record_id) THEN 'superseded_record' END
        ELSE 'other_instrument' END AS reason
    FROM registry r
)
SELECT * FROM judged WHERE reason IS NOT NULL
"""

_FIELD_VALUES = " UNION ALL ".join(
    f"""SELECT patient_id, '{field}' AS field, d.{field}::VARCHAR AS old_value, e.{field}::VARCHAR AS new_value
        FROM people e JOIN patients USING (source_patient_id) JOIN recipient_demo d USING (patient_id)"""
    for field in DEMOGRAPHICS
)

REGISTRY_CHANGES = f"""
WITH {REGISTRY_CTE}
SELECT *, CASE WHEN old_value IS NULL THEN 'filled' WHEN new_value IS NULL THEN 'wiped' ELSE 'changed' END AS change
FROM ({_FIELD_VALUES}) WHERE old_value IS DISTINCT FROM new_value
"""

LAB_LOAD_RECONCILIATION = f"""
WITH {LAB_PAIRS_CTE}, {PATIENT_NUMBERS_CTE},
holders AS (SELECT patient_number, count(*) AS n_patients FROM numbers GROUP BY ALL),
fates AS (
    SELECT analyte, n_patients, CASE
        WHEN n_patients IS NULL THEN 'unmatched'
        WHEN timestamp_of_lab IS NULL THEN 'bad_time'
        WHEN analyte_value IS NULL THEN 'bad_result'
        WHEN row_no > min(row_no) OVER (PARTITION BY patient_number, analyte, timestamp_of_lab, analyte_value)
            THEN 'repeated'
        ELSE 'kept' END AS fate
    FROM pairs LEFT JOIN holders USING (patient_number)
)
SELECT analyte, (SELECT count(*) FROM lab_extract) - count(fate) AS n_empty,
       count(*) FILTER (fate = 'unmatched') AS n_unmatched, count(*) FILTER (fate = 'bad_time') AS n_bad_time,
       count(*) FILTER (fate = 'bad_result') AS n_bad_result, count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'kept') AS n_kept,
       coalesce(sum(n_patients) FILTER (fate = 'kept'), 0)::BIGINT AS n_loaded
FROM analyte_map LEFT JOIN fates USING (analyte)
WHERE lower(lab_code) || '_lab_date' IN (SELECT column_name FROM (DESCRIBE lab_extract)) GROUP BY analyte
"""

CHART_LINK_AUDIT = f"""
WITH {CHART_LINKS_CTE},
effects AS (
    SELECT source_file, count(*) AS n, bool_or(winner > donor_id) AS loses,
           bool_or(stored_donor_id <> donor_id) AS overwrites
    FROM (SELECT *, max(donor_id) OVER (PARTITION BY transplant_id) AS winner FROM claims) GROUP BY ALL
)
SELECT source_file, donor_id, recipient_source_id, date_of_trans,
       CASE WHEN donor_id IS NULL THEN 'no_donor_id'
            WHEN recipient_source_id IS NULL THEN 'no_recipient_id'
            WHEN date_of_trans IS NULL THEN 'no_date'
            WHEN NOT EXISTS (FROM named n WHERE n.recipient_source_id = c.recipient_source_id) THEN 'unknown_recipient'
            WHEN n IS NULL THEN 'no_transplant'
            WHEN loses THEN 'outranked'
            WHEN overwrites THEN 'replaces'
            ELSE 'linked' END AS status,
       coalesce(n, 0) AS n_transplants
FROM charts c LEFT JOIN effects USING (source_file)
"""

NEAR_MISS_LINKS = f"""
WITH {CHART_LINKS_CTE},
nearest AS (
    SELECT source_file, c.donor_id, c.date_of_trans AS chart_date, transplant_id,
           (t.date_of_trans - c.date_of_trans)::INT AS days_off, t.donor_id AS stored_donor_id
    FROM charts c JOIN named USING (recipient_source_id) JOIN transplants t USING (patient_id)
    QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY abs(days_off), days_off, transplant_id) = 1
)
SELECT * FROM nearest WHERE donor_id IS NOT NULL AND abs(days_off) BETWEEN 1 AND 7
"""

SUGGEST_PATIENT_MATCHES = f"""
WITH {PATIENT_NUMBERS_CTE}, {EXTRACT_NUMBERS_CTE},
unmatched AS (
    SELECT patient_number AS lab_number, n_rows
    FROM extract_numbers ANTI JOIN numbers USING (patient_number) WHERE patient_number >= 0
),
candidates AS (
    SELECT lab_number, patient_id, patient_number,
           CASE levenshtein(lab_number::VARCHAR, patient_number::VARCHAR) WHEN 1 THEN 'digit' ELSE 'swap' END AS slip
    FROM unmatched JOIN numbers ON length(lab_number::VARCHAR) = length(patient_number::VARCHAR)
    WHERE patient_number >= 0 AND damerau_levenshtein(lab_number::VARCHAR, patient_number::VARCHAR) = 1
)
SELECT * FROM unmatched LEFT JOIN candidates USING (lab_number)
"""

PATIENT_ID_COLLISIONS = f"""
WITH {PATIENT_NUMBERS_CTE}, {EXTRACT_NUMBERS_CTE}
SELECT patient_id, source_patient_id, patient_number, count(*) OVER holders AS n_patients,
       min(patient_id) OVER holders AS first_patient_id, coalesce(n_rows, 0) AS n_extract_rows
FROM numbers LEFT JOIN extract_numbers USING (patient_number)
WHERE patient_number IS NOT NULL
WINDOW holders AS (PARTITION BY patient_number)
QUALIFY n_patients > 1
"""

RESOLVE_PATIENT_IDENTITIES = f"""
WITH RECURSIVE {REGISTRY_CTE}, {PATIENT_NUMBERS_CTE},
ties AS (
    FROM (
        SELECT {to_integer("source_patient_id")} AS patient_number, record_id FROM person_rows
        UNION
        SELECT patient_number, redcap_record_id FROM numbers WHERE patient_type = 'recipient'
    ) WHERE patient_number IS NOT NULL
),
reach(patient_number, other) AS (
    SELECT patient_number, patient_number FROM ties
    UNION
    SELECT r.patient_number, b.patient_number
    FROM reach r JOIN ties a ON a.patient_number = r.other JOIN ties b ON b.record_id = a.record_id
),
members AS (SELECT patient_number, min(other) AS person_number, count(*) AS n_numbers FROM reach GROUP BY ALL)
SELECT * FROM members JOIN (
    SELECT person_number, count(DISTINCT record_id) AS n_records
    FROM members JOIN ties USING (patient_number) GROUP BY ALL
) USING (person_number)
"""

_VIOLATION_PREDICATES = {
    UNIQUE: "{0.column} IN (SELECT {0.column} FROM {0.table} GROUP BY ALL HAVING count(*) > 1)",
    NOT_NULL: "{0.column} IS NULL",
    REFERENCE: "{0.column} IS NOT NULL AND {0.column} NOT IN (SELECT {0.column} FROM {0.parent})",
}

CHECK_WAREHOUSE_CONSTRAINTS = " UNION ALL ".join(
    f"""SELECT '{rule.kind}' AS kind, '{rule.table}' AS table_name, '{rule.column}' AS column_name, count(*) AS n_rows,
               count(*) FILTER (broken) AS n_violations, count(DISTINCT {rule.column}) FILTER (broken) AS n_values
        FROM (SELECT {rule.column}, {_VIOLATION_PREDICATES[rule.kind].format(rule)} AS broken FROM {rule.table})"""
    for rule in INTEGRITY_RULES
)

_DATE_RULE_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, e.{key_col} AS row_id, patient_id, e.{event_col} AS event_date, d.{limit_col} AS limit_date
        FROM {table} e JOIN recipient_demo d USING (patient_id) WHERE e.{event_col} {comparison} d.{limit_col}"""
    for rule, table, key_col, event_col, comparison, limit_col in (
        ("lab_before_birth", "labs", "lab_id", "date_of_lab", "<", "date_of_birth"),
        ("lab_after_death", "labs", "lab_id", "date_of_lab", ">", "date_of_death"),
        (
            "transplant_before_birth",
            "transplants",
            "transplant_id",
            "date_of_trans",
            "<",
            "date_of_birth",
        ),
        (
            "transplant_after_death",
            "transplants",
            "transplant_id",
            "date_of_trans",
            ">",
            "date_of_death",
        ),
        (
            "death_before_birth",
            "recipient_demo",
            "patient_id",
            "date_of_death",
            "<",
            "date_of_birth",
        ),
    )
)

IMPLAUSIBLE_DATES = f"SELECT *, abs(event_date - limit_date)::INT AS days_off FROM ({_DATE_RULE_VIOLATIONS})"

LAB_OUTLIERS = """
WITH finite AS (SELECT * FROM labs WHERE isfinite(analyte_value)),
limits AS (
    SELECT analyte, sorted[k] AS low_limit, sorted[-k] AS high_limit
    FROM (
        SELECT analyte, list(analyte_value ORDER BY analyte_value) AS sorted, (count(*) + 199) // 200 AS k
        FROM finite GROUP BY ALL
    )
)
SELECT lab_id, patient_id, analyte, analyte_value,
       CASE WHEN analyte_value < low_limit THEN 'low' ELSE 'high' END AS side, low_limit, high_limit
FROM finite JOIN limits USING (analyte) WHERE analyte_value NOT BETWEEN low_limit AND high_limit
"""

CONFLICTING_LAB_RESULTS = f"""
WITH {LAB_PAIRS_CTE}
SELECT patient_number, timestamp_of_lab, analyte, first(analyte_value ORDER BY row_no) AS first_value,
       last(analyte_value ORDER BY row_no) AS last_value, max(row_no) AS last_row_no, count(*) AS n_rows
FROM results WHERE patient_number IS NOT NULL GROUP BY ALL HAVING count(DISTINCT analyte_value) > 1
"""

LAB_SPIKES = """
SELECT *, CASE WHEN analyte_value >= 5 * previous_value AND analyte_value >= 5 * next_value THEN 'high'
               WHEN analyte_value * 5 <= previous_value AND analyte_value * 5 <= next_value THEN 'low' END AS side
FROM (
    SELECT *, lag(analyte_value) OVER series AS previous_value, lead(analyte_value) OVER series AS next_value
    FROM labs WHERE date_of_lab IS NOT NULL AND isfinite(analyte_value) AND analyte_value > 0
    WINDOW series AS (PARTITION BY patient_id, analyte ORDER BY date_of_lab, lab_id)
)
WHERE side IS NOT NULL
"""
