"""DuckDB SQL fragments shared by the ``*_sql`` modules: parsing expressions and CTEs that type the raw sources."""

WHITESPACE_CHARS = r"\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
DECIMAL_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
FIRST_NUMBER_PATTERN = r"-?\d+(\.\d+)?"
PANEL = "('sodium', 'creatinine', 'total_bilirubin', 'hemoglobin', 'albumin')"

_DATE_PATTERN = r"\d{4}-\d\d-\d\d|\d{8}|\d\d?/\d\d?/\d{4}|[A-Za-z]+ \d\d?, \d{4}|\d\d? [A-Za-z]{3} \d{4}"
_TIMESTAMP_PATTERN = rf"^({_DATE_PATTERN})(?:[ T](\d\d?:\d\d)(?:(:\d\d)(?:\.\d+)?)?)?$"
_TIMESTAMP_FORMATS = [
    date_format + time_format
    for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%Y%m%d", "%B %d, %Y", "%d %b %Y")
    for time_format in ("|%H:%M", "|", "|%H:%M:%S")
]


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def missing_to_null(cell: str) -> str:
    """Return SQL that replaces missing-value tokens with NULL."""
    return f"CASE WHEN {cell} NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN {cell} END"


def to_integer(cell: str) -> str:
    """Return SQL that parses an integer-valued decimal literal as a BIGINT, or NULL for any other input."""
    value = f"try_cast({strip_whitespace(cell)} AS DECIMAL(38, 18))"
    is_integer = f"regexp_full_match({strip_whitespace(cell)}, '{DECIMAL_PATTERN}') AND {value} = floor({value})"
    return f"CASE WHEN {is_integer} THEN try_cast({value} AS BIGINT) END"


def number(cell: str) -> str:
    """Return SQL that parses a finite decimal literal as a DOUBLE, or NULL for any other input."""
    value = f"try_cast({strip_whitespace(cell)} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({strip_whitespace(cell)}, '{DECIMAL_PATTERN}') AND isfinite({value}) THEN {value} END"


def result(cell: str) -> str:
    """Return SQL that parses a lab result as a number, falling back to the first number in the text."""
    first_number = (
        f"try_cast(regexp_extract({cell}, '{FIRST_NUMBER_PATTERN}') AS DOUBLE)"
    )
    return f"coalesce({number(cell)}, CASE WHEN isfinite({first_number}) THEN {first_number} END)"


def time(cell: str) -> str:
    """Return SQL that parses a date with an optional time as a timestamp, truncated to seconds."""
    parsed = rf"try_strptime(regexp_replace({strip_whitespace(cell)}, '{_TIMESTAMP_PATTERN}', '\1|\2\3'), {_TIMESTAMP_FORMATS})"
    return f"CASE WHEN regexp_matches({strip_whitespace(cell)}, '{_TIMESTAMP_PATTERN}') THEN {parsed} END"


def day(cell: str) -> str:
    """Return SQL that parses a date or timestamp string as a DATE."""
    return f"CAST({time(cell)} AS DATE)"


def to_chart_id(identifier: str) -> str:
    """Return SQL that normalizes a source ID to the format used in charts: trimmed, with no trailing ``.0``."""
    return rf"regexp_replace({strip_whitespace(identifier)}, '\.0$', '')"


def extract_blood_type_part(text: str, group: int) -> str:
    """Return SQL that extracts a blood type's ABO letters (regex group 1) or Rh sign (regex group 2)."""
    return f"nullif(regexp_extract(upper({strip_whitespace(text)}), '^(AB|A|B|O)[{WHITESPACE_CHARS}]*([+-]?)$', {group}), '')"


def sex(text: str) -> str:
    """Return SQL that normalizes sex values, expanding M and F and title-casing any other non-blank value."""
    normalized = f"lower({strip_whitespace(text)})"
    title_cased = rf"array_to_string([upper(w[1]) || w[2:] FOR w IN regexp_extract_all({normalized}, '\pL+|\PL+')], '')"
    return f"CASE {normalized} WHEN '' THEN NULL WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE {title_cased} END"


def rh(text: str) -> str:
    """Return SQL that normalizes an Rh factor to ``+`` or ``-``."""
    normalized = f"lower({strip_whitespace(text)})"
    return f"CASE WHEN {normalized} IN ('positive', 'pos', '+') THEN '+' WHEN {normalized} IN ('negative', 'neg', '-') THEN '-' END"


def _extract_field(labels: tuple[str, ...], value_pattern: str) -> str:
    candidates = (
        f"nullif(regexp_extract(chart_text, '(?i){label}:[{WHITESPACE_CHARS}]*({value_pattern})', 1), '')"
        for label in labels
    )
    return f"coalesce({', '.join(candidates)})"


_WORD_START_PATTERN = r"(?:^|[^\pL\pN_])"
_LINE_PATTERN = rf"[^{WHITESPACE_CHARS}][^\n]*"

VALID_LABS_CTE = "measured AS (SELECT * FROM labs WHERE date_of_lab IS NOT NULL AND isfinite(analyte_value))"

PATIENT_NUMBERS_CTE = f"numbers AS (SELECT *, {to_integer('source_patient_id')} AS patient_number FROM patients)"

EXTRACT_NUMBERS_CTE = f"""
extract_numbers AS (
    SELECT patient_number, count(*) AS n_rows
    FROM (SELECT {to_integer("pat_mrn_id")} AS patient_number FROM lab_extract)
    WHERE patient_number IS NOT NULL GROUP BY ALL
)"""

REGISTRY_CTE = f"""
registry AS (
    SELECT row_no, {to_integer("record_id")} AS record_id, {missing_to_null("redcap_repeat_instrument")} AS instrument,
           {to_integer("redcap_repeat_instance")} AS redcap_repeat_instance,
           {missing_to_null("source_patient_id")} AS source_patient_id,
           {day("date_of_birth")} AS date_of_birth, {day("date_of_death")} AS date_of_death,
           {missing_to_null("bloodtype")} AS bloodtype, {missing_to_null("blood_rh")} AS blood_rh, {missing_to_null("sex")} AS sex,
           {day("date_of_trans")} AS date_of_trans, {missing_to_null("organ")} AS organ,
           {to_integer("tx_multiorgan")} AS tx_multiorgan,
           {missing_to_null("tx_graft_type")} AS tx_graft_type, {missing_to_null("tx_donor_type")} AS tx_donor_type
    FROM registry_export
),
person_rows AS (SELECT * FROM registry WHERE instrument = 'patient_information' AND source_patient_id IS NOT NULL),
operation_rows AS (
    SELECT * FROM registry WHERE instrument = 'transplant_and_donor_information' AND date_of_trans IS NOT NULL
),
people AS (
    SELECT source_patient_id, newest.record_id AS redcap_record_id, earliest.row_no,
           date_of_birth, date_of_death, bloodtype, blood_rh, sex
    FROM (FROM person_rows QUALIFY row_number() OVER (PARTITION BY source_patient_id ORDER BY row_no) = 1) earliest
    JOIN (
        SELECT source_patient_id, record_id FROM person_rows GROUP BY source_patient_id, record_id
        QUALIFY row_number() OVER (PARTITION BY source_patient_id ORDER BY min(row_no) DESC) = 1
    ) newest USING (source_patient_id)
)"""

LAB_PAIRS_CTE = f"""
cells AS (UNPIVOT lab_extract ON COLUMNS(* EXCLUDE (row_no, received_at, pat_mrn_id)) INTO NAME heading VALUE cell),
raw_pairs AS (
    SELECT row_no, received_at, pat_mrn_id, analyte, map_order,
           max({missing_to_null("cell")}) FILTER (ends_with(heading, '_date')) AS raw_time,
           max({missing_to_null("cell")}) FILTER (ends_with(heading, '_result')) AS raw_result
    FROM cells JOIN analyte_map ON regexp_replace(heading, '(_lab_date|_lab_result|_result)$', '') = lower(lab_code)
    GROUP BY ALL
),
pairs AS MATERIALIZED (
    SELECT *, {to_integer("pat_mrn_id")} AS patient_number, {time("raw_time")} AS timestamp_of_lab,
           {day("raw_time")} AS date_of_lab, {result("raw_result")} AS analyte_value
    FROM raw_pairs WHERE raw_time IS NOT NULL OR raw_result IS NOT NULL
),
results AS (SELECT * FROM pairs WHERE timestamp_of_lab IS NOT NULL AND analyte_value IS NOT NULL)"""

MATCHED_RESULTS_CTE = f"""{LAB_PAIRS_CTE}, {PATIENT_NUMBERS_CTE},
matched AS (
    SELECT patient_id, timestamp_of_lab, date_of_lab, analyte, analyte_value, map_order, min(row_no) AS row_no
    FROM results JOIN numbers USING (patient_number) GROUP BY ALL
)"""

CHARTS_CTE = rf"""
found AS (
    SELECT DISTINCT source_file,
        {_extract_field(("Donor ID", _WORD_START_PATTERN + "ID", "Donor Identifier"), "[A-Za-z0-9_-]+")} AS donor,
        {_extract_field(("Date of Birth", _WORD_START_PATTERN + "DOB"), _LINE_PATTERN)} AS birth,
        upper({_extract_field(("Sex",), "[MF]")}) AS sex,
        upper({_extract_field(("Blood Type", "ABO Group", "Blood Group"), "[A-Z]B?[+-]?")}) AS blood,
        lower({_extract_field(("Rh", "Rh Factor"), "pos|neg|[+-]")}) AS rh,
        CASE WHEN contains(lower(chart_text), 'cause of death:') THEN {_extract_field(("Cause of Death",), _LINE_PATTERN)}
             ELSE {_extract_field((_WORD_START_PATTERN + "COD",), _LINE_PATTERN)} END AS cause,
        {_extract_field(("Recipient ID",), "[A-Za-z0-9_-]+")} AS recipient,
        {_extract_field(("Date of Transplant", "Date of Trans"), _LINE_PATTERN)} AS transplant
    FROM chart_texts
),
charts AS MATERIALIZED (
    SELECT source_file, donor AS raw_donor_id, try_cast(regexp_extract(donor, '\d+') AS BIGINT) AS donor_id,
           {day("birth")} AS date_of_birth, CASE sex WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS donor_sex,
           coalesce({extract_blood_type_part("blood", 1)}, blood) AS donor_bloodtype,
           CASE WHEN rh IN ('pos', '+') THEN '+' WHEN rh IN ('neg', '-') THEN '-'
                ELSE {extract_blood_type_part("blood", 2)} END AS donor_blood_rh,
           {strip_whitespace("cause")} AS donor_cod, recipient AS recipient_source_id, {day("transplant")} AS date_of_trans
    FROM found
)"""

CHART_LINKS_CTE = f"""{CHARTS_CTE},
named AS (SELECT patient_id, {to_chart_id("source_patient_id")} AS recipient_source_id FROM patients),
claims AS (
    SELECT source_file, c.donor_id, transplant_id, patient_id, date_of_trans, t.donor_id AS stored_donor_id
    FROM charts c JOIN named USING (recipient_source_id) JOIN transplants t USING (patient_id, date_of_trans)
    WHERE c.donor_id IS NOT NULL
)"""
