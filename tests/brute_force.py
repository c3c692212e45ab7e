"""Row-by-row Python reference implementation of the load logic, for results that SQL cannot express."""

import csv
import io
import math
import re
from datetime import datetime
from decimal import Decimal

from graftline.analytes import LAB_CODES
from graftline.functions.cells import MISSING_TOKENS, WHITESPACE
from graftline.plans.registry import (
    COLUMN_PARSERS,
    PATIENT_INSTRUMENT,
    TRANSPLANT_INSTRUMENT,
)
from graftline.schema import DEMOGRAPHICS, PRIMARY_KEYS, TABLES

_DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
_DAY_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{8}": "%Y%m%d",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"[A-Za-z]+ \d\d?, \d{4}": "%B %d, %Y",
    r"\d\d? [A-Za-z]+ \d{4}": "%d %b %Y",
}


def strip(text):
    return (text or "").strip(WHITESPACE)


def parse_integer(cell):
    if _DECIMAL.fullmatch(strip(cell)):
        value = Decimal(strip(cell))
        if -(2**63) <= value < 2**63 and value == value.to_integral_value():
            return int(value)
    return None


def result(cell):
    for match in (
        _DECIMAL.fullmatch(strip(cell)),
        re.search(r"-?[0-9]+(\.[0-9]+)?", cell or ""),
    ):
        if match and math.isfinite(float(match[0])):
            return float(match[0])
    return None


def time(cell):
    for pattern, date_format in _DAY_FORMATS.items():
        if match := re.fullmatch(
            rf"({pattern})(?:[ T](\d\d?):(\d\d)(?::(\d\d)(?:\.\d+)?)?)?",
            strip(cell),
            re.ASCII,
        ):
            hour, minute, second = (int(part or 0) for part in match.groups()[1:])
            try:
                return datetime.strptime(match[1], date_format).replace(
                    hour=hour, minute=minute, second=second
                )
            except ValueError:
                return None
    return None


def day(cell):
    return time(cell) and time(cell).date()


def parse_registry_row(cells):
    """Parse the raw cells of a registry row into typed values."""
    row = {
        name: None if cells.get(name) in MISSING_TOKENS else cells.get(name)
        for name in COLUMN_PARSERS
    }
    row |= {
        name: parse_integer(row[name])
        for name in ("record_id", "redcap_repeat_instance", "tx_multiorgan")
    }
    row |= {name: day(row[name]) for name in COLUMN_PARSERS if name.startswith("date_")}
    return {**row, "instrument": row["redcap_repeat_instrument"]}


def deduplicate_patients(rows):
    """Return the first row for each source ID, in input order, with the last distinct record ID to appear for it."""
    first_rows, record_ids = {}, {}
    for row in rows:
        if (
            row["instrument"] == PATIENT_INSTRUMENT
            and row["source_patient_id"] is not None
        ):
            first_rows.setdefault(row["source_patient_id"], row)
            record_ids.setdefault(row["source_patient_id"], {})[row["record_id"]] = True
    return {
        source_id: {**row, "redcap_record_id": list(record_ids[source_id])[-1]}
        for source_id, row in first_rows.items()
    }


def records(text):
    """Parse CSV text into a header and numbered records, dropping records with more fields than the header."""
    header, *data_rows = [
        record
        for record in csv.reader(io.StringIO(text.removeprefix("\ufeff")))
        if record
    ] or [[]]
    return header, [
        (record_no, record)
        for record_no, record in enumerate(data_rows, 1)
        if len(record) <= len(header)
    ]


def parse_registry_file(file):
    header, body = records(file["csv_text"])
    header = [strip(column_name).lower() for column_name in header]
    if len(set(header)) < len(header) or not set(COLUMN_PARSERS) <= set(header):
        return []
    return [
        {
            **file,
            "record_no": record_no,
            **parse_registry_row(dict(zip(header, record))),
        }
        for record_no, record in body
    ]


def find_lab_columns(header):
    """Map each analyte in the header to the indices of its timestamp and result columns."""
    column_indices = {}
    for code, analyte in LAB_CODES.items():
        for suffix in ("_RESULT", "_LAB_RESULT"):
            if code + "_LAB_DATE" in header and code + suffix in header:
                column_indices[analyte] = header.index(
                    code + "_LAB_DATE"
                ), header.index(code + suffix)
    return column_indices


def chart(text, strict=False):
    """Parse a donor record from chart text by scanning the occurrences of each field label."""
    text = text or ""

    def extract_field(labels, value_pattern, whole_word=False):
        for label in labels:
            for label_match in re.finditer(label + ":", text, re.IGNORECASE | re.ASCII):
                before = text[: label_match.start()]
                after = text[label_match.end() :]
                rest = after.lstrip(WHITESPACE)
                if label in ("ID", "DOB", "COD") and re.match(r"\w", before[-1:]):
                    continue
                if strict and label == "ID" and strip(before.rpartition("\n")[2]):
                    continue
                if (
                    strict
                    and "\n" in after.removesuffix(rest)
                    and re.match("[A-Za-z ]+:", rest)
                ):
                    rest = ""
                word_boundary = r"(?![^\W_])" if strict and whole_word else ""
                if value_match := re.match(
                    f"(?ai:{value_pattern}){word_boundary}", rest
                ):
                    return strip(value_match[0])
                if label == "Cause of Death":
                    return None
        return None

    donor_labels = (
        ("Donor ID", "Donor Identifier", "ID")
        if strict
        else ("Donor ID", "ID", "Donor Identifier")
    )
    raw_donor_id = extract_field(donor_labels, "[a-z0-9_-]+")
    blood_type = (
        extract_field(("Blood Type", "ABO Group", "Blood Group"), "[a-z]b?[+-]?", True)
        or ""
    ).upper()
    abo_group = (
        blood_type.rstrip("+-")
        if blood_type.rstrip("+-") in ("A", "B", "AB", "O")
        else blood_type
    )
    rh = (
        extract_field(("Rh", "Rh Factor"), "pos(itive)?|neg(ative)?|[+-]", True)
        or blood_type[len(abo_group) :]
    )
    sex = extract_field(("Sex",), "m(ale)?|f(emale)?", True) or ""
    return {
        "raw_donor_id": raw_donor_id,
        "donor_id": parse_integer(
            next(iter(re.findall("[0-9]+", raw_donor_id or "")), None)
        ),
        "date_of_birth": day(extract_field(("Date of Birth", "DOB"), ".+")),
        "donor_sex": {"m": "Male", "f": "Female"}.get(sex[:1].lower()),
        "donor_bloodtype": abo_group or None,
        "donor_blood_rh": {"p": "+", "+": "+", "n": "-", "-": "-"}.get(rh[:1].lower()),
        "donor_cod": extract_field(("Cause of Death", "COD"), ".+"),
        "recipient_source_id": extract_field(("Recipient ID",), "[a-z0-9_-]+"),
        "date_of_trans": day(
            extract_field(("Date of Transplant", "Date of Trans"), ".+")
        ),
    }


class ReferenceWarehouse:
    """In-memory model of the five warehouse tables, each a dictionary from primary key to row."""

    def __init__(self, stored=None):
        self.tables = {name: {} for name in TABLES}
        for name in TABLES if stored else ():
            self.tables[name] = {
                row[PRIMARY_KEYS[name]]: dict(row) for row in stored[name]
            }

    def rows(self, table_name):
        return list(self.tables[table_name].values())

    def load_registry(self, export):
        rows = [
            parse_registry_row(row)
            for row in sorted(export, key=lambda row: row["row_no"])
        ]
        for source_id, row in deduplicate_patients(rows).items():
            patient = self._patient(source_id, "recipient")
            patient.update(
                patient_type="recipient", redcap_record_id=row["redcap_record_id"]
            )
            demographics = {
                "patient_id": patient["patient_id"],
                **{name: row[name] for name in DEMOGRAPHICS},
            }
            self.tables["recipient_demo"][patient["patient_id"]] = demographics
        for row in rows:
            if (
                row["instrument"] == TRANSPLANT_INSTRUMENT
                and row["date_of_trans"]
                and row["record_id"] is not None
            ):
                patient_ids = [
                    p["patient_id"]
                    for p in self.rows("patients")
                    if p["redcap_record_id"] == row["record_id"]
                ]
                self._insert(
                    "transplants",
                    [
                        {**row, "patient_id": p, "donor_id": None}
                        for p in sorted(patient_ids)
                    ],
                )

    def load_labs(self, extract):
        patient_mrns = sorted(
            (p["patient_id"], parse_integer(p["source_patient_id"]))
            for p in self.rows("patients")
        )
        results = {}
        for code, analyte in (
            (code.lower(), analyte) for code, analyte in LAB_CODES.items()
        ):
            for row in sorted(extract, key=lambda row: row["row_no"]):
                mrn, timestamp = parse_integer(row["pat_mrn_id"]), time(
                    row[code + "_lab_date"]
                )
                value = result(row.get(code + "_lab_result", row.get(code + "_result")))
                if None not in (mrn, timestamp, value):
                    results |= {
                        (p, timestamp, timestamp.date(), analyte, value): True
                        for p, patient_mrn in patient_mrns
                        if patient_mrn == mrn
                    }
        columns = (
            "patient_id",
            "timestamp_of_lab",
            "date_of_lab",
            "analyte",
            "analyte_value",
        )
        self._insert("labs", [dict(zip(columns, values)) for values in results])

    def load_donors(self, documents):
        """Load donor charts and return the load status of each."""
        skipped, loaded = [], {}
        for document in sorted(documents, key=lambda document: document["source_file"]):
            record = {
                "source_file": document["source_file"],
                **chart(document["chart_text"]),
            }
            skip_reasons = {
                "unreadable": not document["readable"],
                "no_donor_id": record["donor_id"] is None,
                "already_stored": record["donor_id"] in self.tables["donors"],
                "repeated": record["donor_id"] in loaded,
            }
            if status := next(
                (status for status, applies in skip_reasons.items() if applies), None
            ):
                skipped.append(
                    {
                        "status": status,
                        **{name: record[name] for name in ("source_file", "donor_id")},
                    }
                )
            else:
                loaded[record["donor_id"]] = record
        source_ids = {
            p["patient_id"]: strip(p["source_patient_id"]).removesuffix(".0")
            for p in self.rows("patients")
        }
        donor_by_transplant = {}
        for donor_id, record in sorted(loaded.items()):
            patient = self._patient(record["raw_donor_id"], "donor")
            record["patient_id"] = (
                patient["patient_id"] if patient["patient_type"] == "donor" else None
            )
            self.tables["donors"][donor_id] = record
            join_key = record["recipient_source_id"], record["date_of_trans"]
            for row in self.rows("transplants"):
                if (
                    source_ids.get(row["patient_id"], ""),
                    row["date_of_trans"],
                ) == join_key:
                    row["donor_id"] = donor_by_transplant[row["transplant_id"]] = (
                        donor_id
                    )
        linked_donor_ids = list(donor_by_transplant.values())
        return skipped + [
            {**record, "status": "loaded", "n_linked": linked_donor_ids.count(key)}
            for key, record in loaded.items()
        ]

    def _insert(self, table_name, rows):
        for key, row in enumerate(rows, max(self.tables[table_name], default=0) + 1):
            row[PRIMARY_KEYS[table_name]] = key
            self.tables[table_name][key] = row
        return rows

    def _patient(self, source_id, patient_type):
        existing = [
            patient
            for patient in self.rows("patients")
            if patient["source_patient_id"] == source_id
        ]
        new_patient = {
            "source_patient_id": source_id,
            "patient_type": patient_type,
            "redcap_record_id": None,
        }
        return (existing or self._insert("patients", [new_patient]))[0]
