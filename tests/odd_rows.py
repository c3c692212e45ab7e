"""Edge-case rows to add to a sample dataset. All patients, lab results and corrupt files here are synthetic."""

import random
from datetime import date, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from graftline.plans.registry import (
    COLUMN_PARSERS,
    PATIENT_INSTRUMENT,
    TRANSPLANT_INSTRUMENT,
)
from tests.pdf_files import pdf

RECEIVED_AT = datetime(2026, 3, 10, 2, 30)
REGISTRY_HEADER = ",".join(COLUMN_PARSERS)


def person(record_id, source_id, **fields):
    identifiers = {"record_id": record_id, "source_patient_id": source_id}
    return {**identifiers, "redcap_repeat_instrument": PATIENT_INSTRUMENT, **fields}


def operation(record_id, day, **fields):
    return {
        "record_id": record_id,
        "redcap_repeat_instrument": TRANSPLANT_INSTRUMENT,
        "date_of_trans": day,
        **fields,
    }


def creatinine(mrn, lab_date, result):
    return {
        "received_at": RECEIVED_AT,
        "pat_mrn_id": mrn,
        "creat_lab_date": lab_date,
        "creat_lab_result": result,
    }


def chart(donor_id, recipient_id="7", day="2020-03-04"):
    return f"Donor ID: {donor_id}\nSex: F\nBlood Type: ab-\nRecipient ID: {recipient_id}\nDate of Transplant: {day}"


PATIENTS = [
    (9001, "007", "recipient", 8001),
    (9002, "7", "recipient", 8001),
    (9003, "\xa07.0\t", "donor", None),
    (9004, None, "recipient", 8002),
    (9005, None, None, None),
    (9006, "9223372036854775807", "recipient", 8003),
    (9007, "9223372036854775806", None, 8003),
    (9008, "D-9077", "donor", None),
    (9009, "-7", "recipient", None),
    (9010, "12", "recipient", 8004),
    (9011, "0", "recipient", None),
]

RECIPIENT_DEMO = [
    (9001, date(1950, 1, 1), date(2020, 3, 4), " ab -", "weak", "NON-binary o'x"),
    (9002, date(2060, 1, 1), date(2019, 1, 1), "A+", "neg", "\tf"),
    (9004, None, date(2026, 1, 1), "x+", None, " "),
    (9006, date(1940, 2, 29), date(2025, 12, 31), "", "POS ", None),
    (9999, date(1980, 1, 1), None, "O", "+", "M"),
]

TRANSPLANTS = [
    (9001, 9001, 9001, date(2020, 3, 4), "Liver", 1, None, None),
    (9002, 9001, None, date(2020, 3, 4), None, None, "Split", "Living Donor"),
    (9003, 9001, 9002, date(2020, 2, 1), "Liver", 2, "split ", None),
    (9004, 9002, 9001, date(2020, 3, 4), "Liver", 0, "Split", "Living Donor"),
    (9005, 9003, 9555, date(2020, 3, 4), "Liver", 0, "", ""),
    (9006, 9002, None, date(2020, 3, 10), "Liver", 0, "Split", "Living Donor"),
    (9007, 9004, None, date(1969, 12, 31), "Liver", 0, "Split", None),
    (9008, 9004, None, date(2026, 1, 1), "Liver", 0, "Split", None),
    (9009, 9006, 9003, date(2025, 12, 31), "Liver", 0, "Split", None),
    (9010, 9998, None, date(2015, 6, 1), "Liver", 0, "Split", None),
]

DONORS = [
    (9001, 9008, date(2030, 1, 1), "Female", "o +", None, "\xa0\u0152D\xc8ME ", None),
    (9002, None, None, "female", "U", None, " ", None),
    (9003, 9997, date(1990, 1, 1), None, None, None, None, None),
]

_SERIES = [
    (date(2020, 3, 3), 0.0),
    (date(2020, 3, 3), -0.0),
    (date(2020, 3, 3), 150.0),
    (date(2020, 3, 4), 150.0),
]
_SERIES += [
    (date(2019, 12, 5), 135.0),
    (date(2019, 12, 4), 145.0),
    (None, 1.0),
    (None, 1.0),
    (date(2021, 1, 1), -4.0),
]
_SERIES += [
    (date(2022, 1, 1), value) for value in (nan, nan, inf, inf, -inf, None, None)
]
_RESULTS = [
    *(
        (9001, day, analyte, value)
        for analyte in ("sodium", "Sodium", "inr", "\U0001f9ea")
        for day, value in _SERIES
    ),
    *((9004, date(year, 12, 1), "egfr", 59.5) for year in (1969, 1970, 1971, 1972)),
    *(
        (9998, date(2016, month, 1), "egfr", value)
        for month, value in ((1, 50.0), (2, 60.0), (3, 59.0), (9, 20.0))
    ),
    *(
        (9002, date(2020, 3, 3), analyte, 5000.0)
        for analyte in ("total_bilirubin", "creatinine", "inr")
    ),
    (9997, None, "albumin", None),
]
LABS = [(900_000 + 3 * index, *result) for index, result in enumerate(_RESULTS)]

REGISTRY_EXPORT = [
    operation(
        "8102",
        "3/4/2020",
        organ='a "b", c\\',
        tx_graft_type="two\r\nlines\rand\nmore",
        tx_multiorgan="1.0",
    ),
    person("8101", "A1", date_of_birth="MARCH 4, 1950", sex=" M "),
    person("8102", "A1", date_of_death="4 mar 2020", bloodtype="O"),
    person("8101", "A1"),
    operation("8101", "2020-03-04"),
    person(None, "A2"),
    operation(None, "2020-03-04"),
    person(
        "80.01e2",
        "007",
        date_of_birth="19500101",
        date_of_death="2020-02-30",
        bloodtype="None",
    ),
    person("8001.5", "D-9077"),
    operation("8001", "2020-03-08T2:30:15.9", tx_multiorgan="0.5", tx_donor_type="#NA"),
    operation("8002", "2020-03-04", organ="\ufeff", tx_graft_type='"'),
    operation("8002", "2020-3-4"),
    *(
        person(str(8200 + index // 2), str(5000 + (index + 1) // 2 * 37 % 101))
        for index in range(60)
    ),
    {
        "record_id": "8001",
        "redcap_repeat_instrument": "Patient_Information",
        "source_patient_id": "A3",
    },
    {},
]

LAB_EXTRACT = [
    creatinine("7", "2026-03-08 2:30", "100"),
    creatinine("007", "2026-03-08T02:30:00.999", "100 h"),
    creatinine("7e0", "3/15/2026 2:30", "150"),
    creatinine("7", "2026-03-15 02:30:01", "151"),
    creatinine("7", "2026-03-18 02:30:01", "1e999"),
    creatinine("7", "2026-03-21 02:30:02", "<.5"),
    creatinine("7", "2026-03-21 02:30:02", "-0"),
    creatinine("7", "2026-03-21 02:30:02", "0"),
    creatinine("7", "31 Dec 1969 23:59:59", "1,250"),
    creatinine("7", "19700101", "5."),
    creatinine("7", "2026-03-08 24:00", "NaN"),
    creatinine("7", " ", "\xa0"),
    creatinine("7.5", "2026-03-08", "inf"),
    *(
        creatinine(mrn, "2026-03-08", "80")
        for mrn in ("9223372036854775807", "9223372036854775805", "-8")
    ),
    *(creatinine(mrn, "2026-03-08", "80") for mrn in ("21", "102", "5", "N/A")),
]

_PERSON_RECORD = f"8300,{PATIENT_INSTRUMENT},,B1,1950-01-01,,A,+"
REGISTRY_FILES = [
    ("empty.csv", ""),
    ("only_mark.csv", "\ufeff\r\n"),
    ("_twice.csv", f"{REGISTRY_HEADER},note, NOTE\n{_PERSON_RECORD}"),
    ("site=2/a+b 100%.csv", f"\n\ufeff{REGISTRY_HEADER}\n{_PERSON_RECORD}"),
    (
        ".late.csv",
        f'\r\n{REGISTRY_HEADER.upper()}\t\r\n\r\n{_PERSON_RECORD},"x\r\n\r\n""y"","\r\n""\n \n{"," * 14}\n1,5" x',
    ),
    (
        "site/rival.csv",
        f'{REGISTRY_HEADER}\n{_PERSON_RECORD},"{"long, " * 20_000}"\n{_PERSON_RECORD}\n',
    ),
]

LAB_FILES = [
    ("empty.csv", ""),
    ("lower.csv", "pat_mrn_id,NA_LAB_DATE,NA_RESULT\n7,2026-01-01,140\n"),
    (
        "no_pair.csv",
        "PAT_MRN_ID,NA_LAB_DATE,CREAT_RESULT,,EGFR_LAB_DATE,eGFR_RESULT\n7,2026-01-01,140\n",
    ),
    (
        "both.csv",
        'NA_RESULT,"NA_LAB_RESULT",PAT_MRN_ID,NA_LAB_DATE,PAT_MRN_ID\n1,2,7,2026-01-01,12\n1,3,7,2026-01-01,,\n1,4,7',
    ),
    (
        "_again.csv",
        'PAT_MRN_ID,NA_LAB_DATE,NA_RESULT\r\n007,"January 1, 2026","2,5"\r\n',
    ),
]

_CHART_TEXTS = [
    chart("D-9077"),
    chart("X9077"),
    chart("D-9100"),
    chart("D-9101", "007"),
    chart("D-9001", "007"),
    chart("12", day="2020-03-07"),
    chart("D99999999999999999999"),
    "Donor Identifier: D9200\r\nRecipient ID: 500\r\nSex: missing\r\nBlood Type: Unknown\r\nRh: possibly",
    "ID: X9201\nCOD: Stroke\nCause of Death: \n",
    "Valid: 1\n\xe9ID: 2\n\t id:\n\n9202\nCause of Death:\n  Recipient ID: 7\nCOD: Fall\n"
    + "DOB: 4 Mar 2020\nDate of Birth: ",
    "Donor ID:\nSex:\nBlood Group: x+\nDonor ID: D9203\nSex:\xa0FEMALE\nRh Factor:\n-\nDate of Trans: 20200304 5:00",
    "remark\n" * 20_000 + chart("D-9204", "12"),
]
CHART_TEXTS = [
    (f"odd_{index}.pdf", text) for index, text in enumerate([*_CHART_TEXTS, None, ""])
] * 2

DONOR_CHARTS = [
    *((f"odd_{index}.pdf", pdf(text)) for index, text in enumerate(_CHART_TEXTS)),
    ("_first.PDF", pdf("Donor ID:", "D-9300", compress=False)),
    (".pdf", pdf(chart("D-9301", "A1"))),
    ("a+b [100%].Pdf", pdf(b"", chart("D-9302", "A1"))),
    ("year=2020/old.pdf", pdf(chart("D-9303"))),
    ("empty.pdf", b""),
    ("cut.pdf", pdf(chart("D-9304"))[:-20]),
    ("garbled.pdf", b"%PDF-1.4\n%%EOF"),
]

ROWS = {
    "patients": PATIENTS,
    "recipient_demo": RECIPIENT_DEMO,
    "transplants": TRANSPLANTS,
    "donors": DONORS,
    "labs": LABS,
    "analyte_map": [],
    "registry_export": [
        {"row_no": 2**40 + 7 * index, **row}
        for index, row in enumerate(REGISTRY_EXPORT)
    ],
    "lab_extract": [
        {"row_no": 2**40 + 7 * index, **row} for index, row in enumerate(LAB_EXTRACT)
    ],
    "registry_files": [(name, RECEIVED_AT, text) for name, text in REGISTRY_FILES],
    "lab_files": [(name, RECEIVED_AT, text) for name, text in LAB_FILES],
    "chart_texts": [(name, RECEIVED_AT, text) for name, text in CHART_TEXTS],
    "donor_charts": [(name, RECEIVED_AT, content) for name, content in DONOR_CHARTS],
}


def write_dataset(sample_dir: Path, folder: Path) -> None:
    """Write the sample dataset's tables to `folder` with the edge-case rows added, in shuffled order."""
    for name, rows in ROWS.items():
        table = pq.read_table(sample_dir / f"{name}.parquet")
        edge_case_rows = [
            row if isinstance(row, dict) else dict(zip(table.column_names, row))
            for row in rows
        ]
        all_rows = table.to_pylist() + edge_case_rows
        random.Random(0).shuffle(all_rows)
        pq.write_table(
            pa.Table.from_pylist(all_rows, table.schema), folder / f"{name}.parquet"
        )
