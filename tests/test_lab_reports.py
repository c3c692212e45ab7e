"""Tests for parsing and loading PDF lab reports. All patient data and file corruption are synthetic."""

from datetime import datetime

from graftline import cli
from graftline.plans.lab_reports import REPLACEMENT_CHAR, PAGE_BREAK, parse_result_lines
from graftline.plans.warehouse import open_warehouse
from tests.compare import collect_sorted_tuples
from tests.odd_rows import REGISTRY_HEADER
from tests.pdf_files import build_content_stream, pdf


def test_result_lines_are_parsed_or_rejected_with_reason(frame):
    pages = [
        "Report\nPatient: 007\nNa: <140 mmol/L at 3/4/2020 5:07\nSodium: pending at 2020-03-04\nsigned: yes",
        f"Pat{REPLACEMENT_CHAR}ent: 8\nNA: 141 at 2020-03-04",
        "Patient: 8\nPatient: 9\nNA: 141 at 2020-03-04",
        f"Patient: 9\nK: 4 at 2020-03-04\neGFR: 60 at noon\nALB: 4{REPLACEMENT_CHAR} at 2020-03-04",
    ]
    lines = parse_result_lines(
        frame(
            "source_file STRING, chart_text STRING",
            ("a", PAGE_BREAK.join(pages)),
            ("b", None),
        )
    )
    valid_rows = collect_sorted_tuples(
        lines.filter("reason IS NULL"),
        "patient_number",
        "analyte",
        "analyte_value",
        "timestamp_of_lab",
    )
    assert valid_rows == [(7, "sodium", 140, datetime(2020, 3, 4, 5, 7))]
    assert collect_sorted_tuples(
        lines.filter("reason IS NOT NULL"), "page_no", "reason"
    ) == [
        (None, "unreadable_file"),
        (1, "bad_result"),
        (2, "illegible"),
        (2, "no_patient_number"),
        (3, "no_patient_number"),
        (4, "bad_time"),
        (4, "illegible"),
        (4, "unknown_test"),
    ]


def test_parses_scientific_notation_followed_by_unit(frame):
    report = frame(
        "source_file STRING, chart_text STRING",
        ("a", "Patient: 7\nAFP: 5.0E-4 g/L at 2020-03-04"),
    )
    assert collect_sorted_tuples(parse_result_lines(report), "analyte_value") == [
        (0.0005,)
    ]


def test_cli_build_loads_lab_reports(spark, tmp_path):
    # The font has no character for byte 0x81.
    report = build_content_stream(
        "Patient: 7\nCREAT: 81.5 at 2026-01-02 5:07\nNA: 1#0 at 2026-01-02 5:07"
    ).replace(b"#", b"\x81")
    files = {
        "export.csv": f"{REGISTRY_HEADER}\n1,patient_information,,007".encode(),
        "reports/a.pdf": pdf(report, report),
        "reports/b.pdf": b"no PDF",
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
    sources = {"--registry-export": "export.csv", "--lab-reports": "reports"}
    warehouse_dir = str(tmp_path / "warehouse")
    assert (
        cli.main(
            [
                "build",
                warehouse_dir,
                *(f"{flag}={tmp_path / name}" for flag, name in sources.items()),
            ]
        )
        == 0
    )
    tables = open_warehouse(spark, warehouse_dir)
    assert collect_sorted_tuples(
        tables["labs"], "lab_id", "patient_id", "analyte", "analyte_value"
    ) == [(1, 1, "creatinine", 81.5)]
    expected_rejects = [
        ("a.pdf", "illegible"),
        ("a.pdf", "illegible"),
        ("b.pdf", "unreadable_file"),
    ]
    assert (
        collect_sorted_tuples(tables["report_quarantine"], "source_file", "reason")
        == expected_rejects
    )
