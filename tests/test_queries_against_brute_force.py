"""Compare queries that decode files or use regex lookaround with plain Python reference implementations."""

import re
import zlib

import pytest

from graftline.plans import warehouse
from graftline.queries import audits, loads, streams
from graftline.schema import TABLES
from graftline.sources.dataset import Dataset
from tests import brute_force
from tests.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return collect_dicts(loads.extract_chart_text(spark, data_dir))


def run_load_stages(reference, raw, documents):
    """Run the three loads on a reference warehouse, yielding the stage name at the start and after each load."""
    yield "created"
    reference.load_registry(raw["registry_export"])
    yield "registry"
    reference.load_labs(raw["lab_extract"])
    yield "labs"
    reference.load_donors(documents)
    yield "donors"


def n_patients(rows):
    return len({row["patient_id"] for row in rows} - {None})


def extract_pdf_lines(content):
    """Yield every text line of a PDF in no particular order, without parsing the document structure."""
    for header, data in re.findall(
        rb"(?s)obj\s*<<([^>]*)>>\s*stream\n(.*?)\nendstream", content
    ):
        content_stream = zlib.decompress(data) if b"Flate" in header else data
        for line in (
            re.findall(rb"(?m)^.* T[jJ]\b", content_stream)
            if b"Image" not in header
            else ()
        ):
            strings = re.findall(rb"\(((?:\\.|[^\\)])*)\)|<(\w*)>", line)
            literal = re.sub(
                rb"\\([()])", rb"\1", b"".join(text for text, _ in strings)
            ).decode("unicode_escape")
            yield (
                literal.encode("latin-1") + bytes.fromhex(strings[0][1].decode())
            ).decode("cp1252")


def test_extract_chart_text(raw, documents):
    all_files = {file["source_file"]: file["pdf_bytes"] for file in raw["donor_charts"]}
    pdf_files = {
        name: content
        for name, content in all_files.items()
        if re.fullmatch(r"(?i)[^/]*\.pdf", name)
    }
    assert sorted(document["source_file"] for document in documents) == sorted(
        pdf_files
    )
    for document in documents:
        content = pdf_files[document["source_file"]]
        assert document["n_bytes"] == len(content)
        assert (
            document["readable"]
            == (document["error"] is None)
            == content.endswith(b"%%EOF\n")
        )
        if document["readable"]:
            assert document["n_pages"] == content.count(b"/Type /Page ")
            lines = document["chart_text"].split("\n")
            assert sorted(filter(None, lines)) == sorted(
                filter(None, extract_pdf_lines(content))
            )
        else:
            assert document["n_pages"] is document["chart_text"] is None


def test_build_matches_rows_and_ids_of_row_by_row_load(
    spark, data_dir, raw, documents, tmp_path, many_partitions
):
    sources = loads.restore_source_files(Dataset(spark, data_dir), *loads.ALL_SOURCES)
    history = warehouse.build(spark, sources.stages(), str(tmp_path))

    reference = brute_force.ReferenceWarehouse()
    expected_counts = []
    for stage_no, stage in enumerate(run_load_stages(reference, raw, documents)):
        for name in TABLES:
            rows = reference.rows(name)
            n_linked = (
                sum(row["donor_id"] is not None for row in rows)
                if name == "transplants"
                else None
            )
            counts = {
                "row_count": len(rows),
                "n_patients": n_patients(rows),
                "n_linked": n_linked,
            }
            expected_counts.append(
                {"stage_no": stage_no, "stage": stage, "table_name": name, **counts}
            )
    assert_same_rows(warehouse.count_rows_by_stage(history), expected_counts)
    for name in TABLES:
        assert_same_rows(
            warehouse.open_warehouse(spark, str(tmp_path))[name], reference.rows(name)
        )


def test_update_warehouse(spark, data_dir, raw, documents):
    before = brute_force.ReferenceWarehouse(raw)
    after = brute_force.ReferenceWarehouse(raw)
    list(run_load_stages(after, raw, documents))
    expected = [
        {
            "table_name": name,
            "rows_before": len(old),
            "rows_inserted": len(new.keys() - old.keys()),
            "rows_changed": sum(new[key] != row for key, row in old.items()),
            "rows_after": len(new),
            "n_patients": n_patients(new.values()),
        }
        for name, old, new in zip(TABLES, before.tables.values(), after.tables.values())
    ]
    assert_same_rows(loads.update_warehouse(spark, data_dir), expected)


def test_load_donors(spark, data_dir, raw, documents):
    expected = brute_force.ReferenceWarehouse(raw).load_donors(documents)
    assert len({outcome["status"] for outcome in expected}) == 5
    assert_same_rows(loads.load_donors(spark, data_dir), expected)


def test_parse_donor_charts_strict(spark, data_dir, raw):
    texts = {row["source_file"]: row["chart_text"] for row in raw["chart_texts"]}
    strict_records = {
        name: brute_force.chart(text, strict=True) for name, text in texts.items()
    }
    expected = [
        {
            "source_file": name,
            **record,
            "differs": record != brute_force.chart(texts[name]),
        }
        for name, record in strict_records.items()
    ]
    assert_same_rows(audits.parse_donor_charts_strict(spark, data_dir), expected)


def test_read_registry_files(spark, data_dir, raw):
    expected = [
        row
        for file in raw["registry_files"]
        for row in brute_force.parse_registry_file(file)
    ]
    assert_same_rows(loads.read_registry_files(spark, data_dir), expected)


def test_stream_registry_files(spark, data_dir, raw):
    expected = {}
    for file in sorted(
        raw["registry_files"], key=lambda file: (file["received_at"], file["file_name"])
    ):
        for source_id, row in brute_force.deduplicate_patients(
            brute_force.parse_registry_file(file)
        ).items():
            expected[source_id] = {
                **row,
                "n_files": expected.get(source_id, {}).get("n_files", 0) + 1,
            }
    assert_same_rows(
        streams.stream_registry_files(spark, data_dir), list(expected.values())
    )


def test_load_lab_files(spark, data_dir, raw):
    patient_numbers = [
        (row["patient_id"], brute_force.parse_integer(row["source_patient_id"]))
        for row in raw["patients"]
    ]
    first_file_by_result = {}
    for file in sorted(raw["lab_files"], key=lambda file: file["file_name"]):
        header, records = brute_force.records(file["csv_text"])
        for _, record in records if "PAT_MRN_ID" in header else ():
            cells = record + [None] * len(header)
            mrn = brute_force.parse_integer(cells[header.index("PAT_MRN_ID")])
            patient_ids = [
                patient_id
                for patient_id, number in patient_numbers
                if number == mrn and number is not None
            ]
            for analyte, (time_index, result_index) in brute_force.find_lab_columns(
                header
            ).items():
                lab_time = brute_force.time(cells[time_index])
                value = brute_force.result(cells[result_index])
                for patient_id in patient_ids if lab_time and value is not None else ():
                    first_file_by_result.setdefault(
                        (patient_id, lab_time, analyte, value, lab_time.date()),
                        file["file_name"],
                    )
    loaded_df = loads.load_lab_files(spark, data_dir)
    assert_same_rows(
        loaded_df,
        [
            dict(zip(loaded_df.columns, (*result, name)))
            for result, name in first_file_by_result.items()
        ],
    )


def test_lab_file_layouts(spark, data_dir, raw):
    expected = []
    for file in raw["lab_files"]:
        header, _ = brute_force.records(file["csv_text"])
        column_pairs, has_patient_column = (
            brute_force.find_lab_columns(header),
            "PAT_MRN_ID" in header,
        )
        used_indexes = {index for pair in column_pairs.values() for index in pair}
        used_indexes |= {header.index("PAT_MRN_ID")} if has_patient_column else set()
        expected.append(
            {
                "file_name": file["file_name"],
                "n_columns": len(header),
                "has_patient_column": has_patient_column,
                "analytes": list(column_pairs),
                "ignored_columns": [
                    column
                    for index, column in enumerate(header)
                    if index not in used_indexes
                ],
                "loadable": has_patient_column and bool(column_pairs),
            }
        )
    assert_same_rows(audits.lab_file_layouts(spark, data_dir), expected)
