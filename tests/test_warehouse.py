"""End-to-end tests of warehouse builds, updates and failure handling on synthetic data, mostly through the CLI."""

import os
import shutil
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from graftline import cli
from graftline.errors import ConstraintError
from graftline.operators.constraints import violations
from graftline.plans import reports, warehouse
from graftline.plans.deliveries import Delivery, Stage
from graftline.plans.publishing import validate_and_publish
from graftline.plans.warehouse import open_warehouse
from graftline.schema import SCHEMAS, TABLES, UNIQUE, IntegrityRule
from graftline.sources.store import open_store
from tests.compare import collect_sorted_tuples
from tests.odd_rows import REGISTRY_HEADER, chart
from tests.pdf_files import pdf

REGISTRY_EXPORT_CSV = f"""{REGISTRY_HEADER.title().replace(",", " ,")}
2,transplant_and_donor_information,1,,,,,,,2020-03-04,Liver,0,Split,Living Donor
1,patient_information,,007,1950-01-01,,A,+,F,,,,,
2,patient_information,,007,1999-09-09,2021-01-01,B,-,M,,,,,
1,patient_information,,007,,,,,,,,,,
1,transplant_and_donor_information,1,,,,,,,2010-01-01,Liver,0,Split,Living Donor
3,patient_information,,55,NA,,O,+,M,,,,,
3,transplant_and_donor_information,1,,,,,,,3/4/2020,Liver,1,Whole graft,Deceased (Unknown)
"""

LAB_EXTRACT_CSV = """PAT_MRN_ID,eGFR_LAB_DATE,eGFR_RESULT,NA_LAB_DATE,NA_LAB_RESULT
7,2025-01-02 5:00,33,2025-01-02 5:00,<140
007,2025-01-02 05:00:00.5,33 h,,
7,2025-01-02 9:00,33,never,141
junk,2025-01-02 5:00,90,,
8,2025-01-02 5:00,90,,
"""

EXPECTED_ROW_COUNTS = {
    "patients": 4,
    "recipient_demo": 2,
    "transplants": 2,
    "donors": 3,
    "labs": 3,
}


@pytest.fixture(scope="module")
def delivery(tmp_path_factory):
    delivery_dir = tmp_path_factory.mktemp("delivery")
    (delivery_dir / "registry_export").write_text(REGISTRY_EXPORT_CSV)
    (delivery_dir / "lab_extract").write_text(LAB_EXTRACT_CSV)
    (delivery_dir / "donor_charts").mkdir()
    charts = {
        "a": chart("8", "007"),
        "b": chart("D-3", "007"),
        "c": chart("55", "55"),
        "d": chart("X008"),
    }
    for name, text in charts.items():
        (delivery_dir / f"donor_charts/{name}.pdf").write_bytes(pdf(text))
    return {path.name: str(path) for path in delivery_dir.iterdir()}


@pytest.fixture(scope="module")
def built(spark, delivery, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    assert (
        cli.main(
            [
                "build",
                warehouse_dir,
                *(
                    f"--{name.replace('_', '-')}={path}"
                    for name, path in delivery.items()
                ),
            ]
        )
        == 0
    )
    return warehouse_dir


@pytest.fixture
def folder(built, tmp_path):
    """Return the path to a per-test copy of the built warehouse that is safe to modify."""
    return str(shutil.copytree(built, tmp_path / "warehouse"))


@pytest.fixture
def run(tmp_path_factory):
    def run_command(*args):
        output_path = tmp_path_factory.mktemp("command") / "result"
        assert cli.main([*args, "--output", str(output_path)]) == 0
        return [tuple(row.values()) for row in pq.read_table(output_path).to_pylist()]

    return run_command


def get_row_counts(tables):
    return {name: tables[name].count() for name in TABLES}


def test_build(spark, built):
    tables = open_warehouse(spark, built)
    assert get_row_counts(tables) == EXPECTED_ROW_COUNTS
    expected_patients = [
        (1, "007", "recipient", 2),
        (2, "55", "recipient", 3),
        (3, "D-3", "donor", None),
        (4, "8", "donor", None),
    ]
    assert collect_sorted_tuples(tables["patients"]) == expected_patients
    assert collect_sorted_tuples(tables["recipient_demo"])[0] == (
        1,
        date(1950, 1, 1),
        None,
        "A",
        "+",
        "F",
    )
    assert collect_sorted_tuples(
        tables["transplants"], "transplant_id", "patient_id", "donor_id"
    ) == [(1, 1, 8), (2, 2, 55)]
    assert collect_sorted_tuples(tables["donors"], "donor_id", "patient_id") == [
        (3, 3),
        (8, 4),
        (55, None),
    ]
    expected_labs = [(1, 1, "sodium", 140), (2, 1, "egfr", 33), (3, 1, "egfr", 33)]
    assert (
        collect_sorted_tuples(
            tables["labs"], "lab_id", "patient_id", "analyte", "analyte_value"
        )
        == expected_labs
    )
    assert collect_sorted_tuples(
        tables["rejected_charts"], "source_file", "status"
    ) == [("d.pdf", "repeated")]


def test_reports_sql_and_analyses_run_on_built_warehouse(run, built):
    assert run("report", "patient_latest_panel", built, "--panel", "egfr", "afp") == [
        (1, "egfr", date(2025, 1, 2), 33)
    ]
    assert run("report", "patient_latest_panel", built, "--patient-id", "99") == []
    assert [row[:3] for row in run("report", "donor_recipient_links", built)] == [
        (1, 1, "8")
    ]
    assert run("sql", built, "SELECT status FROM rejected_charts") == [("repeated",)]
    assert [
        row[-1]
        for row in run("run", "graft_outcomes", built, "--follow-up-end", "2020-03-14")
    ] == [10, 10]
    assert [row[-2] for row in run("check", built)] == [0] * 15


def test_reloading_labs_creates_duplicates_unless_stored_labs_are_skipped(
    spark, run, folder, delivery
):
    update_args = ("update", folder, "--lab-extract", delivery["lab_extract"])
    # MRN 8 had no matching patient when the build loaded labs, but now matches a donor.
    assert ("labs", 3, 1, 0, 4, 2) in run(*update_args, "--skip-stored-labs")
    assert ("labs", 4, 0, 0, 4, 2) in run(*update_args, "--skip-stored-labs")
    assert ("labs", 4, 4, 0, 8, 2) in run(*update_args)
    assert sorted(row[:2] for row in run("deduplicate", folder)) == [
        (5, 1),
        (6, 2),
        (7, 3),
        (8, 4),
    ]
    assert run("deduplicate", folder) == []


def test_update_loads_site_files(spark, folder, tmp_path):
    for name, text in {
        "registry": REGISTRY_EXPORT_CSV.replace(",55,", ",8,"),
        "labs": LAB_EXTRACT_CSV,
    }.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "site.csv").write_text(text)
    source_dirs = {
        "registry_files": str(tmp_path / "registry"),
        "lab_files": str(tmp_path / "labs"),
    }
    site_delivery = Delivery(**source_dirs, skip_stored_labs=True)
    before, after = warehouse.update(spark, site_delivery.stages(), folder)
    assert collect_sorted_tuples(after["patients"])[-1] == (4, "8", "recipient", 3)
    assert collect_sorted_tuples(
        after.written_since(before, "labs"), "lab_id", "patient_id", "analyte_value"
    ) == [(4, 4, 90)]


def test_rebuild_replaces_existing_warehouse(spark, folder, tmp_path):
    (tmp_path / "no_charts").mkdir()
    warehouse.build(
        spark, Delivery(donor_charts=str(tmp_path / "no_charts")).stages(), folder
    )
    assert set(get_row_counts(open_warehouse(spark, folder)).values()) == {0}
    assert (
        get_row_counts(open_warehouse(spark, folder, version=1)) == EXPECTED_ROW_COUNTS
    )


def test_failed_command_leaves_warehouse_unchanged(spark, folder, delivery, capsys):
    assert (
        cli.main(["build", folder, "--registry-export", delivery["lab_extract"]]) == 1
    )
    assert "Absent columns: record_id" in capsys.readouterr().err
    assert get_row_counts(open_warehouse(spark, folder)) == EXPECTED_ROW_COUNTS


def test_resumed_build_matches_uninterrupted_build(spark, built, delivery, tmp_path):
    stages = Delivery(**delivery).stages()
    warehouse_dir = str(tmp_path)

    def interrupt_after_write(tables, extract_df):
        stages["labs"].apply(tables, extract_df)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        warehouse.resume(
            spark,
            {**stages, "labs": replace(stages["labs"], apply=interrupt_after_write)},
            warehouse_dir,
        )
    assert list(tmp_path.glob("labs/*/*.parquet"))
    assert get_row_counts(open_warehouse(spark, warehouse_dir)) == {
        **EXPECTED_ROW_COUNTS,
        "patients": 2,
        "donors": 0,
        "labs": 0,
    }

    must_not_run = Stage("", pytest.fail, pytest.fail)
    resumed = warehouse.resume(
        spark, {**stages, "registry": must_not_run}, warehouse_dir
    )
    assert all(
        collect_sorted_tuples(resumed[name])
        == collect_sorted_tuples(open_warehouse(spark, built)[name])
        for name in TABLES
    )
    assert (
        warehouse.resume(
            spark, dict.fromkeys(stages, must_not_run), warehouse_dir
        ).version
        == resumed.version
    )


@pytest.mark.parametrize(
    ("table", "row", "complaint"),
    [
        ("labs", (3, 1, None, "afp"), "labs.lab_id breaks its unique rule"),
        ("labs", (4, 99, None, "afp"), "labs.patient_id breaks its reference rule"),
        (
            "transplants",
            (3, 1, None, None),
            "transplants.date_of_trans breaks its not_null rule",
        ),
        ("patients", (5, "55"), "patients.source_patient_id breaks its unique rule"),
    ],
)
def test_publish_rejects_new_constraint_violations(
    spark, frame, folder, table, row, complaint
):
    before = open_warehouse(spark, folder)
    with pytest.raises(ConstraintError, match=complaint):
        validate_and_publish(
            before, before.append(**{table: frame(SCHEMAS[table], row)})
        )
    assert open_store(spark, folder).version == before.version


def test_publish_allows_existing_violations_but_rejects_new_orphans(spark, folder):
    before = open_warehouse(spark, folder)
    without_donor = before.replace(donors=before["donors"].filter("donor_id <> 8"))
    with pytest.raises(ConstraintError, match="transplants.donor_id"):
        validate_and_publish(before, without_donor)
    with_orphan = without_donor.publish()
    extra_orphan_df = with_orphan["transplants"].withColumn(
        "donor_id", lit(8).cast("long")
    )
    with pytest.raises(
        ConstraintError,
        match="transplants.donor_id breaks its reference rule in 1 rows",
    ):
        validate_and_publish(
            with_orphan, with_orphan.replace(transplants=extra_orphan_df)
        )
    assert (
        validate_and_publish(
            with_orphan, with_orphan.replace(transplants=with_orphan["transplants"])
        ).version
        == 3
    )


def test_detects_duplicate_keys_at_id_block_boundaries(frame):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    rule = IntegrityRule(UNIQUE, "donors", "donor_id")
    for duplicate_ids in ([], [-64], [-1], [63], [2**63 - 1]):
        donors_df = frame(
            SCHEMAS["donors"], *((key,) for key in [*ids, *duplicate_ids, None, None])
        )
        assert collect_sorted_tuples(
            violations({"donors": donors_df}, [rule]), "row_id"
        ) == [(key,) for key in duplicate_ids * 2]


def test_row_counts_tolerate_corrupt_table(spark, folder, tmp_path, caplog):
    for path in tmp_path.glob("warehouse/donors/*/*.parquet"):
        path.write_bytes(b"damaged on purpose")
    assert dict(
        collect_sorted_tuples(reports.table_row_counts(open_warehouse(spark, folder)))
    ) == {**EXPECTED_ROW_COUNTS, "donors": None}
    assert "Table donors cannot be read" in caplog.text


def test_sample_and_export_commands(spark, run, built, tmp_path):
    sample_counts = run("sample", built, str(tmp_path / "sample"), "--fraction", "1")
    assert dict(sample_counts) == {**EXPECTED_ROW_COUNTS, "patients": 3, "donors": 2}
    # Dummy secret used only in this test.
    (tmp_path / "secret").write_text("test-secret\n")
    assert (
        len(
            run(
                "deidentify",
                built,
                str(tmp_path / "export"),
                "--secret-file",
                str(tmp_path / "secret"),
            )
        )
        == 7
    )
    exported = open_store(spark, str(tmp_path / "export"))
    assert exported["labs"].columns == [
        "pseudonym",
        "date_of_lab",
        "analyte",
        "analyte_value",
    ]


def test_adopt_deduplicate_and_cluster_leave_source_files_unchanged(
    run, data_dir, raw, tmp_path
):
    assert dict(run("adopt", str(tmp_path), data_dir)) == {
        name: len(raw[name]) for name in TABLES
    }
    removed_rows = run("deduplicate", str(tmp_path), "--table", "transplants")
    assert (
        removed_rows
        and run("deduplicate", str(tmp_path), "--table", "transplants") == []
    )
    assert dict(run("cluster", str(tmp_path)))["transplants"] == len(
        raw["transplants"]
    ) - len(removed_rows)
    assert (
        pq.read_table(f"{data_dir}/transplants.parquet").to_pylist()
        == raw["transplants"]
    )


def test_watch_ingestion_is_idempotent(run, built, tmp_path):
    (tmp_path / "landing").mkdir()
    watch_args = (
        "watch",
        str(tmp_path / "landing"),
        str(tmp_path / "store"),
        "--job",
        "lab_results",
    )
    for name in ("first.csv", "again.csv"):
        (tmp_path / "landing" / name).write_text(LAB_EXTRACT_CSV)
        assert sorted(row[0] for row in run(*watch_args, "--warehouse", built)) == [
            1,
            1,
            1,
            4,
        ]
    assert cli.main(watch_args) == 1


@pytest.mark.parametrize("source", ["--lab-extract", "--donor-charts"])
def test_missing_source_reports_clear_error(spark, tmp_path, capsys, source):
    assert cli.main(["build", str(tmp_path), source, str(tmp_path / "absent")]) == 1
    assert "There is no" in capsys.readouterr().err


def test_interrupted_build_does_not_read_later_stage_sources(spark, tmp_path):
    read_paths = []

    def interrupt(tables, df):
        raise InterruptedError

    stages = {
        name: Stage(name, lambda _, path: read_paths.append(path), interrupt)
        for name in ("labs", "donors")
    }
    with pytest.raises(InterruptedError):
        warehouse.resume(spark, stages, str(tmp_path))
    assert read_paths == ["labs"]
