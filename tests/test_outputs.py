"""Tests that jobs persist their requested outputs and clean up temporary data."""

from datetime import date

from pyspark.ml.classification import LogisticRegressionModel

from graftline import cli
from graftline.audits.stored import count_date_values
from graftline.plans import reports, warehouse
from graftline.plans.deliveries import Delivery
from graftline.sources.store import open_store
from tests.compare import collect_sorted_tuples
from tests.odd_rows import REGISTRY_HEADER, chart
from tests.pdf_files import pdf

PERSISTED_OUTPUTS = {
    "approx_patients_tested": "monthly_summaries",
    "check_warehouse_constraints": "violations",
    "registry_rejects": "registry_rejects",
    "predict_first_year_death": "quality",
    "deidentify_warehouse": "labs",
}


def test_persisted_tables_and_models_can_be_reloaded(spark, data_dir, tmp_path, caplog):
    for query in PERSISTED_OUTPUTS:
        assert (
            cli.main(
                ["run", query, data_dir, "--keep-in", str(tmp_path), "--rows", "0"]
            )
            == 0
        )
    assert not any(
        open_store(spark, str(tmp_path))[table].isEmpty()
        for table in PERSISTED_OUTPUTS.values()
    )
    assert LogisticRegressionModel.load(
        str(tmp_path / "first_year_model" / "4")
    ).numFeatures
    assert "trial secret is public" in caplog.text


def test_build_uses_custom_date_formats_and_removes_temp_files(
    spark, tmp_path, monkeypatch
):
    transplant_row = "1,transplant_and_donor_information,1,,,,,,,4.3.2020"
    (tmp_path / "export.csv").write_text(
        f"{REGISTRY_HEADER}\n1,patient_information,,7\n{transplant_row}"
    )
    (tmp_path / "extract.csv").write_text(
        "PAT_MRN_ID,NA_LAB_DATE,NA_RESULT\n7,2020/03/04 5:07,140"
    )
    (tmp_path / "chart.pdf").write_bytes(pdf(chart("D5", day="2020/3/4")))
    sources = {
        "registry_export": "export.csv",
        "lab_extract": "extract.csv",
        "donor_charts": "",
    }
    paths = {source: str(tmp_path / name) for source, name in sources.items()}
    stages = Delivery(**paths, date_spellings=["d.M.yyyy", "yyyy/M/d"]).stages()
    monkeypatch.setattr(
        "graftline.sources.scratch.shared_folder", lambda _: str(tmp_path / "work")
    )
    tables = warehouse.build(spark, stages, str(tmp_path / "warehouse"))["donors"]
    assert list((tmp_path / "work").iterdir()) == []
    events = reports.patient_events(tables)
    day = date(2020, 3, 4)
    assert collect_sorted_tuples(events) == [
        ("labs", 1, 1, day, "sodium", 140, None),
        ("transplants", 1, 1, day, None, None, 5),
    ]
    date_counts = count_date_values(tables).filter("date_value IS NOT NULL")
    assert collect_sorted_tuples(date_counts) == [
        ("labs", "date_of_lab", day, 1, None),
        ("transplants", "date_of_trans", day, 1, 1),
    ]
