"""Tests for queries whose exact output is unspecified: sampling, de-identification and approximate aggregates."""

import bisect
import hmac
from collections import Counter
from datetime import date

import pytest

from graftline.analytics import lab_sketches
from graftline.plans import sharing
from graftline.queries import analytics, audits, changes
from graftline.queries.common_sql import EXTRACT_NUMBERS_CTE, VALID_LABS_CTE
from graftline.schema import PRIMARY_KEYS
from graftline.sources.dataset import Dataset
from tests.compare import (
    assert_same_rows,
    collect_dicts,
    run_sql,
    collect_sorted_tuples,
)

# Dummy secret, used only in tests.
SECRET = "test-secret"


@pytest.fixture(params=["odd rows", "more rows"])
def folder(request, data_root, data_dir):
    return data_dir if request.param == "odd rows" else str(data_root / "sf0.01")


def query_as_dict(sql, folder):
    """Run a SQL query and return a dict that maps each row's leading columns to its last column."""
    return {
        tuple(row.values())[:-1]: tuple(row.values())[-1]
        for row in run_sql(sql, folder).to_pylist()
    }


@pytest.mark.parametrize("fraction", [0.3, 1.0])
def test_sample_contains_exactly_the_rows_linked_to_sampled_recipients(
    spark, data_dir, raw, fraction
):
    sample_df = changes.sample_warehouse(spark, data_dir, fraction)
    sampled_ids = {row["row_id"] for row in collect_dicts(sample_df) if row["chosen"]}
    assert sampled_ids and sampled_ids <= {
        row["patient_id"]
        for row in raw["patients"]
        if row["patient_type"] == "recipient"
    }

    tables = {
        name: [row for row in raw[name] if row["patient_id"] in sampled_ids]
        for name in sharing.EXPORT_COLUMNS
    }
    tables["donors"] = [
        row
        for row in raw["donors"]
        if row["donor_id"] in {t["donor_id"] for t in tables["transplants"]}
    ]
    patient_ids = sampled_ids | {donor["patient_id"] for donor in tables["donors"]}
    patients = (row for row in raw["patients"] if row["patient_id"] in patient_ids)
    tables["patients"] = [
        {**row, "chosen": row["patient_id"] in sampled_ids} for row in patients
    ]
    expected = [
        {"table_name": name, "row_id": row[PRIMARY_KEYS[name]], "chosen": False, **row}
        for name in tables
        for row in tables[name]
    ]
    assert_same_rows(sample_df, expected)


def test_sampling_and_date_shifts_are_uniformly_distributed(spark):
    patients_df = spark.range(40_000).selectExpr(
        "id AS patient_id", "'recipient' AS patient_type"
    )
    assert abs(patients_df.filter(sharing.is_sampled(0.1, seed=0)).count() - 4000) < 240
    pseudonyms, shifts = zip(
        *collect_sorted_tuples(
            patients_df.select(
                sharing.pseudonym(SECRET), sharing.compute_shift_days(SECRET)
            )
        )
    )
    assert len(set(pseudonyms)) == 40_000
    assert set(shifts) == set(range(1, 366)) and max(Counter(shifts).values()) < 200


def test_deidentified_export_preserves_intervals_and_matches_audit(
    spark, data_dir, raw
):
    hmac_key = hmac.digest(SECRET.encode(), b"pseudonym", "sha256")
    audit_rows = collect_dicts(changes.deidentify_warehouse(spark, data_dir, SECRET))
    source_rows = {
        (name, row[PRIMARY_KEYS[name]]): (row["patient_id"], row[date_columns[0]])
        for name, (date_columns, _) in sharing.EXPORT_COLUMNS.items()
        for row in raw[name]
    }
    first_dates = dict(
        sorted((pair for pair in source_rows.values() if pair[1]), reverse=True)
    )
    assert sorted((row["table_name"], row["row_id"]) for row in audit_rows) == sorted(
        source_rows
    )

    shifts = {}
    for row in audit_rows:
        patient_id, day = source_rows[row["table_name"], row["row_id"]]
        assert (
            row["pseudonym"]
            == hmac.digest(hmac_key, str(patient_id).encode(), "sha256").hex()[:32]
        )
        assert row["days_from_first"] == (day and (day - first_dates[patient_id]).days)
        assert row["shifted_date"] == (
            day and day - shifts.setdefault(patient_id, day - row["shifted_date"])
        )

    dataset = Dataset(spark, data_dir)
    exported = sharing.deidentify(dataset, sharing.build_pseudonym_map(dataset, SECRET))
    for name, (date_columns, _) in sharing.EXPORT_COLUMNS.items():
        audit_counts = Counter(
            (row["pseudonym"], row["shifted_date"])
            for row in audit_rows
            if row["table_name"] == name
        )
        assert (
            Counter(collect_sorted_tuples(exported[name], "pseudonym", date_columns[0]))
            == audit_counts
        )
        assert not [
            column for column in exported[name].columns if column.endswith("_id")
        ]
    deceased = (row for row in raw["recipient_demo"] if row["date_of_death"])
    death_dates = [
        (row["date_of_death"] - shifts[row["patient_id"]],) for row in deceased
    ]
    assert collect_sorted_tuples(
        exported["recipient_demo"].select("date_of_death").dropna()
    ) == sorted(death_dates)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    sql = f"""
        WITH {VALID_LABS_CTE} SELECT analyte, year(date_of_lab), list_sort(list(analyte_value)) FROM measured GROUP BY ALL
    """
    exact = query_as_dict(sql, folder)
    estimates = collect_dicts(analytics.approx_lab_quantiles(spark, folder))
    assert len(estimates) == len(exact)
    for row in estimates:
        values = exact[row["analyte"], row["lab_year"]]
        assert row["n_results"] == len(values)
        for name, fraction in lab_sketches.PERCENTILES.items():
            min_rank = bisect.bisect_left(values, row[name]) + 1
            max_rank = bisect.bisect_right(values, row[name])
            tolerance = 0.005 * len(values) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= fraction * len(values)
                <= max_rank + tolerance
            )


def test_approx_patient_counts_are_within_tolerance(spark, folder):
    sql = """
        SELECT analyte, period, [count(*), count(DISTINCT patient_id)]
        FROM labs, unnest([strftime(date_of_lab, '%Y-%m'), strftime(date_of_lab, '%Y'), 'all']) periods(period)
        WHERE date_of_lab IS NOT NULL GROUP BY analyte, period
    """
    exact = query_as_dict(sql, folder)
    estimates = collect_sorted_tuples(analytics.approx_patients_tested(spark, folder))
    assert len(estimates) == len(exact)
    for analyte, period, n_results, estimate in estimates:
        assert [n_results, pytest.approx(estimate, rel=0.05, abs=2)] == exact[
            analyte, period
        ]


def test_monthly_summaries_estimate_patient_counts_for_month_range(spark, data_dir):
    summaries_df = lab_sketches.monthly_summaries(Dataset(spark, data_dir)["labs"])
    estimates_df = lab_sketches.count_patients_tested_between(
        summaries_df, date(2015, 11, 20), date(2017, 2, 1)
    )
    sql = """
        SELECT analyte, count(*), count(DISTINCT patient_id)
        FROM labs WHERE date_of_lab BETWEEN '2015-11-01' AND '2017-02-28' GROUP BY ALL
    """
    assert {
        row[:2]: row[2] for row in collect_sorted_tuples(estimates_df)
    } == pytest.approx(query_as_dict(sql, data_dir), abs=1)


def test_finds_frequent_patient_numbers_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    number_expr = """
        CASE WHEN id % 3 = 0 THEN '007' WHEN id % 120 = 1 THEN '8.0' WHEN id % 270 = 2 THEN '9' ELSE string(id) END
    """
    spark.range(100_000).selectExpr(f"{number_expr} AS pat_mrn_id").write.parquet(
        str(tmp_path / "lab_extract.parquet")
    )
    exact = query_as_dict(
        f"WITH {EXTRACT_NUMBERS_CTE} FROM extract_numbers", str(tmp_path)
    )
    expected = [
        (number, pytest.approx(exact[number,], abs=100), 100_000) for number in (7, 8)
    ]
    assert (
        collect_sorted_tuples(
            audits.approx_frequent_patient_numbers(spark, str(tmp_path))
        )
        == expected
    )
