"""Tests for the warehouse merge, purge, comparison and versioning jobs against pure-Python references."""

import csv
import io
from collections import Counter, defaultdict
from datetime import date
from itertools import groupby

from graftline.plans import curation
from graftline.plans.layout import EVENT_DATE_COLUMNS
from graftline.plans.warehouse import open_warehouse
from graftline.queries import audits, changes, loads, streams
from graftline.schema import DEMOGRAPHICS, PRIMARY_KEYS, TABLES
from graftline.sources.dataset import Dataset
from tests import brute_force
from tests.compare import assert_same_rows, collect_dicts, collect_sorted_tuples


def test_merges_duplicate_patients_into_lowest_id(spark, data_dir, tmp_path):
    merge_log_df = changes.merge_duplicate_patients(spark, data_dir, str(tmp_path))
    loaded, merged = (
        open_warehouse(spark, str(tmp_path), version) for version in (2, 3)
    )
    identities_df = audits.resolve_patient_identities(spark, data_dir)
    person_by_patient_number = dict(
        collect_sorted_tuples(identities_df, "patient_number", "person_number")
    )
    ids_by_person = defaultdict(list)
    for patient_id, source_id, patient_type, _ in collect_sorted_tuples(
        loaded["patients"]
    ):
        if (
            patient_type == "recipient"
            and (patient_number := brute_force.parse_integer(source_id)) is not None
        ):
            ids_by_person[person_by_patient_number[patient_number]].append(patient_id)
    canonical_ids = {
        duplicate_id: lowest_id
        for lowest_id, *duplicate_ids in ids_by_person.values()
        for duplicate_id in duplicate_ids
    }
    expected = []
    for name, key in PRIMARY_KEYS.items():
        rows_by_key = {}
        for row in sorted(collect_dicts(loaded[name]), key=lambda row: row[key]):
            remapped_row = row | {
                "patient_id": canonical_ids.get(row["patient_id"], row["patient_id"])
            }
            if row["patient_id"] in canonical_ids:
                action = "removed" if remapped_row[key] in rows_by_key else "repointed"
                expected.append(
                    (
                        name,
                        row[key],
                        row["patient_id"],
                        remapped_row["patient_id"],
                        action,
                    )
                )
            rows_by_key.setdefault(remapped_row[key], remapped_row)
        assert_same_rows(merged[name], list(rows_by_key.values()))
    assert expected and collect_sorted_tuples(merge_log_df) == sorted(expected)


def test_purge_removes_expired_recipients_and_resulting_orphans(spark, data_dir, raw):
    cutoff = date(2022, 1, 1)
    events = [
        (row["patient_id"], row[date_column])
        for name, date_column in EVENT_DATE_COLUMNS.items()
        for row in raw[name]
    ]
    expired_ids = {
        row["patient_id"]
        for row in raw["recipient_demo"]
        if (row["date_of_death"] or cutoff) < cutoff
    }
    expired_ids -= {
        patient_id
        for patient_id, event_date in events
        if event_date and event_date >= cutoff
    }
    recipient_tables = ("recipient_demo", *EVENT_DATE_COLUMNS)
    retained = {
        name: [row for row in raw[name] if row["patient_id"] not in expired_ids]
        for name in recipient_tables
    }
    orphaned_donor_ids = {row["donor_id"] for row in raw["transplants"]} - {
        row["donor_id"] for row in retained["transplants"]
    }
    retained["donors"] = [
        row for row in raw["donors"] if row["donor_id"] not in orphaned_donor_ids
    ]
    purged_patient_ids = expired_ids | {
        row["patient_id"]
        for row in raw["donors"]
        if row["donor_id"] in orphaned_donor_ids
    }
    purged_patient_ids -= {
        row["patient_id"] for rows in retained.values() for row in rows
    }
    retained["patients"] = [
        row for row in raw["patients"] if row["patient_id"] not in purged_patient_ids
    ]
    purged = curation.purge_expired(Dataset(spark, data_dir).working_copy(), cutoff)
    for name in TABLES:
        assert_same_rows(purged[name], retained[name])
    before, after = (
        {
            (name, row[key], row["patient_id"])
            for name, key in PRIMARY_KEYS.items()
            for row in tables[name]
        }
        for tables in (raw, retained)
    )
    assert orphaned_donor_ids and collect_sorted_tuples(
        purged["purged_rows"]
    ) == sorted(before - after)


def test_compares_rebuilt_warehouse_row_by_row(spark, data_dir, raw, tmp_path):
    report_df = loads.compare_rebuilt_warehouse(spark, data_dir, str(tmp_path))
    rebuilt = {
        name: collect_dicts(open_warehouse(spark, str(tmp_path))[name])
        for name in TABLES
    }

    def count_normalized_rows(tables):
        source_ids = {
            row["patient_id"]: row["source_patient_id"] for row in tables["patients"]
        }
        ignored_columns = ("patient_id", "transplant_id", "lab_id", "timestamp_of_lab")
        return Counter(
            (
                name,
                source_ids.get(row["patient_id"]),
                *(
                    row[column]
                    for column in sorted(row)
                    if column not in ignored_columns
                ),
            )
            for name in TABLES
            for row in tables[name]
        )

    def get_min_patient_id(tables, source_id):
        ids = [
            row["patient_id"]
            for row in tables["patients"]
            if row["source_patient_id"] == source_id
        ]
        return min(ids) if ids and source_id is not None else None

    old = count_normalized_rows(raw)
    new = count_normalized_rows(rebuilt)
    counts = [
        Counter(row[:2] for row in rows.elements())
        for rows in (old & new, old - new, new - old)
    ]
    assert Counter(collect_sorted_tuples(report_df)) == Counter(
        (
            *key,
            get_min_patient_id(raw, key[1]),
            get_min_patient_id(rebuilt, key[1]),
            *(count[key] for count in counts),
        )
        for key in {row[:2] for row in old + new}
    )


def test_each_demographics_change_creates_scd2_version(spark, data_dir, raw):
    snapshots_by_patient = defaultdict(dict)
    expected = []
    for file in sorted(
        raw["registry_files"], key=lambda file: (file["received_at"], file["file_name"])
    ):
        for row in brute_force.parse_registry_file(file):
            if (
                row["instrument"] == "patient_information"
                and row["source_patient_id"] is not None
            ):
                snapshots_by_patient[row["source_patient_id"]].setdefault(
                    row["file_name"], row
                )
    for snapshots in snapshots_by_patient.values():
        versions = [
            list(group)
            for _, group in groupby(
                snapshots.values(), lambda row: [row[name] for name in DEMOGRAPHICS]
            )
        ]
        start_times = [version[0]["received_at"] for version in versions] + [None]
        for version_no, version in enumerate(versions, 1):
            period = {
                "valid_from": start_times[version_no - 1],
                "valid_to": start_times[version_no],
            }
            expected.append(
                version[0]
                | period
                | {"version_no": version_no, "n_files": len(version)}
            )
    assert_same_rows(loads.recipient_history(spark, data_dir), expected)


def test_emits_receipt_for_every_archived_file(spark, data_dir, raw):
    expected = []
    for name, file in (
        (name, file) for name in ("registry_files", "lab_files") for file in raw[name]
    ):
        # Append a sentinel record to detect an unclosed quote, which would absorb it into the quoted field.
        *records, last_record = filter(
            None,
            csv.reader(io.StringIO(file["csv_text"].removeprefix("\ufeff") + "\nend")),
        )
        header, *data_rows = records or [[]]
        if name == "lab_files":
            has_valid_header = "PAT_MRN_ID" in header and brute_force.find_lab_columns(
                header
            )
        else:
            has_valid_header = brute_force.parse_registry_file(
                {"csv_text": file["csv_text"] + "\n1"}
            )
        status = (
            "empty" if not header else "accepted" if has_valid_header else "bad_header"
        )
        field_count_diffs = [len(fields) - len(header) for fields in data_rows]
        receipt = (
            status,
            len(data_rows),
            sum(diff < 0 for diff in field_count_diffs),
            sum(diff > 0 for diff in field_count_diffs),
        )
        expected.append(
            (
                name,
                file["file_name"],
                *(
                    receipt
                    if last_record == ["end"]
                    else ("unclosed_quote", *[None] * 3)
                ),
            )
        )
    assert collect_sorted_tuples(
        streams.stream_file_receipts(spark, data_dir, deliveries=2)
    ) == sorted(expected)
