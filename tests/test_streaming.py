"""Tests for how the streaming jobs handle late data, duplicates, restarts and failures."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from graftline.schema import SCHEMAS
from graftline.sources.store import open_store
from graftline.streaming import donors, labs, monitoring, registry
from graftline.streaming.landing import LandingZone
from graftline.streaming.tables import HistoryTable, KeyedTable
from graftline.streaming.watches import WATCH_CONFIGS
from tests.compare import collect_sorted_tuples
from tests.odd_rows import REGISTRY_HEADER, chart

LAB_COLUMNS = ("PAT_MRN_ID", "CREAT_LAB_DATE", "CREAT_RESULT")


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def store(tmp_path):
    return str(tmp_path / "store")


@pytest.fixture
def extract(spark, landing):
    return make_landing_zone(landing).lab_rows()


@pytest.fixture
def patients(frame):
    return frame(SCHEMAS["patients"], (1, "7", "recipient"))


def make_landing_zone(landing):
    return LandingZone(
        SparkSession.active(), str(landing), str(landing.parent / "inbox")
    )


def ingest_records(landing, *records):
    (landing / f"{len(list(landing.iterdir()))}.csv").write_text(
        "\n".join([",".join(LAB_COLUMNS), *records])
    )
    make_landing_zone(landing).take_in()


def january(day):
    return datetime(2026, 1, day)


def test_results_are_stored_exactly_once_despite_failures_before_and_after_publish(
    extract, patients, landing, store
):
    job = labs.load_results(extract, patients)

    def fail_before_publishing(tables, batch_df):
        job.apply(tables, batch_df)
        raise InterruptedError

    def fail_after_publishing(tables, batch_df):
        job.apply(tables, batch_df).publish(last_batch=0)
        raise InterruptedError

    ingest_records(
        landing,
        "7,2027-01-01,90",
        "007,2026-01-05,80",
        "7,2026-01-05,80 h",
        "8,2026-01-05,70",
    )
    for failing_apply in (fail_before_publishing, fail_after_publishing):
        with pytest.raises(StreamingQueryException, match="InterruptedError"):
            replace(job, apply=failing_apply).catch_up(store)
    ingest_records(landing, "7,2026-01-05,80", "7,2020-01-01,60")
    tables = job.catch_up(store)
    assert collect_sorted_tuples(
        labs.loaded_results(tables), "patient_id", "analyte_value"
    ) == [(1, 60), (1, 80), (1, 90)]
    assert collect_sorted_tuples(
        labs.get_unmatched_results(tables), "patient_number"
    ) == [(8,)]


def test_late_row_does_not_overwrite_newer_value(
    frame, extract, patients, landing, store
):
    stored_df = frame(
        SCHEMAS["labs"],
        (1, 1, date(2026, 1, 5), "creatinine", 500.0),
        (2, 2, date(2020, 1, 1), "afp", 5.0),
    )
    job = labs.keep_latest(extract, patients, stored_df)
    for record in ("7,2026-01-05,80", "7,2026-01-04,900"):
        ingest_records(landing, record)
        latest_df = labs.LATEST_LABS.read(job.catch_up(store))
        assert collect_sorted_tuples(
            latest_df, "patient_id", "latest_time", "latest_value"
        ) == [(1, january(5), 80), (2, None, 5)]


def test_late_result_raises_new_alerts_and_lowers_baselines(extract, landing, store):
    job = monitoring.alert_on_rises(extract)
    ingest_records(landing, "7,2026-01-09,100", "7,2026-01-14,150", "7,2026-01-15,149")
    assert collect_sorted_tuples(monitoring.ALERTS.read(job.catch_up(store))) == [
        (7, january(14), 150, 100)
    ]
    ingest_records(landing, "7,2026-01-07,60")
    alerts_df = monitoring.ALERTS.read(job.catch_up(store))
    assert collect_sorted_tuples(alerts_df) == [
        (7, january(9), 100, 60),
        (7, january(14), 150, 60),
    ]


def test_late_event_merges_two_episodes(extract, landing, store):
    job = monitoring.track_testing_episodes(extract)
    ingest_records(landing, "7,2026-01-01,", "7,2026-01-07,pending")
    assert monitoring.EPISODES.read(job.catch_up(store)).count() == 2
    ingest_records(landing, "7,2026-01-04,1", "7,2026-01-07,1")
    assert collect_sorted_tuples(monitoring.EPISODES.read(job.catch_up(store))) == [
        (7, january(1), january(7), 3)
    ]


def test_ingests_registry_files_from_landing_zone(spark, landing, store):
    job = registry.apply_site_files(make_landing_zone(landing).files())
    (landing / "bad.csv").write_text("record_id\n1")
    for name, sex in (("a.csv", "F"), ("b+c 100%.csv", "")):
        (landing / name).write_text(
            f"{REGISTRY_HEADER}\n1,patient_information,,7,,,,,{sex}"
        )
        make_landing_zone(landing).take_in()
        tables = job.catch_up(store)
    assert collect_sorted_tuples(
        registry.current_recipients(tables), "sex", "file_name", "n_files"
    ) == [(None, "b+c 100%.csv", 2)]
    assert collect_sorted_tuples(
        tables["registry_quarantine"], "file_name", "reason"
    ) == [("bad.csv", "absent_column")]


def test_every_landed_file_is_loaded_or_quarantined(spark, patients, landing, store):
    header = ",".join(LAB_COLUMNS)
    overlong_record = "7,2026-01-01,1,250"
    first_batch = {
        "a.csv": f"{header}\n{overlong_record}\r\n7,2026-01-01,10\n7",
        "_b.csv": f"{header}\n7,2026-01-02,20",
    }
    second_batch = {
        "sub/a.csv": "CREAT_RESULT,PAT_MRN_ID,CREAT_LAB_DATE\n30,7,2026-01-03",
        "d": f'{header}\n7,"x\n7',
    }
    batches = [first_batch | {"empty.csv": ""}, second_batch | {".c": "x\n1,2"}]
    (landing / "sub").mkdir()
    for files in batches:
        for name, text in files.items():
            (landing / name).write_text(text)
        loaded_df = WATCH_CONFIGS["lab_results"].catch_up(
            spark, str(landing), store, {"patients": patients}
        )
    assert collect_sorted_tuples(loaded_df, "analyte_value") == [(10,), (20,), (30,)]
    receipt_store = open_store(spark, f"{store}/receipts")
    assert collect_sorted_tuples(receipt_store["receipts"].drop("table_name")) == [
        (".c", "bad_header", 1, 0, 1),
        ("_b.csv", "accepted", 1, 0, 0),
        ("a.csv", "accepted", 3, 1, 1),
        ("d", "unclosed_quote", None, None, None),
        ("empty.csv", "empty", 0, 0, 0),
        ("sub/a.csv", "accepted", 1, 0, 0),
    ]
    assert collect_sorted_tuples(receipt_store["quarantine"].drop("table_name")) == [
        (".c", "no_patient_column", None, "x\n1,2"),
        ("a.csv", "overlong_record", 1, overlong_record),
        ("d", "unclosed_quote", None, batches[1]["d"]),
        ("empty.csv", "empty_file", None, ""),
    ]


def test_links_charts_and_transplants_in_either_order_across_restarts(
    spark, frame, patients, landing, store
):
    schemas = {
        "charts": "source_file STRING, chart_text STRING",
        "transplants": SCHEMAS["transplants"],
    }
    first_date = date(2020, 1, 1)
    second_date = date(2020, 2, 2)

    def ingest_and_link(**rows_by_source):
        for name, rows in rows_by_source.items():
            frame(schemas[name], *rows).write.mode("append").parquet(
                str(landing / name)
            )
        streams = (
            spark.readStream.schema(schema).parquet(str(landing / name))
            for name, schema in schemas.items()
        )
        return collect_sorted_tuples(
            donors.DONOR_LINKS.read(
                donors.link_as_they_arrive(*streams, patients).catch_up(store)
            )
        )

    assert (
        ingest_and_link(
            charts=[("b", chart("D5", day=first_date))],
            transplants=[(2, 1, 99, second_date)],
        )
        == []
    )
    charts = [
        ("b", chart("D5", day=first_date)),
        ("a", chart("D4", day=first_date)),
        ("c", chart("D6", day=second_date)),
    ]
    expected = [(1, 1, first_date, 5, "b", 2), (2, 1, second_date, 6, "c", 1)]
    assert (
        ingest_and_link(charts=charts, transplants=[(1, 1, None, first_date)])
        == expected
    )


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(
    spark, frame, store
):
    table, tables, expected = (
        KeyedTable("t", ("key",), fan_in=3),
        open_store(spark, store),
        {},
    )
    for step in range(7):
        upserted_key, deleted_key = step % 4, (step + 2) % 5 + 4 * (
            step % 4 == (step + 2) % 5
        )
        upserts_df, deletes_df = (
            frame("key INT, n INT", row)
            for row in ((upserted_key, step), (deleted_key, 0))
        )
        tables = table.upsert(tables, upserts_df, deletes_df).publish()
        expected = {
            key: n
            for key, n in {**expected, upserted_key: step}.items()
            if key != deleted_key
        }
        assert collect_sorted_tuples(table.read(tables)) == sorted(expected.items())
        assert len(tables.paths("t")) <= 3


def test_history_table_compacts_folders_without_losing_rows(spark, frame, store):
    history = HistoryTable("t", fan_in=2)
    tables = open_store(spark, store)
    for batch_id in range(1, 9):
        batch_df = frame(
            "n INT, period INT",
            (batch_id, batch_id % 3),
            (batch_id, batch_id % 3),
            (1, 1),
        )
        tables = history.append(tables, history.unseen(tables, batch_df)).publish()
        assert len(tables.paths("t")) == batch_id.bit_count()
    assert collect_sorted_tuples(history.read(tables, {0, 1}), "n") == [
        (1,),
        (3,),
        (4,),
        (6,),
        (7,),
    ]
    assert collect_sorted_tuples(history.read(tables, set())) == []
