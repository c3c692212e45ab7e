"""Check the query plan properties that jobs need in order to scale to large, skewed tables."""

import math
import re
from datetime import date
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, struct

from graftline.catalog import QUERIES
from graftline.functions.csv_text import always_ends_outside_quotes, ends_inside_quotes
from graftline.models import imputation
from graftline.operators.joins import lookup_join
from graftline.plans import curation, labs, maintenance, reports, sharing
from graftline.schema import SCHEMAS
from graftline.sources import documents, folders
from graftline.sources.dataset import Dataset
from graftline.sources.store import open_store
from graftline.streaming.tables import HistoryTable, KeyedTable

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

# These queries are fully lazy, so the returned plan covers all of their work.
DECLARATIVE_QUERIES = """
    patient_latest_panel transplant_donor_details lab_counts latest_labs latest_labs_first_page donor_recipient_links
    transplant_volume latest_labs_from_sources unpivot_lab_extract parse_donor_charts parse_donor_charts_strict
    profile_sources lab_result_forms lab_file_layouts registry_changes lab_load_reconciliation conflicting_lab_results
    chart_link_audit near_miss_links suggest_patient_matches patient_id_collisions implausible_dates latest_lab_matrix
    meld_scores rolling_lab_stats lab_trends monthly_lab_grid pre_transplant_labs transplant_dashboard donor_profile
    blood_group_matches low_egfr_cohort overdue_follow_up patient_timelines graft_outcomes survival_curves
""".split()


@pytest.fixture
def plan_of(capsys, configured):
    def explain(df):
        capsys.readouterr()
        with configured({"spark.sql.maxMetadataStringLength": "10000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", DECLARATIVE_QUERIES)
def test_query_avoids_operators_that_require_small_input(
    spark, data_dir, configured, plan_of, name
):
    with configured(NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, data_dir))
    assert not re.search(
        "Broadcast|CartesianProduct|Python|InArrow|collect_list|collect_set", plan
    )
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


def test_patient_lookup_pushes_down_filters(spark, data_dir, plan_of):
    (pushed_filters,) = re.findall(
        r"PushedFilters: .*",
        plan_of(QUERIES["patient_latest_panel"](spark, data_dir, 7)),
    )
    assert "EqualTo(patient_id,7)" in pushed_filters and "In(analyte" in pushed_filters


def test_merge_reads_only_dates_in_incoming_batch(spark, frame, data_dir, plan_of):
    batch_df = frame(
        SCHEMAS["labs"],
        *((None, 1, day, "afp", 1.0) for day in (date(1926, 1, 2), date(2026, 1, 2))),
    )
    plan = plan_of(labs.filter_new_results(batch_df, Dataset(spark, data_dir)["labs"]))
    assert "In(date_of_lab, [1926-01-02,2026-01-02])" in plan


def test_history_lookup_reads_only_periods_in_batch(spark, frame, tmp_path, plan_of):
    history = HistoryTable("t")
    df = frame("n INT, period INT", (1, 4), (2, 9))
    assert "In(period, [4,9])" in plan_of(
        history.unseen(history.append(open_store(spark, str(tmp_path)), df), df)
    )


def test_lab_counts_reads_one_column(spark, data_dir, plan_of):
    assert "ReadSchema: struct<analyte:string>" in plan_of(
        QUERIES["lab_counts"](spark, data_dir)
    )


def test_latest_labs_uses_one_shuffle_and_no_sort(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["latest_labs"](spark, data_dir))
    assert (
        plan.count("Exchange") == 1 and "partial_max_by" in plan and "Sort" not in plan
    )


def test_all_analytes_are_unpivoted_in_one_scan(spark, data_dir, plan_of):
    assert (
        plan_of(QUERIES["unpivot_lab_extract"](spark, data_dir)).count("FileScan") == 1
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_key_between_aggregations_on_join_key(
    spark, configured, plan_of, how
):
    settings = {
        **NO_BROADCAST_CONF,
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    df = spark.range(0, 90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "xxhash64(id) AS x"
    )
    with configured(settings):
        joined_df = lookup_join(
            df, df.groupBy("key").count().filter("count > 1"), "key", how
        )
        aggregated_df = joined_df.groupBy("key").agg(
            *(F.max(name) for name in joined_df.columns[1:])
        )
        assert len(aggregated_df.collect()) == 667
    assert "skew=true" in plan_of(aggregated_df)


def test_clustering_splits_skewed_patient_across_non_overlapping_files(
    spark, frame, tmp_path, many_partitions
):
    lab_rows = [
        (
            n,
            n % 50 if n % 3 else 25,
            date.fromordinal(730_000 + n * 7 % 900),
            "afp",
            1.0,
        )
        for n in range(900)
    ]
    store = (
        open_store(spark, str(tmp_path))
        .create(SCHEMAS)
        .append(labs=frame(SCHEMAS["labs"], *lab_rows))
    )
    sort_key = struct("patient_id", "date_of_lab")
    by_file = maintenance.cluster_by_patient(store)["labs"].groupBy(
        "_metadata.file_path"
    )
    file_stats = sorted(
        row[1:]
        for row in by_file.agg(F.min(sort_key), F.max(sort_key), count("*")).collect()
    )
    assert all(
        previous[1] < current[0]
        for previous, current in zip(file_stats, file_stats[1:])
    )
    assert max(row_count for *_, row_count in file_stats) < len(lab_rows) / 5


def count_scanned_rows(df, column):
    """Execute the query and sum the output rows of its file scans over tables that contain ``column``."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    for node in nodes:
        node_type, children = node.getClass().getSimpleName(), node.children()
        nodes += [children.apply(index) for index in range(children.size())]
        nodes += (
            [node.executedPlan()]
            if "Adaptive" in node_type
            else [node.plan()] if "QueryStage" in node_type else []
        )
        if node_type == "FileSourceScanExec" and column in list(
            node.relation().schema().fieldNames()
        ):
            total += node.metrics().apply("numOutputRows").value()
    return total


def test_lookups_and_small_merges_skip_most_rows_after_load(
    spark, frame, tmp_path, configured
):
    extract_df = spark.range(60_000).selectExpr(
        "id AS row_no",
        "string(id % 50) AS PAT_MRN_ID",
        "string(date_add('2020-01-01', int(id % 1999))) AS NA_LAB_DATE",
        "string(id) AS NA_RESULT",
    )
    patients_df = frame(
        SCHEMAS["patients"], *((number, str(number)) for number in range(50))
    )
    with configured({"parquet.block.row.count.limit": "500"}):
        loaded = labs.load(
            open_store(spark, str(tmp_path))
            .create(SCHEMAS)
            .append(patients=patients_df),
            extract_df,
        )
        clustered = maintenance.cluster_by_patient(loaded)
    assert (
        0 < count_scanned_rows(reports.patient_latest_panel(loaded, 7), "lab_id") < 9000
    )
    assert (
        0
        < count_scanned_rows(
            reports.patient_events(loaded, 7, date(2021, 3, 1), date(2021, 9, 1)),
            "lab_id",
        )
        < 6000
    )
    days = [date(1926, 1, 1), *(date(2025, 3, day) for day in range(1, 20))]
    batch_df = frame(
        SCHEMAS["labs"],
        *((None, patient, day, "sodium", 1.0) for day in days for patient in range(50)),
    )
    with configured({"spark.sql.adaptive.enabled": "false"}):
        assert (
            0
            < count_scanned_rows(
                labs.filter_new_results(batch_df.drop("lab_id"), loaded["labs"]),
                "lab_id",
            )
            < 9000
        )
        subset_df = batch_df.filter("patient_id IN (3, 40)").drop("lab_id")
        assert (
            0
            < count_scanned_rows(
                labs.filter_new_results(subset_df, clustered["labs"]), "lab_id"
            )
            < 3000
        )


def test_single_key_read_skips_most_of_large_keyed_table(spark, tmp_path):
    table = KeyedTable("t", ("id",))
    df = spark.range(0, 400_000, numPartitions=1).withColumn("n", col("id") + 1)
    stored_df = table.read(
        table.upsert(open_store(spark, str(tmp_path)), df), among=spark.range(77, 78)
    )
    assert 0 < count_scanned_rows(stored_df, "n") <= 40_000 and stored_df.collect() == [
        (77, 78)
    ]


def test_typo_variants_are_never_broadcast(spark, data_dir, plan_of):
    suggestions_df = QUERIES["suggest_patient_matches"](spark, data_dir)
    assert suggestions_df.collect() and "Broadcast" not in plan_of(suggestions_df)


def test_backward_and_forward_history_features_share_one_sort(frame, plan_of):
    values = (math.e, None, math.e**2, None)
    lab_rows = ((1, date(2020, 1, day), value) for day, value in enumerate(values, 1))
    daily_df = frame("patient_id BIGINT, date_of_lab DATE, afp DOUBLE", *lab_rows)
    features_df = imputation._add_history_features(
        daily_df, {"afp": imputation._LogScale()}, ["afp"]
    )
    assert plan_of(features_df).count("Sort [") == 1
    scores = (
        F.round(col(f"{direction}_afp") + col("elsewhere_afp"), 9)
        for direction in ("before", "after")
    )
    assert features_df.orderBy("date_of_lab").select(*scores).collect() == [
        (None, 2),
        (1, 2),
        (1, None),
        (2, None),
    ]


def test_deidentification_uses_no_sort(spark, data_dir, configured, plan_of):
    dataset = Dataset(spark, data_dir)
    # Dummy secret, used only in this test.
    pseudonyms_df = sharing.build_pseudonym_map(dataset, "secret")
    with configured(NO_BROADCAST_CONF):
        for df in (
            *sharing.deidentify(dataset, pseudonyms_df).values(),
            sharing.build_deidentification_audit(dataset, pseudonyms_df),
        ):
            assert "Sort" not in plan_of(df)


def test_find_duplicate_labs_uses_one_shuffle_and_no_join(spark, data_dir, plan_of):
    plan = plan_of(
        maintenance.find_duplicate_labs(Dataset(spark, data_dir).working_copy()["labs"])
    )
    assert plan.count("Exchange") == 1 and not re.search("Join|Aggregate", plan)


def test_deduplication_preserves_adjacent_ids(spark, frame, tmp_path):
    ids = (-(2**63), -65, -64, -1, 0, 1, 63, 64, 65, 2**63 - 1)
    duplicate_ids = {-65, -1, 0, 63, 65, 2**63 - 1}
    lab_rows = [
        (n, 1, date(2020, 1, 1), "afp", 0.5 if n in duplicate_ids else float(n))
        for n in ids
    ]
    store = (
        open_store(spark, str(tmp_path))
        .create(SCHEMAS)
        .append(labs=frame(SCHEMAS["labs"], *lab_rows))
    )
    remaining = maintenance.remove_repeated_labs(store)["labs"].collect()
    assert sorted(row.lab_id for row in remaining) == [-(2**63), -65, -64, 1, 64]


def test_charts_are_fetched_and_decoded_by_one_python_process(spark, tmp_path, plan_of):
    plan_after_listing, _ = plan_of(
        documents.read_pdf_folder(spark, str(tmp_path))
    ).split("Exchange")
    assert plan_after_listing.count("MapInArrow") == 1


def test_long_texts_from_small_files_are_yielded_in_small_batches():
    files = pa.record_batch(
        {"file_name": [f"{n}.pdf" for n in range(40)], "content": [b"x"] * 40}
    )
    batches = list(
        documents._extract_text_batches(
            iter([files]), lambda content: [content.decode() * 100_000], "\n"
        )
    )
    assert [
        name for batch in batches for name in batch["source_file"].to_pylist()
    ] == files["file_name"].to_pylist()
    assert max(batch.nbytes for batch in batches) < 500_000


def test_map_files_limits_batch_size(spark, frame, tmp_path):
    (tmp_path / "large").write_bytes(bytes(600_000))

    def count_files(batches):
        return (pa.record_batch({"n_files": [len(batch)]}) for batch in batches)

    file_names_df = frame("file_name STRING", *[("large",)] * 6)
    assert (
        folders.map_files(
            file_names_df, str(tmp_path), count_files, "n_files BIGINT"
        ).collect()
        == [(2,)] * 3
    )


def test_merge_patients_sorts_only_reassigned_labs(spark, frame, tmp_path):
    patients_df = frame(
        SCHEMAS["patients"],
        *((number, str(number), "recipient") for number in (1, 2, 3)),
    )
    labs_df = frame(
        SCHEMAS["labs"],
        *((n, 2 + n % 2, date(2020, 1, 9 - n), "afp", 1.0) for n in range(6)),
    ).coalesce(1)
    store = (
        open_store(spark, str(tmp_path))
        .create(SCHEMAS)
        .append(patients=patients_df, labs=labs_df)
    )
    mapping_df = frame("patient_number BIGINT, person_number BIGINT", (2, 1))
    merged = curation.merge_patients(store, mapping_df)["labs"].collect()
    lab_ids = {
        patient: [row.lab_id for row in merged if row.patient_id == patient]
        for patient in (1, 2, 3)
    }
    assert lab_ids == {1: [4, 2, 0], 2: [], 3: [1, 3, 5]}


def test_always_ends_outside_quotes_agrees_with_full_line_parsing(frame):
    line = col("line")
    texts = (
        "".join(chars)
        for length in range(8)
        for chars in product('a",\r', repeat=length)
    )
    matched_df = frame("line STRING", *zip(texts)).filter(
        always_ends_outside_quotes(line)
    )
    assert matched_df.filter(
        ends_inside_quotes(line) | ends_inside_quotes(concat(lit('"'), line))
    ).isEmpty()
    assert (
        matched_df.filter(line.isin('"a"', '"a",""', '"a",\r', '"a""', '"a","')).count()
        == 3
    )
