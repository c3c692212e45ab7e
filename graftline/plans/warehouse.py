"""Warehouse loads from the three sources: full rebuild, resumable staged build and incremental update."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    least,
    lit,
    struct,
    when,
)

from graftline.operators.frames import create_local_dataframe, started, union_all
from graftline.operators.joins import lookup_join
from graftline.operators.merge import INSERTED, UNCHANGED, UPDATED, add_merge_action
from graftline.plans.deliveries import Stages
from graftline.plans.publishing import validate_and_publish
from graftline.schema import PRIMARY_KEYS, SCHEMAS, TABLES, Tables
from graftline.sources.scratch import passing_copies
from graftline.sources.store import Snapshot, open_store

_COMPLETED_STAGES_KEY = "completed_stages"
# Surrogate keys differ between builds, and older loads did not store the time of day.
_DIFF_EXCLUDED_COLUMNS = ("patient_id", "transplant_id", "lab_id", "timestamp_of_lab")


def open_warehouse(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open the given published version of a warehouse, defaulting to the latest."""
    warehouse = open_store(spark, folder, version)
    if not all(name in warehouse for name in TABLES):
        raise FileNotFoundError(f"No warehouse has been published in {folder}")
    return warehouse


def build(spark: SparkSession, stages: Stages, folder: str) -> dict[str, Snapshot]:
    """Build a warehouse from empty tables and publish it atomically, replacing any existing one.

    Returns the snapshot after each stage, starting with ``created``.
    """
    initial_snapshot = open_store(spark, folder).create(SCHEMAS)
    history = {"created": initial_snapshot}
    final_snapshot = _run_stages(
        initial_snapshot, stages, lambda name, _, after: history.setdefault(name, after)
    )
    validate_and_publish(
        initial_snapshot, final_snapshot, **{_COMPLETED_STAGES_KEY: list(stages)}
    )
    return history


def resume(spark: SparkSession, stages: Stages, folder: str) -> Snapshot:
    """Start or resume a build that publishes after every stage, skipping completed stages.

    A stage's tables and its completion marker are committed atomically. Files left by an interrupted stage are not
    referenced by any version, so they are never read.
    """
    warehouse = open_store(spark, folder)
    if warehouse.version == 0:
        warehouse = warehouse.create(SCHEMAS).publish(**{_COMPLETED_STAGES_KEY: []})
    if _COMPLETED_STAGES_KEY not in warehouse.notes:
        raise ValueError(f"{folder} holds tables that no build made")

    def commit_stage(name: str, before: Snapshot, after: Snapshot) -> Snapshot:
        return validate_and_publish(
            before,
            after,
            **{_COMPLETED_STAGES_KEY: [*before.notes[_COMPLETED_STAGES_KEY], name]},
        )

    # Do not prefetch sources: an aborted run would block on the pending reads, and the next run would repeat them.
    for name, stage in stages.items():
        if name not in warehouse.notes[_COMPLETED_STAGES_KEY]:
            warehouse = _run_stages(warehouse, {name: stage}, commit_stage)
    return warehouse


def update(
    spark: SparkSession, stages: Stages, folder: str
) -> tuple[Snapshot, Snapshot]:
    """Apply a delivery to an existing warehouse as a single new version. Returns the snapshots before and after."""
    before = open_warehouse(spark, folder)
    return before, validate_and_publish(before, _run_stages(before, stages))


def count_rows_by_stage(history: Mapping[str, Snapshot]) -> DataFrame:
    """Count each table's rows, patients and linked transplants after each build stage, using the written files."""
    stage_tables, tables_by_files = [], {}
    for stage_no, (stage, warehouse) in enumerate(history.items()):
        for name in TABLES:
            # Deduplicate by file list so that a table unchanged across stages is counted only once.
            files_key = " ".join(warehouse.tables[name].parts)
            tables_by_files.setdefault(files_key, (name, warehouse))
            stage_tables.append(
                (stage_no, stage, name, list(tables_by_files).index(files_key))
            )

    def tag_rows(content_no: int, name: str, warehouse: Snapshot) -> DataFrame:
        is_linked = col("donor_id").isNotNull() if name == "transplants" else lit(False)
        return warehouse[name].select(
            lit(content_no).alias("content_no"),
            "patient_id",
            is_linked.alias("is_linked"),
        )

    tagged_df = union_all(
        tag_rows(content_no, *table)
        for content_no, table in enumerate(tables_by_files.values())
    )
    counts_df = tagged_df.groupBy("content_no").agg(
        count("*").alias("row_count"),
        count_distinct("patient_id").alias("n_patients"),
        count_if("is_linked").alias("n_linked"),
    )
    report_df = create_local_dataframe(
        tagged_df.sparkSession,
        stage_tables,
        "stage_no INT, stage STRING, table_name STRING, content_no INT",
    )
    report_df = (
        report_df.join(counts_df, "content_no", "left").drop("content_no").fillna(0)
    )
    return report_df.withColumn(
        "n_linked", when(col("table_name") == "transplants", col("n_linked"))
    )


def diff_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return each table's row counts in two snapshots, with the number of rows inserted and updated in the later one."""

    def diff_table(name: str) -> DataFrame:
        # Files shared by both snapshots are identical, so only the remaining files are compared.
        shared_df = after.kept_since(before, name)
        superseded_df = before.written_since(after, name)
        written_df = add_merge_action(
            after.written_since(before, name), superseded_df, PRIMARY_KEYS[name]
        )
        diff_df = written_df.select(
            "patient_id", "action", lit(False).alias("was_stored")
        )
        diff_df = diff_df.union(
            shared_df.select("patient_id", lit(UNCHANGED), lit(True))
        )
        diff_df = diff_df.union(superseded_df.select(lit(None), lit(None), lit(True)))
        return diff_df.withColumn("table_name", lit(name))

    # One placeholder row per table keeps empty tables in the report without affecting the counts.
    placeholders_df = create_local_dataframe(
        after.spark, [(name,) for name in TABLES], "table_name STRING"
    )
    by_table = (
        union_all(map(diff_table, TABLES))
        .unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("table_name")
    )
    return by_table.agg(
        count_if("was_stored").alias("rows_before"),
        count_if(col("action") == INSERTED).alias("rows_inserted"),
        count_if(col("action") == UPDATED).alias("rows_changed"),
        count("action").alias("rows_after"),
        count_distinct("patient_id").alias("n_patients"),
    )


def diff_by_person(stored: Tables, rebuilt: Tables) -> DataFrame:
    """Count the rows that a rebuild retains, removes and adds per table and source ID, with both patient IDs.

    Identical rows are matched one to one. Rows without a matching patient are grouped under a null source ID.
    """
    sides = {"stored": stored, "rebuilt": rebuilt}
    source_id_col = "source_patient_id"

    def select_with_source_id(name: str, side: str) -> DataFrame:
        values = struct(
            *(
                column
                for column in SCHEMAS[name].names
                if column not in _DIFF_EXCLUDED_COLUMNS
            )
        )
        values_df = sides[side][name].select(
            "patient_id", values.alias("values"), lit(side).alias("side")
        )
        return lookup_join(
            values_df,
            sides[side]["patients"].select("patient_id", source_id_col),
            "patient_id",
            "left",
        )

    def diff_table(name: str) -> DataFrame:
        by_values = union_all(
            select_with_source_id(name, side) for side in sides
        ).groupBy(source_id_col, "values")
        counts_df = by_values.agg(
            *(count_if(col("side") == side).alias(side) for side in sides)
        )
        n_matched = least(*sides)
        return counts_df.groupBy(lit(name).alias("table_name"), source_id_col).agg(
            F.sum(n_matched).alias("n_kept"),
            F.sum(col("stored") - n_matched).alias("n_lost"),
            F.sum(col("rebuilt") - n_matched).alias("n_gained"),
        )

    report_df = union_all(map(diff_table, TABLES))
    for side, tables in sides.items():
        patient_ids_df = (
            tables["patients"]
            .groupBy(source_id_col)
            .agg(F.min("patient_id").alias(f"{side}_patient_id"))
        )
        report_df = report_df.join(patient_ids_df, source_id_col, "left")
    count_cols = "n_kept", "n_lost", "n_gained"
    return report_df.select(
        "table_name",
        source_id_col,
        "stored_patient_id",
        "rebuilt_patient_id",
        *count_cols,
    )


def _run_stages(
    warehouse: Snapshot,
    stages: Stages,
    on_stage_complete: Callable[[str, Snapshot, Snapshot], Snapshot] | None = None,
) -> Snapshot:
    """Apply the stages in order while prefetching the sources of later stages.

    ``on_stage_complete`` receives each stage's name and its before and after snapshots, and returns the next snapshot.
    """
    spark = warehouse.spark
    with passing_copies(spark), started(
        spark, lambda stage: stage.read(spark, stage.path), stages.values()
    ) as futures:
        for (name, stage), future in zip(stages.items(), futures):
            with passing_copies(spark):
                updated_snapshot = stage.apply(warehouse, future.result())
            warehouse = (
                on_stage_complete(name, warehouse, updated_snapshot)
                if on_stage_complete
                else updated_snapshot
            )
    return warehouse
