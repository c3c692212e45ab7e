"""Maintenance jobs that cascade across all five tables: merging duplicate patients and purging expired records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from graftline.operators.frames import union_all
from graftline.operators.identity import parse_patient_numbers
from graftline.operators.joins import lookup_join
from graftline.plans.layout import EVENT_DATE_COLUMNS, apply_table_layout
from graftline.schema import PRIMARY_KEYS, RECIPIENT, SCHEMAS, TABLES
from graftline.sources.scratch import materialize, passing_copies
from graftline.sources.store import Snapshot

RETENTION_CUTOFF = date(2016, 1, 1)


def merge_patients(warehouse: Snapshot, person_mapping: DataFrame) -> Snapshot:
    """Merge recipients whose ``patient_number`` maps to the same ``person_number`` into the lowest ``patient_id``.

    The surviving patient inherits the duplicates' transplants, labs and donor rows, and the demographics of the
    lowest ID that has any. ``merged_patients`` maps each duplicate to its survivor, and ``merged_rows`` logs every
    row that was removed or repointed.
    """
    with passing_copies(warehouse.spark):
        recipients = warehouse["patients"].filter(col("patient_type") == RECIPIENT)
        mapped = lookup_join(
            parse_patient_numbers(recipients, "patient_id"),
            person_mapping,
            "patient_number",
            "left",
        )
        members = mapped.select(
            "patient_id", coalesce("person_number", "patient_number").alias("person")
        )
        demographic_ids = warehouse["recipient_demo"].select(
            "patient_id", col("patient_id").alias("described_id")
        )
        persons = members.join(demographic_ids, "patient_id", "left").groupBy("person")
        persons = persons.agg(
            F.min("patient_id").alias("survivor_id"),
            F.min("described_id").alias("described_id"),
        )
        duplicates = materialize(
            lookup_join(members, persons, "person").filter("patient_id > survivor_id")
        )

        delete_conditions = {
            "patients": lit(True),
            "recipient_demo": col("patient_id") != col("described_id"),
        }
        tables, changes = {}, []
        for table_name in TABLES:
            action = when(
                delete_conditions.get(table_name, lit(False)), "removed"
            ).otherwise("repointed")
            df = lookup_join(warehouse[table_name], duplicates, "patient_id", "left")
            df = df.withColumn("action", when(col("survivor_id").isNotNull(), action))
            remaining = df.filter(~col("action").eqNullSafe("removed"))
            tables[table_name] = _remap_patient_ids(remaining, table_name)
            changes.append(
                _to_audit_rows(
                    df.filter("action IS NOT NULL"), table_name, "survivor_id", "action"
                )
            )
        merged = warehouse["patients"].join(duplicates, "patient_id")
        merged = merged.select("patient_id", "source_patient_id", "survivor_id")
        audit_log = union_all(changes).withColumnRenamed("patient_id", "old_patient_id")
        return warehouse.write(
            replaced=tables,
            appended={"merged_patients": merged, "merged_rows": audit_log},
        )


def purge_expired(
    warehouse: Snapshot, retained_since: date = RETENTION_CUTOFF
) -> Snapshot:
    """Delete recipients who died before ``retained_since`` and have no events since, logging to ``purged_rows``.

    Their donors are also deleted unless another transplant references them. A patient row is kept as long as any row
    references it. Earlier versions of the warehouse still contain the deleted rows.
    """
    with passing_copies(warehouse.spark):
        recent_events = [
            warehouse[name].filter(col(date_col) >= retained_since)
            for name, date_col in EVENT_DATE_COLUMNS.items()
        ]
        deceased = warehouse["recipient_demo"].filter(
            col("date_of_death") < retained_since
        )
        expired_ids = _find_unreferenced_keys("patient_id", [deceased], recent_events)
        purge_keys = dict.fromkeys(("recipient_demo", *EVENT_DATE_COLUMNS), expired_ids)

        def join_purge_keys(name: str, how: str) -> DataFrame:
            return lookup_join(
                warehouse[name], purge_keys[name], purge_keys[name].columns, how
            )

        purge_keys["donors"] = _find_unreferenced_keys(
            "donor_id",
            [join_purge_keys("transplants", "semi")],
            [join_purge_keys("transplants", "anti")],
        )
        retained_dfs = [join_purge_keys(name, "anti") for name in purge_keys]
        purge_keys["patients"] = _find_unreferenced_keys(
            "patient_id", [expired_ids, join_purge_keys("donors", "semi")], retained_dfs
        )
        return warehouse.write(
            replaced={
                name: apply_table_layout(join_purge_keys(name, "anti"), name)
                for name in TABLES
            },
            appended={
                "purged_rows": union_all(
                    _to_audit_rows(join_purge_keys(name, "semi"), name)
                    for name in TABLES
                )
            },
        )


def _remap_patient_ids(df: DataFrame, table_name: str) -> DataFrame:
    """Replace ``patient_id`` with ``survivor_id`` where set. Unaffected labs keep their order to avoid a re-sort."""
    remapped = df.withColumn("patient_id", coalesce("survivor_id", "patient_id"))
    is_unchanged = isnull("survivor_id")
    if table_name != "labs":
        return apply_table_layout(remapped, table_name)
    return (
        df.filter(is_unchanged)
        .select(*SCHEMAS[table_name].names)
        .union(apply_table_layout(remapped.filter(~is_unchanged), table_name))
    )


def _find_unreferenced_keys(
    key: str, candidate_dfs: list[DataFrame], referencing_dfs: list[DataFrame]
) -> DataFrame:
    """Return the distinct non-null ``key`` values in ``candidate_dfs`` that are in none of ``referencing_dfs``."""
    candidate_keys, referenced_keys = (
        union_all(df.select(key) for df in dfs).distinct()
        for dfs in (candidate_dfs, referencing_dfs)
    )
    return materialize(candidate_keys.dropna().join(referenced_keys, key, "left_anti"))


def _to_audit_rows(df: DataFrame, table_name: str, *extra_cols: str) -> DataFrame:
    row_id = col(PRIMARY_KEYS[table_name]).alias("row_id")
    return df.select(
        lit(table_name).alias("table_name"), row_id, "patient_id", *extra_cols
    )
