"""Individual write operations on the warehouse. Each is published as a new version of a working copy."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from graftline.audits.identities import resolve_identities
from graftline.operators.merge import add_merge_action
from graftline.plans import curation, donors, labs, maintenance, registry, sharing
from graftline.plans.layout import apply_table_layout
from graftline.plans.publishing import validate_and_publish
from graftline.queries.loads import LAB_COLUMNS
from graftline.sources.dataset import Dataset
from graftline.sources.scratch import materialize, passing_copies
from graftline.sources.store import Snapshot

# For trial exports only: anyone who knows the secret can reverse the de-identification.
TRIAL_SECRET = "trial-run-only"

_log = logging.getLogger(__name__)


def upsert_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry export's recipients into ``patients`` and return every patient with its merge action."""
    data = Dataset(spark, data_dir)
    before = data.working_copy()
    after = validate_and_publish(
        before,
        _upsert_exported_patients(
            before, registry.parse_export(data["registry_export"])
        ),
    )
    return add_merge_action(after["patients"], before["patients"], "patient_id")


def upsert_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the export's demographics into ``recipient_demo`` and return every row with its merge action.

    New demographics rows reference new patients, so both tables are updated together.
    """
    data = Dataset(spark, data_dir)
    before = data.working_copy()
    after = validate_and_publish(
        before,
        registry.upsert_recipients(
            before, registry.parse_export(data["registry_export"])
        ),
    )
    return add_merge_action(
        after["recipient_demo"], before["recipient_demo"], "patient_id"
    )


def append_transplants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the export's transplants for existing and new patients, and return them with their source row numbers."""
    data = Dataset(spark, data_dir)
    before = data.working_copy()
    export_df = registry.parse_export(data["registry_export"])
    merged = _upsert_exported_patients(before, export_df)
    new_transplants_df = registry.build_new_transplants(
        export_df, merged["patients"], merged["transplants"]
    )
    validate_and_publish(
        before,
        merged.append(
            transplants=apply_table_layout(new_transplants_df, "transplants")
        ),
    )
    return new_transplants_df


def register_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a patient ID to each donor ID in the chart texts, inserting patients that do not exist yet."""
    data = Dataset(spark, data_dir)
    before = data.working_copy()
    charts_df = donors.parse_distinct_charts(data.spread("chart_texts")).dropna(
        subset="donor_id"
    )
    chart_counts_df = charts_df.groupBy("raw_donor_id", "donor_id").agg(
        count("*").alias("n_charts")
    )
    registered_df = donors.assign_patient_ids(chart_counts_df, before["patients"])
    validate_and_publish(
        before, before.append(patients=donors.build_new_patients(registered_df))
    )
    return registered_df.select(
        "raw_donor_id", "donor_id", "patient_id", "action", "n_charts"
    )


def link_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set ``donor_id`` on every stored transplant that matches a chart, and return all transplants.

    The donors may not be stored yet, so this version is published without the referential integrity check.
    """
    data = Dataset(spark, data_dir)
    charts_df = donors.parse_charts(data.spread("chart_texts"))
    linked_df = materialize(
        donors.link_transplants(data["transplants"], data["patients"], charts_df)
    )
    data.working_copy().replace(
        transplants=apply_table_layout(linked_df, "transplants")
    ).publish()
    return linked_df.select(
        "transplant_id",
        "patient_id",
        "date_of_trans",
        "old_donor_id",
        "donor_id",
        "n_claims",
    )


def merge_new_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only the lab extract results that are not already stored, and return the inserted rows."""
    data = Dataset(spark, data_dir)
    before = data.working_copy()
    with passing_copies(spark):
        after = labs.load(
            before, data.spread("lab_extract"), data.analytes, skip_stored=True
        )
    return (
        validate_and_publish(before, after)
        .written_since(before, "labs")
        .select(*LAB_COLUMNS)
    )


def remove_repeated_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``labs`` and return each removed row with the ID of the retained row."""
    return maintenance.remove_repeated_labs(
        Dataset(spark, data_dir).working_copy()
    ).publish()["removed_labs"]


def remove_repeated_transplants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate ``transplants`` and return each removed row with the ID of the retained row."""
    deduplicated = maintenance.remove_repeated_transplants(
        Dataset(spark, data_dir).working_copy()
    )
    return deduplicated.publish()["removed_transplants"]


def merge_duplicate_patients(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Load the registry and labs, merge duplicate recipients, and return every deleted or reassigned row."""
    data = Dataset(spark, data_dir)
    before = data.working_copy(keep_in)
    with passing_copies(spark):
        loaded = registry.load(before, registry.parse_export(data["registry_export"]))
        loaded = validate_and_publish(
            before, labs.load(loaded, data.spread("lab_extract"), data.analytes)
        )
        merged = curation.merge_patients(
            loaded, resolve_identities(data["registry_export"], data["patients"])
        )
    return validate_and_publish(loaded, merged)["merged_rows"]


def purge_expired_records(
    spark: SparkSession, data_dir: str, retained_since: date = curation.RETENTION_CUTOFF
) -> DataFrame:
    """Purge deceased recipients past the retention period from all five tables, and return the deleted rows.

    Referential integrity is preserved.
    """
    before = Dataset(spark, data_dir).working_copy()
    return validate_and_publish(before, curation.purge_expired(before, retained_since))[
        "purged_rows"
    ]


def cluster_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite labs and transplants sorted by patient and date, and return a per-patient summary of both tables."""
    clustered = maintenance.cluster_by_patient(Dataset(spark, data_dir).working_copy())
    return maintenance.summarize_patient_events(clustered.publish())


def sample_warehouse(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = 0,
    keep_in: str = "",
) -> DataFrame:
    """Write a warehouse with a sample of the recipients and all their related records, and list the sampled rows."""
    data = Dataset(spark, data_dir)
    sampled = (
        data.new_store(keep_in)
        .replace(**sharing.sample(data, fraction, seed))
        .publish()
    )
    return sharing.list_sample_rows(sampled, fraction, seed)


def deidentify_warehouse(
    spark: SparkSession, data_dir: str, secret: str = TRIAL_SECRET, keep_in: str = ""
) -> DataFrame:
    """Write pseudonymized, date-shifted demographics, transplants and labs, and return the de-identification audit."""
    if secret == TRIAL_SECRET:
        _log.warning(
            "The trial secret is public, so anyone can undo this export. Pass a secret of your own."
        )
    data = Dataset(spark, data_dir)
    pseudonym_map_df = sharing.build_pseudonym_map(data, secret)
    data.new_store(keep_in).replace(
        **sharing.deidentify(data, pseudonym_map_df)
    ).publish()
    return sharing.build_deidentification_audit(data, pseudonym_map_df)


def _upsert_exported_patients(warehouse: Snapshot, rows: DataFrame) -> Snapshot:
    patients_df = warehouse["patients"]
    recipients_df = registry.identify(
        registry.deduplicate_recipients(rows), patients_df
    )
    return warehouse.replace(
        patients=registry.merge_patients(patients_df, recipients_df)
    )
