"""Streaming job that loads registry files from external sites."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from graftline.operators.dedup import last_per_key
from graftline.plans import registry
from graftline.schema import DEMOGRAPHICS
from graftline.sources import site_files
from graftline.sources.scratch import materialize
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob
from graftline.streaming.tables import KeyedTable, StreamTable

RECIPIENTS = KeyedTable("site_recipients", ("source_patient_id",))
QUARANTINE = StreamTable("registry_quarantine")

# Ordering columns that determine the latest file.
_DELIVERY_COLUMNS = ("received_at", "file_name")


def apply_site_files(files: DataFrame) -> StreamJob:
    """Build a job that upserts each recipient from the latest file containing them, regardless of processing order.

    Rejected files and records are written to ``QUARANTINE`` and do not fail the stream.
    """

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        typed_df = registry.cast_site_records(
            batch_df, "received_at"
        ).withColumnRenamed("record_no", "row_no")
        deduplicated_df = (
            registry.deduplicate_recipients(typed_df, within=_DELIVERY_COLUMNS)
            .drop("row_no")
            .withColumn("n_files", lit(1))
        )
        candidates_df = RECIPIENTS.with_stored(
            store, materialize(deduplicated_df)
        ).withColumnRenamed("n_files", "n")
        latest_df = last_per_key(
            candidates_df,
            RECIPIENTS.key,
            _DELIVERY_COLUMNS,
            F.sum("n").alias("n_files"),
        ).drop("n")
        return QUARANTINE.append(
            RECIPIENTS.upsert(store, latest_df),
            site_files.get_quarantined_records(batch_df),
        )

    return StreamJob(registry.site_records(files), process_batch)


def current_recipients(store: Snapshot) -> DataFrame:
    """Return each recipient's current details, their source file, and the number of files containing the recipient."""
    return RECIPIENTS.read(store).select(
        "source_patient_id", "redcap_record_id", *DEMOGRAPHICS, "file_name", "n_files"
    )
