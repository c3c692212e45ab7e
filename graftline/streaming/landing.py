"""Ingest CSV files from a landing zone as a stream, without skipping any file."""

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graftline.analytes import ANALYTES, Analyte
from graftline.plans import labs
from graftline.sources.filesystem import Folder
from graftline.sources.folders import fetch_files, list_folder
from graftline.sources.scratch import materialized, write_parquet
from graftline.streaming.feeds import read_parquet_stream

_INBOX_SCHEMA = "file_name STRING, received_at TIMESTAMP_NTZ, csv_text STRING"


@dataclass(frozen=True)
class LandingZone:
    """Ingests files from ``folder`` and its subfolders into ``inbox``, a Parquet archive that the streams read.

    Spark's file source would skip empty files and names that start with ``_`` or ``.``. Each file is identified by
    its relative path and ingested only once, so it must be moved into the folder atomically.
    """

    spark: SparkSession
    folder: str
    inbox: str

    def take_in(self) -> None:
        """Atomically ingest all new files into the inbox."""
        inbox = Folder(self.spark, self.inbox)
        part_name = uuid4().hex
        inbox.create()
        ingested_df = self.spark.read.schema(_INBOX_SCHEMA).parquet(
            self.inbox, recursiveFileLookup=True
        )
        listing_df = list_folder(self.spark, self.folder, recursive=True)
        with materialized(
            self.spark, listing_df.join(ingested_df, "file_name", "left_anti")
        ) as new_files_df:
            # Write the first delivery even if it is empty, so that the jobs run a batch and create their tables.
            if ingested_df.isEmpty() or not new_files_df.isEmpty():
                files_df = fetch_files(new_files_df, self.folder).select(
                    "file_name",
                    col("modified_at").cast("timestamp_ntz").alias("received_at"),
                    col("content").cast("string").alias("csv_text"),
                )
                # The underscore prefix hides the folder from readers until it is renamed.
                write_parquet(files_df, f"{inbox}/_{part_name}")
                inbox.rename(f"_{part_name}", part_name)

    def files(self) -> DataFrame:
        """Return the stream of ingested files, with columns ``file_name``, ``received_at`` and ``csv_text``."""
        return read_parquet_stream(self.spark, _INBOX_SCHEMA, self.inbox)

    def lab_rows(self, analytes: Sequence[Analyte] = ANALYTES) -> DataFrame:
        """Return the stream of valid lab records in wide format. The receipts job quarantines invalid records."""
        return labs.to_wide_site_rows(
            labs.parse_site_records(self.files(), analytes), analytes, "received_at"
        )
