"""The input dataset folder for the built-in queries.

It contains the five warehouse tables, either as a published store or as ``<name>.parquet``, along with any
archived deliveries as ``<name>.parquet``. The archive preserves the raw cell values and bytes of each delivery, with
row number (``row_no``) and arrival time (``received_at``). Jobs can read these tables directly or restore the
original files from them.
"""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.types import BinaryType, IntegerType

from graftline import analytes
from graftline.operators.frames import run_concurrently
from graftline.schema import DOUBLE, SCHEMAS, STRING, TABLES, TIME, columns
from graftline.sources.csv_export import write_export
from graftline.sources.filesystem import Folder
from graftline.sources.folders import write_folder
from graftline.sources.scratch import create_scratch_path
from graftline.sources.store import Snapshot, open_store

_SITE_FILE_SCHEMA = columns(file_name=STRING, received_at=TIME, csv_text=STRING)

# Tables with a fixed schema. The registry export and lab extract schemas are inferred from the delivered data.
_FIXED_SCHEMAS = {
    **SCHEMAS,
    "labs": SCHEMAS["labs"][:-1],
    "analyte_map": columns(
        analyte=STRING,
        lab_code=STRING,
        map_order=IntegerType(),
        unit=STRING,
        normal_low=DOUBLE,
        normal_high=DOUBLE,
    ),
    "registry_files": _SITE_FILE_SCHEMA,
    "lab_files": _SITE_FILE_SCHEMA,
    "donor_charts": columns(
        source_file=STRING, received_at=TIME, pdf_bytes=BinaryType()
    ),
    "chart_texts": columns(source_file=STRING, received_at=TIME, chart_text=STRING),
}

# The file name and content columns of the tables that archive whole files.
_FILE_COLUMNS = {
    "registry_files": ("file_name", "csv_text"),
    "lab_files": ("file_name", "csv_text"),
    "donor_charts": ("source_file", "pdf_bytes"),
}

# Approximate size of a Parquet row group. Each row group is read by a single task.
_ROW_GROUP_BYTES = 128 * 2**20


class Dataset:
    """Read-only access to a dataset folder's tables by name. Jobs never write to the folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._store = open_store(spark, folder)

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._store:
            return self._store[name]
        reader = (
            self.spark.read.schema(_FIXED_SCHEMAS[name])
            if name in _FIXED_SCHEMAS
            else self.spark.read
        )
        return reader.parquet(*self._paths(name))

    def spread(self, name: str) -> DataFrame:
        """Read a table for parsing, repartitioning it if it has fewer input splits than there are cores."""
        df = self[name]
        n_cores = self.spark.sparkContext.defaultParallelism
        sizes = (Folder(self.spark, path).size() for path in self._paths(name))
        if (
            sum(max(n_files, n_bytes // _ROW_GROUP_BYTES) for n_files, n_bytes in sizes)
            >= n_cores
        ):
            return df
        return df.repartition(n_cores, xxhash64(df.columns[0]))

    @cached_property
    def analytes(self) -> tuple[analytes.Analyte, ...]:
        """The analytes configured in ``analyte_map``, or the defaults if that table does not exist."""
        has_analyte_map = Folder(self.spark, self.folder).has("analyte_map.parquet")
        return (
            analytes.analytes_from_map(self["analyte_map"])
            if has_analyte_map
            else analytes.ANALYTES
        )

    def new_store(self, folder: str = "") -> Snapshot:
        """Return a job's output store: the persistent store in ``folder`` if given, or an empty scratch store."""
        return (
            open_store(self.spark, folder)
            if folder
            else Snapshot(self.spark, create_scratch_path(self.spark))
        )

    def working_copy(self, folder: str | None = None) -> Snapshot:
        """Create a writable shallow clone of the warehouse tables, in scratch space by default. No data is copied."""
        store = Snapshot(self.spark, folder) if folder else self.new_store()
        for name in TABLES:
            store = store.attach(name, self._paths(name), SCHEMAS[name])
        return store.publish()

    def restore(self, *names: str) -> str:
        """Restore archived deliveries to files. Returns a new folder with a subfolder for each name."""
        output_dir = create_scratch_path(self.spark)

        def restore_archive(name: str) -> None:
            if name in _FILE_COLUMNS:
                files = (
                    self.spread(name)
                    .select(*_FILE_COLUMNS[name])
                    .toDF("file_name", "content")
                )
                write_folder(files, f"{output_dir}/{name}")
            else:
                write_export(self[name].drop("received_at"), f"{output_dir}/{name}")

        run_concurrently(self.spark, restore_archive, names)
        return output_dir

    def _paths(self, name: str) -> list[str]:
        return (
            self._store.paths(name)
            if name in self._store
            else [f"{self.folder}/{name}.parquet"]
        )
