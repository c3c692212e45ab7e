"""Load recipients, their demographics and their transplants from the registry.

An export contains two row types, distinguished by instrument and linked by ``record_id``. Row order matters: a
patient's first row determines their demographics and id, and their latest record determines their transplants.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    col,
    count,
    count_if,
    get,
    lag,
    lead,
    lit,
    lower,
    max_by,
    size,
    struct,
    transform,
    when,
)

from graftline.functions.cells import missing_to_null, strip, to_date, to_integer
from graftline.functions.csv_text import header_index
from graftline.operators.frames import select_without_inlining
from graftline.operators.joins import lookup_join
from graftline.operators.merge import assign_missing_ids, upsert
from graftline.operators.numbering import get_max_id, number_rows
from graftline.operators.reshape import normalize_column_names
from graftline.plans.layout import apply_table_layout
from graftline.schema import DEMOGRAPHICS, RECIPIENT, conform_to_schema
from graftline.sources import site_files
from graftline.sources.scratch import materialize
from graftline.sources.store import Snapshot

# REDCap instruments that identify the two row types.
PATIENT_INSTRUMENT = "patient_information"
TRANSPLANT_INSTRUMENT = "transplant_and_donor_information"

# Parser for each export column.
COLUMN_PARSERS: dict[str, Callable[[Column], Column]] = {
    "record_id": to_integer,
    "redcap_repeat_instrument": missing_to_null,
    "redcap_repeat_instance": to_integer,
    "source_patient_id": missing_to_null,
    "date_of_birth": to_date,
    "date_of_death": to_date,
    "bloodtype": missing_to_null,
    "blood_rh": missing_to_null,
    "sex": missing_to_null,
    "date_of_trans": to_date,
    "organ": missing_to_null,
    "tx_multiorgan": to_integer,
    "tx_graft_type": missing_to_null,
    "tx_donor_type": missing_to_null,
}
_COLUMN_RENAMES = {"redcap_repeat_instrument": "instrument"}
_TRANSPLANT_COLUMNS = (
    "date_of_trans",
    "organ",
    "tx_multiorgan",
    "tx_graft_type",
    "tx_donor_type",
)


def parse_export(export: DataFrame, spellings: Sequence[str] = ()) -> DataFrame:
    """Parse an export's strings into typed columns, keeping ``row_no``. Fails if a registry column is missing."""
    return normalize_column_names(export, required=list(COLUMN_PARSERS)).select(
        "row_no", *_build_typed_columns(spellings)
    )


def filter_patient_rows(rows: DataFrame) -> DataFrame:
    """Return the parsed patient rows that have a ``source_patient_id``."""
    return rows.filter(
        (col("instrument") == PATIENT_INSTRUMENT) & col("source_patient_id").isNotNull()
    )


def filter_transplant_rows(rows: DataFrame) -> DataFrame:
    """Return the parsed transplant rows that have a ``date_of_trans``."""
    transplant_rows = rows.filter(col("instrument") == TRANSPLANT_INSTRUMENT)
    parsed = select_without_inlining(
        transplant_rows,
        "row_no",
        **{name: col(name) for name in ("record_id", *_TRANSPLANT_COLUMNS)}
    )
    return parsed.filter(col("date_of_trans").isNotNull())


def deduplicate_recipients(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per source ID in each group defined by the ``within`` columns.

    ``row_no`` and the demographics come from the ID's first row, including nulls. ``redcap_record_id`` is the
    record whose first occurrence is latest, so the sequence 1, 2, 1 gives 2.
    """
    group_keys = [*within, "source_patient_id"]
    first_row = F.min(struct("row_no", *DEMOGRAPHICS)).alias("first")
    records = filter_patient_rows(rows).groupBy(*group_keys, "record_id").agg(first_row)
    recipients = records.groupBy(*group_keys).agg(
        max_by("record_id", "first.row_no").alias("redcap_record_id"),
        F.min("first").alias("first"),
    )
    return recipients.select(*group_keys, "redcap_record_id", "first.*")


def identify(recipients: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``patient_id`` to deduplicated recipients, reusing existing ids and assigning new ones in row order."""
    joined = recipients.join(
        patients.select("source_patient_id", "patient_id"), "source_patient_id", "left"
    )
    return assign_missing_ids(
        joined, "patient_id", ["row_no"], after=get_max_id(patients, "patient_id")
    )


def merge_patients(patients: DataFrame, recipients: DataFrame) -> DataFrame:
    """Upsert recipients into ``patients``. Existing patients keep their id."""
    incoming = conform_to_schema(
        recipients.withColumn("patient_type", lit(RECIPIENT)), "patients"
    )
    return upsert(patients, incoming, "patient_id")


def merge_demographics(recipient_demo: DataFrame, recipients: DataFrame) -> DataFrame:
    """Upsert demographics into ``recipient_demo``. An incoming null overwrites the existing value."""
    return upsert(
        recipient_demo, conform_to_schema(recipients, "recipient_demo"), "patient_id"
    )


def join_to_patients(transplant_rows: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``patient_id`` to rows from :func:`filter_transplant_rows`, once per patient with a matching record id."""
    return lookup_join(
        transplant_rows,
        patients.select(col("redcap_record_id").alias("record_id"), "patient_id"),
        "record_id",
    )


def build_new_transplants(
    rows: DataFrame, patients: DataFrame, transplants: DataFrame
) -> DataFrame:
    """Build transplants from parsed rows, with ids in export order. Does not deduplicate against existing rows."""
    matched = join_to_patients(filter_transplant_rows(rows), patients)
    max_id = get_max_id(transplants, "transplant_id")
    numbered = number_rows(
        matched, ["row_no", "patient_id"], "transplant_id", after=max_id
    )
    null_donor_id = lit(None).cast("long").alias("donor_id")
    return numbered.select(
        "transplant_id", "row_no", "patient_id", null_donor_id, *_TRANSPLANT_COLUMNS
    )


def upsert_recipients(warehouse: Snapshot, rows: DataFrame) -> Snapshot:
    """Upsert the recipients in parsed rows into ``patients`` and ``recipient_demo``."""
    patients = warehouse["patients"]
    recipients = identify(deduplicate_recipients(rows), patients)
    return warehouse.replace(
        patients=merge_patients(patients, recipients),
        recipient_demo=merge_demographics(warehouse["recipient_demo"], recipients),
    )


def load(warehouse: Snapshot, rows: DataFrame) -> Snapshot:
    """Upsert the recipients from :func:`parse_export` into the warehouse and append their transplants."""
    warehouse = upsert_recipients(warehouse, rows)
    new_transplants = build_new_transplants(
        rows, warehouse["patients"], warehouse["transplants"]
    )
    return warehouse.append(
        transplants=apply_table_layout(new_transplants, "transplants")
    )


def header_problem(raw_header: Column) -> Column:
    """Return a site file's header error code, or null if it has every registry column and no duplicate names."""
    header = _normalize_header(raw_header)
    return when(
        size(array_except(lit(list(COLUMN_PARSERS)), header)) > 0, "absent_column"
    ).when(size(array_distinct(header)) < size(header), "repeated_heading")


def site_records(files: DataFrame) -> DataFrame:
    """Parse registry files from external sites into records, ignoring header order, case and surrounding whitespace."""
    with_header = site_files.parse_header(files).withColumn(
        "header", _normalize_header(col("header"))
    )
    header = col("header")
    positions = transform(
        lit(list(COLUMN_PARSERS)), lambda name: header_index(header, name)
    )
    return site_files.explode_records(
        with_header, header_problem(header), positions=positions
    )


def cast_site_records(
    records: DataFrame, *keep_cols: str, spellings: Sequence[str] = ()
) -> DataFrame:
    """Cast valid :func:`site_records` to typed columns, keeping ``file_name``, ``record_no`` and ``keep_cols``."""
    raw_cols = {
        name: get("cells", get("positions", index))
        for index, name in enumerate(COLUMN_PARSERS)
    }
    raw_rows = select_without_inlining(
        site_files.get_valid_records(records),
        "file_name",
        "record_no",
        *keep_cols,
        **raw_cols
    )
    return raw_rows.select(
        "file_name", "record_no", *keep_cols, *_build_typed_columns(spellings)
    )


def stage_site_files(
    store: Snapshot, files: DataFrame, spellings: Sequence[str] = ()
) -> Snapshot:
    """Append parsed site file rows to ``registry_staging``, and invalid records to ``registry_quarantine``."""
    records = materialize(site_records(files))
    rows = cast_site_records(records, spellings=spellings)
    return store.append(
        registry_staging=rows,
        registry_quarantine=site_files.get_quarantined_records(records),
    )


def load_site_files(
    warehouse: Snapshot, files: DataFrame, spellings: Sequence[str] = ()
) -> Snapshot:
    """Stage site files and load them as one export, ordered by file name."""
    staged = stage_site_files(warehouse, files, spellings)
    rows = staged.written_since(warehouse, "registry_staging")
    return load(staged, number_rows(rows, ["file_name", "record_no"], "row_no"))


def build_roster(warehouse: Snapshot) -> DataFrame:
    """Return one row per transplant with its recipient's details, plus one per recipient without a transplant."""
    recipients = warehouse["patients"].join(warehouse["recipient_demo"], "patient_id")
    transplants = warehouse["transplants"].drop("donor_id")
    # Avoid a left join: Spark cannot split skewed partitions on its right side, where one patient may have many rows.
    without_transplant = recipients.join(
        transplants.select("patient_id").distinct(), "patient_id", "left_anti"
    )
    return without_transplant.unionByName(
        lookup_join(transplants, recipients, "patient_id"), allowMissingColumns=True
    )


def build_demographic_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of recipient demographics from site files with a ``received_at`` column.

    A file starts a new version if its first record for the recipient differs from that of the previous file. The
    window functions process at most one row per recipient and file.
    """
    file_keys = ("received_at", "file_name")
    demographics = struct(*DEMOGRAPHICS)
    rows = cast_site_records(site_records(files), "received_at").withColumnRenamed(
        "record_no", "row_no"
    )
    patient_window = Window.partitionBy("source_patient_id").orderBy(*file_keys)
    flagged = deduplicate_recipients(rows, within=file_keys).withColumn(
        "opens", ~demographics.eqNullSafe(lag(demographics).over(patient_window))
    )
    numbered = flagged.withColumn(
        "version_no", count_if("opens").over(patient_window).cast("int")
    )
    versions = numbered.groupBy("source_patient_id", "version_no", *DEMOGRAPHICS).agg(
        F.min(struct(*file_keys))["file_name"].alias("file_name"),
        F.min("received_at").alias("valid_from"),
        count("*").alias("n_files"),
    )
    valid_to = lead("valid_from").over(
        Window.partitionBy("source_patient_id").orderBy("version_no")
    )
    return versions.select(
        *versions.columns[:-1], valid_to.alias("valid_to"), "n_files"
    )


def _normalize_header(header: Column) -> Column:
    return transform(header, lambda name: lower(strip(name)))


def _build_typed_columns(spellings: Sequence[str]) -> list[Column]:
    parsers = {
        name: partial(parser, spellings=spellings) if parser is to_date else parser
        for name, parser in COLUMN_PARSERS.items()
    }
    return [
        parser(col(name)).alias(_COLUMN_RENAMES.get(name, name))
        for name, parser in parsers.items()
    ]
