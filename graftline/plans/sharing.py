"""Warehouse datasets for external use: a small, referentially consistent sample and a de-identified export."""

import hashlib
import hmac

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    date_sub,
    datediff,
    lit,
    pmod,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from graftline.operators.frames import union_all
from graftline.operators.joins import lookup_join
from graftline.schema import PRIMARY_KEYS, RECIPIENT, TABLES, Tables
from graftline.sources.scratch import materialize

MAX_SHIFT_DAYS = 365

# Allowlist of columns exported alongside the pseudonym, as (date columns with the primary one first, other columns).
# Ids and timestamps are excluded, as is any column added to the warehouse later.
EXPORT_COLUMNS = {
    "recipient_demo": (
        ("date_of_birth", "date_of_death"),
        ("bloodtype", "blood_rh", "sex"),
    ),
    "transplants": (
        ("date_of_trans",),
        ("organ", "tx_multiorgan", "tx_graft_type", "tx_donor_type"),
    ),
    "labs": (("date_of_lab",), ("analyte", "analyte_value")),
}

_HASH_BUCKETS = 2**32


def is_sampled(fraction: float, seed: int) -> Column:
    """Return whether a ``patients`` row is a sampled recipient. Hashing the id makes the sample deterministic."""
    bucket = pmod(xxhash64("patient_id", lit(seed)), lit(_HASH_BUCKETS))
    return col("patient_type").eqNullSafe(RECIPIENT) & (
        bucket < fraction * _HASH_BUCKETS
    )


def sample(
    tables: Tables, fraction: float = 0.1, seed: int = 0
) -> dict[str, DataFrame]:
    """Filter the five tables to a fraction of the recipients, keeping all their rows and their donors."""
    patients = tables["patients"]
    recipient_ids = patients.filter(is_sampled(fraction, seed)).select("patient_id")
    recipient_tables = {
        name: lookup_join(tables[name], recipient_ids, "patient_id", "left_semi")
        for name in EXPORT_COLUMNS
    }
    donors = tables["donors"].join(
        recipient_tables["transplants"].select("donor_id").distinct(),
        "donor_id",
        "left_semi",
    )
    patient_ids = recipient_ids.union(donors.select("patient_id")).distinct()
    sampled = {
        **recipient_tables,
        "donors": donors,
        "patients": patients.join(patient_ids, "patient_id", "left_semi"),
    }
    return {name: sampled[name].select(*tables[name].columns) for name in TABLES}


def list_sample_rows(
    sampled: Tables, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """List every row in a sample. ``chosen`` flags the ``patients`` rows of the sampled recipients."""
    return union_all(
        sampled[name].select(
            lit(name).alias("table_name"),
            col(PRIMARY_KEYS[name]).alias("row_id"),
            "patient_id",
            (is_sampled(fraction, seed) if name == "patients" else lit(False)).alias(
                "chosen"
            ),
        )
        for name in TABLES
    )


def pseudonym(secret: str) -> Column:
    """Return a 128-bit keyed hash of ``patient_id``. It is reproducible from the secret, so no mapping need be stored."""
    return substring(_hmac_patient_id(secret, "pseudonym"), 1, 32)


def compute_shift_days(secret: str) -> Column:
    """Return the days to shift a patient's dates back. Uses a separate key, so the pseudonym does not reveal the shift."""
    hash_value = conv(substring(_hmac_patient_id(secret, "shift"), 1, 12), 16, 10).cast(
        "long"
    )
    return (hash_value % MAX_SHIFT_DAYS + 1).cast("int")


def build_pseudonym_map(tables: Tables, secret: str) -> DataFrame:
    """Map each exported patient to a ``pseudonym``, ``shift`` and ``first_day``.

    Keep this mapping private, as it allows re-identification. Hashing once per patient and joining is much cheaper
    than hashing once per result.
    """
    patients = (
        _union_dated_rows(tables)
        .groupBy("patient_id")
        .agg(F.min("day").alias("first_day"))
    )
    return materialize(
        patients.withColumns(
            {"pseudonym": pseudonym(secret), "shift": compute_shift_days(secret)}
        )
    )


def deidentify(tables: Tables, pseudonym_map: DataFrame) -> dict[str, DataFrame]:
    """De-identify demographics, transplants and labs. A single date shift per patient preserves their intervals."""
    return {
        name: _join_pseudonyms(tables[name], pseudonym_map).select(
            "pseudonym",
            *(date_sub(date_col, "shift").alias(date_col) for date_col in date_cols),
            *other_cols
        )
        for name, (date_cols, other_cols) in EXPORT_COLUMNS.items()
    }


def build_deidentification_audit(tables: Tables, pseudonym_map: DataFrame) -> DataFrame:
    """Map each source row to its pseudonym and shifted date. For the data owner only.

    ``days_from_first`` counts from the patient's earliest date and is unaffected by the shift.
    """
    return _join_pseudonyms(_union_dated_rows(tables), pseudonym_map).select(
        "table_name",
        "row_id",
        "pseudonym",
        date_sub("day", "shift").alias("shifted_date"),
        datediff("day", "first_day").alias("days_from_first"),
    )


def _join_pseudonyms(df: DataFrame, pseudonym_map: DataFrame) -> DataFrame:
    """Add pseudonyms with a shuffle hash join. A sort-merge join would sort all of a patient's rows in one task."""
    return lookup_join(df, pseudonym_map.hint("shuffle_hash"), "patient_id")


def _union_dated_rows(tables: Tables) -> DataFrame:
    output_cols = ("table_name", "row_id", "patient_id", "day")
    return union_all(
        tables[name]
        .select(lit(name), PRIMARY_KEYS[name], "patient_id", date_cols[0])
        .toDF(*output_cols)
        for name, (date_cols, _) in EXPORT_COLUMNS.items()
    )


def _hmac_patient_id(secret: str, purpose: str) -> Column:
    """Return the hex HMAC-SHA256 (RFC 2104) of ``patient_id``, using a key derived from ``secret`` and ``purpose``."""
    if not secret:
        raise ValueError("De-identification needs a secret")
    key = hmac.digest(secret.encode(), purpose.encode(), "sha256").ljust(
        hashlib.sha256().block_size, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    inner_hash = sha2(
        concat(inner_key, col("patient_id").cast("string").cast("binary")), 256
    )
    return sha2(concat(outer_key, unhex(inner_hash)), 256)
