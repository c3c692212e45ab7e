"""Schemas, primary keys and integrity rules for the five warehouse tables."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, nanvl
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
DATE = DateType()
DOUBLE = DoubleType()
STRING = StringType()
TIME = TimestampNTZType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The first column of each table is its primary key.
SCHEMAS = {
    "patients": columns(
        patient_id=BIGINT,
        source_patient_id=STRING,
        patient_type=STRING,
        redcap_record_id=BIGINT,
    ),
    "recipient_demo": columns(
        patient_id=BIGINT,
        date_of_birth=DATE,
        date_of_death=DATE,
        bloodtype=STRING,
        blood_rh=STRING,
        sex=STRING,
    ),
    "transplants": columns(
        transplant_id=BIGINT,
        patient_id=BIGINT,
        donor_id=BIGINT,
        date_of_trans=DATE,
        organ=STRING,
        tx_multiorgan=BIGINT,
        tx_graft_type=STRING,
        tx_donor_type=STRING,
    ),
    "donors": columns(
        donor_id=BIGINT,
        patient_id=BIGINT,
        date_of_birth=DATE,
        donor_sex=STRING,
        donor_bloodtype=STRING,
        donor_blood_rh=STRING,
        donor_cod=STRING,
        idx_first=BIGINT,
    ),
    # timestamp_of_lab is null in rows that were stored without a time of day.
    "labs": columns(
        lab_id=BIGINT,
        patient_id=BIGINT,
        date_of_lab=DATE,
        analyte=STRING,
        analyte_value=DOUBLE,
        timestamp_of_lab=TIME,
    ),
}

TABLES = tuple(SCHEMAS)
PRIMARY_KEYS = {name: schema.names[0] for name, schema in SCHEMAS.items()}
DEMOGRAPHICS = tuple(SCHEMAS["recipient_demo"].names[1:])

# Values of patients.patient_type.
RECIPIENT, DONOR = "recipient", "donor"
# The value of transplants.tx_donor_type for a living donor.
LIVING_DONOR = "Living Donor"


class Tables(Protocol):
    """Interface for looking up warehouse tables by name, such as a store snapshot, a dataset or a plain dict."""

    def __getitem__(self, name: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class IntegrityRule:
    """A single-column integrity constraint. A reference rule is a foreign key to the primary key of ``parent``."""

    kind: str
    table: str
    column: str
    parent: str | None = None


UNIQUE = "unique"
NOT_NULL = "not_null"
REFERENCE = "reference"

INTEGRITY_RULES = (
    *(IntegrityRule(UNIQUE, table, key) for table, key in PRIMARY_KEYS.items()),
    IntegrityRule(UNIQUE, "patients", "source_patient_id"),
    IntegrityRule(NOT_NULL, "labs", "patient_id"),
    IntegrityRule(NOT_NULL, "labs", "analyte"),
    IntegrityRule(NOT_NULL, "transplants", "patient_id"),
    IntegrityRule(NOT_NULL, "transplants", "date_of_trans"),
    IntegrityRule(REFERENCE, "recipient_demo", "patient_id", "patients"),
    IntegrityRule(REFERENCE, "transplants", "patient_id", "patients"),
    IntegrityRule(REFERENCE, "transplants", "donor_id", "donors"),
    IntegrityRule(REFERENCE, "donors", "patient_id", "patients"),
    IntegrityRule(REFERENCE, "labs", "patient_id", "patients"),
)


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select, order and cast columns to match a table's schema. Missing columns and NaN values become null."""

    def conform_column(field: StructField) -> Column:
        value = (col(field.name) if field.name in df.columns else lit(None)).cast(
            field.dataType
        )
        return (nanvl(value, lit(None)) if field.dataType == DOUBLE else value).alias(
            field.name
        )

    return df.select(*map(conform_column, SCHEMAS[table]))
