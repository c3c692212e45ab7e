"""Partitioning and sort order for labs and transplants, chosen to enable data skipping on Parquet statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import year

from graftline.schema import PRIMARY_KEYS, SCHEMAS

# Date column of each table that is queried by patient and date.
EVENT_DATE_COLUMNS = {"labs": "date_of_lab", "transplants": "date_of_trans"}


def apply_table_layout(
    df: DataFrame, table_name: str, by_year: bool = True
) -> DataFrame:
    """Select a table's schema columns, and range-partition and sort labs and transplants by patient and date.

    With ``by_year``, labs are ordered by year first, so checking a batch for existing results reads only its years.
    The partitioning key includes the date and id, so a patient with very many rows is spread across adjacent files.
    """
    df = df.select(*SCHEMAS[table_name].names)
    if table_name not in EVENT_DATE_COLUMNS:
        return df
    year_keys = (
        [year(EVENT_DATE_COLUMNS[table_name])]
        if by_year and table_name == "labs"
        else []
    )
    sort_keys = (
        *year_keys,
        "patient_id",
        EVENT_DATE_COLUMNS[table_name],
        PRIMARY_KEYS[table_name],
    )
    return df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
