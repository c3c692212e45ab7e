"""Parsing profiles that list each distinct raw ``text`` with its parsed ``value`` and occurrence count.

Data stewards use these to validate a new source; a null ``value`` marks input that would be lost in parsing.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from graftline.functions import cells, codes
from graftline.functions.chart_fields import LENIENT_RULES, extract_field
from graftline.operators.reshape import unpivot_pairs
from graftline.sources.dataset import Dataset


def patient_number_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lab extract's distinct patient numbers as integers."""
    return _parse_distinct_values(
        Dataset(spark, data_dir)["lab_extract"], col("pat_mrn_id"), cells.to_integer
    )


def multiorgan_flag_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the registry export's distinct multi-organ flags as numbers."""
    return _parse_distinct_values(
        Dataset(spark, data_dir)["registry_export"],
        col("tx_multiorgan"),
        cells.to_number,
    )


def lab_result_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lab extract's distinct results as numbers."""
    return _parse_distinct_values(
        _unpivot_lab_pairs(Dataset(spark, data_dir)), col("raw_result"), cells.to_result
    )


def lab_time_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lab extract's distinct timestamps to second precision, and add their date as ``day``."""
    timestamps_df = _parse_distinct_values(
        _unpivot_lab_pairs(Dataset(spark, data_dir)), col("raw_time"), cells.to_time
    )
    return timestamps_df.withColumn("day", col("value").cast("date"))


def chart_date_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct transplant dates in the chart texts."""
    return _parse_chart_field(Dataset(spark, data_dir), "transplant", cells.to_date)


def donor_id_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct donor IDs in the chart texts into numeric donor keys."""
    return _parse_chart_field(Dataset(spark, data_dir), "donor", codes.id_digits)


def cause_of_death_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the distinct causes of death in the chart texts, converting blanks to null."""
    return _parse_chart_field(Dataset(spark, data_dir), "cause", cells.blank_to_null)


def source_id_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the distinct stored source IDs to the format used in charts."""
    return _parse_distinct_values(
        Dataset(spark, data_dir)["patients"],
        col("source_patient_id"),
        codes.canonical_id,
    )


def sex_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the distinct sex values stored for recipients."""
    return _parse_distinct_values(
        Dataset(spark, data_dir)["recipient_demo"], col("sex"), codes.normalize_sex
    )


def rh_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the distinct Rh factors stored for recipients to ``+`` or ``-``."""
    return _parse_distinct_values(
        Dataset(spark, data_dir)["recipient_demo"], col("blood_rh"), codes.normalize_rh
    )


def blood_group_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct pair of stored recipient blood type and Rh factor into ``blood_group`` and ``rh``."""
    grouped = Dataset(spark, data_dir)["recipient_demo"].groupBy(
        "bloodtype", "blood_rh"
    )
    blood_group, rh = codes.split_blood_type(col("bloodtype"), col("blood_rh"))
    return grouped.agg(
        blood_group.alias("blood_group"), rh.alias("rh"), count("*").alias("n_cells")
    )


def _parse_distinct_values(
    rows: DataFrame, text: Column, parser: Callable[[Column], Column]
) -> DataFrame:
    value_counts_df = rows.groupBy(text.alias("text")).agg(count("*").alias("n_cells"))
    return value_counts_df.select("text", parser(col("text")).alias("value"), "n_cells")


def _unpivot_lab_pairs(data: Dataset) -> DataFrame:
    return unpivot_pairs(data.spread("lab_extract"), data.analytes)


def _parse_chart_field(
    data: Dataset, field: str, parser: Callable[[Column], Column]
) -> DataFrame:
    raw_value = extract_field(col("chart_text"), LENIENT_RULES[field])
    extracted_df = data.spread("chart_texts").select(
        "source_file", raw_value.alias(field)
    )
    return _parse_distinct_values(extracted_df.distinct(), col(field), parser)
