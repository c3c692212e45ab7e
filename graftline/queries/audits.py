"""Data-quality reports on the raw source data and the warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graftline.audits import charts, deliveries, identities, stored
from graftline.operators.constraints import violations
from graftline.plans.donors import parse_distinct_charts
from graftline.sources.dataset import Dataset


def profile_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the registry export and the lab extract."""
    dataset = Dataset(spark, data_dir)
    return deliveries.profile_columns(
        {name: dataset.spread(name) for name in ("registry_export", "lab_extract")}
    )


def lab_result_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw result formats of each analyte in the lab extract."""
    dataset = Dataset(spark, data_dir)
    return deliveries.profile_result_formats(
        dataset.spread("lab_extract"), dataset.analytes
    )


def lab_file_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the analytes in each site's lab file and the columns that a load ignores."""
    dataset = Dataset(spark, data_dir)
    return deliveries.lab_file_layouts(dataset.spread("lab_files"), dataset.analytes)


def registry_rejects(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Write the registry rows that an initial load rejects, and list each with its rejection reason."""
    dataset = Dataset(spark, data_dir)
    rejects_df = deliveries.registry_rejects(dataset["registry_export"])
    store = dataset.new_store(keep_in).replace(registry_rejects=rejects_df).publish()
    return store["registry_rejects"].select(
        "row_no", col("record_number").alias("record_id"), "reason"
    )


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored demographic values that loading the registry export would populate, update or set to null."""
    dataset = Dataset(spark, data_dir)
    return deliveries.registry_changes(
        dataset["registry_export"], dataset["patients"], dataset["recipient_demo"]
    )


def lab_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lab extract's date/result pairs, counting those loaded and those dropped for each reason."""
    dataset = Dataset(spark, data_dir)
    return deliveries.reconcile_lab_load(
        dataset.spread("lab_extract"), dataset["patients"], dataset.analytes
    )


def conflicting_lab_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests in the lab extract with conflicting values at the same timestamp. A load would store all of them."""
    dataset = Dataset(spark, data_dir)
    return deliveries.find_conflicting_results(
        dataset.spread("lab_extract"), dataset.analytes
    )


def parse_donor_charts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one donor record per chart using the strict rules, flagging differences from the lenient rules."""
    return charts.compare_rules(Dataset(spark, data_dir).spread("chart_texts"))


def chart_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each chart links to a stored transplant and, if not, why."""
    dataset = Dataset(spark, data_dir)
    return charts.audit_chart_links(
        parse_distinct_charts(dataset.spread("chart_texts")),
        dataset["patients"],
        dataset["transplants"],
    )


def near_miss_links(spark: SparkSession, data_dir: str, max_days: int = 7) -> DataFrame:
    """Suggest the nearest transplant for each chart whose date is off by at most ``max_days`` days."""
    dataset = Dataset(spark, data_dir)
    parsed_charts_df = parse_distinct_charts(dataset.spread("chart_texts"))
    return charts.find_near_miss_links(
        parsed_charts_df, dataset["patients"], dataset["transplants"], max_days
    )


def suggest_patient_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lab extract's unmatched patient numbers, with candidates that differ by one digit or transposition."""
    dataset = Dataset(spark, data_dir)
    return identities.suggest_matches(dataset["lab_extract"], dataset["patients"])


def patient_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored patients whose source IDs differ as strings but collide when cast to integers."""
    dataset = Dataset(spark, data_dir)
    return identities.find_id_collisions(dataset["patients"], dataset["lab_extract"])


def approx_frequent_patient_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patient numbers that account for a disproportionate share of the lab extract (heavy hitters)."""
    return identities.find_frequent_patient_numbers(
        Dataset(spark, data_dir)["lab_extract"]
    )


def resolve_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the patient numbers that belong to the same person, based on shared registry records."""
    dataset = Dataset(spark, data_dir)
    return identities.resolve_identities(
        dataset["registry_export"], dataset["patients"]
    )


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, keep_in: str = ""
) -> DataFrame:
    """Write the stored rows that violate a unique, not-null or foreign key constraint, and count them per rule."""
    dataset = Dataset(spark, data_dir)
    store = dataset.new_store(keep_in).replace(violations=violations(dataset)).publish()
    return stored.summarize_constraint_violations(store["violations"], dataset)


def implausible_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored events dated before the patient's birth or after their death."""
    dataset = Dataset(spark, data_dir)
    return stored.implausible_dates(
        dataset["recipient_demo"], dataset["transplants"], dataset["labs"]
    )


def lab_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most extreme stored values of each analyte."""
    return stored.find_lab_outliers(Dataset(spark, data_dir)["labs"])


def lab_spikes(spark: SparkSession, data_dir: str, factor: float = 5.0) -> DataFrame:
    """Find stored results far above or below both of the patient's adjacent results, such as decimal point errors."""
    return stored.find_lab_spikes(Dataset(spark, data_dir)["labs"], factor)
