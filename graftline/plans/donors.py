"""Load donors: parse charts, register their donors as patients, and link them to transplants."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    struct,
    when,
)

from graftline.functions.cells import blank_to_null, to_date
from graftline.functions.chart_fields import LENIENT_RULES, ChartRules, extract_field
from graftline.functions.codes import id_digits, normalize_sex, split_blood_type
from graftline.operators.frames import select_without_inlining
from graftline.operators.identity import add_recipient_source_id
from graftline.operators.joins import lookup_join
from graftline.operators.merge import INSERTED, assign_missing_ids
from graftline.operators.numbering import get_max_id
from graftline.plans.layout import apply_table_layout
from graftline.schema import DONOR, conform_to_schema
from graftline.sources.scratch import materialize
from graftline.sources.store import Snapshot

# Join keys that match a chart to transplants: the recipient and the transplant date.
LINK_KEYS = ("recipient_source_id", "date_of_trans")
LOADED = "loaded"


def add_donor_record(
    charts: DataFrame,
    output_col: str,
    rules: ChartRules = LENIENT_RULES,
    spellings: Sequence[str] = (),
) -> DataFrame:
    """Add a struct column with the donor record extracted from ``chart_text`` using ``rules``."""
    fields = (
        extract_field(col("chart_text"), rule).alias(field)
        for field, rule in rules.items()
    )
    extracted = select_without_inlining(charts, "*", _found=struct(*fields))
    return select_without_inlining(
        extracted,
        *charts.columns,
        **{output_col: _build_donor_record(col("_found"), spellings)},
    )


def parse_charts(
    charts: DataFrame, rules: ChartRules = LENIENT_RULES, spellings: Sequence[str] = ()
) -> DataFrame:
    """Replace ``chart_text`` with the parsed donor record fields. Also supports streaming DataFrames."""
    passthrough_cols = [name for name in charts.columns if name != "chart_text"]
    return add_donor_record(charts, "record", rules, spellings).select(
        *passthrough_cols, "record.*"
    )


def parse_distinct_charts(
    chart_texts: DataFrame, rules: ChartRules = LENIENT_RULES
) -> DataFrame:
    """Return one donor record per ``source_file``. Deduplicates after parsing to avoid shuffling the chart text."""
    return parse_charts(
        chart_texts.select("source_file", "chart_text"), rules
    ).distinct()


def filter_linkable_charts(charts: DataFrame) -> DataFrame:
    """Return the parsed charts that have a donor ID, a recipient ID and a transplant date."""
    return charts.dropna(subset=["donor_id", *LINK_KEYS])


def add_load_status(charts: DataFrame, donors: DataFrame) -> DataFrame:
    """Add ``status``: ``loaded`` or a rejection reason. Of a donor's charts, only the first by file name is loaded."""
    first_files = charts.groupBy("donor_id").agg(
        F.min("source_file").alias("first_file")
    )
    donor_lookup = first_files.join(
        donors.select("donor_id", lit(True).alias("is_stored")), "donor_id", "left"
    )
    status = (
        when(~col("readable"), "unreadable")
        .when(col("donor_id").isNull(), "no_donor_id")
        .when(col("is_stored"), "already_stored")
        .when(col("source_file") > col("first_file"), "repeated")
        .otherwise(LOADED)
    )
    return lookup_join(charts, donor_lookup, "donor_id", "left").select(
        *charts.columns, status.alias("status")
    )


def assign_patient_ids(donors: DataFrame, patients: DataFrame) -> DataFrame:
    """Add ``patient_id`` and ``action`` to ``donors``, which must have one row per ``raw_donor_id``.

    New IDs are ``inserted`` in ``donor_id`` order. Existing patients are never modified: a match with a donor is
    ``known``, while a match with any other patient type is a ``conflict`` and leaves ``patient_id`` null.
    """
    existing_ids = patients.groupBy(col("source_patient_id").alias("raw_donor_id")).agg(
        F.min("patient_id").alias("holder_id"),
        F.min(when(col("patient_type") == DONOR, col("patient_id"))).alias("known_id"),
    )
    joined = donors.join(existing_ids, "raw_donor_id", "left")
    max_id = get_max_id(patients, "patient_id")
    with_ids = assign_missing_ids(
        joined, "holder_id", ["donor_id", "raw_donor_id"], after=max_id
    )
    is_new = col("is_new")
    known_id = col("known_id")
    return with_ids.select(
        *donors.columns,
        when(is_new, col("holder_id")).otherwise(known_id).alias("patient_id"),
        when(is_new, INSERTED)
        .when(known_id.isNotNull(), "known")
        .otherwise("conflict")
        .alias("action"),
    )


def build_new_patients(donors: DataFrame) -> DataFrame:
    """Build ``patients`` rows for the donors that :func:`assign_patient_ids` marked as inserted."""
    inserted = donors.filter(col("action") == INSERTED).withColumnRenamed(
        "raw_donor_id", "source_patient_id"
    )
    return conform_to_schema(
        inserted.withColumn("patient_type", lit(DONOR)), "patients"
    )


def link_transplants(
    transplants: DataFrame, patients: DataFrame, charts: DataFrame
) -> DataFrame:
    """Set each transplant's ``donor_id`` to the largest among its matching charts, or keep it if none match.

    Adds ``old_donor_id`` and ``n_claims``, the number of distinct matching donors. Charts are first aggregated to one
    row per join key, which avoids a many-to-many join when many charts and transplants share a recipient and date.
    """
    candidate_donors = (
        filter_linkable_charts(charts)
        .groupBy(*LINK_KEYS)
        .agg(
            F.max("donor_id").alias("claimant"),
            count_distinct("donor_id").alias("n_claims"),
        )
    )
    joined = lookup_join(
        add_recipient_source_id(transplants, patients, "left"),
        candidate_donors,
        LINK_KEYS,
        "left",
    )
    linked = joined.withColumns(
        {
            "old_donor_id": col("donor_id"),
            "donor_id": coalesce("claimant", "donor_id"),
            "n_claims": coalesce("n_claims", lit(0)),
        }
    )
    return linked.select(*transplants.columns, "old_donor_id", "n_claims")


def load(warehouse: Snapshot, parsed: DataFrame) -> Snapshot:
    """Load and link donors from parsed charts. ``parsed`` is read several times, so materialize it first.

    Each chart is recorded either in ``loaded_charts``, with its linked transplant count, or in ``rejected_charts``.
    """
    patients = warehouse["patients"]
    charts = materialize(add_load_status(parsed, warehouse["donors"]))
    loaded = assign_patient_ids(charts.filter(col("status") == LOADED), patients)
    rejected = charts.filter(col("status") != LOADED)
    linked = materialize(link_transplants(warehouse["transplants"], patients, loaded))
    link_counts = (
        linked.filter(col("n_claims") > 0)
        .groupBy("donor_id")
        .agg(count("*").alias("n_linked"))
    )
    loaded_with_counts = loaded.join(link_counts, "donor_id", "left")
    return warehouse.write(
        replaced={"transplants": apply_table_layout(linked, "transplants")},
        appended={
            "patients": build_new_patients(loaded),
            "donors": conform_to_schema(loaded, "donors"),
            "loaded_charts": loaded_with_counts.select(
                "source_file", "donor_id", "n_linked"
            ).fillna(0),
            "rejected_charts": rejected.select(
                "source_file", "status", "donor_id", "error"
            ),
        },
    )


def get_chart_outcomes(warehouse: Snapshot) -> DataFrame:
    """Return the load status of every processed chart, with the stored donor details for loaded charts."""
    loaded = (
        warehouse["loaded_charts"]
        .join(warehouse["donors"], "donor_id")
        .withColumn("status", lit(LOADED))
    )
    detail_cols = (
        "patient_id",
        "date_of_birth",
        "donor_sex",
        "donor_bloodtype",
        "donor_blood_rh",
        "donor_cod",
    )
    outcomes = loaded.unionByName(
        warehouse["rejected_charts"], allowMissingColumns=True
    )
    return outcomes.select(
        "source_file", "status", "donor_id", *detail_cols, "n_linked"
    )


def _build_donor_record(fields: Column, spellings: Sequence[str]) -> Column:
    blood_group, rh = split_blood_type(fields["blood_type"], fields["rh"])
    return struct(
        fields["donor"].alias("raw_donor_id"),
        id_digits(fields["donor"]).alias("donor_id"),
        to_date(fields["birth"], spellings).alias("date_of_birth"),
        normalize_sex(fields["sex"]).alias("donor_sex"),
        blood_group.alias("donor_bloodtype"),
        rh.alias("donor_blood_rh"),
        blank_to_null(fields["cause"]).alias("donor_cod"),
        fields["recipient"].alias("recipient_source_id"),
        to_date(fields["transplant"], spellings).alias("date_of_trans"),
    )
