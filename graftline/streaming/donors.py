"""Streaming job that links donor charts to transplants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, min_by, struct, unix_date

from graftline.operators.identity import add_recipient_source_id
from graftline.operators.joins import lookup_join
from graftline.plans.donors import LINK_KEYS, filter_linkable_charts, parse_charts
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob
from graftline.streaming.tables import (
    PERIOD_COLUMN,
    HistoryTable,
    KeyedTable,
    get_distinct_periods,
)

DONOR_LINKS = KeyedTable("donor_links", ("transplant_id",))
_CHART_TRANSPLANT_HISTORY = HistoryTable("charts_and_transplants")

_TRANSPLANT_COLUMNS = ("transplant_id", "patient_id", "date_of_trans")


def link_as_they_arrive(
    chart_texts: DataFrame, transplants: DataFrame, patients: DataFrame
) -> StreamJob:
    """Build a job that maintains ``DONOR_LINKS``: each matched transplant with the highest donor ID among its charts.

    Both sides are persisted, so either can arrive arbitrarily late. Each batch recomputes the links for the
    recipients and dates it contains. A stream-stream join would emit every matching chart-transplant pair, whereas
    this job aggregates conflicting charts to one row per join key.
    """
    is_chart = col("source_file").isNotNull()

    def process_batch(store: Snapshot, batch_df: DataFrame) -> Snapshot:
        new_transplants_df = add_recipient_source_id(
            batch_df.filter(~is_chart).drop("recipient_source_id"), patients
        )
        incoming_df = batch_df.filter(is_chart).unionByName(new_transplants_df)
        store = _CHART_TRANSPLANT_HISTORY.append(store, incoming_df)
        affected_df = lookup_join(
            _CHART_TRANSPLANT_HISTORY.read(store, get_distinct_periods(batch_df)),
            incoming_df.select(*LINK_KEYS).distinct(),
            LINK_KEYS,
        )
        donors_df = (
            affected_df.filter(is_chart)
            .groupBy(*LINK_KEYS)
            .agg(
                F.max("donor_id").alias("donor_id"),
                min_by("source_file", struct(-col("donor_id"), "source_file")).alias(
                    "source_file"
                ),
                count_distinct("source_file").alias("n_charts"),
            )
        )
        affected_transplants_df = (
            affected_df.filter(~is_chart)
            .select(*_TRANSPLANT_COLUMNS, "recipient_source_id")
            .distinct()
        )
        links_df = lookup_join(affected_transplants_df, donors_df, LINK_KEYS).select(
            *_TRANSPLANT_COLUMNS, "donor_id", "source_file", "n_charts"
        )
        return DONOR_LINKS.upsert(store, links_df)

    charts_df = filter_linkable_charts(parse_charts(chart_texts)).select(
        "source_file", "donor_id", *LINK_KEYS
    )
    combined_df = charts_df.unionByName(
        transplants.select(*_TRANSPLANT_COLUMNS).dropna(), allowMissingColumns=True
    )
    return StreamJob(
        combined_df.withColumn(PERIOD_COLUMN, unix_date("date_of_trans")), process_batch
    )
