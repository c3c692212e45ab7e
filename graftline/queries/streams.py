"""Streaming jobs run against a replay of archived deliveries. Each returns its output table after the replay ends."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from graftline.operators.frames import run_concurrently
from graftline.sources.dataset import Dataset
from graftline.sources.folders import write_folder
from graftline.sources.scratch import create_scratch_path
from graftline.streaming import donors, labs, monitoring, receipts, registry
from graftline.streaming.feeds import with_arrival_order, assign_delivery_number, replay
from graftline.streaming.landing import LandingZone


def stream_load_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load lab rows as they arrive, storing each valid result exactly once."""
    dataset = Dataset(spark, data_dir)
    job = partial(
        labs.load_results, patients=dataset["patients"], analytes=dataset.analytes
    )
    return labs.loaded_results(
        replay(
            job,
            [with_arrival_order(dataset.spread("lab_extract"))],
            create_scratch_path(spark),
        )
    )


def stream_latest_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest value per patient and analyte. Late-arriving rows never overwrite a newer value."""
    dataset = Dataset(spark, data_dir)
    job = partial(
        labs.keep_latest,
        patients=dataset["patients"],
        labs=dataset["labs"],
        analytes=dataset.analytes,
    )
    return labs.LATEST_LABS.read(
        replay(
            job,
            [with_arrival_order(dataset.spread("lab_extract"))],
            create_scratch_path(spark),
        )
    )


def stream_daily_lab_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the lab feed by counting total and late-arriving results per day and analyte."""
    dataset = Dataset(spark, data_dir)
    job = partial(labs.count_daily_volume, analytes=dataset.analytes)
    return labs.DAILY_VOLUME.read(
        replay(
            job,
            [with_arrival_order(dataset.spread("lab_extract"))],
            create_scratch_path(spark),
        )
    )


def stream_creatinine_alerts(
    spark: SparkSession, data_dir: str, factor: float = 1.5, span_hours: int = 168
) -> DataFrame:
    """Emit an alert when a patient's creatinine rises sharply, even if the results arrive out of order."""
    job = partial(monitoring.alert_on_rises, factor=factor, span_hours=span_hours)
    lab_extract = Dataset(spark, data_dir)["lab_extract"]
    return monitoring.ALERTS.read(
        replay(job, [with_arrival_order(lab_extract)], create_scratch_path(spark))
    )


def stream_testing_episodes(
    spark: SparkSession, data_dir: str, gap_hours: int = 72
) -> DataFrame:
    """Sessionize each patient's lab timestamps into testing episodes, splitting on gaps longer than ``gap_hours``."""
    dataset = Dataset(spark, data_dir)
    job = partial(
        monitoring.track_testing_episodes,
        analytes=dataset.analytes,
        gap_hours=gap_hours,
    )
    return monitoring.EPISODES.read(
        replay(
            job,
            [with_arrival_order(dataset.spread("lab_extract"))],
            create_scratch_path(spark),
        )
    )


def stream_registry_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply site registry files as they arrive, so that each recipient reflects the latest delivery."""
    files = with_arrival_order(Dataset(spark, data_dir)["registry_files"])
    return registry.current_recipients(
        replay(registry.apply_site_files, [files], create_scratch_path(spark))
    )


def stream_donor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link charts and transplants from two independent streams, regardless of which side arrives first."""
    dataset = Dataset(spark, data_dir)
    job = partial(donors.link_as_they_arrive, patients=dataset["patients"])
    archives = [
        with_arrival_order(dataset["chart_texts"]),
        (dataset["transplants"], col("transplant_id")),
    ]
    return donors.DONOR_LINKS.read(replay(job, archives, create_scratch_path(spark)))


def stream_file_receipts(
    spark: SparkSession, data_dir: str, deliveries: int = 3
) -> DataFrame:
    """Issue a receipt reconciling the records of each registry and lab file that arrives in a watched folder."""
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_path(spark)
    feeds = ("registry_files", "lab_files")
    landing_zones = {
        feed: LandingZone(spark, f"{scratch_dir}/{feed}", f"{scratch_dir}/inbox/{feed}")
        for feed in feeds
    }
    delivery_numbers = {
        feed: assign_delivery_number(*with_arrival_order(dataset[feed]), deliveries)
        for feed in feeds
    }
    job = receipts.issue_receipts(
        dataset.analytes, **{feed: zone.files() for feed, zone in landing_zones.items()}
    )

    def deliver_files(delivery_number: int, feed: str) -> None:
        files = (
            dataset[feed]
            .filter(delivery_numbers[feed] == delivery_number)
            .select("file_name", col("csv_text").alias("content"))
        )
        write_folder(files, landing_zones[feed].folder, may_exist=True)
        landing_zones[feed].take_in()

    for delivery_number in range(deliveries):
        run_concurrently(spark, partial(deliver_files, delivery_number), feeds)
        store = job.catch_up(f"{scratch_dir}/store")
    return store[receipts.RECEIPTS.name]
