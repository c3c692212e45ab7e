"""Named configurations for the streaming jobs that watch a single landing directory."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from graftline.schema import Tables
from graftline.sources.store import Snapshot
from graftline.streaming import labs, monitoring, registry
from graftline.streaming.landing import LandingZone
from graftline.streaming.receipts import issue_receipts
from graftline.streaming.runner import StreamJob


class WatchConfig(NamedTuple):
    """The input file type, job factory and result reader for a streaming job."""

    kind: str
    make_job: Callable[..., StreamJob]
    result: Callable[[Snapshot], DataFrame]
    tables: tuple[str, ...] = ()
    """Names of the warehouse tables passed to ``make_job`` after the input stream."""

    def catch_up(
        self, spark: SparkSession, folder: str, store_path: str, tables: Tables
    ) -> DataFrame:
        """Process all available files, first writing a receipt for each to the ``<store_path>/receipts`` store."""
        landing_zone = LandingZone(spark, folder, f"{store_path}/inbox")
        landing_zone.take_in()
        issue_receipts(**{self.kind: landing_zone.files()}).catch_up(
            f"{store_path}/receipts"
        )
        input_stream = (
            landing_zone.lab_rows()
            if self.kind == "lab_files"
            else landing_zone.files()
        )
        return self.result(
            self.make_job(
                input_stream, *(tables[name] for name in self.tables)
            ).catch_up(store_path)
        )


WATCH_CONFIGS = {
    "lab_results": WatchConfig(
        "lab_files", labs.load_results, labs.loaded_results, ("patients",)
    ),
    "latest_labs": WatchConfig(
        "lab_files", labs.keep_latest, labs.LATEST_LABS.read, ("patients", "labs")
    ),
    "daily_lab_volume": WatchConfig(
        "lab_files", labs.count_daily_volume, labs.DAILY_VOLUME.read
    ),
    "creatinine_alerts": WatchConfig(
        "lab_files", monitoring.alert_on_rises, monitoring.ALERTS.read
    ),
    "testing_episodes": WatchConfig(
        "lab_files", monitoring.track_testing_episodes, monitoring.EPISODES.read
    ),
    "site_recipients": WatchConfig(
        "registry_files", registry.apply_site_files, registry.current_recipients
    ),
}
