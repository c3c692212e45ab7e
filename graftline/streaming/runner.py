"""Write a stream to a store with exactly-once semantics.

Each micro-batch's tables are committed in a single version together with the batch ID. If the job stops between that
commit and Spark's checkpoint commit, Spark replays the batch, and the stored ID causes it to be skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from graftline.sources.scratch import materialized, passing_copies
from graftline.sources.store import Snapshot, open_store

_LAST_BATCH_KEY = "last_batch"


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to a store."""

    rows: DataFrame
    apply: Callable[[Snapshot, DataFrame], Snapshot]

    def start(self, folder: str, interval: str | None = None) -> StreamingQuery:
        """Start or resume the job on the store in ``folder``, which also holds its checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it stops after
        processing all available data.
        """
        spark = self.rows.sparkSession

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so that it is parsed only once. Reading it back outside the stream's session lets
            # adaptive query execution optimize downstream joins for its size and skew.
            with materialized(spark, batch_df) as materialized_df, passing_copies(
                spark
            ):
                store = open_store(spark, folder)
                last_batch_id = store.notes.get(_LAST_BATCH_KEY, -1)
                if batch_id == last_batch_id + 1:
                    self.apply(store, materialized_df).publish(
                        **{_LAST_BATCH_KEY: batch_id}
                    )
                elif batch_id != last_batch_id:
                    raise RuntimeError(
                        f"The checkpoint is at batch {batch_id}, but {folder} is at batch {last_batch_id}"
                    )

        writer = self.rows.writeStream.foreachBatch(commit_batch)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            writer.option("checkpointLocation", f"{folder}/checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, folder: str) -> Snapshot:
        """Process all available data, stop, and return the store's latest snapshot."""
        self.start(folder).awaitTermination()
        return open_store(self.rows.sparkSession, folder)
