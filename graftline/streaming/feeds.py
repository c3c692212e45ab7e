"""Read Parquet file streams and replay archived deliveries through them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from graftline.functions.dates import epoch_seconds
from graftline.sources.filesystem import Folder
from graftline.sources.scratch import create_scratch_folder
from graftline.sources.store import Snapshot
from graftline.streaming.runner import StreamJob

# Approximate micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = 256 * 2**30

_DELIVERY_COLUMN = "delivery"


def read_parquet_stream(
    spark: SparkSession, schema: StructType | str, folder: str
) -> DataFrame:
    """Return a streaming DataFrame over the Parquet files in a folder and its subfolders."""
    Folder(spark, folder).create()
    reader = spark.readStream.schema(schema)
    return reader.options(
        maxBytesPerTrigger=MAX_BATCH_BYTES, recursiveFileLookup=True
    ).parquet(folder)


def with_arrival_order(archive_df: DataFrame) -> tuple[DataFrame, Column]:
    """Pair an archive with its arrival time as the ordering column for :func:`replay`."""
    return archive_df, epoch_seconds(col("received_at"))


def replay(
    job_factory: Callable[..., StreamJob],
    archives: Sequence[tuple[DataFrame, Column]],
    folder: str,
    num_deliveries: int = 3,
) -> Snapshot:
    """Replay archived rows through a job in arrival order to backfill or rebuild the store in ``folder``.

    Each archive is split by its numeric ordering column into ``num_deliveries`` deliveries of similar size, and
    ``job_factory`` receives one stream per archive. The job stops after processing each delivery, so the next run
    resumes from the checkpoint.
    """
    scratch = create_scratch_folder(archives[0][0].sparkSession)
    streams = []
    for index, (df, order_col) in enumerate(archives):
        numbered_df = df.withColumn(
            _DELIVERY_COLUMN, assign_delivery_number(df, order_col, num_deliveries)
        )
        numbered_df.write.partitionBy(_DELIVERY_COLUMN).parquet(
            f"{scratch}/waiting/{index}"
        )
        streams.append(
            read_parquet_stream(df.sparkSession, df.schema, f"{scratch}/landed/{index}")
        )
    job = job_factory(*streams)
    for delivery_no in range(num_deliveries):
        for index, (df, _) in enumerate(archives):
            staging_path = f"waiting/{index}/{_DELIVERY_COLUMN}={delivery_no}"
            landing_path = f"landed/{index}/{delivery_no}"
            if scratch.has(staging_path):
                scratch.rename(staging_path, landing_path)
            else:
                df.limit(0).write.parquet(f"{scratch}/{landing_path}")
        store = job.catch_up(folder)
    scratch.remove()
    return store


def assign_delivery_number(
    df: DataFrame, order_col: Column, num_deliveries: int
) -> Column:
    """Return each row's zero-based delivery number, bucketing by approximate quantiles of the numeric ``order_col``."""
    probabilities = [i / num_deliveries for i in range(1, num_deliveries)]
    boundaries = df.select(order_col.alias("order")).approxQuantile(
        "order", probabilities, 0.01
    )
    return coalesce(
        sum(((order_col > boundary).cast("int") for boundary in boundaries), lit(0)),
        lit(0),
    )
