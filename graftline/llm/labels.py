"""Label sampling and the train/test split for the classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, crc32, xxhash64


def is_held_out() -> Column:
    """Return a predicate that selects a deterministic 20% of documents as the test set."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` rows of ``doc_id`` and ``label``.

    Rows with a null id or a label other than 0 or 1 are ignored, and documents with conflicting labels are dropped.
    """
    typed_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
    )
    doc_labels = (
        typed_labels.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    doc_labels = doc_labels.filter("label IN (0, 1)").withColumn(
        "label", col("label").cast("int")
    )
    return doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
