"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit --py-files graftline.zip corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage takes the Spark session, the previous
stage's output, and the data directory. Every stage except the last preserves the document columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from graftline.llm.minhash import drop_near_duplicates
from graftline.llm.mixing import mix_documents
from graftline.llm.packing import pack_documents
from graftline.llm.passages.dedup import remove_repeats
from graftline.llm.quality import filter_low_quality
from graftline.llm.queries import STANDARD_RECIPE, train_quality_model, table
from graftline.session import get_session
from graftline.sources.scratch import Workspace, cleanup_shuffle_files

# Minimum repeated passage length. Fifty words usually exceed it, while a license line or greeting rarely does.
PASSAGE_BYTES = 200


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty."""
    return filter_low_quality(docs, train_quality_model(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest ID in each cluster.

    Documents are clustered at 80% similarity of their five-word shingles. Documents with no words are always kept.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all occurrences of repeated passages. Every row is kept, even if its text becomes empty."""
    return _refresh_char_count(remove_repeats(docs, PASSAGE_BYTES))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to fill each source's word budget.

    A sampled document appears once per epoch with its original ID. Empty documents are excluded.
    """
    return _refresh_char_count(mix_documents(docs, STANDARD_RECIPE))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence.

    ``doc_id`` is the cluster key because the only remaining duplicates are epoch repeats, which share an ID.
    """
    return pack_documents(docs, cluster=col("doc_id"))


PIPELINE_STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run the pipeline on the documents in ``sf_dir``, materializing each stage's result as Parquet for the next.

    If ``output`` is set, each result is retained there in a subdirectory named after its stage. Otherwise,
    intermediate results are deleted once consumed.
    """
    docs = table(spark, sf_dir, "documents")
    workspace = Workspace(spark)
    for stage_name, stage in PIPELINE_STAGES:
        path = f"{output or workspace.folder()}/{stage_name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        workspace.release(keep_last=1)
        cleanup_shuffle_files(spark)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(get_session(), arguments.data_dir, arguments.output)
