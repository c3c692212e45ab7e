"""Queries that run each operator on a full ``<name>.parquet`` table and return one comparable row per item."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, length, lit, sha2, size

from graftline.llm.chat.formatting import (
    format_conversations,
    compute_round_trip_digests,
)
from graftline.llm.labels import is_held_out
from graftline.llm.minhash import MinHash, near_duplicates
from graftline.llm.mixing import MixRecipe, plan_mix
from graftline.llm.packing import pack_documents, pack_texts
from graftline.llm.passages.dedup import bytes_outside_spans, find_repeated_spans
from graftline.llm.permutation_index import build_index
from graftline.llm.projection_forest import find_near_duplicate_vectors
from graftline.llm.quality import (
    PASS_SCORE,
    QualityModel,
    fit_quality,
    build_preference_pairs,
    score_quality,
)
from graftline.llm.toxicity import fit_toxicity
from graftline.llm.warc import read_archives, write_archives
from graftline.llm.words import utf8_bytes
from graftline.sources.scratch import create_scratch_path

STANDARD_RECIPE = MixRecipe(weights=(5, 2, 1), share=1.0, max_epochs=3)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "labels").filter(~is_held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality ranking model on the labelled documents in ``data_dir``."""
    return fit_quality(
        table(spark, data_dir, "documents"),
        build_preference_pairs(load_training_labels(spark, data_dir)),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, storing duplicate payloads as revisits, and return the records read back."""
    now = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    archives = write_archives(
        table(spark, data_dir, "pages"), f"{create_scratch_path(spark)}/archives", now
    )
    return read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    documents = table(spark, data_dir, "documents")
    model = fit_toxicity(documents, load_training_labels(spark, data_dir))
    return _with_predictions(
        documents.select("doc_id", model.score().alias("score")), 0.5
    )


def rendered_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as training text with its loss mask spans."""
    return format_conversations(table(spark, data_dir, "conversations"))


def compute_conversation_digests(turns: DataFrame) -> DataFrame:
    """Render conversations and compute digests of the turns and the loss mask from the rendered text."""
    return compute_round_trip_digests(format_conversations(turns))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by duplicated 400-byte substrings, and hash the remaining bytes."""
    removed_bytes = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return find_repeated_spans(
        table(spark, data_dir, "documents").select("doc_id", "text"), min_bytes=400
    ).select(
        "doc_id",
        length(utf8_bytes()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    scores = score_quality(
        table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return _with_predictions(scores, PASS_SCORE)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 85% over five-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), MinHash(percent=85))


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of each vector whose id is divisible by 100."""
    vectors = table(spark, data_dir, "embeddings")
    return (
        build_index(vectors)
        .search(vectors.filter(col("vec_id") % 100 == 0), k=10)
        .neighbours
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix with source weights cycling through 5, 2, 1."""
    return plan_mix(table(spark, data_dir, "documents"), STANDARD_RECIPE).drop("key")


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors linked by a cosine similarity of at least 0.95."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in packed 1,024-word sequences, none of which repeats a source or a text."""
    return pack_documents(table(spark, data_dir, "documents"))


def packed_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packed sequences, each with the texts of its segments."""
    return pack_texts(table(spark, data_dir, "documents"))


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
