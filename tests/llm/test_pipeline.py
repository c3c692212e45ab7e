"""End-to-end tests for the corpus pipeline, using sample documents with injected test cases and edge-case rows."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.compare import collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.001" / "documents.parquet")
    rng = random.Random(0)
    labels = pq.read_table(data_root / "sf0.001" / "labels.parquet").to_pylist()
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"]}
    vocabulary = [
        word
        for row in sample.to_pylist()
        if row["doc_id"] in high_quality_ids
        for word in row["text"].split()
    ]
    lengths = 400, 51, 300, 300, 300
    original, passage, clean, prefix, suffix = (
        " ".join(rng.choices(vocabulary, k=count)) for count in lengths
    )
    injected_texts = {
        901: original,
        902: original,
        903: original + " more",
        904: f"{prefix}\n{passage}",
    }
    injected_texts |= {
        905: f"{passage} {suffix}",
        906: clean,
        907: "buy$$$ now%%% " * 200,
        908: None,
        909: "",
        None: None,
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in injected_texts.items()
    ]
    documents = pa.concat_tables(
        [sample, pa.Table.from_pylist([*rows, rows[5]], sample.schema)]
    )
    for name in ("row", "spans", "size", "kept", "strength"):
        documents = documents.append_column(name, pa.repeat("extra", len(documents)))
    pq.write_table(documents, tmp_path / "documents.parquet")
    (tmp_path / "labels.parquet").symlink_to(data_root / "sf0.001" / "labels.parquet")

    packed_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    results = [
        pq.read_table(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.PIPELINE_STAGES[:-1]
    ]
    assert all(result.column_names == documents.column_names for result in results)
    assert all(
        set(result["spans"].to_pylist() + result["size"].to_pylist()) == {"extra"}
        for result in results
    )
    filtered, deduplicated, cleaned = (
        {row["doc_id"]: row["text"] for row in result.to_pylist()}
        for result in results[:3]
    )
    assert (
        high_quality_ids | set(range(901, 907)) <= set(filtered) and 907 not in filtered
    )
    assert set(deduplicated) & set(range(901, 908)) == {901, 904, 905, 906} and len(
        deduplicated
    ) == len(results[1])
    assert set(cleaned) == set(deduplicated) <= set(filtered)
    assert [cleaned[doc_id] for doc_id in (901, 904, 905, 906)] == [
        original,
        f"{prefix}\n",
        f" {suffix}",
        clean,
    ]
    mixed_word_counts = Counter()
    packed_word_counts = Counter()
    for row in results[3].to_pylist():
        assert cleaned[row["doc_id"]].startswith(row["text"]) and row["n_chars"] == len(
            row["text"]
        )
        mixed_word_counts[row["doc_id"]] += len(row["text"].split())
    assert (
        abs(
            mixed_word_counts.total()
            - sum(len((text or "").split()) for text in cleaned.values())
        )
        <= 11
    )
    for doc_id, size in collect_sorted_tuples(packed_df, "doc_id", "size"):
        packed_word_counts[doc_id] += size
    assert packed_word_counts == mixed_word_counts


def test_empty_input_returns_no_sequences(spark, data_root, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(data_root / "sf0.001" / name)[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
