"""Tests for the command-line interface to the corpus jobs."""

import pyarrow.parquet as pq
import pytest

from graftline.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_packed_texts_preserves_all_words(spark, data_root, tmp_path):
    main(["packed_texts", str(data_root / "sf0.001"), str(tmp_path / "out")])
    texts = pq.read_table(data_root / "sf0.001" / "documents.parquet")[
        "text"
    ].to_pylist()
    chunks = [
        chunk["text"]
        for sequence in pq.read_table(tmp_path / "out")["pieces"].to_pylist()
        for chunk in sequence
    ]
    assert sorted(" ".join(chunks).split()) == sorted(" ".join(texts).split())


def test_rendered_conversations_writes_every_conversation(spark, data_root, tmp_path):
    main(["rendered_conversations", str(data_root / "sf0.001"), str(tmp_path / "out")])
    input_table, output_table = map(
        pq.read_table,
        (data_root / "sf0.001" / "conversations.parquet", tmp_path / "out"),
    )
    assert sorted(output_table["conv_id"].to_pylist()) == sorted(
        input_table["conv_id"].unique().to_pylist()
    )
