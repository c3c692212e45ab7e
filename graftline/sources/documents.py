"""Text extraction from a folder of documents."""

from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from graftline.sources import pdf
from graftline.sources.folders import Batches, list_folder, map_files

Decoder = Callable[[bytes], list[str]]
"""Decodes a file's bytes into one string per page, raising on failure. Runs on the executors."""

_MAX_CHARS_PER_BATCH = 2**18
_TEXT_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "n_bytes": pa.int64(),
        "readable": pa.bool_(),
        "n_pages": pa.int32(),
        "chart_text": pa.string(),
        "error": pa.string(),
    }
)


def extract_text(
    files: DataFrame, decode: Decoder = pdf.page_texts, page_break: str = "\n"
) -> DataFrame:
    """Extract one row of text per file (``file_name``, ``content``), joining its pages with ``page_break``.

    A file that cannot be decoded is flagged as unreadable, with the reason in ``error``; it never fails the job.
    """
    extract_batches = partial(
        _extract_text_batches, decode=decode, page_break=page_break
    )
    return files.select("file_name", "content").mapInArrow(
        extract_batches, from_arrow_schema(_TEXT_SCHEMA)
    )


def read_pdf_folder(
    spark: SparkSession,
    folder: str,
    decode: Decoder = pdf.page_texts,
    page_break: str = "\n",
) -> DataFrame:
    """Extract the text of every top-level ``.pdf`` file in a folder. Subfolders hold archived copies and are skipped."""
    file_names = list_folder(spark, folder, ".pdf").select("file_name")
    extract_batches = partial(
        _extract_text_batches, decode=decode, page_break=page_break
    )
    return map_files(
        file_names, folder, extract_batches, from_arrow_schema(_TEXT_SCHEMA)
    )


def _extract_text_batches(
    batches: Batches, decode: Decoder, page_break: str
) -> Batches:
    def decode_file(name: str, content: bytes) -> dict:
        metadata = {"source_file": name, "n_bytes": len(content)}
        try:
            pages = decode(content)
        except Exception as error:
            return {
                **metadata,
                "readable": False,
                "error": f"{type(error).__name__}: {error}",
            }
        return {
            **metadata,
            "readable": True,
            "n_pages": len(pages),
            "chart_text": page_break.join(pages),
        }

    # A compressed file can expand to many times its size, so output batches are also limited by text length.
    for batch in batches:
        rows, buffered_chars = [], 0
        for n_processed, (name, content) in enumerate(zip(*batch.columns), 1):
            rows.append(decode_file(name.as_py(), content.as_py()))
            buffered_chars += len(rows[-1].get("chart_text", ""))
            if buffered_chars >= _MAX_CHARS_PER_BATCH or n_processed == len(batch):
                yield pa.RecordBatch.from_pylist(rows, _TEXT_SCHEMA)
                rows, buffered_chars = [], 0
