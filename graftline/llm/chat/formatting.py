"""Render conversations as training text with a loss mask, and parse that text back into turns."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    row_number,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from graftline.llm.chat.compiler import Escaper, Renderer, RenderBuffer, Template
from graftline.llm.sums import with_prefix_sums
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import materialize

MARKED_TURNS_TEMPLATE = Template(
    r"""
    {%- for message in messages -%}
        {{- heading -}} {{- message.role -}} {{- ": " ~ opening -}}
        {%- if message.role == "assistant" -%}
            {%- generation -%} {{- message.content -}} {%- endgeneration -%}
        {%- else -%}
            {{- message.content -}}
        {%- endif -%}
        {{- closing ~ "\n" -}}
    {%- endfor -%}
    {%- if add_generation_prompt -%} {{- heading ~ "assistant: " ~ opening -}} {%- endif -%}
    """,
    controls=("### ", "<turn>", "</turn>"),
    constants={
        "heading": "### ",
        "opening": "<turn>",
        "closing": "</turn>",
        "add_generation_prompt": False,
    },
)
_MARKED_TURN_PATTERN = re.compile(r"### (.*?): <turn>(.*?)</turn>\n", re.DOTALL)

_CHUNK_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_BATCH_SIZE = 256


def format_conversations(
    turns: DataFrame,
    template: Template = MARKED_TURNS_TEMPLATE,
    piece_turns: int = 1024,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` with ``loss_spans`` in code points.

    Each conversation is split into chunks of ``piece_turns`` rows, so a very long one is spread across tasks regardless
    of its turn numbers. Concatenate the chunks in ``first_turn`` order to get the full text. Null roles and texts are
    treated as empty strings. Null turns sort last, ties are broken by role and then text, and duplicate rows are
    rendered as repeated turns. Rows with a null id form a single conversation. Other columns are ignored.
    """
    Renderer(template)
    # Wrap the id in a struct to make the join key null-safe.
    conversation_key = struct(col("conv_id").cast("long").alias("conv_id")).alias(
        "conversation"
    )
    keyed_turns = turns.select(
        conversation_key,
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    turn_counts = keyed_turns.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_conversations = materialize(turn_counts.where(col("n_turns") > piece_turns))
    render_partition = partial(
        _render_batches, template=template, piece_turns=piece_turns
    )

    def render_chunks(indexed_turns: DataFrame) -> DataFrame:
        sorted_turns = indexed_turns.sortWithinPartitions("conversation", "place")
        messages = sorted_turns.select(
            "conversation.conv_id", "place", "n_turns", "role", "text"
        )
        return messages.mapInArrow(render_partition, from_arrow_schema(_CHUNK_SCHEMA))

    rendered_short = render_chunks(
        _index_short_conversations(
            lookup_join(keyed_turns, long_conversations, "conversation", "left_anti")
        )
    )
    if long_conversations.isEmpty():
        return rendered_short
    return rendered_short.union(
        render_chunks(
            _index_long_conversations(
                lookup_join(keyed_turns, long_conversations, "conversation"),
                piece_turns,
            )
        )
    )


def parse_turns(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``MARKED_TURNS_TEMPLATE`` into a (role, content) pair per turn."""
    unescape = Escaper(MARKED_TURNS_TEMPLATE.controls).unescape
    return [
        (unescape(role), unescape(content))
        for role, content in _MARKED_TURN_PATTERN.findall(text)
    ]


def compute_round_trip_digests(chunks: DataFrame) -> DataFrame:
    """Compute counts and digests of each conversation's turns and of the text covered by its loss mask.

    The input must be rendered with ``MARKED_TURNS_TEMPLATE``. Only the rendered text is used, so the results can be
    validated against the source. Hashing is sequential, so each conversation streams through one task, chunk by chunk.
    """
    sorted_chunks = chunks.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return sorted_chunks.mapInArrow(_digest, from_arrow_schema(_DIGEST_SCHEMA))


def _turn_sort_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _index_short_conversations(turns: DataFrame) -> DataFrame:
    """Add the turn index ``place`` and ``n_turns`` to single-chunk conversations, keeping each in one partition."""
    ordered_window = Window.partitionBy("conversation").orderBy(*_turn_sort_order())
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return turns.withColumns(
        {
            "place": row_number().over(ordered_window) - 1,
            "n_turns": count("*").over(full_window),
        }
    )


def _index_long_conversations(turns: DataFrame, piece_turns: int) -> DataFrame:
    """Add the turn index ``place`` using a range-partitioned sort, keeping each chunk in one partition.

    Duplicate rows are collapsed into one row with a count, and expanded again after repartitioning.
    """
    distinct_turns = turns.groupBy(*turns.columns).agg(count("*").alias("copies"))
    with_offsets = with_prefix_sums(
        distinct_turns, ["conversation", *_turn_sort_order()], before="copies"
    )
    start_offsets = with_offsets.groupBy("conversation").agg(
        F.min("before").alias("start")
    )
    first_index = col("before") - col("start")
    last_index = first_index + col("copies") - 1
    chunk_start = col("piece")
    chunk_starts = explode(
        sequence(first_index - first_index % piece_turns, last_index, lit(piece_turns))
    )
    partitioned = (
        lookup_join(with_offsets, start_offsets, "conversation")
        .withColumn("piece", chunk_starts)
        .repartition("conversation", "piece")
    )
    turn_indices = sequence(
        greatest(first_index, chunk_start),
        least(last_index, chunk_start + piece_turns - 1),
    )
    return partitioned.withColumn("place", explode(turn_indices))


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _BATCH_SIZE):
            yield from batch[start : start + _BATCH_SIZE].to_pylist()


def _to_record_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _BATCH_SIZE)):
        yield pa.record_batch(list(zip(*batch_rows)), schema=schema)


def _render_batches(
    batches: Iterable[pa.RecordBatch], template: Template, piece_turns: int
) -> Iterator[pa.RecordBatch]:
    renderer = Renderer(template)

    def get_chunk_key(row: dict) -> tuple[int, int]:
        return row["conv_id"], row["place"] // piece_turns * piece_turns

    def render_chunk(rows: Iterable[dict]) -> tuple[str, list]:
        out = RenderBuffer()
        for row in rows:
            renderer.render(out, row["role"], row["text"], row["place"], row["n_turns"])
        return "".join(out.pieces), out.loss_spans

    return _to_record_batches(
        (
            (*key, *render_chunk(rows))
            for key, rows in groupby(_iter_rows(batches), get_chunk_key)
        ),
        _CHUNK_SCHEMA,
    )


def _digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unescape = Escaper(MARKED_TURNS_TEMPLATE.controls).unescape

    def compute_digests(chunks: Iterable[dict]) -> tuple:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        n_chars = 0
        for chunk in chunks:
            turns = parse_turns(chunk["text"])
            loss_text = "".join(
                unescape(chunk["text"][span["start"] : span["end"]])
                for span in chunk["loss_spans"]
            )
            turns_hash.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            n_turns = n_turns + len(turns)
            loss_chars = loss_chars + len(loss_text)
            n_chars = n_chars + len(chunk["text"])
        return (
            n_turns,
            turns_hash.hexdigest(),
            loss_chars,
            loss_hash.hexdigest(),
            n_chars,
        )

    conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
    return _to_record_batches(
        ((conv_id, *compute_digests(chunks)) for conv_id, chunks in conversations),
        _DIGEST_SCHEMA,
    )
