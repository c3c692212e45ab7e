"""Remove every passage that occurs more than once in a corpus, with byte-level precision.

Follows the criterion of Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022). Instead of
building one global suffix array, texts are split into segments and sharded to co-locate equal windows (``anchors``).
Each task sorts its shard's suffixes in external memory (``induced_sort``) and extracts the repeats (``shards``).

A segment with a unique anchor cannot contain a repeat and is never shuffled. Identical segments are deduplicated before
sorting. Segments with a skewed anchor, such as those at the boundary of a passage found in a third of all texts, are
split again with longer anchors, up to the full window, so shard size does not grow with the corpus.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from graftline.llm.passages.anchors import SYMBOL_BYTES, cut_segments, segment_batches
from graftline.llm.passages.shards import repeated_ranges
from graftline.llm.passages.spill import SpillManager
from graftline.llm.words import utf8_bytes
from graftline.operators.frames import column
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import Workspace, materialize, cleanup_shuffle_files

_SEGMENT_SCHEMA = "copies BIGINT, start INT, length INT, phases INT, n_anchors INT, anchor BIGINT, digest BINARY"
_RANGE_SCHEMA = "digest BINARY, first BIGINT, last BIGINT"


@dataclass(frozen=True)
class ShardingSettings:
    """Partitioning and spill settings. None of them affects the results.

    Each shard is about ``shard_bytes`` in size, and a task keeps about ``memory_suffixes`` suffixes in memory at a time.
    An anchor with more than ``crowd`` distinct segments is split again. Tasks spill to ``spill_folder``, which must be
    mounted on the executors. It defaults to the cluster's shared folder; if that is not a mounted path, tasks don't spill.
    """

    shard_bytes: int = 2**23
    memory_suffixes: int = 2**16
    crowd: int = 2**12
    spill_folder: str | None = None


def find_repeated_spans(
    documents: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Add ``spans``, the maximal UTF-8 byte ranges covered by repeats, to rows of ``doc_id`` and ``text``.

    A repeat is a substring of ``min_bytes`` that occurs at least twice, within or across rows; all occurrences count.
    Each span has a 0-based ``start`` and an exclusive ``end``. Null, empty and short texts have no spans. Every row is
    treated as a document, even with a null or duplicate id, so duplicate rows are covered in full. Other columns pass
    through, and an existing ``spans`` column is replaced.
    """
    if min_bytes < SYMBOL_BYTES:
        raise ValueError(f"A repeat has at least {SYMBOL_BYTES} bytes")
    owner_key = struct("doc_id", F.hash("text").alias("text_hash")).alias("owner")
    with Workspace(documents.sparkSession) as workspace:
        shared_url = urlsplit(workspace.folder())
        spill_folder = sharding.spill_folder or (
            shared_url.path if shared_url.scheme == "file" else None
        )
        finder = _RepeatFinder(
            min_bytes,
            sharding,
            SpillManager(spill_folder, sharding.memory_suffixes),
            workspace,
        )
        texts = documents.select(
            owner_key, lit(1).cast("long").alias("copies"), utf8_bytes().alias("data")
        )
        spans = materialize(
            _merged(finder.ranges(texts, _anchor_lengths(min_bytes)), min_bytes)
        )
    cleanup_shuffle_files(documents.sparkSession)
    rows = documents.select(
        owner_key, struct(*map(column, documents.drop("spans").columns)).alias("row")
    )
    # Force a sort-merge join: the spans grow with the corpus but compress so well that Spark would broadcast them.
    joined = rows.join(spans.hint("merge"), "owner", "left")
    return joined.select("row.*", coalesce("spans", array()).alias("spans"))


def bytes_outside_spans(
    text_col: str = "text", spans_col: str = "spans", whole_characters: bool = False
) -> Column:
    """Return a text's bytes outside its spans. With ``whole_characters``, also drop partial characters at span edges."""

    def remove_spans(data: bytes, spans: list[dict]) -> bytes:
        boundaries = [
            0,
            *(span[bound] for span in spans for bound in ("start", "end")),
            len(data),
        ]
        pieces = [
            data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        return b"".join(
            piece.decode(errors="ignore").encode() if whole_characters else piece
            for piece in pieces
        )

    @arrow_udf("binary")
    def without_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts, span_lists.to_pylist())
        return pa.array(
            [
                remove_spans(data.as_py(), spans) if spans else data.as_py()
                for data, spans in rows
            ],
            pa.binary(),
        )

    return without_spans(utf8_bytes(text_col), spans_col)


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 400,
    sharding: ShardingSettings = ShardingSettings(),
) -> DataFrame:
    """Remove the spans of :func:`find_repeated_spans` from ``text``, keeping all rows and columns. Nulls stay null."""
    wrapped = documents.select(
        "doc_id",
        "text",
        struct(*map(column, documents.drop("text").columns)).alias("rest"),
    )
    deduplicated_text = when(
        col("text").isNotNull(),
        bytes_outside_spans(whole_characters=True).cast("string"),
    )
    output_columns = (
        (deduplicated_text if name == "text" else col("rest")[name]).alias(name)
        for name in documents.columns
    )
    return find_repeated_spans(wrapped, min_bytes, sharding).select(*output_columns)


def _anchor_lengths(window: int) -> list[int]:
    """Return increasing anchor lengths up to the full window. Short ones give fewer segments, long ones less skew."""
    return sorted({window // 3, window - window // 16, window})


@dataclass(frozen=True)
class _RepeatFinder:
    window: int
    sharding: ShardingSettings
    spill: SpillManager
    work: Workspace

    def ranges(self, texts: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Find runs of repeated windows (``owner``, ``first``, ``last``) in rows of ``owner``, ``copies``, ``data``."""
        anchor_length, *remaining_lengths = anchor_lengths
        locations = self._shared_places(texts, anchor_length)
        cleanup_shuffle_files(texts.sparkSession)
        segments = self.work.materialize(self._segments(texts, locations))
        cleanup_shuffle_files(texts.sparkSession)
        is_skewed = (col("crowd") > self.sharding.crowd) & lit(bool(remaining_lengths))
        n_skewed, n_bytes = segments.agg(
            count_if(is_skewed), F.sum(when(~is_skewed, col("length")))
        ).first()
        repeats = self._sort_shards(segments.filter(~is_skewed), n_bytes or 0)
        if n_skewed:
            skewed_segments = segments.filter(is_skewed).select(
                col("digest").alias("owner"), "copies", "data"
            )
            repeats = repeats.unionByName(
                self.ranges(skewed_segments, remaining_lengths).withColumnRenamed(
                    "owner", "digest"
                )
            )
        owner_offsets = (
            (col("start") + col(bound)).alias(bound) for bound in ("first", "last")
        )
        return lookup_join(locations, repeats, "digest").select("owner", *owner_offsets)

    def _shared_places(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the locations of segments whose anchor occurs more than once."""
        schema = StructType(
            [texts.schema["owner"], *StructType.fromDDL(_SEGMENT_SCHEMA)]
        ).toNullable()
        locate_segments = partial(
            segment_batches, window=self.window, anchor=anchor_length
        )
        with Workspace(texts.sparkSession) as step_workspace:
            locations = step_workspace.materialize(
                texts.mapInArrow(locate_segments, schema)
            )
            anchor_counts = locations.groupBy("anchor").agg(
                F.sum(col("copies") * col("n_anchors")).alias("uses")
            )
            return self.work.materialize(
                lookup_join(
                    locations, anchor_counts.filter("uses > 1"), "anchor", "left_semi"
                )
            )

    def _segments(self, texts: DataFrame, locations: DataFrame) -> DataFrame:
        """Return distinct segments with their ``data``, ``copies`` and ``crowd`` (distinct segments per anchor)."""
        distinct_segments = locations.groupBy(
            "anchor", "digest", "length", "phases"
        ).agg(
            F.sum("copies").alias("copies"),
            F.min(struct("owner", "start")).alias("place"),
        )
        segment_counts = locations.groupBy("anchor").agg(
            count_distinct("digest").alias("crowd")
        )
        segment = struct(
            "anchor", "digest", "length", "phases", "copies", "crowd", "place.start"
        )
        segments_by_owner = (
            lookup_join(distinct_segments, segment_counts, "anchor")
            .groupBy("place.owner")
            .agg(collect_list(segment).alias("wanted"))
        )
        joined = (
            texts.select("owner", "data").join(segments_by_owner, "owner").drop("owner")
        )
        # Spark's substring would copy the whole text for every segment.
        return joined.mapInArrow(
            cut_segments, joined.select(inline("wanted"), "data").schema.toNullable()
        )

    def _sort_shards(self, segments: DataFrame, n_bytes: int) -> DataFrame:
        parallelism = segments.sparkSession.sparkContext.defaultParallelism
        shards = segments.repartition(
            max(parallelism, n_bytes // self.sharding.shard_bytes + 1), "anchor"
        )
        find_repeats = partial(repeated_ranges, window=self.window, spill=self.spill)
        return shards.select("digest", "phases", "copies", "data").mapInArrow(
            find_repeats, _RANGE_SCHEMA
        )


def _merged(ranges: DataFrame, window: int) -> DataFrame:
    """Merge the overlapping or adjacent byte ranges of each owner's repeated windows into ``spans``."""
    intervals = ranges.select(
        "owner", col("first").alias("start"), (col("last") + window).alias("end")
    ).distinct()
    window_spec = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_span_starts = intervals.withColumn(
        "opens",
        when(prev_max_end.isNull() | (col("start") > prev_max_end), col("start")),
    )
    runs = with_span_starts.select(
        "owner", "end", F.max("opens").over(window_spec).alias("start")
    )
    spans = runs.groupBy("owner", "start").agg(F.max("end").alias("end"))
    return spans.groupBy("owner").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
