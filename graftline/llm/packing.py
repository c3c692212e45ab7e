"""Pack documents into training sequences by best fit, separating duplicates and documents from the same source.

Only documents longer than a sequence are split (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024).
Pieces are hash-partitioned into shards, which spreads large sources and clusters evenly, and each shard is packed
longest first. Bins are indexed by free space and track their sources and duplicate clusters in bitmaps. The search for
a bin starts at the smallest free space that fits the piece and continues until it finds a bin with no conflict.
"""

from collections import Counter, defaultdict
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from graftline.llm.words import split_keeping_whitespace, word_count
from graftline.operators.frames import select_without_inlining
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import materialize

_ORDER_COLUMNS = ("doc_id", "source", "cluster", "copy", "start")


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    full_sources: int = 0
    clusters: int = 0
    from_source: Counter = field(default_factory=Counter)


class BinPacker:
    """Best-fit packer for one shard, with bins bucketed by free space. Sources and clusters are small integer codes."""

    def __init__(self, capacity: int, max_per_source: int):
        self._capacity = capacity
        self._per_source = max_per_source
        self._n_bins = 0
        self._shelves: dict[int, list[_Bin]] = defaultdict(list)
        self._stocked = 0

    def place(
        self, size: int, source: int | None, cluster: int | None
    ) -> tuple[int, int]:
        """Add a piece to the best-fitting conflict-free bin, or a new one. Return the bin number and the offset."""
        source_bit, cluster_bit = (
            0 if code is None else 1 << code for code in (source, cluster)
        )
        best_bin = self._take(size, source_bit, cluster_bit)
        offset = self._capacity - best_bin.room
        best_bin.room -= size
        best_bin.clusters |= cluster_bit
        best_bin.from_source[source] += 1
        if best_bin.from_source[source] == self._per_source:
            best_bin.full_sources |= source_bit
        if best_bin.room:
            self._shelves[best_bin.room].append(best_bin)
            self._stocked |= 1 << best_bin.room
        return best_bin.number, offset

    def _take(self, free_space: int, source_bit: int, cluster_bit: int) -> _Bin:
        while bucket_mask := self._stocked >> free_space:
            free_space += (bucket_mask & -bucket_mask).bit_length() - 1
            bucket = self._shelves[free_space]
            for index, candidate in enumerate(bucket):
                if not (
                    candidate.full_sources & source_bit
                    or candidate.clusters & cluster_bit
                ):
                    self._stocked ^= (len(bucket) == 1) << free_space
                    return bucket.pop(index)
            free_space += 1
        self._n_bins += 1
        return _Bin(self._n_bins - 1, self._capacity)


@dataclass(frozen=True)
class PackingSettings:
    """Packing limits: sequence ``capacity``, at most ``per_source`` pieces per source, about ``shard_pieces`` per shard."""

    capacity: int = 1024
    per_source: int = 1
    shard_pieces: int = 2**12

    def pack_shard(self, pieces: pa.Table) -> pa.Table:
        """Add ``bin_id`` and ``offset`` to the pieces of one ``shard``."""
        pieces = pieces.sort_by(
            [("size", "descending"), *((name, "ascending") for name in _ORDER_COLUMNS)]
        )
        codes = (
            pc.dictionary_encode(pieces[name].combine_chunks()).indices
            for name in ("source", "cluster")
        )
        packer = BinPacker(self.capacity, self.per_source)
        placements = np.int64(
            list(
                map(
                    packer.place,
                    *(values.to_pylist() for values in (pieces["size"], *codes)),
                )
            )
        )
        packed = pieces.append_column(
            "bin_id", [(pieces["shard"][0].as_py() << 32) + placements[:, 0]]
        )
        return packed.append_column("offset", [placements[:, 1]]).drop_columns("shard")


def pack_documents(
    documents: DataFrame,
    settings: PackingSettings = PackingSettings(),
    size: Column | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``source`` and ``text`` into bins with at most one piece per duplicate cluster.

    ``size`` defaults to the word count and ``cluster`` to a hash of the text; pass a token count or a near-duplicate
    component id if available. Returns one row per piece: ``doc_id``, ``source``, ``cluster``, ``copy`` (a 0-based row
    number within those three columns, longest first), its ``start`` in the document, ``size``, ``bin_id`` and
    ``offset`` in the bin.

    A null or blank text produces one row of size 0 with no bin. A null source or cluster never conflicts. Equal-sized
    pieces are packed in id order, and ties between bins go to the least recently used. Other columns are ignored.
    """
    doc_size = greatest(
        (word_count() if size is None else size).cast("long"), lit(0)
    ).alias("total")
    doc_counts = materialize(
        documents.groupBy("doc_id", "source", _cluster_key(cluster), doc_size).count()
    )
    n_pieces = (
        doc_counts.agg(
            F.sum(col("count") * ceil(col("total") / settings.capacity))
        ).first()[0]
        or 0
    )
    starts = sequence(
        lit(0), greatest(col("total") - 1, lit(0)), lit(settings.capacity)
    )
    running_count = F.sum("count").over(
        Window.partitionBy("doc_id", "source", "cluster").orderBy(desc("total"))
    )
    pieces = doc_counts.withColumn("copies", running_count)
    pieces = pieces.withColumn(
        "copy", explode(sequence(col("copies") - col("count"), col("copies") - 1))
    )
    pieces = pieces.withColumn("start", explode(starts))
    pieces = pieces.select(
        *_ORDER_COLUMNS,
        least(col("total") - col("start"), lit(settings.capacity)).alias("size"),
    )
    shard = pmod(xxhash64(*_ORDER_COLUMNS), lit(n_pieces // settings.shard_pieces + 1))
    schema = StructType(
        [*pieces.schema, *StructType.fromDDL("bin_id BIGINT, offset BIGINT")]
    ).toNullable()
    shards = pieces.filter("size > 0").withColumn("shard", shard).groupBy("shard")
    packed = shards.applyInArrow(lambda table: settings.pack_shard(table), schema)
    return packed.unionByName(pieces.filter("size = 0"), allowMissingColumns=True)


def pack_texts(
    documents: DataFrame,
    settings: PackingSettings = PackingSettings(),
    cluster: Column | None = None,
) -> DataFrame:
    """Build the sequences that :func:`pack_documents` assigns by word count: ``bin_id``, ``size`` and ordered ``pieces``.

    Each piece has a ``doc_id``, ``start`` and ``text``. Words keep their leading whitespace, so concatenating a
    document's pieces restores its text through the last word. Null and blank texts are omitted. Rows with the same id,
    source and cluster are assumed to hold the same text, either complete or truncated.
    """
    capacity = settings.capacity
    doc_size = col("total")
    tokenized = select_without_inlining(
        documents,
        "doc_id",
        "source",
        _cluster_key(cluster),
        words=split_keeping_whitespace(),
        total=word_count(),
    )

    def build_piece(start: Column) -> Column:
        size = least(doc_size - start, lit(capacity))
        text = array_join(F.slice("words", start.cast("int") + 1, size.cast("int")), "")
        return struct(start.alias("start"), size.alias("size"), text.alias("text"))

    pieces = inline(
        transform(sequence(lit(0), doc_size - 1, lit(capacity)), build_piece)
    )
    # A struct join key makes the join null-safe for ids, sources and clusters.
    join_key = struct("doc_id", "source", "cluster", "start", "size").alias("piece")
    texts = tokenized.filter(doc_size > 0).select("doc_id", "source", "cluster", pieces)
    texts = texts.groupBy(join_key).agg(F.min("text").alias("text"))
    packed = lookup_join(
        pack_documents(documents, settings, cluster=cluster).select(
            join_key, "bin_id", "offset"
        ),
        texts,
        "piece",
    )
    bin_entry = struct(
        "offset", struct("piece.doc_id", "piece.start", "text").alias("held")
    )
    sorted_pieces = sort_array(collect_list(bin_entry))["held"]
    return packed.groupBy("bin_id").agg(
        F.sum("piece.size").alias("size"), sorted_pieces.alias("pieces")
    )


def _cluster_key(cluster: Column | None) -> Column:
    return (xxhash64("text") if cluster is None else cluster).alias("cluster")
