"""Near-duplicate detection using bottom-k MinHash sketches (Broder 1997; Cohen and Kaplan 2007).

1. A document's sketch is the ``k`` smallest values of a single hash function over its word shingles.
2. Similar documents share most sketch values, so each is indexed only under its rarest ones (prefix filtering).
   This avoids the long posting lists of boilerplate shingles without losing any pairs.
3. Posting lists with the same minimum member form a candidate group. Within a group, pairs are filtered by sketch
   overlap, then by the similarity estimated from the sketch of their union, and finally verified on the shingles.
4. Each task emits a spanning forest instead of all its edges. Large groups are compared in tiles: first just enough to
   connect a cluster of duplicates, then the pairs that are still in different components.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, count
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from graftline.llm.arrays import (
    expand_counts,
    groups,
    label_components,
    count_set_overlaps,
    chunk_texts,
    to_list_array,
    unnest,
)
from graftline.llm.tiles import (
    TILE_KEYS,
    assign_all_pairs_tiles,
    plan_blocks,
    candidate_pair_mask,
    assign_tree_tiles,
)
from graftline.llm.words import TokenizedTexts, combine_hashes, distinct, utf8_bytes
from graftline.operators.components import connected_components
from graftline.operators.frames import column
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import Workspace, materialize, cleanup_shuffle_files

_SKETCH_SCHEMA = "doc_id BIGINT, digest BINARY, n_shingles BIGINT, sketch ARRAY<BIGINT>"
_EDGE_SCHEMA = "one BIGINT, other BIGINT"
_PAIR_BATCH_SIZE = 2**12


@dataclass(frozen=True)
class MinHash:
    """Matches documents whose sets of ``shingle_words``-word shingles have at least ``percent``% Jaccard similarity.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; more similar pairs are missed far less
    often. A block holds about ``block_shingles`` shingles and at most about ``block_documents`` documents.
    """

    percent: int = 80
    shingle_words: int = 5
    sketch_size: int = 64
    miss_rate: float = 1e-6
    block_shingles: int = 2**18
    block_documents: int = 2**9

    @property
    def least_share(self) -> float:
        """The minimum estimated similarity for a pair to go on to exact verification."""
        size = self.sketch_size
        threshold = self.percent / 100
        binomial_cdf = accumulate(
            comb(size, hits) * threshold**hits * (1 - threshold) ** (size - hits)
            for hits in range(size + 1)
        )
        return (
            max(1, sum(probability <= self.miss_rate for probability in binomial_cdf))
            / size
        )

    def sketches(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``data`` column with each document's distinct shingle count and sketch."""
        for batch in batches:
            for offset, texts in chunk_texts(batch["data"]):
                hash_sets = list(self._hashed_sets(TokenizedTexts(texts)))
                rows = batch[offset : offset + len(texts)].drop_columns("data")
                rows = rows.append_column(
                    "n_shingles", pa.array([len(hashes) for hashes in hash_sets])
                )
                yield rows.append_column(
                    "sketch",
                    to_list_array([hashes[: self.sketch_size] for hashes in hash_sets]),
                )

    def links(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield a spanning forest of the verified edges in a partition's tiles."""
        min_similarity = self.least_share
        edges = [
            np.zeros((2, 0), np.int64),
            *(
                self._tile_links(tile, min_similarity)
                for tile in groups(batches, TILE_KEYS)
            ),
        ]
        doc_ids, endpoints = np.unique(np.hstack(edges), return_inverse=True)
        src, dst = _build_spanning_forest(doc_ids, *endpoints.reshape(2, -1))
        yield pa.record_batch({"one": src, "other": dst})

    def _hashed_sets(self, words: TokenizedTexts) -> Iterator[np.ndarray]:
        ngram_hashes = [words.hashes()]
        for offset in range(1, self.shingle_words):
            ngram_hashes.append(
                combine_hashes(ngram_hashes[-1][:-1], ngram_hashes[0][offset:])
            )
        for start, end in zip(words.first.tolist(), words.first[1:].tolist()):
            length = max(1, min(end - start, self.shingle_words))
            yield distinct(
                ngram_hashes[length - 1][start : end - length + 1].view(np.int64)
            )

    def _tile_links(self, tile: pa.RecordBatch, min_similarity: float) -> np.ndarray:
        sizes = tile["n_shingles"].to_numpy()
        row_indices, positions, values = unnest(tile["sketch"])
        max_sizes = np.maximum.outer(sizes, sizes)
        is_candidate = candidate_pair_mask(tile) & (
            100 * np.minimum.outer(sizes, sizes) >= self.percent * max_sizes
        )
        is_candidate &= count_set_overlaps(
            len(tile), row_indices, values
        ) >= min_similarity * np.minimum(max_sizes, self.sketch_size)
        left, right = np.nonzero(is_candidate)
        passes_estimate = (
            self._estimates(row_indices, positions, values, left, right)
            >= min_similarity
        )
        left = left[passes_estimate]
        right = right[passes_estimate]
        is_verified = self._are_similar(tile["data"], left, right)
        return _build_spanning_forest(
            tile["doc_id"].to_numpy(), left[is_verified], right[is_verified]
        )

    def _estimates(
        self,
        row_indices: np.ndarray,
        positions: np.ndarray,
        values: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Estimate each pair's Jaccard similarity as the fraction of its union's sketch found in both documents."""
        padding = np.iinfo(np.int32).max
        ranks = np.full((row_indices[-1] + 1, self.sketch_size), padding, np.int32)
        ranks[row_indices, positions] = np.unique(values, return_inverse=True)[1]
        estimates = np.empty(len(left))
        for start in range(0, len(left), _PAIR_BATCH_SIZE):
            batch_slice = slice(start, start + _PAIR_BATCH_SIZE)
            merged = np.sort(
                np.hstack([ranks[left[batch_slice]], ranks[right[batch_slice]]])
            )
            is_new = np.diff(merged, prepend=np.int32(-1)) != 0
            in_sketch = (merged != padding) & (
                np.cumsum(is_new, axis=1, dtype=np.int16) <= self.sketch_size
            )
            estimates[batch_slice] = (in_sketch & ~is_new).sum(axis=1) / (
                in_sketch & is_new
            ).sum(axis=1)
        return estimates

    def _are_similar(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Check each pair's exact Jaccard similarity against the threshold, using the words rather than their hashes."""
        shingle_ids = defaultdict(count().__next__)
        shingle_sets = [np.zeros(0, np.int64)] * len(texts)
        for row in np.flatnonzero(np.bincount(np.concatenate([left, right]))).tolist():
            words = texts[row].as_py().lower().split()
            shingles = zip(
                *(
                    words[offset:]
                    for offset in range(min(len(words), self.shingle_words))
                )
            )
            shingle_sets[row] = distinct(
                np.fromiter(map(shingle_ids.__getitem__, shingles), np.int64)
            )
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlaps = count_set_overlaps(
            len(shingle_sets), expand_counts(sizes)[0], np.concatenate(shingle_sets)
        )[left, right]
        return 100 * overlaps >= self.percent * (sizes[left] + sizes[right] - overlaps)


def near_duplicates(documents: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component. Words are split on ASCII whitespace, with A-Z
    lowercased. A text with too few words forms a single shingle; a null or blank text has no shingles and matches
    nothing. Rows with a null id also match nothing, and are kept. Rows that share an id each get an output row, in the
    same component. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col("doc_id").cast("long"),
        _digest().alias("digest"),
        utf8_bytes().alias("data"),
    )
    with Workspace(spark) as workspace:
        sketches = workspace.materialize(
            texts.mapInArrow(minhash.sketches, _SKETCH_SCHEMA)
        )
        is_eligible = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        min_ids = (
            sketches.filter(is_eligible)
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        unique_docs = sketches.join(
            min_ids, ["digest", "doc_id"], "left_semi"
        ).dropDuplicates(["digest", "doc_id"])
        unique_docs = workspace.materialize(
            unique_docs.withColumn("node", monotonically_increasing_id())
        )
        memberships = workspace.materialize(
            _assign_candidate_groups(unique_docs, minhash, workspace)
        )
        cleanup_shuffle_files(spark)
        candidates = unique_docs.join(memberships, "node").join(
            texts, ["digest", "doc_id"]
        )
        candidates = workspace.materialize(
            candidates.dropDuplicates(["digest", "doc_id"])
        )
        cleanup_shuffle_files(spark)
        roots = _find_verified_components(candidates, minhash, workspace).toDF(
            "doc_id", "root"
        )
        digest_roots = unique_docs.join(roots, "doc_id", "left").select(
            "digest", coalesce("root", "doc_id").alias("root")
        )
        component_id = when(is_eligible, col("root")).otherwise(col("doc_id"))
        result = lookup_join(sketches, digest_roots, "digest", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(result)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row, with all its columns, per :func:`near_duplicates` component. Rows with a null id are all kept.

    Only rows with a duplicate id have their texts sorted to choose which one to keep.
    """
    by_id = (
        near_duplicates(documents, minhash)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = by_id.agg(bool_and("kept").alias("kept"), F.count("*").alias("n_rows"))
    flagged_ids = materialize(id_stats.filter("NOT kept OR n_rows > 1"))
    rows = documents.select(
        "doc_id", struct(*map(column, documents.columns)).alias("row")
    )
    unique_rows = lookup_join(rows, flagged_ids, "doc_id", "left_anti").select("row.*")
    duplicate_ids = flagged_ids.filter("kept")
    if duplicate_ids.isEmpty():
        return unique_rows
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.hash("row.text"))
    )
    ranked_rows = lookup_join(rows, duplicate_ids, "doc_id", "left_semi").withColumn(
        "repeat", row_number
    )
    return unique_rows.union(ranked_rows.filter("repeat = 1").select("row.*"))


def _digest() -> Column:
    return unhex(sha2(utf8_bytes(), 256))


def _build_spanning_forest(
    doc_ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return edges from each document to the minimum id in its component, given pairs of connected row indices."""
    doc_ids, nodes = np.unique(doc_ids, return_inverse=True)
    roots = doc_ids[label_components(len(doc_ids), nodes[left], nodes[right])]
    return np.stack([doc_ids, roots])[:, doc_ids != roots]


def _assign_candidate_groups(
    unique_docs: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return the candidate ``groups`` of each ``node`` that may have a near-duplicate.

    Uses prefix filtering: two sketches with ``min_overlap`` values in common must share one of their rarest
    ``len(shared) - min_overlap + 1`` values, where ``shared`` holds the values that also occur in another sketch.
    """
    min_overlap = (
        ceil(F.size("sketch") * minhash.least_share - 1e-9).cast("int").alias("needed")
    )
    postings = unique_docs.select("node", min_overlap, explode("sketch").alias("value"))
    value_counts = (
        postings.groupBy("value").agg(F.count("*").alias("length")).filter("length > 1")
    )
    values_by_frequency = sort_array(collect_list(struct("length", "value")))["value"]
    shared_values = (
        lookup_join(postings, value_counts, "value")
        .groupBy("node", "needed")
        .agg(values_by_frequency.alias("shared"))
    )
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - col("needed") + 1, lit(0))
    )
    prefix_postings = workspace.materialize(
        shared_values.select("node", explode(prefix).alias("value"))
    )
    value_groups = (
        prefix_postings.groupBy("value")
        .agg(F.min("node").alias("group"), F.count("*").alias("length"))
        .filter("length > 1")
    )
    return (
        lookup_join(prefix_postings, value_groups, "value")
        .groupBy("node")
        .agg(collect_set("group").alias("groups"))
    )


def _find_verified_components(
    candidates: DataFrame, minhash: MinHash, workspace: Workspace
) -> DataFrame:
    """Return the connected components of the verified edges, keyed by ``doc_id``."""
    weight = greatest(
        "n_shingles", lit(minhash.block_shingles // minhash.block_documents)
    )
    members = (
        candidates.withColumn("group", explode("groups"))
        .withColumn("weight", weight)
        .drop("groups", "digest")
    )
    unlabelled = members.withColumn("label", lit(None).cast("long"))
    plan = workspace.materialize(plan_blocks(unlabelled, minhash.block_shingles))
    roots = connected_components(
        assign_tree_tiles(unlabelled, plan).mapInArrow(minhash.links, _EDGE_SCHEMA)
    )
    # For groups of up to two blocks, the tree tiles already cover every pair of blocks.
    large_groups = plan.filter("n_blocks > 2").select("group")
    if large_groups.isEmpty():
        return roots
    large_group_members = lookup_join(members, large_groups, "group", "left_semi").join(
        roots.toDF("doc_id", "label"), "doc_id", "left"
    )
    large_group_members = workspace.materialize(
        large_group_members.withColumn("label", coalesce("label", "doc_id"))
    )
    plan = workspace.materialize(
        plan_blocks(large_group_members, minhash.block_shingles)
    )
    # New edges merge whole components, so emit them between the component roots.
    tiles = assign_all_pairs_tiles(
        large_group_members.withColumn("doc_id", col("label")), plan
    )
    return connected_components(
        roots.union(tiles.mapInArrow(minhash.links, _EDGE_SCHEMA))
    )
