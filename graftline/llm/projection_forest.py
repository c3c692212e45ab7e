"""Near-duplicate embedding detection with a forest of random-projection spill trees (Dasgupta and Sinha 2013).

Each tree recursively splits its vectors along random directions, and vectors close to a split go to both children.
Vectors in the same leaf are compared by exact cosine similarity. A pair is counted only in the first leaf it shares,
so tasks can emit link counts and spanning forests instead of individual pairs.

Cost is linear in the size of large duplicate clusters. Identical vectors are deduplicated first. Vectors within half
the threshold angle of a dense cluster centre form a clique by the triangle inequality, so they are compared only with
vectors outside that clique.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.types import StructType

from graftline.llm.arrays import (
    groups,
    label_components,
    lengths_to_offsets,
    count_set_overlaps,
    splitmix64,
    to_matrix,
    unnest,
)
from graftline.llm.tiles import (
    TILE_KEYS,
    assign_all_pairs_tiles,
    plan_blocks,
    candidate_pair_mask,
)
from graftline.llm.vectors import (
    most_common_dimension,
    is_valid_vector,
    sample_matrix,
    l2_normalize,
)
from graftline.operators.components import connected_components
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import Workspace, materialize

log = logging.getLogger(__name__)

_N_DIRECTIONS = 2048
_MIN_POINTS_TO_FIT = 128
_TRIAL_POINTS = 2048
_MIN_DENSE_POINTS = 8
_BATCH_SIZE = 2048
_LINK_SUMMARY_SCHEMA = "node BIGINT, vec_id BIGINT, root BIGINT, n_links BIGINT"


@dataclass(frozen=True)
class ForestSettings:
    """Parameters for building a projection forest.

    Trees are added, up to ``max_trees``, until the false negative rate for pairs with cosine similarity exactly
    ``threshold`` is at most ``miss_rate``. ``spill`` is the overlap on each side of a split, as a fraction of the
    typical projected distance between such a pair. The upper splits are fitted on at most ``sample_size`` vectors.
    """

    threshold: float = 0.95
    miss_rate: float = 1e-7
    max_trees: int = 64
    leaf_size: int = 256
    spill: float = 0.3
    sample_size: int = 2**14
    seed: int = 0


class _ProjectionTree:
    """A random-projection spill tree fitted to a sample.

    A node's direction is derived from its path hash, so only the nodes fitted to the sample are stored. These split at
    the sample median. Once too few sample points remain, one stored node represents all the levels below it, and those
    levels split through its mean.
    """

    def __init__(
        self,
        seed: int,
        sample: np.ndarray,
        sample_leaf_size: float,
        margin: float,
        directions: np.ndarray,
    ):
        self._margin = margin
        self._root = splitmix64(np.array([seed + 1], np.uint64))
        origins, children, depths = [], [], []
        nodes = [(np.arange(len(sample)), self._root, 0)]
        for node_id, (rows, path_hash, level) in enumerate(nodes):
            direction = directions[path_hash[0] % _N_DIRECTIONS]
            projections = sample[rows] @ direction
            median = np.median(projections)
            child_rows = (
                rows[projections <= median + margin],
                rows[projections >= median - margin],
            )
            split_ratio = max(map(len, child_rows)) / len(rows)
            # Don't split points that lie mostly within the overlap, as they would just be copied to both children.
            should_split = len(rows) > sample_leaf_size and split_ratio <= 0.75
            if should_split and len(rows) >= _MIN_POINTS_TO_FIT:
                origins.append(median * direction)
                children.append((len(nodes), len(nodes) + 1))
                depths.append(level + 1)
                nodes.extend(
                    (subset, _child_path_hash(path_hash, branch), level + 1)
                    for branch, subset in enumerate(child_rows)
                )
            else:
                origins.append(sample[rows].mean(axis=0))
                children.append((node_id, node_id))
                depths.append(
                    level
                    + (
                        np.ceil(
                            np.log(sample_leaf_size / len(rows)) / np.log(split_ratio)
                        )
                        if should_split
                        else 0
                    )
                )
        self._origins = np.float32(origins)
        self._children = np.array(children)
        self._depths = np.array(depths)

    def leaves(
        self, points: np.ndarray, directions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and leaf ids, with one entry for each leaf a point is routed to."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), np.int64)
        path_hashes = self._root.repeat(len(points))
        assignments, level = [], 0
        while len(rows):
            at_leaf = self._depths[nodes] <= level
            assignments.append((rows[at_leaf], path_hashes[at_leaf].view(np.int64)))
            rows = rows[~at_leaf]
            nodes = nodes[~at_leaf]
            path_hashes = path_hashes[~at_leaf]
            projections = np.einsum(
                "ij,ij->i",
                points[rows] - self._origins[nodes],
                directions[path_hashes % _N_DIRECTIONS],
            )
            indices, branches = np.nonzero(
                np.column_stack(
                    [projections <= self._margin, projections >= -self._margin]
                )
            )
            rows = rows[indices]
            nodes = self._children[nodes[indices], branches]
            path_hashes = _child_path_hash(path_hashes[indices], branches)
            level += 1
        return tuple(map(np.concatenate, zip(*assignments)))


def _child_path_hash(path_hashes: np.ndarray, branches: np.ndarray | int) -> np.ndarray:
    return splitmix64(path_hashes + np.uint64(1) + np.asarray(branches, np.uint64))


class ProjectionForest:
    """Projection trees and dense cluster centres fitted to a sample of unit vectors from ``population`` vectors."""

    def __init__(self, sample: np.ndarray, population: int, settings: ForestSettings):
        rng = np.random.default_rng(settings.seed)
        threshold = settings.threshold
        dimension = sample.shape[1]
        self._directions = np.float32(
            l2_normalize(rng.standard_normal((_N_DIRECTIONS, dimension)))
        )
        self._spots = _find_dense_centres(sample[:_TRIAL_POINTS], threshold)
        self._half_angle = np.sqrt((1 + threshold) / 2) + 1e-9
        margin = (
            settings.spill * np.sqrt((2 - 2 * threshold) / max(dimension, 1)) + 1e-6
        )
        fit_points = np.float32(sample[self.cliques(sample) < 0])
        fit_points = fit_points if len(fit_points) else np.float32(sample)
        self._trees = []
        self.miss_rate = 1.0 if len(sample) else 0.0
        while (
            self.miss_rate > settings.miss_rate
            and len(self._trees) < settings.max_trees
        ):
            sample_leaf_size = settings.leaf_size * len(sample) / population
            self._trees.append(
                _ProjectionTree(
                    int(rng.integers(2**62)),
                    fit_points,
                    sample_leaf_size,
                    margin,
                    self._directions,
                )
            )
            self.miss_rate *= self._parted_share(
                self._trees[-1], sample, threshold, rng
            )

    def cliques(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the first dense centre within half the threshold angle of each point, or -1 if none."""
        is_near = np.column_stack(
            [np.zeros(len(points), bool), points @ self._spots.T >= self._half_angle]
        )
        return is_near.argmax(axis=1) - 1

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append each row's leaf ids across all trees as ``leaves`` and its clique id as ``label``."""
        for batch in batches:
            for start in range(0, len(batch), _BATCH_SIZE):
                chunk = batch[start : start + _BATCH_SIZE]
                points = l2_normalize(to_matrix(chunk["embedding"]))
                assignments = (
                    tree.leaves(np.float32(points), self._directions)
                    for tree in self._trees
                )
                rows, leaves = map(np.concatenate, zip(*assignments))
                leaf_lists = pa.ListArray.from_arrays(
                    np.int32(lengths_to_offsets(np.bincount(rows))),
                    leaves[np.argsort(rows)],
                )
                clique_ids = self.cliques(points)
                yield chunk.append_column("leaves", leaf_lists).append_column(
                    "label", pa.array(clique_ids, mask=clique_ids < 0)
                )

    def _parted_share(
        self,
        tree: _ProjectionTree,
        sample: np.ndarray,
        threshold: float,
        rng: np.random.Generator,
    ) -> float:
        """Estimate a tree's miss rate by pairing sampled points with synthetic neighbours at the threshold angle."""
        points = sample[rng.integers(len(sample), size=_TRIAL_POINTS)]
        orthogonal = rng.standard_normal(points.shape)
        orthogonal -= points * np.einsum("ij,ij->i", orthogonal, points)[:, None]
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True) + 1e-30
        neighbours = threshold * points + np.sqrt(1 - threshold**2) * orthogonal
        point_leaves, neighbour_leaves = (
            set(zip(*tree.leaves(np.float32(vectors), self._directions)))
            for vectors in (points, neighbours)
        )
        return 1 - len({row for row, _ in point_leaves & neighbour_leaves}) / (
            len(points) + 1
        )


def _find_dense_centres(points: np.ndarray, threshold: float) -> np.ndarray:
    """Return the normalized centroids of near-duplicate clusters large enough to be detected in a sample."""
    is_near = points @ points.T >= threshold
    centres = [np.zeros((0, points.shape[1]))]
    while (neighbour_counts := is_near.sum(axis=1)).max(initial=0) >= _MIN_DENSE_POINTS:
        in_cluster = is_near[neighbour_counts.argmax()].copy()
        centres.append(l2_normalize(points[in_cluster].mean(axis=0, keepdims=True)))
        is_near[:, in_cluster] = False
    return np.vstack(centres)


def find_near_duplicate_vectors(
    vectors: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Cluster near-duplicate vectors, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    ``n_links`` is the number of direct links and ``component_id`` is the smallest id in the connected component.
    Links are verified in double precision. A row has no links and is kept if its id is null or its vector is null,
    zero, not of the most common dimension, or has a null or non-finite component. Duplicate rows count as separate
    vectors. Other columns are ignored.
    """
    if not 0 < settings.threshold <= 1:
        raise ValueError("The threshold is a cosine above 0")
    spark = vectors.sparkSession
    df = vectors.select(col("vec_id").cast("long"), "embedding")
    dimension, _ = most_common_dimension(df)
    valid_df = df.filter(is_valid_vector(dimension))
    with Workspace(spark) as workspace:
        distinct_df = valid_df.groupBy("embedding").agg(
            F.min("vec_id").alias("vec_id"), count("*").alias("copies")
        )
        distinct_df = workspace.materialize(
            distinct_df.withColumn("node", monotonically_increasing_id())
        )
        sample = l2_normalize(
            sample_matrix(distinct_df, settings.sample_size, dimension, settings.seed)
        )
        forest = ProjectionForest(sample, distinct_df.count(), settings)
        if forest.miss_rate > settings.miss_rate:
            log.warning(
                "The forest misses pairs at the threshold at a rate of %.2g",
                forest.miss_rate,
            )
        schema = StructType(
            [
                *distinct_df.schema,
                *StructType.fromDDL("leaves ARRAY<BIGINT>, label BIGINT"),
            ]
        )
        routed_df = workspace.materialize(distinct_df.mapInArrow(forest.route, schema))
        link_summaries = workspace.materialize(
            _summarize_leaf_links(routed_df, settings, workspace).unionByName(
                _summarize_clique_links(routed_df)
            )
        )
        roots = connected_components(link_summaries.select("vec_id", "root")).toDF(
            "vec_id", "root"
        )
        link_counts = link_summaries.groupBy("node").agg(
            F.sum("n_links").alias("n_links")
        )
        embedding_components = (
            distinct_df.join(link_counts, "node", "left")
            .join(roots, "vec_id", "left")
            .select(
                "embedding",
                (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
                coalesce("root", "vec_id").alias("component_id"),
            )
        )
        clustered_df = lookup_join(valid_df, embedding_components, "embedding").select(
            "vec_id", "n_links", "component_id"
        )
        result = clustered_df.union(
            df.filter(~is_valid_vector(dimension)).select("vec_id", lit(0), "vec_id")
        )
        return materialize(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )


def _summarize_leaf_links(
    routed_df: DataFrame, settings: ForestSettings, workspace: Workspace
) -> DataFrame:
    members = routed_df.withColumn("group", explode("leaves")).withColumn(
        "weight", lit(1)
    )
    block_plan = workspace.materialize(plan_blocks(members, 2 * settings.leaf_size))
    return assign_all_pairs_tiles(members, block_plan).mapInArrow(
        partial(_compare_tiles, threshold=settings.threshold), _LINK_SUMMARY_SCHEMA
    )


def _summarize_clique_links(routed_df: DataFrame) -> DataFrame:
    members = routed_df.filter(col("label").isNotNull())
    cliques = members.groupBy("label").agg(
        F.min("vec_id").alias("root"), F.sum("copies").alias("size")
    )
    n_links = (col("size") - col("copies")).alias("n_links")
    return lookup_join(members, cliques, "label").select(
        "node", "vec_id", "root", n_links
    )


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Yield each linked vector's link count and smallest reachable id, using only the links owned by each tile."""
    for tile in groups(batches, TILE_KEYS):
        points = l2_normalize(to_matrix(tile["embedding"]))
        adjacency = (points @ points.T >= threshold) & candidate_pair_mask(tile)
        adjacency |= adjacency.T
        linked_indices = np.flatnonzero(adjacency.any(axis=1))
        if len(linked_indices):
            linked_indices = linked_indices[
                np.argsort(tile["vec_id"].to_numpy()[linked_indices])
            ]
            rows = tile.take(linked_indices)
            row_indices, _, leaves = unnest(rows["leaves"])
            is_earlier_leaf = leaves < tile["group"][0].as_py()
            owned_links = adjacency[np.ix_(linked_indices, linked_indices)] & (
                count_set_overlaps(
                    len(rows), row_indices[is_earlier_leaf], leaves[is_earlier_leaf]
                )
                == 0
            )
            summary = rows.select(["node", "vec_id"])
            summary = summary.append_column(
                "root",
                rows["vec_id"].take(
                    label_components(len(rows), *np.nonzero(owned_links))
                ),
            )
            yield summary.append_column(
                "n_links", pa.array(owned_links @ rows["copies"].to_numpy())
            ).filter(owned_links.any(axis=1))
