"""Approximate nearest neighbour search with a permutation index (Chavez et al. 2008; Amato and Savino 2008).

Nearby vectors rank a set of pivots in nearly the same order. Each vector is represented by its nearest pivots in order
of distance and added to the posting lists (inverted files) of the first few. A query probes the lists of its own
nearest pivots, ranks the postings by Spearman's footrule distance, and reranks the top candidates by exact distance.

Only probed posting lists are shuffled, and duplicate vectors are pruned to the few that can appear in a result.
"""

import json
import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    dense_rank,
    explode,
    from_json,
    greatest,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from graftline.llm.arrays import to_list_array, to_matrix
from graftline.llm.vectors import most_common_dimension, is_valid_vector, sample_matrix
from graftline.operators.frames import create_local_dataframe
from graftline.operators.joins import lookup_join
from graftline.sources.scratch import materialize, create_scratch_path

log = logging.getLogger(__name__)

_NEIGHBOUR_SCHEMA = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
_PIVOT_SCHEMA = "pivot INT, embedding ARRAY<DOUBLE>"
_MIN_PIVOTS, _MAX_PIVOTS = 128, 2**13
_INITIAL_RERANK_FRACTION = 0.2
_BATCH_SIZE = 512


class SearchResult(NamedTuple):
    """The neighbours, measured recall, number of posting lists probed per query and fraction of each list reranked."""

    neighbours: DataFrame
    recall: float
    probes: int
    reranked: float


@dataclass(frozen=True)
class PermutationIndex:
    """Rows of ``vec_id``, ``embedding`` and ``permutation``, each indexed under its ``posted`` nearest pivots."""

    pivots: np.ndarray
    rows: DataFrame
    posted: int = 4
    block_rows: int = 2048

    def search(
        self, queries: DataFrame, k: int = 10, recall: float = 0.95, n_trials: int = 256
    ) -> SearchResult:
        """Find each query's ``k`` nearest neighbours as ``query_id``, ``rank``, ``vec_id`` and Euclidean ``score``.

        Up to ``n_trials`` trial queries are also run by brute force to get ground truth. This sets the initial probe
        count, and the search is widened until their recall reaches ``recall``. A query never matches its own id, and
        ties are broken by the smaller id. Query rows that :func:`build_index` would drop are ignored, and duplicate
        rows count once.
        """
        queries_df = _with_permutation(queries, self.pivots)
        indexed_df = self._contenders(k)
        trials = (
            queries_df.orderBy(xxhash64("vec_id"), "embedding")
            .limit(n_trials)
            .toArrow()
        )
        ground_truth = self._exact(trials, k)
        n_probes = self._probes_for(ground_truth, trials, (1 + recall) / 2)
        reranked = _INITIAL_RERANK_FRACTION
        while True:
            neighbours = materialize(
                _top_k_neighbours(
                    self._candidates(indexed_df, queries_df, k, n_probes, reranked), k
                )
            )
            measured_recall = _compute_recall(neighbours, ground_truth)
            log.info(
                "Recall %.3f from %d of %d files",
                measured_recall,
                n_probes,
                len(self.pivots),
            )
            if measured_recall >= recall or (
                n_probes >= len(self.pivots) and reranked >= 1
            ):
                return SearchResult(neighbours, measured_recall, n_probes, reranked)
            n_probes = ceil(1.25 * n_probes)
            reranked = 2 * reranked

    def search_like(
        self, previous: SearchResult, queries: DataFrame, k: int = 10
    ) -> DataFrame:
        """Search with the probe count and rerank fraction of a previous result, skipping brute-force calibration."""
        queries_df = _with_permutation(queries, self.pivots)
        return _top_k_neighbours(
            self._candidates(
                self._contenders(k), queries_df, k, previous.probes, previous.reranked
            ),
            k,
        )

    def _contenders(self, k: int) -> DataFrame:
        """Return the indexed rows, pruning duplicate vectors that cannot be in any query's top ``k``.

        Ties are broken by the smaller id, so only the ``k`` smallest ids of a vector can qualify, plus one in case the
        query's own id is among them. This limits skew: otherwise, if one vector made up a third of the table, every
        copy would be compared with a third of the queries.
        """
        hashed_df = self.rows.withColumn("content", xxhash64("embedding"))
        hot_keys = materialize(
            hashed_df.groupBy("content").count().filter(col("count") > k + 1)
        )
        if hot_keys.isEmpty():
            return self.rows
        row_number = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        duplicates = (
            lookup_join(hashed_df, hot_keys, "content", "left_semi")
            .distinct()
            .withColumn("place", row_number)
        )
        capped_df = duplicates.filter(col("place") <= k + 1).drop("place")
        return (
            lookup_join(hashed_df, hot_keys, "content", "left_anti")
            .unionByName(materialize(capped_df))
            .drop("content")
        )

    def _exact(self, trials: pa.Table, k: int) -> pa.Table:
        """Return the exact neighbours of a bounded set of queries, with their posting list ids in ``files``."""
        scan = partial(_brute_force_search, trials=trials, k=k, posted=self.posted)
        return _top_k_neighbours(
            self.rows.mapInArrow(scan, f"{_NEIGHBOUR_SCHEMA}, files ARRAY<SMALLINT>"), k
        ).toArrow()

    def _probes_for(
        self, ground_truth: pa.Table, trials: pa.Table, coverage: float
    ) -> int:
        """Return the probe count needed to reach a ``coverage`` fraction of the trial queries' true neighbours."""
        if not len(ground_truth):
            return 1
        pivot_ranks = np.argsort(
            _nearest_pivots(
                to_matrix(trials["embedding"]), self.pivots, len(self.pivots)
            ),
            axis=1,
        )
        row_by_id = {
            vec_id: row for row, vec_id in enumerate(trials["vec_id"].to_pylist())
        }
        query_rows = np.array(
            [row_by_id[query_id] for query_id in ground_truth["query_id"].to_pylist()]
        )
        required_probes = (
            pivot_ranks[
                query_rows[:, None], to_matrix(ground_truth["files"], np.int64)
            ].min(axis=1)
            + 1
        )
        return int(np.quantile(required_probes, coverage, method="higher"))

    def _candidates(
        self,
        indexed_df: DataFrame,
        queries_df: DataFrame,
        k: int,
        n_probes: int,
        reranked: float,
    ) -> DataFrame:
        """Return each query's top candidates from each posting list it probes.

        Each pivot's postings and queries are split into blocks to limit skew.
        """
        postings = indexed_df.withColumn(
            "pivot", explode(F.slice("permutation", 1, self.posted))
        )
        probes_df = queries_df.withColumn(
            "pivots", _permutation_column(self.pivots, n_probes)
        )
        probes_df = probes_df.withColumn("pivot", explode("pivots")).drop("pivots")
        n_posting_blocks = self._n_blocks(postings)
        n_query_blocks = self._n_blocks(probes_df)

        def group_by_block(
            df: DataFrame,
            block_col: str,
            n_blocks: Column,
            other_block_col: str,
            n_other_blocks: Column,
        ):
            df = df.filter(n_other_blocks > 0).withColumn(
                block_col, pmod(F.hash("vec_id"), greatest(n_blocks, lit(1)))
            )
            df = df.withColumn(
                other_block_col, explode(sequence(lit(0), n_other_blocks - 1))
            )
            return df.groupBy("pivot", "file_block", "queue_block")

        posting_groups = group_by_block(
            postings, "file_block", n_posting_blocks, "queue_block", n_query_blocks
        )
        query_groups = group_by_block(
            probes_df, "queue_block", n_query_blocks, "file_block", n_posting_blocks
        )
        rank_block = partial(
            _rank_postings, n_pivots=len(self.pivots), k=k, reranked=reranked
        )
        return posting_groups.cogroup(query_groups).applyInArrow(
            lambda file, queue: rank_block(file, queue), _NEIGHBOUR_SCHEMA
        )

    def _n_blocks(self, df: DataFrame) -> Column:
        row_counts = dict(df.groupBy("pivot").count().collect())
        block_counts = [
            ceil(row_counts.get(pivot, 0) / self.block_rows)
            for pivot in range(len(self.pivots))
        ]
        return from_json(lit(json.dumps(block_counts)), "ARRAY<INT>")[col("pivot")]


def build_index(
    vectors: DataFrame, folder: str | None = None, seed: int = 0
) -> PermutationIndex:
    """Build an index over ``vec_id`` and ``embedding`` and write it to a new folder, by default in scratch space.

    Pivots are sampled from the rows, targeting twice the square root of the row count, clamped between 128 and 8,192.
    A row is dropped if its id is null or its vector is null, zero, not of the most common dimension, or has a null or
    non-finite component. Other columns are ignored. Searching an empty index returns no results.
    """
    spark = vectors.sparkSession
    df = vectors.select("vec_id", "embedding")
    folder = folder or create_scratch_path(spark)
    dimension, n_rows = most_common_dimension(df)
    n_pivots = min(max(2 * isqrt(n_rows), _MIN_PIVOTS), _MAX_PIVOTS)
    pivots = _farthest_first_sample(
        sample_matrix(
            df.filter(is_valid_vector(dimension)), 2 * n_pivots, dimension, seed
        ),
        n_pivots,
    )
    create_local_dataframe(
        spark, enumerate(pivots.tolist()), _PIVOT_SCHEMA
    ).write.parquet(f"{folder}/pivots")
    indexed_df = _with_permutation(df, pivots)
    indexed_df.write.parquet(f"{folder}/rows")
    return PermutationIndex(
        pivots, spark.read.schema(indexed_df.schema).parquet(f"{folder}/rows")
    )


def open_index(spark: SparkSession, folder: str) -> PermutationIndex:
    """Load an index written by :func:`build_index`."""
    pivots = (
        spark.read.parquet(f"{folder}/pivots").toArrow().sort_by("pivot")["embedding"]
    )
    pivots = to_matrix(pivots) if len(pivots) else np.zeros((0, 0))
    return PermutationIndex(pivots, spark.read.parquet(f"{folder}/rows"))


def _farthest_first_sample(sample: np.ndarray, count: int) -> np.ndarray:
    """Select points by farthest-first traversal, so that a large cluster of duplicates yields only one pivot."""
    selected = []
    min_sq_distances = np.full(len(sample), np.inf)
    sq_norms = (sample**2).sum(axis=1)
    while len(selected) < count and min_sq_distances.max(initial=0) > 0:
        selected.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms - 2 * sample @ sample[farthest] + sq_norms[farthest],
        )
        min_sq_distances[farthest] = 0
    return sample[selected]


def _nearest_pivots(points: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    return np.argsort((pivots**2).sum(axis=1) - 2 * points @ pivots.T, axis=1)[
        :, :length
    ].astype(np.int16)


def _permutation_column(pivots: np.ndarray, length: int) -> Column:
    @arrow_udf("array<smallint>")
    def nearest_pivots(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings[start : start + _BATCH_SIZE]
            for start in range(0, len(embeddings), _BATCH_SIZE)
        )
        return to_list_array(
            np.vstack(
                [_nearest_pivots(to_matrix(chunk), pivots, length) for chunk in chunks]
            )
        )

    return nearest_pivots("embedding")


def _with_permutation(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    valid_df = vectors.select(col("vec_id").cast("long"), "embedding").filter(
        is_valid_vector(pivots.shape[1])
    )
    return valid_df.withColumn(
        "permutation", _permutation_column(pivots, _MIN_PIVOTS // 2)
    )


def footrule_distance(
    postings: np.ndarray, queries: np.ndarray, n_pivots: int
) -> np.ndarray:
    """Compute Spearman's footrule distance between every query permutation and every posting permutation.

    A pivot missing from a truncated permutation is ranked one past its end.
    """
    length = queries.shape[1]
    ranks = np.full((n_pivots, len(queries)), length, np.int16)
    ranks[queries, np.arange(len(queries))[:, None]] = np.arange(length)
    max_rank_sums = np.zeros((len(postings), len(queries)), np.int16)
    for position in range(length):
        max_rank_sums += np.maximum(ranks[postings[:, position]], position)
    return 2 * max_rank_sums.T - length * (length - 1)


def _rank_postings(
    file: pa.Table, queue: pa.Table, n_pivots: int, k: int, reranked: float
) -> pa.Table:
    """Shortlist the postings in ``file`` by footrule distance and return the ``k`` nearest per query in ``queue``."""
    if not len(file) or not len(queue):
        return _build_neighbour_table(queue, file, [])
    file = file.sort_by("vec_id")
    distances = footrule_distance(
        to_matrix(file["permutation"], np.int64),
        to_matrix(queue["permutation"], np.int64),
        n_pivots,
    )
    shortlists = np.argsort(distances, axis=1, kind="stable")[
        :, : max(4 * k, ceil(reranked * len(file)))
    ]
    return _build_neighbour_table(
        queue, file, _rerank_shortlists(queue, file, shortlists, k)
    )


def _brute_force_search(
    batches: Iterable[pa.RecordBatch], trials: pa.Table, k: int, posted: int
) -> Iterator[pa.RecordBatch]:
    """Scan every batch, yielding only neighbours within a running upper bound on each query's ``k``-th distance."""
    upper_bounds = np.full(len(trials), np.inf)
    for batch in batches:
        if len(trials):
            points = to_matrix(batch["embedding"])
            relative_distances = (points**2).sum(axis=1) - 2 * to_matrix(
                trials["embedding"]
            ) @ points.T
            matches = []
            for query_idx, rows, scores in _rerank_shortlists(
                trials, batch, np.argsort(relative_distances, axis=1)[:, : 4 * k], k
            ):
                matches.append(
                    (
                        query_idx,
                        rows[scores <= upper_bounds[query_idx]],
                        scores[scores <= upper_bounds[query_idx]],
                    )
                )
                upper_bounds[query_idx] = (
                    min(upper_bounds[query_idx], scores[-1])
                    if len(scores) == k
                    else upper_bounds[query_idx]
                )
            pivot_ids = to_matrix(batch["permutation"], np.int16)[:, :posted]
            pivot_ids = to_list_array(pivot_ids).take(
                np.concatenate([rows for _, rows, _ in matches])
            )
            yield from _build_neighbour_table(trials, batch, matches).append_column(
                "files", pivot_ids
            ).to_batches()


def _rerank_shortlists(
    queries: pa.Table,
    candidates: pa.Table | pa.RecordBatch,
    shortlists: np.ndarray,
    k: int,
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return ``(query index, row indices, exact distances)`` for the ``k`` nearest candidates in each shortlist.

    Shortlists are deduplicated by id, and the query's own id is excluded.
    """
    points = to_matrix(candidates["embedding"])
    ids = np.asarray(candidates["vec_id"])
    matches = []
    query_shortlists = zip(
        np.asarray(queries["vec_id"]), to_matrix(queries["embedding"]), shortlists
    )
    for query_idx, (query_id, query_vector, shortlist) in enumerate(query_shortlists):
        shortlist = shortlist[np.unique(ids[shortlist], return_index=True)[1]]
        shortlist = shortlist[ids[shortlist] != query_id]
        scores = np.sqrt(((points[shortlist] - query_vector) ** 2).sum(axis=1))
        top_k = np.argsort(scores, kind="stable")[:k]
        matches.append((query_idx, shortlist[top_k], scores[top_k]))
    return matches


def _build_neighbour_table(
    queries: pa.Table, candidates: pa.Table | pa.RecordBatch, matches: list[tuple]
) -> pa.Table:
    query_rows = np.repeat(
        np.int64([query_idx for query_idx, *_ in matches]),
        [len(rows) for _, rows, _ in matches],
    )
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_rows),
            "vec_id": candidates["vec_id"].take(
                np.concatenate(
                    [np.zeros(0, np.int64), *(rows for _, rows, _ in matches)]
                )
            ),
            "score": np.concatenate([np.zeros(0), *(scores for *_, scores in matches)]),
        }
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` candidates per query. Spark also applies the rank limit in each task before the shuffle."""
    rank = dense_rank().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ranked = candidates.select("query_id", rank.alias("rank"), *candidates.columns[1:])
    return ranked.filter(col("rank") <= k).dropDuplicates(["query_id", "rank"])


def _compute_recall(neighbours: DataFrame, ground_truth: pa.Table) -> float:
    """Compute recall on the trial queries, counting any result no farther than the farthest true neighbour as a hit."""
    if not len(ground_truth):
        return 1.0
    max_scores = (
        ground_truth.group_by("query_id")
        .aggregate([("score", "max")])
        .select(["query_id", "score_max"])
    )
    trial_results = neighbours.join(
        broadcast(neighbours.sparkSession.createDataFrame(max_scores)), "query_id"
    )
    return trial_results.filter("score <= score_max").count() / len(ground_truth)
