"""Approximate nearest neighbour search by Euclidean distance, using learned partitions (see ``routing``).

Each vector is stored in its most probable partition. A query probes its top few partitions and reranks the candidates by
exact distance. The number of probes needed depends on the data, so it is tuned on recall measured against brute force.
To handle skew, partitions and their queries are split into tiles of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelworks.llm.arrays import lengths_to_offsets
from reelworks.llm.batches import map_batches, prepare_workers
from reelworks.llm.routing import PartitionRouter
from reelworks.llm.sampling import bounded_sample
from reelworks.scratch import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double, partition bigint"
_SAMPLE_ROWS_PER_PARTITION = 32
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class PartitionIndex:
    """Partitioned vector index.

    ``rows`` is a materialized table of ``vec_id``, ``embedding`` and ``partition``; ``sizes`` holds the row count of
    each partition.
    """

    rows: DataFrame
    router: PartitionRouter
    sizes: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        max_training_rows: int = 10_000,
        partitions: int | None = None,
    ) -> PartitionIndex:
        """Index all rows of ``vec_id`` and ``embedding``, with a router fitted on at most ``max_training_rows``.

        The partition count defaults to half the square root of the row count and is limited by the sample size. Rows
        are dropped if their id is null, or their vector is null, zero, not of the most common length, or has a null
        or non-finite component. Other columns are ignored.
        """
        valid = _filter_valid_vectors(vectors)
        length_counts = valid.groupBy(F.size("embedding").alias("length")).count()
        dimensions, count = length_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        valid = valid.filter(F.size("embedding") == dimensions)
        sample_table = (
            bounded_sample(valid.select("embedding"), max_training_rows)
            .toArrow()
            .sort_by("draw")
        )
        sample = (
            _to_matrix(sample_table["embedding"])
            if len(sample_table)
            else np.zeros((1, dimensions))
        )
        partitions = max(
            min(
                partitions or math.isqrt(count) // 2,
                len(sample) // _SAMPLE_ROWS_PER_PARTITION,
            ),
            1,
        )
        router = PartitionRouter.fit(sample, partitions)

        prepare_workers(vectors.sparkSession)
        rows = materialize(
            valid.withColumn(
                "partition",
                _apply_embedding_udf(lambda x: pa.array(router.home(x)), "bigint"),
            )
        )
        return cls(rows, router, _count_by_partition(rows, partitions))

    def recall_by_probes(
        self, queries: DataFrame, k: int = 10, max_queries: int = 200
    ) -> np.ndarray:
        """Measure recall@k for 1, 2, ... probes against brute-force search on at most ``max_queries`` queries."""
        sample_table = (
            bounded_sample(self._fitting(queries), max_queries)
            .toArrow()
            .sort_by("draw")
        )
        if not len(sample_table) or not self.sizes.any():
            return np.ones(len(self.sizes))
        ids, first_indices = np.unique(
            sample_table["vec_id"].to_numpy(), return_index=True
        )
        vectors = _to_matrix(sample_table["embedding"])[first_indices]

        def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _exact_knn(ids, vectors, pa.table(batch), k).to_batches()

        exact = _top_k_matches(map_batches(self.rows, scan, _MATCH_SCHEMA), k).toArrow()
        if not len(exact):
            return np.ones(len(self.sizes))
        probe_ranks = np.argsort(self.router.ranking(vectors), axis=1)
        hit_ranks = probe_ranks[
            np.searchsorted(ids, exact["query_id"].to_numpy()),
            exact["partition"].to_numpy(),
        ]
        return np.cumsum(np.bincount(hit_ranks, minlength=len(self.sizes))) / len(
            hit_ranks
        )

    def search(
        self, queries: DataFrame, probes: int, k: int = 10, tile_rows: int = 8192
    ) -> DataFrame:
        """Return each query's top ``k``: ``query_id``, one-based ``rank``, ``vec_id`` and ``score`` (exact distance).

        Queries have the same schema and validity rules as indexed rows. Self-matches are excluded, ties go to the
        smaller id, and duplicate ids count once, at their minimum distance. A query probes additional partitions if
        the first ``probes`` contain too few rows.
        """
        router, sizes = self.router, self.sizes

        def route(vectors: np.ndarray) -> pa.ListArray:
            ranking = router.ranking(vectors)
            rows_before = np.cumsum(sizes[ranking], axis=1) - sizes[ranking]
            probed = ((np.arange(len(sizes)) < probes) | (rows_before <= k)) & (
                sizes[ranking] > 0
            )
            return pa.ListArray.from_arrays(
                lengths_to_offsets(probed.sum(axis=1)).astype(np.int32), ranking[probed]
            )

        def rerank(query_tile: pa.Table, index_tile: pa.Table) -> pa.Table:
            return _exact_knn(
                query_tile["vec_id"].to_numpy(),
                _to_matrix(query_tile["embedding"]),
                index_tile,
                k,
            )

        routed = materialize(
            self._fitting(queries).withColumn(
                "partitions", _apply_embedding_udf(route, "array<bigint>")
            )
        )
        exploded = routed.select(
            "vec_id", "embedding", F.explode("partitions").alias("partition")
        )
        row_blocks = _blocks(sizes, tile_rows)
        query_blocks = _blocks(_count_by_partition(exploded, len(sizes)), tile_rows)
        query_rows = exploded.withColumn(
            "across", _assign_block(query_blocks)
        ).withColumn("down", _explode_blocks(row_blocks))
        index_rows = self.rows.withColumn(
            "across", _explode_blocks(query_blocks)
        ).withColumn("down", _assign_block(row_blocks))
        tile_key = ["partition", "across", "down"]
        matches = (
            query_rows.groupBy(*tile_key)
            .cogroup(index_rows.groupBy(*tile_key))
            .applyInArrow(rerank, _MATCH_SCHEMA)
        )
        return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == len(self.router.weights)
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 10, recall: float = 0.96
) -> DataFrame:
    """Index the vectors, and search with the fewest ``probes`` whose ``measured_recall`` reaches ``recall``.

    Both are added as columns to the output of ``PartitionIndex.search``. The result is empty if either input is empty.
    """
    index = PartitionIndex.build(vectors)
    recalls = index.recall_by_probes(queries, k)
    probes = int(np.argmax(recalls >= recall)) + 1
    metrics = {
        "probes": F.lit(probes),
        "measured_recall": F.lit(float(recalls[probes - 1])),
    }
    return index.search(queries, probes, k).withColumns(metrics)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return vectors.filter(is_valid).select(F.col("vec_id").cast("bigint"), "embedding")


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    values = pc.list_flatten(embeddings).to_numpy().astype(np.float64)
    return values.reshape(len(embeddings), len(values) // max(len(embeddings), 1))


def _apply_embedding_udf(
    func: Callable[[np.ndarray], pa.Array], return_type: str
) -> Column:
    def apply(embeddings: pa.Array) -> pa.Array:
        return func(_to_matrix(embeddings))

    return F.arrow_udf(apply, return_type)("embedding")


def _count_by_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _blocks(counts: np.ndarray, tile_rows: int) -> Column:
    return F.lit((-(-counts // tile_rows)).tolist())[F.col("partition").cast("int")]


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.hash("vec_id", "embedding"), num_blocks)


def _explode_blocks(num_blocks: Column) -> Column:
    return F.explode(F.when(num_blocks > 0, F.sequence(F.lit(0), num_blocks - 1)))


def _exact_knn(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest distinct ids in ``rows``.

    A matrix product prunes rows that are farther than the k-th nearest by more than its rounding error. Exact distances
    for the remaining candidates are computed from the vector differences.
    """
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows["embedding"])
    squared_norms = np.square(vectors).sum(axis=1)
    kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
    match_query_ids = [np.empty(0, np.int64)]
    match_indices = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    for start in range(0, len(queries) if len(rows) else 0, _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        estimates = squared_norms - 2 * queries[batch] @ vectors.T
        error_bounds = 1e-12 * (
            squared_norms + np.square(queries[batch]).sum(axis=1, keepdims=True)
        )
        candidate_masks = (
            estimates - error_bounds
            <= np.partition(estimates + error_bounds, kth, axis=1)[:, [kth]]
        )
        for query_id, query, mask in zip(
            query_ids[batch], queries[batch], candidate_masks, strict=True
        ):
            candidates = np.flatnonzero(mask & (ids != query_id))
            distances = np.sqrt(np.square(vectors[candidates] - query).sum(axis=1))
            order = np.lexsort((ids[candidates], distances))
            top_k = order[
                np.sort(np.unique(ids[candidates[order]], return_index=True)[1])[:k]
            ]
            match_query_ids.append(np.full(len(top_k), query_id))
            match_indices.append(candidates[top_k])
            scores.append(distances[top_k])
    idx = np.concatenate(match_indices)
    columns = [
        np.concatenate(match_query_ids),
        ids[idx],
        np.concatenate(scores),
        rows["partition"].to_numpy()[idx],
    ]
    return pa.table(columns, names=["query_id", "vec_id", "score", "partition"])


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicated by ``vec_id``.

    The first ranking lets each task keep only its local top ``k`` before the shuffle.
    """
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    candidates = matches.withColumn("rank", F.dense_rank().over(rank_window)).filter(
        F.col("rank") <= k
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score"), F.min_by("partition", "score").alias("partition")
    )
    return deduplicated.withColumn("rank", F.row_number().over(rank_window))
