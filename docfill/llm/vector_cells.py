"""Inverted file (IVF) search: vectors are clustered into cells, and each query probes a subset.

Only the centroids are broadcast. A cell's vectors and queries are cogrouped in tiles of bounded
size, so even a skewed cell with a third of the rows or queries is spread across the cluster.
Duplicate vectors are pruned to those that could win a tie-break.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from docfill.llm.ragged import RaggedArray, ragged_arange, lengths_to_offsets
from docfill.workspace import materialize

SAMPLE_ROWS = 65_536
TILE_ROWS = 4_096
QUERY_STRIDE = 50

_SAMPLED_ROWS_PER_CELL = 16
_EXTRA_SAMPLE_ROWS = 64
_KMEANS_ITERATIONS = 10
_ROWS_PER_BATCH = 1_024
_MIN_CHUNK_SIZE = 128


def filter_finite_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` (``embedding`` cast to doubles) for the valid rows.

    A row is valid if it has a non-null id and a non-empty embedding with only finite components.
    """
    vector = col("embedding").cast("array<double>")
    is_valid = (F.size(vector) > 0) & forall(vector, lambda x: F.abs(x) < math.inf)
    return df.filter(is_valid & isnotnull("vec_id")).select(
        col("vec_id").cast("bigint"), vector.alias("vector")
    )


def most_common_dimension(vectors: DataFrame) -> int:
    """Return the most common vector dimension (the smallest on ties), or 0 for empty input."""
    dimension_counts = vectors.groupBy(F.size("vector").alias("length")).count()
    most_common = dimension_counts.orderBy(desc("count"), "length").first()
    return most_common["length"] if most_common else 0


def deduplicate_vectors(vectors: DataFrame, dimension: int) -> DataFrame:
    """Filter to the given ``dimension`` and deduplicate by id, keeping the smallest vector."""
    valid_vectors = vectors.filter(F.size("vector") == dimension)
    return valid_vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def sample_vectors(
    vectors: DataFrame, row_count: int, limit: int, seed: int
) -> pa.Table:
    """Sample at most ``limit`` rows deterministically by hashing their ids."""
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), max(row_count, 1))
    sample = vectors.select("vec_id", "vector").filter(
        sample_key < limit + _EXTRA_SAMPLE_ROWS
    )
    return sample.orderBy(sample_key, "vec_id").limit(limit).toArrow()


def sample_for_centroids(
    vectors: DataFrame, row_count: int, limit: int, seed: int
) -> np.ndarray:
    """Sample as many rows as :func:`fit_centroids` needs, up to ``limit``."""
    sample_size = 2 * _SAMPLED_ROWS_PER_CELL * math.isqrt(row_count)
    return to_matrix(
        sample_vectors(vectors, row_count, min(sample_size, limit), seed)["vector"]
    )


def fit_centroids(sample: np.ndarray, row_count: int) -> np.ndarray:
    """Fit about ``sqrt(row_count)`` centroids to ``sample`` using spherical k-means."""
    cell_count = max(
        1, min(math.isqrt(row_count), len(sample) // _SAMPLED_ROWS_PER_CELL)
    )
    centroids = sample[:cell_count]
    for _ in range(_KMEANS_ITERATIONS):
        batches = np.array_split(sample, len(sample) // _ROWS_PER_BATCH + 1)
        nearest = np.concatenate(
            [(batch @ centroids.T).argmax(axis=1) for batch in batches]
        )
        sums = np.stack(
            [np.bincount(nearest, column, cell_count) for column in sample.T], axis=1
        )
        centroids = np.where(
            sums.any(axis=1, keepdims=True), normalize_rows(sums), centroids
        )
    return centroids


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def rescale_rows(rows: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def normalize_rows(rows: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving zero rows unchanged."""
    rows = rescale_rows(rows)
    norms = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(norms > 0, norms, 1)


def apply_vector_udf(
    func: Callable[..., pa.Array], result_type: str, *extra_cols: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, passing ``vector`` as a matrix and ``extra_cols`` as arrays."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                vectors, *columns = batch[start : start + _ROWS_PER_BATCH].flatten()
                yield func(
                    to_matrix(vectors), *(column.to_numpy() for column in columns)
                )

    return arrow_udf(process_batches, result_type)(struct("vector", *extra_cols))


def cell_sizes(df: DataFrame, cell_count: int) -> np.ndarray:
    sizes = np.zeros(cell_count, np.int64)
    for cell, size in df.groupBy("cell").count().collect():
        sizes[cell] = size
    return sizes


def rank_cells(similarities: np.ndarray) -> np.ndarray:
    """Return each query's cells in probe order, most similar first."""
    return np.argsort(-similarities, axis=1, kind="stable")


def select_initial_cells(
    similarities: np.ndarray, sizes: np.ndarray, k: int
) -> pa.Array:
    """Select enough of each query's nearest cells to cover ``k`` rows besides the query itself."""
    order = rank_cells(similarities)
    return cell_lists(order, np.cumsum(sizes[order], axis=1) - sizes[order] <= k)


def cell_lists(cells: np.ndarray, mask: np.ndarray) -> pa.Array:
    cells = np.broadcast_to(cells, mask.shape)
    return RaggedArray(
        cells[mask].astype(np.int32), lengths_to_offsets(mask.sum(axis=1))
    ).to_lists()


def search_cells(
    vectors: DataFrame,
    cell_count: int,
    queries: DataFrame,
    scan: Callable[[pa.Table, pa.Table], pa.Table],
    extra_cells: Column,
    k: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    A query first probes its initial ``cells``. The k-th best score becomes its threshold (``bar``),
    which ``extra_cells`` uses to select more cells to probe and ``scan`` uses to prune candidates.
    """
    vectors = materialize(contenders(vectors, k), "contenders")
    sizes = cell_sizes(vectors, cell_count)
    queries = materialize(queries, "queries")
    initial_matches = _top_k_per_query(
        _scan_tiles(vectors, sizes, queries, scan, tile_rows), k
    )
    initial_matches = materialize(initial_matches, "home-neighbours")
    thresholds = initial_matches.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("bar")
    )
    extra_probes = queries.drop("bar").join(thresholds, "vec_id")
    extra_probes = extra_probes.withColumn("cells", array_except(extra_cells, "cells"))
    extra_matches = _scan_tiles(
        vectors, sizes, materialize(extra_probes, "queries"), scan, tile_rows
    )
    return _top_k_per_query(extra_matches.unionByName(initial_matches.drop("rank")), k)


def contenders(vectors: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Ties between identical vectors go to the smaller id, so only the first ``k + 1`` are needed,
    even if the query is one of them. Each task applies this limit before the shuffle.
    """
    # Leading with the hash lets the sort skip most full-vector comparisons.
    window = Window.partitionBy(xxhash64("vector"), "cell", "vector").orderBy("vec_id")
    ranked = vectors.withColumn("copy", row_number().over(window))
    return ranked.filter(col("copy") <= k + 1).drop("copy")


def _scan_tiles(
    vectors: DataFrame,
    sizes: np.ndarray,
    queries: DataFrame,
    scan: Callable[[pa.Table, pa.Table], pa.Table],
    tile_rows: int,
) -> DataFrame:
    probes = queries.select("vec_id", "vector", "bar", explode("cells").alias("cell"))
    probe_counts = cell_sizes(probes, len(sizes))

    # Square tiles minimize row replication. No tile is much larger than that of the median cell.
    tile_size = min(
        int(max(2 * np.median(sizes), 2 * np.median(probe_counts), _MIN_CHUNK_SIZE)),
        tile_rows,
    )
    tile_counts = {
        "across": -(-sizes.astype(np.int64) // tile_size),
        "down": -(-probe_counts // tile_size),
    }

    # The grid has one row per centroid, so its size is bounded by the sample size.
    grid = pa.table({"cell": np.arange(len(sizes), dtype=np.int32), **tile_counts})
    grid = grid.filter((sizes > 0) & (probe_counts > 0))

    def assign_tiles(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        return (
            df.join(broadcast(df.sparkSession.createDataFrame(grid)), "cell")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), salt_col))
            .withColumn(replica_col, explode(sequence(lit(0), col(replica_col) - 1)))
        )

    score_type = queries.schema["bar"].dataType.simpleString()

    def scan_tile(tile_vectors: pa.Table, tile_queries: pa.Table) -> pa.Table:
        if len(tile_vectors) and len(tile_queries):
            return scan(tile_vectors, tile_queries)
        empty = tile_queries.slice(0, 0)
        return build_match_table(empty["vec_id"], empty["vec_id"], empty["bar"])

    tile_keys = "cell", "across", "down"
    return (
        assign_tiles(vectors, "across", "down")
        .groupBy(*tile_keys)
        .cogroup(assign_tiles(probes, "down", "across").groupBy(*tile_keys))
        .applyInArrow(scan_tile, f"query_id bigint, vec_id bigint, score {score_type}")
    )


def _top_k_per_query(matches: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` matches per query. Spark also applies the limit per task, pre-shuffle."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(col("rank") <= k)


def build_match_table(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})


class TopKTracker:
    """Tracks the top ``k`` matches and minimum qualifying score (``bars``) per query in a tile."""

    def __init__(self, tile_queries: pa.Table, k: int) -> None:
        self.bars = tile_queries["bar"].to_numpy().copy()
        self._query_ids = tile_queries["vec_id"].to_numpy()
        self._k = k
        self._held = np.zeros(0, np.int64), np.zeros(0, np.int64), self.bars[:0]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Add candidates. ``queries`` indexes the tile's query rows; ties go to the smaller id."""
        meets_threshold = scores >= self.bars[queries]
        if not meets_threshold.any():
            return
        candidates = (
            queries[meets_threshold],
            ids[meets_threshold],
            scores[meets_threshold],
        )
        queries, ids, scores = map(
            np.concatenate, zip(self._held, candidates, strict=True)
        )
        order = np.lexsort((~ids, scores, ~queries))[::-1]
        ranks = ragged_arange(np.bincount(queries)).values
        kth_best = order[ranks == self._k - 1]
        top_k = order[ranks < self._k]
        self.bars[queries[kth_best]] = scores[kth_best]
        self._held = queries[top_k], ids[top_k], scores[top_k]

    def table(self) -> pa.Table:
        queries, ids, scores = self._held
        return build_match_table(self._query_ids[queries], ids, scores)


def empty_matches(df: DataFrame, score_type: str) -> DataFrame:
    columns = {
        "query_id": "bigint",
        "rank": "int",
        "vec_id": "bigint",
        "score": score_type,
    }
    return df.limit(0).select(
        *(lit(0).cast(dtype).alias(name) for name, dtype in columns.items())
    )


def select_report_queries(embeddings: DataFrame) -> DataFrame:
    """Select the rows used as queries in the search reports."""
    return embeddings.filter(col("vec_id") % QUERY_STRIDE == 0)
