"""Approximate nearest neighbour search by cosine similarity, with adaptive dimension sampling.

Vectors are stored in inverted lists, one per centroid. To scan a list, its vectors are
L2-normalised, randomly rotated and split into column blocks. After the rotation, the first d of D
dimensions account for a Beta(d/2, (D-d)/2) fraction of any squared distance. After each block, a
hypothesis test therefore prunes candidates whose partial distance is too large for them to be in
the query's top k. The remaining candidates are scored by exact cosine on the original vectors.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, exists, lit, row_number

from docfill.llm import vector_cells as cells
from docfill.llm.corpus import read_table
from docfill.llm.tasks import share
from docfill.llm.vector_cells import apply_vector_udf, to_matrix, normalize_rows
from docfill.workspace import materialize

log = logging.getLogger(__name__)

BLOCK_COLUMNS = 16
TARGET_RECALL = 0.98

# Prune a candidate once its partial distance is this many standard deviations too large.
_CRITICAL_VALUE = 3.0

# Allows for float32 rounding error in squared distances, so that it never causes ties to be pruned.
_ROUNDING_TOLERANCE = 1e-5

_CALIBRATION_QUERIES = 256
_PAIRS_PER_BATCH = 1 << 17


class AdaptiveScanIndex:
    """An inverted file (IVF) index over all valid rows of a table with ``vec_id`` and ``embedding``.

    A row is excluded if its id or vector is null, or if the vector is zero, contains a null or
    non-finite component, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the smallest vector. Other columns are ignored. Only the centroids are fitted on a
    sample, of at most ``sample_rows`` rows.
    """

    def __init__(
        self, embeddings: DataFrame, sample_rows: int = cells.SAMPLE_ROWS, seed: int = 0
    ) -> None:
        vectors = _filter_nonzero_vectors(embeddings)
        self.length = cells.most_common_dimension(vectors)
        if not self.length:
            return
        vectors = materialize(
            cells.deduplicate_vectors(vectors, self.length), "vectors"
        )
        row_count = vectors.count()
        sample = cells.sample_for_centroids(vectors, row_count, sample_rows, seed)
        self._trial = cells.sample_vectors(
            vectors, row_count, _CALIBRATION_QUERIES, seed + 1
        )
        centroids = cells.fit_centroids(normalize_rows(sample), row_count)
        rotation = np.linalg.qr(
            np.random.default_rng(seed).normal(size=(self.length,) * 2)
        ).Q
        self._centres = centroids_bc = share(embeddings.sparkSession, centroids)
        self._rotation = share(embeddings.sparkSession, rotation)

        def assign_nearest_centroid(rows: np.ndarray) -> pa.Array:
            return pa.array(
                (normalize_rows(rows) @ centroids_bc.value.T).argmax(axis=1), pa.int32()
            )

        inverted_lists = vectors.withColumn(
            "cell", apply_vector_udf(assign_nearest_centroid, "int")
        )
        self._members = materialize(inverted_lists, "inverted-lists")
        self._sizes = cells.cell_sizes(self._members, len(centroids))

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        num_probes: int | None = None,
        tile_rows: int = cells.TILE_ROWS,
    ) -> DataFrame:
        """Find the approximate top ``k`` for each valid query, or all other rows if there are fewer.

        Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the cosine ``score``. Self-matches
        are excluded, and ties go to the smaller id. Each query probes its ``num_probes`` nearest
        lists, defaulting to the result of :meth:`probes_for`. Empty inputs produce no rows.
        """
        if not self.length:
            return cells.empty_matches(queries, "double")
        centroids_bc = self._centres
        rotation_bc = self._rotation
        sizes = self._sizes
        num_probes = num_probes or self.probes_for(k)

        def get_initial_cells(rows: np.ndarray) -> pa.Array:
            return cells.select_initial_cells(
                normalize_rows(rows) @ centroids_bc.value.T, sizes, k
            )

        def get_probe_cells(rows: np.ndarray) -> pa.Array:
            order = cells.rank_cells(normalize_rows(rows) @ centroids_bc.value.T)[
                :, :num_probes
            ]
            return cells.cell_lists(order, sizes[order] > 0)

        def scan(candidates: pa.Table, cell_queries: pa.Table) -> pa.Table:
            return _scan_inverted_list(candidates, cell_queries, rotation_bc.value, k)

        query_df = cells.deduplicate_vectors(
            _filter_nonzero_vectors(queries), self.length
        ).withColumns(
            {
                "bar": lit(-math.inf),
                "cells": apply_vector_udf(get_initial_cells, "array<int>"),
            }
        )
        probe_cells = apply_vector_udf(get_probe_cells, "array<int>")
        return cells.search_cells(
            self._members, len(sizes), query_df, scan, probe_cells, k, tile_rows
        )

    def probes_for(self, k: int, recall: float = TARGET_RECALL) -> int:
        """Estimate how many lists to probe to reach ``recall``, using 256 calibration queries.

        Ground truth comes from a brute-force search, so the result adapts to the data: few lists
        when the vectors are clustered, and most of them when they are not.
        """
        queries = self._trial
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        true_neighbours = (
            self._members.mapInArrow(
                partial(_brute_force, queries=queries, k=k),
                "query_id bigint, vec_id bigint, score double, cell int",
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
            .toArrow()
        )
        order = cells.rank_cells(
            normalize_rows(to_matrix(queries["vector"])) @ self._centres.value.T
        )
        query_idx, cell_idx = (
            true_neighbours[name].to_numpy() for name in ("query_id", "cell")
        )
        cell_ranks = np.argsort(order, axis=1)[query_idx, cell_idx] + 1
        num_probes = (
            int(np.quantile(cell_ranks, recall, method="higher"))
            if len(cell_ranks)
            else 1
        )
        log.info(
            "probing %d of %d lists for a recall of %.2f",
            num_probes,
            len(self._sizes),
            recall,
        )
        return num_probes


def _filter_nonzero_vectors(df: DataFrame) -> DataFrame:
    return cells.filter_finite_vectors(df).filter(exists("vector", lambda x: x != 0))


def _brute_force(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top ``k`` per batch, using its row index as ``query_id``."""
    unit_queries = normalize_rows(to_matrix(queries["vector"]))
    query_ids = queries["vec_id"].to_numpy()
    for batch in batches:
        ids = batch["vec_id"].to_numpy()
        scores = unit_queries @ normalize_rows(to_matrix(batch["vector"])).T
        scores[query_ids[:, None] == ids] = -np.inf
        count = min(k, len(ids))
        candidate_idx = np.argpartition(scores, -count, axis=1)[:, -count:].ravel()
        query_idx = np.repeat(np.arange(len(queries)), count)
        matches = cells.build_match_table(
            query_idx, ids[candidate_idx], scores[query_idx, candidate_idx]
        )
        matches = matches.append_column("cell", batch["cell"].take(candidate_idx))
        yield from matches.filter(
            query_ids[query_idx] != ids[candidate_idx]
        ).to_batches()


def column_blocks(rows: np.ndarray, rotation: np.ndarray) -> list[np.ndarray]:
    rotated = normalize_rows(rows) @ rotation
    starts = range(0, len(rotation), BLOCK_COLUMNS)
    return [
        rotated[:, start : start + BLOCK_COLUMNS].astype(np.float32) for start in starts
    ]


def prune_candidate_pairs(
    queries: list[np.ndarray], candidates: list[np.ndarray], distance_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose squared distance may be within the query's limit.

    Each column block is read only for the pairs that were not pruned after the previous block.
    """
    dims_scanned = np.cumsum([block.shape[1] for block in queries])
    fraction_scanned = dims_scanned / dims_scanned[-1]
    stddev = np.sqrt(
        fraction_scanned * (1 - fraction_scanned) / (dims_scanned[-1] / 2 + 1)
    )
    max_fraction = np.minimum(fraction_scanned + _CRITICAL_VALUE * stddev, 1)
    thresholds = (max_fraction[:, None] * distance_limits + _ROUNDING_TOLERANCE).astype(
        np.float32
    )

    squared_norms = [
        np.einsum("ij,ij->i", blocks[0], blocks[0]) for blocks in (queries, candidates)
    ]
    distances = (
        squared_norms[0][:, None]
        + squared_norms[1]
        - 2 * (queries[0] @ candidates[0].T)
    )
    passed = distances <= thresholds[0][:, None]
    (query_idx, candidate_idx), distances = np.nonzero(passed), distances[passed]
    for block in range(1, len(queries)):
        diffs = queries[block].take(query_idx, axis=0) - candidates[block].take(
            candidate_idx, axis=0
        )
        distances += np.einsum("ij,ij->i", diffs, diffs)
        passed = np.flatnonzero(distances <= thresholds[block][query_idx])
        query_idx = query_idx[passed]
        candidate_idx = candidate_idx[passed]
        distances = distances[passed]
    return query_idx, candidate_idx


def _scan_inverted_list(
    candidates: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int
) -> pa.Table:
    """Scan a list in growing batches, each tightening the pruning thresholds for the next."""
    ids = candidates["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    rows, query_rows = (
        cells.rescale_rows(to_matrix(table["vector"]))
        for table in (candidates, queries)
    )
    norms = np.linalg.norm(rows, axis=1)
    query_norms = np.linalg.norm(query_rows, axis=1)
    blocks = column_blocks(rows, rotation)
    query_blocks = column_blocks(query_rows, rotation)
    top_k = cells.TopKTracker(queries, k)

    start = 0
    max_batch_size = max(_PAIRS_PER_BATCH // len(queries), 1)
    while start < len(ids):
        batch = slice(start, start + min(max(start, 8 * k), max_batch_size))
        query_idx, candidate_idx = prune_candidate_pairs(
            query_blocks, [b[batch] for b in blocks], 2 - 2 * top_k.bars
        )
        candidate_idx += start
        non_self_mask = query_ids[query_idx] != ids[candidate_idx]
        query_idx = query_idx[non_self_mask]
        candidate_idx = candidate_idx[non_self_mask]
        dot_products = (query_rows[query_idx] * rows[candidate_idx]).sum(axis=1)
        top_k.offer(
            query_idx,
            ids[candidate_idx],
            dot_products / (query_norms[query_idx] * norms[candidate_idx]),
        )
        start = batch.stop
    return top_k.table()


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours by cosine similarity for every 50th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return AdaptiveScanIndex(embeddings).search(cells.select_report_queries(embeddings))
