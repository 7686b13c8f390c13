"""Exact top-k maximum inner product search over integer vectors, using a pivot-distance index.

An extra coordinate maps all vectors onto a unit sphere, where a higher inner product with a query
means a shorter distance. Each vector is indexed by its nearest pivot and its distance to that
pivot. By the triangle inequality, the gap between a query's pivot distance and an annulus around
the pivot is a lower bound on the query's distance to any vector in that annulus. A query scans the
annuli in lower-bound order and stops once the bound exceeds the distance of its k-th best match.

Bounds are computed in floating point with a tolerance; scores are exact integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, floor, lit, sqrt, transform

from docfill.llm import vector_cells as cells
from docfill.llm.corpus import read_table
from docfill.llm.tasks import share
from docfill.llm.vector_cells import apply_vector_udf, to_matrix, normalize_rows
from docfill.workspace import materialize

LEVELS_PER_UNIT = 256
ANNULUS_ROWS = 128

# Tolerance, set well above the rounding error of a distance on the unit sphere.
_MARGIN = 1e-6

_LONG = np.iinfo(np.int64)

# DuckDB reference query for ``exact_top_products``. Assumes all vectors have the same dimension.
TOP_PRODUCTS_SQL = """
WITH steps AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM steps q JOIN steps c ON c.vec_id <> q.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""


class PivotIndex:
    """Pivot-distance index over the valid rows of a table with ``vec_id`` and ``embedding``.

    Each component x is quantized to ``floor(levels * x)``. A row is skipped if its id or vector is
    null, or if the vector has a null or non-finite component or is not of the most common
    dimension. Rows are deduplicated by id, keeping the smallest vector. Other columns are ignored.
    Only pivot selection uses a sample (at most ``sample_rows`` rows), and it never affects results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        levels: int = LEVELS_PER_UNIT,
        sample_rows: int = cells.SAMPLE_ROWS,
    ) -> None:
        self._levels = levels
        self.length = cells.most_common_dimension(
            cells.filter_finite_vectors(embeddings)
        )
        if not self.length:
            return
        vectors = materialize(self._quantized(embeddings), "vectors")
        squared_norm = aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        row_count, max_norm = vectors.agg(count("*"), sqrt(F.max(squared_norm))).first()
        self._radius = radius = max(max_norm, 1.0)
        sample = cells.sample_for_centroids(vectors, row_count, sample_rows, seed=0)
        centroids = cells.fit_centroids(_lift_to_unit_sphere(sample, radius), row_count)
        self._pivots = pivots = share(embeddings.sparkSession, centroids)

        def find_nearest_pivot(rows: np.ndarray) -> pa.Array:
            distances = _distances(_lift_to_unit_sphere(rows, radius), pivots.value)
            nearest = distances.argmin(axis=1).astype(np.int32), distances.min(axis=1)
            return pa.StructArray.from_arrays(nearest, ["cell", "distance"])

        indexed = vectors.withColumn(
            "key", apply_vector_udf(find_nearest_pivot, "cell int, distance double")
        )
        self._members = materialize(
            indexed.select("vec_id", "vector", "key.*"), "pivot-index"
        )
        self._sizes, self._inner, self._outer = np.zeros((3, len(centroids)))
        agg_exprs = count("*"), F.min("distance"), F.max("distance")
        for cell, *stats in self._members.groupBy("cell").agg(*agg_exprs).collect():
            self._sizes[cell], self._inner[cell], self._outer[cell] = stats

    def search(
        self, queries: DataFrame, k: int = 5, tile_rows: int = cells.TILE_ROWS
    ) -> DataFrame:
        """Return the top ``k`` matches for each valid query, or all other rows if there are fewer.

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Self-matches are
        excluded and ties go to the smaller id, so a zero query vector matches the smallest ids.
        Components and scores are clamped to the 64-bit range. Empty inputs return no rows.
        """
        if not self.length:
            return cells.empty_matches(queries, "bigint")
        pivots, radius = self._pivots, self._radius
        sizes = self._sizes
        inner = self._inner
        outer = self._outer

        def find_initial_cells(rows: np.ndarray) -> pa.Array:
            return cells.select_initial_cells(
                -_distances(_lift_queries(rows), pivots.value), sizes, k
            )

        def find_candidate_cells(rows: np.ndarray, thresholds: np.ndarray) -> pa.Array:
            lower_bounds = _distance_lower_bounds(
                _distances(_lift_queries(rows), pivots.value), inner, outer
            )
            in_range = (
                lower_bounds
                <= _search_radius(thresholds, _score_upper_bounds(rows, radius))[
                    :, None
                ]
            )
            return cells.cell_lists(np.arange(len(sizes)), in_range & (sizes > 0))

        def scan_cell(cell_vectors: pa.Table, cell_queries: pa.Table) -> pa.Table:
            pivot = pivots.value[cell_vectors["cell"][0].as_py()]
            return expand_annuli(cell_vectors, cell_queries, pivot, radius, k)

        routed_queries = self._quantized(queries).withColumns(
            {
                "bar": lit(_LONG.min),
                "cells": apply_vector_udf(find_initial_cells, "array<int>"),
            }
        )
        candidate_cells = apply_vector_udf(find_candidate_cells, "array<int>", "bar")
        return cells.search_cells(
            self._members,
            len(sizes),
            routed_queries,
            scan_cell,
            candidate_cells,
            k,
            tile_rows,
        )

    def _quantized(self, table: DataFrame) -> DataFrame:
        vectors = cells.deduplicate_vectors(
            cells.filter_finite_vectors(table), self.length
        )
        quantized = transform("vector", lambda x: floor(x * self._levels))
        return vectors.withColumn("vector", quantized)


def expand_annuli(
    cell_vectors: pa.Table,
    cell_queries: pa.Table,
    pivot: np.ndarray,
    radius: float,
    k: int,
) -> pa.Table:
    """Find the top ``k`` matches in a cell, scanning each active query's annuli nearest first."""
    cell_vectors = cell_vectors.sort_by("distance")
    ids = cell_vectors["vec_id"].to_numpy()
    query_ids = cell_queries["vec_id"].to_numpy()
    rows = to_matrix(cell_vectors["vector"])
    query_rows = to_matrix(cell_queries["vector"])
    distances = cell_vectors["distance"].to_numpy()
    starts = np.arange(0, len(ids), ANNULUS_ROWS)
    lower_bounds = _distance_lower_bounds(
        _distances(_lift_queries(query_rows), pivot[None]),
        inner=distances[starts],
        outer=np.maximum.reduceat(distances, starts),
    )
    top_k = cells.TopKTracker(cell_queries, k)
    max_scores = _score_upper_bounds(query_rows, radius)

    for annuli in np.argsort(lower_bounds, axis=1).T:
        is_active = lower_bounds[
            np.arange(len(lower_bounds)), annuli
        ] <= _search_radius(top_k.bars, max_scores)
        if not is_active.any():
            break
        candidates = []
        for annulus in np.unique(annuli[is_active]):
            active_idx = np.flatnonzero(is_active & (annuli == annulus))
            row_slice = slice(starts[annulus], starts[annulus] + ANNULUS_ROWS)
            scores = inner_products(query_rows[active_idx], rows[row_slice])
            is_candidate = (scores >= top_k.bars[active_idx, None]) & (
                query_ids[active_idx, None] != ids[row_slice]
            )
            query_idx, vector_idx = np.nonzero(is_candidate)
            candidates.append(
                (
                    active_idx[query_idx],
                    ids[row_slice][vector_idx],
                    scores[is_candidate],
                )
            )
        top_k.offer(*map(np.concatenate, zip(*candidates, strict=True)))
    return top_k.table()


def inner_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 if all sums stay below 2**53, else Python int."""
    left = queries.astype(np.float64)
    right = rows.astype(np.float64)
    if np.abs(left).max() * np.abs(right).max() * left.shape[1] < 2**53:
        return (left @ right.T).astype(np.int64)
    exact = queries.astype(object) @ rows.astype(object).T
    return exact.clip(_LONG.min, _LONG.max).astype(np.int64)


def _lift_to_unit_sphere(rows: np.ndarray, radius: float) -> np.ndarray:
    scaled = rows / radius
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _lift_queries(queries: np.ndarray) -> np.ndarray:
    return np.column_stack(
        [normalize_rows(queries.astype(np.float64)), np.zeros(len(queries))]
    )


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * points @ pivots.T, 0))


def _distance_lower_bounds(
    pivot_distances: np.ndarray, inner: np.ndarray, outer: np.ndarray
) -> np.ndarray:
    """Return lower bounds on each query's distance to annuli with radii ``inner`` and ``outer``."""
    return np.maximum(inner - pivot_distances, pivot_distances - outer)


def _score_upper_bounds(queries: np.ndarray, radius: float) -> np.ndarray:
    return np.linalg.norm(queries.astype(np.float64), axis=1) * radius


def _search_radius(thresholds: np.ndarray, max_scores: np.ndarray) -> np.ndarray:
    """Return the maximum distance at which a vector can still meet each query's score threshold."""
    is_bounded = (max_scores > 0) & (thresholds > _LONG.min)
    cosines = np.divide(
        thresholds, max_scores, out=np.full(len(thresholds), -np.inf), where=is_bounded
    )
    return np.sqrt(np.maximum(2 - 2 * cosines, 0)) + _MARGIN


def exact_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, with vectors quantized to 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PivotIndex(embeddings).search(cells.select_report_queries(embeddings))
