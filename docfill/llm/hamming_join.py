"""Hamming distance self-join on 64-bit fingerprints, using deletion variants.

When split into ``k // 2 + 1`` segments, two fingerprints within distance k have a segment that
differs in at most one bit. Fingerprints that share a segment value form a cell. Each cell is indexed
by its single-bit wildcard variants, and an equi-join on those variants finds neighbouring cells.
Each cell is then verified against itself and its neighbours.

A variant belongs to at most two cells, so the join has no hot keys. Oversized cells are verified in
blocks distributed across the cluster, and emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from docfill.llm.ragged import RaggedArray, lengths_to_offsets
from docfill.llm.tasks import ship_package
from docfill.operators.joins import lookup_join
from docfill.operators.skew import bigint_array
from docfill.workspace import materialize

BLOCK_SIZE = 2_048

_BITS = 64
_ROWS_PER_BATCH = 64
_EDGES_PER_BATCH = 1 << 19


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return ``one, other`` edges that connect near-duplicate fingerprints.

    The edges form the same connected components as all pairs within ``max_distance`` bits would.
    Input rows must be unique by ``fingerprint``. A block holds about ``block_size`` fingerprints.
    """
    if not 0 <= max_distance < _BITS:
        raise ValueError(f"max_distance must be from 0 to {_BITS - 1}")
    segment_count = max_distance // 2 + 1
    boundaries = [_BITS * index // segment_count for index in range(segment_count + 1)]
    masks = bigint_array(
        _to_signed_int64(2**stop - 2**start) for start, stop in pairwise(boundaries)
    )
    members = fingerprints.select(
        "fingerprint", posexplode(masks).alias("segment", "mask")
    ).select(
        "fingerprint",
        "segment",
        col("fingerprint").bitwiseAND(col("mask")).alias("value"),
    )
    cells = members.groupBy("segment", "value").agg(
        ceil(count("*") / block_size).cast("int").alias("block_count"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )
    cells = materialize(cells, "segment-cells")
    self_pairs = cells.filter(col("in_all") != col("in_any")).select(
        "segment", _cell().alias("one"), _cell().alias("other")
    )
    pairs = self_pairs.unionByName(
        _find_candidate_cell_pairs(cells, boundaries, max_distance)
    )

    blocks = _build_blocks(members, cells)
    pairs = _join_blocks(_join_blocks(pairs, "one", blocks), "other", blocks)
    is_canonical_pair = (col("one.value") != col("other.value")) | (
        col("one_block") <= col("other_block")
    )
    ship_package(fingerprints.sparkSession)
    return (
        pairs.filter(is_canonical_pair)
        .select("one_prints", "other_prints")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "one bigint, other bigint",
        )
    )


def _cell() -> Column:
    return struct("value", "block_count")


def _find_candidate_cell_pairs(
    cells: DataFrame, boundaries: list[int], max_distance: int
) -> DataFrame:
    """Return cell pairs that share a variant, pruned by a lower bound on their Hamming distance.

    The bound counts the bits set in every member of one cell and in no member of the other. It is
    exact when both cells have a single member.
    """
    boundaries_col = lit(boundaries)
    segment = col("segment")
    wildcards = explode(
        sequence(boundaries_col[segment], boundaries_col[segment + 1] - 1)
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), col("wildcard"))
    variants = cells.withColumn("wildcard", wildcards).withColumn(
        "variant", col("value").bitwiseOR(bit)
    )
    has_bit = col("variant") == col("value")
    mismatch_mask = expr("(one.in_all & ~other.in_any) | (other.in_all & ~one.in_any)")
    return (
        variants.filter(~has_bit)
        .alias("one")
        .join(variants.filter(has_bit).alias("other"), ["variant", "wildcard"])
        .filter(bit_count(mismatch_mask) <= max_distance)
        .select(
            "one.segment",
            struct("one.value", "one.block_count").alias("one"),
            struct("other.value", "other.block_count").alias("other"),
        )
    )


def _build_blocks(members: DataFrame, cells: DataFrame) -> DataFrame:
    oversized_cells = cells.filter(col("block_count") > 1).select(
        "segment", "value", "block_count"
    )
    oversized_cells = materialize(oversized_cells, "crowded-cells")
    block = pmod(F.hash("fingerprint"), coalesce("block_count", lit(1)))
    blocks = (
        lookup_join(
            members,
            oversized_cells,
            ["segment", "value"],
            how="left",
            row_id="fingerprint",
        )
        .groupBy("value", "segment", block.alias("block"))
        .agg(collect_list("fingerprint").alias("prints"))
    )
    return materialize(blocks, "fingerprint-blocks")


def _join_blocks(pairs: DataFrame, side: str, blocks: DataFrame) -> DataFrame:
    block_ids = explode(sequence(lit(0), col(f"{side}.block_count") - 1))
    return (
        pairs.select("*", f"{side}.value", block_ids.alias("block"))
        .join(blocks, ["value", "segment", "block"])
        .withColumnsRenamed({"block": f"{side}_block", "prints": f"{side}_prints"})
        .drop("value")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for edges in (
        edges for batch in batches for edges in _close_pairs(batch, max_distance)
    ):
        buffer.append(edges)
        edge_count += edges.shape[1]
        if edge_count >= _EDGES_PER_BATCH:
            yield _reduce_to_star_edges(np.concatenate(buffer, axis=1))
            buffer, edge_count = [], 0
    if buffer:
        yield _reduce_to_star_edges(np.concatenate(buffer, axis=1))


def _close_pairs(
    block_pairs: pa.RecordBatch, max_distance: int
) -> Iterator[np.ndarray]:
    left_blocks, right_blocks = (
        RaggedArray(
            column.flatten().to_numpy(),
            lengths_to_offsets(column.value_lengths().to_numpy()),
        )
        for column in block_pairs.columns
    )
    for left, right in zip(left_blocks, right_blocks, strict=True):
        for start in range(0, len(left), _ROWS_PER_BATCH):
            chunk = left[start : start + _ROWS_PER_BATCH]
            is_match = (
                np.bitwise_count((chunk[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            if is_match.any():
                chunk_indices, right_indices = np.nonzero(is_match)
                yield np.stack([chunk[chunk_indices], right[right_indices]])


def _reduce_to_star_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Link each fingerprint only to the smallest fingerprint in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_child = roots != np.arange(len(nodes))
    return pa.record_batch({"one": nodes[roots[is_child]], "other": nodes[is_child]})


def _to_signed_int64(bits: int) -> int:
    return bits - 2**_BITS if bits >> (_BITS - 1) else bits
