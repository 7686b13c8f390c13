"""Mix corpus sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target size divided by its actual size. Each document is emitted
``floor(rate)`` times, plus once more with probability equal to the fractional part of the rate.
That draw is deterministic, based on a hash of the document id.

Sizes are pre-aggregated before the shuffle and skewed sources are salted in the join, so neither
the largest source nor the list of sources has to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from docfill.llm.corpus import (
    pack_input_columns,
    read_table,
    text_or_empty,
    unpack_input_columns,
)
from docfill.operators.joins import lookup_join
from docfill.operators.ordering import SlicedWindow, rows_before
from docfill.workspace import materialize

_DRAW_BITS = 53


@dataclass(frozen=True)
class Mixture:
    """Configuration for a weighted mix of sources.

    Attributes:
        weights: a mapping from source name to weight, where unlisted sources get 0, or a sequence
            of weights assigned round-robin to the sources in code point order, nulls last.
        share: size of the mix as a multiple of the corpus size.
        max_repeats: caps each target at this multiple of its source's size. The excess is
            redistributed to the other sources by weight, so the mix is undersized only if all of
            them reach their cap.
        seed: sampling seed that determines which documents get the extra copy.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: float = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_repeats) < 0:
            raise ValueError(
                "a mixture needs weights, and none of its figures may be negative"
            )


def word_count() -> Column:
    """Count the words in ``text``, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def plan_mix(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and the number of ``copies`` to emit for each row.

    ``size`` defaults to the word count of the full text, or 0 for null or empty text. Null is
    treated as a regular source, and a source of size 0 gets no copies. Duplicate rows each count
    towards their source's size. Rows with the same source and id, including nulls, share one random
    draw. Empty input gives empty output, and the result is independent of row order and
    partitioning. Other columns are preserved unless they share a name with an output column.
    """
    return unpack_input_columns(
        _with_copies(docs, mixture, size), "size", "source_size", "target", "copies"
    )


def replicate_rows(plan: DataFrame) -> DataFrame:
    """Emit each row of ``plan`` the number of times given by its ``copies`` column."""
    return unpack_input_columns(
        pack_input_columns(plan, repeat=explode(array_repeat(lit(True), "copies")))
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, size: Column | None = None
) -> DataFrame:
    """Resample ``docs`` using the copy counts from :func:`plan_mix`, leaving each row unchanged."""
    return unpack_input_columns(replicate_rows(_with_copies(docs, mixture, size)))


def _with_copies(docs: DataFrame, mixture: Mixture, size: Column | None) -> DataFrame:
    packed_df = pack_input_columns(
        docs,
        source=col("source").cast("string"),
        size=word_count() if size is None else coalesce(size.cast("bigint"), lit(0)),
        draw=xxhash64(lit(mixture.seed), "source", "doc_id"),
    )
    sources = _with_weights(
        packed_df.groupBy("source").agg(F.sum("size").alias("source_size")), mixture
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    uniform_draw = shiftrightunsigned("draw", 64 - _DRAW_BITS) / 2.0**_DRAW_BITS
    return lookup_join(
        packed_df,
        _with_targets(sources, mixture),
        ["source"],
        row_id="draw",
        null_safe=True,
    ).withColumn(
        "copies", floor(rate).cast("int") + (uniform_draw < rate % 1).cast("int")
    )


def _with_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        weight_cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in mixture.weights.items()
        ]
        weight = coalesce(*weight_cases, lit(0.0))
    else:
        sorted_df = materialize(sources, "source-sizes").orderBy(
            asc_nulls_last("source")
        )
        sorted_df = sorted_df.withColumn("order", monotonically_increasing_id())
        sorted_df = materialize(sorted_df, "sources-in-order")
        sources = SlicedWindow.whole_table(sorted_df, "order").measure(
            sorted_df, place=rows_before()
        )
        weight_cycle = lit([float(weight) for weight in mixture.weights])
        weight = weight_cycle[(col("place") % len(mixture.weights)).cast("int")]
    weighted_df = sources.select("source", "source_size", weight.alias("weight"))
    return materialize(weighted_df, "source-weights")


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute targets by water-filling: raise the size per unit weight until no new cap is hit."""
    size_cap = col("source_size") * float(mixture.max_repeats)
    weight = col("weight")
    size_per_weight = 0.0
    while True:
        is_capped = weight * size_per_weight > size_cap
        corpus_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, size_cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            break
        next_size_per_weight = (
            mixture.share * corpus_size - (capped_size or 0)
        ) / uncapped_weight
        if next_size_per_weight <= size_per_weight:
            break
        size_per_weight = next_size_per_weight
    target = least(size_cap, weight * size_per_weight)
    return sources.select("source", "source_size", target.alias("target"))


def weighted_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    row_id = monotonically_increasing_id().alias("row_id")
    doc_sizes = docs.select(row_id, "doc_id", "source", word_count().alias("size"))
    plan = plan_mix(materialize(doc_sizes, "sizes"), Mixture(), col("size"))
    sampled_sizes = (
        replicate_rows(plan).groupBy("row_id").agg(F.sum("size").alias("taken"))
    )
    return (
        plan.join(sampled_sizes, "row_id", "left")
        .fillna({"taken": 0})
        .select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
    )
