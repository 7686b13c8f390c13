"""Preprocess raw documents into token ids for a training mixture.

The pipeline filters toxic documents, removes near duplicates, resamples sources by weight and
tokenizes the result. Each stage is materialized as Parquet in the shared directory, so losing an
executor never triggers recomputation of an earlier stage.

    spark-submit --py-files docfill.zip corpus_pipeline.py TABLE_FOLDER NEW_OUTPUT_FOLDER
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from docfill.llm.bpe import (
    WORD_VOCABULARY,
    BytePairCodec,
    round_trip,
    round_trip_digests,
)
from docfill.llm.corpus import read_table, tokenizer_path
from docfill.llm.mixing import Mixture, mix_sources
from docfill.llm.simhash import drop_near_duplicates
from docfill.llm.toxicity import drop_toxic, train_toxicity, training_labels
from docfill.session import build_session
from docfill.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic rows using a classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are treated as non-toxic, and duplicate rows get the same prediction.
    """
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), training_labels(spark, sf_dir)
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row per near-duplicate group. Null and blank texts form one group."""
    return drop_near_duplicates(docs)


def mix_sources_by_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample sources to cyclic weights 1, 2, 3 (null last), using each row up to three times."""
    return mix_sources(docs, Mixture())


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into little-endian 32-bit ``ids``, with digests. Null texts have no ids."""
    codec = BytePairCodec(tokenizer_path(WORD_VOCABULARY))
    return round_trip(docs, codec).select(
        "doc_id", *round_trip_digests(), "round_trip.ids"
    )


# Every stage reads the full text and accepts empty input. All but the last preserve every column.
STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources_by_weight),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, which must also have ``labels``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(build_session("corpus-pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
