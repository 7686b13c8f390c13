import math
from collections import Counter

import pytest
from pyspark.sql.functions import length

from docfill.llm.mixing import Mixture, mix_sources, plan_mix, weighted_source_mix
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_as_dict, make_df, largest_task_share


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining * w / sum(weights.values())
            for source, w in weights.items()
        }
        capped_sources = [
            source for source in weights if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def documents(spark, **counts):
    sources = [source for source, count in counts.items() for _ in range(count)]
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "word", source) for n, source in enumerate(sources)],
    )


def collect_targets(plan):
    return collect_as_dict(
        plan.select("source", "target").distinct(), "source", "target"
    )


def test_weighted_source_mix_applies_source_sampling_rate_to_each_row(spark, corpus):
    input_rows = stored_rows(corpus, "documents", "doc_id", "source", "text")
    rows = [
        (doc_id, source, len(split_words(text))) for doc_id, source, text in input_rows
    ]
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = reference_targets(sizes)

    result = weighted_source_mix(spark, corpus).collect()
    assert to_multiset(
        (row.doc_id, row.source, row.size) for row in result
    ) == to_multiset(rows)
    for row in result:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        rate = row.target / row.source_size
        assert row.copies in (math.floor(rate), math.ceil(rate)) and row.copies <= 3
        assert row.taken == row.copies * row.size


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    plan = plan_mix(documents(spark, a=87, b=1, c=12), Mixture((3, 5, 2)))
    assert collect_targets(plan) == pytest.approx({"a": 61, "b": 3, "c": 36})


def test_sources_are_ordered_by_code_point_with_null_last(spark):
    sources = ["", "B", "a", "￿", "\U00010000", None]
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "two words", source) for n, source in enumerate(sources)],
    )
    assert collect_targets(plan_mix(docs, Mixture())) == dict(
        zip(sources, [1, 2, 3] * 2, strict=True)
    )


def test_mix_approximates_targets_without_partition_skew(spark, as_if_huge):
    docs = documents(spark, hot=6_000, warm=2_000, cold=1_000, unnamed=1_000)
    mixture = Mixture({"hot": 2, "warm": 5, "cold": 3}, share=0.9)
    mixed_df = mix_sources(docs, mixture)
    source_counts = dict(mixed_df.groupBy("source").count().collect())
    assert source_counts == pytest.approx(
        {"hot": 1_800, "warm": 4_500, "cold": 2_700}, rel=0.05
    )
    assert largest_task_share(mixed_df) < 0.25
    assert to_multiset(mix_sources(docs.repartition(5), mixture)) == to_multiset(
        mixed_df
    )


def test_handles_zero_size_source_and_unreachable_target(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, None, "blank"), (2, "four", "full"), (2, "four", "full")],
    )
    mixed_df = mix_sources(docs, Mixture(share=10), size=length("text"))
    assert to_multiset(mixed_df) == {(2, "four", "full"): 6}


def test_preserves_other_columns(spark):
    docs = with_conflicting_columns(documents(spark, only=2))
    assert_conflicting_columns_preserved(
        plan_mix(docs, Mixture()), replaced=["size", "target", "copies"]
    )
    assert to_multiset(mix_sources(docs, Mixture())) == to_multiset(docs)


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Mixture({"a": -1})
