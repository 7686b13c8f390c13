import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from docfill.llm import context_tree
from docfill.llm.context_tree import ContextTreeModel, context_tree_scores
from docfill.llm.key_tables import most_frequent, sum_values
from docfill.llm.word_model import UnigramModel
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_multiset, collect_as_dict, make_df

TRAINING_TEXTS = ["abab abab", "The cat é", "the hat", "the hat", None, "aaaaaaaa"]
SCORING_TEXTS = [*TRAINING_TEXTS, "that  Cab\n", "zzz 字", " "]


def documents(spark, texts):
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None) for doc_id, text in enumerate(texts)],
    )


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse order, bit) for each bit."""
    data = b"\n" * depth + " ".join(split_words(text)).encode() + b"\n"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index, bit in enumerate(bits):
            yield bits[:bit_index], data[pos - depth : pos][::-1], bit


def weighted_probability(events):
    """Compute the exact context tree weighting probability of (context, bit) pairs recursively."""
    kt_estimate, bit_counts = Fraction(1), Counter()
    for _, bit in events:
        kt_estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * bit_counts.total() + 2)
        bit_counts[bit] += 1
    if not events or not events[0][0]:
        return kt_estimate
    children = defaultdict(list)
    for context, bit in events:
        children[context[0]].append((context[1:], bit))
    return (kt_estimate + math.prod(map(weighted_probability, children.values()))) / 2


def reference_score(text, depth):
    """Sum the log10 probability of each bit, conditioned on all training bits."""
    trees = defaultdict(list)
    for prefix, *event in (
        item
        for train_text in TRAINING_TEXTS
        for item in extract_bit_contexts(train_text, depth)
    ):
        trees[prefix].append(event)
    return sum(
        math.log10(
            weighted_probability([*trees[prefix], event])
            / weighted_probability(trees[prefix])
        )
        for prefix, *event in extract_bit_contexts(text, depth)
    )


def baseline_score(text, counts):
    tokens = [*split_words(text), None]
    denominator = counts.total() + len(counts) + 1
    score = math.fsum(math.log10((counts[token] + 1) / denominator) for token in tokens)
    return len(tokens), sum(token in counts for token in tokens), round(score, 3)


def token_counts(texts):
    return Counter(token for text in texts for token in [*split_words(text), None])


@pytest.mark.parametrize(
    ("depth", "head_size"), [(0, 3), (2, 1_000), (3, 12), (4, 0), (6, 12)]
)
def test_scores_match_reference_regardless_of_broadcast_size(
    spark, monkeypatch, depth, head_size
):
    monkeypatch.setattr(context_tree, "_GRAMS_PER_BATCH", 4)
    model = ContextTreeModel(documents(spark, TRAINING_TEXTS), depth, head_size)
    expected = {
        doc_id: reference_score(text, depth)
        for doc_id, text in enumerate(SCORING_TEXTS)
    }
    scores = collect_as_dict(
        model.score(documents(spark, SCORING_TEXTS)), "doc_id", "score"
    )
    assert scores == pytest.approx(expected, rel=1e-9)


def test_scores_training_and_unseen_texts_with_both_models_in_one_pass(
    spark, as_if_huge
):
    train_df = documents(spark, TRAINING_TEXTS)
    unseen_df = documents(spark, SCORING_TEXTS[len(TRAINING_TEXTS) :])
    code_lengths = ContextTreeModel(train_df, depth=2, head_size=12).code_lengths(
        unseen_df, and_training=True
    )
    unigram_values = UnigramModel(train_df, head_size=2).values
    rows = sorted(
        sum_values(
            documents(spark, SCORING_TEXTS), unigram_values, code_lengths
        ).collect()
    )
    assert [row.score for row in rows] == pytest.approx(
        [reference_score(t, 2) for t in SCORING_TEXTS]
    )
    assert [(row.n_tokens, row.n_known, round(row.base_score, 3)) for row in rows] == [
        baseline_score(text, token_counts(TRAINING_TEXTS)) for text in SCORING_TEXTS
    ]


def test_most_frequent_includes_keys_frequent_only_in_scored_texts(spark):
    model = ContextTreeModel(documents(spark, TRAINING_TEXTS), depth=0)
    table = model.code_lengths(documents(spark, ["z" * 500, "the cat"])).table
    assert collect_as_dict(most_frequent(table, 1), "key", "count") == {ord("z"): 500}


def test_unseen_text_compresses_better_than_shuffled_text(spark):
    rng = random.Random(4)
    model = ContextTreeModel(
        documents(spark, [random_text(rng, 200) for _ in range(30)])
    )
    text = random_text(rng, 100)
    docs = with_conflicting_columns(
        documents(spark, [text, "".join(rng.sample(text, len(text)))])
    )
    scored_df = model.score(docs)
    bits_per_byte = collect_as_dict(scored_df, "doc_id", "bits_per_byte")
    assert bits_per_byte[0] < 2.8 and bits_per_byte[1] > 6
    assert_conflicting_columns_preserved(scored_df, replaced=["score"])


def test_predicts_word_from_five_byte_context(spark):
    model = ContextTreeModel(documents(spark, ["cold ice", "gold bar"] * 50))
    scores = collect_as_dict(
        model.score(documents(spark, ["cold ice", "cold bar"])), "doc_id", "score"
    )
    assert scores[0] > scores[1] + 2


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored_df = ContextTreeModel(documents(spark, [])).score(
        documents(spark, ["é", None])
    )
    assert to_multiset(scored_df.select("n_bytes", "bits_per_byte")) == to_multiset(
        [(3, 8.0), (1, 8.0)]
    )


def test_non_broadcast_words_are_looked_up_by_join(spark, as_if_huge):
    scored_df = UnigramModel(documents(spark, TRAINING_TEXTS), head_size=2).score(
        documents(spark, SCORING_TEXTS)
    )
    actual = {
        r.doc_id: (r.n_tokens, r.n_known, round(r.base_score, 3))
        for r in scored_df.collect()
    }
    assert actual == {
        n: baseline_score(text, token_counts(TRAINING_TEXTS))
        for n, text in enumerate(SCORING_TEXTS)
    }


def test_most_frequent_does_not_exceed_limit_on_ties(spark):
    counts_df = make_df(spark, "key int, count bigint", enumerate([9, 5, 5, 5, 1]))
    assert collect_as_dict(most_frequent(counts_df, 3), "key", "count") == {0: 9}


def test_context_tree_scores_all_rows_and_excludes_holdout_from_training(spark, corpus):
    rows = [
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2, text)
        for doc_id, text in stored_rows(corpus, "documents", "doc_id", "text")
    ]
    counts = token_counts(text for _, held_out, text in rows if not held_out)
    result = context_tree_scores(spark, corpus).collect()
    assert to_multiset(
        (
            r.doc_id,
            r.held_out,
            r.train_tokens,
            r.n_tokens,
            r.n_known,
            round(r.base_score, 3),
        )
        for r in result
    ) == to_multiset(
        (*row[:2], counts.total(), *baseline_score(row[2], counts)) for row in rows
    )
    assert all(-math.inf < row.score < 0 for row in result)
