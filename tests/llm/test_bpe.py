import hashlib
import json
import random
import struct
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docfill.llm.bpe import (
    WORD_VOCABULARY,
    BytePairCodec,
    bpe_round_trip,
    decode_ids,
    encode_texts,
)
from docfill.llm.corpus import tokenizer_path
from docfill.llm.merge_tree import MergeRules
from docfill.llm.ragged import RaggedArray
from docfill.llm.token_store import BYTE_VOCABULARY
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_as_dict, make_df, get_executed_plan

FRAGMENTS = st.sampled_from([*"aB1.,' \n\t  ́Σé<", "'s", "  ", "<|endoftext|>"])
TEXTS = st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join)


@pytest.fixture(scope="module", params=[WORD_VOCABULARY, BYTE_VOCABULARY])
def codec_and_library(request):
    path = tokenizer_path(request.param)
    return BytePairCodec(path), Tokenizer.from_file(str(path))


def reference_bpe_merge(word, rules):
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(rules)}
    while candidates := [
        (ranks[pair], pos) for pos, pair in enumerate(pairwise(word)) if pair in ranks
    ]:
        rank, pos = min(candidates)
        word = [*word[:pos], rules[rank][2], *word[pos + 2 :]]
    return word


def test_merges_leftmost_pair_first_on_tie():
    merged = MergeRules([(0, 0, 1)]).apply(RaggedArray.from_lists([[0] * 3, [0] * 301]))
    assert merged.to_lists().to_pylist() == [[1, 0], [1] * 150 + [0]]


def test_merge_tree_matches_reference_across_word_lengths():
    rng = random.Random(1)
    rules = [
        (rng.randrange(new_id), rng.randrange(min(new_id, 8)), new_id)
        for new_id in range(3, 60)
    ]
    rng.shuffle(rules)
    lengths = [*range(20), 63, 64, 65, 127, 128, 129, 256, 257, 600]
    words = [rng.choices(range(3), k=length) for length in lengths * 3]
    merged = MergeRules(rules).apply(RaggedArray.from_lists(words))
    assert merged.to_lists().to_pylist() == [
        reference_bpe_merge(word, rules) for word in words
    ]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(texts=st.lists(TEXTS, max_size=8) | st.just(EDGE_CASE_TEXTS[1:]))
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_lists().to_pylist() == expected
    assert codec.decode(ids).to_pylist() == tokenizer.decode_batch(expected, False)


def test_bpe_round_trip_hashes_match_reference_tokenizer(spark, corpus):
    tokenizer = Tokenizer.from_file(str(tokenizer_path(WORD_VOCABULARY)))
    expected = []
    for doc_id, text in stored_rows(corpus, "documents", "doc_id", "text"):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    result = bpe_round_trip(spark, corpus)
    assert get_executed_plan(result).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(result)
    assert to_multiset(result) == to_multiset(expected)


def test_byte_vocabulary_round_trips_text_and_preserves_other_columns(spark):
    codec = BytePairCodec(tokenizer_path(BYTE_VOCABULARY))
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)],
    )
    result = decode_ids(encode_texts(with_conflicting_columns(docs), codec), codec)
    assert collect_as_dict(result, "doc_id", "decoded") == {
        n: t or "" for n, t in enumerate(EDGE_CASE_TEXTS)
    }
    assert_conflicting_columns_preserved(result, replaced=["ids", "decoded"])


def test_decode_skips_null_and_unknown_ids(spark):
    codec = BytePairCodec(tokenizer_path(BYTE_VOCABULARY))
    df = make_df(
        spark, "n int, ids array<int>", [(0, None), (1, [0, None, -5, 10**6, 0])]
    )
    assert collect_as_dict(decode_ids(df, codec), "n", "decoded") == {0: "", 1: "!!"}


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(tokenizer_path(BYTE_VOCABULARY).read_text())
    spec["model"]["ignore_merges"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="supported"):
        BytePairCodec(tmp_path / "other.json")
