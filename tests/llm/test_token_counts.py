import random
from itertools import product

import pyarrow as pa
import pytest
from tokenizers import Tokenizer
from tokenizers.models import Unigram
from tokenizers.pre_tokenizers import Metaspace

from docfill.llm.corpus import tokenizer_path
from docfill.llm.token_counts import (
    PIECE_VOCABULARY,
    PieceCounter,
    count_tokens,
    unigram_token_counts,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, make_df, get_executed_plan


def build_reference_tokenizer(counter):
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256)]
    pieces = [("<unk>", 0.0), *byte_pieces, *counter.pieces.items()]
    tokenizer = Tokenizer(Unigram(pieces, 0, counter.byte_fallback))
    tokenizer.pre_tokenizer = Metaspace()
    return tokenizer


def test_prefers_highest_score_over_fewest_pieces():
    counter = PieceCounter([("▁", -1), ("a", -1), ("b", -1), ("▁ab", -4)])
    assert counter.count(pa.array(["ab"])).to_pylist() == [3]


def test_breaks_ties_by_longest_last_piece_regardless_of_piece_count():
    pieces = [("▁", -1), ("a", -1), ("b", -9), ("c", -1), ("bc", -1), ("▁ab", -2)]
    assert PieceCounter(pieces).count(pa.array(["abc"])).to_pylist() == [3]


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("unit", [1.0, 0.1])
def test_counts_match_reference_tokenizer_with_score_ties_and_rounding(
    byte_fallback, unit
):
    rng = random.Random(3)
    candidates = [
        "".join(chars) for n in (1, 2, 3) for chars in product("▁abé", repeat=n)
    ]
    for _ in range(30):
        pieces = [
            (piece, -unit * rng.randint(1, 4)) for piece in rng.sample(candidates, 45)
        ]
        counter = PieceCounter(pieces, byte_fallback)
        texts = [
            "".join(rng.choices("aaabbbé字 ▁\n", k=rng.randint(0, 25)))
            for _ in range(60)
        ]
        expected = [
            len(encoding)
            for encoding in build_reference_tokenizer(counter).encode_batch(texts)
        ]
        assert counter.count(pa.array(texts)).to_pylist() == expected


def test_unigram_token_counts_match_reference_tokenizer(spark, corpus):
    tokenizer = build_reference_tokenizer(
        PieceCounter.from_sentencepiece(tokenizer_path(PIECE_VOCABULARY))
    )
    rows = stored_rows(corpus, "documents", "doc_id", "text")
    result = unigram_token_counts(spark, corpus)
    assert "Exchange" not in get_executed_plan(result)
    assert to_multiset(result) == to_multiset(
        (doc_id, len(tokenizer.encode(text or ""))) for doc_id, text in rows
    )


def test_preserves_other_columns(spark):
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a a", None)])
    )
    result = count_tokens(docs, PieceCounter([("▁a", -1)]))
    assert result.first()["n_tokens"] == 2
    assert_conflicting_columns_preserved(result, replaced=["n_tokens"])
