import random
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from docfill.llm import perfect_hash
from docfill.llm.corpus import tokenizer_path
from docfill.llm.token_store import (
    BYTE_VOCABULARY,
    DocumentEncoder,
    TokenStore,
    keyed_token_store,
    write_token_store,
)
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    random_text,
    stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, collect_as_dict, make_df


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(tokenizer_path(BYTE_VOCABULARY)))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return DocumentEncoder(tokenizer_path(BYTE_VOCABULARY), end_id=2)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    return {
        doc_id: random_text(rng, rng.randint(0, 30))
        for doc_id in rng.sample(range(-999, 999), 400)
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, encoder, texts):
    store_dir = tmp_path_factory.mktemp("token store")
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, [(*row, None) for row in texts.items()])
    )
    write_token_store(
        docs, str(store_dir), encoder, shard_text_bytes=2_000, keys_per_index=30
    )
    return store_dir


@pytest.mark.parametrize("count", [1, 2, 3, 4, 7, 100, 50_000])
def test_hash_function_is_perfect_and_minimal(count):
    keys = np.arange(count, dtype=np.uint64) << 40
    pilots = perfect_hash.find_pilots(keys)
    slots = perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, count)], count
    )
    assert sorted(slots) == list(range(count))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="differ"):
        perfect_hash.find_pilots(np.array([5, 5], np.uint64))


def test_keyed_token_store_returns_first_row_per_id(spark, corpus, ids_of):
    def sort_key(row):
        text_hash = xxhash.xxh64_digest((row[1] or "").encode(), 42)
        return row[0] is None, row[0], int.from_bytes(text_hash, "big", signed=True)

    expected, offset = {}, 0
    for doc_id, text in sorted(
        stored_rows(corpus, "documents", "doc_id", "text"), key=sort_key
    ):
        token_ids = ids_of(text)
        checksum = zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))
        expected.setdefault(doc_id, (doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    expected.pop(None, None)
    assert to_multiset(keyed_token_store(spark, corpus)) == to_multiset(
        expected.values()
    )


def test_shards_contain_only_token_ids_in_document_order(folder, texts, ids_of):
    store = TokenStore.open(str(folder))
    assert len(store.shards) > 10 and len(store.indexes) > 10
    files = [folder / shard["file"] for shard in store.shards.values()]
    stored_ids = np.concatenate([np.fromfile(file, "<u2") for file in files])
    assert stored_ids.tolist() == [
        n for doc_id in sorted(texts) for n in ids_of(texts[doc_id])
    ]


def test_lookup_finds_stored_ids_and_skips_missing_ids(spark, folder, texts, ids_of):
    store = TokenStore.open(str(folder))
    lookup_ids = range(-999, 999, 2)
    expected = {
        doc_id: ids_of(texts[doc_id]) for doc_id in lookup_ids if doc_id in texts
    }
    assert {
        n: ids.tolist() for n in lookup_ids if (ids := store.get(n)) is not None
    } == expected
    keys_df = make_df(
        spark,
        "doc_id bigint",
        [(doc_id,) for doc_id in [*lookup_ids, *lookup_ids, None]],
    )
    assert collect_as_dict(store.read(keys_df), "doc_id", "ids") == expected


def test_write_ignores_failed_attempt_files_and_rejects_overwrite(
    spark, tmp_path, encoder, ids_of
):
    (tmp_path / "shard-000000-lost.ids").write_bytes(b"half")
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(1, "text", None)])
    assert write_token_store(docs, str(tmp_path), encoder).get(1).tolist() == ids_of(
        "text"
    )
    with pytest.raises(FileExistsError):
        write_token_store(docs, str(tmp_path), encoder)


def test_catalog_lists_written_shards_regardless_of_requested_count(
    spark, tmp_path, encoder, texts, ids_of, monkeypatch
):
    docs = make_df(spark, DOCUMENTS_SCHEMA, [(*row, None) for row in texts.items()])
    original_repartition = type(docs).repartitionByRange
    monkeypatch.setattr(
        type(docs),
        "repartitionByRange",
        lambda df, count, *keys: original_repartition(df, count + 3, *keys),
    )
    store = write_token_store(docs, str(tmp_path), encoder)
    assert store.get(max(texts)).tolist() == ids_of(texts[max(texts)])


def test_token_ids_exceeding_uint16_use_uint32():
    wide_encoder = DocumentEncoder(tokenizer_path(BYTE_VOCABULARY), end_id=70_000)
    assert wide_encoder.id_type == "<u4" and wide_encoder.encode(
        pa.array(["!"])
    ).values.tolist() == [0, 70_000]
