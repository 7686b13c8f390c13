"""Encode and decode text with a byte-pair encoding (BPE) vocabulary.

Token ids and decoded text match the output of the ``tokenizers`` library without added special
tokens, truncation or padding. The library is used only for normalisation and pre-tokenization;
``merge_tree`` applies the merges. Rows are processed independently, so there is no shuffle,
duplicates are preserved, and empty input gives empty output. Null text is treated as empty and
produces no ids. Text of any length is encoded in full. Input columns are preserved, unless one has
the same name as the output column.
"""

from __future__ import annotations

import json
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, octet_length, sha2
from tokenizers import Tokenizer

from docfill.llm.byte_level import build_char_to_byte_map, make_word_splitter
from docfill.llm.corpus import read_table, tokenizer_path
from docfill.llm.merge_tree import MergeRules
from docfill.llm.ragged import RaggedArray, lengths_to_offsets
from docfill.llm.tasks import apply_text_udf, share
from docfill.llm.words import WordCache, as_strings

WORD_VOCABULARY = "word_bpe_49k.json"

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BytePairCodec:
    """A byte-level BPE encoder and decoder, loaded from a ``tokenizer.json`` file."""

    def __init__(self, path: str | Path) -> None:
        tokenizer = Tokenizer.from_file(str(path))
        spec = json.loads(tokenizer.to_str())
        _validate_tokenizer_spec(spec)
        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"] or ""
        self._merges = MergeRules(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        )
        self._split = make_word_splitter(spec)
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        char_to_byte = build_char_to_byte_map()
        characters = [chr(code) for code in range(ord(max(char_to_byte)) + 1)]
        self._inner_ids = np.array([vocab.get(c, -1) for c in characters], np.int32)
        self._final_ids = np.array(
            [vocab.get(c + suffix, -1) for c in characters], np.int32
        )

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: token.encode()
            for token, token_id in (vocab | self._special).items()
        }
        if self._restores_bytes:
            byte_tokens = (
                token for token in vocab if char_to_byte.keys() >= set(token)
            )
            id_to_bytes |= {
                vocab[token]: bytes(map(char_to_byte.get, token))
                for token in byte_tokens
            }
        self._spellings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._cache.per_text(self._split(texts))

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode token ids to text, joining tokens with spaces if the tokenizer has no decoder."""
        valid_ids = ids.where((ids.values >= 0) & (ids.values < len(self._spellings)))
        tokens = pa.LargeListArray.from_arrays(
            valid_ids.offsets, self._spellings.take(valid_ids.values)
        )
        if self._restores_bytes:
            return pa.array(as_strings(pc.binary_join(tokens, b"")), pa.string())
        return pc.binary_join(tokens, b" ").view(pa.string())

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> RaggedArray:
        pretokens, special_ids, word_offsets = [], {}, [0]
        for word in words:
            for part in self._special_pattern.split(word):
                if part in self._special:
                    # Add a one-character placeholder, replaced below by the special token's id.
                    special_ids[len(pretokens)] = self._special[part]
                    pretokens.append("?")
                    continue
                if self._normalizer is not None:
                    part = self._normalizer.normalize_str(part)
                pretokens += [
                    pretoken
                    for pretoken, _ in self._pre_tokenizer.pre_tokenize_str(part)
                ]
            word_offsets.append(len(pretokens))

        code_points = np.frombuffer("".join(pretokens).encode("utf-32-le"), "<u4")
        offsets = lengths_to_offsets([len(pretoken) for pretoken in pretokens])
        last_char_idx = offsets[1:] - 1
        symbols = self._inner_ids[code_points]
        symbols[last_char_idx] = self._final_ids[code_points[last_char_idx]]
        symbols[last_char_idx[list(special_ids)]] = list(special_ids.values())
        merged = self._merges.apply(RaggedArray(symbols, offsets).where(symbols >= 0))
        return merged.joined(np.array(word_offsets))


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {"type": None}
    flags = (
        "lstrip",
        "rstrip",
        "single_word",
        *(["normalized"] if spec["normalizer"] else []),
    )
    if (
        model["type"] != "BPE"
        or any(model[option] for option in _UNSUPPORTED_OPTIONS)
        or pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]["type"]
        != "ByteLevel"
        or (spec["decoder"] and spec["decoder"]["type"] != "ByteLevel")
        or any(token[flag] for token in spec["added_tokens"] for flag in flags)
    ):
        raise ValueError("only plain byte-level BPE vocabularies are supported")


def encode_texts(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column. Equally ranked pairs are merged left to right."""
    return docs.withColumn(
        "ids", apply_text_udf(docs.sparkSession, codec, _encode_batch, "array<int>")
    )


def decode_ids(encoded_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""
    codec_bc = share(encoded_df.sparkSession, codec)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return codec_bc.value.decode(
            RaggedArray(ids.flatten().fill_null(-1).to_numpy(), offsets)
        )

    return encoded_df.withColumn("decoded", decode_udf("ids"))


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Encode and decode in one pass.

    Adds a ``round_trip`` struct column with two fields: ``ids``, the token ids packed into a binary
    value as little-endian 32-bit integers, and ``decoded``, the text decoded from them.
    """
    result_col = apply_text_udf(
        docs.sparkSession, codec, _round_trip_batch, "ids binary, decoded string"
    )
    return docs.withColumn("round_trip", result_col)


def _encode_batch(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    return codec.encode(texts).to_lists()


def _round_trip_batch(codec: BytePairCodec, texts: pa.Array) -> pa.Array:
    ids = codec.encode(texts)
    packed = (
        RaggedArray(ids.values.astype("<u4"), ids.offsets).to_bytes().cast(pa.binary())
    )
    return pa.StructArray.from_arrays([packed, codec.decode(ids)], ["ids", "decoded"])


def round_trip_digests() -> list[Column]:
    """Return ``n_tokens`` and SHA-256 digests of the ids and text from :func:`round_trip`."""
    ids = col("round_trip.ids")
    decoded = col("round_trip.decoded")
    return [
        (octet_length(ids) / 4).cast("bigint").alias("n_tokens"),
        sha2(ids, 256).alias("ids_sha256"),
        sha2(decoded, 256).alias("decoded_sha256"),
    ]


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    codec = BytePairCodec(tokenizer_path(WORD_VOCABULARY))
    docs = read_table(spark, data_dir, "documents")
    return round_trip(docs, codec).select("doc_id", *round_trip_digests())
