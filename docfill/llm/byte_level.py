"""Shared helpers for byte-level tokenizers: character-to-byte mapping and word splitting."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa

from docfill.llm.ragged import RaggedArray
from docfill.llm.words import Words, split_before, split_words

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_MULTIBYTE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

# Pre-tokenizer pattern used by vocabularies that have an end-of-word suffix and drop whitespace.
_WORD_END_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def build_char_to_byte_map() -> dict[str, int]:
    """Map visible Latin-1 characters to their own bytes, and U+0100 onwards to the other bytes."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped_bytes = [byte for byte in range(256) if byte not in visible_bytes]
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


def make_word_splitter(spec: dict) -> Callable[[pa.Array], Words]:
    """Return a function that splits texts into segments the tokenizer encodes independently.

    Most segments repeat, so their token ids can be cached. Texts are left unsplit if no safe split
    rule is known for ``spec``.
    """
    added_tokens = spec["added_tokens"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    first_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
    if any(
        t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
        for t in added_tokens
    ):
        return _no_split
    if (
        first_step.get("pattern") == {"Regex": _WORD_END_PATTERN}
        and first_step["behavior"] == "Removed"
    ):
        return split_words
    if (
        pre_tokenizer.get("use_regex")
        and not pre_tokenizer["add_prefix_space"]
        and not spec["normalizer"]
    ):
        added_lead_bytes = bytes(token["content"].encode()[0] for token in added_tokens)
        return partial(
            _split_at_pretoken_boundaries,
            unsafe=_MULTIBYTE_SPACE_LEAD_BYTES + added_lead_bytes,
        )
    return _no_split


def _no_split(texts: pa.Array) -> Words:
    return Words(texts, np.arange(len(texts) + 1))


def _split_at_pretoken_boundaries(texts: pa.Array, unsafe: bytes) -> Words:
    """Split texts where the byte-level pattern is guaranteed to start a new pre-token.

    A pre-token starts at the last whitespace before a visible character. Splits before an
    ``unsafe`` byte are skipped, since it may begin more whitespace or a special token. A pre-token
    also starts at a comma or full stop that follows a letter.
    """
    text_bytes = RaggedArray.from_bytes(texts)
    data = text_bytes.values
    is_visible = data > ord(" ")
    for byte in set(unsafe):
        is_visible &= data != byte
    split_mask = (data == ord(" ")) | (data == ord("\n"))
    split_mask[:-1] &= is_visible[1:]
    split_mask[text_bytes.offsets[1:][text_bytes.lengths > 0] - 1] = False
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    split_mask[1:] |= is_letter[:-1] & ((data[1:] == ord(",")) | (data[1:] == ord(".")))
    return split_before(text_bytes, split_mask)
