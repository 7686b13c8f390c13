"""Small test corpora. All texts, toxic words and vectors are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import arrow_table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
LABELS_SCHEMA = "doc_id bigint, toxic int"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"

LONG_TEXT = " ".join(f"Word{i % 977}, again" for i in range(170_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two  words",
    " padded on both sides ",
    "It's 1234 o'clock... they'll say,so.\n\nNext  \n line\n",
    "ΟΔΥΣΣΕΥΣ İstanbul Straße é ǅ ﬁn",
    "no break   wide　space   line \x85 next \x1c \x00 nul",
    "首次充值 🙂🙂 \U0010ffff ▁marked▁ ▁",
    "a<|endoftext|>b \n\n<|endoftext|> <|startoftext|><|ENDOFTEXT|>",
    "a" * 700,
    "abc" * 3_000,
    "the same words in the same order",
    "The  same\twords in the SAME order",
]

# Covers null ids, null sources, a duplicate row, and an id with two different texts.
EDGE_CASE_DOCUMENTS = [
    *(
        (n - 3, text, (None, "b", "B", "é")[n % 4])
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (2**62, LONG_TEXT, "b"),
    (50, "a row that comes twice", "B"),
    (50, "a row that comes twice", "B"),
    (50, "another text under that id", "B"),
    (None, "a text without an id", None),
    (None, None, None),
]

# Names that collide with output and intermediate columns, plus one that needs quoting.
_CONFLICTING_COLUMNS = """
    input_row ids decoded round_trip n_tokens score size target copies draw repeat weight shard
    depth slot address found bucket fingerprint document text_hash key count total row_id rest
    label toxic vector cell bar rank query_id _fact_salt a.b
"""


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in _CONFLICTING_COLUMNS.split()})


def assert_conflicting_columns_preserved(
    df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    assert len(set(df.columns)) == len(df.columns)
    row = df.first().asDict()
    assert all(
        row[name] == name
        for name in _CONFLICTING_COLUMNS.split()
        if name not in replaced
    )


def split_words(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def random_text(rng: random.Random, word_count: int) -> str:
    syllables = [consonant + vowel for consonant in "bdklmnst" for vowel in "aeiou"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return " ".join(words)


def random_toxic_word(rng: random.Random) -> str:
    """Return one of two fixed toxic words, or a random one identifiable only by its prefix."""
    return rng.choice(
        [
            "nitwit",
            "Dolt!",
            "grawx" + random_text(rng, 1),
            "grawx" + random_text(rng, 1),
        ]
    )


def make_labelled_corpus(count: int) -> tuple[list[tuple], list[tuple]]:
    """Generate documents and labels, inserting two toxic words into every fourth document."""
    rng, documents = random.Random(count), []
    for doc_id in range(count):
        words = random_text(rng, rng.randint(10, 200)).split()
        for _ in range(2 * (doc_id % 4 == 0)):
            words.insert(rng.randint(0, len(words)), random_toxic_word(rng))
        documents.append((doc_id, " ".join(words), f"source{doc_id % 5}"))
    return documents, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)]


def embedding_rows(vectors: np.ndarray) -> list[tuple]:
    return list(enumerate(vectors.astype(np.float32).tolist()))


def make_clustered_vectors(count: int, dim: int, spread: float) -> np.ndarray:
    rng = np.random.default_rng(count)
    centroids = rng.normal(size=(20, dim))
    return centroids[rng.integers(20, size=count)] + spread * rng.normal(
        size=(count, dim)
    )


# Ids that are multiples of 50 are queries. Ids 1 to 3 tie, and id 4 is duplicated.
EDGE_CASE_EMBEDDINGS = [
    (0, [1.0, 0.0, 0.0]),
    (3, [2.0, 1.0, 0.0]),
    (2, [2.0, 1.0, 0.0]),
    (1, [2.0, 0.0, 1.0]),
    (4, [-1.0, 0.0, 0.0]),
    (4, [-1.0, 0.0, 0.0]),
    (50, [0.0, 0.0, 0.0]),
    (100, None),
    (150, [1.0, None, 0.0]),
    (200, [1.0, float("nan"), 0.0]),
    (250, [float("-inf"), 0.0, 0.0]),
    (300, []),
    (350, [1.0, 0.0]),
    (None, [1.0, 0.0, 0.0]),
]


def write_corpus(data_dir: Path, documents=(), labels=(), embeddings=()) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, documents),
        "labels": (LABELS_SCHEMA, labels),
        "embeddings": (EMBEDDINGS_SCHEMA, embeddings),
    }
    for name, (schema, rows) in tables.items():
        pq.write_table(
            arrow_table(StructType.fromDDL(schema), rows), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))
