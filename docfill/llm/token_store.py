"""Token ids stored as raw binary shards, with constant-time lookup by document id.

A store is a directory containing the following files. All binary values are little-endian.

- ``shard-*.ids``: raw token ids, as uint16 if the vocabulary fits and uint32 otherwise.
  Documents are sorted by ascending ``doc_id`` across shards, in shard number order.
- ``index-*.mph``: the pilots of a minimal perfect hash function, then one slot per document with
  its fingerprint, offset, length and shard. The fingerprint is the XXH64 of the 8-byte document id,
  which is collision-free. It also serves as the partition key for the index files.
- ``catalog-*/``: Parquet tables that list the shards and the index files.
- ``manifest.json``: points to the catalog and is written last.

Each task attempt writes to a unique file name, so a failed or duplicate attempt leaves at most an
orphan file that the catalog does not list. Any file system supported by pyarrow can be used.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    crc32,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from docfill.files import Folder
from docfill.llm import perfect_hash
from docfill.llm.byte_level import make_word_splitter
from docfill.llm.corpus import read_table, text_bytes, text_or_empty, tokenizer_path
from docfill.llm.ragged import RaggedArray, lengths_to_offsets, runs
from docfill.llm.tasks import SLICE_BYTES, share, ship_package, text_slices
from docfill.llm.words import WordCache
from docfill.operators.ordering import SlicedWindow, sum_before
from docfill.session import shuffle_partitions
from docfill.workspace import materialize, new_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

_MANIFEST = "manifest.json"
_SPARK_HASH_SEED = 42
_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<i8"), ("offset", "<i8"), ("length", "<i4"), ("shard", "<i4")]
)
_LOCATION_SCHEMA = "doc_id bigint, shard int, offset bigint, length int"


class DocumentEncoder:
    """Encodes documents with the ``tokenizers`` library and appends ``end_id`` to each."""

    def __init__(self, path: str | Path, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_file(str(path))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._split = make_word_splitter(json.loads(self._tokenizer.to_str()))
        self._end_id = end_id
        max_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = "<u2" if max_id < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> RaggedArray:
        ids = self._cache.per_text(self._split(texts))
        terminated_ids = np.insert(
            ids.values.astype(self.id_type), ids.offsets[1:], self._end_id
        )
        return RaggedArray(terminated_ids, lengths_to_offsets(ids.lengths + 1))

    @cached_property
    def _cache(self) -> WordCache:
        # A Spark task gets one core, but the library defaults to one thread per machine core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return WordCache(self._encode_words)

    def _encode_words(self, words: list[str]) -> RaggedArray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return RaggedArray.from_lists([encoding.ids for encoding in encodings])


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. The fields after ``path`` make up its manifest."""

    path: str
    id_type: str
    shard_count: int
    index_count: int
    catalog: str

    @classmethod
    def open(cls, path: str) -> TokenStore:
        with _open_input(path, _MANIFEST) as manifest:
            return cls(path, **json.loads(manifest.read()))

    @cached_property
    def shards(self) -> dict[int, dict]:
        """Each shard's ``file``, ``id_count`` and global token offset ``start``, by shard number."""
        return self._listing("shards", "shard")

    @cached_property
    def indexes(self) -> dict[int, dict]:
        """Each non-empty index's ``file`` and ``key_count``, by partition number."""
        return self._listing("indexes", "part")

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Uses three small reads and no Spark."""
        digest = xxhash.xxh64_intdigest(
            doc_id.to_bytes(8, "little", signed=True), _SPARK_HASH_SEED
        )
        key = np.array([digest], np.uint64)
        fingerprint = key.view(np.int64).item()
        index_entry = self.indexes.get(fingerprint % self.index_count)
        if index_entry is None:
            return None
        key_count = index_entry["key_count"]
        with _open_input(self.path, index_entry["file"]) as index_file:
            bucket = perfect_hash.compute_buckets(key, key_count).item()
            pilot = _read_array(index_file, perfect_hash.PILOT, bucket, 1)
            slot_id = perfect_hash.compute_slots(key, pilot, key_count).item()
            (slot,) = _read_array(
                index_file, _SLOT_DTYPE, slot_id, 1, skip=_pilot_bytes(key_count)
            )
        if slot["fingerprint"] != fingerprint:
            return None
        with _open_input(self.path, self.shards[slot["shard"]]["file"]) as shard_file:
            return _read_array(
                shard_file, np.dtype(self.id_type), slot["offset"], slot["length"]
            )

    def read(self, keys_df: DataFrame, packed: bool = False) -> DataFrame:
        """Return one row for each distinct ``doc_id`` in ``keys_df`` that exists in the store.

        Each row has ``start``, the document's global token offset, and its ``ids``: an array or,
        if ``packed``, a binary value of little-endian 32-bit integers.
        """
        ship_package(keys_df.sparkSession)
        shards, indexes = (
            keys_df.sparkSession.read.parquet(
                f"{self.path}/{self.catalog}/{table_name}"
            )
            for table_name in ("shards", "indexes")
        )
        return (
            keys_df.select(col("doc_id").cast("bigint"))
            .dropna()
            .distinct()
            .withColumn("fingerprint", xxhash64("doc_id"))
            .withColumn("part", pmod("fingerprint", self.index_count))
            .repartition(self.index_count, "part")
            .join(indexes, "part")
            .sortWithinPartitions("part")
            .mapInArrow(partial(_locate, path=self.path), _LOCATION_SCHEMA)
            .repartition(self.shard_count, "shard")
            .join(shards, "shard")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                partial(
                    _fetch_documents,
                    path=self.path,
                    id_type=np.dtype(self.id_type),
                    packed=packed,
                ),
                f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}",
            )
        )

    def _listing(self, table_name: str, key_col: str) -> dict[int, dict]:
        fs, folder = _file_system(self.path)
        entries = pq.read_table(f"{folder}/{self.catalog}/{table_name}", filesystem=fs)
        return {row[key_col]: row for row in entries.sort_by(key_col).to_pylist()}


def _locate(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    @lru_cache(maxsize=1)
    def load_index(filename: str, key_count: int) -> tuple[np.ndarray, np.ndarray]:
        with _open_input(path, filename) as index_file:
            pilots = np.frombuffer(
                index_file.read(_pilot_bytes(key_count)), perfect_hash.PILOT
            )
            return pilots, np.frombuffer(index_file.read(), _SLOT_DTYPE)

    for rows in (
        batch[run] for batch in batches for run in runs(batch["part"].to_numpy())
    ):
        pilots, slots = load_index(
            rows["file"][0].as_py(), rows["key_count"][0].as_py()
        )
        fingerprints = rows["fingerprint"].to_numpy()
        entries = slots[_slot_numbers(fingerprints, pilots, len(slots))]
        location_cols = {
            field: entries[field].copy() for field in ("shard", "offset", "length")
        }
        locations = pa.record_batch({"doc_id": rows["doc_id"], **location_cols})
        yield locations.filter(entries["fingerprint"] == fingerprints)


def _fetch_documents(
    batches: Iterator[pa.RecordBatch], path: str, id_type: np.dtype, packed: bool
) -> Iterator[pa.RecordBatch]:
    """Read token ids from the shards, coalescing reads of adjacent documents."""
    for batch in batches:
        shards, offsets, lengths = (
            batch[c].to_numpy() for c in ("shard", "offset", "length")
        )
        output_offsets = lengths_to_offsets(lengths)[:-1]
        for run in runs(
            shards, offsets - output_offsets, output_offsets // SLICE_BYTES
        ):
            rows = batch[run]
            run_offsets = lengths_to_offsets(lengths[run])
            with _open_input(path, rows["file"][0].as_py()) as shard_file:
                raw_ids = _read_array(
                    shard_file, id_type, offsets[run.start], run_offsets[-1]
                )
            ids = RaggedArray(raw_ids.astype("<i4"), run_offsets)
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "start": rows["start"].to_numpy() + offsets[run],
                    "ids": (
                        ids.to_bytes().cast(pa.binary()) if packed else ids.to_lists()
                    ),
                }
            )


def write_token_store(
    docs: DataFrame,
    path: str,
    encoder: DocumentEncoder,
    shard_text_bytes: int = 64 << 20,
    keys_per_index: int = 1 << 20,
) -> TokenStore:
    """Tokenize ``docs`` into a new store. Raise ``FileExistsError`` if one exists at ``path``.

    Null or empty text is encoded as just the end id. Texts are never truncated, so a very long one
    enlarges its shard. Every row is written: rows with the same id are ordered by text hash, and
    null ids sort last. The index points to the first row for each id. Empty input produces an
    empty store, and other columns are ignored.

    Files are smaller than requested when that is needed to use the session's shuffle partitions.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.holds(_MANIFEST):
        raise FileExistsError(f"{folder.path} already holds a token store")
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    row_count, byte_count = texts.agg(F.count("*"), F.sum(text_bytes())).first()
    min_partitions = min(
        shuffle_partitions(spark), (byte_count or 0) // SLICE_BYTES + 1
    )
    shard_count = max((byte_count or 0) // shard_text_bytes + 1, min_partitions)
    index_count = max(row_count // keys_per_index + 1, min_partitions)

    locations = materialize(
        _write_shards(texts, folder.path, encoder, shard_count), "token-places"
    )
    catalog = f"catalog-{uuid.uuid4().hex}"
    _shard_listing(locations).write.parquet(f"{folder.path}/{catalog}/shards")
    indexes = _write_indexes(locations, folder.path, index_count)
    indexes.write.parquet(f"{folder.path}/{catalog}/indexes")

    store = TokenStore(folder.path, encoder.id_type, shard_count, index_count, catalog)
    manifest = {key: value for key, value in asdict(store).items() if key != "path"}
    folder.create_text(_MANIFEST, json.dumps(manifest))
    return store


def _write_shards(
    texts: DataFrame, path: str, encoder: DocumentEncoder, shard_count: int
) -> DataFrame:
    shared_encoder = share(texts.sparkSession, encoder)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.ids"
        with _open_output(path, filename) as shard_file:
            for rows in (
                batch[chunk]
                for batch in batches
                for chunk in text_slices(batch["text"])
            ):
                ids = shared_encoder.value.encode(rows["text"])
                shard_file.write(ids.values)
                yield pa.record_batch(
                    {
                        "doc_id": rows["doc_id"],
                        "shard": np.full(len(ids), shard, np.int32),
                        "offset": tokens_written + ids.offsets[:-1],
                        "length": ids.lengths.astype(np.int32),
                        "file": pa.repeat(filename, len(ids)),
                    }
                )
                tokens_written += len(ids.values)

    sort_keys = asc_nulls_last("doc_id"), asc("text_hash")
    return (
        texts.withColumn("text_hash", xxhash64("text"))
        .repartitionByRange(shard_count, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_shard, f"{_LOCATION_SCHEMA}, file string")
    )


def _shard_listing(locations: DataFrame) -> DataFrame:
    sizes = locations.groupBy("shard", "file").agg(F.sum("length").alias("id_count"))
    sizes = materialize(sizes, "shard-sizes")
    return SlicedWindow.whole_table(sizes, "shard").measure(
        sizes, start=sum_before(col("id_count"))
    )


def _write_indexes(locations: DataFrame, path: str, index_count: int) -> DataFrame:
    def write_index(rows: pa.Table) -> pa.Table:
        keys = rows["fingerprint"].to_numpy()
        pilots = perfect_hash.find_pilots(keys.view(np.uint64))
        slot_ids = _slot_numbers(keys, pilots, len(keys))
        slots = np.zeros(len(keys), _SLOT_DTYPE)
        for field in _SLOT_DTYPE.names:
            slots[field][slot_ids] = rows[field].to_numpy()
        partition_id = rows["part"][0].as_py()
        filename = f"index-{partition_id:06d}-{uuid.uuid4().hex}.mph"
        with _open_output(path, filename) as index_file:
            index_file.write(pilots.tobytes() + slots.tobytes())
        return pa.table(
            {"part": [partition_id], "file": [filename], "key_count": [len(keys)]}
        )

    return (
        locations.dropna(subset="doc_id")
        .groupBy(xxhash64("doc_id").alias("fingerprint"))
        .agg(F.min(struct("shard", "offset", "length")).alias("first"))
        .select(
            pmod("fingerprint", index_count).alias("part"), "fingerprint", "first.*"
        )
        .groupBy("part")
        .applyInArrow(write_index, "part bigint, file string, key_count bigint")
    )


def _slot_numbers(
    fingerprints: np.ndarray, pilots: np.ndarray, key_count: int
) -> np.ndarray:
    keys = fingerprints.view(np.uint64)
    return perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, key_count)], key_count
    )


def _pilot_bytes(key_count: int) -> int:
    return perfect_hash.bucket_count(key_count) * perfect_hash.PILOT.itemsize


def _read_array(
    file: pa.NativeFile, dtype: np.dtype, start: int, count: int, skip: int = 0
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, skip + int(start) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, count)


def _file_system(path: str) -> tuple[FileSystem, str]:
    if "://" in path:
        return FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
    return LocalFileSystem(), path.removeprefix("file:")


def _open_input(path: str, filename: str) -> pa.NativeFile:
    fs, folder = _file_system(path)
    return fs.open_input_file(f"{folder}/{filename}")


def _open_output(path: str, filename: str) -> pa.NativeFile:
    fs, folder = _file_system(path)
    fs.create_dir(folder)
    return fs.open_output_stream(f"{folder}/{filename}")


def keyed_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a token store, then read each document back through the index and summarize it."""
    docs = read_table(spark, data_dir, "documents")
    encoder = DocumentEncoder(tokenizer_path(BYTE_VOCABULARY), END_OF_DOCUMENT)
    path = write_token_store(
        docs, new_scratch_folder(spark, "token-store").path, encoder
    ).path
    return (
        TokenStore.open(path)
        .read(docs, packed=True)
        .select(
            "doc_id",
            "start",
            (octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
            crc32("ids").alias("ids_crc32"),
        )
    )
