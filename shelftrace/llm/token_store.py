"""Store token ids in raw binary files, with constant-time lookup by document id.

A store is a folder containing the following files. All binary values are little-endian.

``tokens-*.bin``
    Raw token ids, in ascending order of ``doc_id``; 16 bits each if the vocabulary fits, otherwise
    32. Training jobs can memory-map these shards.
``index-*.bin``
    One :data:`ENTRY` per document, followed by the minimal perfect hash function that indexes the
    entries. A document's index file is the XXH64 of its id (seed 42) modulo the number of index
    files. Document ids are not stored; a fingerprint rejects unknown ids with a false positive
    rate of 1 in 2**32.
``manifest.json``
    The ordered list of files and their sizes, written last. Each task attempt uses a unique file
    name, so orphaned files from a lost executor never become part of a store.

Executors open the files with ``pyarrow.fs``, which must support the folder's file system.
"""

import json
import struct
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, xxhash64
from tokenizers import Tokenizer

from shelftrace import storage
from shelftrace.llm import tokens
from shelftrace.llm.arrays import to_binary_array, changes, mix64, lengths_to_offsets
from shelftrace.llm.corpus import select_keyed_texts, map_batches, slices
from shelftrace.llm.perfect_hash import PerfectHash
from shelftrace.session import get_shuffle_partitions

ENTRY = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("length", "<u4")]
)
MANIFEST = "manifest.json"
KEYS_PER_INDEX_FILE = 2**20

_FINGERPRINT_SEED = 2**32
_TOKENS_PER_READ = 2**20


def _open_input_file(folder: str, name: str) -> pa.NativeFile:
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
    )
    return file_system.open_input_file(f"{path}/{name}")


def _create(folder: str, name: str) -> pa.NativeFile:
    file_system, path = pyarrow.fs.FileSystem.from_uri(
        folder.replace("s3a://", "s3://", 1)
    )
    file_system.create_dir(path)
    return file_system.open_output_stream(f"{path}/{name}")


def _generate_file_name(kind: str, number: int) -> str:
    return f"{kind}-{number:06d}-{uuid.uuid4().hex[:12]}.bin"


def _compute_fingerprints(ids: np.ndarray) -> np.ndarray:
    return mix64(ids, _FINGERPRINT_SEED).astype(np.uint32)


def _index_bucket(num_files: int) -> Column:
    return pmod(xxhash64("doc_id"), lit(num_files)).alias("index")


def _iter_run_slices(is_run_start: np.ndarray) -> Iterator[slice]:
    bounds = [*np.flatnonzero(is_run_start).tolist(), len(is_run_start)]
    return map(slice, bounds, bounds[1:])


@dataclass(frozen=True)
class Manifest:
    id_type: str
    shards: list[str]
    shard_starts: list[int]
    """The global token offset of each shard, followed by the total token count."""
    indexes: list[tuple[str, int] | None]
    """The name and entry count of each index file, or None if it has no entries."""


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store. Single documents can be read without Spark."""

    folder: str
    manifest: Manifest
    _functions: dict[int, PerfectHash] = field(
        default_factory=dict, repr=False, compare=False
    )

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the store in ``folder``, which must be an absolute path or a URI."""
        with _open_input_file(folder, MANIFEST) as file:
            return cls(folder, Manifest(**json.loads(file.read())))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Uses one index read and one shard read."""
        digest = xxhash.xxh64_digest(struct.pack("<q", doc_id), seed=42)
        index = int.from_bytes(digest, signed=True) % len(self.manifest.indexes)
        _, entries = self._entries(index, np.array([doc_id], np.int64))
        for _, shard, offset, length in entries.tolist():
            return self._ids(shard, offset, length)
        return None

    def read(self, doc_ids: DataFrame) -> DataFrame:
        """Return one row per distinct ``doc_id`` in ``doc_ids``, skipping unknown ids.

        ``start`` is the document's global token offset. ``ids`` holds its ``n_tokens`` token ids as
        unsigned 32-bit integers. Only keys and locations are shuffled, never token ids.
        """
        keys = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
        keys = keys.select("doc_id", _index_bucket(len(self.manifest.indexes)))
        locations = map_batches(
            keys.repartition("index").sortWithinPartitions("index"),
            self._locate,
            "doc_id long, shard long, offset long, length long",
        )
        # Locations are tiny relative to their token data, so Spark must not coalesce partitions by size.
        num_partitions = get_shuffle_partitions(doc_ids.sparkSession)
        block = floor(col("offset") / _TOKENS_PER_READ)
        return map_batches(
            locations.repartition(num_partitions, "shard", block).sortWithinPartitions(
                "shard", "offset"
            ),
            self._fetch,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def _entries(self, index: int, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the document ``ids`` found in an index file, along with their entries."""
        if not self.manifest.indexes[index]:
            return ids[:0], np.zeros(0, ENTRY)
        name, count = self.manifest.indexes[index]
        with _open_input_file(self.folder, name) as file:
            if index not in self._functions:
                file.seek(count * ENTRY.itemsize)
                self._functions[index] = PerfectHash.from_bytes(file.read())
            positions = self._functions[index].numbers(ids).clip(0)
            first = int(positions.min())
            last = int(positions.max())
            data = file.read_at(
                (last - first + 1) * ENTRY.itemsize, first * ENTRY.itemsize
            )
        entries = np.frombuffer(data, ENTRY)[positions - first]
        is_match = entries["fingerprint"] == _compute_fingerprints(ids)
        return ids[is_match], entries[is_match]

    def _ids(self, shard: int, offset: int, length: int) -> np.ndarray:
        dtype = np.dtype(self.manifest.id_type)
        with _open_input_file(self.folder, self.manifest.shards[shard]) as file:
            data = file.read_at(length * dtype.itemsize, offset * dtype.itemsize)
        if len(data) != length * dtype.itemsize:
            raise OSError(
                f"{self.manifest.shards[shard]} is shorter than its index says"
            )
        return np.frombuffer(data, dtype).astype(tokens.ID_TYPE)

    def _locate(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            doc_ids, indexes = (column.to_numpy() for column in batch.columns)
            for run in _iter_run_slices(changes(indexes)):
                found_ids, entries = self._entries(
                    int(indexes[run.start]), doc_ids[run]
                )
                yield [
                    found_ids,
                    *(entries[name].astype(np.int64) for name in ENTRY.names[1:]),
                ]

    def _fetch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Read documents at the given locations, merging contiguous ranges into one request."""
        for batch in batches:
            doc_ids, shards, offsets, lengths = (
                column.to_numpy() for column in batch.columns
            )
            is_run_start = changes(shards) | changes(offsets // _TOKENS_PER_READ)
            is_run_start[1:] |= offsets[1:] != (offsets + lengths)[:-1]
            for run in _iter_run_slices(is_run_start):
                shard = int(shards[run.start])
                bounds = lengths_to_offsets(lengths[run])
                token_ids = self._ids(shard, int(offsets[run.start]), int(bounds[-1]))
                starts = self.manifest.shard_starts[shard] + offsets[run]
                yield [
                    doc_ids[run],
                    starts,
                    lengths[run],
                    to_binary_array(token_ids, bounds),
                ]


def _write_shards(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_type: str
) -> DataFrame:
    """Write one shard per range of document ids and return the location of each row."""
    get_encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        chunks = slices(batches, "text", tokens.SLICE_BYTES)
        if (first := next(chunks, None)) is None:
            return
        partition_id = TaskContext.get().partitionId()
        tokens_written = 0
        name = _generate_file_name("tokens", partition_id)
        with _create(folder, name) as file:
            for batch in chain([first], chunks):
                token_ids, offsets = get_encoder().encode(batch["text"])
                file.write(token_ids.astype(id_type).tobytes())
                location = [
                    [partition_id] * len(batch),
                    [name] * len(batch),
                    tokens_written + offsets[:-1],
                ]
                yield [batch["doc_id"], *location, np.diff(offsets)]
                tokens_written += len(token_ids)

    texts = select_keyed_texts(docs).select("key.*", "text")
    sort_keys = ["doc_id", "text_hash"]
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    schema = "doc_id long, part long, file string, offset long, length long"
    return storage.materialize(map_batches(sorted_texts, write_partition, schema))


def _write_indexes(
    locations: DataFrame, folder: str, partition_ids: list[int], num_files: int
) -> list:
    def write_index_file(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        doc_ids = group["doc_id"].to_numpy()
        perfect_hash = PerfectHash.build(doc_ids)
        entries = np.zeros(len(doc_ids), ENTRY)
        entries["fingerprint"] = _compute_fingerprints(doc_ids)
        entries["shard"] = np.searchsorted(partition_ids, group["part"].to_numpy())
        entries["offset"], entries["length"] = group["offset"], group["length"]
        name = _generate_file_name("index", key[0].as_py())
        with _create(folder, name) as file:
            file.write(entries[np.argsort(perfect_hash.numbers(doc_ids))].tobytes())
            file.write(perfect_hash.to_bytes())
        return pa.table(
            {"index": [key[0].as_py()], "file": [name], "entries": [len(doc_ids)]}
        )

    first_location = F.min(F.struct("part", "offset", "length")).alias("place")
    deduplicated = (
        locations.dropna(subset="doc_id").groupBy("doc_id").agg(first_location)
    )
    grouped = deduplicated.select(
        "doc_id", "place.*", _index_bucket(num_files)
    ).groupBy("index")
    written_files = grouped.applyInArrow(
        write_index_file, "index long, file string, entries long"
    ).collect()
    files_by_index = {
        index: (name, num_entries) for index, name, num_entries in written_files
    }
    return [files_by_index.get(index) for index in range(num_files)]


def write_token_store(
    docs: DataFrame, folder: str, tokenizer_path: str, end_id: int
) -> TokenStore:
    """Tokenize ``docs`` and write a store to ``folder``, which must not already contain one.

    Every document ends with ``end_id``, so a null or empty text encodes to just that token. All
    rows are written, but the index points only to the first row for each ``doc_id`` and omits rows
    with a null id. An empty input produces a store with no shards.
    """
    spark = docs.sparkSession
    if storage.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a token store")
    uri = storage.get_qualified_uri(spark, folder)
    max_token_id = max(
        end_id, *Tokenizer.from_file(tokenizer_path).get_vocab().values()
    )
    id_type = "<u2" if max_token_id < 2**16 else "<u4"

    locations = _write_shards(docs, uri, tokenizer_path, end_id, id_type)
    size_aggs = [F.sum("length").alias("ids"), F.count("doc_id").alias("keys")]
    shards = sorted(locations.groupBy("part", "file").agg(*size_aggs).collect())
    # Give small stores extra index files so that indexing runs in parallel across cores.
    num_index_files = max(
        -(-sum(shard.keys for shard in shards) // KEYS_PER_INDEX_FILE),
        min(len(shards), spark.sparkContext.defaultParallelism),
        1,
    )
    manifest = Manifest(
        id_type,
        [shard.file for shard in shards],
        list(accumulate((shard.ids for shard in shards), initial=0)),
        _write_indexes(
            locations, uri, [shard.part for shard in shards], num_index_files
        ),
    )
    with _create(uri, MANIFEST) as file:
        file.write(json.dumps(asdict(manifest)).encode())
    return TokenStore(uri, manifest)
