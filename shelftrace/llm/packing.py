"""Build training sequences by power-of-two decomposition.

A document of 2,600 tokens is split into sequences of 2,048, 512, 32 and 8 tokens, following the
binary representation of its length. Sequences of equal length form a bucket, from which a trainer
draws full batches. No padding is needed and no sequence crosses a document boundary. See Pouransari
et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id

from shelftrace.llm import tokens
from shelftrace.llm.arrays import to_binary_array, lengths_to_offsets
from shelftrace.llm.corpus import map_batches, slices, text_or_empty

MAX_LENGTH = 2048


def split_into_powers_of_two(
    totals: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split totals into powers of two, longest first, and return each chunk's row and length."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    rows, buckets = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(powers)
    )
    return rows, powers[buckets]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, max_length: int = MAX_LENGTH
) -> DataFrame:
    """Tokenize and split documents into one row per sequence, without a shuffle.

    ``ids`` holds ``length`` of the document's ``doc_tokens`` token ids, from offset ``start``, as
    little-endian unsigned 32-bit integers. Every document ends with ``end_id``, so a null or empty
    text yields a sequence of just that id. All rows are packed, including duplicates and rows with
    a null id. ``sequence_id`` is unique but not consecutive.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = tokens.broadcast_encoder(docs.sparkSession, tokenizer, end_id)

    def build_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in slices(batches, "text", tokens.SLICE_BYTES):
            ids, offsets = encoder().encode(batch["text"])
            token_counts = np.diff(offsets)
            rows, lengths = split_into_powers_of_two(token_counts, max_length)
            bounds = lengths_to_offsets(lengths)
            starts = bounds[:-1] - offsets[rows]
            sequences = to_binary_array(ids, bounds)
            yield [
                batch["doc_id"].take(rows),
                starts,
                lengths,
                token_counts[rows],
                sequences,
            ]

    texts = docs.select(col("doc_id").cast("long"), text_or_empty(docs).alias("text"))
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return map_batches(texts, build_sequences, schema).select(
        monotonically_increasing_id().alias("sequence_id"), "*"
    )


def write_buckets(sequences: DataFrame, path: str) -> DataFrame:
    """Write ``sequences`` to a new ``path`` as Parquet partitioned by length, and read them back.

    Partition pruning lets a filter on ``length`` read only the matching bucket.
    """
    sequences.write.partitionBy("length").parquet(path, compression="zstd")
    stored = sequences.sparkSession.read.schema(sequences.schema).parquet(path)
    return stored.select(sequences.columns)
