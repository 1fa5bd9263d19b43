"""Toxicity scoring with a factorization machine over hashed terms.

The :mod:`factorization machine <shelftrace.llm.factorization>` models pairwise term interactions,
so it can learn that an insult and a group name are toxic together but harmless on their own. Terms
are mapped to a fixed-size feature space with the hashing trick; there is no vocabulary.

A term is a word or a word prefix; prefixes generalize to unseen inflections. Features are binary,
so a toxic sentence is not diluted by a long surrounding text. Repeated terms with a high relative
frequency emit extra features, which separate abusive use of an ambiguous word from incidental use.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    min_by,
    octet_length,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from shelftrace.llm import arrays
from shelftrace.llm.corpus import (
    sample_by_hash,
    select_keyed_texts,
    map_slices,
    iter_text_slices,
    text_or_empty,
)
from shelftrace.llm.factorization import (
    TrainingConfig,
    FactorizationMachine,
    Features,
    fit_factorization_machine,
)
from shelftrace.llm.words import split_words
from shelftrace.storage import materialize, working_tables

THRESHOLD = 0.5

# In a much smaller hash space, very long texts would collide with toxic terms by chance.
_SLOT_BITS = 30
_NUM_SLOTS = 2**_SLOT_BITS

# Adjacent slots form a group. Scoring skips groups that contain no model features.
_GROUP_BITS = 10

_STEM_LENGTHS = (3, 4, 5, 6, 7)

# Relative term frequencies at which a repeated term emits extra features in the following slots.
_DENSITIES = (0.004, 0.008, 0.016)


@dataclass(frozen=True)
class Training:
    """Settings for training on whole labelled documents, sampled by a hash of their ids.

    The sample is capped at ``max_examples`` documents and at roughly ``max_sample_bytes`` of text.
    Its features need about the same amount of memory, in a single process.
    """

    max_examples: int = 100_000
    max_sample_bytes: int = 2**26
    descent: TrainingConfig = TrainingConfig()


def hash_terms(texts: pa.Array, group_mask: np.ndarray | None = None) -> Features:
    """Hash each text's terms to slots, optionally filtering base slots by ``group_mask``."""
    words = split_words(texts.to_pylist(), _STEM_LENGTHS)
    row_bits = words.rows() << _SLOT_BITS
    term_keys = []
    for stem_length, hashes in zip(
        [0, *_STEM_LENGTHS], [words.hashes, *words.prefixes]
    ):
        slots, keep = (hashes >> np.uint64(64 - _SLOT_BITS)).view(
            np.int64
        ), words.lengths > stem_length
        keep = np.flatnonzero(
            keep if group_mask is None else keep & group_mask[slots >> _GROUP_BITS]
        )
        term_keys.append(row_bits[keep] | slots[keep])
    keys, counts = np.unique(np.concatenate(term_keys), return_counts=True)

    repeated_keys = keys[counts > 1]
    rows, slots = np.divmod(repeated_keys, _NUM_SLOTS)
    frequencies = counts[counts > 1] / np.diff(words.offsets)[rows]
    density_keys = [
        (rows << _SLOT_BITS | (slots + level) % _NUM_SLOTS)[frequencies >= density]
        for level, density in enumerate(_DENSITIES, 1)
    ]
    keys = np.sort(np.concatenate([keys, *density_keys]), kind="stable")
    keys = keys[arrays.changes(keys)]
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _SLOT_BITS)
    return Features((keys & _NUM_SLOTS - 1).astype(np.int32), offsets)


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model: ``machine`` has one row per entry of ``slots``; all other weights are 0."""

    slots: np.ndarray
    machine: FactorizationMachine

    def scores(self, texts: pa.Array) -> np.ndarray:
        group_mask = np.zeros(_NUM_SLOTS >> _GROUP_BITS, bool)
        chunks = [[]]
        for level in (0, len(_DENSITIES)):
            group_mask[self.slots - level >> _GROUP_BITS] = True
        for bounds in iter_text_slices(texts):
            slots, offsets = hash_terms(texts[bounds], group_mask)
            rows = np.searchsorted(self.slots, slots)
            known_features = Features(rows, offsets).only(
                np.append(self.slots, -1)[rows] == slots
            )
            chunks.append(self.machine.probabilities(known_features))
        return np.concatenate(chunks)


def _sample_examples(docs: DataFrame, labels: DataFrame, config: Training) -> DataFrame:
    """Return a sample of ``doc_id``, ``text`` and ``label`` rows, deduplicated by text.

    Both broadcast tables have at most ``max_examples`` rows, so only the sample is shuffled.
    """
    label = F.max((col("toxic").cast("int") == 1).cast("int")).alias("label")
    sample = sample_by_hash(
        labels["doc_id", "toxic"].dropna(), "doc_id", label, config.max_examples
    )
    texts = select_keyed_texts(docs).select(
        "key.*", "text", octet_length("text").alias("size")
    )
    by_text = texts.join(broadcast(sample), "doc_id").groupBy(
        "text_hash", "size", "label"
    )
    by_doc = by_text.agg(F.min("doc_id").alias("doc_id")).groupBy("doc_id", "label")
    size = min_by("size", "text_hash").alias("size")
    selected = materialize(by_doc.agg(F.min("text_hash").alias("text_hash"), size))

    (total_bytes,) = selected.agg(zeroifnull(F.sum("size"))).first()
    hash_fraction = shiftrightunsigned(xxhash64("doc_id", "text_hash"), 11) / 2**53
    selected = selected.filter(
        hash_fraction * total_bytes < config.max_sample_bytes
    ).drop("size")
    examples = texts.join(broadcast(selected), ["doc_id", "text_hash"])
    return examples.select("doc_id", "text", "label").distinct()


def _encode_examples(examples: DataFrame) -> tuple[Features, np.ndarray]:
    def encode(batch: pa.RecordBatch) -> list:
        return [
            batch["doc_id"],
            arrays.to_binary_array(*hash_terms(batch["text"])),
            batch["label"],
        ]

    table = map_slices(
        examples, encode, "doc_id long, slots binary, label int"
    ).toArrow()
    order = np.argsort(table["doc_id"].to_numpy())
    parts = [np.frombuffer(table["slots"][row].as_buffer(), np.int32) for row in order]
    slots = np.concatenate([np.zeros(0, np.int32), *parts])
    offsets = arrays.lengths_to_offsets([len(part) for part in parts])
    return Features(slots, offsets), table["label"].to_numpy()[order]


def train(
    docs: DataFrame, labels: DataFrame, config: Training = Training()
) -> ToxicityModel:
    """Fit a model to the texts in ``docs`` and the 0/1 ``toxic`` column of ``labels``.

    Null labels are ignored, and an id with conflicting labels is treated as toxic. Duplicate rows
    and duplicate texts under different ids count once. With no examples, every text scores 1/3.
    """
    with working_tables(docs.sparkSession):
        features, targets = _encode_examples(_sample_examples(docs, labels, config))
    pa.default_memory_pool().release_unused()
    return ToxicityModel(*fit_factorization_machine(features, targets, config.descent))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that ``text`` is toxic. The text must not be null."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    return score(text)


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column to ``docs``, computed from each row's text alone.

    Null and empty texts score the same as a text with no known terms.
    """
    return docs.withColumn("score", toxicity(text_or_empty(docs), model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return docs.filter(toxicity(text_or_empty(docs), model) < threshold)
