"""Queries that run the corpus operators with production settings on one data directory.

The directory contains ``documents`` and, depending on the query, ``pages`` (page_id, url, html),
``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding) and
``conversations`` (conv_id, turn, role, text). Queries that write files take a ``target`` directory,
which defaults to a scratch directory, and return checksums of the data they read back.
Tokenizer files are loaded from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from shelftrace.llm import toxicity
from shelftrace.llm.conversations import audit_conversations, repair_conversations
from shelftrace.llm.corpus import text_or_empty
from shelftrace.llm.decontamination import flag_contaminated
from shelftrace.llm.html_text import extract_text
from shelftrace.llm.near_duplicates import assign_near_duplicate_classes
from shelftrace.llm.packing import pack_documents, write_buckets
from shelftrace.llm.paragraphs import remove_repeated_paragraphs
from shelftrace.llm.repeats import find_repeats
from shelftrace.llm.sharding import shuffle_into_shards
from shelftrace.llm.token_store import write_token_store
from shelftrace.llm.tokens import get_tokenizer_path
from shelftrace.llm.urls import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    label_by_rules,
    train_url_model,
)
from shelftrace.llm.whitening import fit_whitening, whiten
from shelftrace.llm.winnowing import fingerprint_documents
from shelftrace.sources.tables import get_table_path
from shelftrace.storage import create_scratch_folder

SHARDS = 24
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 1
STORE_TOKENIZER = "word_bpe_49k.json"
STORE_END_ID = 2
COMPONENTS = 32
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

_ID_BYTES = 8


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_table_path(data_dir, table_name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, whose labels are never used for training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    train_labels = read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.train(read_corpus(spark, data_dir), train_labels)


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    return pack_documents(
        docs, get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), PACKING_END_ID
    )


def sequences_to_chunks(sequences: DataFrame) -> DataFrame:
    """Represent each sequence as a single document chunk that spans the whole sequence."""
    checksum = crc32("ids").alias("ids_crc32")
    offset = lit(0).cast("long").alias("offset")
    chunk_columns = ["doc_id", "start", "length", checksum, "doc_tokens"]
    return sequences.select(*chunk_columns, "sequence_id", offset, "ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_text(read_corpus(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as token sequences, bucketed by power-of-two length."""
    sequences = build_training_sequences(read_corpus(spark, data_dir), tokenizer_dir)
    stored = write_buckets(
        sequences, f"{target or create_scratch_folder(spark)}/sequences"
    )
    return sequences_to_chunks(stored).drop("ids")


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle into shards of equal row count."""
    sharded = shuffle_into_shards(
        read_corpus(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    return sharded.select(
        "doc_id",
        (octet_length(text_or_empty(sharded)).cast("long") + _ID_BYTES).alias("size"),
        crc32(text_or_empty(sharded)).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def texts_without_repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate paragraphs and passages from all documents, keeping first occurrences."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return remove_repeated_paragraphs(docs).withColumn(
        "has_repeats", col("n_removed") > 0
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return assign_near_duplicate_classes(read_corpus(spark, data_dir))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 100+ bytes, and hash the remainder."""
    span_lengths = transform("spans", lambda span: span["end"] - span["start"])
    return find_repeats(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        aggregate(span_lengths, lit(0).cast("long"), lambda total, n: total + n).alias(
            "n_removed"
        ),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's winnowing fingerprints with their word positions."""
    return fingerprint_documents(read_corpus(spark, data_dir)).select(
        "doc_id", "fingerprints"
    )


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different values."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus(spark, data_dir), benchmark)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    scored = toxicity.score_documents(
        read_corpus(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and read each one back through the store's index."""
    docs = read_corpus(spark, data_dir)
    tokenizer_path = get_tokenizer_path(STORE_TOKENIZER, tokenizer_dir)
    store_dir = f"{target or create_scratch_folder(spark)}/tokens"
    stored = write_token_store(docs, store_dir, tokenizer_path, STORE_END_ID).read(docs)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project all embeddings onto their top principal components, scaled to unit variance."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings, COMPONENTS)).select(
        "vec_id", "whitened"
    )


def repaired_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation with the minimum-cost edits that make its roles alternate."""
    return repair_conversations(read_corpus(spark, data_dir, "conversations"))


def conversation_audits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors and the edits that repair it."""
    return audit_conversations(read_corpus(spark, data_dir, "conversations"))


def url_verdicts(
    spark: SparkSession, data_dir: str, rules: Sequence[Rule] = URL_RULES
) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on their labels."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, train_url_model(label_by_rules(pages, rules)), rules
    )
    return classified.select("page_id", "host", "path", "rule", "verdict", "score")
