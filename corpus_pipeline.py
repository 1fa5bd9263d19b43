"""Pipeline that turns raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` holds the auxiliary tables. All stages but the last preserve the input columns, whatever
their names. No stage truncates long texts, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from shelftrace.llm import queries
from shelftrace.llm.decontamination import drop_contaminated
from shelftrace.llm.near_duplicates import drop_near_duplicates
from shelftrace.llm.repeats import remove_repeats
from shelftrace.llm.toxicity import drop_toxic
from shelftrace.storage import (
    files_digest,
    allocate_owned_folder,
    create_scratch_folder,
    working_tables,
    write_step,
)
from shelftrace.versions import Part, VersionLog


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Each row is scored on its text alone. Null and empty texts are scored as having no terms.
    """
    return drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates.

    Duplicate rows collapse to one. Null and empty texts form one cluster, and null ids sort first.
    """
    return drop_near_duplicates(docs)


def without_repeated_bytes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100 or more bytes that occurred earlier, and drop emptied documents.

    Texts that were already null or empty are kept. Duplicate rows are not matched to each other.
    """
    return remove_repeats(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``.

    Null and empty texts never match. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, queries.read_corpus(spark, sf_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split the documents' token ids into sequences, sorted by length within each partition.

    A null or empty text yields only the end token id. Duplicate rows are packed once per copy.
    """
    return queries.sequences_to_chunks(
        queries.build_training_sequences(docs)
    ).sortWithinPartitions("length")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_dedup", without_near_duplicates),
    ("suffix_array_dedup", without_repeated_bytes),
    ("decontamination", without_benchmark_items),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing the output of each.

    ``target`` (a scratch folder by default) holds the output of the last completed stage. An
    interrupted run resumes from there when given the same ``target`` and input files.
    """
    version_log = VersionLog(spark, target or create_scratch_folder(spark))
    input_names = ("documents", "labels", "benchmark")
    inputs = [queries.read_corpus(spark, sf_dir, name) for name in input_names]
    docs = inputs[0]
    digests = list(map(files_digest, inputs))
    latest = version_log.latest()
    completed_stages = (
        latest.notes["stages"] if latest.notes.get("inputs") == digests else 0
    )
    if completed_stages:
        docs = spark.read.parquet(
            f"{version_log.folder}/{latest.tables['result'][0].folder}"
        )

    for stage_number, (name, stage) in enumerate(
        STAGES[completed_stages:], completed_stages + 1
    ):
        path = allocate_owned_folder(f"{version_log.folder}/{name}-")
        with working_tables(spark):
            part = Part(
                path.rpartition("/")[2], write_step(stage(spark, docs, sf_dir), path)
            )
        checkpoint = {"result": [part]}, {"inputs": digests, "stages": stage_number}
        version_log.publish(lambda version: version.changed(*checkpoint))
        version_log.retire(keep=1)
        docs = spark.read.parquet(path)
    return docs
