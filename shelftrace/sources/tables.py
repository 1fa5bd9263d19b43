"""Read a folder's known tables, always with their declared schemas."""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, when, zeroifnull
from pyspark.sql.types import StructType

from shelftrace import storage
from shelftrace.operators.relational import empty_dataframe, lookup_join, union_all
from shelftrace.schemas import LISTING_KEY, STRING, TABLE_SCHEMAS, extended
from shelftrace.versions import Part, VersionLog, get_parts_folder, plain_folder

# Top-level category names for all marketplaces, used unless a folder defines its own.
DEFAULT_TOP_CATEGORIES = [
    "Automotive",
    "Patio, Lawn & Garden",
    "Baby Products",
    "Tools & Home Improvement",
    "Sports & Outdoors",
    "Home & Kitchen",
    "Office Products",
]


def get_table_path(folder: str, name: str) -> str:
    """Return the path of an unversioned table, which may be a single file or a directory."""
    return f"{folder}/{plain_folder(name)}"


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Restore the column order and empty marketplace names after a partitioned read.

    Spark puts partition columns last and reads empty partition values as null.
    """
    df = df.select(schema.names)
    return df.fillna("", "marketplace") if "marketplace" in schema.names else df


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    df = spark.read.schema(schema).parquet(path)
    return df if storage.is_file(spark, path) else conform_to_schema(df, schema)


def _union_parts(
    spark: SparkSession, folder: str, parts: dict[int, Part], schema: StructType
):
    """Union the rows of each part's active marketplaces, with the part index as ``_turn``."""
    return union_all(
        read_parquet(spark, f"{folder}/{part.folder}", schema)
        .filter(col("marketplace").isin(part.marketplaces))
        .withColumn("_turn", lit(index))
        for index, part in parts.items()
    )


def _drop_superseded_rows(df: DataFrame, folder: str, parts: list[Part]) -> DataFrame:
    data_df = df.drop("_turn")
    if not (
        superseding := {
            index: part for index, part in enumerate(parts) if part.supersedes
        }
    ):
        return data_df
    by_listing = _union_parts(
        df.sparkSession, folder, superseding, data_df.schema
    ).groupBy(LISTING_KEY)
    latest = by_listing.agg(F.max("_turn").alias("_newest"))
    if df.isStreaming:
        joined = df.join(latest, LISTING_KEY, "left")
    else:
        joined = lookup_join(
            df, latest, sum(part.supersedes for part in parts), LISTING_KEY, "left"
        )
    return joined.filter(col("_turn") >= zeroifnull("_newest")).select(data_df.columns)


def read_parts(
    spark: SparkSession, folder: str, parts: list[Part], schema: StructType
) -> DataFrame:
    """Read ``parts`` as a single table, dropping superseded rows."""
    if not parts:
        return empty_dataframe(spark, schema)
    df = _union_parts(spark, folder, dict(enumerate(parts)), schema)
    return _drop_superseded_rows(df, folder, parts)


def read_tables(
    spark: SparkSession, folder: str, *names: str, version: int | None = None
) -> list[DataFrame]:
    """Read a snapshot of a folder's tables at ``version``, by default the latest.

    The snapshot is unaffected by later publishes and stays valid until its version is retired.
    """
    version_log = VersionLog(spark, folder)
    published = (
        version_log.latest() if version is None else version_log.get(version)
    ).tables
    return [
        (
            read_parts(spark, folder, published[name], TABLE_SCHEMAS[name])
            if name in published
            else read_parquet(spark, get_table_path(folder, name), TABLE_SCHEMAS[name])
        )
        for name in names
    ]


def read_table(
    spark: SparkSession, folder: str, name: str, version: int | None = None
) -> DataFrame:
    return read_tables(spark, folder, name, version=version)[0]


def read_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's ``top_categories`` table, or return the defaults if it does not exist."""
    if storage.exists(spark, get_table_path(folder, "top_categories")):
        return read_table(spark, folder, "top_categories")
    return spark.range(1).select(explode(lit(DEFAULT_TOP_CATEGORIES)).alias("category"))


def _read_file_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str | int | None
) -> DataFrame:
    if storage.is_file(spark, path):
        # The file source accepts a directory or a glob pattern, but not a single file path.
        path = re.sub(r"([^/]+)$", r"{\1}", path)
    # Put marketplace last so that files partitioned by marketplace can start landing at any time.
    fields = sorted(schema, key=lambda field: field.name == "marketplace")
    reader = spark.readStream.options(
        **{key: value for key, value in options.items() if value}
    )
    return conform_to_schema(reader.schema(StructType(fields)).parquet(path), schema)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first.

    A versioned table is streamed at its latest version. A query restarted from its checkpoint
    picks up the parts that have been published since.
    """
    schema = TABLE_SCHEMAS[name]
    table_path = get_table_path(folder, name)
    read_stream = partial(_read_file_stream, spark, maxFilesPerTrigger=files_per_batch)
    if (parts := VersionLog(spark, folder).latest().tables.get(name)) is None:
        return read_stream(table_path, schema)

    # A checkpoint fixes the number of sources, so match all written parts with a single glob.
    root = f"{folder}/{get_parts_folder(name)}"
    part_ids = [part.folder.partition("=")[2] for part in parts]
    pattern = f"{root}/part={{{','.join(filter(None, part_ids))}}}"
    sources = [read_stream(pattern, extended(schema, part=STRING), basePath=root)]
    if storage.exists(spark, table_path):
        sources.append(read_stream(table_path, schema).withColumn("part", lit("")))
    index_exprs = [
        when(
            (col("part") == part_ids[index])
            & col("marketplace").isin(part.marketplaces),
            index,
        )
        for index, part in enumerate(parts)
    ]
    df = (
        union_all(sources)
        .withColumn("_turn", coalesce(*index_exprs, lit(-1)))
        .drop("part")
    )
    return _drop_superseded_rows(df.filter(col("_turn") >= 0), folder, parts)
