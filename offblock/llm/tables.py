"""Helpers for reading corpus tables and materializing intermediate tables in the shared directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offblock.sources.tables import table_path
from offblock.sources.workspace import new_scratch_dir

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

_SMALL_TABLE_BYTES = 2**24
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def row_key() -> Column:
    """Return a document's join key. It includes a text hash to distinguish documents with null or duplicate ids."""
    # Match the nullability of a stored key. Otherwise a join would cast it, and later steps could not reuse its shuffle.
    return F.struct(
        "doc_id",
        F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("text_hash"),
    )


def unpack_row_struct(df: DataFrame, **columns: Column) -> DataFrame:
    """Flatten the ``row`` struct, which shields the caller's columns from name collisions, and set `columns`."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def with_evaluation_barrier(df: DataFrame) -> DataFrame:
    """Force each column to be evaluated once, rather than again per exploded element or in a later filter."""
    return df.select(F.inline(F.array(F.struct("*"))))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small table across all cores; it is often one row group, which a single task would read."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if size_bytes <= _SMALL_TABLE_BYTES
        else df
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write compressed Parquet to the shared directory and read it back, freeing upstream shuffle files immediately."""
    spark = df.sparkSession
    path = new_scratch_dir(df.sparkSession, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
