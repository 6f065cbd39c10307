"""Helpers for reading corpus tables and joining operator results back to their source rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from basketcast.sources.schemas import check_schema

# The six ASCII whitespace characters used as word delimiters.
WHITESPACE = " \t\n\x0b\x0c\r"

_REQUIRED_COLUMNS = {
    "documents": "doc_id bigint, text string, lang string, source string",
    "pages": "page_id bigint, url string",
    "benchmark": "item_id bigint, text string",
}


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of `<corpus_dir>/<table_name>.parquet` and validate the schema of the required ones."""
    path = f"{str(corpus_dir).rstrip('/')}/{table_name}.parquet"
    df = spark.read.parquet(path)
    check_schema(path, df.schema, StructType.fromDDL(_REQUIRED_COLUMNS[table_name]))
    return df


def held_out(n_folds: int) -> Column:
    """Flag holdout rows, where the CRC-32 of the `doc_id` string is divisible by `n_folds`. Null ids return false."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def document_key() -> Column:
    """Build a document's join key from its id and text hash.

    Unlike `doc_id` alone, this key is null-safe and distinguishes different texts that share an id.
    Its type exactly matches that of a stored key, so Spark does not reshuffle rows already partitioned by it.
    """
    return (
        F.struct("doc_id", F.xxhash64("text"))
        .cast("struct<doc_id: bigint, text_hash: bigint>")
        .alias("key")
    )


def to_keyed_rows(documents_df: DataFrame) -> DataFrame:
    """Return each document as a `key` and a `row` struct to avoid name collisions with intermediate columns."""
    return documents_df.select(document_key(), F.struct("*").alias("row"))
