"""Read and write trusted CSV tables with a header. Use `deliveries` for files that may contain invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from basketcast.sources.schemas import check_schema

# Quotes inside a field are escaped by doubling, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write `df` as a folder of CSV files with headers. Nulls are written as empty fields."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files whose header exactly matches `schema`. A mismatch or malformed record fails the job."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, enforceSchema=False, mode="FAILFAST"
    )


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` by name, allowing any column order and ignoring extra columns."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in header
        ]
    )
    check_schema(path, file_schema, schema)
    return read_csv(spark, path, file_schema).select(*schema.names)
