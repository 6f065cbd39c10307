"""Read the raw tables in an input folder."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketcast.sources import files, schemas
from basketcast.sources.csv_tables import read_csv_by_name
from basketcast.sources.keyed_table import KeyedTable

TABLE_SETTING = "spark.basketcast.table"


def read_table(
    spark: SparkSession, path: str, schema: StructType, keys: Sequence[str] = ()
) -> DataFrame:
    """Read a table, as Parquet unless its path ends in `.csv` or `.table`, and validate it against `schema`."""
    if path.endswith(".csv"):
        return read_csv_by_name(spark, path, schema)
    df = (
        KeyedTable(spark, path, keys).read()
        if path.endswith(".table")
        else spark.read.parquet(path)
    )
    schemas.check_schema(path, df.schema, schema)
    return df.selectExpr(*schema.names)


class Inputs:
    """Lazily loads and validates input tables, so a job needs only the tables that it reads.

    A table is `<name>.parquet`, `<name>.csv` or the `KeyedTable` `<name>.table` in the folder. The setting
    `spark.basketcast.table.<name>` overrides the path, for example to read the output of an earlier job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._paths: dict[str, str] = {}

    def check(self, *table_names: str) -> dict[str, str]:
        """Validate the named tables now, so that a long run fails fast, and return the paths of all loaded tables."""
        for name in table_names:
            getattr(self, name)
        return dict(self._paths)

    def size(self, name: str) -> int:
        """Return the size in bytes of the table stored as `name`."""
        return files.size(self.spark, self._locate(name))

    def _read(self, name: str, schema: StructType) -> DataFrame:
        self._paths[name] = self._locate(name)
        return read_table(
            self.spark, self._paths[name], schema, schemas.TABLE_KEYS.get(name, ())
        )

    def _locate(self, name: str) -> str:
        override = self.spark.conf.get(f"{TABLE_SETTING}.{name}", None)
        paths = (
            [override]
            if override
            else [f"{self.folder}/{name}.{ext}" for ext in ("parquet", "csv", "table")]
        )
        for path in paths:
            if files.exists(self.spark, path):
                return path
        raise FileNotFoundError(f"there is no {' or '.join(paths)}")

    @cached_property
    def orders(self) -> DataFrame:
        return self._read("basket_orders", schemas.ORDERS)

    @cached_property
    def prior_lines(self) -> DataFrame:
        return self._read("prior_lines", schemas.LINES)

    @cached_property
    def train_lines(self) -> DataFrame:
        return self._read("train_lines", schemas.LINES)

    @cached_property
    def products(self) -> DataFrame:
        return self._read("products", schemas.PRODUCTS)

    @cached_property
    def aisles(self) -> DataFrame:
        return self._read("aisles", schemas.AISLES)

    @cached_property
    def departments(self) -> DataFrame:
        return self._read("departments", schemas.DEPARTMENTS)

    @cached_property
    def product_vectors(self) -> DataFrame:
        return self._read("product_vectors", schemas.VECTORS)

    @cached_property
    def main_scores(self) -> DataFrame:
        return self._read("main_scores", schemas.SCORES)

    @cached_property
    def second_scores(self) -> DataFrame:
        return self._read("second_scores", schemas.SCORES)

    @property
    def models(self) -> dict[str, DataFrame]:
        """Both score tables, keyed by model name."""
        return {"main": self.main_scores, "second": self.second_scores}

    @cached_property
    def csv_rows(self) -> DataFrame:
        return self._read("csv_rows", schemas.CSV_ROWS)
