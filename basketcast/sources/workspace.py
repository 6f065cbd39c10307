"""A job's output directory, to which tables are written atomically."""

import json
import logging
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from basketcast.session import run_concurrently
from basketcast.sources import files
from basketcast.sources.csv_tables import read_csv, write_csv
from basketcast.sources.scratch import unique_scratch_path, short_lived_scratch

log = logging.getLogger(__name__)

_DESCRIPTION_FILE = "_table.json"


class Workspace:
    """Named tables, models and reports under one root directory.

    Each output is written to a hidden staging path and renamed on completion, so an interrupted job
    never exposes a partial table. Nothing is overwritten: writing the same name twice is an error.
    If `root` is omitted, a new directory in the cluster's shared scratch directory is used.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            str(root).rstrip("/") if root else unique_scratch_path(spark, "output")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def publish(self, name: str, write_fn: Callable[[str], Any]) -> None:
        """Call `write_fn` with a staging path, then rename its output to `name`."""
        if self.has(name):
            raise FileExistsError(
                f"{self.path(name)} already exists; choose a new output folder"
            )
        staging_path = self.path(f"_staged-{uuid.uuid4().hex}")
        write_fn(staging_path)
        files.rename(self.spark, staging_path, self.path(name))
        log.info("wrote %s", self.path(name))

    def save(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write `df` as Parquet and return the saved table."""
        writer = df.write.options(**files.PARQUET_OPTIONS)
        return self._save(
            name,
            df,
            "parquet",
            lambda path: writer.parquet(path, partitionBy=partition_by),
        )

    def save_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as CSV with a header and read it back, preserving types, values and nulls."""
        return self._save(name, df, "csv", lambda path: write_csv(df, path))

    def save_all(self, **tables: DataFrame) -> list[DataFrame]:
        """Save several independent tables concurrently."""
        return run_concurrently(
            self.spark, *(lambda item=item: self.save(*item) for item in tables.items())
        )

    def load(self, name: str) -> DataFrame:
        """Read a table using the schema it was saved with."""
        metadata = json.loads(
            files.read_text(self.spark, self.path(f"{name}/{_DESCRIPTION_FILE}"))
        )
        return self._open(
            name, metadata["format"], StructType.fromJson(metadata["schema"])
        )

    def stage(
        self, name: str, build_fn: Callable[[], DataFrame], as_csv: bool = False
    ) -> DataFrame:
        """Return the saved table `name`, calling `build_fn` to create it only if it does not exist yet.

        Intermediate tables created by `build_fn` are deleted as soon as its result is saved.
        """
        if self.has(name):
            log.info("keeping %s", self.path(name))
            return self.load(name)
        with short_lived_scratch():
            return (self.save_csv if as_csv else self.save)(name, build_fn())

    def report(self, name: str, **metrics: Any) -> None:
        """Log the metrics and save them as `<name>.json`."""
        log.info("%s: %s", name, metrics)
        self.publish(
            f"{name}.json",
            lambda path: files.write_text(self.spark, path, json.dumps(metrics) + "\n"),
        )

    def stage_report(
        self, name: str, metrics_fn: Callable[[], dict[str, Any]]
    ) -> dict[str, Any]:
        """Return the saved report `name`, calling `metrics_fn` to create it only if it does not exist yet."""
        if not self.has(f"{name}.json"):
            self.report(name, **metrics_fn())
        return self.read_report(name)

    def read_report(self, name: str) -> dict[str, Any]:
        return json.loads(files.read_text(self.spark, self.path(f"{name}.json")))

    def resume(self, name: str, **run_args: Any) -> None:
        """Record a resumable run's arguments, raising ValueError if an earlier run used different ones."""
        if (saved_args := self.stage_report(name, lambda: run_args)) != run_args:
            raise ValueError(
                f"{self.root} belongs to a run with {saved_args}, not {run_args}"
            )

    def _save(
        self,
        name: str,
        df: DataFrame,
        file_format: str,
        write_fn: Callable[[str], None],
    ) -> DataFrame:
        def write_with_metadata(path: str) -> None:
            write_fn(path)
            metadata = {"format": file_format, "schema": df.schema.jsonValue()}
            files.write_text(
                self.spark, f"{path}/{_DESCRIPTION_FILE}", json.dumps(metadata)
            )

        self.publish(name, write_with_metadata)
        return self._open(name, file_format, df.schema)

    def _open(self, name: str, file_format: str, schema: StructType) -> DataFrame:
        if file_format == "csv":
            return read_csv(self.spark, self.path(name), schema)
        return self.spark.read.schema(schema).parquet(self.path(name))
