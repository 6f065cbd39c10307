"""Shared setup and partition tuning for long-running jobs."""

import math
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from basketcast.session import get_setting_bytes, shuffle_partitions, temporary_settings
from basketcast.sources.inputs import Inputs
from basketcast.sources.workspace import Workspace

LINE_BYTES_SETTING = "spark.basketcast.lineBytesPerPartition"
# About a million order lines in Parquet, which expand to a few hundred MB when joined, sorted and grouped.
DEFAULT_LINE_BYTES = 3 * 2**20

_MAX_PARTITIONS = 20_000
# Spark sizes tasks by compressed bytes, and rows of small numbers expand far more than usual when decompressed.
_TASK_SIZE_SETTINGS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 2**20,
    "spark.sql.files.maxPartitionBytes": 32 * 2**20,
}
# The JVM does not JIT-compile methods above this size, which whole-stage codegen produces for wide rows.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": 8000}


def sized_to_input(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Scale a job's partition count with the size of its order lines, so that task size stays bounded.

    Session settings that already give smaller partitions are kept. Settings are restored when the
    job returns, so it should have materialized its result by then.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, input_dir: str, *args, **kwargs) -> DataFrame:
        inputs = Inputs(spark, input_dir)
        inputs.check("orders", "prior_lines")
        with temporary_settings(
            spark, _task_settings(spark, inputs.size("prior_lines"))
        ):
            return job(spark, input_dir, *args, **kwargs)

    return wrapper


def open_model_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    job: str,
    *extra_tables: str,
    **job_args,
) -> tuple[Inputs, Workspace]:
    """Validate the input tables and reserve the output folder before any work starts.

    Rerunning the same job with the same arguments resumes from its stored outputs. Any other run is rejected.
    """
    inputs = Inputs(spark, input_dir)
    output = Workspace(spark, output_dir)
    table_paths = inputs.check(
        "orders", "prior_lines", "train_lines", "products", *extra_tables
    )
    output.resume("model_run", job=job, **table_paths, **job_args)
    return inputs, output


def _task_settings(spark: SparkSession, line_bytes: int) -> dict[str, int]:
    required_partitions = math.ceil(
        line_bytes / int(spark.conf.get(LINE_BYTES_SETTING, str(DEFAULT_LINE_BYTES)))
    )
    if required_partitions <= 1:
        return {}
    num_partitions = max(
        shuffle_partitions(spark), min(required_partitions, _MAX_PARTITIONS)
    )
    size_settings = {
        name: min(get_setting_bytes(spark, name), limit)
        for name, limit in _TASK_SIZE_SETTINGS.items()
    }
    return {
        "spark.sql.shuffle.partitions": num_partitions,
        **size_settings,
        **_CODEGEN_SETTINGS,
    }
