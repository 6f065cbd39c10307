"""Start streaming queries that write their results with exactly-once semantics."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from basketcast.session import SESSION_SETTINGS, STATE_STORE_SETTING, temporary_settings
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.scratch import materialize, short_lived_scratch
from basketcast.sources.workspace import Workspace


@dataclass(frozen=True)
class LiveTable:
    """A streaming table's running `queries`, a function to `read` its current snapshot, and its `cached` DataFrames."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    cached: Sequence[DataFrame] = ()

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop the others and raise its error."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
        for df in self.cached:
            df.unpersist()


def file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a streaming file source reader with an explicit schema."""
    # By default, Spark skips files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def checkpointed_writer(
    stream: DataFrame, output: Workspace, name: str, interval: str | None
) -> DataStreamWriter:
    """Return a stream writer that checkpoints to `output`.

    With a trigger `interval`, such as "5 minutes", the query runs until stopped. Without one, it processes
    all available data and terminates.
    """
    writer = stream.writeStream.option(
        "checkpointLocation", output.path(f"_progress/{name}")
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def append_rows(
    stream: DataFrame, output: Workspace, name: str, interval: str | None
) -> LiveTable:
    """Append a stream to the Parquet table `name`, using the file sink's metadata log for exactly-once writes."""
    query = (
        checkpointed_writer(stream, output, name, interval)
        .format("parquet")
        .start(output.path(name))
    )
    return LiveTable(
        [query],
        lambda: output.spark.read.schema(stream.schema).parquet(output.path(name)),
    )


def upsert_changes(
    agg_stream: DataFrame,
    output: Workspace,
    name: str,
    keys: Sequence[str],
    interval: str | None,
    transform_fn: Callable[
        [DataFrame, str], DataFrame
    ] = lambda updates_df, batch_name: updates_df,
) -> LiveTable:
    """Upsert the groups updated by each micro-batch into the `KeyedTable` `name`.

    `transform_fn` takes the updated rows of `agg_stream` and the batch name, and returns the rows to upsert.
    """
    spark = output.spark
    table = KeyedTable(spark, output.path(name), keys)

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        batch_name = f"batch{batch_id}"
        if batch_name in table.batches():
            # This batch was written, but the query stopped before checkpointing it. Consume it so state still advances.
            updates_df.write.format("noop").mode("append").save()
            return
        with short_lived_scratch():
            table.upsert(transform_fn(updates_df, batch_name), batch_name)

    def read_snapshot() -> DataFrame:
        return (
            table.read()
            if table.batches()
            else transform_fn(spark.createDataFrame([], agg_stream.schema), "empty")
        )

    # Spark's default state store holds all state on the heap. A query keeps the provider it was first started with.
    state_store = spark.conf.get(
        STATE_STORE_SETTING, SESSION_SETTINGS[STATE_STORE_SETTING]
    )
    with temporary_settings(spark, {STATE_STORE_SETTING: state_store}):
        query = (
            checkpointed_writer(agg_stream, output, name, interval)
            .outputMode("update")
            .foreachBatch(upsert_batch)
            .start()
        )
    return LiveTable([query], read_snapshot)


def recompute_groups(
    stream: DataFrame,
    output: Workspace,
    name: str,
    key: str,
    interval: str | None,
    compute_fn: Callable[[DataFrame], DataFrame],
) -> LiveTable:
    """Maintain the `KeyedTable` `name` as the result of `compute_fn`, a batch operator with at most one row per `key`.

    Use this for results that need all rows of a group. Input rows are stored in `<name>_input` rather than
    in streaming state, and each micro-batch recomputes the groups it affects. An operator that scans its
    input more than once should materialize it first.
    """
    spark = output.spark
    input_table = KeyedTable(spark, output.path(f"{name}_input"), [])
    result_table = KeyedTable(spark, output.path(name), [key])

    @short_lived_scratch()
    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_table.upsert(batch_df, f"batch{batch_id}")
        affected_keys = materialize(batch_df.select(key).distinct())
        result_table.upsert(
            compute_fn(input_table.lookup(affected_keys, [key])), f"batch{batch_id}"
        )

    def read_snapshot() -> DataFrame:
        return (
            result_table.read()
            if result_table.batches()
            else compute_fn(spark.createDataFrame([], stream.schema))
        )

    return LiveTable(
        [
            checkpointed_writer(stream, output, name, interval)
            .foreachBatch(upsert_batch)
            .start()
        ],
        read_snapshot,
    )
