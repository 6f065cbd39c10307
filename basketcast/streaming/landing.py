"""Ingest delivered CSV files as they arrive."""

from pyspark.sql import DataFrame

from basketcast.sources.deliveries import (
    DeliveryFormat,
    number_lines,
    parse_delivery,
    text_lines,
)
from basketcast.sources.scratch import short_lived_scratch
from basketcast.sources.workspace import Workspace
from basketcast.streaming.live_table import (
    LiveTable,
    append_rows,
    file_stream_reader,
    checkpointed_writer,
)


def ingest_deliveries(
    text_stream: DataFrame,
    delivery_format: DeliveryFormat,
    output: Workspace,
    interval: str | None = None,
) -> LiveTable:
    """Maintain `landed`: the valid, deduplicated records from a text stream of whole CSV files.

    One query splits each micro-batch into `accepted` and `quarantine`. A second streams from `accepted` and
    deduplicates using streaming state, so a micro-batch never has to read previously landed data.
    """

    def route_records(batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch():
            delivery = parse_delivery(number_lines(batch_df), delivery_format)
            tables = {
                f"accepted/batch={batch_id}": delivery.good,
                f"quarantine/batch={batch_id}": delivery.bad,
            }
            output.save_all(
                **{name: df for name, df in tables.items() if not output.has(name)}
            )

    routing_query = (
        checkpointed_writer(text_lines(text_stream), output, "accepted", interval)
        .foreachBatch(route_records)
        .start()
    )
    if interval is None:
        routing_query.awaitTermination()
    accepted = file_stream_reader(output.spark, delivery_format.schema).parquet(
        output.path("accepted/*")
    )
    landed = append_rows(
        accepted.select(*delivery_format.schema.names).dropDuplicates(),
        output,
        "landed",
        interval,
    )
    return LiveTable([routing_query, *landed.queries], landed.read)
