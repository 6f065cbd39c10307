"""Merge new deliveries into stored tables. Both merge operations are idempotent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.operators.history import PAIR_KEYS, join_order_lines
from basketcast.sources.deliveries import ParsedDelivery
from basketcast.sources.keyed_table import KeyedTable
from basketcast.sources.scratch import materialize

INITIAL_BATCH = "initial"

# Maps each stored pair statistic to (aggregate over purchases, function that merges partial aggregates).
_PAIR_STATISTICS = {
    "up_orders": ("count(*)", "sum"),
    "reordered_sum": ("sum(reordered)", "sum"),
    "up_first_order": ("min(order_number)", "min"),
    "up_last_order": ("max(order_number)", "max"),
    "position_sum": ("sum(add_to_cart_order)", "sum"),
}


def compute_batch_fingerprint(df: DataFrame) -> str:
    """Return a content-based batch id that is independent of row order and source files."""
    row_count, hash_sum = df.selectExpr(
        "count(*)", "nvl(sum(CAST(xxhash64(*) AS DECIMAL(28))), 0)"
    ).collect()[0]
    return f"{row_count}x{int(hash_sum) % 2**64:016x}"


def initialize_table(table: KeyedTable, df: DataFrame) -> None:
    """Load `df` into the table unless it already exists. `delivery` is null until a delivered record replaces the row."""
    null_delivery = F.lit(None).cast("struct<file_name: string, line_no: bigint>")
    table.upsert(df.withColumn("delivery", null_delivery), INITIAL_BATCH)


def upsert_records(table: KeyedTable, records: DataFrame) -> DataFrame:
    """Upsert delivered records and return the latest one per key, ordered by `file_name`, then `line_no`.

    Stored rows track their source file and line, so a late or replayed file cannot overwrite newer data.
    """
    value_cols = [
        name
        for name in records.columns
        if name not in (*table.keys, "file_name", "line_no")
    ]
    latest_expr = F.max(
        F.struct(F.struct("file_name", "line_no").alias("delivery"), *value_cols)
    )
    latest_records = materialize(
        records.groupBy(*table.keys)
        .agg(latest_expr.alias("record"))
        .select(*table.keys, "record.*")
    )
    stored_versions = (
        table.lookup(latest_records)
        .filter("delivery IS NOT NULL")
        .selectExpr(*table.keys, "delivery AS stored")
    )
    updates = (
        latest_records.join(stored_versions, table.keys, "left")
        .filter("stored IS NULL OR delivery > stored")
        .drop("stored")
    )
    table.upsert(updates, compute_batch_fingerprint(latest_records))
    return latest_records


def with_merge_outcomes(
    incoming: DataFrame, original: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Mark each incoming row as `inserted`, `updated` or `unchanged` relative to the `original` table."""
    row_struct = F.struct(*original.columns)
    previous_rows = (
        original.join(incoming, key_cols, "left_semi")
        .select(*key_cols, row_struct.alias("before"))
        .distinct()
    )
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == row_struct, "unchanged")
        .otherwise("updated")
    )
    return (
        incoming.join(previous_rows, key_cols, "left")
        .withColumn("outcome", outcome)
        .drop("before")
    )


def get_order_merge_outcomes(merged: DataFrame, original: DataFrame) -> DataFrame:
    """Return all merged orders with their `outcome`, as defined by `with_merge_outcomes`."""
    delivered_orders = with_merge_outcomes(
        merged.filter("delivery IS NOT NULL"), original, ["order_id"]
    )
    unchanged_orders = merged.filter("delivery IS NULL").withColumn(
        "outcome", F.lit("unchanged")
    )
    return delivered_orders.unionByName(unchanged_orders).select(
        *original.columns, "outcome"
    )


def build_file_audit(
    raw_lines: DataFrame, delivery: ParsedDelivery, latest_records: DataFrame
) -> DataFrame:
    """Count records by outcome for each file in `raw_lines`. `latest_records` must have an `outcome` column."""
    events = (
        raw_lines.selectExpr("file_name", "'listed' AS outcome")
        .union(delivery.bad.selectExpr("file_name", "'bad'"))
        .union(delivery.good.selectExpr("file_name", "'good'"))
        .union(latest_records.select("delivery.file_name", "outcome"))
    )
    outcome_counts = {
        f"n_{outcome}": f"count_if(outcome = '{outcome}')"
        for outcome in ("inserted", "updated", "unchanged")
    }
    superseded_expr = " - ".join(
        ["count_if(outcome = 'good')", *outcome_counts.values()]
    )
    return events.groupBy("file_name").agg(
        *aliased_columns(
            n_bad="count_if(outcome = 'bad')",
            n_superseded=superseded_expr,
            **outcome_counts,
        )
    )


def merge_pair_stats(
    table: KeyedTable, orders: DataFrame, lines: DataFrame, batch_id: str | None = None
) -> str:
    """Incrementally merge a batch of lines into the stored user-product statistics and return the batch id.

    Only pairs present in the batch are re-aggregated. A batch is skipped if its id, which defaults to
    `compute_batch_fingerprint(lines)`, has already been applied.
    """
    batch_id = batch_id or compute_batch_fingerprint(lines)
    batch_aggregates = {name: sql for name, (sql, _) in _PAIR_STATISTICS.items()}
    stats = (
        join_order_lines(orders, lines)
        .groupBy(*PAIR_KEYS)
        .agg(*aliased_columns(**batch_aggregates, first_batch="string(NULL)"))
    )
    applied_batches = table.batches()
    if applied_batches and batch_id not in applied_batches:
        stats = materialize(stats)
        merge_aggregates = {
            name: f"{merge_func}({name})"
            for name, (_, merge_func) in _PAIR_STATISTICS.items()
        }
        partial_stats = stats.unionByName(table.lookup(stats).drop("last_batch"))
        stats = partial_stats.groupBy(*PAIR_KEYS).agg(
            *aliased_columns(**merge_aggregates, first_batch="max(first_batch)")
        )
    table.upsert(
        stats.fillna(batch_id, ["first_batch"]).withColumn(
            "last_batch", F.lit(batch_id)
        ),
        batch_id,
    )
    return batch_id


def get_pair_merge_outcomes(stored_stats: DataFrame, batch_id: str) -> DataFrame:
    """Return the stored pair statistics with their merge `outcome` for `batch_id`, which must be the latest batch."""
    outcome = (
        F.when(F.col("first_batch") == batch_id, "inserted")
        .when(F.col("last_batch") == batch_id, "updated")
        .otherwise("unchanged")
    )
    return stored_stats.select(
        *PAIR_KEYS,
        *_PAIR_STATISTICS,
        *aliased_columns(
            up_mean_cart_position="position_sum / up_orders", outcome=outcome
        ),
    ).drop("position_sum")
