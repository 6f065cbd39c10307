"""Streaming output matches batch output for the same input across micro-batches, restarts and crashes."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from basketcast.operators.groups import DEFAULT_GROUP_LIMIT, GROUP_LIMIT_SETTING
from basketcast.plans import streams
from basketcast.plans.sql import expand_query, expected_sql
from basketcast.session import STATE_STORE_SETTING
from basketcast.sources import schemas
from basketcast.sources.deliveries import LINE_FILES
from basketcast.sources.inputs import Inputs
from basketcast.sources.workspace import Workspace
from basketcast.streaming import landing, live_table, statistics
from basketcast.streaming.live_table import file_stream_reader
from tests.comparing import assert_same_rows, index_by_key, run_sql
from tests.tables import EDGE_CASE_FILES


@pytest.fixture
def landing_dir(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def land(odd_dir, landing_dir):
    """Return a helper that writes the given shards (0-2) of an edge-case table to a landing subdirectory."""

    def write_shards(table_name: str, subdir: str, *shard_ids: int) -> None:
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        Path(landing_dir, subdir).mkdir(parents=True, exist_ok=True)
        for shard_id in shard_ids:
            pq.write_table(
                table[shard_id::3], f"{landing_dir}/{subdir}/{shard_id}.parquet"
            )

    return write_shards


@pytest.fixture
def crash_after(monkeypatch):
    """Return a helper that runs a stream and fails it after a table is published but before the checkpoint commit."""

    def run_until_crash(job, name_substring: str) -> None:
        original_publish = Workspace.publish

        def publish_and_crash(workspace, name, write):
            original_publish(workspace, name, write)
            if name_substring in name:
                raise InterruptedError(name)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(Workspace, "publish", publish_and_crash)
            job()

    return run_until_crash


def land_line_file(landing_dir: str, file_name: str) -> None:
    path = Path(landing_dir, "line_files", Path(file_name).name)
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    temp_path.write_text("\n".join(EDGE_CASE_FILES[file_name]))
    temp_path.rename(path)


def test_line_files_are_ingested_exactly_once(spark, landing_dir, output, crash_after):
    def run_job():
        return streams.stream_line_deliveries(spark, landing_dir, output.root)

    land_line_file(landing_dir, "lines/2.csv")
    crash_after(run_job, "accepted")
    assert run_job().count() == 2
    land_line_file(landing_dir, "lines/1.csv")
    land_line_file(landing_dir, "lines/3.csv")
    assert sorted(run_job().collect()) == [(7, 1, 1, 0), (7, 1, 1, 1)]
    quarantined_rows = spark.read.parquet(output.path("quarantine")).collect()
    source_locations = sorted(
        (Path(row.file_name).stem, row.line_no) for row in quarantined_rows
    )
    assert source_locations == [("1", 4), ("1", 5), ("2", 4), ("2", 5), ("3", 2)]


def test_running_stream_ingests_new_files(spark, landing_dir, output):
    land_line_file(landing_dir, "lines/1.csv")
    text_df = spark.readStream.text(f"{landing_dir}/line_files")
    stream = landing.ingest_deliveries(
        text_df, LINE_FILES, output, interval="100 milliseconds"
    )
    try:
        for file_name, expected_count in (("lines/3.csv", 1), ("lines/2.csv", 2)):
            land_line_file(landing_dir, file_name)
            for query in stream.queries:
                query.processAllAvailable()
            assert stream.read().count() == expected_count
    finally:
        stream.stop()


def test_user_profile_stream_ingests_files_regardless_of_age(
    spark, odd_dir, landing_dir, land, output
):
    land("basket_orders", "orders", 1)
    streams.stream_user_profile(spark, landing_dir, output.root)
    land("basket_orders", "orders", 0, 2)
    os.utime(f"{landing_dir}/orders/0.parquet", (1e6, 1e6))
    profiles = index_by_key(
        streams.stream_user_profile(spark, landing_dir, output.root), "user_id"
    )
    orders_pdf = (
        pq.read_table(f"{odd_dir}/basket_orders.parquet")
        .to_pandas()
        .sort_values(["order_number", "order_id"])
    )
    for user_id, user_orders in orders_pdf.groupby("user_id"):
        intervals = user_orders.days_since_prior_order.dropna()
        last_order = user_orders.iloc[-1]
        interval_stats = [
            intervals.mean() if len(intervals) else None,
            intervals.std() if len(intervals) > 1 else None,
        ]
        expected = [
            user_id,
            len(user_orders),
            intervals.sum(),
            *interval_stats,
            last_order.order_id,
            last_order.order_number,
            last_order.eval_set,
        ]
        assert list(profiles.pop(user_id)) == pytest.approx(expected)
    assert not profiles


@pytest.mark.parametrize("span", [statistics.ORDERS_PER_SPAN, 3])
def test_pair_state_matches_batch_result_after_crash(
    spark, odd_dir, landing_dir, land, output, crash_after, span
):
    def run_job():
        lines_df = file_stream_reader(spark, schemas.LINES).parquet(
            f"{landing_dir}/lines"
        )
        return statistics.maintain_pair_state(
            lines_df, Inputs(spark, odd_dir).orders, output, span=span
        ).wait()

    land("prior_lines", "lines", 1, 2)
    crash_after(run_job, "batch0")
    land("prior_lines", "lines", 0)
    state = index_by_key(run_job(), "user_id", "product_id")
    lines_pdf = run_sql(
        odd_dir, expand_query("FROM prior_lines JOIN ({_timeline}) USING (order_id)")
    ).to_pandas()
    for pair, rows in lines_pdf.sort_values(["order_number", "order_id"]).groupby(
        ["user_id", "product_id"]
    ):
        purchase_days = list(rows.drop_duplicates("order_number").cum_days)
        last_interval = (
            purchase_days[-1] - purchase_days[-2] if len(purchase_days) > 1 else None
        )
        order_numbers = rows.order_number
        assert state.pop(pair)[2:] == (
            len(rows),
            order_numbers.min(),
            order_numbers.max(),
            rows.order_id.iloc[-1],
            last_interval,
        )
    assert not state
    unmatched_lines = run_sql(
        odd_dir, "FROM prior_lines ANTI JOIN basket_orders USING (order_id)"
    )
    assert_same_rows(
        spark.read.parquet(output.path("unknown_order_lines")), unmatched_lines
    )


def test_pair_state_defaults_to_rocksdb_state_store(
    spark, odd_dir, landing_dir, land, output, configure
):
    configure({STATE_STORE_SETTING: spark.conf.get(STATE_STORE_SETTING)})
    spark.conf.unset(STATE_STORE_SETTING)
    land("prior_lines", "lines", 0)
    lines_df = file_stream_reader(spark, schemas.LINES).parquet(f"{landing_dir}/lines")
    stream = statistics.maintain_pair_state(
        lines_df, Inputs(spark, odd_dir).orders, output
    )
    stream.wait()
    assert (
        "rocksdbPutCount"
        in stream.queries[0].lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get(STATE_STORE_SETTING, None) is None


def test_micro_batches_do_not_shuffle_static_orders(
    spark, odd_dir, landing_dir, land, output, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    land("prior_lines", "lines", 0)
    lines_df = file_stream_reader(spark, schemas.LINES).parquet(f"{landing_dir}/lines")
    stream = statistics.maintain_pair_state(
        lines_df, Inputs(spark, odd_dir).orders, output
    )
    stream.wait()
    for query in stream.queries:
        query.explain()
        plan_above_cache = capsys.readouterr().out.split("InMemoryRelation")[0]
        assert "SortMergeJoin" in plan_above_cache
        assert plan_above_cache.count("Exchange hashpartitioning(order_id") == 1


def test_basket_assembly_materializes_only_order_ids(
    spark, landing_dir, land, output, monkeypatch
):
    materialized_columns = []
    original_materialize = live_table.materialize
    monkeypatch.setattr(
        live_table,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or original_materialize(df),
    )
    land("basket_orders", "orders", 0)
    land("prior_lines", "lines", 0)
    assert not streams.stream_basket_assembly(spark, landing_dir, output.root).isEmpty()
    assert materialized_columns == [["order_id"]]


@pytest.mark.parametrize("limit", [DEFAULT_GROUP_LIMIT, 16])
def test_f1_baskets_update_when_new_scores_arrive(
    spark, odd_dir, landing_dir, land, output, crash_after, configure, limit
):
    """One order has more than 40 rows, so the lower group limit causes it to be split."""
    configure({GROUP_LIMIT_SETTING: limit})

    def run_job():
        return streams.stream_expected_f1_baskets(spark, landing_dir, output.root)

    land("main_scores", "scores", 0, 2)
    crash_after(run_job, "batch0")
    land("main_scores", "scores", 1)
    assert_same_rows(run_job(), run_sql(odd_dir, expected_sql("expected_f1_baskets")))
    assert not list(Path(output.root).glob("_progress/*/state"))
