"""Scalability tests for the optimizations that limit memory use, shuffles and table size on large inputs."""

import re
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from basketcast.cli import discover_jobs
from basketcast.operators import candidates, groups, matrices
from basketcast.plans.runs import LINE_BYTES_SETTING
from basketcast.sources.inputs import Inputs
from tests.comparing import assert_same_rows, final_plan


@pytest.fixture
def large_lines(configure, odd_dir):
    """Lower the target partition size so the edge-case order lines require 12 partitions."""
    configure(
        {
            LINE_BYTES_SETTING: Path(odd_dir, "prior_lines.parquet").stat().st_size
            // 12
            + 1
        }
    )


def shuffles_above(plan: str, column: str) -> list[str]:
    """Return the Exchange nodes between the plan root and the last listed node that references `column`."""
    nodes = [(len(re.match(r"[ :+-]*", line)[0]), line) for line in plan.splitlines()]
    last_index = max(
        index for index, (_, line) in enumerate(nodes) if f"{column}#" in line
    )
    depth, ancestors = nodes[last_index][0], []
    for indent, line in reversed(nodes[:last_index]):
        if indent < depth:
            depth = indent
            ancestors.append(line)
    return [line for line in ancestors if "Exchange" in line]


def assert_parts_sorted_by_product(table_dir: str) -> None:
    ids_per_file = [
        pq.read_table(part_file)["product_id"].to_pylist()
        for part_file in Path(table_dir).glob("part-*")
    ]
    assert any(ids_per_file) and all(
        product_ids == sorted(product_ids) for product_ids in ids_per_file
    )


@pytest.mark.parametrize("longest_list", [1, 5000])
def test_labels_joined_by_user_match_labels_joined_by_order(
    spark, odd_dir, monkeypatch, longest_list
):
    monkeypatch.setattr(candidates, "_MAX_LISTED_LABELS", longest_list)
    inputs = Inputs(spark, odd_dir)
    candidates_df = candidates.generate_candidates(inputs.orders, inputs.prior_lines)
    by_user_df = candidates.with_labels(
        candidates_df, inputs.train_lines, inputs.orders
    )
    assert_same_rows(
        by_user_df, candidates.with_labels(candidates_df, inputs.train_lines)
    )


def test_large_lookup_table_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert "Broadcast" not in final_plan(
        spark.range(5).join(groups.broadcast_if_small(spark.range(250_001)), "id")
    )


def test_feature_matrix_a_rows_are_not_shuffled(spark, small_dir, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": 1,
            "spark.sql.debug.maxToStringFields": 200,
        }
    )
    inputs = Inputs(spark, small_dir)
    matrix_df = matrices.build_feature_matrix_a(
        inputs.orders, inputs.prior_lines, inputs.train_lines, inputs.products
    )
    assert not shuffles_above(final_plan(matrix_df), "up_orders")


@pytest.mark.parametrize(
    "job",
    ["category_reorder_report", "candidate_coverage"],
)
def test_results_are_materialized_while_partition_sizing_is_active(
    spark, odd_dir, large_lines, job
):
    result_df = discover_jobs()[job](spark, odd_dir)
    assert "Exchange" not in final_plan(result_df)
    spark.conf.unset(LINE_BYTES_SETTING)
    assert_same_rows(result_df, discover_jobs()[job](spark, odd_dir))
