"""Physical plan checks for inputs that are too large to broadcast."""

import re

import pytest

from basketcast.cli import discover_jobs
from tests.comparing import final_plan


@pytest.fixture(autouse=True)
def no_broadcasts(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )


def shuffle_keys(plan: str) -> set[str]:
    return set(
        re.findall(
            r"Exchange hashpartitioning\((.*?), \d+\)", re.sub(r"#\d+L?", "", plan)
        )
    )


@pytest.mark.parametrize(
    "job",
    ["mean_order_f1", "best_f_beta_thresholds", "department_score_metrics"],
)
def test_plan_has_no_broadcast_cartesian_single_partition_or_python_nodes(
    spark, small_dir, job
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        final_plan(discover_jobs()[job](spark, small_dir)),
    )


def test_expected_f1_uses_one_shuffle_and_one_python_pass(spark, small_dir):
    plan = final_plan(discover_jobs()["expected_f1_curve"](spark, small_dir))
    assert (plan.count("Exchange"), plan.count("order_curves(")) == (1, 1)
    assert "LessThanOrEqual(prediction,1.0)" in plan


def test_top_candidates_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* 80, Partial",
        final_plan(discover_jobs()["top_candidates"](spark, small_dir)),
    )
