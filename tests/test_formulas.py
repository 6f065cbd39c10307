"""Tests against hand-computed values, to catch logic errors shared by a job and its reference SQL."""

import statistics
from itertools import combinations_with_replacement

import pytest
from pyspark.errors import PySparkException

from basketcast.functions.columns import bounded_median, pair_key, split_pair_key
from basketcast.operators import matrices
from basketcast.operators.history import LINE_KEYS
from basketcast.sources import schemas
from tests.tables import SAMPLE_TABLES, make_dataframe, write_tables


def test_feature_sets_have_expected_sizes():
    assert len(set(matrices.FEATURES_A)) == 82
    assert len(set(matrices.FEATURES_B)) == 75


def test_bounded_median_is_exact_and_ignores_nulls(spark):
    groups = [
        values
        for size in range(5)
        for values in combinations_with_replacement(range(7), size)
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    medians_df = (
        spark.createDataFrame(rows, "number int, day int")
        .groupBy("number")
        .agg(bounded_median("day", 6))
    )
    expected = {
        group_id: statistics.median(values) if values else None
        for group_id, values in enumerate(groups)
    }
    assert dict(medians_df.collect()) == expected


@pytest.mark.parametrize("day", [-1, 7])
def test_bounded_median_rejects_out_of_range_values(spark, day):
    with pytest.raises(PySparkException, match="day should be from 0 to 6"):
        spark.sql(f"SELECT explode(array(3, 3, {day})) AS day").agg(
            bounded_median("day", 6)
        ).collect()


def test_pair_key_round_trip(spark):
    lines_df = make_dataframe(spark, [(2**62, 5, 1, 0)], schemas.LINES)
    keyed_df = lines_df.select(pair_key(*LINE_KEYS).alias("key"))
    assert keyed_df.first().key == f"{2**62}_5"
    assert (
        keyed_df.select(*split_pair_key("key", *LINE_KEYS)).collect()
        == lines_df.select(*LINE_KEYS).collect()
    )
