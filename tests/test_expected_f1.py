"""Tests for expected-F1 basket selection, with a brute-force reference that enumerates every outcome."""

import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import strategies as st
from basketcast.plans import baskets
from basketcast.sources import schemas
from tests.tables import make_dataframe, write_tables

probabilities = st.one_of(st.floats(0, 1), st.sampled_from([0.0, 0.5, 1.0]))


def enumerated_f1(probs: list[float], k: int, include_none: bool) -> float:
    total = 0.0
    for outcome in itertools.product([False, True], repeat=len(probs)):
        outcome_prob = math.prod(
            p if purchased else 1 - p for p, purchased in zip(probs, outcome)
        )
        actual = {index for index, purchased in enumerate(outcome) if purchased} or {
            None
        }
        predicted = set(range(k)) | ({None} if include_none else set())
        total += (
            outcome_prob * 2 * len(actual & predicted) / (len(actual) + len(predicted))
        )
    return total


def convolved_f1(probs: np.ndarray, k: int) -> float:
    def compute_poisson_binomial_pmf(trial_probs: np.ndarray) -> np.ndarray:
        pmf = np.ones(1)
        for p in trial_probs:
            pmf = np.convolve(pmf, [1 - p, p])
        return pmf

    weighted_hits = compute_poisson_binomial_pmf(probs[:k]) * np.arange(k + 1)
    return float(
        np.sum(
            2
            * np.convolve(weighted_hits, compute_poisson_binomial_pmf(probs[k:]))
            / (k + np.arange(len(probs) + 1))
        )
    )


def scores(spark, *order_probs: list[float | None]):
    rows = [
        (order, product, p)
        for order, probs in enumerate(order_probs)
        for product, p in enumerate(probs, start=1)
    ]
    return make_dataframe(spark, rows, schemas.SCORES)


def test_job_writes_baskets_and_reports_invalid_row_count(spark, tmp_path, output):
    score_rows = [
        (1, 5, 0.9),
        (1, 5, 0.9),
        (1, 6, None),
        (2, 5, 0.0),
        (2, 7, 1.5),
        (2, 7, 1.5),
    ]
    baskets.expected_f1_baskets(
        spark, write_tables(tmp_path, main_scores=score_rows), output.root
    )
    output_lines = {
        row.value for row in spark.read.text(output.path("baskets")).collect()
    }
    assert output_lines == {"order_id,products", "1,5", "2,None"}
    assert output.read_report("left_out") == {"invalid_rows": 3}
