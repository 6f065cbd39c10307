"""Fit recalibrations and blend weights on labelled scores with Newton's method, using one aggregation per step."""

import math
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.functions.probabilities import clip_probability, logit, sigmoid
from basketcast.sources.scratch import materialize

TOLERANCE = 1e-10
MAX_ITERATIONS = 200


class Recalibration(NamedTuple):
    """Platt scaling parameters for the correction sigmoid(a * logit(prediction) + b)."""

    a: float
    b: float
    iterations: int

    def calibrated(self, column: str = "prediction") -> Column:
        return sigmoid(logit(clip_probability(column)) * self.a + self.b)


class BlendWeight(NamedTuple):
    """The first model's optimal weight, the log loss at that weight, and the log loss of an equal-weight blend."""

    n_scores: int
    main_weight: float | None
    log_loss: float | None
    even_log_loss: float | None


class _Quadratic(NamedTuple):
    """The loss at one point, with its gradient (`slope`) and Hessian (`curvature`)."""

    loss: float
    slope: float | np.ndarray
    curvature: float | np.ndarray


def fit_recalibration(scored: DataFrame) -> Recalibration:
    """Minimise the total log loss of the calibrated scores plus the L2 penalty (a^2 + b^2) / 2.

    The penalty makes the minimum unique even if the labels are perfectly separable or the input is empty.
    """
    logits = materialize(
        scored.select(logit(clip_probability("prediction")).alias("x"), "label")
    )
    params = np.array([1.0, 0.0])
    current = _penalised_loss(logits, params)
    step = np.linalg.solve(current.curvature, current.slope)
    for iteration in range(1, MAX_ITERATIONS + 1):
        if np.abs(step).max() < TOLERANCE:
            return Recalibration(*(params - step).tolist(), iteration)
        candidate = _penalised_loss(logits, params - step)
        if candidate.loss > current.loss * (1 + TOLERANCE):
            step /= 2
        else:
            params, current = params - step, candidate
            step = np.linalg.solve(current.curvature, current.slope)
    raise ArithmeticError(
        f"the recalibration did not converge in {MAX_ITERATIONS} iterations"
    )


def fit_blend_weight(scored: DataFrame, first_col: str, second_col: str) -> BlendWeight:
    """Find the w in [0, 1] that minimises the log loss of `w * first_col + (1 - w) * second_col`.

    The weight is 0.5 if the loss does not depend on w.
    """

    def get_label_probability(score_col: str) -> Column:
        return F.when(F.col("label") == 1, clip_probability(score_col)).otherwise(
            1 - clip_probability(score_col)
        )

    valid_scores = scored.dropna(subset=[first_col, second_col])
    label_probs = materialize(
        valid_scores.select(
            get_label_probability(first_col).alias("a"),
            get_label_probability(second_col).alias("b"),
        )
    )
    n_scores = label_probs.count()
    if not n_scores:
        return BlendWeight(0, None, None, None)
    second_only, equal_blend, first_only = _blend_losses(label_probs, 0.0, 0.5, 1.0)
    if equal_blend.curvature == 0:
        weight, best = 0.5, equal_blend
    elif second_only.slope >= 0:
        weight, best = 0.0, second_only
    elif first_only.slope <= 0:
        weight, best = 1.0, first_only
    else:
        weight, best = _find_interior_minimum(label_probs, equal_blend)
    return BlendWeight(n_scores, weight, best.loss, equal_blend.loss)


def _find_interior_minimum(
    label_probs: DataFrame, equal_blend: _Quadratic
) -> tuple[float, _Quadratic]:
    """Run Newton's method from 0.5. The loss is convex, so a step that leaves the bracket falls back to bisection."""
    low = 0.0
    high = 1.0
    weight = 0.5
    current = equal_blend
    for _ in range(MAX_ITERATIONS):
        low, high = (low, weight) if current.slope > 0 else (weight, high)
        next_weight = weight - current.slope / current.curvature
        if (
            math.isclose(next_weight, weight, rel_tol=0, abs_tol=TOLERANCE)
            or high - low < TOLERANCE
        ):
            return weight, current
        weight = next_weight if low < next_weight < high else (low + high) / 2
        (current,) = _blend_losses(label_probs, weight)
    raise ArithmeticError(
        f"the blend weight did not converge in {MAX_ITERATIONS} iterations"
    )


def _blend_losses(label_probs: DataFrame, *weights: float) -> list[_Quadratic]:
    blend_exprs = (f"(b + double('{weight!r}') * (a - b))" for weight in weights)
    agg_exprs = (
        f"array(avg(-ln({p})), avg((b - a) / {p}), avg(pow((b - a) / {p}, 2)))"
        for p in blend_exprs
    )
    return [
        _Quadratic(*values)
        for values in label_probs.selectExpr(*agg_exprs).collect()[0]
    ]


def _penalised_loss(logits: DataFrame, params: np.ndarray) -> _Quadratic:
    a, b = params.tolist()
    terms = (
        "greatest(z, 0) + log1p(exp(-abs(z))) - label * z",
        "(p - label) * x",
        "p - label",
        "p * (1 - p) * x * x",
        "p * (1 - p) * x",
        "p * (1 - p)",
    )
    margins = logits.withColumn("z", F.col("x") * a + b).withColumn(
        "p", sigmoid(F.col("z"))
    )
    loss, grad_a, grad_b, hess_aa, hess_ab, hess_bb = margins.selectExpr(
        *(f"nvl(sum({term}), 0D)" for term in terms)
    ).collect()[0]
    return _Quadratic(
        loss + params @ params / 2,
        params + [grad_a, grad_b],
        np.eye(2) + [[hess_aa, hess_ab], [hess_ab, hess_bb]],
    )
