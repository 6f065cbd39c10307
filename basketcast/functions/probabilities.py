"""Column expressions for transforming and evaluating predicted probabilities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CLIP = 1e-6
# Resolution of prediction histograms. Clipped predictions span 28 logits, or about 3,500 bins.
BINS_PER_LOGIT = 128


def is_probability(column: str = "prediction") -> Column:
    """Check that a value is in [0, 1]. Return false (never null) for null, NaN and out-of-range values."""
    return F.expr(f"{column} IS NOT NULL AND {column} >= 0 AND {column} <= 1")


def clip_probability(column: str) -> Column:
    """Clip a probability to `[CLIP, 1 - CLIP]` to keep its logarithm finite."""
    return F.least(F.greatest(column, F.lit(CLIP)), F.lit(1 - CLIP))


def logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))


def sigmoid(margin: Column) -> Column:
    return 1 / (1 + F.exp(-margin))


def log_loss(probability: Column, label_col: str = "label") -> Column:
    """Compute per-row log loss: the negative natural log of the probability assigned to the true label."""
    return -F.log(F.when(F.col(label_col) == 1, probability).otherwise(1 - probability))


def f_beta(beta: str | float = 1) -> Column:
    """Compute F-beta from the `tp`, `fp` and `fn` columns, with recall `beta` times as important as precision.

    `beta` is a number or a column name. The score is 0 when there are no predicted or actual positives.
    """
    weight = f"pow({beta}, 2)"
    return F.expr(
        f"coalesce(try_divide((1 + {weight}) * tp, (1 + {weight}) * tp + fp + {weight} * fn), 0D)"
    )
