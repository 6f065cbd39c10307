"""Column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NONE_ITEM = "None"


def aliased_columns(**expressions: str | Column) -> list[Column]:
    """Build aliased columns from `name=expression` pairs. Each expression is a Column or a Spark SQL string."""
    return [
        F.expr(f"{value} AS `{name}`") if isinstance(value, str) else value.alias(name)
        for name, value in expressions.items()
    ]


def hash_bucket(key_col: str, seed: int, n_buckets: int) -> Column:
    """Assign a deterministic bucket from 0 to `n_buckets - 1` based only on the seed and key.

    Uses the MD5 of `<seed>:<key>` so splits can be reproduced outside Spark.
    """
    return F.expr(
        f"int(bigint(conv(substr(md5(concat('{seed}:', {key_col})), 1, 8), 16, 10)) % {n_buckets})"
    )


def pair_key(first_col: str = "user_id", second_col: str = "product_id") -> Column:
    """Build a `<first>_<second>` composite key for exports. Joins use the original id columns."""
    return F.expr(f"concat({first_col}, '_', {second_col})")


def split_pair_key(
    key_col: str, first_col: str = "user_id", second_col: str = "product_id"
) -> list[Column]:
    """Split a `pair_key` into its two id columns."""
    return aliased_columns(
        **{
            name: f"bigint(split_part({key_col}, '_', {part}))"
            for part, name in ((1, first_col), (2, second_col))
        }
    )


def hour_distance(first_col: str, second_col: str) -> Column:
    """Return the circular distance between two hours of the day, e.g. 22 and 1 are 3 hours apart."""
    return F.expr(
        f"least(abs({first_col} - {second_col}), 24 - abs({first_col} - {second_col}))"
    )


def sorted_median(array_col: str) -> Column:
    """Return the median of a sorted array by averaging its middle values, or null if it is empty."""
    lower = f"int((size({array_col}) - 1) / 2)"
    upper = f"int(size({array_col}) / 2)"
    return F.expr(
        f"(double(get({array_col}, {lower})) + get({array_col}, {upper})) / 2"
    )


def bounded_median(column: str, max_value: int) -> Column:
    """Aggregate integers from 0 to `max_value` into their exact median, or null if there are no values.

    Each threshold k + 0.5 adds 1 to the median if most values exceed it, or 0.5 if exactly half do.
    This needs only one sum per threshold regardless of group size, and avoids collecting the values.
    An out-of-range value fails the job.
    """
    sign_sum = " + ".join(
        f"signum(sum(signum({column} - {k}.5D)))" for k in range(max_value)
    )
    range_error = f"raise_error('{column} should be from 0 to {max_value}')"
    return F.expr(
        f"IF(bool_or({column} NOT BETWEEN 0 AND {max_value}), {range_error}, ({max_value} + {sign_sum}) / 2)"
    )


def format_basket(product_ids: str, include_none: str) -> Column:
    """Format a basket as space-separated product ids, prefixed with `None` when `include_none` is true."""
    return F.expr(
        f"concat_ws(' ', IF({include_none}, '{NONE_ITEM}', NULL), CAST({product_ids} AS ARRAY<STRING>))"
    )
