"""Compare a Spark result with a DuckDB result or another Spark result, ignoring row order."""

import contextlib
import io
import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query over views of the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM read_parquet('{source}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both tables have the same columns, types and rows, within floating-point tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _types(actual) == _types(expected)
    assert actual.num_rows == expected.num_rows
    scalar_fields = (
        field for field in actual.schema if not pa.types.is_nested(field.type)
    )
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, dtype in _types(actual).items():
        tolerance = 1e-6 if "float" in dtype else 1e-9
        for i, (actual_value, expected_value) in enumerate(
            zip(actual[name].to_pylist(), expected[name].to_pylist())
        ):
            assert _is_close(
                actual_value, expected_value, tolerance
            ), f"{name} differs in {actual.slice(i, 1).to_pylist()}"


def index_by_key(df: DataFrame, *key: str) -> dict:
    """Collect rows into a dict by unique key: a single value, or a tuple for a composite key."""
    rows = df.collect()
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[name] for name in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not a key"
    return rows_by_key


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan after adaptive query execution."""
    df.collect()
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue().split("== Initial Plan ==")[0]


def shuffled_bytes(df: DataFrame) -> int:
    """Execute `df` and return the total uncompressed shuffle size in bytes."""

    def sum_shuffle_bytes(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_bytes(node.plan())
        node_bytes = (
            node.metrics().apply("dataSize").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_bytes(df._jdf.queryExecution().executedPlan().executedPlan())


def pairwise_auc(labels: Sequence[int], predictions: Sequence[float]) -> float:
    """Compute the area under the ROC curve by comparing every positive with every negative."""
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    positives = predictions[labels == 1, None]
    negatives = predictions[labels == 0]
    return ((positives > negatives).mean() + (positives >= negatives).mean()) / 2


def _types(table: pa.Table) -> dict[str, str]:
    return {
        field.name: (
            f"list of {field.type.value_type}"
            if pa.types.is_list(field.type)
            else str(field.type)
        )
        for field in table.schema
    }


def _is_close(actual, expected, tolerance: float) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return both_floats and math.isclose(
        actual, expected, rel_tol=tolerance, abs_tol=1e-12
    )
