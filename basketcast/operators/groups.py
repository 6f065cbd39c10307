"""Per-group operations that stay distributed under data skew.

A window is the cheapest way to compute within a user or an order, but it sends the whole group to one
task. `apply_by_group` therefore measures group sizes first. Groups within the size limit use
`WholeGroupStrategy`, which needs one shuffle. Oversized groups use `SplitGroupStrategy`, which gives the same
results from partial aggregates and range partitions. Callers write their logic once, against `GroupStrategy`.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns, sorted_median
from basketcast.session import shuffle_partitions
from basketcast.sources.scratch import materialize

GROUP_LIMIT_SETTING = "spark.basketcast.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Up to this many oversized groups are selected with an `isin` filter; beyond that, a join is used.
_MAX_COLLECTED_KEYS = 1000

# With a few dozen numeric columns, this many rows take under 100 MB.
_MAX_BROADCAST_ROWS = 250_000

Ordering = Sequence[str | Column]


class GroupStrategy(ABC):
    """Interface for operations on rows grouped by one key. `group_cols` must always include that key."""

    fits_one_task: bool

    @abstractmethod
    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition `df` for subsequent per-group operations."""

    @abstractmethod
    def median(self, column: str) -> Column:
        """Return an aggregate expression for the exact median of the non-null values."""

    @abstractmethod
    def attach(self, df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
        """Left-join a table that has one row per group."""

    @abstractmethod
    def totals(
        self, df: DataFrame, group_cols: Sequence[str], **aggregates: str
    ) -> DataFrame:
        """Add SQL aggregates, grouped by `group_cols`, to every row."""

    @abstractmethod
    def running_total(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: str,
        value_expr: str,
        output_col: str,
    ) -> DataFrame:
        """Add the cumulative sum of `value_expr` over rows with an equal or smaller `order_by` value."""

    @abstractmethod
    def row_number(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        output_col: str,
    ) -> DataFrame:
        """Add the 1-based row number within each group, sorted by `order_by`."""

    @abstractmethod
    def previous(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        column: str,
        output_col: str,
    ) -> DataFrame:
        """Add the lag of `column`: its value in the previous row, or null for the first row of a group."""


class WholeGroupStrategy(GroupStrategy):
    """Strategy for groups known to fit in one task. No operation reshuffles the rows after `gather`."""

    fits_one_task = True

    def __init__(self, key: str):
        self.key = key

    def gather(self, df: DataFrame) -> DataFrame:
        # Downstream work is compute-heavy for its data size, so AQE must not coalesce these partitions.
        return df.repartition(shuffle_partitions(df.sparkSession), self.key)

    def median(self, column: str) -> Column:
        return sorted_median(f"sort_array(collect_list({column}))")

    def attach(self, df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
        return df.join(summary, key, "left")

    def totals(
        self, df: DataFrame, group_cols: Sequence[str], **aggregates: str
    ) -> DataFrame:
        over_clause = f"OVER (PARTITION BY {', '.join(group_cols)})"
        return df.select(
            "*",
            *aliased_columns(
                **{name: f"{sql} {over_clause}" for name, sql in aggregates.items()}
            ),
        )

    def running_total(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: str,
        value_expr: str,
        output_col: str,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.expr(f"sum({value_expr})").over(
                Window.partitionBy(*group_cols).orderBy(order_by)
            ),
        )

    def row_number(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        output_col: str,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.row_number()
            .over(Window.partitionBy(*group_cols).orderBy(*order_by))
            .cast("long"),
        )

    def previous(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        column: str,
        output_col: str,
    ) -> DataFrame:
        return df.withColumn(
            output_col,
            F.lag(column).over(Window.partitionBy(*group_cols).orderBy(*order_by)),
        )


class SplitGroupStrategy(GroupStrategy):
    """Strategy for groups of any size. Each window covers one range partition of a group, or one summary row per partition."""

    fits_one_task = False

    def gather(self, df: DataFrame) -> DataFrame:
        # Rebalancing also lets Spark split a skewed upstream join.
        return df.hint("rebalance")

    def median(self, column: str) -> Column:
        # Shuffles one count per distinct value rather than every value.
        return F.expr(f"median({column})")

    def attach(self, df: DataFrame, summary: DataFrame, key: str) -> DataFrame:
        return df.join(materialize(summary), key, "left")

    def totals(
        self, df: DataFrame, group_cols: Sequence[str], **aggregates: str
    ) -> DataFrame:
        df = materialize(df)
        return _join_group_summary(
            df, df.groupBy(*group_cols).agg(*aliased_columns(**aggregates)), group_cols
        )

    def running_total(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: str,
        value_expr: str,
        output_col: str,
    ) -> DataFrame:
        increments = df.groupBy(*group_cols, order_by).agg(
            *aliased_columns(_step=f"sum({value_expr})")
        )
        return _join_group_summary(
            df,
            self._accumulate(increments, group_cols, [order_by], output_col),
            [*group_cols, order_by],
        )

    def row_number(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        output_col: str,
    ) -> DataFrame:
        return self._accumulate(
            df.withColumn("_step", F.lit(1)), group_cols, order_by, output_col
        )

    def previous(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        column: str,
        output_col: str,
    ) -> DataFrame:
        partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(
            *order_by, "_tie"
        )
        df = _range_partition(df, group_cols, order_by).select(
            "*",
            *aliased_columns(
                _before=F.lag(F.struct(column)).over(partition_window),
                _next=F.lead("_tie").over(partition_window),
            ),
        )
        prev_partition_value = F.lag(F.struct(column)).over(
            Window.partitionBy(*group_cols).orderBy("_slice")
        )
        boundary_values = df.filter("_next IS NULL").select(
            *group_cols, "_slice", prev_partition_value.alias("_carried")
        )
        return (
            _join_group_summary(df, boundary_values, [*group_cols, "_slice"])
            .withColumn(output_col, F.coalesce("_before", "_carried")[column])
            .drop("_slice", "_tie", "_before", "_next", "_carried")
        )

    def _accumulate(
        self,
        df: DataFrame,
        group_cols: Sequence[str],
        order_by: Ordering,
        output_col: str,
    ) -> DataFrame:
        """Replace `_step` with its cumulative sum: the running sum within the partition plus the total of preceding partitions."""
        df = _range_partition(df, group_cols, order_by)
        preceding_window = (
            Window.partitionBy(*group_cols)
            .orderBy("_slice")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = (
            df.groupBy(*group_cols, "_slice")
            .agg(*aliased_columns(_step="sum(_step)"))
            .select(
                *group_cols,
                "_slice",
                F.coalesce(F.sum("_step").over(preceding_window), F.lit(0)).alias(
                    "_offset"
                ),
            )
        )
        df = df.withColumn(
            output_col,
            F.sum("_step").over(
                Window.partitionBy(*group_cols, "_slice").orderBy(*order_by, "_tie")
            ),
        )
        return (
            _join_group_summary(df, offsets, [*group_cols, "_slice"])
            .withColumn(output_col, F.col(output_col) + F.col("_offset"))
            .drop("_slice", "_tie", "_step", "_offset")
        )


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum group size, in rows, that is processed in a single task."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def apply_by_group(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame, GroupStrategy], DataFrame],
    weights: DataFrame | None = None,
) -> DataFrame:
    """Apply `transform` separately to the regular and oversized groups of `df`, and union the results.

    A group's size is its row count or, for transforms that join in more rows, the sum of its `weight`
    in `weights`. The `key` column must not contain nulls.
    """
    weights = df.withColumn("weight", F.lit(1)) if weights is None else weights
    group_sizes = weights.groupBy(key).agg(*aliased_columns(size="sum(weight)"))
    oversized_keys = group_sizes.filter(
        f"size > {get_group_limit(df.sparkSession)}"
    ).select(key)
    collected_keys = [
        row[key] for row in oversized_keys.limit(_MAX_COLLECTED_KEYS + 1).collect()
    ]
    if not collected_keys:
        return transform(df, WholeGroupStrategy(key))
    if len(collected_keys) <= _MAX_COLLECTED_KEYS:
        regular_df = df.filter(~F.col(key).isin(collected_keys))
        oversized_df = df.filter(F.col(key).isin(collected_keys))
    else:
        oversized_keys = materialize(oversized_keys)
        regular_df = df.join(oversized_keys, key, "left_anti")
        oversized_df = df.join(oversized_keys, key, "left_semi")
    return transform(regular_df, WholeGroupStrategy(key)).unionByName(
        transform(oversized_df, SplitGroupStrategy())
    )


def prepare_for_skew_join(summary: DataFrame) -> DataFrame:
    """Rebalance a per-key aggregate before joining it to a DataFrame that may have a hot key.

    Spark splits a skewed join only when both sides come directly from a shuffle. An aggregate is
    already partitioned by its key and would otherwise be joined without one.
    """
    return summary.hint("rebalance")


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Count a materialized lookup table and broadcast it if small, to avoid shuffling the wide side of a join.

    Spark's own threshold ignores the cost of shuffling the other side. No hint is added if the session
    has disabled automatic broadcast joins.
    """
    broadcast_disabled = lookup_df.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        lookup_df
        if broadcast_disabled or lookup_df.count() > _MAX_BROADCAST_ROWS
        else F.broadcast(lookup_df)
    )


def _range_partition(
    df: DataFrame, group_cols: Sequence[str], order_by: Ordering
) -> DataFrame:
    """Range-partition `df`, adding the partition id `_slice` and a tiebreaker `_tie` so equal rows can span partitions.

    Both columns depend on the physical row layout and are nondeterministic. They are materialized so that
    recomputed tasks see the same values.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    df = materialize(df.withColumn("_tie", F.monotonically_increasing_id()))
    partitioned_df = df.repartitionByRange(
        num_partitions, *group_cols, *order_by, "_tie"
    )
    return materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))


def _join_group_summary(
    df: DataFrame, summary: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join each row to its group's summary row. The join is null-safe, so null keys form a group as in a window."""
    key_aliases = {key: f"_of_{key}" for key in group_cols}
    join_condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()),
    )
    return df.join(
        materialize(summary.withColumnsRenamed(key_aliases)), join_condition
    ).drop(*key_aliases.values())
