"""A many-to-one join that handles data skew by salting hot keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.operators.groups import get_group_limit
from basketcast.session import shuffle_partitions

_MAX_SALTED_KEYS = 10_000


def salted_join(
    df: DataFrame,
    groups: DataFrame,
    join_key: str,
    size_col: str,
    salt_by: Column | str,
    how: str,
) -> DataFrame:
    """Inner- or left-join `df` to the materialized table `groups`, which has one row per join key.

    `size_col` is the column of `groups` that holds each key's row count. Rows with a skewed key are spread
    across tasks by hashing `salt_by`. Only the 10,000 largest keys are salted, which bounds the broadcast;
    any other key accounts for less than 1/10,000 of the rows and is joined as usual.
    """
    spark = df.sparkSession
    group_limit = get_group_limit(spark)
    skewed_groups = groups.filter(F.col(size_col) > group_limit)
    if skewed_groups.isEmpty():
        return df.join(groups, join_key, how)
    largest_groups = skewed_groups.orderBy(F.desc(size_col), join_key).limit(
        _MAX_SALTED_KEYS
    )
    hot_key_salt_count = F.least(
        F.ceil(F.col(size_col) / group_limit), F.lit(shuffle_partitions(spark))
    )
    hot_keys = F.broadcast(
        largest_groups.select(join_key, hot_key_salt_count.alias("_salts"))
    )
    salt_count = F.coalesce("_salts", F.lit(1))
    salted = df.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(salt_by), salt_count)
    )
    replicated = groups.join(hot_keys, join_key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [join_key, "_salt"], how)
        .drop("_salt")
    )
