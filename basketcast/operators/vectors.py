"""Join product vectors (`product_id`, `embedding`) as features, and evaluate them on neighbouring cart items."""

import math

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from basketcast.functions.columns import aliased_columns
from basketcast.functions.softmax import tile_log_sums
from basketcast.session import run_concurrently
from basketcast.sources.scratch import materialize

DIMENSIONS = 32
VECTOR_FEATURES = [f"emb_{i}" for i in range(DIMENSIONS)]

_TILE_SIZE = 2048


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the vectors that have exactly `DIMENSIONS` values, all finite."""
    all_finite = "forall(embedding, value -> abs(value) < float('inf'))"
    return vectors.filter(f"size(embedding) = {DIMENSIONS} AND {all_finite}").select(
        "product_id", "embedding"
    )


def with_vector_features(df: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the `VECTOR_FEATURES` of each row's product. All are null if the product has no valid vector."""
    feature_exprs = {name: f"embedding[{i}]" for i, name in enumerate(VECTOR_FEATURES)}
    return (
        df.join(filter_valid_vectors(vectors), "product_id", "left")
        .select("*", *aliased_columns(**feature_exprs))
        .drop("embedding")
    )


def neighbour_loss(
    pairs: DataFrame, vectors: DataFrame, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Return one row with the mean cross-entropy of `context_pairs` under a softmax of the vectors' inner products.

    `loss` covers only pairs with two valid vectors, counted in `n_pairs`. `n_skipped` counts the remaining pairs.
    """
    spark = pairs.sparkSession
    vectors = filter_valid_vectors(vectors)
    pairs, n_vectors = run_concurrently(
        spark, lambda: materialize(pairs), vectors.count
    )
    centers = vectors.toDF("center_id", "center").join(
        pairs.select("center_id").distinct(), "center_id"
    )
    n_blocks = max(math.ceil(n_vectors / tile_size), 1)
    centers = materialize(
        centers.join(_log_normalizers(centers, vectors, n_blocks), "center_id")
    )
    inner_product = " + ".join(
        f"double(center[{i}]) * context[{i}]" for i in range(DIMENSIONS)
    )
    valid_pair_count = "sum(IF(pair_loss IS NULL, 0, n_pairs))"
    return (
        pairs.join(centers, "center_id", "left")
        .join(vectors.toDF("context_id", "context"), "context_id", "left")
        .withColumn("pair_loss", F.expr(f"log_normalizer - ({inner_product})"))
        .agg(
            *aliased_columns(
                n_pairs=f"nvl({valid_pair_count}, 0)",
                n_skipped=f"nvl(sum(n_pairs) - {valid_pair_count}, 0)",
                loss=f"try_divide(sum(n_pairs * pair_loss), {valid_pair_count})",
            )
        )
    )


def _log_normalizers(
    centers: DataFrame, vectors: DataFrame, n_blocks: int
) -> DataFrame:
    """For each center vector c, compute the log-sum-exp of c . v over all vectors v.

    Uses tiled matrix multiplication: both sides are hashed into blocks, and each task multiplies a pair
    of blocks and emits one value per center. Product pairs are never materialized as rows.
    """

    def group_by_tile(
        df: DataFrame, key: str, hash_block_col: str, replica_block_col: str
    ) -> GroupedData:
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({key}), {n_blocks}) AS {hash_block_col}",
            f"explode(sequence(0L, {n_blocks - 1}L)) AS {replica_block_col}",
        ).groupBy("center_block", "vector_block")

    return (
        group_by_tile(centers, "center_id", "center_block", "vector_block")
        .cogroup(group_by_tile(vectors, "product_id", "vector_block", "center_block"))
        .applyInArrow(tile_log_sums, "center_id long, log_sum double")
        .withColumn("peak", F.expr("max(log_sum) OVER (PARTITION BY center_id)"))
        .groupBy("center_id")
        .agg(
            *aliased_columns(log_normalizer="max(peak) + ln(sum(exp(log_sum - peak)))")
        )
    )
