"""A Gray-order hierarchical index that links all 64-bit fingerprints within a Hamming distance.

Based on Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search Queries Over
MapReduce" (2015). Fingerprints that are close in Gray rank share most of their leading bits. Each node
covers a range of fingerprints and stores a `mask` of their shared bits and the `pattern` of those bits.
A child's mask includes its parent's, so the distance between two nodes never decreases with depth.
Once it exceeds the maximum distance, that pair of subtrees is pruned.

The levels are buckets, shelves (the part of a bucket in one sorted partition), pages, and a binary tree
per page. Spark prunes shelves and pages with joins, and tasks traverse the trees, so a bucket of any size
is searched one or two pages at a time.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.batches import split_by_size, sizes_to_offsets, segment_indices
from basketcast.llm.components import LINKS, UnionFind
from basketcast.session import shuffle_partitions
from basketcast.sources.scratch import materialize

_FINGERPRINT_BATCH_SIZE = 1 << 16
_NODE_PAIR_BATCH_SIZE = 1 << 15
_MAX_KEY_BLOCKS = 4


class _TreeLevel(NamedTuple):
    """The nodes at one tree level. Node i's children are the slice `children[i]:children[i + 1]` of the next level."""

    mask: np.ndarray
    pattern: np.ndarray
    children: np.ndarray | None


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, page_size: int = 4096
) -> DataFrame:
    """Return (node, root) edges with the same connected components as all fingerprint pairs within `max_distance`.

    `fingerprints` must be a materialized table of distinct `fingerprint` values. Every matching pair is found,
    but each task returns only a spanning forest, which avoids a quadratic number of edges for dense clusters.
    """
    if not 0 <= max_distance < 32:
        raise ValueError("max_distance should be from 0 to 31")
    masks = bucket_masks(fingerprints.count(), max_distance, page_size)
    pages = materialize(_build_pages(fingerprints, masks, page_size))
    self_pairs = pages.select(F.col("fingerprints").alias("left"))
    page_pairs = _candidate_page_pairs(pages, max_distance).unionByName(
        self_pairs, allowMissingColumns=True
    )
    return page_pairs.mapInArrow(partial(_search_page_pairs, max_distance), LINKS)


def bucket_masks(n_fingerprints: int, max_distance: int, bucket_size: int) -> list[int]:
    """Return signed bitmasks such that any two fingerprints within `max_distance` match under at least one.

    When split into `max_distance + k` bit blocks, such fingerprints agree on at least k. A larger k needs more
    masks but gives smaller buckets, so k is increased (up to `_MAX_KEY_BLOCKS`) until the mean bucket fits
    `bucket_size`. The choice of k does not affect the search results.
    """
    key_blocks = 1
    while key_blocks < _MAX_KEY_BLOCKS:
        if (
            n_fingerprints >> (64 * key_blocks // (max_distance + key_blocks))
            <= bucket_size
        ):
            break
        key_blocks += 1
    n_blocks = max_distance + key_blocks
    blocks = [
        (1 << 64 * (block + 1) // n_blocks) - (1 << 64 * block // n_blocks)
        for block in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def with_gray_rank(df: DataFrame) -> DataFrame:
    """Add `rank`, the index of `fingerprint` in the reflected Gray code, computed as a prefix XOR of its bits."""
    df = df.withColumn("rank", F.col("fingerprint"))
    for shift in (1, 2, 4, 8, 16, 32):
        df = df.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    return df


def _shared_bits(ones: Column, zeros: Column) -> list[Column]:
    """Aggregate a node's `mask` and `pattern` from the bits known to be one or zero in each child."""
    return [
        F.bit_and(ones).bitwiseOR(F.bit_and(zeros)).alias("mask"),
        F.bit_and(ones).alias("pattern"),
    ]


def _build_pages(
    fingerprints: DataFrame, masks: list[int], page_size: int
) -> DataFrame:
    """Return (bucket, shelf, page, mask, pattern, fingerprints), range partitioning to split skewed buckets."""
    fingerprint = F.col("fingerprint")
    buckets = F.array(
        *(F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks)
    )
    entries = with_gray_rank(fingerprints.select(fingerprint)).withColumn(
        "bucket", F.explode(buckets)
    )
    ordered = entries.repartitionByRange("bucket", "rank").sortWithinPartitions(
        "bucket", "rank"
    )
    indexed = ordered.withColumns(
        {"shelf": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
    )
    return indexed.groupBy(
        "bucket", "shelf", F.expr(f"place DIV {page_size}").alias("page")
    ).agg(
        *_shared_bits(fingerprint, F.bitwise_not(fingerprint)),
        F.sort_array(F.collect_list(F.struct("rank", "fingerprint")))[
            "fingerprint"
        ].alias("fingerprints"),
    )


def _candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return the (left, right) fingerprints of each pair of distinct pages in a bucket that cannot be pruned."""
    near = F.expr(
        f"a.bucket = b.bucket AND bit_count((a.pattern ^ b.pattern) & a.mask & b.mask) <= {max_distance}"
    )
    aggs = _shared_bits(F.col("pattern"), F.col("mask").bitwiseXOR(F.col("pattern")))
    shelves = pages.groupBy("bucket", "shelf").agg(
        *aggs, F.min("page").alias("first"), F.max("page").alias("last")
    )
    shelf_pairs = shelves.alias("a").join(
        shelves.alias("b"), near & F.expr("a.first < b.last")
    )
    shelf_pairs = shelf_pairs.select(
        "a.bucket", "a.shelf", F.col("b.shelf").alias("other_shelf")
    )
    left_df = pages.join(shelf_pairs, ["bucket", "shelf"])
    page_pairs = left_df.alias("a").join(
        pages.alias("b"), near & F.expr("other_shelf = b.shelf AND a.page < b.page")
    )
    repartitioned = page_pairs.repartition(
        shuffle_partitions(pages.sparkSession), "a.page", "b.page"
    )
    return repartitioned.select(
        F.col("a.fingerprints").alias("left"), F.col("b.fingerprints").alias("right")
    )


def _search_page_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search each `left` page against its `right` page, or against itself if `right` is null."""
    for batch in batches:
        sizes = sum(
            pc.list_value_length(column).fill_null(0).to_numpy()
            for column in batch.columns
        )
        for rows in split_by_size(sizes, _FINGERPRINT_BATCH_SIZE):
            left = batch["left"][rows]
            right = batch["right"][rows]
            pages = [left, right.drop_null()]
            fingerprints = np.concatenate([side.flatten().to_numpy() for side in pages])
            levels = _build_trees(
                fingerprints,
                np.concatenate([side.value_lengths().to_numpy() for side in pages]),
            )
            left_roots = np.arange(len(left))
            has_right = right.is_valid().to_numpy(zero_copy_only=False)
            right_roots = np.where(
                has_right, len(left) + np.cumsum(has_right) - 1, left_roots
            )
            forest = UnionFind(fingerprints)
            for close_pairs in _find_close_leaf_pairs(
                levels, left_roots, right_roots, max_distance
            ):
                forest.link(*close_pairs)
            yield forest.stars()


def _build_trees(fingerprints: np.ndarray, sizes: np.ndarray) -> list[_TreeLevel]:
    """Build a binary tree per page by merging adjacent nodes on their shared bits. Return the levels, roots first."""
    ones = fingerprints.view(np.uint64)
    zeros = ~ones
    levels = [_TreeLevel(ones | zeros, ones, None)]
    while sizes.max() > 1:
        page_indices, positions = segment_indices((sizes + 1) // 2)
        child_starts = sizes_to_offsets(sizes)[page_indices] + 2 * positions
        children = np.append(child_starts, len(ones))
        sizes = (sizes + 1) // 2
        ones = np.bitwise_and.reduceat(ones, child_starts)
        zeros = np.bitwise_and.reduceat(zeros, child_starts)
        levels.insert(0, _TreeLevel(ones | zeros, ones, children))
    return levels


def _find_close_leaf_pairs(
    levels: list[_TreeLevel], left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the leaf pairs within `max_distance` under the given node pairs, depth first to limit memory use."""
    (mask, pattern, children), *lower_levels = levels
    is_close = (
        np.bitwise_count((pattern[left] ^ pattern[right]) & mask[left] & mask[right])
        <= max_distance
    )
    left, right = left[is_close], right[is_close]
    if not lower_levels:
        yield left, right
        return
    for start in range(0, len(left), _NODE_PAIR_BATCH_SIZE):
        a = left[start : start + _NODE_PAIR_BATCH_SIZE]
        b = right[start : start + _NODE_PAIR_BATCH_SIZE]
        children_a = children[a] + [[0], [0], [1], [1]]
        children_b = children[b] + [[0], [1], [0], [1]]
        is_valid = (
            (children_a < children[a + 1])
            & (children_b < children[b + 1])
            & (children_a <= children_b)
        )
        yield from _find_close_leaf_pairs(
            lower_levels, children_a[is_valid], children_b[is_valid], max_distance
        )
