"""Benchmark decontamination using spaced seeds to detect test passages despite word substitutions.

A mask such as `##-####` hashes the words at its `#` positions and skips the rest. The masks are chosen so
that, for any allowed set of substitutions in a window, at least one mask placement avoids all of them.
Joining on seed hashes therefore finds every overlap. Candidates are verified by comparing the full window.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.bloom import BlockedBloomFilter
from basketcast.llm.documents import document_key, to_keyed_rows
from basketcast.sources.scratch import materialize, materialize_result


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, char in enumerate(mask) if char == "#"]


@dataclass(frozen=True)
class SeedScheme:
    """Spaced seed configuration. An overlap is `window` consecutive words with at most `substitutions` mismatches.

    Benchmark items shorter than `window` must match exactly and in full. Items shorter than `min_words`
    are ignored because they could match by chance. Raises ValueError if the masks could miss an overlap.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("##-####", "##--#-###")
    min_words: int = 8

    def __post_init__(self):
        if not min(map(len, self.masks)) <= self.min_words <= self.window:
            raise ValueError(
                "min_words should lie between the length of the shortest mask and the window"
            )
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for mismatch_positions in combinations(range(self.window), self.substitutions):
            if not any(
                placement.isdisjoint(mismatch_positions) for placement in placements
            ):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatch_positions}"
                )


def find_overlaps(
    documents_df: DataFrame, benchmark_df: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return (key, start, length, item_id) for each document window that overlaps a benchmark item.

    `start` is a zero-based word index. If several items match a window, the smallest id is returned.
    A Bloom filter of benchmark seeds drops nearly all corpus seeds map-side to avoid shuffling them.
    The remaining seeds are joined along with their context words, relying on Spark to split skewed keys.
    """
    seed_index_df = materialize(_build_seed_index(benchmark_df, scheme))
    bloom_filter = BlockedBloomFilter.build(
        materialize(seed_index_df.select("seed").distinct()), F.col("seed"), 32
    )
    seeds_df = _explode_seeds(
        documents_df.select(document_key(), _word_hashes().alias("words")), scheme
    )
    max_shift = scheme.window - min(map(len, scheme.masks))
    context_start = F.greatest(F.col("position") - max_shift, F.lit(0))
    context_words = F.slice("words", context_start + 1, max_shift + scheme.window)
    hits_df = bloom_filter.probe(seeds_df, F.col("seed")).filter("possible")
    hits_df = hits_df.select(
        "key",
        "seed",
        "position",
        context_start.alias("origin"),
        context_words.alias("around"),
    )

    start = F.col("position") - F.col("shift")
    length = F.array_size("words")
    offset = start - F.col("origin")
    mismatches = (
        F.get("around", offset + i) != F.get("words", i) for i in range(scheme.window)
    )
    n_mismatches = reduce(
        add, (F.when(mismatch, 1).otherwise(0) for mismatch in mismatches)
    )
    max_mismatches = F.when(length == scheme.window, scheme.substitutions).otherwise(0)
    is_match = (
        (offset >= 0)
        & (offset + length <= F.array_size("around"))
        & (n_mismatches <= max_mismatches)
    )
    overlaps_df = hits_df.join(seed_index_df, "seed").filter(is_match)
    return overlaps_df.groupBy("key", start.alias("start"), length.alias("length")).agg(
        F.min("item_id").alias("item_id")
    )


def flag_contamination(
    documents_df: DataFrame, benchmark_df: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Return (doc_id, contaminated, n_overlap_words, item_ids) for each document.

    Words are lowercased runs of letters, marks and digits, so matching ignores punctuation and formatting.
    `n_overlap_words` counts the words covered by overlaps, and `item_ids` lists the items reported for them.

    Null or empty texts are never flagged, and an empty benchmark flags nothing. Texts are not truncated.
    Null, too-short and duplicate items have no effect. Items with a null id still flag documents but are
    omitted from `item_ids`. Each input row produces one output row regardless of its id. Other columns are ignored.
    """

    def aggregate_overlaps() -> DataFrame:
        positions = F.explode(
            F.sequence("start", F.col("start") + F.col("length") - 1)
        ).alias("place")
        overlap_words_df = find_overlaps(documents_df, benchmark_df, scheme).select(
            "key", "item_id", positions
        )
        return overlap_words_df.groupBy("key").agg(
            F.count_distinct("place").alias("n_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )

    joined_df = documents_df.select(document_key()).join(
        materialize_result(aggregate_overlaps), "key", "left"
    )
    return joined_df.select(
        "key.doc_id",
        F.col("n_words").isNotNull().alias("contaminated"),
        F.zeroifnull("n_words").alias("n_overlap_words"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    documents_df: DataFrame, benchmark_df: DataFrame, scheme: SeedScheme = SeedScheme()
) -> DataFrame:
    """Drop the documents that `flag_contamination` would flag, preserving all columns."""
    contaminated_df = materialize_result(
        lambda: find_overlaps(documents_df, benchmark_df, scheme)
        .select("key")
        .distinct()
    )
    return (
        to_keyed_rows(documents_df)
        .join(contaminated_df, "key", "left_anti")
        .select("row.*")
    )


def _word_hashes() -> Column:
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.transform(words, lambda word: F.xxhash64(word))


def _window_starts(width: int) -> Column:
    """Explode the start positions of all `width`-word windows. Shorter texts produce only position 0."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.array_size("words") - width, F.lit(0)))
    )


def _explode_seeds(df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Emit one row with a `seed` hash for each `position` in `words` and each mask that fits at that position."""
    position = F.col("position")
    hashes = (
        F.when(
            position + len(mask) <= F.array_size("words"),
            F.xxhash64(
                F.lit(mask_idx),
                *(F.get("words", position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask_idx, mask in enumerate(scheme.masks)
    )
    positions_df = df.withColumn(
        "position", _window_starts(min(map(len, scheme.masks)))
    )
    return positions_df.withColumn("seed", F.explode(F.array(*hashes))).filter(
        F.col("seed").isNotNull()
    )


def _build_seed_index(benchmark_df: DataFrame, scheme: SeedScheme) -> DataFrame:
    """Return (words, item_id, shift, seed) for each seed of each distinct benchmark window.

    `shift` is the seed's word offset within the window.
    """
    items_df = benchmark_df.select("item_id", _word_hashes().alias("words"))
    starts_df = items_df.filter(F.array_size("words") >= scheme.min_words).withColumn(
        "start", _window_starts(scheme.window)
    )
    window = F.slice("words", F.col("start") + 1, scheme.window).alias("words")
    windows_df = starts_df.groupBy(window).agg(F.min("item_id").alias("item_id"))
    return _explode_seeds(windows_df, scheme).withColumnRenamed("position", "shift")
