"""Line-level deduplication: remove boilerplate shared by many sites, such as menus, footers and licence notices."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketcast.llm.bloom import BlockedBloomFilter
from basketcast.llm.documents import WHITESPACE, document_key, to_keyed_rows
from basketcast.llm.skew import salted_join
from basketcast.sources.scratch import materialize, materialize_result

# A sketch is trusted only if its estimate is this many standard errors away from the threshold.
_STANDARD_ERRORS = 8


def extract_line_occurrences(documents: DataFrame, site: str = "source") -> DataFrame:
    """Return (key, site, position, line_hash) for each non-blank line, ignoring leading and trailing whitespace."""
    projected = documents.select(
        document_key(), F.col(site).alias("site"), F.split("text", "\n").alias("lines")
    )
    lines = projected.select(
        "key", "site", F.posexplode("lines").alias("position", "line")
    )
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(WHITESPACE))).filter(
        F.col("line") != ""
    )
    return trimmed.select(
        "key", "site", "position", F.unhex(F.md5("line")).alias("line_hash")
    )


def widespread_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 12
) -> DataFrame:
    """Return (line_hash, n_occurrences, first) for lines that appear on at least `min_sites` distinct sites.

    `occurrences` must be materialized. Each task builds a HyperLogLog sketch of the sites per line, and the
    aggregation merges them, so even a line found on every page shuffles only one sketch per task. Exact
    distinct counts are computed only for lines whose estimate is near the threshold. `first` is the first
    occurrence in the document with the smallest `doc_id`.
    """
    site_hash = F.when(F.col("site").isNotNull(), F.xxhash64("site"))
    error_margin = 1 + min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    line_stats = occurrences.groupBy("line_hash").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(site_hash, sketch_bits)).alias(
            "estimate"
        ),
        F.count("*").alias("n_occurrences"),
        F.min(
            F.struct(F.isnull("key.doc_id").alias("unnamed"), "key", "position")
        ).alias("first"),
    )
    candidates = materialize(
        line_stats.filter(F.col("estimate") >= min_sites - error_margin)
    )
    is_certain = F.col("estimate") > min_sites + error_margin
    marginal = candidates.filter(~is_certain)
    # Use a Bloom filter to avoid skew: a join would shuffle all occurrences of a hot line to one task.
    short_hash = F.xxhash64("line_hash")
    bloom_matches = (
        BlockedBloomFilter.build(marginal, short_hash)
        .probe(occurrences, short_hash)
        .filter("possible")
    )
    site_counts = bloom_matches.groupBy("line_hash").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = site_counts.filter(F.col("n_sites") >= min_sites)
    return (
        candidates.filter(is_certain)
        .unionByName(marginal.join(confirmed, "line_hash", "left_semi"))
        .drop("estimate")
    )


def remove_boilerplate(
    documents: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    keep_first: bool = False,
    sketch_bits: int = 12,
) -> DataFrame:
    """Remove lines found on at least `min_sites` distinct sites, returning (row, text, n_lines, n_removed).

    `row` holds all input columns, regardless of their names, and `text` holds the remaining lines in their
    original order. Blank lines are kept, and repetition within one site does not cause removal. With
    `keep_first`, each boilerplate line keeps its first occurrence in the document with the smallest
    `doc_id`, so a widely copied article is not removed from the corpus entirely.

    A Bloom filter selects the documents that may contain boilerplate. Only those are shuffled for an exact
    join with the line positions to remove.

    Null text remains null and has zero lines; a text with every line removed becomes empty. Null sites do
    not count towards `min_sites`, but their texts are still cleaned. Null IDs sort last. Each input row
    produces one output row, and duplicate rows produce identical results. Texts are never truncated.
    """
    if min_sites < 1:
        raise ValueError("min_sites should be 1 or more")

    def find_positions_to_remove() -> DataFrame:
        occurrences = materialize(extract_line_occurrences(documents, site))
        boilerplate = materialize(widespread_lines(occurrences, min_sites, sketch_bits))
        hits = salted_join(
            occurrences, boilerplate, "line_hash", "n_occurrences", "key", "inner"
        )
        if keep_first:
            hits = hits.filter(
                (F.col("key") != F.col("first.key"))
                | (F.col("position") != F.col("first.position"))
            )
        return hits.groupBy("key").agg(F.collect_set("position").alias("removed"))

    removals = materialize_result(find_positions_to_remove)
    key_hash = F.xxhash64("key")
    probed = BlockedBloomFilter.build(removals, key_hash).probe(
        to_keyed_rows(documents), key_hash
    )
    # A shuffle hash join streams the texts. A sort-merge join would sort them and spill on large partitions.
    candidates = probed.filter("possible").join(
        removals.hint("shuffle_hash"), "key", "left"
    )
    marked = candidates.unionByName(
        probed.filter("NOT possible"), allowMissingColumns=True
    )
    lines = F.col("lines")
    removed_positions = F.col("removed")
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines) - 1), removed_positions
    )
    cleaned = F.array_join(
        F.transform(retained_positions, lambda position: lines[position]), "\n"
    )
    return marked.withColumn("lines", F.split("row.text", "\n")).select(
        "row",
        F.when(removed_positions.isNull(), F.col("row.text"))
        .otherwise(cleaned)
        .alias("text"),
        F.zeroifnull(F.array_size(lines)).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size(removed_positions)).cast("long").alias("n_removed"),
    )
