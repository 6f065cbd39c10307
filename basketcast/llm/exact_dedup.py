"""Exact deduplication by merging sorted runs of digests in a binomial tree.

Each input partition sorts its digests into a run. At level l, runs whose IDs differ only in their
lowest l digits (in base `fan_in`) are merged into the run with the lowest ID, keeping one entry per
text. This bounds skew: even a text that makes up a third of the corpus has at most `fan_in` entries
in any merge.

Each run is stored as one segment per digest range, and only segments of the same range are merged.
Even the final merge is therefore distributed, and row size does not grow with the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.documents import WHITESPACE, document_key
from basketcast.llm.skew import salted_join
from basketcast.sources.scratch import materialize


def mark_exact_duplicates(
    documents: DataFrame, fan_in: int = 8, segment_entries: int = 1024
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) for every document.

    Texts are duplicates if they match after removing ASCII whitespace. Each group keeps the text with
    the most code points, with ties broken by the smallest `doc_id`. Each merge verifies SHA-256 matches
    against the text length and a second, independent hash. The texts themselves are never shuffled.

    Null text is treated as empty, texts are never truncated, and null IDs sort last. Each input row
    produces one output row, and only one of a set of duplicate rows is marked `kept`. Empty input
    returns no rows. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in should be 2 or more")
    digests = materialize(_compute_digests(documents))
    n_rows, max_run_id = digests.agg(F.count("*"), F.zeroifnull(F.max("run"))).first()
    runs = _build_sorted_runs(
        digests, segment_bits=(n_rows // segment_entries).bit_length()
    )
    span = 1
    while span <= max_run_id:
        span *= fan_in
        runs = _merge_runs(runs, span)
    # Segments are never empty. Plain `inline` would add an emptiness check that evaluates every merge twice.
    canonical = materialize(
        runs.select(F.inline_outer("entries")).withColumnRenamed("claim", "winner")
    )
    return salted_join(
        digests, canonical, "identity", "copies", "claim.row", "inner"
    ).select(
        "claim.key.doc_id",
        F.col("winner.key.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("claim.row") == F.col("winner.row")).alias("kept"),
        F.lower(F.hex("identity.digest")).alias("text_sha256"),
    )


def _compute_digests(documents: DataFrame) -> DataFrame:
    """Return (run, identity, claim) per document. `identity` is the dedup key; the smallest `claim` per key is kept."""
    text = F.coalesce("text", F.lit(""))
    normalized_text = F.col("squeezed")
    projected = documents.select(
        document_key(),
        F.length(text).alias("length"),
        F.regexp_replace(text, f"[{WHITESPACE}]+", "").alias("squeezed"),
    )
    dedup_key = F.struct(
        F.unhex(F.sha2(normalized_text, 256)).alias("digest"),
        F.octet_length(normalized_text).alias("n_bytes"),
        F.xxhash64(normalized_text).alias("witness"),
    )
    sort_key = F.struct(
        (-F.col("length")).alias("shortness"),
        F.isnull("key.doc_id").alias("unnamed"),
        "key",
        F.monotonically_increasing_id().alias("row"),
    )
    return projected.select(
        F.spark_partition_id().alias("run"),
        dedup_key.alias("identity"),
        sort_key.alias("claim"),
    )


def _build_sorted_runs(digests: DataFrame, segment_bits: int) -> DataFrame:
    """Return (run, segment, entries): each partition's distinct texts, sorted by digest and split by digest prefix."""
    entries = digests.groupBy("run", "identity").agg(
        F.min("claim").alias("claim"), F.count("*").alias("copies")
    )
    leading_bits = F.conv(F.hex(F.substring("identity.digest", 1, 7)), 16, 10).cast(
        "long"
    )
    segments = entries.groupBy(
        "run", F.shiftright(leading_bits, 56 - segment_bits).alias("segment")
    )
    return segments.agg(
        F.sort_array(F.collect_list(F.struct("identity", "claim", "copies"))).alias(
            "entries"
        )
    )


def _merge_runs(runs: DataFrame, span: int) -> DataFrame:
    """Merge one tree level, combining runs whose IDs round down to the same multiple of `span`."""
    target_run = (F.col("run") - F.col("run") % span).alias("run")
    df = runs.groupBy(target_run, "segment").agg(
        F.sort_array(F.flatten(F.collect_list("entries"))).alias("merged")
    )
    merged = F.col("merged")
    group_starts = F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~merged[index]["identity"].eqNullSafe(
            F.get(merged, index - 1)["identity"]
        )

    def reduce_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.array_size(merged))
        duplicates = F.slice(merged, start + 1, end - start)
        copies = F.aggregate(
            duplicates,
            F.lit(0).cast("long"),
            lambda total, entry: total + entry["copies"],
        )
        return merged[start].withField("copies", copies)

    with_starts = df.withColumn(
        "heads",
        F.filter(F.sequence(F.lit(0), F.array_size(merged) - 1), is_group_start),
    )
    return with_starts.select(
        "run", "segment", F.transform(group_starts, reduce_group).alias("entries")
    )
