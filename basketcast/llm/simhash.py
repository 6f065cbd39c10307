"""SimHash near-deduplication: fingerprint texts, link fingerprints by Hamming distance, and find connected components."""

import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from basketcast.llm.batches import text_udf
from basketcast.llm.components import connected_components
from basketcast.llm.documents import document_key, to_keyed_rows
from basketcast.llm.gray_index import link_fingerprints
from basketcast.llm.skew import salted_join
from basketcast.sources.scratch import materialize, materialize_result

_HASH_SEED = 42
# Matches up to 256 KiB of text, extended to the next whitespace so that no word is split.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)


def simhash(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash: a bit is 1 if it is set in more than half of the XXH64 shingle hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. Every occurrence of a shingle counts.
    A text with fewer than `shingle_words` words forms one shingle; a null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words should be 1 or more")

    def fingerprint_text(text: bytes) -> bytes:
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingle_chunks(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)),
                np.uint64,
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint32)
            )
            n_shingles += len(hashes)
        return np.packbits(bit_counts > n_shingles // 2).tobytes()

    def fingerprint_batch(texts: pa.StringArray) -> pa.Int64Array:
        return pa.array(
            np.frombuffer(
                b"".join(map(fingerprint_text, texts.cast(pa.binary()).to_pylist())),
                np.int64,
            )
        )

    return text_udf(partial(map, fingerprint_batch), "bigint")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Assign each document to a near-duplicate group and return (doc_id, fingerprint, component_id).

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the smallest `doc_id`
    in the document's connected component. Fingerprints are deduplicated before the search, which finds every
    link regardless of `page_size`.

    Null and blank texts have fingerprint 0 and are linked like any other. Texts are never truncated.
    `component_id` is null only if every id in the group is null. Each input row yields one output row, duplicate
    rows yield identical results, and empty input yields no rows. Other columns are ignored.
    """
    fingerprints = materialize(_compute_fingerprints(documents, shingle_words))
    representatives = materialize_result(
        lambda: _find_group_representatives(fingerprints, max_distance, page_size)
    )
    grouped = salted_join(
        fingerprints, representatives, "fingerprint", "copies", "key", "inner"
    )
    return grouped.select(
        "key.doc_id", "fingerprint", F.col("leader.key.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    page_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row per group from `find_near_duplicate_groups`: the one with the smallest id.

    All columns are preserved. Ties on the id are broken deterministically, using only the row values.
    """

    def find_representative_keys() -> DataFrame:
        representatives = _find_group_representatives(
            materialize(_compute_fingerprints(documents, shingle_words)),
            max_distance,
            page_size,
        )
        return representatives.filter("fingerprint = root").select("leader.key")

    tiebreaker = F.col("row").dropFields("text").cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduplicated = (
        to_keyed_rows(documents).withColumn("repeat", row_number).filter("repeat = 1")
    )
    # The keys are distinct, so an inner join is safe. Spark would push a semi-join below the window,
    # which drops duplicate rows early.
    return deduplicated.join(
        materialize_result(find_representative_keys), "key"
    ).select("row.*")


def _iter_shingle_chunks(
    text: bytes, shingle_words: int
) -> Iterator[Iterable[Sequence[bytes]]]:
    """Yield a text's shingles chunk by chunk, to avoid building the full word list of a very long text."""
    words, n_words = [], 0
    for chunk in _CHUNK_PATTERN.finditer(text):
        chunk_words = chunk[0].lower().split()
        words = words[max(len(words) - shingle_words + 1, 0) :] + chunk_words
        n_words += len(chunk_words)
        yield zip(*(words[offset:] for offset in range(shingle_words)))
    if 0 < n_words < shingle_words:
        yield [words]


def _compute_fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    return documents.select(
        document_key(), simhash("text", shingle_words).alias("fingerprint")
    )


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    """Return (fingerprint, copies, root, leader) for each distinct fingerprint.

    `root` is the group's smallest fingerprint, and `leader` is its first document by key, with null ids last.
    """
    representative = F.min(
        F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    ).alias("leader")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.count("*").alias("copies"), representative
        )
    )
    components = connected_components(
        link_fingerprints(distinct, max_distance, page_size)
    )
    with_roots = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    groups = materialize(
        with_roots.groupBy("root").agg(
            F.min("leader").alias("leader"), F.count("*").alias("size")
        )
    )
    return salted_join(
        with_roots.drop("leader"), groups, "root", "size", "fingerprint", "inner"
    ).drop("size")
