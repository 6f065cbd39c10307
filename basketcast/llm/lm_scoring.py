"""Score each document's log probability under an attention model and a unigram baseline trained on the corpus."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.attention import AttentionModel, ModelShape
from basketcast.llm.batches import (
    prefer_small_batches,
    get_bytes_and_offsets,
    segment_sums,
    split_words,
    iter_text_slices,
)
from basketcast.llm.lm_training import (
    count_phases,
    iter_id_slices,
    smallest_id_dtype,
    assign_phase,
    broadcast_model,
    train_model,
)
from basketcast.llm.subwords import (
    SubwordEncoder,
    get_vocabulary_size,
    concat_segments,
    read_byte_bpe,
)
from basketcast.sources.scratch import materialize

SMOOTHING = 0.1

_HELD_OUT_PHASE = -1
# Use larger slices than usual to amortize the cost of building a word hash table per slice.
_SLICE_BYTES = 6 << 20
_ENCODED_DDL = "ids binary, n_words bigint, n_frequent bigint, frequent_gain double, other_words array<string>"


def score_documents(
    documents: DataFrame,
    tokenizer_path: str,
    held_out: Column,
    shape: ModelShape = ModelShape(),
    frequent_words: int = 300_000,
) -> DataFrame:
    """Return (doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every document.

    Both models are trained on all documents where `held_out` is not true. Texts are ASCII-lowercased, split on
    ASCII whitespace and terminated with an end-of-document token. `score` is the log10 probability of the
    subword IDs under the attention model and varies slightly with input partitioning. `base_score` is the log10
    probability of the tokens under a smoothed unigram model, and `n_known` is the number of tokens seen in
    training. Only the counts of the top `frequent_words` words are broadcast, which bounds the broadcast size
    and removes hot keys from the join that looks up the remaining words.

    A null or empty text has only the end token, and texts are never truncated. With no training documents,
    every base score is 0 and all subword IDs are equally likely. Each input row is treated as a separate
    document, regardless of its ID. Empty input returns no rows. Other columns are ignored.
    """
    spark = documents.sparkSession
    prefer_small_batches(spark)
    texts = documents.select(
        "doc_id", "text", held_out.eqNullSafe(True).alias("held_out")
    )
    training = texts.filter("NOT held_out")
    counts = materialize(count_words(training))
    n_docs = training.count()
    n_words, n_distinct = counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
    train_tokens = n_words + n_docs
    n_types = n_distinct + (n_docs > 0)

    vocabulary = spark.sparkContext.broadcast(read_byte_bpe(tokenizer_path))
    frequent_counts = _get_frequent_words(counts, frequent_words)
    n_phases = count_phases(n_docs)
    phase = F.when(F.col("held_out"), _HELD_OUT_PHASE).otherwise(
        assign_phase(F.xxhash64("doc_id", "text"), n_phases)
    )
    encoded = _encode_texts(
        texts.withColumn("phase", phase), vocabulary, frequent_counts
    )
    encoded = materialize(
        encoded.withColumn("row", F.monotonically_increasing_id()), partition_by="phase"
    )
    model = train_model(
        encoded,
        np.append(_count_subword_ids(counts, vocabulary), n_docs),
        n_phases,
        shape,
    )

    rare_words = (
        encoded.select("row", F.explode("other_words").alias("word"))
        .join(counts, "word")
        .groupBy("row")
    )
    rare_stats = rare_words.agg(
        F.count("*").alias("n_other"),
        F.sum(F.log10(1 + F.col("n") / SMOOTHING)).alias("gain"),
    )
    n_tokens = F.col("n_words") + 1
    unseen_log_prob = math.log10(SMOOTHING / (train_tokens + SMOOTHING * (n_types + 1)))
    gains = F.col("frequent_gain") + F.zeroifnull("gain") + _log_prob_gain(n_docs)
    return (
        _with_scores(encoded.drop("other_words"), model)
        .join(rare_stats, "row", "left")
        .select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (F.col("n_frequent") + F.zeroifnull("n_other") + int(n_docs > 0)).alias(
                "n_known"
            ),
            F.lit(train_tokens).cast("long").alias("train_tokens"),
            (n_tokens * unseen_log_prob + gains).alias("base_score"),
            "score",
        )
    )


def count_words(documents: DataFrame) -> DataFrame:
    """Return (word, n) counts over all texts, pre-aggregating in each task so frequent words do not cause skew."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words, _ in _iter_word_slices(batches):
            yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "word string, n bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("n").alias("n"))


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray, np.ndarray]]:
    """Yield (rows without `text`, words, per-text word offsets) for each slice of the input batches."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"], n_bytes=_SLICE_BYTES):
            yield batch[rows].drop_columns("text"), *split_words(pc.ascii_lower(texts))


def _encode_words(encoder: SubwordEncoder, words: pa.StringArray) -> pa.BinaryArray:
    """Encode each word, prefixed with a space, as subword IDs."""
    return encoder.encode_words(pc.binary_join_element_wise("", words, " "))


def _count_subword_ids(counts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """Compute the frequency of each subword ID from the word counts."""
    vocab_size = get_vocabulary_size(vocabulary.value)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SubwordEncoder(vocabulary.value)
        totals = np.zeros(vocab_size, np.int64)
        for batch in batches:
            data, byte_offsets = get_bytes_and_offsets(
                _encode_words(encoder, batch["word"].cast(pa.string()))
            )
            ids = data.view("<u4")
            np.add.at(
                totals,
                ids,
                np.repeat(batch["n"].to_numpy(), np.diff(byte_offsets) // ids.itemsize),
            )
        yield pa.record_batch({"id": np.flatnonzero(totals), "n": totals[totals > 0]})

    by_id = (
        counts.mapInArrow(count_partition, "id bigint, n bigint")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    return np.bincount(by_id["id"].to_numpy(), by_id["n"].to_numpy(), vocab_size)


def _log_prob_gain(count: np.ndarray | int) -> np.ndarray | float:
    """Return the log10 probability gain of a token with this count over an unseen token."""
    return np.log10(1 + count / SMOOTHING)


def _get_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` of the most frequent words. Words with equal counts are all included or all excluded."""
    histogram = counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit).toArrow()
    thresholds = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) <= limit
    ]
    return counts.filter(
        F.col("n") >= int(thresholds[-1]) if len(thresholds) else F.lit(False)
    ).toArrow()


def _encode_texts(
    texts: DataFrame, vocabulary: Broadcast, frequent_counts: pa.Table
) -> DataFrame:
    """Replace `text` with the inputs of both models. One lookup gives a frequent word's gain and subword IDs."""
    id_dtype = smallest_id_dtype(get_vocabulary_size(vocabulary.value) + 1)
    frequent_words = frequent_counts["word"].combine_chunks().cast(pa.string())
    frequent_ids = _encode_words(
        SubwordEncoder(vocabulary.value, id_dtype), frequent_words
    )
    frequent_gains = np.append(_log_prob_gain(frequent_counts["n"].to_numpy()), 0)
    lexicon = texts.sparkSession.sparkContext.broadcast(
        (frequent_words, frequent_ids, frequent_gains)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (lexicon_words, lexicon_ids, gains) = (
            SubwordEncoder(vocabulary.value, id_dtype),
            lexicon.value,
        )
        for rows, words, offsets in _iter_word_slices(batches):
            indices = (
                pc.index_in(words, lexicon_words)
                .fill_null(-1)
                .to_numpy()
                .astype(np.intp)
            )
            gain = segment_sums(gains.take(indices), offsets)
            rare_idx = np.flatnonzero(indices < 0)
            rare = pa.ListArray.from_arrays(
                np.searchsorted(rare_idx, offsets).astype(np.int32),
                words.take(rare_idx),
            )
            indices[rare_idx] = len(lexicon_words) + np.arange(len(rare_idx))
            ids = pa.concat_arrays(
                [lexicon_ids, _encode_words(encoder, rare.values)]
            ).take(indices)
            fields = {
                "ids": concat_segments(ids, offsets),
                "n_words": np.diff(offsets),
                "n_frequent": np.diff(offsets - rare.offsets.to_numpy()),
                "frequent_gain": gain,
                "other_words": rare,
            }
            yield pa.record_batch(
                [*rows.columns, *fields.values()], [*rows.column_names, *fields]
            )

    return texts.mapInArrow(
        encode_partition,
        f"{texts.drop('text').schema.toNullable().toDDL()}, {_ENCODED_DDL}",
    )


def _with_scores(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    """Replace the `ids` column with its `score` under the model."""
    get_model = broadcast_model(encoded.sparkSession, model)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = get_model()
        for batch in batches:
            scores = [
                scorer.score(*documents)
                for documents in iter_id_slices(batch["ids"], scorer.end_id + 1)
            ]
            yield batch.drop_columns("ids").append_column(
                "score", pa.array(np.concatenate(scores))
            )

    return encoded.mapInArrow(
        score_partition, f"{encoded.drop('ids').schema.toDDL()}, score double"
    )
