"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter has a fixed random vector of +1 and -1. A trigram vector binds its three letter vectors by
rotating each by its position and multiplying them. A text vector is the sum (bundle) of its trigram
vectors, and a language prototype is the sum of its text vectors. Model size is therefore independent of
corpus and alphabet size.
"""

import hashlib
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.batches import prefer_small_batches, iter_text_slices, text_udf

UNDETERMINED = "und"

_TEXT_BATCH_SIZE = 128
_TRIGRAM_BATCH_SIZE = 256
# Bounds memory use for very long texts and keeps float32 sums exact.
_LETTER_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    languages: list[str]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, documents: DataFrame, dimensions: int = 2048, max_languages: int = 2000
    ) -> "LanguageProfiles":
        """Fit prototypes on every `text` with a non-null `lang` by aggregating per-task partial sums.

        Only the prototypes are collected to the driver. Raises ValueError for more than `max_languages` labels,
        since such a column holds something other than languages. Languages whose texts have no letters are
        skipped. Duplicate rows are each counted, and other columns are ignored.
        """
        if dimensions < 64 or dimensions % 8:
            raise ValueError("dimensions should be a multiple of 8, and 64 or more")
        prefer_small_batches(documents.sparkSession)
        labelled = documents.filter(F.col("lang").isNotNull()).select("lang", "text")
        sums = labelled.mapInArrow(
            partial(_sum_vectors_by_language, dimensions),
            "lang string, vector array<bigint>",
        )
        totals = (
            sums.select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
        )
        vector = F.sort_array(F.collect_list(F.struct("pos", "value")))["value"]
        rows = (
            totals.groupBy("lang")
            .agg(vector.alias("vector"))
            .orderBy("lang")
            .limit(max_languages + 1)
            .collect()
        )
        if len(rows) > max_languages:
            raise ValueError(f"lang has more than {max_languages} values")
        profiles = {language: vector for language, vector in rows if any(vector)}
        return cls(
            list(profiles),
            _normalize_rows(
                np.array(list(profiles.values()), float).reshape(-1, dimensions)
            ),
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the nearest prototype's `lang` and `score`, the cosine similarity clipped at 0.

        Uses the full text and no other column or row, so no shuffle is needed. Returns `und` with a score of 0
        if the text is null or has no letters, or if the model has no languages (for example, after fitting on
        an empty table). Ties are broken by language name in ascending order.
        """
        return text_udf(
            partial(map, self._nearest),
            "struct<lang: string, score: double>",
            _TEXT_BATCH_SIZE,
        )(text)

    def _nearest(self, texts: pa.StringArray) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = sum_trigram_vectors(
                texts, np.arange(len(texts)), self.prototypes.shape[1]
            )
            has_letter = vectors.any(axis=1) & pc.match_substring_regex(
                texts, r"\p{L}"
            ).to_numpy(zero_copy_only=False)
            similarities = _normalize_rows(vectors[has_letter]) @ self.prototypes.T
            labels[has_letter] = np.array(self.languages, object)[
                similarities.argmax(axis=1)
            ]
            scores[has_letter] = similarities.max(axis=1).clip(0, 1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"]
        )


def filter_by_language_score(
    documents: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.1,
    min_scored_chars: int = 50,
) -> DataFrame:
    """Keep documents whose language is identified with a score of at least `min_score`, preserving all columns.

    Unrelated 2,048-dimensional vectors have a cosine similarity within about 0.02 of zero, so the default
    rejects texts in an unknown script. Very short texts score low in any language, so those with fewer than
    `min_scored_chars` characters only need to contain a letter.
    """
    prediction = profiles.predict("text")
    passes_score_check = (prediction["score"] >= min_score) | (
        F.length("text") < min_scored_chars
    )
    return documents.filter((prediction["lang"] != UNDETERMINED) & passes_score_check)


def letter_bits(letter: str, dimensions: int) -> np.ndarray:
    """Return a letter's random vector as packed bits, where 1 encodes -1. Deterministic across machines."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def sum_trigram_vectors(
    texts: pa.StringArray,
    group_ids: np.ndarray,
    dimensions: int,
    letter_batch_size: int = _LETTER_BATCH_SIZE,
) -> np.ndarray:
    """Return a matrix whose row i is the sum of the trigram vectors of the texts in group i."""
    n_groups = int(group_ids.max()) + 1
    alphabet, letter_ids, text_ids = _encode_letters(texts)
    letter_vectors = np.stack([letter_bits(letter, dimensions) for letter in alphabet])
    key_dtype = np.int32 if len(alphabet) ** 3 * n_groups < 1 << 31 else np.int64
    sums = np.zeros((n_groups, dimensions))
    for start in range(0, len(letter_ids) - 2, letter_batch_size):
        chunk = slice(start, start + letter_batch_size + 2)
        trigrams, rows = _extract_trigrams(
            letter_ids[chunk].astype(key_dtype), text_ids[chunk], len(alphabet)
        )
        sums += _bind_and_add(
            letter_vectors,
            trigrams * n_groups + group_ids.astype(key_dtype).take(rows),
            n_groups,
        )
    return sums


def _encode_letters(texts: pa.StringArray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Return the alphabet, each letter's index in it, and the index of each letter's source text.

    Texts are lowercased and padded with spaces. Each run of characters that are neither letters nor marks
    collapses to a single space (index 0).
    """
    lowered = pc.utf8_lower(texts)
    code_points = np.frombuffer(
        " ".join(["", *lowered.to_pylist(), ""]).encode("utf-32-le"), np.int32
    )
    unique_chars = map(chr, pc.unique(pa.array(code_points)).to_pylist())
    alphabet = [
        " ",
        *(char for char in unique_chars if unicodedata.category(char)[0] in "LM"),
    ]
    code_point_to_id = np.zeros(
        code_points.max() + 1, np.min_scalar_type(len(alphabet))
    )
    code_point_to_id[[ord(letter) for letter in alphabet]] = range(len(alphabet))
    letter_ids = code_point_to_id[code_points]

    sizes = pc.utf8_length(lowered).to_numpy() + 1
    sizes[0] += 1
    text_ids = np.repeat(
        np.arange(len(texts), dtype=np.min_scalar_type(len(texts))), sizes
    )
    keep_mask = np.concatenate([[True], (letter_ids[1:] | letter_ids[:-1]) != 0])
    return alphabet, letter_ids[keep_mask], text_ids[keep_mask]


def _extract_trigrams(
    letter_ids: np.ndarray, text_ids: np.ndarray, base: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the trigrams that lie within a single text, as three-digit integers in `base`, and their text indices."""
    within_text = (letter_ids[1:-1] != 0) | (text_ids[:-2] == text_ids[2:])
    trigrams = (letter_ids[:-2] * base + letter_ids[1:-1]) * base + letter_ids[2:]
    return trigrams[within_text], text_ids[1:-1][within_text]


def _bind_and_add(vectors: np.ndarray, keys: np.ndarray, n_groups: int) -> np.ndarray:
    """Bind letter `vectors` into trigrams and sum per group. Each key is one occurrence: trigram * n_groups + group."""
    keys, counts = np.unique(keys, return_counts=True)
    trigrams, columns = np.unique(keys // n_groups, return_inverse=True)
    rows = keys % n_groups

    rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
    negative_counts = np.zeros((n_groups, 8 * vectors.shape[1]), np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        first, second, third = np.unravel_index(
            trigrams[start : start + _TRIGRAM_BATCH_SIZE], (len(vectors),) * 3
        )
        trigram_bits = np.unpackbits(
            rotated[0][first] ^ rotated[1][second] ^ rotated[2][third], axis=1
        )
        block = slice(*np.searchsorted(columns, [start, start + len(trigram_bits)]))
        weights = np.zeros((n_groups, len(trigram_bits)), np.float32)
        weights[rows[block], columns[block] - start] = counts[block]
        negative_counts += weights @ trigram_bits.astype(np.float32)
    return np.bincount(rows, counts, n_groups)[:, None] - 2 * negative_counts


def _sum_vectors_by_language(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums: dict[str, np.ndarray] = {}
        for rows, texts in iter_text_slices(batch["text"], _TEXT_BATCH_SIZE):
            labels = batch["lang"][rows].dictionary_encode()
            vectors = sum_trigram_vectors(
                texts, labels.indices.to_numpy(), dimensions
            ).astype(np.int64)
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                sums[language] = sums.get(language, 0) + vector
        if sums:
            yield pa.record_batch({"lang": list(sums), "vector": list(sums.values())})


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
