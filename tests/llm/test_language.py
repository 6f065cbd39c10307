"""Test language ID: trigram vector sums against a reference implementation, held-out accuracy and filtering."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
import regex

from basketcast.llm import queries
from basketcast.llm.language import (
    LanguageProfiles,
    sum_trigram_vectors,
    filter_by_language_score,
    letter_bits,
)
from tests.comparing import index_by_key
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    sorted_rows,
    write_corpus,
)


def reference_bundle(text: str, dimensions: int) -> np.ndarray:
    def encode_letter(letter: str, shift: int) -> np.ndarray:
        return np.roll(
            1 - 2 * np.unpackbits(letter_bits(letter, dimensions)).astype(int),
            8 * shift,
        )

    letters = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    trigram_vectors = (
        encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for a, b, c in zip(letters, letters[1:], letters[2:])
    )
    return sum(trigram_vectors, np.zeros(dimensions))


def test_trigram_vector_sums_match_reference():
    texts = [
        "",
        "a",
        "?",
        "Ab, cd!",
        " é😀漢 ",
        "",
        "12",
        generate_text(1, 400, "bb"),
        "z z",
        "...",
    ]
    expected = np.array([reference_bundle(text, 64) for text in texts])
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(10), 64), expected
    )
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(10) % 2, 64),
        [expected[::2].sum(0), expected[1::2].sum(0)],
    )


@pytest.mark.parametrize("letters_at_once", [1, 2, 7])
def test_preserves_trigrams_across_chunk_boundaries(letters_at_once):
    texts = ["a", "", "Ab,  cd! e", "?", generate_text(2, 30), "z"]
    expected = [reference_bundle(text, 64) for text in texts]
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(6), 64, letters_at_once),
        expected,
    )


def test_large_alphabet_and_many_texts_do_not_overflow():
    texts = [
        "".join(map(chr, range(start, start + 9)))
        for start in range(0x4E00, 0x4E00 + 2700, 9)
    ]
    expected = [reference_bundle(text, 64) for text in texts]
    assert np.array_equal(
        sum_trigram_vectors(pa.array(texts), np.arange(300), 64), expected
    )


def test_counts_beyond_single_precision_stay_exact():
    n_repeats = (1 << 24) + 1
    boundary_vector = reference_bundle("aa", 64)
    inner_vector = reference_bundle("aaa", 64) - reference_bundle("aa", 64)
    assert np.array_equal(
        sum_trigram_vectors(pa.array(["a" * (n_repeats + 2)]), np.arange(1), 64),
        [boundary_vector + n_repeats * inner_vector],
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    predictions = index_by_key(
        queries.language_predictions(spark, medium_dir), "doc_id"
    )
    labels = {doc_id: lang for doc_id, _, lang, *_ in read_rows(medium_dir)}
    held_out_ids = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    assert predictions.keys() == labels.keys()
    assert {
        doc_id for doc_id, row in predictions.items() if row.held_out
    } == held_out_ids
    assert (
        np.mean(
            [predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out_ids]
        )
        > 0.98
    )


def test_handles_edge_cases_and_does_not_leak_held_out_labels(spark, tmp_path):
    rows = [
        (
            n,
            generate_text(n, 30, "cc"),
            "cc" if zlib.crc32(str(n).encode()) % 5 else "leak",
        )
        for n in range(30)
    ]
    rows += make_edge_case_documents()
    result = queries.language_predictions(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert sorted_rows(
        (row.doc_id, row.lang_pred != "und") for row in result
    ) == sorted_rows(
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text, *_ in rows
    )
    assert {row.lang_pred for row in result} == {"aa", "cc", "und"}
    assert all(0 <= row.score <= (row.lang_pred != "und") for row in result)


def test_filter_rejects_unknown_scripts_and_keeps_short_texts(spark):
    train_rows = [
        (n, generate_text(n, 500, lang), lang) for n, lang in enumerate(["aa", "bb"])
    ]
    profiles = LanguageProfiles.fit(make_dataframe(spark, train_rows))
    documents = make_dataframe(
        spark,
        list(
            enumerate(
                [generate_text(7, 20), "Ge.", generate_text(8, 50, "cc"), "123", None]
            )
        ),
    )
    assert sorted_rows(filter_by_language_score(documents, profiles)) == sorted_rows(
        documents.filter("doc_id < 2")
    )


def test_breaks_ties_alphabetically_and_predicts_und_without_labels(spark):
    documents = make_dataframe(
        spark, [(1, "same text", "y"), (2, "same text", "x"), (3, "42", "w")]
    )
    for train_df, expected in ((documents, "x"), (documents.limit(0), "und")):
        assert (
            documents.select(
                LanguageProfiles.fit(train_df).predict("text")["lang"]
            ).first()[0]
            == expected
        )
    with pytest.raises(ValueError, match="more than 2"):
        LanguageProfiles.fit(documents, max_languages=2)
