"""Tests for LM scoring: attention model invariants and gradients, unigram baseline scores, and held-out quality."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketcast.llm import queries
from basketcast.llm.attention import AttentionModel, ModelShape
from basketcast.llm.documents import held_out
from basketcast.llm.lm_scoring import score_documents
from basketcast.llm.subwords import BYTE_BPE_FILE
from basketcast.llm.vocabularies import resolve_tokenizer_path
from tests.comparing import index_by_key
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    read_rows,
    sorted_rows,
)


@pytest.fixture
def model():
    shape = ModelShape(width=3, context=5, stride=3, classes=4, windows_per_step=50)
    untrained = AttentionModel.untrained(np.array([9, 0, 4, 4, 1, 2, 3]), shape)
    return replace(
        untrained, weights=np.random.default_rng(0).normal(size=untrained.weights.shape)
    )


def token_scores(model, ids) -> np.ndarray:
    [windows] = model.windows(np.array(ids), np.array([0, len(ids)]))
    return model.log_probabilities(windows)[windows.real]


def reference_base_scores(rows) -> list[tuple]:
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, *_ in rows
    ]
    docs = [[*(row[1] or "").encode().lower().split(), "end"] for row in rows]
    counts = Counter(
        token
        for is_held_out, doc in zip(held_out_flags, docs)
        if not is_held_out
        for token in doc
    )
    total = counts.total()
    smoothed_total = total + 0.1 * (len(counts) + 1)
    log_probs = {
        token: math.log10((counts[token] + 0.1) / smoothed_total)
        for doc in docs
        for token in doc
    }
    return [
        (
            row[0],
            is_held_out,
            len(doc),
            sum(token in counts for token in doc),
            total,
            math.fsum(map(log_probs.get, doc)),
        )
        for row, is_held_out, doc in zip(rows, held_out_flags, docs)
    ]


def assert_base_scores(scored_df, rows):
    for actual, expected in zip(
        sorted_rows(scored_df), sorted_rows(reference_base_scores(rows)), strict=True
    ):
        assert actual[:6] == (*expected[:5], pytest.approx(expected[5], rel=1e-10))
        assert -math.inf < actual[6] < 0


def test_overlapping_windows_target_each_token_once(model):
    ids = np.arange(20) % 6
    offsets = np.array([0, 0, 2, 5, 20, 20])
    [windows] = model.windows(ids, offsets)
    for doc_index, tokens in enumerate(np.split(ids, offsets[1:-1])):
        doc_mask = windows.documents == doc_index
        assert windows.targets[doc_mask][windows.real[doc_mask]].tolist() == [
            *tokens,
            model.end_id,
        ]
        assert model.score(ids, offsets)[doc_index] == pytest.approx(
            token_scores(model, tokens).sum() / math.log(10)
        )


@pytest.mark.parametrize("prefix", [[], [2], [0, 1, 2], [5, 4, 3, 2, 1, 0, 0]])
def test_next_token_distribution_is_normalized_and_causal(model, prefix):
    log_probs = [
        token_scores(model, [*prefix, next_id, 3 * next_id % 6])[len(prefix)]
        for next_id in range(7)
    ]
    assert np.exp(log_probs).sum() == pytest.approx(1)
    assert token_scores(model, [*prefix, 1, 5, 5])[len(prefix)] == pytest.approx(
        log_probs[1]
    )


def test_large_weights_are_numerically_stable_in_float32(model):
    scaled_model = replace(model, weights=(model.weights * 100).astype(np.float32))
    log_probs = [
        token_scores(scaled_model, [5, 4, 3, next_id])[3] for next_id in range(7)
    ]
    assert np.isfinite(log_probs).all()
    assert np.exp(log_probs).sum() == pytest.approx(1)


def test_attention_uses_context_from_previous_window(model):
    assert token_scores(model, [0, 1, 2, 3])[3] != pytest.approx(
        token_scores(model, [4, 1, 2, 3])[3]
    )


def test_gradient_matches_finite_differences(model):
    [windows] = model.windows(
        np.array([0, 2, 3, 0, 5, 2, 2, 4, 0]), np.array([0, 7, 9])
    )
    rows, gradient = model.gradient(windows)
    numerical_gradient = np.zeros_like(model.weights)
    for index in np.ndindex(numerical_gradient.shape):
        for sign in (1, -1):
            perturbed = model.copy()
            perturbed.weights[index] += sign * 1e-6
            numerical_gradient[index] -= (
                sign * perturbed.log_probabilities(windows).sum() / 2e-6
            )
    assert gradient == pytest.approx(numerical_gradient[rows], abs=1e-6)
    assert not np.delete(numerical_gradient, rows, axis=0).any()


def test_base_scores_match_brute_force(spark, small_dir):
    assert_base_scores(
        queries.language_model_scores(spark, small_dir), read_rows(small_dir)
    )


def test_counts_are_exact_for_edge_cases_and_non_broadcast_words(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, f"One kari unseen{doc_id}") for doc_id in range(30)),
    ]
    scored_df = score_documents(
        make_dataframe(spark, rows),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        held_out(10),
        frequent_words=20,
    )
    assert_base_scores(scored_df, rows)


def test_phased_training_learns_word_order_without_held_out_leakage(spark):
    words = "one two three four five six seven eight nine ten".split()
    train_rows = [
        (doc_id, " ".join((words * 9)[doc_id % 10 :])) for doc_id in range(2500)
    ]
    ordered = " ".join(words * 3)
    shuffled = " ".join(random.Random(0).sample(words * 3, 30))

    def train_and_score(*held_out_texts: str) -> dict:
        documents_df = make_dataframe(spark, train_rows).union(
            make_dataframe(
                spark, [(-n, text) for n, text in enumerate(held_out_texts, 1)]
            )
        )
        return index_by_key(
            score_documents(
                documents_df, resolve_tokenizer_path(BYTE_BPE_FILE), F.col("doc_id") < 0
            ),
            "doc_id",
        )

    scores = train_and_score(ordered, shuffled)
    assert scores[-1].base_score == pytest.approx(scores[-2].base_score)
    assert scores[-2].score < scores[-1].base_score < 2 * scores[-1].score
    assert train_and_score(ordered, "other " * 5000)[-1].score == pytest.approx(
        scores[-1].score, rel=1e-4
    )


def test_empty_training_set_gives_uniform_distribution(spark):
    [row] = score_documents(
        make_dataframe(spark, [(1, "a the")]),
        resolve_tokenizer_path(BYTE_BPE_FILE),
        F.lit(True),
    ).collect()
    assert row == pytest.approx((1, True, 3, 0, 0, 0, -3 * math.log10(50258)))
