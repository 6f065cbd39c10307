"""Test spaced-seed matching against a brute-force check of every alignment, using deliberately corrupted passages."""

from itertools import combinations

import numpy as np
import pytest
import regex
from numpy.lib.stride_tricks import sliding_window_view

from basketcast.llm import queries
from basketcast.llm.decontamination import (
    SeedScheme,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    read_rows,
    sorted_rows,
)

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def windows(text: str) -> np.ndarray:
    word_hashes = np.array(
        [hash(word) for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())]
    )
    return (
        sliding_window_view(word_hashes, 13)
        if len(word_hashes) >= 13
        else np.empty((0, 13))
    )


def replace_words(positions) -> str:
    return " ".join(
        "other" if i in positions else word for i, word in enumerate(BENCHMARK_WORDS)
    )


def test_query_matches_brute_force(spark, small_dir):
    windows_by_item = {
        item_id: windows(text) for item_id, text in read_rows(small_dir, "benchmark")
    }
    expected = []
    for doc_id, text, *_ in read_rows(small_dir):
        doc_windows = windows(text)[:, None]
        match_starts = {
            item_id: np.nonzero((doc_windows != item_windows).sum(axis=2) <= 2)[0]
            for item_id, item_windows in windows_by_item.items()
        }
        matched_positions = {
            start + offset
            for starts in match_starts.values()
            for start in starts
            for offset in range(13)
        }
        expected.append(
            (
                doc_id,
                bool(matched_positions),
                len(matched_positions),
                sorted(
                    item_id for item_id in match_starts if len(match_starts[item_id])
                ),
            )
        )
    assert any(row[1] for row in expected)
    assert sorted_rows(
        queries.benchmark_contamination(spark, small_dir)
    ) == sorted_rows(expected)


def test_flags_up_to_two_substitutions_but_not_three(spark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, n % 3 * 9)} {replace_words(positions)} {generate_text(n, n % 2)}",
        )
        for n, positions in enumerate(substitutions)
    ]
    flagged = flag_contamination(
        make_dataframe(spark, rows),
        make_dataframe(spark, [(7, " ".join(BENCHMARK_WORDS))], "benchmark"),
    )
    expected = [
        (n, True, 13, [7]) if len(positions) < 3 else (n, False, 0, [])
        for n, positions in enumerate(substitutions)
    ]
    assert sorted_rows(flagged) == sorted_rows(expected)


def test_handles_short_items_edge_cases_and_formatting(spark):
    short_text = "a b c d e f g h i"
    items = [
        (2, " ".join(BENCHMARK_WORDS)),
        (1, " ".join(BENCHMARK_WORDS)),
        (None, short_text),
        (3, "too short to count"),
        (4, None),
        (5, ""),
    ]
    contaminated = [
        (10, ",\n".join(BENCHMARK_WORDS).upper()),
        (None, f"x {short_text} y"),
        (None, f"x {short_text} y"),
    ]
    clean = [
        (10, " ".join(BENCHMARK_WORDS[1:])),
        (11, short_text.replace("i", "x")),
        (12, "too short to count"),
        *make_edge_case_documents(),
    ]
    documents = make_dataframe(spark, contaminated + clean)
    benchmark = make_dataframe(spark, items, "benchmark")
    expected = [
        (10, True, 13, [1]),
        *[(None, True, 9, [])] * 2,
        *((row[0], False, 0, []) for row in clean),
    ]
    assert sorted_rows(flag_contamination(documents, benchmark)) == sorted_rows(
        expected
    )
    assert sorted_rows(drop_contaminated(documents, benchmark)) == sorted_rows(
        make_dataframe(spark, clean)
    )
    assert drop_contaminated(documents, benchmark.limit(0)).count() == len(
        contaminated + clean
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SeedScheme(masks=("######",))
