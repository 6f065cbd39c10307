"""Test line deduplication against DuckDB and hand-computed results."""

from functools import partial

from basketcast.llm import queries
from basketcast.llm.bloom import BlockedBloomFilter
from basketcast.llm.expected_sql import TEXTS_WITHOUT_BOILERPLATE_SQL
from basketcast.llm.lines import remove_boilerplate
from basketcast.operators.groups import GROUP_LIMIT_SETTING
from tests.comparing import assert_same_rows, run_sql, shuffled_bytes
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)

ROWS = [
    (1, "own\nmenu\n\nfooter\n menu\r", None, "a"),
    (2, "footer\n\nmenu", None, "a"),
    (2, "footer\n\nmenu", None, "a"),
    (2, "menu\nother", None, ""),
    (None, "menu\n\nfooter", None, None),
    (4, "menu", None, "c"),
    (5, "footer\n", None, "c"),
    (6, None, None, "d"),
]


def test_query_matches_sql(spark, medium_dir):
    expected = run_sql(medium_dir, TEXTS_WITHOUT_BOILERPLATE_SQL)
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.texts_without_boilerplate(spark, medium_dir), expected)


def test_removes_only_lines_meeting_distinct_site_threshold(spark, configure):
    configure({GROUP_LIMIT_SETTING: 2})
    documents = make_dataframe(spark, ROWS + make_edge_case_documents())
    cleaned = remove_boilerplate(documents, min_sites=3).collect()
    expected_texts = [
        "own\n\nfooter",
        "footer\n",
        "footer\n",
        "other",
        "\nfooter",
        "",
        "footer\n",
        None,
    ]
    expected = [
        *zip([row[0] for row in ROWS], expected_texts, [2, 1, 1, 1, 1, 1, 0, 0])
    ]
    expected += [(*row[:2], 0) for row in make_edge_case_documents()]
    assert sorted_rows(
        (row.row.doc_id, row.text, row.n_removed) for row in cleaned
    ) == sorted_rows(expected)
    assert sorted_rows(row.row for row in cleaned) == sorted_rows(documents)


def test_keep_first_preserves_first_occurrence(spark):
    cleaned = remove_boilerplate(
        make_dataframe(spark, ROWS), min_sites=3, keep_first=True
    )
    assert sorted_rows(
        cleaned.filter("text LIKE '%menu%'").select("row.doc_id", "text")
    ) == [(1, "own\nmenu\n\nfooter")]


def test_threshold_is_exact_with_low_precision_sketches(spark):
    site_counts = [20, *range(390, 411), 1500]
    rows = [
        (
            site,
            "\n".join(f"on {n}" for n in site_counts if site < n),
            None,
            f"site {site}",
        )
        for site in range(1500)
    ]
    cleaned = remove_boilerplate(
        make_dataframe(spark, rows), min_sites=400, sketch_bits=8
    )
    assert cleaned.filter("row.doc_id = 0").first().text == "\n".join(
        f"on {n}" for n in site_counts if n < 400
    )


def test_unchanged_texts_are_not_shuffled(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    texts = [generate_text(seed, 500) for seed in range(200)]
    rows = [
        (n, f"menu\n{text}" if n < 10 else text, None, f"site {n}")
        for n, text in enumerate(texts)
    ]
    cleaned = remove_boilerplate(make_dataframe(spark, rows)).select(
        "row.doc_id", "text"
    )
    assert 0 < shuffled_bytes(cleaned) < sum(map(len, texts)) / 10
    assert sorted_rows(cleaned) == sorted_rows(enumerate(texts))


def test_bloom_filter_false_positives_do_not_change_text(spark, monkeypatch):
    monkeypatch.setattr(
        BlockedBloomFilter,
        "build",
        partial(BlockedBloomFilter.build, max_address_bits=0),
    )
    rows = [
        (n, f"own {n}" + "\nmenu" * (n % 2), None, f"site {n}") for n in range(2000)
    ]
    cleaned = remove_boilerplate(make_dataframe(spark, [*rows, (None, None)]))
    expected = [
        *((n, f"own {n}", 1 + n % 2, n % 2) for n in range(2000)),
        (None, None, 0, 0),
    ]
    assert sorted_rows(
        cleaned.select("row.doc_id", "text", "n_lines", "n_removed")
    ) == sorted_rows(expected)
