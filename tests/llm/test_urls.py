"""Tests for URL filtering and the underlying Bloom filter. All hosts are fictional."""

from pyspark.sql import functions as F

from basketcast.llm.bloom import BlockedBloomFilter
from basketcast.llm.queries import URL_RULES
from basketcast.llm.urls import Rule, canonical_url, apply_url_rules
from tests.comparing import final_plan
from tests.llm.corpus import make_dataframe, sorted_rows


def make_pages_dataframe(spark, urls):
    return make_dataframe(spark, list(enumerate(urls)), "pages")


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    cases = {
        "http://A.Example.NET/en/1?x#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "x://É.example.com/de/a\nb#c": (
            "É.example.com",
            "/de/a\nb",
            "example.com/de/",
            "block",
        ),
        "https://example.org/fr/listed": (
            "example.org",
            "/fr/listed",
            "org/fr/",
            "allow",
        ),
        "https://www.example.org/listed/?utm_source=a": (
            "www.example.org",
            "/listed/",
            None,
            "block",
        ),
        "https://example.org/listed?page=2": ("example.org", "/listed", None, "allow"),
        "/go?to=http://org/fr/://net/": ("org", "/fr/://net/", "org/fr/", "allow"),
        f"http://example.org/{'p' * 50_000}": (
            "example.org",
            f"/{'p' * 50_000}",
            None,
            "allow",
        ),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    blocklist_df = make_pages_dataframe(
        spark,
        [
            *["http://example.org/listed"] * 2,
            "https://example.org/fr/listed",
            None,
            "",
            "no host",
        ],
    )
    rows = [*enumerate(cases), (None, ""), (None, "")]
    result_df = apply_url_rules(
        make_dataframe(spark, rows, "pages"), blocklist_df, URL_RULES
    ).drop("canonical_url", "listed")
    assert sorted_rows(result_df) == sorted_rows(
        (page_id, *cases[url]) for page_id, url in rows
    )


def test_equivalent_urls_have_same_canonical_url(spark):
    urls = [
        "http://example.org/a?b=1&c=2",
        "HTTPS://me@WWW.Example.org.:443/a/?c=2&&utm_id=7&b=1&ref#top",
    ]
    assert (
        sorted_rows(
            make_pages_dataframe(spark, urls).select(canonical_url(F.col("url")))
        )
        == [("example.org/a?b=1&c=2",)] * 2
    )


def test_tied_rules_resolve_to_block_and_empty_blocklist_blocks_nothing(spark):
    rules = [Rule("allow", "org", "/"), Rule("block", "org", "/")]
    result_df = apply_url_rules(
        make_pages_dataframe(spark, ["http://example.org/", "http://example.com/"]),
        make_pages_dataframe(spark, []),
        rules,
    )
    assert sorted_rows(result_df.select("page_id", "verdict")) == [
        (0, "block"),
        (1, "allow"),
    ]


def test_exact_join_removes_false_positives_from_saturated_bloom_filter(spark):
    urls = [f"http://example.org/{page_id}" for page_id in range(3000)]
    result_df = apply_url_rules(
        make_pages_dataframe(spark, urls),
        make_pages_dataframe(spark, urls[::3]),
        bits_per_url=1,
    )
    assert sorted(
        row.page_id for row in result_df.collect() if row.verdict == "block"
    ) == list(range(0, 3000, 3))
    assert "ShuffledHashJoin" in final_plan(result_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_hash = F.xxhash64("id")
    probed_df = BlockedBloomFilter.build(spark.range(5000), key_hash).probe(
        spark.range(105_000), key_hash
    )
    assert probed_df.filter("possible AND id < 5000").count() == 5000
    assert probed_df.filter("possible AND id >= 5000").count() < 200
    assert (
        BlockedBloomFilter.build(
            spark.range(5000), key_hash, max_address_bits=3
        ).blocks.count()
        == 8
    )
