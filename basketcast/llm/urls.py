"""URL filtering with a small set of host and path rules and an arbitrarily large block list."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketcast.llm.bloom import BlockedBloomFilter
from basketcast.sources.scratch import materialize

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters that only identify the traffic source.
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid|ref)(=|\z)"


class Rule(NamedTuple):
    """Assigns `verdict` ("allow" or "block") to URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` to the next `/`, `?` or `#`, and lowercase its ASCII letters.

    Returns an empty string if the URL has no `://`.
    """
    return F.translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to the next `?` or `#`."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, `www.`, the host's trailing dot, ports 80 and 443, a trailing
    slash, tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(url_host(url), r"(?s)^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = F.regexp_replace(url_path(url), r"/\z", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = F.nullif(F.array_join(F.sort_array(parameters), "&"), F.lit(""))
    return F.when(
        _extract_url_part(url, 1) != "", F.concat_ws("?", F.concat(host, path), query)
    )


def apply_url_rules(
    pages: DataFrame,
    blocked_urls: DataFrame,
    rules: Sequence[Rule] = (),
    bits_per_url: int = 16,
) -> DataFrame:
    """Allow or block each page and return (page_id, host, path, rule, verdict, canonical_url, listed).

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a page is
    blocked when its canonical URL equals that of a `url` in `blocked_urls`. A blocked Bloom filter lets
    nearly all unlisted pages skip the shuffle. Candidate matches go through an exact hash join, which
    removes false positives and lets Spark split partitions skewed by a hot URL.

    A null or host-less URL has an empty host and is allowed; in the block list, it is ignored. Each page row
    yields one output row, regardless of its id or of duplicate pages or list entries. An empty block
    list blocks nothing. Other columns are ignored.
    """
    url = F.col("url")
    url_hash = F.xxhash64("canonical_url")
    canonical = canonical_url(url).alias("canonical_url")
    block_list = materialize(
        blocked_urls.select(canonical).distinct().withColumn("listed", F.lit(True))
    ).dropna()
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path"), canonical
    )
    probed = materialize(
        BlockedBloomFilter.build(block_list, url_hash, bits_per_url).probe(
            parsed, url_hash
        )
    )
    checked = probed.filter("possible").join(
        block_list.hint("shuffle_hash"), "canonical_url", "left"
    )
    is_listed = F.col("listed").isNotNull()
    return (
        checked.unionByName(probed.filter("NOT possible"), allowMissingColumns=True)
        .withColumn("rule", _longest_matching_rule(rules))
        .select(
            "page_id",
            "host",
            "path",
            F.col("rule.name").alias("rule"),
            F.coalesce(
                "rule.verdict", F.when(is_listed, "block").otherwise("allow")
            ).alias("verdict"),
            "canonical_url",
            is_listed.alias("listed"),
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATH_QUERY, group)


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = F.col("host"), F.col("path")
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule.name), rule.verdict == "block"), reverse=True
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"the verdict of {rule.name} should be allow or block, not {rule.verdict}"
            )
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_exprs.append(
            F.when(
                is_match,
                F.struct(
                    F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
                ),
            )
        )
    return F.coalesce(
        *rule_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )
