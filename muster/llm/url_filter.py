"""URL filtering by host rules and a blocklist of any size, using only Spark SQL functions.

URLs are prefiltered with a blocked Bloom filter built from the blocklist, so only candidate matches
go through the exact hash join.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

from muster.functions.sqltext import quoted_col
from muster.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter
from muster.llm.frames import salted_join, unique_column_name
from muster.workspace import materialise

# Query parameters used only to track the traffic source.
TRACKING_PARAMETERS = ("utm_[a-z]+", "fbclid", "gclid", "msclkid", "ref")


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A verdict is allow or block, not {self.verdict}.")

    @property
    def name(self) -> str:
        """The concatenated host and path, such as `example.org/news/`."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return whether the rule matches a URL with this host and path."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


def url_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`), ASCII-lowercased; empty if absent."""
    host = regexp_extract(url, "://([^/?#]*)", 1)
    return coalesce(
        translate(host, string.ascii_uppercase, string.ascii_lowercase), lit("")
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to `?` or `#`); empty if `url` is null or lacks `://`."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no host.

    Strips the scheme, user info, default port, leading `www.`, fragment, tracking parameters, index
    file name and duplicate or trailing slashes, and sorts the remaining query parameters.
    """
    host = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = regexp_replace(url_path(url), "//+", "/")
    path = regexp_replace(path, r"/(index\.(html?|php))?\z", "")
    parameters = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    ignore_pattern = rf"^(({'|'.join(TRACKING_PARAMETERS)})=|\z)"
    query = array_join(
        sort_array(F.filter(parameters, lambda p: ~p.rlike(ignore_pattern))), "&"
    )
    canonical = concat_ws("?", concat(host, path), nullif(query, lit("")))
    return when(url.rlike("(?s)^(?>.*?://)[^/?#]"), canonical)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocklist: DataFrame,
    id_col: str = "page_id",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Classify each row's `url` as allow or block using `rules`, falling back to `blocklist`.

    `blocklist` also has a `url` column, and both are compared in `canonical_url` form. If several
    rules match, the longest name takes precedence, and block overrides an allow of the same name.

    Adds `host`, `path`, `rule` (the matched rule's name, or null), `verdict` and `listed`,
    overwriting existing columns with those names. All input rows are preserved, including
    duplicates. URLs that are null or have no host are never listed, and such blocklist entries are
    ignored. `id_col` is only used to salt the join against skew from very common URLs.
    """
    key_col, hit_col, matched_col = (
        unique_column_name(pages, name) for name in ("_canonical", "_hit", "_found")
    )
    url = col("url")
    blocked_urls = materialise(
        blocklist.select(canonical_url(url).alias(key_col)).dropna().distinct()
    )
    bloom = BlockedBloomFilter.build(blocked_urls, max_bytes=max_filter_bytes)
    probed = bloom.probe(
        pages.withColumn(key_col, canonical_url(url)), key_col, hit_col
    )
    entries = blocked_urls.withColumn(matched_col, lit(True))
    joined = salted_join(
        probed.where(hit_col), entries, [key_col], [quoted_col(id_col)], "left"
    )
    combined = probed.where(~col(hit_col)).unionByName(joined, allowMissingColumns=True)

    rule = lit(None).cast("string")
    verdict = when(col(matched_col), "block").otherwise("allow")
    if sorted_rules := sorted(
        rules, key=lambda r: (-len(r.name), r.verdict != "block", r.name)
    ):
        cases = [(r.fits(col("host"), col("path")), r) for r in sorted_rules]
        rule = coalesce(*[when(condition, r.name) for condition, r in cases])
        verdict = coalesce(
            *[when(condition, r.verdict) for condition, r in cases], verdict
        )
    return (
        combined.withColumns({"host": url_host(url), "path": url_path(url)})
        .withColumns(
            {"rule": rule, "verdict": verdict, "listed": col(matched_col).isNotNull()}
        )
        .drop(key_col, hit_col, matched_col)
    )
