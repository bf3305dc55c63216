"""Apply allow and block rules to URLs, and propagate blocks to every alias of a blocked URL.

URLs connected by redirects or canonical links, directly or transitively, are aliases. Without
propagation, a blocked page could reappear under the URL of a mirror or a link shortener.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isoclime.llm.text import ascii_lower, let, or_empty, unpack_documents
from isoclime.operators.components import connected_components
from isoclime.operators.grouping import (
    group_with_hash,
    skew_aware_join,
    with_group_aggregates,
)
from isoclime.session import materialise

ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path, query.
_URL = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_CANONICAL_LINK = r"""(?i)<link(?=[^<>]*\srel\s*=\s*["']?canonical\b)[^<>]*?\shref\s*=\s*["']?([^"'\s<>]+)"""
_META_REFRESH = r"""(?i)<meta(?=[^<>]*\shttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first `://` up to `/`, `?` or `#`, or an empty string."""
    return ascii_lower(F.regexp_extract(or_empty(url), _URL, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or an empty string."""
    return F.regexp_extract(or_empty(url), _URL, 2)


def extract_declared_links(pages: DataFrame) -> DataFrame:
    """Return (source, target) rows for the canonical link and meta refresh redirect in each page's `html`.

    Targets are resolved against the page's `url`. Tags inside comments and scripts are ignored.
    """

    def extract_targets(html: Column) -> Column:
        return F.array_remove(
            F.array(
                *(
                    F.regexp_extract(html, pattern, 1)
                    for pattern in (_CANONICAL_LINK, _META_REFRESH)
                )
            ),
            "",
        )

    targets = let(
        F.regexp_replace(or_empty("html"), _COMMENT_OR_SCRIPT, ""), extract_targets
    )
    raw_links = pages.select(
        F.col("url").alias("source"), F.explode(targets).alias("target")
    )
    target = F.replace("target", F.lit("&amp;"), F.lit("&"))
    return raw_links.select(
        "source", _resolve_url(F.col("source"), target).alias("target")
    )


def filter_urls(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `alias_class` and `blocked_by` columns based on each row's `url`.

    `rules` has columns (action, host, path), where action is allow or block. A rule matches a URL on
    its host or any subdomain if the rule's path is a prefix of the URL's. The longest match takes
    precedence, with ties resolved in favour of allow. `links` contains (source, target) URLs, which
    need not appear in `pages`.

    A URL that matches a rule gets that rule's verdict, so an explicit allow overrides any blocked
    alias. An unmatched URL is blocked if a rule blocks one of its aliases, and allowed otherwise.
    `blocked_by` is the first such alias in sort order. Alias matching ignores scheme and fragment.

    Returns one row per input row, including duplicates. A URL that is null or lacks `://` has an
    empty host and path and matches no rule. Links with a null endpoint and rules without a host are
    ignored, a null rule path matches every path, and an unknown action raises an error.
    """
    links = materialise(links.select("source", "target"))
    all_urls = pages.select("url").union(
        links.select(F.explode(F.array("source", "target")))
    )
    urls = materialise(all_urls.dropna().distinct())
    components = connected_components(
        links.select(_alias_key(F.col("source")), _alias_key(F.col("target")))
    )

    with_rules = urls.join(_match_best_rules(urls, rules), "url", "left").withColumn(
        "node", _alias_key(F.col("url"))
    )
    with_aliases = skew_aware_join(with_rules, components, ["node"], "left")
    with_aliases = materialise(
        with_aliases.select(
            "url",
            "rule",
            "action",
            F.coalesce("component", "node").alias("alias_class"),
        )
    )
    blocked_url = F.when(F.col("action") == BLOCK, F.col("url"))
    url_status = with_group_aggregates(
        with_aliases, ["alias_class"], "url", blocked_alias=(F.min, blocked_url)
    )

    joined = skew_aware_join(
        pages.select("url", F.struct("*").alias("row")),
        materialise(url_status),
        ["url"],
        "left",
    )
    blocked_by = F.when(F.col("action").isNull(), F.col("blocked_alias"))
    return unpack_documents(
        joined,
        host=extract_host(F.col("url")),
        path=extract_path(F.col("url")),
        rule=F.col("rule"),
        verdict=F.coalesce(
            "action", F.when(blocked_by.isNull(), ALLOW).otherwise(BLOCK)
        ),
        alias_class=F.col("alias_class"),
        blocked_by=blocked_by,
    )


def _match_best_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return (url, rule, action) with the best matching rule for each URL, omitting unmatched URLs.

    Each URL is expanded into (domain, prefix) join keys: its host and parent domains, with its path
    truncated to each prefix length in that domain's rules. This avoids a cross join between a host's
    rules and its URLs, of which there may be millions.
    """
    action = F.when(F.col("action").isin(ALLOW, BLOCK), F.col("action"))
    rules = rules.filter(F.col("host") != "").select(
        ascii_lower(F.col("host")).alias("domain"),
        or_empty("path").alias("prefix"),
        action.otherwise(
            F.raise_error(f"a rule's action must be {ALLOW} or {BLOCK}")
        ).alias("action"),
    )
    prefix_lengths = rules.groupBy("domain").agg(
        F.collect_set(F.length("prefix")).alias("lengths")
    )

    # Domain names are limited to 255 characters.
    domains = F.regexp_extract_all(
        extract_host(F.col("url")), F.lit(r"(?s)(?<![^.])(?=(.{1,255})\z)"), 1
    )
    url_domains = urls.select(
        "url",
        extract_path(F.col("url")).alias("path"),
        F.explode(domains).alias("domain"),
    )
    prefixes = F.array_distinct(
        F.transform("lengths", lambda length: F.left("path", length))
    )
    url_prefixes = skew_aware_join(url_domains, prefix_lengths, ["domain"]).select(
        "url", "domain", F.explode(prefixes).alias("prefix")
    )

    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    matches = skew_aware_join(url_prefixes, rules.distinct(), ["domain", "prefix"])
    return (
        group_with_hash(matches, ["url"])
        .agg(F.max(priority).alias("best"))
        .select("url", "best.rule", "best.action")
    )


def _alias_key(url: Column) -> Column:
    """Normalise a URL to its node id in the alias graph: host, path and query."""
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    return F.when(
        url.contains("://"),
        F.concat(extract_host(url), path, F.regexp_extract(url, _URL, 3)),
    )


def _resolve_url(base: Column, target: Column) -> Column:
    """Resolve `target` against `base` to an absolute URL, following RFC 3986."""
    absolute_url = (
        F.when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(
            target.startswith("//"), F.concat(F.substring_index(base, "//", 1), target)
        )
        .when(target.startswith("/"), F.concat(_extract_origin(base), target))
        .when(
            target.startswith("?"),
            F.concat(_extract_origin(base), extract_path(base), target),
        )
        .when(target.startswith("#"), base)
        .otherwise(
            F.concat(
                _extract_origin(base),
                F.regexp_replace(extract_path(base), r"/[^/]*\z", ""),
                F.lit("/"),
                target,
            )
        )
    )
    return let(absolute_url, _remove_dot_segments)


def _extract_origin(url: Column) -> Column:
    return F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/[^/]*\z", "")
        return (
            F.when(segment == "/..", parent)
            .when(segment == "/.", path)
            .otherwise(F.concat(path, segment))
        )

    segments = F.regexp_extract_all(
        F.regexp_replace(extract_path(url), r"/\.\.?\z", "$0/"), F.lit("/[^/]*"), 0
    )
    normalised = F.concat(
        _extract_origin(url),
        F.aggregate(segments, F.lit(""), apply_segment),
        F.regexp_extract(url, _URL, 3),
    )
    return F.when(url.contains("://"), normalised)
