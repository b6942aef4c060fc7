"""URL filtering with allow/block rules, falling back to host reputation when no rule matches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import shuffle_partitions, stored
from stationcast.llm.link_graph import (
    PageRankConfig,
    build_domain_edges,
    host_reputation,
    extract_host_links,
    lower_ascii,
    url_host,
    url_path,
)
from stationcast.operators.lookup import Lookup

RULES_SCHEMA = "verdict string, host string, path string"
MIN_DISTRUST = 0.1


def _domain_suffixes(host: Column, max_labels: int) -> Column:
    """Return the host's domain suffixes, including the host itself, that have at most ``max_labels`` labels."""
    label_counts = F.sequence(
        F.lit(1), F.least(F.size(F.split(host, r"\.")), F.lit(max_labels))
    )
    return F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )


def _rules_by_host(hosts: DataFrame, rules: DataFrame) -> DataFrame:
    """Collect the rules for each host and its parent domains, highest precedence first."""
    rules = rules.filter(F.col("verdict").isin("allow", "block")).select(
        "verdict",
        lower_ascii(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    max_labels = (
        rules.agg(F.max(F.array_size(F.split("domain", r"\.")))).first()[0] or 1
    )
    name = F.concat("domain", "path")
    precedence = [
        F.length(name).alias("length"),
        F.length("domain").alias("host_length"),
        "verdict",
    ]
    rule = F.struct(*precedence, name.alias("name"), "path")
    matches = hosts.withColumn(
        "domain", F.explode(_domain_suffixes(F.col("host"), max_labels))
    ).join(rules, "domain")
    return matches.groupBy("host").agg(
        F.sort_array(F.collect_set(rule), asc=False).alias("rules")
    )


def _join_host_attributes(urls: DataFrame, host_attributes: DataFrame) -> DataFrame:
    salt = F.pmod(
        F.xxhash64("page_id", "path"), F.lit(shuffle_partitions(urls.sparkSession))
    )
    return Lookup(host_attributes, ["host"]).attach(urls, salt)


def apply_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each page's page_id, host and path, with the matching ``rule`` and ``verdict`` (null if unmatched).

    A rule (``RULES_SCHEMA``) matches by path prefix on its host and all subdomains. The longest rule takes precedence;
    ties go to the longer host, then to block over allow. A rule without a path matches every path. Rules without a
    host, or with a verdict other than allow or block, are ignored.
    """
    urls = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
    )
    joined = _join_host_attributes(
        urls, _rules_by_host(urls.select("host").distinct(), rules)
    )
    match = F.get(
        F.filter("rules", lambda rule: F.col("path").startswith(rule["path"])), 0
    )
    return joined.select(
        "page_id",
        "host",
        "path",
        match["name"].alias("rule"),
        match["verdict"].alias("verdict"),
    )


def judge_urls(
    pages: DataFrame,
    rules: DataFrame,
    edges: DataFrame | None = None,
    min_distrust: float = MIN_DISTRUST,
    pagerank_config: PageRankConfig = PageRankConfig(),
) -> DataFrame:
    """Extend ``apply_rules`` with a verdict for every page and its host's ``trust`` and ``distrust`` scores.

    A host's seed trust and distrust are the fractions of its pages that the rules allow and block, respectively.
    A page with no matching rule is blocked if its host's distrust is at least ``min_distrust`` and exceeds its trust.
    ``edges`` (src, dst) defaults to the hyperlinks in ``html`` plus the edges between hosts and their domains.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and is allowed. Null
    HTML has no links. Every row gets a verdict, even with a null or duplicate id; extra columns are ignored. HTML is
    never truncated. Empty ``pages`` produces no rows, and empty ``rules`` allows every page.
    """
    rule_results = stored(apply_rules(pages, rules))
    seed_aggs = [
        F.avg(F.col("verdict").eqNullSafe(verdict).cast("int")).alias(name)
        for verdict, name in (("allow", "trust"), ("block", "distrust"))
    ]
    seeds = stored(rule_results.filter("host != ''").groupBy("host").agg(*seed_aggs))
    edges = (
        extract_host_links(pages).union(build_domain_edges(seeds))
        if edges is None
        else edges
    )
    scored = _join_host_attributes(
        rule_results, host_reputation(edges, seeds, pagerank_config)
    )
    # Round so that floating-point summation order cannot decide a tie.
    scored = scored.withColumns(
        {
            name: F.round(F.coalesce(name, F.lit(0.0)), 9)
            for name in ("trust", "distrust")
        }
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdict = F.coalesce(
        "verdict", F.when(is_distrusted, "block").otherwise("allow")
    ).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "trust", "distrust"
    )
