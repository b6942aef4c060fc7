"""Host link graph with trust and distrust propagation (Gyöngyi et al., 2004; Krishnan and Raj, 2006)."""

import string
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationcast.llm.frames import stored

# Second-level labels treated as public suffixes under country-code TLDs, in addition to all two-letter labels.
REGISTRY_LABELS = "biz com edu firm gen gob gouv gov govt info ltd mil name net nhs nom org plc sch web".split()
# Domains whose subdomains belong to unrelated users.
SHARED_HOSTING = (
    "blogspot.com",
    "github.io",
    "gitlab.io",
    "herokuapp.com",
    "netlify.app",
    "pages.dev",
    "tumblr.com",
    "vercel.app",
    "wordpress.com",
)

_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_CONVERGENCE_CHECK_INTERVAL = 4


@dataclass(frozen=True)
class PageRankConfig:
    """Settings for personalised PageRank.

    Iteration stops when the estimated error of every score is within ``tolerance`` (relative for scores above 1),
    and fails if it has not converged after ``max_steps``.
    Each host's edges are salted into buckets of about ``edges_per_part`` so that high-degree hosts do not skew the join.
    """

    damping: float = 0.85
    max_steps: int = 1000
    tolerance: float = 1e-3
    edges_per_part: int = 100_000

    def __post_init__(self):
        if not 0 <= self.damping < 1:
            raise ValueError("damping must be at least 0 and below 1")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first ``://`` and ``/``, ``?`` or ``#``; empty if ``://`` is missing."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct host-to-host edges (src, dst) from page links, excluding self-loops."""
    targets = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        url_host(F.col("url")).alias("src"), F.explode(targets).alias("dst")
    )
    return (
        links.withColumn("dst", lower_ascii(F.col("dst")))
        .filter("src != '' AND src != dst")
        .distinct()
    )


def build_domain_edges(
    hosts: DataFrame, public_suffixes: Collection[str] = SHARED_HOSTING
) -> DataFrame:
    """Build bidirectional edges (src, dst) between each host and its immediate parent domain.

    Parents shared by unrelated owners are skipped: top-level domains, country-code registries such as ``co.uk``,
    and ``public_suffixes``.
    """
    parent = F.regexp_extract("host", r"^[^.]+\.(.+\.[^.\d][^.]*)$", 1)
    domain = F.regexp_replace(parent, r":\d*$", "")
    is_public = domain.rlike(
        rf"^(?:[a-z]{{2}}|{'|'.join(REGISTRY_LABELS)})\.[a-z]{{2}}$"
    ) | domain.isin(*public_suffixes)
    private_parent = F.when(~is_public, parent)
    edges = hosts.select(
        F.col("host").alias("src"), private_parent.alias("dst")
    ).filter("dst != ''")
    return edges.union(edges.select("dst", "src"))


def personalised_pagerank(
    edges: DataFrame, seeds: DataFrame, config: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Compute personalised PageRank scores (walk, host, score) for several walks at once.

    Takes edges (walk, src, dst) and seeds (walk, host, score). A host's score is its seed score plus ``damping``
    times the sum of its predecessors' scores, each divided by that predecessor's out-degree. Scores are therefore
    on the scale of the seed scores regardless of graph size. Hosts unreachable from any seed are omitted.
    """
    num_buckets = F.ceil(F.col("count") / config.edges_per_part).alias("parts")
    edges = edges.withColumnRenamed("src", "host")
    out_degrees = stored(edges.groupBy("walk", "host").count().select("*", num_buckets))
    salt = F.pmod(F.xxhash64("dst"), F.col("parts")).alias("part")
    salted_edges = stored(
        edges.join(out_degrees, ["walk", "host"]).select("walk", "host", salt, "dst")
    )
    scores = seeds = stored(seeds.filter("score > 0").select("walk", "host", "score"))

    def propagate_scores(current_scores: DataFrame) -> DataFrame:
        contribution = (F.col("score") * config.damping / F.col("count")).alias("share")
        all_salts = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        contributions = current_scores.join(out_degrees, ["walk", "host"]).select(
            "walk", "host", contribution, all_salts
        )
        return contributions.join(salted_edges, ["walk", "host", "part"]).select(
            "walk", "dst", "share"
        )

    def sum_by_host(df: DataFrame) -> DataFrame:
        return df.groupBy("walk", "host").agg(
            *(F.sum(name).alias(name) for name in df.columns[2:])
        )

    # The residual in closed subgraphs decays slowest, at a known rate, so the limit can be extrapolated
    # (Haveliwala et al., 2003). Extrapolate only once; convergence checks rely on regular iterations only.
    extrapolation_factor = 1 / (1 - config.damping**_CONVERGENCE_CHECK_INTERVAL) - 1
    for step in range(0, config.max_steps, _CONVERGENCE_CHECK_INTERVAL):
        prev_scores = scores.selectExpr(
            "walk", "host", "0D AS score", "score AS earlier"
        )
        for _ in range(_CONVERGENCE_CHECK_INTERVAL - 1):
            scores = sum_by_host(seeds.union(propagate_scores(scores)))
        scores = stored(
            sum_by_host(
                prev_scores.union(
                    seeds.union(propagate_scores(scores)).withColumn(
                        "earlier", F.lit(0.0)
                    )
                )
            )
        )
        delta = F.col("score") - F.col("earlier")
        estimated_error = (
            max(extrapolation_factor, 1) * F.abs(delta) / F.greatest("score", F.lit(1))
        )
        if scores.filter(estimated_error > config.tolerance).isEmpty():
            return scores.drop("earlier")
        if step == _CONVERGENCE_CHECK_INTERVAL:
            scores = scores.withColumn(
                "score", F.col("score") + extrapolation_factor * delta
            )
    raise ArithmeticError(f"PageRank has not converged in {config.max_steps} steps")


def host_reputation(
    edges: DataFrame, seeds: DataFrame, config: PageRankConfig = PageRankConfig()
) -> DataFrame:
    """Compute (host, trust, distrust) from seeds with the same columns and edges (src, dst).

    Trust propagates along links (TrustRank), since reputable hosts rarely link to spam. Distrust propagates along
    reversed links (Anti-TrustRank), penalizing hosts that link to spam.
    """
    edges = stored(edges.select("src", "dst").distinct())
    walk_edges = edges.selectExpr("'trust' AS walk", "src", "dst").union(
        edges.selectExpr("'distrust'", "dst", "src")
    )
    scores = personalised_pagerank(
        walk_edges,
        seeds.unpivot("host", ["trust", "distrust"], "walk", "score"),
        config,
    )
    return (
        scores.groupBy("host")
        .pivot("walk", ["trust", "distrust"])
        .sum("score")
        .fillna(0.0)
    )
