from random import Random

import numpy as np
import pytest

from stationcast.llm.link_graph import (
    PageRankConfig,
    build_domain_edges,
    host_reputation,
    extract_host_links,
)
from stationcast.llm.queries import URL_RULES, read_corpus_table, url_filter
from stationcast.llm.urls import RULES_SCHEMA, apply_rules, judge_urls
from tests.llm.corpora import documents, with_conflicting_columns

# All hosts and pages are synthetic test data.
PAGE_SCHEMA = "page_id long, url string, html string"


def test_longest_matching_rule_takes_precedence(spark, either_join):
    cases = {
        "http://a.com/x": ("a.com", "/x", "com/", "allow"),
        "https://EXAMPLE.com/en/1?q=/#f": (
            "example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "https://a.www.example.com/en/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "https://wwww.example.com/en/": (
            "wwww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "https://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "https://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://net/es/a://b.com/": ("net", "/es/a://b.com/", "net/es/", "block"),
        "https://a.net/es": ("a.net", "/es", None, None),
        "https://a.com?x=/": ("a.com", "", None, None),
        "https://É.com:80/": ("É.com:80", "/", None, None),
        "a.com/x": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages_df = with_conflicting_columns(
        documents(
            spark,
            [(page_id, url, None) for page_id, url in enumerate(cases)],
            PAGE_SCHEMA,
        )
    )
    actual = (
        apply_rules(pages_df, documents(spark, URL_RULES, RULES_SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_handles_tied_duplicate_and_invalid_rules(spark):
    rules = [
        ("allow", "A.test", None),
        ("block", "a.test", ""),
        ("block", "a.test", ""),
        (None, "a.test", "/x"),
    ]
    pages_df = documents(spark, [(1, "http://a.test/x", None)], PAGE_SCHEMA)
    actual = apply_rules(
        pages_df, documents(spark, [*rules, ("allow", None, "/")], RULES_SCHEMA)
    ).collect()
    assert actual == [(1, "a.test", "/x", "a.test", "block")]


def test_builds_edges_from_external_links_and_parent_domains(spark):
    html = (
        "x" * 500_000
        + """<A class=x HREF='HTTP://B.test/p'> <a href=//c.test> <a href="/own">
        <a href="https://a.test/"> <a data-href="http://no.test"> <img src="http://no.test"> <a href="//c.test?q">"""
    )
    pages_df = documents(
        spark,
        [(1, "http://a.test/", html), (2, None, html), (3, "http://d.test", None)],
        PAGE_SCHEMA,
    )
    assert sorted(extract_host_links(pages_df).collect()) == [
        ("a.test", "b.test"),
        ("a.test", "c.test"),
    ]
    hosts_df = documents(
        spark, [("www.a.test",), ("a.test",), ("10.0.0.1",)], "host string"
    )
    assert sorted(build_domain_edges(hosts_df).collect()) == [
        ("a.test", "www.a.test"),
        ("www.a.test", "a.test"),
    ]


def test_reputation_solves_pagerank_equations(spark):
    rng, num_hosts = Random(0), 25
    edges = {
        (rng.randrange(num_hosts), rng.choice([0, rng.randrange(num_hosts)]))
        for _ in range(70)
    }
    adjacency = np.zeros((num_hosts, num_hosts))
    adjacency[tuple(zip(*edges, strict=True))] = 1
    trust_seeds = np.eye(num_hosts)[1] + 0.5 * np.eye(num_hosts)[2]
    distrust_seeds = np.eye(num_hosts)[0]

    def solve_pagerank(matrix, seeds):
        transition_matrix = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        return np.linalg.solve(np.eye(num_hosts) - 0.85 * transition_matrix.T, seeds)

    seeds = zip(map(str, range(num_hosts)), trust_seeds, distrust_seeds, strict=True)
    rows = host_reputation(
        documents(
            spark,
            [(str(src), str(dst)) for src, dst in edges] * 2,
            "src string, dst string",
        ),
        documents(spark, seeds, "host string, trust double, distrust double"),
        PageRankConfig(edges_per_part=3),
    ).collect()
    actual = np.zeros((num_hosts, 2))
    actual[[int(row.host) for row in rows]] = [row[1:] for row in rows]
    assert actual == pytest.approx(
        np.column_stack(
            [
                solve_pagerank(adjacency, trust_seeds),
                solve_pagerank(adjacency.T, distrust_seeds),
            ]
        ),
        abs=1e-3,
    )


def test_unmatched_hosts_fall_back_to_link_reputation(spark):
    links = {
        "good": "friend",
        "friend": "bad",
        "feeder": "bad",
        "farm": "feeder",
        "bad": "victim",
        "victim": "victim",
    }
    rows = [
        (1, f"http://{src}.test/", f"<a href='http://{dst}.test/'>")
        for src, dst in links.items()
    ]
    rules_df = documents(
        spark, [("allow", "good.test", "/"), ("block", "bad.test", "/")], RULES_SCHEMA
    )
    pages_df = documents(spark, [*rows, rows[2], (None, None, None)], PAGE_SCHEMA)
    actual = judge_urls(pages_df, rules_df).collect()
    blocked_hosts = sorted(row.host for row in actual if row.verdict == "block")
    assert blocked_hosts == ["bad.test", "farm.test", "feeder.test", "feeder.test"]
    assert {row.host for row in actual if row.verdict == "allow"} == {
        "good.test",
        "friend.test",
        "victim.test",
        "",
    }


def test_cyclic_graph_converges_or_raises_at_max_steps(spark):
    edges_df = documents(spark, [("a", "b"), ("b", "a")], "src string, dst string")
    seeds_df = documents(
        spark, [("a", 1.0, 0.0)], "host string, trust double, distrust double"
    )
    assert host_reputation(edges_df, seeds_df).filter(
        "host = 'a'"
    ).first().trust == pytest.approx(1 / (1 - 0.85**2))
    with pytest.raises(ArithmeticError, match="not converged in 4 steps"):
        host_reputation(edges_df, seeds_df, PageRankConfig(max_steps=4))


def test_hosts_sharing_only_a_public_suffix_are_not_linked(spark):
    hosts = [
        "spam.co.uk",
        "library.co.uk",
        "a.com.au:80",
        "someone.github.io",
        "www.spam.co.uk",
    ]
    edges = build_domain_edges(documents(spark, zip(hosts), "host string")).collect()
    assert sorted(edges) == [
        ("spam.co.uk", "www.spam.co.uk"),
        ("www.spam.co.uk", "spam.co.uk"),
    ]


def test_url_filter_matches_brute_force_rules_and_linear_solve(spark, data_dir):
    rule_results = {}
    for page_id, url in (
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url").collect()
    ):
        host, slash, path = url.split("://")[1].split("?")[0].partition("/")
        matching_rules = [
            r
            for r in URL_RULES
            if f".{host.lower()}".endswith(f".{r[1]}")
            and (slash + path).startswith(r[2])
        ]
        rule_results[page_id] = (
            host.lower(),
            max(
                matching_rules, key=lambda rule: len(rule[1] + rule[2]), default=[None]
            )[0],
        )
    parent_domains = {
        host: host.split(".", 1)[1]
        for host, _ in rule_results.values()
        if host.count(".") > 1
    }
    hosts = sorted(
        {*(host for host, _ in rule_results.values()), *parent_domains.values()}
    )
    adjacency = np.array(
        [
            [parent_domains.get(a) == b or parent_domains.get(b) == a for a in hosts]
            for b in hosts
        ]
    )
    verdicts = [
        [verdict for page_host, verdict in rule_results.values() if page_host == host]
        for host in hosts
    ]
    seeds = [
        [
            host_verdicts.count(verdict) / max(len(host_verdicts), 1)
            for verdict in ("allow", "block")
        ]
        for host_verdicts in verdicts
    ]
    scores = np.linalg.solve(
        np.eye(len(hosts)) - 0.85 * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        seeds,
    )
    actual = url_filter(spark, data_dir).collect()
    assert len(actual) == len(rule_results)
    for row in actual:
        (host, verdict), (trust, distrust) = (
            rule_results[row.page_id],
            scores[hosts.index(row.host)],
        )
        assert (row.trust, row.distrust) == pytest.approx((trust, distrust), abs=1e-6)
        assert (row.host, row.verdict) == (
            host,
            verdict or ("block" if trust < distrust >= 0.1 else "allow"),
        )


def test_empty_tables(spark):
    empty_rules_df = documents(spark, [], RULES_SCHEMA)
    assert judge_urls(documents(spark, [], PAGE_SCHEMA), empty_rules_df).count() == 0
    assert (
        judge_urls(
            documents(spark, [(1, "http://a.test/", "")], PAGE_SCHEMA), empty_rules_df
        )
        .first()
        .verdict
        == "allow"
    )
