"""Tests for URL filtering. All URLs and rules are synthetic."""

from __future__ import annotations

import random

import pytest

from starloom.llm import url_filter
from starloom.llm.jobs import URL_RULES
from starloom.llm.url_filter import (
    ENTRIES_PER_BLOCK,
    canonicalize_url,
    apply_url_rules,
    apply_bloom_filter,
)
from tests.llm.support import sorted_rows, get_executed_plan, with_conflicting_columns

RULES_SCHEMA = "host string, path string, verdict string"


def make_urls(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def test_example_urls_get_expected_rules_and_verdicts(spark):
    expected = [
        (
            "HTTP://WWW.Example.COM/en/a?x=/#y",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?/en/", "example.com", "", None, "allow"),
        ("x://É.net/fr/\n://b.com/", "É.net", "/fr/\n://b.com/", "net/fr/", "block"),
        ("https://a.net:80/fr/", "a.net:80", "/fr/", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (
            f"http://{'a.' * 50_000}net/es/",
            f"{'a.' * 50_000}net",
            "/es/",
            "net/es/",
            "block",
        ),
    ]
    pages_df = with_conflicting_columns(
        make_urls(spark, [case[0] for case in expected])
    )
    edge_case_rules = [
        *URL_RULES,
        *URL_RULES,
        (None, "/", "block"),
        ("", "", "block"),
        ("net", "/", None),
    ]
    result_df = apply_url_rules(
        pages_df, spark.createDataFrame(edge_case_rules, RULES_SCHEMA)
    )
    assert sorted_rows(
        result_df.select("url", "host", "path", "rule", "verdict").collect()
    ) == sorted_rows(expected)
    assert result_df.first().rest == "mine"
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


@pytest.mark.parametrize("limits", [{}, {"MAX_BLOCKS": 1, "MAX_BROADCAST_BYTES": 0}])
def test_matches_brute_force_even_with_saturated_bloom_filter_and_shuffle_join(
    spark, spread_out, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(url_filter, name, value)
    rng = random.Random(1)

    def generate_host_and_path(path_length: int) -> tuple[str, str]:
        return (
            ".".join(rng.choices("abcdef", k=rng.randint(2, 4))),
            ("/" + "".join(rng.choices("xy/", k=4)))[:path_length],
        )

    rules = [
        (*generate_host_and_path(rng.randint(0, 5)), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    url_parts = [generate_host_and_path(rng.randint(0, 5)) for _ in range(1000)]

    def match_rule(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        return (
            (best_rule[0] + best_rule[1], best_rule[2])
            if best_rule
            else (None, "allow")
        )

    pages_df = make_urls(spark, [f"http://{host}{path}" for host, path in url_parts])
    result_df = apply_url_rules(pages_df, spark.createDataFrame(rules, RULES_SCHEMA))
    assert sorted_rows(result_df.drop("url").collect()) == sorted_rows(
        (*parts, *match_rule(*parts)) for parts in url_parts
    )
    assert ("ShuffledHashJoin" in get_executed_plan(result_df)) == bool(limits)


def test_blocklist_matches_canonical_url_unless_overridden_by_rule(spark):
    expected = {
        "https://A.org/watch?utm_source=x&t=2&v=1#top": "block",
        "https://guest@a.org.:443/x/%2E%2e/%77atch?t=%32&v=1": "block",
        "http://a.org:8080/watch?v=1&t=2": "allow",
        "http://a.org/watch?v=2": "allow",
        "http://a.org/watch/more?t=2&v=1": "allow",
        "http://b.org/": "block",
        "http://c.com/page": "allow",
        None: "allow",
    }
    blocklist_df = make_urls(
        spark,
        [
            "http://a.org/watch?v=1&t=2",
            "http://b.org",
            "http://c.com/page",
            None,
            "no host",
        ],
    )
    result_df = apply_url_rules(
        make_urls(spark, expected),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
        blocklist_df,
    )
    assert {row.url: row.verdict for row in result_df.collect()} == expected


def test_url_canonicalization(spark):
    expected = {
        "http://me:p@ss@A.org..:80": "a.org/",
        "http://a.org:/": "a.org/",
        "http://a.org:8080/": "a.org:8080/",
        "http://[::80]:443/": "[::80]/",
        "http://a.org/a/b/c/./../../g": "a.org/a/g",
        "http://a.org/../../a/b/..": "a.org/a/",
        "http://a.org/a//b/.../.": "a.org/a//b/.../",
        "http://a.org/%7euser/a%2fb/%c3%a9/%2541/100%/%4": "a.org/~user/a%2Fb/%C3%A9/%2541/100%/%4",
        "http://a.org?%62=%26&utm%5Fid=1&a=%23": "a.org/?a=%23&b=%26",
        f"http://a.org{'/x' * 20_000}{'/..' * 20_000}/y": "a.org/y",
        f"http://a{'.' * 100_000}org": f"a{'.' * 100_000}org/",
        "http://me@:80/": None,
        "": None,
        None: None,
    }
    pages_df = make_urls(spark, expected)
    assert (
        dict(pages_df.select("url", canonicalize_url(pages_df.url)).collect())
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probes_df = spark.range(120_000).selectExpr(
        "id", "concat('site', id, '.org/') AS entry"
    )
    candidates_df = apply_bloom_filter(
        probes_df, probes_df.filter("id < 20000"), 20_000 // ENTRIES_PER_BLOCK
    )
    true_positives, false_positives = candidates_df.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000
    assert 0 < false_positives < 200


def test_empty_inputs(spark):
    rules_df = spark.createDataFrame(URL_RULES, RULES_SCHEMA)
    assert apply_url_rules(make_urls(spark, []), rules_df).count() == 0
    assert apply_url_rules(
        make_urls(spark, ["http://a.net/fr/"]), rules_df.limit(0)
    ).first()[3:] == (None, "allow")
