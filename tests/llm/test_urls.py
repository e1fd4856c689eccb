"""Test URL classification against a brute-force scan of all rules. The URLs are synthetic."""

from __future__ import annotations

import itertools
import random

import pytest

from clinlake.llm.urls import ALLOW, BLOCK, MAX_RULE_BYTES, Rule, classify_urls
from tests.llm.samples import (
    get_physical_plan,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.samples import make_df

RULES_SCHEMA = "verdict string, host string, path string"

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [MAX_RULE_BYTES, 0], ids=["broadcast", "joined"]
)


def collect_verdicts(spark, urls, rules, **options):
    rows = classify_urls(
        make_df(spark, "url string", [(url,) for url in urls]), rules, **options
    ).collect()
    assert len(rows) == len(urls)
    return {row.url: tuple(row[1:]) for row in rows}


@parametrize_join_strategy
def test_matches_hosts_and_paths_including_edge_cases(spark, limit):
    rules = [Rule(ALLOW, "ORG", "/"), Rule(BLOCK, "example.org", "/en/1")]
    expected = {
        "https://A.Example.ORG/en/17?x=/y#z": (
            "a.example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "https://example.org/EN/1": ("example.org", "/EN/1", "org/", ALLOW),
        "https://badexample.org/en/1": ("badexample.org", "/en/1", "org/", ALLOW),
        "https://example.org?/en/1": ("example.org", "", None, ALLOW),
        "x://É.org/a://b.com/\nc": ("É.org", "/a://b.com/\nc", "org/", ALLOW),
        "http://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/", ALLOW),
        "example.org/en/1": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    assert (
        collect_verdicts(spark, [*expected, None], rules, max_rule_bytes=limit)
        == expected
    )


@parametrize_join_strategy
def test_verdicts_match_brute_force(spark, limit):
    rng = random.Random(1)
    hosts = [
        ".".join(labels)
        for size in range(4)
        for labels in itertools.product(("a", "bb"), repeat=size)
    ]
    paths = [
        "",
        *(
            "/" + "".join(parts)
            for size in range(4)
            for parts in itertools.product("x/y", repeat=size)
        ),
    ]
    rules = [
        Rule(rng.choice((ALLOW, BLOCK)), rng.choice(hosts), rng.choice(paths))
        for _ in range(90)
    ]

    def classify_brute_force(host, path):
        host_rules = [
            rule
            for rule in rules
            if not rule.host or f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        best_match = max(
            matching_rules,
            key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
            default=None,
        )
        return (
            (host, path, best_match.host + best_match.path, best_match.verdict)
            if best_match
            else (host, path, None, BLOCK)
        )

    expected = {
        f"http://{host}{path}": classify_brute_force(host, path)
        for host in hosts
        for path in paths
    }
    assert (
        collect_verdicts(
            spark, list(expected), rules, default=BLOCK, max_rule_bytes=limit
        )
        == expected
    )


@parametrize_join_strategy
def test_block_rule_overrides_identical_allow_rule(spark, limit):
    for verdicts in itertools.permutations((ALLOW, BLOCK)):
        rules = [Rule(verdict, "a") for verdict in verdicts]
        assert (
            collect_verdicts(spark, ["s://a/"], rules, max_rule_bytes=limit)["s://a/"][
                -1
            ]
            == BLOCK
        )


@parametrize_join_strategy
def test_accepts_rules_dataframe_with_nulls_and_duplicates(spark, limit):
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [(BLOCK, "A", None), (BLOCK, "a", ""), (None, "a", "/x"), (BLOCK, None, "/")],
    )
    expected = {"s://a/x": ("a", "/x", "a", BLOCK), "s://b/": ("b", "/", None, ALLOW)}
    assert (
        collect_verdicts(
            spark,
            list(expected),
            with_conflicting_columns(rules_df),
            max_rule_bytes=limit,
        )
        == expected
    )
    assert collect_verdicts(
        spark, ["s://b/"], rules_df.limit(0), max_rule_bytes=limit
    ) == {"s://b/": expected["s://b/"]}


def test_falls_back_to_join_when_rules_exceed_broadcast_limit(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [("s://a/b",)]), "host", "rule", "length"
    )
    result_df = classify_urls(pages_df, [Rule(BLOCK, "a", "/")], max_rule_bytes=1)
    assert not uses_python_workers(result_df)
    assert result_df.select("host", "rule", "verdict", "key", "length").collect() == [
        ("a", "a/", BLOCK, "mine", "mine")
    ]
    assert classify_urls(
        pages_df.limit(0), [Rule(BLOCK, "a", "/")], max_rule_bytes=1
    ).isEmpty()


def test_preserves_extra_columns_and_handles_empty_input(spark):
    pages_df = with_conflicting_columns(
        make_df(spark, "url string", [("s://a/b",)]), "host"
    )
    result_df = classify_urls(pages_df, [])
    assert get_physical_plan(result_df).count("ArrowEvalPython") == 1
    assert (result_df.first().host, result_df.first().key) == ("a", "mine")
    assert classify_urls(pages_df.limit(0), []).isEmpty()


def test_rejects_rules_with_invalid_verdict(spark):
    with pytest.raises(ValueError, match="verdict"):
        collect_verdicts(spark, [], [Rule("maybe", "a")])
    with pytest.raises(ValueError, match="verdict"):
        collect_verdicts(spark, [], make_df(spark, RULES_SCHEMA, [("maybe", "a", "")]))
