"""Tests for site rules against known cases and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest

from stockpot.llm import url_filter
from stockpot.llm.queries import SITE_RULES
from stockpot.llm.url_filter import ALLOW, BLOCK, SiteRule
from stockpot.runtime.execution import create_local_df

CASES = {
    "https://A.Com/x": ("a.com", "/x", "com/", ALLOW),
    "http://a.com": ("a.com", "", None, None),
    "http://a.com?next=/en/": ("a.com", "", None, None),
    "http://example.com/en/1#a?b": ("example.com", "/en/1", "example.com/en/", BLOCK),
    "http://m.example.com/EN/": ("m.example.com", "/EN/", "com/", ALLOW),
    "http://a.www.example.com/en/": (
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        ALLOW,
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
    "http://example.net:80/es/": ("example.net:80", "/es/", None, None),
    "://É.net/fr/\nx://y": ("É.net", "/fr/\nx://y", "net/fr/", BLOCK),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def make_pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id bigint, url string")


def address(tokens) -> str:
    return "x:///" + "/".join(token.removeprefix("path:") for token in tokens)


@pytest.fixture(scope="module")
def baskets():
    rng = random.Random(1)
    vocabulary = "free bets news casino wiki blog shop".split()
    samples = [sorted(rng.sample(vocabulary, 3)) for _ in range(600)]
    blocked_flags = [
        {"free", "bets"} <= {*words} or "casino" in words for words in samples
    ]
    return [
        (
            tuple(f"path:{word}" for word in words),
            BLOCK if is_blocked ^ (i % 40 == 0) else ALLOW,
        )
        for i, (words, is_blocked) in enumerate(zip(samples, blocked_flags))
    ]


@pytest.fixture(scope="module")
def mined(spark, baskets):
    rows = [(address(tokens), label) for tokens, label in baskets] + [
        ("x:///free", None)
    ] * 50
    labelled_df = create_local_df(spark, rows, "url string, label string")
    return url_filter.mine_url_rules(labelled_df, min_support=0.02, min_confidence=0.9)


def token_subsets(tokens):
    return [subset for size in (1, 2, 3) for subset in combinations(tokens, size)]


def test_site_rules(spark):
    rows = url_filter.apply_site_rules(make_pages(spark, CASES), SITE_RULES).collect()
    assert {row.url: row[2:] for row in rows} == CASES


def test_first_rule_takes_precedence_when_lengths_tie(spark):
    rules = [SiteRule(BLOCK, "org", "/ab"), SiteRule(ALLOW, "a.org", "/")]
    assert (
        url_filter.apply_site_rules(make_pages(spark, ["x://a.org/ab"]), rules)
        .first()
        .label
        == BLOCK
    )


def brute_force_rules(baskets, min_support_count, min_confidence):
    itemset_counts = Counter(
        subset for tokens, _ in baskets for subset in token_subsets(tokens)
    )
    support = Counter(
        (subset, label) for tokens, label in baskets for subset in token_subsets(tokens)
    )
    confidence = {
        rule: count / itemset_counts[rule[0]] for rule, count in support.items()
    }
    return {
        (tokens, label): (value, support[tokens, label])
        for (tokens, label), value in confidence.items()
        if value >= min_confidence
        and support[tokens, label] >= min_support_count
        and all(
            confidence[subset, label] < value for subset in token_subsets(tokens)[:-1]
        )
    }


def test_mined_rules_match_brute_force(baskets, mined):
    token_counts = Counter(token for tokens, _ in baskets for token in tokens)
    expected = brute_force_rules(baskets, 12, 0.9)
    rows = mined.collect()
    assert {
        (tuple(r.tokens), r.verdict): (r.confidence, r.urls) for r in rows
    } == expected
    assert (("path:bets", "path:free"), BLOCK) in expected
    assert all(
        token_counts[r.anchor] == min(token_counts[t] for t in r.tokens) for r in rows
    )


@pytest.mark.parametrize("basket_tokens", [0, 5, 12])
def test_rules_combine_tokens_from_both_ends_of_long_url(spark, basket_tokens):
    rng = random.Random(2)
    vocabulary = [f"path:{letter}" for letter in "abcdefghijklmnopqrst"]
    samples = [
        sorted(rng.sample(vocabulary, rng.choice([3, 6, 14, 16]))) for _ in range(300)
    ]
    samples = [
        (*tokens, "path:twin") if "path:t" in tokens else tuple(tokens)
        for tokens in samples
    ]
    baskets = [
        (tokens, BLOCK if {"path:a", "path:t"} <= {*tokens} else ALLOW)
        for tokens in samples
    ]
    rows = [(address(tokens), label) for tokens, label in baskets]
    labelled_df = create_local_df(spark, rows, "url string, label string")
    rules = url_filter.mine_url_rules(
        labelled_df, 0.05, 0.75, basket_tokens=basket_tokens
    ).collect()
    expected = brute_force_rules(baskets, 15, 0.75)
    assert {
        (tuple(r.tokens), r.verdict): (r.confidence, r.urls) for r in rules
    } == expected
    assert {
        (("path:a", last_token), BLOCK) for last_token in ("path:t", "path:twin")
    } <= expected.keys()


def test_rule_index_finds_best_matching_rule(spark, baskets, mined):
    vocabulary = sorted({token for tokens, _ in baskets for token in tokens})
    token_sets = [(), *token_subsets(vocabulary), tuple(vocabulary)]
    rules = sorted(
        ((r.confidence, r.urls, r.verdict, r.tokens) for r in mined.collect())
    )
    for row in url_filter.classify_urls(
        make_pages(spark, map(address, token_sets)), [], mined
    ).collect():
        matches = [
            rule for rule in rules if set(rule[3]) <= set(token_sets[row.page_id])
        ]
        expected = (
            (matches[-1][2], " ".join(matches[-1][3])) if matches else (ALLOW, None)
        )
        assert (row.verdict, row.mined_rule) == expected


def test_mined_rules_classify_unlisted_urls_without_overriding_site_rules(spark):
    rules = [SiteRule(BLOCK, "bad.example", "/"), SiteRule(ALLOW, "good.example", "/")]
    query_urls = [
        "x://new.example/casino",
        "x://new.example/news",
        "x://good.example/casino",
        None,
    ]
    training_urls = ["x://bad.example/casino/7", "x://good.example/news/8"] * 40
    rows = (
        url_filter.classify_urls(make_pages(spark, query_urls + training_urls), rules)
        .orderBy("page_id")
        .take(4)
    )
    assert [row.verdict for row in rows] == [BLOCK, ALLOW, ALLOW, ALLOW]


def test_frequent_long_url_does_not_cause_itemset_explosion(spark):
    long_url = "x://a.net/es/" + "/".join(map("".join, product("abcdefg", repeat=2)))
    classified_df = url_filter.classify_urls(
        make_pages(spark, [long_url] * 9 + ["x://a.org/gg"]), SITE_RULES
    )
    assert [row.verdict for row in classified_df.collect()] == [BLOCK] * 10


def test_long_path_with_both_labels_does_not_cause_itemset_explosion(spark):
    path = "/".join(map("".join, product("abcdefghijkl", repeat=3)))
    urls = [f"x://a.net/es/{path}", f"x://a.com/{path}"] * 4 + ["x://a.org/es/abc"]
    classified_df = url_filter.classify_urls(
        make_pages(spark, urls), SITE_RULES
    ).orderBy("page_id")
    assert [row.verdict for row in classified_df.collect()] == [BLOCK, ALLOW] * 4 + [
        BLOCK
    ]
