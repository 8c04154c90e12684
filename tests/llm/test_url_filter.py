"""Tests for URL filter rules and path templates. All sites are synthetic."""

import random
import re

import pytest

from candlemill.llm.queries import URL_RULES, url_verdicts
from candlemill.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    classify_urls,
    fit_template_tree,
    build_rule_table,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    read_sample_rows,
    table,
    with_conflicting_columns,
    words,
)

LABELLED_URL_SCHEMA = "url string, bad boolean"


def judged(spark, urls, rules, tree) -> dict:
    classified_df = classify_urls(
        table(spark, "url string", zip(urls)), build_rule_table(spark, rules), tree
    )
    return {row.url: row for row in classified_df.collect()}


def reference_match_url(url: str, rules=URL_RULES) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    host_rules = [
        rule for rule in rules if f".{host.lower()}".endswith(f".{rule.host}")
    ]
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in host_rules
        if path.startswith(rule.path)
    ]
    longest_match = max(
        matches,
        key=lambda pair: (len(pair[0]), pair[1] == BLOCK, pair[0]),
        default=(None, ALLOW),
    )
    return host.lower(), path, *longest_match


@pytest.fixture(scope="module")
def no_tree(spark):
    return fit_template_tree(table(spark, LABELLED_URL_SCHEMA, []))


def test_applies_longest_matching_rule_for_host_or_parent_domain(spark, no_tree):
    expected = {
        "https://WWW.Example.com/en/1?x=/fr/": (
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://a.b.example.com/en/#top": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "http://example.com?to=x://a.net/es/": ("example.com", "", None, ALLOW),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "://net/fr/a\nb": ("net", "/fr/a\nb", "net/fr/", BLOCK),
        "example.com/en/": ("", "", None, ALLOW),
    }
    assert {
        url: row[1:5]
        for url, row in judged(spark, expected, URL_RULES, no_tree).items()
    } == expected


def test_block_takes_precedence_among_equal_length_rules(spark, no_tree):
    [row] = judged(
        spark,
        ["x://a.org/b/"],
        [Rule(ALLOW, "a.org"), Rule(BLOCK, "org", "/b/")],
        no_tree,
    ).values()
    assert (row.rule, row.verdict) == ("org/b/", BLOCK)


def test_rule_table_too_large_to_broadcast_matches_brute_force(
    spark, no_tree, as_at_scale
):
    rng = random.Random(0)

    def generate_host(max_labels: int) -> str:
        labels = rng.choices(["a", "b", "ab", "org", "c"], k=rng.randint(1, max_labels))
        return "a.org" if rng.random() < 1 / 3 else ".".join(labels)

    def generate_path(min_length: int, max_length: int) -> str:
        return "/" + "".join(rng.choices("xyé/", k=rng.randint(min_length, max_length)))

    rules = [
        Rule(rng.choice([ALLOW, BLOCK]), generate_host(3), generate_path(2, 5))
        for _ in range(1500)
    ]
    urls = [f"x://{generate_host(5)}{generate_path(0, 8)}" for _ in range(1000)]
    actual = {url: row[1:5] for url, row in judged(spark, urls, rules, no_tree).items()}
    assert actual == {url: reference_match_url(url, rules) for url in urls}
    assert len({rule for _, _, rule, _ in actual.values()}) > 100


def test_handles_edge_case_rules(spark, no_tree):
    rules = [
        Rule(BLOCK, None),
        Rule(BLOCK, "", ""),
        Rule(None, "a.org"),
        Rule("maybe", "a.org"),
    ]
    rules += [
        Rule(BLOCK, "B.org", None),
        Rule(ALLOW, "c.org"),
        Rule(BLOCK, "c.org"),
        Rule(ALLOW, "c.org"),
    ]
    expected = {
        None: (None, ALLOW),
        "x://a.org/": (None, ALLOW),
        "x://www.b.org": ("b.org", BLOCK),
        "x://b.org./": (None, ALLOW),
        "x://" + "w." * 50_000 + "c.org/": ("c.org/", BLOCK),
    }
    assert {
        url: (row.rule, row.verdict)
        for url, row in judged(spark, expected, rules, no_tree).items()
    } == expected


def test_merges_similar_branches_and_blocks_high_purity_templates(spark, as_at_scale):
    sections = [
        (section, i) for section in ("news", "sport", "arts", "food") for i in range(50)
    ]
    rows = [(f"x://a.org/{section}/{i}", i % 10 == 0) for section, i in sections]
    rows += [
        (f"x://a.org/{section}/{i}/print", True) for section, i in sections if i < 4
    ]
    rows += [(f"x://a.org/tag/{word}", True) for word in words(14, 0)]
    rows += [(f"x://b.org/s/{i}f3a9c0de17b42/p{i}.html", True) for i in range(20)]
    rows += [("x://c.org/rare", True)] * 2 + [
        (None, True),
        ("no scheme", True),
        ("x://c.org/rare", None),
    ] * 30
    expected = {
        "x://a.org/news/977": ("/*/{n}", ALLOW),
        "x://a.org/unseen/977/print/": ("/*/{n}/print", BLOCK),
        "x://a.org/tag/unseen": ("/tag/*", BLOCK),
        "x://a.org/tag/ours": ("/tag/*", ALLOW),
        "x://b.org/s/0a1b2c3d-4e5f-6789/p1.html?q": ("/s/{id}/p{n}.html", BLOCK),
        "x://c.org/rare": ("/*", ALLOW),
        "x://d.org/tag/a/b/c/d": ("/*/*/*/**", ALLOW),
    }
    actual = judged(
        spark,
        expected,
        [Rule(ALLOW, "a.org", "/tag/ours")],
        fit_template_tree(table(spark, LABELLED_URL_SCHEMA, rows)),
    )
    assert {url: (row.template, row.verdict) for url, row in actual.items()} == expected
    assert actual["x://a.org/tag/unseen"].purity == pytest.approx((14 + 1) / (14 + 5))
    assert actual["x://c.org/rare"].purity == pytest.approx((2 + 1) / (2 + 5))


def test_tree_depth_follows_label_support_including_below_wildcards(spark):
    prefix = "x://a.org/a/b/c/d/e/f/g"
    rows = [
        (f"{prefix}/{word}/{kind}", kind == "spam")
        for word in words(20, 0)
        for kind in ("spam", "news")
    ]
    tree = fit_template_tree(
        table(spark, LABELLED_URL_SCHEMA, [*rows, ("x://b.org" + "/ab" * 1000, True)])
    )
    expected = {
        f"{prefix}/unseen/spam": ("/a/b/c/d/e/f/g/*/spam", BLOCK),
        f"{prefix}/unseen/news": ("/a/b/c/d/e/f/g/*/news", ALLOW),
    }
    assert {
        url: (row.template, row.verdict)
        for url, row in judged(spark, expected, [], tree).items()
    } == expected
    assert len(tree.levels) == 9


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    long_url = "x://a.org" + "/ab" * 50_000 + "f" * 50_000
    tree = fit_template_tree(
        with_conflicting_columns(
            table(spark, LABELLED_URL_SCHEMA, [(long_url, True)] * 20)
        ),
        max_depth=2,
    )
    pages_df = table(
        spark,
        "page_id long, url string",
        [(None, None), (1, ""), (2, long_url), (2, long_url)],
    )
    actual = (
        classify_urls(
            with_conflicting_columns(pages_df), build_rule_table(spark, []), tree
        )
        .orderBy("page_id")
        .collect()
    )
    assert [(row.host, row.template, row.verdict) for row in actual] == [
        ("", "/", ALLOW)
    ] * 2 + [("a.org", "/ab/ab/**", BLOCK)] * 2
    assert_conflicting_columns_preserved(actual[0], "host", "template")
    assert (
        classify_urls(
            pages_df.limit(0), build_rule_table(spark, URL_RULES), tree
        ).collect()
        == []
    )


def test_sample_matches_reference_without_python_udfs(spark, sample_dir):
    classified_df = url_verdicts(spark, sample_dir)
    expected = {
        row["page_id"]: reference_match_url(row["url"])
        for row in read_sample_rows(sample_dir, "pages")
    }
    assert {row.page_id: row[1:5] for row in classified_df.collect()} == expected
    assert "Python" not in get_physical_plan(classified_df)
