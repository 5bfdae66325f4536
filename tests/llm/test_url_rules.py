import random
import re
from collections import Counter
from itertools import combinations

import pytest

from basketweave.llm import url_rules
from basketweave.llm.queries import SITE_RULES
from basketweave.llm.url_rules import apply_site_rules, classify_urls, mine_url_rules
from tests.llm.corpus import make_df_with_conflicting_columns, generate_prose
from tests.support.tables import bag, to_tuples

PAGES = "page_id bigint, url string"
LABELS = "url string, outcome string"


def make_labels_df(session, rows):
    return (
        make_df_with_conflicting_columns(session, rows, LABELS)
        .drop("verdict")
        .withColumnRenamed("outcome", "verdict")
    )


def generate_urls(seed, count):
    rng = random.Random(seed)
    for i in range(count):
        host, first, second = (
            rng.choice(names.split())
            for names in ("casino news shop", "free paid", "pills books")
        )
        yield f"http://{host}.example/{first}-{second}/{i}" + rng.choice(["", "?ref=1"])


def tokens(url):
    parts = re.search("://([^/?#]*)([^?#]*)([^#]*)", url).groups()
    named_parts = zip(("host", "path", "query"), parts, strict=True)
    return sorted(
        {
            f"{name}:{word}"
            for name, part in named_parts
            for word in re.findall("[a-z]+", part)
        }
    )


def test_longest_matching_site_rule_takes_precedence(spark):
    cases = {
        "http://a.NET/x": ("a.net", "/x", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, None),
        "http://a.net:80/": ("a.net:80", "/", None, None),
        "http://planet/": ("planet", "/", None, None),
        "https://WWW.Example.net/en/É?q=/#f": (
            "www.example.net",
            "/en/É",
            "example.net/en/",
            "allow",
        ),
        "https://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "x://example.com/de/\n://org/fr/": (
            "example.com",
            "/de/\n://org/fr/",
            "example.com/de/",
            "block",
        ),
        "://É.org/fr/#/x": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://a.org?/fr/": ("a.org", "", None, None),
        "a.net/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    actual = apply_site_rules(
        make_df_with_conflicting_columns(spark, [(None, url) for url in cases], PAGES),
        SITE_RULES,
    )
    assert {row[1]: row[2:] for row in to_tuples(actual)} == cases


@pytest.mark.parametrize(
    ("session", "widest_grown"), [("spark", 11), ("scattered", 5), ("spark", 0)]
)
def test_rules_and_verdicts_match_brute_force(
    request, monkeypatch, session, widest_grown
):
    monkeypatch.setattr(url_rules, "_WIDEST_GROWN", widest_grown)
    spark = request.getfixturevalue(session)
    rng = random.Random(0)
    is_blocked = {
        url: ("casino" in url or "free-pills" in url) != (rng.random() < 0.04)
        for url in generate_urls(1, 400)
    }
    labels = [
        (url, "block" if blocked else "allow") for url, blocked in is_blocked.items()
    ]
    itemset_counts = Counter(
        (itemset, label)
        for url, label in labels
        for n in (1, 2, 3)
        for itemset in combinations(tokens(url), n)
    )
    scored_rules = [
        (
            count
            / (itemset_counts[itemset, "allow"] + itemset_counts[itemset, "block"]),
            count / 400,
            -len(itemset),
            verdict,
            itemset,
        )
        for (itemset, verdict), count in itemset_counts.items()
    ]
    strong_rules = [rule for rule in scored_rules if rule[0] >= 0.9 and rule[1] >= 0.05]

    def find_best_rule(url_tokens):
        return max(
            (rule for rule in strong_rules if set(rule[4]) <= set(url_tokens)),
            default=None,
        )

    noise = [labels[0], ("http://casino.example/", None), (None, None)]
    rules = mine_url_rules(
        make_labels_df(spark, labels + noise), min_support=0.05, min_confidence=0.9
    )
    actual = {
        (*metrics, -len(antecedent), verdict, tuple(antecedent))
        for antecedent, verdict, *metrics in to_tuples(rules)
    }
    assert actual == {rule for rule in strong_rules if find_best_rule(rule[4]) == rule}

    pages = list(enumerate(generate_urls(2, 100)))
    verdicts = dict(
        to_tuples(
            classify_urls(
                make_df_with_conflicting_columns(spark, pages, PAGES), rules
            ).select("page_id", "verdict")
        )
    )
    assert verdicts == {
        n: rule[3] if (rule := find_best_rule(tokens(url))) else "allow"
        for n, url in pages
    }
    assert verdicts == {
        n: "block" if "casino" in url or "free-pills" in url else "allow"
        for n, url in pages
    }


def test_site_rules_override_mined_rules_and_edge_case_rows_are_preserved(spark):
    long_url = f"http://spam.example/{generate_prose(1, 3000).replace(' ', '/')}"
    rules = mine_url_rules(
        make_labels_df(
            spark, [(long_url, "block"), ("http://casino", "block"), (None, "allow")]
        ),
        min_urls=1,
    )
    pages = [
        (1, "http://casino.org/fr/"),
        *[(2, "http://casino.org/")] * 2,
        (None, None),
        (3, long_url),
    ]
    actual = classify_urls(
        make_df_with_conflicting_columns(spark, pages, PAGES), rules, SITE_RULES
    ).select("page_id", "rule", "verdict")
    blocked = {(2, None, "block"): 2, (3, None, "block"): 1}
    assert bag(actual) == {
        (1, "org/fr/", "allow"): 1,
        (None, None, "allow"): 1,
        **blocked,
    }


@pytest.mark.parametrize("pages", [[], [(1, "http://casino.org/")]])
def test_allows_all_urls_without_labels(spark, pages):
    actual = classify_urls(
        make_df_with_conflicting_columns(spark, pages, PAGES),
        mine_url_rules(make_labels_df(spark, [])),
    )
    assert to_tuples(actual.select("verdict")) == [("allow",)] * len(pages)
