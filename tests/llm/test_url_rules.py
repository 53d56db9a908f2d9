import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from gapcast.llm import queries
from gapcast.llm.queries_sql import LISTED_URL_VERDICTS_SQL
from gapcast.llm.url_rules import (
    LISTED_RULE_SCHEMA,
    MINED_RULE_SCHEMA,
    MiningSettings,
    classify_urls,
    mine_block_rules,
)
from tests.comparison import assert_same_rows, run_sql
from tests.llm.corpus import make_dataframe

LABELLED_URLS_SCHEMA = "url string, unwanted boolean"


def test_listed_rules_return_expected_verdicts(spark, either_look_up):
    cases = {
        "http://Example.COM/en/a?b": (
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        "http://a.www.example.com/en/#x": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://net/es/http://a.com/": ("net", "/es/http://a.com/", "net/es/", "block"),
        "http://É.net/ES/": ("É.net", "/ES/", None, "allow"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        f"http://{'a.' * 50_000}net/fr/": (
            "a." * 50_000 + "net",
            "/fr/",
            "net/fr/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = make_dataframe(
        spark,
        [(url, 1, 2, 3) for url in [*cases, *cases]],
        "url string, key int, host int, verdict int",
    )
    rule_dfs = make_dataframe(
        spark, queries.URL_RULES, LISTED_RULE_SCHEMA
    ), make_dataframe(spark, [], MINED_RULE_SCHEMA)
    actual = classify_urls(pages_df, *rule_dfs).collect()
    assert len(actual) == 2 * len(cases) and {row.key for row in actual} == {1}
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in actual
    } == cases
    assert classify_urls(pages_df.limit(0), *rule_dfs).collect() == []


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(0)
    paths = [set(rng.sample("abcdefgh", rng.randint(1, 5))) for _ in range(500)]
    labels = [
        rng.random() < (0.95 if path >= set("ab") or path >= set("cde") else 0.1)
        for path in paths
    ]
    strong_rules = {}
    for size in range(1, 6):
        for tokens in map(frozenset, combinations("abcdefgh", size)):
            matched_labels = [
                label for path, label in zip(paths, labels) if tokens <= path
            ]
            if (
                sum(matched_labels) >= 9
                and sum(matched_labels) / len(matched_labels) >= 0.8
            ):
                strong_rules[tokens] = sum(matched_labels) / len(matched_labels)
    minimal_rules = {
        tokens: confidence
        for tokens, confidence in strong_rules.items()
        if not any(other < tokens for other in strong_rules)
    }

    urls = [f"http://host{i}/{'/'.join(path)}" for i, path in enumerate(paths)]
    mined_rules = mine_block_rules(
        make_dataframe(spark, zip(urls, labels), LABELLED_URLS_SCHEMA),
        MiningSettings(min_urls=9),
    ).collect()
    actual = {
        frozenset(token.removeprefix("path:") for token in rule.tokens): rule.confidence
        for rule in mined_rules
    }
    assert actual == pytest.approx(minimal_rules) and {
        frozenset("ab"),
        frozenset("cde"),
    } <= set(actual)


def test_mined_rules_block_unseen_urls_unless_listed_rule_overrides(
    spark, either_look_up
):
    # Synthetic URLs. Their 40 tracking tokens would produce 2**40 frequent itemsets if mined as separate items.
    tracking_params = "&".join(f"t{i}" for i in range(40))
    labels_by_prefix = {
        "win.org/bonus": True,
        "win.org/news": False,
        "shop.org/bonus": False,
    }
    rows = [
        (f"http://{prefix}/{i}?{tracking_params}", label)
        for prefix, label in labels_by_prefix.items()
        for i in range(20)
    ]
    rows += [
        (None, True),
        ("http://a.org/", None),
        *[("http://shop.org/news/", True)] * 50,
    ]
    mined_rules_df = mine_block_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    expected = {
        "http://big-win.de/Bonus": ("block", ["host:win", "path:bonus"]),
        "http://win.com/bonus": ("allow", ["host:win", "path:bonus"]),
        "http://bonus.de/win": ("allow", None),
        "http://shop.org/news/": ("allow", None),
    }
    classified_df = classify_urls(
        make_dataframe(spark, zip(expected), "url string"),
        make_dataframe(spark, queries.URL_RULES, LISTED_RULE_SCHEMA),
        mined_rules_df,
    )
    assert {
        row.url: (row.verdict, row.mined_rule) for row in classified_df.collect()
    } == expected


@pytest.mark.parametrize("n_urls", [0, 9])
def test_mines_no_rules_without_frequent_tokens(spark, n_urls):
    assert (
        mine_block_rules(
            make_dataframe(
                spark,
                [(f"x://h{i}", True) for i in range(n_urls)],
                LABELLED_URLS_SCHEMA,
            )
        ).collect()
        == []
    )


def test_listed_rule_verdicts_match_reference_sql(spark, data_root):
    classified_df = queries.url_verdicts(spark, data_root / "sf0.01").drop("mined_rule")
    listed_df = classified_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    )
    assert_same_rows(
        listed_df.toArrow(), run_sql(LISTED_URL_VERDICTS_SQL, data_root / "sf0.01")
    )
