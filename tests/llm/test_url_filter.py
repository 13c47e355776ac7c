"""Tests for URL filtering with site rules and mined association rules. The labelled URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import col, isnull, spark_partition_id, when

from shelfmate.llm.queries import labelled_pages, url_verdicts
from shelfmate.llm.queries_sql import SITE_RULE_VERDICTS
from shelfmate.llm.url_filter import (
    ALLOW,
    BLOCK,
    MiningOptions,
    SiteRule,
    classify_urls,
    mine_rules,
)
from shelfmate.streaming.job import overridden
from tests.comparison import assert_rows, assert_same_table
from tests.helpers import make_df, limits
from tests.llm.corpus import run_corpus_sql, random_text, with_clashing_columns

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_urls(seed, count, noise):
    """Yield ``(url, blocked)`` pairs, flipping each label with probability ``noise``.

    A URL is blocked if its host contains "casino", or if its host contains "free"
    and its path contains "prize".
    """
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.sample(
            ["free", "casino", "news", "shop", "wiki", "blog", "mail", "maps"], 2
        )
        path = rng.sample(["prize", "home", "help", "story", "photo"], 2)
        is_blocked = "casino" in host or ("free" in host and "prize" in path)
        url = f"https://{'-'.join(host)}.test/{'/'.join(path)}/{rng.randrange(999)}"
        yield url, is_blocked != (rng.random() < noise)


def reference_url_tokens(url):
    parts = zip(["host", "path"], url.removeprefix("https://").split("/", 1))
    return sorted(
        f"{tag}:{token}" for tag, part in parts for token in re.findall("[a-z]+", part)
    )


def reference_rules(rows):
    """Return the minimal rules with their support and confidence by enumerating all token combinations."""
    url_counts, blocked_counts = Counter(), Counter()
    for url, is_blocked in rows:
        tokens = reference_url_tokens(url)
        rules = [
            rule
            for size in range(len(tokens))
            for rule in combinations(tokens, size + 1)
        ]
        url_counts.update(rules)
        blocked_counts.update(rules if is_blocked else [])
    strong_rules = [
        rule
        for rule, count in blocked_counts.items()
        if count >= 10 and count / url_counts[rule] >= 0.8
    ]
    minimal_rules = [
        rule
        for rule in strong_rules
        if not any(set(other) < set(rule) for other in strong_rules)
    ]
    return [
        (list(rule), blocked_counts[rule], blocked_counts[rule] / url_counts[rule])
        for rule in minimal_rules
    ]


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        make_df(spark, LABELLED_SCHEMA, make_labelled_urls(1, 2000, noise=0.03))
    )


def test_mined_rules_match_brute_force_reference(mined):
    expected = reference_rules(make_labelled_urls(1, 2000, noise=0.03))
    assert ["host:free", "path:prize"] in [rule for rule, *_ in expected]
    assert_rows(mined.select("rule", "support", "confidence"), expected)


def test_classifies_held_out_urls_accurately(spark, mined, tight_limits):
    rows = classify_urls(
        make_df(spark, LABELLED_SCHEMA, make_labelled_urls(2, 500, noise=0)), [], mined
    ).collect()
    assert len(rows) == 500
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) >= 495


def test_site_rules_take_precedence_and_invalid_urls_are_allowed(spark, mined):
    site_rules = [SiteRule(BLOCK, "org"), SiteRule(ALLOW, "casino.org", "/help")]
    long_url = f"http://free.test/{random_text(1, 20_000)}/prize"
    expected = [
        ("http://www.CASINO.org/help/me", "casino.org/help", ALLOW, "host:casino"),
        ("http://mycasino.org/help", "org/", BLOCK, None),
        ("http://casino.test", None, BLOCK, "host:casino"),
        ("http://casino.test", None, BLOCK, "host:casino"),
        ("http://wiki.test/casino", None, ALLOW, None),
        (long_url, None, BLOCK, "host:free path:prize"),
        ("casino.org/", None, ALLOW, None),
        ("", None, ALLOW, None),
        (None, None, ALLOW, None),
    ]
    pages = make_df(spark, "url string", [row[:1] for row in expected])
    classified_df = classify_urls(
        with_clashing_columns(pages, "host", "verdict", "rule"), site_rules, mined
    )
    assert_rows(classified_df.select("url", "rule", "verdict", "mined_rule"), expected)


def test_long_frequent_url_does_not_cause_combinatorial_explosion(spark):
    words = sorted(set(random_text(1, 60).split()))
    rows = [(f"http://a.test/{'/'.join(words)}", True)] * 20 + [
        ("http://a.test/", False)
    ] * 20
    rules = mine_rules(
        make_df(spark, LABELLED_SCHEMA, [*rows, (None, True), ("http://a.test/", None)])
    )
    assert sorted(row.rule for row in rules.collect()) == [
        [f"path:{word}"] for word in words
    ]


@pytest.mark.parametrize("n_slugs", [1, 20])
def test_mines_rule_from_distant_tokens(spark, n_slugs):
    slugs = [random_text(n % n_slugs, 30).replace(" ", "-") for n in range(20)]
    rows = [
        (f"https://{host}.test/{slug}/{page}", (host, page) == ("free", "prize"))
        for slug in slugs
        for host, page in [("free", "prize"), ("free", "help"), ("news", "prize")]
    ]
    labelled_df = make_df(spark, LABELLED_SCHEMA, rows)
    rules = mine_rules(labelled_df)
    assert_rows(rules.select("rule", "support"), [(["host:free", "path:prize"], 20)])
    classified_df = classify_urls(labelled_df, [], rules)
    assert_rows(classified_df.select("url", col("verdict") == BLOCK), rows)


@pytest.mark.parametrize("basket_tokens", [1, 7, 12])
def test_support_and_confidence_include_long_and_short_urls(spark, basket_tokens):
    rng, rows = random.Random(3), []
    for _ in range(400):
        path = rng.sample("abcdefghi", rng.randint(1, 8))
        is_blocked = set("ab") <= set(path) or set("cdef") <= set(path)
        rows.append(
            (f"https://site.test/{'/'.join(path)}", is_blocked != (rng.random() < 0.05))
        )
    rules = mine_rules(
        make_df(spark, LABELLED_SCHEMA, rows),
        MiningOptions(basket_tokens=basket_tokens),
    )
    assert_rows(rules.select("rule", "support", "confidence"), reference_rules(rows))


@pytest.mark.parametrize("basket_tokens", [2, 12])
def test_rule_length_is_not_limited_by_basket_size(spark, basket_tokens, tight_limits):
    words = ["claim", "free", "now", "prize", "your"]
    paths = [(words, True)] + [(subset, False) for subset in combinations(words, 4)]
    rows = [
        (f"https://site.test/{'/'.join(path)}", is_blocked)
        for path, is_blocked in paths
    ] * 10
    rules = mine_rules(
        make_df(spark, LABELLED_SCHEMA, rows),
        MiningOptions(basket_tokens=basket_tokens),
    )
    assert_rows(
        rules.select("rule", "support"), [([f"path:{word}" for word in words], 10)]
    )


def test_query_applies_site_rules(spark, odd_corpus):
    classified_df = url_verdicts(spark, odd_corpus)
    site_verdict = when(col("rule").isNotNull(), col("verdict")).alias("verdict")
    result = classified_df.select(
        "page_id", "host", "path", "rule", site_verdict
    ).toArrow()
    assert_same_table(result, run_corpus_sql(SITE_RULE_VERDICTS, odd_corpus))
    unmatched_rows = classified_df.where(isnull("rule")).collect()
    assert all(
        row.verdict == (BLOCK if row.mined_rule else ALLOW) for row in unmatched_rows
    )


def test_query_mines_rules_from_labels_not_site_rules(spark, tmp_path):
    examples = [
        *make_labelled_urls(4, 600, noise=0.03),
        *[("https://wiki.net/fr/home/1", False)] * 50,
    ]
    labelled = [
        (f"{url}/{doc_id}", is_blocked)
        for doc_id, (url, is_blocked) in enumerate(examples)
    ]
    unlabelled = [f"{url}/9999" for url, _ in make_labelled_urls(5, 100, noise=0)]
    urls = [*(url for url, _ in labelled), *unlabelled, "https://wiki.test/fr/"]
    pages = make_df(spark, "page_id long, url string", enumerate(urls))
    label_rows = [
        (doc_id, int(not is_blocked), 0)
        for doc_id, (_, is_blocked) in enumerate(labelled)
    ]
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    labels = make_df(spark, "doc_id long, quality int, toxic int", label_rows)
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    rules = sorted(
        (-confidence, rule) for rule, _, confidence in reference_rules(labelled)
    )
    expected = []
    for page_id, url in enumerate(urls):
        matching_rules = (
            " ".join(rule)
            for _, rule in rules
            if set(rule) <= set(reference_url_tokens(url))
        )
        rule = next(matching_rules, None)
        expected.append((page_id, rule, BLOCK if rule or ".net/fr/" in url else ALLOW))
    classified_df = url_verdicts(spark, str(tmp_path))
    assert_rows(classified_df.select("page_id", "mined_rule", "verdict"), expected)


def test_label_join_spreads_skewed_key_across_partitions(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "'https://a.test/7' AS url")
    labels = make_df(spark, "doc_id long, quality int, toxic int", [(7, 0, 0)])
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "10",
    }
    with limits(spark, task_rows=30, broadcast_bytes=1), overridden(spark, spark_conf):
        partition_ids = (
            labelled_pages(pages, labels).select(spark_partition_id()).collect()
        )
    assert len(partition_ids) == 3000 and max(Counter(partition_ids).values()) < 750


def test_empty_input(spark):
    empty_df = make_df(spark, LABELLED_SCHEMA, [])
    rules = mine_rules(empty_df)
    assert rules.isEmpty() and classify_urls(empty_df, [], rules).isEmpty()
