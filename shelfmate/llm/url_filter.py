"""URL filtering using site rules and association rules mined from labelled URLs.

FP-growth finds frequent token itemsets among blocked URLs. Each is stored in an inverted index
under its rarest token, so a URL is checked only against the few rules indexed under its tokens.
The same index is used to compute each candidate's support and confidence.

The cost of FP-growth can double with each token in a URL. Tokens that can't be part of a longer
rule are therefore pruned first, and URLs that are still too long are mined level-wise, which stops
extending an itemset once it qualifies as a rule. Both methods count over all labelled URLs and
produce the same rules.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    array_sort,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    forall,
    isnull,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfmate.limits import choose_partition_count
from shelfmate.llm.columns import url_host, url_path, url_query
from shelfmate.operators.skew import keep_keys, lookup_small
from shelfmate.sources.scratch import materialize

ALLOW = "allow"
BLOCK = "block"


class SiteRule(NamedTuple):
    """An allow or block rule for the prefix ``path`` on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class MiningOptions:
    """Options for association rule mining.

    Attributes:
        min_support: minimum fraction of blocked URLs that a rule must match.
        min_urls: minimum number of blocked URLs that a rule must match.
        min_confidence: minimum fraction of a rule's labelled matches that must be blocked.
        basket_tokens: maximum tokens per FP-growth transaction. Longer URLs are mined level-wise
            instead, so this affects speed and memory but not the resulting rules.
    """

    min_support: float = 0.005
    min_urls: int = 10
    min_confidence: float = 0.8
    basket_tokens: int = 12


def classify_urls(
    pages: DataFrame, site_rules: Sequence[SiteRule], mined_rules: DataFrame
) -> DataFrame:
    """Add a ``verdict`` for each ``url`` from the site rules, falling back to the mined rules.

    Adds the columns of :func:`apply_site_rules`, plus ``mined_rule`` and ``confidence`` for the
    highest-confidence matching rule from :func:`mine_rules`; ties go to the rule that sorts first.
    Existing columns with these names are overwritten. Unmatched, null and empty URLs are allowed.
    All tokens are matched regardless of URL length. Duplicate rows are preserved, and empty input
    gives empty output.
    """
    tokenized = apply_site_rules(pages, site_rules).select(
        struct("*").alias("row"), _tokenize_url()
    )
    best_match = F.min(struct((-col("confidence")).alias("doubt"), "rule"))
    matches = materialize(
        _match_rules(tokenized.select("tokens").distinct(), mined_rules)
        .groupBy("tokens")
        .agg(
            array_join(best_match["rule"], " ").alias("name"),
            F.max("confidence").alias("confidence"),
        )
    )
    mined_verdict = when(isnull("name"), ALLOW).otherwise(BLOCK)
    classified_row = (
        col("row")
        .withField("verdict", coalesce("row.verdict", mined_verdict))
        .withField("mined_rule", col("name"))
        .withField("confidence", col("confidence"))
    )
    return (
        lookup_small(tokenized, matches, "tokens", "left")
        .select(classified_row.alias("row"))
        .select("row.*")
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` with its ``verdict``.

    ``rule`` and ``verdict`` are null if nothing matches. Ties go to the rule listed first.
    """
    host, path = col("host"), col("path")
    decision = when(lit(False), lit(None).cast("array<string>"))
    for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path)):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        decision = decision.when(is_match, lit([rule.host + rule.path, rule.verdict]))
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    return parsed.withColumns({"rule": decision[0], "verdict": decision[1]})


def mine_rules(
    labelled: DataFrame, options: MiningOptions = MiningOptions()
) -> DataFrame:
    """Mine blocking rules from all ``(url, blocked)`` rows with a non-null label.

    Returns an inverted index: each ``rule`` (its sorted tokens) keyed by one ``token``, with its
    ``support`` (the count of matching blocked URLs) and ``confidence``. Rules can have any number
    of tokens, but supersets of other rules are dropped. The result is empty if no URL is blocked.
    """
    tokenized = labelled.select(
        _tokenize_url(), "blocked", monotonically_increasing_id().alias("id")
    )
    examples = materialize(tokenized.dropna(subset="blocked"))
    n_blocked = examples.where("blocked").count()
    min_count = max(options.min_urls, math.ceil(options.min_support * n_blocked))
    postings = _count_by_token_set(examples).withColumn("token", explode("tokens"))
    token_stats = materialize(
        _aggregate_rule_stats(postings.withColumn("rule", array("token"))).where(
            col("support") >= min_count
        )
    )
    seeds = token_stats.where(_is_extendable(options))
    baskets = _filter_to_seed_tokens(examples, seeds)
    # Each token set joins to many candidates, so input size underestimates the parallelism needed.
    n_partitions = choose_partition_count(labelled.sparkSession, baskets.count())
    basket_counts = materialize(_count_by_token_set(baskets).repartition(n_partitions))
    short_baskets = baskets.where(col("blocked") & ~_exceeds_basket_size(options))
    candidates = _build_inverted_index(
        _mine_frequent_itemsets(short_baskets, min_count), seeds
    )
    rule_stats = [
        token_stats,
        _aggregate_rule_stats(_match_rules(basket_counts, candidates)),
        *_mine_itemsets_levelwise(basket_counts, seeds, min_count, options),
    ]
    rules = materialize(
        reduce(DataFrame.unionByName, rule_stats)
        .where(col("confidence") >= options.min_confidence)
        .select("token", "rule", "support", "confidence")
        .distinct()
    )
    subset_matches = _match_rules(rules.select(col("rule").alias("tokens")), rules)
    supersets = subset_matches.where(size("tokens") > size("rule")).select(
        col("tokens").alias("rule")
    )
    return materialize(rules.join(supersets, "rule", "left_anti"))


def _tokenize_url() -> Column:
    """Split ``url`` into distinct lowercase alphabetic tokens, prefixed by URL component."""

    def tokenize_part(prefix: str, part: Column) -> Column:
        words = regexp_extract_all(lower(part), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    parts = {
        "host": url_host("url"),
        "path": url_path("url"),
        "query": url_query("url"),
    }
    return array_distinct(
        concat(*(tokenize_part(*part) for part in parts.items()))
    ).alias("tokens")


def _count_by_token_set(examples: DataFrame) -> DataFrame:
    """Count total ``urls`` and ``blocked`` URLs for each distinct ``tokens`` array."""
    return examples.groupBy("tokens").agg(
        count("*").alias("urls"), count_if("blocked").alias("blocked")
    )


def _aggregate_rule_stats(matches: DataFrame) -> DataFrame:
    """Aggregate the counts of matching token sets into per-rule support and confidence.

    A longer rule matches a subset of the same token sets, so ``ceiling`` bounds its confidence.
    """
    support, urls = F.sum("blocked"), F.sum("urls")
    return matches.groupBy("token", "rule").agg(
        support.alias("support"),
        (urls - support).alias("allowed"),
        (support / urls).alias("confidence"),
        F.max(col("blocked") / col("urls")).alias("ceiling"),
    )


def _is_extendable(options: MiningOptions) -> Column:
    """Check whether an itemset is below ``min_confidence`` but could reach it with more tokens."""
    threshold = options.min_confidence
    return (col("confidence") < threshold) & (col("ceiling") >= threshold)


def _exceeds_basket_size(options: MiningOptions) -> Column:
    return size("tokens") > options.basket_tokens


def _filter_to_seed_tokens(examples: DataFrame, seeds: DataFrame) -> DataFrame:
    """Filter each example's tokens to ``seeds`` and sort them, dropping examples with none left."""
    postings = examples.select("id", "blocked", explode("tokens").alias("token"))
    seed_postings = keep_keys(postings, seeds.select("token"))
    tokens = sort_array(collect_list("token")).alias("tokens")
    return materialize(seed_postings.groupBy("id", "blocked").agg(tokens).drop("id"))


def _mine_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return each itemset found in at least ``min_count`` baskets as a candidate ``rule``."""
    n_baskets = baskets.count()
    fp_growth = FPGrowth(
        itemsCol="tokens",
        minSupport=min(1.0, (min_count - 0.5) / max(n_baskets, 1)),
        numPartitions=choose_partition_count(baskets.sparkSession, n_baskets),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.where(col("freq") >= min_count)
    return materialize(itemsets.select(array_sort("items").alias("rule")))


def _mine_itemsets_levelwise(
    basket_counts: DataFrame, seeds: DataFrame, min_count: int, options: MiningOptions
) -> Iterator[DataFrame]:
    """Yield itemset statistics by size, covering all minimal rules that match a long blocked URL.

    An itemset is pruned if it matches the same number of allowed URLs with one token removed: any
    rule extending it would have at least the same confidence without that token.
    """
    blocked = basket_counts.where(col("blocked") > 0).withColumn(
        "is_long", _exceeds_basket_size(options)
    )
    if blocked.where("is_long").isEmpty():
        return
    parents = seeds
    while not parents.isEmpty():
        candidates = _extend_itemsets(parents, blocked, min_count)
        stats = _aggregate_rule_stats(
            _match_rules(basket_counts, _build_inverted_index(candidates, seeds))
        ).join(candidates, "rule")
        itemsets = materialize(
            stats.where("allowed < stem_allowed").drop("stem_allowed")
        )
        yield itemsets
        parents = itemsets.where(_is_extendable(options))


def _extend_itemsets(
    parents: DataFrame, blocked: DataFrame, min_count: int
) -> DataFrame:
    """Extend ``parents`` by one token, keeping frequent itemsets that occur in a long URL.

    A candidate ``rule`` is kept only if every subset with one token removed is in ``parents``
    (Apriori pruning). ``stem_allowed`` is the minimum allowed URL count among those subsets.
    """
    extension_tokens = F.filter("tokens", lambda token: token > element_at("rule", -1))
    frequent = materialize(
        _match_rules(blocked, parents.select("token", "rule"))
        .select("rule", "blocked", "is_long", explode(extension_tokens).alias("added"))
        .groupBy(concat("rule", array("added")).alias("rule"))
        .agg(((F.sum("blocked") >= min_count) & bool_or("is_long")).alias("is_wanted"))
        .where("is_wanted")
    )
    subsets = transform("rule", lambda token: array_remove("rule", token))
    rule_subsets = frequent.select("rule", explode(subsets).alias("stem"))
    return materialize(
        lookup_small(
            rule_subsets, parents.select(col("rule").alias("stem"), "allowed"), "stem"
        )
        .groupBy("rule")
        .agg(count("*").alias("n_stems"), F.min("allowed").alias("stem_allowed"))
        .where(col("n_stems") == size("rule"))
        .drop("n_stems")
    )


def _build_inverted_index(itemsets: DataFrame, token_stats: DataFrame) -> DataFrame:
    """Index each rule by its rarest token."""
    tokens = itemsets.select("rule", explode("rule").alias("token"))
    postings = lookup_small(tokens, token_stats.select("token", "support"), "token")
    rarest_token = F.min(struct("support", "token"))["token"]
    return materialize(postings.groupBy("rule").agg(rarest_token.alias("token")))


def _match_rules(df: DataFrame, index: DataFrame) -> DataFrame:
    """Join each row to the indexed rules that are subsets of its ``tokens``."""
    probes = df.withColumn("token", explode("tokens"))
    candidates = lookup_small(probes, index, "token")
    return candidates.where(
        forall("rule", lambda token: array_contains("tokens", token))
    )
