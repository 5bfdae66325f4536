"""URL filtering with a site allowlist/blocklist, falling back to association rules mined from labelled URLs.

FP-growth finds itemsets of URL tokens that frequently co-occur with a verdict. Those with enough support and
confidence become rules. A URL is matched through an inverted index: its tokens are joined to the rules that
contain them, a rule matches when all its tokens are present, and the strongest match determines the verdict.
"""

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketweave import settings
from basketweave.llm.steps import store
from basketweave.llm.words import lower_ascii, extract_words
from basketweave.operators.groups import broadcast_or_salted_join, join_lookup
from basketweave.sources.workspace import Snapshot

ALLOW, BLOCK = "allow", "block"

# Captures the host, path and query after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_LETTERS_PATTERN = r"\p{L}+"

# Maximum basket size for FP-growth, which enumerates all 2**n subsets of n items. For wider baskets, the few required
# itemsets are counted directly. This only affects performance, not the mined rules.
_WIDEST_GROWN = 11


class SiteRule(NamedTuple):
    """A verdict for a lower-case host and all its subdomains, where the path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


def apply_site_rules(pages_df: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` for each row.

    ASCII letters in the host are lowercased. Host and path are empty if the URL is null or has no ``://``. Rule and
    verdict are null if no rule matches. Ties in length go to the first rule listed.
    """
    host, path = F.col("host"), F.col("path")
    match_exprs = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )
    parsed_df = pages_df.select(
        "page_id",
        "url",
        lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    return parsed_df.select(
        "*",
        longest_match["rule"].alias("rule"),
        longest_match["verdict"].alias("verdict"),
    )


def mine_url_rules(
    labelled_df: DataFrame,
    *,
    min_support: float = 0.01,
    min_urls: int = 3,
    min_confidence: float = 0.95,
    rule_tokens: int = 3,
) -> DataFrame:
    """Mine rules (``tokens``, ``verdict``, ``confidence``, ``support``) from rows of ``url`` and ``verdict``.

    Tokens are the runs of letters in host, path and query, such as ``host:casino``. A rule has at most
    ``rule_tokens`` tokens and must hold for at least ``min_urls`` URLs and a ``min_support`` fraction of all
    labelled URLs. It is pruned if a rule with a subset of its tokens is at least as strong.

    Rows without a verdict are ignored, and a URL counts once per verdict. Unlabelled input produces no rules.
    """
    distinct_df = (
        labelled_df.where(F.col("verdict").isin(ALLOW, BLOCK))
        .select("url", "verdict")
        .distinct()
    )
    examples = store(
        distinct_df.select(
            F.monotonically_increasing_id().alias("example"), "verdict", _tokenize_url()
        )
    )
    min_count = max(math.ceil(round(min_support * examples.rows, 9)), min_urls, 1)
    postings_df = examples.frame.select(
        "example", "verdict", F.explode("tokens").alias("token")
    )
    verdict_counts = [
        F.count_if(F.col("verdict") == verdict).alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    frequent_tokens = store(
        postings_df.groupBy("token")
        .agg(F.count("*").alias("urls"), *verdict_counts)
        .where(F.col("urls") >= min_count)
    )

    # A token with a single verdict already has 100% confidence, so adding tokens cannot strengthen its rule.
    has_single_verdict = F.least(ALLOW, BLOCK) == 0
    single_verdict_df = frequent_tokens.frame.where(has_single_verdict).select(
        F.array("token").alias("tokens"), "urls", ALLOW, BLOCK
    )
    mixed_verdict_df = broadcast_or_salted_join(
        postings_df, frequent_tokens, ["token"], ["example"]
    ).where(~has_single_verdict)
    items = F.array_append(F.collect_list("token"), F.col("verdict")).alias("items")
    baskets = store(
        mixed_verdict_df.groupBy("example", "verdict").agg(items),
        wide=F.count_if(_is_wide()),
    )

    exploded_verdicts = F.explode(
        F.create_map(F.lit(ALLOW), ALLOW, F.lit(BLOCK), BLOCK)
    ).alias("verdict", "holds")
    candidates_df = (
        _count_token_itemsets(baskets, min_count, rule_tokens)
        .unionByName(single_verdict_df)
        .select("tokens", "urls", exploded_verdicts)
    )
    confidence = F.try_divide("holds", "urls")
    support = F.col("holds") / max(examples.rows, 1)
    strong_rules_df = candidates_df.where(
        (F.col("holds") >= min_count) & (confidence >= min_confidence)
    )
    rules_df = store(
        strong_rules_df.select(
            "tokens",
            "verdict",
            confidence.alias("confidence"),
            support.alias("support"),
        )
    ).frame
    best_matches_df = _match_strongest_rules(
        rules_df.select(F.col("tokens").alias("key"), "tokens").distinct(), rules_df
    )
    return store(
        best_matches_df.where(F.col("key") == F.col("match.tokens"))
        .select("match.*")
        .select(rules_df.columns)
    ).frame


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, site_rules: Sequence[SiteRule] = ()
) -> DataFrame:
    """Assign each page a ``verdict`` from its site rule, falling back to its strongest mined rule, then to allow.

    The strongest rule has the highest confidence, then support, then the fewest tokens. Returns ``page_id``,
    ``host``, ``path``, the site ``rule`` and ``verdict``, plus ``matched_tokens`` and ``confidence`` when a mined
    rule was applied. A null or malformed URL has no tokens and is allowed. Duplicate rows and null ids are
    preserved, and other columns are ignored.
    """
    site_verdicts_df = apply_site_rules(pages_df, site_rules).withColumn(
        "key", F.unhex(F.sha2("url", 256))
    )
    unmatched_df = (
        site_verdicts_df.where(F.isnull("rule"))
        .select("key", "url")
        .distinct()
        .select("key", _tokenize_url())
    )
    return join_lookup(
        site_verdicts_df,
        _match_strongest_rules(unmatched_df, rules_df),
        ["key"],
        "left",
    ).select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", "match.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join("match.tokens", " ").alias("matched_tokens"),
        "match.confidence",
    )


def _count_token_itemsets(
    baskets: Snapshot, min_count: int, max_tokens: int
) -> DataFrame:
    """Count the ``urls`` containing each itemset of ``tokens``, in total and per verdict.

    Counts of at least ``min_count`` are exact: the FP-growth threshold is lowered by the number of wide baskets.
    """
    num_wide = baskets.measures["wide"]
    prefixes_df = baskets.frame.where(_is_wide()).select(
        F.slice("items", 1, 0).alias("items"), F.col("items").alias("rest")
    )
    itemsets_df = prefixes_df.select("items", F.lit(1).alias("freq")).limit(0)
    for _ in range(max_tokens + 1 if num_wide else 0):
        exploded_df = prefixes_df.select("*", F.posexplode("rest").alias("at", "item"))
        remaining_items = F.slice("rest", F.col("at") + 2, F.size("rest"))
        prefixes_df = exploded_df.select(
            F.array_append("items", F.col("item")).alias("items"),
            remaining_items.alias("rest"),
        )
        itemsets_df = itemsets_df.union(prefixes_df.select("items", F.lit(1)))
    if num_narrow := baskets.rows - num_wide:
        min_support = min((max(min_count - num_wide, 1) - 0.5) / num_narrow, 1.0)
        fp_growth = FPGrowth(
            minSupport=min_support,
            numPartitions=settings.SHUFFLE_PARTITIONS.of(itemsets_df),
        )
        itemsets_df = itemsets_df.union(
            fp_growth.fit(baskets.frame.where(~_is_wide())).freqItemsets
        )

    tokens = F.sort_array(F.array_except("items", F.lit([ALLOW, BLOCK]))).alias(
        "tokens"
    )
    conditions = {"urls": F.size("tokens") == F.size("items")}
    conditions |= {
        verdict: F.array_contains("items", verdict) for verdict in (ALLOW, BLOCK)
    }
    counts = [
        F.sum(F.when(condition, F.col("freq")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return (
        itemsets_df.select("*", tokens)
        .where(F.size("tokens").between(1, max_tokens))
        .groupBy("tokens")
        .agg(*counts)
    )


def _is_wide() -> Column:
    return F.size("items") > _WIDEST_GROWN


def _match_strongest_rules(baskets_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the strongest rule as ``match`` for each distinct ``key`` whose ``tokens`` match at least one rule."""
    ranking_struct = F.struct(
        "confidence",
        "support",
        (-F.size("tokens")).alias("brevity"),
        "verdict",
        "tokens",
    )
    inverted_index = store(
        rules_df.distinct().select(
            F.explode("tokens").alias("token"), ranking_struct.alias("match")
        )
    )
    postings_df = broadcast_or_salted_join(
        baskets_df.select("key", F.explode("tokens").alias("token")),
        inverted_index,
        ["token"],
        ["key"],
    )
    matches_df = (
        postings_df.groupBy("key", "match")
        .count()
        .where(F.col("count") == F.size("match.tokens"))
    )
    return matches_df.groupBy("key").agg(F.max("match").alias("match"))


def _extract_url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PATTERN, group)


def _tokenize_url() -> Column:
    def extract_tokens(prefix: str, group: int) -> Column:
        return F.transform(
            extract_words(lower_ascii(_extract_url_part(group)), _LETTERS_PATTERN),
            lambda word: F.concat(F.lit(prefix), word),
        )

    return F.array_distinct(
        F.concat(
            extract_tokens("host:", 1),
            extract_tokens("path:", 2),
            extract_tokens("query:", 3),
        )
    ).alias("tokens")
