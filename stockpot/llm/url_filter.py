"""URL filtering with a curated site list, falling back to association rules for unlisted URLs.

FP-growth mines the itemsets of URL tokens associated with a label. After pruning, rules are stored
in an inverted index keyed by their rarest token, so a URL is tested only against rules whose
rarest token it contains.

FP-growth enumerates every subset of a frequent basket, so one frequent long URL would make it
intractable. Long URLs are therefore stripped of tokens that provably cannot be in a multi-token
rule, and those that remain long have their small itemsets enumerated directly. Support and
confidence are computed on the full URLs.
"""

import math
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    bit_get,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    flatten,
    forall,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from stockpot.functions.columns import with_pushdown_barrier
from stockpot.llm.columns import lower_ascii
from stockpot.llm.relational import skew_join
from stockpot.runtime.storage import materialize

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.01
MIN_URLS = 3
MIN_CONFIDENCE = 0.95
MAX_RULE_TOKENS = 3
BASKET_TOKENS = 12

_LABEL = "label:"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


class SiteRule(NamedTuple):
    """A verdict for URLs on a host or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PATTERN, group_index)


def url_tokens() -> Column:
    """Return the distinct letter runs in ``url``, lowercased and prefixed with host, path or query."""

    def tokenize(group_index: int, prefix: str) -> Column:
        tokens = regexp_extract_all(
            lower_ascii(_extract_url_part(group_index)), lit(r"\p{L}+"), 0
        )
        return transform(tokens, lambda token: concat(lit(prefix), token))

    return array_distinct(
        concat(tokenize(1, "host:"), tokenize(2, "path:"), tokenize(3, "query:"))
    )


def apply_site_rules(pages: DataFrame, site_rules: Sequence[SiteRule]) -> DataFrame:
    """Return ``page_id``, ``url``, ``host``, ``path``, ``rule`` and ``label`` for each page.

    The longest matching rule applies, with ties broken by list order. If none matches, ``rule`` and
    ``label`` are null. A null URL, or one without '://', has an empty host and path.
    """
    host, path = col("host"), col("path")

    def match_rule(rule: SiteRule) -> Column:
        is_match = concat(lit("."), host).endswith(f".{rule.host}") & path.startswith(
            rule.path
        )
        return when(is_match, lit([rule.host + rule.path, rule.verdict]))

    longest_first = sorted(site_rules, key=lambda rule: -len(rule.host + rule.path))
    best_match = coalesce(
        *map(match_rule, longest_first), lit(None).cast("array<string>")
    )
    return pages.select(
        "page_id",
        "url",
        lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    ).withColumns({"rule": best_match[0], "label": best_match[1]})


def _prune_redundant_rules(rules: DataFrame) -> DataFrame:
    """Drop rules where a proper token subset gives the same verdict with no less confidence."""
    subset_masks = sequence(lit(1), expr("shiftleft(1, size(tokens)) - 2"))
    subset = F.filter("tokens", lambda _, i: bit_get("choice", i) == 1)
    general_rules = rules.select(
        col("tokens").alias("part"),
        "verdict",
        col("confidence").alias("part_confidence"),
    )
    redundant_rules = (
        rules.filter(size("tokens") > 1)
        .withColumn("choice", explode(subset_masks))
        .withColumn("part", subset)
        .join(general_rules, ["part", "verdict"])
        .filter(col("part_confidence") >= col("confidence"))
    )
    return rules.join(redundant_rules, ["tokens", "verdict"], "left_anti")


def _with_rarest_token(itemsets: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the rarest of each row's ``tokens`` as ``anchor``, its key in the inverted index."""
    exploded = itemsets.withColumn("token", explode("tokens"))
    return (
        skew_join(exploded, vocabulary.select("token", "freq"), "token", "tokens")
        .groupBy(*itemsets.columns)
        .agg(min_by("token", struct("freq", "token")).alias("anchor"))
    )


def _look_up(urls: DataFrame, itemsets: DataFrame, posting: Column) -> DataFrame:
    """Return one row per URL and ``match``, a posting whose tokens are all in the URL's ``held``."""
    inverted_index = itemsets.groupBy("anchor").agg(
        collect_list(posting).alias("postings")
    )
    tokens = col("held")
    matching_postings = F.filter(
        "postings",
        lambda entry: forall(entry.tokens, lambda t: array_contains(tokens, t)),
    )
    probes = urls.withColumn("anchor", explode(tokens))
    return skew_join(probes, inverted_index, "anchor", "key").withColumn(
        "match", explode(matching_postings)
    )


def _aggregate_rule_support(occurrences: DataFrame, min_count: int) -> DataFrame:
    """Aggregate rows of URL ``key``, ``label`` and ``tokens`` into rules with support and confidence.

    ``freq`` counts the URLs with these tokens across all labels, and ``holders`` hashes their keys.
    """
    itemset_window = Window.partitionBy("tokens")
    return (
        occurrences.groupBy("tokens", col("label").alias("verdict"))
        .agg(count("*").alias("urls"), bit_xor(xxhash64("key")).alias("holders"))
        .withColumn("freq", F.sum("urls").over(itemset_window))
        .withColumn("holders", bit_xor("holders").over(itemset_window))
        .filter(col("urls") >= min_count)
        .withColumn("confidence", col("urls") / col("freq"))
    )


def _group_candidate_tokens(urls: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Group each URL's frequent tokens with confidence below 1 into equivalence classes (``twins``).

    Tokens are equivalent if they occur in exactly the same URLs. A multi-token rule would be
    redundant if it had two equivalent tokens, or a token that determines the label on its own.
    """
    exploded = urls.select("key", "label", explode("held").alias("token"))
    return (
        skew_join(exploded, vocabulary.filter("doubtful"), "token", "key")
        .groupBy("key", "label", "holders")
        .agg(sort_array(collect_list("token")).alias("twins"))
        .groupBy("key", "label")
        .agg(sort_array(collect_list("twins")).alias("twins"))
    )


def _mine_itemsets_fp_growth(
    urls: DataFrame, min_count: int, max_tokens: int
) -> DataFrame:
    """Use FP-growth to find itemsets that occur in at least ``min_count`` URLs with one label."""
    label_item = concat(lit(_LABEL), "label")
    baskets = urls.select(array_append("held", label_item).alias("items"))
    model = FPGrowth(
        minSupport=min((min_count - 0.5) / max(baskets.count(), 1), 1.0),
        numPartitions=int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    ).fit(baskets)
    tokens = sort_array(F.filter("items", lambda item: ~item.startswith(_LABEL)))
    return (
        model.freqItemsets.withColumn("tokens", tokens)
        .filter(
            (size("tokens") < size("items")) & size("tokens").between(2, max_tokens)
        )
        .select("tokens")
    )


def _enumerate_itemsets(urls: DataFrame, min_count: int, max_tokens: int) -> DataFrame:
    """Enumerate frequent itemsets in long URLs, taking at most one token per equivalence class."""
    distinct_baskets = urls.groupBy("label", "twins").agg(count("*").alias("copies"))
    levels = [distinct_baskets.withColumn("tokens", array().cast("array<string>"))]
    remaining_groups = F.slice("twins", col("no") + 2, size("twins"))
    extended_itemset = sort_array(array_append("tokens", col("token")))
    for _ in range(max_tokens):
        levels.append(
            levels[-1]
            .select("*", posexplode("twins").alias("no", "chosen"))
            .withColumn("token", explode("chosen"))
            .select(
                "label",
                remaining_groups.alias("twins"),
                "copies",
                extended_itemset.alias("tokens"),
            )
        )
    return (
        reduce(DataFrame.unionByName, levels)
        .filter(size("tokens") >= 2)
        .groupBy("tokens", "label")
        .agg(F.sum("copies").alias("urls"))
        .filter(col("urls") >= min_count)
        .select("tokens")
    )


def _candidates(
    urls: DataFrame,
    vocabulary: DataFrame,
    min_count: int,
    max_tokens: int,
    basket_tokens: int,
) -> DataFrame:
    """Return candidate itemsets of two or more ``tokens``, a superset of those in the final rules."""
    is_short = size("held") <= basket_tokens
    reduced = materialize(_group_candidate_tokens(urls.filter(~is_short), vocabulary))
    reduced = reduced.withColumn("held", flatten("twins"))
    short_urls = urls.unionByName(reduced.drop("twins")).filter(is_short)
    long_urls = reduced.filter(~is_short)
    # A frequent itemset occurs in more than `slack` long URLs or at least `min_count - slack` short ones.
    slack = min(long_urls.count(), min_count // 2)
    short_itemsets = _mine_itemsets_fp_growth(short_urls, min_count - slack, max_tokens)
    return materialize(
        short_itemsets.union(
            _enumerate_itemsets(long_urls, slack + 1, max_tokens)
        ).distinct()
    )


def mine_url_rules(
    labelled: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    max_rule_tokens: int = MAX_RULE_TOKENS,
    basket_tokens: int = BASKET_TOKENS,
) -> DataFrame:
    """Mine association rules from ``url`` and ``label``, ignoring rows with a null label.

    A rule has ``tokens``, ``verdict``, ``confidence``, its support count as ``urls`` and its rarest
    token as ``anchor``. Its support must reach both ``min_support`` of the labelled rows and
    ``MIN_URLS``. Duplicate rows all count, and a null URL has no tokens. URLs with more than
    ``basket_tokens`` tokens are treated as long, which affects the query plan but never the rules.
    """
    tokenized = labelled.filter(col("label").isNotNull()).select(
        "label", url_tokens().alias("held")
    )
    urls = materialize(tokenized.withColumn("key", monotonically_increasing_id()))
    min_count = max(math.ceil(min_support * urls.count()), MIN_URLS)
    singletons = urls.withColumn("token", explode("held")).withColumn(
        "tokens", array("token")
    )
    single_token_rules = materialize(_aggregate_rule_support(singletons, min_count))
    vocabulary = single_token_rules.select(
        col("tokens")[0].alias("token"),
        "freq",
        "holders",
        (col("confidence") < 1).alias("doubtful"),
    ).distinct()

    candidates = _candidates(
        urls, vocabulary, min_count, max_rule_tokens, basket_tokens
    )
    matches = _look_up(
        urls, _with_rarest_token(candidates, vocabulary), struct("tokens")
    )
    multi_token_rules = _aggregate_rule_support(
        matches.select("key", "label", "match.tokens"), min_count
    )
    confident_rules = materialize(
        single_token_rules.unionByName(multi_token_rules)
        .filter(col("confidence") >= min_confidence)
        .select("tokens", "verdict", "confidence", "urls")
    )
    return materialize(
        _with_rarest_token(_prune_redundant_rules(confident_rules), vocabulary)
    )


def match_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Return, for each ``key``, the ``best`` rule whose tokens all occur in its ``url``, if any.

    Rules are ranked by confidence, then by support count, then 'block' before 'allow'.
    """
    urls = pages.select("key", with_pushdown_barrier(url_tokens()).alias("held"))
    matches = _look_up(urls, rules, struct("confidence", "urls", "verdict", "tokens"))
    return matches.groupBy("key").agg(F.max("match").alias("best"))


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    mined_rules: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Return ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``page_id`` and ``url``.

    A matching site rule takes precedence, followed by the best mined rule, which is reported in
    ``mined_rule`` and ``confidence``. Unmatched and null URLs get the ``default`` verdict.
    If ``mined_rules`` is not given, rules are mined from the pages labelled by the site rules.
    """
    labelled = apply_site_rules(pages, site_rules).withColumn(
        "key", struct("page_id", "url")
    )
    rules = mine_url_rules(labelled) if mined_rules is None else mined_rules
    matches = match_url_rules(labelled.filter(col("label").isNull()), rules)
    return labelled.join(matches, "key", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        coalesce("label", "best.verdict", lit(default)).alias("verdict"),
        array_join("best.tokens", " ").alias("mined_rule"),
        "best.confidence",
    )
