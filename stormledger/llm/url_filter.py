"""Allow or block pages by URL, using a curated list first and then association rules.

FP-growth finds frequent itemsets of URL tokens in the blocked examples. Itemsets with enough
support and confidence become rules, which are matched through an inverted index. Each rule is
indexed by its rarest token (its anchor), so a URL is only checked against rules it could match.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from stormledger.llm import columns
from stormledger.llm.scratch import literal_table, stored
from stormledger.operators.joins import skew_safe_join
from stormledger.operators.reports import union_all

ALLOW, BLOCK = "allow", "block"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class MiningSettings:
    """Thresholds for association rule mining.

    A rule must match a ``min_support`` fraction of the blocked examples, and no fewer than
    ``min_examples`` of them.

    FP-growth enumerates every subset of a frequent itemset, so URLs with more than
    ``basket_tokens`` frequent tokens are mined level-wise instead. This produces the same rules
    and does not limit their length.
    """

    min_support: float = 0.005
    min_examples: int = 5
    min_confidence: float = 0.9
    basket_tokens: int = 12


def _url() -> Column:
    return coalesce(col("url").cast("string"), lit("")).alias("url")


def url_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``), lowercasing A-Z."""
    return translate(
        regexp_extract(url, _URL_PARTS, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )


def url_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return regexp_extract(url, _URL_PARTS, 2)


def url_tokens(url: Column) -> Column:
    """Extract a URL's distinct lowercase alphanumeric tokens, each tagged like ``host:example``."""

    def extract_tagged_tokens(tag: str, group: int) -> Column:
        component = lower(regexp_extract(url, _URL_PARTS, group))
        words = regexp_extract_all(component, lit(r"[\p{L}\p{N}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{tag}:"), word))

    return array_distinct(
        concat(
            extract_tagged_tokens("host", 1),
            extract_tagged_tokens("path", 2),
            extract_tagged_tokens("query", 3),
        )
    )


def build_url_rules(spark: SparkSession, verdicts: dict[str, str]) -> DataFrame:
    """Build (``rule``, ``verdict``) rows from a small dict like ``{"example.com/ads/": BLOCK}``."""
    entries = [{"rule": rule, "verdict": verdict} for rule, verdict in verdicts.items()]
    return literal_table(spark, entries, "rule string, verdict string")


def _look_up(urls: DataFrame, curated_rules: DataFrame) -> DataFrame:
    """Return each distinct ``url`` with its longest matching curated ``rule`` and ``verdict``."""
    entries = curated_rules.filter("rule IS NOT NULL AND verdict IS NOT NULL").select(
        "rule",
        "verdict",
        substring_index("rule", "/", 1).alias("domain"),
        regexp_extract("rule", "(?s)/.*", 0).alias("prefix"),
    )
    max_depth = entries.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    host = col("host")
    domains = array(
        *(substring_index(host, ".", -depth) for depth in range(1, max_depth + 1))
    )
    url_domains = urls.withColumn("host", url_host(col("url"))).select(
        "url", explode(array_distinct(domains)).alias("domain")
    )
    priority = struct(length("rule"), length("domain"), "verdict", "rule")
    match_priority = when(url_path(col("url")).startswith(col("prefix")), priority)
    return (
        skew_safe_join(url_domains, entries, ["domain"], "left")
        .groupBy("url")
        .agg(F.max(match_priority).alias("best"))
        .select("url", "best.rule", "best.verdict")
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every rule whose ``items`` are a subset of the row's ``tokens``."""
    postings = skew_safe_join(
        baskets.withColumn("anchor", explode("tokens")), rules, ["anchor"]
    )
    return postings.filter(size(array_except("items", "tokens")) == 0)


def _build_baskets(postings: DataFrame) -> DataFrame:
    items = sort_array(collect_list("token")).alias("items")
    return stored(postings.groupBy("url", "blocked").agg(items).drop("url"), "baskets")


def _fp_growth_itemsets(baskets: DataFrame, min_count: int) -> Iterator[DataFrame]:
    """Yield frequent itemsets using FP-growth, if there are at least ``min_count`` baskets."""
    if (n_baskets := baskets.count()) >= min_count:
        itemsets = (
            FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
        )
        yield itemsets.select(array_sort("items").alias("items"))


def _prune_redundant_itemsets(itemsets: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Keep k-itemsets whose (k-1)-subsets are all in ``prev_level`` and match more allowed URLs.

    A token that excludes no allowed URL cannot raise the confidence of an itemset or its supersets.
    """
    subsets = transform("items", lambda token: array_remove("items", token))
    prev_level = prev_level.select(
        col("items").alias("part"), col("allowed").alias("part_allowed")
    )
    return (
        skew_safe_join(
            itemsets.withColumn("part", explode(subsets)), prev_level, ["part"]
        )
        .filter("allowed < part_allowed")
        .groupBy(*itemsets.columns)
        .count()
        .filter(col("count") == size("items"))
        .drop("count")
    )


def _level_wise_itemsets(
    baskets: DataFrame, min_count: int, min_confidence: float
) -> Iterator[DataFrame]:
    """Yield the frequent itemsets of each length, Apriori-style.

    Each level extends the itemsets still below ``min_confidence`` with a token that sorts later.
    """
    prefixes = baskets.groupBy(col("items").alias("later")).agg(
        count_if("blocked").alias("support"), count_if(~col("blocked")).alias("allowed")
    )
    prefixes = prefixes.withColumn("items", array())
    frontier = None
    totals = [F.sum(name).alias(name) for name in ("support", "allowed")]
    while frontier is None or not frontier.isEmpty():
        extended = prefixes.select(
            "*", posexplode("later").alias("at", "token")
        ).select(
            concat("items", array("token")).alias("items"),
            F.slice("later", col("at") + 2, size("later")).alias("later"),
            "support",
            "allowed",
        )
        level = (
            extended.groupBy("items").agg(*totals).filter(col("support") >= min_count)
        )
        if frontier is not None:
            level = _prune_redundant_itemsets(level, frontier)
        level = stored(level, "url-level")
        yield level.select("items")
        frontier = level.filter(expr("support / (support + allowed)") < min_confidence)
        prefixes = skew_safe_join(extended, frontier.select("items"), ["items"], "semi")


def _frequent_itemsets(
    postings: DataFrame, min_count: int, settings: MiningSettings
) -> Iterator[DataFrame]:
    """Mine short baskets with FP-growth and the tokens of long baskets level-wise.

    Every frequent itemset is either frequent in the short baskets alone or made up entirely of
    tokens that occur in long baskets.
    """
    baskets = _build_baskets(postings.filter("blocked"))
    is_long = size("items") > settings.basket_tokens
    yield from _fp_growth_itemsets(baskets.filter(~is_long), min_count)
    long_basket_tokens = (
        baskets.filter(is_long).select(explode("items").alias("token")).distinct()
    )
    if not long_basket_tokens.isEmpty():
        filtered_baskets = _build_baskets(
            skew_safe_join(postings, long_basket_tokens, ["token"], "semi")
        )
        yield from _level_wise_itemsets(
            filtered_baskets, min_count, settings.min_confidence
        )


def _candidates(
    examples: DataFrame, min_count: int, settings: MiningSettings
) -> DataFrame:
    """Return the frequent itemsets of blocked URLs with their anchor tokens.

    A token that is a rule on its own is excluded from larger itemsets, which would be redundant.
    """
    postings = examples.select("url", "blocked", explode("tokens").alias("token"))
    token_counts = postings.groupBy("token").agg(
        count("*").alias("urls"), count_if("blocked").alias("support")
    )
    frequent_tokens = stored(
        token_counts.filter(col("support") >= min_count), "url-tokens"
    )

    is_rule = col("support") / col("urls") >= settings.min_confidence
    singletons = frequent_tokens.filter(is_rule).select(array("token").alias("items"))
    non_rule_postings = skew_safe_join(
        postings, frequent_tokens.filter(~is_rule), ["token"]
    )
    itemsets = union_all(
        [singletons, *_frequent_itemsets(non_rule_postings, min_count, settings)]
    )
    itemset_tokens = itemsets.withColumn("token", explode("items"))
    rarest_token = F.min(struct("urls", "token"))["token"].alias("anchor")
    candidates = (
        skew_safe_join(itemset_tokens, frequent_tokens, ["token"])
        .groupBy("items")
        .agg(rarest_token)
    )
    return stored(candidates, "url-itemsets")


def mine_block_rules(
    examples: DataFrame, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine block rules (``items``, ``anchor``, ``support``, ``confidence``) from ``examples``.

    Examples are deduplicated by ``url``, with ``blocked`` set by a strict majority of the non-null
    labels. Supersets of other rules are pruned. The result is empty if no example is blocked.
    """
    labels_by_url = (
        examples.filter(col("blocked").isNotNull())
        .select(_url(), "blocked")
        .groupBy("url")
    )
    examples = labels_by_url.agg(
        (avg(col("blocked").cast("int")) > 0.5).alias("blocked")
    )
    examples = stored(
        examples.withColumn("tokens", url_tokens(col("url"))), "url-examples"
    )
    n_blocked = examples.filter("blocked").count()
    min_count = max(
        1, settings.min_examples, math.ceil(settings.min_support * n_blocked)
    )
    candidates = _candidates(examples, min_count, settings)

    support = count_if("blocked")
    matches = _match_rules(examples, candidates).groupBy("items", "anchor")
    rules = matches.agg(
        support.alias("support"), (support / count("*")).alias("confidence")
    )
    rules = stored(
        rules.filter(col("confidence") >= settings.min_confidence), "url-rules"
    )
    subset_pairs = _match_rules(rules.select(col("items").alias("tokens")), rules)
    supersets = subset_pairs.filter(size("items") < size("tokens")).select(
        col("tokens").alias("items")
    )
    return stored(rules.join(supersets, "items", "anti"), "pruned-url-rules")


def classify_urls(
    pages: DataFrame,
    curated_rules: DataFrame,
    labels: DataFrame,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``mined_rule`` and ``confidence`` columns.

    Each row of ``curated_rules`` has a ``rule``, such as ``example.com/ads/``, and a ``verdict``.
    A rule matches its host and all subdomains by path prefix. The longest match takes precedence;
    ties prefer the longer host, then the block verdict. Unmatched pages are blocked if a mined
    rule matches, and the highest-confidence rule is reported. Rules are mined from the URLs that
    match a curated rule and, for all other URLs, from ``labels`` (``url``, ``blocked``).

    A null URL or one without ``://`` has an empty host and path and is allowed. Duplicate rows get
    the same verdict, and existing columns with the names above are replaced.
    """
    labels = labels.select(_url(), "blocked")
    all_urls = pages.select(_url()).unionByName(labels.select("url"))
    urls = stored(_look_up(all_urls, curated_rules), "listed-urls")
    unmatched_urls = urls.filter(col("rule").isNull()).select("url")
    curated_matches = urls.filter(col("rule").isNotNull())
    examples = curated_matches.select(
        "url", (col("verdict") == BLOCK).alias("blocked")
    ).unionByName(skew_safe_join(labels, unmatched_urls, ["url"], "semi"))
    mined_rules = mine_block_rules(examples, settings)

    priority = struct(
        "confidence", "support", array_join("items", " ").alias("mined_rule")
    )
    mined_matches = (
        _match_rules(
            unmatched_urls.withColumn("tokens", url_tokens(col("url"))), mined_rules
        )
        .groupBy("url")
        .agg(F.max(priority).alias("best"))
        .select(
            "url", lit(BLOCK).alias("verdict"), "best.mined_rule", "best.confidence"
        )
    )
    verdicts = curated_matches.unionByName(mined_matches, allowMissingColumns=True)
    classified = skew_safe_join(
        pages.select(columns.row_struct(), _url()), verdicts, ["url"], "left"
    )
    classified = classified.withColumns(
        {
            "host": url_host(col("url")),
            "path": url_path(col("url")),
            "verdict": coalesce("verdict", lit(ALLOW)),
        }
    )
    return columns.unpack_row_struct(
        classified, "host", "path", "rule", "verdict", "mined_rule", "confidence"
    )
