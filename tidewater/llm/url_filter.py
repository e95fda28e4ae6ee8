"""URL filters: stated rules for hosts and paths, and token combinations mined from labelled pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written


def host_of(url: Column) -> Column:
    """Text between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), upper, upper.lower())


def path_of(url: Column) -> Column:
    """Text after the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def stated_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """Longest rule (``host/path``) that fits the host or a parent domain of it and begins the path; null if none does."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def tokens_of(host: Column, path: Column) -> Column:
    """Distinct domain labels and path words of a URL; numbers say nothing about other pages."""
    return F.array_distinct(F.concat(
        F.transform(F.regexp_extract_all(host, F.lit("([^.]+)"), 1), lambda t: F.concat(F.lit("."), t)),
        F.transform(F.regexp_extract_all(F.lower(path), F.lit("([a-z][a-z0-9-]+)"), 1), lambda t: F.concat(F.lit("/"), t))))


def mine_rules(labelled: DataFrame, min_pages: int = 30, min_confidence: float = 0.8, min_lift: float = 2.0) -> DataFrame:
    """Token combinations (``tokens``) that mark bad pages, each with the rarest of its tokens as ``anchor``.

    ``labelled`` has ``tokens`` and ``bad``.  A combination must occur in
    ``min_pages`` bad pages, however large the table, and be bad in
    ``min_confidence`` of its own pages.  It must also be bad ``min_lift`` times
    as often as pages are overall or, as that can't be where most pages are bad,
    good ``min_lift`` times less often.  Tokens that mark bad pages alone are
    left out of combinations, to which they add nothing.  Pages that are all
    good or all bad give no rules.
    """
    pages = written(labelled.where(F.size("tokens") > 0).select("tokens", "bad"), "url-baskets")
    none = pages.sparkSession.createDataFrame([], "anchor string, tokens array<string>")
    count, bad = pages.agg(F.count("*"), F.count_if("bad")).first()
    if bad < min_pages or bad == count:
        return none
    share = bad / count
    least = max(min_confidence, min(min_lift * share, 1 - (1 - share) / min_lift))
    marks = F.col("n_bad") >= least * F.col("n")
    tokens = (pages.select(F.explode("tokens").alias("token"), "bad").groupBy("token")
              .agg(F.count("*").alias("n"), F.count_if("bad").alias("n_bad")).where(F.col("n_bad") >= min_pages))
    tokens = written(tokens, "url-tokens")
    alone = tokens.where(marks).select(F.col("token").alias("anchor"), F.array("token").alias("tokens"))

    numbered = pages.where("bad").withColumn("page", F.monotonically_increasing_id())
    open_ = written(numbered.select("page", F.explode("tokens").alias("token")).join(tokens.where(~marks).select("token"), "token"), "url-open-tokens")
    # Tokens found in exactly the same bad pages are one item, or a URL pattern of n words would give 2^n combinations.
    places = F.struct(F.count("*"), *[F.bit_xor(F.xxhash64("page", F.lit(seed))) for seed in (1, 2)])
    items = written(open_.groupBy("token").agg(places.alias("places")).groupBy("places").agg(F.min("token").alias("item"), F.collect_list("token").alias("members"))
                    .drop("places"), "url-items")
    baskets = written(open_.join(items.select(F.col("item").alias("token")), "token").groupBy("page").agg(F.collect_list("token").alias("items")), "url-open-baskets")
    count = baskets.count()
    if count < min_pages:
        return alone
    frequent = FPGrowth(itemsCol="items", minSupport=(min_pages - 0.5) / count).fit(baskets).freqItemsets  # rounded up to min_pages
    sets = (frequent.select("items", F.col("freq").alias("n_bad"), F.explode("items").alias("item")).join(items, "item")
            .groupBy("items", "n_bad").agg(F.sort_array(F.flatten(F.collect_list("members"))).alias("tokens")).where(F.size("tokens") > 1))
    sets = (sets.select("*", F.explode("tokens").alias("token")).join(tokens.select("token", "n"), "token")
            .groupBy("tokens", "n_bad").agg(F.min(F.struct("n", "token"))["token"].alias("anchor")))
    sets = written(sets, "url-combinations")
    good = (pages.where("not bad").select(F.col("tokens").alias("_page"), F.explode("tokens").alias("anchor")).join(sets, "anchor")
            .where(F.size(F.array_except("tokens", "_page")) == 0).groupBy("tokens").agg(F.count("*").alias("n_good")))
    together = sets.join(good, "tokens", "left").withColumn("n", F.col("n_bad") + F.coalesce("n_good", F.lit(0)))
    rules = written(together.where(marks).select("anchor", "tokens"), "url-candidate-rules")
    # A rule that holds all tokens of a shorter one blocks nothing more.
    shorter = rules.select("anchor", F.col("tokens").alias("_shorter"))
    longer = (rules.select("tokens", F.explode("tokens").alias("anchor")).join(shorter, "anchor")
              .where((F.size("_shorter") < F.size("tokens")) & (F.size(F.array_except("_shorter", "tokens")) == 0)).select("tokens").distinct())
    return written(alone.union(rules.join(longer, "tokens", "left_anti").select("anchor", "tokens")), "url-rules")


def matched_urls(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Distinct ``url`` of ``urls`` (``url``, ``tokens``) that hold all tokens of a rule, found through the rules' anchors."""
    return (urls.select("url", "tokens", F.explode("tokens").alias("anchor"))
            .join(rules.withColumnRenamed("tokens", "_rule"), "anchor")
            .where(F.size(F.array_except("_rule", "tokens")) == 0).select("url").distinct())


def judge_urls(pages: DataFrame, labels: DataFrame, block: Sequence[str], allow: Sequence[str], key: str = "page_id",
               url: str = "url") -> DataFrame:
    """``key``, ``host``, ``path``, ``rule`` and ``verdict`` (``allow`` or ``block``) of each page.

    Stated rules decide first, the longest that fits.  All other pages are
    blocked if they match a mined token combination.  ``labels`` has ``key``
    and ``bad``.  Null URLs and URLs without ``://`` have no tokens and are allowed.
    """
    parsed = pages.select(F.col(key), F.col(url).alias("url"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    parsed = parsed.withColumn("rule", stated_rule(F.col("host"), F.col("path"), [*block, *allow]))
    urls = parsed.select(key, "url", "rule", tokens_of(F.col("host"), F.col("path")).alias("tokens"))
    rules = mine_rules(urls.join(labels, key).select("tokens", "bad"))
    mined = matched_urls(urls.where("rule is null"), rules).withColumn("_mined", F.lit(True))
    verdict = (F.when(F.col("rule").isin(list(block)), "block").when(F.col("rule").isNotNull(), "allow")
               .when(F.col("_mined"), "block").otherwise("allow"))
    return parsed.join(mined, "url", "left").select(key, "host", "path", "rule", verdict.alias("verdict"))
