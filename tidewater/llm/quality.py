"""Quality rules for documents and for the hosts they come from.

Each document is judged by rules on its own text.  Failures are then counted
per host, each host's failure rate is shrunk towards that of all hosts by a
beta prior fitted to them, and documents of hosts that mostly fail go too.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.common import written

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.size(lines) - F.size(F.array_distinct(lines))


def text_measures(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """``docs`` without its text, with ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` instead.

    ``n_repeat_words`` counts the words in windows of ``window`` words that
    occur twice or more in the text.  Windows are compared by 64-bit hashes
    within one text.  Sorting brings equal ones together, so the work on a
    text hardly more than follows its length.  Null and empty texts count 0.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    symbols = sum((F.octet_length(whole) - F.octet_length(F.replace(whole, F.lit(s), F.lit(""))) for s in SYMBOLS), F.lit(0))
    words = docs.withColumns({
        "_words": F.array_remove(F.split(whole, BLANKS), ""),
        "n_symbols": symbols.cast("long"),
        "n_dup_lines": _repeated_lines(whole).cast("long")}).drop(text)
    hashes = words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_hashes": F.when(F.size("_words") >= window, F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("_words") - window, F.lit(0))),
            lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(window)]))).otherwise(F.array().cast("array<bigint>"))}).drop("_words")
    none = F.array().cast("array<struct<hash:bigint,at:int>>")
    in_order = hashes.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
        F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))).otherwise(none)).drop("_hashes")
    places = in_order.withColumn("_places", F.sort_array(F.transform(F.filter(
        "_sorted", lambda x, i: x["hash"].eqNullSafe(F.get("_sorted", i - 1)["hash"]) | x["hash"].eqNullSafe(F.get("_sorted", i + 1)["hash"])),
        lambda x: x["at"]))).drop("_sorted")
    covered = F.transform("_places", lambda x, i: F.least(F.lit(window), F.coalesce(F.get("_places", i + 1) - x, F.lit(window))))
    return places.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("_places")


def prior_strength(n: float, squares: float, hosts: int, overall: float, spread: float) -> float:
    """How many documents the beta prior counts for: infinite if the hosts' rates differ no more than by chance.

    ``n`` documents of ``hosts`` hosts fail at the ``overall`` rate; ``squares``
    sums the hosts' squared sizes, and ``spread`` their squared distances from that
    rate, times their sizes.  What chance alone adds to the spread is taken off.
    """
    chance, room = overall * (1 - overall), n - squares / max(n, 1) - (hosts - 1)
    variance = (spread - (hosts - 1) * chance) / room if room > 0 else 0.0
    return max(0.0, chance / variance - 1) if variance > 1e-12 else math.inf


def failing_hosts(rows: DataFrame, host: str, failed: str, most: float = 0.5) -> DataFrame:
    """Hosts whose shrunk failure rate lies more than ``most`` of the way from the rate of all documents to 1.

    The prior's mean is the rate of all documents and its strength follows from
    how much the hosts' own rates differ beyond chance: the more alike the
    hosts, the less a small one can stand out.  Where most documents fail, a
    host must fail still more often to be blocked.
    """
    hosts = rows.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("_rows"), F.sum(F.col(failed).cast("long")).alias("_failed"))
    rate = F.col("_failed") / F.col("_rows")
    size = F.col("_rows").cast("double")
    n, squares, count, bad, rates = hosts.agg(F.sum(size), F.sum(size * size), F.count("*"), F.sum("_failed"), F.sum(size * rate * rate)).first()
    if not bad:
        return hosts.where("false").select(host)
    mean = bad / n
    strength = prior_strength(n, squares, count, mean, rates - n * mean * mean)
    if math.isinf(strength):
        return hosts.where("false").select(host)
    return hosts.where((F.col("_failed") + mean * strength) / (F.col("_rows") + strength) > mean + most * (1 - mean)).select(host)


def judge_documents(docs: DataFrame, key: str = "doc_id", host: str = "source", text: str = "text", least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """``key``, the measures of ``text_measures``, ``base_failed`` and ``kept`` for every row.

    A text fails with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of its words in repeated windows.  A document is
    kept if its text passes and its host doesn't fail; one without a host is
    judged by its text alone.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    measured = text_measures(docs.select(F.col(key).alias("_key"), F.col(host).alias("_host"), F.col(text).alias("text")))
    rows = written(measured.withColumn("base_failed", failed), "quality")
    bad = failing_hosts(rows, "_host", "base_failed").withColumn("_bad_host", F.lit(True))
    return rows.join(bad, "_host", "left").select(
        F.col("_key").alias(key), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("_bad_host").isNull()).alias("kept"))
