"""URL filters: host and path rules, then a list of single URLs.

Rules are few and become one expression. The list may be long: it is turned into
a blocked Bloom filter of fixed size, which is broadcast and lets most pages pass
at once. Only pages that it may contain go on to an exact join with the list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Blocks of 4 x 64 bits: 2 MB in all, at most one row each. At 1.4 million listed URLs one page in a hundred passes wrongly.
BLOOM_BLOCKS = 1 << 16
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Query parameters that only track where a visitor came from.
_TRACKING = r"(?<=[?&])(utm_[^&#]*|ref=[^&#]*|fbclid=[^&#]*|gclid=[^&#]*)(&|$)"


def host(url: Column | str) -> Column:
    """The host (with any port) after the first ``://``, A-Z lower-cased; empty without one or for NULL."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path(url: Column | str) -> Column:
    """The path up to ``?``, ``#`` or the end; empty without ``://`` or for NULL."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column | str) -> Column:
    """One spelling for a page's URLs: no scheme, ``www.``, ``m.``, fragment, tracking parameters or closing slash."""
    query = F.regexp_extract(url, r"^[^?#]*(\?[^#]*)", 1)
    query = F.regexp_replace(F.regexp_replace(query, _TRACKING, ""), "[?&]$", "")
    return F.concat(F.regexp_replace(host(url), r"^(www|m)\.", ""), F.regexp_replace(path(url), "/$", ""), query)


def rule_for(host: Column, path: Column, rules: list[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; NULLs if none does.

    A rule is (verdict, pattern), the pattern a host and the start of a path, as
    ``example.net/en/``. It fits the host and its subdomains.
    """
    name = verdict = F.lit(None).cast("string")
    for decision, pattern in sorted(rules, key=lambda rule: len(rule[1])):
        domain, _, start = pattern.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        name, verdict = F.when(fits, pattern).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _bits(key: Column) -> list[Column]:
    """The bit that a key sets in each of its block's four words."""
    spread = F.xxhash64(key, F.lit("bits"))
    return [F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright(spread, 6 * i), F.lit(64)).cast("int")) for i in range(4)]


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BLOOM_BLOCKS)).cast("int")


def bloom_filter(keys: DataFrame) -> DataFrame:
    """A blocked Bloom filter of the column ``key``: at most BLOOM_BLOCKS rows (block, w0 to w3), whatever the number of keys."""
    key = F.col("key")
    bits = keys.select(_block(key).alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(_bits(key))])
    return bits.groupBy("block").agg(*[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(4)])


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], listed: DataFrame) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    A fitting rule decides. Without one, a page is blocked if its canonical URL is
    that of a row of ``listed`` (url), and allowed otherwise. A url that is NULL or
    has no ``://`` has an empty host and path, fits no rule and is never listed.
    """
    keys = listed.where("url LIKE '%://%'").select(canonical("url").alias("key"))
    parts = pages.select("page_id", host("url").alias("host"), path("url").alias("path"), F.when(F.contains("url", F.lit("://")), canonical("url")).alias("key"))
    rule, verdict = rule_for(F.col("host"), F.col("path"), rules)
    ruled = parts.select("*", rule.alias("rule"), verdict.alias("verdict"))
    key = F.col("key")
    probe = ruled.select("*", F.when(F.col("rule").isNull(), _block(key)).alias("block")).join(F.broadcast(bloom_filter(keys)), "block", "left")
    maybe = reduce(Column.__and__, [F.col(f"w{i}").bitwiseAND(b) != 0 for i, b in enumerate(_bits(key))])
    maybe = probe.select("page_id", "host", "path", "rule", "verdict", "key", (F.col("rule").isNull() & F.coalesce(maybe, F.lit(False))).alias("maybe"))
    possible, columns = maybe.where("maybe"), ["page_id", "host", "path", "rule"]
    passed = maybe.where("NOT maybe").select(*columns, F.coalesce("verdict", F.lit("allow")).alias("verdict"))
    # Semi and anti joins need no distinct list, so Spark can split a URL that very many pages share.
    hits = possible.join(keys, "key", "left_semi").select(*columns, F.lit("block").alias("verdict"))
    misses = possible.join(keys, "key", "left_anti").select(*columns, F.lit("allow").alias("verdict"))
    return passed.union(hits).union(misses)
