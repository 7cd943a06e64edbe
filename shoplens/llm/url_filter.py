"""URL rules looked up in Bloom filter cascades.

A Bloom filter of the listed keys never misses one but also lets other keys
through. The keys it may ever be asked about are known: those of the corpus.
So a second filter holds the corpus keys that slip through the first, a third
the listed keys that slip through the second, and so on until none does. The
levels together answer exactly, in a few bits per listed key, and every task
carries them: looking up a URL needs no join.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import write_and_read

RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class BloomFilter:
    """Bits as 64-bit words in a constant of the query."""

    def __init__(self, keys: DataFrame, count: int, rate: float, seed: int):
        """``keys`` has ``count`` rows in column ``key``; ``rate`` is the share of other keys let through.

        Filters of different seeds let different keys through.
        """
        self.seed = seed
        self.probes = max(1, round(-math.log2(rate)))
        self.bits = max(64, math.ceil(count * self.probes / math.log(2)))
        at = keys.select(F.explode(self._places(F.col("key"))).alias("at"))
        words = at.groupBy(F.shiftright("at", 6).alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(at & 63 AS int))")).alias("bits"))
        # As many words as the list's size gives, whatever the size of the corpus.
        found = dict(map(tuple, words.collect()))
        numbers = ",".join(str(found.get(i, 0)) for i in range(self.bits // 64 + 1))
        self.words = F.split(F.lit(numbers), ",").cast("array<bigint>")

    def _places(self, key: Column) -> Column:
        return F.array(*(F.pmod(F.xxhash64(key, F.lit(self.seed), F.lit(i)), F.lit(self.bits)) for i in range(self.probes)))

    def may_hold(self, key: Column) -> Column:
        """Whether all bits of a key are set."""
        return F.forall(self._places(key), lambda at: F.getbit(
            F.get(self.words, F.shiftright(at, 6).cast("int")), at.bitwiseAND(63).cast("int")) == 1)


class Cascade:
    """Exact membership of ``listed`` keys among the keys of ``universe`` (both with a column ``key``, distinct)."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        others = write_and_read(universe.join(listed, "key", "left_anti"), "other-keys")
        # ``inside`` goes into a level; of ``outside``, the keys that slip through go into the next.
        inside, outside = listed, others
        count, rest = inside.count(), outside.count()
        self.levels: list[BloomFilter] = []
        while count:
            # The first level is the sharper, the rarer listed keys are; it leaves about as many others as there are listed keys.
            rate = 0.5 if self.levels else min(0.5, count / max(1, rest) / math.sqrt(2))
            level = BloomFilter(inside, count, rate, len(self.levels))
            self.levels.append(level)
            slipped = write_and_read(outside.filter(level.may_hold(F.col("key"))), "slipped-keys")
            inside, outside = slipped, inside
            count, rest = slipped.count(), count

    def holds(self, key: Column) -> Column:
        """Whether a key of the universe is listed: the first level that doesn't hold it decides."""
        found = F.lit(len(self.levels) % 2 == 1)
        for number in reversed(range(len(self.levels))):
            found = F.when(self.levels[number].may_hold(key), found).otherwise(number % 2 == 1)
        return found


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path. Both are empty for a null url or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def url_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """What rules may match: the host and each domain above it, with the path's beginnings of the given lengths."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)), lambda p: p.isNotNull())
    return F.when(host == "", F.array().cast("array<string>")).otherwise(
        F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start)))))


def judge_urls(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """page_id, host, path, rule and verdict of every row's ``url``.

    ``rules`` has verdict (block or allow), host and path. A rule fits its host
    and all subdomains if the path starts with the rule's; the longest that fits
    decides, and block before allow if one is listed as both. A URL that no
    listed key fits is allowed and has a null rule; so has a null or malformed one.
    """
    rules = rules.filter("host <> '' AND path IS NOT NULL").select("verdict", "path", F.concat("host", "path").alias("key"))
    lengths = sorted(n for (n,) in rules.select(F.length("path")).distinct().collect())
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = parts.withColumn("keys", url_keys(F.col("host"), F.col("path"), lengths))
    universe = write_and_read(keyed.select(F.explode("keys").alias("key")).distinct(), "url-keys")

    def hits(verdict: str) -> Column:
        cascade = Cascade(rules.filter(F.col("verdict") == verdict).select("key").distinct(), universe)
        found = lambda key: F.struct(F.length(key).alias("n"), F.lit(verdict).alias("verdict"), key.alias("rule"))
        return F.transform(F.filter("keys", cascade.holds), found)

    best = F.array_max(F.concat(hits("allow"), hits("block")))
    judged = keyed.withColumn("best", best)
    return judged.select("page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit("allow")).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the crawl rules let into the corpus."""
    rules = spark.createDataFrame(RULES, "verdict string, host string, path string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), rules)


#: The same verdicts by plain string comparison with every rule.
PAGE_VERDICTS_SQL = r"""
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1, 's'), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2, 's'), '') AS path
  FROM pages)
SELECT page_id, host, path,
       (SELECT max_by(r.host || r.path, length(r.host || r.path)) FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)) AS rule,
       coalesce((SELECT max_by(r.verdict, length(r.host || r.path)) FROM rules r
        WHERE (p.host = r.host OR ends_with(p.host, '.' || r.host)) AND starts_with(p.path, r.path)), 'allow') AS verdict
FROM parts p
"""
