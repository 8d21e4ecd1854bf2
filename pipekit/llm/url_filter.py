"""Allow and block rules for urls, looked up in a cascade of Bloom filters.

A rule is a host with the beginning of a path. A url can match a rule only under one of its keys: a parent
domain of its host with one of the path lengths that rules have. The first filter of a cascade holds all
rule keys. The second holds the keys of the corpus that pass the first by mistake, the third the rule keys
that pass the second, and so on until a level makes no mistake. Because all keys of the corpus were tried, the
cascade answers exactly for every one of them, and urls are judged by bit tests inside one scan, without a join.

The filters' size follows the number of rules and not that of the urls. They reach the tasks as constants of
the query.
"""

from __future__ import annotations

import json
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pipekit.session import read_table, work_dir

FIRST_LEVEL = (24, 12)  # bits for each key, hash functions
NEXT_LEVELS = (8, 4)

#: Rules of the page filter: verdict, then host and path.
PAGE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A to Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a url without ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


class BloomLevel:
    """Bits of one filter and its test as a column expression."""

    def __init__(self, keys: DataFrame, level: int):
        per_key, hashes = FIRST_LEVEL if level == 0 else NEXT_LEVELS
        self.seeds = [1000 * level + k for k in range(hashes)]
        self.bits = max(64, per_key * keys.count())
        places = keys.select(F.explode(F.array(*(self._place(F.col("key"), s) for s in self.seeds))).alias("place"))
        words = places.groupBy(F.expr("place div 64").alias("word")).agg(
            F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).collect()
        dense = [0] * (self.bits // 64 + 1)
        for row in words:
            dense[row.word] = row.bits
        self._words = json.dumps(dense)

    def _place(self, key: Column, seed: int) -> Column:
        return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(self.bits))

    def holds(self, key: Column) -> Column:
        words = F.from_json(F.lit(self._words), "array<bigint>")
        bit = lambda place: F.getbit(F.element_at(words, (F.floor(place / 64) + 1).cast("int")), (place % 64).cast("int"))
        return reduce(lambda a, b: a & b, (bit(self._place(key, s)) == 1 for s in self.seeds))


class BloomCascade:
    """Exact membership in ``listed`` (key) for every key that ``listed`` or ``universe`` (key) holds."""

    def __init__(self, listed: DataFrame, universe: DataFrame):
        spark = listed.sparkSession
        path = work_dir(spark, "bloom-cascade")
        self.levels: list[BloomLevel] = []
        held, others = listed.distinct(), universe.join(listed, "key", "left_anti")
        while not held.isEmpty():
            level = BloomLevel(held, len(self.levels))
            self.levels.append(level)
            others.where(level.holds(F.col("key"))).distinct().write.parquet(f"{path}/{len(self.levels)}")
            held, others = spark.read.parquet(f"{path}/{len(self.levels)}"), held

    def holds(self, key: Column) -> Column:
        """True for listed keys: the first filter that rejects a key settles it."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for k in range(len(self.levels) - 1, -1, -1):
            answer = F.when(self.levels[k].holds(key), answer).otherwise(F.lit(k % 2 == 1))
        return answer


def _keys(host: Column, path: Column, path_lengths: list[int], most_labels: int) -> Column:
    """All keys a rule for this host and path could have, longest first, then by the longer host.

    Rules have at most ``most_labels`` labels in their host, so longer parent domains give no key.
    """
    labels = F.split(host, r"\.")
    parents = F.transform(F.sequence(F.greatest(F.lit(1), F.size(labels) - most_labels + 1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    begins = F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths))
    keys = F.flatten(F.transform(parents, lambda h: F.transform(
        F.filter(begins, lambda p: p.isNotNull()),
        lambda p: F.struct((-F.length(h) - F.length(p)).alias("size"), (-F.length(h)).alias("host"),
                           F.concat(h, p).alias("key")))))
    return F.transform(F.array_sort(keys), lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col``, ``host``, ``path``, ``rule`` and ``verdict`` of every row of ``pages`` (``id_col``, url).

    ``rules`` has ``rule`` (host and beginning of the path, such as ``net/fr/``) and ``verdict`` (allow or block).
    A rule fits its host and all subdomains where the url's path begins with the rule's; the longest fitting rule
    decides. Without one, ``rule`` is null and the url, being on no list, is allowed. Null urls and urls without
    ``://`` have an empty host and path and fit no rule.
    """
    rules = rules.where("rule is not null").select(F.col("rule").alias("key"), "verdict")
    lengths = sorted(r[0] for r in rules.select(
        F.length("key") - F.length(F.substring_index("key", "/", 1))).distinct().collect())
    split = pages.select(id_col, url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    split = split.withColumns({"host": F.coalesce("host", F.lit("")), "path": F.coalesce("path", F.lit(""))})
    if not lengths:
        return split.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    most_labels = rules.agg(F.max(F.size(F.split(F.substring_index("key", "/", 1), r"\.")))).first()[0]
    keys = _keys(F.col("host"), F.col("path"), lengths, most_labels)
    listed = BloomCascade(rules.select("key"), split.select(F.explode(keys).alias("key")))
    blocked = BloomCascade(rules.where("verdict = 'block'").select("key"), rules.select("key"))
    rule = F.get(F.filter(keys, listed.holds), F.lit(0))
    return (split.withColumn("rule", rule)
            .withColumn("verdict", F.when(F.col("rule").isNotNull() & blocked.holds(F.col("rule")), "block")
                        .otherwise("allow")))


def page_rules(spark: SparkSession) -> DataFrame:
    """The rules of the page filter as a table."""
    rows = F.array(*(F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")) for verdict, rule in PAGE_RULES))
    return spark.range(1).select(F.inline(rows))


def url_filter_job(spark: SparkSession, tables: str) -> DataFrame:
    """Verdict of the page rules on every page's url."""
    return judge_urls(read_table(spark, tables, "pages"), page_rules(spark))
