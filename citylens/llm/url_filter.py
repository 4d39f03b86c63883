"""Judge page addresses by a few written rules and a long list of blocked hosts.

The list is held as a cascade of Bloom filters.  Level 0 encodes the listed hosts; the
corpus's other hosts that it wrongly accepts are encoded in level 1, the listed ones that
level 1 wrongly accepts in level 2, and so on until a level makes no mistake.  Because
every host of the corpus took part, looking a host up level by level is exact, and pages
are judged where they lie, without a join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: (verdict, host, path).  A rule fits the host and its subdomains where the path starts so.
RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
#: Words in a host name that put the host on the list.
UNWANTED = ["adult", "ads", "bets", "casino", "pills", "poker", "porn", "spam"]
BITS_PER_KEY = 8
HASHES = 4
#: Bits of one filter that the executors hold at once; a longer list is cut into shards.
BITS_PER_SHARD = 1 << 28


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _fits(host: Column, path: Column, rule_host: str, rule_path: str) -> Column:
    below = (host == rule_host) | F.endswith(host, F.lit(f".{rule_host}"))
    return below & F.startswith(path, F.lit(rule_path))


def rule_for(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The longest fitting rule as ``struct(rule, verdict)``, or null."""
    found = F.lit(None)
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        rule = F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))
        found = F.when(_fits(host, path, rule_host, rule_path), rule).otherwise(found)
    return found


def _bits(key: Column, level: int, size: int) -> Column:
    """The positions of a key in one level's filter."""
    return F.array(*[F.pmod(F.xxhash64(F.lit(level), F.lit(h), key), F.lit(size)) for h in range(HASHES)])


def _filter(keys: DataFrame, level: int) -> tuple[int, bytes]:
    """The filter of ``keys`` (column ``key``): its number of bits, and those bits."""
    size = 64 * (1 + keys.count() * BITS_PER_KEY // 64)
    bit = keys.select(F.explode(_bits(F.col("key"), level, size)).alias("bit"))
    words = bit.groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")
    )
    filled = np.zeros(size // 64, dtype="<i8")
    found = words.toArrow()  # at most one row per 64 bits of a filter of bounded size
    filled[found["word"].to_numpy()] = found["bits"].to_numpy()
    return size, filled.tobytes()


class Cascade:
    """The filters of one shard; ``accepts`` looks up keys against a number of its levels."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.levels: list[tuple[int, object]] = []

    def add(self, keys: DataFrame) -> None:
        size, bits = _filter(keys, len(self.levels))
        self.levels.append((size, self.spark.sparkContext.broadcast(bits)))

    def passed(self, key: Column) -> Column:
        """How many levels accept the key before the first that does not."""
        levels = self.levels

        @F.pandas_udf("int")
        def depth(places: pd.Series) -> pd.Series:
            at = np.array(places.to_list(), dtype=np.int64).reshape(len(places), len(levels), HASHES)
            found, open_ = np.zeros(len(places), np.int32), np.ones(len(places), bool)
            for level, (_, shared) in enumerate(levels):
                filled, bit = np.frombuffer(shared.value, np.uint8), at[:, level]
                open_ &= ((filled[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1).all(1)
                found += open_
            return pd.Series(found)

        return depth(F.concat(*[_bits(key, level, size) for level, (size, _) in enumerate(levels)])) if levels else F.lit(0)

    def contains(self, key: Column) -> Column:
        """True for listed keys, for any key of the universe the cascade was built over."""
        return self.passed(key) % 2 == 1


def build_cascades(listed: DataFrame, universe: DataFrame) -> list[Cascade]:
    """Cascades over all keys of ``universe``; a key's shard is its hash modulo their number.

    Both frames have a column ``key`` without nulls or repeats.  Listed keys outside the
    universe are left out, since no page asks for them.
    """
    keys = universe.join(listed.withColumn("listed", F.lit(True)), "key", "left").select(
        "key", F.coalesce("listed", F.lit(False)).alias("listed")
    )
    keys = keys.persist()
    shards = 1 + keys.where("listed").count() * BITS_PER_KEY // BITS_PER_SHARD
    cascades = []
    for shard in range(shards):
        cascade = Cascade(universe.sparkSession)
        open_keys = keys.where(shard_of(F.col("key"), shards) == shard)
        wanted = True
        encoded = open_keys.where(F.col("listed"))
        while not encoded.isEmpty():
            cascade.add(encoded)
            wanted = not wanted
            reached = cascade.passed(F.col("key")) == len(cascade.levels)
            encoded = open_keys.where(F.col("listed") == wanted).where(reached)
        cascades.append(cascade)
    keys.unpersist()
    return cascades


def shard_of(key: Column, shards: int) -> Column:
    return F.pmod(F.xxhash64(F.lit("shard"), key), F.lit(shards))


def judge_pages(pages: DataFrame, listed: DataFrame, rules: list[tuple[str, str, str]]) -> DataFrame:
    """One row per page: ``page_id, host, path, rule, verdict, listed``.

    ``pages`` has ``page_id`` and ``url``; ``listed`` has the blocked hosts in ``key``.  The
    longest fitting rule decides (``rule`` is its text, else null); without a rule, a page is
    blocked when its host is listed and allowed otherwise.  A null url, or one without
    ``://``, has an empty host and path.  Repeated pages are judged once per row.
    """
    url = F.col("url")
    addresses = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    cascades = build_cascades(listed, addresses.select(F.col("host").alias("key")).distinct())
    blocked, shard = F.lit(False), shard_of(F.col("host"), len(cascades))
    for i, cascade in enumerate(cascades):
        blocked = F.when(shard == i, cascade.contains(F.col("host"))).otherwise(blocked)
    judged = addresses.withColumn("found", rule_for(F.col("host"), F.col("path"), rules)).withColumn("listed", blocked)
    own = F.when(F.col("listed"), "block").otherwise("allow")
    return judged.select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", own).alias("verdict"), "listed"
    )


def unwanted_hosts(pages: DataFrame, words: list[str]) -> DataFrame:
    """Hosts with one of ``words`` between dots or hyphens, as a list for :func:`judge_pages`."""
    host = host_of(F.col("url"))
    named = F.arrays_overlap(F.split(host, "[.-]"), F.array(*map(F.lit, words)))
    return pages.where(named).select(host.alias("key")).distinct()


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the written rules, else by unwanted words in its host."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return judge_pages(pages, unwanted_hosts(pages, UNWANTED), RULES)
