"""Allow and block lists for page URLs, checked with a blocked Bloom filter.

A rule names a host and a folder, such as ``example.net/en/``. It fits its
host and every subdomain, for all paths inside the folder; the longest fitting
rule decides. A URL has a handful of (host suffix, folder) keys. A blocked
Bloom filter over the listed keys discards nearly all of them without moving
a row, and an exact hash join removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Keys for each 64-bit block, and most blocks: the broadcast filter has at most 16 bytes x MAX_BLOCKS.
KEYS_PER_BLOCK, MAX_BLOCKS = 4, 1 << 20


def url_host(url: Column) -> Column:
    """Lower-case host: from the first ``://`` up to a slash, ``?``, ``#`` or the end; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """Four bits of a 64-bit block, from a second hash."""
    second = F.xxhash64(key, F.lit("bits"))
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftright(second, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """Blocked Bloom filter of a key column: one 64-bit word for each block in use."""
    key = F.col(column)
    return keys.groupBy(_block(key, blocks).alias("block")).agg(F.bit_or(_bits(key)).alias("word"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """Judge every row's URL by the longest fitting rule.

    ``rules`` has ``rule`` (host and folder, ending in a slash) and
    ``verdict``. Returns the rows of ``pages`` with ``host``, ``path``,
    ``rule`` (NULL if none fits) and ``verdict`` (``default`` if none fits) in
    place of any columns of these names. A NULL URL or one without ``://`` has
    an empty host and path and fits no rule; a rule listed twice counts once,
    with the alphabetically last verdict.
    """
    rules = rules.where("rule is not null").groupBy("rule").agg(F.max("verdict").alias("verdict"))
    host, folder = F.split_part("rule", F.lit("/"), F.lit(1)), F.expr("length(rule) - length(replace(rule, '/', ''))")
    n, labels, depth, whole = rules.agg(
        F.count("*"), F.max(F.size(F.split(host, "\\."))), F.max(folder), F.bool_and(F.col("rule").endswith("/"))
    ).first()
    if whole is False:
        raise ValueError("a rule must end in a slash")
    named = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not n:
        return named.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    blocks = min(MAX_BLOCKS, max(64, n // KEYS_PER_BLOCK))
    parts, steps = F.split("host", "\\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda k: F.array_join(F.slice(parts, F.size(parts) - k + 1, k), "."),
    )
    folders = F.when(F.size(steps) > 1, F.transform(
        F.sequence(F.lit(1), F.least(F.size(steps) - 1, F.lit(depth))),
        lambda k: F.concat(F.array_join(F.slice(steps, F.lit(1), k), "/"), F.lit("/")),
    ))
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(folders, lambda p: F.concat(s, p))))
    possible = (
        named.select("host", "path", F.explode(keys).alias("rule"))
        .withColumns({"block": _block(F.col("rule"), blocks), "bits": _bits(F.col("rule"))})
        .join(F.broadcast(bloom_filter(rules, "rule", blocks)), "block")
        .where(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
        .select("host", "path", "rule")
    )
    best = (
        possible.join(rules, "rule")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule").alias("length"), "rule", "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return (
        named.drop("rule", "verdict").join(best, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )
