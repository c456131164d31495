"""Allow and block lists for URLs: a blocked Bloom filter before an exact join.

A list entry names a host with all its subdomains and the start of a path. A URL can only
match entries made of a suffix of its host and a directory prefix of its path, so these few
candidates are looked up. The Bloom filter of the listed entries drops most candidates
inside the scan; those that pass are joined with the list itself, which removes the
filter's false positives.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = ["w0", "w1", "w2", "w3"]
ENTRIES_PER_BLOCK = 16  # of 256 bits each
BROADCAST_BLOCKS = 1 << 18  # 10 MB; the filter of a longer list is joined instead of sent to every task

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def with_host_and_path(pages: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with `host` and `path` of the URL, both empty where it is null or has no `://`.

    The host ends at the first `/`, `?` or `#` and is lower-cased (A-Z only); the path
    ends at the first `?` or `#`.
    """
    rest = F.coalesce(F.get(F.split(pages[url], "://", 2), F.lit(1)), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return pages.withColumns({"host": host, "path": path})


def _folder(path: Column) -> Column:
    """The path up to its last slash: what a listed path and a URL below it have in common."""
    return F.regexp_extract(path, r"(?s)^(.*/)", 1)


def _word_bits(key: Column) -> dict[str, Column]:
    """The two bits that a key sets in each 64-bit word of its block."""
    h = F.xxhash64(key, F.lit("bits"))

    def bit(i: int) -> Column:
        place = F.shiftrightunsigned(h, 6 * i).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), place)

    return {w: bit(2 * i).bitwiseOR(bit(2 * i + 1)) for i, w in enumerate(WORDS)}


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def bloom_filter(keys: DataFrame, key: str, blocks: int) -> DataFrame:
    """One row per used block: `block` and its four words."""
    bits = keys.select(_block(keys[key], blocks).alias("block"), *[b.alias(w) for w, b in _word_bits(keys[key]).items()])
    return bits.groupBy("block").agg(*[F.bit_or(w).alias(w) for w in WORDS])


def _candidates(labels: int, folders: int) -> Column:
    """Host suffixes of up to `labels` labels, each with the URL's folders down to `folders`."""
    parts, steps = F.split("host", r"\."), F.split("path", "/")
    hosts = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    paths = F.transform(
        F.sequence(F.lit(0), F.least(F.size(steps) - 1, F.lit(folders))),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, n), "/"), F.lit("/"))),
    )
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, listed: DataFrame, url: str = "url") -> DataFrame:
    """`pages` with `host`, `path`, `rule` and `verdict` (replacing columns of these names).

    `listed` has `host` (lower case), `path` and `action` (`allow` or `block`). An entry fits
    its host and all subdomains where the URL's path starts with the entry's path. The longest
    entry that fits decides (of two equally long ones the longer host, then `block`); `rule` is
    its host and path. A URL that no entry fits is allowed, with a null `rule`; so is a null
    URL. Entries with a null host or path are ignored. Repeated rows are all judged.
    """
    kept = [c for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    urls = with_host_and_path(pages, url).select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("page"), "host", "path")
    entries = (
        listed.where("host is not null and path is not null")
        .select(F.col("host").alias("listed_host"), F.col("path").alias("start"), "action", F.concat("host", _folder(F.col("path"))).alias("key"))
    )
    size = entries.agg(
        F.count("*").alias("n"),
        F.max(F.size(F.split("listed_host", r"\."))).alias("labels"),
        F.max(F.size(F.split("start", "/")) - 1).alias("folders"),
    ).first()
    if not size.n:
        return urls.select("page.*", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    blocks = -(-size.n // ENTRIES_PER_BLOCK)

    seen = bloom_filter(entries, "key", blocks)
    candidates = urls.select("host", "path", F.explode(_candidates(size.labels, size.folders)).alias("key"))
    if blocks <= BROADCAST_BLOCKS:
        seen = F.broadcast(seen)
    else:
        candidates = candidates.distinct()  # before they are shuffled: many pages share a host and path
    possible = (
        candidates.withColumn("block", _block(F.col("key"), blocks))
        .join(seen, "block")
        .where(reduce(and_, [F.col(w).bitwiseAND(b) == b for w, b in _word_bits(F.col("key")).items()]))
        .select("host", "path", "key")
        .distinct()
    )
    rule = F.concat("listed_host", "start")
    decided = (
        possible.join(entries, "key")
        .where(F.col("path").startswith(F.col("start")))
        .groupBy("host", "path")
        .agg(
            F.max_by(
                F.struct(rule.alias("rule"), F.col("action").alias("verdict")),
                F.struct(F.length(rule), F.length("listed_host"), "action"),
            ).alias("found")
        )
    )
    return urls.join(decided, ["host", "path"], "left").select(
        "page.*", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit("allow")).alias("verdict")
    )
