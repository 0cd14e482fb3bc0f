"""Allow and block rules for URLs.

A rule names a host and the start of a path, and holds for the host and all
its subdomains.  Rules can run to millions, so a blocked Bloom filter of
their canonical form (host then path) is tried first: every host suffix and
path start of a URL is looked up in it, and only possible hits go on to the
exact hash join with the rules.  The longest rule that fits decides; of equal
length, block comes before allow.  URLs that no rule fits are allowed.

Null URLs and URLs without ``://`` have an empty host and path and are
allowed.  Each row is judged by its own URL, repeated or not.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import bloom
from tidemark.llm.groups import attach
from tidemark.llm.names import unused

_BITS = 4
#: Host, start of path, verdict.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


def with_parts(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, its letters A-Z in lower case, and ``path``."""
    after = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    after = F.coalesce(after, F.lit(""))
    host = F.regexp_extract(after, r"^[^/?#]*", 0)
    rest = F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)
    lowered = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    return urls.withColumns({"host": lowered, "path": rest})


def judge(urls: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host``, ``path``, the ``rule`` that decided and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Input columns of the
    added names are replaced.
    """
    urls = with_parts(urls.drop("rule", "verdict"), url)
    address, n = unused(urls, "address", "n")
    rules = rules.where(F.col("host").isNotNull()).select(
        F.concat("host", F.coalesce("path", F.lit(""))).alias("rule"), "verdict",
        F.size(F.split("host", r"\.")).alias("labels"), F.length(F.coalesce("path", F.lit(""))).alias("start"),
    )
    shape = rules.agg(F.max("labels"), F.collect_set("start"), F.count("*")).first()
    if not shape[2]:
        return urls.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    blocks = bloom.blocks_for(shape[2])
    key = F.xxhash64("rule")
    listed = bloom.build(rules.select(
        bloom.block(key, blocks).alias("block"), F.explode(F.array(*bloom.positions(key, _BITS))).alias("position")
    ))
    # only suffixes with as many labels, and starts as long, as some rule has
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(shape[0]))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    starts = F.filter(F.array(*(F.lit(n) for n in sorted(shape[1]))), lambda n: n <= F.length("path"))
    tries = F.flatten(F.transform(
        suffixes, lambda host: F.transform(starts, lambda n: F.concat(host, F.substring(F.col("path"), F.lit(1), n)))
    ))
    distinct = urls.groupBy("host", "path").agg(F.count("*").alias(n))
    possible = (
        distinct.withColumn("rule", F.explode(tries))
        .withColumn("block", bloom.block(key, blocks))
        .join(F.broadcast(listed), "block")
        .where(bloom.contains(F.col("bits"), key, _BITS))
        .select("host", "path", n, "rule")
    )
    decided = (
        possible.join(rules.select("rule", "verdict"), "rule")
        .groupBy("host", "path", n)
        .agg(F.max(F.struct(F.length("rule"), F.col("verdict") == "block", "rule", "verdict")).alias("best"))
        .select(F.concat("host", "path").alias(address), n, "best.rule", "best.verdict")
    )
    # a host has no slash and a path begins with one, so both together are one key
    keyed = urls.withColumn(address, F.concat("host", "path"))
    judged = attach(keyed, decided, address, n, urls.count(), F.monotonically_increasing_id())
    return judged.drop(address, n).withColumn("verdict", F.coalesce("verdict", F.lit("allow")))


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's URL judged by the rules above."""
    pages = spark.read.parquet(os.path.join(base, "pages.parquet")).select("page_id", "url")
    rules = spark.createDataFrame(list(RULES), "host string, path string, verdict string")
    return judge(pages, rules).select("page_id", "host", "path", "rule", "verdict")
