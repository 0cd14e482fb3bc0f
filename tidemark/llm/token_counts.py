"""Token totals kept up to date by signed changes.

A ledger folder holds, for every batch of changes, what it adds to the
documents, tokens and characters of each source, language and tokenizer
version.  An insert adds, a delete takes away, and a revised count does both.
Totals are the sums over all batches, so a change costs no more than itself.

A batch may be committed any number of times, also at once or after a crash.
Every attempt stores its changes apart and then enters the ledger's register;
the first to enter counts, with or without changes, and later ones change
nothing.  ``compact`` folds all batches into one, so that totals stay cheap.

Null sources
and languages are groups of their own; null texts have no tokens.
"""

from __future__ import annotations

import base64
import hashlib
import os
import time
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import fresh_checkpoint

GROUP = ("source", "lang", "tokenizer")
SUMS = ("documents", "tokens", "chars")
_CHANGES = "source string, lang string, tokenizer string, documents long, tokens long, chars long, attempt string"
_REGISTER = "batch string, attempt string, entered double, replaces array<string>"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``docs`` with the ``tokenizer``'s name, ``tokens`` and ``chars``.

    ``tokenizer`` is the path of a file of ranks: base64 token and rank per line.
    """
    with open(tokenizer, "rb") as lines:
        ranks = docs.sparkSession.sparkContext.broadcast(lines.read())

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        pairs = (line.split() for line in ranks.value.splitlines() if line)
        encoding = tiktoken.Encoding(
            "ranks", pat_str=_PATTERN, mergeable_ranks={base64.b64decode(t): int(r) for t, r in pairs}, special_tokens={}
        )
        for texts in batches:
            yield pd.Series([len(encoding.encode_ordinary(t)) if t else 0 for t in texts], dtype="int64")

    return docs.withColumns({
        "tokenizer": F.lit(os.path.basename(tokenizer)), "tokens": tokens(F.col(text)),
        "chars": F.coalesce(F.length(text), F.lit(0)).cast("long"),
    })


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """Signed sums per group from counted documents as they were and as they are.

    An insert is only in ``after``, a delete only in ``before``, a revision in both.
    """
    parts = []
    for sign, rows in ((-1, before), (1, after)):
        if rows is not None:
            parts.append(rows.select(*GROUP, *(
                (F.lit(sign) * (F.lit(1) if c == "documents" else F.col(c))).cast("long").alias(c) for c in SUMS
            )))
    whole = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return whole.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))


def _register(spark: SparkSession, ledger: str) -> DataFrame:
    """The attempt that counts of every batch, and the attempts that it ``replaces``."""
    try:
        rows = spark.read.schema(_REGISTER).parquet(f"{ledger}/register")
    except AnalysisException:  # nothing has been committed yet
        rows = spark.createDataFrame([], _REGISTER)
    first = F.min(F.struct("entered", "attempt", "replaces")).alias("first")
    return rows.groupBy("batch").agg(first).select("batch", "first.attempt", "first.replaces")


def _live(register: DataFrame) -> DataFrame:
    """Attempts whose changes make up the totals."""
    replaced = register.select(F.explode("replaces").alias("attempt"))
    return register.select("attempt").join(replaced, "attempt", "left_anti")


def commit(ledger: str, batch: str, delta: DataFrame, replaces: list[str] | None = None) -> None:
    """Store ``delta`` as ``batch``; further commits of the batch change nothing.

    ``replaces`` names attempts whose changes ``delta`` already holds.
    """
    spark = delta.sparkSession
    if not _register(spark, ledger).where(F.col("batch") == batch).isEmpty():
        return
    attempt = uuid.uuid4().hex
    delta.select(*GROUP, *SUMS).coalesce(1).write.parquet(f"{ledger}/changes/attempt={attempt}")
    entry = spark.createDataFrame([(batch, attempt, time.time(), replaces or [])], _REGISTER)
    entry.coalesce(1).write.mode("append").parquet(f"{ledger}/register")


def _sums(spark: SparkSession, ledger: str, live: DataFrame) -> DataFrame:
    attempts = [r.attempt for r in live.collect()]  # one per batch since the last compaction
    if not attempts:
        return spark.createDataFrame([], _CHANGES).drop("attempt")
    paths = [f"{ledger}/changes/attempt={attempt}" for attempt in attempts]
    rows = spark.read.schema(_CHANGES.rpartition(",")[0]).parquet(*paths)
    sums = rows.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in SUMS))
    return sums.where(" or ".join(f"{c} != 0" for c in SUMS))


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents, tokens and characters per group; groups that are back at nothing are left out."""
    return _sums(spark, ledger, _live(_register(spark, ledger)))


def compact(spark: SparkSession, ledger: str) -> None:
    """Fold the changes of all batches so far into one; their names still count as committed."""
    live = _live(_register(spark, ledger)).checkpoint()
    replaces = [r.attempt for r in live.collect()]
    # two at once would both replace the same changes: the name lets only one of them in
    name = "compaction-" + hashlib.sha256("".join(sorted(replaces)).encode()).hexdigest()
    commit(ledger, name, _sums(spark, ledger, live), replaces)


def token_totals(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Totals of the documents table, committed to a new ledger as one batch of inserts.

    ``tokenizer`` defaults to a file in the folder that ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = spark.read.parquet(os.path.join(base, "documents.parquet")).select("source", "lang", "text")
    ledger = fresh_checkpoint(spark, "token-ledger")
    commit(ledger, "documents", changes(None, count_tokens(docs, tokenizer)))
    return totals(spark, ledger)
