"""Sampling rates that bring a corpus to target domain weights.

Documents belong to domains softly: a classifier learned from labelled
documents gives each document a probability per domain.  Every document then
gets a rate, the number of times it is to be used on average, such that the
expected tokens of each domain match the targets.

The rates solve a nonnegative least-squares problem by projected gradient
descent from rate 1.  The gradient of a document depends only on its
probabilities and on one number per domain, so a step is one aggregation over
the documents and nothing else reaches the driver.  Residuals are whitened by
the domains' Gram matrix over the documents that still have a rate above 0, so
few steps are needed.  They go on until every target is met; where no rates can
meet them, the closest are taken, with a warning.

Null and empty texts have no tokens; they get a rate too but do not count.
With no labelled text, or one class only, all rates are 1.  Repeated rows get
equal rates.  Added columns replace input columns of the same name.
"""

from __future__ import annotations

import os
import warnings
from collections.abc import Mapping

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.scratch import written

#: Share of all tokens per label of ``labels.quality``.
TARGETS = {1: 0.95, 0: 0.05}
#: Share of all tokens by which a domain may miss its target.
_CLOSE = 1e-4
#: Steps without a gain of a tenth after which the targets count as out of reach.
_PATIENCE = 8


def _features(text: str) -> list[Column]:
    """Traits of form, by Spark functions: symbols, capitals, lines, words and length."""
    whole = F.coalesce(F.col(text), F.lit(""))
    size = F.length(whole) + 1
    lines = F.split(whole, "\n")
    return [
        (size - F.length(F.regexp_replace(whole, r"[#$%&*|!=<>{}\[\]_~^@]+", ""))) / size,
        (size - F.length(F.regexp_replace(whole, r"[A-Z]+", ""))) / size,
        F.size(F.array_distinct(lines)) / F.size(lines),
        F.log(size),
        (_tokens(text) + 1) / size,
    ]


def _tokens(text: str) -> Column:
    """Words, counted by the single spaces and line ends between them."""
    whole = F.trim(F.coalesce(F.col(text), F.lit("")))
    gaps = F.length(whole) - F.length(F.replace(F.replace(whole, F.lit(" "), F.lit("")), F.lit("\n"), F.lit("")))
    return F.when(F.length(whole) == 0, F.lit(0)).otherwise(gaps + 1)


def posteriors(labelled: DataFrame, text: str = "text") -> tuple[list, Column] | None:
    """Domains, and the array of their probabilities as an expression over ``text``.

    ``labelled`` has ``text`` and ``domain`` and should be a bounded sample.
    """
    rows = labelled.where(F.col("domain").isNotNull())
    domains = sorted(r[0] for r in rows.select("domain").distinct().collect())
    if len(domains) < 2:
        return None
    names = [f"f{i}" for i in range(len(_features("text")))]
    index = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1
    table = rows.select(index.cast("double").alias("label"), *(f.alias(n) for f, n in zip(_features("text"), names)))
    model = LogisticRegression(family="multinomial", regParam=1e-4).fit(
        VectorAssembler(inputCols=names, outputCol="features").transform(written(table, "traits"))
    )
    matrix, intercepts = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    traits = F.array(*_features(text))
    scores = F.transform(F.array(traits), lambda x: F.array(*(
        sum((float(w) * x[i] for i, w in enumerate(row)), F.lit(float(b))) for row, b in zip(matrix, intercepts)
    )))[0]
    powers = F.transform(F.array(scores), lambda s: F.transform(s, lambda v: F.exp(v - F.array_max(s))))
    shares = F.transform(powers, lambda p: F.transform(p, lambda v: v / F.aggregate(p, F.lit(0.0), lambda a, b: a + b)))
    return domains, shares[0]


def _rate(steps: list[np.ndarray], shares: Column) -> Column:
    rate = F.lit(1.0)
    for step in steps:
        rate = F.greatest(F.lit(0.0), rate + sum(float(m) * shares[k] for k, m in enumerate(step)))
    return rate


def add_shares(docs: DataFrame, learned: tuple[list, Column] | None, text: str = "text") -> DataFrame:
    """``docs`` with ``tokens`` and ``domain_shares``; one domain if nothing was learned."""
    shares = learned[1] if learned else F.array(F.lit(1.0))
    docs = docs.drop("tokens", "domain_shares", "rate")
    return docs.withColumns({"tokens": _tokens(text).cast("long"), "domain_shares": shares})


def add_rates(table: DataFrame, domains: list, targets: Mapping) -> DataFrame:
    """``table``, with ``tokens`` and ``domain_shares``, and the ``rate`` of each row.

    ``table`` is read once per step and should be a written one.  ``targets``
    gives the share of all tokens per domain; domains without labelled text
    are left out and the others scaled to 1.
    """
    p, k = F.col("domain_shares"), len(domains)
    if k < 2:
        return table.withColumn("rate", F.lit(1.0))
    wanted, total = np.array([float(targets.get(d, 0)) for d in domains]), None
    steps: list[np.ndarray] = []
    missed: list[float] = []
    while True:
        # of the documents with a rate above 0, which a small step can change either way
        rate = _rate(steps, p)
        open_ = F.when(rate > 0, F.col("tokens")).otherwise(0)
        sums = table.agg(
            F.sum("tokens"), *(F.sum(F.col("tokens") * p[i] * rate) for i in range(k)),
            *(F.sum(open_ * p[i] * p[j]) for i in range(k) for j in range(k)),
        ).first()
        if not sums[0]:
            return table.withColumn("rate", F.lit(1.0))
        if total is None:
            total = float(sums[0])
            wanted = wanted / wanted.sum() * total
        left = wanted - np.array(sums[1 : k + 1])
        missed.append(np.abs(left).max() / total)
        if missed[-1] <= _CLOSE:
            return table.withColumn("rate", rate)
        if len(missed) > _PATIENCE and min(missed[-_PATIENCE:]) > 0.9 * min(missed[:-_PATIENCE]):
            best = int(np.argmin(missed))
            warnings.warn(f"target shares are missed by {missed[best]:.4f}: no rates bring these documents closer", stacklevel=2)
            return table.withColumn("rate", _rate(steps[:best], p))
        steps.append(np.linalg.pinv(np.array(sums[k + 1 :], float).reshape(k, k)) @ left)


def labelled_domains(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> DataFrame:
    """At most ``rows`` texts with their quality label, spread by a hash of the id."""
    some = labels.where(F.col("quality").isNotNull()).select("doc_id", F.col("quality").alias("domain"))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(some, "doc_id").select("text", "domain")


def mix(docs: DataFrame, labels: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``docs`` with the rates that bring it to the targets above.

    ``columns`` names the input columns to keep, all by default.
    """
    learned = posteriors(labelled_domains(docs, labels))
    kept = [c for c in columns or docs.columns if c not in ("tokens", "domain_shares", "rate")]
    table = written(add_shares(docs, learned).select(*kept, "tokens", "domain_shares"), "shares")
    return add_rates(table, learned[0] if learned else [], TARGETS)


def mixing_rates(spark: SparkSession, base: str) -> DataFrame:
    """The rate of every document."""
    read = lambda name: spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    return mix(read("documents"), read("labels"), ["doc_id", "source"])
