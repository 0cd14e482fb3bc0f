"""Toxicity scores from compression distance.

Two zstandard dictionaries are built from labelled text: one of ordinary
wording, one that also holds the wording characteristic of toxic documents.
A window of text that the second dictionary shortens far more than the first
reads like toxic text.  The number of such windows, against the length of the
document, is turned into a probability by a logistic calibration fitted on
labelled documents that took no part in building the dictionaries.

A window is one word by default.  Words repeat, so each Python worker keeps
the lengths it has measured and compresses only words it has not seen.
Characters are written in four bytes: zstandard ignores matches below three
or four bytes, and short words would otherwise look alike.

Null and empty texts have no windows and get the calibrated score of a text
without toxic windows.  Rows keep all their columns; repeated rows get equal
scores.  With no labelled text of one of the classes every score is the share
of toxic labels (0 without labels).
"""

from __future__ import annotations

import os
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_WORD = re.compile(r"\w+")
_ENCODING = "utf-32-le"
_LEVEL = 12
_KEEP = 400_000
#: Least log-likelihood ratio of a toxic word; chance gives as much to one word in two million.
_EVIDENCE = 25
#: Relative savings from which a window counts: lenient and strict.
_GAINS = (0.3, 0.5)

_measured: dict[int, dict[str, float]] = {}


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries' contents and the calibration; a few hundred kB."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = ()
    prior: float = 0.0
    key: int = field(default=0)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(
        dict_data=words, level=_LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def _window_features(model: ToxicityModel, texts) -> np.ndarray:
    """Per text: counts of windows by relative saving, and the text's length."""
    plain, toxic = _compressor(model.ordinary), _compressor(model.toxic)
    frame = len(plain.compress(b""))
    seen = _measured.setdefault(model.key, {})
    rows = np.zeros((len(texts), len(_GAINS) + 1))
    for i, text in enumerate(texts):
        words = _WORD.findall(text.lower()) if text else []
        rows[i, -1] = len(words)
        for word in words:
            gain = seen.get(word)
            if gain is None:
                window = f" {word} ".encode(_ENCODING, "replace")
                before = len(plain.compress(window)) - frame
                gain = 1 - (len(toxic.compress(window)) - frame) / max(1, before)
                if len(seen) >= _KEEP:
                    seen.clear()
                seen[word] = gain
            if gain >= _GAINS[0]:
                rows[i, 0] += 1
                rows[i, 1] += gain >= _GAINS[1]
    return rows


def _design(rows: np.ndarray) -> np.ndarray:
    some, strong, words = rows[:, 0], rows[:, 1], np.maximum(rows[:, 2], 1)
    return np.column_stack([
        np.log1p(strong), np.minimum(strong, 3), np.log1p(1000 * strong / words),
        np.log1p(some), np.log1p(1000 * some / words), np.log(words), np.ones(len(rows)),
    ])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
    return w


def _word_counts(frames):
    """Documents per word and class, summed within each batch."""
    for frame in frames:
        counts = {0: Counter(), 1: Counter()}
        for text, toxic in zip(frame["text"], frame["toxic"]):
            counts[int(toxic)].update(set(_WORD.findall((text or "").lower())))
        words = list(counts[0] | counts[1])
        yield pd.DataFrame({
            "word": words,
            "toxic": [counts[1][w] for w in words],
            "ordinary": [counts[0][w] for w in words],
        })


def _evidence(toxic: Column, ordinary: Column, n_toxic: int, n_plain: int) -> Column:
    """Log-likelihood ratio of a word's being more frequent in one class, from the texts that hold it."""
    share = (toxic + ordinary) / (n_toxic + n_plain)
    part = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    return 2 * sum(
        part(held, n * share) + part(n - held, n * (1 - share)) for held, n in ((toxic, n_toxic), (ordinary, n_plain))
    )


def fit(labelled: DataFrame, ordinary_words: int = 8000) -> ToxicityModel:
    """Build the dictionaries and the calibration from ``(text, toxic)`` rows.

    ``labelled`` should be a bounded sample.  Three quarters of its distinct
    texts feed the dictionaries, the rest the calibration.  Every word that is
    significantly more frequent in toxic texts takes part, however rare.  Only
    the chosen words and a few numbers per calibration text reach the driver.
    """
    rows = (
        labelled.where(F.col("toxic").isin(0, 1))
        .select(F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic"))
        .groupBy("text").agg(F.max("toxic").alias("toxic"))
        .withColumn("part", F.pmod(F.xxhash64("text"), F.lit(4)))
        .checkpoint()
    )
    by_class = {r["toxic"]: r["n"] for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    total = sum(by_class.values())
    prior = by_class.get(1, 0) / total if total else 0.0
    if len(by_class) < 2:
        return ToxicityModel(b"", b"", (), prior)
    for_words, for_scale = rows.where("part > 0"), rows.where("part = 0")
    sizes = {r["toxic"]: r["n"] for r in for_words.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_plain = sizes.get(1, 0), sizes.get(0, 0)
    counts = (
        for_words.select("text", "toxic")
        .mapInPandas(_word_counts, "word string, toxic long, ordinary long")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
        .withColumn("lift", F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("ordinary") + 0.5) / (n_plain + 1)))
        .checkpoint()
    )
    evidence = _evidence(F.col("toxic"), F.col("ordinary"), n_toxic, n_plain)
    marked = counts.where((F.col("lift") > 2) & (evidence >= _EVIDENCE)).orderBy(F.desc("toxic"), "word").collect()
    common = (
        counts.where((F.col("ordinary") > 0) & (F.col("lift") < 1))
        .orderBy(F.desc("ordinary"), "word").limit(ordinary_words).collect()
    )
    # the most frequent words come last, where references to them are shortest
    ordinary = " ".join(["", *(r["word"] for r in reversed(common)), ""])
    toxic = " ".join(["", *(r["word"] for r in reversed(marked))])
    model = ToxicityModel(
        ordinary.encode(_ENCODING), (toxic + ordinary).encode(_ENCODING), (), prior, hash((toxic, ordinary))
    )

    def measure(frames):
        for frame in frames:
            x = _window_features(model, frame["text"])
            yield pd.DataFrame({"some": x[:, 0], "strong": x[:, 1], "words": x[:, 2], "toxic": frame["toxic"]})

    scale = for_scale.select("text", "toxic").mapInPandas(
        measure, "some double, strong double, words double, toxic int"
    ).toPandas()
    if scale["toxic"].nunique() < 2:
        return ToxicityModel(b"", b"", (), prior)
    weights = _logistic(_design(scale[["some", "strong", "words"]].to_numpy()), scale["toxic"].to_numpy())
    return ToxicityModel(model.ordinary, model.toxic, tuple(map(float, weights)), prior, model.key)


def add_score(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with column ``name``: the probability that ``text`` is toxic."""
    if not model.weights:
        return docs.withColumn(name, F.lit(float(model.prior)))

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(_sigmoid(_design(_window_features(model, texts)) @ np.array(model.weights)))

    return docs.withColumn(name, probability(F.col(text)))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = 12_000) -> DataFrame:
    """At most ``per_class`` labelled texts of each class, spread by a hash of the id."""
    ids = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    parts = [
        ids.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for c in (0, 1)
    ]
    return docs.select("doc_id", "text").join(parts[0].unionByName(parts[1]), "doc_id").select("text", "toxic")


def held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learned from, one third by id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Score of every document, learned from the labels outside the held-out third."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(base, "labels.parquet"))
    model = fit(labelled_sample(docs, labels.where(~held_out())))
    return add_score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    model = fit(labelled_sample(docs, labels))
    name = "toxicity_score"
    while name in docs.columns:
        name = f"_{name}"
    return add_score(docs, model, name=name).where(F.col(name) < threshold).drop(name)
