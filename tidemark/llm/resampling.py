"""Drawing documents that look like a target collection.

Features are runs of words, hashed to buckets by CRC-32.  A bucket is worth as
much as it is more frequent in the target texts than in all documents (the
logarithm of the ratio, in thousandths), and a document as much as its features
are on average.  Adding Gumbel noise to that weight and taking the highest
scores draws documents without replacement, in proportion to their importance.
The noise depends on the seed and the id alone, so a repeated run draws the same.

Hashing goes by columns: the distinct features of a batch are grouped by their
length into matrices of bytes, and one step updates the checksums of all
features of a length by one byte.

Null and empty texts have no features and weight 0.  Without target texts all
buckets are judged by smoothing alone.  Only documents with enough words can be
drawn; of equal scores the smaller id is drawn first, and null ids come first.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.scratch import written

BUCKETS = 10_000
#: Bytes of text whose features are hashed at a time; a longer text is taken alone.
_BATCH = 2_000_000
#: ASCII letters in lower case, digits and all bytes beyond ASCII make words; all else ends them.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256))


def _crc_steps() -> np.ndarray:
    """How one byte changes a CRC-32 with the reversed polynomial EDB88320."""
    step = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        step = np.where(step & 1, step >> 1 ^ np.uint32(0xEDB88320), step >> 1)
    return step


_STEPS = _crc_steps()


def checksums(features: list[bytes]) -> np.ndarray:
    """CRC-32 of every feature."""
    out = np.zeros(len(features), np.uint32)
    length = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(length, kind="stable")
    ends = np.flatnonzero(np.diff(length[order], append=-1)) + 1
    begin = 0
    for end in ends:
        some = order[begin:end]
        matrix = np.frombuffer(b"".join([features[i] for i in some]), np.uint8).reshape(len(some), -1)
        crc = np.full(len(some), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = _STEPS[(crc ^ column) & 0xFF] ^ crc >> 8
        out[some] = ~crc
        begin = end
    return out


def _words(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def feature_buckets(texts: list, longest: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature of the texts, and each text's numbers of features and words."""
    features: list[bytes] = []
    sizes, words = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = _words(text)
        before = len(features)
        features += found
        for n in range(2, longest + 1):
            features += map(b" ".join, zip(*(found[k:] for k in range(n))))
        sizes[i], words[i] = len(features) - before, len(found)
    numbers: dict[bytes, int] = {}
    which = np.fromiter((numbers.setdefault(f, len(numbers)) for f in features), np.int64, len(features))
    buckets = (checksums(list(numbers)) % BUCKETS).astype(np.int64)
    return buckets[which], sizes, words


def _batches(texts: pd.Series) -> Iterator[slice]:
    begin, total = 0, 0
    for i, size in enumerate(texts.str.len().fillna(0)):
        total += size
        if total >= _BATCH:
            yield slice(begin, i + 1)
            begin, total = i + 1, 0
    if begin < len(texts):
        yield slice(begin, len(texts))


def bucket_counts(texts: DataFrame, longest: int = 1, text: str = "text") -> np.ndarray:
    """Features per bucket over all texts: ``BUCKETS`` numbers, summed over partial counts of every task."""

    def count(frames):
        total = np.zeros(BUCKETS, np.int64)
        for frame in frames:
            for part in _batches(frame["text"]):
                total += np.bincount(feature_buckets(frame["text"].iloc[part].tolist(), longest)[0], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": found, "n": total[found]})

    out = np.zeros(BUCKETS, np.int64)
    rows = texts.select(F.col(text).alias("text")).mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    for bucket, n in rows.collect():
        out[bucket] = n
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """What a feature of every bucket is worth, in thousandths, with one more feature per bucket on either side."""
    ratio = (target + 1.0) * (source.sum() + BUCKETS) / ((source + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weighed(docs: DataFrame, worth: np.ndarray, longest: int, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(worth)

    @F.pandas_udf("n_features long, words long, weight long")
    def weigh(texts: pd.Series) -> pd.DataFrame:
        parts = []
        for part in _batches(texts):
            buckets, sizes, words = feature_buckets(texts.iloc[part].tolist(), longest)
            total = np.concatenate([[0], np.cumsum(shared.value[buckets])])
            end = np.cumsum(sizes)
            parts.append(np.stack([sizes, words, (total[end] - total[end - sizes]) // np.maximum(sizes, 1)], axis=1))
        whole = np.concatenate(parts) if parts else np.zeros((0, 3), np.int64)
        return pd.DataFrame(whole, columns=["n_features", "words", "weight"])

    return weigh(F.col(text))


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1, seed: int = 2024,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """One row per document: its id, ``n_features``, ``weight``, ``score`` and ``rank`` among the drawn ones.

    Draws ``percent`` of the documents with ``least_words`` words or more, as
    many as the target asks for by likeness; the others have no rank.
    ``longest`` is the greatest number of words in a feature.
    """
    worth = gains(bucket_counts(docs, longest, text), bucket_counts(target, longest, text))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")).cast("binary"), 256), 1, 8)
    chance = (F.coalesce(F.conv(digits, 16, 10).cast("long"), F.lit(0)) + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = written(
        docs.select(F.col(doc_id), _weighed(docs, worth, longest, text).alias("found"))
        .select(
            doc_id, "found.n_features", "found.weight", (F.col("found.weight") + noise).alias("score"),
            (F.col("found.words") >= least_words).alias("able"),
        ),
        "scored",
    )
    # scores are whole numbers within some ten thousands, so one small table counts them all
    by_score = scored.where("able").groupBy("score").agg(F.count("*").alias("n"))
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = by_score.select("score", "n", F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"))
    places = written(places.select(F.col("score").alias("drawn_score"), "before", F.sum("n").over(Window.partitionBy()).alias("total")), "places")
    limit = F.floor(F.col("total") * percent / 100)
    drawn = places.where(F.col("before") < limit).select("drawn_score", "before", limit.alias("limit"))
    ranked = scored.join(F.broadcast(drawn), F.col("able") & (F.col("score") == F.col("drawn_score")), "left")
    within = F.row_number().over(Window.partitionBy("drawn_score").orderBy(doc_id))
    rank = F.col("before") + within
    out = [doc_id, "n_features", "weight", "score"]
    return (
        ranked.where("drawn_score IS NOT NULL").select(*out, F.when(rank <= F.col("limit"), rank).alias("rank"))
        .unionByName(ranked.where("drawn_score IS NULL").select(*out, F.lit(None).cast("long").alias("rank")))
    )


def drawn_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with their place in a tenth drawn to look like the benchmark texts."""
    read = lambda name: spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    return resample(read("documents"), read("benchmark"))
