"""Resampling towards a target against the definition, one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import resampling


def _features(text, longest=1):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def _bucket(feature):
    return zlib.crc32(feature.encode()) % 10000


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_matches_the_definition(spark, longest):
    rng = np.random.default_rng(8)
    word = lambda: rng.choice(["Alpha", "beta", "café", "Жи", "x1", "it's", "a_b", "gamma,", "d.e"]) + str(rng.integers(0, 40))
    texts = [" ".join(word() for _ in range(rng.integers(0, 60))) for _ in range(300)] + [None, "", "one", "-- !!"]
    target = [" ".join(f"alpha{i} beta{i}" for i in range(20)), None]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, score int")
    out = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest)

    s = Counter(_bucket(f) for t in texts for f in _features(t, longest))
    t = Counter(_bucket(f) for x in target for f in _features(x, longest))
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    expected = {}
    for i, text in enumerate(texts):
        found = _features(text, longest)
        weight = sum(gain[_bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((i for i, x in enumerate(texts) if len(_features(x)) >= 20), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(able[: len(able) * 10 // 100], 1):
        expected[i][3] = rank
    assert len(able) > 100
    assert {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in out.collect()} == expected


def test_checksums_of_any_length():
    features = [bytes(range(n % 256)) * (n // 256 + 1) for n in range(1, 700, 13)] + [b"a", b"b", b"a"]
    assert resampling.checksums(features).tolist() == [zlib.crc32(f) for f in features]
    assert len(resampling.checksums([])) == 0


def test_ties_null_ids_and_empty_tables(spark):
    text = "the same twenty words " * 6
    docs = spark.createDataFrame([(None, text)] * 20 + [(7, text)] * 20, "doc_id long, text string")
    out = resampling.resample(docs, docs.select("text").limit(0), percent=50).collect()
    assert len(out) == 40 and sorted(r["rank"] for r in out if r["rank"]) == list(range(1, 21))
    assert len({r.doc_id for r in out if r["rank"]}) == 1
    assert resampling.resample(docs.limit(0), docs).count() == 0
