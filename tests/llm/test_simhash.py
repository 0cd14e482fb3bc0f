"""SimHash components against fingerprints and pairs worked out one by one."""

from __future__ import annotations

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def _plain(text) -> int:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "A b\x0bc a B c d", "Ä İ x\x00y z " * 50, "word " * 250_000])
def test_fingerprints(text):
    assert simhash.fingerprint(text) == _plain(text)


def test_fingerprints_equal_the_hash_function_of_the_engine(spark):
    row = spark.range(1).select(F.xxhash64(F.lit("ein zwei drei")).alias("h")).first()
    assert simhash.fingerprint("ein zwei drei") == row.h % 2**64


def test_links_are_all_pairs_within_two_bits(spark):
    rng = np.random.default_rng(3)
    prints = {0, 2**64 - 1, 1 << 31, 1 << 63, 3 << 31}
    for base in rng.integers(0, 2**63, 30, dtype=np.uint64).tolist() + [0]:
        for _ in range(12):
            flipped = base
            for bit in rng.integers(0, 64, rng.integers(0, 4)):
                flipped ^= 1 << int(bit)
            prints.add(flipped)
    signed = sorted(p - 2**64 if p >= 2**63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    got = {tuple(r) for r in simhash.links(table).collect()}
    assert got == {(a, b) for a in signed for b in signed if a < b and bin((a ^ b) % 2**64).count("1") <= 2}


def test_components(spark):
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words), " ".join(words).upper(), " ".join(words[:-1] + ["x"]), "", None, " \n", "something else altogether", " ".join(words)]
    rows = [(i, t, "own") for i, t in enumerate(texts)] + [(None, "no id here at all", "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = {r.doc_id: r for r in simhash.connected(docs).collect()}
    prints = [_plain(t) for _, t, _ in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints):
            if bin(a ^ b).count("1") <= 2:
                group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
    assert [got[r[0]].component_id for r in rows] == group[:-1] + [None]
    assert [got[r[0]].fingerprint for r in rows] == [f"{p:016x}" for p in prints]
    assert simhash.connected(docs.limit(0)).count() == 0
