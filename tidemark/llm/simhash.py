"""Near duplicates by SimHash fingerprints and anchor-point covering.

A text's fingerprint has 64 bits.  Every three-word shingle is hashed, each
time it occurs, and a bit is set if it is set in over half of the hashes.
Fingerprints are linked when at most two bits differ, and texts connected by
links are a component.

Links are found without comparing all fingerprints.  Of two fingerprints that
differ in two bits, one half (32 bits) differs in at most one.  The anchors of a
half are the words of the perfect Hamming code of 31 bits, each with either
last bit: every half lies within one bit of an anchor, its home.  Copies of a
fingerprint go to every anchor within that radius plus one, seventeen at most,
so it meets all fingerprints at home there that differ in at most one bit of
the half.  There they are compared over all 64 bits.  The search is exact, and
2^27 anchors per half keep the groups small.  Equal fingerprints are compared
once.

Null texts and texts without words have the fingerprint zero, which is linked
like any other.  A text of one or two words is one shingle.  Rows without an
id get a component like others but do not name one, unless it has no ids.
"""

from __future__ import annotations

import os
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.groups import attach
from tidemark.llm.scratch import written

_SEED = 42
#: Shingles of a text whose bits are counted at a time.
_PIECE = 100_000
_CODE_BITS = np.uint64(31)
_ONE = np.uint64(1)


def fingerprint(text: str | None) -> int:
    """The 64-bit SimHash of the text's three-word shingles, ASCII letters in lower case."""
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(words, words[1:], words[2:]) if len(words) > 2 else [words])
    total = max(len(words) - 2, 1)
    ones = np.zeros(64, np.int64)
    for begin in range(0, total, _PIECE):
        size = min(_PIECE, total - begin)
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, size)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def anchors(half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The home anchor of every 32-bit half, and all anchors where it is compared, one column each.

    The syndrome of the Hamming code is the exclusive or of the places of all
    set bits, counted from one.  It names the bit to flip to reach the home;
    pairs of places with the same exclusive or lead to the anchors two bits away.
    """
    syndrome = np.zeros(len(half), np.uint64)
    for place in range(1, 32):
        syndrome ^= np.uint64(place) * (half >> np.uint64(place - 1) & _ONE)
    flip = lambda word, place: word ^ np.where(place > 0, _ONE << (np.maximum(place, _ONE) - _ONE), np.uint64(0))
    home = flip(half, syndrome)
    visits = [home, home ^ (_ONE << _CODE_BITS)]
    for place in range(1, 32):
        other = syndrome ^ np.uint64(place)
        further = (syndrome > 0) & (other > place)
        visits.append(np.where(further, flip(flip(half, np.full(len(half), place, np.uint64)), other), home))
    return home, np.stack(visits, axis=1)


def _dealt(frames):
    """Rows of a fingerprint at its home anchor of either half and at those that it visits."""
    for frame in frames:
        prints = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
        for side in (0, 1):
            home, visits = anchors(prints >> np.uint64(32 * side) & np.uint64(0xFFFFFFFF))
            new = np.ones(visits.shape, bool)
            new[:, 1:] = visits[:, 1:] != home[:, None]
            owner = np.concatenate([np.arange(len(prints)), np.nonzero(new)[0]])
            yield pd.DataFrame({
                "anchor": np.concatenate([home, visits[new]]).view(np.int64) * 2 + side,
                "fingerprint": prints[owner].view(np.int64),
                "resident": np.arange(len(owner)) < len(prints),
            })


def links(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints that differ in one or two bits."""
    dealt = written(prints.select("fingerprint").mapInPandas(_dealt, "anchor long, fingerprint long, resident boolean"), "anchors")
    residents = dealt.where("resident").select("anchor", F.col("fingerprint").alias("a"))
    visitors = dealt.where("not resident").select("anchor", F.col("fingerprint").alias("b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2
    return residents.join(visitors, "anchor").where((F.col("a") < F.col("b")) & near).select("a", "b")


def connected(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` in hexadecimal and ``component_id``, the least id connected with it."""

    @F.pandas_udf("long")
    def prints_of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).view(np.int64))

    rows = written(docs.select(F.col(doc_id), prints_of(F.col(text)).alias("fingerprint")), "fingerprints")
    prints = written(rows.groupBy("fingerprint").agg(F.min(doc_id).alias("least"), F.count("*").alias("copies")), "prints")
    found = components(written(links(prints), "links"))
    prints = prints.join(found, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    named = prints.groupBy("component").agg(F.min("least").alias("component_id"))
    as_text = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = written(prints.join(named, "component").select(as_text, "component_id", "copies"), "groups")
    return attach(rows.select(doc_id, as_text), groups, "fingerprint", "copies", rows.count(), F.hash(doc_id)).drop("copies")


def simhash_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint and component."""
    return connected(spark.read.parquet(os.path.join(base, "documents.parquet")))
