"""Finding benchmark passages in documents by greedy string tiling.

A benchmark item leaks into a document when tiles, runs of at least five
equal words, cover 0.8 or more of the item.  Tiles never overlap, in the item
or in the document, and the longest are placed first, so passages whose parts
were moved around are found too.

Seeds are rolling Karp-Rabin hashes of five words.  A document is joined with
the seeds of all items, each distinct seed once; only an item whose shared seeds
could cover enough of it is tiled.  Tiling looks for the longest run of words
that both still have free: hashes of one length tell whether there is a common
run of that length, and a binary search finds the greatest.  It is marked in
both, the place nearest to the beginning first, and the search goes on until
five words are left.  All of this takes memory in proportion to the text, also
where one word repeats a hundred thousand times.

Benchmarks are sent to the executors in blocks of bounded size, and every
block meets every document.  Null and empty texts match nothing, nor do items
of fewer than five words.  Words are compared in lower case.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.names import unused
from tidemark.llm.shingles import mix, pieces, shingles, word_hashes

COVERAGE = 0.8
_SEED = 5
#: Characters of benchmark text that a task holds at a time.
BLOCK_CHARS = 8_000_000


def _runs(words: np.ndarray, free: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where ``length`` free words begin, and the hashes of these runs."""
    taken = np.concatenate([[0], np.cumsum(~free)])
    at = np.flatnonzero(taken[length:] == taken[:-length])
    total, size = np.zeros(len(at), np.uint64), 0
    # words are put together in powers of two, so long runs take few steps
    power, step = words, 1
    while step <= length:
        if length & step:
            total = mix(total + power[at + size])
            size += step
        if 2 * step <= length:
            power = mix(power[:-step] * np.uint64(3) + power[step:])
        step *= 2
    return at, total


def _common(item: tuple, doc: tuple, length: int) -> tuple[int, int] | None:
    """The first place in the item, then in the document, of a free run that both have."""
    at, runs = _runs(*item, length)
    other_at, other_runs = _runs(*doc, length)
    shared = np.flatnonzero(np.isin(runs, other_runs))
    if not len(shared):
        return None
    return int(at[shared[0]]), int(other_at[np.flatnonzero(other_runs == runs[shared[0]])[0]])


def tiled(item: np.ndarray, doc: np.ndarray, least: int = _SEED) -> int:
    """Words of ``item`` that tiles shared with ``doc`` cover; both are word hashes."""
    item, doc = (item, np.ones(len(item), bool)), (doc, np.ones(len(doc), bool))
    covered, most = 0, min(len(item[0]), len(doc[0]))
    while most >= least:
        found = _common(item, doc, most)  # often all that is left is one passage
        if not found:
            low, high = least - 1, most
            while high - low > 1:
                middle = (low + high) // 2
                place = _common(item, doc, middle)
                low, high, found = (middle, high, place) if place else (low, middle, found)
            most = low
        if found:
            for (_, free), begin in zip((item, doc), found):
                free[begin : begin + most] = False
            covered += most
    return covered


def seeds_of(ids: list, texts: list) -> dict:
    """Seed hashes of a block of benchmark items, in order, with their places, and the items' words."""
    words, counts = word_hashes(texts)
    hashed, item = shingles(texts, _SEED)
    first = np.searchsorted(item, np.arange(len(texts)))
    place = np.arange(len(item)) - first[item]
    keep = counts[item] >= _SEED
    order = np.argsort(hashed[keep], kind="stable")
    return {
        "ids": ids, "words": np.split(words, np.cumsum(counts)[:-1]),
        "hashes": hashed[keep][order], "item": item[keep][order], "place": place[keep][order],
    }


def _possible(seeds: dict, hashed: np.ndarray, owner: np.ndarray) -> list[tuple[int, int]]:
    """Text and item wherever the seeds that they share could cover enough of the item."""
    low = np.searchsorted(seeds["hashes"], hashed, "left")
    shared = np.flatnonzero(low < np.searchsorted(seeds["hashes"], hashed, "right"))
    if not len(shared):
        return []
    owner, low = np.unique(np.stack([owner[shared], low[shared]]), axis=1)
    size = np.searchsorted(seeds["hashes"], seeds["hashes"][low], "right") - low
    seed = np.repeat(low, size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    owner, item, place = np.repeat(owner, size), seeds["item"][seed], seeds["place"][seed]
    order = np.lexsort((place, item, owner))
    owner, item, place = owner[order], item[order], place[order]
    new = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(item, prepend=-1))
    # a seed covers the words that the seed before it in the item does not reach
    reach = np.minimum(np.diff(place, prepend=0), _SEED)
    reach[new] = _SEED
    covered = np.add.reduceat(reach, new)
    sizes = np.array([len(w) for w in seeds["words"]])
    enough = new[covered >= COVERAGE * sizes[item[new]]]
    return list(zip(owner[enough].tolist(), item[enough].tolist()))


def covers(seeds: dict, texts: list) -> list[list[tuple]]:
    """Per text the (item id, coverage) of every item that it leaks."""
    out: list[list[tuple]] = [[] for _ in texts]
    possible = _possible(seeds, *shingles(texts, _SEED))
    hashed = {i: word_hashes([texts[i]])[0] for i in {i for i, _ in possible}}
    for i, which in possible:
        words = seeds["words"][which]
        covered = tiled(words, hashed[i])
        if covered >= COVERAGE * len(words):
            out[i].append((seeds["ids"][which], covered / len(words)))
    return out


def _blocks(benchmark: DataFrame):
    """The benchmark as seeds, in blocks of about ``BLOCK_CHARS`` characters."""
    items = benchmark.where(F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + total // BLOCK_CHARS
    for i in range(count):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i).collect()
        if rows:
            yield seeds_of([r["item_id"] for r in rows], [r["text"] for r in rows])


def _leaks(spark: SparkSession, seeds: dict, text: str):
    shared = spark.sparkContext.broadcast(seeds)

    @F.pandas_udf("items array<bigint>, coverage array<double>")
    def leaks(texts: pd.Series) -> pd.DataFrame:
        found = []
        for part in pieces(texts.str.len().fillna(0).to_numpy(int)):
            found += covers(shared.value, texts.iloc[part].tolist())
        return pd.DataFrame({"items": [[i for i, _ in x] for x in found], "coverage": [[c for _, c in x] for x in found]})

    return leaks(F.col(text))


def leaked_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``coverage`` of every item that a document leaks."""
    out = docs.select("doc_id", F.lit(0).cast("long").alias("item_id"), F.lit(0.0).alias("coverage")).limit(0)
    for seeds in _blocks(benchmark):
        found = docs.select("doc_id", _leaks(docs.sparkSession, seeds, "text").alias("leak"))
        pairs = found.select("doc_id", F.explode(F.arrays_zip("leak.items", "leak.coverage")).alias("leak"))
        out = out.unionByName(pairs.select("doc_id", F.col("leak.items").alias("item_id"), "leak.coverage"))
    return out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that leak a benchmark item."""
    (name,) = unused(docs, "leak")
    for seeds in _blocks(benchmark):
        found = docs.withColumn(name, _leaks(docs.sparkSession, seeds, "text"))
        docs = found.where(F.size(f"{name}.items") == 0).drop(name)
    return docs


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item found in a document, over all documents."""
    read = lambda name: spark.read.parquet(os.path.join(base, f"{name}.parquet"))
    return leaked_items(read("documents"), read("benchmark"))
