"""Near duplicates by BagMinHash and exact multiset overlap.

A text is the multiset of its five-word shingles.  Two texts are linked when
their weighted Jaccard similarity (sum of least counts over sum of greatest)
is 0.8 or more, and texts connected by links form a class.

Signatures follow BagMinHash.  Every shingle carries Poisson processes, one
for each dyadic band of its count ([0,1), [1,2), [2,4), ...), whose points
have a time, a level within the band and a register.  Points above the count
are ignored, and the earliest point of each register makes the signature, so
two texts agree in a register with a probability that equals their
similarity.  Points later than a limit cannot matter once every register is
filled, so most shingles cost one hash.

Registers are hashed in bands of five, and texts that share a band's hash
share a bucket.  Buckets are searched in three steps, none of which grows with
the square of a group:

1. Every text is compared with the centre of one of its buckets: the member
   whose buckets hold the most texts, which is the one most like the others.
   This connects most copies, also in groups of many thousand.
2. Small buckets whose texts are still apart are compared pair by pair.
3. In large ones every text is looked up by its rarest shingles.  Two texts with
   a similarity of 0.8 must share one of them, so texts that have only a common
   template in common never meet.  It is compared with the likeliest members of a
   component first, and with the others only if it stays apart.  Within these
   buckets the search is exact.

Null and empty texts have no shingles: they are copies of one another.  Equal
texts are always in one class and are compared once.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemark.llm.components import components
from tidemark.llm.groups import attach
from tidemark.llm.names import unused
from tidemark.llm.scratch import written
from tidemark.llm.shingles import OWNER_SHIFT, mix, pieces, shingles, weighted

SIMILARITY = 0.8
_ROWS = 5
_BANDS = 16
_REGISTERS = _ROWS * _BANDS
#: Pairs of one centre that a task compares.
_PAIRS = 2000
#: Largest bucket that is compared pair by pair.
_SMALL = 12
#: Texts that agree in fewer registers are not compared.  Of pairs with a
#: similarity of 0.8, fewer than one in ten billion agree in so few.
_LEAST_AGREEMENT = 40
#: Members of a component that a text is compared with before all others.
_FIRST = 16
#: Parts of the shingles whose parity is compared before the texts.
_PARITY = 1024
#: Logarithm of the ratio between neighbouring classes of text sizes.
_CLASS = 0.05


def _uniform(x: np.ndarray) -> np.ndarray:
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53


def signatures(texts, registers: int = _REGISTERS) -> np.ndarray:
    """BagMinHash signature of every text, one row each; zeros without words."""
    shingle, count = weighted(*shingles(texts))
    owner = (shingle >> OWNER_SHIFT).astype(np.int64)
    element = shingle & ((np.uint64(1) << OWNER_SHIFT) - np.uint64(1))
    out = np.zeros((len(texts), registers), np.uint64)
    total = np.bincount(owner, weights=count, minlength=len(texts))
    open_ = total > 0
    slack = 2.0
    while open_.any():
        limit = np.where(open_, registers / np.maximum(total, 1) * (np.log(registers) + slack), -1.0)
        # band 0 is all that a shingle that occurs once has
        at = np.flatnonzero(open_[owner])
        repeated = at[count[at] > 1]
        more = np.ceil(np.log2(count[repeated])).astype(np.int64)
        band = np.concatenate([np.zeros(len(at), np.int64), *(np.full((more >= k).sum(), k) for k in range(1, more.max(initial=0) + 1))])
        at = np.concatenate([at, *(repeated[more >= k] for k in range(1, more.max(initial=0) + 1))])
        width = 2.0 ** np.maximum(band - 1, 0)
        seed = mix(element[at] + band.astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
        most = limit[owner[at]]
        time = np.zeros(len(at))
        times, cells, marks = [], [], []
        step = 0
        while len(at):
            step += 1
            point = mix(seed + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
            time = time - np.log(_uniform(point)) / width
            alive = np.flatnonzero(time <= most)
            at, band, width, seed, time, most, point = (x[alive] for x in (at, band, width, seed, time, most, point))
            # the time comes from the upper 53 bits, the register from the others
            register = ((point & np.uint64(2047)) * np.uint64(registers) >> np.uint64(11)).astype(np.int64)
            cell = owner[at] * registers + register
            upper = np.flatnonzero(band)
            above = upper[width[upper] * (1 + _uniform(mix(point[upper]))) >= count[at[upper]]]
            times.append(np.delete(time, above))
            cells.append(np.delete(cell, above))
            marks.append(np.delete(point, above))
        time, cell, mark = np.concatenate(times), np.concatenate(cells), np.concatenate(marks)
        earliest = np.full(out.size, np.inf)
        np.minimum.at(earliest, cell, time)
        first = time == earliest[cell]
        out.reshape(-1)[cell[first]] = mark[first]
        open_ &= np.isinf(earliest.reshape(out.shape)).any(axis=1)
        slack *= 2
    return out


def _hashed(frames):
    places = np.arange(16, dtype=np.uint64) * np.uint64(4)
    for frame in frames:
        for part in pieces(frame["text"].str.len().to_numpy()):
            signature = signatures(frame["text"].iloc[part].tolist())
            folded = np.zeros((len(signature), _BANDS), np.uint64)
            for row in range(_ROWS):
                folded = mix(folded + signature[:, row::_ROWS])
            digits = (mix(signature) >> np.uint64(60)).reshape(len(signature), -1, 16)
            yield pd.DataFrame({
                "text_key": frame["text_key"].iloc[part].array,
                "marks": list(np.bitwise_or.reduce(digits << places, axis=2).view(np.int64)),
                "buckets": list(folded.view(np.int64)),
            })


def _agreement(left: str, right: str) -> Column:
    """Registers in which two ``marks``, with four bits for each register, agree."""
    same = F.lit(_REGISTERS)
    for i in range(_REGISTERS // 16):
        x = F.get(left, F.lit(i)).bitwiseXOR(F.get(right, F.lit(i)))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        x = x.bitwiseOR(F.shiftrightunsigned(x, 2))
        same = same - F.bit_count(x.bitwiseAND(F.lit(0x1111111111111111)))
    return same


def similarities(left, right) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in each place."""
    n = len(left)
    (a, a_count), (b, b_count) = weighted(*shingles(left)), weighted(*shingles(right))
    both, count = np.concatenate([a, b]), np.concatenate([a_count, b_count])
    order = np.argsort(both, kind="stable")  # merges two sorted runs
    both, count = both[order], count[order]
    owner = (both >> OWNER_SHIFT).astype(np.int64)
    same = np.flatnonzero(both[1:] == both[:-1])
    shared = np.bincount(owner[same], np.minimum(count[same], count[same + 1]), n)
    total = np.bincount(owner, count, n)
    return np.where(total > 0, shared / np.maximum(total - shared, 1), 1.0)


def _similar(frames):
    for frame in frames:
        for part in pieces((frame["left_text"].str.len() + frame["right_text"].str.len()).to_numpy()):
            some = frame.iloc[part]
            linked = similarities(some["left_text"].tolist(), some["right_text"].tolist()) >= SIMILARITY
            yield some.loc[linked, ["component", "other"]]


def _links(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Components that similar pairs connect.

    ``pairs`` has ``a`` and ``b``, its centre, with the ``component`` of one
    and the ``other`` of the second.
    """
    spread = pairs.groupBy("b").agg(F.ceil(F.count("*") / _PAIRS).alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    centres = (
        texts.withColumnRenamed("text_key", "b").join(spread, "b", "left")
        .select("b", F.col("text").alias("right_text"), F.explode(F.sequence(F.lit(1), parts)).alias("part"))
    )
    return (
        pairs.join(spread, "b", "left")
        .withColumn("part", F.pmod(F.hash("a"), parts) + 1)
        .join(texts.select(F.col("text_key").alias("a"), F.col("text").alias("left_text")), "a")
        .join(centres, ["b", "part"])
        .select("component", "other", "left_text", "right_text")
        .mapInPandas(_similar, "component string, other string")
        .select(F.col("component").alias("a"), F.col("other").alias("b"))
    )


def _apart(state: DataFrame) -> DataFrame:
    """Buckets whose texts are not all connected, with their size ``n`` and ``centre``."""
    return (
        state.select("text_key", "marks", "component", "likeness", F.explode("buckets").alias("bucket"))
        .groupBy("bucket").agg(
            F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("n"),
            F.max(F.struct("likeness", "text_key", "marks", "component")).alias("centre"),
        )
        .where("least != most").select("bucket", "n", "centre")
    )


def _members(state: DataFrame, apart: DataFrame) -> DataFrame:
    return state.select("text_key", "marks", "component", F.explode("buckets").alias("bucket")).join(apart, "bucket")


def _centre_pairs(state: DataFrame) -> DataFrame:
    """Every text with the likeliest centre among its buckets."""
    return (
        _members(state, _apart(state)).where("text_key != centre.text_key")
        .withColumn("agreement", _agreement("marks", "centre.marks"))
        .where(F.col("agreement") >= _LEAST_AGREEMENT)
        .groupBy(F.col("text_key").alias("a"), "component").agg(F.max(F.struct("agreement", "centre")).alias("best"))
        .select("a", F.col("best.centre.text_key").alias("b"), "component", F.col("best.centre.component").alias("other"))
    )


def _small_pairs(state: DataFrame, apart: DataFrame) -> DataFrame:
    """Pairs of texts that share a small bucket and are not connected."""
    left = _members(state, apart.where(F.col("n") <= _SMALL).select("bucket"))
    right = left.select("bucket", *(F.col(c).alias(f"b_{c}") for c in ("text_key", "marks", "component")))
    likely = _agreement("marks", "b_marks") >= _LEAST_AGREEMENT
    return (
        left.join(right, "bucket")
        .where((F.col("text_key") < F.col("b_text_key")) & (F.col("component") != F.col("b_component")) & likely)
        .select(F.col("text_key").alias("a"), F.col("b_text_key").alias("b"), "component", F.col("b_component").alias("other"))
        .distinct()
    )


def _elements(frames):
    """Every text's shingles as a set: the n-th occurrence of a shingle is an element of its own.

    ``parity`` has a bit for each of many parts of the elements, set if the
    text has an odd number of that part.  Two texts differ in at least as many
    elements as bits.
    """
    for frame in frames:
        for part in pieces(frame["text"].str.len().to_numpy()):
            some = frame.iloc[part]
            hashed, count = weighted(*shingles(some["text"].tolist()))
            owner = np.repeat((hashed >> OWNER_SHIFT).astype(np.int64), count)
            first = np.repeat(np.cumsum(count) - count, count)
            element = np.repeat(hashed & ((np.uint64(1) << OWNER_SHIFT) - np.uint64(1)), count)
            element = mix(element + (np.arange(len(element)) - first).astype(np.uint64) * np.uint64(0xD1342543DE82EF95))
            parity = np.bincount(owner * _PARITY + (element % np.uint64(_PARITY)).astype(np.int64), minlength=len(some) * _PARITY) % 2
            yield pd.DataFrame({
                "text_key": some["text_key"].array,
                "parity": list(np.packbits(parity.astype(bool)).view(np.int64).reshape(len(some), -1)),
                "elements": np.split(element.view(np.int64), np.searchsorted(owner, np.arange(1, len(some)))),
            })


def _rare_elements(crowded: DataFrame, texts: DataFrame) -> DataFrame:
    """The rarest elements of every text, with the element's ``place``, and the text's ``size`` and ``parity``.

    The order, rarest first, is the same for all texts.  A text that is at
    least as similar as ``SIMILARITY`` lacks at most a share of
    1 - ``SIMILARITY`` of the elements, so the elements beyond that many need
    not be looked up.  Elements of one text alone only take up places.
    """
    sets = written(
        texts.join(crowded, "text_key", "left_semi").select("text_key", "text")
        .mapInPandas(_elements, "text_key string, parity array<bigint>, elements array<bigint>"),
        "sets",
    )
    elements = sets.select("text_key", F.size("elements").alias("size"), F.explode("elements").alias("number")).select(
        "text_key", "size", F.col("number").cast("string").alias("element")
    )
    shared = written(elements.groupBy("element").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    found = attach(elements, shared, "element", "n", elements.count(), F.hash("text_key")).where("n IS NOT NULL")
    text = Window.partitionBy("text_key")
    alone = F.col("size") - F.count("*").over(text)
    return (
        found.withColumn("place", alone + F.row_number().over(text.orderBy("n", "element")))
        .where(F.col("place") <= F.floor(F.col("size") * (1 - SIMILARITY) + 1e-6) + 1)
        .select("text_key", "size", "element", "place").join(crowded, "text_key").join(sets.select("text_key", "parity"), "text_key")
    )


def _class(size: Column) -> Column:
    return F.floor(F.log(size) / _CLASS)


def _rare_pairs(state: DataFrame, apart: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs of unconnected texts of large buckets that can be similar by their rarest elements.

    Similar texts share at least ``least`` of their elements together, so at
    the first element that both have, enough must be left on either side, and
    their parities may not tell that they differ in too many.
    The shorter text is looked up by its own size, the longer one by all sizes
    that its element's place leaves possible.
    """
    sizes = state.groupBy("component").agg(F.count("*").alias("connected"))
    crowded = _members(state, apart.where(F.col("n") > _SMALL).select("bucket")).select("text_key", "component").distinct()
    rare = written(_rare_elements(crowded.join(sizes, "component"), texts), "rare")
    least = SIMILARITY / (1 + SIMILARITY)
    left = F.col("size") - F.col("place") + 1
    most = F.least(F.col("size"), left / least - F.col("size") + 1e-6)
    shorter = rare.where(left >= 2 * least * F.col("size") - 1e-6).withColumn("class", _class(F.col("size")))
    longer = rare.where(most >= SIMILARITY * F.col("size") - 1e-6).withColumn(
        "class", F.explode(F.sequence(_class(SIMILARITY * F.col("size") - 1e-6), _class(most)))
    )
    # texts that are connected with one another need no comparison: only those outside the
    # greatest component of a group meet all others
    key = ["element", "class"]
    groups = (
        shorter.select(*key, "connected", "component").unionByName(longer.select(*key, "connected", "component"))
        .groupBy(*key).agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max(F.struct("connected", "component")).alias("home"))
        .where("low != high").select(*key, F.col("home.component").alias("home"))
    )
    groups = written(groups, "groups")
    shorter, longer = (written(x.join(groups, key), "looked_up") for x in (shorter, longer))
    other = longer.select(*key, *(F.col(c).alias(f"b_{c}") for c in ("text_key", "parity", "component", "size", "place", "home")))
    enough = F.least(left, F.col("b_size") - F.col("b_place") + 1) >= least * (F.col("size") + F.col("b_size")) - 1e-6
    differ = sum(F.bit_count(F.get("parity", F.lit(i)).bitwiseXOR(F.get("b_parity", F.lit(i)))) for i in range(_PARITY // 64))
    enough &= differ <= (1 - 2 * least) * (F.col("size") + F.col("b_size")) + 1e-6
    possible = enough & (F.col("component") != F.col("b_component")) & (F.col("size") <= F.col("b_size"))
    away = shorter.where("component != home").join(other, key).where(possible)
    home = shorter.where("component = home").join(other.where("b_component != b_home"), key).where(possible)
    pair = lambda rows, a, b: rows.select(
        F.col(f"{a}text_key").alias("a"), F.col(f"{b}text_key").alias("b"), F.col(f"{a}component").alias("component"),
        F.col(f"{b}component").alias("other"), differ.alias("differ"),
    )
    return pair(away, "", "b_").unionByName(pair(home, "b_", "")).distinct()


def _likeliest(pairs: DataFrame) -> DataFrame:
    """Of every text's pairs with one component, those that seem to differ least."""
    order = Window.partitionBy("a", "other").orderBy("differ", "b")
    return pairs.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= _FIRST).drop("nth")


def _still_apart(pairs: DataFrame, state: DataFrame) -> DataFrame:
    """``pairs`` whose texts are not connected in ``state``, with their components there."""
    now = state.select("text_key", "component")
    return (
        pairs.select("a", "b").join(now.withColumnRenamed("text_key", "a"), "a")
        .join(now.toDF("b", "other"), "b").where("component != other")
    )


def _connected(state: DataFrame, pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``state`` with the components that similar pairs connect made one."""
    links = written(_links(written(pairs, "pairs"), texts), "links")
    if links.isEmpty():
        return state
    merged = components(links).toDF("old", "new")
    joined = state.join(merged, F.col("component") == F.col("old"), "left")
    return written(joined.withColumn("component", F.coalesce("new", "component")).select(*state.columns), "state")


def text_classes(docs: DataFrame, text: str = "text") -> DataFrame:
    """``text_key`` (MD5 of the text) and ``component`` of every text that shares a bucket."""
    keyed = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).select(F.md5("text").alias("text_key"), "text")
    hashed = keyed.mapInPandas(_hashed, "text_key string, marks array<bigint>, buckets array<bigint>").distinct()
    # a bucket's hash differs from band to band
    buckets = F.transform("buckets", lambda bucket, band: F.xxhash64(band, bucket))
    hashed = written(hashed.withColumn("buckets", buckets), "signatures")
    members = hashed.select("text_key", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    likeness = members.join(shared, "bucket").groupBy("text_key").agg(F.sum("n").alias("likeness"))
    state = written(hashed.join(likeness, "text_key").withColumn("component", F.col("text_key")), "state")
    texts = written(keyed.join(state.select("text_key"), "text_key").dropDuplicates(["text_key"]), "texts")
    state = _connected(state, _centre_pairs(state), texts)
    state = _connected(state, _small_pairs(state, _apart(state)), texts)
    # one link is enough to connect a text with a component of many thousand
    pairs = written(_rare_pairs(state, _apart(state), texts), "possible")
    state = _connected(state, _likeliest(pairs), texts)
    state = _connected(state, _still_apart(pairs, state), texts)
    return state.select("text_key", "component")


def classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``text_key``, ``class_id`` (least id) and ``class_size``."""
    found = text_classes(docs, text)
    rows = docs.select(F.col(doc_id), F.md5(F.coalesce(F.col(text), F.lit(""))).alias("text_key"))
    total = rows.count()
    sizes = rows.groupBy("text_key").agg(F.min(doc_id).alias("least"), F.count("*").alias("copies"))
    sizes = sizes.join(found, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    whole = sizes.groupBy("component").agg(F.min("least").alias("class_id"), F.sum("copies").alias("class_size"))
    by_text = sizes.join(whole, "component").select("text_key", "class_id", "class_size")
    by_text = written(by_text, "classes")
    return attach(rows, by_text, "text_key", "class_size", total, F.hash(doc_id))


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet"))
    return classes(docs).select("doc_id", "class_id", "class_size")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The document with the least id of every class, with its columns as they were.

    Rows that repeat id and text of that document are the same document and
    stay with it.  Of documents without an id, one text of a class stays.
    """
    key, gone = unused(docs, "text_key", "gone_id")
    dropped = classes(docs).where(~F.col("doc_id").eqNullSafe(F.col("class_id"))).select(
        F.col("doc_id").alias(gone), F.col("text_key").alias(f"{gone}_text")
    )
    keyed = docs.withColumn(key, F.md5(F.coalesce("text", F.lit(""))))
    same = F.col("doc_id").eqNullSafe(F.col(gone)) & (F.col(key) == F.col(f"{gone}_text"))
    return keyed.join(dropped, same, "left_anti").drop(key)
