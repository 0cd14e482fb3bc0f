"""The filter audit against a plain simulation of every order."""

from __future__ import annotations

import itertools
import re
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm import filter_audit

SCHEMA = "doc_id long, text string, source string, quality int, toxic int, filter string"


def _rows():
    many = " ".join(f"w{i}" for i in range(250))
    repeated = "again and " * 150
    texts = [
        many, many, repeated, repeated + "#", "SHOUTED " + many, "A B C", "", None, "\t\n", many + " | x", many,
        " ".join(["Word"] * 300), "x" * 5000, None, "Ä " * 260, many.upper(),
    ]
    sources = ["a", "a", "b", None, "", "b", "a", "b", "a", "c", "b", "a", "b", "c", "a", "a"]
    return [(i, t, s, i % 2, int(i % 3 == 0) if i != 4 else None, "own") for i, (t, s) in enumerate(zip(texts, sources))]


def _fails(rows):
    """Failed filters per document, worked out one text at a time."""
    seen, out = set(), {}
    for doc_id, text, *_ in sorted(rows):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        out[doc_id] = {
            name for name, failed in {
                "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
            }.items() if failed
        }
        seen.add(text)
    return out


def test_audit_matches_a_simulation_of_every_order(spark):
    rows = _rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    failing = filter_audit.failing_ids(docs, filter_audit.corpus_filters()) | {"E": filter_audit.repeated_ids(docs)}
    losses = {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1}
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(docs, failing, losses).collect()}

    fails, expected, shapley = _fails(rows), {}, Counter()
    for part in {r[2] or "" for r in rows}:
        members = [r for r in rows if (r[2] or "") == part]
        for order in itertools.permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in fails[r[0]]]
                late = [r for r in members if name in fails[r[0]] and r not in left]
                left = [r for r in left if r not in gone]
                alone = sum(fails[r[0]] == {name} for r in members)
                expected[part, "".join(order), step] = (
                    len(left), len(gone), len(late), alone, sum(r[3] == 1 for r in gone), sum(r[4] == 1 for r in gone)
                )
                shapley[part, name] += len(gone)
    assert got == {k: (*v, shapley[k[0], k[1][k[2] - 1]]) for k, v in expected.items()}


def test_empty_tables_and_repeated_rows(spark):
    docs = spark.createDataFrame(_rows(), SCHEMA)
    conditions = {"A": F.col("text").isNull(), "B": F.lit(None).cast("boolean")}
    empty = docs.limit(0)
    assert filter_audit.audit(empty, filter_audit.failing_ids(empty, conditions)).count() == 0
    twice = docs.unionByName(docs).unionByName(spark.createDataFrame([(None, None, "c", None, None, "own")], SCHEMA))
    whole = filter_audit.audit(twice, filter_audit.failing_ids(twice, conditions)).where("filter_order = 'AB'")
    assert whole.agg(F.sum(F.when(F.col("step") == 1, F.col("removed")))).first()[0] == 5
    assert whole.agg(F.sum(F.when(F.col("step") == 2, F.col("kept")))).first()[0] == 28
