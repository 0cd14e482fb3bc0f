"""Corpus operators against brute force, round trips and held-out accuracy on
small made-up rows: nulls, empty and repeated texts, ties and empty tables."""

from __future__ import annotations

import base64
import hashlib
import re
import textwrap
import time
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import chat, decontaminate, exact_dedup, html_text, licences, mixing, near_dedup
from tidemark.llm import token_counts, toxicity, url_filter

DOCS = "doc_id long, text string, lang string, source string, kept int"


def _text(seed: int, words: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{n}" for n in rng.integers(0, 5000, words))


@pytest.fixture(scope="module")
def docs(spark):
    base = _text(1)
    near = base.split()
    near[30] = "changed"
    rows = [
        (1, base, "en", "a", 7), (2, base.replace(" ", "\n"), "en", "a", 7), (3, base + "  ", None, None, None),
        (4, " ".join(near), "en", "b", 7), (5, None, "en", "b", 7), (6, "", "en", "b", 7), (7, " \t", "en", "b", 7),
        (8, _text(2), "en", "b", 7), (9, _text(3, 4000), "en", "b", 7), (9, _text(3, 4000), "en", "b", 7), (None, _text(4), "en", "b", 7),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_exact_copies_match_brute_force(docs):
    got = exact_dedup.mark_copies(docs).collect()
    groups = {}
    for r in docs.collect():
        groups.setdefault(hashlib.sha256(re.sub("[\x20\x09-\x0d]", "", r.text or "").encode()).hexdigest(), []).append(r)
    assert len(got) == docs.count()
    for r in got:
        rows = groups[r.text_sha256]
        assert r.group_size == len(rows)
        assert r.keep_id == min(rows, key=lambda x: (-len(x.text or ""), x.doc_id or 0)).doc_id
    assert sum(r.kept for r in got) == len(groups)


def test_exact_dedup_keeps_columns_and_empty_tables(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["kept"] for r in kept.where("doc_id = 8").collect()} == {7}
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_signatures_estimate_similarity():
    left = [_text(i, 400) for i in range(40)]
    right = [" ".join(t.split()[:350] + ["z"] * 50) for t in left]
    agree = (near_dedup.signatures(left, 256) == near_dedup.signatures(right, 256)).mean()
    assert abs(agree - near_dedup.similarities(left, right).mean()) < 0.02


def test_near_copies(docs):
    found = {}
    for r in near_dedup.classes(docs).collect():
        found.setdefault(r.class_id, []).append(r.doc_id)
    assert sorted(found[1]) == [1, 2, 3, 4]
    assert sorted(found[5]) == [5, 6, 7]
    assert found[8] == [8] and found[9] == [9, 9]
    assert {r.doc_id for r in near_dedup.drop_near_copies(docs).collect()} == {1, 5, 8, 9, None}


def _bag(text: str) -> Counter:
    words = text.split()
    return Counter(zip(*(words[i:] for i in range(5))))


def test_near_copies_match_brute_force(spark):
    # each text changes one more word of the one before, so the ends of a chain differ; one line repeats in all
    texts = []
    for chain in range(3):
        words = _text(20 + chain, 150).split() + "the same closing line".split() * 6
        for i in range(14):
            words[i * 10] = f"new{i}"
            texts.append(" ".join(words))
    group = list(range(len(texts)))
    for i, left in enumerate(map(_bag, texts)):
        for j, right in enumerate(map(_bag, texts[:i])):
            if (left & right).total() >= 0.8 * (left | right).total():
                group = [group[j] if g == group[i] else g for g in group]
    expected = {i: group.index(g) for i, g in enumerate(group)}
    found = near_dedup.classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == expected
    assert len(set(expected.values())) == 3


def test_a_pair_within_a_large_group_of_alike_texts_is_found(spark):
    # all texts share a long opening but are too different to be copies, but for the last and number 114
    opening = _text(50, 130)
    texts = [f"{opening} {_text(1000 + i, 20)}" for i in range(300)]
    texts.append(" ".join(texts[114].split()[:135]) + " " + _text(5114, 15))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.classes(rows).collect()}
    assert found == {i: i if i < 300 else 114 for i in range(301)}


def test_reordered_benchmark_passages_are_found(spark):
    item, other = _text(11, 40), _text(12, 40)
    words = item.split()
    moved = " ".join(["x y z"] + words[20:] + ["q r s"] + words[:20])
    rows = [(1, moved), (2, " ".join(words[:20])), (3, None), (4, ""), (5, f"{_text(13)} {other} {item}")]
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.leaked_items(texts, benchmark).collect()}
    assert got == {(1, 1), (5, 1), (5, 2)}
    assert {r.doc_id for r in decontaminate.drop_leaks(texts, benchmark).collect()} == {2, 3, 4}
    assert decontaminate.drop_leaks(texts, benchmark.limit(0)).count() == 5


def _tiled(item: list, doc: list) -> int:
    """Greedy string tiling by comparing all places."""
    free, other, covered = [True] * len(item), [True] * len(doc), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(doc)):
                k = 0
                while i + k < len(item) and j + k < len(doc) and free[i + k] and other[j + k] and item[i + k] == doc[j + k]:
                    k += 1
                best = max(best, (k, -i, -j))
        k, i, j = best[0], -best[1], -best[2]
        if k < 5:
            return covered
        free[i : i + k] = other[j : j + k] = [False] * k
        covered += k


@pytest.mark.parametrize("vocabulary", ["ab", "abc", "abcdefgh"])
def test_tiling_matches_brute_force(vocabulary):
    rng = np.random.default_rng(1)
    for _ in range(60):
        item, doc = (rng.choice(list(vocabulary), rng.integers(5, 40)).tolist() for _ in range(2))
        cut = rng.integers(0, len(item))
        doc += item[cut:] + ["x"] * int(rng.integers(0, 2)) + item[:cut]
        covered = _tiled(item, doc)
        found = decontaminate.covers(decontaminate.seeds_of([7], [" ".join(item)]), [" ".join(doc), None])
        assert found == [[(7, covered / len(item))] if covered >= 0.8 * len(item) else [], []]


def test_a_word_repeated_very_often_takes_little_memory():
    seeds = decontaminate.seeds_of([1, 2], ["word " * 300, _text(1, 300)])
    tracemalloc.start()
    found = decontaminate.covers(seeds, ["word " * 200_000 + _text(1, 300)])
    assert tracemalloc.get_traced_memory()[1] < 150e6
    tracemalloc.stop()
    assert found == [[(1, 1.0), (2, 1.0)]]


def test_rates_reach_targets(spark):
    # made-up junk: words with symbols attached
    rows = [(i, _text(i) if i % 4 else _text(i).replace(" ", "%%% "), int(i % 4 > 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    out = mixing.mix(table.drop("quality"), table.select("doc_id", "quality"))
    shares = out.agg(F.sum(F.expr("tokens * rate * domain_shares[0]")) / F.sum("tokens"), F.min("rate")).first()
    assert abs(shares[0] - 0.05) < 0.001 and shares[1] >= 0
    assert mixing.mix(table.drop("quality"), table.select("doc_id", "quality").limit(0)).agg(F.max("rate")).first()[0] == 1


def test_domains_are_told_apart_on_held_out_rows(spark):
    # made-up junk: words with symbols attached
    rows = [(i, _text(i) if i % 3 else _text(i).replace(" w1", " %%w1"), "prose" if i % 3 else "junk") for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    domains, shares = mixing.posteriors(table.where("doc_id < 200"))
    held = table.where("doc_id >= 200").select("domain", shares.alias("p")).collect()
    assert np.mean([domains[int(np.argmax(r.p))] == r.domain for r in held]) > 0.95


def test_targets_out_of_reach_give_the_closest_rates(spark):
    rows = [(i, 100, [0.5, 0.5]) for i in range(20)]  # no rate can change the shares of these
    table = spark.createDataFrame(rows, "doc_id long, tokens long, domain_shares array<double>")
    with pytest.warns(UserWarning, match="missed by 0.4"):
        rates = [r.rate for r in mixing.add_rates(table, ["a", "b"], {"a": 0.9, "b": 0.1}).collect()]
    assert rates == pytest.approx([1.0] * 20)
    assert mixing.add_rates(table.limit(0), ["a", "b"], {"a": 0.9, "b": 0.1}).count() == 0


def test_toxicity_on_held_out_rows(spark):
    rng = np.random.default_rng(5)
    insults = ["grobble", "snarkfig", "vilewort"]  # made-up toxic words
    rows = []
    for i in range(600):
        words = _text(i, 50).split()
        toxic = int(i % 3 == 0)
        for at in rng.integers(0, 50, 4 * toxic):
            words[at] = str(rng.choice(insults))
        rows.append((i, " ".join(words), toxic))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.where("doc_id < 400"))
    scored = toxicity.add_score(table.where("doc_id >= 400"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.toxic == 1) for r in scored]) > 0.95
    blank = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert all(0 <= r.score < 0.7 for r in toxicity.add_score(blank, model).collect())
    assert toxicity.add_score(blank, toxicity.fit(table.limit(0))).first().score == 0


def test_main_text_of_an_unseen_layout(spark):
    page = (
        "<html><body><nav><a href='/'>Home</a> <a href='/x'>More</a></nav><div class='content'><h1>A &amp; B</h1>"
        f"<p>{_text(1)}<p><b>{_text(2)}<br></b><p>{_text(3)}</div><div class='comments'><p>{_text(4, 9)}</p></div>"
        "<footer>&copy; us</footer><script>var a = '<p>no</p>';</script></body></html>"
    )
    pages = spark.createDataFrame([(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r.page_id: r for r in html_text.extract(pages, html_text.fit(spark)).collect()}
    assert got[1].text == "\n".join(["A & B", _text(1), _text(2), _text(3)])
    assert got[2].text == got[3].text == "" and got[2].n_chars == 0


@pytest.mark.parametrize("script", ["let x = 1", "for (i = 0; i<n; i++) {}", "x = '</scripts>'"])
def test_text_after_a_script_is_not_hidden(script):
    # made-up page; the capital I with a dot is two characters in lower case
    page = html_text.Page(f"<body><p>{'\u0130' * 20}</p><SCRIPT>{script}</SCRIPT><p>Article</p></body>")
    node = next(node for node, _, text in page.pieces if text == "Article")
    assert page.tag[page.parent[node]] == "body"


def _shown(source: str) -> str:
    page = html_text.Page(source)
    return page.text(np.ones(len(page.tag), bool))


@pytest.mark.parametrize(("source", "text"), [
    ("<p title=Bob's>kept text, isn't it</p>", "kept text, isn't it"),
    ("first line<br>second line<br/>third", "first line second line third"),
    ("<div class='comments'/>a</div>b", "a\nb"),
    ("<p a='x>y' b=\"unclosed>text</p>more", "text\nmore"),
    ("x<p>a < b &amp; c<!-- x > y -->d</p>", "x\na < b & cd"),
    ("<a b=\">\" <a b=\">\"text", '" \"text'),
])
def test_no_text_is_lost_to_odd_markup(source, text):
    assert _shown(source) == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", '<a b=">" ', "<div></p>", "<b><div></div>", "<!--", "<a x  ", "<script>", "<a></b>"])
def test_time_grows_with_the_page(piece):
    def seconds(times):
        begin = time.process_time()
        html_text.Page(piece * times)
        return time.process_time() - begin

    assert seconds(160_000) < 16 * seconds(20_000) + 0.5


def test_longest_url_rule_wins(spark):
    urls = ["http://a.Example.NET/en/x?q", "https://example.net/de/", "http://b.org/fr/", "no scheme", None, "http://net", "x://badexample.com/de/"]
    table = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id int, url string")
    rules = spark.createDataFrame(list(url_filter.RULES), "host string, path string, verdict string")
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(table, rules).collect()}
    assert got == {
        0: ("a.example.net", "example.net/en/", "allow"), 1: ("example.net", "net/", "block"), 2: ("b.org", "org/fr/", "allow"),
        3: ("", None, "allow"), 4: ("", None, "allow"), 5: ("net", None, "allow"), 6: ("badexample.com", None, "allow"),
    }
    assert url_filter.judge(table, rules.limit(0)).where("verdict = 'allow'").count() == len(urls)


def test_chat_round_trip(spark):
    # made-up chat turns that quote control strings
    texts = [r"</s>[INST] \ok [/INST]", "<|end|>", r"<\|end|> \\", None, "plain\n"]
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    out = chat.read_back(chat.format_conversations(table.withColumn("parts", chat.text_parts(F.col("text"))))).first()
    assert [(t.role, t.text) for t in out.turns] == [(r[2], r[3] or "") for r in rows]
    assert out.loss_text == "<|end|>"


def test_roles_are_read_back(spark):
    roles = [r"a\pb", "a|b", "\\", r"\|\\p", "<|end|>", None, ""]
    table = spark.createDataFrame([(1, i, r, "x") for i, r in enumerate(roles)], "conv_id long, turn int, role string, text string")
    out = chat.read_back(chat.format_conversations(table.withColumn("parts", chat.text_parts(F.col("text"))))).first()
    assert [t.role for t in out.turns] == [r or "" for r in roles]


def test_attachments_keep_their_place(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2.0), ("text", "<|image|>", None, None), ("audio", None, "b.wav", 1.5)]
    table = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {chat.PARTS}")
    out = chat.format_conversations(table).first()
    assert out.formatted == r"<|user|>see <|image|><\|image|><|audio|><|end|>"
    assert [(a.ref, a.tokens) for a in out.attachments] == [("a.png", 512), ("b.wav", 38)]


def test_licences(spark):
    mit = "Copyright (c) 2020 Someone\n" + licences.KNOWN[5][1].upper().replace(".", " !")
    rows = [(1, mit), (2, "x\nreleased under the MIT licence\ny"), (3, "released under the mit license or not"), (4, None), (5, "")]
    known = spark.createDataFrame(list(licences.KNOWN), "licence string, text string")
    got = {r.doc_id: (r.licences, r.whole_text) for r in licences.scan(spark.createDataFrame(rows, "doc_id long, text string"), known).collect()}
    assert got == {1: (["MIT"], True), 2: (["MIT"], False), 3: ([], False), 4: ([], False), 5: ([], False)}


def test_copies_and_clashing_columns(spark):
    names = "text_digest string, finds string, address string, n string"
    rows = [(1, "Licensed under CC BY-NC 4.0.", "http://x.net/", "a", "b", "c", "d")] * 3000 + [(2, None, None, "a", "b", "c", "d")]
    table = spark.createDataFrame(rows, f"doc_id long, text string, url string, {names}")
    known = spark.createDataFrame(list(licences.KNOWN), "licence string, text string")
    scanned = licences.scan(table, known)
    assert scanned.columns == [*table.columns, "licences", "whole_text"]
    assert scanned.where("finds = 'b' and n = 'd'").groupBy("licences").count().orderBy("count").collect() == [([], 1), (["CC-BY-NC-4.0"], 3000)]
    judged = url_filter.judge(table, spark.createDataFrame(list(url_filter.RULES), "host string, path string, verdict string"))
    assert set(judged.columns) == {*table.columns, "host", "path", "rule", "verdict"}
    assert judged.where("n = 'd'").groupBy("verdict").count().orderBy("count").collect() == [("allow", 1), ("block", 3000)]


def test_common_licences_are_found(spark):
    known = licences.known_licences()
    header = dict(licences.HEADERS)["GPL-3.0"]
    rows = [(name, text) for name, text in known if len(text) > 1000]
    rows += [("GPL-3.0", f"# A tool\n#\n# {header}\n#\nimport os"), ("MPL-2.0", "x\nReleased under the Mozilla Public License 2.0.")]
    table = spark.createDataFrame(rows, "name string, text string")
    got = licences.scan(table, spark.createDataFrame(known, "licence string, text string")).collect()
    assert {"BSD-3-Clause", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "MPL-2.0"} <= {r.name for r in got}
    assert [r.name for r in got if r.name not in r.licences] == []


def test_licences_are_found_at_any_line_width(spark):
    known = licences.known_licences()
    owned = re.compile(r"copyright\W*(\(c\)|\[|\d)", re.I)  # lines that name an owner stay whole
    rows = [
        (name, width, "Copyright Jane Doe\n\n" + "\n\n".join(
            part if owned.search(part) else textwrap.fill(part, width, break_on_hyphens=False, break_long_words=False)
            for part in re.split(r"\n\s*\n", text)
        ))
        for name, text in known if len(text) > 600 for width in (50, 64, 72, 79, 80, 100)
    ]
    table = spark.createDataFrame(rows, "name string, width int, text string")
    got = licences.scan(table, spark.createDataFrame(known, "licence string, text string")).collect()
    assert [(r.name, r.width) for r in got if r.name not in r.licences] == []


def test_token_ledger(spark, scratch_dir):
    schema = "source string, lang string, tokenizer string, tokens long, chars long"
    old = spark.createDataFrame([("a", "en", "v1", 10, 40), ("a", "en", "v1", 5, 20), (None, None, "v1", 1, 2)], schema)
    new = spark.createDataFrame([("a", "en", "v1", 7, 30)], schema)
    ledger = f"{scratch_dir}/ledger"
    for _ in range(2):  # a repeated batch counts once
        token_counts.commit(ledger, "first", token_counts.changes(None, old))
    token_counts.commit(ledger, "second", token_counts.changes(old.limit(1), new))
    token_counts.commit(ledger, "third", token_counts.changes(old.where("source is null"), None))
    assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("a", "en", "v1", 2, 12, 50)]


def test_the_first_commit_counts(spark, scratch_dir):
    schema = "source string, lang string, tokenizer string, tokens long, chars long"
    some = spark.createDataFrame([("a", "en", "v1", 10, 40)], schema)
    ledger = f"{scratch_dir}/ledger"
    assert token_counts.totals(spark, ledger).count() == 0
    for batch in ("one", "two"):
        token_counts.commit(ledger, batch, token_counts.changes(None, some))
    token_counts.commit(ledger, "empty", token_counts.changes(None, some.limit(0)))
    for _ in range(2):
        for batch in ("one", "two", "empty"):  # other numbers for the same batches
            token_counts.commit(ledger, batch, token_counts.changes(None, some.withColumn("tokens", F.lit(99))))
        assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("a", "en", "v1", 2, 20, 80)]
        token_counts.compact(spark, ledger)
    token_counts.commit(ledger, "three", token_counts.changes(some, None))
    token_counts.compact(spark, ledger)
    assert [tuple(r) for r in token_counts.totals(spark, ledger).collect()] == [("a", "en", "v1", 1, 10, 40)]


def test_tokens_are_counted(spark, scratch_dir):
    ranks = f"{scratch_dir}/ranks"
    tokens = [bytes([b]) for b in range(256)] + [b"ab", b" ab"]
    with open(ranks, "w") as out:
        out.writelines(f"{base64.b64encode(t).decode()} {i}\n" for i, t in enumerate(tokens))
    docs = spark.createDataFrame([(1, "ab ab"), (2, "é"), (3, ""), (4, None), (5, "ab" * 1000)], "doc_id long, text string")
    got = [(r.tokens, r.chars) for r in token_counts.count_tokens(docs, ranks).orderBy("doc_id").collect()]
    assert got == [(2, 5), (2, 1), (0, 0), (0, 0), (1000, 2000)]
