"""Main text of web pages, by gradient-boosted trees over their elements.

Trees learned with Spark give every element of a page the chance that it is
part of the article.  Then the likeliest consistent choice is taken: what lies
in a dropped element is dropped too, and a kept element may lose parts.

The trees learn from pages that :func:`training_pages` lays out at random:
articles in several kinds of markup between menus, headers, sidebars,
adverts, notices, forms, comments and footers, with the answer for each
element.  The learner sees structure and lengths, not words.

Character references are decoded, white space within a block becomes one
space, and blocks are joined by line ends.  Null and empty pages, and pages
without an article, have an empty text.
"""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.dom import HIDDEN, Page, decode
from tidemark.llm.shingles import pieces
from tidemark.llm.scratch import written


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("x" * rng.randint(2, 9) for _ in range(rng.randint(least, most))) + "."


def _links(rng: random.Random) -> str:
    items = [f'<a href="/{i}">{_words(rng, 1, 3)}</a>' for i in range(rng.randint(2, 12))]
    return rng.choice([
        "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>", " | ".join(items), "".join(f"<p>{i}</p>" for i in items),
    ])


def _aside(rng: random.Random) -> str:
    """Something that is no article: element, its name and its content."""
    note = lambda: _words(rng, 2, 45)
    tag, names, inside = rng.choice([
        ("nav", ["", "menu", "nav"], lambda: _links(rng)), ("div", ["menu", "nav-main", "breadcrumbs"], lambda: _links(rng)),
        ("header", ["", "site-header"], lambda: f"<p>{note()}</p>" + _links(rng)),
        ("footer", ["", "footer"], note), ("footer", ["", "site-footer"], lambda: f"<p>{note()}</p>" + _links(rng)),
        ("div", ["footer", "copyright"], note), ("aside", ["", "sidebar"], lambda: f"<h2>{_words(rng, 1, 4)}</h2>{_links(rng)}<p>{note()}</p>"),
        ("div", ["sidebar", "related", "recommended"], lambda: f"<p>{note()}</p>" + _links(rng)),
        ("div", ["ad", "ads", "advert", "banner", "promo", "sponsored"], note), ("aside", ["ad", "promo"], lambda: f"<p>{note()}</p>"),
        ("div", ["cookie-notice", "notice", "consent"], lambda: f"<p>{note()}</p><button>{_words(rng, 1, 2)}</button>"),
        ("form", ["", "search", "newsletter", "login"], lambda: f"<label>{note()}</label><input><button>{_words(rng, 1, 2)}</button>"),
        ("div", ["share", "social", "subscribe"], lambda: note() + _links(rng)),
        ("section", ["comments", "replies"], lambda: "".join(f'<div class="comment"><p>{note()}</p></div>' for _ in range(rng.randint(1, 8)))),
        ("div", ["comments", "comment-list"], lambda: "".join(f"<p>{note()}</p>" for _ in range(rng.randint(1, 8)))),
    ])
    name = rng.choice(names)
    label = f' {rng.choice(["class", "id"])}="{name}"' if name else ""
    return f'<{tag}{label} data-part="0">{inside()}</{tag}>'


def _article(rng: random.Random) -> str:
    parts = []
    for _ in range(rng.randint(1, 14)):
        body = _words(rng, 1, 120)
        parts.append(rng.choice([
            f"<p>{body}</p>", f"<p>{body}</p>", f"<p>{body}<b>{_words(rng, 1, 4)}</b><br>", f"<p>{body}<a href='/'>{_words(rng, 1, 3)}</a></p>",
            f"<h2>{_words(rng, 1, 6)}</h2><p>{body}</p>", f"<ul><li>{body}</li><li>{_words(rng, 1, 30)}</li></ul>",
            f"<blockquote>{body}</blockquote>", f"<div>{body}</div>", f"<table><tr><td>{body}</td><td>{_words(rng, 1, 4)}</td></tr></table>",
        ]))
        if rng.random() < 0.06:
            parts.append(_aside(rng))
    title = f"<h1>{_words(rng, 1, 10)}</h1>" if rng.random() < 0.8 else ""
    tag, names = rng.choice([("article", ["", "post"]), ("main", ["", "content"]), ("div", ["content", "article-body", "entry", "story", "post", ""]), ("section", ["", "main-text"])])
    name = rng.choice(names)
    label = f' class="{name}"' if name else ""
    return f'<{tag}{label} data-part="1">{title}{"".join(parts)}</{tag}>'


def training_pages(count: int = 500, seed: int = 7) -> list[str]:
    """Made-up pages; ``data-part`` says where an article (1) or something else (0) begins."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        parts = [_aside(rng) for _ in range(rng.randint(1, 7))]
        parts.insert(rng.randint(0, len(parts)), _article(rng))
        body = "".join(parts)
        pages.append(f"<html><head><title>t</title></head><body>{f'<div>{body}</div>' if rng.random() < 0.3 else body}</body></html>")
    return pages


def _labelled(pages: list[str]) -> np.ndarray:
    rows = []
    for source in pages:
        page = Page(source)
        answer = np.ones(len(page.tag))
        for i in range(1, len(answer)):
            part = re.search(r'data-part="(\d)"', page.attrs[i])
            answer[i] = min(float(part[1]), answer[page.parent[i]]) if part else answer[page.parent[i]]
        rows.append(np.column_stack([answer, page.features()])[1:])
    return np.concatenate(rows)


def fit(spark: SparkSession, pages: int = 300, trees: int = 6, depth: int = 4) -> list:
    """Boosted trees as nested tuples, learned from so many made-up pages."""
    rows = [(float(r[0]), Vectors.dense(r[1:])) for r in _labelled(training_pages(pages))]
    vectors = written(spark.createDataFrame(rows, ["label", "features"]).coalesce(1), "training-pages")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.5, maxBins=16, seed=1).fit(vectors)
    return [(w, _tree(t.toDebugString)) for w, t in zip(model.treeWeights, model.trees)]


def _tree(printed: str):
    """A printed tree as (feature, threshold, left, right) or a value."""
    lines = iter(line.strip() for line in printed.splitlines()[1:] if line.strip())

    def node():
        line = next(lines)
        if line.startswith("Predict:"):
            return float(line.split()[1])
        feature, threshold = re.search(r"feature (\d+) <= ([-\d.eE]+)", line).groups()
        left = node()
        next(lines)
        return int(feature), float(threshold), left, node()

    return node()


def _predict(tree, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    feature, threshold, left, right = tree
    low = x[:, feature] <= threshold
    out = np.empty(len(x))
    out[low], out[~low] = _predict(left, x[low]), _predict(right, x[~low])
    return out


def main_texts(trees: list, sources) -> list[str]:
    """Main text of every page."""
    out = []
    for part in pieces(np.array([len(s or "") for s in sources]), 2_000_000):
        pages = [Page(s or "") for s in sources[part]]
        x = np.concatenate([p.features() for p in pages])
        chance = 1 / (1 + np.exp(-2 * sum(w * _predict(t, x) for w, t in trees)))
        at = 0
        for page in pages:
            mine = chance[at : at + len(page.tag)].copy()
            at += len(page.tag)
            mine[[i for i, tag in enumerate(page.tag) if tag in HIDDEN or tag == "head"]] = 0
            out.append(page.text(decode(page.parent, mine)))
    return out


def extract(pages: DataFrame, trees: list, html: str = "html") -> DataFrame:
    """``pages`` with ``text`` and its length ``n_chars``; input columns of these names are replaced."""
    @F.pandas_udf("string")
    def text(sources: pd.Series) -> pd.Series:
        return pd.Series(main_texts(trees, sources.tolist()))

    pages = pages.withColumn("text", text(F.col(html)))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(os.path.join(base, "pages.parquet"))
    return extract(pages.select("page_id", "url", "html"), fit(spark)).select("page_id", "url", "text", "n_chars")
