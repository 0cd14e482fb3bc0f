"""Licence texts and notices in documents, by canonical digest.

Case, punctuation, white space, copyright lines and spellings that mean the
same are evened out; the digest of what is left is joined with the digests of
known licence texts.  The whole document is looked up, and every paragraph and
line of it, since notices often stand on their own.  Only pieces as long as
some known text are hashed; others cannot match.

``known_licences`` has the full texts of Apache-2.0, Artistic-1.0, BSD (two and
three clauses), CC0-1.0, GFDL-1.2 and 1.3, GPL-1.0 to 3.0, ISC, LGPL-2.0 to
3.0, MIT, and MPL-1.1 and 2.0, and the usual notices of these and of the
licences in ``NAMES``.  Other licences, and texts with changed wording, are
not found.

Null and empty texts have no licence.  Equal texts get equal results.
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.groups import attach
from tidemark.llm.names import unused
from tidemark.llm.scratch import written

#: Licence identifiers and texts that stand for them.
KNOWN = (
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "Released under the MIT License."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
)

#: Names by which notices call a licence.
NAMES = {
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "Apache-2.0"),
    "Artistic-1.0": ("the Artistic License 1.0", "Artistic-1.0"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the Simplified BSD License", "BSD-2-Clause"),
    "BSD-3-Clause": ("the BSD 3-Clause License", "the 3-Clause BSD License", "the New BSD License", "BSD-3-Clause"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "the Boost Software License 1.0", "BSL-1.0"),
    "EPL-2.0": ("the Eclipse Public License, Version 2.0", "the Eclipse Public License 2.0", "EPL-2.0"),
    "ISC": ("the ISC License", "ISC"),
    "MIT": ("the MIT License", "MIT"),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal"),
} | {
    f"{short}-{version}": (
        f"the {name}, version {version}", f"the {name} {version}", f"the {name} v{version}", f"{short}-{version}",
        *([f"the {name}, version {version[0]}", f"the {name} v{version[0]}", f"{short}v{version[0]}"] if version.endswith(".0") else []),
    )
    for short, name, versions in (
        ("GPL", "GNU General Public License", ("1.0", "2.0", "3.0")),
        ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
        ("LGPL", "GNU Library General Public License", ("2.0",)),
        ("AGPL", "GNU Affero General Public License", ("3.0",)),
        ("GFDL", "GNU Free Documentation License", ("1.2", "1.3")),
        ("MPL", "Mozilla Public License", ("1.1", "2.0")),
    )
    for version in versions
} | {
    f"CC-{kind}-{version}": (
        f"CC {kind} {version}", f"CC-{kind}-{version}", f"a Creative Commons {name} {version} International License",
        f"the Creative Commons {name} {version} International License",
    )
    for kind, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
        ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
    )
    for version in ("4.0",)
}
#: Ways to say that something has a licence.
NOTICES = tuple(
    f"{subject}{verb} under {terms}{{}}"
    for subject in ("", "This work is ", "This project is ", "This software is ", "This program is ", "This file is ")
    for verb in ("licensed", "released", "distributed")
    for terms in ("", "the terms of ")
) + ("SPDX-License-Identifier: {}", "License: {}")
#: First paragraphs of the notices that licences ask for in source files.
HEADERS = (
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
) + tuple(
    (licence, f"""This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU
{name} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any
later version.""")
    for licence, name, version in (
        ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"),
        ("LGPL-3.0", "Lesser General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
    )
    for work in ("program", "library")
)

#: Spellings that mean the same in a licence.
SPELLINGS = (("licence", "license"), ("merchantibility", "merchantability"), ("non infringement", "noninfringement"))


#: Lines that say whose a work is: with a sign, a year or a name, unlike sentences that wrap at the word "copyright".
_COPYRIGHT = (
    r"(?m)^[^\w\n]*(?:(?i:copyright[^\w\n]*(?:\(c\)|©|[12]\d{3}|year\b|yyyy\b)|©|\(c\)[^\w\n]*(?:copyright\b|[12]\d{3}))"
    r"|[Cc]opyright:?[ \t]+(?:by[ \t]+)?(?:[Tt]he[ \t]+)?(?!(?i:notice|holder|owner|licen[cs]e|law|statement|and\b))\p{Lu})[^\n]*$"
)


def known_licences() -> list[tuple[str, str]]:
    """Identifiers and texts of the known licences: full texts, also without their appendix, and notices."""
    known = [*KNOWN, *HEADERS]
    for file in resources.files("tidemark.llm").joinpath("licence_texts").iterdir():
        text, licence = file.read_text("utf-8"), file.name.removesuffix(".txt")
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        known += [(licence, text), (licence, terms), (licence, terms + end)]
    return known + [(licence, notice.format(name)) for licence, names in NAMES.items() for name in names for notice in NOTICES]


def canonical(text: Column) -> Column:
    """``text`` in canonical form, with its line ends kept."""
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), _COPYRIGHT, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS:
        text = F.regexp_replace(text, spelling.replace(" ", r"\s+"), usual)
    return text


def _joined(text: Column) -> Column:
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def scan(docs: DataFrame, known: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the sorted ``licences`` found, and ``whole_text`` for a document that is one.

    ``known`` has ``licence`` and ``text``.  Input columns of the added names
    are replaced.
    """
    docs = docs.drop("licences", "whole_text")
    key, finds = unused(docs, "text_digest", "finds")
    listed = known.select("licence", _joined(canonical(F.col("text"))).alias("text")).where("text != ''")
    lengths = sorted(r[0] for r in listed.select(F.length("text")).distinct().collect())
    listed = listed.select("licence", F.sha2("text", 256).alias("digest")).distinct()
    units = docs.select(F.sha2(F.coalesce(text, F.lit("")), 256).alias("text_digest"), canonical(F.col(text)).alias("text"))
    pieces = F.concat(F.split("text", "\n"), F.transform(F.split("text", r"\n\s*\n"), _joined))
    lines = F.transform(pieces, lambda piece: F.struct(F.trim(piece).alias("unit"), F.lit(False).alias("whole")))
    whole = F.array(F.struct(_joined(F.col("text")).alias("unit"), F.lit(True).alias("whole")))
    near = F.filter(F.concat(whole, lines), lambda u: F.length(u["unit"]).isin(*lengths) if lengths else F.lit(False))
    found = (
        units.select("text_digest", F.explode(near).alias("u"))
        .select("text_digest", F.sha2("u.unit", 256).alias("digest"), "u.whole")
        .join(listed, "digest")
        .groupBy("text_digest")
        .agg(F.array_sort(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text"), F.count("*").alias(finds))
        .withColumnRenamed("text_digest", key)
    )
    # a text that many documents share has as many finds, at least
    keyed = docs.withColumn(key, F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    scanned = attach(keyed, written(found, "finds"), key, finds, docs.count(), F.monotonically_increasing_id())
    return scanned.select(*docs.columns, "licences", "whole_text").withColumns({
        "licences": F.coalesce("licences", F.array().cast("array<string>")),
        "whole_text": F.coalesce("whole_text", F.lit(False)),
    })


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """The licences named in every document."""
    docs = spark.read.parquet(os.path.join(base, "documents.parquet")).select("doc_id", "text")
    known = spark.createDataFrame(known_licences(), "licence string, text string")
    return scan(docs, known).select("doc_id", "licences", "whole_text")
