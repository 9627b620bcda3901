"""Find documents that are a known licence text or carry a known licence notice.

A text and each of its lines are brought to a canonical form: lower case, without
punctuation and copyright statements, one spelling for words that licences spell
differently, and without the names and addresses that each user of a licence fills in. Equal canonical forms have equal digests, and a hash join with the
digests of the known licences finds them. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revmine.llm.textbatch import filled, read_documents

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
#: Short licence texts and notices by SPDX identifier; a table of the same columns can take their place.
KNOWN = [
    ("MIT", MIT),
    ("MIT", f"MIT License\n{MIT}"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("ISC", ISC),
    ("ISC", f"ISC License\n{ISC}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]
#: Spellings that mean the same in a licence.
SPELLINGS = [("licence", "license"), ("sub license", "sublicense"), ("whilst", "while"), ("copyright owner", "copyright holder"), ("non infringement", "noninfringement"), ("https", "http")]

#: A line that states who has the copyright. Licences also have lines that merely begin with the word, or with a clause (c).
STATEMENT = r"(?m)^[\s*#/;-]*(?:copyright\s*(?:\(c\)|©|[\[<{]?(?:\d{4}|yyyy|year))|\(c\)\s*(?:copyright|\d{4})|©).*$|all rights reserved"
#: What differs between copies of one licence: who must not be named in promotion, and the Free Software Foundation's address.
FILLED_IN = r"(?<=neither the name )(?:\w+ ){1,12}?(?=nor the names of )|\b(?:51 franklin|59 temple|675 mass) (?:\w+ ){1,9}?usa\b ?"
#: Titles that may stand above a text that has none of its own.
TITLES = {
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
    "ISC": ["ISC License", "The ISC License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", "BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", "BSD License", "New BSD License"],
    "Zlib": ["zlib License", "The zlib License"],
    "Unlicense": ["The Unlicense"],
}


def known_licences() -> list[tuple[str, str]]:
    """Identifier and text of all known licences, in the forms in which they are usually copied.

    Long ones are also known without the advice on their use that follows the
    terms, and lists with and without numbers. The GNU licences are named
    ``-only``, as their texts don't tell whether later versions are allowed.
    """
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in sorted(files(__package__).joinpath("licence_texts").iterdir(), key=lambda f: f.name) if f.name.endswith(".txt")]
    known = list(KNOWN)
    for licence, text in [("MIT", MIT), ("ISC", ISC), *texts]:
        terms, end, _ = text.partition("END OF TERMS AND CONDITIONS")
        forms = {text, terms, terms + end}
        if licence in TITLES:
            forms |= {re.sub(r"(?m)^\d\. ", "", x) for x in forms}
            forms |= {f"{title}\n{x}" for title in TITLES[licence] for x in forms}
        known += [(licence, x) for x in sorted(forms)]
    return known


def canonical(text: Column) -> Column:
    """Lower case, no copyright statements, words of letters and digits with single spaces, one spelling."""
    text = F.regexp_replace(F.lower(text), STATEMENT, " ")
    text = F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))
    for other, usual in SPELLINGS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    return F.regexp_replace(text, FILLED_IN, "")


def scan_licences(docs: DataFrame, known: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licences of each document: ``id``, licences (sorted identifiers), whole_text.

    ``known`` has licence and text; it is broadcast, as a list of licences has at
    most some thousand rows. whole_text tells that the entire document is one of
    the texts; otherwise single lines are. Documents without any, null and empty
    texts too, have an empty list. Rows that repeat an identifier share one row.
    """
    digests = known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "licence").distinct()
    lines = F.transform(F.split(filled(text), r"\R"), lambda line: F.struct(line.alias("text"), F.lit(False).alias("whole")))
    parts = docs.select(F.col(id).alias("id"), F.explode(F.concat(F.array(F.struct(filled(text).alias("text"), F.lit(True).alias("whole"))), lines)).alias("part"))
    found = parts.select("id", F.sha2(canonical(F.col("part.text")), 256).alias("digest"), "part.whole").join(F.broadcast(digests), "digest")
    none = docs.select(F.col(id).alias("id"), F.lit(None).cast("string").alias("licence"), F.lit(False).alias("whole"))
    every = found.select("id", "licence", "whole").unionByName(none)
    return every.groupBy("id").agg(F.sort_array(F.collect_set("licence")).alias("licences"), F.max("whole").alias("whole_text")).withColumnRenamed("id", id)


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in or making up each document of a folder."""
    return scan_licences(read_documents(spark, folder), spark.createDataFrame(known_licences(), "licence string, text string"))
