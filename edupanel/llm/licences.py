"""Licence scans: texts and lines that are, after normalisation, exactly a known licence.

A licence is recognised by the digest of its whole normalised text, so the scan is a hash join
with a small table and a mention within other prose never counts.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edupanel.llm.text_rules import let

# Short licence texts (without their copyright lines) and the notices that stand for a licence. The long texts
# are the files in licence_texts, each named by its licence.
KNOWN_LICENCES = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
]

# Spellings and words that leave a licence the same, as (pattern, replacement) after lower-casing.
EQUIVALENT = [("licen[cs]", "licens"), ("sub-licens", "sublicens"), ("non-?commercial", "noncommercial"),
              ("non-infringement", "noninfringement"), ("merchantibility", "merchantability"),
              ("creative commons attribution", "cc by"), ("https?", "http")]
# The same for patterns that need a certain word: the title above a licence, the names that a BSD licence is filled
# in with and its kind of list, and the addresses that the GNU licences have given over the years.
EQUIVALENT_WITH = {
    "licens": [(r"(?m)^[^\w\n]*(the )?((mit|isc|expat|bsd|new|revised|modified|simplified|original|[0-4][ -]clause)[ -]+)+licens"
                r"e?( *\([\w \"-]+\))?[^\w\n]*$", "")],
    "all rights reserved": [(r"(?m)^[^\w\n]*all rights reserved[^\w\n]*$", "")],
    "contributors": [(r"neither\s+the\s+names?\s+of\s[^;]{1,200}?\snor\s+the\s+names?\s+of\s+(its|their|any)\s+contributors",
                      "neither the name of the holder nor the names of its contributors"),
                     (r"(regents|authors?|copyright\s+(holders?|owners?))\s+(and|or)\s+contributors", "holder $3 contributors"),
                     (r"(?m)^\W*[1-3]\W+(redistributions|neither)\b", " $1")],
    "foundation": [(r"foundation,?\s+inc\.?,?\s+(51\s+franklin|59\s+temple|675\s+mass)[^;]{0,80}?usa", "foundation inc")],
}
TERMS_END = "END OF TERMS AND CONDITIONS"


def known_licences() -> list[tuple[str, str]]:
    """license_id and text of every known licence. A text with advice after its terms also counts without it."""
    known = list(KNOWN_LICENCES)
    for file in files("edupanel.llm").joinpath("licence_texts").iterdir():
        text = file.read_text("utf-8")
        terms, end, _ = text.partition(TERMS_END)
        known += [(file.name.removesuffix(".txt"), x) for x in {text, terms + end, terms}]
    return known


def replaced(text: Column, patterns: list[tuple[str, str]]) -> Column:
    for pattern, same in patterns:
        text = F.regexp_replace(text, pattern, same)
    return text


def normal_form(text: Column) -> Column:
    """``text`` without what may differ between copies of a licence: lines that only state a copyright or the
    licence's name, case, equivalent spellings, punctuation and white space."""
    text = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?im)^\W*(copyright|\(c\)|©)[^\n]*(\d{4}|\(c\)|©|<year>)[^\n]*$", "")
    text = replaced(F.lower(text), EQUIVALENT)
    for word, patterns in EQUIVALENT_WITH.items():
        text = let(text, lambda x: F.when(F.contains(x, F.lit(word)), replaced(x, patterns)).otherwise(x))
    return F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "))


def licence_digests(spark: SparkSession, known: list[tuple[str, str]] | None = None) -> DataFrame:
    """license_id and digest of each known licence text, each digest once."""
    rows = spark.createDataFrame(known or known_licences(), "license_id string, text string")
    return rows.select(F.sha2(F.encode(normal_form(F.col("text")), "UTF-8"), 256).alias("digest"), "license_id") \
        .groupBy("digest").agg(F.min("license_id").alias("license_id"))


def scan_licences(docs: DataFrame, digests: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Find the known licences in ``docs``: whole texts, and single lines, that are one.

    One row per find: doc_id, line (from 1; null where the whole text is the licence) and
    license_id. A text of one line is reported as a whole only. Null and empty texts, and texts
    without letters or digits, match nothing; repeated rows are each reported. ``digests`` is the
    table of known licences (some hundreds of rows), broadcast to every task.
    """
    digests = licence_digests(docs.sparkSession) if digests is None else digests
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    whole = F.array(F.struct(F.lit(None).cast("int").alias("line"), F.col("text").alias("part")))
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct((i + 1).alias("line"), x.alias("part"))),
                     lambda x: x.part != "")
    parts = rows.select("doc_id", F.inline(F.when(F.instr("text", "\n") == 0, whole).otherwise(F.concat(whole, lines))))
    form = normal_form(F.col("part"))
    named = parts.select("doc_id", "line", F.sha2(F.encode(form, "UTF-8"), 256).alias("digest"))
    return named.join(F.broadcast(digests), "digest").select("doc_id", "line", "license_id")
