"""Find licence notices by their likeness to templates."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.plans.strategy import materialize

SIMILARITY = 0.8

# Usual wordings of licence notices, by SPDX identifier.
NOTICES = (
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the "
                "Eclipse Public License 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files, to deal in the software without "
            "restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, "
                "v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty."),
)

_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this "
          "software and associated documentation files (the \"Software\"), to deal in the Software "
          "without restriction, including without limitation the rights to use, copy, modify, "
          "merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
          "permit persons to whom the Software is furnished to do so, subject to the following "
          "conditions:")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met: 1. Redistributions of source "
        "code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other "
        "materials provided with the distribution. ")
_BSD_NAMES = ("3. Neither the name of the copyright holder nor the names of its contributors may be "
              "used to endorse or promote products derived from this software without specific "
              "prior written permission. ")
_BSD_WARRANTY = (
    "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
    "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY "
    "AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR "
    "CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR "
    "CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR "
    "SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY "
    "THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR "
    "OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE "
    "POSSIBILITY OF SUCH DAMAGE.")


def _gnu(name: str, version: str) -> str:
    return (f"This program is free software: you can redistribute it and/or modify it under the terms "
            f"of the GNU {name} as published by the Free Software Foundation, either version "
            f"{version} of the License, or (at your option) any later version. This program is "
            f"distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even "
            f"the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
            f"GNU {name} for more details.")


# Standard licence texts and file headers, which mostly span several lines.
TEXTS = (
    ("AGPL-3.0", _gnu("Affero General Public License", "3")),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
                   "this file except in compliance with the License. You may obtain a copy of the "
                   "License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
                   "applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY "
                   "KIND, either express or implied. See the License for the specific language "
                   "governing permissions and limitations under the License."),
    ("BSD-2-Clause", _BSD + _BSD_WARRANTY),
    ("BSD-3-Clause", _BSD + _BSD_NAMES + _BSD_WARRANTY),
    ("GPL-2.0", _gnu("General Public License", "2")),
    ("GPL-3.0", _gnu("General Public License", "3")),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this "
            "permission notice appear in all copies. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR "
            "DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES "
            "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, "
            "DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM "
            "LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER "
            "TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS "
            "SOFTWARE."),
    ("LGPL-2.1", _gnu("Lesser General Public License", "2.1")),
    ("LGPL-3.0", _gnu("Lesser General Public License", "3")),
    ("MIT", _GRANT),
    ("MIT", _GRANT + " The above copyright notice and this permission notice shall be included in all "
            "copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", "
            "WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE "
            "WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN "
            "NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR "
            "OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT "
            "OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. "
                "If a copy of the MPL was not distributed with this file, You can obtain one at "
                "http://mozilla.org/MPL/2.0/."),
)


def split_words(text: Column) -> Column:
    """Words in lower case and without punctuation."""
    return F.filter(F.split(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), " "),
                    lambda w: w != "")


def _neighbours(words: Column, pair: Callable[[Column, Column], Column]) -> Column:
    rest = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, rest), F.slice(words, 2, rest), pair)


def word_bigrams(text: Column) -> Column:
    """Distinct pairs of neighbouring words, in lower case and without punctuation."""
    return F.array_distinct(_neighbours(split_words(text), lambda a, b: F.concat_ws(" ", a, b)))


def version_fits(bigrams: Column, template: Column, license_id: Column) -> Column:
    """Whether a text that is like a notice also names the version of its licence.

    The text needs a pair of words that the notice has and that holds the
    version's first number, and no other number may follow as its second: the
    wordings of two versions differ in little else.
    """
    version = F.regexp_extract(license_id, r"-(\d+)\.(\d+)$", 1)
    minor = F.regexp_extract(license_id, r"-(\d+)\.(\d+)$", 2)
    named = F.filter(template, lambda b: F.array_contains(F.split(b, " "), version))
    other = F.exists(bigrams, lambda b: b.rlike("^[0-9]+ [0-9]$") & F.startswith(
        b, F.concat(version, F.lit(" "))) & ~F.endswith(b, F.concat(F.lit(" "), minor)))
    return (version == "") | (F.size(named) == 0) | (F.arrays_overlap(bigrams, named) & ~other)


def may_hold(text: Column, notices: Sequence[tuple[str, str]], ratio: float) -> Column:
    """Whether a text has any of the words and bigrams that every likeness to a notice needs.

    A likeness needs the share ``ratio`` of a notice's bigrams, so more of them
    than the rest cannot all be missing.  Long words stand for the bigrams they
    take part in; short ones are too common for that.
    """
    keys: set[str] = set()
    phrases: set[tuple[str, str]] = set()
    for _, notice in notices:
        words = re.findall(r"[^\W_]+", notice.lower())
        left = set(zip(words, words[1:]))
        free = (1 - ratio) * len(left) + 1e-9
        enough = len(left) - free
        for word in sorted({w for w in words if len(w) > 5}, key=lambda w: (w not in keys, -len(w), w)):
            if len(left) < enough:
                break
            keys.add(word)
            left = {bigram for bigram in left if word not in bigram}
        for bigram in sorted(left, key=lambda b: (b not in phrases, -len("".join(b)), b)):
            if len(left) < enough:
                break
            phrases.add(bigram)
            left = left - {bigram}
    keys = {key for key in keys if not any(other != key and other in key for other in keys)}
    pattern = "|".join(r"[^\p{L}\p{N}]+".join(bigram) for bigram in sorted(phrases))

    def found(lower: Column) -> Column:
        held = [F.contains(lower, F.lit(key)) for key in sorted(keys)]
        return reduce(or_, held + [lower.rlike(pattern)] * bool(phrases), F.lit(False))

    # As an element of an array, the text is put in lower case only once.
    return F.exists(F.array(F.lower(text)), found)


def _passages(docs: DataFrame, templates: DataFrame, similarity: float, ratio: float) -> DataFrame:
    """Runs of words that read like a notice, wherever they start: the best of those that overlap."""
    words = F.flatten(F.transform(F.split("text", "\n"), lambda text, line: F.transform(
        split_words(text), lambda w: F.struct(w.alias("word"), line.alias("line")))))
    pairs = docs.select("doc_id", F.xxhash64("text").alias("key"), words.alias("words")).select(
        "doc_id", "key", F.posexplode(_neighbours(F.col("words"), lambda a, b: F.struct(
            F.concat_ws(" ", a["word"], b["word"]).alias("bigram"), a["line"].alias("first"),
            b["line"].alias("last")))).alias("at", "pair"))
    pairs = pairs.select("doc_id", "key", "at", "pair.*")
    wanted = templates.select("id", "license", "length", F.size("template").alias("size"),
                              "template", F.explode("template").alias("bigram"))
    # Half overlapping blocks, so that every passage lies within one of them.
    block = F.floor(F.col("at") / F.ceil(F.col("length") / ratio))
    hit = F.struct("at", "bigram", "first", "last")
    hits = (pairs.join(F.broadcast(wanted), "bigram")
            .withColumn("block", F.explode(F.array(block, block - 1)))
            .groupBy("doc_id", "key", "id", "license", "length", "size", "template", "block")
            .agg(F.collect_set(hit).alias("hits"), F.collect_set("bigram").alias("held"))
            .where(F.size("held") >= F.col("size") * ratio - 1e-9))
    starts = hits.withColumn("start", F.explode("hits")).withColumn(
        "reach", F.explode(F.array(*(F.ceil(F.col("length") * (1 + step * (1 / ratio - 1)))
                                     for step in (0, 0.5, 1)))))
    inside = F.filter("hits", lambda h: (h["at"] >= F.col("start.at"))
                      & (h["at"] < F.col("start.at") + F.col("reach")))
    found = starts.withColumn("inside", inside).withColumn(
        "shared", F.size(F.array_distinct(F.col("inside.bigram")))).withColumn(
        "end", F.array_max("inside.at"))
    # Bigrams of the notice count once, as in its template.
    width = F.col("end") - F.col("start.at") + 1 - F.size("inside") + F.col("shared")
    found = found.withColumn("similarity", 2 * F.col("shared") / (width + F.col("size"))).where(
        F.col("similarity") >= similarity)
    found = found.where(version_fits(F.col("inside.bigram"), F.col("template"), F.col("license")))
    passage = F.struct((-F.col("shared") * F.col("similarity")).alias("rank"), "license",
                       F.col("start.at").alias("at"), "end", "similarity",
                       F.col("start.first").alias("line"), F.array_max("inside.last").alias("last"))
    found = (found.select("doc_id", "key", passage.alias("passage"))
             .groupBy("doc_id", "key", "passage.at").agg(F.min("passage").alias("passage"))
             .groupBy("doc_id", "key").agg(F.sort_array(F.collect_list("passage")).alias("ranked")))
    apart = F.aggregate("ranked", F.slice("ranked", 1, 0), lambda kept, p: F.when(
        F.exists(kept, lambda k: (k["at"] <= p["end"]) & (p["at"] <= k["end"])), kept).otherwise(
        F.concat(kept, F.array(p))))
    found = found.select(F.col("doc_id").alias("id"), "key", F.explode(apart).alias("p"))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("key"))
    lines = F.slice(F.split("text", "\n"), F.col("p.line") + 1, F.col("p.last") - F.col("p.line") + 1)
    return docs.join(found, same).select(
        "doc_id", "p.line", "p.at", "p.license", "p.similarity",
        F.array_join(lines, "\n").alias("text")).distinct()


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES + TEXTS,
                  similarity: float = SIMILARITY) -> DataFrame:
    """Licence notices in texts: doc_id, line (from 0), license, similarity, text.

    Every line of every text is compared with the templates by the Dice
    coefficient of their word bigrams.  Two sets can only reach the wanted
    similarity if neither is much larger, so a line meets just the templates
    whose size allows it.  The most similar template names the line, and of
    equals the first identifier.

    Notices that span lines, or share a line with other text, are found by
    comparing runs of words of about the template's length.  Of runs that
    overlap, the one with the most in common with its template stays; it is
    returned with its first line's number and the text of all its lines, unless
    that first line is a notice by itself.  So a line can hold several notices.
    Null and empty texts have no notices.  Columns other than doc_id and text
    are ignored.
    """
    ratio = similarity / (2 - similarity)
    docs = materialize(
        docs.select("doc_id", "text").where(may_hold(F.col("text"), notices, ratio)))
    templates = docs.sparkSession.createDataFrame(
        [(i, *notice) for i, notice in enumerate(notices)], "id int, license string, notice string")
    templates = templates.select("id", "license", word_bigrams(F.col("notice")).alias("template"),
                                 (F.size(split_words(F.col("notice"))) - 1).alias("length"))
    passages = _passages(docs, templates, similarity, ratio)
    sizes = F.sequence(F.ceil(F.size("template") * ratio - 1e-9).cast("int"),
                       F.floor(F.size("template") / ratio + 1e-9).cast("int"))
    templates = templates.withColumn("n", F.explode(sizes))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
    lines = lines.withColumn("bigrams", word_bigrams(F.col("text"))).withColumn(
        "n", F.size("bigrams")).where("n > 0")
    shared = F.size(F.array_intersect("bigrams", "template"))
    likeness = 2 * shared / (F.col("n") + F.size("template"))
    found = lines.join(F.broadcast(templates), "n").withColumn("similarity", likeness).where(
        F.col("similarity") >= similarity).where(
        version_fits(F.col("bigrams"), F.col("template"), F.col("license")))
    best = F.min(F.struct((-F.col("similarity")).alias("rank"), "license", "text"))
    found = found.groupBy("doc_id", "line").agg(best.alias("best")).select(
        "doc_id", "line", F.lit(-1).alias("at"), "best.license",
        (-F.col("best.rank")).alias("similarity"), "best.text")
    first = F.min("at").over(Window.partitionBy("doc_id", "line"))
    return found.unionByName(passages).withColumn("first", first).where(
        "at = -1 OR first >= 0").select("doc_id", "line", "license", "similarity", "text")
