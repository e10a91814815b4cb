"""License scans: what a file says itself, else what the nearest directory above it says.

An SPDX tag names the license outright. Other notices are compared with templates (full texts,
standard headers and usual one-line notices) as sparse TF-IDF vectors by cosine. Notices are the
lines, paragraphs and comments of any file that use a word such notices have; a licence file
(LICENSE, COPYING and the like) is also compared as a whole. Files without a notice inherit from the
nearest directory, their own or one above, that has a licence file. All steps are joins and
aggregates of built-in functions.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunescope.operators.joins import join_small
from tunescope.session import cut_lineage

#: Usual notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
_GNU = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} "
    "as published by the Free Software Foundation, either version {1} of the License, or (at your option) any later version."
)
_GNU_ONLY = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} "
    "version {1} as published by the Free Software Foundation."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have "
    "received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>."
)
_GNU_LICENSES = {
    "AGPL-3.0": ("Affero General Public License", "3"),
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
}
_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
    "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
#: The headers that licenses recommend for source files, whole and their first paragraph alone.
HEADERS = [
    *((name, (form + rest).format(*gnu)) for name, gnu in _GNU_LICENSES.items() for form in (_GNU, _GNU_ONLY) for rest in ("", _GNU_REST)),
    ("Apache-2.0", _APACHE),
    (
        "Apache-2.0",
        f'{_APACHE} Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
        "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    (
        "Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with "
        "this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, Version 2.0 "
        '(the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at',
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "Artistic-1.0-Perl OR GPL-1.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the same terms as Perl itself.",
    ),
]
_NOTICE = r"(?i)licen[cs]e|copyright|spdx|creative commons|public domain|express or implied"
_TAG = r"(?i)SPDX-License-Identifier:[ \t]*(?!none\b|noassertion\b)(\(*[a-z0-9](?:[\w.+-]*[\w+])?\)*(?:[ \t]+(?:and|or|with)[ \t]+\(*[a-z0-9](?:[\w.+-]*[\w+])?\)*)*)"
_COMMENT_LINE = r"[ \t]*(?://|#|--|;|%)"
#: Names of licence files: LICENSE, COPYING.LESSER, LICENSE-MIT, LICENSE-2.0.txt and the like, but not license_check.py.
_LICENCE_FILE = (
    r"(?i)(^|/)((mit|bsd|apache|l?gpl)[-_])?(licen[cs]e|copying|unlicen[cs]e)"
    r"([-_.](mit|bsd|apache|[al]?gpl|mpl|isc|zlib|cc0?|lesser|lib|v?[0-9]+))*(\.(txt|md|markdown|rst|adoc|html?))?$"
)


def notice_templates(spark: SparkSession) -> DataFrame:
    """Full texts, standard headers and usual notices as rows of license and text."""
    texts = [(f.name.removesuffix(".txt"), f.read_text(encoding="utf-8")) for f in (resources(__package__) / "license_texts").iterdir()]
    return spark.createDataFrame([*sorted(texts), *HEADERS, *NOTICES.items()], "license string, text string")


def _parts(text: Column) -> Column:
    """The lines, paragraphs and comments of a text. A comment is what stands between block marks, or
    neighbouring lines that all begin with a comment mark; text around comments counts as one too."""
    marked = F.regexp_replace(text, r'/\*|\*/|<!--|-->|"""|\'\'\'', "\f")
    marked = F.regexp_replace(marked, rf"(?m)^({_COMMENT_LINE}.*\n)(?!{_COMMENT_LINE})", "$1\f")
    marked = F.regexp_replace(marked, rf"(?m)^(?!{_COMMENT_LINE})(.*\n)(?={_COMMENT_LINE})", "$1\f")
    return F.array_distinct(F.concat(F.split(text, "\n"), F.split(marked, r"\n[^\p{L}\p{N}]*\n|\f"), F.split(marked, "\f")))


def _terms(rows: DataFrame, key: str) -> DataFrame:
    """(key, term, n) of the words of every text, by letters and digits, in lower case. n grows with the
    log of the count: long texts of any subject would else be alike by their commonest words."""
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}.]+|\.(?!\p{N})"))
    return rows.select(key, words.alias("term")).filter("term <> ''").groupBy(key, "term").agg((F.log(F.count("*")) + 1).alias("n"))


def license_similarity(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """Best template of each of ``texts`` (unit, text) by TF-IDF cosine: unit, license, similarity.
    Texts that share no word with any template are left out. Word frequencies are those of the
    templates (license, text); a word that none has counts as the rarest."""
    templates = templates.filter("text is not null").withColumn("template", F.xxhash64("license", "text"))
    known = _terms(templates, "template")
    total = templates.count()
    idf = known.groupBy("term").agg((F.log(F.lit(1.0 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    known = known.join(idf, "term").withColumn("weight", F.col("n") * F.col("idf"))
    known = known.join(known.groupBy("template").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm")), "template")
    known = known.join(templates.select("template", "license"), "template").groupBy("term").agg(F.first("idf").cast("double").alias("idf"), F.collect_list(F.struct("template", "license", (F.col("weight") / F.col("norm")).alias("part"))).alias("in"))
    found = join_small(_terms(texts, "unit"), known, ["term"], "left")
    found = cut_lineage(found.withColumn("weight", F.col("n") * F.coalesce("idf", F.log(F.lit(1.0 + total)) + 1)))
    norms = found.groupBy("unit").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("norm"), F.count("in").alias("known")).filter("known > 0")
    products = found.select("unit", "weight", F.explode("in").alias("t")).groupBy("unit", "t.template", "t.license").agg(F.sum(F.col("weight") * F.col("t.part")).alias("product"))
    scored = products.join(norms, "unit").withColumn("similarity", F.round(F.col("product") / F.col("norm"), 9))
    best = F.max(F.struct("similarity", "license"))
    return scored.groupBy("unit").agg(best.alias("best")).select("unit", "best.license", "best.similarity")


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def _nearest(directories: DataFrame, licensed: DataFrame) -> DataFrame:
    """For each of ``directories`` (directory), the license of the nearest one of ``licensed``
    (above, license, similarity) at or above it."""
    parts = F.split("directory", "/")
    up = F.explode(F.sequence(F.lit(0), F.when(F.col("directory") == "", 0).otherwise(F.size(parts))))
    above = directories.select("directory", up.alias("depth"))
    above = above.withColumn("above", F.array_join(F.slice(parts, F.lit(1), F.col("depth")), "/"))
    found = join_small(above, licensed, ["above"])
    return found.groupBy("directory").agg(F.max(F.struct("depth", "license", "similarity")).alias("near")).select("directory", "near.license", "near.similarity")


def scan_licenses(files: DataFrame, templates: DataFrame, least: float = 0.6) -> DataFrame:
    """The license of every file of ``files`` (path, text; other columns are ignored).

    Returns a row per path: path, license, similarity (cosine to the best template) and origin:
    ``own`` if an SPDX tag in the file names it (as the tag has it, with similarity 1) or a notice in
    the file is at least ``least`` similar to a template, ``inherited`` if the nearest directory with
    such a licence file gives it, else ``none`` with nulls.

    Of equally similar templates, the last in the alphabet counts; of several licence files in a
    directory, the most similar. Rows that repeat a path are one file with all their notices. A row
    without a path is left out; a null or empty text has no notice. An empty table gives an empty
    result."""
    files = files.select(F.col("path").cast("string"), F.col("text").cast("string")).filter("path is not null")
    noted = files.filter(F.col("text").rlike(_NOTICE))
    tags = noted.select("path", F.explode(F.regexp_extract_all("text", F.lit(_TAG), F.lit(1))).alias("license"))
    tags = tags.select("path", F.regexp_replace("license", r"^([^(]*?)\)+$", "$1").alias("license"), F.lit(1.0).alias("similarity"))
    parts = noted.select("path", F.explode(_parts(F.col("text"))).alias("text")).filter(F.col("text").rlike(_NOTICE))
    whole = noted.filter(F.col("path").rlike(_LICENCE_FILE))
    notices = cut_lineage(parts.unionByName(whole).distinct().withColumn("unit", F.xxhash64("text")))
    texts = notices.groupBy("unit").agg(F.first("text").alias("text"))
    similar = license_similarity(texts, templates).filter(F.col("similarity") >= least)
    own = join_small(notices.select("path", "unit"), similar, ["unit"]).select("path", "license", "similarity").unionByName(tags).groupBy("path").agg(F.max(F.struct("similarity", "license")).alias("own"))
    own = cut_lineage(own.select("path", "own.license", "own.similarity"))
    licensed = own.filter(F.col("path").rlike(_LICENCE_FILE)).groupBy(_directory(F.col("path")).alias("above")).agg(F.max(F.struct("similarity", "license")).alias("best")).select("above", "best.license", "best.similarity")
    paths = files.select("path").distinct().withColumn("directory", _directory(F.col("path")))
    near = _nearest(paths.select("directory").distinct(), licensed).select("directory", F.col("license").alias("near"), F.col("similarity").alias("near_similarity"))
    found = join_small(paths.join(own, "path", "left"), near, ["directory"], "left")
    origin = F.when(F.col("license").isNotNull(), "own").when(F.col("near").isNotNull(), "inherited").otherwise("none")
    return found.select("path", F.coalesce("license", "near").alias("license"), F.coalesce("similarity", "near_similarity").alias("similarity"), origin.alias("origin"))
