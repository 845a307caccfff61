"""License scan: texts compared with templates, then directory inheritance.

Whole files, comments, paragraphs, lines and sentences that speak of licensing are
compared with license texts, standard headers and short notices by the cosine of
their TF-IDF vectors.  SPDX identifiers are read as they stand.  Files without a
notice of their own inherit the license file of the nearest directory above them.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barforge.llm.stored import stored

#: Usual short notices and names by SPDX identifier.
NOTICES = [
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "GNU Affero General Public License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License 2.0"),
    ("BSD-2-Clause", "Redistributed under the BSD 2-Clause Simplified License."),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style 3-Clause license."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License, CC BY 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("GPL-1.0-or-later", "GNU General Public License"),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "Licensed under the GPL v2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GPL v3."),
    ("ISC", "ISC License"),
    ("LGPL-2.0-or-later", "GNU Lesser General Public License"),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
]

_GNU_HEADER = """This program is free software; you can redistribute it and/or modify it under the terms of the {0}
as published by the Free Software Foundation; either version {1} of the License, or (at your option) any later version.
"""
_GNU_REST = """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the {0} for more details.  You should have received a
copy of the {0} along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""
_GNU = [
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
]
#: Standard file headers.
HEADERS = [
    (
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
        the License.  You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0  Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
        WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.  See the License for the specific language
        governing permissions and limitations under the License.""",
    ),
    (
        "MPL-2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
        distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    ),
    *((license, _GNU_HEADER.format(name, version)) for license, name, version in _GNU),
    *((license, (_GNU_HEADER + _GNU_REST).format(name, version)) for license, name, version in _GNU),
]
#: Where the Affero license differs from the GPL besides its name.
_AFFERO = """Remote Network Interaction.  Notwithstanding any other provision of this License, if you modify the Program, your
modified version must prominently offer all users interacting with it remotely through a computer network an opportunity to
receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no
charge, through some standard or customary means of facilitating copying of software.
"""

#: A part of a text is compared when it holds one of these.
SIGNALS = (
    r"(?i)licen[sc]|copyright|creative commons|public domain|rights reserved|spdx|\bCC0\b|\bCC BY|\b[al]?gpl"
    r"|permission is hereby granted|redistribution and use"
)
SPDX = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][\w.+:-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][\w.+:-]*\)*)*)"
RESERVED = r"(?i)\ball rights reserved\b"
#: File names (in lower case, up to the first dot) whose license covers their directory.
LICENSE_FILES = ["license", "licence", "copying", "unlicense"]


def license_texts() -> list[tuple[str, str]]:
    """The full license texts by SPDX identifier."""
    folder = resources("barforge.llm") / "license_texts"
    texts = {f.name.removesuffix(".txt"): f.read_text(encoding="utf-8") for f in folder.iterdir() if f.name.endswith(".txt")}
    affero = texts["GPL-3.0"].replace("GNU General Public", "GNU Affero General Public").replace("GNU GENERAL", "GNU AFFERO GENERAL")
    return sorted((texts | {"AGPL-3.0": affero + _AFFERO}).items())


def _terms(text: Column) -> Column:
    """Words and version numbers; 'version 2.0', 'v2' and '2' are the same."""
    text = F.regexp_replace(F.lower(text), r"(?:\bversion|\bv\.?|(?<=gpl)v)\s*(?=\d)", " ")
    text = F.regexp_replace(text, r"(?<=\d)\.0(?!\.?\d)", "")
    return F.filter(F.split(text, r"[^a-z0-9.]+|\.(?=\s|$)"), lambda t: t.rlike("[a-z0-9]"))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Templates as a table: license, notice.  By default short notices, headers and full texts."""
    return spark.createDataFrame(notices or [*NOTICES, *HEADERS, *license_texts()], "license string, notice string")


def speaking_parts(text: Column) -> Column:
    """The parts of a text that speak of licensing: an array of (rank, part), the larger parts first.

    They are the whole text, all from the first to the last line that speaks,
    comments, paragraphs, and single lines and sentences.
    """
    lines = F.split(text, r"\r\n?|\n")
    speaks = F.transform(lines, lambda line: line.rlike(SIGNALS))
    first, from_end = F.array_position(speaks, True), F.array_position(F.reverse(speaks), True)
    span = F.slice(lines, F.greatest(first, F.lit(1)).cast("int"), F.greatest(F.size(lines) - from_end - first + 2, F.lit(0)).cast("int"))
    comment_runs = F.split(F.regexp_replace(text, r"(?m)^(?![ \t]*(?:#|//|;|--|%|\*|/\*)).*$", "\0"), "\0")
    comments = F.regexp_extract_all(text, F.lit(r'(?s)(/\*.*?\*/|<!--.*?-->|""".*?""")'), F.lit(1))
    paragraphs = F.split(text, r"\n[^\w\n]*\n")
    sentences = F.split(text, r"(?<=[.!?])\s+")
    parts = [F.array(text), F.array(F.array_join(span, "\n")), F.concat(comment_runs, comments), paragraphs, F.concat(lines, sentences)]

    def ranked(rank: int, found: Column) -> Column:
        return F.transform(F.filter(found, lambda part: part.rlike(SIGNALS)), lambda part: F.struct(F.lit(rank).alias("rank"), part.alias("part")))

    return F.array_distinct(F.concat(*(ranked(rank, found) for rank, found in enumerate(parts, 1))))


def match_parts(parts: DataFrame, notices: DataFrame, threshold: float = 0.6, text_threshold: float = 0.8) -> DataFrame:
    """The best template for each distinct ``part``: (key, license, similarity), ``key`` being the part's hash.

    Weights are log term frequency times inverse document frequency among the
    templates.  Parts below the threshold are left out; it is higher for templates
    of over a hundred different terms, which share common words with any long text.
    Ties go to the first license by name.
    """
    total = notices.count()
    templates = notices.select("license", F.md5("notice").alias("template"), F.explode(_terms(F.col("notice"))).alias("term"))
    templates = templates.groupBy("license", "template", "term").agg(F.count("*").alias("tf"))
    idf = templates.groupBy("term").agg((F.log((1 + total) / (1 + F.count("*"))) + 1).alias("idf"))
    rarest = F.lit(1.0) + F.log(F.lit(1.0 + total))
    templates = stored(templates.join(idf, "term").withColumn("w", (1 + F.log("tf")) * F.col("idf")), "license-templates")
    idf = templates.select("term", "idf").distinct()
    least = F.when(F.count("*") > 100, text_threshold).otherwise(threshold)
    lengths = templates.groupBy("template").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("template_norm"), least.alias("least"))

    found = parts.groupBy("key").agg(F.first("part").alias("part")).select("key", F.explode(_terms(F.col("part"))).alias("term"))
    found = found.groupBy("key", "term").agg(F.count("*").alias("tf")).join(F.broadcast(idf), "term", "left")
    found = found.select("key", "term", ((1 + F.log("tf")) * F.coalesce("idf", rarest)).alias("part_w"))
    norms = found.groupBy("key").agg(F.sqrt(F.sum(F.col("part_w") * F.col("part_w"))).alias("part_norm"))
    products = found.join(F.broadcast(templates.select("license", "template", "term", "w")), "term")
    products = products.groupBy("key", "license", "template").agg(F.sum(F.col("part_w") * F.col("w")).alias("dot"))
    similarity = F.least(F.lit(1.0), F.round(F.col("dot") / F.col("part_norm") / F.col("template_norm"), 9)).alias("similarity")
    scored = products.join(norms, "key").join(F.broadcast(lengths), "template").select("key", "license", "least", similarity)
    best = scored.where("similarity >= least").groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("s"), "license")).alias("best"))
    return best.select("key", F.col("best.license").alias("license"), (-F.col("best.s")).alias("similarity"))


def own_licenses(files: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row per file: ``_id``, ``_path`` and ``own``, the license that its whole text states, or null.

    SPDX identifiers come first, then the largest part of the text that is like a
    template, and last a bare "All rights reserved".  ``own`` has the fields
    ``rank``, ``s``, the negative similarity, and ``license``.
    """
    notices = notices if notices is not None else notice_table(files.sparkSession)
    text = F.col(text_col)
    tags = F.array_distinct(F.regexp_extract_all(text, F.lit(SPDX), F.lit(1)))
    together = F.array_join(F.transform(tags, lambda t: F.when(t.contains(" OR ") & (F.size(tags) > 1), F.concat(F.lit("("), t, F.lit(")"))).otherwise(t)), " AND ")

    def stated(rank: int, license: Column) -> Column:
        return F.struct(F.lit(rank).alias("rank"), F.lit(-1.0).alias("s"), license.alias("license"))

    exact = F.when(F.size(tags) > 0, stated(0, together)).when(text.rlike(RESERVED), stated(9, F.lit("Proprietary")))
    speaks = text.rlike(SIGNALS)
    files = files.select(
        F.col(id_col).alias("_id"),
        F.col(path_col).alias("_path"),
        F.when(speaks, exact).alias("_exact"),
        F.when(speaks, speaking_parts(text)).alias("_parts"),
    )
    files = stored(files, "license-parts")
    parts = files.where("_parts is not null and (_exact is null or _exact.rank > 0)").select("_id", F.inline("_parts"))
    parts = parts.withColumn("key", F.md5("part"))
    own = parts.select("_id", "rank", "key").join(match_parts(parts, notices), "key").groupBy("_id")
    own = own.agg(F.min(F.struct("rank", (-F.col("similarity")).alias("s"), "license")).alias("matched"))
    return files.drop("_parts").join(own, "_id", "left").select("_id", "_path", F.coalesce("matched", "_exact").alias("own"))


def inherit_licenses(files: DataFrame, id_col: str = "doc_id", path_col: str = "path") -> DataFrame:
    """Files as ``own_licenses`` gives them, those without a notice with that of the nearest license file above."""
    directory = F.regexp_extract(F.coalesce("_path", F.lit("")), r"^(.*)/[^/]*$", 1)
    files = files.withColumn("_dir", directory)
    name = F.lower(F.regexp_extract("_path", r"([^/.]*)[^/]*$", 1))
    covering = files.where(name.isin(LICENSE_FILES) & F.col("own").isNotNull()).groupBy("_dir").agg(F.min(F.struct("_path", "own")).alias("cover"))
    parts = F.split("_dir", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    ancestors = files.select("_dir").distinct().select("_dir", F.inline(above))
    nearest = ancestors.join(covering.withColumnRenamed("_dir", "above"), "above").groupBy("_dir").agg(F.max_by("cover", "depth").alias("cover"))

    best = F.coalesce("own", "cover.own")
    return files.join(nearest, "_dir", "left").select(
        F.col("_id").alias(id_col),
        F.col("_path").alias(path_col),
        best["license"].alias("license"),
        (-best["s"]).alias("similarity"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("cover").isNotNull(), "inherited").alias("origin"),
        F.when(F.col("own").isNotNull(), F.col("_path")).otherwise(F.col("cover._path")).alias("origin_path"),
    )


def scan_licenses(
    files: DataFrame, notices: DataFrame | None = None, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text"
) -> DataFrame:
    """One row per file: id, path, ``license``, ``similarity``, ``origin`` and ``origin_path``.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for that of the
    nearest directory above with a license file, else null.  The whole text counts;
    ``own_licenses`` says which notice wins.  A null path or text has no directory or
    notice.  Ids must be unique; repeated rows come back repeated with one result.
    """
    return inherit_licenses(own_licenses(files, notices, id_col, path_col, text_col), id_col, path_col)
