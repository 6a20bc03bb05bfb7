"""Which licence applies to each file of a tree of files.

Every file as a whole, each block between its blank lines and each line is compared
with full licence texts and with the wording of usual notices, by the
cosine of their TF-IDF vectors, weighed by the number of files that hold each word.
Only texts with a word that a match cannot lack are compared. A file without a notice of its own inherits from
the nearest directory above it that has a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text import lower_ascii, stored, whole

SIMILARITY = 0.8
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"

RESERVED = "LicenseRef-All-Rights-Reserved"  # no licence is granted

# SPDX identifiers and the notices by which files usually state them.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless "
        "required by applicable law or agreed to in writing, software distributed under the License is distributed on "
        'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for '
        "the specific language governing permissions and limitations under the License.",
    ),
    *[
        (
            f"GPL-{version}.0",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            f"Public License as published by the Free Software Foundation, either version {version} of the License, or (at "
            "your option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT "
            "ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See "
            "the GNU General Public License for more details. You should have received a copy of the GNU General Public "
            "License along with this program. If not, see <https://www.gnu.org/licenses/>.",
        )
        for version in (2, 3)
    ],
    (RESERVED, "All rights reserved."),
    (RESERVED, "Copyright. All rights reserved."),
]


def known_notices() -> list[tuple[str, str]]:
    """``NOTICES`` and the full licence texts beside this module, each file named by its identifier."""
    texts = resources.files("tallyframe.llm").joinpath("licence_texts").iterdir()
    return NOTICES + sorted((text.name.removesuffix(".txt"), text.read_text("utf-8")) for text in texts)


def _terms(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and inner dots, so that version numbers stay whole."""
    return F.regexp_extract_all(lower_ascii(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _notice_vectors(notices: DataFrame, frequencies: DataFrame, total: int) -> DataFrame:
    """Every notice's terms: licence, notice (a digest), term, weight (scaled to length 1), and files that hold the term."""
    terms = notices.select("licence", F.sha2("notice", 256).alias("notice"), F.explode(_terms(F.col("notice"))).alias("term"))
    counts = terms.groupBy("notice", "licence", "term").agg(F.count(F.lit(1)).alias("tf"))
    weighed = counts.join(frequencies, "term", "left").withColumn("files", F.coalesce("files", F.lit(0)))
    weighed = weighed.withColumn("value", F.col("tf") * _idf(F.lit(total), F.col("files")))
    length = F.sqrt(F.sum(F.pow("value", F.lit(2))).over(Window.partitionBy("notice", "licence")))
    return weighed.select("licence", "notice", "term", "files", (F.col("value") / length).alias("weight"))


def _idf(total: Column, seen: Column) -> Column:
    return F.log((1 + total) / (1 + seen)) + 1


def _preference() -> list[Column]:
    """Sort order of matches: licences before reserved rights, then the most similar."""
    return [(F.col("licence") == RESERVED).alias("reserved"), (-F.col("similarity")).alias("order")]


def _key_terms(vectors: DataFrame, similarity: float) -> str:
    """Pattern of terms of which every text that reaches the similarity holds at least one.

    The terms that a text shares with a notice must carry ``similarity ** 2`` of
    the notice's squared weight. So of each notice those terms are taken, rare and
    heavy ones first, without which less than that is left.
    """
    share = F.pow("weight", F.lit(2))
    rare_first = Window.partitionBy("notice", "licence").orderBy((share / (1 + F.col("files"))).desc(), "term")
    before = F.sum(share).over(rare_first.rowsBetween(Window.unboundedPreceding, -1))
    keys = vectors.withColumn("before", F.coalesce(before, F.lit(0.0)))
    keys = keys.where(1 - F.col("before") >= similarity**2 - 1e-9).select("term").distinct().orderBy("term")
    terms = [row.term for row in keys.collect()]  # at most as long as the notices
    whole_terms = [term.replace(".", r"\.") + ("" if "." in term else "(?![a-z0-9])") for term in terms]
    return f"(?<![a-z])(?:{'|'.join(whole_terms)})" if terms else "(?!)"


def _parts(text: Column) -> Column:
    """The parts of a text that can be a notice: all of it, the blocks between blank lines, and the lines."""
    blocks = F.split(text, r"\n[ \t\r]*\n")
    return F.array_distinct(F.concat(F.array(text), blocks, F.split(text, "\n")))


def file_notices(files: DataFrame, notices: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Best matching licence of each file that states one: (id, licence, similarity).

    ``files`` has id and text; ``notices`` has licence and notice, and is a
    short list. Equal similarities go to the licence that sorts first. Reserved
    rights count only where the file states no licence, as many licences reserve
    all other rights.
    """
    total = files.count()
    held = files.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term"))
    frequencies = stored(held.groupBy("term").agg(F.count(F.lit(1)).alias("files")), "term_frequencies")
    vectors = stored(_notice_vectors(notices, frequencies, total), "notice_vectors")
    keys = _key_terms(vectors, similarity)
    lowered = files.select("id", lower_ascii(F.col("text")).alias("text")).where(F.col("text").rlike(keys))
    parts = lowered.select("id", F.posexplode(_parts(F.col("text"))).alias("part", "content"))
    terms = parts.where(F.col("content").rlike(keys)).select("id", "part", F.explode(_terms(F.col("content"))).alias("term"))
    terms = terms.groupBy("id", "part", "term").agg(F.count(F.lit(1)).alias("tf")).join(frequencies, "term")
    terms = terms.select("id", "part", "term", (F.col("tf") * _idf(F.lit(total), F.col("files"))).alias("value"))
    terms = stored(terms, "part_vectors")
    lengths = terms.groupBy("id", "part").agg(F.sqrt(F.sum(F.pow("value", F.lit(2)))).alias("length"))
    products = terms.join(vectors.drop("files"), "term").groupBy("id", "part", "licence", "notice")
    products = products.agg(F.sum(F.col("value") * F.col("weight")).alias("product"))
    cosines = products.join(lengths, ["id", "part"]).withColumn("similarity", F.round(F.col("product") / F.col("length"), 9))
    best = cosines.where(F.col("similarity") >= similarity).groupBy("id").agg(
        F.min(F.struct(*_preference(), "licence", "similarity")).alias("best")
    )
    return best.select("id", "best.licence", "best.similarity")


def _folders_above(folder: Column) -> Column:
    """The folder itself and all folders that hold it, the top folder ("") first."""
    parts = F.filter(F.split(folder, "/"), lambda part: part != "")
    return F.transform(F.sequence(F.lit(0), F.size(parts)), lambda depth: F.array_join(F.slice(parts, 1, depth), "/"))


def scan_licences(
    files: DataFrame,
    notices: DataFrame | None = None,
    id_col: str = "doc_id",
    path_col: str = "path",
    text_col: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """Licence of every file: (id, path, licence, similarity, inherited_from).

    A file's own notice wins. Without one, the licence comes from the nearest
    folder at or above the file that has a licence file with a known notice;
    ``inherited_from`` names that folder ("" is the top) and ``similarity`` is
    null. Files with neither have a null licence, as have files with a null path
    and no notice. Of several licence files in a folder the best match counts, then
    the licence that sorts first. ``notices`` defaults to ``known_notices()``.
    """
    if notices is None:
        notices = files.sparkSession.createDataFrame(known_notices(), "licence string, notice string")
    known = files.select(F.col(id_col).alias("id"), F.col(path_col).alias("path"), whole(F.col(text_col)).alias("text"))
    own = stored(file_notices(known.select("id", "text"), notices, similarity), "file_notices")
    placed = known.select(
        "id",
        "path",
        F.element_at(F.split("path", "/"), -1).alias("name"),
        F.array_join(F.filter(F.slice(F.split("path", "/"), 1, F.size(F.split("path", "/")) - 1), lambda p: p != ""), "/").alias("folder"),
    )
    placed = stored(placed.join(own, "id", "left"), "placed_files")
    licensed = placed.where(F.col("name").rlike(LICENCE_FILE) & F.col("licence").isNotNull()).groupBy("folder")
    licensed = licensed.agg(F.min(F.struct(*_preference(), "licence")).alias("best"))
    licensed = licensed.select(F.col("folder").alias("above"), F.col("best.licence").alias("folder_licence"))
    folders = placed.where(F.col("folder").isNotNull()).select("folder").distinct()
    nearest = folders.select("folder", F.posexplode(_folders_above(F.col("folder"))).alias("depth", "above"))
    nearest = nearest.join(licensed, "above").groupBy("folder")
    nearest = nearest.agg(F.max(F.struct("depth", "above", "folder_licence")).alias("nearest"))
    alone = F.col("licence").isNull()
    return placed.join(nearest, "folder", "left").select(
        F.col("id").alias(id_col),
        "path",
        F.coalesce("licence", "nearest.folder_licence").alias("licence"),
        "similarity",
        F.when(alone, F.col("nearest.above")).alias("inherited_from"),
    )
