"""Known licence texts and notices in documents, found by digests of canonical texts."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.sources.tables import read_table

# Names of licences as notices give them, and their SPDX identifiers.
LICENCE_NAMES = {
    "MIT License": "MIT",
    "ISC License": "ISC",
    "zlib License": "Zlib",
    "BSD 2-Clause License": "BSD-2-Clause",
    "BSD 3-Clause License": "BSD-3-Clause",
    "Apache License, Version 2.0": "Apache-2.0",
    "Mozilla Public License, version 2.0": "MPL-2.0",
    "GNU General Public License, version 2": "GPL-2.0-only",
    "GNU General Public License, version 3": "GPL-3.0-only",
    "GNU Lesser General Public License, version 2.1": "LGPL-2.1-only",
    "GNU Lesser General Public License, version 3": "LGPL-3.0-only",
    "GNU Affero General Public License, version 3": "AGPL-3.0-only",
    "CC BY 4.0": "CC-BY-4.0",
    "CC BY-SA 4.0": "CC-BY-SA-4.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "CC BY-ND 4.0": "CC-BY-ND-4.0",
    "CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
    "CC0 1.0": "CC0-1.0",
}
NOTICE_OPENINGS = ("", "the", "this work is", "this document is", "this text is", "this file is", "this software is",
                   "this project is")
NOTICE_VERBS = ("licensed under", "released under", "distributed under", "published under")
# Titles that may stand above a licence's text.
LICENCE_TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'),
    "BSD-3-Clause": ("BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'),
    "Apache-2.0": ("Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",),
    "MPL-2.0": ("Mozilla Public License Version 2.0",),
    "GPL-2.0-only": ("GNU General Public License Version 2, June 1991",),
    "GPL-3.0-only": ("GNU General Public License Version 3, 29 June 2007",),
    "LGPL-2.1-only": ("GNU Lesser General Public License Version 2.1, February 1999",),
    "LGPL-3.0-only": ("GNU Lesser General Public License Version 3, 29 June 2007",),
    "CC0-1.0": ("Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"),
}
# Lines of the standard file headers that name their licence.
HEADER_LINES = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'),
    ("Apache-2.0", "The ASF licenses this file to You under the Apache License, Version 2.0"),
    ("MPL-2.0", "License, v. 2.0. If a copy of the MPL was not distributed with this"),
    ("MPL-2.0", "file, You can obtain one at https://mozilla.org/MPL/2.0/."),
)
# What follows the terms, such as advice on applying them, is often left out.
_AFTER_TERMS = r"(?s)(END OF TERMS AND CONDITIONS).*"
# Spellings that count as equal, the second one being canonical.
EQUIVALENT_SPELLINGS = (
    ("licence", "license"), ("sub license", "sublicense"), ("non commercial", "noncommercial"),
    ("copyright holder", "copyright owner"), ("merchantibility", "merchantability"), ("whilst", "while"),
    ("acknowledgement", "acknowledgment"), ("favour", "favor"), ("http ", "https "),
)
# A line that tells who has the copyright has a year, a sign or a place for a name; a line of running text
# may start with the same word.
_COPYRIGHT_LINE = r"(?m)^\W*(copyright\W+(\(c\)|©|by\b|\d{4}|[<\[{])|(\(c\)|©)\W*(\d{4}|[<\[{])|all rights reserved\W*$).*$"


def _plain(text: Column) -> Column:
    """Lower case without copyright lines and punctuation; lines stay."""
    return F.regexp_replace(F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, ""), r"[^\p{L}\p{N}\n]+", " ")


def _spelled(text: Column) -> Column:
    """One spelling of each word."""
    for spelling, canonical in EQUIVALENT_SPELLINGS:
        text = F.replace(text, F.lit(spelling), F.lit(canonical))
    return text


def _whole(plain: Column) -> Column:
    """The canonical form of an entire text, which doesn't depend on where its lines end."""
    return _spelled(F.trim(F.regexp_replace(plain, r"\s+", " ")))


def known_licences(spark: SparkSession) -> DataFrame:
    """Licences as (license_id, text): full texts, notices and header lines that name one.

    The texts are those of the files in ``licence_texts``, named by SPDX identifier.  Each is there
    with and without its titles and what follows the terms.  AGPL-3.0 and the CC BY licences have no
    file and are known by their notices only.
    """
    texts = [(file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
             for file in resources.files("cellgauge.llm").joinpath("licence_texts").iterdir()
             if file.name.endswith(".txt")]
    names = F.explode(F.create_map(*[F.lit(x) for pair in LICENCE_NAMES.items() for x in pair])).alias("name", "license_id")
    parts = lambda values: F.explode(F.array(*map(F.lit, values)))
    notices = (spark.range(1).select(names).select("*", parts(NOTICE_OPENINGS).alias("opening"))
               .select("*", parts(NOTICE_VERBS).alias("verb")).select("*", parts(("", "the")).alias("article"))
               .select("license_id", F.concat_ws(" ", "opening", "verb", "article", "name").alias("text")))
    identifiers = spark.range(1).select(names).select(
        "license_id", F.concat(F.lit("SPDX-License-Identifier: "), "license_id").alias("text"))
    pairs = lambda values: F.explode(F.array(*[
        F.struct(F.lit(name).alias("license_id"), F.lit(text).alias("text")) for name, text in values])).alias("pair")
    titles = F.create_map(*[F.lit(x) for name, all_ in LICENCE_TITLES.items() for x in (name, "\n".join(("", *all_)))])
    files = (spark.range(1).select(pairs(sorted(texts))).select("pair.*")
             .select("license_id", F.explode(F.array("text", F.regexp_replace("text", _AFTER_TERMS, "$1"))).alias("text"),
                     F.coalesce(titles[F.col("license_id")], F.lit("")).alias("titles"))
             .select("license_id", "text", F.explode(F.split("titles", "\n")).alias("title"))
             .select("license_id", F.concat_ws("\n", "title", "text").alias("text")))
    headers = spark.range(1).select(pairs(HEADER_LINES)).select("pair.*")
    return files.union(notices).union(identifiers).union(headers)


def find_licences(documents: DataFrame, licences: DataFrame | None = None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Licence texts and notices in documents.

    A document's whole text and each of its lines are brought to a canonical form, and their digests
    looked up among those of ``licences`` (license_id, text), by default :func:`known_licences`.
    Case, punctuation, spacing, copyright lines and equivalent spellings don't matter; every other
    word does.  Returns the id, license_id, ``whole_text`` (whether the entire text is the licence)
    and ``n_lines`` (how many lines are), a row for each document and licence.  Null and empty texts
    match nothing, nor do rows without an id; licences whose canonical text is empty are ignored.
    """
    licences = known_licences(documents.sparkSession) if licences is None else licences
    known = (licences.select("license_id", _whole(_plain(F.col("text"))).alias("canonical"))
             .where("canonical != '' AND license_id IS NOT NULL")
             .select("license_id", F.sha2("canonical", 256).alias("digest")).distinct())
    texts = documents.select(F.col(id_column).alias("doc"), _plain(F.col(text_column)).alias("plain")).where(
        "doc IS NOT NULL AND plain IS NOT NULL")
    # The whole text comes first, then the lines.
    units = F.concat(F.array(_whole(F.col("plain"))), F.split(_spelled(F.col("plain")), "\n"))
    parts = texts.select("doc", F.posexplode(units).alias("at", "part")).select(
        "doc", (F.col("at") > 0).cast("int").alias("is_line"), F.trim("part").alias("part"))
    return (parts.where("part != ''").select("doc", "is_line", F.sha2("part", 256).alias("digest"))
            .join(known, "digest").groupBy("doc", "license_id")
            .agg((F.min("is_line") == 0).alias("whole_text"), F.sum("is_line").alias("n_lines"))
            .select(F.col("doc").alias(id_column), "license_id", "whole_text", "n_lines"))


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence texts and notices in all documents."""
    return find_licences(read_table(spark, tables, "documents"))
